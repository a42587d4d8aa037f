"""Boundary-case tests for reports, using small inputs and hand-computed expected results."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from airtally import schemas
from airtally.analytics import (
    affinity,
    catalog,
    channels,
    programs,
    quality,
    scheduling,
    viewers,
)
from airtally.jobs import ingest
from airtally.operators import audits, gate, overlaps, staging
from airtally.operators.dimension import build_change_history
from tests.support import DAY, to_arrow_table, at, create_df, raw, rows


def march(day: int) -> date:
    return date(2025, 3, day)


def play(start="20:00:00", seconds=1800, day=10, **overrides) -> dict:
    start_ts = datetime.fromisoformat(f"{march(day)} {start}")
    return {
        "start_time": str(start_ts),
        "end_time": str(start_ts + timedelta(seconds=seconds)),
        **overrides,
    }


def linear_play(*args, **overrides) -> dict:
    return play(*args, event_type="linear", **overrides)


def slot(schedule_id, start, end, **overrides) -> dict:
    times = {"broadcast_start": f"{DAY} {start}", "broadcast_end": f"{DAY} {end}"}
    return {"schedule_id": schedule_id, **times, **overrides}


def version(first_day, last_day, **overrides) -> dict:
    return {
        "valid_from": str(march(first_day)),
        "valid_to": str(march(last_day)),
        **overrides,
    }


class StagedTableBuilder:
    """Build staged tables by applying overrides to the default test rows."""

    def __init__(self, spark):
        self.spark = spark

    def events(self, *overrides):
        return staging.stage_events(raw(self.spark, "viewing_events", *overrides))

    def slots(self, *overrides):
        return staging.stage_schedule(raw(self.spark, "broadcast_schedule", *overrides))

    def versions(self, *overrides):
        return staging.stage_programs(raw(self.spark, "program_metadata", *overrides))

    def snapshots(self, *overrides):
        return staging.stage_snapshots(raw(self.spark, "program_snapshots", *overrides))

    def validated(self, *overrides):
        schedule = raw(self.spark, "broadcast_schedule", {})
        return ingest.validate(raw(self.spark, "viewing_events", *overrides), schedule)

    def enriched(self, *overrides, versions=({}, {"program_id": "p2"})):
        return ingest.enrich_events(self.events(*overrides), self.versions(*versions))


@pytest.fixture
def given(spark):
    return StagedTableBuilder(spark)


@pytest.fixture
def three_channels(given):
    """Return a schedule where channel cN airs program pN from 20:00 to 21:00."""
    return given.slots(
        *({"channel_id": f"c{n}", "program_id": f"p{n}"} for n in (1, 2, 3))
    )


def test_each_audit_flags_only_its_injected_error(spark):
    valid_row = {
        "tenant": "swe",
        "start_time_ts": at("20:00"),
        "end_time_ts": at("20:30"),
        "schedule_matched": True,
        "program_id": "p1",
        "program_duration_minutes": Decimal(90),
        "valid_from_ts": at("00:00"),
        "valid_to_ts": datetime(2025, 4, 1),
        "viewing_duration_minutes": Decimal(30),
        "completion_rate": Decimal("33.33"),
    }
    cases = [
        {},
        {"validation_reason": "MISSING_END_TIME"},
        {"validation_reason": "OTHER,NEGATIVE_DURATION"},
        {"validation_reason": "INVALID_TENANT"},
        {"validation_reason": "NO_SCHEDULE_MATCH"},
        {"valid_to_ts": datetime(2025, 3, 9)},
        {"end_time_ts": at("20:30:01")},
        {"completion_rate": Decimal("33.34")},
        {"validation_reason": "MISSING_END_TIME", "end_time_ts": None},
        {"validation_reason": "INVALID_TENANT", "tenant": "dnk"},
    ]
    records = [
        {**valid_row, "event_id": f"e{n}", **overrides}
        for n, overrides in enumerate(cases)
    ]
    table_schemas = schemas.WAREHOUSE_VALID_EVENTS, schemas.WAREHOUSE_ENRICHED_EVENTS
    tables = [
        spark.createDataFrame(to_arrow_table(schema, records), schema)
        for schema in table_schemas
    ]
    assert rows(audits.audit_warehouse(*tables, "through_day")) == [
        *((f"TEST_{n}_FAIL", f"e{n}", None, None) for n in range(1, 6)),
        ("TEST_6_FAIL", "e6", Decimal(30), Decimal("30.02")),
        ("TEST_7_FAIL", "e7", Decimal("33.34"), Decimal("33.33")),
    ]


def test_key_check_always_flags_nulls_and_enforces_uniqueness_only_where_required(
    spark,
):
    tables = {
        "viewing_events": raw(
            spark, "viewing_events", {}, {}, {"user_id": "u2"}, {"event_id": ""}
        ),
        "program_metadata": raw(
            spark, "program_metadata", {}, {}, {"program_id": None}
        ),
    }
    assert rows(quality.find_key_violations(tables)) == [
        ("program_metadata", "NULL_KEY", None, 1, 1),
        ("viewing_events", "NULL_KEY", None, 1, 1),
        ("viewing_events", "REPEATED_KEY", "e1", 3, 2),
    ]


@pytest.mark.parametrize(("complete", "passed"), [(99, True), (98, False)])
def test_completeness_passes_at_exactly_99_percent(given, complete, passed):
    snapshots = given.snapshots(
        *({"program_id": f"q{n}"} for n in range(complete)), {"genre": " "}
    )
    assert rows(
        gate.gate_metadata_completeness(build_change_history(snapshots)), "passed"
    ) == [(passed,)]


def test_metadata_coverage_gaps_are_classified_by_cause(given):
    versions = version(5, 6), version(9, 10)
    plays = [play(day=day) for day in (4, 6, 7, 8, 11)]
    plays += [{"content_id": None}, {"start_time": None}, {"content_id": "p9"}]
    enriched = given.enriched(*plays, versions=versions)
    assert rows(catalog.find_coverage_gaps(enriched, given.versions(*versions))) == [
        (None, "NO_CONTENT_ID", 1, 30, march(10), march(10)),
        ("p1", "AFTER_LAST", 1, 30, march(11), march(11)),
        ("p1", "BEFORE_FIRST", 1, 30, march(4), march(4)),
        ("p1", "BETWEEN_VERSIONS", 2, 60, march(7), march(8)),
        ("p1", "NO_START", 1, None, None, None),
        ("p9", "UNKNOWN_PROGRAM", 1, 30, march(10), march(10)),
    ]


def test_version_conflicts_include_overlaps_and_gaps_but_not_adjacent_versions(given):
    versions = given.versions(
        version(1, 2), version(3, 5), version(5, 6), version(8, 9)
    )
    assert rows(catalog.find_version_conflicts(versions)) == [
        ("p1", march(5), march(5), "OVERLAP", 2),
        ("p1", march(7), march(7), "GAP", 0),
    ]


def test_snapshot_drift_is_limited_to_dates_covered_by_both_sources(given):
    dimension = build_change_history(
        given.snapshots({}, {"snapshot_date": "2025-03-05", "genre": None})
    )
    drift = catalog.detect_snapshot_drift(dimension, given.versions(version(2, 5)))
    assert rows(drift) == [("p1", march(5), march(5), False, True, False)]


def test_event_is_restated_only_by_late_arriving_snapshot(given):
    late_snapshot = {"snapshot_date": DAY, "genre": "Quiz", "load_date": march(12)}
    plays = {}, {"event_id": "e2", "load_date": march(12)}, play(day=9, event_id="e3")
    restated = catalog.find_restated_events(
        given.events(*plays), given.snapshots({}, late_snapshot)
    )
    assert rows(restated, "event_id", "old_genre", "new_genre") == [
        ("e1", "Serial", "Quiz")
    ]


def test_program_totals_and_completion_milestone_boundary(given):
    enriched = given.enriched(
        play(), play(seconds=1797), play(seconds=9000, user_id=None)
    )
    assert rows(programs.compute_program_totals(enriched)) == [
        ("p1", 3, 1, 209.95, pytest.approx(66.64))
    ]
    curve = dict(
        rows(
            programs.compute_completion_curves(enriched), "milestone", "plays_reaching"
        )
    )
    assert list(curve.values()) == [3, 3, 3, 3, 2, 1, 1, 1, 1, 1]


def test_cube_distinguishes_null_values_from_rolled_up_columns(given):
    cube = programs.compute_cube_totals(
        given.enriched({}, {"tenant": None}, {"tenant": None})
    )
    by_tenant = rows(
        cube.filter("rolled_up IN (7, 15)"), "rolled_up", "tenant", "events", "viewers"
    )
    assert by_tenant == [(7, None, 2, 1), (7, "swe", 1, 1), (15, None, 3, 1)]


def test_top_programs_break_ties_by_lowest_id_and_keep_previous_rank_outside_top_k(
    given,
):
    enriched = given.enriched(
        play(day=9), play(day=9, content_id="p2"), play(content_id="p2")
    )
    assert rows(programs.rank_daily_top_programs(enriched, k=1)) == [
        ("swe", march(9), 1, "p1", 30, None),
        ("swe", march(10), 1, "p2", 30, 2),
    ]


def test_exactly_5_percent_invalid_passes_daily_check_without_hourly_alarm(given):
    fin_tenant = {"tenant": "fin"}
    events = [
        *[{}] * 19,
        {"end_time": None},
        *[fin_tenant] * 18,
        play(seconds=-1, **fin_tenant),
    ]
    validated = given.validated(*events)
    assert rows(quality.summarize_daily_quality(validated)) == [
        (march(10), "fin", 19, 1, 0, 1, 0, 0, 1 / 19, False),
        (march(10), "swe", 20, 1, 1, 0, 0, 0, 0.05, True),
    ]
    alarms = quality.with_alarm(quality.count_hourly_events(validated))
    assert rows(alarms, "tenant", "alarm") == [("fin", True), ("swe", False)]


def test_orphan_equidistant_from_two_slots_matches_earlier_slot(given):
    plays = (
        linear_play("21:30:00"),
        linear_play("21:30:01"),
        linear_play(content_id="p9"),
        linear_play(start_time=None),
    )
    slots = given.slots({}, slot("s2", "22:00:00", "23:00:00"))
    orphans = quality.diagnose_orphans(given.validated(*plays), slots)
    assert rows(orphans, "cause", "nearest_schedule_id", "offset_seconds") == [
        ("NEVER_AIRED", None, None),
        ("NO_START", None, None),
        ("TOO_EARLY", "s2", -1799),
        ("TOO_LATE", "s1", 1800),
    ]


def test_arrival_lags_report_cumulative_share(given):
    events = given.events({}, {}, {}, {"load_date": march(17)}, {"start_time": None})
    assert rows(quality.compute_arrival_lags(events)) == [
        ("swe", 1, 3, 0.75),
        ("swe", 7, 1, 1.0),
    ]


def test_column_profile_counts_empty_strings_as_null_and_breaks_ties_by_value(spark):
    devices = (
        {"device_type": value} for value in (None, "", "   ", "tv", "tv", "TV", "TV")
    )
    profile = quality.profile_columns(
        {"events": raw(spark, "viewing_events", *devices)}
    )
    assert rows(profile.filter("column_name = 'device_type'")) == [
        ("events", "device_type", 7, 2, 1, 3, 3, "TV", 2)
    ]


def test_reconciliation_reports_first_difference_per_event(spark):
    schema = "event_id string, viewing_duration_minutes double, completion_rate double"
    job_rows = [(event_id, 1.0, 5.0) for event_id in "acdef"]
    warehouse_rows = [
        *((event_id, 1.0, 5.0) for event_id in "bccf"),
        ("d", 1.01, 9.0),
        ("e", 1.0, None),
    ]
    actual = quality.reconcile(
        create_df(spark, schema, job_rows), create_df(spark, schema, warehouse_rows)
    )
    differences = ["ONLY_JOB", "ONLY_WAREHOUSE", "ROW_COUNT", "MINUTES", "RATE"]
    assert rows(actual, "event_id", "difference") == list(zip("abcde", differences))


def test_ratings_are_clipped_to_slot_end_and_tied_channels_share_rank(
    given, three_channels
):
    plays = linear_play("20:45:00", 1800), linear_play(
        "20:00:00", 1800, content_id="p2"
    )
    attributed = channels.attribute_channels(given.events(*plays), three_channels)
    ratings = channels.compute_slot_ratings(attributed, three_channels)
    assert rows(
        ratings, "channel_id", "viewers", "watched_seconds", "average_audience"
    ) == [
        ("c1", 1, 900, 0.25),
        ("c2", 1, 1800, 0.5),
        ("c3", 0, 0, 0.0),
    ]
    events = given.events(*plays, linear_play("20:00:00", 900, content_id="p3"))
    shares = channels.compute_daily_shares(
        channels.attribute_channels(events, three_channels)
    )
    expected = [("c1", 0.4, 1), ("c2", 0.4, 1), ("c3", 0.2, 3)]
    assert rows(shares, "channel_id", "viewing_share", "share_rank") == expected


def test_channel_switch_allows_gap_of_at_most_300_seconds(given, three_channels):
    plays = [linear_play("20:00:00", 60), linear_play("20:06:00", 60, content_id="p2")]
    events = given.events(*plays, linear_play("20:12:01", 60, content_id="p3"))
    switches = channels.count_channel_switches(
        channels.attribute_channels(events, three_channels)
    )
    assert rows(switches) == [("swe", "c1", "c2", 1, 1, 1.0)]


def test_conflict_impact_includes_only_overlaps_over_600_seconds(given):
    slots = given.slots(
        {}, slot("s2", "20:49:59", "22:00:00"), slot("s3", "21:50:00", "23:00:00")
    )
    events = given.events(linear_play("20:40:00", 599), linear_play("20:55:00", 3600))
    impact = channels.compute_conflict_impact(
        channels.attribute_channels(events, slots), overlaps.conflicts(slots)
    )
    assert rows(impact, "schedule_id_2", "events", "affected_seconds") == [
        ("s2", 1, 300)
    ]


def test_daily_conflicts_ignore_overlaps_with_same_schedule_id(given):
    resent_slot = slot("s1", "20:00:00", "20:50:00")
    slots = given.slots({}, {}, resent_slot, *[slot("s2", "20:55:00", "22:00:00")] * 3)
    assert rows(scheduling.summarize_daily_conflicts(slots)) == [
        ("swe", "c1", march(10), 6, 0, 2, 30, 5)
    ]


def test_time_shifted_viewing_buckets_day_7_as_within_week_and_day_8_as_later(given):
    plays = play("19:59:59"), play("20:00:00"), play("23:59:59", day=17), play(day=18)
    bands = channels.summarize_time_shifted_viewing(
        given.events(*plays), given.slots({})
    )
    names = ["LATER", "NOT_AIRED", "SAME_DAY", "WITHIN_WEEK"]
    assert rows(bands, "delay_band", "events", "watched_seconds") == [
        (n, 1, 1800) for n in names
    ]


def test_back_to_back_plays_are_not_concurrent(given):
    events = given.events(
        play("20:00:00", 600), play("20:10:00", 600), play("20:19:59", 60)
    )
    assert rows(viewers.compute_hourly_peak_concurrency(events)) == [
        ("swe", at("20:00"), 3, 2, at("20:19:59"))
    ]


def test_active_viewers_use_7_day_window_and_cohort_weeks_start_on_monday(given):
    visits = {"a": [3], "b": [9, 10], "c": [10]}
    events = given.events(
        *(play(day=day, user_id=user) for user in visits for day in visits[user])
    )
    assert rows(viewers.active_viewers(events)) == [
        ("swe", march(3), 1, 1, 1),
        ("swe", march(9), 1, 2, 2),
        ("swe", march(10), 2, 2, 3),
    ]
    assert rows(viewers.compute_cohort_retention(events)) == [
        (march(3), 0, 2, 2, 1.0),
        (march(3), 1, 2, 1, 0.5),
        (march(10), 0, 1, 1, 1.0),
    ]


def test_max_reach_prefers_incremental_reach_over_audience_size(given):
    audiences = {"p1": "abc", "p2": "abc", "p3": "ad"}
    plays = (
        {"content_id": p, "user_id": user}
        for p, users in audiences.items()
        for user in users
    )
    assert rows(affinity.select_max_reach_programs(given.events(*plays))) == [
        ("swe", 1, "p1", 3, 3, 0.75),
        ("swe", 2, "p3", 1, 4, 1.0),
    ]


def test_programs_cluster_at_exactly_20_percent_jaccard_similarity(spark):
    # Audience intersection / union: a-b 5/25, c-d 5/26, e-f 4/4 (too few shared viewers).
    user_ranges = zip(
        "abcdef", [(0, 15), (10, 25), (30, 45), (40, 56), (60, 64), (60, 64)]
    )
    views = [
        (program, str(user))
        for program, bounds in user_ranges
        for user in range(*bounds)
    ]
    clusters = affinity.cluster_programs(
        create_df(spark, "content_id string, user_id string", views)
    )
    assert rows(clusters) == [
        ("a", "a", 2),
        ("b", "a", 2),
        *((n, n, 1) for n in "cdef"),
    ]
