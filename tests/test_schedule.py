"""Tests for overlap detection, gap detection and timeline resolution on small schedules."""

from datetime import timedelta
from random import Random

from airtally.analytics.channels import compute_credited_time
from airtally.analytics.scheduling import find_schedule_gaps, resolve_timeline
from airtally.operators.merge import repeat_rows
from airtally.operators.overlaps import schedule_overlaps, sort_overlap_report
from airtally.operators.staging import stage_schedule
from airtally.plans.broadcast import schedule_conflict_clusters
from airtally.plans.definitions import build_sql_definition
from airtally.streaming import programming
from tests.awkward import write_tables
from tests.support import (
    DAY,
    assert_matches_sql,
    at,
    create_df,
    raw,
    make_records,
    rows,
)


def schedule(spark, *slots):
    records = (
        {
            "schedule_id": name,
            "broadcast_start": f"{DAY} {start}",
            "broadcast_end": f"{DAY} {end}",
        }
        for name, start, end in slots
    )
    return stage_schedule(raw(spark, "broadcast_schedule", *records))


def test_overlaps_are_severe_above_ten_minutes_and_exclude_adjacent_slots(spark):
    slots = schedule(
        spark,
        ("s9", "18:00:00", "19:10:00"),
        ("s10", "19:00:00", "20:10:01"),
        ("s11", "20:00:00", "21:00:00"),
        ("s12", "21:00:00", "22:00:00"),
        ("inverted", "21:40:00", "21:20:00"),
    )
    report = sort_overlap_report(schedule_overlaps(slots))
    columns = ("schedule_id_1", "schedule_id_2", "overlap_minutes", "is_severe_overlap")
    assert list(map(tuple, report.select(*columns).collect())) == [
        ("s10", "s11", 10.02, True),
        ("s10", "s9", 10.0, False),
        ("inverted", "s12", -20.0, False),
    ]


def test_duplicate_slots_repeat_overlaps_without_self_pairs(spark):
    slots = [("a", "20:00:00", "21:00:00")] * 3 + [("b", "20:00:00", "21:00:00")] * 2
    report = schedule_overlaps(schedule(spark, *slots))
    assert rows(report, "schedule_id_1", "schedule_id_2") == [("a", "b")] * 6


def test_incremental_overlaps_include_only_pairs_with_new_slot(spark):
    a = ("a", "20:00:00", "21:00:00")
    b = ("b", "20:30:00", "21:30:00")
    assert (
        schedule_overlaps(schedule(spark, a), known=schedule(spark, a, b, b)).count()
        == 2
    )


def test_repeat_rows_handles_chunk_boundaries(spark):
    counts = create_df(
        spark, "name string, times long", [("none", 0), ("even", 6), ("odd", 7)]
    )
    assert (
        rows(repeat_rows(counts, "times", chunk=3)) == [("even",)] * 6 + [("odd",)] * 7
    )


def test_interrupted_slot_resumes_without_false_gaps(spark):
    slots = schedule(
        spark,
        ("film", "18:00:00", "21:30:00"),
        ("news", "19:00:00", "19:15:00"),
        ("flash", "19:05:00", "19:10:00"),
        ("late", "22:00:00", "23:00:00"),
    )
    assert rows(
        resolve_timeline(slots), "segment_start", "segment_end", "schedule_id"
    ) == [
        (at("18:00"), at("19:00"), "film"),
        (at("19:00"), at("19:05"), "news"),
        (at("19:05"), at("19:10"), "flash"),
        (at("19:10"), at("19:15"), "news"),
        (at("19:15"), at("21:30"), "film"),
        (at("22:00"), at("23:00"), "late"),
    ]
    assert rows(find_schedule_gaps(slots)) == [
        ("swe", "c1", at("21:30"), at("22:00"), 1800)
    ]


def test_credited_time_excludes_overlap_with_later_slot(spark):
    slots = schedule(
        spark, ("long", "18:10:00", "21:30:00"), ("short", "18:50:00", "19:10:00")
    )
    assert rows(
        compute_credited_time(slots), "broadcast_start_ts", "credited_seconds"
    ) == [
        (at("18:10"), 180 * 60),
        (at("18:50"), 20 * 60 + 1),
    ]


def test_clusters_from_spanning_edges_match_all_pairs_definition(spark, tmp_path):
    rng = Random(1)

    def make_slot(channel):
        start = at("23:00") + timedelta(minutes=5 * rng.randrange(16))
        end = start + timedelta(minutes=5 * rng.randrange(-2, 6))
        times = {"broadcast_start": str(start), "broadcast_end": str(end)}
        return {
            "channel_id": f"c{channel}",
            "schedule_id": rng.choice("abcdef"),
            **times,
        }

    slots = [
        make_slot(channel)
        for channel in range(1500)
        for _ in range(rng.randrange(2, 8))
    ]
    write_tables(
        tmp_path, {"broadcast_schedule": make_records("broadcast_schedule", *slots)}
    )
    clusters = schedule_conflict_clusters(spark, str(tmp_path)).toArrow()
    assert_matches_sql(
        clusters, build_sql_definition("schedule_conflict_clusters"), str(tmp_path)
    )


def test_late_arriving_slot_joins_only_events_for_its_program(
    spark, tmp_path, monkeypatch
):
    event_counts = []
    original_join = programming.event_slot_pairs

    def spy_join(events, slots):
        event_counts.append(events.count())
        return original_join(events, slots)

    monkeypatch.setattr(programming, "event_slot_pairs", spy_join)
    records = ({"event_type": "linear", "content_id": f"p{n}"} for n in range(50))
    events = raw(spark, "viewing_events", *records)
    slots = raw(spark, "broadcast_schedule", {})
    job = programming.ScheduleMatching(spark, str(tmp_path))
    job.write_batch(job.transform(events, slots.limit(0)), 1)
    job.write_batch(job.transform(events.limit(0), slots), 2)
    assert rows(job.result(), "content_id", "schedule_id") == [("p1", "s1")]
    assert event_counts == [50, 0, 0, 1]
