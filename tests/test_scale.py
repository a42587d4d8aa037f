"""Tests that query plans scale to large and skewed data."""

import re

import pytest
from pyspark.sql import functions as F

from airtally.analytics import channels, scheduling, sessions, sketches, viewers
from airtally.operators import matching, overlaps, reports
from airtally.operators.joins import skew_safe_join
from airtally.plans import (
    audience,
    broadcast,
    catalog,
    estimates,
    ingestion,
    quality,
    warehouse,
)
from airtally.sources.tables import read_raw_parquet
from airtally.streaming.events import Deduplication
from tests.support import rows

LAZY_QUERIES = [
    ingestion.validate_events,
    quality.top_programs,
    quality.summary_top_programs,
    quality.source_column_profile,
    warehouse.reconcile_job_and_warehouse,
    catalog.restate_facts_after_snapshots,
    catalog.metadata_snapshot_drift,
    broadcast.channel_conflict_monitor,
    broadcast.resolve_schedule_conflicts,
    broadcast.slot_audience_ratings,
    broadcast.time_shifted_viewing,
    audience.viewing_sessions,
    estimates.approx_genre_audience_overlap,
]

EVENING = "TIMESTAMP_NTZ '2025-03-10 20:00:00'"


@pytest.fixture
def cluster(spark):
    """Return a session that simulates large data: no auto-broadcast and low skew thresholds."""
    session = spark.newSession()
    for name, value in {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.maxMetadataStringLength": "1000",
    }.items():
        session.conf.set(name, value)
    return session


def capture_plan(df, capsys) -> str:
    df.explain()
    return capsys.readouterr().out


def plays(spark, num_rows):
    """Generate one evening of skewed linear events: a third for one program, a third by one user."""
    return spark.range(num_rows, numPartitions=8).selectExpr(
        "string(id) AS event_id",
        "if(id % 3 = 1, 'busy', string(id)) AS user_id",
        "if(id % 3 = 0, 'hit', string(id % 997)) AS content_id",
        "'swe' AS tenant",
        "'linear' AS event_type",
        f"{EVENING} + make_dt_interval(0, 0, 0, id % 3001) AS start_time_ts",
        f"{EVENING} + INTERVAL 1 HOUR AS end_time_ts",
    )


def slots(spark, num_rows, channel="string(id)", name="string(id)", overrun="id % 600"):
    """Generate schedule slots for the hot program key 'hit', all starting at EVENING."""
    return spark.range(num_rows, numPartitions=8).selectExpr(
        f"{name} AS schedule_id",
        "'swe' AS tenant",
        f"{channel} AS channel_id",
        "'hit' AS program_id",
        f"{EVENING} AS broadcast_start_ts",
        f"{EVENING} + make_dt_interval(0, 1, 0, {overrun}) AS broadcast_end_ts",
    )


@pytest.mark.parametrize("query", LAZY_QUERIES)
def test_plans_avoid_broadcasts_cross_joins_and_python_udfs(
    cluster, awkward_dir, capsys, query
):
    plan = capture_plan(query(cluster, awkward_dir), capsys)
    assert not re.search("Broadcast[A-Z]|CartesianProduct|Python|InPandas", plan)


def test_schedule_join_shuffles_only_linear_events(cluster, awkward_dir, capsys):
    plan = capture_plan(quality.top_programs(cluster, awkward_dir), capsys)
    scans = re.findall(r"FileScan parquet \[([^\]]*start_time[^\]]*)\]", plan)
    expected_columns = "content_id,tenant,event_type,start_time,end_time"
    assert [re.sub(r"#\d+", "", scan) for scan in scans] == [expected_columns] * 2
    assert plan.count("RLIKE(start_time") == 2
    assert "TakeOrderedAndProject" in plan
    branches = capture_plan(
        ingestion.validate_events(cluster, awkward_dir), capsys
    ).partition("Union")[2]
    linear_branch, other_branch = branches.split("\n   +- ")
    assert "SortMergeJoin" in linear_branch and "Exchange" not in other_branch
    assert re.search("Filter .*NOT .*linear", other_branch)


def test_summary_preaggregates_events_to_daily_totals(cluster):
    totals = reports.daily_program_totals(
        plays(cluster, 90_000).selectExpr("*", "true is_valid")
    )
    assert rows(totals.agg(F.count("*"), F.sum("events"))) == [(998, 90_000)]


def test_linear_event_filter_is_pushed_down(cluster, awkward_dir, capsys):
    plan = capture_plan(
        broadcast.linear_channel_attribution(cluster, awkward_dir), capsys
    )
    assert "EqualTo(event_type,linear)" in plan


def test_skew_safe_join_splits_hot_key_between_aggregations_on_join_key(
    cluster, capsys
):
    events = plays(cluster, 60_000)
    lookup = events.groupBy("content_id").count()

    def uses_skew_join(joined):
        totals = joined.groupBy("content_id").agg(F.max("event_id"), F.sum("count"))
        totals.collect()
        return "skew=true" in capture_plan(totals, capsys)

    assert uses_skew_join(skew_safe_join(events, lookup, ["content_id"], "left"))
    assert not uses_skew_join(events.join(lookup, "content_id", "left"))


def test_skew_safe_join_rejects_key_types_that_hash_differently(spark):
    with pytest.raises(TypeError):
        skew_safe_join(
            spark.range(1), spark.range(1).selectExpr("int(id) AS id"), ["id"]
        )


def test_schedule_matching_avoids_join_explosion_on_hot_program(cluster, capsys):
    events = plays(cluster, 300_000)
    schedule = slots(cluster, 100_000)
    flagged = matching.flag_schedule_match(events, matching.airtime(schedule))
    matched = flagged.agg(F.count_if("has_schedule_match"), F.max("event_id"))
    assert matched.collect()[0][0] == 100_000
    assert "skew=true" in capture_plan(matched, capsys)
    attributed = channels.attribute_channels(events, schedule)
    channel_counts = attributed.groupBy("channel_id", "matching_slots").count()
    assert rows(channel_counts) == [("0", 100_000, 100_000)]


def test_duplicate_slots_are_counted_without_materializing_pairs(cluster):
    duplicates = slots(
        cluster, 200_000, channel="'c1'", name="string(id % 2)", overrun="0"
    )
    summary = scheduling.summarize_daily_conflicts(duplicates)
    assert rows(summary, "overlap_pairs", "slots_involved") == [(100_000**2, 2)]


def test_slots_with_equal_times_are_counted_without_materializing_pairs(cluster):
    overlapping_slots = slots(cluster, 200_000, channel="'c1'", overrun="id % 3")
    summary = scheduling.summarize_daily_conflicts(overlapping_slots)
    assert rows(summary, "overlap_pairs", "slots_involved") == [
        (100_000 * 199_999, 200_000)
    ]


def test_overlap_pairs_in_skewed_hour_are_balanced_across_partitions(spark):
    pairs = overlaps.overlap_pairs(slots(spark, 8_000, channel="'c1'", overrun="id"))
    partition_sizes = [
        count for _, count in rows(pairs.groupBy(F.spark_partition_id()).count())
    ]
    assert sum(partition_sizes) == 4_000 * 7_999
    assert len(partition_sizes) == 8 and max(partition_sizes) < sum(partition_sizes) / 4


def test_spanning_overlap_edges_scale_linearly_with_slot_count(cluster):
    assert (
        overlaps.find_spanning_overlaps(slots(cluster, 100_000, channel="'c1'")).count()
        == 99_999
    )


def test_sessions_and_concurrency_are_correct_for_skewed_account(cluster):
    events = plays(cluster, 90_000)
    multi_event_sessions = sessions.sessionize(events).where("events > 1")
    assert rows(multi_event_sessions, "user_id", "events", "programs") == [
        ("busy", 30_000, 997)
    ]
    streams = viewers.summarize_concurrent_streams(events).where("plays > 1")
    assert rows(streams, "plays", "covered_seconds", "peak_streams") == [
        (30_000, 3600, 30_000)
    ]


def test_file_size_does_not_trigger_shuffle_on_read(cluster, sample_data, capsys):
    events = read_raw_parquet(cluster, str(sample_data / "sf0.01"), "viewing_events")
    assert "Exchange" not in capture_plan(events, capsys)


def test_streams_preserve_configured_shuffle_partitions(cluster, tmp_path):
    cluster.conf.set("spark.sql.shuffle.partitions", "321")
    (tmp_path / "viewing_events").mkdir()
    (stream,) = Deduplication(cluster, str(tmp_path / "out")).read_landing(
        str(tmp_path)
    )
    assert stream.sparkSession.conf.get("spark.sql.shuffle.partitions") == "321"


def test_sketches_are_merged_with_two_stage_aggregation(cluster, capsys):
    for estimate in (sketches.hot_programs, sketches.daily_audiences):
        assert re.search(
            r"hashpartitioning\([^)]*lot#",
            capture_plan(estimate(plays(cluster, 9)), capsys),
        )
    assert sketches.hot_programs(
        plays(cluster, 9).where("user_id = 'nobody'")
    ).isEmpty()
