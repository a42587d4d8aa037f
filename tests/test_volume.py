"""Tests that large datasets are not shuffled, sorted or written more often than necessary."""

import re
from datetime import date

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from airtally.analytics import programs, sessions
from airtally.jobs import ingest
from airtally.jobs.layout import OutputPaths
from airtally.models import recommendations, reviews
from airtally.models.linear import LinearModel
from airtally.operators import gathering, intervals, matching, staging
from airtally.operators.joins import tiled_join
from airtally.operators.merge import check_primary_key
from airtally.sources import files, replay
from airtally.sources.versioned import AppendLog
from airtally.streaming.events import Deduplication
from tests.support import DAY, at, list_data_files, create_df, raw, rows


def capture_plan(df, capsys) -> str:
    df.explain()
    return capsys.readouterr().out


def test_cube_counts_distinct_viewers_without_expanding_user_ids(spark, capsys):
    schema = (
        "tenant string, genre string, event_type string, device_type string, user_id string,"
        " viewing_duration_minutes double, completion_rate double"
    )
    views = [("-", "u1"), (None, "u1"), (None, "u2"), ("News", None)]
    enriched = create_df(
        spark, schema, [("swe", g, "linear", "tv", u, 1.0, 5.0) for g, u in views]
    )
    cube = programs.compute_cube_totals(enriched)
    assert not re.search("Expand.*user_id", capture_plan(cube, capsys))
    actual = rows(cube.filter("rolled_up IN (11, 15)"), "rolled_up", "genre", "viewers")
    assert actual == [(11, None, 2), (11, "-", 1), (11, "News", 0), (15, None, 2)]


def test_prunes_candidates_that_cannot_reach_top_k(spark):
    ranked = spark.range(1, 200).selectExpr(
        "'evening' AS place",
        "string(id) AS content_id",
        "200D - id AS appeal",
        "id AS position",
    )
    viewer_schema = "user_id string, place string, share double, seen long, bar double"
    viewers = create_df(spark, viewer_schema, [("u1", "evening", 0.9, 100, 129.5)])
    candidates = recommendations._score_candidates(
        viewers, ranked, ["place"], 2, page=64
    )
    assert candidates.count() == 70
    seen = create_df(
        spark, "user_id string, content_id string", [("u1", "1"), ("u1", "3")]
    )
    top_k = recommendations._select_top_k_unseen(candidates, seen, 2, partitions=2)
    assert rows(top_k, "top_rank", "content_id") == [(1, "2"), (2, "4")]


def test_account_signals_shuffle_once_and_handle_skewed_accounts(
    spark, monkeypatch, capsys
):
    plays = (
        {},
        {},
        {"tenant": "nor"},
        {"content_id": "p2", "end_time": None},
        {"user_id": "u2"},
    )
    events = staging.stage_events(raw(spark, "viewing_events", *plays))
    baseline = reviews.build_account_signals(events, events)
    assert capture_plan(baseline, capsys).count("Exchange") == 1
    monkeypatch.setattr(gathering, "_TASK_ROWS", 3)
    assert rows(reviews.build_account_signals(events, events)) == rows(baseline)


def test_append_log_uses_zstd_compression(spark, tmp_path):
    AppendLog(spark, str(tmp_path)).append(spark.range(0, 9, numPartitions=1), 1)
    (file,) = list_data_files(tmp_path)
    assert pq.read_metadata(file).row_group(0).column(0).compression == "ZSTD"


def test_replayed_csv_files_are_gzipped(spark, awkward_dir):
    csv_dir = replay.deliver_as_csv(spark, awkward_dir, "viewing_events")
    part_files = files.matching(spark, f"{csv_dir}/viewing_events.csv/part-*")
    assert part_files and all(path.endswith(".csv.gz") for path in part_files)


def test_primary_key_check_does_not_shuffle_rows_with_unique_keys(spark, capsys):
    values = [("a", 1), ("b", 1), ("b", 1), ("c", 1), ("c", 2), (None, 1)]
    checked = check_primary_key(
        create_df(spark, "key string, value int", values), "key"
    )
    _, unique_key_plan = (
        capture_plan(checked, capsys).partition("Union")[2].split("\n   +- ")
    )
    assert "hashpartitioning" not in unique_key_plan
    rejected = [("c", "REPEATED_KEY")] * 2
    expected = [(None, "NULL_KEY"), ("a", None), ("b", None), *rejected]
    assert rows(checked, "key", "broken_rule") == expected


def test_compact_times_round_trip_and_keep_only_nonstandard_strings(spark):
    start_times = f"{DAY} 20:00:00", f"{DAY}T20:00:00", "soon", None
    plays = ({"start_time": start} for start in start_times)
    events = staging.stage_events(raw(spark, "viewing_events", *plays))
    restored = staging.apply_with_compact_times(
        events, lambda df: df.selectExpr("*", "start_time sent")
    )
    assert rows(restored.drop("sent")) == rows(events)
    assert rows(restored.dropna(subset="sent"), "sent") == [
        (f"{DAY}T20:00:00",),
        ("soon",),
    ]


def test_interval_flattening_does_not_shuffle_by_timestamp(spark, capsys):
    values = [("k", 1, at("20:00"), at("20:50")), ("k", 2, at("20:10"), at("20:20"))]
    spans = create_df(
        spark, "key string, id int, lo timestamp_ntz, hi timestamp_ntz", values
    )
    timeline = intervals.flatten_to_latest_interval(spans, ["key"], "lo", "hi", ["id"])
    assert not re.search(
        "Exchange hashpartitioning.*moment", capture_plan(timeline, capsys)
    )
    assert [latest_id for _, latest_id in rows(timeline, "moment", "top.id")] == [
        1,
        2,
        1,
        None,
    ]


def test_ingest_writes_one_zstd_file_per_dataset_for_small_input(spark, tmp_path):
    tables = (raw(spark, table, {}, {}) for table in ingest.INPUTS)
    ingest.ingest(*tables, OutputPaths(str(tmp_path)))
    for dataset, count in ("valid_events", 2), ("enriched_events", 4):
        (metadata,) = map(
            pq.read_metadata, list_data_files(tmp_path / f"{dataset}.parquet")
        )
        assert (metadata.num_rows, metadata.row_group(0).column(0).compression) == (
            count,
            "ZSTD",
        )


def test_sessionize_shuffles_once_and_handles_skewed_accounts(
    spark, monkeypatch, capsys
):
    spans = (
        ("20:00", "20:05"),
        ("20:00", "21:00"),
        ("21:30", "21:40"),
        ("22:11", "22:12"),
    )
    plays = [
        {"start_time": f"{DAY} {a}:00", "end_time": f"{DAY} {b}:00"} for a, b in spans
    ]
    events = staging.stage_events(
        raw(spark, "viewing_events", *plays, {"user_id": "u2"})
    )
    baseline = sessions.sessionize(events)
    assert capture_plan(baseline, capsys).count("Exchange") == 1
    assert rows(baseline, "user_id", "events") == [("u1", 1), ("u1", 3), ("u2", 1)]
    monkeypatch.setattr(gathering, "_TASK_ROWS", 3)
    assert rows(sessions.sessionize(events)) == rows(baseline)


def test_landing_zone_limits_rows_per_file_for_parallel_reads(spark, monkeypatch):
    monkeypatch.setattr(replay, "_FILE_ROWS", 10)
    table = spark.range(0, 40, numPartitions=1)
    landing = replay.LandingZone(spark, {"plays": table}, lambda _: F.lit(0))
    assert landing.deliver_next()
    assert len(files.matching(spark, f"{landing.path}/plays/*/part-*")) == 4


def test_tiled_join_shuffles_each_side_once(spark, capsys):
    left = spark.range(600).selectExpr("id % 2 AS key", "id AS one")
    right = spark.range(600).selectExpr("nullif(id % 3, 2) AS key", "id AS other")
    pairs = tiled_join(left, right, ["key"], F.lit(True), tile_rows=64)
    assert capture_plan(pairs, capsys).count("Exchange hashpartitioning") == 2
    assert pairs.count() == 2 * 300 * 200


def make_skewed_examples_with_means(spark):
    """Join group means to examples where half share one hot key, with auto-broadcast disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    examples = session.range(20_000).selectExpr(
        "id", "id % 2 * id AS program", "id % 2 AS label"
    )
    model = LinearModel(
        is_classifier=False, numbers=["mean"], groups={"mean": ["program"]}
    )
    return model._with_group_means(examples, model._track_records(examples), False)


def test_group_means_join_does_not_sort(spark, capsys):
    with_means = make_skewed_examples_with_means(spark)
    assert "Sort" not in capture_plan(with_means, capsys)
    assert rows(with_means.select("label", "mean").distinct()) == [
        (0, 5 / 10_010),
        (1, 6 / 11),
    ]


def test_streaming_disables_rocksdb_row_count_tracking(spark, tmp_path):
    (tmp_path / "viewing_events").mkdir()
    (stream,) = Deduplication(spark, str(tmp_path / "out")).read_landing(str(tmp_path))
    config_key = "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows"
    assert stream.sparkSession.conf.get(config_key) == "false"


def test_landing_zone_delivers_batches_in_order_without_losing_rows(spark):
    landing = replay.LandingZone(
        spark, {"plays": spark.range(3)}, lambda _: F.expr("nullif(id, 0)")
    )
    landed = []
    while landing.deliver_next():
        reader = spark.read.option("recursiveFileLookup", True)
        landed.append(rows(reader.parquet(f"{landing.path}/plays")))
    assert landed == [[(1,)], [(1,), (2,)], [(0,), (1,), (2,)]]


def test_event_slot_join_shuffles_each_side_once(spark, capsys):
    events = staging.stage_events(
        raw(spark, "viewing_events", {"event_type": "linear"})
    )
    schedule = staging.stage_schedule(
        raw(spark, "broadcast_schedule", {}, {"tenant": "nor"})
    )
    pairs = matching.event_slot_pairs(events, schedule)
    assert capture_plan(pairs, capsys).count("Exchange hashpartitioning") == 2
    assert rows(pairs, "event_id", "schedule_id") == [("e1", "s1")]


def test_group_means_join_spreads_hot_key_across_partitions(spark):
    partition_counts = (
        make_skewed_examples_with_means(spark)
        .groupBy(F.spark_partition_id())
        .agg(F.count("mean"))
    )
    assert max(count for _, count in rows(partition_counts)) < 20_000 / 4


def test_primary_key_check_is_reused_for_valid_and_rejected_rows(spark, capsys):
    values = [("a", 1), ("c", 1), ("c", 2)]
    checked = check_primary_key(
        create_df(spark, "key string, value int", values), "key"
    )
    assert "hashpartitioning" not in capture_plan(checked, capsys)
    assert rows(checked.filter("broken_rule IS NULL"), "key") == [("a",)]
