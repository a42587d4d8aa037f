"""Tests for file formats, versioned datasets and the shared workspace."""

import json
from datetime import datetime
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from airtally import InputError, JobError, schemas, workspace
from airtally.operators.reports import TOP_PROGRAMS_COLUMN
from airtally.sources import tables
from airtally.sources.days import IntervalColumns, build_overlap_day_filter
from airtally.sources.versioned import AppendLog, MergeTable
from tests.support import create_df, raw, rows


def test_missing_tables_and_columns_raise_input_error(spark, tmp_path):
    incomplete = raw(spark, "viewing_events", {}).drop("tenant")
    incomplete.write.parquet(str(tmp_path / "viewing_events.parquet"))
    tables.materialize(incomplete, "incomplete_events", "view")
    with pytest.raises(InputError, match="tenant"):
        tables.read_raw_parquet(spark, str(tmp_path), "viewing_events")
    with pytest.raises(InputError, match="tenant"):
        tables.read_table(spark, "incomplete_events", schemas.VIEWING_EVENTS.names)
    with pytest.raises(InputError, match="broadcast_schedule"):
        tables.read_raw_parquet(spark, str(tmp_path), "broadcast_schedule")
    with pytest.raises(InputError, match="nowhere"):
        tables.read_table(spark, "nowhere", [])


def create_key_value_df(spark, *pairs):
    return create_df(spark, "key string, value int", list(pairs))


def test_merge_table_upserts_and_deletes_by_key_across_compactions(spark, tmp_path):
    table = MergeTable(spark, str(tmp_path), ["key"], max_changes=2)
    table.merge(create_key_value_df(spark, ("a", 1), ("a", 2), ("b", 1), (None, 1)))
    table.merge(
        create_key_value_df(spark, ("a", 3), (None, 2)),
        removed=create_key_value_df(spark, ("a", 0), ("b", 0)),
    )
    table.merge(create_key_value_df(spark, ("c", 1), (None, 3)))
    assert rows(table.read()) == [(None, 3), ("a", 3), ("c", 1)]
    table.merge(
        create_key_value_df(spark, ("b", 9)),
        removed=create_key_value_df(spark, ("c", 0)),
    )
    assert rows(table.read()) == [(None, 3), ("a", 3), ("b", 9)]
    assert rows(table.read(before=2)) == [(None, 2), ("a", 3)]
    version_types = [path.name.partition("-")[2] for path in sorted(tmp_path.iterdir())]
    assert version_types == ["full", "changes", "changes", "full"]


def test_merge_is_atomic_and_idempotent(spark, tmp_path):
    table = MergeTable(spark, str(tmp_path), ["key"])
    table.replace(create_key_value_df(spark, ("a", 1)))
    failing_df = spark.range(1).select(
        F.lit("a").alias("key"), F.raise_error("lost").cast("int").alias("value")
    )
    with pytest.raises(Exception, match="lost"):
        table.merge(failing_df, version=1)
    assert rows(table.read()) == [("a", 1)]
    table.merge(create_key_value_df(spark, ("a", 2)), version=1)
    table.merge(create_key_value_df(spark, ("a", 3)), version=1)
    assert rows(table.read()) == [("a", 2)]


def test_append_is_idempotent_per_version(spark, tmp_path):
    log = AppendLog(spark, str(tmp_path))
    batch = create_key_value_df(spark, ("a", 1))
    assert log.read(schema=batch.schema).isEmpty()
    with pytest.raises(InputError):
        log.read()
    for version in (1, 2, 2):
        log.append(batch, version)
    assert (log.read().count(), log.read(before=2).count()) == (2, 1)


def test_partition_pruning_keeps_only_overlapping_days_and_long_intervals(
    spark, tmp_path
):
    def make_intervals(*day_ranges):
        times = [
            tuple(datetime(2025, 3, day, 12) for day in pair) for pair in day_ranges
        ]
        return create_df(spark, "start timestamp_ntz, end timestamp_ntz", times)

    log = AppendLog(spark, str(tmp_path), IntervalColumns("start", "end"))
    stored = log.append(
        make_intervals(*((day, day + 1) for day in range(1, 30)), (1, 28)), 1
    )
    day_filter = build_overlap_day_filter(
        make_intervals((5, 5), (20, 21)), "start", "end"
    )
    pruned = log.read(schema=stored.schema, days=day_filter)
    assert [start.day for start, _ in rows(pruned)] == [1, 4, 5, 19, 20, 21]
    assert (len(pruned.inputFiles()), stored.count()) == (6, 30)


def test_intermediate_results_are_written_to_checkpoint_dir(spark):
    stored = workspace.store(spark.range(3), "numbers")
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path for path in stored.inputFiles()
    )


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(JobError, match="spark.checkpoint.dir"):
        workspace.get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
