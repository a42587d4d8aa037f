"""Tests for building and incrementally refreshing the SCD Type 2 program dimension."""

from datetime import date

import pytest

from airtally.jobs.dimension import HighWaterMarkDimension, RefreshedDimension
from airtally.operators import dimension
from airtally.operators.staging import OPEN_END_DATE, stage_snapshots
from tests.support import raw, rows

VERSION_COLUMNS = ("valid_from", "valid_to", "program_title")


def march(day):
    return date(2025, 3, day)


def snapshots(spark, titles_by_day: dict[int, str | None], program_id="p1"):
    records = (
        {
            "program_id": program_id,
            "snapshot_date": str(march(day)),
            "program_title": title,
        }
        for day, title in titles_by_day.items()
    )
    return raw(spark, "program_snapshots", *records)


def test_reverted_change_creates_three_versions(spark):
    staged = stage_snapshots(snapshots(spark, {1: "A", 2: "A", 4: None, 5: "A"}))
    history = dimension.build_change_history(staged)
    assert rows(history, *VERSION_COLUMNS) == [
        (march(1), march(3), "A"),
        (march(4), march(4), None),
        (march(5), OPEN_END_DATE, "A"),
    ]
    assert dimension.build_daily_history(staged).count() == 4
    assert rows(dimension.metadata_as_of(history, march(3)), "is_current") == [(False,)]
    assert dimension.metadata_as_of(history, march(3), current_only=True).isEmpty()


def test_refresh_rebuilds_only_changed_programs(spark):
    initial = snapshots(spark, {1: "A", 9: "A"}).union(snapshots(spark, {1: "X"}, "p2"))
    late = snapshots(spark, {5: "B"})
    out_of_batch = snapshots(spark, {2: "Y"}, "p2")
    existing = dimension.build_change_history(stage_snapshots(initial))
    all_snapshots = stage_snapshots(initial.union(late).union(out_of_batch))
    refreshed = dimension.scd2_refresh(existing, all_snapshots, late)
    assert rows(refreshed) == rows(
        dimension.build_change_history(stage_snapshots(initial.union(late)))
    )


def test_high_water_mark_load_drops_late_snapshots_and_is_idempotent(spark, tmp_path):
    program_dim = HighWaterMarkDimension(spark, str(tmp_path))
    program_dim.load(snapshots(spark, {5: "A"}))
    for _ in range(2):
        program_dim.load(snapshots(spark, {3: "late", 5: "A", 7: "B"}))
        assert rows(program_dim.table.read(), *VERSION_COLUMNS) == [
            (march(5), OPEN_END_DATE, "A"),
            (march(7), OPEN_END_DATE, "B"),
        ]


def test_late_snapshots_split_shift_and_delete_existing_versions(
    spark, tmp_path, monkeypatch
):
    program_dim = RefreshedDimension(spark, str(tmp_path))
    program_dim.load(snapshots(spark, {2: "A", 6: "A", 9: "C"}))
    initial_rows = rows(program_dim.table.read())
    late = snapshots(spark, {1: "A", 4: "B", 8: "C"}).union(
        snapshots(spark, {1: "?"}, None)
    )

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(program_dim.table, "merge", lambda *_: 1 / 0)
        program_dim.load(late)
    assert rows(program_dim.table.read()) == initial_rows

    for load_count in (1, 2):
        program_dim.load(late)
        assert rows(program_dim.table.read(), *VERSION_COLUMNS) == [
            (march(1), march(3), "A"),
            (march(4), march(5), "B"),
            (march(6), march(7), "A"),
            (march(8), OPEN_END_DATE, "C"),
        ]
        assert (
            rows(program_dim.rejected.read(), "program_title") == [("?",)] * load_count
        )


def test_full_snapshot_rewrites_only_changed_programs(spark, tmp_path):
    def make_full_snapshot(day, title):
        return snapshots(spark, {day: "A"}).union(snapshots(spark, {day: title}, "p2"))

    def read_changed_titles(version):
        return rows(
            spark.read.parquet(f"{program_dim.table.path}/*{version}-changes"),
            "program_title",
        )

    program_dim = RefreshedDimension(spark, str(tmp_path))
    for day, title in ((1, "X"), (5, "X"), (3, "X"), (6, "Y")):
        program_dim.load(make_full_snapshot(day, title))
    assert [read_changed_titles(version) for version in (1, 2, 3)] == [
        [],
        [],
        [("X",), ("Y",)],
    ]
