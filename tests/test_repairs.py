"""Tests for reprocessing published days in place and loading deliveries incrementally."""

from contextlib import suppress
from datetime import date

import pytest

from airtally import GateFailure, InputError, cli
from airtally.jobs import ingest
from airtally.jobs.deliveries import DeliveryRun
from airtally.jobs.layout import EVENT_DATASETS, CsvDelivery, OutputPaths
from airtally.plans.definitions import build_sql_definition
from airtally.plans.ingestion import daily_delivery_run
from tests.support import DAY, list_data_files, database, deliver, raw, rows


def make_events_starting_at(*start_times):
    return [
        {"event_id": f"e{n}", "start_time": start}
        for n, start in enumerate(start_times)
    ]


def test_rerun_rejects_output_not_partitioned_by_day(spark, tmp_path):
    for name in EVENT_DATASETS:
        raw(spark, "viewing_events", {}).write.parquet(
            str(tmp_path / f"out/{name}.parquet")
        )
    files_before = list_data_files(tmp_path / "out")
    for out_dir in ("out", "out/enriched_events.parquet"):
        args = [
            "--data-dir",
            deliver(tmp_path / "in"),
            "--output-dir",
            str(tmp_path / out_dir),
        ]
        assert cli.main(["rerun-days", *args, "--days", DAY]) == 1
    assert list_data_files(tmp_path / "out") == files_before


def test_incremental_loads_preserve_history_and_are_idempotent(spark, tmp_path):
    def make_run(name, **tables):
        delivery = CsvDelivery(deliver(tmp_path / name, **tables))
        return DeliveryRun(spark, delivery, OutputPaths(str(tmp_path / "store")), name)

    monday = make_run("monday", viewing_events=[])
    tuesday = make_run(
        "tuesday",
        broadcast_schedule=[
            {"schedule_id": "s2", "broadcast_start": f"{DAY} 20:55:00"}
        ],
        program_snapshots=[{"snapshot_date": "2025-03-02", "genre": "Quiz"}],
    )
    monday.run(stop_after="ingest")
    with pytest.raises(InputError, match="monday"):
        tuesday.run()
    for run in (monday, tuesday, monday, tuesday):
        with suppress(GateFailure):
            run.run()
    assert rows(monday.outcome().union(tuesday.outcome())) == [
        (1, 0, 0, 0, None, 0, 1, 1.0, "invalid_ratio"),
        (2, 2, 0, 2, 60.0, 0, 2, 1.0, None),
    ]
    assert rows(tuesday.store.schedule.overlaps.read(), "overlap_minutes") == [(5.0,)]
    assert rows(monday.alerts(), "failed_checks") == [(["invalid_ratio"],)] * 2
    dashboards = (
        spark.read.parquet(run.reports.parquet("dashboard"))
        for run in (monday, tuesday)
    )
    assert [df.select("panel").distinct().count() for df in dashboards] == [1, 3]


def test_replayed_deliveries_match_batch_sql_definitions(spark, awkward_dir):
    cutoffs, expected, all_cents = (
        ["0001-01-01", "2025-03-08", "2025-03-11", "9999-12-31"],
        [],
        [],
    )
    names = "checked_events", "enriched_plays", "quality_gate", "program_change_history"
    for batch_id in (1, 2, 3):
        with database(awkward_dir) as connection:
            for table in ("viewing_events", "broadcast_schedule", "program_snapshots"):
                lower_bound = cutoffs[batch_id - 1 if table == "viewing_events" else 0]
                connection.execute(
                    f"CREATE OR REPLACE VIEW {table} AS FROM '{awkward_dir}/{table}.parquet'"
                    f" WHERE load_date > '{lower_bound}' AND load_date <= '{cutoffs[batch_id]}'"
                )
            events, plays, checks, versions = (
                connection.sql(build_sql_definition(name)).to_arrow_table().to_pylist()
                for name in names
            )
        all_cents += [play["minute_cents"] for play in plays]
        cents = [value for value in all_cents if value is not None]
        observed = {check["check_name"]: check["observed"] for check in checks}
        failed = ",".join(
            sorted(check["check_name"] for check in checks if not check["passed"])
        )
        batch_counts = len(events), sum(not event["is_valid"] for event in events)
        totals = (
            len(all_cents),
            sum(cents) / 100 if cents else None,
            observed["severe_overlaps"],
        )
        catalog_metrics = len(versions), observed["metadata_completeness"]
        expected.append(
            (batch_id, *batch_counts, *totals, *catalog_metrics, failed or None)
        )
    actual = daily_delivery_run(
        spark, awkward_dir, [date.fromisoformat(day) for day in cutoffs[1:3]]
    )
    assert rows(actual) == expected
