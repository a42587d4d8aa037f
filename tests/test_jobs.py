"""Tests for batch job outputs, failure handling and rerun behaviour."""

import json
from datetime import date
from pathlib import Path

import pytest

from airtally import LEGACY, GateFailure, InputError, cli, schemas
from airtally.jobs import daily, ingest, reporting, runs
from airtally.jobs.corrections import CorrectedEvents
from airtally.jobs.layout import CsvDelivery, OutputPaths
from airtally.jobs.warehouse import Warehouse
from airtally.operators import gate, matching
from airtally.plans import discover_queries
from tests.support import (
    DAY,
    EVENTS,
    HEADER,
    list_data_files,
    deliver,
    create_df,
    raw,
    rows,
)


def make_daily_run(spark, tmp_path, **overrides) -> daily.DailyRun:
    delivery = CsvDelivery(deliver(tmp_path / "in", **overrides))
    outputs = OutputPaths(str(tmp_path / "out"))
    return daily.DailyRun(spark, delivery, outputs, "monday", retry_delay_seconds=0)


def test_ingest_writes_all_datasets_and_is_idempotent(spark, tmp_path, capsys):
    events = [*EVENTS, {"event_id": "e3", "tenant": "dnk", "end_time": None}]
    data_dir = deliver(tmp_path / "in", viewing_events=events)
    output_dir = tmp_path / "out"
    dir_args = ["--data-dir", data_dir, "--output-dir", str(output_dir)]
    for _ in range(2):
        assert cli.main(["ingest", *dir_args, "--csv-copies"]) == 0
    for name, ids in {
        "valid": ["e1", "e2"],
        "invalid": ["e3"],
        "enriched": ["e1", "e2"],
    }.items():
        parquet_df = spark.read.parquet(str(output_dir / f"{name}_events.parquet"))
        csv_df = spark.read.csv(str(output_dir / f"{name}_events_csv"), header=True)
        assert (
            rows(parquet_df, "event_id")
            == rows(csv_df, "event_id")
            == [(event_id,) for event_id in ids]
        )
    summary = "".join(
        file.read_text()
        for file in list_data_files(output_dir / "validation_summary.json")
    )
    assert json.loads(summary) == {
        "total_events_processed": 3,
        "valid_events": 2,
        "invalid_events": 1,
        "top_3_programs_by_viewing_duration": [
            {"program_id": "p1", "total_viewing_minutes": 30.0},
            {"program_id": None, "total_viewing_minutes": 30.0},
        ],
    }
    assert cli.main(["dashboard", "--output-dir", str(output_dir)]) == 0
    assert "valid_percent" in capsys.readouterr().out


@pytest.mark.parametrize(
    "fault", ["missing", "empty", "swapped", "one swapped", "implausible"]
)
def test_ingest_rejects_invalid_input_before_writing(spark, tmp_path, fault):
    versions = {"empty": [], "implausible": [{"valid_to": "2999-01-01"}]}.get(
        fault, [{}]
    )
    data_dir = deliver(tmp_path / "in", program_metadata=versions)
    events_path = tmp_path / "in" / "viewing_events.csv"
    valid_csv = events_path.read_text()
    swapped_csv = valid_csv.replace("start_time,end_time", "end_time,start_time")
    parts = {
        "missing": [],
        "swapped": [swapped_csv],
        "one swapped": [valid_csv + "\n", swapped_csv],
    }
    events_path.unlink()
    for index, text in enumerate(parts.get(fault, [valid_csv])):
        events_path.mkdir(exist_ok=True)
        (events_path / f"part-{index}.csv").write_text(text)
    with pytest.raises(InputError):
        ingest.run_ingest(spark, data_dir, str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


# Synthetic malformed records: extra fields, truncated, and two with a newline in a quoted value.
MALFORMED_CSV_LINES = [
    f"e9,u1,p1,swe,catchup,{DAY} 20:00:00,{DAY} 20:30:00,tv,x,y",
    f"e9,u1,p1,swe,catchup,{DAY} 20:00:00,2025-03-11",
    f'e9,u1,p1,swe,catchup,{DAY} 20:00:00,{DAY} 20:30:00,"t\nv"',
    f'e9,u1,p1,swe,catchup,{DAY} 20:00:00,{DAY} 20:30:00,"t\na,b,c,d,e,f,g,v"',
]


@pytest.mark.parametrize("record", MALFORMED_CSV_LINES)
@pytest.mark.parametrize("multiline", [False, True])
def test_csv_record_is_fully_parsed_or_rejected(spark, tmp_path, record, multiline):
    data_dir = deliver(tmp_path / "in")
    for file in (tmp_path / "in").iterdir():
        file.write_text(
            file.read_text() + (record if file.stem == "viewing_events" else "")
        )
    if multiline and '"' in record:
        (events,) = CsvDelivery(data_dir, multiline).verify(spark, "viewing_events")
        assert rows(events, "event_id") == [("e1",), ("e2",), ("e9",)]
    else:
        with pytest.raises(InputError, match="viewing_events"):
            ingest.run_ingest(
                spark, data_dir, str(tmp_path / "out"), multiline=multiline
            )
        assert not (tmp_path / "out").exists()


def test_legacy_policy_rejects_metadata_with_only_open_ended_versions(spark, tmp_path):
    with pytest.raises(InputError, match="plausible"):
        ingest.run_ingest(
            spark, deliver(tmp_path / "in"), str(tmp_path / "out"), policy=LEGACY
        )


@pytest.mark.parametrize("fault", ["empty", "last header"])
def test_invalid_snapshots_fail_daily_run_before_any_task(
    spark, tmp_path, monkeypatch, fault
):
    monkeypatch.setattr(runs, "sleep", lambda _: pytest.fail("the task was retried"))
    run = make_daily_run(
        spark, tmp_path, program_snapshots=[] if fault == "empty" else [{}]
    )
    if fault == "last header":
        snapshots_path = tmp_path / "in" / "program_snapshots.csv"
        valid_csv = snapshots_path.read_text()
        snapshots_path.unlink()
        snapshots_path.mkdir()
        swapped_csv = valid_csv.replace("program_title,genre", "genre,program_title")
        for index, text in enumerate([valid_csv + "\n"] * 11 + [swapped_csv]):
            (snapshots_path / f"part-{index:02}.csv").write_text(text)
    with pytest.raises(InputError, match="program_snapshots"):
        run.run()
    assert [entry.name for entry in (tmp_path / "out").iterdir()] == ["_runs"]


def test_daily_run_resumes_without_rerunning_completed_tasks(spark, tmp_path):
    make_daily_run(spark, tmp_path).run(stop_after="overlaps")
    initial_files = list_data_files(tmp_path / "out")
    assert not (tmp_path / "out" / "dim_program_metadata.parquet").exists()
    dir_args = [
        "--data-dir",
        str(tmp_path / "in"),
        "--output-dir",
        str(tmp_path / "out"),
    ]
    assert cli.main(["daily", *dir_args, "--run-id", "monday"]) == 0
    assert initial_files < list_data_files(tmp_path / "out")
    assert (
        rows(make_daily_run(spark, tmp_path).manifest(), "run_status")
        == [("SUCCEEDED",)] * 7
    )


def test_failing_task_aborts_run_after_three_attempts(spark, tmp_path, monkeypatch):
    attempts = []

    def flaky_ingest(*_):
        attempts.append(1)
        if len(attempts) <= 4:
            raise OSError("storage is away")

    monkeypatch.setattr(daily, "ingest", flaky_ingest)
    run = make_daily_run(spark, tmp_path)
    with pytest.raises(OSError):
        run.run()
    assert len(attempts) == 3
    assert rows(run.alerts(), "task", "message") == [("ingest", "storage is away")]
    assert not (tmp_path / "out" / "schedule_overlaps.parquet").exists()
    run.run(stop_after="ingest")
    assert (len(attempts), run.alerts().count()) == (5, 1)


def test_input_error_is_not_retried(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(runs, "sleep", lambda _: pytest.fail("the task was retried"))
    with pytest.raises(InputError, match="broadcast_schedule"):
        make_daily_run(spark, tmp_path, broadcast_schedule=[]).run()


def test_quality_gate_failure_preserves_outputs_and_reports_failed_checks(
    spark, tmp_path
):
    run = make_daily_run(
        spark, tmp_path, broadcast_schedule=[{}, {"schedule_id": "s2"}]
    )
    with pytest.raises(GateFailure, match="severe_overlaps"):
        run.run()
    assert rows(run.alerts(), "task", "failed_checks") == [
        ("gate", ["severe_overlaps"])
    ]
    assert rows(run.manifest(), "run_status") == [("FAILED",)] * 7

    lenient_args = [
        "gate",
        "--output-dir",
        run.outputs.folder,
        "--severe-overlaps",
        "2",
    ]
    assert cli.main(lenient_args) == 0
    for file in list_data_files(Path(run.outputs.summary)):
        file.unlink()
    assert cli.main(lenient_args) == 1


@pytest.mark.parametrize(
    ("counts", "passed"),
    [([(100, 5)], True), ([(100, 6)], False), ([(0, 0)], False), ([], False)],
)
def test_invalid_ratio_threshold_is_inclusive(spark, counts, passed):
    summary = create_df(
        spark, "total_events_processed long, invalid_events long", counts
    )
    assert rows(gate.gate_invalid_ratio(summary), "passed") == [(passed,)]


def test_dashboard_requires_summary_but_not_events(spark, tmp_path):
    missing_path = str(tmp_path / "nowhere")
    with pytest.raises(InputError, match="no record"):
        reporting.build_dashboard(spark, missing_path, missing_path)
    (tmp_path / "part-0.json").write_text(
        '{"total_events_processed": 4, "valid_events": 3}'
    )
    metrics = reporting.build_dashboard(spark, str(tmp_path), missing_path)
    assert [value for _, _, _, value in rows(metrics)] == [4, 3, 0, 3, 75]
    (tmp_path / "nowhere").mkdir()
    assert rows(reporting.build_dashboard(spark, str(tmp_path), missing_path)) == rows(
        metrics
    )
    # Simulate truncated files.
    (tmp_path / "nowhere" / "part-0.parquet").write_text("PAR1")
    assert rows(reporting.build_dashboard(spark, str(tmp_path), missing_path)) == rows(
        metrics
    )
    (tmp_path / "part-1.json").write_text('{"valid_events": ')
    with pytest.raises(InputError, match="part-1.json"):
        reporting.build_dashboard(spark, str(tmp_path), missing_path)


def test_warehouse_quarantines_primary_key_violations(spark, tmp_path):
    overrides = [
        {},
        {},
        {"event_id": None},
        {"event_id": "e2"},
        {"event_id": "e2", "user_id": "u2"},
    ]
    events = raw(spark, "viewing_events", *overrides)
    valid = ingest.validate(events, raw(spark, "broadcast_schedule"))
    enriched = ingest.enrich(valid, raw(spark, "program_metadata", {}))
    warehouse = Warehouse(spark, "keyed_tables", str(tmp_path))
    for _ in range(2):
        warehouse.load(valid, enriched)
    for name in ("valid_events", "enriched_events"):
        assert rows(warehouse.table(name), "event_id") == [("e1",)]
        assert rows(warehouse.table(f"rejected_{name}"), "event_id", "broken_rule") == [
            (None, "NULL_KEY"),
            ("e2", "REPEATED_KEY"),
            ("e2", "REPEATED_KEY"),
        ]
    assert warehouse.table("valid_events").schema == schemas.WAREHOUSE_VALID_EVENTS
    assert (
        warehouse.table("enriched_events").schema == schemas.WAREHOUSE_ENRICHED_EVENTS
    )


def test_corrections_are_upserted_and_invalid_lines_quarantined(spark, tmp_path):
    existing_events = raw(spark, "viewing_events", {}, {"event_id": "e2"})
    existing_events.write.parquet(str(tmp_path / "viewing_events.parquet"))
    (tmp_path / "resent").mkdir()
    # Synthetic files: the last two lines of a.csv and the header of b.csv are invalid.
    lines = [HEADER, "e1,u7,,,,,,", "e3,u8,,,,,,", ",u9,,,,,,", '"e2']
    (tmp_path / "resent" / "a.csv").write_text("\n".join(lines))
    (tmp_path / "resent" / "b.csv").write_text("user_id,event_id\ne2,u0,,,,,,\n")
    dir_args = ["--data-dir", str(tmp_path), "--output-dir", str(tmp_path / "out")]
    for _ in range(2):
        assert (
            cli.main(["correct", *dir_args, "--files", str(tmp_path / "resent")]) == 0
        )
    events = CorrectedEvents(spark, str(tmp_path / "out"))
    assert rows(events.table.read(), "event_id", "user_id", "tenant") == [
        ("e1", "u7", None),
        ("e2", "u1", "swe"),
        ("e3", "u8", None),
    ]
    assert rows(
        events.rejected.read(before=2), "file_name", "line_no", "line_text", "status"
    ) == [
        ("a.csv", 4, ",u9,,,,,,", "NO_EVENT_ID"),
        ("a.csv", 5, '"e2', "MALFORMED"),
        ("b.csv", 2, "e2,u0,,,,,,", "BAD_HEADER"),
    ]


def test_warehouse_commands_populate_catalog_database(spark, tmp_path):
    spark.sql("CREATE DATABASE raw")
    for table in ingest.INPUTS:
        raw(spark, table, {}).write.saveAsTable(f"raw.{table}")
    outputs = ingest.run_ingest(spark, deliver(tmp_path / "in"), str(tmp_path / "out"))
    assert cli.main(["build-facts", "--database", "marts"]) == 0
    assert (
        cli.main(
            ["load-warehouse", "--database", "marts", "--output-dir", outputs.folder]
        )
        == 0
    )
    assert rows(spark.table("marts.agg_top_programs")) == [(1, "p1", 30.0)]
    assert rows(spark.table("marts.enriched_events"), "schedule_matched") == [
        (False,),
        (True,),
    ]


def test_queries_run_from_cli(spark, tmp_path, awkward_dir):
    dir_args = ["--data-dir", awkward_dir, "--output-dir", str(tmp_path)]
    assert cli.main(["query", "top_programs", *dir_args]) == 0
    assert spark.read.parquet(str(tmp_path / "top_programs.parquet")).count() == 3


def test_newly_imported_tables_pass_audit_command(spark, tmp_path):
    overrides = {
        "program_metadata": [{"valid_to": DAY}],
        "broadcast_schedule": [{}, {}, {"schedule_id": "s2"}, {"schedule_id": None}],
    }
    data_dir = deliver(tmp_path / "in", **overrides)
    assert (
        cli.main(["import-warehouse", "--database", "dw", "--data-dir", data_dir]) == 0
    )
    assert rows(spark.table("dw.rejected_broadcast_schedule"), "broken_rule") == [
        ("NULL_KEY",)
    ]
    assert cli.main(["audit", "--database", "dw"]) == 0
    assert cli.main(["audit", "--database", "dw", "--policy", "warehouse"]) == 1
    assert rows(spark.table("dw.audit_findings")) == [("TEST_5_FAIL", "e1", None, None)]

    for command, source in (
        ("overlaps", "broadcast_schedule"),
        ("dimension", "program_snapshots"),
    ):
        assert (
            cli.main([command, "--database", "other", "--source", f"dw.{source}"]) == 0
        )
    assert rows(spark.table("other.schedule_overlaps"), "overlap_minutes") == [(60.0,)]
    assert rows(spark.table("other.dim_program_metadata"), "is_current") == [(True,)]


def test_queries_do_not_leak_databases_or_conflicting_views(spark, awkward_dir):
    databases = spark.catalog.listDatabases()
    staged = rows(discover_queries()["stage_viewing_events"](spark, awkward_dir))
    assert discover_queries()["warehouse_top_programs"](spark, awkward_dir).count() == 3
    assert rows(spark.table("stg_viewing_events")) == staged
    assert spark.catalog.listDatabases() == databases


def test_matching_and_grouping_inputs_omit_timestamp_strings_and_validation_reasons(
    spark, monkeypatch
):
    captured_inputs = []

    def spy_on(transform):
        return lambda events, *args: captured_inputs.append(events) or transform(
            events, *args
        )

    monkeypatch.setattr(
        matching, "flag_schedule_match", spy_on(matching.flag_schedule_match)
    )
    monkeypatch.setattr(ingest, "in_day_lots", spy_on(ingest.in_day_lots))
    with ingest.event_datasets(
        *(raw(spark, table, {}) for table in ingest.INPUTS)
    ) as datasets:
        valid = rows(datasets["valid_events"], "start_time", "is_valid")
    assert valid == [(f"{DAY} 20:00:00", True)]
    assert [rows(events, "start_time", "end_time") for events in captured_inputs] == [
        [(None, None)]
    ] * 2
    assert not any("validation_reasons" in events.columns for events in captured_inputs)
