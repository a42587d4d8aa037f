"""Command-line interface with one subcommand per scheduled or manually triggered job."""

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import SparkSession

from airtally.errors import JobError
from airtally.jobs import backfill, ingest, reporting
from airtally.jobs.corrections import CorrectedEvents
from airtally.jobs.daily import TASK_DATASETS, DailyRun
from airtally.jobs.deliveries import DeliveryRun
from airtally.jobs.layout import (
    DASHBOARD,
    ENRICHED_EVENTS,
    VALID_EVENTS,
    CsvDelivery,
    OutputPaths,
    require_non_empty,
)
from airtally.jobs.warehouse import Warehouse
from airtally.operators.gate import Thresholds
from airtally.plans import discover_queries
from airtally.policy import POLICIES
from airtally.session import build_session
from airtally.sources.csv_files import read_numbered_lines
from airtally.sources.tables import read_raw_parquet, write_parquet
from airtally.streaming import audience, events, programming

STREAMING_JOBS = {
    "ingestion": events.Ingestion,
    "deduplication": events.Deduplication,
    "late-events": events.LateEventRouting,
    "corrections": events.Corrections,
    "hourly-quality": audience.HourlyQuality,
    "trending": audience.TrendingPrograms,
    "sessions": audience.Sessionization,
    "dimension": programming.ProgramDimension,
    "conflicts": programming.ScheduleConflicts,
    "matching": programming.ScheduleMatching,
}

_OPTIONS = {
    "--data-dir": {"required": True, "help": "folder of the inputs"},
    "--output-dir": {"required": True, "help": "folder of the outputs"},
    "--csv-copies": {
        "action": "store_true",
        "help": "also write the event datasets as CSV",
    },
    "--multiline": {"action": "store_true", "help": "CSV values may hold line breaks"},
    "--policy": {
        "choices": POLICIES,
        "default": "standard",
        "help": "business rules to apply",
    },
    "--run-id": {"required": True, "help": "name of the run; give it again to resume"},
    "--stop-after": {"choices": TASK_DATASETS, "help": "last task to run"},
    "--severe-overlaps": {
        "type": int,
        "default": Thresholds.severe_overlaps,
        "help": "number of severe overlaps at which the gate fails",
    },
    "--days": {
        "nargs": "+",
        "required": True,
        "help": "days as yyyy-mm-dd, or 'undated'",
    },
    "--stored-events": {
        "action": "store_true",
        "help": "take the events from the output folder",
    },
    "--source": {
        "help": "catalog table to read instead of the database's imported one"
    },
    "--verdicts": {"help": "catalog table of checked plays, if not the database's own"},
    "--facts": {"help": "catalog table of facts, if not the database's own"},
    "--files": {"required": True, "help": "folder of re-sent event CSV files"},
    "--database": {
        "required": True,
        "help": "catalog database of the warehouse tables",
    },
    "--raw-prefix": {
        "default": "raw.",
        "help": "what precedes the raw tables' catalog names",
    },
    "--landing-dir": {
        "required": True,
        "help": "folder in which files land under <table>/",
    },
    "--every": {"help": "keep running at this interval, such as '1 minute'"},
    "--files-per-batch": {"type": int, "help": "most files to take into one batch"},
}

log = logging.getLogger(__name__)


def _ingest(spark: SparkSession, args: Namespace) -> None:
    """Validate and enrich a CSV delivery, and write its summary."""
    ingest.run_ingest(
        spark,
        args.data_dir,
        args.output_dir,
        csv_copies=args.csv_copies,
        policy=POLICIES[args.policy],
        multiline=args.multiline,
    )


def _run_daily(spark: SparkSession, args: Namespace) -> None:
    """Run or resume the full daily pipeline."""
    DailyRun(
        spark,
        CsvDelivery(args.data_dir, args.multiline),
        OutputPaths(args.output_dir),
        args.run_id,
        csv_copies=args.csv_copies,
        policy=POLICIES[args.policy],
        thresholds=Thresholds(severe_overlaps=args.severe_overlaps),
    ).run(args.stop_after)


def _run_delivery(spark: SparkSession, args: Namespace) -> None:
    """Load an incremental delivery into the versioned store and run the quality gate."""
    DeliveryRun(
        spark,
        CsvDelivery(args.data_dir, args.multiline),
        OutputPaths(args.output_dir),
        args.run_id,
        policy=POLICIES[args.policy],
        thresholds=Thresholds(severe_overlaps=args.severe_overlaps),
    ).run(args.stop_after)


def _run_quality_gate(spark: SparkSession, args: Namespace) -> None:
    """Check whether a run's stored outputs pass the quality gate for publishing."""
    thresholds = Thresholds(severe_overlaps=args.severe_overlaps)
    reporting.run_quality_gate(spark, OutputPaths(args.output_dir), thresholds)


def _run_dashboard(spark: SparkSession, args: Namespace) -> None:
    """Write and print the dashboard metrics for a run's outputs."""
    outputs = OutputPaths(args.output_dir)
    metrics = reporting.build_dashboard(
        spark, outputs.summary, outputs.parquet(ENRICHED_EVENTS)
    )
    write_parquet(metrics, outputs.parquet(DASHBOARD)).orderBy("panel", "place").show(
        100, False
    )


def _get_published_run(spark: SparkSession, args: Namespace) -> backfill.PublishedRun:
    static_dfs = CsvDelivery(args.data_dir, args.multiline).verify(
        spark, *ingest.INPUTS[1:]
    )
    require_non_empty(**dict(zip(ingest.INPUTS[1:], static_dfs)))
    return backfill.PublishedRun(
        OutputPaths(args.output_dir), *static_dfs, POLICIES[args.policy]
    )


def _rerun_days(spark: SparkSession, args: Namespace) -> None:
    """Backfill selected days in an existing output directory and refresh its summary."""
    days = {None if day == "undated" else date.fromisoformat(day) for day in args.days}
    events = None
    if not args.stored_events:
        (events,) = CsvDelivery(args.data_dir, args.multiline).verify(
            spark, "viewing_events"
        )
    _get_published_run(spark, args).rerun(days, events)


def _republish(spark: SparkSession, args: Namespace) -> None:
    """Apply correction files to an existing output directory, reprocessing only affected days."""
    _get_published_run(spark, args).correct(read_numbered_lines(spark, args.files))


def _apply_corrections(spark: SparkSession, args: Namespace) -> None:
    """Upsert correction files into the corrected events table, seeded from stored raw events."""
    corrected = CorrectedEvents(spark, args.output_dir)
    corrected.initialize(read_raw_parquet(spark, args.data_dir, "viewing_events"))
    corrected.apply(read_numbered_lines(spark, args.files))


def _build_facts(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the warehouse's fact and top-program tables from the raw catalog tables."""
    Warehouse(spark, args.database).build_facts(args.raw_prefix)


def _load_warehouse(spark: SparkSession, args: Namespace) -> None:
    """Load a run's valid and enriched events into the warehouse's keyed tables."""
    paths = map(OutputPaths(args.output_dir).parquet, (VALID_EVENTS, ENRICHED_EVENTS))
    Warehouse(spark, args.database).load(*map(spark.read.parquet, paths))


def _import_warehouse(spark: SparkSession, args: Namespace) -> None:
    """Import a CSV delivery as catalog tables and build the derived tables from them."""
    warehouse = Warehouse(spark, args.database)
    warehouse.import_delivery(CsvDelivery(args.data_dir, args.multiline))
    warehouse.build_from_imports()


def _rebuild_overlaps(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the warehouse's overlap report from a catalog table of raw slots."""
    Warehouse(spark, args.database).build_overlaps(args.source)


def _rebuild_dimension(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the warehouse's program dimension from a catalog table of raw snapshots."""
    Warehouse(spark, args.database).build_dimension(args.source)


def _run_audit(spark: SparkSession, args: Namespace) -> None:
    """Audit the validated plays and facts in the catalog and store the failing rows."""
    bounds = POLICIES[args.policy].version_bounds
    results = Warehouse(spark, args.database).audit(args.verdicts, args.facts, bounds)
    results.orderBy("test_name").show()
    failed = sorted(row.test_name for row in results.filter("NOT passed").collect())
    if failed:
        raise JobError(f"audits failed: {', '.join(failed)}")


def _run_stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job on the landing directory, resuming from its last checkpoint."""
    job_class = STREAMING_JOBS[args.job]
    static_dfs = (
        read_raw_parquet(spark, args.data_dir, table) for table in job_class.standing
    )
    job = job_class(spark, args.output_dir, *static_dfs)
    streams = job.read_landing(args.landing_dir, args.files_per_batch)
    job.start(*streams, every=args.every).awaitTermination()


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query over stored raw tables and write its result."""
    result = discover_queries()[args.name](spark, args.data_dir)
    write_parquet(result, OutputPaths(args.output_dir).parquet(args.name))


def _parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="airtally", description="TV viewing data jobs on Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def register(name: str, handler: Callable, *options: str) -> ArgumentParser:
        subparser = commands.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
        return subparser

    dir_opts = ("--data-dir", "--output-dir")
    ingest_opts = (*dir_opts, "--csv-copies", "--multiline", "--policy")
    register("ingest", _ingest, *ingest_opts)
    register(
        "daily",
        _run_daily,
        *ingest_opts,
        "--run-id",
        "--stop-after",
        "--severe-overlaps",
    )
    delivery_opts = (
        "--multiline",
        "--policy",
        "--run-id",
        "--stop-after",
        "--severe-overlaps",
    )
    register("deliver", _run_delivery, *dir_opts, *delivery_opts)
    register("gate", _run_quality_gate, "--output-dir", "--severe-overlaps")
    register("dashboard", _run_dashboard, "--output-dir")
    backfill_opts = (*dir_opts, "--multiline", "--policy")
    register("rerun-days", _rerun_days, *backfill_opts, "--days", "--stored-events")
    register("republish", _republish, *backfill_opts, "--files")
    register("correct", _apply_corrections, *dir_opts, "--files")
    register("build-facts", _build_facts, "--database", "--raw-prefix")
    register("load-warehouse", _load_warehouse, "--output-dir", "--database")
    register(
        "import-warehouse", _import_warehouse, "--data-dir", "--multiline", "--database"
    )
    register("overlaps", _rebuild_overlaps, "--database", "--source")
    register("dimension", _rebuild_dimension, "--database", "--source")
    register("audit", _run_audit, "--database", "--verdicts", "--facts", "--policy")
    stream_opts = ("--landing-dir", "--every", "--files-per-batch")
    register("stream", _run_stream, *dir_opts, *stream_opts).add_argument(
        "job", choices=STREAMING_JOBS
    )
    register("query", _query, *dir_opts).add_argument(
        "name",
        choices=sorted(discover_queries()),
        metavar="name",
        help="one of: %(choices)s",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. The exit status is 1 if the input is invalid or a check fails."""
    args = _parser().parse_args(argv)
    try:
        args.run(build_session(), args)
    except JobError as error:
        log.error("%s", error)
        return 1
    return 0
