"""Jobs that check a run's stored outputs: overlap report, dashboard, quality gate and audits."""

import logging

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtally import schemas
from airtally.errors import GateFailure, InputError
from airtally.jobs.layout import (
    AUDIT_FINDINGS,
    AUDIT_RESULTS,
    PROGRAM_DIMENSION,
    QUALITY_GATE,
    SCHEDULE_OVERLAPS,
    OutputPaths,
    reading_inputs,
)
from airtally.operators.audits import audit_results, audit_warehouse
from airtally.operators.gate import DEFAULT_THRESHOLDS, Thresholds, quality_gate
from airtally.operators.overlaps import schedule_overlaps
from airtally.operators.reports import dashboard_metrics
from airtally.operators.staging import stage_schedule
from airtally.sources import summaries
from airtally.sources.tables import empty_frame, write_parquet
from airtally.workspace import checkpoint

log = logging.getLogger(__name__)


def report_overlaps(schedule: DataFrame, outputs: OutputPaths) -> DataFrame:
    """Find overlaps in a raw schedule, overwrite the stored report and return it."""
    overlaps_df = schedule_overlaps(stage_schedule(schedule))
    return write_parquet(overlaps_df, outputs.parquet(SCHEDULE_OVERLAPS))


def read_enriched(spark: SparkSession, path: str) -> DataFrame:
    """Read the enriched events. If missing or unreadable, warn and return an empty DataFrame."""
    try:
        with reading_inputs():
            tenants_df = spark.read.schema(schemas.string_schema("tenant")).parquet(
                path
            )
            tenants_df.agg(F.count("tenant")).first()
            return spark.read.parquet(path)
    except (AnalysisException, InputError) as error:
        log.warning("cannot read enriched events at %s: %s", path, error)
        return empty_frame(spark, schemas.WAREHOUSE_ENRICHED_EVENTS)


def build_dashboard(
    spark: SparkSession, summary_dir: str, enriched_dir: str
) -> DataFrame:
    """Compute dashboard metrics. The summary is required; only the tenant panel needs events."""
    summary_df = checkpoint(summaries.read_summary(spark, summary_dir))
    if summary_df.isEmpty():
        corrupt_file = summaries.corrupt_files(
            summaries.read_summary_files(spark, summary_dir)
        ).first()
        reason = (
            f"{corrupt_file.file_name} is corrupt"
            if corrupt_file
            else "it holds no record"
        )
        raise InputError(f"cannot use the summary in {summary_dir}: {reason}")
    return dashboard_metrics(summary_df, read_enriched(spark, enriched_dir))


def run_quality_gate(
    spark: SparkSession,
    outputs: OutputPaths,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> None:
    """Check the stored summary, overlap report and program dimension, and write the results.

    If any check fails, raises `GateFailure` with the failed check names after writing.
    """
    checks_df = quality_gate(
        summaries.read_summary(spark, outputs.summary),
        spark.read.parquet(outputs.parquet(SCHEDULE_OVERLAPS)),
        spark.read.parquet(outputs.parquet(PROGRAM_DIMENSION)),
        thresholds,
    )
    record_gate_result(checks_df, outputs)


def record_gate_result(checks_df: DataFrame, outputs: OutputPaths) -> None:
    """Write the quality gate results, then raise `GateFailure` if any check failed."""
    results_df = write_parquet(checks_df, outputs.parquet(QUALITY_GATE))
    failed_checks = sorted(
        row.check_name for row in results_df.filter("NOT passed").collect()
    )
    if failed_checks:
        raise GateFailure(failed_checks)


def run_audit_suite(
    validated_df: DataFrame, facts_df: DataFrame, outputs: OutputPaths
) -> tuple[DataFrame, DataFrame]:
    """Audit the warehouse tables, then write and return the failing rows and per-test results."""
    findings_df = write_parquet(
        audit_warehouse(validated_df, facts_df), outputs.parquet(AUDIT_FINDINGS)
    )
    return findings_df, write_parquet(
        audit_results(findings_df), outputs.parquet(AUDIT_RESULTS)
    )
