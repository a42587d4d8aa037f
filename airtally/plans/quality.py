"""Data quality queries: summaries, dashboard metrics, the quality gate and source checks."""

import logging

from pyspark.sql import DataFrame, SparkSession

from airtally.analytics import quality
from airtally.errors import GateFailure
from airtally.jobs import reporting
from airtally.jobs.dimension import rebuild_dimension
from airtally.jobs.ingest import enrich
from airtally.jobs.layout import ENRICHED_EVENTS, QUALITY_GATE, OutputPaths
from airtally.operators import reports
from airtally.operators.gate import Thresholds
from airtally.plans.datasets import EVENT_COLUMNS, Datasets
from airtally.session import cached, run_concurrently
from airtally.sources import summaries
from airtally.sources.tables import write_parquet
from airtally.workspace import new_scratch_dir, store

log = logging.getLogger(__name__)


def _write_summary(datasets: Datasets, outputs: OutputPaths) -> None:
    totals_df = store(
        reports.daily_program_totals(datasets.validated()), "daily-totals"
    )
    summaries.write_summary(
        reports.summary_from_totals(totals_df, datasets.programs()), outputs.summary
    )


def _read_source_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    datasets = Datasets(spark, data_dir)
    return {table: datasets.raw(table) for table in quality.SOURCE_KEYS}


def top_programs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three programs by valid viewing minutes."""
    return reports.top_programs(Datasets(spark, data_dir).enriched())


def validation_summary_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the JSON summary, then read it back with one row per top program."""
    outputs = OutputPaths(new_scratch_dir(spark, "summary"))
    _write_summary(Datasets(spark, data_dir), outputs)
    return reports.explode_top_programs(
        summaries.read_summary(spark, outputs.summary), keep_empty=True
    )


def quality_dashboard_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the summary and enriched events, then compute the dashboard metrics from them."""
    datasets = Datasets(spark, data_dir)
    outputs = OutputPaths(new_scratch_dir(spark, "dashboard"))
    enriched_dir = outputs.parquet(ENRICHED_EVENTS)
    with cached(
        datasets.validated().select(*EVENT_COLUMNS, "is_valid")
    ) as validated_df:
        enriched_df = write_parquet(
            enrich(validated_df, datasets.raw("program_metadata")), enriched_dir
        )
        summaries.write_summary(
            reports.validation_summary(validated_df, enriched_df), outputs.summary
        )
    return reporting.build_dashboard(spark, outputs.summary, enriched_dir)


def quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the summary, overlap report and dimension, and return the three gate check results."""
    datasets = Datasets(spark, data_dir)
    outputs = OutputPaths(new_scratch_dir(spark, "gate"))
    run_concurrently(
        spark,
        lambda: _write_summary(datasets, outputs),
        lambda: reporting.report_overlaps(datasets.raw("broadcast_schedule"), outputs),
        lambda: rebuild_dimension(datasets.raw("program_snapshots"), outputs),
    )
    try:
        reporting.run_quality_gate(spark, outputs)
    except GateFailure as exc:
        log.warning("%s", exc)
    return spark.read.parquet(outputs.parquet(QUALITY_GATE))


def read_summary_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each past run's status, counts, KPIs and gate result. Record corrupt files separately."""
    summary_files_df = Datasets(spark, data_dir).raw("summary_files")
    write_parquet(
        summaries.corrupt_files(summary_files_df),
        new_scratch_dir(spark, "corrupt_files"),
    )
    runs_df = reports.quality_kpis(
        summaries.merge_summaries(summary_files_df).drop(reports.TOP_PROGRAMS_COLUMN)
    )
    gate_passed = (reports.invalid_ratio() <= Thresholds.invalid_ratio).eqNullSafe(True)
    return runs_df.withColumn("gate_passed", gate_passed)


def corrupt_summary_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find summary files from past runs that contain anything other than JSON objects."""
    return summaries.corrupt_files(Datasets(spark, data_dir).raw("summary_files"))


def summary_top_programs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top programs of each past run, labeled for charting."""
    runs_df = summaries.merge_summaries(Datasets(spark, data_dir).raw("summary_files"))
    top_programs_df = reports.top_programs_table(runs_df)
    return top_programs_df.select(
        "run_id", "top_rank", "program_label", "total_viewing_minutes"
    )


def audit_source_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find null and duplicate keys in the raw tables."""
    return quality.find_key_violations(_read_source_tables(spark, data_dir))


def source_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every string column in the raw tables."""
    return quality.profile_columns(_read_source_tables(spark, data_dir))


def daily_quality_by_tenant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize validation failures per day, tenant and reason."""
    return quality.summarize_daily_quality(Datasets(spark, data_dir).validated())


def orphan_linear_diagnosis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each unmatched linear event with the nearest broadcast slot for its program."""
    datasets = Datasets(spark, data_dir)
    return quality.diagnose_orphans(datasets.validated(), datasets.schedule())


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile event arrival lag in days for each tenant."""
    return quality.compute_arrival_lags(Datasets(spark, data_dir).events())
