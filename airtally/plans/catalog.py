"""Queries for program dimension loads, metadata lookups and catalog consistency checks."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtally.analytics import catalog
from airtally.jobs.dimension import (
    HighWaterMarkDimension,
    RefreshedDimension,
    rebuild_dimension,
)
from airtally.jobs.layout import OutputPaths
from airtally.operators import dimension
from airtally.plans.datasets import Datasets, cast_to_string
from airtally.workspace import new_scratch_dir, store

VALIDITY_COLUMNS = ("valid_from", "valid_to")
FIRST_LOAD_DATE = date(2025, 3, 15)


def _rebuild_program_dimension(
    spark: SparkSession, data_dir: str, compact: bool
) -> DataFrame:
    snapshots_df = Datasets(spark, data_dir).raw("program_snapshots")
    outputs = OutputPaths(new_scratch_dir(spark, "dimension"))
    return cast_to_string(
        rebuild_dimension(snapshots_df, outputs, compact), *VALIDITY_COLUMNS
    )


def program_dimension_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write the daily dimension, with one version per program and snapshot date."""
    return _rebuild_program_dimension(spark, data_dir, compact=False)


def program_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write the compact SCD Type 2 dimension, versioned only when attributes change."""
    return _rebuild_program_dimension(spark, data_dir, compact=True)


def program_dimension_incremental_load(
    spark: SparkSession, data_dir: str, first_load_date: date = FIRST_LOAD_DATE
) -> DataFrame:
    """Load the daily dimension as of `first_load_date`, then merge rows past its high-water mark."""
    snapshots_df = Datasets(spark, data_dir).raw("program_snapshots")
    program_dim = HighWaterMarkDimension(spark, new_scratch_dir(spark, "dimension"))
    program_dim.load(snapshots_df.filter(F.col("load_date") <= first_load_date))
    high_water_mark = dimension.high_water_mark(program_dim.table.read()).scalar()
    program_dim.load(snapshots_df)
    merged_df = program_dim.table.read().drop("row_hash")
    return cast_to_string(
        merged_df.withColumn("from_delta", F.col("valid_from") > high_water_mark),
        *VALIDITY_COLUMNS
    )


def program_dimension_refresh(
    spark: SparkSession, data_dir: str, first_load_date: date = FIRST_LOAD_DATE
) -> DataFrame:
    """Load the compact dimension as of `first_load_date`, refresh it, and report row outcomes."""
    snapshots_df = Datasets(spark, data_dir).raw("program_snapshots")
    program_dim = RefreshedDimension(spark, new_scratch_dir(spark, "dimension"))
    program_dim.load(snapshots_df.filter(F.col("load_date") <= first_load_date))
    before_df = program_dim.table.read()
    program_dim.load(snapshots_df.filter(F.col("load_date") > first_load_date))
    refreshed_df = program_dim.table.read(schema=before_df.schema)
    return cast_to_string(
        dimension.with_refresh_outcome(refreshed_df, before_df), *VALIDITY_COLUMNS
    )


def current_program_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each program's current title, genre and duration."""
    return dimension.current_metadata(Datasets(spark, data_dir).dimension())


def program_metadata_as_of(
    spark: SparkSession, data_dir: str, as_of_date: date = date(2025, 1, 15)
) -> DataFrame:
    """Return each program's title, genre and duration as of a date, flagged if still current."""
    return dimension.metadata_as_of(Datasets(spark, data_dir).dimension(), as_of_date)


def metadata_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find content whose events match no program version, with the reason for each gap."""
    datasets = Datasets(spark, data_dir)
    return catalog.find_coverage_gaps(datasets.enriched(), datasets.programs())


def program_version_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find date ranges in which a program has no version or overlapping versions."""
    conflicts_df = catalog.find_version_conflicts(Datasets(spark, data_dir).programs())
    return cast_to_string(conflicts_df, "from_day", "to_day")


def metadata_snapshot_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect drift between the versioned program metadata and the catalog snapshots."""
    datasets = Datasets(spark, data_dir)
    return cast_to_string(
        catalog.detect_snapshot_drift(datasets.dimension(), datasets.programs()),
        "from_day",
        "to_day",
    )


def restate_facts_after_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find events whose program attributes were restated by late-arriving snapshots."""
    datasets = Datasets(spark, data_dir)
    plays_df = datasets.valid().select(
        "event_id", "content_id", "start_time_ts", "load_date"
    )
    return catalog.find_restated_events(store(plays_df, "plays"), datasets.snapshots())
