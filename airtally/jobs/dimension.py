"""Full rebuilds and incremental loads of the SCD Type 2 program dimension."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtally.jobs.layout import PROGRAM_DIMENSION, OutputPaths
from airtally.operators import dimension
from airtally.operators.staging import stage_snapshots
from airtally.session import run_concurrently
from airtally.sources.tables import materialize, write_parquet
from airtally.sources.versioned import AppendLog, MergeTable
from airtally.workspace import store

STAGING_VIEW = "stg_program_snapshots"


def rebuild_dimension(
    snapshots: DataFrame, outputs: OutputPaths, compact: bool = True
) -> DataFrame:
    """Rebuild the dimension from raw snapshots, overwrite the stored copy and return it.

    If `compact` is true, create one version per change; otherwise, one per snapshot date.
    """
    staged = materialize(stage_snapshots(snapshots), STAGING_VIEW, "view")
    history = (
        dimension.build_change_history(staged)
        if compact
        else dimension.build_daily_history(staged)
    )
    return write_parquet(history, outputs.parquet(PROGRAM_DIMENSION))


class HighWaterMarkDimension:
    """A dimension with one version per snapshot date, loaded only past its high-water mark.

    This is the cheapest load, but it never updates existing rows: a program's superseded version
    stays open, and late-arriving snapshots are dropped. `RefreshedDimension` handles both cases.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        self.table = MergeTable(
            spark, f"{base_dir}/{PROGRAM_DIMENSION}", ["program_sk"]
        )

    def load(self, snapshots: DataFrame) -> None:
        """Build the table from raw snapshots, or merge in newer versions if it already exists."""
        staged = stage_snapshots(snapshots)
        if self.table.next_version() == 0:
            self.table.replace(dimension.build_daily_history(staged))
        else:
            self.table.merge(dimension.scd2_new_rows(staged, self.table.read()))


class RefreshedDimension:
    """An incrementally loaded compact dimension, equivalent to a rebuild from all its snapshots.

    Snapshots are retained because a late-arriving one can split, shift or remove a version.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.table = MergeTable(
            spark, f"{base_dir}/{PROGRAM_DIMENSION}", [dimension.KEY]
        )
        self.snapshots = AppendLog(spark, f"{base_dir}/snapshots")
        self.rejected = AppendLog(spark, f"{base_dir}/rejected_snapshots")

    def load(self, snapshots: DataFrame, version: int | None = None) -> None:
        """Load raw snapshots for any dates, rewriting only the programs that changed.

        The table is written last, so an interrupted load can be completed by rerunning it.
        """
        version = self.table.next_version() if version is None else version
        valid, rejected = dimension.split_usable_snapshots(snapshots)
        new_snapshots, _ = run_concurrently(
            self.spark,
            lambda: self.snapshots.append(valid, version),
            lambda: self.rejected.append(rejected, version),
        )
        existing = self.table.read(
            version, dimension.build_change_history(valid).schema
        )
        changes = store(
            dimension.find_earliest_changes(new_snapshots, existing), "changed-programs"
        )
        # Use a literal date so the filter is pushed down and the scan skips older snapshot files.
        earliest_change_date = changes.agg(F.min("changed_from")).first()[0]
        all_snapshots = self.snapshots.read(version + 1, valid.schema)
        recent = all_snapshots.filter(
            F.col("snapshot_date") >= F.lit(earliest_change_date)
        )
        self.table.merge(
            dimension.apply_snapshot_changes(existing, recent, changes), version
        )
