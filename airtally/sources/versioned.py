"""Versioned Parquet datasets for incremental and streaming loads.

Plain Parquet has neither transactions nor `MERGE`. Each version is written to its own directory and
is committed once Spark writes its `_SUCCESS` marker. An interrupted write therefore leaves the
previous state readable, and rewriting a version, as a restarted stream does, is idempotent. A
dataset supports one writer at a time. Superseded versions are retained for active readers.

A dataset with a `span` is partitioned by day. Given `days`, a read scans only the matching
partitions and the null partition, so its cost does not grow with the history.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from airtally import schemas
from airtally.errors import InputError
from airtally.operators.joins import skew_safe_join
from airtally.operators.merge import upsert
from airtally.sources import files
from airtally.sources.days import DayFilter, IntervalColumns
from airtally.sources.tables import NULL_PARTITION, empty_frame


class _Version(NamedTuple):
    number: int
    kind: str
    folder: str


class _VersionedDataset:
    def __init__(
        self, spark: SparkSession, path: str, span: IntervalColumns | None = None
    ):
        self.spark = spark
        self.path = path
        self.span = span

    def next_version(self) -> int:
        """Return the latest committed version number plus one, or 0 if there is none."""
        return max((version.number for version in self._versions()), default=-1) + 1

    def _versions(self, before: int | None = None) -> list[_Version]:
        versions = []
        for marker in files.matching(self.spark, f"{self.path}/[0-9]*-*/_SUCCESS"):
            version_dir = marker.removesuffix("/_SUCCESS")
            number, kind = version_dir.rpartition("/")[2].split("-")
            versions.append(_Version(int(number), kind, version_dir))
        return [
            version for version in versions if before is None or version.number < before
        ]

    def _write(self, df: DataFrame, kind: str, version: int) -> DataFrame:
        version_dir = f"{self.path}/{version:010d}-{kind}"
        writer = files.zstd_parquet_writer(df)
        if self.span:
            with_day_df = df.withColumn("_day", self.span.filing_day())
            writer = files.zstd_parquet_writer(
                with_day_df.hint("rebalance", "_day")
            ).partitionBy("_day")
        writer = writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)
        writer.mode("overwrite").option("partitionOverwriteMode", "static").parquet(
            version_dir
        )
        return self._read([_Version(version, kind, version_dir)], df.schema)

    def _folders(self, version: _Version, days: DayFilter | None) -> list[str]:
        if not self.span:
            return [version.folder]
        partition_dirs = files.matching(self.spark, f"{version.folder}/_day=*")
        partitions = ((path, path.rpartition("=")[2]) for path in partition_dirs)
        return [
            path
            for path, day in partitions
            if days is None or day == NULL_PARTITION or days(int(day))
        ]

    def _read(
        self,
        versions: Sequence[_Version],
        schema: StructType | None,
        days: DayFilter | None = None,
    ) -> DataFrame:
        paths = [path for version in versions for path in self._folders(version, days)]
        if paths:
            reader = (
                self.spark.read if schema is None else self.spark.read.schema(schema)
            )
            return reader.parquet(*paths)
        if schema is None:
            raise InputError(f"nothing has been written to {self.path}")
        return empty_frame(self.spark, schema)


class AppendLog(_VersionedDataset):
    """An append-only dataset in which each version adds rows."""

    def folder(self, version: int) -> str:
        """Return the directory that stores a version's rows."""
        return f"{self.path}/{version:010d}-rows"

    def append(self, df: DataFrame, version: int) -> DataFrame:
        """Write a version's rows, overwriting any previous attempt, and return the stored rows."""
        return self._write(df, "rows", version)

    def read(
        self,
        before: int | None = None,
        schema: StructType | None = None,
        days: DayFilter | None = None,
    ) -> DataFrame:
        """Read all versions, or those earlier than `before`. Requires `schema` if no data is found."""
        return self._read(self._versions(before), schema, days)


class MergeTable(_VersionedDataset):
    """A merge-on-read table in which each version replaces all rows for the keys it contains.

    A merge writes only its changes, and readers apply them to the latest full snapshot. After
    `max_changes` merges, the next one compacts the table into a new snapshot to keep reads cheap.
    Writing an already committed version is a no-op.

    With a `span`, a key's start must not change and its end must never decrease. This ensures that
    a partition-pruned read that includes a row also includes any change that supersedes it.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        max_changes: int = 16,
        span: IntervalColumns | None = None,
    ):
        super().__init__(spark, path, span)
        self.key = list(key)
        self.max_changes = max_changes

    def replace(self, df: DataFrame, version: int | None = None) -> None:
        """Replace the table's contents with `df` by writing a full snapshot."""
        self._commit(df, "full", self.next_version() if version is None else version)

    def merge(
        self,
        df: DataFrame,
        version: int | None = None,
        removed: DataFrame | None = None,
    ) -> None:
        """Upsert `df`, and delete the keys in `removed` that are not in `df`."""
        version = self.next_version() if version is None else version
        active_versions = self._since_full_copy(version)
        if not active_versions:
            self.replace(df, version)
            return
        changes_df = df.withColumn("_removed", F.lit(False))
        if removed is not None:
            tombstone_columns = dict.fromkeys((*self.key, *(self.span or ())))
            tombstones_df = removed.select(
                *tombstone_columns, F.lit(True).alias("_removed")
            )
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        if len(active_versions) > self.max_changes:
            self.replace(
                self._apply(self.read(version, df.schema), changes_df), version
            )
        else:
            self._commit(
                changes_df.selectExpr("*", f"{version}L AS _version"),
                "changes",
                version,
            )

    def read(
        self,
        before: int | None = None,
        schema: StructType | None = None,
        days: DayFilter | None = None,
    ) -> DataFrame:
        """Read the latest state, or the state `before` a version. Requires `schema` if no data is found."""
        active_versions = self._since_full_copy(before)
        base_df = self._read(active_versions[:1], schema, days)
        if len(active_versions) <= 1:
            return base_df
        change_schema = schemas.layout(
            base_df.schema, _removed=schemas.BOOLEAN, _version=schemas.LONG
        )
        changes_df = self._read(active_versions[1:], change_schema, days)
        if len(active_versions) > 2:
            latest_df = changes_df.groupBy(*self.key).agg(
                F.max("_version").alias("_version")
            )
            changes_df = skew_safe_join(
                changes_df, latest_df, latest_df.columns, "semi", nulls_match=True
            )
        return self._apply(base_df, changes_df.drop("_version"))

    def _commit(self, df: DataFrame, kind: str, version: int) -> None:
        if version >= self.next_version():
            self._write(df, kind, version)

    def _since_full_copy(self, before: int | None) -> list[_Version]:
        versions = self._versions(before)
        snapshot_indices = [
            index for index, version in enumerate(versions) if version.kind == "full"
        ]
        return versions[max(snapshot_indices, default=0) :]

    def _apply(self, base_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        merged_df = upsert(
            base_df.withColumn("_removed", F.lit(False)), changes_df, self.key
        )
        return merged_df.filter("NOT _removed").drop("_removed")
