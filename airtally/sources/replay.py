"""Replay stored raw tables as input deliveries for the jobs.

This is how history is backfilled: the rows are unchanged, and the same batch and streaming jobs
run on them as on live deliveries.
"""

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airtally import schemas
from airtally.session import run_concurrently
from airtally.sources import files
from airtally.sources.csv_files import write_csv
from airtally.sources.tables import read_raw_parquet
from airtally.workspace import new_scratch_dir

# Each delivered file is read by a single task, so limit rows per file to keep all cores busy.
_FILE_ROWS = 250_000


def deliver_as_csv(
    spark: SparkSession, data_dir: str, *names: str, loads: Column | None = None
) -> str:
    """Export stored tables as gzipped CSV under `<name>.csv` in a new directory and return its path.

    `loads` is a filter on `load_date`, applied only to tables that have that column.
    """
    delivery_dir = new_scratch_dir(spark, "delivery")

    def export_table(name: str) -> None:
        df = read_raw_parquet(spark, data_dir, name)
        if loads is not None and "load_date" in df.columns:
            df = df.filter(loads)
        df = df.select(*schemas.DELIVERED_SCHEMAS[name].names)
        write_csv(
            df,
            f"{delivery_dir}/{name}.csv",
            compression="gzip",
            maxRecordsPerFile=_FILE_ROWS,
        )

    run_concurrently(spark, *(partial(export_table, name) for name in names))
    return delivery_dir


def assign_delivery_by_load_date(df: DataFrame, num_deliveries: int) -> Column:
    """Assign rows to similarly sized deliveries in `load_date` order, without splitting a load."""
    percentiles = [i / num_deliveries for i in range(1, num_deliveries + 1)]
    cutoff_dates = (
        df.agg(F.percentile_approx("load_date", percentiles, 100)).first()[0] or []
    )
    return sum(
        ((F.col("load_date") > cutoff).cast("int") for cutoff in cutoff_dates[:-1]),
        F.lit(0),
    )


def assign_delivery_by_file(num_deliveries: int) -> Column:
    """Assign lines to deliveries by file name hash, so files arrive whole in arbitrary order."""
    return F.pmod(F.xxhash64("file_name"), num_deliveries)


class LandingZone:
    """A landing directory that receives rows under `<path>/<table>/`, one delivery at a time.

    `delivery_number` takes a table's DataFrame and returns a column with each row's delivery number.
    """

    def __init__(
        self,
        spark: SparkSession,
        tables: Mapping[str, DataFrame],
        delivery_number: Callable[[DataFrame], Column],
    ):
        self._spark = spark
        self.path = new_scratch_dir(spark, "landing")
        self._waiting = {
            table: self._split(df, delivery_number(df)) for table, df in tables.items()
        }
        for table in tables:
            files.make_dirs(spark, f"{self.path}/{table}")

    def deliver_next(self) -> bool:
        """Move each table's next delivery into the landing zone. Return False if none were pending."""
        next_deliveries = {
            table: dirs.pop(0) for table, dirs in self._waiting.items() if dirs
        }
        for table, delivery_dir in next_deliveries.items():
            files.move(
                self._spark,
                delivery_dir,
                f"{self.path}/{table}/{delivery_dir.rpartition('=')[2]}",
            )
        return bool(next_deliveries)

    def _split(self, df: DataFrame, delivery_column: Column) -> list[str]:
        """Write one staging directory per delivery. An empty table produces one empty delivery.

        Each delivery is written separately because a partitioned write would sort each task's rows.
        """
        staging_dir = new_scratch_dir(self._spark, "waiting")
        delivery_numbers = [
            number for (number,) in df.select(delivery_column).distinct().collect()
        ] or [0]
        delivery_dirs = []
        for index, number in enumerate(
            sorted(delivery_numbers, key=lambda number: (number is None, number))
        ):
            delivery_dirs.append(f"{staging_dir}/delivery={index:06d}")
            writer = files.zstd_parquet_writer(
                df.filter(delivery_column.eqNullSafe(number))
            )
            writer.option("maxRecordsPerFile", _FILE_ROWS).parquet(delivery_dirs[-1])
        return delivery_dirs
