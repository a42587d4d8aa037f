"""Input and output locations for the daily jobs."""

import re
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from airtally import schemas
from airtally.errors import InputError
from airtally.session import run_concurrently
from airtally.sources.csv_files import read_csv, require_whole_lines
from airtally.sources.tables import check_inputs

VALID_EVENTS = "valid_events"
INVALID_EVENTS = "invalid_events"
ENRICHED_EVENTS = "enriched_events"
VALIDATION_SUMMARY = "validation_summary"
SCHEDULE_OVERLAPS = "schedule_overlaps"
PROGRAM_DIMENSION = "dim_program_metadata"
QUALITY_GATE = "quality_gate"
DASHBOARD = "dashboard"
AUDIT_FINDINGS = "audit_findings"
AUDIT_RESULTS = "audit_results"

EVENT_DATASETS = (VALID_EVENTS, INVALID_EVENTS, ENRICHED_EVENTS)


@dataclass(frozen=True)
class CsvDelivery:
    """An input directory with one `<table>.csv` file or subdirectory per raw table.

    See `read_csv` for `multiline`.
    """

    folder: str
    multiline: bool = False

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        """Read a raw table using its declared schema of string columns."""
        path = f"{self.folder}/{table}.csv"
        return read_csv(spark, path, schemas.DELIVERED_SCHEMAS[table], self.multiline)

    def verify(self, spark: SparkSession, *tables: str) -> list[DataFrame]:
        """Fully scan and return the tables, raising `InputError` if any is malformed."""

        def read_and_verify(table: str) -> DataFrame:
            df = self.read(spark, table)
            if not self.multiline:
                require_whole_lines(spark, f"{self.folder}/{table}.csv")
            df.write.format("noop").mode("overwrite").save()
            return df

        with reading_inputs():
            return run_concurrently(
                spark, *(partial(read_and_verify, table) for table in tables)
            )


@dataclass(frozen=True)
class OutputPaths:
    """Dataset paths within an output directory."""

    folder: str

    def parquet(self, dataset: str) -> str:
        """Return the Parquet path of a dataset."""
        return f"{self.folder}/{dataset}.parquet"

    def csv(self, dataset: str) -> str:
        """Return the path of a dataset's human-readable CSV copy."""
        return f"{self.folder}/{dataset}_csv"

    @property
    def summary(self) -> str:
        """The path of the JSON summary."""
        return f"{self.folder}/{VALIDATION_SUMMARY}.json"


@contextmanager
def reading_inputs() -> Iterator[None]:
    """Convert Spark `FAILED_READ_FILE` errors raised inside the context to `InputError`."""
    try:
        yield
    except (PySparkException, Py4JJavaError) as error:
        read_error_match = re.search(r"\[FAILED_READ_FILE[^]]*\] (.*)", str(error))
        if not read_error_match:
            raise
        raise InputError(read_error_match.group(1)) from error


def require_non_empty(**named_dfs: DataFrame) -> None:
    """Raise `InputError` if any DataFrame is unreadable or empty."""
    with reading_inputs():
        empty_inputs = [
            row.input for row in check_inputs(**named_dfs).collect() if row.is_empty
        ]
    if empty_inputs:
        raise InputError(f"no rows in {', '.join(empty_inputs)}")
