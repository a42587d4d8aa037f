"""Helpers for building inputs and comparing results."""

import csv
from datetime import date, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from airtally import schemas

DAY = "2025-03-10"
HEADER = ",".join(schemas.VIEWING_EVENTS.names)
EVENTS = [{"event_type": "linear"}, {"event_id": "e2", "content_id": "unlisted"}]

_DEFAULTS = {
    "viewing_events": {
        "event_id": "e1",
        "user_id": "u1",
        "content_id": "p1",
        "tenant": "swe",
        "event_type": "catchup",
        "start_time": f"{DAY} 20:00:00",
        "end_time": f"{DAY} 20:30:00",
        "device_type": "tv",
        "load_date": date(2025, 3, 11),
    },
    "broadcast_schedule": {
        "schedule_id": "s1",
        "tenant": "swe",
        "channel_id": "c1",
        "program_id": "p1",
        "broadcast_start": f"{DAY} 20:00:00",
        "broadcast_end": f"{DAY} 21:00:00",
        "load_date": date(2025, 3, 8),
    },
    "program_metadata": {
        "program_id": "p1",
        "title": "Harbour Lights",
        "genre": "Serial",
        "duration_minutes": "60",
        "production_year": "2024",
        "valid_from": "2025-01-01",
        "valid_to": "9999-12-31",
    },
    "program_snapshots": {
        "program_id": "p1",
        "program_title": "Harbour Lights",
        "genre": "Serial",
        "program_duration_minutes": "60",
        "snapshot_date": "2025-03-01",
        "load_date": date(2025, 3, 2),
    },
}


def to_arrow_table(schema: StructType, records: list[dict]) -> pa.Table:
    """Convert records to an Arrow table using the given Spark schema."""
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_records(table: str, *overrides: dict) -> list[dict]:
    """Build one raw table record per override dict, using defaults for the other fields."""
    return [{**_DEFAULTS[table], **override} for override in overrides]


def raw(spark: SparkSession, table: str, *overrides: dict) -> DataFrame:
    """Create a raw table DataFrame from the output of `make_records`."""
    schema = schemas.STORED_SCHEMAS[table]
    return spark.createDataFrame(
        to_arrow_table(schema, make_records(table, *overrides)), schema
    )


def create_df(spark: SparkSession, ddl: str, values: list[tuple]) -> DataFrame:
    """Create a small DataFrame from a DDL schema string and tuples."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in values]
    return spark.createDataFrame(to_arrow_table(schema, records), schema)


def at(time_of_day: str) -> datetime:
    """Return the datetime for a time of day on the default test date, `DAY`."""
    return datetime.fromisoformat(f"{DAY} {time_of_day}")


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples sorted with nulls first, optionally selecting only `columns`."""
    collected = (df.select(*columns) if columns else df).collect()
    return sorted(
        map(tuple, collected), key=lambda row: [(v is not None, v) for v in row]
    )


def deliver(directory: Path, **overrides: list[dict]) -> str:
    """Write a CSV delivery with per-table overrides. The defaults pass the quality gate."""
    directory.mkdir(exist_ok=True)
    tables = (
        {table: [{}] for table in schemas.DELIVERED_SCHEMAS}
        | {"viewing_events": EVENTS}
        | overrides
    )
    for table, row_overrides in tables.items():
        with open(
            directory / f"{table}.csv", "w", newline="", encoding="utf-8"
        ) as file:
            writer = csv.DictWriter(
                file, schemas.DELIVERED_SCHEMAS[table].names, extrasaction="ignore"
            )
            writer.writeheader()
            writer.writerows(make_records(table, *row_overrides))
    return str(directory)


def list_data_files(directory: Path) -> set[Path]:
    return set(directory.rglob("part-*"))


def database(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each raw table."""
    connection = duckdb.connect()
    for table in schemas.STORED_SCHEMAS:
        connection.execute(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
    return connection


def assert_matches_sql(actual: pa.Table, sql: str, data_dir: str) -> None:
    """Assert that columns and rows match the SQL result, comparing floats to 12 significant digits."""
    with database(data_dir) as connection:
        expected = connection.sql(sql).to_arrow_table()
        assert actual.column_names == expected.column_names
        connection.register("actual", actual)
        connection.register("expected", expected)
        columns = ", ".join(
            (
                f"printf('%.12g', \"{field.name}\"::DOUBLE)"
                if pa.types.is_floating(field.type)
                else f'"{field.name}"'
            )
            for field in actual.schema
        )
        extra, missing = (
            connection.sql(
                f"SELECT {columns} FROM {left} EXCEPT ALL SELECT {columns} FROM {right} ORDER BY ALL"
            ).fetchall()
            for left, right in (("actual", "expected"), ("expected", "actual"))
        )
    assert (
        not extra and not missing
    ), f"{len(extra)} extra rows {extra[:3]} and {len(missing)} missing rows {missing[:3]}"
