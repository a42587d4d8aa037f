"""Staging: cast raw string columns to their target types without dropping rows."""

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airtally.functions.clock import to_utc
from airtally.functions.parsing import parse_day, parse_length, parse_time

# Sentinel `valid_to` for the current version of a record.
OPEN_END_DATE = date(9999, 12, 31)

# Validity bounds outside this range are treated as data entry errors.
EARLIEST_PLAUSIBLE = date(1900, 1, 1)
LATEST_PLAUSIBLE = date(2100, 1, 1)


def nullify_empty(raw_df: DataFrame) -> DataFrame:
    """Replace empty strings with null in every string column, matching the CSV reader."""
    return raw_df.selectExpr(
        *(
            (
                f"CASE WHEN `{name}` != '' THEN `{name}` END `{name}`"
                if dtype == "string"
                else f"`{name}`"
            )
            for name, dtype in raw_df.dtypes
        )
    )


def _with_parsed_timestamps(
    raw_df: DataFrame, columns: Sequence[str], timezone: str | None
) -> DataFrame:
    """Add a parsed `<column>_ts` for each raw timestamp column.

    Catalyst inlines a projected expression into every filter that it pushes down, which would
    parse a timestamp several times per row. The output of a one-row generator is computed once,
    and filters on the other columns are still pushed down to the scan.
    """
    timestamps = {f"{column}_ts": parse_time(column) for column in columns}
    if timezone:
        timestamps = {name: to_utc(ts, timezone) for name, ts in timestamps.items()}
    parsed_struct = F.struct(*(ts.alias(name) for name, ts in timestamps.items()))
    return nullify_empty(raw_df).select("*", F.inline(F.array(parsed_struct)))


def convert_to_utc(df: DataFrame, columns: Sequence[str], timezone: str) -> DataFrame:
    """Convert parsed local timestamp columns from `timezone` to UTC."""
    return df.withColumns({column: to_utc(column, timezone) for column in columns})


def stage_events(raw_df: DataFrame, timezone: str | None = None) -> DataFrame:
    """Add `start_time_ts` and `end_time_ts`, in UTC if a source `timezone` is given."""
    return _with_parsed_timestamps(raw_df, ["start_time", "end_time"], timezone)


def apply_with_compact_times(
    staged_df: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply a wide transformation to staged events without shuffling redundant timestamp strings.

    A raw timestamp that equals its parsed value cast to string is set to null beforehand and
    restored afterwards, so `transform` must not read the raw timestamp columns.
    """
    formatted = {
        name: F.col(f"{name}_ts").cast("string") for name in ("start_time", "end_time")
    }
    compacted = {
        name: F.nullif(F.col(name), ts_string) for name, ts_string in formatted.items()
    }
    restored = {
        name: F.coalesce(name, ts_string) for name, ts_string in formatted.items()
    }
    return transform(staged_df.withColumns(compacted)).withColumns(restored)


def stage_schedule(raw_df: DataFrame, timezone: str | None = None) -> DataFrame:
    """Add `broadcast_start_ts` and `broadcast_end_ts`, in UTC if a `zone` is given."""
    return _with_parsed_timestamps(
        raw_df, ["broadcast_start", "broadcast_end"], timezone
    )


def has_plausible_validity(
    min_date: date = EARLIEST_PLAUSIBLE,
    max_date: date = LATEST_PLAUSIBLE,
    keep_open_ended: bool = True,
) -> Column:
    """Check that both validity bounds are between `min_date` and `max_date`. Never null."""
    plausible_end = F.col("valid_to").between(min_date, max_date)
    if keep_open_ended:
        plausible_end |= F.col("valid_to") == OPEN_END_DATE
    return (F.col("valid_from").between(min_date, max_date) & plausible_end).eqNullSafe(
        True
    )


def stage_programs(raw_df: DataFrame) -> DataFrame:
    """Parse each program version's duration and validity dates, and add midnight timestamps."""
    typed_df = nullify_empty(raw_df).select(
        "program_id",
        "title",
        "genre",
        "production_year",
        parse_length("duration_minutes").alias("program_duration_minutes"),
        parse_day("valid_from").alias("valid_from"),
        parse_day("valid_to").alias("valid_to"),
    )
    return typed_df.selectExpr(
        "*",
        "CAST(valid_from AS TIMESTAMP_NTZ) AS valid_from_ts",
        "CAST(valid_to AS TIMESTAMP_NTZ) AS valid_to_ts",
    )


def filter_plausible_validity(
    programs_df: DataFrame,
    min_date: date = EARLIEST_PLAUSIBLE,
    max_date: date = LATEST_PLAUSIBLE,
    keep_open_ended: bool = True,
) -> DataFrame:
    """Keep the staged program versions whose validity bounds are plausible."""
    return programs_df.filter(
        has_plausible_validity(min_date, max_date, keep_open_ended)
    )


def stage_snapshots(raw_df: DataFrame) -> DataFrame:
    """Replace the catalog snapshots' duration and date strings with parsed values."""
    return nullify_empty(raw_df).withColumns(
        {
            "program_duration_minutes": parse_length("program_duration_minutes"),
            "snapshot_date": parse_day("snapshot_date"),
        }
    )
