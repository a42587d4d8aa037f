"""Build and query a type 2 slowly changing dimension (SCD2) from daily snapshots.

Snapshots are deduplicated to one row per key and day before any window function runs, so window
partitions are bounded by the number of days regardless of how often a key is duplicated.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airtally.functions.keys import row_hash, surrogate_key
from airtally.functions.parsing import empty_to_null, parse_day
from airtally.operators.joins import skew_safe_join
from airtally.operators.merge import get_max_row_per_key, upsert
from airtally.operators.staging import OPEN_END_DATE, stage_snapshots

KEY = "program_id"
TRACKED_COLUMNS = ("program_title", "genre", "program_duration_minutes")


def split_usable_snapshots(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw snapshots into staged rows with a program ID and valid date, and unmodified rejects."""
    is_usable = empty_to_null(KEY).isNotNull() & parse_day("snapshot_date").isNotNull()
    return stage_snapshots(raw.filter(is_usable)), raw.filter(~is_usable)


def deduplicate_daily_snapshots(
    snapshots: DataFrame, key: str = KEY, tracked_cols: Sequence[str] = TRACKED_COLUMNS
) -> DataFrame:
    """Keep the staged snapshot with the greatest tracked values for each key and day.

    Rows with a null key or date are dropped.
    """
    valid_snapshots = snapshots.select(key, "snapshot_date", *tracked_cols).dropna(
        subset=[key, "snapshot_date"]
    )
    return get_max_row_per_key(valid_snapshots, [key, "snapshot_date"], tracked_cols)


def scd2_changes(
    daily: DataFrame, key: str = KEY, tracked_cols: Sequence[str] = TRACKED_COLUMNS
) -> DataFrame:
    """Drop consecutive duplicate snapshots for each key, so A, A, B, A becomes A, B, A."""
    values = F.struct(*tracked_cols)
    previous = F.lag(values).over(Window.partitionBy(key).orderBy("snapshot_date"))
    return (
        daily.withColumn("_same", values.eqNullSafe(previous))
        .filter("NOT _same")
        .drop("_same")
    )


def with_next_valid_from(
    df: DataFrame, key: str = KEY, order_col: str = "snapshot_date"
) -> DataFrame:
    """Add `next_valid_from`, the date of the key's next row, or null on its last row."""
    next_date = F.lead(order_col).over(Window.partitionBy(key).orderBy(order_col))
    return df.withColumn("next_valid_from", next_date)


def scd2_build(
    daily: DataFrame, key: str = KEY, tracked_cols: Sequence[str] = TRACKED_COLUMNS
) -> DataFrame:
    """Convert each daily snapshot to an SCD2 version valid until the day before the key's next one."""
    return with_next_valid_from(daily, key).select(
        surrogate_key(key, "snapshot_date").alias("program_sk"),
        key,
        *tracked_cols,
        F.col("snapshot_date").alias("valid_from"),
        F.coalesce(F.date_sub("next_valid_from", 1), F.lit(OPEN_END_DATE)).alias(
            "valid_to"
        ),
        F.isnull("next_valid_from").alias("is_current"),
    )


def build_daily_history(snapshots: DataFrame) -> DataFrame:
    """Build the program dimension with one version per snapshot day, each with a row hash."""
    return scd2_build(deduplicate_daily_snapshots(snapshots)).withColumn(
        "row_hash", row_hash(*TRACKED_COLUMNS)
    )


def build_change_history(snapshots: DataFrame) -> DataFrame:
    """Build the compact program dimension, with a new version only when a tracked value changes."""
    return scd2_build(scd2_changes(deduplicate_daily_snapshots(snapshots)))


def high_water_mark(dimension: DataFrame) -> DataFrame:
    """Return one row with the latest `valid_from`, which is null if the dimension is empty."""
    return dimension.agg(F.max("valid_from").alias("high_water_mark"))


def scd2_new_rows(snapshots: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the `build_daily_history` versions that start after the existing high-water mark.

    A version never depends on earlier snapshots, so older ones are dropped before the shuffle.
    """
    watermark = high_water_mark(existing).scalar()
    return build_daily_history(snapshots.filter(F.col("snapshot_date") > watermark))


def rebuild_versions(snapshots: DataFrame, changed_keys: DataFrame) -> DataFrame:
    """Rebuild the full change history of the programs in `changed_keys`.

    This uses snapshots rather than stored versions because a late-arriving snapshot can split a
    version, and only the snapshots record the day on which the previous values reappeared.
    """
    distinct_keys = changed_keys.select(KEY).distinct()
    return build_change_history(
        skew_safe_join(snapshots, distinct_keys, [KEY], "left_semi")
    )


def find_earliest_changes(new_snapshots: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the programs that new snapshots may change, with the earliest date as `changed_from`.

    A snapshot that matches the version in effect on its date is a no-op, however late it arrives.
    """
    values = F.struct(*TRACKED_COLUMNS)
    versions = existing.select(KEY, "valid_from", "valid_to", values.alias("_stored"))
    is_unchanged = F.expr("snapshot_date BETWEEN valid_from AND valid_to") & (
        values == F.col("_stored")
    )
    changed_snapshots = skew_safe_join(
        deduplicate_daily_snapshots(new_snapshots),
        versions,
        [KEY],
        "left_anti",
        is_unchanged,
    )
    return changed_snapshots.groupBy(KEY).agg(
        F.min("snapshot_date").alias("changed_from")
    )


def apply_snapshot_changes(
    existing: DataFrame, snapshots: DataFrame, changes: DataFrame
) -> DataFrame:
    """Rebuild all versions of the programs returned by `find_earliest_changes`.

    Existing versions that start before `changed_from` are reused, so older snapshots are not needed.
    """
    date_col = "snapshot_date"
    version_starts = existing.selectExpr(
        KEY, f"valid_from AS {date_col}", *TRACKED_COLUMNS, "true AS _is_version"
    )
    combined = version_starts.union(
        snapshots.selectExpr(KEY, date_col, *TRACKED_COLUMNS, "false")
    )
    is_needed = F.expr(f"_is_version = ({date_col} < changed_from)")
    return build_change_history(
        skew_safe_join(combined, changes, [KEY], "left_semi", is_needed)
    )


def scd2_refresh(
    existing: DataFrame, snapshots: DataFrame, changed_keys: DataFrame
) -> DataFrame:
    """Rebuild the changed programs and upsert them into the dimension, leaving others unchanged."""
    return upsert(existing, rebuild_versions(snapshots, changed_keys), [KEY])


def with_refresh_outcome(refreshed: DataFrame, previous: DataFrame) -> DataFrame:
    """Add `outcome`: whether a refresh `inserted`, `updated` or `kept` each version."""
    values = F.struct(*TRACKED_COLUMNS, "valid_to")
    previous_values = previous.select("program_sk", values.alias("_before"))
    outcome = (
        F.when(F.isnull("_before"), "inserted")
        .when(F.col("_before") == values, "kept")
        .otherwise("updated")
    )
    joined = skew_safe_join(refreshed, previous_values, ["program_sk"], "left")
    return joined.withColumn("outcome", outcome).drop("_before")


def current_metadata(dimension: DataFrame) -> DataFrame:
    """Return each program's current title, genre and duration."""
    return dimension.filter("is_current").select(KEY, *TRACKED_COLUMNS)


def metadata_as_of(
    dimension: DataFrame, as_of_date: date, current_only: bool = False
) -> DataFrame:
    """Return the versions in effect on `as_of_date`, limited to current ones if `current_only`."""
    versions = dimension.filter(
        F.lit(as_of_date).between(F.col("valid_from"), F.col("valid_to"))
    )
    if current_only:
        versions = versions.filter("is_current")
    return versions.select(KEY, *TRACKED_COLUMNS, "is_current")
