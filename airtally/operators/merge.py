"""Upserts, deduplication, row replication, schema conformance and primary key validation."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from airtally.operators.joins import skew_safe_join
from airtally.operators.sieve import Sieve
from airtally.workspace import store

NULL_KEY = "NULL_KEY"
REPEATED_KEY = "REPEATED_KEY"

_COPIES_PER_CHUNK = 100_000


def upsert(target: DataFrame, delta: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return all `delta` rows plus the `target` rows whose key is not in `delta`."""
    unchanged = skew_safe_join(
        target, delta.select(*keys), keys, "left_anti", nulls_match=True
    )
    return unchanged.unionByName(delta)


def get_max_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the maximum row per key by `order_by`, then by the other columns, nulls lowest.

    Unlike a ranking window, the aggregate reduces a hot key before the shuffle.
    """
    other_cols = [name for name in df.columns if name not in (*keys, *order_by)]
    max_rows = df.groupBy(*keys).agg(
        F.max(F.struct(*order_by, *other_cols)).alias("_row")
    )
    return max_rows.selectExpr(
        *(name if name in keys else f"_row.`{name}`" for name in df.columns)
    )


def repeat_rows(
    df: DataFrame, count_col: str, chunk: int = _COPIES_PER_CHUNK
) -> DataFrame:
    """Repeat each row `count_col` times, in chunks spread across tasks, and drop that column."""
    chunks = df.filter(F.col(count_col) > 0).withColumn(
        "_first", F.explode(F.expr(f"sequence(1L, `{count_col}`, {chunk}L)"))
    )
    copy_indices = F.expr(
        f"sequence(_first, least(`{count_col}`, _first + {chunk - 1}))"
    )
    repartitioned = chunks.repartition(*chunks.columns)
    return repartitioned.withColumn("_copy", F.explode(copy_indices)).drop(
        count_col, "_first", "_copy"
    )


def conform_to_schema(
    df: DataFrame, schema: StructType, renames: Mapping[str, str] | None = None
) -> DataFrame:
    """Apply any `renames`, then select, order and cast the columns to match `schema`."""
    casts = (
        f"CAST(`{f.name}` AS {f.dataType.simpleString()}) `{f.name}`" for f in schema
    )
    return df.withColumnsRenamed(dict(renames or {})).selectExpr(*casts)


def check_primary_key(df: DataFrame, key: str) -> DataFrame:
    """Deduplicate rows and flag primary key violations in `broken_rule`.

    Exact duplicates count as one row. Different rows that share a key are all flagged, since there
    is no way to tell which is correct. Full rows are shuffled only if their key may be null or
    duplicated. Those rows are checked eagerly, so reading the result needs no shuffle. The input
    is scanned more than once.
    """
    key_counts = df.groupBy(key).agg(F.count("*").alias("_holders"))
    suspect_keys = key_counts.filter(F.isnull(key) | (F.col("_holders") > 1))
    suspect_rows, valid_rows = Sieve(suspect_keys.select(key)).split(df)
    deduplicated = store(suspect_rows.distinct(), "suspects")
    duplicate_keys = (
        deduplicated.groupBy(key)
        .agg(F.count("*").alias("_holders"))
        .filter("_holders > 1")
    )
    violation = F.when(F.isnull(key), NULL_KEY).when(
        F.isnotnull("_holders"), REPEATED_KEY
    )
    checked = skew_safe_join(
        deduplicated, duplicate_keys, [key], "left", nulls_match=True
    )
    checked = store(
        checked.withColumn("broken_rule", violation).drop("_holders"), "checked"
    )
    return checked.unionByName(valid_rows, allowMissingColumns=True)
