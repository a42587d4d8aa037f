"""Equi-joins for data with skewed join keys."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airtally.session import get_shuffle_partitions
from airtally.workspace import store

# Column names shared by both sides, or a mapping from left column names to right column names.
JoinKeys = Sequence[str] | Mapping[str, str]


def normalize_join_keys(keys: JoinKeys) -> dict[str, str]:
    """Return the join keys as a mapping from left column names to right column names."""
    return dict(keys) if isinstance(keys, Mapping) else {key: key for key in keys}


def skew_safe_join(
    left: DataFrame,
    right: DataFrame,
    keys: JoinKeys,
    how: str = "inner",
    where: Column | None = None,
    nulls_match: bool = False,
) -> DataFrame:
    """Join on `keys` and `where`, keeping the plan eligible for skew join optimisation.

    Adaptive query execution (AQE) splits a skewed partition only if both sides come directly from
    a shuffle and nothing downstream relies on the join's partitioning. A right side that was just
    grouped by the join keys, as lookups usually are, silently disables this. Also joining on a
    hash of the keys gives the join its own shuffles, and a 64-bit sort prefix that helps when ids
    share their leading characters. There is no broadcast hint: Spark broadcasts a side only if
    its size is under the session's threshold.

    A key that has the same name on both sides appears once, with the left side's value.
    """
    key_mapping = normalize_join_keys(keys)
    for left_key, right_key in key_mapping.items():
        key_types = left.schema[left_key].dataType, right.schema[right_key].dataType
        if key_types[0].simpleString() != key_types[1].simpleString():
            raise TypeError(f"the join keys {left_key} and {right_key} differ in type")
    right_aliases = {
        key: f"_right_{key}" for key in key_mapping.values() if key in left.columns
    }
    left_keys = [f"`{key}`" for key in key_mapping]
    right_keys = [f"`{right_aliases.get(key, key)}`" for key in key_mapping.values()]
    equality_op = "<=>" if nulls_match else "="
    predicates = [
        f"xxhash64({', '.join(left_keys)}) = xxhash64({', '.join(right_keys)})"
    ]
    predicates += [
        f"{left_col} {equality_op} {right_col}"
        for left_col, right_col in zip(left_keys, right_keys, strict=True)
    ]
    condition = F.expr(" AND ".join(predicates))
    if where is not None:
        condition &= where
    return left.join(right.withColumnsRenamed(right_aliases), condition, how).drop(
        *right_aliases.values()
    )


def tiled_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    where: Column,
    tile_rows: int = 512,
) -> DataFrame:
    """Perform a salted inner join for keys that may have many rows on both sides.

    Such a key is small in bytes but quadratic in work, so AQE, which detects skew by size, leaves
    it in one task. This join counts each side's rows per key and salts them into slices of about
    `tile_rows` rows. Each pair of slices forms a tile, and the data is repartitioned by tile hash.

    Hot keys are materialised eagerly so that Spark knows how few there are and shuffles each
    side only once, by tile.
    """
    tagged_keys = left.selectExpr(*keys, "true AS _is_left").union(
        right.selectExpr(*keys, "false")
    )
    grid_sizes = tagged_keys.groupBy(*keys).agg(
        F.expr(f"ceil(count_if(_is_left) / {tile_rows}) AS _rows"),
        F.expr(f"ceil(count_if(NOT _is_left) / {tile_rows}) AS _columns"),
    )
    hot_keys = store(grid_sizes.filter("_rows > 1 OR _columns > 1"), "crowded-keys")
    tile_key_mapping = {name: f"_partner_{name}" for name in (*keys, "_row", "_column")}

    def partition_by_tile(df: DataFrame, salt_col: str, replica_col: str) -> DataFrame:
        with_grid_size = skew_safe_join(
            df.dropna(subset=list(keys)), hot_keys, keys, "left"
        )
        # Hashing the partition id spreads even exact duplicates, and is stable across task retries.
        row_hash = F.xxhash64(*df.columns, F.spark_partition_id())
        salted = (
            with_grid_size.fillna(1, ["_rows", "_columns"])
            .filter(f"{replica_col}s > 0")
            .select(
                *df.columns,
                F.pmod(row_hash, F.col(f"{salt_col}s")).alias(salt_col),
                F.expr(f"explode(sequence(0, {replica_col}s - 1)) AS {replica_col}"),
            )
        )
        tiled = salted.withColumn("_tile", F.xxhash64(*tile_key_mapping))
        return tiled.repartition(get_shuffle_partitions(df.sparkSession), "_tile")

    tiled_right = partition_by_tile(right, "_column", "_row").withColumnsRenamed(
        tile_key_mapping
    )
    pairs = partition_by_tile(left, "_row", "_column").join(tiled_right, "_tile")
    # Guard against tile hash collisions. Use `between` because equality predicates would become
    # join keys and cause another shuffle.
    for left_col, right_col in tile_key_mapping.items():
        where &= F.col(left_col).between(F.col(right_col), F.col(right_col))
    return pairs.filter(where).select(*dict.fromkeys(left.columns + right.columns))
