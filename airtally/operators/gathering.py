"""Partition rows by key, separating out hot keys that are too large for one task."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtally.session import estimate_num_partitions

_TASK_ROWS = 200_000


def split_hot_keys(df: DataFrame, key: str) -> tuple[DataFrame, DataFrame | None]:
    """Split into regular rows partitioned by `key` and hot-key rows (None if there are no hot keys).

    Per-key aggregations and windows on the first DataFrame need no further shuffle. A key is hot if
    it alone exceeds the target rows per task. One hash per hot key is collected to the driver.
    """
    key_counts = df.groupBy(F.hash(key).alias("digest")).count()
    is_hot = F.col("count") > _TASK_ROWS
    counts_by_hash = dict(
        key_counts.groupBy(F.when(is_hot, F.col("digest"))).sum("count").collect()
    )
    num_partitions = estimate_num_partitions(
        df.sparkSession, counts_by_hash.pop(None, 0), _TASK_ROWS
    )
    if not counts_by_hash:
        return df.repartition(num_partitions, key), None
    has_hot_key = F.hash(key).isin(*counts_by_hash)
    return df.filter(~has_hot_key).repartition(num_partitions, key), df.filter(
        has_hot_key
    )
