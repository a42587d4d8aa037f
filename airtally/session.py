"""Helpers for Spark session setup, partition sizing, concurrent actions and caching."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from math import ceil
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

# Results never depend on these settings; they keep skewed and long-running jobs fast.
DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "airtally",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session with the default Spark configuration, overridden by `settings`."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**DEFAULT_SPARK_CONF, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions, before adaptive coalescing."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_num_partitions(spark: SparkSession, rows: int, task_rows: int) -> int:
    """Return a partition count for about `task_rows` rows each, or fewer rows to avoid idle cores."""
    return max(
        1,
        ceil(rows / task_rows),
        min(get_shuffle_partitions(spark), 10 * rows // task_rows),
    )


@contextmanager
def shuffles_sized_for(
    spark: SparkSession, rows: int, task_rows: int
) -> Iterator[None]:
    """Temporarily raise the shuffle partition count to limit tasks to about `task_rows` rows."""
    original_partitions = get_shuffle_partitions(spark)
    spark.conf.set(
        "spark.sql.shuffle.partitions", max(original_partitions, ceil(rows / task_rows))
    )
    try:
        yield
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", original_partitions)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order.

    All actions finish before any exception is raised, so a retry never races an in-flight write.
    """
    with ThreadPoolExecutor(max_workers=len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for the duration of the block and unpersist it on exit.

    The cache is materialized eagerly so that concurrent actions do not each compute it. Partitions
    lost with an executor are recomputed from lineage.
    """
    try:
        frame.persist().count()
        yield frame
    finally:
        frame.unpersist()
