"""Queries that use sketches to approximate metrics that are expensive to compute exactly."""

from pyspark.sql import DataFrame, SparkSession

from airtally.analytics import sketches
from airtally.operators.staging import nullify_empty
from airtally.plans.datasets import Datasets
from airtally.sources.tables import write_parquet
from airtally.workspace import new_scratch_dir


def approx_program_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct viewers per tenant and program."""
    return sketches.estimate_program_reach(Datasets(spark, data_dir).valid())


def approx_reach_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one audience sketch per tenant and day, then roll them up into longer periods."""
    daily_sketches_df = sketches.daily_audiences(Datasets(spark, data_dir).valid())
    return sketches.roll_up_reach(
        write_parquet(daily_sketches_df, new_scratch_dir(spark, "daily_audiences"))
    )


def approx_viewing_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail quantiles of viewing time and completion by genre and event type."""
    return sketches.estimate_viewing_quantiles(Datasets(spark, data_dir).enriched())


def approx_hot_programs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the heavy-hitter (tenant, program) pairs in the raw events."""
    return sketches.hot_programs(
        nullify_empty(Datasets(spark, data_dir).raw("viewing_events"))
    )


def approx_genre_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the audience union and intersection sizes for each pair of genres."""
    return sketches.estimate_genre_overlaps(Datasets(spark, data_dir).enriched())
