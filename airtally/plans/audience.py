"""Queries for program performance, viewer behavior and audience affinity."""

from pyspark.sql import DataFrame, SparkSession

from airtally.analytics import affinity, programs, sessions, viewers
from airtally.operators.matching import PLAY_INTERVAL
from airtally.plans.datasets import Datasets
from airtally.sources.tables import write_parquet
from airtally.workspace import new_scratch_dir, store


def program_viewing_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate events, viewers, viewing minutes and mean completion rate per program."""
    return programs.compute_program_totals(Datasets(spark, data_dir).enriched())


def viewing_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute viewing totals for every combination of tenant, genre, event type and device."""
    return programs.compute_cube_totals(Datasets(spark, data_dir).enriched())


def daily_top_programs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most watched programs per tenant and day, with their previous-day rank."""
    return programs.rank_daily_top_programs(Datasets(spark, data_dir).enriched())


def program_completion_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the playback completion curve for each program."""
    return programs.compute_completion_curves(Datasets(spark, data_dir).enriched())


def peak_concurrent_streams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute peak concurrent streams per tenant and hour."""
    return viewers.compute_hourly_peak_concurrency(Datasets(spark, data_dir).valid())


def viewing_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each viewer's plays, splitting on inactivity gaps longer than 30 minutes."""
    plays_df = (
        Datasets(spark, data_dir)
        .valid()
        .select("user_id", "content_id", *PLAY_INTERVAL)
    )
    return sessions.sessionize(store(plays_df, "plays"))


def viewer_overlapping_streams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize concurrent streams and watch time per account, counting overlapping time once."""
    return viewers.summarize_concurrent_streams(Datasets(spark, data_dir).valid())


def rolling_active_viewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact daily, 7-day and 28-day active viewer counts per tenant."""
    return viewers.active_viewers(Datasets(spark, data_dir).valid())


def weekly_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention by week for each weekly cohort of new viewers."""
    return viewers.compute_cohort_retention(Datasets(spark, data_dir).valid())


def viewer_panel_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all valid events for a deterministic 10% sample of viewers and list those viewers."""
    panel_df = viewers.panel_events(Datasets(spark, data_dir).valid())
    return viewers.summarize_panel_members(
        write_parquet(panel_df, new_scratch_dir(spark, "panel_events"))
    )


def program_coviewing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of programs that share at least five viewers."""
    return affinity.find_coviewed_pairs(
        affinity.audiences(Datasets(spark, data_dir).valid())
    )


def program_audience_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster programs by audience overlap."""
    return affinity.cluster_programs(
        affinity.audiences(Datasets(spark, data_dir).valid())
    )


def program_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank programs by PageRank over viewer transitions between programs."""
    return affinity.compute_program_pagerank(Datasets(spark, data_dir).valid())


def reach_maximizing_programs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Greedily select ten programs per tenant to maximize their combined reach."""
    return affinity.select_max_reach_programs(Datasets(spark, data_dir).valid())
