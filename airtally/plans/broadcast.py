"""Queries for the broadcast schedule and linear viewing by channel."""

from pyspark.sql import DataFrame, SparkSession

from airtally.analytics import channels, scheduling
from airtally.jobs.layout import OutputPaths
from airtally.jobs.reporting import report_overlaps
from airtally.operators.overlaps import conflicts, sort_overlap_report
from airtally.operators.validation import validate_fields
from airtally.plans.datasets import Datasets
from airtally.workspace import new_scratch_dir


def schedule_overlap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pairs of slots that overlap on a channel and return them, most severe first."""
    schedule_df = Datasets(spark, data_dir).raw("broadcast_schedule")
    return sort_overlap_report(
        report_overlaps(schedule_df, OutputPaths(new_scratch_dir(spark, "overlaps")))
    )


def channel_conflict_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize schedule conflicts per channel and day."""
    return scheduling.summarize_daily_conflicts(Datasets(spark, data_dir).schedule())


def schedule_conflict_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group overlapping slots into clusters that must be resolved together."""
    return scheduling.cluster_conflicts(Datasets(spark, data_dir).schedule())


def schedule_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the intervals in which a channel has nothing scheduled."""
    return scheduling.find_schedule_gaps(Datasets(spark, data_dir).schedule())


def resolve_schedule_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the schedule into a non-overlapping timeline."""
    return scheduling.resolve_timeline(Datasets(spark, data_dir).schedule())


def linear_channel_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each valid linear event to a broadcast slot and channel."""
    return Datasets(spark, data_dir).attributed()


def overlap_audience_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the linear viewing affected by each severe schedule conflict."""
    datasets = Datasets(spark, data_dir)
    return channels.compute_conflict_impact(
        datasets.attributed(), conflicts(datasets.schedule())
    )


def slot_audience_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute linear audience ratings for each broadcast slot."""
    datasets = Datasets(spark, data_dir)
    return channels.compute_slot_ratings(datasets.attributed(), datasets.schedule())


def channel_daily_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each channel's daily share of its tenant's linear viewing."""
    return channels.compute_daily_shares(Datasets(spark, data_dir).attributed())


def channel_switch_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count switches between channels in linear viewing."""
    return channels.count_channel_switches(Datasets(spark, data_dir).attributed())


def time_shifted_viewing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize catch-up and start-over viewing by delay. The schedule rule does not apply."""
    datasets = Datasets(spark, data_dir)
    return channels.summarize_time_shifted_viewing(
        validate_fields(datasets.events()).filter("is_valid"), datasets.schedule()
    )
