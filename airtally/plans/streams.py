"""Queries that replay the stored tables through a streaming job and return its output.

Rows arrive in several deliveries. The job processes each delivery, stops, and restarts from its
checkpoint, simulating a scheduled job.
"""

from pyspark.sql import Column, DataFrame, SparkSession

from airtally.plans.datasets import ENRICHED_COLUMNS, Datasets, cast_to_string
from airtally.sources.replay import (
    LandingZone,
    assign_delivery_by_file,
    assign_delivery_by_load_date,
)
from airtally.streaming import audience, events, programming
from airtally.streaming.base import StreamingJob
from airtally.workspace import new_scratch_dir

NUM_DELIVERIES = 3


def _delivery_number(rows: DataFrame) -> Column:
    return (
        assign_delivery_by_load_date(rows, NUM_DELIVERIES)
        if "load_date" in rows.columns
        else assign_delivery_by_file(NUM_DELIVERIES)
    )


def _replay(
    spark: SparkSession, data_dir: str, job_class: type[StreamingJob]
) -> DataFrame:
    datasets = Datasets(spark, data_dir)
    job = job_class(
        spark, new_scratch_dir(spark, "stream"), *map(datasets.raw, job_class.standing)
    )
    landing_zone = LandingZone(
        spark, {table: datasets.raw(table) for table in job.streamed}, _delivery_number
    )
    streams = job.read_landing(landing_zone.path)
    while landing_zone.deliver_next():
        job.drain(*streams)
    return job.result()


def stream_validate_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and enrich events as their files arrive, and return the enriched events."""
    return _replay(spark, data_dir, events.Ingestion).select(*ENRICHED_COLUMNS)


def stream_deduplicate_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate raw events, emitting the first occurrence of each."""
    return _replay(spark, data_dir, events.Deduplication)


def stream_late_event_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each load's cutoff and its counts of on-time, late and undated events."""
    return _replay(spark, data_dir, events.LateEventRouting)


def stream_event_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored events after applying redelivered files in arbitrary order."""
    return _replay(spark, data_dir, events.Corrections)


def stream_hourly_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return validation counts and alarms per tenant and hour."""
    return _replay(spark, data_dir, audience.HourlyQuality)


def stream_trending_programs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tenant's top three programs by plays started in a one-hour sliding window."""
    return _replay(spark, data_dir, audience.TrendingPrograms)


def stream_viewing_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return viewing sessions, extended and merged as late plays arrive."""
    return _replay(spark, data_dir, audience.Sessionization)


def stream_program_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the compacted program dimension, updated incrementally from streamed snapshots."""
    return cast_to_string(
        _replay(spark, data_dir, programming.ProgramDimension), "valid_from", "valid_to"
    )


def stream_schedule_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the schedule overlap report, built incrementally as slots are published."""
    return _replay(spark, data_dir, programming.ScheduleConflicts)


def stream_schedule_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join streamed linear events to streamed schedule slots and return every matching pair."""
    return _replay(spark, data_dir, programming.ScheduleMatching)
