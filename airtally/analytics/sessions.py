"""Sessionization of each viewer's plays.

These functions operate on viewing intervals: a viewer, a program, a time range, an event count and
the seconds watched. Single plays and per-program session aggregates share this schema, so the
code that builds sessions can also extend and merge them incrementally.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airtally.functions.clock import add_seconds, period_number
from airtally.functions.measures import play_seconds
from airtally.operators.gathering import split_hot_keys
from airtally.operators.joins import skew_safe_join

SESSION_TIMEOUT_SECONDS = 1800
SESSION_KEY = ("user_id", "session_start")

_VIEWER_PERIOD_KEY = ("user_id", "period")


def plays_to_intervals(valid: DataFrame) -> DataFrame:
    """Convert each valid play with a user id and start time to a viewing interval."""
    return valid.dropna(subset=["user_id", "start_time_ts"]).select(
        "user_id",
        F.col("start_time_ts").alias("session_start"),
        F.col("end_time_ts").alias("session_end"),
        "content_id",
        F.lit(1).cast("long").alias("events"),
        play_seconds().alias("watched_seconds"),
    )


def _with_session_bounds(intervals: DataFrame, timeout_seconds: int) -> DataFrame:
    """Add `session_start` and `session_end` to intervals bounded by `first_start` and `last_end`."""
    user_window = Window.partitionBy("user_id").orderBy("first_start")
    previous_max_end = F.max("last_end").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_same_session = F.col("first_start") <= add_seconds(
        previous_max_end, timeout_seconds
    )
    return (
        intervals.withColumn(
            "opening", F.when(is_same_session, None).otherwise(F.col("first_start"))
        )
        .withColumn("session_start", F.max("opening").over(user_window))
        .withColumn(
            "session_end", F.max("last_end").over(Window.partitionBy(*SESSION_KEY))
        )
    )


def session_programs(
    intervals: DataFrame, timeout_seconds: int = SESSION_TIMEOUT_SECONDS
) -> DataFrame:
    """Merge viewing intervals into one row per session and program.

    A session ends after more than `timeout_seconds` of inactivity. Most users' intervals are
    shuffled once and sorted. Hot keys are first pre-aggregated into periods of `timeout_seconds`,
    within which all intervals share a session. With the default timeout, at most 48 rows per day
    are sorted for a hot key, regardless of its event volume.
    """
    sum_aggs = F.sum("events").alias("events"), F.sum("watched_seconds").alias(
        "watched_seconds"
    )

    def aggregate_by_program(sessionized: DataFrame) -> DataFrame:
        return sessionized.groupBy(*SESSION_KEY, "session_end", "content_id").agg(
            *sum_aggs
        )

    renamed = intervals.withColumnsRenamed(
        {"session_start": "first_start", "session_end": "last_end"}
    )
    regular_rows, hot_rows = split_hot_keys(renamed, "user_id")
    regular_sessions = aggregate_by_program(
        _with_session_bounds(regular_rows, timeout_seconds)
    )
    if hot_rows is None:
        return regular_sessions
    bucketed = hot_rows.withColumn(
        "period", period_number("first_start", timeout_seconds)
    )
    period_totals = bucketed.groupBy(*_VIEWER_PERIOD_KEY, "content_id").agg(*sum_aggs)
    period_bounds = bucketed.groupBy(*_VIEWER_PERIOD_KEY).agg(
        F.min("first_start").alias("first_start"), F.max("last_end").alias("last_end")
    )
    period_sessions = _with_session_bounds(period_bounds, timeout_seconds)
    return regular_sessions.union(
        aggregate_by_program(
            skew_safe_join(period_totals, period_sessions, _VIEWER_PERIOD_KEY)
        )
    )


def summarize_sessions(per_program: DataFrame) -> DataFrame:
    """Aggregate the output of `session_programs` to one row per session."""
    return per_program.groupBy(*SESSION_KEY, "session_end").agg(
        F.sum("events").alias("events"),
        F.count("content_id").alias("programs"),
        F.sum("watched_seconds").alias("watched_seconds"),
    )


def sessionize(
    valid: DataFrame, timeout_seconds: int = SESSION_TIMEOUT_SECONDS
) -> DataFrame:
    """Return one row per viewer session, splitting on inactivity longer than `timeout_seconds`."""
    return summarize_sessions(
        session_programs(plays_to_intervals(valid), timeout_seconds)
    )
