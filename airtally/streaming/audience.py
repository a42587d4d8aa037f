"""Streaming jobs for audience metrics: hourly quality, trending programs and sessions."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airtally.analytics import sessions
from airtally.analytics.quality import count_hourly_events, with_alarm
from airtally.functions.clock import HOUR, MINUTE, add_seconds, period_start
from airtally.operators.joins import skew_safe_join
from airtally.session import cached, run_concurrently
from airtally.sources.days import IntervalColumns, build_overlap_day_filter
from airtally.sources.versioned import AppendLog, MergeTable
from airtally.streaming.base import ValidatingJob
from airtally.workspace import checkpoint

HOUR_KEY = ("tenant", "hour_start")
PERIOD_KEY = ("tenant", "period_start")
QUARTER_HOUR = 15 * MINUTE


class HourlyQuality(ValidatingJob):
    """Maintain total and invalid event counts and an alarm per tenant and hour."""

    def __init__(self, spark: SparkSession, output_dir: str, schedule_df: DataFrame):
        super().__init__(spark, output_dir, schedule_df)
        self.hours = MergeTable(spark, f"{output_dir}/hourly_quality", HOUR_KEY)

    def write_batch(self, batch_df: DataFrame, version: int) -> None:
        batch_counts_df = count_hourly_events(self.validated(batch_df))
        stored_df = self.hours.read(version, batch_counts_df.schema)
        combined_df = batch_counts_df.selectExpr("*", "true AS touched").union(
            stored_df.selectExpr("*", "false")
        )
        totals_df = combined_df.groupBy(*HOUR_KEY).agg(
            F.sum("events").alias("events"),
            F.sum("invalid_events").alias("invalid_events"),
            F.bool_or("touched").alias("touched"),
        )
        self.hours.merge(
            with_alarm(totals_df.filter("touched").drop("touched")), version
        )

    def result(self) -> DataFrame:
        return self.hours.read()


class TrendingPrograms(ValidatingJob):
    """Maintain each tenant's top `k` programs by plays started in a one-hour sliding window.

    Windows slide every 15 minutes, and plays are aggregated once into 15-minute buckets. Each batch
    re-ranks only the windows it affects, using the counts of their four buckets.
    """

    def __init__(
        self, spark: SparkSession, output_dir: str, schedule_df: DataFrame, k: int = 3
    ):
        super().__init__(spark, output_dir, schedule_df)
        self.k = k
        self.leaderboard = MergeTable(
            spark, f"{output_dir}/trending_programs", PERIOD_KEY
        )
        self._quarters = AppendLog(
            spark,
            f"{output_dir}/plays_per_quarter",
            IntervalColumns("quarter", "quarter"),
        )

    def write_batch(self, batch_df: DataFrame, version: int) -> None:
        bucket_start = period_start("start_time_ts", QUARTER_HOUR).alias("quarter")
        plays_df = (
            self.validated(batch_df)
            .filter("is_valid")
            .select("tenant", "content_id", bucket_start)
        )
        batch_counts_df = self._quarters.append(
            plays_df.dropna().groupBy(*plays_df.columns).count(), version
        )

        bounds = add_seconds("quarter", -HOUR), add_seconds("quarter", HOUR)
        stored_df = self._quarters.read(
            version + 1,
            batch_counts_df.schema,
            build_overlap_day_filter(batch_counts_df, *bounds),
        )
        window_counts_df = (
            skew_safe_join(
                stored_df, self._touched_periods(batch_counts_df), ["tenant", "quarter"]
            )
            .groupBy(*PERIOD_KEY, "content_id")
            .agg(F.sum("count").alias("plays"))
        )
        rank_window = Window.partitionBy(*PERIOD_KEY).orderBy(
            F.desc("plays"), "content_id"
        )
        rank = F.row_number().over(rank_window).alias("top_rank")
        ranked_df = window_counts_df.select(*PERIOD_KEY, rank, "content_id", "plays")
        self.leaderboard.merge(ranked_df.filter(F.col("top_rank") <= self.k), version)

    def result(self) -> DataFrame:
        return self.leaderboard.read()

    @staticmethod
    def _touched_periods(counts_df: DataFrame) -> DataFrame:
        """Return the windows affected by `counts_df`, with a row for each of their four buckets."""
        offsets = range(0, HOUR, QUARTER_HOUR)
        window_starts = F.array(
            *(add_seconds("quarter", -offset) for offset in offsets)
        )
        bucket_starts = F.array(
            *(add_seconds("period_start", offset) for offset in offsets)
        )
        windows_df = counts_df.select(
            "tenant", F.explode(window_starts).alias("period_start")
        ).distinct()
        return windows_df.withColumn("quarter", F.explode(bucket_starts))


class Sessionization(ValidatingJob):
    """Maintain viewing sessions, extending and merging them however late a play arrives.

    Per-program aggregates are stored alongside the sessions. Each batch reopens only the sessions
    close in time to its plays, and never rereads earlier plays.
    """

    def __init__(self, spark: SparkSession, output_dir: str, schedule_df: DataFrame):
        super().__init__(spark, output_dir, schedule_df)
        self.sessions = MergeTable(
            spark, f"{output_dir}/sessions", sessions.SESSION_KEY
        )
        self._stints = MergeTable(
            spark,
            f"{output_dir}/session_programs",
            sessions.SESSION_KEY,
            span=IntervalColumns("session_start", "session_end"),
        )

    def write_batch(self, batch_df: DataFrame, version: int) -> None:
        with cached(
            sessions.plays_to_intervals(self.validated(batch_df).filter("is_valid"))
        ) as plays_df:
            reopened_df = checkpoint(self._within_reach(plays_df, version))
            session_programs_df = checkpoint(
                sessions.session_programs(plays_df.unionByName(reopened_df))
            )
        run_concurrently(
            self.spark,
            partial(self._stints.merge, session_programs_df, version, reopened_df),
            partial(
                self.sessions.merge,
                sessions.summarize_sessions(session_programs_df),
                version,
                reopened_df,
            ),
        )

    def result(self) -> DataFrame:
        return self.sessions.read()

    def _within_reach(self, plays_df: DataFrame, version: int) -> DataFrame:
        """Return the stored per-program rows of every session that the new plays could extend."""
        lower_bound = add_seconds("session_start", -sessions.SESSION_TIMEOUT_SECONDS)
        upper_bound = add_seconds("session_end", sessions.SESSION_TIMEOUT_SECONDS)
        user_bounds_df = plays_df.groupBy("user_id").agg(
            F.min(lower_bound).alias("reach_from"), F.max(upper_bound).alias("reach_to")
        )
        overlap_condition = F.expr(
            "reach_from <= session_end AND session_start <= reach_to"
        )
        stored_df = self._stints.read(
            version,
            plays_df.schema,
            build_overlap_day_filter(plays_df, lower_bound, upper_bound),
        )
        return skew_safe_join(
            stored_df, user_bounds_df, ["user_id"], "left_semi", overlap_condition
        )
