"""Audience metrics: concurrency, active viewers, retention and deterministic panel sampling."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airtally.functions.clock import DAY, HOUR, epoch_seconds, period_start
from airtally.functions.measures import event_day, play_seconds
from airtally.operators.intervals import sweep_line
from airtally.operators.matching import PLAY_INTERVAL

PANEL_WEIGHT = 10


def compute_hourly_peak_concurrency(valid: DataFrame) -> DataFrame:
    """Return the plays started and peak concurrency at those start times, per tenant and hour."""
    plays = valid.dropna(subset="tenant")
    starts = sweep_line(plays, ["tenant"], *PLAY_INTERVAL, DAY).filter("opened > 0")
    return starts.groupBy(
        "tenant", period_start("moment", HOUR).alias("hour_start")
    ).agg(
        F.sum("opened").alias("plays_started"),
        F.max("depth").alias("peak_streams"),
        F.expr("min(struct(-depth, moment)).moment AS peak_time"),
    )


def _seconds_at_concurrency(level: int) -> Column:
    """Aggregate sweep-line rows into the total seconds with concurrency of at least `level`.

    Adds the timestamps where concurrency drops below `level` and subtracts those where it
    reaches `level`.
    """
    sign = F.expr(f"int(depth_before >= {level}) - int(depth >= {level})")
    return F.sum(sign * F.col("second"))


def summarize_concurrent_streams(valid: DataFrame) -> DataFrame:
    """Summarize each account's total watch time, deduplicated watch time and concurrent streams.

    Rows with the same event id and start time are merged into one play with the latest end time.
    """
    plays = (
        valid.dropna(subset="user_id")
        .groupBy("user_id", "event_id", "start_time_ts")
        .agg(F.max("end_time_ts").alias("end_time_ts"))
    )
    sweep_points = sweep_line(plays, ["user_id"], *PLAY_INTERVAL, DAY)
    return (
        sweep_points.withColumn("second", epoch_seconds("moment"))
        .groupBy("user_id")
        .agg(
            F.sum("opened").alias("plays"),
            F.expr("sum((depth_before - depth) * second) AS summed_seconds"),
            _seconds_at_concurrency(1).alias("covered_seconds"),
            _seconds_at_concurrency(2).alias("shared_seconds"),
            F.max("depth").alias("peak_streams"),
        )
    )


def active_viewers(valid: DataFrame, spans: Sequence[int] = (7, 28)) -> DataFrame:
    """Count exact distinct viewers per tenant, daily and over trailing windows of `spans` days.

    An active day counts toward a window until it expires or the viewer is active again. A running
    sum of those entries and exits avoids a separate distinct count for each window.
    """
    active_days = valid.select("tenant", "user_id", event_day()).dropna().distinct()
    viewer_window = Window.partitionBy("tenant", "user_id").orderBy("event_day")
    next_active_day = F.lead("event_day").over(viewer_window)
    gap_days = F.least(F.datediff(next_active_day, "event_day"), F.lit(max(spans)))
    gaps = (
        active_days.withColumn("away", gap_days)
        .groupBy("tenant", "event_day", "away")
        .count()
    )

    exits = (
        f"struct(date_add(event_day, least(away, {n})) AS day, {n} AS span)"
        for n in spans
    )
    transitions = gaps.selectExpr(
        "tenant",
        "count",
        f"inline(array(struct(event_day AS day, 0 AS span), {', '.join(exits)}))",
    )
    daily_deltas = transitions.groupBy("tenant", F.col("day").alias("event_day")).agg(
        F.expr("sum(if(span = 0, count, 0)) AS daily_viewers"),
        *(
            F.expr(
                f"sum(CASE span WHEN 0 THEN count WHEN {n} THEN -count END) AS viewers_{n}d"
            )
            for n in spans
        ),
    )
    tenant_window = Window.partitionBy("tenant").orderBy("event_day")
    running_totals = {
        f"viewers_{n}d": F.sum(f"viewers_{n}d").over(tenant_window) for n in spans
    }
    return daily_deltas.withColumns(running_totals).filter("daily_viewers > 0")


def compute_cohort_retention(valid: DataFrame) -> DataFrame:
    """Compute weekly retention by first-seen cohort, with weeks starting on Monday.

    Each viewer's set of weeks is aggregated map-side and bounded by the number of calendar weeks.
    """
    event_weeks = valid.select(
        "user_id", F.trunc(event_day(), "week").alias("week")
    ).dropna()
    viewers = event_weeks.groupBy("user_id").agg(F.collect_set("week").alias("weeks"))
    activity = viewers.selectExpr(
        "array_min(weeks) AS cohort_week", "explode(weeks) AS week"
    )
    week_number = F.expr("int(datediff(week, cohort_week) div 7) AS week_number")
    counts = activity.groupBy("cohort_week", week_number).agg(
        F.count("*").alias("active_viewers")
    )
    cohort_size = F.max("active_viewers").over(Window.partitionBy("cohort_week"))
    return counts.withColumn("cohort_size", cohort_size).selectExpr(
        "cohort_week",
        "week_number",
        "cohort_size",
        "active_viewers",
        "active_viewers / cohort_size AS retention",
    )


def panel_events(
    events: DataFrame, weight: int = PANEL_WEIGHT, seed: int = 0
) -> DataFrame:
    """Return all events for a 1-in-`weight` viewer sample, chosen by hashing user id and seed."""
    is_sampled = F.pmod(F.xxhash64("user_id", F.lit(seed)), weight) == 0
    return events.filter(F.isnotnull("user_id") & is_sampled)


def summarize_panel_members(panel: DataFrame, weight: int = PANEL_WEIGHT) -> DataFrame:
    """Return each panel member's event count, watched seconds and sampling weight."""
    return panel.groupBy("user_id").agg(
        F.count("*").alias("events"),
        F.coalesce(F.sum(play_seconds()), F.lit(0)).alias("watched_seconds"),
        F.lit(weight).alias("weight"),
    )
