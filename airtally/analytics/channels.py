"""Channel analytics: attribution, live ratings, channel switching and time-shifted viewing."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airtally.functions.clock import HOUR, add_seconds, seconds_between
from airtally.functions.measures import event_day, play_seconds
from airtally.operators.intervals import (
    join_points_to_intervals,
    join_overlapping,
    flatten_to_latest_interval,
    seconds_in_bucket,
)
from airtally.operators.joins import skew_safe_join
from airtally.operators.matching import (
    AIRED_PROGRAM_KEY,
    EVENT_SLOT_JOIN_KEYS,
    PLAY_INTERVAL,
    SLOT_INTERVAL,
    filter_linear_events,
)
from airtally.operators.ordering import with_adjacent_row
from airtally.operators.overlaps import CHANNEL_KEY
from airtally.workspace import checkpoint, store

AIRING_KEY = (*CHANNEL_KEY, "program_id", "broadcast_start_ts")
MAX_SWITCH_GAP_SECONDS = 300


def _build_attribution_timeline(schedule: DataFrame) -> DataFrame:
    """Build a bucketed timeline of the slot each program's live viewers are attributed to.

    Slot end times are inclusive.
    """
    keyed_slots = schedule.filter("tenant IS NOT NULL AND program_id IS NOT NULL")
    slots = keyed_slots.withColumn("through_end", add_seconds("broadcast_end_ts", 1))
    tie_breakers = ["schedule_id", "channel_id"]
    timeline = flatten_to_latest_interval(
        slots, AIRED_PROGRAM_KEY, SLOT_INTERVAL[0], "through_end", tie_breakers, HOUR
    )
    return timeline.filter("depth > 0").selectExpr(
        "* EXCEPT (top, depth)",
        "top.schedule_id",
        "top.channel_id",
        "top.broadcast_start_ts",
        "depth AS matching_slots",
    )


def attribute_channels(
    events: DataFrame,
    schedule: DataFrame,
    columns: Sequence[str] = (
        "event_id",
        "user_id",
        *EVENT_SLOT_JOIN_KEYS,
        *PLAY_INTERVAL,
    ),
) -> DataFrame:
    """Attribute each linear event to a schedule slot and count its `matching_slots`.

    Among the slots airing the program at the event's start time, the latest-starting one is
    chosen, with ties broken by smallest schedule id, then channel id. Unmatched events are
    dropped. The slot is resolved once per schedule interval, so an event joins to one row however
    many slots match. `columns` lists the event columns to keep and must include the tenant,
    content id and start time.
    """
    plays = filter_linear_events(events).select(*columns)
    starts_in_interval = F.expr("moment <= start_time_ts AND start_time_ts < until")
    joined = join_points_to_intervals(
        plays,
        _build_attribution_timeline(schedule),
        EVENT_SLOT_JOIN_KEYS,
        "start_time_ts",
        starts_in_interval,
        HOUR,
    )
    return joined.drop("program_id", "moment", "until")


def compute_credited_time(schedule: DataFrame) -> DataFrame:
    """Compute each airing's `credited_seconds`: how long new live viewers are attributed to it."""
    credited_seconds = F.sum(seconds_in_bucket("moment", "until", HOUR)).alias(
        "credited_seconds"
    )
    return (
        _build_attribution_timeline(schedule).groupBy(*AIRING_KEY).agg(credited_seconds)
    )


def compute_slot_ratings(attributed: DataFrame, schedule: DataFrame) -> DataFrame:
    """Compute viewers, seconds watched and average audience per airing, including unwatched ones.

    Slots with the same channel, program and start time form one airing with the latest end time.
    """
    airings = (
        schedule.dropna(subset=AIRING_KEY)
        .filter("broadcast_start_ts < broadcast_end_ts")
        .groupBy(*AIRING_KEY)
        .agg(F.max("broadcast_end_ts").alias("broadcast_end_ts"))
    )
    plays = attributed.withColumnRenamed("content_id", "program_id")
    overlap_seconds = seconds_between(
        "start_time_ts", F.least("end_time_ts", "broadcast_end_ts")
    )
    airing_plays = skew_safe_join(plays, airings, AIRING_KEY).select(
        *airings.columns,
        "user_id",
        F.greatest(overlap_seconds, F.lit(0)).alias("seconds")
    )
    # Add unwatched airings by union: an outer join could not split a popular airing's skewed key.
    combined = airing_plays.union(airings.selectExpr("*", "NULL", "0"))
    ratings = combined.groupBy(*airings.columns).agg(
        F.count_distinct("user_id").alias("viewers"),
        F.sum("seconds").alias("watched_seconds"),
    )
    average_audience = F.col("watched_seconds") / seconds_between(*SLOT_INTERVAL)
    return ratings.withColumn("average_audience", average_audience)


def compute_conflict_impact(attributed: DataFrame, conflicts: DataFrame) -> DataFrame:
    """Measure live viewing on the affected channel during each severe `overlaps.conflicts` row.

    Metrics are computed once per distinct channel and overlap interval.
    """
    overlap_cols = ("overlap_start", "overlap_end")
    severe_rows = conflicts.filter("is_severe_overlap").select(
        *CHANNEL_KEY, "schedule_id_1", "schedule_id_2", *overlap_cols
    )
    severe_conflicts = checkpoint(severe_rows.distinct())
    intervals = severe_conflicts.select(*CHANNEL_KEY, *overlap_cols).distinct()
    plays = store(
        attributed.select(*CHANNEL_KEY, "user_id", *PLAY_INTERVAL), "live-plays"
    )
    metrics = {
        "events": F.count("*"),
        "viewers": F.count_distinct("user_id"),
        "affected_seconds": F.sum(seconds_between("shared_start", "shared_end")),
    }
    by_interval = join_overlapping(
        plays, intervals, CHANNEL_KEY, PLAY_INTERVAL, overlap_cols
    ).groupBy(*intervals.columns)
    impact = by_interval.agg(*(metric.alias(name) for name, metric in metrics.items()))
    return skew_safe_join(severe_conflicts, impact, intervals.columns, "left").fillna(
        0, list(metrics)
    )


def compute_daily_shares(attributed: DataFrame) -> DataFrame:
    """Compute each channel's daily share of its tenant's live viewing time, and rank by share.

    The ranking window runs over each day's distinct totals rather than its channels, and the
    ranks are then joined back.
    """
    day_key = ["tenant", "event_day"]
    channel_totals = checkpoint(
        attributed.dropna(subset="channel_id")
        .groupBy("tenant", event_day(), "channel_id")
        .agg(
            F.sum(play_seconds()).alias("watched_seconds"),
            F.count_distinct("user_id").alias("viewers"),
        )
    )
    day_window = Window.partitionBy(*day_key)
    cumulative_count = F.sum("count").over(
        day_window.orderBy(F.desc("watched_seconds"))
    )
    day_seconds = F.sum(F.expr("watched_seconds * count")).over(day_window)
    distinct_totals = channel_totals.groupBy(*day_key, "watched_seconds").count()
    ranked = distinct_totals.withColumns(
        {
            "viewing_share": F.try_divide("watched_seconds", day_seconds),
            "share_rank": (cumulative_count - F.col("count") + 1).cast("int"),
        }
    )
    return skew_safe_join(
        channel_totals, ranked.drop("count"), [*day_key, "watched_seconds"]
    )


def count_channel_switches(
    attributed: DataFrame, max_gap_seconds: int = MAX_SWITCH_GAP_SECONDS
) -> DataFrame:
    """Count direct switches per channel pair, with their share of the source channel's outflow."""
    viewer_key = ["tenant", "user_id"]
    order_cols = [*PLAY_INTERVAL, "channel_id"]
    plays = attributed.select(*viewer_key, *order_cols).dropna().distinct()
    gap_seconds = seconds_between("previous.end_time_ts", "start_time_ts")
    switches = with_adjacent_row(plays, viewer_key, order_cols, "previous").filter(
        F.expr("previous.channel_id != channel_id") & (gap_seconds <= max_gap_seconds)
    )
    by_channel_pair = switches.groupBy(
        "tenant",
        F.expr("previous.channel_id AS from_channel"),
        F.expr("channel_id AS to_channel"),
    )
    switch_counts = checkpoint(
        by_channel_pair.agg(
            F.count("*").alias("switches"), F.count_distinct("user_id").alias("viewers")
        )
    )
    source_key = ["tenant", "from_channel"]
    outflows = switch_counts.groupBy(*source_key).agg(
        F.sum("switches").alias("outflow")
    )
    return skew_safe_join(switch_counts, outflows, source_key).selectExpr(
        *switch_counts.columns, "switches / outflow AS outflow_share"
    )


def summarize_time_shifted_viewing(valid: DataFrame, schedule: DataFrame) -> DataFrame:
    """Aggregate catch-up and start-over viewing per program, banded by days since it last aired.

    Bands depend only on the date of that airing, so each event is compared only with its
    program's first start time that day. Earlier dates are looked up after aggregation.
    """
    program_key = ["tenant", "content_id"]
    program_day_key = [*program_key, "event_day"]
    air_dates = (
        schedule.selectExpr("tenant", "program_id AS content_id", "broadcast_start_ts")
        .dropna()
        .groupBy(*program_key, F.to_date("broadcast_start_ts").alias("event_day"))
        .agg(F.min("broadcast_start_ts").alias("first_start"))
    )
    plays = (
        valid.filter("event_type IN ('catchup', 'startover')")
        .withColumn("event_day", event_day())
        .dropna(subset=program_day_key)
    )
    daily_totals = (
        skew_safe_join(plays, air_dates, program_day_key, "left")
        .groupBy(
            *program_day_key,
            "event_type",
            F.expr("first_start <= start_time_ts AS aired_today")
        )
        .agg(F.count("*").alias("events"), F.sum(play_seconds()).alias("seconds"))
    )
    combined = daily_totals.unionByName(air_dates, allowMissingColumns=True)
    program_window = Window.partitionBy(*program_key).orderBy(F.unix_date("event_day"))
    last_aired = F.max("first_start").over(
        program_window.rangeBetween(Window.unboundedPreceding, -1)
    )
    with_delay = combined.withColumn(
        "days", F.datediff("event_day", F.to_date(last_aired))
    )
    delay_band = F.expr(
        """CASE WHEN aired_today THEN 'SAME_DAY' WHEN days IS NULL THEN 'NOT_AIRED'
        WHEN days <= 7 THEN 'WITHIN_WEEK' ELSE 'LATER' END AS delay_band"""
    )
    by_band = with_delay.filter("events IS NOT NULL").groupBy(
        *program_key, "event_type", delay_band
    )
    return by_band.agg(
        F.sum("events").alias("events"), F.sum("seconds").alias("watched_seconds")
    )
