"""Match linear (live) viewing events to the broadcast schedule.

Events have no channel id, so a linear event matches any slot of the same tenant that is airing
its program at the event's start time.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airtally.functions.clock import DAY, HOUR
from airtally.operators.intervals import (
    BUCKET_COLUMN,
    bucket_of,
    explode_to_buckets,
    merge_intervals,
    join_points_to_intervals,
)
from airtally.operators.joins import skew_safe_join, tiled_join
from airtally.operators.sieve import Sieve
from airtally.policy import SlotBounds

PLAY_INTERVAL = ("start_time_ts", "end_time_ts")
SLOT_INTERVAL = ("broadcast_start_ts", "broadcast_end_ts")
AIRED_PROGRAM_KEY = ("tenant", "program_id")
EVENT_SLOT_JOIN_KEYS = {"tenant": "tenant", "content_id": "program_id"}


def is_linear() -> Column:
    """Return whether an event is linear viewing. The result is never null."""
    return F.expr("event_type <=> 'linear'")


def filter_linear_events(events: DataFrame) -> DataFrame:
    """Keep only linear events. The `event_type` comparison is case- and whitespace-sensitive."""
    return events.filter("event_type = 'linear'")


def _starts_within(start: str, end: str, bounds: SlotBounds = "closed") -> Column:
    upper_bound_op = {"closed": "<=", "half_open": "<"}[bounds]
    return F.expr(f"{start} <= start_time_ts AND start_time_ts {upper_bound_op} {end}")


def airtime(schedule: DataFrame, *extra_keys: str) -> DataFrame:
    """Merge the staged schedule into on-air intervals per tenant and program, across channels.

    Events are matched against these intervals instead of individual slots. A program airing on
    many channels at once becomes one interval, which avoids a many-to-many join.
    """
    return merge_intervals(
        schedule, [*AIRED_PROGRAM_KEY, *extra_keys], *SLOT_INTERVAL, DAY
    )


def _join_airtime(
    events: DataFrame, on_air: DataFrame, bounds: SlotBounds, how: str
) -> DataFrame:
    join_condition = is_linear() & _starts_within("covered_from", "covered_to", bounds)
    joined = join_points_to_intervals(
        events, on_air, EVENT_SLOT_JOIN_KEYS, "start_time_ts", join_condition, DAY, how
    )
    return joined.drop("program_id")


def distinct_event_ids(matches: DataFrame) -> DataFrame:
    """Return the distinct non-null event ids."""
    return matches.select("event_id").dropna().distinct()


def schedule_matches(
    events: DataFrame, on_air: DataFrame, bounds: SlotBounds = "closed"
) -> DataFrame:
    """Return the ids of the linear events that start while their program is `on_air`."""
    return distinct_event_ids(
        _join_airtime(filter_linear_events(events), on_air, bounds, "left_semi")
    )


def flag_matched_ids(events: DataFrame, matches: DataFrame) -> DataFrame:
    """Add `has_schedule_match` by event id, so rows with the same id get the same flag."""
    matched_ids = matches.withColumn("has_schedule_match", F.lit(True))
    flagged = skew_safe_join(events, matched_ids, ["event_id"], "left")
    return flagged.withColumn(
        "has_schedule_match", F.col("has_schedule_match").isNotNull()
    )


def flag_schedule_match(
    events: DataFrame, on_air: DataFrame, bounds: SlotBounds = "closed"
) -> DataFrame:
    """Add `has_schedule_match`, evaluated per row. Only linear events are joined."""
    joined = _join_airtime(filter_linear_events(events), on_air, bounds, "left")
    flagged = joined.selectExpr("*", "covered_from IS NOT NULL AS has_schedule_match")
    non_linear_events = events.filter(~is_linear()).withColumn(
        "has_schedule_match", F.lit(False)
    )
    return flagged.drop("covered_from", "covered_to").unionByName(non_linear_events)


def with_first_match_date(events: DataFrame, schedule: DataFrame) -> DataFrame:
    """Add `matched_on`: the earliest `load_date` among the slots that match a linear event."""
    join_keys = ["event_type", "tenant", "content_id", "start_time_ts"]
    distinct_starts = filter_linear_events(events).select(*join_keys).distinct()
    matches = _join_airtime(
        distinct_starts, airtime(schedule, "load_date"), "closed", "inner"
    )
    first_match_dates = matches.groupBy(*join_keys).agg(
        F.min("load_date").alias("matched_on")
    )
    return skew_safe_join(events, first_match_dates, join_keys, "left")


def prefilter_events_by_schedule(events: DataFrame, schedule: DataFrame) -> DataFrame:
    """Keep events that start in an hour in which their program airs, with some false positives.

    Events are not shuffled, so a few slots can be matched cheaply against a long viewing history.
    """
    bucketed_slots = explode_to_buckets(schedule, *SLOT_INTERVAL, HOUR)
    keys = bucketed_slots.select(*AIRED_PROGRAM_KEY, BUCKET_COLUMN).toDF(
        *EVENT_SLOT_JOIN_KEYS, BUCKET_COLUMN
    )
    candidates, _ = Sieve(keys).split(
        events.withColumn(BUCKET_COLUMN, bucket_of("start_time_ts", HOUR))
    )
    return candidates.drop(BUCKET_COLUMN)


def event_slot_pairs(events: DataFrame, schedule: DataFrame) -> DataFrame:
    """Return one row per linear event and matching slot."""
    linear_events = filter_linear_events(events).select(
        "event_id", "tenant", "content_id", "start_time_ts"
    )
    slots = schedule.select(
        *AIRED_PROGRAM_KEY, "schedule_id", "channel_id", *SLOT_INTERVAL
    )
    pairs = tiled_join(
        linear_events.withColumn(BUCKET_COLUMN, bucket_of("start_time_ts", HOUR)),
        explode_to_buckets(slots, *SLOT_INTERVAL, HOUR).withColumnRenamed(
            "program_id", "content_id"
        ),
        [*EVENT_SLOT_JOIN_KEYS, BUCKET_COLUMN],
        _starts_within(*SLOT_INTERVAL),
    )
    return pairs.drop(BUCKET_COLUMN)
