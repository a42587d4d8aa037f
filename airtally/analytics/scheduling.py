"""Broadcast schedule quality: conflicts, gaps and overlap resolution."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airtally.functions.clock import DAY, HOUR, seconds_between
from airtally.functions.measures import hundredths, viewing_minutes
from airtally.operators.graph import connected_components
from airtally.operators.intervals import (
    BUCKET_COLUMN,
    bucket_of,
    flatten_to_latest_interval,
    sweep_line,
)
from airtally.operators.joins import skew_safe_join
from airtally.operators.matching import SLOT_INTERVAL
from airtally.operators.ordering import with_adjacent_row
from airtally.operators.overlaps import (
    CHANNEL_KEY,
    SEVERE_OVERLAP_MINUTES,
    find_overlapping_intervals,
    find_spanning_overlaps,
)
from airtally.workspace import store


def summarize_daily_conflicts(
    schedule: DataFrame, severe_minutes: float = SEVERE_OVERLAP_MINUTES
) -> DataFrame:
    """Summarize the overlaps in a staged schedule by channel and overlap start date.

    Slots with identical intervals are first collapsed into one weighted row to avoid a pairwise
    join between them.
    """
    day_key = [*CHANNEL_KEY, "conflict_day"]
    overlap_minutes = viewing_minutes(
        "later.start", F.least("earlier.end", "later.end")
    )
    # Emit a row for both intervals of an overlap. Only the first is weighted, so it counts once.
    overlap_sides = find_overlapping_intervals(schedule).select(
        *CHANNEL_KEY,
        F.to_date("later.start").alias("conflict_day"),
        overlap_minutes.alias("minutes"),
        F.expr(
            "stack(2, earlier, later, pairs, later, earlier, 0L) AS (own, other, weight)"
        ),
    )
    interval_cols = F.expr("own.start AS broadcast_start_ts"), F.expr(
        "own.end AS broadcast_end_ts"
    )
    interval_stats = overlap_sides.groupBy(*day_key, *interval_cols).agg(
        F.sum("weight").alias("pairs"),
        F.sum((F.col("minutes") > severe_minutes).cast("int") * F.col("weight")).alias(
            "severe"
        ),
        F.sum(hundredths("minutes") * F.col("weight")).alias("hundredths"),
        F.expr(
            "max(if(own.low = other.high AND own.high = other.low, NULL, minutes)) AS worst"
        ),
    )
    interval_stats = store(interval_stats, "conflicting-times")
    totals = interval_stats.groupBy(*day_key).agg(
        F.sum("pairs").alias("overlap_pairs"),
        F.sum("severe").alias("severe_pairs"),
        (F.sum("hundredths") / 100).alias("total_overlap_minutes"),
        F.max("worst").alias("worst_overlap_minutes"),
    )
    # Every schedule id in two overlapping intervals is in conflict, unless both have the same sole id.
    conflicting_slots = skew_safe_join(
        schedule,
        interval_stats.filter("worst IS NOT NULL"),
        [*CHANNEL_KEY, *SLOT_INTERVAL],
    )
    slot_counts = conflicting_slots.groupBy(*day_key).agg(
        F.count_distinct("schedule_id").alias("slots_involved")
    )
    return (
        totals.join(slot_counts, day_key)
        .filter("overlap_pairs > 0")
        .select(
            *day_key,
            "overlap_pairs",
            "severe_pairs",
            "slots_involved",
            "total_overlap_minutes",
            "worst_overlap_minutes",
        )
    )


def cluster_conflicts(schedule: DataFrame) -> DataFrame:
    """Cluster conflicting slots into the connected components of the overlap graph.

    The cost is linear in the number of slots, however many of them overlap each other.
    """
    node_exprs = (
        f"struct(tenant, channel_id, schedule_id_{suffix} AS schedule_id) AS {alias}"
        for suffix, alias in ((1, "a"), (2, "b"))
    )
    edges = store(
        find_spanning_overlaps(schedule).selectExpr(*node_exprs, "is_severe_overlap"),
        "links",
    )
    components = connected_components(edges)
    severe_nodes = edges.filter("is_severe_overlap").selectExpr("a AS node").distinct()
    severe_slots = skew_safe_join(components, severe_nodes, ["node"], "left_semi")
    severe_components = severe_slots.selectExpr(
        "component", "true AS severe"
    ).distinct()
    return skew_safe_join(
        components, severe_components, ["component"], "left"
    ).selectExpr(
        "node.*",
        "component.schedule_id AS cluster_id",
        "component_size AS cluster_size",
        "severe IS NOT NULL AS has_severe",
    )


def find_schedule_gaps(schedule: DataFrame) -> DataFrame:
    """Return the unscheduled intervals between each channel's first and last slot."""
    boundaries = sweep_line(
        schedule.dropna(subset=CHANNEL_KEY), CHANNEL_KEY, *SLOT_INTERVAL, DAY
    )
    coverage_changes = boundaries.filter("depth = 0 OR depth_before = 0")
    with_next = with_adjacent_row(
        coverage_changes, CHANNEL_KEY, ["moment"], "next", DAY
    )
    return with_next.filter("depth = 0 AND next IS NOT NULL").select(
        *CHANNEL_KEY,
        F.col("moment").alias("gap_start"),
        F.col("next.moment").alias("gap_end"),
        seconds_between("moment", "next.moment").alias("gap_seconds"),
    )


def resolve_timeline(schedule: DataFrame) -> DataFrame:
    """Resolve each channel's schedule into non-overlapping segments with one slot each.

    The latest-starting slot takes precedence, and an interrupted slot resumes if it ends after the
    interruption. Ties are broken by smallest schedule id, then program id.
    """
    slot_cols = ["schedule_id", "program_id"]
    slots = schedule.dropna(subset=[*CHANNEL_KEY, "schedule_id"])
    timeline = flatten_to_latest_interval(
        slots, CHANNEL_KEY, *SLOT_INTERVAL, slot_cols, HOUR
    ).select(
        *CHANNEL_KEY, BUCKET_COLUMN, "moment", *(f"top.{name}" for name in slot_cols)
    )
    previous_slot = F.lag(F.struct(*slot_cols)).over(
        Window.partitionBy(*CHANNEL_KEY, BUCKET_COLUMN).orderBy("moment")
    )
    slot_changes = timeline.withColumn(
        "unchanged", previous_slot.eqNullSafe(F.struct(*slot_cols))
    ).filter(~F.col("unchanged") & (bucket_of("moment", HOUR) == F.col(BUCKET_COLUMN)))
    with_next = with_adjacent_row(slot_changes, CHANNEL_KEY, ["moment"], "next", DAY)
    return with_next.filter("schedule_id IS NOT NULL").selectExpr(
        *CHANNEL_KEY,
        "moment AS segment_start",
        "next.moment AS segment_end",
        *slot_cols,
    )
