"""Detect overlapping broadcast slots on the same channel."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airtally.functions.clock import DAY, HOUR
from airtally.functions.measures import viewing_minutes
from airtally.operators.intervals import BUCKET_COLUMN, bucket_of, explode_to_buckets
from airtally.operators.joins import skew_safe_join, tiled_join
from airtally.operators.matching import SLOT_INTERVAL
from airtally.operators.merge import repeat_rows

CHANNEL_KEY = ("tenant", "channel_id")
SEVERE_OVERLAP_MINUTES = 10


def _join_overlapping_slots(
    slots: DataFrame,
    keys: Sequence[str],
    extra_fields: str,
    pair_filter: str,
    bucket_seconds: int,
) -> DataFrame:
    """Self-join slots to find the overlapping pairs that satisfy `pair_filter`.

    Returns the keys plus `earlier` and `later`, both structs of `start`, `end` and `extra_fields`.
    Slots with the same start are paired in both orders.

    In every overlap the later start lies inside the other slot, even if the later slot is empty
    or inverted. Starts can therefore be joined by time bucket, avoiding a cross join per channel.
    """
    slot_struct = (
        f"struct(broadcast_start_ts AS start, broadcast_end_ts AS end, {extra_fields})"
    )
    bucketed_slots = explode_to_buckets(slots, *SLOT_INTERVAL, bucket_seconds)
    bucketed_starts = slots.withColumn(
        BUCKET_COLUMN, bucket_of("broadcast_start_ts", bucket_seconds)
    )
    overlap_condition = """earlier.start <= later.start
        AND earlier.start < later.end AND later.start < earlier.end"""
    return tiled_join(
        bucketed_slots.selectExpr(*keys, BUCKET_COLUMN, f"{slot_struct} AS earlier"),
        bucketed_starts.selectExpr(*keys, BUCKET_COLUMN, f"{slot_struct} AS later"),
        [*keys, BUCKET_COLUMN],
        F.expr(overlap_condition) & F.expr(pair_filter),
    ).drop(BUCKET_COLUMN)


def overlap_pairs(
    schedule: DataFrame,
    keys: Sequence[str] = CHANNEL_KEY,
    bucket_seconds: int = HOUR,
    known: DataFrame | None = None,
) -> DataFrame:
    """Pair staged slots that have different ids and each start before the other ends.

    Returns the keys, two structs `earlier` and `later` (`id`, `start`, `end`), and `pairs`: the
    number of schedule row pairs represented, since duplicates are aggregated before the join.
    With `known`, the slots published before `schedule`, only pairs with a new row are counted.
    """
    columns = [*keys, "schedule_id", *SLOT_INTERVAL]
    slots = schedule.select(*columns, F.lit(False).alias("is_known"))
    if known is not None:
        slots = slots.union(known.select(*columns, F.lit(True)))
    slot_counts = (
        slots.dropna()
        .groupBy(*columns)
        .agg(F.count("*").alias("copies"), F.count_if("is_known").alias("known_copies"))
    )
    unique_pair_filter = "earlier.id != later.id AND (earlier.start < later.start OR earlier.id < later.id)"
    extra_fields = "schedule_id AS id, copies, known_copies AS known"
    overlaps = _join_overlapping_slots(
        slot_counts, keys, extra_fields, unique_pair_filter, bucket_seconds
    )
    pair_count_expr = (
        "earlier.copies * later.copies - earlier.known * later.known AS pairs"
    )
    return overlaps.selectExpr(*keys, "earlier", "later", pair_count_expr).filter(
        "pairs > 0"
    )


def find_overlapping_intervals(
    schedule: DataFrame, bucket_seconds: int = HOUR
) -> DataFrame:
    """Find overlaps between a channel's distinct intervals, to count pairs without listing them.

    `earlier` and `later` have a `start` and an `end`, and the minimum (`low`) and maximum (`high`)
    id among the slots with those bounds. For any two intervals, `pairs` sums to their row count
    in the overlap report: one row counts all combinations, and negative rows subtract those that
    share a schedule id.
    """
    columns = [*CHANNEL_KEY, "schedule_id", *SLOT_INTERVAL]
    grouping_sets_expr = "inline(array(struct(false one_id, '' owner), struct(true one_id, schedule_id owner)))"
    keys = [*CHANNEL_KEY, "one_id", "owner"]
    intervals = (
        schedule.dropna(subset=columns)
        .selectExpr(*columns, grouping_sets_expr)
        .groupBy(*keys, *SLOT_INTERVAL)
        .agg(
            *map(
                F.expr,
                ("count(*) rows", "min(schedule_id) low", "max(schedule_id) high"),
            )
        )
    )
    unique_pair_filter = "earlier.start < later.start OR earlier.end <= later.end"
    pair_count_expr = """if(earlier = later, earlier.rows * (earlier.rows - 1) div 2,
        earlier.rows * later.rows) * if(one_id, -1, 1) AS pairs"""
    overlaps = _join_overlapping_slots(
        intervals, keys, "rows, low, high", unique_pair_filter, bucket_seconds
    )
    return overlaps.selectExpr(
        *CHANNEL_KEY, "earlier", "later", pair_count_expr
    ).filter("pairs != 0")


def compute_overlap_window(pairs: DataFrame) -> DataFrame:
    """Return each pair's ids in lexicographic order, with the overlap's start, end and minutes."""
    overlaps = pairs.selectExpr(
        "* EXCEPT (earlier, later)",
        "least(earlier.id, later.id) AS schedule_id_1",
        "greatest(earlier.id, later.id) AS schedule_id_2",
        "later.start AS overlap_start",
        "least(earlier.end, later.end) AS overlap_end",
    )
    return overlaps.withColumn(
        "overlap_minutes", viewing_minutes("overlap_start", "overlap_end")
    )


def flag_severe(
    overlaps: DataFrame, severe_minutes: float = SEVERE_OVERLAP_MINUTES
) -> DataFrame:
    """Add `is_severe_overlap`: whether the overlap is strictly longer than `severe_minutes`."""
    return overlaps.withColumn(
        "is_severe_overlap", F.col("overlap_minutes") > severe_minutes
    )


def conflicts(
    schedule: DataFrame,
    known: DataFrame | None = None,
    severe_minutes: float = SEVERE_OVERLAP_MINUTES,
) -> DataFrame:
    """Return the compact overlap report, with a `pairs` count instead of duplicate rows."""
    return flag_severe(
        compute_overlap_window(overlap_pairs(schedule, known=known)), severe_minutes
    )


def schedule_overlaps(
    schedule: DataFrame,
    known: DataFrame | None = None,
    severe_minutes: float = SEVERE_OVERLAP_MINUTES,
) -> DataFrame:
    """Return the overlap report: one row per pair of schedule rows that overlap on a channel."""
    return repeat_rows(conflicts(schedule, known, severe_minutes), "pairs")


def find_spanning_overlaps(
    schedule: DataFrame, severe_minutes: float = SEVERE_OVERLAP_MINUTES
) -> DataFrame:
    """Return at most two overlaps per slot, preserving overlap graph connectivity and severity.

    Each slot is paired with the latest-ending slot that started before it, and with the longest
    slot that has the same start. Any other slot that it overlaps also overlaps one of those two,
    for at least as long. An empty or inverted slot is positioned at its end time, since the slots
    that overlap it must start before then.
    """
    group_cols = [*CHANNEL_KEY, BUCKET_COLUMN]
    slots = schedule.dropna(
        subset=[*CHANNEL_KEY, "schedule_id", *SLOT_INTERVAL]
    ).selectExpr(
        *CHANNEL_KEY,
        "least(broadcast_start_ts, broadcast_end_ts) AS moment",
        "broadcast_end_ts",
        "struct(broadcast_end_ts AS end, schedule_id AS id, broadcast_start_ts AS start) AS later",
    )
    has_positive_duration = "later.start < later.end"
    grouped_by_start = explode_to_buckets(
        slots, "moment", "broadcast_end_ts", DAY
    ).groupBy(*group_cols, "moment")
    longest_per_start = grouped_by_start.agg(
        F.expr(f"max(later) FILTER (WHERE {has_positive_duration}) AS longest")
    )
    ordered_window = Window.partitionBy(*group_cols).orderBy("moment")
    longest_before = F.max("longest").over(
        ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    candidates = longest_per_start.withColumn("longest_before", longest_before)

    bucketed_starts = slots.withColumn(BUCKET_COLUMN, bucket_of("moment", DAY))
    pairs = skew_safe_join(
        bucketed_starts, candidates, [*group_cols, "moment"]
    ).selectExpr(
        *CHANNEL_KEY,
        f"explode(array(longest_before, if({has_positive_duration}, longest, NULL))) AS earlier",
        "later",
    )
    overlaps = pairs.filter("earlier.id != later.id AND later.start < earlier.end")
    return flag_severe(compute_overlap_window(overlaps), severe_minutes)


def sort_overlap_report(overlaps: DataFrame) -> DataFrame:
    """Sort the report by channel, longest overlap first."""
    return overlaps.orderBy(
        *CHANNEL_KEY, F.desc("overlap_minutes"), "schedule_id_1", "schedule_id_2"
    )
