"""Interval joins and sweep-line operators that use time bucketing to avoid key skew.

Time is divided into fixed-width periods, which map to buckets modulo `NUM_BUCKETS`. An interval
is replicated to the bucket of every period it touches, so each bucket has all the rows needed
to evaluate its own timestamps. This splits a hot channel, program or account into many small,
independent groups. The modulo caps replication: even an interval with an erroneous far-future
end appears at most once per bucket. Results are determined by exact timestamp comparisons; the
bucket width only trades replication against the number of comparisons.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airtally.functions import ColumnOrName
from airtally.functions.clock import HOUR, epoch_seconds, period_number, seconds_between
from airtally.operators.joins import (
    JoinKeys,
    normalize_join_keys,
    skew_safe_join,
    tiled_join,
)

NUM_BUCKETS = 1024
BUCKET_COLUMN = "time_bucket"


def bucket_of(time_col: ColumnOrName, bucket_seconds: int) -> Column:
    """Return the bucket number for a timestamp."""
    return F.pmod(period_number(time_col, bucket_seconds), NUM_BUCKETS)


def _next_period_in_bucket(time_col: ColumnOrName, bucket_seconds: int) -> Column:
    """Return the first period in the row's bucket that contains or follows `time_col`."""
    period = period_number(time_col, bucket_seconds)
    return period + F.pmod(F.col(BUCKET_COLUMN) - period, NUM_BUCKETS)


def seconds_in_bucket(start_col: str, end_col: str, bucket_seconds: int) -> Column:
    """Return the seconds of an interval in the row's bucket, ignoring repeats after wraparound."""
    period_start = _next_period_in_bucket(start_col, bucket_seconds) * bucket_seconds
    return F.least(epoch_seconds(end_col), period_start + bucket_seconds) - F.greatest(
        epoch_seconds(start_col), period_start
    )


def explode_to_buckets(
    intervals: DataFrame, start_col: str, end_col: str, bucket_seconds: int
) -> DataFrame:
    """Explode each interval into one row per bucket, from its start to its end inclusive.

    Intervals that have a null bound or end before they start are dropped.
    """
    first_period = period_number(start_col, bucket_seconds)
    last_period = F.least(
        period_number(end_col, bucket_seconds), first_period + (NUM_BUCKETS - 1)
    )
    periods = F.when(
        F.col(start_col) <= F.col(end_col), F.sequence(first_period, last_period)
    )
    exploded = intervals.withColumn(BUCKET_COLUMN, F.explode(periods))
    return exploded.withColumn(BUCKET_COLUMN, F.pmod(BUCKET_COLUMN, NUM_BUCKETS))


def join_points_to_intervals(
    points: DataFrame,
    bucketed_intervals: DataFrame,
    keys: JoinKeys,
    time_col: str,
    where: Column,
    bucket_seconds: int,
    how: str = "inner",
) -> DataFrame:
    """Join each point to the intervals in its time bucket that satisfy `where`.

    `bucketed_intervals` must have been bucketed with the same `bucket_seconds`. Points are not
    replicated, so each pair appears once.
    """
    bucketed_points = points.withColumn(
        BUCKET_COLUMN, bucket_of(time_col, bucket_seconds)
    )
    join_keys = {**normalize_join_keys(keys), BUCKET_COLUMN: BUCKET_COLUMN}
    return skew_safe_join(
        bucketed_points, bucketed_intervals, join_keys, how, where
    ).drop(BUCKET_COLUMN)


def join_overlapping(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_interval: tuple[str, str],
    right_interval: tuple[str, str],
    bucket_seconds: int = HOUR,
) -> DataFrame:
    """Join overlapping intervals and add their intersection as `shared_start` and `shared_end`.

    Two intervals may share many buckets. To avoid duplicates, a pair is kept only in the bucket
    where its overlap starts.
    """
    shared_start = F.greatest(left_interval[0], right_interval[0])
    shared_end = F.least(left_interval[1], right_interval[1])
    pairs = tiled_join(
        explode_to_buckets(left, *left_interval, bucket_seconds),
        explode_to_buckets(right, *right_interval, bucket_seconds),
        [*keys, BUCKET_COLUMN],
        where=(shared_start < shared_end)
        & (bucket_of(shared_start, bucket_seconds) == F.col(BUCKET_COLUMN)),
    )
    return pairs.withColumns(
        {"shared_start": shared_start, "shared_end": shared_end}
    ).drop(BUCKET_COLUMN)


def merge_intervals(
    intervals: DataFrame,
    keys: Sequence[str],
    start_col: str,
    end_col: str,
    bucket_seconds: int,
) -> DataFrame:
    """Merge intervals per key and bucket into ranges from `covered_from` to `covered_to`.

    Merged ranges in a bucket neither overlap nor touch, so a timestamp joins at most one of them
    no matter how many input intervals contain it. Intervals with identical bounds are combined
    before the shuffle.
    """
    gap_duration = F.make_interval(
        secs=seconds_between(start_col, end_col) + F.expr("0.000001")
    )
    sessions = explode_to_buckets(
        intervals, start_col, end_col, bucket_seconds
    ).groupBy(*keys, BUCKET_COLUMN, F.session_window(start_col, gap_duration))
    bounds = F.min(start_col).alias("covered_from"), F.max(end_col).alias("covered_to")
    return sessions.agg(*bounds).drop("session_window")


def sweep_line(
    intervals: DataFrame,
    keys: Sequence[str],
    start_col: str,
    end_col: str,
    bucket_seconds: int,
) -> DataFrame:
    """Count concurrent intervals per key at each `moment` where an interval starts or ends.

    `opened` counts the intervals starting at that time, `depth_before` those active just before
    it, and `depth` those active from then on. Intervals are half-open: `[start, end)`. Boundaries
    are aggregated per second before sorting, so window partition size is bounded by the time
    range rather than the row count.
    """
    group_cols = [*keys, BUCKET_COLUMN]
    non_empty = intervals.filter(F.col(start_col) < F.col(end_col)).select(
        *keys, start_col, end_col
    )
    boundaries = explode_to_buckets(
        non_empty, start_col, end_col, bucket_seconds
    ).selectExpr(
        *group_cols, f"stack(2, `{start_col}`, 1, `{end_col}`, -1) AS (moment, step)"
    )
    deltas = boundaries.groupBy(*group_cols, "moment").agg(
        F.expr("count_if(step > 0) AS opened"), F.expr("sum(step) AS change")
    )
    running_window = (
        Window.partitionBy(*group_cols)
        .orderBy("moment")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        deltas.withColumn("depth", F.sum("change").over(running_window))
        .filter(bucket_of("moment", bucket_seconds) == F.col(BUCKET_COLUMN))
        .selectExpr(
            *keys, "moment", "opened", "depth - change AS depth_before", "depth"
        )
    )


def _split_at_boundaries(
    bucketed_intervals: DataFrame,
    group_cols: Sequence[str],
    start_col: str,
    end_col: str,
) -> DataFrame:
    """Split each bucket into segments at interval boundaries.

    Each segment has the active interval count (`depth`) and the most recently started interval
    (`newest`), which may have already ended.
    """
    boundaries = bucketed_intervals.selectExpr(
        *group_cols,
        f"stack(2, `{start_col}`, copies, opener, `{end_col}`, -copies, NULL) AS (moment, step, opener)",
    )
    deltas = boundaries.groupBy(*group_cols, "moment").agg(
        F.sum("step").alias("change"), F.min("opener").alias("opener")
    )
    ordered_window = Window.partitionBy(*group_cols).orderBy("moment")
    running_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return deltas.select(
        *group_cols,
        "moment",
        F.lead("moment").over(ordered_window).alias("until"),
        F.sum("change").over(running_window).alias("depth"),
        F.min("opener").over(running_window).alias("newest"),
    )


def flatten_to_latest_interval(
    intervals: DataFrame,
    keys: Sequence[str],
    start_col: str,
    end_col: str,
    tie_breakers: Sequence[str],
    bucket_seconds: int = HOUR,
) -> DataFrame:
    """Flatten overlapping intervals into a bucketed timeline of the latest active interval.

    Each row covers `[moment, until)`. `depth` is the number of active intervals, and `top` holds
    the start and the `tie_breakers` of the one that started last; ties go to the smaller values,
    nulls last. `top` is null when no interval is active. A bucket's rows are valid only at, and
    immediately before, the timestamps that map to that bucket.

    The most recently started interval is usually still active, and a running minimum finds it.
    A join is needed only where it ends before an older interval does, to find the one that
    resumes. Intervals with identical bounds are combined first, and all later steps reuse one
    shuffle by bucket.
    """
    group_cols = [*keys, BUCKET_COLUMN]
    sort_keys = [(-epoch_seconds(start_col)).alias("age")]
    for name in tie_breakers:
        sort_keys += [F.isnull(name).alias(f"no_{name}"), F.col(name)]
    non_empty = intervals.filter(F.col(start_col) < F.col(end_col))
    deduplicated = non_empty.groupBy(*keys, start_col, end_col).agg(
        F.min(F.struct(*sort_keys, start_col)).alias("span"),
        F.count("*").alias("copies"),
    )
    interval_struct = F.expr(
        f"struct(span, `{start_col}` - `{end_col}` AS shortness, `{end_col}` AS end, copies)"
    )
    # Filter explicitly: the join would infer this filter on one side only, preventing shuffle reuse.
    exploded = explode_to_buckets(
        deduplicated, start_col, end_col, bucket_seconds
    ).filter(F.isnotnull(BUCKET_COLUMN))
    bucketed_intervals = exploded.repartition(*group_cols).withColumn(
        "opener", interval_struct
    )

    last_period = period_number(F.coalesce("until", "moment"), bucket_seconds)
    segments = (
        _split_at_boundaries(bucketed_intervals, group_cols, start_col, end_col)
        .filter(_next_period_in_bucket("moment", bucket_seconds) <= last_period)
        .selectExpr(
            "* EXCEPT (newest)",
            "CASE WHEN newest.end > moment THEN newest.span END AS still_running",
            "newest.end <= moment AND depth > 0 AS resumes",
        )
    )
    right_aliases = {name: f"_beneath_{name}" for name in group_cols}
    join_condition = F.expr(f"`{start_col}` <= moment AND moment < `{end_col}`")
    for left_col, right_col in right_aliases.items():
        join_condition &= F.col(left_col) == F.col(right_col)
    aliased_intervals = bucketed_intervals.withColumnsRenamed(right_aliases)
    candidates = segments.filter("resumes").join(
        aliased_intervals, join_condition, "left"
    )
    segment_cols = [*group_cols, "moment", "until", "depth"]
    resumed = candidates.groupBy(*segment_cols).agg(
        F.min("opener")["span"].alias("top")
    )
    return resumed.union(
        segments.filter("NOT resumes <=> true").select(*segment_cols, "still_running")
    )
