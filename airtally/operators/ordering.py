"""Lag/lead, as-of joins and row numbering without sorting a whole key or table in one task.

All operators work in two phases. Rows are first sorted within small ranges, in parallel. Only a
summary of each range, two rows at most, is then sorted across the ranges.
"""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airtally.functions.clock import DAY, MINUTE, epoch_seconds, period_number
from airtally.operators.joins import skew_safe_join
from airtally.workspace import store


def with_adjacent_row(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    direction: Literal["previous", "next"],
    period_seconds: int = 10 * MINUTE,
) -> DataFrame:
    """Add a struct named `direction` with the `order_by` values of the key's previous or next row.

    The first `order_by` column must be a non-null timestamp, and the `order_by` values must be
    unique within each key.
    """
    offset_fn, reverse_offset_fn = (
        (F.lag, F.lead) if direction == "previous" else (F.lead, F.lag)
    )
    order_values = F.struct(*order_by)
    period_window = Window.partitionBy(*keys, "_period").orderBy(*order_by)
    with_local_neighbours = df.withColumn(
        "_period", period_number(order_by[0], period_seconds)
    ).withColumns(
        {
            direction: offset_fn(order_values).over(period_window),
            "_other_side": reverse_offset_fn(order_by[0]).over(period_window),
        }
    )
    is_interior = F.col(direction).isNotNull() & F.col("_other_side").isNotNull()
    boundary_window = Window.partitionBy(
        *keys, F.when(is_interior, F.col("_period"))
    ).orderBy(*order_by)
    neighbour = F.coalesce(direction, offset_fn(order_values).over(boundary_window))
    return with_local_neighbours.withColumn(direction, neighbour).drop(
        "_period", "_other_side"
    )


def join_asof_bidirectional(
    points: DataFrame, lookup: DataFrame, keys: Sequence[str], time_col: str
) -> DataFrame:
    """Perform a backward and a forward as-of join, with no limit on the time difference.

    `lookup` has the keys, `time_col` and a `mark` column; timestamp ties go to the smallest `mark`.
    Each point gets `before` and `after`, structs of `time` and `mark`, or null if there is no match.
    """
    point_rows = points.select(*keys, time_col, F.lit(True).alias("asked"))
    lookup_rows = lookup.select(
        *keys, time_col, F.struct(F.col(time_col).alias("time"), "mark").alias("here")
    )
    timeline = (
        point_rows.unionByName(lookup_rows, allowMissingColumns=True)
        .dropna(subset=[*keys, time_col])
        .withColumn("_day", period_number(time_col, DAY))
    )

    preceding_window = Window.partitionBy(*keys).rowsBetween(
        Window.unboundedPreceding, -1
    )
    latest_first_key = F.when(
        F.isnotnull("here"), F.struct(-epoch_seconds(time_col), "here")
    )
    daily_bounds = timeline.groupBy(*keys, "_day").agg(
        F.min("here").alias("first"), F.min(latest_first_key)["here"].alias("last")
    )
    cross_day_matches = daily_bounds.select(
        *keys,
        "_day",
        F.max("last").over(preceding_window.orderBy("_day")).alias("day_before"),
        F.min("first")
        .over(preceding_window.orderBy(F.desc("_day")))
        .alias("day_after"),
    )

    running_window = Window.partitionBy(*keys, "_day").rowsBetween(
        Window.unboundedPreceding, 0
    )
    per_timestamp = timeline.groupBy(*keys, "_day", time_col).agg(
        F.min("here").alias("here"), F.bool_or("asked").alias("asked")
    )
    same_day_matches = per_timestamp.withColumns(
        {
            "before": F.max("here").over(running_window.orderBy(time_col)),
            "after": F.min("here").over(running_window.orderBy(F.desc(time_col))),
        }
    ).filter("asked")

    matches = skew_safe_join(
        same_day_matches, cross_day_matches, [*keys, "_day"]
    ).select(
        *keys,
        time_col,
        F.coalesce("before", "day_before").alias("before"),
        F.coalesce("after", "day_after").alias("after"),
    )
    return skew_safe_join(points, matches, [*keys, time_col], "left")


def with_global_row_number(df: DataFrame, *order_by: Column | str) -> DataFrame:
    """Add `position`: the 1-based row number when the whole DataFrame is sorted by `order_by`."""
    id_cols = {
        "_range": F.spark_partition_id(),
        "_serial": F.monotonically_increasing_id(),
    }
    numbered = store(df.orderBy(*order_by).withColumns(id_cols), "sorted")
    partition_stats = numbered.groupBy("_range").agg(
        F.expr("count(*) rows"), F.expr("min(_serial) lowest")
    )
    rows_before = F.sum("rows").over(Window.orderBy("_range")) - F.col("rows")
    offsets = partition_stats.select(
        "_range", (rows_before - F.col("lowest") + 1).alias("_offset")
    )
    joined = skew_safe_join(numbered, offsets, ["_range"])
    return joined.select(*df.columns, F.expr("_serial + _offset AS position"))
