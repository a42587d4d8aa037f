"""Approximate aggregations using bounded-size sketches, for when exact counts are too expensive.

Audiences are theta sketches, which retain the smallest hashes of the user ids. They are exact
up to capacity, support union and intersection, and are unaffected by row order or duplicates.
"""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airtally.functions.measures import event_day
from airtally.operators.joins import skew_safe_join
from airtally.workspace import checkpoint

# A sketch retains 2**14 hashes: 128 KiB at most, for a standard error of 0.8%.
SKETCH_BITS = 14
ALL_TENANTS = "all"

_GENRE_BLOCKS = 16

# Every scan task emits one sketch per group. Pre-merge them in this many buckets so that no task
# merges more than about a thousand sketches, even with a million scan tasks.
MERGE_BUCKETS = 1024


def _audience_sketch_agg() -> Column:
    return F.theta_sketch_agg("user_id", SKETCH_BITS)


def _lot() -> Column:
    return (F.spark_partition_id() % MERGE_BUCKETS).alias("lot")


def _build_audience_sketches(events: DataFrame, *keys: str) -> DataFrame:
    """Compute each group's `events` count and `audience` sketch with a two-stage aggregation."""
    bucketed = events.withColumn("lot", _lot()).groupBy(*keys, "lot")
    partial = bucketed.agg(
        F.count("*").alias("events"), _audience_sketch_agg().alias("audience")
    )
    merged = F.theta_union_agg("audience", SKETCH_BITS).alias("audience")
    return partial.groupBy(*keys).agg(F.sum("events").alias("events"), merged)


def estimate_program_reach(valid: DataFrame) -> DataFrame:
    """Return the exact event count and approximate distinct viewers per tenant and program."""
    keys = ["tenant", "content_id"]
    sketches = _build_audience_sketches(valid.select(*keys, "user_id").dropna(), *keys)
    estimate = F.theta_sketch_estimate("audience").alias("approx_viewers")
    return sketches.select(*keys, "events", estimate)


def daily_audiences(valid: DataFrame) -> DataFrame:
    """Build an `audience` sketch and event count per tenant and day, for storage and rollup."""
    events = valid.select("tenant", event_day(), "user_id").dropna()
    return _build_audience_sketches(events, "tenant", "event_day")


def roll_up_reach(daily_sketches: DataFrame) -> DataFrame:
    """Roll up `daily_audiences` to day, week, month and all-time reach, per tenant and overall."""
    periods = daily_sketches.selectExpr(
        "*",
        """stack(4, 'day', event_day, 'week', trunc(event_day, 'week'),
            'month', trunc(event_day, 'month'), 'all', NULL) AS (grain, period_start)""",
    ).withColumn("tenant", F.explode(F.array("tenant", F.lit(ALL_TENANTS))))
    estimate = F.theta_sketch_estimate(F.theta_union_agg("audience", SKETCH_BITS))
    return periods.groupBy("tenant", "grain", "period_start").agg(
        F.sum("events").alias("events"), estimate.alias("approx_viewers")
    )


def estimate_genre_overlaps(enriched: DataFrame) -> DataFrame:
    """Estimate the audience union and intersection sizes for each pair of genres.

    The self-join runs on one sketch per genre rather than on viewer rows. Genres are hashed into
    blocks used as the join key, so the work stays distributed even with many misspelled genres.
    """
    events = enriched.select("genre", "user_id").dropna()
    sketches = checkpoint(_build_audience_sketches(events, "genre"))
    all_blocks_expr = f"explode(sequence(0L, {_GENRE_BLOCKS - 1})) AS block"
    hash_block_expr = f"pmod(xxhash64(genre), {_GENRE_BLOCKS}) AS block"
    pairs = skew_safe_join(
        sketches.selectExpr(
            "genre AS genre_1", "audience AS audience_1", all_blocks_expr
        ),
        sketches.selectExpr(
            "genre AS genre_2", "audience AS audience_2", hash_block_expr
        ),
        ["block"],
        where=F.expr("genre_1 < genre_2"),
    )
    combined = F.theta_sketch_estimate(
        F.theta_union("audience_1", "audience_2", SKETCH_BITS)
    )
    shared = F.theta_sketch_estimate(F.theta_intersection("audience_1", "audience_2"))
    return pairs.select(
        "genre_1",
        "genre_2",
        combined.alias("approx_combined"),
        F.least(shared, combined).alias("approx_shared"),
    )


def estimate_viewing_quantiles(
    enriched: DataFrame,
    percentiles: Sequence[int] = (50, 90, 99),
    rank_error: float = 0.001,
) -> DataFrame:
    """Estimate duration and completion percentiles by genre and event type, within `rank_error`."""
    keys = ["genre", "event_type"]
    measures = ["viewing_duration_minutes", "completion_rate"]
    values = enriched.unpivot(keys, measures, "measure", "value").dropna(subset="value")
    quantiles = F.percentile_approx(
        "value", [p / 100 for p in percentiles], ceil(1 / rank_error)
    )
    return values.groupBy(*keys, "measure").agg(
        F.count("*").alias("value_count"),
        *(quantiles[index].alias(f"p{p}") for index, p in enumerate(percentiles)),
    )


def hot_programs(events: DataFrame, share: float = 0.002) -> DataFrame:
    """Find heavy hitters: (tenant, program) pairs with at least `share` of all events.

    Every such pair is returned, and none below half of `share`. A frequent-items sketch with m
    counters has an error of at most 3.5 / m of the row count. Sizing it for an error within a
    quarter of `share` and filtering at three quarters of `share` satisfies both guarantees.
    """
    counters = ceil(16 / share)
    top_k = ceil(2 / share)
    pairs = events.select("tenant", "content_id").dropna()
    partial = (
        pairs.withColumn("lot", _lot())
        .groupBy("lot")
        .agg(
            F.expr(
                f"approx_top_k_accumulate(to_json(array(tenant, content_id)), {counters}) sketch"
            ),
            F.count("*").alias("events"),
        )
    )
    # Group by a constant so empty partitions emit no sketch, as Spark cannot combine those.
    merged = partial.groupBy(F.lit(True)).agg(
        F.expr(f"approx_top_k_combine(sketch, {counters}) AS sketch"),
        F.sum("events").alias("total_events"),
    )
    estimates = merged.withColumn(
        "frequent", F.expr(f"approx_top_k_estimate(sketch, {top_k})")
    )
    candidates = estimates.select(F.inline("frequent"), "total_events")
    pair = F.from_json("item", "array<string>")
    return candidates.filter(
        F.col("count") >= F.col("total_events") * (0.75 * share)
    ).select(
        pair[0].alias("tenant"),
        pair[1].alias("content_id"),
        F.col("count").alias("approx_events"),
        "total_events",
    )
