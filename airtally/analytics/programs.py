"""Program viewing metrics: totals, cube aggregates, daily rankings and completion curves."""

from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airtally.functions.measures import event_day, exact_mean, exact_sum, hundredths
from airtally.operators.joins import skew_safe_join
from airtally.workspace import checkpoint, store

CUBE_DIMENSIONS = ("tenant", "genre", "event_type", "device_type")
COMPLETION_MILESTONES = range(10, 101, 10)


def compute_program_totals(enriched: DataFrame) -> DataFrame:
    """Compute event count, distinct viewers, minutes and mean completion rate per program."""
    return enriched.groupBy("program_id").agg(
        F.count("*").alias("events"),
        F.count_distinct("user_id").alias("viewers"),
        exact_sum("viewing_duration_minutes").alias("total_viewing_minutes"),
        exact_mean("completion_rate").alias("average_completion_rate"),
    )


def _build_label_sql(name: str) -> str:
    """Return SQL for a null-safe label, length-prefixed so concatenated labels cannot collide."""
    return f"coalesce(octet_length({name}) || ':' || {name}, '-')"


def _count_cube_viewers(user_cells: DataFrame) -> DataFrame:
    """Count distinct viewers per cube group as `(rolled_up, label, viewers)`.

    Each viewer's group labels are deduplicated before they are exploded and counted.
    """
    labels_sql = ", ".join(
        f"{_build_label_sql(name)} AS {name}" for name in CUBE_DIMENSIONS
    )
    by_user = user_cells.dropna(subset="user_id").groupBy("user_id")
    viewers = by_user.agg(F.expr(f"collect_list(struct({labels_sql})) AS cells"))

    def build_group_labels(rollup_mask: tuple[bool, ...]) -> Column:
        parts = (
            "'-'" if is_rolled_up else f"cell.{name}"
            for name, is_rolled_up in zip(CUBE_DIMENSIONS, rollup_mask)
        )
        return F.expr(
            f"array_distinct(transform(cells, cell -> concat({', '.join(parts)})))"
        )

    grouping_sets = F.array(
        *map(build_group_labels, product((False, True), repeat=len(CUBE_DIMENSIONS)))
    )
    exploded = viewers.select(F.posexplode(grouping_sets).alias("rolled_up", "labels"))
    memberships = exploded.select("rolled_up", F.explode("labels").alias("label"))
    return memberships.groupBy("rolled_up", "label").agg(F.count("*").alias("viewers"))


def compute_cube_totals(enriched: DataFrame) -> DataFrame:
    """Compute viewing totals for every grouping set of tenant, genre, event type and device.

    `rolled_up` is a bitmask of the columns excluded from the grouping set, which distinguishes
    subtotal nulls from null data. Only the finest-grain aggregates are expanded into the sixteen
    grouping sets before a shuffle.
    """
    user_cells = enriched.groupBy(*CUBE_DIMENSIONS, "user_id").agg(
        F.count("*").alias("plays"),
        F.sum(hundredths("viewing_duration_minutes")).alias("minute_hundredths"),
        F.sum(hundredths("completion_rate")).alias("rate_hundredths"),
        F.count("completion_rate").alias("rates"),
    )
    user_cells = store(user_cells, "cube-cells")
    sum_cols = ("plays", "minute_hundredths", "rate_hundredths", "rates")
    base_totals = user_cells.groupBy(*CUBE_DIMENSIONS).agg(
        *(F.sum(name).alias(name) for name in sum_cols)
    )
    totals = base_totals.cube(*CUBE_DIMENSIONS).agg(
        F.grouping_id().cast("int").alias("rolled_up"),
        F.sum("plays").alias("events"),
        F.expr("sum(minute_hundredths) / 100 AS total_viewing_minutes"),
        F.expr(
            "try_divide(sum(rate_hundredths), sum(rates) * 100) AS average_completion_rate"
        ),
    )
    labeled_totals = totals.withColumn(
        "label", F.expr(" || ".join(map(_build_label_sql, CUBE_DIMENSIONS)))
    )
    cube = skew_safe_join(
        labeled_totals, _count_cube_viewers(user_cells), ["rolled_up", "label"], "left"
    )
    return cube.selectExpr(
        "rolled_up",
        *CUBE_DIMENSIONS,
        "events",
        "coalesce(viewers, 0) AS viewers",
        "total_viewing_minutes",
        "average_completion_rate",
    )


def rank_daily_top_programs(enriched: DataFrame, k: int = 3) -> DataFrame:
    """Return each tenant's `k` most watched programs per day, with their previous day's rank.

    To avoid ranking a full day, each task keeps its top `k` before the shuffle, and the previous
    rank is computed by counting the programs ranked at or above each one.
    """
    day_key = ["tenant", "event_day"]
    by_program_day = enriched.dropna(subset=["tenant", "program_id"]).groupBy(
        "tenant", event_day(), "program_id"
    )
    totals = checkpoint(
        by_program_day.agg(
            exact_sum("viewing_duration_minutes").alias("total_viewing_minutes")
        )
    )
    rank_window = Window.partitionBy(*day_key).orderBy(
        F.desc("total_viewing_minutes"), "program_id"
    )
    ranked = totals.withColumn("top_rank", F.row_number().over(rank_window))
    top_programs = ranked.filter(F.col("top_rank") <= k)

    previous_totals = totals.selectExpr(
        "tenant",
        "date_add(event_day, 1) AS event_day",
        "program_id",
        "struct(-total_viewing_minutes AS deficit, program_id) AS standing",
    )
    top_with_previous = skew_safe_join(
        previous_totals, top_programs, [*day_key, "program_id"]
    )
    previous_sort_keys = previous_totals.selectExpr(*day_key, "standing AS rival")
    ranked_at_or_above = skew_safe_join(
        previous_sort_keys,
        top_with_previous,
        day_key,
        where=F.expr("rival <= standing"),
    )
    previous_ranks = ranked_at_or_above.groupBy(*day_key, "top_rank").agg(
        F.expr("int(count(*)) previous_rank")
    )
    return skew_safe_join(
        top_programs, previous_ranks, [*day_key, "top_rank"], "left"
    ).select(
        *day_key, "top_rank", "program_id", "total_viewing_minutes", "previous_rank"
    )


def compute_completion_curves(enriched: DataFrame) -> DataFrame:
    """Compute the share of each program's plays that reached each 10% completion milestone."""
    milestones_sql = ", ".join(
        f"struct({milestone} AS milestone, count_if(completion_rate >= {milestone}) AS reaching)"
        for milestone in COMPLETION_MILESTONES
    )
    by_program = enriched.dropna(subset="completion_rate").groupBy("program_id")
    curves = by_program.agg(
        F.count("*").alias("plays"), F.expr(f"array({milestones_sql}) AS curve")
    )
    return curves.select("program_id", "plays", F.inline("curve")).selectExpr(
        "program_id",
        "milestone",
        "plays",
        "reaching AS plays_reaching",
        "reaching / plays AS share_reaching",
    )
