"""Program affinity analytics: audience overlap, clustering, transitions and reach."""

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airtally.analytics.sessions import SESSION_TIMEOUT_SECONDS
from airtally.functions.clock import seconds_between
from airtally.operators.cooccurrence import count_shared_members, find_similar_sets
from airtally.operators.graph import connected_components, page_rank
from airtally.operators.joins import skew_safe_join
from airtally.operators.ordering import with_adjacent_row
from airtally.workspace import store, checkpoint_and_count

MIN_SHARED_VIEWERS = 5
MIN_CLUSTER_JACCARD = Fraction(1, 5)


def audiences(valid: DataFrame) -> DataFrame:
    """Return the distinct `(content_id, user_id)` pairs, materialized for reuse."""
    return store(valid.select("content_id", "user_id").dropna().distinct(), "audiences")


def find_coviewed_pairs(
    audience: DataFrame, min_shared: int = MIN_SHARED_VIEWERS
) -> DataFrame:
    """Return the program pairs whose `audiences` share at least `min_shared` viewers."""
    memberships = audience.selectExpr("content_id AS set_id", "user_id AS member")
    return count_shared_members(memberships, min_shared).selectExpr(
        "set_1 AS content_id_1",
        "set_2 AS content_id_2",
        "shared AS shared_viewers",
        "size_1 AS viewers_1",
        "size_2 AS viewers_2",
        "shared / (size_1 + size_2 - shared) AS jaccard",
    )


def cluster_programs(
    audience: DataFrame, min_jaccard: Fraction = MIN_CLUSTER_JACCARD
) -> DataFrame:
    """Cluster programs into connected components by the Jaccard similarity of their `audiences`."""
    memberships = audience.selectExpr("content_id AS set_id", "user_id AS member")
    edges = find_similar_sets(memberships, MIN_SHARED_VIEWERS, min_jaccard)
    programs = audience.select("content_id").distinct()
    components = connected_components(edges)
    return skew_safe_join(
        programs, components, {"content_id": "node"}, "left"
    ).selectExpr(
        "content_id",
        "coalesce(component, content_id) AS cluster_id",
        "coalesce(component_size, 1) AS cluster_size",
    )


def count_program_transitions(
    valid: DataFrame, max_gap_seconds: int = SESSION_TIMEOUT_SECONDS
) -> DataFrame:
    """Count direct viewer transitions between programs as `(source, target, weight)` edges."""
    order_cols = ["start_time_ts", "end_time_ts", "content_id"]
    plays = valid.select("user_id", *order_cols).dropna().distinct()
    gap_seconds = seconds_between("previous.end_time_ts", "start_time_ts")
    transitions = with_adjacent_row(plays, ["user_id"], order_cols, "previous").filter(
        F.expr("previous.content_id != content_id") & (gap_seconds <= max_gap_seconds)
    )
    by_edge = transitions.groupBy(
        F.expr("previous.content_id AS source"), F.expr("content_id AS target")
    )
    return by_edge.agg(F.count("*").alias("weight"))


def compute_program_pagerank(valid: DataFrame, iterations: int = 20) -> DataFrame:
    """Rank programs by PageRank over the edges from `count_program_transitions`."""
    return page_rank(count_program_transitions(valid), iterations).selectExpr(
        "node AS content_id",
        "weight_in AS moves_in",
        "weight_out AS moves_out",
        "rank AS flow_rank",
    )


def select_max_reach_programs(valid: DataFrame, max_programs: int = 10) -> DataFrame:
    """Greedily select the programs with the highest incremental reach for each tenant.

    Each iteration processes all tenants together and only reads viewers that are still unreached.
    """
    viewer_key = ["tenant", "user_id"]
    program_key = ["tenant", "content_id"]
    audience = store(
        valid.select(*viewer_key, "content_id").dropna().distinct(), "watched"
    )
    best_program = F.expr("min(struct(-count, content_id, count)) AS best")

    def select_next_programs(unreached: DataFrame, pick_number: int) -> DataFrame:
        top_programs = (
            unreached.groupBy(*program_key).count().groupBy("tenant").agg(best_program)
        )
        return top_programs.selectExpr(
            "tenant",
            f"{pick_number} AS pick_number",
            "best.content_id",
            "best.count AS added_viewers",
        )

    all_picks = latest_picks = store(select_next_programs(audience, 1), "picks")
    unreached = audience
    for pick_number in range(2, max_programs + 1):
        reached = skew_safe_join(
            unreached, latest_picks, program_key, "left_semi"
        ).select(*viewer_key)
        unreached = store(
            skew_safe_join(unreached, reached, viewer_key, "left_anti"), "unreached"
        )
        latest_picks, remaining_tenants = checkpoint_and_count(
            select_next_programs(unreached, pick_number), "picks"
        )
        if not remaining_tenants:
            break
        all_picks = all_picks.union(latest_picks)

    cumulative_reach = F.sum("added_viewers").over(
        Window.partitionBy("tenant").orderBy("pick_number")
    )
    reach_curve = all_picks.withColumn("reached_viewers", cumulative_reach)
    population = audience.groupBy("tenant").agg(
        F.count_distinct("user_id").alias("population")
    )
    return skew_safe_join(reach_curve, population, ["tenant"]).selectExpr(
        *reach_curve.columns, "reached_viewers / population AS reached_share"
    )
