"""Recommend popular upcoming programs on the channels and dayparts a viewer usually watches.

The `place` column identifies a channel and daypart. Each channel-daypart has a lineup, a ranked
list of its upcoming programs, and all viewers also share a global popularity ranking. Viewers are
joined only to the top of their lineups. This avoids pairwise joins of programs or viewers and keeps
the cost linear in the viewing history, even for very active accounts.
"""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airtally.analytics.channels import attribute_channels
from airtally.functions.measures import event_day
from airtally.models.evaluation import write_predictions_and_metrics
from airtally.operators.joins import skew_safe_join
from airtally.operators.ordering import with_global_row_number
from airtally.session import estimate_num_partitions
from airtally.workspace import store, checkpoint_and_count

DAYPART_HOURS = 3

# Prior viewing share for every channel-daypart, added to the viewer's observed share.
_EXPLORATION_WEIGHT = 0.1
_INTERACTION_KEY = ("user_id", "content_id")
_PLAY_COLUMNS = (*_INTERACTION_KEY, "tenant", "start_time_ts")
# Performance settings that do not affect results: programs per page in the lineup join, and the
# approximate number of viewer-program interactions per ranking task.
_PAGE_SIZE = 64
_INTERACTIONS_PER_TASK = 200_000


def _channel_daypart(timestamp_col: str) -> Column:
    daypart = F.floor(F.hour(timestamp_col) / DAYPART_HOURS).alias("daypart")
    return F.struct("tenant", "channel_id", daypart).alias("place")


def _compute_viewing_shares(
    past_plays: DataFrame, schedule: DataFrame, viewers: DataFrame
) -> DataFrame:
    """Return one row per viewer and `place`, with its `share` of their live viewing days."""
    live_plays = attribute_channels(past_plays, schedule, _PLAY_COLUMNS).dropna(
        subset=["user_id", "channel_id"]
    )
    viewing_days = live_plays.groupBy("user_id", _channel_daypart("start_time_ts"))
    viewing_days = store(
        viewing_days.agg(F.count_distinct(event_day()).alias("days")), "habits"
    )
    totals = viewing_days.groupBy("user_id").agg(F.sum("days").alias("all_days"))
    shares = skew_safe_join(
        viewing_days, skew_safe_join(totals, viewers, ["user_id"]), ["user_id"]
    )
    return shares.selectExpr(*viewers.columns, "place", "days / all_days AS share")


def _rank_lineups(lineups: DataFrame, *keys: str) -> DataFrame:
    return with_global_row_number(lineups, *keys, F.desc("appeal"), "content_id")


def _with_score_threshold(
    viewers: DataFrame, global_ranking: DataFrame, k: int
) -> DataFrame:
    """Add `bar`, a score threshold met by `k` unseen programs in the global ranking, or else zero."""
    thresholds = global_ranking.selectExpr(
        f"position - {k} AS seen", f"{_EXPLORATION_WEIGHT}D * appeal AS bar"
    )
    return skew_safe_join(viewers, thresholds, ["seen"], "left").fillna(0.0, "bar")


def _score_candidates(
    viewers: DataFrame, ranked: DataFrame, keys: Sequence[str], k: int, page: int = 1
) -> DataFrame:
    """Score the programs in each lineup that could reach a viewer's top `k`.

    For a viewer who has `seen` n programs, a lineup's first n + `k` entries include at least `k`
    unseen ones that outrank the rest. Pruning the rest, and any candidate below the viewer's `bar`
    threshold, therefore gives the same result as scoring every program.
    """
    bounds = ranked.groupBy(*keys).agg(
        F.expr("min(position) head"), F.expr("max(position) tail")
    )
    last_position = f"least(tail, head + seen + {k - 1})"
    pages = f"explode(sequence(head div {page}, {last_position} div {page})) AS page"
    viewer_pages = skew_safe_join(viewers, bounds, keys).selectExpr(
        "user_id", "share", "bar", "head", f"{last_position} AS tail", pages
    )
    lineup_pages = ranked.selectExpr(
        "content_id", "appeal", "position", f"position div {page} AS page"
    )
    score = f"(share + {_EXPLORATION_WEIGHT}D) * appeal"
    is_candidate = F.expr(f"position BETWEEN head AND tail AND {score} >= bar")
    candidates = skew_safe_join(
        viewer_pages, lineup_pages, ["page"], where=is_candidate
    )
    return candidates.selectExpr(*_INTERACTION_KEY, f"{score} AS score")


def _select_top_k_unseen(
    candidates: DataFrame, seen: DataFrame, k: int, partitions: int
) -> DataFrame:
    """Select each viewer's top `k` unseen programs in one shuffle.

    The number of candidates per viewer is bounded by the combined size of all lineups.
    """
    combined = candidates.unionByName(seen, allowMissingColumns=True).repartition(
        partitions, "user_id"
    )
    max_scores = combined.groupBy(*_INTERACTION_KEY).agg(
        F.max("score").alias("score"), F.expr("bool_or(score IS NULL) AS is_seen")
    )
    rank_window = Window.partitionBy("user_id").orderBy(F.desc("score"), "content_id")
    ranked = max_scores.filter("NOT is_seen").withColumn(
        "top_rank", F.row_number().over(rank_window)
    )
    return ranked.filter(f"top_rank <= {k}").select(
        "user_id", "top_rank", "content_id", "score"
    )


def recommend(
    valid_events: DataFrame,
    schedule: DataFrame,
    cutoff: date,
    output_dir: str,
    k: int = 10,
    days: int = 7,
) -> DataFrame:
    """Return the top `k` programs that each viewer had not played before the cutoff, ranked by score.

    Viewing shares and popularity are computed only from plays before the cutoff. The staged
    schedule supplies the programs airing in the `days` starting at the cutoff. A program's `appeal`
    in a channel-daypart is its days on air there times the square root of its audience size. Its
    final score is its maximum across lineups.

    The metrics count the recommendations played on or after the cutoff, for both the model and a
    baseline that recommends the most watched programs.
    """
    valid_events = valid_events.select(*_PLAY_COLUMNS, "event_type")
    plays = store(
        valid_events.dropna(subset=[*_INTERACTION_KEY, "start_time_ts"]), "plays"
    )
    first_plays = plays.groupBy(*_INTERACTION_KEY).agg(
        (F.min(event_day()) < cutoff).alias("is_past")
    )
    history, num_interactions = checkpoint_and_count(first_plays, "history")
    partitions = estimate_num_partitions(
        valid_events.sparkSession, num_interactions, _INTERACTIONS_PER_TASK
    )
    seen = history.filter("is_past").select(*_INTERACTION_KEY)
    viewers = store(seen.groupBy("user_id").agg(F.count("*").alias("seen")), "viewers")
    programs = store(
        seen.groupBy("content_id").agg(F.expr("sqrt(count(*)) appeal")), "programs"
    )
    within_rank_limit = F.col("position") <= viewers.agg(F.max("seen")).scalar() + k
    global_ranking = store(_rank_lineups(programs).filter(within_rank_limit), "chart")
    viewers = _with_score_threshold(viewers, global_ranking, k)

    air_day = F.to_date("broadcast_start_ts")
    upcoming = (
        schedule.filter(air_day.between(cutoff, cutoff + timedelta(days=days - 1)))
        .groupBy(
            _channel_daypart("broadcast_start_ts"),
            F.col("program_id").alias("content_id"),
        )
        .agg(F.count_distinct(air_day).alias("days"))
    )
    lineups = skew_safe_join(upcoming, programs, ["content_id"])
    lineups = lineups.selectExpr("place", "content_id", "days * appeal AS appeal")
    viewing_shares = _compute_viewing_shares(
        plays.filter(event_day() < cutoff), schedule, viewers
    )
    personalized = _score_candidates(
        viewing_shares, _rank_lineups(lineups, "place"), ["place"], k, _PAGE_SIZE
    )
    all_viewers = viewers.selectExpr("*", "0D AS share", "true AS anywhere")
    popular = _score_candidates(
        all_viewers, global_ranking.selectExpr("*", "true AS anywhere"), ["anywhere"], k
    )

    def count_hits(predictions: DataFrame) -> DataFrame:
        recommendations = predictions.withColumn("is_model", F.lit(True)).union(
            _select_top_k_unseen(popular, seen, k, partitions).withColumn(
                "is_model", F.lit(False)
            )
        )
        hits = skew_safe_join(
            recommendations,
            history.filter("NOT is_past"),
            _INTERACTION_KEY,
            "left_semi",
        )
        return hits.selectExpr(
            "count_if(is_model) AS hits", "count_if(NOT is_model) AS baseline_hits"
        )

    return write_predictions_and_metrics(
        _select_top_k_unseen(personalized.union(popular), seen, k, partitions),
        count_hits,
        output_dir,
    )
