"""Account anomaly scoring to detect automated viewing, account sharing and faulty devices."""

from itertools import starmap

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airtally.analytics.viewers import summarize_concurrent_streams
from airtally.functions.measures import event_day, play_seconds
from airtally.functions.parsing import empty_to_null
from airtally.operators.joins import skew_safe_join
from airtally.workspace import store

REVIEW_SCORE_THRESHOLD = 4.0

# Signals per cause, each mapped to the minimum spread for its z-score. The floor is needed because
# most accounts have no shared time or faults. Ratios are smoothed with extra plays or hours in the
# denominator, so that accounts with very few plays do not become outliers.
SIGNALS = {
    "automated": {
        "ln(events / active_days)": 0.3,
        "ln(active_hours / active_days)": 0.3,
    },
    "shared": {
        "shared_seconds / (covered_seconds + 10 * 3600)": 0.05,
        "peak_streams": 1.0,
    },
    "faulty_device": {
        "invalid_events / (events + 10)": 0.05,
        "instant_plays / (events + 10)": 0.05,
        "endless_plays": 0.5,
    },
}

_INSTANT_SECONDS = 5
MAX_PLAY_SECONDS = 12 * 3600


def aggregate_account_activity(
    validated_df: DataFrame, max_play_seconds: int = MAX_PLAY_SECONDS
) -> DataFrame:
    """Aggregate events to one row per account with the counts used by the anomaly signals.

    Plays longer than `max_play_seconds` count as faults and are excluded from concurrency metrics.
    """
    events_df = validated_df.dropna(subset="user_id")
    agg_exprs = {
        "events": F.count("*"),
        "invalid_events": F.count_if(~F.col("is_valid")),
        "instant_plays": F.count_if(play_seconds().between(0, _INSTANT_SECONDS)),
        "endless_plays": F.count_if(play_seconds() > max_play_seconds),
        "active_hours": F.expr("bit_count(bit_or(shiftleft(1L, hour(start_time_ts))))"),
    }
    daily_df = events_df.groupBy("user_id", event_day()).agg(
        *(c.alias(n) for n, c in agg_exprs.items())
    )
    accounts_df = daily_df.groupBy("user_id").agg(
        F.count("*").alias("active_days"),
        *(F.sum(name).alias(name) for name in agg_exprs),
    )
    # A stuck player would overlap all other plays and be mistaken for account sharing.
    plausible_df = events_df.filter(
        F.col("is_valid") & (play_seconds() <= max_play_seconds)
    )
    concurrency_df = summarize_concurrent_streams(plausible_df).drop(
        "plays", "summed_seconds"
    )
    return skew_safe_join(accounts_df, concurrency_df, ["user_id"], "left").fillna(0)


def _robust_z_score(signal: str, least_spread: float) -> Column:
    median = F.col("usual")[signal][0]
    p84 = F.col("usual")[signal][1]
    return (F.expr(signal) - median) / F.greatest(p84 - median, F.lit(least_spread))


def score_accounts(
    validated_df: DataFrame,
    review_threshold: float = REVIEW_SCORE_THRESHOLD,
    max_play_seconds: int = MAX_PLAY_SECONDS,
) -> DataFrame:
    """Return each account's activity, per-cause scores, maximum score and `suspected_causes`.

    A cause's score is the highest robust z-score among its signals: the deviation from the median,
    scaled by the distance from the median to the 84th percentile. Unlike the mean and variance,
    these statistics are not distorted by the outliers being detected.
    """
    accounts_df = store(
        aggregate_account_activity(validated_df, max_play_seconds), "accounts"
    )
    percentiles = (
        F.percentile_approx(F.expr(signal), [0.5, 0.84]).alias(signal)
        for signals in SIGNALS.values()
        for signal in signals
    )
    scores = {
        f"{cause}_score": F.greatest(*starmap(_robust_z_score, signals.items()))
        for cause, signals in SIGNALS.items()
    }
    baseline = accounts_df.agg(F.struct(*percentiles)).scalar()
    scored_df = (
        accounts_df.withColumn("usual", baseline).withColumns(scores).drop("usual")
    )

    causes = (
        F.when(F.col(f"{cause}_score") >= review_threshold, cause.upper())
        for cause in SIGNALS
    )
    return scored_df.withColumns(
        {
            "anomaly_score": F.greatest(*scores),
            "suspected_causes": empty_to_null(F.concat_ws(",", *causes)),
            "needs_review": F.greatest(*scores) >= review_threshold,
        }
    )
