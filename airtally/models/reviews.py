"""Classify accounts as normal, automated, shared or faulty using the review team's verdicts.

Only some accounts are reviewed manually. A random forest is trained on their behavior in the
platform's own apps and in partner apps, then used to score all accounts.

Signals are computed per feed because an account can be abnormal on one feed and normal on the
other. All signals come from one chain of aggregations. Plays from regular accounts are shuffled
once for the whole chain; plays from hot-key accounts are partially aggregated before each shuffle.
"""

from functools import reduce

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airtally.functions.clock import DAY, HOUR, period_number
from airtally.functions.measures import play_seconds
from airtally.models.evaluation import area_under_roc, write_predictions_and_metrics
from airtally.operators.gathering import split_hot_keys
from airtally.operators.joins import skew_safe_join
from airtally.policy import STANDARD, Policy
from airtally.workspace import store

VERDICTS = ("normal", "automated", "shared", "faulty")
FEEDS = ("own", "partner")

# Boolean flags on a play. Each signal is the share of plays with the flag set.
_PLAY_FLAGS = {
    "unended": "seconds IS NULL",
    "inverted": "seconds < 0",
    "instant": "seconds BETWEEN 0 AND 5",
    "endless": "seconds > 4 * 3600",
    "renamed": "has_several_ids",
    "nightly": "hour(start_time_ts) < 6",
}
# Play attributes. The signals measure each attribute's cardinality and how often its values repeat.
_PLAY_ATTRIBUTES = {
    "program": "content_id",
    "length": "seconds",
    "minutes": "nullif(seconds div 60, 0)",
    "start_minute": "minute(start_time_ts)",
    "start_hour": "hour(start_time_ts)",
    "day": "date(start_time_ts)",
    "device": "device_type",
    "tenant": "tenant",
}
# Periods within which one household is rarely in two countries.
_PERIODS = {"hours": 3 * HOUR, "days": DAY}
# Smoothing term added to share denominators so that accounts with few plays are not outliers.
_EXTRA_PLAYS = 3

_FEED_SIGNALS = (
    "plays",
    *_PLAY_FLAGS,
    *(
        f"{attribute}_{measure}"
        for attribute in _PLAY_ATTRIBUTES
        for measure in ("values", "repeats", "top")
    ),
)
SIGNALS = (
    *(f"{feed}_{signal}" for feed in FEEDS for signal in _FEED_SIGNALS),
    *(f"split_{period}{measure}" for period in _PERIODS for measure in ("", "_share")),
)


def get_latest_verdicts(reviews: DataFrame) -> DataFrame:
    """Return `(user_id, verdict)` with each account's latest valid verdict, trimmed and lowercased.

    Same-day ties are broken by the highest `review_id`. Reviews with no account or with a verdict
    outside `VERDICTS` are ignored.
    """
    valid_reviews = reviews.withColumn("verdict", F.lower(F.trim("verdict"))).filter(
        (F.col("user_id") != "") & F.col("verdict").isin(*VERDICTS)
    )
    latest = F.max(F.struct("reviewed_on", "review_id", "verdict"))["verdict"]
    return valid_reviews.groupBy("user_id").agg(latest.alias("verdict"))


def _deduplicate_plays(events: DataFrame, policy: Policy) -> DataFrame:
    """Deduplicate events to one row per play, including duplicates with different event IDs."""
    tenant = F.when(F.col("tenant").isin(*policy.tenants), F.col("tenant")).alias(
        "tenant"
    )
    device = F.lower("device_type").alias("device_type")
    return events.groupBy(
        "user_id", "feed", "content_id", "start_time_ts", tenant, device
    ).agg(
        F.max(play_seconds()).alias("seconds"),
        F.expr("min(xxhash64(event_id)) != max(xxhash64(event_id)) AS has_several_ids"),
    )


def _build_observations(plays: DataFrame) -> DataFrame:
    """Unpivot plays into `(user_id, scope, subject, value, country)` rows.

    Each play yields rows for itself and for its flags, attributes and periods. Periods span both
    feeds and measure near-simultaneous plays in two countries, which travel would not explain.
    """

    def build_observation(
        scope: Column, subject: str, value: Column, country: Column
    ) -> Column:
        return F.struct(
            scope.alias("scope"),
            F.lit(subject).alias("subject"),
            value.cast("string").alias("value"),
            country.alias("country"),
        )

    flag_exprs = {
        flag: f"if({condition}, '', NULL)" for flag, condition in _PLAY_FLAGS.items()
    }
    observations = [
        build_observation(F.col("feed"), subject, F.expr(value), F.expr("0L"))
        for subject, value in {"plays": "''", **flag_exprs, **_PLAY_ATTRIBUTES}.items()
    ]
    for period, width in _PERIODS.items():
        period_index = F.when(
            F.isnotnull("tenant"), period_number("start_time_ts", width)
        )
        observations.append(
            build_observation(
                F.lit("split"), period, period_index, F.xxhash64("tenant")
            )
        )
    return plays.select("user_id", F.inline(F.array(*observations))).dropna(
        subset="value"
    )


def _build_signal_expressions() -> dict[str, str]:
    """Build SQL for each of `SIGNALS` over `tallies`, a map of counts keyed by scope and subject."""
    expressions = {}
    for feed in FEEDS:
        play_count = expressions[f"{feed}_plays"] = f"tallies['{feed}_plays'].plays"
        for name in (f"{feed}_{flag}" for flag in _PLAY_FLAGS):
            expressions[name] = (
                f"tallies['{name}'].plays / ({play_count} + {_EXTRA_PLAYS})"
            )
        for name in (f"{feed}_{attribute}" for attribute in _PLAY_ATTRIBUTES):
            stats = f"tallies['{name}']"
            smoothed_count = f"({stats}.plays + {_EXTRA_PLAYS})"
            expressions[f"{name}_values"] = f"{stats}.kinds"
            expressions[f"{name}_repeats"] = (
                f"({stats}.plays - {stats}.kinds) / {smoothed_count}"
            )
            expressions[f"{name}_top"] = f"({stats}.most - 1) / {smoothed_count}"
    for name in (f"split_{period}" for period in _PERIODS):
        expressions[name] = f"tallies['{name}'].split"
        expressions[f"{name}_share"] = (
            f"tallies['{name}'].split / tallies['{name}'].kinds"
        )
    return expressions


def _compute_signals(plays: DataFrame) -> DataFrame:
    group_keys = ("user_id", "scope", "subject")
    is_multi_country = F.expr("min(country) != max(country) AS is_split")
    value_counts = (
        _build_observations(plays)
        .groupBy(*group_keys, "value")
        .agg(F.expr("count(*) times"), is_multi_country)
    )
    stats = F.expr(
        "struct(count(*) kinds, sum(times) plays, max(times) most, count_if(is_split) split) tally"
    )
    stats_map = "map_from_entries(collect_list(struct(scope || '_' || subject, tally))) AS tallies"
    accounts = (
        value_counts.groupBy(*group_keys)
        .agg(stats)
        .groupBy("user_id")
        .agg(F.expr(stats_map))
    )
    expressions = _build_signal_expressions()
    signals_sql = ", ".join(
        f"coalesce(double({expressions[name]}), 0D)" for name in SIGNALS
    )
    return accounts.selectExpr("user_id", f"array({signals_sql}) AS signals")


def build_account_signals(
    own_events: DataFrame, partner_events: DataFrame, policy: Policy = STANDARD
) -> DataFrame:
    """Build `(user_id, signals)` from two staged event feeds, with the array in `SIGNALS` order.

    Duplicate rows count once. Signals are zero for any feed that an account does not use.
    """
    feeds = (
        events.withColumn("feed", F.lit(name))
        for name, events in zip(FEEDS, (own_events, partner_events))
    )
    subsets = split_hot_keys(
        DataFrame.unionByName(*feeds).dropna(subset="user_id"), "user_id"
    )
    plays = (
        _deduplicate_plays(subset, policy) for subset in subsets if subset is not None
    )
    return reduce(DataFrame.union, map(_compute_signals, plays))


def _fit_forest(
    labeled: DataFrame, num_trees: int, max_depth: int
) -> RandomForestClassificationModel:
    label = F.array_position(F.lit(list(VERDICTS)), F.col("verdict")) - 1
    examples = labeled.select(
        array_to_vector("signals").alias("features"),
        label.alias("label"),
        F.expr("1D AS weight"),
    )
    # Add one low-weight example per class so the fit is defined even if a verdict has no reviews.
    prior = labeled.sparkSession.range(0, len(VERDICTS), numPartitions=1).select(
        array_to_vector(F.array_repeat(F.lit(0.0), len(SIGNALS))),
        "id",
        F.expr("if(id = 0, 1e-2, 1e-3)"),
    )
    classifier = RandomForestClassifier(
        numTrees=num_trees,
        maxDepth=max_depth,
        minInstancesPerNode=3,
        featureSubsetStrategy="onethird",
        weightCol="weight",
        seed=0,
    )
    return classifier.fit(store(examples.union(prior), "reviewed-accounts"))


def _compute_holdout_metrics(predictions: DataFrame) -> DataFrame:
    holdout = predictions.filter("held_out AND verdict IS NOT NULL")
    accuracy = holdout.agg(F.expr("avg(int(verdict = likeliest_verdict))")).scalar()
    auc = area_under_roc(
        holdout.selectExpr("*", "verdict != 'normal' AS abnormal"), "abnormal"
    )
    return auc.withColumn("agreement", accuracy)


def classify_accounts(
    signals: DataFrame,
    reviews: DataFrame,
    output_dir: str,
    num_trees: int = 60,
    max_depth: int = 8,
) -> DataFrame:
    """Predict the review verdict for every account returned by `build_account_signals`.

    `probability` covers all verdicts other than normal, and `<verdict>_probability` breaks it down
    by class. `verdict` is the reviewers' label, or null. A quarter of the accounts are `held_out`
    from training and used for evaluation. The model and its metrics are saved to `output_dir`.

    Unreviewed accounts are treated as unlabeled, not as normal. Reviews are biased toward
    suspicious accounts, so the probabilities are suitable for ranking but overestimate true rates.
    """
    accounts = skew_safe_join(
        signals, get_latest_verdicts(reviews), ["user_id"], "left"
    )
    accounts = store(
        accounts.withColumn("held_out", F.crc32("user_id") % 4 == 0), "accounts"
    )
    model = _fit_forest(
        accounts.filter("NOT held_out AND verdict IS NOT NULL"), num_trees, max_depth
    )
    model.write().overwrite().save(f"{output_dir}/forest")

    probabilities = vector_to_array(F.col("probability"))
    predictions = model.transform(
        accounts.withColumn("features", array_to_vector("signals"))
    ).select(
        "user_id",
        "verdict",
        "held_out",
        F.lit(list(VERDICTS))[F.col("prediction").cast("int")].alias(
            "likeliest_verdict"
        ),
        (1 - probabilities[0]).alias("probability"),
        *(
            probabilities[i].alias(f"{name}_probability")
            for i, name in enumerate(VERDICTS)
            if i
        ),
    )
    return write_predictions_and_metrics(
        predictions, _compute_holdout_metrics, output_dir
    )
