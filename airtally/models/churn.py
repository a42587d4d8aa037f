"""Churn prediction: identify existing viewers who will be inactive in the coming week."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtally.functions.measures import event_day
from airtally.models.evaluation import area_under_roc, write_predictions_and_metrics
from airtally.models.linear import LinearModel
from airtally.workspace import store

HORIZON_DAYS = 7

CHURN_MODEL = LinearModel(
    is_classifier=True,
    numbers=[
        "days_away",
        "ln(days_away)",
        "ln(1 + recent_days)",
        "ln(1 + habitual_days)",
        "ln(1 + recent_plays)",
    ],
)


def _build_viewer_features(activity_df: DataFrame, as_of_date: date) -> DataFrame:
    """Build activity features and the churn label for each viewer seen before `as_of_date`.

    Activity decays exponentially with age, so features are comparable across history lengths.
    """
    history_filter = "FILTER (WHERE age > 0)"
    agg_exprs = (
        f"max(event_day) {history_filter} AS last_active_day",
        f"min(age) {history_filter} AS days_away",
        f"sum(exp(-age / 3)) {history_filter} AS recent_days",
        f"sum(exp(-age / 10)) {history_filter} AS habitual_days",
        f"sum(count * exp(-age / 5)) {history_filter} AS recent_plays",
        f"count_if(age <= 0 AND age > -{HORIZON_DAYS}) = 0 AS churned",
    )
    with_age_df = activity_df.withColumn(
        "age", F.datediff(F.lit(as_of_date), "event_day")
    )
    return (
        with_age_df.groupBy("user_id")
        .agg(*map(F.expr, agg_exprs))
        .dropna(subset="last_active_day")
    )


def predict_churn(valid_df: DataFrame, cutoff: date, output_dir: str) -> DataFrame:
    """Predict the probability that each viewer seen before the cutoff is inactive the next week.

    The model is trained on features as of one week before the cutoff, for which labels are known.
    """
    by_user_day = (
        valid_df.select("user_id", event_day()).dropna().groupBy("user_id", "event_day")
    )
    activity_df = store(by_user_day.count(), "activity")
    train_df = _build_viewer_features(
        activity_df, cutoff - timedelta(days=HORIZON_DAYS)
    )
    CHURN_MODEL.train(
        train_df.selectExpr("*", "double(churned) AS label"), f"{output_dir}/model"
    )
    scored_df = CHURN_MODEL.score(
        _build_viewer_features(activity_df, cutoff), f"{output_dir}/model"
    )
    predictions_df = scored_df.selectExpr(
        "user_id", "last_active_day", "churned", "estimate probability"
    )
    return write_predictions_and_metrics(
        predictions_df, lambda df: area_under_roc(df, "churned"), output_dir
    )
