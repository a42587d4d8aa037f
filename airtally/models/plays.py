"""Completion and watch time prediction from features available when a play starts."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtally.functions.measures import event_day, play_seconds
from airtally.models.evaluation import area_under_roc, write_predictions_and_metrics
from airtally.models.linear import LinearModel
from airtally.operators.joins import skew_safe_join
from airtally.operators.merge import get_max_row_per_key
from airtally.operators.staging import filter_plausible_validity
from airtally.operators.validation import MISSING_END_TIME
from airtally.workspace import store

COMPLETION_THRESHOLD = 90

# Default duration for programs that have none in the catalog.
_NOMINAL_MINUTES = 45

_PLAY_START_COLUMNS = (
    "start_time_ts",
    "user_id",
    "content_id",
    "event_type",
    "device_type",
)
_FEATURES = {
    "groups": {"user_mean": ["user_id"], "program_mean": ["content_id", "event_type"]},
    "numbers": ["user_mean", "program_mean", "user_mean * program_mean", "ln(length)"],
    "categories": ["event_type", "device_type", "hour(start_time_ts)"],
}
COMPLETION_MODEL = LinearModel(is_classifier=True, **_FEATURES)
WATCHED_SHARE_MODEL = LinearModel(is_classifier=False, **_FEATURES)


def predict_completion(enriched: DataFrame, cutoff: date, output_dir: str) -> DataFrame:
    """Predict the completion probability of each play on or after the cutoff.

    Rows are aggregated to one example per event id. Features come from its earliest row, and it is
    labelled `finished` if any of its rows reaches a completion rate of 90.
    """
    feature_struct = F.struct(
        *_PLAY_START_COLUMNS, F.col("program_duration_minutes").alias("length")
    )
    plays_df = (
        enriched.dropna(subset=["event_id", "completion_rate"])
        .groupBy("event_id")
        .agg(
            F.min(feature_struct).alias("earliest"),
            (F.max("completion_rate") >= COMPLETION_THRESHOLD).alias("finished"),
        )
    )
    examples_df = store(
        plays_df.select("event_id", "finished", "earliest.*"), "examples"
    )
    is_training = event_day() < cutoff
    train_df = examples_df.filter(is_training).selectExpr(
        "*", "double(finished) AS label"
    )
    COMPLETION_MODEL.train(train_df, f"{output_dir}/model")
    scored_df = COMPLETION_MODEL.score(
        examples_df.filter(~is_training), f"{output_dir}/model"
    )
    predictions_df = scored_df.selectExpr(
        "event_id", "start_time_ts", "finished", "estimate probability"
    )
    return write_predictions_and_metrics(
        predictions_df, lambda df: area_under_roc(df, "finished"), output_dir
    )


def _get_latest_durations(programs_df: DataFrame) -> DataFrame:
    durations_df = filter_plausible_validity(programs_df).selectExpr(
        "program_id AS content_id", "valid_from", "program_duration_minutes AS length"
    )
    return get_max_row_per_key(
        durations_df.filter("length > 0"), ["content_id"], ["valid_from"]
    )


def impute_minutes(
    validated_df: DataFrame,
    programs_df: DataFrame,
    cutoff: date,
    output_dir: str,
    max_watched_share: float = 1.5,
) -> DataFrame:
    """Impute the minutes watched for plays that are missing only their end time (`imputed`).

    Valid plays on or after the cutoff are also scored (`test`) to measure the error. The model
    predicts the share of the program watched. Outliers from stuck players stay in the training
    set, but their labels are capped at `max_watched_share`.
    """
    is_usable = F.col("is_valid") | (F.col("validation_reason") == MISSING_END_TIME)
    plays_df = validated_df.filter(is_usable).dropna(subset="start_time_ts")
    features_df = skew_safe_join(
        plays_df, _get_latest_durations(programs_df), ["content_id"], "left"
    ).select(
        "event_id",
        *_PLAY_START_COLUMNS,
        F.coalesce("length", F.lit(_NOMINAL_MINUTES)).alias("length"),
        (play_seconds() / 60).alias("actual_minutes"),
    )
    examples_df = store(features_df, "examples")
    is_training = F.isnotnull("actual_minutes") & (event_day() < cutoff)
    watched_share = F.least(F.expr("actual_minutes / length"), F.lit(max_watched_share))
    train_df = examples_df.filter(is_training).withColumn("label", watched_share)
    WATCHED_SHARE_MODEL.train(train_df, f"{output_dir}/model")
    predictions_df = WATCHED_SHARE_MODEL.score(
        examples_df.filter(~is_training), f"{output_dir}/model"
    ).selectExpr(
        "event_id",
        "user_id",
        "content_id",
        "start_time_ts",
        "if(actual_minutes IS NULL, 'imputed', 'test') AS row_kind",
        "actual_minutes",
        "greatest(estimate, 0) * length AS predicted_minutes",
    )

    def compute_metrics(df: DataFrame) -> DataFrame:
        median = train_df.agg(F.percentile_approx("actual_minutes", 0.5, 1000)).scalar()
        return df.withColumn("median", median).selectExpr(
            "count(actual_minutes) AS held_out_rows",
            "avg(abs(actual_minutes - predicted_minutes)) AS mean_absolute_error",
            "avg(abs(actual_minutes - median)) AS baseline_error",
        )

    return write_predictions_and_metrics(predictions_df, compute_metrics, output_dir)
