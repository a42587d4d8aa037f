"""Live audience forecasting for upcoming scheduled airings."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtally.analytics.channels import AIRING_KEY, compute_credited_time
from airtally.functions.clock import HOUR, seconds_between
from airtally.models.evaluation import write_predictions_and_metrics
from airtally.models.linear import LinearModel
from airtally.operators.joins import skew_safe_join
from airtally.operators.matching import SLOT_INTERVAL
from airtally.workspace import store

# Viewers are attributed to an airing only while no other airing of its program takes precedence.
# This is known from the schedule: `hours` is the credited duration, and `is_credited` is true when
# it covers most of the slot.
AUDIENCE_MODEL = LinearModel(
    is_classifier=False,
    groups={
        "channel": ["tenant", "channel_id", "is_credited"],
        "channel_hour": ["tenant", "channel_id", "hour", "is_credited"],
        "program_hour": ["tenant", "program_id", "hour", "is_credited"],
        "same_place": ["tenant", "channel_id", "program_id", "hour", "is_credited"],
    },
    numbers=[
        "hours",
        "channel_hour",
        "program_hour",
        "same_place",
        "channel * hours",
        "channel_hour * hours",
        "program_hour * hours",
        "program_hour * hours * int(NOT is_credited)",
    ],
    categories=["hour", "weekday(broadcast_start_ts)"],
    prior_weight=1.0,
)


def forecast_audiences(
    ratings_df: DataFrame,
    schedule_df: DataFrame,
    cutoff: date,
    output_dir: str,
    max_slot_hours: float = 3,
) -> DataFrame:
    """Predict viewers for each row of `channels.compute_slot_ratings` on or after the cutoff.

    Durations are capped at `max_slot_hours`, as longer slots are assumed to have a wrong end time.
    """
    credited_seconds = F.coalesce("credited_seconds", F.lit(0))
    features_df = skew_safe_join(
        ratings_df, compute_credited_time(schedule_df), AIRING_KEY, "left"
    ).select(
        *AIRING_KEY,
        "viewers",
        F.hour("broadcast_start_ts").alias("hour"),
        F.least(credited_seconds / HOUR, F.lit(max_slot_hours)).alias("hours"),
        (credited_seconds * 2 > seconds_between(*SLOT_INTERVAL)).alias("is_credited"),
    )
    airings_df = store(features_df, "airings")
    is_training = F.to_date("broadcast_start_ts") < cutoff
    train_df = airings_df.filter(is_training).selectExpr(
        "*", "double(viewers) AS label"
    )
    AUDIENCE_MODEL.train(train_df, f"{output_dir}/model")
    scored_df = AUDIENCE_MODEL.score(
        airings_df.filter(~is_training), f"{output_dir}/model"
    )
    predicted_viewers = F.expr("greatest(estimate, 0) AS predicted_viewers")
    predictions_df = scored_df.select(*AIRING_KEY, "viewers", predicted_viewers)

    def compute_metrics(df: DataFrame) -> DataFrame:
        return df.withColumn(
            "mean", train_df.agg(F.avg("viewers")).scalar()
        ).selectExpr(
            "count(*) AS held_out_rows",
            "sqrt(avg(pow(viewers - predicted_viewers, 2))) AS root_mean_squared_error",
            "sqrt(avg(pow(viewers - mean, 2))) AS baseline_error",
        )

    return write_predictions_and_metrics(predictions_df, compute_metrics, output_dir)
