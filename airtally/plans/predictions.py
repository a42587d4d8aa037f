"""Queries that train a model on historical data and score the remaining data."""

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from airtally.analytics.channels import compute_slot_ratings
from airtally.models import (
    anomalies,
    churn,
    forecast,
    genres,
    plays,
    recommendations,
    reviews,
    segments,
)
from airtally.operators.matching import PLAY_INTERVAL
from airtally.plans.datasets import Datasets
from airtally.session import shuffles_sized_for
from airtally.workspace import new_scratch_dir, store

# Default training cutoffs (exclusive) for viewing data and catalog data.
VIEWING_CUTOFF = date(2025, 3, 31)
CATALOG_CUTOFF = date(2025, 2, 15)

_TASK_PLAYS = 250_000


@contextmanager
def _datasets_sized_for_plays(spark: SparkSession, data_dir: str) -> Iterator[Datasets]:
    """Yield the datasets with shuffle partitions scaled to the event count, for per-play models."""
    datasets = Datasets(spark, data_dir)
    with shuffles_sized_for(spark, datasets.raw("viewing_events").count(), _TASK_PLAYS):
        yield datasets


def predict_completion(
    spark: SparkSession, data_dir: str, cutoff: date = VIEWING_CUTOFF
) -> DataFrame:
    """Predict the completion probability of each play on or after the cutoff."""
    scratch_dir = new_scratch_dir(spark, "completion")
    with _datasets_sized_for_plays(spark, data_dir) as datasets:
        return plays.predict_completion(datasets.enriched(), cutoff, scratch_dir)


def impute_missing_end_times(
    spark: SparkSession, data_dir: str, cutoff: date = VIEWING_CUTOFF
) -> DataFrame:
    """Impute viewing minutes for plays missing only an end time, and for held-out valid plays."""
    scratch_dir = new_scratch_dir(spark, "imputation")
    with _datasets_sized_for_plays(spark, data_dir) as datasets:
        return plays.impute_minutes(
            datasets.validated(), datasets.programs(), cutoff, scratch_dir
        )


def predict_viewer_churn(
    spark: SparkSession, data_dir: str, cutoff: date = VIEWING_CUTOFF
) -> DataFrame:
    """Predict each known viewer's probability of inactivity in the week starting at the cutoff."""
    valid_df = Datasets(spark, data_dir).valid()
    return churn.predict_churn(valid_df, cutoff, new_scratch_dir(spark, "churn"))


def forecast_slot_audience(
    spark: SparkSession, data_dir: str, cutoff: date = VIEWING_CUTOFF
) -> DataFrame:
    """Forecast the linear audience of each broadcast slot on or after the cutoff."""
    datasets = Datasets(spark, data_dir)
    scratch_dir = new_scratch_dir(spark, "forecast")
    ratings_df = compute_slot_ratings(datasets.attributed(), datasets.schedule())
    return forecast.forecast_audiences(
        ratings_df, datasets.schedule(), cutoff, scratch_dir
    )


def recommend_programs(
    spark: SparkSession, data_dir: str, cutoff: date = VIEWING_CUTOFF
) -> DataFrame:
    """Recommend ten programs per viewer, excluding those they played before the cutoff."""
    datasets = Datasets(spark, data_dir)
    scratch_dir = new_scratch_dir(spark, "recommendations")
    return recommendations.recommend(
        datasets.valid(), datasets.schedule(), cutoff, scratch_dir
    )


def infer_missing_genres(
    spark: SparkSession, data_dir: str, cutoff: date = CATALOG_CUTOFF
) -> DataFrame:
    """Predict a genre for each program that has none or is newer than the cutoff."""
    dimension_df = Datasets(spark, data_dir).dimension()
    return genres.infer_genres(dimension_df, cutoff, new_scratch_dir(spark, "genres"))


def segment_viewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each viewer to one of eight segments based on viewing preferences."""
    enriched_df = Datasets(spark, data_dir).enriched()
    return segments.segment_viewers(enriched_df, new_scratch_dir(spark, "segments"))


def detect_abnormal_viewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score accounts for signs of automation, sharing or faults, and flag anomalies for review."""
    validated_df = Datasets(spark, data_dir).validated()
    plays_df = store(
        validated_df.select("user_id", "event_id", "is_valid", *PLAY_INTERVAL), "plays"
    )
    return anomalies.score_accounts(plays_df)


def classify_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each account with a model trained on labels from manually reviewed accounts."""
    datasets = Datasets(spark, data_dir)
    scratch_dir = new_scratch_dir(spark, "reviews")
    signals_df = reviews.build_account_signals(
        datasets.events(), datasets.partner_events()
    )
    return reviews.classify_accounts(
        signals_df, datasets.raw("account_reviews"), scratch_dir
    )
