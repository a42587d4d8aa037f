"""Helpers for writing model predictions and evaluating them on held-out rows."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airtally.sources.tables import write_parquet

log = logging.getLogger(__name__)


def write_predictions_and_metrics(
    predictions_df: DataFrame,
    compute_metrics: Callable[[DataFrame], DataFrame],
    output_dir: str,
) -> DataFrame:
    """Write predictions and the single row of metrics that `compute_metrics` returns for them."""
    written_df = write_parquet(predictions_df, f"{output_dir}/predictions")
    compute_metrics(written_df).write.mode("overwrite").json(
        f"{output_dir}/metrics", ignoreNullFields=False
    )
    if log.isEnabledFor(logging.INFO):
        metrics_row = written_df.sparkSession.read.text(f"{output_dir}/metrics").first()
        log.info("held-out metrics of %s: %s", output_dir, metrics_row.value)
    return written_df


def area_under_roc(
    predictions_df: DataFrame, label_col: str, num_bins: int = 10_000
) -> DataFrame:
    """Compute ROC AUC: the chance that a positive row has a higher `probability` than a negative.

    Probabilities are grouped into `num_bins` bins, so only the bins are sorted. Ties count as 0.5.
    """
    bin_counts_df = predictions_df.groupBy(
        F.floor(F.col("probability") * num_bins).alias("bin")
    ).agg(
        F.count_if(label_col).alias("hits"),
        F.count_if(~F.col(label_col)).alias("misses"),
    )
    negatives_below = F.sum("misses").over(Window.orderBy("bin")) - F.col("misses") / 2
    return bin_counts_df.withColumn("outranked", negatives_below).selectExpr(
        "coalesce(sum(hits + misses), 0) AS held_out_rows",
        "try_divide(sum(hits * outranked), double(sum(hits)) * sum(misses)) AS area_under_roc",
    )
