"""Data quality checks that decide whether a day's data can be published.

Each check returns one row of `(check_name, observed, threshold, passed)`. A check fails if its
observed value is null.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airtally.functions.parsing import has_text
from airtally.operators.dimension import current_metadata
from airtally.operators.reports import invalid_ratio


@dataclass(frozen=True)
class Thresholds:
    """Quality gate thresholds. The severe overlap limit is exclusive, so the default allows none."""

    invalid_ratio: float = 0.05
    severe_overlaps: int = 1
    metadata_completeness: float = 0.99


DEFAULT_THRESHOLDS = Thresholds()


def _check_threshold(
    df: DataFrame, name: str, observed: Column, comparison_op: str, threshold: float
) -> DataFrame:
    metric = df.agg(
        F.lit(name).alias("check_name"),
        observed.cast("double").alias("observed"),
        F.lit(float(threshold)).alias("threshold"),
    )
    return metric.selectExpr(
        "*", f"coalesce(observed {comparison_op} threshold, false) AS passed"
    )


def gate_invalid_ratio(
    summary: DataFrame, threshold: float = Thresholds.invalid_ratio
) -> DataFrame:
    """Check that the summary's ratio of invalid events is at most `threshold`."""
    return _check_threshold(
        summary, "invalid_ratio", F.max(invalid_ratio()), "<=", threshold
    )


def gate_severe_overlaps(
    overlaps: DataFrame, threshold: int = Thresholds.severe_overlaps
) -> DataFrame:
    """Check that the overlap report has fewer than `threshold` severe overlaps."""
    return _check_threshold(
        overlaps, "severe_overlaps", F.count_if("is_severe_overlap"), "<", threshold
    )


def gate_metadata_completeness(
    dimension: DataFrame, threshold: float = Thresholds.metadata_completeness
) -> DataFrame:
    """Check that at least `threshold` of current programs have a title, genre and positive duration."""
    has_duration = F.col("program_duration_minutes") > 0
    complete_count = F.count_if(
        has_text("program_title") & has_text("genre") & has_duration
    )
    completeness = F.try_divide(complete_count, F.count("*"))
    return _check_threshold(
        current_metadata(dimension),
        "metadata_completeness",
        completeness,
        ">=",
        threshold,
    )


def quality_gate(
    summary: DataFrame,
    overlaps: DataFrame,
    dimension: DataFrame,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Run the three checks and add `gate_passed`, which is true only if all of them passed."""
    checks = (
        gate_invalid_ratio(summary, thresholds.invalid_ratio)
        .union(gate_severe_overlaps(overlaps, thresholds.severe_overlaps))
        .union(gate_metadata_completeness(dimension, thresholds.metadata_completeness))
    )
    gate_result = checks.selectExpr(
        "collect_list(struct(*)) checks", "bool_and(passed) gate_passed"
    )
    return gate_result.select(F.inline("checks"), "gate_passed")
