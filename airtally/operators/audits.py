"""Data quality audits of stored data. An audit reports failing rows and passes if there are none."""

from collections.abc import Sequence
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airtally.operators import validation
from airtally.operators.enrichment import starts_in_version
from airtally.operators.joins import skew_safe_join
from airtally.operators.merge import NULL_KEY, REPEATED_KEY
from airtally.policy import TENANTS, VersionBounds

AUDIT_COUNT = 7


class Audit(NamedTuple):
    """A numbered row-level check. Checks on a measure also carry its stored and expected values."""

    number: int
    offends: Column
    stored: Column | None = None
    expected: Column | None = None


def _test_name(number: Column) -> Column:
    return F.format_string("TEST_%d_FAIL", number).alias("test_name")


def _has_reason_code(code: str) -> Column:
    return F.col("validation_reason").contains(code)


def audit_missing_end() -> Audit:
    """Flag rows that were rejected for a missing end time but have one."""
    return Audit(
        1, _has_reason_code(validation.MISSING_END_TIME) & F.isnotnull("end_time_ts")
    )


def audit_negative_duration() -> Audit:
    """Flag rows that were rejected for a negative duration but end at or after their start."""
    return Audit(
        2,
        _has_reason_code(validation.NEGATIVE_DURATION)
        & F.expr("end_time_ts >= start_time_ts"),
    )


def audit_invalid_tenant(allowed: Sequence[str] = TENANTS) -> Audit:
    """Flag rows that were rejected for an invalid tenant but have an allowed one."""
    return Audit(
        3, _has_reason_code(validation.INVALID_TENANT) & F.col("tenant").isin(*allowed)
    )


def audit_schedule_flag() -> Audit:
    """Flag rows that were rejected for no schedule match but whose fact row is marked as matched.

    Runs on the output of `join_verdicts`.
    """
    return Audit(
        4, _has_reason_code(validation.NO_SCHEDULE_MATCH) & F.col("schedule_matched")
    )


def audit_version_window(bounds: VersionBounds = "half_open") -> Audit:
    """Flag events joined to a program version that was not in effect at their start time."""
    return Audit(5, F.isnotnull("program_id") & ~starts_in_version(bounds))


def audit_viewing_minutes() -> Audit:
    """Flag rows whose stored viewing duration does not match their start and end times."""
    stored = F.col("viewing_duration_minutes")
    expected = F.expr(
        "round(CAST(end_time_ts - start_time_ts AS DECIMAL(20, 6)) / 60, 2)"
    )
    return Audit(6, stored != expected, stored, expected)


def audit_completion_rate() -> Audit:
    """Flag rows whose stored completion rate does not match their viewing and program durations.

    The expected rate is 100 if either duration is missing. It is recomputed in decimal arithmetic,
    deliberately independent of the expression that the jobs use.
    """
    stored = F.col("completion_rate")
    percentage = "try_divide(viewing_duration_minutes * 100, program_duration_minutes)"
    expected = F.expr(f"round(least({percentage}, 100), 2)")
    return Audit(7, stored != expected, stored, expected)


def join_verdicts(validation_results: DataFrame, facts: DataFrame) -> DataFrame:
    """Inner join stored validation results to their fact rows to add `schedule_matched`."""
    return skew_safe_join(
        validation_results, facts.select("event_id", "schedule_matched"), ["event_id"]
    )


def run_audits(df: DataFrame, audits: Sequence[Audit]) -> DataFrame:
    """Run the audits in a single scan and return one row per audit and failing event."""
    result_structs = (
        F.struct(
            audit.offends.alias("offends"),
            _test_name(F.lit(audit.number)),
            F.lit(audit.stored).try_cast("decimal(18,2)").alias("stored_value"),
            F.lit(audit.expected).try_cast("decimal(18,2)").alias("expected_value"),
        )
        for audit in audits
    )
    failing_rows = df.filter(reduce(or_, (audit.offends for audit in audits)))
    violations = failing_rows.select(
        "event_id", F.inline(F.array(*result_structs))
    ).filter("offends")
    return violations.select("test_name", "event_id", "stored_value", "expected_value")


def audit_warehouse(
    validation_results: DataFrame, facts: DataFrame, bounds: VersionBounds = "half_open"
) -> DataFrame:
    """Run all seven audits on validation results and on facts that were joined using `bounds`."""
    validation_audits = [
        audit_missing_end(),
        audit_negative_duration(),
        audit_invalid_tenant(),
    ]
    fact_audits = [
        audit_version_window(bounds),
        audit_viewing_minutes(),
        audit_completion_rate(),
    ]
    return (
        run_audits(validation_results, validation_audits)
        .union(
            run_audits(
                join_verdicts(validation_results, facts), [audit_schedule_flag()]
            )
        )
        .union(run_audits(facts, fact_audits))
    )


def audit_results(violations: DataFrame) -> DataFrame:
    """Summarize each of the seven audits with its `offending_rows` count and `passed` flag."""
    audit_numbers = violations.sparkSession.range(1, AUDIT_COUNT + 1, numPartitions=1)
    all_audits = audit_numbers.select(_test_name(F.col("id")), F.lit(0).alias("found"))
    grouped = all_audits.union(violations.select("test_name", F.lit(1))).groupBy(
        "test_name"
    )
    return grouped.agg(
        F.expr("sum(found) AS offending_rows"), F.expr("sum(found) = 0 AS passed")
    )


def audit_not_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the rows that have a null in any of the given columns."""
    return df.filter(reduce(or_, map(F.isnull, columns)))


def audit_primary_key(df: DataFrame, key: str) -> DataFrame:
    """Return one row per null or duplicate key, with its total and distinct row counts."""
    row_counts = df.groupBy(*df.columns).agg(F.count("*").alias("_copies"))
    key_counts = row_counts.groupBy(F.col(key).alias("key_value")).agg(
        F.sum("_copies").alias("row_count"), F.count("*").alias("distinct_rows")
    )
    problem = (
        F.when(F.isnull("key_value"), NULL_KEY).otherwise(REPEATED_KEY).alias("problem")
    )
    return key_counts.filter("key_value IS NULL OR row_count > 1").select(problem, "*")
