"""Validate viewing events and record the reasons for each failure."""

from collections.abc import Sequence
from functools import partial, reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airtally.functions.parsing import has_text
from airtally.operators import matching
from airtally.operators.staging import apply_with_compact_times
from airtally.policy import STANDARD, TENANTS, Policy, TimeComparison

# Reason codes, in the order they appear in `validation_reasons`.
MISSING_END_TIME = "MISSING_END_TIME"
NEGATIVE_DURATION = "NEGATIVE_DURATION"
INVALID_TENANT = "INVALID_TENANT"
NO_SCHEDULE_MATCH = "NO_SCHEDULE_MATCH"
REASON_CODES = (MISSING_END_TIME, NEGATIVE_DURATION, INVALID_TENANT, NO_SCHEDULE_MATCH)


class Rule(NamedTuple):
    """A reason code (no commas allowed) and its failure condition. Null counts as a pass."""

    code: str
    is_broken: Column


def rule_missing_end_time(comparison: TimeComparison = "parsed") -> Rule:
    """Flag end times that cannot be parsed or, when comparing raw strings, are null or blank."""
    is_missing = (
        F.col("end_time_ts").isNull()
        if comparison == "parsed"
        else ~has_text("end_time")
    )
    return Rule(MISSING_END_TIME, is_missing)


def rule_negative_duration(comparison: TimeComparison = "parsed") -> Rule:
    """Flag events that end strictly before they start, comparing timestamps or raw strings."""
    condition = (
        "end_time_ts < start_time_ts"
        if comparison == "parsed"
        else "end_time < start_time"
    )
    return Rule(NEGATIVE_DURATION, F.expr(condition))


def rule_invalid_tenant(allowed_tenants: Sequence[str] = TENANTS) -> Rule:
    """Flag events whose tenant is set but not in the allowlist."""
    return Rule(INVALID_TENANT, ~F.col("tenant").isin(*allowed_tenants))


def rule_no_schedule_match() -> Rule:
    """Flag linear events that have no matching broadcast slot."""
    return Rule(NO_SCHEDULE_MATCH, matching.is_linear() & ~F.col("has_schedule_match"))


def get_field_rules(policy: Policy = STANDARD) -> list[Rule]:
    """Return the rules that depend only on the event's own fields."""
    return [
        rule_missing_end_time(policy.compare),
        rule_negative_duration(policy.compare),
        rule_invalid_tenant(policy.tenants),
    ]


def get_policy_rules(policy: Policy = STANDARD) -> list[Rule]:
    """Return all rules for a policy, in order."""
    schedule_rules = [rule_no_schedule_match()] if policy.require_schedule_match else []
    return get_field_rules(policy) + schedule_rules


def validate_events(events: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Apply built-in or custom validation rules to every row.

    Adds `validation_reasons` (the codes in rule order, empty for a valid row),
    `validation_reason` (the same codes comma-separated, null for a valid row) and `is_valid`.
    `is_valid` is computed independently, so selecting it alone builds no arrays or strings.
    """
    joined_codes = F.concat_ws(
        ",", *(F.when(is_broken, code) for code, is_broken in rules)
    )
    any_failed = reduce(or_, (is_broken for _, is_broken in rules), F.lit(False))
    return events.withColumns(
        {
            "validation_reasons": F.when(
                any_failed, F.split(joined_codes, ",")
            ).otherwise(F.array()),
            "validation_reason": F.when(any_failed, joined_codes),
            "is_valid": ~any_failed.eqNullSafe(True),
        }
    )


def validate_fields(events: DataFrame, policy: Policy = STANDARD) -> DataFrame:
    """Validate staged events against the field rules only, without schedule matching."""
    return validate_events(events, get_field_rules(policy))


def match_schedule(
    events: DataFrame, on_air: DataFrame, policy: Policy = STANDARD
) -> DataFrame:
    """Add `has_schedule_match` according to the policy. Does not read raw timestamp columns."""
    if policy.share_match_by_id:
        matches_df = matching.schedule_matches(events, on_air, policy.slot_bounds)
        return matching.flag_matched_ids(events, matches_df)
    return matching.flag_schedule_match(events, on_air, policy.slot_bounds)


def match_and_validate(
    events: DataFrame, on_air: DataFrame, policy: Policy = STANDARD
) -> DataFrame:
    """Match staged events to the schedule's on-air intervals and apply the policy's rules."""
    match_fn = partial(match_schedule, on_air=on_air, policy=policy)
    flagged_df = (
        apply_with_compact_times(events, match_fn)
        if policy.share_match_by_id
        else match_fn(events)
    )
    return validate_events(flagged_df, get_policy_rules(policy))


def split_valid(validated_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the input into valid and invalid rows without dropping any."""
    return validated_df.filter("is_valid"), validated_df.filter("NOT is_valid")
