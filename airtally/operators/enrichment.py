"""Enrich events with point-in-time program metadata and viewing measures."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airtally.functions.measures import completion_rate, play_seconds, viewing_minutes
from airtally.operators.joins import skew_safe_join
from airtally.operators.staging import filter_plausible_validity
from airtally.operators.validation import match_and_validate
from airtally.policy import STANDARD, WAREHOUSE, Policy, VersionBounds

# Either the staged program versions, or an array column of usable versions for each event's program.
Versions = DataFrame | Column


def filter_usable_versions(programs: DataFrame, policy: Policy = STANDARD) -> DataFrame:
    """Return the staged program versions that the policy allows events to join to."""
    if policy.versions == "all":
        return programs
    return filter_plausible_validity(
        programs, keep_open_ended=policy.versions == "plausible"
    )


def starts_in_version(bounds: VersionBounds, version: Column | None = None) -> Column:
    """Check whether an event starts in the validity period of `version` (default: the joined one)."""
    valid_from, valid_to = (
        F.col(name) if version is None else version[name]
        for name in ("valid_from_ts", "valid_to_ts")
    )
    start = F.col("start_time_ts")
    within_upper_bound = {
        "through_day": F.to_date(start) <= F.to_date(valid_to),
        "closed": start <= valid_to,
        "half_open": start < valid_to,
    }[bounds]
    return (valid_from <= start) & within_upper_bound


def with_versions(
    events: DataFrame, programs: Versions, policy: Policy = STANDARD
) -> DataFrame:
    """Left join events to the versions of their `content_id` in effect at their start time."""
    if isinstance(programs, Column):
        matching_versions = F.filter(
            programs, lambda version: starts_in_version(policy.version_bounds, version)
        )
        return events.select("*", F.inline_outer(matching_versions))
    versions = filter_usable_versions(programs, policy)
    is_effective = starts_in_version(policy.version_bounds)
    return skew_safe_join(
        events, versions, {"content_id": "program_id"}, "left", is_effective
    )


def enrich_events(
    events: DataFrame, programs: Versions, policy: Policy = STANDARD
) -> DataFrame:
    """Add the program version, `viewing_duration_minutes` and `completion_rate`.

    An event with no matching version keeps one row with null program columns. An event matching
    several versions gets one row per version; `catalog.find_version_conflicts` lists those days.
    """
    joined = with_versions(events, programs, policy)
    rate = completion_rate(
        "_seconds", "program_duration_minutes", policy.rate_basis, policy.unknown_rate
    )
    measures = {
        "viewing_duration_minutes": viewing_minutes("start_time_ts", "end_time_ts"),
        "completion_rate": rate,
    }
    return (
        joined.withColumn("_seconds", play_seconds())
        .withColumns(measures)
        .drop("_seconds")
    )


def enrich_all_events(
    events: DataFrame,
    on_air: DataFrame,
    programs: DataFrame,
    policy: Policy = WAREHOUSE,
) -> DataFrame:
    """Validate staged events and enrich all of them, including invalid ones."""
    return enrich_events(match_and_validate(events, on_air, policy), programs, policy)


def filter_fact_events(enriched_all: DataFrame) -> DataFrame:
    """Return the enriched events that passed validation."""
    return enriched_all.filter("is_valid")
