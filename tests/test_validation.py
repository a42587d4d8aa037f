"""Tests for event validation and enrichment under each policy."""

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from airtally import LEGACY, STANDARD, WAREHOUSE
from airtally.jobs.ingest import enrich, validate
from airtally.operators.staging import stage_events
from airtally.operators.validation import (
    Rule,
    get_field_rules,
    split_valid,
    validate_events,
)
from tests.support import DAY, raw, rows


def get_rejection_reasons(spark, events: dict[str, dict], policy=STANDARD, slots=({},)):
    events_df = raw(
        spark, "viewing_events", *({"event_id": k, **v} for k, v in events.items())
    )
    validated = validate(events_df, raw(spark, "broadcast_schedule", *slots), policy)
    results = validated.select("event_id", "validation_reasons").collect()
    assert len(results) == len(events)
    return dict(results)


def enriched(spark, events, versions, policy=STANDARD):
    validated = validate(
        raw(spark, "viewing_events", *events),
        raw(spark, "broadcast_schedule", {}),
        policy,
    )
    return enrich(validated, raw(spark, "program_metadata", *versions), policy)


def test_rules_apply_independently_and_report_reasons_in_order(spark):
    events = {
        "clean": {"event_type": "linear"},
        "no end": {"end_time": None},
        "backwards": {"end_time": f"{DAY} 19:59:59"},
        "abroad": {"tenant": "deu"},
        "off air": {"event_type": "linear", "content_id": "p2"},
        "all at once": {"event_type": "linear", "tenant": "SWE", "end_time": ""},
        "harmless nulls": {"tenant": None, "start_time": None},
        "instant": {"end_time": f"{DAY} 20:00:00"},
    }
    assert get_rejection_reasons(spark, events) == {
        "clean": [],
        "no end": ["MISSING_END_TIME"],
        "backwards": ["NEGATIVE_DURATION"],
        "abroad": ["INVALID_TENANT"],
        "off air": ["NO_SCHEDULE_MATCH"],
        "all at once": ["MISSING_END_TIME", "INVALID_TENANT", "NO_SCHEDULE_MATCH"],
        "harmless nulls": [],
        "instant": [],
    }


def test_legacy_policy_compares_timestamps_as_strings(spark):
    events = {"blank": {"end_time": " "}, "garbled": {"end_time": "zz"}}
    assert get_rejection_reasons(spark, events) == dict.fromkeys(
        events, ["MISSING_END_TIME"]
    )
    assert get_rejection_reasons(spark, events, LEGACY) == {
        "blank": ["MISSING_END_TIME", "NEGATIVE_DURATION"],
        "garbled": [],
    }


def test_schedule_match_respects_slot_bounds(spark):
    def make_event(time):
        return {
            "event_type": "linear",
            "start_time": f"{DAY} {time}",
            "end_time": "2025-03-11",
        }

    slots = [
        {},
        {},
        {"broadcast_start": f"{DAY} 21:00:00", "broadcast_end": f"{DAY} 22:00:00"},
    ]
    slots += [
        {"broadcast_start": f"{DAY} 22:00:01", "broadcast_end": f"{DAY} 22:30:00"}
    ]
    events = {
        time: make_event(time)
        for time in ("19:59:59", "20:00:00", "21:00:00", "22:00:00")
    }

    def get_unmatched(policy):
        return {
            name
            for name, codes in get_rejection_reasons(
                spark, events, policy, slots
            ).items()
            if codes
        }

    assert get_unmatched(STANDARD) == {"19:59:59"}
    assert get_unmatched(replace(STANDARD, slot_bounds="half_open")) == {
        "19:59:59",
        "22:00:00",
    }


def test_open_ended_slot_matches_events_years_later(spark):
    event = {
        "event_type": "linear",
        "start_time": "2031-07-01",
        "end_time": "2031-07-02",
    }
    assert get_rejection_reasons(
        spark, {"late": event}, slots=[{"broadcast_end": "9999-12-31"}]
    ) == {"late": []}


def test_only_legacy_and_warehouse_policies_share_match_across_duplicate_ids(spark):
    duplicates = raw(
        spark, "viewing_events", {"event_type": "linear"}, {"content_id": "p2"}
    )
    slots = raw(spark, "broadcast_schedule", {})
    for policy, expected in ((STANDARD, False), (LEGACY, True), (WAREHOUSE, True)):
        flags = rows(
            validate(duplicates, slots, policy), "content_id", "has_schedule_match"
        )
        assert flags == [("p1", True), ("p2", expected)]


def test_custom_rules_apply_and_split_preserves_all_rows(spark):
    events = stage_events(
        raw(spark, "viewing_events", {}, {"user_id": None, "tenant": "x"})
    )
    rules = [*get_field_rules(), Rule("ANONYMOUS", F.isnull("user_id"))]
    valid, invalid = split_valid(validate_events(events, rules))
    assert rows(valid, "validation_reason") == [(None,)]
    assert rows(invalid, "validation_reason") == [("INVALID_TENANT,ANONYMOUS",)]


def test_policy_rejects_unknown_option_values():
    with pytest.raises(ValueError, match="slot_bounds"):
        replace(STANDARD, slot_bounds="open")


@pytest.mark.parametrize(
    ("bounds", "covered"),
    [
        ("through_day", ["evening", "midnight"]),
        ("closed", ["midnight"]),
        ("half_open", []),
    ],
)
def test_version_bounds_control_matches_on_valid_to_date(spark, bounds, covered):
    events = [{"event_id": "midnight", "start_time": DAY}, {"event_id": "evening"}]
    result = enriched(
        spark, events, [{"valid_to": DAY}], replace(STANDARD, version_bounds=bounds)
    )
    assert rows(result.dropna(subset="program_id"), "event_id") == [
        (name,) for name in covered
    ]


def test_legacy_policy_does_not_match_open_ended_versions(spark):
    columns = ("program_id", "viewing_duration_minutes", "completion_rate")
    assert rows(enriched(spark, [{}], [{}]), *columns) == [("p1", 30.0, 50.0)]
    assert rows(enriched(spark, [{}], [{}], LEGACY), *columns) == [(None, 30.0, 100.0)]


def test_overlapping_versions_each_produce_a_row(spark):
    versions = [{}, {"duration_minutes": "20"}, {"valid_from": "1899-12-31"}]
    assert rows(enriched(spark, [{}], versions), "completion_rate") == [
        (50.0,),
        (100.0,),
    ]


def test_warehouse_policy_uses_elapsed_time_across_dst_transition(spark):
    events = [{"start_time": "2025-03-30 02:30:00", "end_time": "2025-03-30 04:30:00"}]
    assert rows(enriched(spark, events, [{}]), "viewing_duration_minutes") == [(120.0,)]
    assert rows(
        enriched(spark, events, [{}], WAREHOUSE), "viewing_duration_minutes"
    ) == [(60.0,)]
