"""Tests that sketch and sample estimates stay close to exact counts."""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import timedelta
from itertools import combinations
from math import sqrt

import pytest
from pyspark.sql import functions as F

from airtally.analytics import sketches, viewers
from airtally.plans import audience, estimates
from airtally.plans.datasets import Datasets
from tests.support import rows


@pytest.fixture(scope="module")
def valid(spark, awkward_dir):
    return Datasets(spark, awkward_dir).valid().collect()


@pytest.fixture(scope="module")
def enriched(spark, awkward_dir):
    return Datasets(spark, awkward_dir).enriched().collect()


@pytest.fixture(scope="module")
def crowd(spark):
    """Return events that saturate the sketches: users 0-99,999 watch Quiz, 60,000-159,999 Nature."""
    return spark.range(200_000).selectExpr(
        "'swe' AS tenant",
        "'p1' AS content_id",
        "string(if(id < 100000, id, id - 40000)) AS user_id",
        "if(id < 100000, 'Quiz', 'Nature') AS genre",
        "TIMESTAMP_NTZ '2025-03-10 20:00:00' + make_dt_interval(int(id % 3)) AS start_time_ts",
    )


def test_small_audiences_are_counted_exactly(spark, awkward_dir, valid):
    users_by_program = defaultdict(list)
    users_by_period = defaultdict(list)
    for event in (event for event in valid if event.tenant and event.user_id):
        if event.content_id:
            users_by_program[event.tenant, event.content_id].append(event.user_id)
        if event.start_time_ts:
            day = event.start_time_ts.date()
            period_starts = (
                day,
                day - timedelta(day.weekday()),
                day.replace(day=1),
                None,
            )
            for period in zip(("day", "week", "month", "all"), period_starts):
                users_by_period[(event.tenant, *period)].append(event.user_id)
                users_by_period[("all", *period)].append(event.user_id)
    for query, groups in (
        (estimates.approx_program_reach, users_by_program),
        (estimates.approx_reach_rollup, users_by_period),
    ):
        actual = {row[:-2]: row[-2:] for row in rows(query(spark, awkward_dir))}
        assert actual == {
            key: (len(users), len(set(users))) for key, users in groups.items()
        }


def test_audience_overlap_covers_all_genre_pairs(spark, awkward_dir, enriched):
    genre_users = defaultdict(set)
    for event in enriched:
        if event.genre and event.user_id:
            genre_users[event.genre].add(event.user_id)
    assert rows(estimates.approx_genre_audience_overlap(spark, awkward_dir)) == [
        (
            a,
            b,
            len(genre_users[a] | genre_users[b]),
            len(genre_users[a] & genre_users[b]),
        )
        for a, b in combinations(sorted(genre_users), 2)
    ]


def test_large_audience_estimates_are_within_tolerance_and_ignore_duplicates_and_order(
    crowd,
):
    def compute_estimates(events):
        rollup = sketches.roll_up_reach(sketches.daily_audiences(events))
        return (
            sketches.estimate_program_reach(events).first().approx_viewers,
            rollup.filter("tenant = 'all' AND grain = 'all'").first().approx_viewers,
            *sketches.estimate_genre_overlaps(events).first()[2:],
        )

    baseline = compute_estimates(crowd.coalesce(1))
    assert baseline == pytest.approx(
        (160_000, 160_000, 160_000, 40_000), abs=0.03 * 160_000
    )
    assert compute_estimates(crowd.union(crowd).repartition(5)) == baseline


def test_quantiles_are_observed_values_within_rank_error(spark, awkward_dir, enriched):
    groups = defaultdict(list)
    for event in enriched:
        for measure in ("viewing_duration_minutes", "completion_rate"):
            if event[measure] is not None:
                groups[event.genre, event.event_type, measure].append(event[measure])
    actual = rows(estimates.approx_viewing_quantiles(spark, awkward_dir))
    assert {row[:3]: row[3] for row in actual} == {
        key: len(group) for key, group in groups.items()
    }
    for row in actual:
        values = sorted(groups[row[:3]])
        for quantile, value in zip((0.5, 0.9, 0.99), row[4:]):
            assert value in values
            assert bisect_right(values, value) >= (quantile - 0.005) * len(values)
            assert bisect_left(values, value) <= (quantile + 0.005) * len(values)


def test_detects_heavy_hitters_with_more_keys_than_counters(spark):
    content_id_expr = """CASE WHEN id % 3 = 0 THEN 'a, "hit"' WHEN id % 1500 IN (1, 2, 4) THEN 'just hot'
        WHEN id % 1500 = 5 THEN 'lukewarm' ELSE string(id) END AS content_id"""
    actual = rows(
        sketches.hot_programs(
            spark.range(300_000).selectExpr("'swe' AS tenant", content_id_expr)
        )
    )
    assert actual == [
        ("swe", 'a, "hit"', pytest.approx(100_000, abs=300), 300_000),
        ("swe", "just hot", pytest.approx(600, abs=300), 300_000),
    ]


def test_panel_is_deterministic_ten_percent_sample_of_viewers(crowd):
    members = viewers.panel_events(crowd).select("user_id").distinct()
    assert abs(members.count() - 16_000) <= 1.2 * sqrt(160_000)
    in_subset = F.col("user_id").cast("int") < 5000
    subset_sample = viewers.panel_events(crowd.filter(in_subset))
    assert rows(subset_sample, "user_id") == rows(members.filter(in_subset))


def test_panel_includes_all_events_for_sampled_users(spark, awkward_dir, valid):
    members = rows(audience.viewer_panel_sample(spark, awkward_dir))
    assert members
    for user_id, *metrics in members:
        user_events = [event for event in valid if event.user_id == user_id]
        durations = [
            event.end_time_ts - event.start_time_ts
            for event in user_events
            if event.start_time_ts
        ]
        assert metrics == [
            len(user_events),
            sum(durations, timedelta()).total_seconds(),
            10,
        ]
