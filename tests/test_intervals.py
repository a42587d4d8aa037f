"""Tests for the interval and ordering operators against brute-force results."""

from datetime import datetime, timedelta
from random import Random

import pytest
from pyspark.sql import functions as F

from airtally.functions.clock import DAY, HOUR, MINUTE
from airtally.operators import intervals, ordering
from tests.support import create_df, rows

ORIGIN = datetime(2025, 3, 10, 23)
INTERVALS_SCHEMA = "key string, id int, lo timestamp_ntz, hi timestamp_ntz"

# With one-second buckets, bucket IDs wrap around many times and long intervals cover every bucket.
WIDTHS = [1, MINUTE, DAY]


def moment(rng):
    return ORIGIN + timedelta(seconds=300 * rng.randrange(30) + rng.choice([0, 0, 1]))


def generate_random_intervals(seed):
    rng = Random(seed)
    records = [("a", -1, None, ORIGIN), ("a", -2, ORIGIN, None)]
    records.append(("b", -3, ORIGIN, datetime(9999, 1, 1)))
    for interval_id in range(60):
        start = moment(rng)
        seconds = rng.choice([-300, 0, 1, 300, 300, 600, 3000])
        records.append(
            (rng.choice("ab"), interval_id, start, start + timedelta(seconds=seconds))
        )
    return records + records[-5:]


def filter_nonempty_intervals(records):
    return [
        record
        for record in records
        if record[2] and record[3] and record[2] < record[3]
    ]


def probes(records):
    endpoints = {
        (key, time)
        for key, _, lo, hi in filter_nonempty_intervals(records)
        for time in (lo, hi)
    }
    offsets = [timedelta(seconds=seconds) for seconds in (-1, 0, 1)]
    return sorted(
        {(key, time + offset) for key, time in endpoints for offset in offsets}
    )


@pytest.mark.parametrize("width", WIDTHS)
def test_only_covered_points_join_merged_intervals_exactly_once(spark, width):
    records = generate_random_intervals(1)
    merged = intervals.merge_intervals(
        create_df(spark, INTERVALS_SCHEMA, records), ["key"], "lo", "hi", width
    )
    points = create_df(spark, "key string, time timestamp_ntz", probes(records))
    join_condition = F.expr("time BETWEEN covered_from AND covered_to")
    joined = intervals.join_points_to_intervals(
        points, merged, ["key"], "time", join_condition, width
    )
    assert rows(joined, "key", "time") == [
        (key, time)
        for key, time in probes(records)
        if any(k == key and lo and hi and lo <= time <= hi for k, _, lo, hi in records)
    ]


@pytest.mark.parametrize("width", WIDTHS)
def test_overlap_join_returns_each_pair_once(spark, width):
    left = generate_random_intervals(2)
    right = generate_random_intervals(3)
    right_df = create_df(spark, INTERVALS_SCHEMA, right).toDF(
        "key", "other", "lo2", "hi2"
    )
    joined = intervals.join_overlapping(
        create_df(spark, INTERVALS_SCHEMA, left),
        right_df,
        ["key"],
        ("lo", "hi"),
        ("lo2", "hi2"),
        width,
    )
    assert rows(joined, "id", "other") == sorted(
        (a[1], b[1])
        for a in filter_nonempty_intervals(left)
        for b in filter_nonempty_intervals(right)
        if a[0] == b[0] and max(a[2], b[2]) < min(a[3], b[3])
    )


@pytest.mark.parametrize("width", WIDTHS)
def test_sweep_line_counts_active_intervals(spark, width):
    records = generate_random_intervals(4)
    expected = []
    for key, time in sorted(
        {
            (k, t)
            for k, _, lo, hi in filter_nonempty_intervals(records)
            for t in (lo, hi)
        }
    ):
        bounds = [
            (lo, hi) for k, _, lo, hi in filter_nonempty_intervals(records) if k == key
        ]
        start_count = sum(lo == time for lo, _ in bounds)
        active_before = sum(lo < time <= hi for lo, hi in bounds)
        expected.append(
            (
                key,
                time,
                start_count,
                active_before,
                sum(lo <= time < hi for lo, hi in bounds),
            )
        )
    assert (
        rows(
            intervals.sweep_line(
                create_df(spark, INTERVALS_SCHEMA, records), ["key"], "lo", "hi", width
            )
        )
        == expected
    )


@pytest.mark.parametrize("width", WIDTHS)
def test_flatten_selects_latest_active_interval(spark, width):
    records = generate_random_intervals(5)
    input_df = create_df(spark, INTERVALS_SCHEMA, records)
    timeline = intervals.flatten_to_latest_interval(
        input_df, ["key"], "lo", "hi", ["id"], width
    )
    points = create_df(spark, "key string, time timestamp_ntz", probes(records))
    join_condition = F.expr("moment <= time AND time < until AND depth > 0")
    joined = intervals.join_points_to_intervals(
        points, timeline, ["key"], "time", join_condition, width
    )
    expected = []
    for key, time in probes(records):
        active = [
            (lo, -n)
            for k, n, lo, hi in filter_nonempty_intervals(records)
            if k == key and lo <= time < hi
        ]
        if active:
            expected.append((key, time, len(active), -max(active)[1]))
    assert rows(joined, "key", "time", "depth", "top.id") == expected


@pytest.mark.parametrize(("side", "step"), [("previous", -1), ("next", 1)])
@pytest.mark.parametrize("width", [MINUTE, HOUR])
def test_finds_adjacent_rows_across_time_buckets(spark, side, step, width):
    rng = Random(6)
    events = sorted(
        {(rng.choice("ab"), moment(rng), rng.randrange(6)) for _ in range(200)}
    )
    input_df = create_df(spark, "key string, time timestamp_ntz, tie int", events)
    actual = rows(
        ordering.with_adjacent_row(input_df, ["key"], ["time", "tie"], side, width)
    )
    events_by_index = dict(enumerate(events))
    for index, (key, _, _, adjacent_row) in enumerate(actual):
        candidate = events_by_index.get(index + step, (None,))
        assert adjacent_row == (candidate[1:] if candidate[0] == key else None)


def test_asof_join_matches_across_days_and_breaks_ties_by_lowest_value(spark):
    rng = Random(7)

    def generate_timestamp():
        return ORIGIN + timedelta(days=rng.randrange(12), hours=rng.randrange(3))

    lookup_rows = [
        ("a", time, value)
        for time in {generate_timestamp() for _ in range(8)}
        for value in (2, 1, 3)
    ]
    points = [(rng.choice("aab"), generate_timestamp()) for _ in range(60)] + [
        ("a", None)
    ]
    joined = ordering.join_asof_bidirectional(
        create_df(spark, "key string, time timestamp_ntz", points),
        create_df(spark, "key string, time timestamp_ntz, mark int", lookup_rows),
        ["key"],
        "time",
    ).collect()
    assert len(joined) == len(points)
    for key, time, before, after in joined:
        candidates = [(t, 1) for k, t, _ in lookup_rows if k == key and time]
        assert before == max(
            (row for row in candidates if row[0] <= time), default=None
        )
        assert after == min((row for row in candidates if row[0] >= time), default=None)


def test_global_row_numbers_are_consecutive_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    numbered = ordering.with_global_row_number(session.range(500), F.desc("id"))
    assert rows(numbered) == [(value, 500 - value) for value in range(500)]
