"""Tests for parsing, timestamp arithmetic, measures and key generation."""

import csv
import io
from datetime import datetime
from fractions import Fraction
from hashlib import md5
from itertools import product
from math import floor

import pytest
from pyspark.sql import functions as F

from airtally.functions import clock, keys, measures, parsing
from tests.support import create_df


def apply_to_values(spark, column_fn, values, data_type="string"):
    input_df = create_df(spark, f"value {data_type}", [(value,) for value in values])
    return dict(input_df.select("value", column_fn("value")).collect())


def round_to_two_places(value: Fraction) -> float:
    return (1 if value >= 0 else -1) * floor(abs(value) * 100 + Fraction(1, 2)) / 100


def test_parse_time_accepts_all_supported_formats(spark):
    timestamp = datetime(2025, 3, 10, 20, 5, 9)
    expected = {
        "2025-03-10 20:05:09": timestamp,
        "2025-03-10T20:05:09": timestamp,
        "  2025-03-10 20:05:09.999999999 ": timestamp,
        "2024-02-29": datetime(2024, 2, 29),
        "9999-12-31 23:59:59": datetime(9999, 12, 31, 23, 59, 59),
    }
    assert apply_to_values(spark, parsing.parse_time, expected) == expected


def test_parse_time_returns_null_for_invalid_input(spark):
    # Synthetic, nearly valid timestamps, several of which a plain cast would accept.
    texts = [
        "",
        " ",
        "2025",
        "2025-3-1",
        "2025-02-29",
        "0000-01-01",
        "2025-03-10.5",
        "now",
        None,
    ]
    texts += [
        "2025-03-10 20:05",
        "2025-03-10 24:00:00",
        "2025-03-10 23:59:60",
        "2025-03-10T",
    ]
    texts += [
        "2025-03-10 20:05:09Z",
        "2025-03-10 20:05:09.",
        "\t2025-03-10",
        "2025-03-10\n",
    ]
    texts += ["２０２５-03-10", "2025-03-10  20:05:09"]
    assert set(apply_to_values(spark, parsing.parse_time, texts).values()) == {None}


def test_parse_length_truncates_to_whole_minutes(spark):
    expected = {" 25 ": 25, "40.9": 40, "-1.9": -1, "+7": 7, "000000000012": 12}
    expected |= {"2147483647.9": 2**31 - 1, "-2147483648": -(2**31)}
    expected |= dict.fromkeys(
        ["2147483648", "1h30", "4.", ".5", "1e2", "", "5\n", None]
    )
    assert apply_to_values(spark, parsing.parse_length, expected) == expected


def test_csv_fields_round_trips_quoted_values(spark):
    expected = {}
    for fields in product(["", "a", " ", ",", '"', '""', 'a"b', "\\"], repeat=3):
        for quoting in (csv.QUOTE_MINIMAL, csv.QUOTE_ALL):
            line = io.StringIO()
            csv.writer(line, quoting=quoting, lineterminator="").writerow(fields)
            expected[line.getvalue()] = list(fields)
    assert apply_to_values(spark, parsing.csv_fields, expected) == expected


def test_csv_fields_rejects_malformed_quoting_and_handles_long_lines(spark):
    long_field = 'x"' * 50_000
    expected = dict.fromkeys(['"open,b', '"a"b,c', 'a,"b" ', '"a""'])
    expected['a"b, "c"'] = ['a"b', ' "c"']
    expected['"' + long_field.replace('"', '""') + '"'] = [long_field]
    assert apply_to_values(spark, parsing.csv_fields, expected) == expected


def test_timestamp_arithmetic_ignores_session_time_zone_dst_gap(spark):
    dst_gap_ts = F.expr("TIMESTAMP_NTZ '2025-03-30 02:30:15'")
    pre_epoch_ts = F.expr("TIMESTAMP_NTZ '1969-12-31 23:59:59'")
    result = spark.range(1).select(
        clock.period_start(dst_gap_ts, clock.HOUR).cast("string"),
        clock.period_start(pre_epoch_ts, clock.HOUR).cast("string"),
        clock.seconds_between(
            clock.add_seconds(dst_gap_ts, -7200), clock.add_seconds(dst_gap_ts, 7200)
        ),
    )
    assert tuple(result.first()) == (
        "2025-03-30 02:00:00",
        "1969-12-31 23:00:00",
        14400,
    )


def test_to_utc_uses_pre_transition_offset_for_dst_gaps_and_overlaps(spark):
    expected = {
        datetime(2025, 3, 30, 3, 30): datetime(2025, 3, 30, 1, 30),
        datetime(2025, 10, 26, 3, 30): datetime(2025, 10, 26, 0, 30),
    }
    actual = apply_to_values(
        spark, lambda c: clock.to_utc(c, "Europe/Vilnius"), expected, "timestamp_ntz"
    )
    assert actual == expected


@pytest.mark.parametrize("basis", ["rounded", "exact"])
def test_measures_match_exact_arithmetic(spark, basis):
    cases = list(
        product([*range(-400, 2500), 10**11 + 1], [-8, 1, 8, 16, 40, 2**31 - 1])
    )
    start = F.expr("TIMESTAMP_NTZ '2025-03-10 00:00:00'")
    result = create_df(spark, "seconds long, length int", cases).select(
        "*",
        measures.viewing_minutes(
            start, start + F.make_dt_interval(secs=F.col("seconds"))
        ),
        measures.completion_rate("seconds", "length", basis, on_unknown=100.0),
    )
    for seconds, length, minutes, rate in result.collect():
        assert minutes == round_to_two_places(Fraction(seconds, 60))
        watched_minutes = (
            Fraction(str(minutes)) if basis == "rounded" else Fraction(seconds, 60)
        )
        assert rate == min(100, round_to_two_places(100 * watched_minutes / length))


@pytest.mark.parametrize(
    ("on_unknown", "expected"),
    [(None, [None] * 4), (100.0, [100.0, 100.0, 100.0, -10.0])],
)
def test_completion_rate_with_null_or_invalid_duration(spark, on_unknown, expected):
    cases = create_df(
        spark, "seconds long, length int", [(None, 10), (60, None), (60, 0), (60, -10)]
    )
    rate = measures.completion_rate("seconds", "length", on_unknown=on_unknown)
    assert [row[0] for row in cases.select(rate).collect()] == expected


def test_sum_and_mean_are_exact(spark):
    input_df = create_df(spark, "minutes double", [(0.1,)] * 1000 + [(None,)])
    aggregates = input_df.agg(
        measures.exact_sum("minutes"), measures.exact_mean("minutes")
    )
    assert tuple(aggregates.first()) == (100.0, 0.1)


def test_surrogate_keys_are_distinct_when_row_hashes_collide(spark):
    colliding_rows = [("x", None), (None, "x"), ("x|", "y"), ("x", "|y")]
    input_df = create_df(spark, "a string, b string", colliding_rows)
    hashed = input_df.select(
        keys.row_hash("a", "b"), keys.surrogate_key("a", "b")
    ).collect()
    assert [row[0] for row in hashed] == [
        md5(text).hexdigest() for text in (b"x", b"x", b"x||y", b"x||y")
    ]
    assert len({row[1] for row in hashed}) == 4
