"""Tests that account classification agrees with reviewers without training on holdout verdicts."""

import json
from datetime import date

import pytest
from pyspark.sql import functions as F

from airtally.models import reviews
from airtally.operators.staging import stage_events
from airtally.plans.datasets import Datasets
from airtally.plans.predictions import classify_accounts
from airtally.workspace import store
from tests.awkward import write_tables
from tests.support import DAY, create_df, raw, rows

REVIEWS_SCHEMA = "review_id long, user_id string, reviewed_on date, verdict string"


def test_returns_latest_conclusive_verdict_per_account(spark):
    earlier = date(2025, 4, 15)
    later = date(2025, 4, 16)
    records = [
        (9, "changed", earlier, "normal"),
        (1, "changed", later, " Shared "),
        (2, "tied", earlier, "normal"),
        (3, "tied", earlier, "faulty"),
        (4, "doubted", earlier, "automated"),
        (5, "doubted", later, "unclear"),
        (6, "open", later, None),
        (7, None, later, "normal"),
        (8, "", later, "normal"),
    ]
    assert rows(
        reviews.get_latest_verdicts(create_df(spark, REVIEWS_SCHEMA, records))
    ) == [
        ("changed", "shared"),
        ("doubted", "automated"),
        ("tied", "faulty"),
    ]


def test_signals_are_computed_per_feed_on_deduplicated_events(spark):
    def make_event(event_id, tenant, start, end, user="u"):
        times = {
            "start_time": f"{DAY} {start}:00",
            "end_time": end and f"{DAY} {end}:00",
        }
        return {"event_id": event_id, "user_id": user, "tenant": tenant, **times}

    first_party = [make_event("a", "swe", "18:00", "18:30")] * 2 + [
        make_event("b", "nor", "09:00", None, user=None)
    ]
    partner = [
        make_event("c", "fin", "18:10", "18:20"),
        make_event("d", "fin", "18:10", "18:20"),
        make_event("e", "fin", "02:10", "02:20"),
        make_event("f", "mars", "02:30", None),
    ]
    feeds = (
        stage_events(raw(spark, "viewing_events", *feed))
        for feed in (first_party, partner)
    )
    ((user, values),) = rows(reviews.build_account_signals(*feeds))
    actual = dict(zip(reviews.SIGNALS, values, strict=True))
    expected = {
        "own_plays": 1,
        "own_renamed": 0,
        "partner_plays": 3,
        "partner_renamed": 1 / 6,
        "partner_unended": 1 / 6,
        "partner_nightly": 2 / 6,
        "partner_length_values": 1,
        "partner_length_repeats": 1 / 5,
        "partner_tenant_values": 1,
        "split_hours": 1,
        "split_hours_share": 1 / 2,
        "split_days_share": 1,
    }
    assert (user, {name: actual[name] for name in expected}) == (
        "u",
        pytest.approx(expected),
    )


def test_predicts_holdout_verdicts_without_leakage(spark, sample_data, tmp_path):
    data = Datasets(spark, str(sample_data / "sf0.01"))
    signals = store(
        reviews.build_account_signals(data.events(), data.partner_events()), "signals"
    )
    all_reviews = data.raw("account_reviews")
    scored = reviews.classify_accounts(signals, all_reviews, str(tmp_path))
    metrics = json.loads(
        "".join(file.read_text() for file in tmp_path.glob("metrics/part-*"))
    )
    labels = [
        verdict for (verdict,) in rows(scored.filter("held_out"), "verdict") if verdict
    ]
    assert metrics["held_out_rows"] == len(labels) and metrics["area_under_roc"] > 0.8
    assert metrics["agreement"] > labels.count("normal") / len(labels)
    assert rows(scored, "user_id") == rows(signals, "user_id")

    train_reviews = all_reviews.join(scored.filter("held_out"), "user_id", "left_anti")
    rescored = reviews.classify_accounts(
        signals, train_reviews, str(tmp_path / "blind")
    )
    assert rescored.filter(F.col("held_out") & F.isnotnull("verdict")).isEmpty()
    assert rows(rescored, "user_id", "probability") == rows(
        scored, "user_id", "probability"
    )


def test_accounts_default_to_normal_without_reviews(spark, awkward_dir):
    scored = classify_accounts(spark, awkward_dir)
    assert rows(scored.select("verdict", "likeliest_verdict").distinct()) == [
        (None, "normal")
    ]


def test_empty_input_returns_no_accounts(spark, tmp_path):
    write_tables(tmp_path, {})
    assert classify_accounts(spark, str(tmp_path)).isEmpty()
