"""Tests that models beat their baselines on holdout data without label leakage."""

import json
from collections import Counter, defaultdict
from datetime import date, timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from airtally.analytics.channels import compute_slot_ratings
from airtally.jobs import ingest
from airtally.models import (
    anomalies,
    churn,
    forecast,
    genres,
    plays,
    recommendations,
    segments,
)
from airtally.models.linear import LinearModel
from airtally.operators.dimension import build_change_history
from airtally.operators.staging import stage_schedule, stage_snapshots
from airtally.plans import predictions as queries
from airtally.plans.datasets import Datasets
from airtally.plans.predictions import CATALOG_CUTOFF, VIEWING_CUTOFF
from airtally.session import get_shuffle_partitions
from airtally.workspace import store
from tests.support import at, create_df, raw, rows

HOLDOUT_FILTER = f"start_time_ts >= DATE '{VIEWING_CUTOFF}'"


@pytest.fixture(scope="module")
def data(spark, sample_data):
    return Datasets(spark, str(sample_data / "sf0.01"))


@pytest.fixture(scope="module")
def validated(data):
    return store(data.validated(), "validated")


@pytest.fixture(scope="module")
def enriched(data, validated):
    return store(ingest.enrich(validated, data.raw("program_metadata")), "enriched")


def read_metrics(model_dir: Path) -> dict:
    return json.loads(
        "".join(file.read_text() for file in model_dir.glob("metrics/part-*"))
    )


def table(df):
    return df.toArrow().to_pandas()


def area_under_roc(labels, scores) -> float:
    n_pos, n_neg = labels.sum(), (~labels).sum()
    return (scores.rank()[labels].sum() - n_pos * (n_pos + 1) / 2) / (n_pos * n_neg)


def assert_same_values(actual, expected):
    assert sorted(actual) == pytest.approx(sorted(expected), abs=1e-9)


def test_completion_model_meets_auc_threshold_without_leakage(enriched, tmp_path):
    scored = table(plays.predict_completion(enriched, VIEWING_CUTOFF, str(tmp_path)))
    auc = area_under_roc(scored.finished, scored.probability)
    assert auc > 0.75
    assert read_metrics(tmp_path)["area_under_roc"] == pytest.approx(auc, abs=1e-3)
    assert scored.event_id.is_unique and scored.probability.between(0, 1).all()

    is_holdout = F.expr(f"bool_and({HOLDOUT_FILTER}) OVER (PARTITION BY event_id)")
    rate = F.col("completion_rate")
    flipped = enriched.withColumn(
        "completion_rate", F.when(is_holdout, 100 - rate).otherwise(rate)
    )
    rescored = table(plays.predict_completion(flipped, VIEWING_CUTOFF, str(tmp_path)))
    assert_same_values(rescored.probability, scored.probability)


def test_imputed_minutes_beat_median_baseline(data, validated, tmp_path):
    scored = table(
        plays.impute_minutes(validated, data.programs(), VIEWING_CUTOFF, str(tmp_path))
    )
    no_end = validated.where(
        "validation_reason = 'MISSING_END_TIME' AND start_time_ts IS NOT NULL"
    )
    assert (scored.row_kind == "imputed").sum() == no_end.count()
    assert (scored.predicted_minutes >= 0).all()
    mae = (scored.actual_minutes - scored.predicted_minutes).abs().mean()
    assert read_metrics(tmp_path)["mean_absolute_error"] == pytest.approx(mae)
    assert mae < 0.95 * read_metrics(tmp_path)["baseline_error"]

    shifted_end = F.expr(
        f"if({HOLDOUT_FILTER}, end_time_ts + INTERVAL 1 HOUR, end_time_ts)"
    )
    shifted = validated.withColumn("end_time_ts", shifted_end)
    rescored = table(
        plays.impute_minutes(shifted, data.programs(), VIEWING_CUTOFF, str(tmp_path))
    )
    assert_same_values(rescored.predicted_minutes, scored.predicted_minutes)


def test_churn_predictions_use_only_pre_cutoff_events(validated, tmp_path):
    valid = validated.where("is_valid")
    scored = table(churn.predict_churn(valid, VIEWING_CUTOFF, str(tmp_path)))
    assert area_under_roc(scored.churned, scored.probability) > 0.8
    pre_cutoff = valid.where(f"NOT {HOLDOUT_FILTER}")
    rescored = table(churn.predict_churn(pre_cutoff, VIEWING_CUTOFF, str(tmp_path)))
    assert rescored.churned.all()
    assert_same_values(rescored.probability, scored.probability)


def test_audience_forecast_beats_mean_baseline(data, tmp_path):
    def predict(ratings_df):
        schedule = data.schedule()
        model_dir = str(tmp_path)
        return table(
            forecast.forecast_audiences(ratings_df, schedule, VIEWING_CUTOFF, model_dir)
        )

    ratings = store(compute_slot_ratings(data.attributed(), data.schedule()), "ratings")
    scored = predict(ratings)
    rmse = ((scored.viewers - scored.predicted_viewers) ** 2).mean() ** 0.5
    assert rmse < 0.7 * read_metrics(tmp_path)["baseline_error"]
    assert (scored.predicted_viewers >= 0).all()

    masked_viewers = F.expr(
        f"if(broadcast_start_ts < DATE '{VIEWING_CUTOFF}', viewers, 0)"
    )
    rescored = predict(ratings.withColumn("viewers", masked_viewers))
    assert_same_values(rescored.predicted_viewers, scored.predicted_viewers)


@pytest.mark.parametrize("labels", [[], [1.0, 1.0]])
@pytest.mark.parametrize("is_classifier", [True, False])
def test_linear_model_handles_empty_or_small_training_set(
    spark, tmp_path, is_classifier, labels
):
    model = LinearModel(is_classifier, ["record"], ["user"], {"record": ["user"]})
    train_df = create_df(
        spark, "user string, label double", [("a", label) for label in labels]
    )
    model.train(train_df, str(tmp_path))
    scored = model.score(
        create_df(spark, "user string", [("a",), ("new",), (None,)]), str(tmp_path)
    )
    assert [0.3 < row.estimate <= 1.01 for row in scored.collect()] == [True] * 3


def test_genres_are_inferred_from_titles(data, tmp_path):
    scored = table(genres.infer_genres(data.dimension(), CATALOG_CUTOFF, str(tmp_path)))
    labeled = scored.dropna(subset="genre")
    assert (
        read_metrics(tmp_path)["accuracy"]
        == (labeled.genre == labeled.predicted_genre).mean()
        > 0.8
    )
    assert scored.confidence.between(0, 1).all()


def test_program_without_features_gets_most_frequent_genre(spark, tmp_path):
    labeled = [{"program_id": name, "genre": "Quiz"} for name in "ab"] + [
        {"program_id": "c"}
    ]
    blank = {"genre": None, "program_title": None, "program_duration_minutes": None}
    dimension = build_change_history(
        stage_snapshots(raw(spark, "program_snapshots", *labeled, blank))
    )
    predicted = genres.infer_genres(dimension, date(2025, 4, 1), str(tmp_path))
    assert rows(predicted) == [("p1", None, "Quiz", pytest.approx(2 / 3))]
    untrained = genres.infer_genres(dimension, date(2025, 1, 1), str(tmp_path))
    assert rows(untrained, "predicted_genre", "confidence") == [(None, None)] * 4


def test_recommendations_are_unseen_complete_and_beat_baseline(
    data, validated, tmp_path
):
    valid = validated.where("is_valid")
    watched_by_user = defaultdict(set)
    holdout_pairs = set()
    interactions = valid.select("user_id", "content_id", "start_time_ts").dropna()
    for user, program, start in interactions.collect():
        if start.date() < VIEWING_CUTOFF:
            watched_by_user[user].add(program)
        else:
            holdout_pairs.add((user, program))
    popularity = Counter(
        program for programs in watched_by_user.values() for program in programs
    )
    popularity_ranking = sorted(
        popularity, key=lambda program: (-popularity[program], program)
    )

    recs_by_user = defaultdict(list)
    recommended = recommendations.recommend(
        valid, data.schedule(), VIEWING_CUTOFF, str(tmp_path)
    )
    for user, *rec in rows(recommended):
        recs_by_user[user].append(rec)
    hits = baseline_hits = 0
    for user, watched in watched_by_user.items():
        unseen = [program for program in popularity_ranking if program not in watched]
        ranks, programs, scores = zip(*recs_by_user[user])
        assert list(ranks) == list(range(1, min(10, len(unseen)) + 1))
        assert len(set(programs) & set(unseen)) == len(ranks)
        assert list(scores) == sorted(scores, reverse=True)
        hits += sum((user, program) in holdout_pairs for program in programs)
        baseline_hits += sum(
            (user, program) in holdout_pairs for program in unseen[:10]
        )
    assert read_metrics(tmp_path) == {"hits": hits, "baseline_hits": baseline_hits}
    assert hits > baseline_hits


def test_recommends_only_unwatched_program_to_heavy_viewers(spark, tmp_path):
    # Pairing the programs watched by these accounts would require 10 billion products.
    watched = (
        spark.range(50 * 20_000)
        .where("id div 50 != id % 50")
        .selectExpr(
            "string(id) AS event_id",
            "string(id % 50) AS user_id",
            "string(id div 50) AS content_id",
            "'swe' AS tenant",
            "'catchup' AS event_type",
            "TIMESTAMP_NTZ '2025-03-10 20:00:00' AS start_time_ts",
            "TIMESTAMP_NTZ '2025-03-10 21:00:00' AS end_time_ts",
        )
    )
    schedule = stage_schedule(raw(spark, "broadcast_schedule", {}))
    result = recommendations.recommend(watched, schedule, VIEWING_CUTOFF, str(tmp_path))
    assert rows(result, "user_id", "content_id") == sorted(
        (str(n), str(n)) for n in range(50)
    )


def test_segments_are_compact_with_exact_centroid_distances(spark, enriched, tmp_path):
    result = table(segments.segment_viewers(enriched, str(tmp_path))).set_index(
        "user_id"
    )
    watched = table(
        enriched.select("user_id", "genre", "viewing_duration_minutes").dropna()
    )
    minutes = watched.pivot_table(
        "viewing_duration_minutes", "user_id", "genre", "sum", 0
    )
    profiles = minutes.div(minutes.sum(axis=1), axis=0).dropna()
    result = result.loc[profiles.index]
    distances = (
        (profiles - profiles.groupby(result.segment).transform("mean")) ** 2
    ).sum(axis=1)
    assert list(result.squared_distance) == pytest.approx(list(distances), abs=1e-12)
    assert distances.sum() < 0.6 * ((profiles - profiles.mean()) ** 2).to_numpy().sum()
    sizes = (
        spark.read.parquet(str(tmp_path / "segments"))
        .select("segment", "viewers")
        .distinct()
    )
    assert dict(rows(sizes)) == result.segment.value_counts().to_dict()
    assert set(result.segment) == set(range(8))


def test_rare_genre_viewers_get_separate_segments(spark, tmp_path):
    heavy = [(f"heavy{n}", f"common{n}", 10_000.0) for n in range(32)]
    light = [(f"light{n}", f"rare{n % 8}", 1.0) for n in range(800)]
    schema = "user_id string, genre string, viewing_duration_minutes double"
    result = table(
        segments.segment_viewers(create_df(spark, schema, heavy + light), str(tmp_path))
    )
    single_cluster_sse = 832 - (32 + 8 * 100**2) / 832
    assert result.squared_distance.sum() <= 0.6 * single_cluster_sse


def test_anomalous_accounts_are_flagged_with_expected_cause(spark):
    def make_event(user, start_minute, duration_minutes):
        start = at("00:00") + timedelta(minutes=start_minute)
        end = duration_minutes and str(start + timedelta(minutes=duration_minutes))
        return {"user_id": user, "start_time": str(start), "end_time": end}

    # Synthetic accounts: 60 normal and 3 anomalous.
    events = [
        make_event(f"u{n}", 1100 + 60 * k, 40)
        for n in range(60)
        for k in range(1 + n % 3)
    ]
    events += [make_event("robot", minute, 4) for minute in range(0, 1440, 5)]
    events += [make_event("shared", 1100 + minute, 200) for minute in range(7)]
    events += [make_event("broken", 1440 * day, None) for day in range(12)]
    empty_schedule = raw(spark, "broadcast_schedule")
    validated = ingest.validate(raw(spark, "viewing_events", *events), empty_schedule)
    flagged = anomalies.score_accounts(validated).where("needs_review")
    assert rows(flagged, "user_id", "suspected_causes") == [
        ("broken", "FAULTY_DEVICE"),
        ("robot", "AUTOMATED"),
        ("shared", "SHARED"),
    ]


def test_shuffle_partitions_scale_with_event_count(spark, awkward_dir, monkeypatch):
    monkeypatch.setattr(queries, "_TASK_PLAYS", 1)
    for func_name in ("predict_completion", "impute_minutes"):
        monkeypatch.setattr(plays, func_name, lambda *_: get_shuffle_partitions(spark))
    before = get_shuffle_partitions(spark)
    count = Datasets(spark, awkward_dir).events().count()
    assert queries.predict_completion(spark, awkward_dir) == count > before
    assert queries.impute_missing_end_times(spark, awkward_dir) == count
    assert get_shuffle_partitions(spark) == before
