"""Tests for gradient-boosted trees, document statistics and the quality classifier."""

import numpy as np
import pyarrow as pa
import pytest

from airtally.llm.boosting import fit_trees
from airtally.llm.quality import (
    classify_quality,
    compute_document_statistics,
    fit_quality_model,
    keep_good_documents,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_key,
    documents,
    create_documents_df,
    prose,
    with_extra_columns,
)

LABELS_SCHEMA = "doc_id long, quality int"


def generate_low_quality_text(seed: int) -> str:
    """Generate synthetic low-quality text: all caps, symbols, repeated words or a keyword list."""
    words = prose(seed, 40 + seed).split()
    return [
        "!! ".join(words).upper(),
        "### ".join(words),
        " ".join(word for word in words[:5] for _ in range(20)),
        " | ".join(words),
    ][seed // 3 % 4]


@pytest.fixture(scope="module")
def crossed():
    """Return a model fitted on an XOR of two features, plus held-out features and labels."""
    features = np.random.default_rng(0).normal(size=(3000, 4))
    labels = (features[:, 0] > 0.3) ^ (features[:, 1] > -0.5)
    return (
        fit_trees(features[:2500], labels[:2500], trees=30),
        features[2500:],
        labels[2500:],
    )


def test_trees_learn_feature_interaction(crossed):
    model, features, labels = crossed
    assert np.mean((model.margins(features) > 0) == labels) > 0.97


def test_numpy_and_sql_margins_match_reference_traversal(spark, crossed):
    model, features, _ = crossed

    def traverse_tree(row, tree: int) -> float:
        node, num_splits = 0, model.feature.shape[1]
        while node < num_splits:
            goes_right = row[model.feature[tree, node]] > model.threshold[tree, node]
            node = 2 * node + (2 if goes_right else 1)
        return model.leaf[tree, node - num_splits]

    expected = [
        model.base + sum(traverse_tree(row, tree) for tree in range(30))
        for row in features
    ]
    features_df = spark.createDataFrame(
        [(row,) for row in features.tolist()], "x array<double>"
    )
    assert model.margins(features) == pytest.approx(expected)
    sql_margins = features_df.selectExpr(model.margin_sql("x")).collect()
    assert [row[0] for row in sql_margins] == pytest.approx(expected)


def test_statistics_are_independent_of_other_texts_in_batch():
    texts = [text or "" for text in EDGE_CASE_TEXTS] + [
        prose(1, 300),
        generate_low_quality_text(6),
        "a a",
        "a a a",
    ]
    unbatched_stats = np.vstack(
        [compute_document_statistics(pa.array([text])) for text in texts]
    )
    assert np.array_equal(compute_document_statistics(pa.array(texts)), unbatched_stats)
    assert np.isfinite(unbatched_stats).all() and not unbatched_stats[0].any()


def test_rejects_held_out_low_quality_text_even_at_end_of_long_document(spark):
    texts = [
        generate_low_quality_text(seed) if seed % 3 == 0 else prose(seed, 40 + seed)
        for seed in range(300)
    ]
    labels = [(n, int(n % 3 > 0)) for n in range(300) if n % 5] + [
        (None, 0),
        (1, None),
        (2, 1),
    ]
    docs = create_documents_df(
        spark, [*texts, prose(1, 2_000) + generate_low_quality_text(3) * 5_000]
    )
    model = fit_quality_model(
        docs, spark.createDataFrame(labels, LABELS_SCHEMA), max_rows=200
    )
    accepted_ids = {row.doc_id for row in keep_good_documents(docs, model).collect()}
    assert len(accepted_ids ^ {doc_id for doc_id in range(300) if doc_id % 3}) <= 3
    assert 300 not in accepted_ids


def test_scores_edge_case_rows_without_training_labels(spark):
    docs = with_extra_columns(
        create_documents_df(spark, EDGE_CASE_TEXTS), "SCORE", "predicted", "quality"
    )
    model = fit_quality_model(docs, spark.createDataFrame([], LABELS_SCHEMA))
    for row in collect_by_key(classify_quality(docs, model)).values():
        assert (row.score, row.predicted, row.quality) == (
            pytest.approx(0.75),
            1,
            "quality",
        )
    assert classify_quality(documents(spark, [(None, "a")] * 2), model).count() == 2
    assert classify_quality(documents(spark, []), model).count() == 0
