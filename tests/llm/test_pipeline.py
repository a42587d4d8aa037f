"""End-to-end tests for the corpus pipeline and the predefined queries."""

import html
import re
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from airtally.llm import language, queries
from airtally.workspace import store
from tests.llm.corpus import documents, prose, with_extra_columns


@pytest.fixture(scope="module")
def sample(sample_data) -> str:
    return str(sample_data / "sf0.01")


def table(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    high_quality = [(doc_id, prose(doc_id, 150)) for doc_id in range(40)]
    # Synthetic low-quality documents, duplicates and an email address.
    low_quality = [
        (100 + doc_id, text.upper().replace(" ", "!! "))
        for doc_id, text in high_quality[:12]
    ]
    injected = [
        (200, high_quality[0][1]),
        (201, f"{prose(201, 100)}\n{high_quality[1][1].lower()}"),
        (202, high_quality[2][1].replace(". ", ".\n")),
        (203, f"{prose(203, 150)} Write to ann@example.com"),
        *[(None, prose(204, 30_000))] * 2,
    ]
    labels = [(row[0], 1) for row in high_quality + injected] + [
        (row[0], 0) for row in low_quality[1:]
    ]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(
        str(tmp_path / "labels.parquet")
    )
    docs = documents(spark, high_quality + low_quality + injected).withColumn(
        "n_chars", F.lit(0).cast("long")
    )
    docs, outputs = with_extra_columns(docs, "row", "n_removed", "score", "spans"), []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result = store(stage(spark, docs, str(tmp_path)), name)
        assert result.dtypes == docs.dtypes
        docs = result
        outputs.append({row.doc_id: row for row in docs.collect()})

    clean_ids = {*range(40), 201, 203, None}
    assert list(map(set, outputs)) == [
        clean_ids | {200, 202},
        clean_ids | {202},
        clean_ids,
        clean_ids,
    ]
    assert (docs.count(), outputs[1][201].text) == (len(clean_ids), prose(201, 100))
    assert outputs[3][203].text.endswith("Write to [EMAIL]")
    assert [outputs[3][doc_id].text for doc_id in range(40)] == [
        text for _, text in high_quality
    ]
    assert all(
        row[2:] == (len(row.text), *docs.columns[3:]) for row in outputs[3].values()
    )
    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, str(tmp_path))
    assert {row.doc_id for row in pieces.collect()} == clean_ids


@pytest.mark.parametrize(
    ("rows", "pieces"), [([], []), ([(2, None), (1, ""), (3, " ")], [(1, 1)])]
)
def test_handles_empty_tables_and_empty_texts(spark, tmp_path, rows, pieces):
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    empty_labels = spark.createDataFrame([], "doc_id long, quality int")
    empty_labels.write.parquet(str(tmp_path / "labels.parquet"))
    assert (
        corpus_pipeline.run(spark, str(tmp_path)).select("doc_id", "length").collect()
        == pieces
    )


def test_failed_run_resumes_after_last_completed_stage(
    spark, tmp_path, monkeypatch, capsys
):
    rows = [(doc_id, "text") for doc_id in range(4)]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    argv = ["--data-dir", str(tmp_path), "--output-dir", str(tmp_path / "out")]
    started = []

    def make_drop_stage(doc_id: int, should_fail: bool = False):
        def stage(spark, docs, data_dir):
            started.append(doc_id)
            filtered = docs.filter(f"doc_id != {doc_id}")
            return (
                filtered.withColumn("text", F.expr("string(raise_error('lost'))"))
                if should_fail
                else filtered
            )

        return f"without_{doc_id}", stage

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [make_drop_stage(0), make_drop_stage(1, should_fail=True)],
    )
    with pytest.raises(Exception, match="lost"):
        corpus_pipeline.main(argv)
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [make_drop_stage(0), make_drop_stage(1), make_drop_stage(2)],
    )
    corpus_pipeline.main(argv)
    assert started == [0, 1, 1, 2]
    report = [line.split("\t") for line in capsys.readouterr().out.splitlines()[-3:]]
    assert [count for _, count, _ in report] == ["3", "2", "1"]

    # Invalidating a stage's output also forces its downstream stages to rerun.
    (Path(report[1][2]) / "_SUCCESS").unlink()
    corpus_pipeline.main(argv)
    assert started[4:] == [1, 2]


def test_predicts_holdout_quality_labels(spark, sample):
    labels = {row["doc_id"]: row["quality"] for row in table(sample, "labels")}
    scored = queries.quality_scores(spark, sample).filter("held_out").collect()
    assert (
        np.mean([r.predicted == labels[r.doc_id] for r in scored if r.doc_id in labels])
        > 0.97
    )


def test_identifies_languages_of_holdout_documents(spark, sample):
    docs = queries.read_corpus_table(spark, sample, "documents")
    is_holdout = F.crc32("text") % 4 == 0
    signals = docs.filter(is_holdout).selectExpr(
        "lang", "text", "'' AS declared", "source AS host"
    )
    result = language.identify_languages(
        signals, language.fit_trigram_model(docs.filter(~is_holdout))
    )
    assert np.mean([row.language == row.lang for row in result.collect()]) > 0.98


def test_neighbour_search_meets_recall_target_on_real_embeddings(spark, sample):
    rows = sorted(table(sample, "embeddings"), key=lambda row: row["vec_id"])
    ids = np.array([r["vec_id"] for r in rows])
    matrix = np.array([r["embedding"] for r in rows])
    scores = np.where(np.eye(len(ids)), -np.inf, matrix @ matrix.T)
    exact_neighbours = dict(zip(ids, ids[np.argsort(-scores, kind="stable")[:, :20]]))
    actual = queries.nearest_embeddings(spark, sample).collect()
    assert len(actual) == 20 * np.sum(ids % 20 == 0)
    assert (
        np.mean([row.vec_id in exact_neighbours[row.query_id] for row in actual]) >= 0.9
    )


def test_extracts_article_text_and_language_from_sample_pages(spark, sample):
    texts = {
        row.page_id: row.text
        for row in queries.page_main_texts(spark, sample).collect()
    }
    predictions = {
        row.page_id: row for row in queries.corpus_languages(spark, sample).collect()
    }
    language_matches = []
    for page in table(sample, "pages"):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        words = html.unescape(re.sub("<[^>]*>", " ", article)).split()
        assert texts[page["page_id"]].split() == words
        language_matches.append(
            f"/{predictions[page['page_id']].language}/" in page["url"]
        )
    assert np.mean(language_matches) > 0.98
