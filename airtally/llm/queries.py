"""Predefined queries that run each operator with its production settings on a data directory.

The directory contains the Parquet tables `documents`, `labels`, `embeddings` and `pages`.
Vocabularies are read from the directory set in TOKENIZER_DIR.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airtally.llm import (
    bpe,
    extraction,
    language,
    lines,
    near_duplicates,
    neighbours,
    packing,
    pii,
    quality,
)
from airtally.llm.tokens import get_tokenizer_path


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet file or directory at `<data_dir>/<name>.parquet`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _read_document_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality. A quarter are marked `held_out` and not used in training."""
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
    docs_df = _read_document_texts(spark, data_dir)
    labels_df = read_corpus_table(spark, data_dir, "labels")
    model = quality.fit_quality_model(docs_df, labels_df.filter(~is_held_out))
    return quality.classify_quality(
        docs_df.withColumn("held_out", is_held_out), model
    ).drop("text")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours of each embedding whose id is divisible by 20."""
    embeddings_df = read_corpus_table(spark, data_dir, "embeddings")
    return neighbours.find_nearest_neighbours(
        embeddings_df.filter("vec_id % 20 = 0"), embeddings_df, k=20
    )


def pii_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report all PII spans per document, with counts and a digest of the base-rule matches."""

    def serialize_spans(spans: Column) -> Column:
        entries = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(entries, ",")

    base_spans = F.expr("filter(spans, span -> span.base)")
    count_exprs = (
        F.expr(
            f"bigint(size(filter(spans, span -> span.base AND span.kind = '{kind}'))) n_{kind}"
        )
        for kind in pii.PII_KINDS
    )
    return pii.detect_pii(_read_document_texts(spark, data_dir)).select(
        "doc_id",
        *count_exprs,
        F.sha2(serialize_spans(base_spans), 256).alias("base_sha256"),
        serialize_spans(F.col("spans")).alias("spans"),
    )


def deduplicate_document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that are exact or near duplicates of earlier lines in the corpus."""
    return lines.deduplicate_lines(_read_document_texts(spark, data_dir))


def packed_sequence_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1024-token sequences and return the position of each chunk."""
    tokenizer_path = get_tokenizer_path("byte_bpe_50k.json")
    return packing.pack_documents(
        _read_document_texts(spark, data_dir), tokenizer_path, keep_ids=False
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    ranks_path = get_tokenizer_path("byte_bpe_50k.tiktoken")
    return bpe.audit_round_trip(_read_document_texts(spark, data_dir), ranks_path).drop(
        "text"
    )


def corpus_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of every page and document. Each row has a `page_id` or a `doc_id`.

    The trigram model is trained on the documents, which have no markup and use `source` as `host`.
    """
    docs_df = read_corpus_table(spark, data_dir, "documents")
    pages_df = read_corpus_table(spark, data_dir, "pages").select(
        "page_id", "url", "html"
    )
    signals_df = docs_df.selectExpr("doc_id", "text", "source AS host").unionByName(
        language.extract_language_signals(pages_df).drop("url", "html"),
        allowMissingColumns=True,
    )
    return language.identify_languages(signals_df, language.fit_trigram_model(docs_df))


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash and the minimum id in its near-duplicate group."""
    groups_df = near_duplicates.find_near_duplicate_groups(
        _read_document_texts(spark, data_dir)
    )
    return groups_df.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, removing menus, adverts, notices and comments."""
    pages_df = read_corpus_table(spark, data_dir, "pages").select(
        "page_id", "url", "html"
    )
    return extraction.extract_main_text(
        pages_df, extraction.fit_block_weights(pages_df)
    ).drop("html")
