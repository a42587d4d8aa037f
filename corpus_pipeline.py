"""From raw documents to a plan of packed training sequences.

Each stage is a function of `(spark, docs, data_dir)`. Its output is written to shared storage as
Parquet and read back by the next stage, so executor loss never recomputes an earlier stage. All
stages except the last preserve their input columns and keep `n_chars` up to date. Every stage
accepts empty input.

When run as a script, it writes each stage under the output directory and resumes interrupted runs:

    spark-submit corpus_pipeline.py --data-dir corpus/ --output-dir build/
"""

import argparse
from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtally.llm import lines, near_duplicates, packing, pii, quality
from airtally.llm.frames import prompt_shuffle_cleanup
from airtally.llm.queries import read_corpus_table
from airtally.llm.tokens import get_tokenizer_path
from airtally.session import build_session
from airtally.sources import files
from airtally.workspace import store


def _update_char_count(docs: DataFrame) -> DataFrame:
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars", F.coalesce(F.length("text"), F.lit(0)).cast("long")
    )


def filter_by_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Train a classifier on `labels` and drop documents it rejects. Null text counts as empty."""
    model = quality.fit_quality_model(
        docs, read_corpus_table(spark, data_dir, "labels")
    )
    return quality.keep_good_documents(docs, model)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Deduplicate lines, keeping the first occurrence, and drop documents that become blank.

    Documents that were already null or blank have no lines removed and are kept.
    """
    deduped_df = lines.deduplicate_lines(
        docs.select("doc_id", "text", F.struct("*").alias("row"))
    )
    filtered_df = deduped_df.filter(
        (F.col("n_removed") == 0) | F.col("text").rlike(r"\S")
    )
    updated_df = filtered_df.select(
        F.col("row").withField("text", F.col("text")).alias("row")
    )
    return _update_char_count(updated_df.select("row.*"))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the lowest ID in each near-duplicate cluster. Null and blank texts form one cluster."""
    return near_duplicates.drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Replace PII with placeholder tags. All rows are kept, and null text stays null."""
    return _update_char_count(pii.redact_pii(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack documents into 1024-token sequences. Null text yields only the EOS token."""
    return packing.pack_documents(
        docs, get_tokenizer_path("byte_bpe_50k.json"), keep_ids=False
    )


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("pii_redaction", redact_personal_data),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir` and return one row per packed chunk."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    with prompt_shuffle_cleanup(spark):
        for name, stage in STAGES:
            docs = store(stage(spark, docs, sf_dir), name)
    return docs


def build(spark: SparkSession, data_dir: str, output_dir: str) -> dict[str, str]:
    """Like `run`, but resumable. Return each stage's Parquet directory under `output_dir`.

    Each stage attempt writes to a new directory, prefixed with the ID of the upstream attempt it
    read, and is reused only if it has a `_SUCCESS` marker. A rerun therefore skips completed stages
    and overwrites nothing. To recompute a stage and everything downstream, delete its directory.
    For new input, use a new `output_dir`.
    """
    docs = read_corpus_table(spark, data_dir, "documents")
    source_id = "documents"
    stage_dirs = {}
    with prompt_shuffle_cleanup(spark):
        for name, stage in STAGES:
            attempt_prefix = f"{output_dir}/{name}/{source_id}"
            if success_markers := files.matching(spark, f"{attempt_prefix}-*/_SUCCESS"):
                stage_dir = success_markers[0].removesuffix("/_SUCCESS")
            else:
                stage_dir = f"{attempt_prefix}-{uuid4().hex}"
                writer = stage(spark, docs, data_dir).write
                writer = writer.option(
                    "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
                )
                writer.parquet(stage_dir)
            docs, source_id = (
                spark.read.parquet(stage_dir),
                stage_dir.rpartition("-")[2],
            )
            stage_dirs[name] = f"{attempt_prefix}-{source_id}"
    return stage_dirs


def main(argv: Sequence[str] | None = None) -> None:
    """Build a corpus and print each stage's row count and output path."""
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "--data-dir", required=True, help="holds documents and labels as Parquet"
    )
    parser.add_argument(
        "--output-dir", required=True, help="gets one folder for each stage"
    )
    args = parser.parse_args(argv)
    spark = build_session("corpus-pipeline")
    for name, stage_dir in build(spark, args.data_dir, args.output_dir).items():
        print(name, spark.read.parquet(stage_dir).count(), stage_dir, sep="\t")


if __name__ == "__main__":
    main()
