"""Document quality classification using boosted trees over character, word and line statistics.

The features need no vocabulary, so one model covers all whitespace-delimited languages.
"""

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airtally.llm.batches import (
    to_binary_array,
    map_slices,
    matrix_to_list_array,
    get_utf8_buffer,
)
from airtally.llm.boosting import BoostedTrees, fit_trees, sigmoid
from airtally.llm.frames import hash_sample, null_to_empty
from airtally.workspace import store

# Byte classes whose relative frequencies are features. All other bytes form one extra class.
_BYTE_CLASSES = (
    string.ascii_lowercase.encode() + bytes(range(0x80, 0x100)),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b" \t\r",
    b"\n",
    b".",
    b",;:",
    b"!?",
    b"'\"()-",
    b"|/\\<>[]{}",
)
_RARE_WORD_BYTES = 16


class _TextSegments:
    """A batch of texts split into words or lines, using a mask of each segment's last byte."""

    def __init__(
        self, data: np.ndarray, text_offsets: np.ndarray, is_segment_end: np.ndarray
    ):
        is_boundary = np.concatenate(([True], is_segment_end))
        is_boundary[text_offsets] = True
        segment_offsets = np.flatnonzero(is_boundary)
        self.count = np.diff(np.searchsorted(segment_offsets, text_offsets))
        self.text = np.repeat(np.arange(len(self.count)), self.count)
        self.length = np.diff(segment_offsets)
        self.identity = (
            to_binary_array(data, segment_offsets)
            .dictionary_encode()
            .indices.to_numpy()
            .astype(np.uint64)
        )

    def mean(self, values: np.ndarray) -> np.ndarray:
        """Average the per-segment `values` for each text."""
        return np.bincount(self.text, values, len(self.count)) / self.count.clip(1)

    def stutter(self) -> np.ndarray:
        """Return the fraction of segments in each text that repeat the previous segment."""
        is_repeat = np.zeros(len(self.text), bool)
        is_repeat[1:] = (np.diff(self.identity) == 0) & (np.diff(self.text) == 0)
        return self.mean(is_repeat)

    def repetition(self, n: int) -> list[np.ndarray]:
        """Return each text's duplicate ratios for all n-grams and for its most frequent n-gram."""
        starts = np.arange(len(self.text) - n + 1)
        starts = starts[self.text[starts] == self.text[starts + n - 1]]
        ngram_hashes = np.zeros(len(starts), np.uint64)
        for i in range(n):
            ngram_hashes = (ngram_hashes + self.identity[starts + i] + 1) * np.uint64(
                0x9E3779B97F4A7C15
            )
        packed_keys = self.text[starts].astype(np.uint64) << 44 | ngram_hashes >> 20
        keys, counts = np.unique(packed_keys, return_counts=True)
        text_indices = (keys >> 44).astype(np.intp)
        max_repeats = np.zeros(len(self.count), counts.dtype)
        np.maximum.at(max_repeats, text_indices, counts - 1)
        total_repeats = np.bincount(text_indices, counts - 1, len(self.count))
        return [total_repeats / self.count.clip(1), max_repeats / self.count.clip(1)]


def compute_document_statistics(texts: pa.Array) -> np.ndarray:
    """Return a feature matrix with one row per text. Empty texts yield all zeros."""
    data, text_offsets = get_utf8_buffer(texts)
    text_lengths = np.diff(text_offsets)
    num_classes = len(_BYTE_CLASSES) + 1
    byte_to_class = np.full(256, num_classes - 1, np.uint8)
    for class_id, class_bytes in enumerate(_BYTE_CLASSES):
        byte_to_class[list(class_bytes)] = class_id
    flat_indices = (
        np.repeat(np.arange(len(text_lengths)) * num_classes, text_lengths)
        + byte_to_class[data]
    )
    class_counts = np.bincount(
        flat_indices, minlength=len(text_lengths) * num_classes
    ).reshape(-1, num_classes)

    is_whitespace = data <= ord(" ")
    words = _TextSegments(
        data, text_offsets, is_whitespace & ~np.roll(is_whitespace, -1)
    )
    lines = _TextSegments(data, text_offsets, data == ord("\n"))
    return np.column_stack(
        [
            class_counts / text_lengths.clip(1)[:, None],
            text_lengths,
            words.mean(words.length),
            words.mean(words.length <= 4),
            words.mean(words.length > _RARE_WORD_BYTES),
            words.stutter(),
            *words.repetition(1),
            *words.repetition(2),
            *words.repetition(5),
            lines.mean(lines.length),
            lines.mean(lines.length <= 30),
            *lines.repetition(1),
        ]
    )


def fit_quality_model(
    docs_df: DataFrame, labels_df: DataFrame, max_rows: int = 20_000
) -> BoostedTrees:
    """Train on `(doc_id, text)` and `(doc_id, quality)`, where 1 is good and 0 is bad.

    At most `max_rows` labelled documents are sampled by id hash, which limits both the broadcast
    ids and the features collected to the driver. Null ids and other label values are ignored, rows
    are deduplicated, and a document with both labels contributes an example to each class. With no
    labels, every score defaults to the prior of 0.75.
    """
    valid_labels_df = labels_df.filter(
        "doc_id IS NOT NULL AND quality IN (0, 1)"
    ).select("doc_id", "quality")
    sampled_labels_df = hash_sample(
        valid_labels_df.distinct(), max_rows, "doc_id", "quality"
    )
    features = map_slices(
        null_to_empty("text"),
        lambda: lambda texts: matrix_to_list_array(compute_document_statistics(texts)),
        "array<double>",
    )
    labelled_df = docs_df.select("doc_id", "text").join(
        F.broadcast(sampled_labels_df), "doc_id"
    )
    examples_df = labelled_df.select(
        "doc_id", "quality", features.alias("statistics")
    ).distinct()
    sample = hash_sample(
        store(examples_df, "quality-examples"), max_rows, *examples_df.columns
    ).toArrow()
    num_features = compute_document_statistics(pa.array([""])).shape[1]
    feature_matrix = (
        sample["statistics"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, num_features)
    )
    return fit_trees(feature_matrix, sample["quality"].to_numpy(), prior=0.75)


def quality_score(text: Column | str, model: BoostedTrees) -> Column:
    """Return the probability that a text is good. It depends only on the text and is never null."""

    def score_batch(texts: pa.Array) -> pa.Array:
        return pa.array(sigmoid(model.margins(compute_document_statistics(texts))))

    return map_slices(null_to_empty(text), lambda: score_batch, "double")


def classify_quality(
    docs_df: DataFrame, model: BoostedTrees, threshold: float = 0.7
) -> DataFrame:
    """Add a quality `score` for `text` and a `predicted` label: 1 if score >= `threshold`, else 0.

    Null texts are scored as empty strings and identical texts get identical scores. Empty input
    yields an empty DataFrame.
    """
    scored_df = docs_df.withColumn("score", quality_score("text", model))
    return scored_df.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def keep_good_documents(
    docs_df: DataFrame, model: BoostedTrees, threshold: float = 0.7
) -> DataFrame:
    """Filter to the rows for which `classify_quality` predicts 1, without adding columns."""
    return docs_df.filter(quality_score("text", model) >= threshold)
