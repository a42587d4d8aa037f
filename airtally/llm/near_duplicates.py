"""Near-duplicate document detection with SimHash (Charikar, 2002; Manku, Jain and Das Sarma, 2007).

Each text is read once and reduced to an eight-byte fingerprint. Later steps operate on distinct
fingerprints, so exact duplicates add nothing to the cost of clustering.
"""

from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airtally.llm.batches import as_bytes, map_slices
from airtally.llm.frames import (
    document_key,
    null_to_empty,
    prompt_shuffle_cleanup,
    unique_column_name,
)
from airtally.llm.hamming import find_close_pairs
from airtally.operators.graph import connected_components
from airtally.operators.joins import skew_safe_join
from airtally.workspace import store

_SEED = 42


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    if not words:
        return 0
    shingles = zip(
        *(words[offset:] for offset in range(min(shingle_words, len(words))))
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED)), "<u8"
    )
    votes = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return int.from_bytes(
        np.packbits(votes > len(hashes) // 2).tobytes(), "little", signed=True
    )


def simhash(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute a text's 64-bit fingerprint as the bitwise majority of its shingles' XXH64 hashes.

    Only A to Z are lower-cased, and words are split on ASCII whitespace. Repeated shingles are all
    counted, and a tie sets the bit to 0. A text with fewer than `shingle_words` words forms a
    single shingle, and a text with no words has fingerprint zero.
    """

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_simhash(text, shingle_words) for text in as_bytes(texts)], pa.int64()
        )

    return map_slices(null_to_empty(text), lambda: compute_fingerprints, "long")


def _cluster_fingerprints(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> tuple[DataFrame, DataFrame]:
    """Return `(document, fingerprint)` per row, and each group's first document as `(fingerprint, first)`."""
    with prompt_shuffle_cleanup(docs.sparkSession):
        fingerprint = simhash("text", shingle_words).alias("fingerprint")
        doc_fingerprints = store(
            docs.select(document_key().alias("document"), fingerprint), "simhashes"
        )
        distinct = doc_fingerprints.groupBy("fingerprint").agg(
            F.min("document").alias("document")
        )
        distinct = store(distinct, "distinct-simhashes")
        components = connected_components(find_close_pairs(distinct, max_distance))
    labelled = skew_safe_join(
        distinct, components, {"fingerprint": "node"}, "left"
    ).select(
        "fingerprint",
        "document",
        F.coalesce("component", "fingerprint").alias("component"),
    )
    first_docs = labelled.groupBy("component").agg(F.min("document").alias("first"))
    return doc_fingerprints, skew_safe_join(labelled, first_docs, ["component"]).select(
        "fingerprint", "first"
    )


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return `(doc_id, fingerprint, component_id)` for every row of `(doc_id, text)`.

    Fingerprints within Hamming distance `max_distance` are linked, and `component_id` is the
    smallest id in the connected component. Null and blank texts have fingerprint zero and are
    linked like any other. Duplicate rows are preserved. Null ids are kept, but `component_id` is
    null only if the component has no other id. Other columns are ignored, and empty input returns
    an empty DataFrame.
    """
    doc_fingerprints, groups = _cluster_fingerprints(docs, shingle_words, max_distance)
    return skew_safe_join(doc_fingerprints, groups, ["fingerprint"]).select(
        "document.doc_id", "fingerprint", F.col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group from `find_near_duplicate_groups`.

    The row with the smallest `doc_id` (nulls last) is kept. If it is duplicated, one copy is kept.
    """
    _, groups = _cluster_fingerprints(docs, shingle_words, max_distance)
    key_column = unique_column_name(docs, "document")
    rank_column = unique_column_name(docs, "copy")
    row_number = F.row_number().over(Window.partitionBy(key_column).orderBy(key_column))
    unique_docs = (
        docs.withColumn(key_column, document_key())
        .withColumn(rank_column, row_number)
        .filter(f"{rank_column} = 1")
    )
    first_docs = groups.select(F.col("first").alias(key_column)).distinct()
    return unique_docs.join(first_docs, key_column, "left_semi").drop(
        key_column, rank_column
    )
