"""Tests for SimHash near-deduplication and its pigeonhole join against a brute-force reference."""

import random
import re
from itertools import combinations

import pytest
import xxhash
from pyspark.sql import functions as F

from airtally.llm.hamming import find_close_pairs, build_bounded_buckets
from airtally.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_key,
    documents,
    create_documents_df,
    prose,
    brute_force_components,
    with_extra_columns,
)


def reference_simhash(text: str | None) -> int:
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def generate_clustered_fingerprints() -> list[int]:
    """Generate a dense cluster around one value, all 7-bit patterns, and random fingerprints."""
    rng = random.Random(1)
    centre = rng.getrandbits(64)
    cluster = {
        centre ^ sum(1 << bit for bit in rng.sample(range(64), n % 5))
        for n in range(300)
    }
    values = cluster | set(range(128)) | {rng.getrandbits(64) for _ in range(200)}
    return sorted(value - 2**63 for value in values)


@pytest.mark.parametrize("max_distance", [0, 2, 3])
def test_splitting_oversized_buckets_preserves_all_pairs(spark, max_distance):
    values = generate_clustered_fingerprints()
    df = spark.createDataFrame([(value,) for value in values], "fingerprint long")
    pairs = combinations(values, 2)
    expected = [
        (a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]
    assert (
        sorted(find_close_pairs(df, max_distance, bucket_size=32).collect()) == expected
    )


def test_buckets_do_not_exceed_size_limit(spark):
    df = spark.createDataFrame(
        list(zip(generate_clustered_fingerprints())), "fingerprint long"
    )
    sizes = build_bounded_buckets(df, 2, 32).distinct().groupBy("mask", "block").count()
    assert sizes.agg(F.max("count")).first()[0] <= 32


def test_fingerprints_and_groups_match_brute_force(spark):
    variants = [prose(1, 3000) + " more" * step + f" end{step}" for step in range(12)]
    texts = [
        *EDGE_CASE_TEXTS,
        *variants,
        prose(2, 50),
        prose(2, 50).upper(),
        prose(3, 20_000),
        "a b a b",
    ]
    expected = [reference_simhash(text) for text in texts]
    groups = brute_force_components(
        list(range(len(texts))),
        lambda a, b: (expected[a] ^ expected[b]).bit_count() <= 2,
    )
    actual = collect_by_key(
        find_near_duplicate_groups(create_documents_df(spark, texts))
    )
    assert [
        actual[doc_id].fingerprint % 2**64 for doc_id in range(len(texts))
    ] == expected
    assert {doc_id: row.component_id for doc_id, row in actual.items()} == groups
    assert any(
        expected[doc_id] != expected[root_id] for doc_id, root_id in groups.items()
    )


def test_keeps_one_row_per_group_with_null_or_duplicate_ids(spark):
    text_a, text_b, text_c = (prose(seed, 80) for seed in range(3))
    rows = [
        (None, text_a),
        (7, text_a),
        (5, text_a),
        (5, text_a),
        (5, text_b),
        (None, text_c),
        (9, None),
        (8, ""),
    ]
    docs = with_extra_columns(
        documents(spark, rows), "document", "Copy", "fingerprint", "first"
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    expected = [(5, text_a), (5, text_b), (None, text_c), (8, "")]
    assert sorted(map(tuple, deduplicated.collect()), key=str) == sorted(
        ((*row, *docs.columns[2:]) for row in expected), key=str
    )


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_groups(documents(spark, [])).count() == 0
