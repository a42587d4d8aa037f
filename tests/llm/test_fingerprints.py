"""Tests for piecewise hashing against a byte-by-byte reference and on edited texts."""

import string
import zlib
from collections import Counter

import pytest

from airtally.llm.fingerprints import (
    fingerprint_documents,
    fingerprint_similarity,
    piecewise_hash,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    edit_distance,
    prose,
    with_extra_columns,
)


def mix_hash(value: int) -> int:
    mixed = value * 0x9E3779B97F4A7C15 % 2**64
    return ~((mixed ^ mixed >> 32) * 0x9E3779B97F4A7C15) % 2**64


def reference_triggers(data: bytes, level: int) -> list[tuple[int, int, bool]]:
    window = 2**64 - 1
    window_counts = Counter()
    triggers = []
    for end, byte in enumerate(data[:-1], 1):
        window = window >> 8 | byte << 56
        is_repeat = window_counts[window] >= 16
        value = mix_hash(
            mix_hash(window) + window_counts[window] if is_repeat else window
        )
        window_counts[window] += 1
        if value < 2**64 >> level:
            triggers.append((value, end, is_repeat))
    return triggers


def reference_signature(data: bytes, level: int) -> str:
    alphabet = string.ascii_uppercase + string.ascii_lowercase + string.digits + "+/"
    lowest_triggers = sorted(reference_triggers(data, level))[:63]
    start = 0
    signature = ""
    for value, end, is_repeat in sorted(
        lowest_triggers, key=lambda trigger: trigger[1]
    ):
        if is_repeat:
            signature += alphabet[value % 64]
        else:
            signature += alphabet[zlib.crc32(data[start:end]) % 64]
            start = end
    return signature + alphabet[zlib.crc32(data[start:]) % 64] if data else ""


@pytest.mark.parametrize("words", [0, 1, 9, 10, 100, 3_000])
def test_piecewise_hash_matches_reference(words):
    for text in (
        prose(words, words),
        "ab" * words,
        "".join(filter(None, EDGE_CASE_TEXTS))[:words],
    ):
        data = text.encode()
        level = next(
            level for level in range(66) if len(reference_triggers(data, level)) < 64
        )
        if level and len(reference_signature(data, level)) < 32:
            level -= 1
        signatures = [reference_signature(data, level + step) for step in range(3)]
        assert piecewise_hash(data) == ":".join([str(2**level), *signatures])
        assert min(len(data), 32) <= len(signatures[0]) <= 64


def test_repetitive_text_stays_similar_after_single_character_edit(spark):
    # Synthetic, deliberately repetitive texts.
    texts = ["ab" * 3_000]
    for seed in range(10):
        texts.append(f"{prose(seed, 40)}\n" * 100)
        texts.append("".join(f"{word} " * 80 for word in prose(seed, 40).split()))
    rows = [(text, text + "#", text[:2_500] + "#" + text[2_501:]) for text in texts]
    rows = [(*row, texts[i - 2]) for i, row in enumerate(rows)]
    docs = spark.createDataFrame(rows, "text string, a string, b string, c string")
    for row in fingerprint_documents(
        docs, longer="a", changed="b", other="c"
    ).collect():
        assert 32 <= len(row.fingerprint.split(":")[1]) <= 64
        assert (
            row.near_longer > 0.9 and row.near_changed > 0.9 and row.near_other < 0.25
        )


def test_similarity_uses_smallest_common_block_size(spark):
    rows = [
        (
            "4:abcdefgh:ijkl:mn",
            "4:abcdXfg:zzzz:zz",
            1 - edit_distance("abcdefgh", "abcdXfg") / 8,
        ),
        ("4:abcdefgh:ijkl:mn", "8:ijkX:zz:z", 0.75),
        ("16:mX:z:z", "4:abcdefgh:ijkl:mn", 0.5),
        ("4:a:a:a", "32:a:a:a", 0.0),
        ("1:::", "1:::", 1.0),
        ("1:::", "1:ab:c:c", 0.0),
        (None, "1:::", None),
    ]
    df = spark.createDataFrame(rows, "one string, other string, expected double")
    for expected, actual in df.select(
        "expected", fingerprint_similarity("one", "other")
    ).collect():
        assert actual == expected


def test_similarity_reflects_fraction_of_shared_text(spark):
    rows = []
    for seed, num_words in enumerate((60, 500, 4_000, 200_000)):
        text = prose(seed, num_words)
        other = prose(seed + 50, num_words)
        half = len(text) // 2
        rows.append((text, "New start. " + text, text[:half] + other[:half], other))
    docs = spark.createDataFrame(rows, "text string, a string, b string, c string")
    for row in fingerprint_documents(docs, shifted="a", half="b", other="c").collect():
        assert (
            row.near_shifted > 0.85
            and 0.3 < row.near_half < 0.75
            and row.near_other < 0.25
        )


def test_handles_edge_cases_and_column_name_collisions(spark):
    docs = documents(spark, [(None, text) for text in EDGE_CASE_TEXTS * 2])
    docs = with_extra_columns(docs, "fingerprint", "near_own")
    actual = fingerprint_documents(docs, own="text").collect()
    assert len(actual) == 2 * len(EDGE_CASE_TEXTS)
    for row in actual:
        assert (row.fingerprint, row.near_own) == (
            piecewise_hash((row.text or "").encode()),
            1.0,
        )
    assert fingerprint_documents(documents(spark, [])).count() == 0
