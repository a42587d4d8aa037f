"""Document fingerprinting using context-triggered piecewise hashing (Kornblum, 2006).

A rolling hash of the last eight bytes determines chunk boundaries, so an edit only moves nearby
boundaries. Each chunk becomes one character of a signature, and the edit distance between two
signatures estimates how much content the texts share.

The fingerprint format is `block:signature:signature:signature`. `block` is the mean chunk size of
the first signature, a power of two, and each subsequent signature doubles it. Texts whose block
sizes differ by up to a factor of four therefore have a chunk size in common.
"""

import string
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airtally.llm.batches import as_bytes, iter_slices
from airtally.llm.frames import let, null_to_empty

_ALPHABET = string.ascii_uppercase + string.ascii_lowercase + string.digits + "+/"
_MIN_CHUNKS = 32
_MAX_CHUNKS = 64
_CUTS_PER_WINDOW = 16
_NUM_SIGNATURES = 3
_WINDOW_BYTES = 8
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


def _mix_bits(values: np.ndarray) -> np.ndarray:
    mixed = values * np.uint64(_HASH_MULTIPLIER)
    return ~((mixed ^ mixed >> 32) * np.uint64(_HASH_MULTIPLIER))


def _rolling_hashes(data: bytes) -> np.ndarray:
    """Hash the window ending at each byte except the last, reading it as a 64-bit integer."""
    padded = b"\xff" * _WINDOW_BYTES + data
    return _mix_bits(
        np.ndarray(max(len(data) - 1, 0), "<u8", padded, offset=1, strides=1)
    )


def _repeats(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return positions and prior counts of hashes already seen at least `_CUTS_PER_WINDOW` times."""
    sorted_hashes = np.sort(hashes)
    shifted = sorted_hashes[_CUTS_PER_WINDOW:]
    # Prefilter on the 16-bit prefixes of frequent hashes so most positions skip the slow stable sort.
    is_frequent = np.zeros(1 << 16, bool)
    is_frequent[shifted[shifted == sorted_hashes[:-_CUTS_PER_WINDOW]] >> 48] = True
    positions = np.flatnonzero(is_frequent[hashes >> 48])
    positions = positions[np.argsort(hashes[positions], kind="stable")]
    prior_counts = np.arange(len(positions)) - np.searchsorted(
        hashes[positions], hashes[positions]
    )
    over_limit = prior_counts >= _CUTS_PER_WINDOW
    return positions[over_limit], prior_counts[over_limit].astype(np.uint64)


def _choose_chunk_level(hashes: np.ndarray) -> int:
    """Return the lowest level with at most 64 chunks, or one lower if that has fewer than 32."""
    if len(hashes) < _MAX_CHUNKS:
        return 0
    level = (
        65 - int(np.partition(hashes, _MAX_CHUNKS - 1)[_MAX_CHUNKS - 1]).bit_length()
    )
    num_chunks = 1 + np.count_nonzero(hashes < 2**64 >> level)
    return level if num_chunks >= _MIN_CHUNKS else level - 1


def piecewise_hash(data: bytes) -> str:
    """Fingerprint `data`. For 32 bytes or more, the first signature has 32 to 64 characters.

    A chunk of mean size `2 ** level` ends where the rolling hash has `level` leading zero bits. If
    there are too many such triggers, the lowest hashes are used. The chunks always cover the input.

    A frequently repeated window would trigger at every occurrence or at none, so later occurrences
    are salted with their occurrence number to trigger at the normal rate. They emit their own
    character without ending a chunk, so an edit that renumbers them leaves nearby chunks unchanged.
    """
    hashes = _rolling_hashes(data)
    positions, prior_counts = _repeats(hashes)
    hashes[positions] = _mix_bits(hashes[positions] + prior_counts)
    repeat_mask = np.zeros(len(hashes), bool)
    repeat_mask[positions] = True
    level = _choose_chunk_level(hashes)
    ends = np.flatnonzero(hashes < 2**64 >> level)
    ends = np.sort(ends[np.argsort(hashes[ends], kind="stable")[: _MAX_CHUNKS - 1]])
    triggers = list(
        zip((ends + 1).tolist(), hashes[ends].tolist(), repeat_mask[ends].tolist())
    )

    def build_signature(threshold: int) -> str:
        start, chunk_hashes = 0, []
        for end, trigger_hash, is_repeat in triggers:
            if trigger_hash < threshold:
                chunk_hashes.append(
                    trigger_hash if is_repeat else zlib.crc32(data[start:end])
                )
                start = start if is_repeat else end
        if data:
            chunk_hashes.append(zlib.crc32(data[start:]))
        return "".join([_ALPHABET[chunk_hash % 64] for chunk_hash in chunk_hashes])

    signatures = (
        build_signature(2**64 >> level + step) for step in range(_NUM_SIGNATURES)
    )
    return ":".join([str(2**level), *signatures])


def fingerprint(text: Column | str) -> Column:
    """Return the fingerprint of the full text, or `1:::` if it is null or empty."""

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        slices = iter_slices(texts, 1 << 20)
        return pa.array(
            [piecewise_hash(data) for batch in slices for data in as_bytes(batch)],
            "string",
        )

    return F.arrow_udf(fingerprint_batch, "string")(null_to_empty(text))


def fingerprint_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the similarity of two fingerprints, from 0 to 1, or null if either is null.

    The score is `1 - edit_distance / max_length` for the finest signatures with the same block
    size, or 0 if there are none. Identical fingerprints, including empty ones, score 1.
    """

    def compare(pair: Column) -> Column:
        left_parts, right_parts = pair[0], pair[1]
        level_diff = F.round(
            F.log2(right_parts[0].cast("double") / left_parts[0].cast("double"))
        ).cast("int")
        left_signature = F.get(left_parts, 1 + F.greatest(level_diff, F.lit(0)))
        right_signature = F.get(right_parts, 1 + F.greatest(-level_diff, F.lit(0)))
        max_length = F.greatest(
            F.length(left_signature), F.length(right_signature), F.lit(1)
        )
        similarity = 1 - F.levenshtein(left_signature, right_signature) / max_length
        return F.when(F.abs(level_diff) >= _NUM_SIGNATURES, 0.0).otherwise(similarity)

    return let(F.array(F.split(left, ":"), F.split(right, ":")), compare)


def fingerprint_documents(docs: DataFrame, **versions: str) -> DataFrame:
    """Add a `fingerprint` of `text` and compare it with other text columns in the same row.

    For each `name=column` in `versions`, `<name>_fingerprint` holds that column's fingerprint and
    `near_<name>` its `fingerprint_similarity` to `fingerprint`. Rows are processed independently,
    so identical texts get identical fingerprints and empty input gives empty output.
    """
    version_cols = {
        f"{name}_fingerprint": fingerprint(column) for name, column in versions.items()
    }
    similarity_cols = {
        f"near_{name}": fingerprint_similarity("fingerprint", f"{name}_fingerprint")
        for name in versions
    }
    return docs.withColumns(
        {"fingerprint": fingerprint("text"), **version_cols}
    ).withColumns(similarity_cols)
