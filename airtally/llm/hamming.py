"""Hamming-distance self-join of 64-bit fingerprints using the pigeonhole principle.

If the bits are split into `d + 1` blocks, two fingerprints within Hamming distance `d` match on at
least one whole block. Fingerprints are therefore only compared within buckets that share a block.

Near-duplicates or a large corpus can produce oversized buckets. A bucket's members match on the
bits fixed so far, so the same argument applies to the remaining bits, which are split into `d + 1`
blocks again. This repeats until every bucket is within the size limit, with no false negatives.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airtally.llm.frames import let
from airtally.operators.joins import skew_safe_join
from airtally.workspace import store, checkpoint_and_count

_BUCKET_KEY = ["mask", "block"]


def _refine_masks(mask: Column, num_blocks: int) -> Column:
    """Split the unset bits of `mask` evenly into `num_blocks` and return `mask` ORed with each."""
    bits = F.expr("transform(sequence(0, 63), place -> shiftleft(1L, place))")

    def extend_mask(unset_bits: Column, block_id: Column) -> Column:
        block_bits = F.filter(
            unset_bits, lambda _, index: index % num_blocks == block_id
        )
        return F.aggregate(block_bits, mask, lambda acc, bit: acc.bitwiseOR(bit))

    block_ids = F.sequence(F.lit(0), F.lit(num_blocks - 1))
    return let(
        F.filter(bits, lambda bit: bit.bitwiseAND(mask) == 0),
        lambda unset_bits: F.transform(
            block_ids, lambda block_id: extend_mask(unset_bits, block_id)
        ),
    )


def _assign_buckets(fingerprints: DataFrame, masks: Column) -> DataFrame:
    entries_df = fingerprints.select("fingerprint", F.explode(masks).alias("mask"))
    return entries_df.withColumn("block", F.expr("fingerprint & mask"))


def build_bounded_buckets(
    fingerprints: DataFrame, max_distance: int, bucket_size: int
) -> DataFrame:
    """Return `(fingerprint, mask, block)` rows where close fingerprints share a `(mask, block)`.

    Each bucket has at most `max(bucket_size, 2 ** max_distance)` members.
    """
    if not 0 <= max_distance < 32:
        raise ValueError(f"max_distance must be from 0 to 31, not {max_distance}")
    num_blocks = max_distance + 1
    max_size = max(bucket_size, 2**max_distance)
    zero_mask_df = fingerprints.sparkSession.range(0, 1, numPartitions=1)
    initial_masks = zero_mask_df.select(_refine_masks(F.col("id"), num_blocks)).first()[
        0
    ]
    entries_df = _assign_buckets(fingerprints, F.lit(initial_masks).cast("array<long>"))
    bounded_dfs = []
    while True:
        sizes_df = (
            entries_df.groupBy(*_BUCKET_KEY).count().filter(F.col("count") > max_size)
        )
        splits_df = sizes_df.select(
            *_BUCKET_KEY, _refine_masks(F.col("mask"), num_blocks).alias("finer")
        )
        oversized_df, num_oversized = checkpoint_and_count(splits_df, "crowded-buckets")
        if not num_oversized:
            return reduce(DataFrame.unionByName, bounded_dfs, entries_df)
        bounded_dfs.append(
            skew_safe_join(entries_df, oversized_df, _BUCKET_KEY, "left_anti")
        )
        members_df = skew_safe_join(entries_df, oversized_df, _BUCKET_KEY)
        entries_df = store(
            _assign_buckets(members_df, F.col("finer")).distinct(), "finer-buckets"
        )


def find_close_pairs(
    fingerprints: DataFrame, max_distance: int, bucket_size: int = 256
) -> DataFrame:
    """Return all `fingerprint` pairs `(a, b)`, `a < b`, within Hamming distance `max_distance`.

    The input must be deduplicated, so that exact duplicates are counted upstream rather than paired.
    """
    entries_df = build_bounded_buckets(fingerprints, max_distance, bucket_size)
    left_df = entries_df.selectExpr("fingerprint AS a", "mask AS mask_a")
    right_df = entries_df.selectExpr("fingerprint AS b", "mask AS mask_b")
    # A single long join key enables radix sort. Key collisions between buckets only add comparisons.
    same_bucket = F.expr("(a | ~mask_a) = (b | ~mask_b)")
    within_distance = F.expr(f"bit_count(a ^ b) <= {max_distance} AND a < b")
    return (
        left_df.join(right_df, same_bucket & within_distance)
        .select("a", "b")
        .distinct()
    )
