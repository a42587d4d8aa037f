"""Exact co-occurrence counts and similarity joins for sets that meet a minimum overlap."""

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airtally.operators.joins import skew_safe_join
from airtally.operators.ordering import with_global_row_number
from airtally.session import get_shuffle_partitions
from airtally.workspace import store

BLOCK_SIZE = 512

# The low bits of a set's code are a bitmask of the most frequent members it contains.
_FLAG_BITS = 8


def _count_pairs_in_tiles(
    memberships: DataFrame, block_size: int, pair_filter: str = "true"
) -> DataFrame:
    """Multiply the sparse `(member, code, degree)` matrix by its transpose, tile by tile.

    Each member's sets are hashed into blocks of about `block_size`, and a tile is a pair of blocks.
    This bounds the per-member data a task holds, and products are aggregated before the shuffle.
    Only pairs of codes (`one`, `other`) that satisfy the SQL predicate `pair_filter` are counted.
    """
    with_block_count = memberships.withColumn(
        "blocks", F.ceil(F.col("degree") / block_size)
    )
    blocks = with_block_count.groupBy(
        "member", "blocks", F.expr("pmod(xxhash64(code), blocks) AS block")
    )
    blocks = store(blocks.agg(F.collect_list("code").alias("codes")), "blocks")
    row_blocks = blocks.selectExpr(
        "*", "explode(sequence(block, blocks - 1)) AS other_block"
    )
    column_blocks = blocks.selectExpr(
        "member", "block AS other_block", "codes AS other_codes"
    )
    tiles = skew_safe_join(row_blocks, column_blocks, ["member", "other_block"])

    # Tiles are small but expensive to process, so partition them by count rather than data size.
    num_partitions = get_shuffle_partitions(memberships.sparkSession)
    products = (
        tiles.repartition(num_partitions, "member", "block", "other_block")
        .withColumn("one", F.explode("codes"))
        .withColumn("other", F.explode("other_codes"))
        .filter("block < other_block OR one < other")
        .filter(pair_filter)
    )
    pair_key = F.expr("least(one, other) AS code_a"), F.expr(
        "greatest(one, other) AS code_b"
    )
    return products.groupBy(*pair_key).count()


def count_shared_members(
    memberships: DataFrame, min_shared: int, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return the pairs of sets with at least `min_shared` common members.

    `memberships` must contain distinct `(set_id, member)` rows and is read several times. The
    result has columns `set_1` < `set_2`, `shared`, `size_1` and `size_2`.

    The cost is quadratic in a member's degree (its number of sets), so two lossless pruning steps
    run first. Sets smaller than `min_shared` are dropped. Up to `min_shared - 1` of the most
    frequent members are excluded from pair generation, since they cannot qualify a pair on their
    own. They are tracked in a bitmask per set and added back to the counts afterwards.
    """
    degrees = store(
        memberships.groupBy("member").agg(F.count("*").alias("degree")), "degrees"
    )
    by_degree = degrees.orderBy(F.desc("degree"), "member")
    hot_members = [
        row.member for row in by_degree.take(min(min_shared - 1, _FLAG_BITS))
    ]

    member_bit = F.lit(0)
    for position, member in enumerate(hot_members):
        member_bit = F.when(F.col("member") == member, 1 << position).otherwise(
            member_bit
        )
    sizes = memberships.groupBy("set_id").agg(
        F.count("*").alias("size"), F.sum(member_bit).alias("bits")
    )
    code = f"shiftleft(monotonically_increasing_id(), {_FLAG_BITS}) | bits AS code"
    eligible_sets = sizes.filter(F.col("size") >= min_shared)
    sets = store(eligible_sets.selectExpr("set_id", "size", code), "sets")

    encoded = skew_safe_join(memberships, sets, ["set_id"])
    non_hot_memberships = skew_safe_join(
        encoded, degrees.filter(~F.col("member").isin(hot_members)), ["member"]
    )
    shared_count = (
        f"count + bit_count(code_a & code_b & {(1 << _FLAG_BITS) - 1}) AS shared"
    )
    counts = _count_pairs_in_tiles(non_hot_memberships, block_size).selectExpr(
        "code_a", "code_b", shared_count
    )
    pairs = counts.filter(F.col("shared") >= min_shared)
    for side in "ab":
        set_lookup = sets.selectExpr(
            f"code AS code_{side}", f"struct(set_id, size) AS {side}"
        )
        pairs = skew_safe_join(pairs, set_lookup, [f"code_{side}"])
    return pairs.selectExpr(
        "least(a, b).set_id AS set_1",
        "greatest(a, b).set_id AS set_2",
        "shared",
        "least(a, b).size AS size_1",
        "greatest(a, b).size AS size_2",
    )


def find_similar_sets(
    memberships: DataFrame,
    min_shared: int,
    min_jaccard: Fraction,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return set pairs `(a, b)` with overlap >= `min_shared` and Jaccard similarity >= `min_jaccard`.

    Three lossless filters avoid most of the cost of `count_shared_members`:

    - Prefix filter: each set's most frequent members (its suffix) are excluded from pair
      generation. The suffix is smaller than the overlap that any match requires.
    - Size filter: pairs whose sizes differ too much are not counted.
    - Overlap bound: suffix members are looked up only for pairs that could still qualify if the
      whole suffix were shared.
    """
    numerator, denominator = min_jaccard.as_integer_ratio()
    degrees = memberships.groupBy("member").agg(F.count("*").alias("degree"))
    members = store(skew_safe_join(memberships, degrees, ["member"]), "members")

    # Each window partition has one row per distinct degree, so at most sqrt(2 * memberships) rows.
    set_window = Window.partitionBy("set_id")
    by_degree = (
        members.groupBy("set_id", "degree")
        .count()
        .withColumns(
            {
                "size": F.sum("count").over(set_window),
                "as_busy": F.sum("count").over(set_window.orderBy(F.desc("degree"))),
            }
        )
    )
    # Using the longest possible suffix would make the overlap bound too loose to prune anything.
    max_suffix_size = (
        f"greatest({min_shared - 1}, size * {3 * numerator} div {4 * denominator})"
    )
    cutoffs = by_degree.filter(f"as_busy > {max_suffix_size}").groupBy("set_id", "size")
    cutoffs = cutoffs.agg(
        F.expr("max(degree) AS cutoff"), F.expr("size - sum(count) AS held_back")
    )
    numbered = with_global_row_number(store(cutoffs, "cutoffs"), "set_id")
    sets = store(
        numbered.selectExpr("*", "shiftleft(size, 32) + position AS code"), "sets"
    )

    encoded = skew_safe_join(members, sets, ["set_id"])
    min_size, max_size = (
        f"shiftright({func}(one, other), 32)" for func in ("least", "greatest")
    )
    size_filter = f"{min_size} * {denominator} >= {max_size} * {numerator}"
    pairs = _count_pairs_in_tiles(
        encoded.filter("degree <= cutoff"), block_size, size_filter
    )
    for side in "ab":
        set_lookup = sets.select(
            "code", F.struct("cutoff", "held_back", "size", "set_id")
        )
        pairs = skew_safe_join(
            pairs, set_lookup.toDF(f"code_{side}", side), [f"code_{side}"]
        )

    # Any common member not yet counted is in the suffix of the set with the lower cutoff.
    min_jaccard_overlap = f"((a.size + b.size) * {numerator} + {numerator + denominator - 1}) div {numerator + denominator}"
    pairs = pairs.selectExpr(
        "least(a, b).set_id AS set_id",
        "greatest(a, b).set_id AS partner",
        "least(a, b).held_back AS held_back",
        f"greatest({min_shared}, {min_jaccard_overlap}) - count AS lacking",
    )
    candidates = store(pairs.filter("lacking <= held_back"), "candidates")
    suffix_members = encoded.filter("degree > cutoff").select("set_id", "member")
    probes = skew_safe_join(
        candidates.filter("lacking > 0"), suffix_members, ["set_id"]
    )
    matches = skew_safe_join(
        probes, members, {"partner": "set_id", "member": "member"}, "semi"
    )
    verified_pairs = (
        matches.groupBy(*candidates.columns)
        .count()
        .filter("count >= lacking")
        .drop("count")
    )
    return (
        candidates.filter("lacking <= 0")
        .union(verified_pairs)
        .selectExpr("set_id a", "partner b")
    )
