"""Exact and near-duplicate line removal across a corpus, using only built-in Spark functions.

Each line is normalised to its lower-cased words. Two lines are linked if their edit similarity
meets the threshold, and one occurrence is kept per connected component.

Candidate pairs come from a pigeonhole join with no false negatives. A gram is an n-gram of four
words, and a line's chunks are the non-overlapping grams that cover it. An edit changes at most one
chunk, and a line has more chunks than allowed edits. Its intact chunks therefore appear as grams
in any similar, shorter line.

A rare chunk (used once or twice) is indexed with its lines, which yields their pairs directly. Only
common chunks can produce large buckets, so only they go through the steps that limit the pairs per
bucket. A line with surplus chunks skips its most frequent ones, which cause most false positives.

Words are encoded as integers and grams as hashes. Pairs that only share a common phrase or passage
are filtered out inside the join, so they are neither shuffled nor stored.
"""

from functools import reduce
from math import ceil, log
from string import ascii_lowercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airtally.llm.frames import (
    evaluate_once,
    document_key,
    let,
    prompt_shuffle_cleanup,
    unique_column_name,
)
from airtally.operators.graph import connected_components
from airtally.operators.joins import skew_safe_join, tiled_join
from airtally.session import get_shuffle_partitions
from airtally.workspace import Store, store, checkpoint_and_count, temporary_store

_WORD_CHAR_PATTERN = r"[\p{L}\p{M}\p{N}]"
# Matches space-separated words. Literal characters are the fastest to test, so they come first.
_PHRASE_PATTERN = (
    rf"{_WORD_CHAR_PATTERN}[[{ascii_lowercase} ]{_WORD_CHAR_PATTERN}]*(?<! )"
)
_VOTE_BATCH_SIZE = 15
_NIBBLE_LOW_BIT_MASK = 0x1111_1111_1111_1111
_HALF_LOW_BIT_MASK = 0x1_0000_0001
_SIGN_BIT = "shiftleft(1L, 63)"
# 128-bit key that identifies a distinct normalised line (a row of `wordings`).
_DEDUP_KEY = ["digest", "second_digest"]
# A line's words are hashed into this 256-bit bitmap.
_VOCABULARY_COLUMNS = [f"words{part}" for part in range(4)]
_SIGNATURE_COLUMNS = ["node", "size", *_VOCABULARY_COLUMNS, "refrain", "repeats"]
_CODE_BYTES = 3
_IS_COMMON = "uses > 2"
_OWNER_COLUMNS = ("low", "high")
# Performance tuning only. These values do not affect the result.
_GRAM_PASSES = 2
_GRAMS_PER_TASK = 2_000_000
_LINE_SAMPLE_ONE_IN = 128
_REPEAT_PATTERN_WORDS = 32
_REPETITION_PROBES = (0.6, 0.8, 1)
_LARGE_BUCKET_SIZE = 8
_SIZE_STEP = 1.25
_PASSAGE_FRACTION = 1 / 8
_SAMPLE_STEP = 32


def _normalise_line(line: Column) -> Column:
    """Join a line's lower-cased words with single spaces. Each regex match spans a whole phrase."""
    collapsed = F.when(
        line.contains("  "), F.regexp_replace(line, " +", " ")
    ).otherwise(line)
    return F.concat_ws(
        " ", F.regexp_extract_all(F.lower(collapsed), F.lit(_PHRASE_PATTERN), 0)
    )


def _max_edit_distance(words: Column, min_similarity: float) -> Column:
    return F.floor(words * (1 - min_similarity) + 1e-9).cast("int")


def with_simhash(lines: DataFrame) -> DataFrame:
    """Replace the `words` array with its 64-bit SimHash, `fingerprint`. Drop rows without words.

    The other columns must identify a line. Each distinct word is counted once; otherwise frequent
    words would give all long lines similar fingerprints.

    Spark interprets lambdas, so bit votes are counted by an aggregate, which uses codegen. Each
    addition updates several counters packed into lanes of a long: first 4-bit lanes over a batch
    of 15 words, then 32-bit lanes over all of a line's batches.
    """
    keys = [name for name in lines.columns if name != "words"]
    batches = lines.withColumn("words", F.array_distinct("words")).selectExpr(
        "*",
        f"explode(if(size(words) > 0, sequence(0, size(words) - 1, {_VOTE_BATCH_SIZE}), NULL)) AS at",
    )
    hashes = (
        f"if(at + {n} < size(words), xxhash64(words[at + {n}]), 0) h{n}"
        for n in range(_VOTE_BATCH_SIZE)
    )
    hashed = batches.selectExpr(
        *keys, f"least(size(words) - at, {_VOTE_BATCH_SIZE}) AS voters", *hashes
    )

    def count_batch_votes(shift: int) -> str:
        # Start from the minimum long so that the top lane can fill without overflowing.
        votes = [
            f"(shiftrightunsigned(h{n}, {shift}) & {_NIBBLE_LOW_BIT_MASK})"
            for n in range(_VOTE_BATCH_SIZE)
        ]
        total = " + ".join((f"({votes[0]} ^ {_SIGN_BIT})", *votes[1:]))
        return f"({total}) ^ {_SIGN_BIT} AS counts{shift}"

    batch_counts = hashed.selectExpr(*keys, "voters", *map(count_batch_votes, range(4)))
    sums = (
        f"sum(shiftrightunsigned(counts{bit % 4}, {bit - bit % 4}) & {15 << 32 | 15}) AS votes{bit}"
        for bit in range(32)
    )
    # Duplicate rows do not change the majorities. Group them per partition to avoid lane overflow.
    by_line = batch_counts.groupBy(*keys, F.spark_partition_id())
    line_counts = by_line.agg(F.expr("sum(voters) AS voters"), *map(F.expr, sums))
    # Bias each lane so that a majority sets its bit 30. Comparing the lanes individually would
    # make the generated method too long for the JVM to compile.
    biased = line_counts.selectExpr(
        "*", f"({2**30 - 1} - voters div 2) * {_HALF_LOW_BIT_MASK} AS lift"
    )
    bits = (
        f"shiftleft(shiftright(votes{n} + lift, 30) & {_HALF_LOW_BIT_MASK}, {n})"
        for n in range(32)
    )
    return biased.selectExpr(*keys, f"{' | '.join(bits)} AS fingerprint")


def _encode_words(codes: Column) -> Column:
    """Encode each word code as one character, so `levenshtein` gives word-level edit distance.

    A code's second hex digit selects the Unicode plane. Plane 0 has gaps, so it is mapped to 16.
    """
    delimited = F.regexp_replace(F.hex(codes), "1(.....)", "-$1")
    utf32_hex = F.replace(
        F.replace(delimited, F.lit("-0"), F.lit("0010")), F.lit("-"), F.lit("000")
    )
    return F.decode(F.unhex(utf32_hex), "UTF-32")


def _gram_width(min_similarity: float) -> int:
    """Return the words per gram: four, or fewer if the allowed edits could change every chunk."""
    return next(
        width for width in (4, 3, 2, 1) if width * (1 - min_similarity) < 1 - 1e-7
    )


def _explode_lines(docs: DataFrame) -> DataFrame:
    """Return `place`, a unique `node`, the dedup key, `size` and `codes` for each line with words.

    `place` sorts in corpus order. Each word is hashed to one of about a million codes, and a
    line's codes are concatenated.
    """
    lines = docs.select(evaluate_once(document=document_key()), "text").select(
        "document", F.posexplode(F.split("text", "\n")).alias("line", "text")
    )
    position = F.struct("document", "line").alias("place")
    normalised = lines.select(
        position, evaluate_once(words=_normalise_line(F.col("text")))
    )
    hex_codes = f"transform(split(words, ' '), word -> hex({0x100000} | (xxhash64(word) & {0xFFFFF})))"
    encoded = normalised.filter("words != ''").select(
        "place",
        F.monotonically_increasing_id().alias("node"),
        F.xxhash64("words").alias("digest"),
        F.xxhash64(F.octet_length("words"), "words").alias("second_digest"),
        F.expr(f"unhex(concat_ws('', {hex_codes})) AS codes"),
    )
    return encoded.withColumn("size", F.expr(f"int(length(codes) div {_CODE_BYTES})"))


def _find_exact_duplicates(lines: DataFrame) -> DataFrame:
    """Return `(place, node)` for all but the first occurrence of each normalised line."""
    occurrences = lines.groupBy(*_DEDUP_KEY).agg(
        F.min("place").alias("first"), F.count("*").alias("n")
    )
    duplicates = skew_safe_join(lines, occurrences.filter("n > 1"), _DEDUP_KEY)
    return duplicates.filter("place != first").select("place", "node")


def _get_distinct_lines(
    lines: DataFrame, duplicates: DataFrame, min_similarity: float
) -> DataFrame:
    """Return the first occurrence of each line that is long enough to have a near-duplicate."""
    eligible = lines.filter(
        _max_edit_distance(F.col("size") + 1, min_similarity) > 0
    ).drop(*_DEDUP_KEY)
    return eligible.join(
        duplicates.select("node").hint("shuffle_hash"), "node", "left_anti"
    )


def _first_chunk_offset(width: int) -> str:
    """Return SQL for the first chunk's word offset, with the padding split between both ends."""
    return f"-int(pmod(-size, {width}) div 2)"


def _extract_grams(
    wordings: DataFrame, width: int, offsets_sql: str, *extra_columns: str
) -> DataFrame:
    """Return `(node, size, at, gram)` and `extra_columns` for each offset in `offsets_sql`.

    A gram may extend past either end of its line, and may start one word before it.
    """
    padding = F.lit(bytes(_CODE_BYTES * width))
    line_columns = "node", "size", *extra_columns
    padded = wordings.select(
        *line_columns, evaluate_once(codes=F.concat(padding, "codes", padding))
    )
    exploded = padded.selectExpr("*", f"explode({offsets_sql}) AS at")
    gram = (
        f"substring(codes, {_CODE_BYTES} * (at + {width}) + 1, {_CODE_BYTES * width})"
    )
    return exploded.selectExpr(*line_columns, "at", f"xxhash64({gram}) AS gram")


def _pack_grams(grams: DataFrame) -> DataFrame:
    """Return `(gram, spot, node)` for shuffling. `spot` packs the line size and the start offset.

    Values shared by all of a line's grams are adjacent so that the rows compress well.
    """
    return grams.selectExpr(
        "gram", "shiftleft(bigint(size), 32) | (at + 1) AS spot", "node"
    )


def _unpack_size_and_start(packed_column: str) -> tuple[Column, Column]:
    return F.expr(f"int(shiftright({packed_column}, 32))"), F.expr(
        f"int({packed_column} & {2**32 - 1}) - 1"
    )


def _is_likely_repetitive() -> Column:
    """Cheaply estimate whether a line is repetitive by checking if a few trigrams occur earlier."""
    trigram_bytes = 3 * _CODE_BYTES
    end_offsets = (
        f"{_CODE_BYTES} * int(size * {fraction})" for fraction in _REPETITION_PROBES
    )
    probe = "contains(substr(codes, 1, {0} - 1), substr(codes, {0} - {1} + 1, {1}))"
    return F.expr(" OR ".join(probe.format(end, trigram_bytes) for end in end_offsets))


def _build_signatures(wordings: DataFrame) -> DataFrame:
    """Build each line's signature: `node`, `size`, vocabulary bitmap, `refrain` and `repeats`.

    A repetitive line has too few distinct words to be filtered by vocabulary alone, so it also gets
    a bitmap of its frequent words, `refrain`. Each set bit represents at least `repeats` word
    occurrences. An empty `refrain` never excludes a pair.
    """
    flagged = wordings.select(
        "node", "size", "codes", evaluate_once(echoes=_is_likely_repetitive())
    )
    bit_index = "int(shiftrightunsigned(gram, 58))"
    bitmap_exprs = (
        f"bit_or(if(gram & {len(_VOCABULARY_COLUMNS) - 1} = {part}, shiftleft(1L, {bit_index}), 0L)) AS {name}"
        for part, name in enumerate(_VOCABULARY_COLUMNS)
    )
    words = _extract_grams(flagged, 1, "sequence(0, size - 1)", "echoes")
    by_bit = words.groupBy(
        "node", "size", F.expr(f"if(echoes, {bit_index}, NULL) AS place")
    )
    counts = by_bit.agg(F.expr("int(count(*)) AS times"), *map(F.expr, bitmap_exprs))
    is_frequent = f"place IS NOT NULL AND times > size div {_REPEAT_PATTERN_WORDS}"
    return counts.groupBy("node", "size").agg(
        *(F.bit_or(name).alias(name) for name in _VOCABULARY_COLUMNS),
        F.expr(f"bit_or(if({is_frequent}, shiftleft(1L, place), 0L)) AS refrain"),
        F.expr(f"coalesce(min(if({is_frequent}, times, NULL)), 0) AS repeats"),
    )


def _extract_all_grams(wordings: DataFrame, min_similarity: float) -> DataFrame:
    width = _gram_width(min_similarity)
    left_padding = (width - 1) // 2
    return _extract_grams(
        wordings, width, f"sequence({-left_padding}, size - 1 - {left_padding})"
    )


def _extract_chunks(wordings: DataFrame, min_similarity: float) -> DataFrame:
    """Return the non-overlapping grams that cover each line."""
    width = _gram_width(min_similarity)
    eligible = wordings.filter(_max_edit_distance(F.col("size"), min_similarity) > 0)
    return _extract_grams(
        eligible, width, f"sequence({_first_chunk_offset(width)}, size - 1, {width})"
    )


def _extract_non_chunk_grams(wordings: DataFrame, min_similarity: float) -> DataFrame:
    """Return the grams that are not chunks of their line."""
    width = _gram_width(min_similarity)
    is_unaligned = F.expr(f"pmod(at - {_first_chunk_offset(width)}, {width}) > 0")
    has_no_chunks = _max_edit_distance(F.col("size"), min_similarity) == 0
    return _extract_all_grams(wordings, min_similarity).filter(
        is_unaligned | has_no_chunks
    )


def _min_intact_chunks(size: Column, min_similarity: float) -> Column:
    """Return the minimum number of a line's chunks that appear in any similar, shorter line."""
    return F.ceil(size / _gram_width(min_similarity)) - _max_edit_distance(
        size, min_similarity
    )


def _min_rare_matches(intact_chunks: Column) -> Column:
    """Return the number of rare chunk matches that make a candidate pair on their own."""
    return F.ceil(intact_chunks / 4)


def _min_common_matches(intact_chunks: Column) -> Column:
    """Return how many intact chunks must be common when the rare match threshold is not met."""
    return intact_chunks - _min_rare_matches(intact_chunks) + 1


def _min_chunk_matches(size: Column, min_similarity: float) -> Column:
    """Return how many intact common chunks must match. The surplus is how many can be skipped."""
    return F.ceil(_min_common_matches(_min_intact_chunks(size, min_similarity)) / 3)


def _join_grams_to_chunks(grams: DataFrame, chunks: DataFrame) -> DataFrame:
    """Join like `skew_safe_join`, but on one long key with unique chunks, without sorting grams."""
    join_condition = F.expr("xxhash64(gram) = xxhash64(chunk)")
    return grams.join(chunks.hint("shuffle_hash"), join_condition).drop("chunk")


def _build_chunk_index(chunks: DataFrame) -> DataFrame:
    """Count the `uses` of each `chunk`. Rare chunks get a node and `spot` per use; other spots are 0."""
    low_spot = "min_by(spot, node)"
    return chunks.groupBy(F.col("gram").alias("chunk")).agg(
        F.count("*").alias("uses"),
        F.min("node").alias("node_low"),
        F.expr(f"if(count(*) <= 2, {low_spot}, 0) AS spot_low"),
        F.expr("if(count(*) = 2, max(node), 0) AS node_high"),
        F.expr(f"if(count(*) = 2, bit_xor(spot) ^ {low_spot}, 0) AS spot_high"),
    )


def _find_skewed_grams(
    wordings: DataFrame, min_similarity: float, grams_per_task: int
) -> list[int]:
    """Return the grams frequent enough to fill a partition, so at most about one per partition.

    Frequencies are estimated from a sample of lines. Missing a skewed gram only affects run time.
    """
    sample = wordings.filter(F.xxhash64("node") % _LINE_SAMPLE_ONE_IN == 0)
    counts = _extract_all_grams(sample, min_similarity).groupBy("gram").count()
    skewed = counts.filter(
        F.col("count") > max(grams_per_task / _LINE_SAMPLE_ONE_IN, _LARGE_BUCKET_SIZE)
    )
    return [row.gram for row in skewed.collect()]


def _find_shared_grams(
    wordings: DataFrame, min_similarity: float, keep: Store
) -> DataFrame:
    """Return the grams that match a common chunk, or a rare chunk of a candidate line.

    `uses` counts a gram's occurrences as a chunk, and `at` is its word offset from the line's first
    chunk. Candidates are in `node_low` or `node_high`: they are at least as long, and contain the
    chunk at an offset within their edit budget. Grams are processed in several passes to reduce
    shuffle disk usage.

    Each gram is shuffled once, to the task that both counts and looks it up. Spark cannot split
    such a task, so skewed grams are treated as common and bypass the shuffle.
    """
    grams_per_pass = (wordings.agg(F.sum("size")).first()[0] or 0) // _GRAM_PASSES
    num_partitions = max(
        get_shuffle_partitions(wordings.sparkSession),
        ceil(grams_per_pass / _GRAMS_PER_TASK),
    )
    skewed_grams = _find_skewed_grams(
        wordings, min_similarity, grams_per_pass // num_partitions
    )
    is_skewed = F.col("gram").isin(skewed_grams)
    size, start = _unpack_size_and_start("spot")
    offset = start - F.expr(_first_chunk_offset(_gram_width(min_similarity)))
    candidate_columns = {}
    for owner in _OWNER_COLUMNS:
        owner_size, chunk_start = _unpack_size_and_start(f"spot_{owner}")
        shift = chunk_start - start
        node = F.col(f"node_{owner}")
        min_edits = F.abs(shift) + F.abs(owner_size - size - shift)
        within_budget = (owner_size >= size) & (
            min_edits <= _max_edit_distance(owner_size, min_similarity)
        )
        is_candidate = (node != F.col("node")) & within_budget
        candidate_columns[f"node_{owner}"] = F.when(is_candidate, node)
        candidate_columns[f"size_{owner}"] = F.when(is_candidate, owner_size)

    def run_pass(pass_index: int) -> DataFrame:
        in_pass = (F.pmod("gram", _GRAM_PASSES) == pass_index) & ~is_skewed
        chunks, non_chunks = (
            _pack_grams(extract(wordings, min_similarity))
            .filter(in_pass)
            .repartition(num_partitions, "gram")
            for extract in (_extract_chunks, _extract_non_chunk_grams)
        )
        chunk_index = _build_chunk_index(chunks).hint("shuffle_hash")
        matches = chunks.union(non_chunks).join(chunk_index, F.expr("gram = chunk"))
        matches = matches.withColumn("size", size).withColumns(
            {"at": offset, **candidate_columns}
        )
        matches = matches.filter(
            f"{_IS_COMMON} OR coalesce(node_low, node_high) IS NOT NULL"
        )
        return keep(
            matches.select("gram", "node", "uses", "size", "at", *candidate_columns)
        )

    shared = reduce(DataFrame.union, map(run_pass, range(_GRAM_PASSES)))
    if not skewed_grams:
        return shared
    skewed_rows = (
        _pack_grams(_extract_all_grams(wordings, min_similarity))
        .filter(is_skewed)
        .withColumn("size", size)
    )
    skewed_rows = skewed_rows.withColumns(
        {"at": offset, "uses": F.lit(2**63 - 1)}
    ).drop("spot")
    return shared.unionByName(keep(skewed_rows), allowMissingColumns=True)


def _find_rare_chunk_pairs(shared: DataFrame, min_similarity: float) -> DataFrame:
    """Return pairs `(node_a, node_b)` that share enough rare chunks. A gram yields at most two."""
    owner_columns = ", ".join(f"node_{owner}, size_{owner}" for owner in _OWNER_COLUMNS)
    rare_grams = shared.filter(f"NOT {_IS_COMMON}")
    matches = rare_grams.selectExpr(
        "node AS node_b", "size", f"stack(2, {owner_columns}) AS (node_a, size_a)"
    )
    matches = matches.dropna(subset="node_a").filter("size_a > size OR node_a < node_b")
    min_matches = _min_rare_matches(_min_intact_chunks(F.col("size_a"), min_similarity))
    counts = matches.groupBy("node_a", "node_b", "size_a").count()
    return counts.filter(F.col("count") >= min_matches).select("node_a", "node_b")


def _filter_candidate_lines(
    wordings: DataFrame,
    rare_pairs: DataFrame,
    common_grams: DataFrame,
    min_similarity: float,
) -> DataFrame:
    """Keep the lines that appear in `rare_pairs` or have enough common grams for their size."""
    # Unlike `_min_intact_chunks`, this bound never decreases as the line size grows.
    intact_per_word = 1 / _gram_width(min_similarity) - (1 - min_similarity)
    min_matches = _min_common_matches(F.ceil(F.col("size") * intact_per_word - 1e-6))
    candidates = (
        common_grams.groupBy("node", "size")
        .count()
        .filter(F.col("count") >= min_matches)
    )
    nodes = candidates.select("node").union(
        rare_pairs.selectExpr("explode(array(node_a, node_b))")
    )
    return wordings.join(nodes.distinct().hint("shuffle_hash"), "node", "left_semi")


def _build_postings(grams: DataFrame, *extra_keys: str) -> DataFrame:
    """Build one posting per line and `gram`, with its count (`times`) and `first` and `last` offsets."""
    return grams.groupBy("node", "size", "gram", *extra_keys).agg(
        F.sum("times").alias("times"),
        F.min("first").alias("first"),
        F.max("last").alias("last"),
    )


def _select_probe_chunks(
    shared: DataFrame, signatures: DataFrame, min_similarity: float
) -> DataFrame:
    """Return chunk postings for lines with enough shared chunks, skipping the most frequent surplus."""
    width = _gram_width(min_similarity)
    size = F.col("size")
    occurrences = shared.filter(f"at % {width} = 0").selectExpr(
        "gram", "uses", "node", "1L AS times", "at AS first", "at AS last"
    )
    eligible = signatures.filter(_max_edit_distance(size, min_similarity) > 0)
    chunks = _build_postings(
        occurrences.join(eligible.hint("shuffle_hash"), "node"), "uses"
    )

    frequency_window = Window.partitionBy("node").orderBy(F.desc("uses"), "gram")
    frame_ends = {"so_far": Window.currentRow, "total": Window.unboundedFollowing}
    counts = {
        name: F.sum("times").over(
            frequency_window.rowsBetween(Window.unboundedPreceding, end)
        )
        for name, end in frame_ends.items()
    }
    min_matches = _min_common_matches(_min_intact_chunks(size, min_similarity))
    max_skipped = min_matches - _min_chunk_matches(size, min_similarity)
    is_probe = (F.col("total") >= min_matches) & (F.col("so_far") > max_skipped)
    return chunks.withColumns(counts).filter(is_probe).drop("uses", *counts)


def _passages(
    shared: DataFrame, chunks: DataFrame, signatures: DataFrame, keep: Store
) -> DataFrame:
    """Build postings for probe chunks (`is_chunk`) and matching grams in equal or shorter lines.

    Grams that occur in roughly the same lines are merged into a passage, whose id replaces `gram`.
    Two lines then join once per passage rather than once per chunk. Merging can add candidates but
    never loses any. Offsets are relative to the gram's position in an anchor line, so they are
    consistent within a passage.
    """
    occurrences = shared.selectExpr("gram AS chunk", "xxhash64(node) AS ticket", "at")
    combined = occurrences.unionByName(
        chunks.selectExpr("gram AS chunk", "size"), allowMissingColumns=True
    )
    passages = combined.groupBy("chunk").agg(
        F.expr("xxhash64(min(ticket), max(ticket)) AS passage"),
        F.min_by("at", "ticket").alias("anchor"),
        F.max("size").alias("longest"),
    )
    passages = keep(passages.dropna(subset="longest"))
    grams = chunks.selectExpr(
        "gram", "node", "size", "true AS is_chunk", "times", "first", "last"
    )
    grams = grams.union(
        shared.selectExpr("gram", "node", "size", "false", "1L", "at", "at")
    )
    aligned = _join_grams_to_chunks(grams, passages).withColumns(
        {
            "gram": F.col("passage"),
            **{bound: F.expr(f"{bound} - anchor") for bound in ("first", "last")},
        }
    )
    postings = _build_postings(
        aligned.filter("size <= longest").repartition("node"), "is_chunk"
    )
    return postings.join(signatures.drop("size").hint("shuffle_hash"), "node")


def _suffix_columns(df: DataFrame, side: str) -> DataFrame:
    return df.toDF(
        *(name if name == "gram" else f"{name}_{side}" for name in df.columns)
    )


def _get_encoded_lines(wordings: DataFrame, nodes: DataFrame) -> DataFrame:
    selected = wordings.select("node", "codes").join(
        nodes.hint("shuffle_hash"), "node", "left_semi"
    )
    return selected.select("node", _encode_words(F.col("codes")).alias("spelling"))


def _within_edit_distance(min_similarity: float) -> Column:
    max_length = F.greatest(F.length("spelling_a"), F.length("spelling_b"))
    max_edits = _max_edit_distance(max_length, min_similarity)
    return (
        F.call_function(
            "levenshtein", F.col("spelling_a"), F.col("spelling_b"), max_edits
        )
        >= 0
    )


def _confirm(
    pairs: DataFrame, wordings: DataFrame, similarity: float, keep: Store
) -> DataFrame:
    """Verify candidate pairs `(node_a, node_b)` by edit distance; return matches as edges `(a, b)`.

    Higher distance thresholds are slower to check, so a quarter of the threshold is tried first.
    """
    pairs, num_pairs = checkpoint_and_count(
        pairs.select("node_a", "node_b"), "line-pairs"
    )
    if not num_pairs:
        return pairs.toDF("a", "b")
    nodes = pairs.selectExpr("explode(array(node_a, node_b)) AS node").distinct()
    encoded_lines = keep(_get_encoded_lines(wordings, nodes))
    pairs = pairs.repartition(
        get_shuffle_partitions(pairs.sparkSession), "node_a", "node_b"
    )
    for side in "ab":
        pairs = skew_safe_join(
            pairs, _suffix_columns(encoded_lines, side), [f"node_{side}"]
        )
    is_similar = _within_edit_distance(
        1 - (1 - similarity) / 4
    ) | _within_edit_distance(similarity)
    return pairs.filter(is_similar).selectExpr("node_a AS a", "node_b AS b")


def _with_component(nodes: DataFrame, components: DataFrame) -> DataFrame:
    labelled = skew_safe_join(
        nodes, components.select("node", "component"), ["node"], "left"
    )
    return labelled.withColumn("component", F.coalesce("component", "node"))


def _remaining_edit_budget(min_similarity: float) -> Column:
    """Return a pair's maximum edit distance minus the difference between its line sizes."""
    max_edits = _max_edit_distance(F.greatest("size_a", "size_b"), min_similarity)
    return max_edits - F.expr("abs(size_a - size_b)")


def _signatures_compatible(min_similarity: float) -> Column:
    """Check whether two signatures allow a match. Each word missing from the other costs an edit."""

    def min_substitutions(side: str, other_side: str) -> Column:
        missing_count = " + ".join(
            f"bit_count({part}_{side} & ~{part}_{other_side})"
            for part in _VOCABULARY_COLUMNS
        )
        return F.expr(f"{missing_count} - greatest(size_{side} - size_{other_side}, 0)")

    missing_mask = " & ".join(f"~{part}_b" for part in _VOCABULARY_COLUMNS)
    repeat_edits = F.expr(
        f"bit_count(refrain_a & {missing_mask}) * repeats_a - greatest(size_a - size_b, 0)"
    )
    min_edits = F.greatest(
        min_substitutions("a", "b"), min_substitutions("b", "a"), repeat_edits
    )
    return min_edits <= _remaining_edit_budget(min_similarity)


def _leaders(holders: DataFrame) -> DataFrame:
    """Select two leader lines for each large bucket of similarly sized lines that share a gram.

    One is chosen by hash as a typical member. The other is the shortest, because lines that each
    add their own words to a shared passage are closest to the line that adds the fewest.
    """
    node_hash = F.shiftrightunsigned(F.xxhash64("node"), 32)
    leader_structs = (
        F.struct(*(F.min_by(name, sort_key).alias(name) for name in _SIGNATURE_COLUMNS))
        for sort_key in (
            node_hash,
            F.shiftleft(F.col("size").cast("long"), 32) + node_hash,
        )
    )
    buckets = holders.groupBy("gram", F.floor(F.log(_SIZE_STEP, "size"))).agg(
        F.array(*leader_structs).alias("picks"), F.count("*").alias("members")
    )
    return buckets.filter(F.col("members") > _LARGE_BUCKET_SIZE).select(
        "gram", F.inline("picks")
    )


def _pair_with_leaders(
    holders: DataFrame, leaders: DataFrame, min_similarity: float
) -> DataFrame:
    """Pair each line with the leaders of its grams that have a compatible signature."""
    pairs = skew_safe_join(
        _suffix_columns(holders, "a"), _suffix_columns(leaders, "b"), ["gram"]
    )
    candidates = pairs.filter("node_a != node_b").filter(
        _signatures_compatible(min_similarity)
    )
    return candidates.select("node_a", "node_b").distinct()


def _find_cross_component_postings(postings: DataFrame, keep: Store) -> DataFrame:
    """Return the postings of grams that span several components, with a line count in `holders`.

    `settled` flags the postings of the component in which the gram is most frequent. It is null
    unless that component has more than `_LARGE_BUCKET_SIZE` lines with the gram.
    """
    counts = postings.groupBy("gram", "component").agg(
        F.expr("count_if(NOT is_chunk) AS held")
    )
    gram_stats = counts.groupBy("gram").agg(
        F.count("*").alias("components"),
        F.sum("held").alias("holders"),
        F.expr(
            f"if(max(held) > {_LARGE_BUCKET_SIZE}, max_by(component, held), NULL) AS largest"
        ),
    )
    cross_component_grams = keep(gram_stats.filter("components > 1").drop("components"))
    joined = skew_safe_join(postings, cross_component_grams, ["gram"])
    return joined.withColumn("settled", F.expr("component = largest")).drop("largest")


def _with_encoded_line(
    postings: DataFrame, wordings: DataFrame, width: int, keep: Store
) -> DataFrame:
    """Add `spelling` where a large bucket's passage covers too much of a line for signature filtering."""
    is_long = (
        F.expr(f"if(is_chunk, {width}, 1) * times") >= F.col("size") * _PASSAGE_FRACTION
    )
    needs_encoding = is_long & F.expr(f"times > 1 AND holders > {_LARGE_BUCKET_SIZE}")
    to_encode = postings.filter(needs_encoding)
    encoded_lines = _get_encoded_lines(
        wordings, keep(to_encode.select("node").distinct())
    )
    encoded_postings = keep(skew_safe_join(to_encode, encoded_lines, ["node"]))
    return encoded_postings.unionByName(
        postings.filter(~needs_encoding), allowMissingColumns=True
    )


def _find_unresolved_pairs(
    postings: DataFrame, min_similarity: float, sample_one_in: int = 1
) -> DataFrame:
    """Return candidate pairs whose lines are still in different components.

    Two `settled` postings are never paired. Every intact chunk of the longer line, `a`, appears in
    `b` at an offset within the edit budget. To sample one in `sample_one_in` pairs, each line is
    hashed to a sample bucket for each side, and that bucket is included in the join key.
    """
    is_ordered = F.expr("size_a > size_b OR size_a = size_b AND node_a < node_b")
    shift_cost = F.expr(
        "2 * greatest(first_b - last_a, first_a - last_b - (size_a - size_b), 0)"
    )
    within_budget = is_ordered & (shift_cost <= _remaining_edit_budget(min_similarity))
    is_candidate = (
        within_budget
        & _signatures_compatible(min_similarity)
        & F.expr("component_a != component_b")
    )
    is_candidate &= F.coalesce(_within_edit_distance(min_similarity), F.lit(True))
    partner_flags = F.expr("explode(if(NOT settled, array(false, true), array(false)))")

    base_offset = F.expr(_first_chunk_offset(_gram_width(min_similarity)))
    postings = postings.withColumns(
        {bound: F.col(bound) + base_offset for bound in ("first", "last")}
    )
    chunks = (
        postings.filter("is_chunk")
        .withColumn("partners", partner_flags)
        .drop("holders")
    )
    grams = postings.filter("NOT is_chunk").fillna(False, "settled").drop("holders")
    bucket_a, bucket_b = (
        F.pmod(F.xxhash64("node", F.lit(side)), sample_one_in) for side in "ab"
    )
    left = _suffix_columns(
        chunks.withColumn("gram", F.xxhash64("gram", "partners", bucket_a)), "a"
    )
    right = _suffix_columns(
        grams.withColumn("gram", F.xxhash64("gram", "settled", bucket_b)), "b"
    )
    pairs = tiled_join(left, right, ["gram"], is_candidate).groupBy(
        "node_a", "node_b", "size_a"
    )
    counts = pairs.agg(F.expr("sum(least(times_a, times_b)) AS shared"))
    return counts.filter(
        F.col("shared") >= _min_chunk_matches(F.col("size_a"), min_similarity)
    )


def _compute_components(edges: DataFrame, keep: Store) -> DataFrame:
    return keep(connected_components(edges).select("node", "component"))


def _cluster_large_buckets(
    postings: DataFrame, wordings: DataFrame, min_similarity: float, keep: Store
) -> tuple[DataFrame, DataFrame]:
    """Cluster most variants of common lines with few edges; return `(components, unresolved postings)`.

    Leader comparisons miss variants that are similar to each other but not to a leader. These are
    connected using progressively larger samples of each bucket's pairs. Sampling one in `k` pairs
    leaves at most about `k` cross-component edges per line (Karger, Klein and Tarjan, 1995), and
    the next sample includes few of them.
    """
    gram_postings = postings.filter("NOT is_chunk")
    pairs = _pair_with_leaders(
        gram_postings, keep(_leaders(gram_postings)), min_similarity
    )
    components = _compute_components(
        _confirm(pairs, wordings, min_similarity, keep), keep
    )
    unresolved = keep(
        _find_cross_component_postings(_with_component(postings, components), keep)
    )
    max_bucket_size = unresolved.agg(F.max("holders")).first()[0] or 0
    unresolved = _with_encoded_line(
        unresolved, wordings, _gram_width(min_similarity), keep
    )

    for power in range(int(log(max(max_bucket_size / 4, 1), _SAMPLE_STEP)), 0, -1):
        sample_one_in = _SAMPLE_STEP**power
        pairs = _find_unresolved_pairs(
            unresolved.filter(F.col("holders") > sample_one_in),
            min_similarity,
            sample_one_in,
        )
        edges = _confirm(pairs, wordings, min_similarity, keep)
        edges, num_edges = checkpoint_and_count(edges, "line-links")
        # When there are few edges, finding them again later is cheaper than merging them now.
        if num_edges * _SAMPLE_STEP > max_bucket_size * _LARGE_BUCKET_SIZE:
            components = _compute_components(edges.union(components), keep)
            postings = unresolved.drop("component", "holders", "settled")
            unresolved = keep(
                _find_cross_component_postings(
                    _with_component(postings, components), keep
                )
            )
    return components, unresolved


def _cluster_similar_lines(
    wordings: DataFrame, min_similarity: float, keep: Store
) -> DataFrame:
    """Return `(node, place, component)` for each distinct line that has a near-duplicate.

    A linear number of comparisons connects nearly all variants of a common line. Checking the
    remaining cross-component candidates then gives the same components as an all-pairs comparison.
    """
    with temporary_store(wordings.sparkSession, "grams") as store_grams:
        shared = _find_shared_grams(wordings, min_similarity, store_grams)
        rare_pairs = keep(_find_rare_chunk_pairs(shared, min_similarity))
        common_grams = shared.filter(_IS_COMMON)
        wordings = keep(
            _filter_candidate_lines(wordings, rare_pairs, common_grams, min_similarity)
        )
        signatures = store_grams(_build_signatures(wordings))
        chunks = store_grams(
            _select_probe_chunks(common_grams, signatures, min_similarity)
        )
        postings = keep(_passages(common_grams, chunks, signatures, store_grams))
    components, unresolved = _cluster_large_buckets(
        postings, wordings, min_similarity, keep
    )
    pairs = (
        _find_unresolved_pairs(unresolved, min_similarity)
        .select(rare_pairs.columns)
        .union(rare_pairs)
        .distinct()
    )
    edges, num_edges = checkpoint_and_count(
        _confirm(pairs, wordings, min_similarity, keep), "line-links"
    )
    if num_edges:
        components = connected_components(edges.union(components)).select(
            components.columns
        )
    return skew_safe_join(wordings.select("node", "place"), components, ["node"])


def find_duplicate_lines(docs: DataFrame, min_similarity: float = 0.8) -> DataFrame:
    """Return `(document, line)` for each line that `deduplicate_lines` removes. `line` is 0-based."""
    if not 1e-6 < min_similarity <= 1:
        raise ValueError(
            f"min_similarity must be above 0 and at most 1, not {min_similarity}"
        )
    spark = docs.sparkSession
    with prompt_shuffle_cleanup(spark), temporary_store(spark, "wordings") as keep:
        with temporary_store(spark, "lines") as store_lines:
            lines = store_lines(_explode_lines(docs))
            exact_duplicates = store(_find_exact_duplicates(lines), "copied-lines")
            distinct_lines = keep(
                _get_distinct_lines(lines, exact_duplicates, min_similarity)
            )
        clustered = store(
            _cluster_similar_lines(distinct_lines, min_similarity, keep),
            "line-variants",
        )
    first_occurrences = clustered.groupBy("component").agg(
        F.min("place").alias("first")
    )
    near_duplicates = skew_safe_join(
        clustered, first_occurrences, ["component"]
    ).filter("place != first")
    return exact_duplicates.select("place.*").union(near_duplicates.select("place.*"))


def deduplicate_lines(docs: DataFrame, min_similarity: float = 0.8) -> DataFrame:
    """Remove duplicate lines from `(doc_id, text)`, and add `n_lines` and `n_removed`.

    Lines are split on `\\n` and tokenised into lower-cased runs of letters and digits. Two lines are
    linked if `1 - edits / words` is at least `min_similarity`, where `words` is the longer line's
    word count. The first occurrence in each connected component is kept, ordered by `doc_id`
    (nulls last) and then by line number.

    All rows and other columns are preserved. Lines without words are always kept, and null text
    stays null with a line count of zero. Rows with the same id and text count as one document and
    get the same result; different texts with the same id are ordered by hash. Empty input returns
    an empty DataFrame.
    """
    key_column = unique_column_name(docs, "document")
    removed_column = unique_column_name(docs, "gone")
    removals = find_duplicate_lines(docs, min_similarity)
    removals = removals.groupBy(F.col("document").alias(key_column)).agg(
        F.collect_set("line").alias(removed_column)
    )
    keyed = docs.withColumn(key_column, document_key())
    joined = skew_safe_join(keyed, removals.hint("shuffle_hash"), [key_column], "left")

    def rebuild_text(lines: Column) -> Column:
        retained_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), removed_column
        )
        return F.array_join(
            F.transform(retained_indices, lambda index: lines[index]), "\n"
        )

    newline_count = F.octet_length("text") - F.octet_length(
        F.replace("text", F.lit("\n"))
    )
    output_columns = {
        "text": F.when(F.isnull(removed_column), F.col("text")).otherwise(
            let(F.split("text", "\n"), rebuild_text)
        ),
        "n_lines": F.coalesce(newline_count + 1, F.lit(0)),
        "n_removed": F.coalesce(F.array_size(removed_column), F.lit(0)),
    }
    return joined.withColumns(output_columns).drop(key_column, removed_column)
