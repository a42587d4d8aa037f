"""Tests for fuzzy line deduplication against hand-computed cases and a brute-force reference."""

import random

import pytest
import regex
import xxhash
from pyspark.sql import functions as F

from airtally.llm import lines as dedup
from airtally.llm.lines import deduplicate_lines, with_simhash
from airtally.sources import files
from airtally.workspace import get_checkpoint_dir
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_key,
    documents,
    edit_distance,
    create_documents_df,
    get_physical_plan,
    prose,
    brute_force_components,
    with_extra_columns,
)


def reference_simhash(words) -> int:
    hashes = {xxhash.xxh64_intdigest(word.encode(), 42) for word in words}
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def tokenize_line(line: str) -> tuple[str, ...]:
    return tuple(regex.findall(r"[\p{L}\p{M}\p{N}]+", line.lower()))


def reference_dedup(
    texts: list[str | None], words_per_edit: int = 5
) -> list[str | None]:
    tokenized_lines = {
        tokenize_line(line) for text in texts for line in (text or "").split("\n")
    }

    def is_similar(left, right) -> bool:
        return words_per_edit * edit_distance(left, right) <= max(len(left), len(right))

    components = brute_force_components(list(tokenized_lines), is_similar)
    seen = set()

    def should_keep(line: str) -> bool:
        is_first = components[tokenize_line(line)] not in seen
        seen.add(components[tokenize_line(line)])
        return is_first or not tokenize_line(line)

    return [text and "\n".join(filter(should_keep, text.split("\n"))) for text in texts]


def test_native_simhash_matches_reference_for_any_word_count(spark):
    sizes = (0, 1, 2, 15, 16, 30, 254, 255, 256, 700, 70_000)
    rows = [(size, [f"w{i}" for i in range(size)] * 2) for size in sizes]
    result = with_simhash(
        spark.createDataFrame(rows + rows[:5], "size int, words array<string>")
    )
    assert {(size, value % 2**64) for size, value in result.collect()} == {
        (size, reference_simhash(words)) for size, words in rows if words
    }


def test_line_deduplication_matches_brute_force(spark):
    rng, lines = random.Random(4), []
    for seed in range(4):
        words = prose(seed, 60).split()
        for _ in range(25):
            words[rng.randrange(60)] = "".join(rng.choices("editxyz1", k=4))
            lines.append(" ".join(words))
            # Reorder the same words: rotated lines stay similar, reversed lines do not.
            lines.append(
                " ".join(words[::-1] if rng.random() < 0.5 else words[1:] + words[:1])
            )
    rng.shuffle(lines)
    texts = [
        *EDGE_CASE_TEXTS,
        *("\n".join(lines[i : i + 5]) for i in range(0, 200, 4)),
        *EDGE_CASE_TEXTS,
    ]
    result = deduplicate_lines(create_documents_df(spark, texts))
    assert not regex.search("Python|Arrow|Pandas", get_physical_plan(result))
    actual = collect_by_key(result)
    expected = reference_dedup(texts)
    assert [actual[doc_id].text for doc_id in range(len(texts))] == expected
    # Each of the four base lines keeps one forward and one reversed variant.
    assert sum(line in "\n".join(filter(None, expected)) for line in set(lines)) == 8


@pytest.mark.parametrize("words_per_edit", [5, 2])
def test_finds_all_variants_within_edit_distance_threshold(spark, words_per_edit):
    # Synthetic, deliberately corrupted lines. Evenly spaced edits are the hardest to match.
    rng, lines = random.Random(7), []
    for seed, size in enumerate((2, 4, 5, 6, 9, 10, 15, 24, 40) * 6):
        words = prose(seed, size).split()
        lines.append(" ".join(words))
        num_edits = size // words_per_edit + seed // 27
        num_removed, num_added = ((1, 1), (1, 0), (0, 1))[seed // 9 % 3]
        for pos in reversed(
            [(2 * i + 1) * size // (2 * num_edits) for i in range(num_edits)]
        ):
            words[pos : pos + num_removed] = [f"anewlongword{seed}x{pos}"] * num_added
        lines.append(" ".join(words))
    lines += [" ".join(rng.choices("ab", k=rng.randint(4, 16))) for _ in range(80)]
    rng.shuffle(lines)
    actual = collect_by_key(
        deduplicate_lines(
            create_documents_df(spark, lines), min_similarity=1 - 1 / words_per_edit
        )
    )
    assert [actual[i].text for i in range(len(lines))] == reference_dedup(
        lines, words_per_edit
    )


def test_deduplicates_template_variants_at_scale_and_keeps_numeric_lines(spark):
    docs = spark.range(100_000).selectExpr(
        "id AS doc_id",
        "format_string('You are visitor %d to this site\\n%d %d %d', id, id, id + 1, id + 2) text",
    )
    grouped = deduplicate_lines(docs).groupBy(
        "n_removed", F.col("text").contains("visitor")
    )
    assert sorted(grouped.count().collect()) == [(0, True, 1), (1, False, 99_999)]


def test_handles_null_ids_duplicate_rows_and_column_name_collisions(spark):
    long_line = prose(9, 30_000)
    rows = [
        (None, "Sign up today!\nnameless"),
        (2, "sign UP, today\n\n---\nown line\nOwn line."),
        (2, "sign UP, today\n\n---\nown line\nOwn line."),
        (3, "own line"),
        (4, None),
        (5, long_line),
        (6, f"{long_line.upper()}\n" + "again\n" * 20_000),
    ]
    docs = with_extra_columns(
        documents(spark, rows), "document", "gone", "line", "N_REMOVED"
    )
    actual = deduplicate_lines(docs).collect()
    assert {(row.document, row.gone, row.line, row["odd.name"]) for row in actual} == {
        ("document", "gone", "line", "odd.name")
    }
    assert sorted((r.doc_id or 0, r.text, r.n_lines, r.n_removed) for r in actual) == [
        (0, "nameless", 2, 1),
        (2, "sign UP, today\n\n---\nown line", 5, 1),
        (2, "sign UP, today\n\n---\nown line", 5, 1),
        (3, "", 1, 1),
        (4, None, 0, 0),
        (5, long_line, 1, 0),
        (6, "again\n", 20_002, 20_000),
    ]


def test_empty_input_returns_no_rows(spark):
    assert deduplicate_lines(documents(spark, [])).count() == 0


def test_cleans_up_intermediate_line_checkpoints(spark):
    pattern = f"{get_checkpoint_dir(spark)}/{{lines,wordings}}-*"
    before = files.matching(spark, pattern)
    result = deduplicate_lines(create_documents_df(spark, [prose(1, 20)] * 2))
    assert files.matching(spark, pattern) == before
    assert collect_by_key(result)[1].n_removed == 1


def test_signature_filter_prunes_pairs_sharing_only_a_phrase(spark):
    unique_suffixes = (
        " ".join(f"w{line}x{i}" for i in range(12)) for line in range(40)
    )
    texts = [f"as a matter of plain fact {suffix}" for suffix in unique_suffixes]
    signatures = dedup._build_signatures(
        dedup._explode_lines(create_documents_df(spark, [*texts, f"{texts[0]} too"]))
    )
    pairs = dedup._suffix_columns(signatures, "a").crossJoin(
        dedup._suffix_columns(signatures, "b")
    )
    assert (
        pairs.where("node_a < node_b").where(dedup._signatures_compatible(0.8)).count()
        == 1
    )


def test_shared_passage_yields_few_candidate_pairs_per_line(spark, monkeypatch):
    passage = " ".join(f"shared{i}" for i in range(60))
    prefix_lengths = [
        1 + line % 12 if line < 150 else 16 + line % 50 for line in range(900)
    ]
    texts = [
        " ".join((*(f"w{line}x{i}" for i in range(prefix_length)), passage))
        for line, prefix_length in enumerate(prefix_lengths)
    ]
    pair_counts, original_confirm = [], dedup._confirm

    def confirm_spy(pairs, *args):
        pair_counts.append(pairs.count())
        return original_confirm(pairs, *args)

    monkeypatch.setattr(dedup, "_confirm", confirm_spy)
    actual = collect_by_key(deduplicate_lines(create_documents_df(spark, texts)))
    assert [line for line in range(900) if actual[line].n_removed] == list(
        range(1, 150)
    )
    assert sum(pair_counts) < 3 * 900


def test_common_phrase_is_not_probed_when_line_has_enough_other_chunks(spark):
    unique_suffixes = (
        " ".join(f"w{line}x{i}" for i in range(36)) for line in range(30)
    )
    texts = [f"as a matter of {suffix}" for suffix in unique_suffixes]
    lines = dedup._explode_lines(
        create_documents_df(spark, [*texts, f"{texts[0]}s"])
    ).localCheckpoint()
    shared = dedup._find_shared_grams(lines, 0.8, lambda grams: grams)
    probe_chunks = dedup._select_probe_chunks(
        shared, dedup._build_signatures(lines), 0.8
    )
    assert [count for _, count in probe_chunks.groupBy("gram").count().collect()] == [
        2
    ] * 8


def spy_on_row_counts(monkeypatch, func_name: str) -> list[int]:
    """Spy on a dedup function; return a list that records its first argument's row count per call."""
    counts, original = [], getattr(dedup, func_name)

    def spy(df, *args):
        counts.append(df.count())
        return original(df, *args)

    monkeypatch.setattr(dedup, func_name, spy)
    return counts


def test_variants_without_a_leader_avoid_all_pairs_comparison(spark, monkeypatch):
    passage = " ".join(f"shared{i}" for i in range(19))
    original_leaders = dedup._leaders
    texts = [f"{passage} w{line}" for line in range(600)]
    monkeypatch.setattr(dedup, "_leaders", lambda df: original_leaders(df).limit(0))
    pair_counts = spy_on_row_counts(monkeypatch, "_confirm")
    actual = collect_by_key(deduplicate_lines(create_documents_df(spark, texts)))
    assert [line for line in range(600) if not actual[line].n_removed] == [0]
    assert sum(pair_counts) < 16 * 600


def test_lines_with_a_single_variant_skip_skew_handling(spark, monkeypatch):
    unique_prefixes = [
        " ".join(f"w{line}x{i}" for i in range(39)) for line in range(20)
    ]
    texts = [
        f"{prefix} {suffix}"
        for suffix in ("one", "other")
        for prefix in unique_prefixes
    ]
    gram_counts = spy_on_row_counts(monkeypatch, "_passages")
    actual = collect_by_key(deduplicate_lines(create_documents_df(spark, texts)))
    assert [actual[line].n_removed for line in range(40)] == [0] * 20 + [1] * 20
    assert gram_counts == [0]


def test_finds_variant_regardless_of_how_many_unedited_chunks_are_common(spark):
    # Synthetic, deliberately corrupted lines: 40 edits leave 10 of 50 chunks intact.
    originals, variants, quotes = [], [], []
    for num_common in range(11):
        words = [f"w{num_common}x{i}" for i in range(200)]
        originals.append(" ".join(words))
        for quote in range(3):
            unique_words = [f"q{num_common}x{quote}x{i}" for i in range(40)]
            quotes.append(" ".join(words[: 4 * num_common] + unique_words))
        words[41::4] = [f"e{num_common}x{i}" for i in range(40)]
        variants.append(" ".join(words))
    actual = collect_by_key(
        deduplicate_lines(create_documents_df(spark, [*originals, *variants, *quotes]))
    )
    assert sorted(line for line, row in actual.items() if row.n_removed) == list(
        range(11, 22)
    )


def test_line_normalisation_matches_reference_for_any_separators(spark):
    rng = random.Random(2)
    # Synthetic strings of random characters.
    texts = [
        "".join(rng.choices("aZ9éΣ中𐐀\u0301   \t\r,_😀", k=12)) for _ in range(2_000)
    ]
    texts += filter(None, EDGE_CASE_TEXTS)
    actual = collect_by_key(
        create_documents_df(spark, texts).withColumn(
            "words", dedup._normalise_line(F.col("text"))
        )
    )
    assert [actual[i].words for i in range(len(texts))] == [
        " ".join(tokenize_line(t)) for t in texts
    ]


def test_chunks_and_other_grams_are_each_shuffled_once(spark):
    lines = dedup._explode_lines(
        create_documents_df(spark, [prose(1, 40), prose(1, 41)])
    ).localCheckpoint()
    shuffle_counts = set()

    def count_shuffles(grams):
        grams.collect()
        plan = get_physical_plan(grams).partition("Initial Plan")[0]
        shuffle_counts.add(
            plan.count("ShuffleQueryStage") - plan.count("ReusedExchange")
        )
        return grams

    assert dedup._find_shared_grams(lines, 0.8, count_shuffles).count() > 0
    assert shuffle_counts == {2}


def test_gram_shared_by_all_lines_is_found_without_partition_skew(spark):
    docs = spark.range(0, 8_000, 1, 4).selectExpr(
        "id doc_id", "'thank you for coming ' || id text"
    )
    shared = dedup._find_shared_grams(
        dedup._explode_lines(docs).localCheckpoint(), 0.8, lambda df: df
    )
    partition_counts = (
        shared.where(dedup._IS_COMMON).groupBy("gram", F.spark_partition_id()).count()
    )
    assert [row["count"] for row in partition_counts.collect()] == [2_000] * 2 * 4
    assert [
        row.doc_id for row in deduplicate_lines(docs).where("n_removed = 0").collect()
    ] == [0]


def test_signature_filter_prunes_pairs_repeating_different_words(spark):
    vocabularies = [["spam", *(f"w{line}x{i}" for i in range(5))] for line in range(20)]
    texts = [" ".join(words * 50) for words in vocabularies[:10]]
    texts += [" ".join(sorted(words * 50)) for words in vocabularies[10:]]
    signatures = dedup._build_signatures(
        dedup._explode_lines(create_documents_df(spark, [*texts, f"{texts[0]} too"]))
    )
    pairs = dedup._suffix_columns(signatures, "a").crossJoin(
        dedup._suffix_columns(signatures, "b")
    )
    assert (
        pairs.where("node_a < node_b").where(dedup._signatures_compatible(0.8)).count()
        == 1
    )


def test_signature_filter_keeps_similar_pairs_with_repeated_words(spark):
    # Synthetic, deliberately repetitive lines. Many pairs are exactly at the edit distance limit.
    texts = [
        " ".join(["la"] * prefix_length + [word] * suffix_length)
        for prefix_length in (15, 16, 20, 32, 40)
        for suffix_length in (0, 3, 4, 5, 8, 10, 11)
        for word in ("di", "da")
    ]
    lines = dedup._explode_lines(create_documents_df(spark, texts)).localCheckpoint()
    signatures = dedup._build_signatures(lines).join(
        lines.select("node", "place.document.doc_id"), "node"
    )
    pairs = dedup._suffix_columns(signatures, "a").crossJoin(
        dedup._suffix_columns(signatures, "b")
    )
    pruned = (
        pairs.where(~dedup._signatures_compatible(0.8))
        .select("doc_id_a", "doc_id_b")
        .collect()
    )
    assert pruned
    for left, right in ((texts[a].split(), texts[b].split()) for a, b in pruned):
        assert 5 * edit_distance(left, right) > max(len(left), len(right))
