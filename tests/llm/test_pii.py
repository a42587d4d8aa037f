"""Tests for PII detection and redaction. All addresses and numbers are synthetic."""

import random
import re

import numpy as np
import pytest

from airtally.llm.pii import calibrate_threshold, detect_pii, fit_span_model, redact_pii
from airtally.llm.pii_examples import generate_annotated_examples
from airtally.workspace import store
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_key,
    documents,
    create_documents_df,
    get_physical_plan,
    prose,
    with_extra_columns,
)


def extract_digits(value: str) -> list[int]:
    return [int(char) for char in value if char in "0123456789"]


def is_card(value: str) -> bool:
    luhn_terms = (
        sum(divmod(digit << i % 2, 10))
        for i, digit in enumerate(extract_digits(value)[::-1])
    )
    return 12 <= len(extract_digits(value)) <= 19 and sum(luhn_terms) % 10 == 0


BASE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}

REDACTIONS = {
    "😀 Write to ann.lee@mail.example.com.": "😀 Write to [EMAIL].",
    "from 192.0.2.17, then 4111 1111 1111 1111 or +44 20 7946 0958!": (
        "from [IP], then [CARD] or [PHONE]!"
    ),
    "ann [at] example [dot] org knows": "[EMAIL] knows",
    "ask jörg@bücher.example first": "ask [EMAIL] first",
    "seen at 2001:db8::8a2e:370:7334 today": "seen at [IP] today",
    "ring (202) 555-0143 tonight": "ring [PHONE] tonight",
    "Phone: 2025550143": "Phone: [PHONE]",
    "paid with 4111.1111.1111.1111 twice": "paid with [CARD] twice",
    "so +1 (202) 555-0143 4111111111111111 and": "so [PHONE] [CARD] and",
    "so 4111111111111111 198.51.100.7 and": "so [CARD] [IP] and",
}
NON_PII_TEXTS = [
    "Order no. 2025550143 has shipped",
    "It ran from 2019-04-12 to 12.05.2021, at 12:30:45 each day.",
    "Pi is 3.14159265 and the town has 1.250.000 people.",
    "ISBN 978-3-16-148410-0, the war of 1914-1918",
    "We met at noon.Then it rained. Version 999.1.2.3 is out.",
    prose(1, 500),
]


@pytest.fixture(scope="module")
def model(spark):
    return fit_span_model(store(generate_annotated_examples(spark), "examples"))


def reference_base_spans(text: str) -> list[tuple[int, str, int]]:
    spans = [
        (match.start(), rule_index, kind, match.end())
        for rule_index, (kind, (pattern, is_valid)) in enumerate(BASE_RULES.items())
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return [(start, kind, end) for start, _, kind, end in sorted(spans)]


def test_base_spans_match_reference_regexes_on_random_fragments(spark, model):
    rng = random.Random(2)
    fragments = [*"..  --_@+()\né😀a", "a@b.c", "10.0.0.1", "256", "007", "+1 2025"]
    fragments.append("4111111111111111")
    texts = [
        "".join(rng.choices(fragments, k=30)) for _ in range(600)
    ] + EDGE_CASE_TEXTS
    actual = collect_by_key(detect_pii(create_documents_df(spark, texts), model))
    for doc_id, text in enumerate(texts):
        base_spans = [
            (span.start, span.kind, span.end)
            for span in actual[doc_id].spans
            if span.base
        ]
        assert base_spans == reference_base_spans(text or ""), text
    assert {
        span.kind for row in actual.values() for span in row.spans if span.base
    } == {*BASE_RULES}


def test_model_redacts_pii_missed_by_rules_and_preserves_non_pii(spark, model):
    texts = [*REDACTIONS, *NON_PII_TEXTS, *EDGE_CASE_TEXTS]
    actual = collect_by_key(redact_pii(create_documents_df(spark, texts), model))
    expected = [REDACTIONS.get(text, text) for text in texts]
    assert [actual[doc_id].text for doc_id in range(len(texts))] == expected


def test_holdout_examples_have_high_recall_and_few_false_positives(spark, model):
    holdout = store(
        generate_annotated_examples(spark, 9_000).subtract(
            generate_annotated_examples(spark)
        ),
        "fresh",
    )
    rows = detect_pii(holdout.withColumnRenamed("spans", "truth"), model).collect()
    true_positives = [bool(row.spans) for row in rows if row.truth]
    false_positives = [
        any(not span.base for span in row.spans) for row in rows if not row.truth
    ]
    assert np.mean(true_positives) > 0.97 and np.mean(false_positives) < 0.05


def test_handles_long_character_runs_and_many_spans(spark, model):
    texts = [
        "7" * 300_000,
        "a" * 300_000 + "@",
        "1 " * 150_000,
        "x@" + "ab." * 100_000 + "c",
    ]
    actual = collect_by_key(
        redact_pii(create_documents_df(spark, [*texts, "é a@b.cc " * 20_000]), model)
    )
    assert [actual[n].text for n in range(5)] == [
        *texts[:3],
        "[EMAIL]",
        "é [EMAIL] " * 20_000,
    ]


def test_handles_edge_cases_and_column_name_collisions_without_udf_or_shuffle(
    spark, model
):
    docs = with_extra_columns(
        documents(spark, [(None, "a@b.cc")] * 2), "spans", "row", "c"
    )
    result = redact_pii(store(docs, "docs"), model)
    assert not re.search("Python|Arrow|Pandas|Exchange", get_physical_plan(result))
    assert result.collect() == [(None, "[EMAIL]", "spans", "row", "c", "odd.name")] * 2
    assert [len(row.spans) for row in detect_pii(docs, model).collect()] == [1, 1]
    assert redact_pii(documents(spark, []), model).count() == 0


def test_applies_only_base_rules_without_training_examples(spark):
    model = fit_span_model(generate_annotated_examples(spark, 0))
    docs = create_documents_df(spark, ["a@b.cc or (202) 555-0143"])
    assert redact_pii(docs, model).first().text == "[EMAIL] or (202) 555-0143"


def test_higher_false_negative_cost_lowers_threshold():
    margins = np.array([1.0, 2, 3, 4, 5])
    labels = np.array([False, True, False, False, True])
    assert calibrate_threshold(margins, labels, miss_cost=5) == 1.5
    assert calibrate_threshold(margins, labels, miss_cost=1) == 4.5
