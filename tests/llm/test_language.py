"""Tests for language identification on synthetic sentences and URLs."""

import pytest

from airtally.llm.language import (
    fit_trigram_model,
    identify_languages,
    extract_language_signals,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_key, with_extra_columns

TRAINING = {
    "en": "The weather was cold and the children stayed in the house with their mother all day.",
    "de": "Das Wetter war kalt und die Kinder blieben den ganzen Tag mit ihrer Mutter im Haus.",
    "fr": "Le temps était froid et les enfants sont restés toute la journée avec leur mère.",
}
HELD_OUT = {
    "en": "Their brother played with the other child.",
    "de": "Die Mutter und der Bruder bleiben im Garten.",
    "fr": "Leur frère est resté avec les parents.",
}
LANGUAGE_SIGNALS_SCHEMA = "name string, text string, declared string, host string"


@pytest.fixture(scope="module")
def model(spark):
    rows = [*TRAINING.items(), (None, "ignored"), (" ", "ignored"), (" EN", None)]
    return fit_trigram_model(spark.createDataFrame(rows, "lang string, text string"))


def make_crawl_rows(lang: str, host: str, declared: str | None = None) -> list[tuple]:
    return [(f"{host}/{n}", TRAINING[lang], declared, host) for n in range(30)]


def test_falls_back_to_weaker_signals_when_stronger_ones_are_missing(spark, model):
    rows = [
        *make_crawl_rows("en", "a.example.com"),
        *make_crawl_rows("en", "b.sample.com"),
        *make_crawl_rows("fr", "paris.example.com"),
        *make_crawl_rows("de", "www.beispiel.org"),
        *((lang, text, None, None) for lang, text in HELD_OUT.items()),
        ("text over all", TRAINING["de"] * 20_000, "fr", "paris.example.com"),
        ("declared", "", "FR-ca", None),
        ("host", None, None, "PARIS.example.com."),
        ("domain", "123", "tlh", "neu.beispiel.org"),
        ("suffix", "", None, "inconnu.fr"),
        ("nothing", None, None, None),
    ]
    actual = collect_by_key(
        identify_languages(spark.createDataFrame(rows, LANGUAGE_SIGNALS_SCHEMA), model),
        "name",
    )
    expected = {"text over all": "de", "declared": "fr", "host": "fr", "domain": "de"}
    expected |= {"suffix": "fr", "nothing": "en", "en": "en", "de": "de", "fr": "fr"}
    assert {name: actual[name].language for name in expected} == expected
    assert (actual["host"].text_language, actual["de"].text_language) == ("und", "de")
    # The prior: 61 of 124 texts are English, with add-one smoothing over three languages.
    assert actual["nothing"].confidence == pytest.approx(62 / 127, abs=0.005)


def test_template_default_language_declaration_gets_low_confidence(spark, model):
    def get_confidence(german_pages_declared: str) -> float:
        rows = make_crawl_rows("en", "a.example.com", "en") + make_crawl_rows(
            "de", "b.test.org", german_pages_declared
        )
        signals = spark.createDataFrame(
            [*rows, ("probe", "", "en", None)], LANGUAGE_SIGNALS_SCHEMA
        )
        return collect_by_key(identify_languages(signals, model), "name")[
            "probe"
        ].confidence

    assert get_confidence("en") < 0.6 and get_confidence("de") > 0.95


def test_extracts_signals_from_html_and_url(spark):
    rows = [
        (
            "https://me@WWW.Example.de:80/x",
            "<HTML dir=ltr Lang='de-AT'><style>p{}</style>a&amp;b",
        ),
        (
            "example.fr/x",
            '<meta http-equiv="Content-Language" content="fr"><nav>x</nav><p>c<!-- d',
        ),
        (None, None),
    ]
    actual = extract_language_signals(
        spark.createDataFrame(rows, "url string, html string")
    ).collect()
    assert [(row.host, row.declared, (row.text or "").split()) for row in actual] == [
        ("WWW.Example.de", "de", ["a", "b"]),
        ("example.fr", "fr", ["c"]),
        (None, None, []),
    ]


def test_handles_edge_cases_ties_and_column_name_collisions(spark, model):
    rows = [(None, text, text, text) for text in EDGE_CASE_TEXTS * 2]
    extra_columns = "row", "vote", "suffix", "result", "LANGUAGE"
    result = identify_languages(
        with_extra_columns(
            spark.createDataFrame(rows, LANGUAGE_SIGNALS_SCHEMA), *extra_columns
        ),
        model,
    )
    assert result.count() == len(rows)
    for row in result.collect():
        assert row.language in TRAINING and 0.33 < row.confidence <= 1
        assert (row.row, row.vote, row.suffix, row.result) == extra_columns[:4]
    tied = identify_languages(
        spark.createDataFrame([(None,) * 4], LANGUAGE_SIGNALS_SCHEMA), model
    ).first()
    assert (tied.language, tied.confidence) == ("de", pytest.approx(1 / 3))


def test_single_language_model_marks_numeric_text_undetermined(spark):
    english = spark.createDataFrame(
        [("en", TRAINING["en"])], "lang string, text string"
    )
    rows = [("prose", HELD_OUT["en"], None, None), ("figures", "12 34", None, None)]
    result = identify_languages(
        spark.createDataFrame(rows, LANGUAGE_SIGNALS_SCHEMA), fit_trigram_model(english)
    )
    actual = collect_by_key(result, "name")
    assert (actual["prose"].text_language, actual["figures"].text_language) == (
        "en",
        "und",
    )


def test_handles_empty_input_and_empty_training_set(spark, model):
    assert (
        identify_languages(
            spark.createDataFrame([], LANGUAGE_SIGNALS_SCHEMA), model
        ).count()
        == 0
    )
    untrained = fit_trigram_model(spark.createDataFrame([], "lang string, text string"))
    signals = spark.createDataFrame(
        make_crawl_rows("en", "example.com"), LANGUAGE_SIGNALS_SCHEMA
    )
    assert {
        row.language for row in identify_languages(signals, untrained).collect()
    } == {"und"}
