"""Language identification that combines a page's text, declared language and host.

    P(language | all) ∝ P(text | language) · P(declared | language) · P(language | host)

The text likelihood comes from byte trigrams. The other two factors are estimated from text-only
predictions (soft votes) over the corpus itself, so declarations are discounted in a crawl whose
templates all declare English. The host prior is smoothed by backing off to the domain, the TLD and
the whole corpus. The text dominates for long documents; metadata dominates for short or empty ones.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airtally.errors import InputError
from airtally.llm.batches import (
    map_slices,
    matrix_to_list_array,
    iter_slices,
    get_utf8_buffer,
)
from airtally.llm.frames import (
    let,
    null_to_empty,
    unique_column_name,
    with_struct_fields,
)
from airtally.operators.joins import skew_safe_join
from airtally.workspace import store

UNDETERMINED = "und"

# The country-code TLDs in which each language is dominant.
LANGUAGE_TLDS = {
    "da": "dk",
    "de": "at de",
    "en": "au ie nz uk us",
    "es": "ar cl es mx pe",
    "fi": "fi",
    "fr": "fr",
    "it": "it",
    "ja": "jp",
    "ko": "kr",
    "nl": "nl",
    "no": "no",
    "pl": "pl",
    "pt": "br pt",
    "ru": "ru",
    "sv": "se",
    "tr": "tr",
    "zh": "cn tw",
}

_HASH_BITS = 16
_MAX_LANGUAGES = 256
# Pseudo-count, in pages, that each level of the hierarchy gives to its parent's prior.
_SMOOTHING = 5.0
# Prior probabilities that the declared language and a TLD's dominant language are correct.
_DECLARED_TRUST, _SUFFIX_TRUST = 0.9, 0.7
_HOST_LEVELS = ("suffix", "domain", "host")


@dataclass(frozen=True)
class TrigramModel:
    """Log-probabilities of hashed trigrams, with one row per language."""

    languages: tuple[str, ...]
    log_chances: np.ndarray

    def votes(self, texts: pa.Array) -> np.ndarray:
        """Return each text's language likelihoods, summing to 1, or zeros if it has no trigrams.

        Trigrams overlap and words repeat, so scores are scaled by a temperature that grows with
        text length.
        """
        buckets, offsets = _hash_trigrams(texts)
        counts = np.diff(offsets)
        scores = np.zeros((len(texts), len(self.languages)))
        for lang_index, log_probs in enumerate(self.log_chances):
            scores[counts > 0, lang_index] = np.add.reduceat(
                log_probs[buckets], offsets[:-1][counts > 0]
            )
        temperature = 3 * np.sqrt(1 + counts / 50)[:, None]
        likelihoods = np.exp((scores - scores.max(axis=1, keepdims=True)) / temperature)
        return (
            likelihoods / likelihoods.sum(axis=1, keepdims=True) * (counts > 0)[:, None]
        )


def _hash_trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of lowercased byte trigrams centred on a letter, and per-text offsets."""
    data, offsets = get_utf8_buffer(pc.ascii_lower(texts))
    is_centre = np.append(
        (data >= 0x80) | (data >= ord("a")) & (data <= ord("z")), False
    )
    is_centre[offsets] = is_centre[offsets - 1] = False
    data_u32 = data.astype(np.uint32)
    hashes = (data_u32[:-2] << 16 | data_u32[1:-1] << 8 | data_u32[2:]) * np.uint32(
        0x9E3779B1
    )
    centres = np.flatnonzero(is_centre)
    buckets = (hashes[centres - 1] >> 32 - _HASH_BITS).astype(np.intp)
    return buckets, np.searchsorted(centres, offsets)


def fit_trigram_model(docs: DataFrame) -> TrigramModel:
    """Fit a trigram model on `(text, lang)` rows, ignoring those with a null or blank language.

    Each task emits one set of partial counts per language. At most 256 languages are allowed, which
    bounds the model size. With no labelled rows, the model contains only `und`.
    """
    labelled_df = docs.select(
        null_to_empty("text").alias("text"), F.lower(F.trim("lang")).alias("lang")
    )
    labelled_df = labelled_df.filter("lang != ''")
    lang_rows = (
        labelled_df.select("lang").distinct().limit(_MAX_LANGUAGES + 1).collect()
    )
    if len(lang_rows) > _MAX_LANGUAGES:
        raise InputError(f"lang has more than {_MAX_LANGUAGES} values")
    languages = tuple(sorted(row.lang for row in lang_rows)) or (UNDETERMINED,)
    shape = len(languages), 1 << _HASH_BITS

    def count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(shape, np.int64)
        for batch in batches:
            for lang in batch["lang"].unique():
                for texts in iter_slices(
                    batch["text"].filter(pc.equal(batch["lang"], lang)), 1 << 20
                ):
                    slice_counts = np.bincount(
                        _hash_trigrams(texts)[0], minlength=shape[1]
                    )
                    counts[languages.index(lang.as_py())] += slice_counts
        cells = np.flatnonzero(counts)
        yield pa.record_batch({"cell": cells, "times": counts.ravel()[cells]})

    partial_counts_df = labelled_df.mapInArrow(count_trigrams, "cell long, times long")
    totals = (
        partial_counts_df.groupBy("cell").agg(F.sum("times").alias("times")).toArrow()
    )
    counts = np.zeros(shape)
    counts.flat[totals["cell"].to_numpy()] = totals["times"].to_numpy()
    probs = 0.99 * counts / counts.sum(axis=1, keepdims=True).clip(1) + 0.01 / shape[1]
    return TrigramModel(languages, np.log(probs))


def extract_language_signals(pages: DataFrame) -> DataFrame:
    """Add the visible `text`, `declared` language and `host` columns to `(url, html)` rows."""
    boilerplate_pattern = (
        r"(?is)<!--.*?(?:-->|\z)|<(script|style|nav|aside|footer)\b.*?(?:</\1\s*>|\z)"
    )
    declared_pattern = (
        r"(?i)<(?:html\b[^<>]{0,500}?[\s:]lang|meta\b[^<>]{0,200}?content-language[^<>]{0,200}?"
        r"content)\s*=\s*[\"']?([a-z]{2,3})\b"
    )
    host_pattern = r"^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?([^/?#:\s]*)"
    signal_cols = {
        "text": F.regexp_replace(
            "html", rf"{boilerplate_pattern}|<[^<>]*+>|&#?\w++;", " "
        ),
        "declared": F.regexp_extract("html", declared_pattern, 1),
        "host": F.regexp_extract("url", host_pattern, 1),
    }
    return pages.withColumns(signal_cols)


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def _normalise_weights(weights: Column) -> Column:
    return let(
        weights,
        lambda arr: let(
            _array_sum(arr), lambda total: F.transform(arr, lambda w: w / total)
        ),
    )


def _elementwise_sum(array_col: str, length: int) -> Column:
    return F.array(*(F.sum(F.col(array_col)[i]) for i in range(length)))


def _lookup_vector(
    key_col: str, vectors: dict[str, np.ndarray], default: np.ndarray
) -> Column:
    def to_sql_array(values: np.ndarray) -> str:
        return f"array({', '.join(f'{value!r}D' for value in values.tolist())})"

    cases = (
        F.when(F.col(key_col) == key, F.expr(to_sql_array(vector)))
        for key, vector in vectors.items()
    )
    return F.coalesce(*cases, F.expr(to_sql_array(default)))


def _estimate_corpus_probabilities(
    scored_df: DataFrame, languages: Sequence[str]
) -> tuple[Column, Column]:
    """Return per-language arrays of each row's declaration likelihood and its TLD's base prior."""
    num_languages = len(languages)
    declared_lang = F.when(F.col("declared").isin(*languages), F.col("declared"))
    counts = dict(
        scored_df.groupBy(declared_lang)
        .agg(_elementwise_sum("vote", num_languages))
        .collect()
    )
    corpus_prior = np.sum([np.ones(num_languages), *counts.values()], axis=0)
    corpus_prior /= corpus_prior.sum()

    identity = np.eye(num_languages)
    confusion = _SMOOTHING * (
        _DECLARED_TRUST * identity + (1 - _DECLARED_TRUST) / num_languages
    )
    confusion += [
        counts.get(language, np.zeros(num_languages)) for language in languages
    ]
    likelihoods = dict(zip(languages, confusion / confusion.sum(axis=0)))
    tld_priors = {
        tld: _SUFFIX_TRUST * one_hot + (1 - _SUFFIX_TRUST) * corpus_prior
        for language, one_hot in zip(languages, identity)
        for tld in LANGUAGE_TLDS.get(language, "").split()
    }
    return _lookup_vector(
        "declared", likelihoods, np.ones(num_languages)
    ), _lookup_vector("suffix", tld_priors, corpus_prior)


def _aggregate_host_votes(scored_df: DataFrame, num_languages: int) -> DataFrame:
    """Return one row per host with its `suffix` and vote totals at suffix, domain and host level."""
    domain_pattern = r"[^.]{1,63}\.(?:(?:ac|co|com|gov|org)\.[a-z]{2}|[^.]{1,63})$"
    by_host = scored_df.filter("host != ''").groupBy("host")
    hosts_df = by_host.agg(_elementwise_sum("vote", num_languages).alias("host_votes"))
    level_cols = {
        "domain": F.regexp_substr("host", F.lit(domain_pattern)),
        "suffix": F.regexp_substr("host", F.lit(r"(?<=\.)[a-z-]+$")),
    }
    hosts_df = joined_df = store(hosts_df.withColumns(level_cols), "hosts")
    for level in level_cols:
        votes_df = hosts_df.groupBy(level).agg(
            _elementwise_sum("host_votes", num_languages).alias(f"{level}_votes")
        )
        joined_df = skew_safe_join(joined_df, votes_df, [level], "left")
    return joined_df


def identify_languages(signals: DataFrame, model: TrigramModel) -> DataFrame:
    """Replace the `text`, `declared` and `host` columns with language predictions.

    `language` is the most probable language, with ties broken alphabetically, and `confidence` is
    its probability. `text_language` is the text-only prediction, or `und` if there are no trigrams.
    Null or empty signals and declared languages unknown to the model are ignored; a row with no
    signals gets the corpus's most common language. A row's own vote is excluded from its host prior
    (leave-one-out), but duplicate rows each vote. Empty input gives empty output.
    """
    num_languages = len(model.languages)
    language_codes = F.lit(list(model.languages))
    vote = map_slices(
        null_to_empty("text"),
        lambda: lambda texts: matrix_to_list_array(model.votes(texts)),
        "array<double>",
        1 << 18,
    )
    result_col = unique_column_name(signals, "result")
    passthrough = F.struct("*", F.lit(0).alias(result_col)).dropFields(
        "text", "declared", "host"
    )
    scored_df = signals.select(
        passthrough.alias("row"),
        F.lower(F.regexp_extract("declared", "^[A-Za-z]*", 0)).alias("declared"),
        F.btrim(F.lower("host"), F.lit(". ")).alias("host"),
        vote.alias("vote"),
    )
    scored_df = store(scored_df, "language-votes")
    has_trigrams = F.array_max("vote") > 0
    text_likelihood = F.when(has_trigrams, F.col("vote")).otherwise(
        F.lit([1.0] * num_languages)
    )

    def update_prior(parent_prior: Column, votes_col: str) -> Column:
        other_votes = F.zip_with(
            F.coalesce(votes_col, "vote"), "vote", lambda total, own: total - own
        )
        return _normalise_weights(
            F.zip_with(
                other_votes, parent_prior, lambda n, p: F.abs(n) + _SMOOTHING * p
            )
        )

    def get_top_language(probs: Column) -> Column:
        return F.element_at(
            language_codes, F.array_position(probs, F.array_max(probs)).cast("int")
        )

    def build_prediction(posterior: Column) -> Column:
        text_language = F.when(has_trigrams, get_top_language(F.col("vote"))).otherwise(
            UNDETERMINED
        )
        return F.struct(
            get_top_language(posterior).alias("language"),
            F.array_max(posterior).alias("confidence"),
            text_language.alias("text_language"),
        )

    declared_likelihood, scores = _estimate_corpus_probabilities(
        scored_df, model.languages
    )
    for level in _HOST_LEVELS:
        scores = update_prior(scores, f"{level}_votes")
    for factor in (declared_likelihood, text_likelihood):
        scores = F.zip_with(scores, factor, lambda x, y: x * y)
    joined_df = skew_safe_join(
        scored_df, _aggregate_host_votes(scored_df, num_languages), ["host"], "left"
    )
    result_struct = F.col("row").withField(
        result_col, let(_normalise_weights(scores), build_prediction)
    )
    result_df = joined_df.select(result_struct.alias("row")).select("row.*")
    return with_struct_fields(result_df, F.col(result_col)).drop(result_col)
