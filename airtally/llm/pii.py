"""Detect and redact PII: e-mail addresses, IP addresses, card numbers and phone numbers.

Generators produce candidate spans, which may overlap. Matches of the strict base rules are always
kept. Other candidates are scored by boosted trees on format and context features, and kept if they
meet the calibrated threshold for their kind. The trees are compiled to SQL, so a corpus is
processed in one pass of built-in functions, with no Python UDFs and no shuffle.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airtally.llm.boosting import BoostedTrees, fit_trees
from airtally.llm.frames import hash_sample, let, null_to_empty, prefix_scan
from airtally.llm.pii_candidates import PII_KINDS, candidates, features
from airtally.llm.pii_examples import generate_annotated_examples
from airtally.workspace import store


@dataclass(frozen=True)
class SpanModel:
    """Boosted trees that score candidate spans, with a margin threshold for each of `PII_KINDS`."""

    trees: BoostedTrees
    thresholds: tuple[float, ...]


def calibrate_threshold(
    margins: np.ndarray, labels: np.ndarray, miss_cost: float
) -> float:
    """Return the lowest-cost threshold on held-out candidates, where a false positive costs 1.

    Ties go to the threshold closest to the optimum for perfectly calibrated probabilities.
    """
    bayes_threshold = -np.log(miss_cost)
    unique_margins = np.unique(margins)
    thresholds = np.concatenate(
        (
            [bayes_threshold],
            (unique_margins[:-1] + unique_margins[1:]) / 2,
            unique_margins[-1:] + 1,
        )
    )
    thresholds = thresholds[
        np.argsort(abs(thresholds - bayes_threshold), kind="stable")
    ]
    false_negatives = np.searchsorted(np.sort(margins[labels]), thresholds)
    false_positives = (~labels).sum() - np.searchsorted(
        np.sort(margins[~labels]), thresholds
    )
    return float(thresholds[np.argmin(miss_cost * false_negatives + false_positives)])


def fit_span_model(
    annotated: DataFrame, max_rows: int = 30_000, miss_cost: float = 2.0
) -> SpanModel:
    """Train a model on `(text, spans)`, where spans are structs of `kind`, `start` and `end`.

    At most `max_rows` candidates are collected and split by text: two thirds for training and the
    rest for threshold calibration. If there are no candidates, only the base rules select spans.
    """
    candidates_df = annotated.select(
        "text", "spans", F.explode(candidates(null_to_empty("text"))).alias("c")
    )
    is_annotated = (
        "exists(spans, s -> (s.kind, s.start, s.end) = (name, c.start, c.end))"
    )
    examples = candidates_df.filter("NOT c.base").withColumn(
        "name", _kind_name(F.col("c.kind"))
    )
    examples = examples.select(
        F.xxhash64("text").alias("text_hash"),
        "c.kind",
        F.coalesce(F.expr(is_annotated), F.lit(False)).alias("label"),
        features(F.col("c")).alias("features"),
    )
    sample = hash_sample(
        store(examples, "span-examples"), max_rows, *examples.columns
    ).collect()
    if not sample:
        return SpanModel(
            fit_trees(np.zeros((0, 1)), np.zeros(0), trees=1), (1.0,) * len(PII_KINDS)
        )
    text_hashes, kinds, labels, feature_matrix = map(np.array, zip(*sample))
    held_out = text_hashes % 3 == 0
    trees = fit_trees(
        feature_matrix[~held_out], labels[~held_out], trees=40, depth=5, rate=0.4
    )
    margins = trees.margins(feature_matrix)
    kind_masks = (held_out & (kinds == kind) for kind in range(len(PII_KINDS)))
    return SpanModel(
        trees,
        tuple(
            calibrate_threshold(margins[mask], labels[mask], miss_cost)
            for mask in kind_masks
        ),
    )


def _kind_name(kind_index: Column) -> Column:
    return F.lit(list(PII_KINDS))[kind_index]


def _running_max_end(spans: Column) -> Column:
    """Return the maximum end before each span, then the overall maximum. Spans must be sorted by start."""
    ends = F.transform(spans, lambda span: span["end"])
    return F.array_prepend(prefix_scan(ends, F.greatest), 0)


def _resolve_overlaps(selected_spans: Column) -> Column:
    """Drop model-predicted spans contained in another span, and sort the rest by start and kind."""

    def to_widest_first_key(span: Column) -> Column:
        tiebreakers = (-span["end"]).alias("width"), (~span["base"]).alias("learnt")
        return F.struct(
            span["start"].alias("start"),
            *tiebreakers,
            *(span[field].alias(field) for field in fields),
        )

    def drop_nested_spans(spans: Column) -> Column:
        return let(
            _running_max_end(spans),
            lambda max_ends: F.filter(
                spans, lambda span, i: span["base"] | (span["end"] > max_ends[i])
            ),
        )

    def to_output_order_key(span: Column) -> Column:
        return F.struct(*(span[field].alias(field) for field in ("start", *fields)))

    fields = ("kind", "end", "base")
    filtered_spans = let(
        F.sort_array(F.transform(selected_spans, to_widest_first_key)),
        drop_nested_spans,
    )
    sorted_spans = F.sort_array(F.transform(filtered_spans, to_output_order_key))
    return F.transform(
        sorted_spans, lambda span: span.withField("kind", _kind_name(span["kind"]))
    )


def detect_pii(docs: DataFrame, model: SpanModel | None = None) -> DataFrame:
    """Add a `spans` column listing the PII in `text` as `(start, kind, end, base)` structs.

    Offsets are zero-based code points, and ends are exclusive. Spans may overlap. They are sorted
    by start and then in `PII_KINDS` order, and `base` flags base rule matches. Null and empty texts
    have no spans. Rows are processed independently, so ids are ignored and empty input gives empty
    output. The default model is trained on `generate_annotated_examples`.
    """
    model = model or fit_span_model(
        store(generate_annotated_examples(docs.sparkSession), "span-texts")
    )

    def add_features(candidate: Column) -> Column:
        return candidate.withField("x", F.when(~candidate["base"], features(candidate)))

    thresholds_sql = ", ".join(f"{threshold!r}D" for threshold in model.thresholds)
    meets_threshold = (
        f"{model.trees.margin_sql('c.x')} >= array({thresholds_sql})[c.kind]"
    )
    candidates_df = docs.withColumn(
        "spans", F.transform(candidates(null_to_empty("text")), add_features)
    )
    selected_spans = F.expr(f"filter(spans, c -> if(c.base, true, {meets_threshold}))")
    return candidates_df.withColumn("spans", _resolve_overlaps(selected_spans))


def redact_spans(text: Column, spans: Column) -> Column:
    """Replace each span with a tag such as `[EMAIL]`, skipping spans fully covered by earlier ones."""

    def redact(bound_inputs: Column) -> Column:
        chars = bound_inputs["letters"]
        pii_spans = bound_inputs["found"]
        max_ends = bound_inputs["covered"]

        def slice_text(start: Column, end: Column) -> Column:
            return F.array_join(
                F.slice(chars, start + 1, F.greatest(end - start, F.lit(0))), ""
            )

        def redact_segment(span: Column, index: Column) -> Column:
            tag = F.format_string("[%s]", F.upper(span["kind"]))
            segment = F.concat(slice_text(max_ends[index], span["start"]), tag)
            return F.when(span["end"] > max_ends[index], segment)

        tail = slice_text(F.element_at(max_ends, -1), F.size(chars))
        return F.concat(F.array_join(F.transform(pii_spans, redact_segment), ""), tail)

    inputs = F.struct(
        F.split(text, "").alias("letters"),
        spans.alias("found"),
        _running_max_end(spans).alias("covered"),
    )
    return F.when(F.size(spans) > 0, let(inputs, redact)).otherwise(text)


def redact_pii(docs: DataFrame, model: SpanModel | None = None) -> DataFrame:
    """Redact the spans that `detect_pii` finds in each row's `text`. Null texts stay null."""
    wrapped = docs.select(F.struct("*").alias("row"), "text")
    redacted_row = F.col("row").withField(
        "text", redact_spans(F.col("text"), F.col("spans"))
    )
    return detect_pii(wrapped, model).select(redacted_row.alias("row")).select("row.*")
