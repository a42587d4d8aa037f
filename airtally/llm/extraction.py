"""Main-text extraction for web pages using minimum-cut labelling.

A logistic classifier scores each block with its log-odds of being content, which sets the capacity
of its source or sink edge. Adjacent and sibling blocks are connected by smoothness edges, weighted
higher the closer they are in the DOM tree. The minimum cut therefore keeps a short line inside an
article and drops a long sentence inside a menu.

The score combines markup signals with text features. The feature weights are learnt from blocks
with unambiguous markup, so they can classify blocks whose markup is inconclusive.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtally.llm.batches import map_slices
from airtally.llm.boosting import sigmoid
from airtally.llm.frames import evaluate_once, hash_sample, null_to_empty
from airtally.llm.min_cut import solve_min_cut
from airtally.llm.page_layout import ARTICLE, PRIOR_WEIGHTS, PageLayout
from airtally.workspace import store

_PRIOR_STRENGTH = 0.2
_ADJACENT_EDGE, _SIBLING_EDGE = 1.5, 0.8
_UNITS_PER_LOGIT = 1000


def _smoothness_edges(page: PageLayout) -> Iterator[tuple[int, int, int]]:
    """Yield edges to each block's predecessor and to the last block with its tag and container.

    Blocks with different markup scores get no edge: proximity is uninformative across that boundary.
    """
    last_sibling = {}
    for index, block in enumerate(page.blocks):
        if index and page.markup[index] == page.markup[index - 1]:
            yield index - 1, index, round(
                _UNITS_PER_LOGIT * _ADJACENT_EDGE / (1 + block.hops)
            )
        sibling_key = page.containers[index], block.box.tag, page.markup[index]
        if sibling_key in last_sibling:
            yield last_sibling[sibling_key], index, round(
                _UNITS_PER_LOGIT * _SIBLING_EDGE
            )
        last_sibling[sibling_key] = index


def extract_page_text(
    html: str, weights: Sequence[float] = tuple(PRIOR_WEIGHTS.values())
) -> str:
    """Return a page's content blocks in document order, one per line."""
    page = PageLayout(html)
    scaled_logits = np.rint((page.shapes() @ weights + page.markup) * _UNITS_PER_LOGIT)
    labels = solve_min_cut(scaled_logits.astype(int).tolist(), _smoothness_edges(page))
    return "\n".join(
        block.text for block, is_content in zip(page.blocks, labels) if is_content
    )


def _extract_labelled_blocks(pages: pa.Array) -> pa.Array:
    """Return, for each page, the label and features of every block with unambiguous markup."""

    def extract_examples(html: str) -> list[list[float]]:
        page = PageLayout(html)
        rows = np.column_stack((np.greater(page.markup, 0), page.shapes()))
        return rows[np.abs(page.markup) >= ARTICLE].tolist()

    return pa.array(
        map(extract_examples, pages.to_pylist()), pa.list_(pa.list_(pa.float64()))
    )


def fit_block_weights(
    pages: DataFrame, max_pages: int = 1_000, max_blocks: int = 50_000
) -> tuple[float, ...]:
    """Fit block weights to a crawl using logistic regression regularised towards `PRIOR_WEIGHTS`.

    Training uses a hash sample of at most `max_blocks` blocks from at most `max_pages` pages. Each
    (page, label) group has the same total weight, so one very long page cannot dominate the fit.
    Returns the prior weights if there are no labelled blocks.
    """
    sample_df = hash_sample(pages.select("html"), max_pages, "html")
    examples = map_slices(
        null_to_empty("html"), lambda: _extract_labelled_blocks, "array<array<double>>"
    )
    keyed_df = sample_df.select(evaluate_once(page=F.xxhash64("html")), "html")
    blocks = keyed_df.select("page", F.posexplode(examples))
    blocks = hash_sample(
        store(blocks, "marked-blocks"), max_blocks, "page", "pos"
    ).toArrow()
    prior = np.array(list(PRIOR_WEIGHTS.values()))
    rows = (
        blocks["col"].combine_chunks().flatten().to_numpy().reshape(-1, 1 + len(prior))
    )
    labels = rows[:, 0]
    features = rows[:, 1:]
    weights = prior
    group_keys = np.column_stack((blocks["page"].to_numpy(), labels.astype(np.int64)))
    _, group_ids, group_sizes = np.unique(
        group_keys, axis=0, return_inverse=True, return_counts=True
    )
    weighted_features = features.T / (group_sizes[group_ids] * len(group_sizes))
    # An upper bound on the Hessian of the logistic loss guarantees that every step lowers the loss.
    hessian_bound = weighted_features @ features / 4 + _PRIOR_STRENGTH * np.eye(
        len(prior)
    )
    for _ in range(100):
        residuals = sigmoid(features @ weights) - labels
        gradient = weighted_features @ residuals + _PRIOR_STRENGTH * (weights - prior)
        weights = weights - np.linalg.solve(hessian_bound, gradient)
    return tuple(weights.tolist())


def extract_main_text(
    pages: DataFrame, weights: Sequence[float] = tuple(PRIOR_WEIGHTS.values())
) -> DataFrame:
    """Add the main `text` extracted from `html`, and `n_chars`, its length in code points.

    The text is empty if the page is null, empty or has no content. A block is dropped when keeping
    and dropping it cost the same. Rows are processed independently; empty input gives empty output.
    """

    def extract_batch(batch: pa.Array) -> pa.Array:
        return pa.array(
            [extract_page_text(html, weights) for html in batch.to_pylist()],
            pa.string(),
        )

    extracted_df = pages.withColumn(
        "text", map_slices(null_to_empty("html"), lambda: extract_batch, "string")
    )
    return extracted_df.withColumn("n_chars", F.length("text").cast("long"))
