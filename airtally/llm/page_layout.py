"""Extract structural features for each block of an HTML page, ahead of block classification."""

import math
import re
from collections import Counter
from itertools import accumulate

import numpy as np

from airtally.llm.html_blocks import Element, parse_blocks

# Log-odds that a block is content, based on its markup.
BOILERPLATE = -20.0
OUTSIDE = -4.0
UNMARKED = 0.0
MAIN_AREA = 0.5
ARTICLE = 4.0

# Block layout features and their prior weights, as log-odds before training.
PRIOR_WEIGHTS = {
    "constant": -5.0,
    "link_share": -6.0,
    "length": 2.5,
    "ends_sentence": 0.5,
    "paragraph": 0.5,
    "headline": 6.0,
    "before_headline": -3.0,
    "in_densest_element": 4.8,
    "box_among_paragraphs": -3.0,
    "notice": -2.0,
}

# Tags and class, id and role keywords that identify page sections.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_NAME = re.compile(
    r"advert|banner|breadcrumb|comment(?!ary)|consent|cookie|disqus|footer|masthead|menu|"
    r"newsletter|pagination|popup|promo|sidebar|signup|sponsor|subscribe|toolbar|widget|"
    r"\bnav|nav\b|\b(?:ads?|adbox|alert|aside|complementary|contentinfo|discussion|foot|gdpr|"
    r"header|modal|notice|rail|related|replies|reply|share|sharing|side|social|teaser)\b"
)
_ARTICLE_NAME = re.compile(r"\b(?:article|entry|post|story)\b")
_MAIN_AREA_NAME = re.compile(r"\b(?:content|main)\b")
_NOTICE_PATTERN = re.compile(
    r"(?i)©|rights reserved|cookies|privacy policy|subscribe|(?:log|sign) ?in\b"
)


class PageLayout:
    """A page's text `blocks`, with their enclosing `containers` and their `markup` log-odds."""

    def __init__(self, html: str):
        self.blocks, self._elements = parse_blocks(html)
        self._prose = [
            len(block.text) * (1 - block.link_share) for block in self.blocks
        ]
        self._wider = {self._elements[0]: None}
        for element in self._elements[1:]:
            is_wrapped = element.span == element.parent.span
            self._wider[element] = (
                self._wider[element.parent] if is_wrapped else element.parent
            )
        self.containers = [
            (
                block.box
                if len(block.box.span) > 1
                else self._wider[block.box] or block.box
            )
            for block in self.blocks
        ]
        self._open = self._unless_boilerplate()
        headline_indices = (i for i in self._open if self.blocks[i].box.tag == "h1")
        self._headline = max(
            headline_indices, key=lambda i: (self._prose[i], i), default=-1
        )
        self._densest = self._densest_element()
        self.markup = self._markup()

    def _unless_boilerplate(self) -> list[int]:
        """Return indices of blocks outside boilerplate markup, ignoring markup that wraps the article."""
        cumulative_prose = [0, *accumulate(self._prose)]
        cumulative_headlines = [
            0,
            *accumulate(block.box.tag == "h1" for block in self.blocks),
        ]
        article_wrappers = set()
        for element in reversed(self._elements):
            has_headline = (
                cumulative_headlines[element.last] > cumulative_headlines[element.first]
            )
            is_text_heavy = (
                3 * (cumulative_prose[element.last] - cumulative_prose[element.first])
                > cumulative_prose[-1]
            )
            is_body = (
                is_text_heavy and len(element.span) > 2 and element.tag != "header"
            )
            is_article = has_headline and (is_body or element.tag == "article")
            if is_article or element.tag == "main" or element in article_wrappers:
                article_wrappers |= {element, element.parent}

        # Map each element to its outermost enclosing boilerplate element, if any.
        boilerplate_roots: dict[Element | None, Element | None] = {None: None}
        for element in self._elements:
            is_boilerplate = (
                element.tag in _BOILERPLATE_TAGS
                or _BOILERPLATE_NAME.search(element.names)
            )
            candidate_root = (
                element if is_boilerplate and element not in article_wrappers else None
            )
            boilerplate_roots[element] = (
                boilerplate_roots[element.parent] or candidate_root
            )

        def is_article_header(element: Element) -> bool:
            return "header" in element.label and bool(
                _ARTICLE_NAME.search(element.parent.label)
            )

        return [
            i
            for i, block in enumerate(self.blocks)
            if not (root := boilerplate_roots[block.element])
            or block.box.tag == "h1"
            and is_article_header(root)
        ]

    def _densest_element(self) -> Element:
        """Return the element with the most non-link text in or near its direct children.

        Text is down-weighted for every container change between it and the headline, so a long
        thread of comments in separate containers does not outweigh a short article. A smaller
        element containing the headline is preferred if it has more than half the best score.
        """
        container_changes = (
            previous is not current
            for previous, current in zip(self.containers, self.containers[1:])
        )
        positions = [0, *accumulate(container_changes)]
        headline_position = positions[max(self._headline, 0)]
        scores = Counter()
        for i in self._open:
            score = self._prose[i] / (1 + abs(positions[i] - headline_position) / 2)
            element = self.containers[i]
            for weight in (1, 0.6, 0.3):
                if element:
                    scores[element] += weight * score
                    element = self._wider[element]
        best = max(scores, key=scores.get, default=self._elements[0])
        alternatives = (
            e
            for e in scores
            if self._headline in e.span and 2 * scores[e] > scores[best]
        )
        return min([best, *alternatives], key=lambda element: len(element.span))

    def _markup(self) -> list[float]:
        ancestors, element = [], self._densest
        while element:
            ancestors.append(element)
            element = element.parent
        # A short article may score below its surroundings, so also check the headline's ancestors.
        headline_ancestors = [
            e for e in self._elements if self._headline in e.span and len(e.span) > 1
        ]
        candidates = [
            *(
                (e, ARTICLE)
                for e in ancestors + headline_ancestors
                if e.tag == "article"
            ),
            *((e, ARTICLE) for e in ancestors if _ARTICLE_NAME.search(e.names)),
            *((e, MAIN_AREA) for e in ancestors if _MAIN_AREA_NAME.search(e.label)),
        ]
        article, article_log_odds = (
            candidates[0] if candidates else (self._elements[0], UNMARKED)
        )
        # An article may be split across siblings with the same markup.
        siblings = (e for e in self._elements if e.parent is article.parent)
        matching_siblings = (e for e in siblings if e.names == article.names)
        spans = [
            e.span
            for e in matching_siblings
            if e is article or e.names and e.tag != "article"
        ]
        article_indices = {self._headline}.union(*spans)
        log_odds = [BOILERPLATE] * len(self.blocks)
        for i in self._open:
            log_odds[i] = article_log_odds if i in article_indices else OUTSIDE
        return log_odds

    def shapes(self) -> np.ndarray:
        """Return the feature matrix, with a row per block and a column per `PRIOR_WEIGHTS` entry."""
        prose_by_tag = Counter()
        for i in self._densest.span:
            prose_by_tag[self.blocks[i].box.tag] += self._prose[i]
        rows = [
            (
                1.0,
                block.link_share,
                min(math.log1p(len(block.text) / 20) / 3, 1.0),
                block.text.rstrip("\"'”’»)").endswith((".", "!", "?", "…", "。")),
                block.box.tag in ("p", "blockquote", "pre"),
                i == self._headline,
                i < self._headline < self._densest.first + len(self._densest.span) / 2,
                i in self._densest.span,
                block.box.tag == "div" and prose_by_tag["p"] > prose_by_tag["div"],
                len(block.text) < 200 and bool(_NOTICE_PATTERN.search(block.text)),
            )
            for i, block in enumerate(self.blocks)
        ]
        return np.array(rows, float).reshape(-1, len(PRIOR_WEIGHTS))
