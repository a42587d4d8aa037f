"""Test main-text extraction on synthetic HTML pages, and the min-cut solver it uses."""

import random
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from airtally.llm.extraction import (
    PRIOR_WEIGHTS,
    extract_main_text,
    fit_block_weights,
    extract_page_text,
)
from airtally.llm.min_cut import solve_min_cut
from tests.llm.corpus import prose, with_extra_columns

LINES = ["A headline", prose(1, 60), "Yes", prose(2, 45), prose(3, 80)]
ARTICLE = "\n".join(LINES)
BODY = f"<h1>{LINES[0]}</h1>" + "".join(f"<p>{line}</p>" for line in LINES[1:])
LINKS = "".join(f'<li><a href="/{n}">Section {n}</a>' for n in range(6))
ARTICLE_COMMENTS = "".join(
    f"<article><p>{prose(n, 90)}</p></article>" for n in range(10, 16)
)
DIV_COMMENTS = "".join(
    f"<div><b>Reader {n}</b><p>{prose(n, 60)}</p></div>" for n in range(20, 30)
)

LAYOUTS = {
    "semantic": (
        f'<title>x</title><script>a="</p>"</script><header><h1>Site</h1></header><nav>{LINKS}</nav>'
        f"<main><article>{BODY}<form>Your name <input></form></article>"
        f'<section id="comments">{ARTICLE_COMMENTS}</section></main>'
        f"<aside><p>{prose(4, 70)}</p></aside><footer>{prose(5, 30)}"
    ),
    "named": (
        f'<body class="has-sidebar"><div class="cookieNotice">{prose(4, 30)}</div>'
        f'<div id="top-menu"><ul>{LINKS}</ul></div><div class="post-body">'
        + BODY.replace("<p>Yes", f'<div class="ad-slot">{prose(5, 20)}</div><p>Yes')
        + f'</div><div class="comment-list">{ARTICLE_COMMENTS}</div>'
    ),
    "unmarked": (
        f"<div><ul>{LINKS}</ul></div><div>We use cookies.</div><div><div>{BODY}</div>"
        f"<div><h3>More</h3><ul>{LINKS}</ul></div></div><div>© 2025 Some Site</div>"
    ),
    "unmarked comments": (
        f"<div><h1>Site</h1><ul>{LINKS}</ul></div><div><div><p>{prose(4, 40)}</div>"
        f"<div>{BODY}</div><div><h3>Replies</h3>{DIV_COMMENTS}</div></div><div>{prose(5, 12)}</div>"
    ),
    "comments in the main area": f"<main><div>{BODY}</div><div>{DIV_COMMENTS}</div></main>",
    "teasers": f'<div class="with-ads sidebar-left"><article>{BODY}</article>{ARTICLE_COMMENTS}</div>',
    "flat": f"<div>{prose(4, 12)}</div>"
    + BODY.replace("Yes</p>", f"Yes<div>{prose(5, 9)}</div>"),
    "boxed paragraphs": (
        f"<ul>{LINKS}</ul><div><h1>{LINES[0]}</h1><div>"
        + "".join(f"<div><div>{line}</div></div>" for line in LINES[1:])
        + f"</div></div><div>{prose(4, 30)}</div>"
    ),
    "sections": (
        f"<ul>{LINKS}</ul><div><h1>{LINES[0]}</h1><div><p>{LINES[1]}<p>{LINES[2]}</div>"
        f"<div><p>{LINES[3]}<p>{LINES[4]}</div></div><div><p>{prose(4, 30)}</div>"
    ),
    "parts": (
        f'<h1>{LINES[0]}</h1><div class="story"><p>{LINES[1]}<p>{LINES[2]}<p>{LINES[3]}</div>'
        f'<div class="sponsored">{prose(4, 30)}</div><div class="story"><p>{LINES[4]}</div>'
    ),
    "table": (
        f"<table><tr><td><ul>{LINKS}</ul><td><b>{LINES[0]}</b><br>{'<br><br>'.join(LINES[1:])}"
        "<tr><td>All rights reserved</table>"
    ),
    "wrapped": f'<form><div class="with-sidebar"><nav>{LINKS}</nav><div>{BODY}</div></div></form>',
    "unclosed": (
        f"<nav>{LINKS}</nav><article><header><h1>{LINES[0]}</h1><p>By someone</header>"
        + "".join(f"<p><b>{line}<br>" for line in LINES[1:])
        + "</article><div>Read us again tomorrow</div>"
    ),
}


def test_min_cut_matches_brute_force():
    rng = random.Random(0)
    for _ in range(300):
        scores = [rng.randint(-9, 9) for _ in range(7)]
        edges = [(*rng.sample(range(7), 2), rng.randint(0, 6)) for _ in range(10)]

        def compute_cost(labels) -> tuple[int, int]:
            unary_cost = sum(
                abs(score)
                for score, label in zip(scores, labels)
                if label != (score > 0)
            )
            return unary_cost + sum(
                w for a, b, w in edges if labels[a] != labels[b]
            ), sum(labels)

        expected = min(product((False, True), repeat=7), key=compute_cost)
        assert tuple(solve_min_cut(scores, edges)) == expected


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    assert extract_page_text(LAYOUTS[layout]) == ARTICLE


def test_handles_html_entities_whitespace_and_inline_markup():
    html = (
        "<article><p> Fish &amp;\n\t chips&nbsp;&#x1F600; &lt;b&gt; un<i>bro</i>ken <a href=x>link"
        "</a><!-- no --><style>p{}</style><span hidden>no</span>.<![if x]></p><p> </p><p>&#233;"
    )
    assert extract_page_text(html) == "Fish & chips 😀 <b> unbroken link.\né"


@settings(max_examples=400, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            "<p> </p> <div> </div> <b> </b> <a> <li> <td> <br> <nav> </nav> <article> <svg> <![ "
            f"< > <!-- &# &#{'9' * 5000}; </ </> <main> <h1> <header> word. &nbsp;".split()
        )
    )
)
def test_handles_malformed_html(fragments):
    assert all(
        line == line.strip() != ""
        for line in extract_page_text("".join(fragments)).splitlines()
    )


def test_extracts_edge_case_and_large_pages_with_fitted_weights(spark):
    long_page_lines = [f"Line {i}." for i in range(20_000)]
    cases = [(html, ARTICLE) for html in LAYOUTS.values()] * 2 + [
        (None, ""),
        ("", ""),
        (f"<nav>{LINKS}</nav>", ""),
        ("<article>" + "<div>" * 20_000 + "😀 deep", "😀 deep"),
        ("<article><p>" + "<p><b>".join(long_page_lines), "\n".join(long_page_lines)),
    ]
    pages = with_extra_columns(
        spark.createDataFrame(cases, "html string, expected string"), "text"
    )
    weights = fit_block_weights(pages, max_blocks=500)
    assert weights != tuple(PRIOR_WEIGHTS.values())
    rows = extract_main_text(pages, weights).collect()
    assert [(row.text, row.n_chars) for row in rows] == [
        (text, len(text)) for _, text in cases
    ]


def test_empty_input_returns_prior_weights_and_no_rows(spark):
    pages = spark.createDataFrame([], "html string")
    assert fit_block_weights(pages) == tuple(PRIOR_WEIGHTS.values())
    assert extract_main_text(pages).count() == 0
