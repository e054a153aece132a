from __future__ import annotations

import html
import re
from itertools import product

import numpy as np
import pytest

from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    keeps_clashing_columns,
    prose,
    load_sample_rows,
    with_clashing_columns,
)
from tillwatch.llm.boosting import fit_trees
from tillwatch.llm.dom import DomForest
from tillwatch.llm.layouts import example_page
from tillwatch.llm.main_text import decode, extract_main_text, fit_extractor
from tillwatch.llm.plans import page_texts

ONE, TWO, THREE, OTHER = (prose(seed, 45) for seed in range(4))
MENU = "<ul>" + "<li><a href='/'>Section name</a>" * 5 + "</ul>"
STORY = f"<h1>The title</h1><p>{ONE}<p>{TWO}<h2>Part two</h2><p>{THREE}</p>"
# Handwritten test pages that mimic the layouts of common site builders.
PAGES = {
    "semantic": f"""<header><p>Daily paper</p><nav>{MENU}</nav></header><main><article>{STORY}
        <footer>Filed under news</footer></article><section id="comments"><h3>2 comments</h3>
        <article><p>{OTHER}</p></article><article><p>{OTHER * 4}</p></article></section></main>
        <aside><p>{OTHER}</p></aside><footer><p>{OTHER}</p></footer>""",
    "blog": f"""<body class="single has-sidebar"><div id="page"><div class="site-header">{MENU}</div>
        <div class="cookieBanner">We use cookies. <button>Accept</button></div><div id="content">
        <div class="entry-content">{STORY}<div class="share-buttons">Share this story</div></div>
        <ol class="comment-list"><li><div class="comment-body"><p>{OTHER}</p></div></ol></div>
        <div class="widget-area"><p>{OTHER}</p></div><div role="contentinfo">All rights reserved</div></div>""",
    "advert in the text": f"""<nav>{MENU}</nav><article>
        {STORY.replace("<h2>", f'<div class="ad-slot"><p>{OTHER}</p></div><h2>')}
        <form><label>Your address</label><input></form></article>""",
    "framed by a form": f"""<form id="aspnetForm"><div id="topMenu">{MENU}</div><div id="mainContent">{STORY}</div>
        <div id="footer">Contact us</div></form>""",
    "long thread": f"""<div class="main-nav">{MENU}</div><article class="post tag-social">{STORY}</article>
        <div class="post-comments">{f"<div><p>{OTHER}</p></div>" * 30}</div>""",
    "table": f"<table><tr><td>{MENU}<td>{STORY}<tr><td><a href='/'>Imprint</a> <a href='/'>Privacy</a></table>",
    "cues only": f"""<div>This site uses cookies. {prose(9, 20)}</div><div>{MENU}</div><div>{STORY}</div>
        <div><h3>3 Comments</h3>{f"<div><p>{prose(8, 20)}</p></div>" * 3}</div><div>Copyright 2025 Site</div>""",
    "no names": f"<div><div>{MENU}</div><div>{STORY}</div><div><h3>More</h3>{MENU}</div></div><div>© Site</div>",
}


def pages(spark, html_pages, ids=None):
    return documents(spark, html_pages, ids).toDF("page_id", "html")


def extract_texts(spark, html_pages, model=None):
    return [
        row.text
        for row in collect_sorted_by_id(
            extract_main_text(pages(spark, html_pages), model)
        )
    ]


def test_extracts_exact_article_text_from_sample_pages(spark, data_root):
    expected = []
    for page in load_sample_rows(data_root, "pages"):
        blocks = re.split(
            "<p>", page["html"].partition("<article>")[2].partition("</article>")[0]
        )
        text = "\n\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(re.sub("<.*?>", " ", b)).split())
                    for b in blocks
                ),
            )
        )
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert collect_sorted_by_id(page_texts(spark, f"{data_root}/sf0.01")) == expected


def test_extracts_main_text_from_handwritten_layouts(spark):
    expected = "\n\n".join(["The title", ONE, TWO, "Part two", THREE])
    assert dict(
        zip(PAGES, extract_texts(spark, list(PAGES.values())), strict=True)
    ) == dict.fromkeys(PAGES, expected)


def test_handles_short_linked_and_missing_main_text(spark):
    cases = {
        "just text": "just text",
        "<html><body><p>Hello</p></body></html>": "Hello",
        f"<nav>{MENU}</nav><article><p>A<p>B</article><footer>C</footer>": "A\n\nB",
        f"<nav>{MENU}</nav><main><p>{ONE}<p><a href='/'>A whole link</a></main>": f"{ONE}\n\nA whole link",
        "<article>A<figure><figcaption>B</figcaption></figure><ul><li>C</ul></article>": "A\n\nB\n\nC",
        f"<nav>{MENU}</nav><footer>{OTHER}</footer>": "",
    }
    assert extract_texts(spark, list(cases)) == list(cases.values())


def test_generalizes_to_unseen_generated_layouts(spark):
    html_pages, expected = zip(*map(example_page, range(10_000, 10_300)), strict=True)
    assert (
        np.mean(
            np.array(extract_texts(spark, html_pages), object)
            == np.array(expected, object)
        )
        >= 0.9
    )


@pytest.mark.parametrize(
    ("source", "blocks"),
    [
        ("<p>a&amp;b&nbsp;&#233;<br>c\n\t<i>d</i>e &lt;p&gt;</p>", ["a&b é c de <p>"]),
        ("<div>a<p>b</p>c<hr>d</div>", ["a", "b", "c", "d"]),
        (
            "<title>t</title><script>'</p>'</script><style>p{}</style><!-- c --><svg><g>x</g></svg>a",
            ["a"],
        ),
        (
            "<div hidden><div>x</div>y</div><p style='display: none'>z<p>a<ul><li hidden>z</ul>b",
            ["a", "b"],
        ),
        ("<div>a<button>x</div><ul><li hidden><ul><li>y</ul><li>b</ul>", ["a", "b"]),
        ("<p><b>a<p>b</i></div>c<![odd]><p", ["a", "b", "c"]),
    ],
)
def test_parses_text_blocks_from_edge_case_markup(source, blocks):
    assert [
        text.removesuffix("<p") for text in DomForest([source]).texts if text
    ] == blocks


def test_decode_returns_highest_scoring_consistent_labeling():
    forest = DomForest(["<div><p>a<p>b</div><div><div><p>c<p>d</div><p>e</div>"])
    children = [
        np.flatnonzero((forest.parents == node) & (forest.depths > 0))
        for node in range(len(forest.texts))
    ]
    masks = map(np.array, product([False, True], repeat=len(children)))
    containers = [
        (node, child_ids) for node, child_ids in enumerate(children) if len(child_ids)
    ]
    valid_masks = [
        mask
        for mask in masks
        if all(mask[node] == mask[child_ids].any() for node, child_ids in containers)
    ]
    for log_odds in np.random.default_rng(0).normal(size=(100, len(children))):
        assert (decode(forest, log_odds) == max(valid_masks, key=log_odds.dot)).all()


def test_boosted_trees_learn_feature_interaction():
    features = np.random.default_rng(0).random((3000, 3))
    labels = (features[:, 0] > 0.3) ^ (features[:, 1] > 0.6)
    assert (
        np.mean(
            (fit_trees(features[:2000], labels[:2000]).log_odds(features[2000:]) > 0)
            == labels[2000:]
        )
        > 0.96
    )


def test_fit_extractor_learns_unconventional_layout(spark):
    examples = [
        (f"<article>{prose(n)}</article><aside>{prose(n, 9)}</aside>", prose(n, 9))
        for n in range(40)
    ]
    model = fit_extractor(
        spark.createDataFrame([*examples[1:], (None, "")], "html string, text string"),
        max_pages=30,
    )
    assert extract_texts(spark, [examples[0][0]], model) == [examples[0][1]]


def test_handles_edge_case_inputs(spark):
    long_page = "<article>" + f"<p>{ONE}" * 5000
    nested_page = "<div>" * 3000 + f"<article>{STORY}"
    html_pages = [long_page, long_page, nested_page, *EDGE_CASE_TEXTS]
    rows = collect_sorted_by_id(
        extract_main_text(
            with_clashing_columns(
                pages(spark, html_pages, [0, 0, 1, 2, 3, 4, *[None] * 6])
            )
        )
    )
    assert [row.text for row in rows[:2]] == ["\n\n".join([ONE] * 5000)] * 2 and rows[
        2
    ].text.endswith(THREE)
    assert [(row.text, row.n_chars) for row in rows[3:6]] == [
        ("", 0)
    ] * 3 and keeps_clashing_columns(rows)
    assert extract_texts(spark, []) == []
