"""Tests for HTML extraction: handwritten pages, held-out layouts and tree decoding."""

import html
import re
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rentscope.llm import queries
from rentscope.llm.dom import Forest
from rentscope.llm.dom_features import node_features
from rentscope.llm.html_extraction import decode_tree, extract_main_text, fit_extractor
from rentscope.llm.page_layouts import generate_layout_pages
from rentscope.llm.tables import read_corpus
from tests.llm.corpus import BLANK_TEXTS, TextGenerator, table
from tests.support import assert_rows

TEXT_GENERATOR = TextGenerator(1)
FIRST, SECOND, THIRD, CHATTER = (
    TEXT_GENERATOR.prose(length) for length in (60, 45, 80, 250)
)
ARTICLE = f"Rents & rates\n\n{FIRST}\n\nWhat came next\n\n{SECOND}\n\n{THIRD}"
LINKS = "".join(
    f'<li><a href="/{name}">{name}</a>' for name in ("Home", "News", "About us")
)

# Synthetic pages that wrap the same article in different markup.
PAGES = {
    "semantic tags": f"""<!DOCTYPE html><title>Site</title><script>var t = "</p>";</script>
        <header><h1>The Daily</h1><nav><ul>{LINKS}</ul></nav></header>
        <main><article><header><h1>Rents &amp;\n rates</h1></header><p>{FIRST}
        <aside class="ad">Buy our fine product today, it is cheap.</aside>
        <h2>What <em>came</em><br>next</h2><p>{SECOND}</p><!-- note -->
        <p>{THIRD}<span hidden>x</span>
        </article><section id="comments"><h2>2 comments</h2><article><p>{CHATTER}</article>
        <article><p>{CHATTER}</article><form><label>Your name</label><input></form></section></main>
        <aside><p>{CHATTER}</p></aside><footer>&copy; The Daily. All rights reserved.</footer>""",
    "class names": f"""<body class="has-sidebar">
        <div id="cookieNotice">We use cookies, as all do.</div>
        <div class="menu"><ul>{LINKS}</ul></div><div class="post"><h1>Rents &#38; rates</h1>
        <div class="entry-content"><p>{FIRST}</p><h3>What came next</h3><p>{SECOND}</p>
        <div class="sponsored"><p>A message from our sponsor, who pays.</p></div>
        <p>{THIRD}</p></div>
        <div class="comments"><div class="comment"><p>{CHATTER}</p></div></div></div>
        <div class="sidebar"><h3>About</h3><p>{CHATTER}</p></div>
        <div class="footer">Imprint</div>""",
    "no hints": f"""<body><div><ul>{LINKS}</ul></div><table><tr><td><ul>{LINKS}</ul><td>
        <h1>Rents &amp; rates</h1><p>{FIRST}<h2>What came next</h2><p>{SECOND}<p>{THIRD}</table>
        <div>&copy; The Daily, <a href="/imprint">Imprint</a></div>""",
}


@pytest.fixture(scope="module")
def model(spark):
    return fit_extractor(generate_layout_pages(spark))


def run_extraction(spark, model, pages):
    extracted = extract_main_text(
        table(
            spark,
            "pages",
            [(page_id, None, page) for page_id, page in enumerate(pages)],
        ),
        model,
    )
    return [row.main_text for row in extracted.orderBy("page_id").collect()]


@pytest.mark.parametrize("markup", PAGES)
def test_extracts_article_regardless_of_markup(spark, model, markup):
    assert run_extraction(spark, model, [PAGES[markup]]) == [ARTICLE]


def test_precision_and_recall_on_held_out_layouts(spark, model):
    pages = generate_layout_pages(spark, 300, first_seed=10**6).withColumn(
        "wanted", F.col("main_text")
    )
    correct_chars = extracted_chars = expected_chars = 0
    for page in extract_main_text(pages, model).collect():
        extracted, expected = (
            set(text.split("\n\n")) for text in (page.main_text, page.wanted)
        )
        correct_chars += sum(map(len, extracted & expected))
        extracted_chars += sum(map(len, extracted))
        expected_chars += sum(map(len, expected))
    assert correct_chars / extracted_chars > 0.96
    assert correct_chars / expected_chars > 0.96


def test_extracts_article_element_text_from_sample_pages(
    spark, sample_dir, model, monkeypatch
):
    expected = []
    for page_id, url, page in read_corpus(spark, sample_dir, "pages").collect():
        paragraphs = re.search("<article>(.*)</article>", page, re.DOTALL)[1].split(
            "<p>"
        )
        blocks = (
            " ".join(html.unescape(re.sub("<.*?>", " ", para)).split())
            for para in paragraphs
        )
        text = "\n\n".join(filter(None, blocks))
        expected.append((page_id, url, text, len(text)))
    monkeypatch.setattr(queries, "fit_extractor", lambda _pages: model)
    assert_rows(queries.html_main_text(spark, sample_dir), expected)


def test_handles_blank_long_and_deeply_nested_pages(spark, model):
    paragraphs = [TEXT_GENERATOR.prose(40) for _ in range(6000)]
    long_page = "<article>" + "".join(f"<p>{paragraph}" for paragraph in paragraphs)
    nested_page = "<div>" * 20_000 + f"<article><p>{FIRST} &#{'9' * 5000};"
    pages = [
        *BLANK_TEXTS,
        "<script>only()</script>",
        f"<nav><ul>{LINKS}",
        long_page,
        nested_page,
        nested_page,
    ]
    expected = [""] * 5 + ["\n\n".join(paragraphs)] + [f"{FIRST} \ufffd"] * 2
    assert run_extraction(spark, model, pages) == expected


def test_empty_input_returns_no_rows(spark, model):
    assert run_extraction(spark, model, []) == []


TAGS = "p div li ul td tr a b br hr svg noscript script select body".split()
HTML_FRAGMENTS = [
    *(
        template.format(tag)
        for tag in TAGS
        for template in ("<{}>", "</{}>", "<{} hidden>", "<{}/>")
    )
]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.sampled_from([*HTML_FRAGMENTS, *["x"] * 9, "<", "<![", "<!--", "&#x;", "\0"])
    ).map("".join)
)
def test_malformed_html_parses_to_valid_tree(markup):
    forest = Forest([markup, markup])
    assert len(forest.roots) == 2
    assert all(forest.parent <= forest.index) and all(forest.index < forest.end)
    assert all(forest.end <= forest.end[forest.parent])
    assert {len(values) for values in node_features(forest).values()} == {
        len(forest.nodes)
    }


@given(
    st.lists(st.tuples(st.integers(0, 8), st.integers(-5, 5)), min_size=1, max_size=8)
)
def test_decode_tree_finds_optimal_consistent_labeling(nodes):
    parents = [min(parent, node) for node, (parent, _) in enumerate(nodes)]
    log_odds = [odds for _, odds in nodes]

    def score_labels(labels):
        consistent = all(
            labels[parent] or not keep for parent, keep in zip(parents, labels)
        )
        return (
            sum(odds * keep for odds, keep in zip(log_odds, labels))
            if consistent
            else -99
        )

    best_score = max(map(score_labels, product([False, True], repeat=len(nodes))))
    assert score_labels(decode_tree(parents, log_odds)) == best_score
