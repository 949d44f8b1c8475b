"""Tests for main text extraction, using synthetic pages distinct from the built-in layouts."""

import html
import re
from itertools import product

import numpy as np
import pytest

from newsloom.llm import queries
from newsloom.llm.dom import parse_page
from newsloom.llm.html_extraction import ContentModel, built_in_model, extract_main_text
from newsloom.llm.page_layouts import generate_labelled_pages
from newsloom.llm.tree_model import Forest, edge_marginals
from tests.llm.support import PAGES_SCHEMA, frame, prose, run_sql
from tests.support import collect_sorted_tuples

A, B, C, NOISE = (prose(size, seed) for seed, size in enumerate([70, 50, 30, 45]))
LINKS = "<ul>" + '<li><a href="/x">Section name</a></li>' * 5 + "</ul>"
BODY = f"<h1>Title</h1><p>{A}</p><p>Yes.</p><h2>Part</h2><p>{B}</p><ul><li>one<li>two</ul><p>{C}"
EXPECTED_TEXT = "\n\n".join(["Title", A, "Yes.", "Part", B, "one", "two", C])
SITES = {
    "semantic": f"""
        <header><h1>Site</h1><nav>{LINKS}</nav></header>
        <main><article>{BODY}<aside>{NOISE}</aside><footer>Filed under news</footer></article>
        <section id="comments"><h2>Comments</h2>{f"<article><p>{NOISE}</article>" * 9}</section>
        </main><aside><p>{NOISE}</p></aside><footer><p>All rights reserved.</p></footer>""",
    "named": f"""
        <div id="cookieNotice"><p>{NOISE}</p></div><div class="top-menu">{LINKS}</div>
        <div id="content"><div class="post">{BODY}<div class="ad">Buy this now</div></div>
        <div class="comments">{f'<div class="comment"><p>{NOISE}</div>' * 4}</div></div>
        <form><label>Your mail</label><input></form><div id="footer">Imprint</div>""",
    "unnamed": f"""
        <div class="k1">{LINKS}</div><div class="k2"><div class="k3">{BODY}</div>
        <div class="k4"><h3>More</h3>{LINKS}</div></div><div class="k5">Made by us in 2024</div>""",
    "table": f"<table><tr><td>{LINKS}<td>{BODY}<tr><td><a href=/>Home</a> | Imprint</table>",
}


def test_edge_marginals_match_brute_force():
    parent = np.array([0, 0, 1, 1, 0, 5, 5])
    depth = np.array([0, 1, 2, 2, 1, 0, 1])
    rng = np.random.default_rng(0)
    features = rng.normal(size=(7, 4))
    weights = rng.normal(size=(4, 3, 3))
    log_potentials = np.tensordot(features, weights, 1)
    expected = np.zeros((7, 3, 3))
    for states in map(np.array, product(range(3), repeat=7)):
        edges = np.arange(7), states[parent] * (depth > 0), states
        expected[edges] += np.exp(log_potentials[edges].sum())
    actual = edge_marginals(Forest(parent, depth), features, weights)
    assert actual == pytest.approx(expected / expected[0].sum())


@pytest.mark.parametrize(
    "page, blocks",
    [
        (
            "<p>a<b>b</b> \n c<br>d&amp;&#233;&lt;i&gt;&nbsp;e<p>f",
            ["ab c d&é<i> e", "f"],
        ),
        ("<div>a<p><b>b<p>c</div>d</i></p>e", ["a", "b", "c", "d", "e"]),
        ("<title>t</title><script>'</p>'</script><style>p{}</style><!-- c -->a", ["a"]),
        (
            "a<div hidden><p>b</div>c<b style='display: none'>d</b><select><option>e",
            ["a", "c"],
        ),
        ("<p>a<noscript><div>b</div></noscript>c<![if x]>d", ["acd"]),
    ],
)
def test_parses_text_blocks_from_malformed_html(page, blocks):
    assert list(parse_page(page).texts.values()) == blocks


@pytest.mark.parametrize("site", SITES)
def test_extracts_article_without_boilerplate(site):
    assert built_in_model().main_texts([SITES[site]]) == [EXPECTED_TEXT]


def test_f1_score_on_held_out_layouts():
    htmls, texts = zip(*generate_labelled_pages(200, seed=99))
    pairs = zip(built_in_model().main_texts(htmls), texts)
    blocks = [
        (actual.split("\n\n"), expected.split("\n\n")) for actual, expected in pairs
    ]
    true_positives = sum(
        block in expected for actual, expected in blocks for block in actual
    )
    assert (
        2 * true_positives / sum(len(actual + expected) for actual, expected in blocks)
        > 0.95
    )


def test_model_learns_from_custom_labels(spark, tmp_path):
    def make_page(n):
        return (
            f"<article><p>{prose(40, n)}</article><aside>note {n}</aside>",
            f"note {n}",
        )

    rows = [*map(make_page, range(9)), (None, "x")]
    labelled_df = spark.createDataFrame(rows, "html string, text string")
    ContentModel.fit(labelled_df, max_pages=5).save(spark, f"{tmp_path}/model")
    assert ContentModel.load(spark, f"{tmp_path}/model").main_texts(
        [make_page(20)[0]]
    ) == ["note 20"]


def test_handles_edge_case_pages(spark):
    paragraphs = [prose(20, seed) for seed in range(5_000)]
    rows = [
        (None, None, SITES["named"]),
        (1, "u", None),
        (2, "u", ""),
        (3, "u", "<div><img>"),
    ]
    rows += [
        (4, "u", "<article><p>" + "<p>".join(paragraphs)),
        *[(5, "u", "<div>" * 3_000 + BODY)] * 2,
    ]
    texts = [
        EXPECTED_TEXT,
        "",
        "",
        "",
        "\n\n".join(paragraphs),
        EXPECTED_TEXT,
        EXPECTED_TEXT,
    ]
    expected = [(page_id, url, text) for (page_id, url, _), text in zip(rows, texts)]
    assert (
        collect_sorted_tuples(extract_main_text(frame(spark, rows, PAGES_SCHEMA)))
        == expected
    )
    assert extract_main_text(frame(spark, [], PAGES_SCHEMA)).isEmpty()


def test_query_extracts_article_element_from_each_sample_page(spark, sample_dir):
    def extract_article(page):
        blocks = re.split(
            "</?(?:p|h1)>", re.search("(?s)<article>(.*)</article>", page)[1]
        )
        block_words = (
            html.unescape(re.sub("<[^>]*>", "", block)).split() for block in blocks
        )
        return "\n\n".join(" ".join(words) for words in block_words if words)

    rows = run_sql(sample_dir, "FROM pages")
    pages = [(row["page_id"], row["url"], extract_article(row["html"])) for row in rows]
    assert collect_sorted_tuples(queries.main_texts(spark, sample_dir)) == sorted(
        (*p, len(p[2])) for p in pages
    )
