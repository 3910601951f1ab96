"""Tests for main text extraction on pages the decision tree was not trained on. The pages here are synthetic."""

from __future__ import annotations

import html
import re

import pytest

from panelsmith.llm import queries
from panelsmith.llm.html_blocks import extract_text_blocks
from panelsmith.llm.html_examples import generate_example_pages
from panelsmith.llm.html_text import extract_main_text, fit_block_classifier
from tests.llm.corpora import stored, table
from tests.support import assert_same_rows, physical_plan

ARTICLE_TEXT = " ".join(
    ["The river rose through the night and the town woke to water in its streets."] * 3
)
NAV_MENU_HTML = "<ul><li><a href=/>Home</a><li><a href=/news>World news</a><li><a href=/about>About us</a></ul>"
PAGES = {
    f"""<title>Site</title><header><h1>Site</h1></header><nav>{NAV_MENU_HTML}</nav><div id=cookieNotice>{ARTICLE_TEXT}</div>
    <main><article class="post tag-social"><h1>Flood &amp; fire</h1><p>{ARTICLE_TEXT}<div class="ad-slot">{ARTICLE_TEXT}</div>
    <p>Un<b>believ</b>able.<script>"</p>"</script><br>Yes.<form><label>Mail</label></form></article>
    <section id=comments><article><p>{ARTICLE_TEXT}</article></section></main><aside>{ARTICLE_TEXT}</aside><footer>© Site""": (
        f"Flood & fire {ARTICLE_TEXT} Unbelievable. Yes."
    ),
    f"""<body class=sidebar-left><div class="page has-sidebar"><div class=menu>{NAV_MENU_HTML}</div><div class=entry-content>
    <h2>Flood</h2><p>Short.</p></div><div>{ARTICLE_TEXT}</div><div class=site-footer>{ARTICLE_TEXT}</div></div>""": "Flood Short.",
    f"""<div>{NAV_MENU_HTML}</div><div><p>{ARTICLE_TEXT}</p><p>Nobody was hurt.</p><p>{ARTICLE_TEXT}</p></div><div>{NAV_MENU_HTML}</div>
    <div>All rights reserved.</div>""": f"{ARTICLE_TEXT} Nobody was hurt. {ARTICLE_TEXT}",
    f"<article><p>{ARTICLE_TEXT}</p>{NAV_MENU_HTML}<p>caf&eacute;\n\t&#8364;5&nbsp;<!-- x --><p hidden>no": f"{ARTICLE_TEXT} café €5",
    f"<article>{'<div>' * 5000}{ARTICLE_TEXT * 5000}</span></b><p": ARTICLE_TEXT * 5000,
    f"<article>a<![odd]>b &#{'9' * 5000}; &#{'0' * 5000}65; &amp{'<a ' * 50_000}": "ab \ufffd A &",
    f"<form><nav>{NAV_MENU_HTML}</nav><article><h1>Flood</h1><p>{ARTICLE_TEXT}</article><footer>© Site</footer>": f"Flood {ARTICLE_TEXT}",
    f"<article><header><h1>Flood</h1><p>By a reporter</header><p>{ARTICLE_TEXT}<footer>Share</footer>": f"Flood {ARTICLE_TEXT}",
    f"<h2 class=post-title>Flood</h2><div class=post-meta>Monday</div><div><p>{ARTICLE_TEXT}</div>": f"Flood {ARTICLE_TEXT}",
    f"<div id=content><h1>Flood</h1><div class=story><p>Short.</div><div>{ARTICLE_TEXT}</div></div>": "Flood Short.",
    f"<header><h1>Site</h1></header><div class=comments><h3>Comments</h3><p>{ARTICLE_TEXT}</div>": "",
    f"<header><h1>Site</h1></header><nav>{NAV_MENU_HTML}</nav>": "",
    f"<nav>{NAV_MENU_HTML}</nav>": "",
    "": "",
    None: "",
}


@pytest.fixture(scope="module")
def tree(spark):
    return fit_block_classifier(generate_example_pages(spark))


def test_extracts_text_from_varied_layouts_and_edge_case_rows(spark, tree):
    rows = [*enumerate(PAGES), (None, next(iter(PAGES))), (None, next(iter(PAGES)))]
    pages_df = table(
        spark,
        [(*row, "stale") for row in rows],
        "page_id long, html string, text string",
    )
    extracted_df = extract_main_text(pages_df, tree)
    assert set(extracted_df.columns) == set(pages_df.columns) - {"html"}
    assert_same_rows(
        extracted_df.select("page_id", "text"),
        [(page_id, PAGES[page]) for page_id, page in rows],
    )


def test_most_held_out_examples_match_exactly(spark, tree):
    extracted_df = extract_main_text(
        generate_example_pages(spark, count=300, seed=1), tree
    )
    assert extracted_df.filter("text = array_join(content, ' ')").count() >= 270


def test_training_labels_determine_extracted_blocks(spark):
    page = "<p>one</p><p>one two three</p>"
    schema = "html string, content array<string>"
    for training_rows, expected in (
        ([(page, ["one"]), (None, None)], "one"),
        ([], "one one two three"),
    ):
        tree = fit_block_classifier(table(spark, training_rows, schema))
        assert (
            extract_main_text(table(spark, [(page,)], "html string"), tree).first().text
            == expected
        )


def test_blocks_include_word_count_and_link_density():
    assert [
        block[:3]
        for block in extract_text_blocks("<p>a <a href=x>b</a> c d<p><a name=y>e")
    ] == [
        ("a b c d", 4, 0.25),
        ("e", 1, 0),
    ]


def test_job_extracts_articles_from_sample_data(spark, sample_tables):
    def extract_article_text(page):
        inner_html = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", inner_html)).split())

    texts = [
        (*key, extract_article_text(page))
        for *key, page in stored(sample_tables, "pages", "page_id", "url", "html")
    ]
    extracted_df = queries.page_texts(spark, sample_tables)
    assert physical_plan(extracted_df).count("flatten_pages(") == 1
    assert_same_rows(extracted_df, [(*row, len(row[-1])) for row in texts])
