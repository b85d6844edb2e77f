import html
import re
from itertools import compress, product

import numpy as np
import pytest

from duebook.llm import queries
from duebook.llm.boosting import BoostedTrees
from duebook.llm.dom import parse_pages
from duebook.llm.dom_features import TreeAggregator
from duebook.llm.html_extraction import (
    decode,
    extract_main_text,
    train_general_extractor,
)
from duebook.llm.layouts import generate_page
from duebook.llm.markup import KIND_BITS, read_attributes
from duebook.sizing import create_local_df
from tests.llm.corpora import assert_same_rows, with_conflicting_columns
from tests.llm.sites import SITES

# All pages, articles and reader comments are synthetic.
FIRST_PARAGRAPH = "The harbour reopened on Monday after a winter of repairs, and the first ferry was on time."
SECOND_PARAGRAPH = "Engineers replaced the old piers. The work cost less than planned, the council said."
READER_COMMENT = (
    "I have lived here all my life and have never seen such a waste of money. " * 4
)
MENU = '<ul><li><a href="/">Home</a><li><a href="/news">News</a><li><a href="/s">Sport</a></ul>'
STORY = f"<h1>Harbour reopens</h1><p>{FIRST_PARAGRAPH}</p><h2>Costs</h2><p>{SECOND_PARAGRAPH}</p><p>Fares stay.</p>"
LAYOUTS = {
    "semantic": f"""<header><h1><a href="/">The Post</a></h1><nav>{MENU}</nav></header>
        <div class="cookie-bar">We use cookies to improve your visit. <button>OK</button></div>
        <main><article>{STORY}</article><section id="comments"><h3>2 comments</h3>
        <article><p>{READER_COMMENT}</p></article><article><p>Well said.</p></article></section></main>
        <aside><h3>About us</h3><p>{SECOND_PARAGRAPH}</p></aside><footer>&copy; The Post</footer>""",
    "classes": f"""<div id="page"><div class="topNav">{MENU}</div><div class="col">
        <div class="entry-content">{STORY.replace("<h2>", '<div class="ad-slot">Buy now</div><h2>')}
        <div class="share"><a href="/m">Mail</a> <a href="/p">Print</a></div></div>
        <div class="comment"><div class="comment-body">{READER_COMMENT}</div></div></div>
        <div id="sidebar"><p>{READER_COMMENT}</p></div>
        <div class="site-footer">All rights reserved</div>""",
    "nameless": f"""<div class="x1">{MENU}</div><div class="x2"><div>{STORY}</div></div>
        <div class="x3"><h3>More</h3>{MENU}</div>
        <div>&copy; The Post <a href="/l">Legal</a></div>""",
    "table": f"<table><tr><td>{MENU}<td>{STORY}<tr><td colspan=2><a href='/c'>Contact</a></table>",
    "inside": f"""<form><nav>{MENU}</nav><article>{STORY}<p style="display: none">{FIRST_PARAGRAPH}</p>
        <aside>{SECOND_PARAGRAPH}</aside><form><p>Sign up for our letter.</p><input></form>
        <div class="comments"><p>{READER_COMMENT}</p></div></article></form>""",
    "inline": f"""<article><ins class="adsbygoogle">Buy <span>now</span></ins>
        {STORY.replace("<h1>", "<h1><a href=/harbour>")}
        <span class="ad">Or later</span></article>""",
    "bare": STORY,
}


@pytest.fixture(scope="module")
def model(spark):
    return train_general_extractor(spark)


def extract_texts(spark, model, pages):
    pages_df = create_local_df(
        spark, list(enumerate(pages)), "page_id long, html string"
    )
    return [row.text for row in sorted(extract_main_text(pages_df, model).collect())]


@pytest.mark.parametrize(
    "page, blocks",
    [
        (
            "<p>a<b>b</b>\n c<br>d<p>e &amp;lt; &#233;&nbsp;f &am",
            ["ab c d", "e &lt; é f &am"],
        ),
        (
            "<title>t</title><script>'</p><p>x'</SCRIPT >a<!-- <p>b -->c<style>p{}",
            ["ac"],
        ),
        (
            "<div title='>'>a<p>b</p>c</i></li>1 < 2</div><svg/>d<a href=",
            [*"abc", "1 < 2", "d"],
        ),
        ("a<br>b<br> <br>c<br><br><br>d", ["a b", "c", "d"]),
        ("<p>a <span hidden>b<span>c</span>d</span><x-tip>e</x-tip> f", ["a e f"]),
        ("<p>a<button>never closed<p>b <span class=ad>c</p>d", ["a", "b", "d"]),
        ("<x-page><x-card>a</x-card><x-card><p>b</x-card>c</x-page>", [*"abc"]),
    ],
)
def test_parses_text_blocks_from_malformed_html(page, blocks):
    assert list(filter(None, parse_pages([page]).texts)) == blocks


@pytest.mark.parametrize(
    "tag, attributes, kinds",
    [
        ("div", "id=topnav", ["menu_word"]),
        ("div", "class='SiteFooter adbox'", ["footer_word", "advert_word"]),
        ("div", "class='commentary address overflow-hidden'", []),
        ("div", "class='post has-sidebar tag-legal comments-open'", ["content_word"]),
        ("div", "class='article-body paywall'", ["content_word"]),
        ("div", "class=post-comments", ["content_word", "comment_word"]),
        ("div", "aria-label='Why we share a cookie' data-main=1", []),
        ("h2", "id=legal-notice", []),
        ("cookie-bar", "aria-hidden=true", ["notice_word", "hidden"]),
    ],
)
def test_read_attributes_sets_expected_kind_bits(tag, attributes, kinds):
    assert read_attributes(tag, attributes)[0] == sum(KIND_BITS[kind] for kind in kinds)


def test_boosting_learns_feature_interaction():
    features = np.random.default_rng(0).random((5, 6000), np.float32)
    labels = (features[0] > 0.3) ^ (features[3] > 0.6)
    model = BoostedTrees.fit(features[:, :5000], labels[:5000])
    assert ((model.log_odds(features[:, 5000:]) > 0) == labels[5000:]).mean() > 0.95


def test_decode_finds_optimal_consistent_labelling():
    forest = parse_pages(["<div>a<p>b</p><ul><li>c<li>d</ul></div><div></div><p>e"])
    leaves = np.flatnonzero([bool(text) for text in forest.texts])
    tree = TreeAggregator(forest)
    leaf_subsets = (
        leaves[list(mask)] for mask in product([False, True], repeat=len(leaves))
    )
    labellings = [
        tree.below(np.isin(tree.nodes, subset)) > 0 for subset in leaf_subsets
    ]
    for log_odds in np.random.default_rng(0).normal(size=(200, len(tree.nodes))):
        assert decode(forest, log_odds) == max(labellings, key=log_odds.dot).tolist()


def test_extracts_article_from_handwritten_layouts(spark, model):
    article = "\n\n".join(
        ["Harbour reopens", FIRST_PARAGRAPH, "Costs", SECOND_PARAGRAPH, "Fares stay."]
    )
    actual = dict(zip(LAYOUTS, extract_texts(spark, model, LAYOUTS.values())))
    assert actual == dict.fromkeys(LAYOUTS, article)


def test_extracts_article_from_common_site_layouts(spark, model):
    pages, articles = zip(*SITES.values())
    actual = (text.split("\n\n") for text in extract_texts(spark, model, pages))
    assert dict(zip(SITES, actual)) == dict(zip(SITES, articles))


def test_accuracy_on_held_out_synthetic_pages(spark, model):
    pages = [generate_page(seed) for seed in range(5000, 5200)]
    intersection_chars = 0
    union_chars = 0
    unlabelled_pages = [re.sub(' data-main="."', "", page) for page in pages]
    for page, text in zip(pages, extract_texts(spark, model, unlabelled_pages)):
        forest = parse_pages([page])
        expected = set(compress(forest.texts, forest.annotated))
        actual = set(text.split("\n\n"))
        intersection_chars = intersection_chars + sum(map(len, expected & actual))
        union_chars = union_chars + sum(map(len, expected | actual))
    assert intersection_chars / union_chars > 0.95


def test_extracts_exact_article_text_from_sample_pages(spark, model, data_dir):
    pages_df = queries.read_table(spark, str(data_dir / "sf0.1"), "pages")
    for row in extract_main_text(pages_df, model).collect():
        blocks = re.split(
            "<p>|</h1>", re.search("<article>(.*)</article>", row.html, re.DOTALL)[1]
        )
        texts = (
            " ".join(html.unescape(re.sub("<.*?>", "", block)).split())
            for block in blocks
        )
        assert row.text == "\n\n".join(filter(None, texts))
        assert row.n_chars == len(row.text)


def test_handles_edge_case_pages(spark, model):
    deep_page = "<div>" * 20_000 + f"<article>{STORY}"
    long_page = f"<article>{f'<p>{FIRST_PARAGRAPH}' * 15_000}"
    *empty_texts, deep_text, long_text = extract_texts(
        spark, model, [None, "", f"<nav>{MENU}", deep_page, long_page]
    )
    fragments = [FIRST_PARAGRAPH, f"<p>{FIRST_PARAGRAPH}<p>{SECOND_PARAGRAPH}"]
    assert extract_texts(spark, model, fragments) == [
        FIRST_PARAGRAPH,
        f"{FIRST_PARAGRAPH}\n\n{SECOND_PARAGRAPH}",
    ]
    assert (
        empty_texts == [""] * 3
        and FIRST_PARAGRAPH in deep_text
        and long_text.count(FIRST_PARAGRAPH) == 15_000
    )

    null_df = create_local_df(spark, [(None, None)] * 2, "page_id long, html string")
    pages_df, _ = with_conflicting_columns(null_df, "text", "n_chars")
    result_df = extract_main_text(pages_df, model)
    assert_same_rows(result_df.select("text", "n_chars", "key"), [("", 0, "key")] * 2)
    assert extract_main_text(pages_df.limit(0), model).count() == 0
