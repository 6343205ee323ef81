"""Tests for HTML main text extraction. All pages defined in this module are synthetic."""

from __future__ import annotations

import html
import re
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.helpers import to_multiset, read_sample_rows
from wickline.llm import queries
from wickline.llm.html_text import extract_main_text, extract_page_text

ONE = "The river rose overnight, and by morning the lower town, mill and all, stood in water. Nobody was hurt."
TWO = "Engineers had warned of it for years. Their reports, three in all, were filed and, it seems, forgotten."
ARTICLE_HTML = f"<h1>Flood</h1><p>{ONE}</p><p>Yes.</p><p>{TWO}</p>"
ARTICLE_TEXT = f"Flood\n{ONE}\nYes.\n{TWO}"
NAV_LINKS_HTML = (
    "<ul>"
    + "".join(
        f'<li><a href="/">{name} and more</a></li>'
        for name in ("Home", "World", "Sport")
    )
    + "</ul>"
)
COMMENTS_HTML = (
    "<p>Well, I never! My uncle said so, too, and nobody, but nobody, would listen to him, would they?</p>"
    * 12
)

LAYOUTS = {
    "semantic": f"<header><h1>Gazette</h1><p>All the news.</p></header><nav>{NAV_LINKS_HTML}</nav><main><article>{ARTICLE_HTML}"
    f"</article><aside>{COMMENTS_HTML}</aside></main><footer>Printed here.</footer>",
    "named_divs": f'<div id="siteHeader">Gazette</div><div class="cookie-notice"><p>{TWO}</p></div><div class="post">'
    f'{ARTICLE_HTML}<div class="ad">Buy boots, now.</div></div><div id="comments">{COMMENTS_HTML}</div>',
    "unnamed_divs": f'<div class="x1">{NAV_LINKS_HTML}</div><div class="k">We use small files.</div><div class="q">{ARTICLE_HTML}</div>'
    f'<div class="z"><h3>Readers say</h3>{COMMENTS_HTML}</div><div class="f">Printed here.</div>',
    "bare_divs": f"<div>{NAV_LINKS_HTML}</div><div>Buy boots.</div><div>{ARTICLE_HTML}</div><div><p>Printed here.</p></div>",
    "divs_as_paragraphs": f"<div>{NAV_LINKS_HTML}</div><div><h1>Flood</h1><div>{ONE}</div><div>Yes.</div><div>{TWO}</div></div>"
    "<div>Printed here.</div>",
    "table": f"<table><tr><td>{NAV_LINKS_HTML}<td><h1>Flood</h1>{ONE}<br><br>Yes.<br>{TWO}<td>Buy boots."
    "<tr><td>Printed here.</table>",
    "wrapped": f'<form><div class="sidebar-layout"><div>{ARTICLE_HTML}</div>'
    f'<div class="sidebar">{COMMENTS_HTML}</div></div></form>',
    "split_article": f'<article><header><h1><a href="/">Flood</a></h1><p>By us</p></header><div class="lead"><p>{ONE}'
    f'</p></div><form><p>Join us, today.</p></form><div class="rest"><p>Yes.<p>{TWO}</div>{NAV_LINKS_HTML}'
    f'<section class="comments"><article>{COMMENTS_HTML}</article></section></article>',
    "comments_in_main": f"<main><div>{ARTICLE_HTML}</div><div><h2>Readers say</h2><div>{COMMENTS_HTML}</div></div></main>",
    "headline_apart": '<title>Flood: Us</title><div class="header"><h2><a href="#">Flood</a></h2></div>'
    f'<div class="text has-comments tag-social"><p>{ONE}<p>Yes.<p>{TWO}</div>',
    "comment_list": f'<div>{ARTICLE_HTML}<ol class="commentlist"><li>{COMMENTS_HTML}</ol><div itemprop="comment">{COMMENTS_HTML}</div>',
    "counted_comments": f"<article>{ARTICLE_HTML}<section><h3>12 Responses</h3><div>{COMMENTS_HTML}</div></section></article>",
    "comments_beside_the_story": f"<main>{ARTICLE_HTML}<h2>Comments (2)</h2>{COMMENTS_HTML}<h2>Leave a reply</h2><p>Be kind.</main>",
    "comments_as_articles": f"<article>{ARTICLE_HTML}<section><article>{COMMENTS_HTML}</article></section></article>",
    "labelled_adverts": f'<article>{ARTICLE_HTML}<div aria-label="Advertisement"><p>{ONE}</div><div aria-hidden="true">{TWO}'
    '</div><ins class="adsbygoogle">Buy boots.</ins></article>',
    "marked_sections": f"<![foo[ x ]]><![ 1 ]><![if !IE]>{ARTICLE_HTML}<![endif]><![CDATA[ x ]]>",
    "unseen": f'<title>No</title><style>p{{}}</style>{ARTICLE_HTML}<script>"<p>{ONE}</p>"</script><!-- <p>{ONE} -->'
    f'<p hidden>{ONE}</p><div style="display: none"><p>{ONE}</div><noscript><p>{ONE}</p></noscript>',
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_every_layout(layout):
    assert (
        extract_page_text(f"<!DOCTYPE html><html><body>{LAYOUTS[layout]}")
        == ARTICLE_TEXT
    )


def test_falls_back_to_ratios_without_semantic_hints():
    page = f'<div id="a">Buy boots</div><div id="b"><p>{ONE}<p>Yes.<p>{TWO}</div><div id="c"><p>Printed here</div>'
    assert extract_page_text(page) == f"{ONE}\nYes.\n{TWO}"
    assert extract_page_text(page, threshold=0.01).startswith("Buy boots")


def test_smoothing_keeps_short_blocks_adjacent_to_paragraphs():
    page = f"<div><p>{ONE}<h2>Losses</h2><ul><li>a cart<li>two hens</ul><table><tr><td>12</table><pre>x  y</pre></div>"
    assert extract_page_text(page) == f"{ONE}\nLosses\na cart\ntwo hens\n12\nx y"


def test_keeps_content_sections_that_resemble_boilerplate():
    page = f'<article>{ARTICLE_HTML}<h2 id="comments">Comments</h2><p>{ONE}<h2 id="market-share">Shares</h2><p>{TWO}</article>'
    assert extract_page_text(page) == f"{ARTICLE_TEXT}\nComments\n{ONE}\nShares\n{TWO}"
    assert (
        extract_page_text(
            f"<article><h1>Flood</h1><article><p>{ONE}</article></article>"
        )
        == f"Flood\n{ONE}"
    )


@pytest.mark.parametrize(
    "rest", ['<a href="/next', "</", "<!-- <p>Not yet.</p>", "<b a", '<a b=">" ']
)
def test_ignores_truncated_trailing_markup(rest):
    assert (
        extract_page_text(f"<p>{ONE}{rest}")
        == extract_page_text(f"<p>{ONE}{rest * 50_000}")
        == ONE
    )


def test_handles_entities_inline_markup_and_whitespace():
    page = "<p> Caf&eacute; &amp;lt;\n\t<b>bo</b>ld&#x1F600;&nbsp; <a href='>'>link</a>, 1 < 2 <i class=ad>Buy</i>"
    assert extract_page_text(page) == "Café &lt; bold😀 link, 1 < 2"


@given(
    st.lists(
        st.sampled_from(
            re.findall("<[^>]*>|[^<]{1,9}", "".join(LAYOUTS.values()))
            + ["<", "<![", "&#", "</"]
        )
    )
)
def test_malformed_markup_yields_whitespace_normalized_blocks(fragments):
    text = extract_page_text("".join(fragments))
    assert not text or all(
        block and block == " ".join(block.split()) for block in text.split("\n")
    )


def test_handles_null_empty_duplicate_deeply_nested_and_long_pages(spark):
    cases = [
        (1, None, ""),
        (2, "", ""),
        (3, f"<nav>{NAV_LINKS_HTML}</nav><footer>Us.</footer>", ""),
        (None, "plain", "plain"),
    ]
    cases += [
        (4, ARTICLE_HTML, ARTICLE_TEXT),
        (4, ARTICLE_HTML, ARTICLE_TEXT),
        (5, "<div><b>" * 20_000 + ARTICLE_HTML, ARTICLE_TEXT),
    ]
    cases += [
        (6, f"<p>{ONE}" * 20_000, "\n".join([ONE] * 20_000)),
        (7, f"a&#{'1' * 5000};", "a�"),
    ]
    pages_df = spark.createDataFrame(
        [case[:2] for case in cases], "page_id long, html string"
    )
    assert to_multiset(extract_main_text(pages_df)) == Counter(cases)


def test_page_texts_query_extracts_sample_articles(spark, sample):
    expected = Counter()
    for page in read_sample_rows(sample, "pages"):
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        )
        text = "\n".join(
            " ".join(html.unescape(block).split()) for block in blocks if block.strip()
        )
        expected[page["page_id"], page["url"], text, len(text)] += 1
    assert to_multiset(queries.page_texts(spark, sample)) == expected
