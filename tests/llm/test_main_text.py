"""Tests for article extraction across page layouts. All pages are synthetic."""

import random
import re
from html import unescape

import pyarrow.parquet as pq
import pytest

from embergrid.llm.main_text import (
    ScoredTree,
    WeightedPage,
    extract_main_text,
    main_text,
)
from tests.llm.support import make_docs_df
from tests.support.compare import assert_same_rows

FIRST = "The ferry left at dawn, as it does every day, and crossed the sound in under an hour, despite the wind."
SECOND_PARAGRAPH = "By noon, the harbour was full, and the market, which had opened late, sold all of its fish and bread."
BOILERPLATE_TEXT = "Elsewhere on this site, a paragraph of some length, with commas, stands beside the article."
PARAGRAPHS_HTML = f"<p>{FIRST}</p><p>Yes.</p><p>{SECOND_PARAGRAPH}</p>"
BODY = f"<h1>Title</h1>{PARAGRAPHS_HTML}"
POST = f"<h2>Title</h2>{PARAGRAPHS_HTML}"
LINKS_HTML = (
    "<ul>"
    + "<li><a href='/x'>Another story, with a long title, to read next</a>" * 6
    + "</ul>"
)
COMMENTS_HTML = f"<div><p>{BOILERPLATE_TEXT} {BOILERPLATE_TEXT}</p></div>" * 8

LAYOUTS = {
    "semantic": f"<header><h1>Site</h1>{BOILERPLATE_TEXT}</header><nav>{LINKS_HTML}</nav><article>{BODY}</article><footer>{BOILERPLATE_TEXT}",
    "classes": f"<div id='sideBar'><p>{BOILERPLATE_TEXT}</div><div class='post'>{BODY}</div><div id='comments'>{COMMENTS_HTML}</div>",
    "no names": f"<div><div>{LINKS_HTML}</div><div>{BODY}</div><div><p>{BOILERPLATE_TEXT}</p>{LINKS_HTML}</div></div><div>Imprint</div>",
    "table": f"<table><tr><td>{LINKS_HTML}<td>{BODY}<tr><td>Imprint</table>",
    "line breaks": f"<div>{LINKS_HTML}</div><div>Title<br>{FIRST}<br><br>Yes.<br/>{SECOND_PARAGRAPH}</div>",
    "furniture inside": f"""<main><h1>Title</h1><div class="ad-slot">{BOILERPLATE_TEXT}</div><p>{FIRST}<script>a = "<p>x"</script>
        <aside>{BOILERPLATE_TEXT}</aside><form><p>{BOILERPLATE_TEXT}</form><p>Yes.<span hidden>No.</span><p>{SECOND_PARAGRAPH}{LINKS_HTML}</main>""",
    "sections": f"<article><h1>Title</h1><section><p>{FIRST}<p>Yes.</section><section><p>{SECOND_PARAGRAPH}</section></article>",
    "siblings": f"""<h1>Title</h1><div class="part"><p>{FIRST}<p>Yes.</div><div>Buy now</div>
        <div class="part"><p>{SECOND_PARAGRAPH}</div><div>{LINKS_HTML}</div>""",
    "short text between": f"<div class='part'><h1>Title</h1><p>{FIRST}<p></div><p>Yes.<div class='part'><p>{SECOND_PARAGRAPH}",
    "wrapped paragraphs": f"<div><h1>Title</h1><div><p>{FIRST}</div><div><p>Yes.</div><div><p>{SECOND_PARAGRAPH}</div></div>{LINKS_HTML}",
    "misleading wrappers": f"<form><div class='has-sidebar'><div class='ad-margins'>{BODY}</div></div></form>",
    "unnamed comments": f"<article>{BODY}</article><div>{COMMENTS_HTML}</div>",
    "notice": f"<div class='cookie-banner'><p>{BOILERPLATE_TEXT * 5}</div><div>{BODY}</div><div style='display: none'>{BOILERPLATE_TEXT}",
    "own header": f"<header>Site</header><article><header><h1>Title</h1><p>{FIRST}</header><p>Yes.<p>{SECOND_PARAGRAPH}",
    "header beside the text": f"<div><header><h1>Title</h1><p>{FIRST}</header><p>Yes.<p>{SECOND_PARAGRAPH}</div>",
    "titled advert": f"<article>{BODY}<div class='newsletter-cta'><h3>Join</h3><p>{BOILERPLATE_TEXT}</div></article>",
    "named own header": f"<div class='post'><div class='entry-header'><h1>Title</h1></div>{PARAGRAPHS_HTML}</div>",
    "topic like a sidebar": f"<article><h1>Title</h1><p>{FIRST}<section id='side-effects'>Yes.</section><p>{SECOND_PARAGRAPH}",
    "topic like links": f"<article><h1>Title</h1><p>{FIRST}<div id='related-work'><h2>Yes.</h2><p>{SECOND_PARAGRAPH}</div>",
    "topic like comments": f"<article><h1>Title</h1><p>{FIRST}<section id='discussion'><h2>Yes.</h2><p>{SECOND_PARAGRAPH}",
    "anchored heading": f"<div><h1>Title</h1><p>{FIRST}<h2 id='navigation'>Yes.</h2><p>{SECOND_PARAGRAPH}</div>",
    "line of code": f"<div><h1>Title</h1><p>{FIRST}<pre><div><span class='comment'>Yes.</span></div></pre><p>{SECOND_PARAGRAPH}",
    "table head": f"<div><h1>Title</h1><p>{FIRST}<table><tr class='header'><th>Yes.</table><p>{SECOND_PARAGRAPH}</div>",
    "table cell": f"<article><h1>Title</h1><p>{FIRST}<table><tr><td class='comment'>Yes.</table><p>{SECOND_PARAGRAPH}",
    "state in a class": f"<div><p>{BOILERPLATE_TEXT}</div><article class='post comments-open'>{POST}</article>",
    "layout in a class": f"<div class='content-sidebar-wrap'><div>{POST}</div><div class='sidebar'><p>{BOILERPLATE_TEXT * 3}",
    "all in furniture": f"<div class='widget'><div>{POST}</div><div id='comments'>{COMMENTS_HTML}</div></div><p>Imprint",
    "linked quotation": f"<article><h1>Title</h1><p>{FIRST}<blockquote><a href='/'>Yes.</a></blockquote><p>{SECOND_PARAGRAPH}",
    "inline advert": f"<article>{BODY}<span class='ad'>{BOILERPLATE_TEXT}</span><div class='share-now'><a href='/'>Send</a></div>",
    "comments inside": f"<article>{POST}<section id='comments'><h2>Replies</h2>{COMMENTS_HTML * 20}</section></article>",
    "comments as articles": f"<div>{POST}</div>"
    + f"<article class='comment'><p>{BOILERPLATE_TEXT * 4}</article>" * 3,
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_without_boilerplate(layout):
    html = f"<!DOCTYPE html><html><head><title>Site</title><style>p {{}}</style></head><body>{LAYOUTS[layout]}"
    assert main_text(html) == f"Title\n{FIRST}\nYes.\n{SECOND_PARAGRAPH}"


def test_normalizes_entities_whitespace_and_inline_markup():
    html = "<p> Fish&nbsp;&amp;\n <b>ch</b>ips, <a href='/'>here</a> &#8211; &lt;now&gt;<!-- x --><![odd]><p><i>Next"
    assert main_text(html) == "Fish & chips, here – <now>\nNext"


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (
            'It closed at <span class="share-price">42 dollars</span> today.',
            "It closed at 42 dollars today.",
        ),
        ('<pre>x = 1 <span class="hljs-comment"># set x</span></pre>', "x = 1 # set x"),
        ('<pre><span class="comment"># only this</span></pre>', "# only this"),
        (
            "<article><header><h1>Title</h1><p>lead</p></header><p>body</p></article>",
            "Title\nlead\nbody",
        ),
        (
            '<div class="content-sidebar-wrap"><h2>Title</h2><p>body</p></div>',
            "Title\nbody",
        ),
        (f'<div class="ad">{BOILERPLATE_TEXT}</div>', ""),
        (f'<div class="ad">{POST}</div><article></article>', ""),
        (
            f'<div><h2>Title</h2><p>Short.</div><div id="comments">{COMMENTS_HTML}</div>',
            "Title\nShort.",
        ),
    ],
)
def test_short_pages(html, text):
    assert main_text(html) == text


def test_score_ties_resolve_to_first_container():
    for first, second in ((FIRST, FIRST.upper()), (FIRST.upper(), FIRST)):
        html = f"<main><article><p>{first}</article></main><div><article><p>{second}</article></div>"
        assert main_text(html) == first


def test_scores_match_recursive_reference():
    rng = random.Random(0)
    depth_weights = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)

    def generate_section(depth):
        """Return a random section's HTML, its paragraphs as (relative depth, text, link text), and all scores in document order."""
        html, paragraphs, scores = "", [], []
        for _ in range(rng.randint(1, 3)):
            if depth and rng.random() < 0.7:
                child_html, child_paragraphs, child_scores = generate_section(depth - 1)
                html = html + child_html
                scores = scores + child_scores
                paragraphs += [
                    (level + 1, text, link_text)
                    for level, text, link_text in child_paragraphs
                ]
            else:
                plain_text, link_text = "".join(
                    rng.choices("aaaaaaaab,", k=rng.randint(1, 400))
                ), "c" * rng.choice([0, 9, 90])
                html += f"<p>{plain_text}<a href='/'>{link_text}</a></p>"
                paragraphs.append((0, plain_text + link_text, link_text))
        content_score = sum(
            depth_weights[level]
            * min(len(text) / 25, 1)
            * (1 + text.count(",") + min(len(text) / 100, 3))
            * (1 - len(link_text) / len(text))
            for level, text, link_text in paragraphs
            if level < len(depth_weights)
        )
        link_density = sum(len(link_text) for *_, link_text in paragraphs) / sum(
            len(text) for _, text, _ in paragraphs
        )
        return (
            f"<section>{html}</section>",
            paragraphs,
            [content_score * (1 - link_density), *scores],
        )

    for _ in range(40):
        html, _, expected = generate_section(6)
        tree = ScoredTree(WeightedPage(html))
        scores = [
            tree.score(i)
            for i, element in enumerate(tree.elements)
            if element.tag == "section"
        ]
        assert scores == pytest.approx(expected)


def test_extracts_article_element_from_corpus_pages(corpus_dir):
    for html in pq.read_table(f"{corpus_dir}/pages.parquet")["html"].to_pylist():
        blocks = re.split(
            r"</?(?:p|h1|br)>",
            "".join(re.findall(r"(?s)<article>(.*)</article>", html or "")),
        )
        lines = (
            " ".join(unescape(re.sub(r"</?[a-z][^>]*>", "", block)).split())
            for block in blocks
        )
        assert main_text(html or "") == "\n".join(filter(None, lines))


def test_edge_case_rows(spark):
    rows = [
        (1, "a", None, ""),
        (2, None, "", ""),
        (None, "c", "plain 😀", "plain 😀"),
        (4, "d", f"<nav>{LINKS_HTML}", ""),
    ]
    rows += [
        (5, "deep", "<div><b>" * 20_000 + FIRST, FIRST),
        (6, "long", f"<p>{FIRST}" * 9999, "\n".join([FIRST] * 9999)),
    ]
    rows += [(7, "twice", "<p>x", "x")] * 2
    pages = make_docs_df(
        spark, rows, "page_id BIGINT, url STRING, html STRING, text STRING"
    )
    assert_same_rows(
        extract_main_text(pages),
        [(page_id, url, text, len(text)) for page_id, url, _, text in rows],
    )
    assert extract_main_text(pages.limit(0)).count() == 0
