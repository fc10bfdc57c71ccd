"""Tests for main text extraction on synthetic HTML pages."""

import random
import re

import pytest

from hearthmap.llm.html_blocks import parse_blocks
from hearthmap.llm.html_text import (
    BAD,
    GOOD,
    NEAR_GOOD,
    SHORT,
    BlockThresholds,
    extract_main_text,
    classify_block,
    extract_page_text,
)
from tests.llm.corpus import junk, prose
from tests.support import assert_same_rows, make_df

BLOCKS = [
    "A title",
    "Opening line.",
    prose(60, 1),
    "Indeed.",
    "A heading",
    junk(30, 2),
    prose(70, 3),
    "The end.",
]
TAGS = ["h1", "p", "p", "p", "h2", "p", "p", "p"]
HTML_BLOCKS = [f"<{tag}>{text}</{tag}>" for tag, text in zip(TAGS, BLOCKS, strict=True)]
LINKS = (
    "<ul>" + "".join(f"<li><a href='/{n}'>Section {n}</a>" for n in range(5)) + "</ul>"
)
TEMPLATE_VALUES = {
    "story": "".join(HTML_BLOCKS),
    "title": HTML_BLOCKS[0],
    "top": "".join(HTML_BLOCKS[1:4]),
    "rest": "".join(HTML_BLOCKS[4:]),
}
TEMPLATE_VALUES |= {
    "links": LINKS,
    "other": f"<p>{prose(50, 9)}</p>",
    "legal": "© 2025 Example. All rights reserved.",
}

LAYOUTS = {
    "elements": "<header><h1>Site</h1></header><nav>{links}</nav><main><article>{story}</article><section>{other}"
    "</section></main><aside>{other}</aside><footer>{other}</footer>",
    "classes": "<body class='has-sidebar'><div id='cookie-notice'>{other}</div><div class='post'>{story}</div>"
    "<div class='commentList'>{other}</div><div class='side-bar'>{other}</div></body>",
    "interrupted": "<article><header>{title}<p>By someone</p></header>{top}<div class='ad'>{other}</div>"
    "<div>Advertisement</div><script>'</p>'</script>{rest}<form>{other}</form><div><h3>More</h3>{links}</div>"
    "<article>{other}</article></article>",
    "title outside": "{links}{title}<div class='entry-content'>{top}{rest}</div><div hidden>{other}</div>",
    "teasers": "<article><h2>Teaser</h2>{other}</article><article>{story}</article>",
    "unmarked": "<div>{other}</div><div>{links}</div><div><div>{story}</div><div><h3>Readers</h3>{other}</div></div>"
    "<div>{legal}</div>",
    "comments": "<div id=content>{story}<h3><b>3 Comments</b></h3>{other}<div>{other}{other}</div></div>",
    "table": "<table><tr><td>{links}<td>{story}<td>Buy now<tr><td>{legal}</table>",
    "flat": "<div>Welcome</div>{links}{story}{links}<div>Contact us</div><p>{legal}</p>",
    "in a form": "<form><div>{links}</div><div>{story}</div><div>{legal}</div></form>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    assert (
        extract_page_text(LAYOUTS[layout].format(**TEMPLATE_VALUES)).split("\n")
        == BLOCKS
    )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_without_class_or_id_attributes(layout):
    # Remove the inline ad: without its class, its prose is indistinguishable from an article paragraph.
    page = re.sub(
        r" (class|id)=[^>]+",
        "",
        LAYOUTS[layout].replace("<div class='ad'>{other}</div>", ""),
    )
    assert extract_page_text(page.format(**TEMPLATE_VALUES)).split("\n") == BLOCKS


@pytest.mark.parametrize("title", ["h1", "h2"])
@pytest.mark.parametrize(
    "opening",
    [
        "<div class='content-sidebar-wrap'>",
        "<div class='page sidebar-right'>",
        "<div class='header-fixed'>",
        "<div class='content header-fixed'>",
        "<app-root class='site nav-closed'><div class='menu-open'>",
        "<article class='post comments-open'>",
        "<article class='story share-enabled'>",
        "<article><article>",
        "<form>",
    ],
)
def test_keeps_article_container_with_boilerplate_tag_or_class(opening, title):
    article_html = TEMPLATE_VALUES["story"].replace("h1", title)
    comments_html = TEMPLATE_VALUES["other"] * 12
    page = f"<div id=cookie-notice>{TEMPLATE_VALUES['other']}</div>{opening}{article_html}<div class=comments>{comments_html}</div>"
    assert extract_page_text(page).split("\n") == BLOCKS


@pytest.mark.parametrize(
    ("section", "blocks"),
    [
        (
            "<section id='binary-search'><h2>Halving</h2>{p}<p>So.</p></section>",
            ["Halving", "{p}", "So."],
        ),
        ("<section id='side-effects'>{p}</section>", ["{p}"]),
        (
            "<section id='cookies'><h2 id='cookies-1'>Cookies</h2>{p}</section>",
            ["Cookies", "{p}"],
        ),
        (
            "<pre>x = 1 <span class='hljs-comment'># one</span></pre>{p}",
            ["x = 1 # one", "{p}"],
        ),
        ("<h2>Comments</h2>{p}<h2>Loops</h2>{p}", ["Comments", "{p}", "Loops", "{p}"]),
        ("<h2>Comments</h2>{p}<pre># so</pre>", ["Comments", "{p}", "# so"]),
        (
            "<section id=comments><h2>Comments</h2>{p}</section><section><h2>B</h2>{p}",
            ["Comments", "{p}", "B", "{p}"],
        ),
        ("<ol class='commentlist'><li>{p}<li>{p}</ol>", []),
        ("<div id='disqus_thread'>{p}{p}</div>", []),
        ("<section><h2>2 responses</h2>{p}{p}</section>", []),
        ("<h2>Comments</h2><div><h2>Ann</h2>{p}</div><h2>Leave a reply</h2>{p}", []),
        ("<section id=comments><h2>Your say</h2>" + "{p}" * 20 + "</section>", []),
    ],
)
def test_keeps_article_sections_and_drops_reader_comments(section, blocks):
    text = prose(50, 4)
    page = f"<article>{TEMPLATE_VALUES['story']}{section.format(p=f'<p>{text}</p>')}</article>"
    assert extract_page_text(page).split("\n") == BLOCKS + [
        block.format(p=text) for block in blocks
    ]


def test_classifies_blocks_by_length_stop_words_and_link_density():
    texts = [
        prose(60, 1),
        prose(25, 1),
        "Short.",
        "keyword " * 40,
        f"<a href=x>{prose(60, 1)}</a>",
        "日本語の文章。" * 40,
    ]
    blocks = parse_blocks("".join(f"<div>{text}</div>" for text in texts))
    assert [classify_block(block, BlockThresholds()) for block in blocks] == [
        GOOD,
        NEAR_GOOD,
        SHORT,
        BAD,
        BAD,
        GOOD,
    ]


def test_short_blocks_inherit_neighbor_classification():
    good_block = f"<div>{prose(60, 1)}</div>"
    page = f"{LINKS}<div>Lost</div>{LINKS}{good_block}<div>Kept</div><div>Too</div>{good_block}"
    assert extract_page_text(page).split("\n") == [
        prose(60, 1),
        "Kept",
        "Too",
        prose(60, 1),
    ]


def test_decodes_html_entities_and_collapses_whitespace():
    page = "<title>No</title><article><p> a&amp;lt;\n\t<b>b</b>c&#233;&nbsp;<!-- no -->d<br>e<br> <br>f<p><i>g"
    assert extract_page_text(page) == "a&lt; bcé d e\nf\ng"


def test_malformed_html_does_not_raise():
    rng = random.Random(0)
    fragments = "< </ > <! <![ <!-- --> <? & &# &#xD800; &#99999999999; <p> </p> <li> <td> <a href= ' \" <h1> <article> <br>"
    fragments = [
        *fragments.split(),
        "</article>",
        "<script>",
        "<form>",
        " text ",
        "\0",
        prose(60, 1),
        f"&#{'9' * 5000};",
    ]
    fragments += [
        "<i class=ad>",
        "<div class=header>",
        "<section id=side-note>",
        "<h2>Comments</h2>",
    ]
    for _ in range(5000):
        extract_page_text("".join(rng.choices(fragments, k=rng.randrange(14)))).encode()


def test_handles_edge_case_pages(spark):
    paragraphs = [prose(40, seed) for seed in range(3000)]
    cases = [
        (None, ""),
        ("", ""),
        (f"<nav>{LINKS}</nav>", ""),
        ("<article>Hi", "Hi"),
        ("<article>Hi", "Hi"),
    ]
    cases += [
        ("<article><p>" + "<p>".join(paragraphs), "\n".join(paragraphs)),
        ("<div>" * 50_000 + prose(60, 1), prose(60, 1)),
    ]
    pages_df = make_df(
        spark,
        "page_id bigint, html string, text int",
        [(None, html, 1) for html, _ in cases],
    )
    assert_same_rows(extract_main_text(pages_df), [(None, *case) for case in cases])
    assert extract_main_text(pages_df.limit(0)).count() == 0
