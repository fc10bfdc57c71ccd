"""Segment an HTML page into text blocks annotated with the context of their enclosing elements."""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser
from typing import NamedTuple

from hearthmap.llm.html_hints import (
    ARTICLE_NAMES,
    FAINT,
    LIKELY,
    BoilerplateHint,
    BoilerplateCandidate,
    parse_element_names,
)

# HTML tags grouped by their role in text extraction.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PARAGRAPH_TAGS = HEADING_TAGS | frozenset(
    "blockquote caption dd dt figcaption li p pre summary".split()
)
BLOCK_TAGS = PARAGRAPH_TAGS | frozenset(
    "address article aside body center details dialog div dl fieldset figure footer form header hgroup hr html "
    "legend main menu nav ol section table tbody td tfoot th thead tr ul".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
INVISIBLE_TAGS = frozenset(
    "audio button canvas datalist iframe noscript object script select style svg template textarea title video".split()
)
BOILERPLATE_TAGS = frozenset("aside dialog footer header menu nav".split())
# Maps a start tag to the open elements it implicitly closes, in addition to <p>.
IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
DECIMAL_CHARREF_PATTERN = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


class ElementContext(NamedTuple):
    """Context that text inherits from its enclosing elements.

    ``article`` is the 1-based element index of the outermost enclosing <article>, or 0 if there is none.
    ``furniture`` flags definite boilerplate, while ``suspect`` is the innermost boilerplate candidate, which is
    classified later. ``aside_depth`` is the depth of the innermost element of either kind.
    """

    block_tag: str = ""
    block_depth: int = 0
    article: int = 0
    suspect: BoilerplateCandidate | None = None
    aside_depth: int = 0
    marked_depth: int = 0
    furniture: bool = False
    article_header: bool = False
    link: bool = False
    unseen: bool = False


class TextBlock(NamedTuple):
    """Text between two block boundaries. ``shared_depth`` counts the ancestors it shares with the previous block."""

    text: str
    link_share: float
    shared_depth: int
    context: ElementContext


def parse_blocks(html: str) -> list[TextBlock]:
    """Return the visible text blocks in document order, with character references decoded and whitespace collapsed."""
    parser = _BlockParser()
    # HTMLParser rejects very long numeric character references and some marked sections, which HTML treats as comments.
    parser.feed(DECIMAL_CHARREF_PATTERN.sub(r"&#\1", html).replace("<![", "<! ["))
    parser.close()
    parser.end_block()
    return parser.blocks


class _BlockParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.blocks: list[TextBlock] = []
        self.open: list[tuple[str, ElementContext]] = [("", ElementContext())]
        self.open_counts = Counter()
        self.elements = 0
        self.parts: list[str] = []
        self.link_chars = 0
        self.first_context: ElementContext | None = None
        self.shared_depth = 0
        self.after_line_break = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br" and not self.after_line_break:
            self.handle_data(" ")
            self.after_line_break = True
        elif tag == "br":
            self.end_block()
        elif tag in BLOCK_TAGS:
            self.end_block()
            while (
                innermost_tag := self.open[-1][1].block_tag
            ) == "p" or innermost_tag in IMPLIED_END_TAGS.get(tag, ()):
                self.handle_endtag(innermost_tag)
        if tag not in VOID_TAGS:
            self.elements += 1
            self.open_counts[tag] += 1
            self.open.append((tag, self._context_in(tag, dict(attrs))))

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self.end_block()
        closed_tag = None if self.open_counts[tag] else tag
        while closed_tag != tag:
            closed_tag, _ = self.open.pop()
            self.open_counts[closed_tag] -= 1
        if not self.first_context:
            self.shared_depth = min(self.shared_depth, len(self.open) - 1)

    def handle_data(self, data: str) -> None:
        context = self.open[-1][1]
        # Skip inline boilerplate, such as an inline ad, without ending the current block.
        if context.unseen or (
            self.first_context and context.aside_depth > self.first_context.aside_depth
        ):
            return
        if stripped := data.strip():
            if (
                self.first_context
                and context.aside_depth < self.first_context.aside_depth
            ):
                self.end_block()
            self.first_context = self.first_context or context
            self.link_chars += len(stripped) * context.link
            self.after_line_break = False
        self.parts.append(data)

    def end_block(self) -> None:
        if self.first_context:
            text = " ".join("".join(self.parts).split())
            self.blocks.append(
                TextBlock(
                    text,
                    self.link_chars / len(text),
                    self.shared_depth,
                    self.first_context,
                )
            )
            self.shared_depth = len(self.open) - 1
        self.parts, self.link_chars, self.first_context = [], 0, None

    def _context_in(
        self, tag: str, attributes: dict[str, str | None]
    ) -> ElementContext:
        parent = self.open[-1][1]
        in_code = tag not in BLOCK_TAGS and (
            self.open_counts["pre"] or self.open_counts["code"]
        )
        should_parse_names = (
            attributes and not in_code and tag not in ("html", "body", "main")
        )
        tokens, hint = (
            parse_element_names(attributes, tag == "section" or tag in HEADING_TAGS)
            if should_parse_names
            else (set(), None)
        )
        is_article_container = tag in ("article", "main") or (
            tag in BLOCK_TAGS and not tokens.isdisjoint(ARTICLE_NAMES)
        )
        roles = {tag} & BOILERPLATE_TAGS | (hint.words if hint else set())
        is_article_header = roles == {"header"} and (
            is_article_container or parent.marked_depth > 0
        )
        # A nested <article> is usually a comment on the outer one.
        if tag == "form" or (tag == "article" and parent.article):
            hint = hint if hint and hint.strength > LIKELY else BoilerplateHint(LIKELY)
        is_candidate = (
            hint is not None
            and tag not in BOILERPLATE_TAGS
            and (tag in BLOCK_TAGS or hint.strength > FAINT)
        )
        is_hidden = (
            "hidden" in attributes
            or HIDDEN_STYLE_PATTERN.search(attributes.get("style") or "") is not None
        )
        return ElementContext(
            block_tag=tag if tag in BLOCK_TAGS else parent.block_tag,
            block_depth=len(self.open) if tag in BLOCK_TAGS else parent.block_depth,
            article=parent.article or self.elements * (tag == "article"),
            suspect=(
                BoilerplateCandidate(
                    self.elements, parent.suspect, hint, is_article_header
                )
                if is_candidate
                else parent.suspect
            ),
            aside_depth=(
                len(self.open)
                if is_candidate or tag in BOILERPLATE_TAGS
                else parent.aside_depth
            ),
            marked_depth=(
                len(self.open) if is_article_container else parent.marked_depth
            ),
            furniture=(tag in BOILERPLATE_TAGS and not is_article_header)
            or (parent.furniture and tag != "main"),
            article_header=parent.article_header
            or (is_article_header and tag == "header"),
            link=parent.link or (tag == "a" and "href" in attributes),
            unseen=parent.unseen or is_hidden or tag in INVISIBLE_TAGS,
        )
