"""Extract the main text of web pages with two-pass, rule-based block classification (Pomikálek, 2011).

The first pass classifies each text block independently by its length, stop word density and link
density. The second pass resolves short and borderline blocks from their nearest good or bad
neighbors. Elements such as ``<nav>`` and ``<article>`` are used as signals in both passes. A name such as
``class="sidebar"`` only makes its element a boilerplate candidate, which the first-pass results can exempt.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame

from hearthmap.llm.frames import per_text
from hearthmap.llm.html_blocks import (
    HEADING_TAGS,
    PARAGRAPH_TAGS,
    TextBlock,
    parse_blocks,
)
from hearthmap.llm.html_hints import (
    FAINT,
    BOILERPLATE_NAMES,
    OUTRIGHT,
    BoilerplateCandidate,
)
from hearthmap.llm.word_lists import STOP_WORDS

GOOD = "good"
NEAR_GOOD = "near good"
SHORT = "short"
BAD = "bad"

# Scripts written without spaces, in which stop words cannot be detected: Thai, kana and Han.
UNSPACED_SCRIPT_PATTERN = re.compile(r"[฀-๿぀-ヿ一-鿿]")

# Headings that start a non-article section (e.g. comments), and one-word headings that an article may also use.
TRAILING_SECTION_PATTERN = re.compile(
    r"(\d+ |one |no |readers?'? |user )?(comments?|kommentare?|commentaires?|comentarios?|replies)[\W\d]*"
    r"|(\d+|one|no) (comments?|responses?|repl(y|ies)|thoughts?)( (on|to) [\"“‘'].*|\W*)"
    r"|(leave a (comment|reply)|related (articles|posts|stories))[\W\d]*",
    re.IGNORECASE,
)
TOPIC_WORD_PATTERN = re.compile(r"[^\W\d]+")

# Prose this many times longer than other prose is treated as the article, regardless of markup.
DOMINANCE_RATIO = 4


@dataclass(frozen=True)
class BlockThresholds:
    """First-pass thresholds: lengths in characters, stop word densities and link densities."""

    short_length: int = 70
    long_length: int = 200
    low_stop_share: float = 0.10
    high_stop_share: float = 0.18
    max_link_share: float = 0.33
    max_paragraph_link_share: float = 0.7
    stop_words: frozenset[str] = STOP_WORDS


def extract_main_text(
    pages: DataFrame, thresholds: BlockThresholds = BlockThresholds()
) -> DataFrame:
    """Add a ``text`` column with the article extracted from ``html``, one line per block, without a shuffle.

    Character references are decoded and whitespace within a block is collapsed. Null or empty pages,
    and pages without an article, yield an empty string. Malformed markup is parsed on a best-effort basis,
    with no limit on page length or nesting depth. Other columns (including nulls) and duplicate rows are
    preserved, an existing ``text`` column is overwritten, and empty input yields an empty result.
    """

    def extract_batch(batch: pa.Array) -> pa.Array:
        return pa.array(
            [extract_page_text(html, thresholds) for html in batch.tolist()],
            pa.string(),
        )

    return pages.withColumn("text", per_text(extract_batch, "string", "html"))


def extract_page_text(
    html: str, thresholds: BlockThresholds = BlockThresholds()
) -> str:
    """Extract the article text from a single page."""
    blocks = parse_blocks(html)
    labels = [classify_block(block, thresholds) for block in blocks]
    blocks = _mark_boilerplate(blocks, labels, thresholds)
    labels = [
        BAD if block.context.furniture else label
        for block, label in zip(blocks, labels, strict=True)
    ]
    for index in list(_find_trailing_sections(blocks, labels)):
        labels[index] = BAD
    article_indices = _find_article_blocks(blocks, labels)
    labels = [
        label if index in article_indices else BAD for index, label in enumerate(labels)
    ]
    return "\n".join(
        block.text
        for block in _filter_by_neighbors(blocks, _ensure_good_block(blocks, labels))
    )


def classify_block(block: TextBlock, thresholds: BlockThresholds) -> str:
    """Classify a block (first pass). Low stop word density rejects only long blocks outside paragraphs and marked articles."""
    text, link_density, _, context = block
    is_heading = context.block_tag in HEADING_TAGS
    is_paragraph = context.block_tag in PARAGRAPH_TAGS
    if context.furniture or (context.article_header and not is_heading):
        return BAD
    if link_density > thresholds.max_link_share:
        is_linked_title = context.block_tag == "h1" and context.marked_depth
        is_linked_prose = (
            context.block_tag == "p"
            and link_density <= thresholds.max_paragraph_link_share
        )
        return SHORT if is_linked_title or is_linked_prose else BAD
    if "©" in text and not context.marked_depth and len(text) < thresholds.short_length:
        return BAD
    if len(text) < thresholds.short_length or is_heading:
        return BAD if text.lower() in BOILERPLATE_NAMES and not is_paragraph else SHORT
    words = text.lower().replace(",", "").replace(".", "").split()
    stop_word_density = sum(map(thresholds.stop_words.__contains__, words)) / max(
        len(words), 1
    )
    if stop_word_density >= thresholds.high_stop_share or 2 * len(
        UNSPACED_SCRIPT_PATTERN.findall(text)
    ) > len(text):
        return GOOD if len(text) >= thresholds.long_length else NEAR_GOOD
    if stop_word_density >= thresholds.low_stop_share:
        return NEAR_GOOD
    return (
        SHORT
        if is_paragraph or context.marked_depth or len(text) < thresholds.long_length
        else BAD
    )


def _mark_boilerplate(
    blocks: list[TextBlock], labels: list[str], thresholds: BlockThresholds
) -> list[TextBlock]:
    """Mark blocks inside candidate elements as boilerplate, unless the first-pass labels exempt the element.

    An element is exempt if it contains the title and a substantial share of the text, if its id just repeats
    its heading, or if its name is only a weak hint and it contains prose. If no element contains the title,
    one that contains nearly all the text is exempt.
    """
    prose_lengths = Counter()
    with_title = set()
    exempt = set()
    candidates = set()
    for block, label in zip(blocks, labels, strict=True):
        candidate, tag = block.context.suspect, block.context.block_tag
        for ancestor in _iter_unvisited_ancestors(candidate, candidates):
            if tag in HEADING_TAGS and ancestor.hint.is_anchor_of(block.text):
                exempt.add(ancestor)
        if label != BAD and tag == "h1":
            with_title.update(_iter_unvisited_ancestors(candidate, with_title), [None])
        if label in (GOOD, NEAR_GOOD) or (label == SHORT and tag == "p"):
            prose_lengths[candidate] += len(block.text)
    outermost_first = sorted(candidates, key=lambda candidate: candidate.number)
    weak_candidates = (
        candidate for candidate in candidates if candidate.hint.strength == FAINT
    )
    exempt.update(
        candidate
        for candidate in weak_candidates
        if prose_lengths[candidate] >= thresholds.short_length
    )

    max_length = max(map(prose_lengths.__getitem__, with_title), default=0)
    wrappers = [
        candidate
        for candidate in with_title
        if candidate
        and _is_content_wrapper(candidate, prose_lengths[candidate], max_length)
    ]
    if not max_length:
        eligible = [
            candidate
            for candidate in outermost_first
            if candidate.hint.strength < OUTRIGHT
        ]
        outermost = (
            candidate
            for candidate in eligible
            if not candidate.outer
            or prose_lengths[candidate.outer] < thresholds.long_length
        )
        largest = max(outermost, key=prose_lengths.__getitem__, default=None)
        wrappers = [largest] * (
            prose_lengths[largest] > DOMINANCE_RATIO * prose_lengths[None]
        )
    article_ancestors = set()
    for wrapper in wrappers:
        exempt.update(_iter_unvisited_ancestors(wrapper, article_ancestors))

    # Maps each candidate to (drop its headings, drop its other blocks).
    drop_flags = {None: (False, False)}
    for candidate in outermost_first:
        is_boilerplate, (drop_headings, drop_others) = (
            candidate not in exempt,
            drop_flags[candidate.outer],
        )
        drop_flags[candidate] = (
            drop_headings or (is_boilerplate and not candidate.heads_article),
            drop_others or is_boilerplate,
        )
    return [
        (
            block._replace(context=block.context._replace(furniture=True))
            if drop_flags[block.context.suspect][
                block.context.block_tag not in HEADING_TAGS
            ]
            else block
        )
        for block in blocks
    ]


def _is_content_wrapper(
    candidate: BoilerplateCandidate, prose_length: int, max_prose_length: int
) -> bool:
    """Return whether a candidate that contains the title also has enough prose to be the content wrapper.

    Page and article headers contain a title too, so an element named as a header must have the most prose.
    """
    is_header = candidate.heads_article or candidate.hint.strength == OUTRIGHT
    return (
        prose_length > 0
        and prose_length * (1 if is_header else DOMINANCE_RATIO) >= max_prose_length
    )


def _iter_unvisited_ancestors(
    candidate: BoilerplateCandidate | None, visited: set[BoilerplateCandidate]
) -> Iterator[BoilerplateCandidate]:
    """Yield a candidate and its ancestors, adding each to ``visited`` and stopping at the first already in it."""
    while candidate and candidate not in visited:
        visited.add(candidate)
        yield candidate
        candidate = candidate.outer


def _find_trailing_sections(
    blocks: list[TextBlock], labels: list[str]
) -> Iterator[int]:
    """Yield the block indices from a heading such as "3 Comments" to the end of its parent element."""
    section_depth = math.inf
    for index, block in enumerate(blocks):
        if block.shared_depth < section_depth:
            is_trailing = block.context.block_tag in HEADING_TAGS - {
                "h1"
            } and TRAILING_SECTION_PATTERN.fullmatch(block.text)
            if (
                is_trailing
                and TOPIC_WORD_PATTERN.fullmatch(block.text)
                and _article_continues(blocks, labels, index)
            ):
                is_trailing = False
            section_depth = block.context.block_depth - 1 if is_trailing else math.inf
        if section_depth < math.inf:
            yield index


def _article_continues(
    blocks: list[TextBlock], labels: list[str], heading_index: int
) -> bool:
    """Return whether a heading is followed, at the same depth, by a code block or another section with prose."""
    heading_context = blocks[heading_index].context
    in_next_section = False
    # A section may be wrapped in its own element.
    min_shared_depth = max(
        heading_context.block_depth - 2, heading_context.marked_depth
    )
    for index in range(heading_index + 1, len(blocks)):
        text, _, shared_depth, context = blocks[index]
        if shared_depth < min_shared_depth:
            break
        if labels[index] == BAD or context.block_depth != heading_context.block_depth:
            continue
        if context.block_tag == "pre" or (in_next_section and labels[index] != SHORT):
            return True
        if (
            context.block_tag in HEADING_TAGS
            and context.block_tag <= heading_context.block_tag
        ):
            in_next_section = not TRAILING_SECTION_PATTERN.fullmatch(text)
            if not in_next_section:
                break
    return False


def _find_article_blocks(blocks: list[TextBlock], labels: list[str]) -> set[int]:
    """Return the block indices of the first article candidate with the title or a substantial share of the prose."""
    eligible_blocks = {
        index: block for index, block in enumerate(blocks) if labels[index] != BAD
    }
    title_indices = [
        index
        for index, block in eligible_blocks.items()
        if block.context.block_tag == "h1"
    ]
    good_indices = [index for index in eligible_blocks if labels[index] == GOOD]
    article_lengths = Counter()
    for block in eligible_blocks.values():
        article_lengths[block.context.article] += len(block.text)
    titled_articles = {blocks[index].context.article for index in title_indices}
    best_article = max(
        filter(None, article_lengths),
        key=lambda article: (article in titled_articles, article_lengths[article]),
        default=None,
    )
    for article_indices in (
        {
            index
            for index, block in eligible_blocks.items()
            if block.context.article == best_article
        },
        {
            index
            for index, block in eligible_blocks.items()
            if block.context.marked_depth
        },
    ):
        body_length = sum(
            len(blocks[index].text)
            for index in article_indices.difference(title_indices)
        )
        outside_length = sum(
            len(blocks[index].text)
            for index in good_indices
            if index not in article_indices
        )
        if 4 * body_length > outside_length or (
            body_length and article_indices.intersection(title_indices)
        ):
            return article_indices | {min(article_indices) - 1}.intersection(
                title_indices
            )
    return _find_blocks_by_title(blocks, title_indices, good_indices)


def _find_blocks_by_title(
    blocks: list[TextBlock], title_indices: list[int], good_indices: list[int]
) -> set[int]:
    """Locate the article by its title when the markup does not identify it.

    The range runs from the title to the end of the smallest element containing it and the next good block.
    """
    body_start = next(
        (index for index in good_indices if title_indices and index > title_indices[0]),
        None,
    )
    if body_start is None:
        return set(range(len(blocks)))
    title_index = max(index for index in title_indices if index < body_start)
    depth = min(
        block.shared_depth for block in blocks[title_index + 1 : body_start + 1]
    )
    end = next(
        (
            index
            for index in range(body_start, len(blocks))
            if blocks[index].shared_depth < depth
        ),
        len(blocks),
    )
    body_length = sum(
        len(blocks[index].text) for index in good_indices if title_index < index < end
    )
    has_enough_prose = 3 * body_length >= sum(
        len(blocks[index].text) for index in good_indices
    )
    return set(range(title_index, end) if has_enough_prose else range(len(blocks)))


def _ensure_good_block(blocks: list[TextBlock], labels: list[str]) -> list[str]:
    """If no block is good, promote the longest paragraph that is near good or directly follows the title."""
    candidate_indices = [
        index
        for index, (block, label) in enumerate(zip(blocks, labels, strict=True))
        if block.context.block_tag == "p"
        and (
            label == NEAR_GOOD
            or (
                label == SHORT and index and blocks[index - 1].context.block_tag == "h1"
            )
        )
    ]
    promoted_index = (
        None
        if GOOD in labels
        else max(
            candidate_indices, key=lambda index: len(blocks[index].text), default=None
        )
    )
    return [
        GOOD if index == promoted_index else label for index, label in enumerate(labels)
    ]


def _filter_by_neighbors(
    blocks: list[TextBlock], labels: list[str]
) -> Iterator[TextBlock]:
    """Yield the blocks to keep, resolving short and near-good blocks from their neighbors (second pass).

    A block between a good and a bad neighbor takes the label of the one it shares more ancestors with.
    On a tie, paragraphs and near-good blocks are kept; a heading is kept only if the content after it is.
    """
    depths = [block.shared_depth for block in blocks]
    prev_neighbors = _find_nearest_classified(blocks, labels, depths)
    next_neighbors = _find_nearest_classified(
        blocks[::-1], labels[::-1], [*depths, 0][:0:-1]
    )[::-1]
    for block, label, prev_neighbor, next_neighbor in zip(
        blocks, labels, prev_neighbors, next_neighbors, strict=True
    ):
        tag = block.context.block_tag
        if label in (GOOD, BAD):
            keep = label == GOOD
        elif tag == "h1" and next_neighbor[1]:
            keep = True
        elif (
            prev_neighbor[0] != next_neighbor[0] or prev_neighbor[1] == next_neighbor[1]
        ):
            keep = max(prev_neighbor, next_neighbor)[1]
        elif tag in HEADING_TAGS:
            keep = next_neighbor[1] or tag == "h1"
        else:
            keep = label == NEAR_GOOD or tag in PARAGRAPH_TAGS
        if keep:
            yield block


def _find_nearest_classified(
    blocks: list[TextBlock], labels: list[str], depths: Sequence[int]
) -> list[tuple[float, bool]]:
    """For each block, return ``(shared ancestor count, is good)`` for the nearest preceding good or bad block.

    The boundary of a marked article counts as a good block, and boilerplate is skipped.
    """
    neighbors, shared_depth, is_good = [], 0, False
    for block, label, depth in zip(blocks, labels, depths, strict=True):
        shared_depth = min(shared_depth, depth)
        article_depth = block.context.marked_depth
        neighbors.append(
            (article_depth, True)
            if shared_depth < article_depth
            else (shared_depth, is_good)
        )
        if label in (GOOD, BAD) and not (
            block.context.furniture or block.context.article_header
        ):
            shared_depth, is_good = math.inf, label == GOOD
    return neighbors
