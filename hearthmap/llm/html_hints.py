"""Heuristics for detecting boilerplate from an HTML element's class, id and role attributes."""

from __future__ import annotations

import re
from dataclasses import dataclass
from typing import NamedTuple

# Tokens that indicate boilerplate. The ambiguous subset also occurs as ordinary words.
AMBIGUOUS_NAMES = frozenset(
    "alert discussion foot meta notice replies reply respond responses search share side social tags".split()
)
BOILERPLATE_NAMES = AMBIGUOUS_NAMES | frozenset(
    "ad ads adsense advert advertisement advertising adverts aside banner breadcrumb breadcrumbs byline comment "
    "commentlist comments complementary consent contentinfo cookie cookies copyright dialog disclaimer disqus footer "
    "gdpr header login masthead menu menubar modal nav navbar navigation newsletter pager pagination popup promo "
    "related sharing sidebar signup sponsor sponsored subscribe toolbar topbar widget".split()
)
# Tokens that indicate the main content, and generic tokens that only describe a container type.
ARTICLE_NAMES = frozenset("article content entry main post story".split())
CONTAINER_NAMES = frozenset(
    "area bar block box buttons column container form icons links list media panel section site thread tools".split()
)
# Names containing one of these tokens describe a layout or topic (e.g. "has-sidebar", "tag-social") and are ignored.
QUALIFIERS = frozenset("category has layout no tag with without".split())

NAME_PART_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

# Boilerplate hint strengths, weakest first: e.g. "side-effects", "nav-closed" and "cookie-banner", respectively.
FAINT, LIKELY, OUTRIGHT = range(3)


class BoilerplateHint(NamedTuple):
    """Evidence of boilerplate: its strength, the matched ``words``, and whether they may just be a link anchor."""

    strength: int
    words: frozenset[str] = frozenset()
    may_be_anchor: bool = False

    def is_anchor_of(self, heading: str) -> bool:
        """Return whether the matched words come from an anchor id that just repeats the element's heading."""
        return self.may_be_anchor and self.words <= _split_name(heading)


@dataclass(frozen=True, eq=False, repr=False)
class BoilerplateCandidate:
    """A possible boilerplate element, numbered in document order and linked to its nearest candidate ancestor."""

    number: int
    outer: BoilerplateCandidate | None
    hint: BoilerplateHint
    heads_article: bool


def parse_element_names(
    attributes: dict[str, str | None], id_is_anchor: bool
) -> tuple[set[str], BoilerplateHint | None]:
    """Tokenize an element's class, id, role and itemprop, and return the tokens and any boilerplate hint."""
    all_tokens, hints = set(), []
    for attribute in ("class", "id", "role", "itemprop"):
        for tokens in map(_split_name, (attributes.get(attribute) or "").split()):
            if not tokens.isdisjoint(QUALIFIERS):
                continue
            all_tokens |= tokens
            if matched_tokens := tokens & BOILERPLATE_NAMES:
                is_anchor = id_is_anchor and attribute == "id"
                hints.append(
                    BoilerplateHint(
                        _hint_strength(
                            matched_tokens,
                            tokens - matched_tokens - CONTAINER_NAMES,
                            is_anchor,
                        ),
                        matched_tokens,
                        is_anchor,
                    )
                )
    if not hints:
        return all_tokens, None
    strengths, matched_token_sets, anchor_flags = zip(*hints, strict=True)
    return all_tokens, BoilerplateHint(
        max(strengths), frozenset().union(*matched_token_sets), all(anchor_flags)
    )


def _hint_strength(
    matched_tokens: frozenset[str], other_tokens: frozenset[str], is_anchor: bool
) -> int:
    if not other_tokens:
        return OUTRIGHT
    return (
        FAINT
        if other_tokens - ARTICLE_NAMES
        and (is_anchor or matched_tokens <= AMBIGUOUS_NAMES)
        else LIKELY
    )


def _split_name(name: str) -> frozenset[str]:
    return frozenset(part.lower() for part in NAME_PART_PATTERN.findall(name))
