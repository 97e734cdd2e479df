"""Tree nodes (terms) that represent pages and wrappers, and statistics on the text they contain.

Term trees can be arbitrarily deep, so this module and the modules that use them avoid recursion.
"""

import zlib
from collections.abc import Callable
from dataclasses import dataclass, field
from typing import NamedTuple

TEXT_TAG = "#text"
GROUP_TAG = "#group"
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Markers derived from an element's names: boilerplate, header, or suspected boilerplate based on a word in them.
BOILERPLATE_MARK = "!"
HEADER_MARK = "^"
SUSPECT_MARK = "?"

# Elements that never contain article text, and elements that contain text rather than page structure.
BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form head header iframe menu nav noscript object select svg template"
    " video".split()
)
PROSE_TAGS = HEADING_TAGS | {TEXT_TAG, "p"}
TEXT_BLOCK_TAGS = PROSE_TAGS | {"blockquote", "dl", "figure", "ol", "pre", "ul"}

# Descendant tags used to classify an element.
_CONTENT_SIGNAL_TAGS = HEADING_TAGS | {"article", "main", "p", "th"}


class TextStats(NamedTuple):
    """Character counts by text type, summed over all occurrences of a term."""

    slots: int = 0
    constants: int = 0
    links: int = 0


@dataclass(slots=True, eq=False)
class Term:
    """A tree node: an element with its content, a text node, or a group of siblings.

    ``seen`` counts its occurrences, and ``pages`` the pages it occurs on. A text node is a constant while it has a
    ``literal``, the checksum of the only value observed so far, and a slot otherwise. ``chars`` is the total length of
    its values. ``names`` holds the checksums of an element's classes, roles and id, and ``kind`` is the part of that
    information that distinguishes it from other elements. :func:`compute_text_stats` populates ``held`` with its text
    statistics and ``below`` with the content signal tags of its descendants, excluding those inside a text block.
    """

    tag: str
    mark: str = ""
    kind: str = ""
    names: tuple[int, ...] = ()
    optional: bool = False
    repeated: bool = False
    seen: int = 1
    pages: int = 1
    chars: int = 0
    literal: int | None = None
    held: TextStats = TextStats()
    children: list["Term"] = field(default_factory=list)
    text: str = ""
    below: frozenset[str] = frozenset()

    def __str__(self) -> str:
        rendered = {}
        for term in reversed(walk(self)):
            inner = "".join(rendered.pop(child) for child in term.children)
            if term.tag == TEXT_TAG:
                inner = "#SLOT" if term.literal is None else "#CONST"
            elif term.tag != GROUP_TAG:
                inner = f"<{term.tag}>{inner}</{term.tag}>"
            quantifier = ("", "?", "+", "*")[term.optional + 2 * term.repeated]
            rendered[term] = f"({inner}){quantifier}" if quantifier else inner
        return rendered[self]


def tag_name(tag: str) -> int:
    """Return the checksum that represents an uncommon tag as a name. It is negative, unlike class checksums."""
    return ~zlib.crc32(tag.encode())


def walk(root: Term) -> list[Term]:
    """Return a term and all its descendants in breadth-first order."""
    terms = [root]
    for term in terms:
        terms += term.children
    return terms


def compute_text_stats(root: Term, is_constant: Callable[[Term], bool]) -> None:
    """Populate ``held`` and ``below`` for every term in the tree.

    Boilerplate, including suspected boilerplate, does not count towards the text statistics of its ancestors.
    """
    for term in reversed(walk(root)):
        if term.tag == TEXT_TAG:
            term.held = (
                TextStats(0, term.chars) if is_constant(term) else TextStats(term.chars)
            )
            continue
        slots = constants = links = 0
        for child in term.children:
            if child.tag in _CONTENT_SIGNAL_TAGS:
                term.below |= {child.tag}
            if child.below and child.tag not in TEXT_BLOCK_TAGS:
                term.below |= child.below
            if not is_boilerplate(child, term):
                stats = child.held
                slots = slots + stats.slots
                constants = constants + stats.constants
                links = links + stats.links
        term.held = (
            TextStats(0, 0, slots + constants + links)
            if term.tag == "a"
            else TextStats(slots, constants, links)
        )


def is_boilerplate(term: Term, parent: Term) -> bool:
    """Return whether a term's tag or names identify it as boilerplate. Its text statistics must be computed first."""
    if (term.tag not in BOILERPLATE_TAGS and not term.mark) or term.tag in (
        "html",
        "body",
        "main",
    ):
        return False
    if term.tag == "header" or term.mark == HEADER_MARK:
        is_content_header = (
            parent.tag in ("article", "section") and term.below & HEADING_TAGS
        )
        return not (
            is_content_header
            or term.tag == "th"
            or (term.tag in ("thead", "tr") and "th" in term.below)
        )
    if parent.tag == "article" and "h1" in term.below:
        return False
    # A layout container may be named after its sidebar, and some sites wrap the whole page in a form.
    contains_article = "main" in term.below or term.below >= {"h1", "p"}
    return term.tag not in ("article", "div", "form") or not contains_article
