"""Lenient parsing of possibly malformed HTML into a tree of element and text nodes."""

import html
import re
import zlib
from collections import Counter
from collections.abc import Set

from prizeledger.llm.terms import (
    BOILERPLATE_TAGS,
    BOILERPLATE_MARK,
    HEADER_MARK,
    HEADING_TAGS,
    SUSPECT_MARK,
    TEXT_TAG,
    TEXT_BLOCK_TAGS,
    Term,
    tag_name,
    walk,
)

# Element categories from the HTML standard.
_VOID_TAGS = frozenset(
    "area base col embed hr img input link meta param source track".split()
)
_FORMATTING_TAGS = frozenset(
    "abbr b bdi bdo big cite code del dfn em font i ins kbd mark nobr q s samp small strike strong sub sup tt u var"
    " wbr".split()
)
INLINE_TAGS = _FORMATTING_TAGS | frozenset(
    "a data img label rp rt ruby span time".split()
)
_METADATA_TAGS = frozenset("base link meta noscript template".split())

# Identified by tag alone, because their classes often vary from page to page.
_LANDMARK_TAGS = frozenset("article body html main".split())

# The open elements that each start tag implicitly closes. Every block-level tag also closes an open paragraph.
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"tr", "td", "th"},
    "option": {"option"},
}

# Words in a class, id or role that indicate boilerplate around the main content.
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment commentlist comments"
    " complementary consent contentinfo cookie cookies dialog footer header masthead menu modal nav navbar navigation"
    " newsletter notice pagination popup promo related replies reply respond share sharing sidebar social sponsor"
    " sponsored subscribe widget".split()
)

# Words that only describe structure or position, as in "ad-slot" and "sidebar-left".
_GENERIC_NAME_WORDS = frozenset(
    "area bar block body bottom box btn button buttons col column container content form holder icons inner item"
    " items left link links list main outer panel right section slot text thread top unit wrap wrapper zone".split()
)

# Modifier classes describe an element's contents or topic rather than its role: "has-sidebar", "tag-social".
_MODIFIER_CLASS_PATTERN = re.compile(
    r"(?<![^\s_-])(?:has|no|with|without)[-_]\S*|(?<=\s)(?:category|tag)-\S*"
)

# These tags always distinguish elements. Any other tag is treated as a name and counts only if the site template has it.
_KNOWN_TAGS = (
    INLINE_TAGS
    | BOILERPLATE_TAGS
    | TEXT_BLOCK_TAGS
    | _LANDMARK_TAGS
    | _VOID_TAGS
    | {*_IMPLICITLY_CLOSED_BY, "div", "root", "section", "thead"}
)
_WILDCARD_TAG = "*"

_TOKEN_PATTERN = re.compile(
    r"""<(?:
        (script|style|textarea|title)(?=[\s>]).*?(?:</\1[^>]*>?|\Z)
        | (/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+)(?:>|\Z)
        | !--(?:-?>|.*?(?:--!?>|\Z))
        | [!?/][^>]*>?
    )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_RELEVANT_ATTRIBUTE_PATTERN = re.compile("class|id|role|hidden|style", re.IGNORECASE)
_SERIAL_NUMBER_PATTERN = re.compile(r"\d{3,}")
_NAME_WORD_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")

# Python rejects very long integer strings. Eight significant digits already exceed the highest Unicode code point.
_LONG_CHAR_REF_PATTERN = re.compile("&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


def parse(page: str) -> Term:
    """Parse a page into a wrapper that matches only this page, with no optional or repeated parts.

    Comments, scripts and styles are dropped. Formatting tags are stripped and their text is merged with adjacent text.
    Missing end tags are inferred, and unmatched ones are ignored.
    """
    stack = _OpenElementStack()
    parts = _TOKEN_PATTERN.split(_LONG_CHAR_REF_PATTERN.sub(r"&#\1", page))
    text_buffer = [parts[0]]
    for closing_slash, raw_tag, attributes, tail_text in zip(
        parts[2::5], parts[3::5], parts[4::5], parts[5::5]
    ):
        tag = raw_tag.lower() if raw_tag else None
        if tag == "br":
            text_buffer.append(" ")
        elif tag and tag not in _FORMATTING_TAGS:
            text_buffer = _add_text(stack[-1], text_buffer)
            if closing_slash:
                stack.close(tag)
            else:
                stack.open(tag, attributes)
            if tag not in INLINE_TAGS:
                text_buffer = [" "]
        text_buffer.append(tail_text)
    _add_text(stack[-1], text_buffer)
    return stack[0]


def collect_name_hashes(page: Term) -> set[int]:
    """Return the hashes of all element names (classes, ids and roles) and unknown tags in a page."""
    terms = walk(page)
    return {name for term in terms for name in term.names} | set(
        map(tag_name, {t.tag for t in terms} - _KNOWN_TAGS)
    )


def assign_element_kinds(page: Term, template_names: Set[int]) -> Term:
    """Set each element's ``kind`` in place. Page-specific names are excluded from it and remain in ``names``."""
    for term in reversed(walk(page)):
        if term.tag not in _KNOWN_TAGS and tag_name(term.tag) not in template_names:
            term.tag = _WILDCARD_TAG
        if term.names or term.mark:
            term.kind = term.mark + " ".join(
                f"{name:x}" for name in term.names if name in template_names
            )
            term.names = tuple(
                name for name in term.names if name not in template_names
            )
        if (
            term.tag == "div"
            and not term.kind
            and term.children
            and term.children[0].tag != TEXT_TAG
        ):
            # Distinguish unnamed containers by the tag of their first child.
            term.kind = f">{term.children[0].tag}"
    return page


def has_no_template_names(term: Term) -> bool:
    """Return whether an element processed by :func:`assign_element_kinds` has none of the template's names."""
    return not term.kind or term.kind.startswith(">")


def _add_text(parent: Term, fragments: list[str]) -> list[str]:
    """Append the fragments as one text node. Whitespace-only text is instead returned, to prefix the next text."""
    text = "".join(map(html.unescape, fragments))
    if not text or text.isspace():
        return [text[:1]]
    parent.children.append(
        Term(TEXT_TAG, text=text, chars=len(text), literal=zlib.crc32(text.encode()))
    )
    return []


class _OpenElementStack(list[Term]):
    """The stack of open elements, from the root to the element being parsed."""

    def __init__(self):
        super().__init__([Term("root")])
        self._tags = Counter()

    def open(self, tag: str, attributes: str) -> None:
        """Open an element, after closing any elements that its start tag implicitly closes."""
        if self[-1].tag == "head" and tag not in _METADATA_TAGS:
            self.close("head")
        if tag not in INLINE_TAGS:
            for depth in range(len(self) - 1, 0, -1):
                if self[depth].tag == "p" or self[
                    depth
                ].tag in _IMPLICITLY_CLOSED_BY.get(tag, ()):
                    self.close(self[depth].tag)
                elif self[depth].tag not in INLINE_TAGS:
                    break
        # Inside a code block, classes such as "comment" are only syntax highlighting.
        has_relevant_attributes = _RELEVANT_ATTRIBUTE_PATTERN.search(
            attributes
        ) and not (tag == "span" and self._tags["pre"])
        element = (
            _build_element(tag, attributes) if has_relevant_attributes else Term(tag)
        )
        self[-1].children.append(element)
        if (
            tag not in _VOID_TAGS
            and not attributes.endswith((" /", '"/', "'/"))
            and attributes != "/"
        ):
            self.append(element)
            self._tags[tag] += 1

    def close(self, tag: str) -> None:
        """Close the innermost open element with this tag, if any, and all its open descendants."""
        remaining_open = self._tags[tag] - 1
        while self._tags[tag] > remaining_open >= 0:
            self._tags[self.pop().tag] -= 1


def _build_element(tag: str, attributes: str) -> Term:
    """Build an element with its name hashes, independent of their source order, and its boilerplate classification."""
    attrs = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    # Skip a heading's id, which is an anchor generated from the heading text.
    raw_names = [
        attrs.get(name, "")
        for name in ("class", "role", "id")
        if name != "id" or tag not in HEADING_TAGS
    ]
    names = _SERIAL_NUMBER_PATTERN.sub(
        "", _MODIFIER_CLASS_PATTERN.sub("", " ".join(raw_names).strip())
    ).split()
    is_hidden = (
        "hidden" in attrs
        or "display:none" in attrs.get("style", "").replace(" ", "").lower()
    )
    name_hashes = (
        ()
        if tag in _LANDMARK_TAGS
        else tuple(sorted({zlib.crc32(name.encode()) for name in names}))
    )
    return Term(
        tag,
        BOILERPLATE_MARK if is_hidden else _classify_element(tag, names),
        names=name_hashes,
    )


def _classify_element(tag: str, names: list[str]) -> str:
    """Classify by each name's last non-generic word: "category-menu" is boilerplate, "related-work" only suspect."""
    words_per_name = [
        [
            word
            for word in map(str.lower, _NAME_WORD_PATTERN.findall(name))
            if word not in _GENERIC_NAME_WORDS
        ]
        for name in names
    ]
    if tag in HEADING_TAGS or all(map(_BOILERPLATE_WORDS.isdisjoint, words_per_name)):
        return ""
    boilerplate_suffixes = _BOILERPLATE_WORDS.intersection(
        words[-1] for words in words_per_name if words
    )
    if tag in INLINE_TAGS or not boilerplate_suffixes:
        return SUSPECT_MARK
    return HEADER_MARK if boilerplate_suffixes == {"header"} else BOILERPLATE_MARK
