"""Extract the article text from a page by matching it against its site's wrapper (the induced page template).

The wrapper records which text nodes are template constants and which are variable slots, and how much text each slot
holds. These statistics locate the article within a page. Dropping a block inside the article also depends on the
block's own content: it is removed only if it is a menu on this page or repeats the template text verbatim.
"""

from collections.abc import Iterator
from typing import NamedTuple

from prizeledger.llm import wrappers
from prizeledger.llm.markup import (
    INLINE_TAGS,
    has_no_template_names,
    collect_name_hashes,
    parse,
    assign_element_kinds,
)
from prizeledger.llm.terms import (
    BOILERPLATE_TAGS,
    PROSE_TAGS,
    SUSPECT_MARK,
    TEXT_TAG,
    TEXT_BLOCK_TAGS,
    Term,
    is_boilerplate,
    compute_text_stats,
    walk,
)

_MENU_CONTAINER_TAGS = frozenset({"div", "ol", "section", "ul"})

# Minimum fraction of slot text for a subtree to be the main content, and the lower minimum if it contains the title.
_MAIN_CONTENT_RATIO = 0.6
_TITLED_CONTENT_RATIO = 0.3

# Link density above which a block is a menu, and the lower threshold for blocks whose name suggests boilerplate.
_LINK_DENSITY_THRESHOLD = 0.8
_SUSPECT_LINK_DENSITY_THRESHOLD = 0.5

# Untitled article elements with less than this fraction of the slot text are teasers for other pages.
_TEASER_RATIO = 0.2


class Part(NamedTuple):
    """A page ``node`` paired with its matching ``term`` in the wrapper."""

    node: Term
    term: Term

    def weight(self) -> float:
        """Return the average amount of slot text per occurrence of the wrapper term."""
        return self.term.held.slots / self.term.seen

    def all_parts(self) -> list["Part"]:
        """Return all child nodes, each paired with its wrapper term."""
        nodes = self.node.children
        return list(
            map(
                Part,
                nodes,
                (
                    nodes
                    if self.term is self.node
                    else wrappers.match_nodes(self.term, nodes)
                ),
            )
        )

    def parts(self) -> list["Part"]:
        """Return the children that are not boilerplate."""
        return [
            part
            for part in self.all_parts()
            if not is_boilerplate(part.node, self.node)
        ]

    def tagged(self, tag: str) -> Iterator["Part"]:
        """Yield the outermost descendants with ``tag`` in document order. The tag must be one tracked in ``below``."""
        stack = [self]
        while stack:
            part = stack.pop()
            if part is not self and part.node.tag == tag:
                yield part
            elif tag in part.node.below:
                stack += reversed(part.parts())


class ArticleExtractor:
    """Extracts the main text from pages matching a finalized wrapper. Without one, each page is its own wrapper."""

    def __init__(self, wrapper: Term | None):
        # A template cannot be inferred from a single page or from pages with identical text.
        self._wrapper = (
            wrapper if wrapper and wrapper.pages > 1 and wrapper.held.slots else None
        )
        text_terms = (
            [term for term in walk(self._wrapper) if term.tag == TEXT_TAG]
            if self._wrapper
            else []
        )
        self._constants = {term.literal for term in text_terms if term.held.constants}

    def main_text(self, html: str) -> str:
        """Return the article text in document order, with whitespace collapsed to single spaces."""
        page = parse(html)
        assign_element_kinds(
            page,
            (
                frozenset(self._wrapper.names)
                if self._wrapper
                else collect_name_hashes(page)
            ),
        )
        compute_text_stats(page, lambda text_node: text_node.literal in self._constants)
        fragments = [
            fragment
            for article in _find_articles(Part(page, self._wrapper or page))
            for fragment in _read(article)
        ]
        return " ".join("".join(fragments).split())


def _find_articles(root: Part) -> list[Part]:
    """Return the ``article`` elements whose wrapper term has the most slot text, falling back to the main content."""
    root = next(root.tagged("main"), root)
    if candidates := list(root.tagged("article")):
        best_node, best_term = max(candidates, key=Part.weight)
        if (
            "h1" in best_node.below
            or not 0 < sum(map(Part.weight, candidates)) < _TEASER_RATIO * root.weight()
        ):
            return [part for part in candidates if part.term is best_term]
    return _find_main_content(root)


def _find_main_content(root: Part) -> list[Part]:
    """Return the deepest subtree with most of the slot text, plus its continuation siblings and any separate title."""
    titles, content_parts = [], [root]
    while len(content_parts) == 1:
        children = [part for part in content_parts[0].parts() if part.weight()]
        total_weight = sum(map(Part.weight, children))
        main_part = next(
            (part for part in children if _is_main_content(part, total_weight)), None
        )
        if not main_part or any(part.node.tag in PROSE_TAGS for part in children):
            break
        content_parts = [
            sibling for sibling in children if _is_continuation(main_part, sibling)
        ]
        titles += [
            title
            for sibling in children[: children.index(content_parts[0])]
            for title in sibling.tagged("h1")
        ]
    return [*filter(Part.weight, titles), *content_parts]


def _is_main_content(part: Part, total_weight: float) -> bool:
    min_ratio = (
        _TITLED_CONTENT_RATIO if part.node.below >= {"h1", "p"} else _MAIN_CONTENT_RATIO
    )
    return (
        part.node.tag not in TEXT_BLOCK_TAGS
        and part.weight() >= min_ratio * total_weight
    )


def _is_continuation(main_part: Part, sibling: Part) -> bool:
    """Return whether two siblings belong to the same body of text.

    They do if they are sections with the same label, are instances of the same repeated template block, or have
    identical page-specific names.
    """
    if (
        main_part.node.names
        and main_part.node.names == sibling.node.names
        and has_no_template_names(main_part.node)
        and has_no_template_names(sibling.node)
    ):
        return True
    if main_part.node.tag == "section":
        return wrappers.label(main_part.node) == wrappers.label(sibling.node)
    return main_part.node is sibling.node or (
        main_part.node.tag == "div"
        and main_part.term.repeated
        and main_part.term is sibling.term
    )


def _read(article: Part) -> Iterator[str]:
    """Yield an article's text, skipping boilerplate, menus, comments and constant blocks whose label has no slots."""
    skip_constants = article.term.held.slots > article.term.held.constants
    # By HTML convention, an untitled article nested in one with its own text is a user comment.
    skip_nested_articles = article.node.tag == "article" and _has_own_paragraph(
        article.node
    )
    stack = [article]
    while stack:
        parent = stack.pop()
        if parent.node.tag == TEXT_TAG:
            yield parent.node.text
            continue
        if parent.node.tag not in INLINE_TAGS:
            yield " "
        children = parent.all_parts()
        slot_labels = {wrappers.label(term) for _, term in children if term.held.slots}
        has_direct_text = any(node.tag == TEXT_TAG for node, _ in children)
        for node, term in reversed(children):
            is_constant = (
                node.held.constants
                and not node.held.slots
                and wrappers.label(term) not in slot_labels
            )
            if node.mark != SUSPECT_MARK or node.tag in BOILERPLATE_TAGS:
                is_dropped = is_boilerplate(node, parent.node)
            else:
                is_confirmed_boilerplate = (
                    is_constant
                    or node.held.links
                    > _SUSPECT_LINK_DENSITY_THRESHOLD * sum(node.held)
                )
                is_dropped = is_confirmed_boilerplate and not (
                    has_direct_text and node.tag in INLINE_TAGS
                )
            is_menu = (
                node.tag in _MENU_CONTAINER_TAGS
                and node.held.links > _LINK_DENSITY_THRESHOLD * sum(node.held)
            )
            is_template_block = (
                skip_constants and node.tag in ("div", "p") and is_constant
            )
            is_comment = (
                skip_nested_articles
                and node.tag == "article"
                and "h1" not in node.below
            )
            if not (is_dropped or is_menu or is_template_block or is_comment):
                stack.append(Part(node, term))


def _has_own_paragraph(article: Term) -> bool:
    nodes = [article]
    for node in nodes:
        children = [
            child for child in node.children if child.tag not in ("article", "header")
        ]
        nodes += [child for child in children if not is_boilerplate(child, node)]
    return any(node.tag == "p" for node in nodes)
