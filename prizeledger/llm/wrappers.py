"""Wrapper induction: infer a union-free regular expression over tags and text that describes a site's pages.

The first page is the initial wrapper. Each further page is aligned with it, and every mismatch generalizes it:
differing texts become a data field, a recurring sequence becomes a repeated group, and any other sequence becomes
optional (Crescenzi, Mecca and Merialdo, "RoadRunner: towards automatic data extraction from large web
sites", 2001). Two wrappers can be merged in the same way, so a site's pages can be distributed across tasks.
"""

import json
import math
from bisect import bisect_left
from collections import deque
from collections.abc import Iterator
from itertools import accumulate, groupby, islice
from operator import attrgetter, itemgetter

from prizeledger.llm.terms import (
    GROUP_TAG,
    TextStats,
    Term,
    compute_text_stats,
    tag_name,
    walk,
)

# Constant text counts as template text if it appears on at least this many distinct pages and this share of the site.
_CONSTANT_MIN_PAGES = 3
_CONSTANT_MIN_SHARE = 0.25

_get_serialized_fields = attrgetter(
    *"tag mark kind names optional repeated seen pages chars literal held".split()
)

Label = tuple[str, str]


def is_common(page_count, site_page_count):
    """Return whether a page count is at least 2 and at least 5% of the site's pages. Accepts numbers or Columns."""
    return (page_count > 1) & (20 * page_count >= site_page_count)


def generalize(wrapper: Term, sample: Term) -> Term:
    """Generalize ``wrapper`` in place to also match ``sample``, a page or wrapper that is consumed by the merge."""
    _TreeMerger().run(wrapper, sample)
    return wrapper


def finalize_wrapper(wrapper: Term) -> Term:
    """Compute text statistics for a fully merged wrapper, then prune its infrequent terms in place.

    Pruned terms still count toward their parents' statistics. The result has at most 20 times as many terms as
    an average page.
    """
    min_pages = max(_CONSTANT_MIN_PAGES, _CONSTANT_MIN_SHARE * wrapper.pages)
    compute_text_stats(
        wrapper, lambda text: text.literal is not None and text.pages >= min_pages
    )
    for term in walk(wrapper):
        term.children = [
            child for child in term.children if is_common(child.pages, wrapper.pages)
        ]
        for child in term.children:
            child.names = ()
    remaining_tags = {tag_name(term.tag) for term in walk(wrapper)}
    wrapper.names = tuple(
        name for name in wrapper.names if name >= 0 or name in remaining_tags
    )
    return wrapper


def match_nodes(parent: Term, nodes: list[Term]) -> Iterator[Term]:
    """Yield the child of ``parent`` that matches each of a page's sibling ``nodes``, or the node itself if none does."""
    candidates_by_label: dict[Label, list[tuple[int, Term]]] = {}
    for index, term in enumerate(parent.children):
        for member in _group_members(term):
            candidates_by_label.setdefault(label(member), []).append((index, member))
    min_index = 0
    for key, run in groupby(nodes, label):
        if candidates := candidates_by_label.get(key):
            for _ in run:
                index, member = candidates[
                    bisect_left(
                        candidates, min_index, hi=len(candidates) - 1, key=itemgetter(0)
                    )
                ]
                min_index = index if parent.children[index].repeated else index + 1
                yield member
        else:
            yield from run


def dumps(wrapper: Term) -> str:
    """Serialize the wrapper as a flat JSON list of terms, excluding page text."""
    return json.dumps(
        [(len(term.children), *_get_serialized_fields(term)) for term in walk(wrapper)],
        separators=(",", ":"),
    )


def loads(stored: str) -> Term:
    """Deserialize a wrapper produced by :func:`dumps`."""
    rows = json.loads(stored)
    terms = [Term(*row[1:-1], TextStats(*row[-1])) for row in rows]
    remaining_terms = islice(terms, 1, None)
    for term, row in zip(terms, rows):
        term.children += islice(remaining_terms, row[0])
    return terms[0]


def label(term: Term) -> Label:
    """Return the key that two terms must share to be aligned."""
    return term.tag, term.kind


def align_sequences(
    left: list[Label], right: list[Label]
) -> Iterator[tuple[int | None, int | None]]:
    """Yield index pairs that align two lists along a longest common subsequence (LCS), with ``None`` for gaps."""

    def lcs_length(row: int, start: int) -> int:
        return (~row & ((1 << (len(right) - start)) - 1)).bit_count()

    rows = _lcs_bit_rows(left, right)
    j, row = 0, next(rows)
    for i, (key, next_row) in enumerate(zip(left, rows)):
        while (
            j < len(right)
            and key != right[j]
            and lcs_length(next_row, j) < lcs_length(row, j + 1)
        ):
            yield None, j
            j += 1
        is_match = j < len(right) and key == right[j]
        yield i, j if is_match else None
        j, row = j + is_match, next_row
    yield from ((None, index) for index in range(j, len(right)))


class _TreeMerger:
    """Merges two trees breadth-first, using a FIFO queue of term pairs whose children still need aligning."""

    def __init__(self):
        self._waiting: deque[tuple[Term, Term, bool]] = deque()

    def run(self, wrapper: Term, sample: Term) -> None:
        """Merge ``sample`` into ``wrapper``."""
        self._merged(wrapper, sample, other_pages=True)
        while self._waiting:
            target, source, other_pages = self._waiting.popleft()
            target.children = self._aligned(
                target.children, source.children, other_pages
            )

    def _merged(self, target: Term, source: Term, other_pages: bool) -> Term:
        """Merge ``source`` into ``target``. ``other_pages`` is false if they are repetitions within the same pages."""
        target.optional |= source.optional
        target.repeated |= source.repeated
        target.seen += source.seen
        target.pages = (
            target.pages + source.pages
            if other_pages
            else max(target.pages, source.pages)
        )
        target.chars += source.chars
        if target.literal != source.literal:
            target.literal = None
        if not target.chars:
            self._waiting.append((target, source, other_pages))
        return target

    def _aligned(
        self, left: list[Term], right: list[Term], other_pages: bool
    ) -> list[Term]:
        """Align two sibling lists, resolving mismatches as repeated terms, then repeated groups, then optional terms."""
        if _term_labels(left) != _term_labels(right):
            left, right = self._with_runs_folded(left, right)
        if _term_labels(left) != _term_labels(right):
            for unit in sorted(
                _find_repeated_units(left) | _find_repeated_units(right)
            ):
                left, right = self._with_unit_folded(
                    left, unit
                ), self._with_unit_folded(right, unit)
        if _term_labels(left) == _term_labels(right):
            return [
                self._merged(target, source, other_pages)
                for target, source in zip(left, right)
            ]
        aligned = []
        for i, j in align_sequences(_term_labels(left), _term_labels(right)):
            if i is None or j is None:
                aligned.append(right[j] if i is None else left[i])
                aligned[-1].optional = True
            else:
                aligned.append(self._merged(left[i], right[j], other_pages))
        return aligned

    def _with_runs_folded(self, *sides: list[Term]) -> list[list[Term]]:
        """Collapse each run of a label into one repeated term, unless its run lengths are identical on both sides."""
        runs = [
            [(key, list(run)) for key, run in groupby(terms, label)] for terms in sides
        ]
        run_lengths: list[dict] = [{}, {}]
        for side, lengths_by_label in zip(runs, run_lengths):
            for key, run in side:
                lengths_by_label.setdefault(key, []).append(len(run))
        fixed_labels = {
            key
            for key, lengths in run_lengths[0].items()
            if lengths == run_lengths[1].get(key)
        }
        return [
            [
                t
                for key, run in side
                for t in (run if key in fixed_labels else [self._repeated(run)])
            ]
            for side in runs
        ]

    def _with_unit_folded(
        self, terms: list[Term], unit: tuple[Label, ...]
    ) -> list[Term]:
        """Collapse consecutive occurrences of ``unit`` into one group."""
        kind = " ".join(tag + kind for tag, kind in unit)
        labels = tuple(_term_labels(terms))
        collapsed = []
        start = 0
        while start < len(terms):
            run = []
            while (
                labels[start : start + 1] == unit[:1]
                and labels[start : start + len(unit)] == unit
            ):
                first, members = terms[start], terms[start : start + len(unit)]
                page_count = max(member.pages for member in members)
                run.append(
                    Term(
                        GROUP_TAG,
                        kind=kind,
                        seen=first.seen,
                        pages=page_count,
                        children=members,
                    )
                )
                start += len(unit)
            collapsed.append(self._repeated(run) if run else terms[start])
            start += not run
        return collapsed

    def _repeated(self, run: list[Term]) -> Term:
        (merged, *others), all_optional = run, all(term.optional for term in run)
        for other in others:
            self._merged(merged, other, other_pages=False)
        merged.optional, merged.repeated = all_optional, merged.repeated or bool(others)
        return merged


def _term_labels(terms: list[Term]) -> list[Label]:
    return [(term.tag, term.kind) for term in terms]


def _group_members(term: Term) -> list[Term]:
    return term.children if term.tag == GROUP_TAG else [term]


def _find_repeated_units(terms: list[Term]) -> set[tuple[Label, ...]]:
    """Return the label sequences of existing groups and of tandem repeats (a sequence twice in a row) of any length.

    Labels within a unit are distinct, so a unit spans from one occurrence of a label to just before the next.
    """
    labels = _term_labels(terms)
    last_index_by_label = {}
    units = {
        tuple(_term_labels(term.children)) for term in terms if term.tag == GROUP_TAG
    }
    for end, key in enumerate(labels):
        start, last_index_by_label[key] = last_index_by_label.get(key), end
        # Skip a repeat that could start one term earlier, since it is only a rotation of that repeat.
        if start is not None and (start == 0 or labels[start - 1] != labels[end - 1]):
            if labels[start:end] == labels[end : 2 * end - start]:
                units.add(tuple(labels[start:end]))
    return {
        unit
        for unit in units
        if 1 < len(set(unit)) == len(unit) and all(tag != GROUP_TAG for tag, _ in unit)
    }


def _lcs_bit_rows(left: list[Label], right: list[Label]) -> Iterator[int]:
    """Yield a bit-parallel LCS row for each suffix of ``left``, from the whole list to the empty one.

    The number of zeros in a row's lowest ``n`` bits is the LCS length of that suffix and the last ``n`` items of
    ``right`` (Crochemore et al., 2001). To save memory, only one row per stride is stored; the rest are recomputed.
    """
    match_masks = dict.fromkeys(left, 0)
    full_mask = (1 << len(right)) - 1
    for bit, key in enumerate(reversed(right)):
        if key in match_masks:
            match_masks[key] |= 1 << bit

    def advance_row(row: int, key: tuple[str, str]) -> int:
        matches = row & match_masks[key]
        return ((row + matches) | (row - matches)) & full_mask

    reversed_left = left[::-1]
    stride = math.isqrt(len(left)) + 1
    checkpoints = list(
        islice(
            accumulate(reversed_left, advance_row, initial=full_mask), 0, None, stride
        )
    )
    for start in reversed(range(0, len(left) + 1, stride)):
        yield from reversed(
            list(
                accumulate(
                    reversed_left[start : start + stride - 1],
                    advance_row,
                    initial=checkpoints.pop(),
                )
            )
        )
