"""Wrapper induction: infer union-free regular expressions that describe a site's pages.

Based on Crescenzi, Mecca and Merialdo, "RoadRunner" (2001). The first page is the initial wrapper. Each subsequent page
is aligned with it, and every mismatch generalises it: differing text becomes a data field, a recurring span becomes a
repeated group, and a span present on only one side becomes optional. A page is itself a wrapper, so wrappers inferred
by different tasks are merged in the same way.
"""

import heapq
import json
import zlib
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import accumulate, compress, count, groupby, pairwise
from operator import itemgetter

import xxhash

from ledgerspark.llm.html_tokens import CLOSE_TOKEN, Token, get_label_tag

TEXT = "#text"

# Minimum run of same-shaped siblings treated as a list. Paragraphs, list items and text nodes need only two.
_MIN_LIST_LENGTH = 4
# Alignment cost of each type of mismatch. Making a term optional costs 1.
_NEW_REPEAT = 1.0
_NEW_TERM = 2.0
_UNLIKE_CONTENT = 2.5
# Beam width of the alignment search, and the number of same-label candidates each path tries in either direction.
_PATHS, _NEAREST = 6, 3


@dataclass(eq=False)
class Term:
    """An element with child ``parts``, or a text node. A ``joined`` term repeats in a group with its previous sibling.

    ``count`` is the number of occurrences and ``pages`` the number of pages containing the term. ``digest`` is a text
    node's content hash, or None once the content differs between pages.
    """

    label: str
    optional: bool = False
    repeated: bool = False
    joined: bool = False
    pages: int = 1
    count: int = 1
    chars: int = 0
    link_chars: int = 0
    digest: int | None = None
    parts: list["Term"] = field(default_factory=list)

    @property
    def is_constant(self) -> bool:
        """Whether this text node appears on multiple pages, always with the same content."""
        return self.digest is not None and self.pages > 1

    def walk(self) -> list["Term"]:
        """Return this term and its descendants in breadth-first order."""
        terms = [self]
        for term in terms:
            terms += term.parts
        return terms

    def add_figures(self, other: "Term") -> None:
        """Merge a matching term's statistics into this one."""
        self.pages += other.pages
        self.count += other.count
        self.chars += other.chars
        self.link_chars += other.link_chars
        if self.digest != other.digest:
            self.digest = None

    def pattern(self) -> str:
        """Render the term as an expression, e.g. ``<dl>(<dt>#const</dt><dd>#text</dd>?)+</dl>``."""
        groups = [
            [self.parts[idx].pattern() for idx in group]
            for group in _group_ranges(self.parts)
        ]
        inner = "".join(
            group[0] if len(group) == 1 else f"({''.join(group)})+" for group in groups
        )
        placeholder = "#const" if self.is_constant else TEXT
        base_pattern = (
            placeholder
            if self.label == TEXT
            else f"<{self.label}>{inner}</{get_label_tag(self.label)}>"
        )
        return base_pattern + ("", "?", "+", "*")[self.optional + 2 * self.repeated]


def parse_page(tokens: Iterable[Token]) -> tuple[Term, str, list[tuple[Term, str]]]:
    """Parse a page into a wrapper, its shape signature and its (term, text) pairs in document order."""
    stack: list[tuple[str, list]] = [("page", [])]
    texts, folded_into = [], {}
    for token in tokens:
        if token == CLOSE_TOKEN:
            element = _build_element(*stack.pop(), folded_into)
            stack[-1][1].append(element)
        elif isinstance(token, str):
            stack.append((token, []))
        else:
            text, link_chars = token
            term = Term(
                TEXT,
                chars=len(text),
                link_chars=link_chars,
                digest=xxhash.xxh3_64_intdigest(text.encode()),
            )
            stack[-1][1].append((TEXT, term))
            texts.append((term, text))
    shape, page = _build_element(*stack[0], folded_into)
    return (
        page,
        shape,
        [(_resolve_folded_term(term, folded_into), text) for term, text in texts],
    )


def add_alike(page: Term, other: Term) -> Term:
    """Merge the statistics of a same-shaped page into ``page``. The result is independent of page order."""
    for target, source in zip(page.walk(), other.walk()):
        target.add_figures(source)
    return page


def generalise(
    wrapper: Term, sample: Term, matches: dict[Term, Term] | None = None
) -> Term:
    """Generalise ``wrapper`` in place so that it also matches ``sample``, which is consumed.

    If given, ``matches`` is populated with a mapping from sample terms to the wrapper terms they were merged into.
    """
    return _merge_sample(wrapper, sample, {} if matches is None else matches, {})


def match(wrapper: Term, page: Term) -> Iterator[tuple[Term, Term]]:
    """Yield a (page term, wrapper term) pair for each page term that the wrapper matches."""
    yield page, wrapper
    for term, match_idx in zip(page.parts, _align(wrapper.parts, page.parts)):
        if match_idx is not None:
            yield from match(wrapper.parts[match_idx], term)


def prune_wrapper(wrapper: Term, max_terms: int) -> Term:
    """Prune a wrapper in place to at most ``max_terms`` terms, dropping those found on the fewest pages."""
    tiebreaker, retained = count(), set()
    heap = [(0, next(tiebreaker), wrapper)]
    while heap and len(retained) < max_terms:
        term = heapq.heappop(heap)[2]
        retained.add(term)
        for child in term.parts:
            heapq.heappush(heap, (-child.pages, next(tiebreaker), child))
    for term in retained:
        groups = [
            [term.parts[idx] for idx in group if term.parts[idx] in retained]
            for group in _group_ranges(term.parts)
        ]
        for group in filter(None, groups):
            group[0].joined = False
        term.parts = [child for group in groups for child in group]
    return wrapper


def serialize_wrapper(wrapper: Term) -> bytes:
    """Serialize a wrapper to zlib-compressed JSON."""
    return zlib.compress(
        json.dumps(wrapper, default=lambda term: list(vars(term).values())).encode(), 1
    )


def deserialize_wrapper(data: bytes) -> Term:
    """Deserialize a wrapper from the output of ``serialize_wrapper``."""

    def build_term(values: list) -> Term:
        return Term(*values[:-1], [build_term(child) for child in values[-1]])

    return build_term(json.loads(zlib.decompress(data)))


def _build_element(
    label: str, children: list[tuple[str, Term]], folded_into: dict[Term, Term]
) -> tuple[str, Term]:
    """Return an element's shape signature and term, collapsing each list of children into one repeated term.

    ``folded_into`` is updated to map each collapsed term to the term that replaces it.
    """
    element, shapes = Term(label), []
    for shape, run in groupby(children, itemgetter(0)):
        first, *siblings = (term for _, term in run)
        if siblings and (
            len(siblings) + 1 >= _MIN_LIST_LENGTH
            or get_label_tag(first.label) in ("p", "li", TEXT)
        ):
            first.repeated, targets = True, first.walk()
            for sibling in siblings:
                for target, source in zip(targets, sibling.walk()):
                    pages = target.pages
                    digest = (
                        target.digest and (31 * target.digest + source.digest) % 2**64
                    )
                    target.add_figures(source)
                    target.pages, target.digest, folded_into[source] = (
                        pages,
                        digest,
                        target,
                    )
            shape, siblings = f"{shape}+", []
        element.parts += [first, *siblings]
        shapes.append(shape * (len(siblings) + 1))
    return f"<{label}>{''.join(shapes)}</>", element


def _resolve_folded_term(term: Term, folded_into: dict[Term, Term]) -> Term:
    while term in folded_into:
        term = folded_into[term]
    return term


def _merge_sample(
    wrapper: Term,
    sample: Term,
    matches: dict[Term, Term],
    counted_pages: dict[Term, int],
) -> Term:
    """Recursively merge ``sample`` into ``wrapper``.

    ``counted_pages`` tracks how many sample pages each term has already counted, to avoid double-counting repeats.
    """
    matches[sample], already_counted = wrapper, counted_pages.get(wrapper, 0)
    wrapper.add_figures(sample)
    wrapper.pages -= min(already_counted, sample.pages)
    counted_pages[wrapper] = max(already_counted, sample.pages)
    groups = _group_ranges(sample.parts)
    targets, insertions, idx = [], defaultdict(list), -1
    for term, match_idx in zip(sample.parts, _align(wrapper.parts, sample.parts)):
        if match_idx is None:
            insertions[idx].append(term)
            term.optional, term.joined = (
                True,
                idx + 1 < len(wrapper.parts) and wrapper.parts[idx + 1].joined,
            )
            counted_pages.update(
                (descendant, descendant.pages) for descendant in term.walk()
            )
            targets.append(term)
        else:
            idx, target = match_idx, _merge_sample(
                wrapper.parts[match_idx], term, matches, counted_pages
            )
            target.optional |= term.optional
            target.repeated |= term.repeated
            targets.append(target)
    wrapper.parts = insertions[-1] + [
        term
        for idx, child in enumerate(wrapper.parts)
        for term in (child, *insertions[idx])
    ]

    index_by_term = {term: idx for idx, term in enumerate(wrapper.parts)}
    path = [index_by_term[target] for target in targets]
    back_edges = [
        (path[group[-1]], path[group[0]]) for group in groups if len(group) > 1
    ]
    _allow_transitions(
        wrapper.parts, [*pairwise([-1, *path, len(index_by_term)]), *back_edges]
    )
    return wrapper


def _group_ranges(parts: list[Term]) -> list[range]:
    """Return the index range of each repeated group and each ungrouped term."""
    starts = [idx for idx, term in enumerate(parts) if not term.joined]
    return [range(start, stop) for start, stop in pairwise([*starts, len(parts)])]


def _allow_transitions(parts: list[Term], transitions: list[tuple[int, int]]) -> None:
    """Allow the given (src, dst) index transitions: skipped terms become optional, and back edges create repeats."""
    old_groups = [group for group in _group_ranges(parts) if len(group) > 1]
    for term in _iter_terms_in_ranges(
        parts, [range(dst + 1, src + 1) for src, dst in transitions]
    ):
        term.joined = True
    group_by_index = [group for group in _group_ranges(parts) for _ in group]
    # An extended group must still be able to repeat without its new terms.
    skipped = [
        group_by_index[group.start]
        for group in old_groups
        if group_by_index[group.start] != group
    ]
    for src, dst in transitions:
        if dst == src:
            parts[src].repeated = True
        elif dst > src:
            skipped.append(range(src + 1, dst))
        else:
            skipped += [
                range(src + 1, group_by_index[src].stop),
                range(group_by_index[src].start, dst),
            ]
    for term in _iter_terms_in_ranges(parts, skipped):
        term.optional = True


def _iter_terms_in_ranges(parts: list[Term], ranges: list[range]) -> Iterator[Term]:
    """Iterate over the terms covered by any of the ranges, in linear time regardless of overlap."""
    deltas = [0] * (len(parts) + 1)
    for span in filter(None, ranges):
        deltas[span.start] += 1
        deltas[span.stop] -= 1
    return compress(parts, accumulate(deltas))


def _align(parts: list[Term], sample: list[Term]) -> list[int | None]:
    """Find a low-cost alignment by beam search. Return each sample term's index in ``parts``, or None if unmatched."""
    if len(parts) == len(sample) == 1:
        return [0 if parts[0].label == sample[0].label else None]
    indices_by_label = defaultdict(list)
    for idx, term in enumerate(parts):
        indices_by_label[term.label].append(idx)
    cumulative_required = list(
        accumulate((not term.optional for term in parts), initial=0)
    )
    group_ids = list(accumulate(not term.joined for term in parts))

    def transition_cost(src: int, dst: int) -> float:
        if dst > src:
            return cumulative_required[dst] - cumulative_required[src + 1]
        return (
            0
            if (parts[src].repeated if dst == src else group_ids[dst] == group_ids[src])
            else _NEW_REPEAT
        )

    beam = [(0.0, -1, None)]
    for term in sample:
        candidates = indices_by_label[term.label]
        mismatch_costs = {}
        expanded_paths = []
        for cost, idx, backpointer in beam:
            split = bisect_right(candidates, idx)
            for dst in (
                candidates[split : split + _NEAREST]
                + candidates[max(split - _NEAREST, 0) : split][::-1]
            ):
                if dst not in mismatch_costs:
                    mismatch_costs[dst] = _UNLIKE_CONTENT * _structural_distance(
                        parts[dst], term
                    )
                expanded_paths.append(
                    (
                        cost + transition_cost(idx, dst) + mismatch_costs[dst],
                        dst,
                        (backpointer, dst),
                    )
                )
            expanded_paths.append((cost + _NEW_TERM, idx, (backpointer, None)))
        best_by_index = {}
        for expanded_path in sorted(expanded_paths, key=itemgetter(0)):
            best_by_index.setdefault(expanded_path[1], expanded_path)
        beam = list(best_by_index.values())[:_PATHS]
    backpointer = min(
        beam, key=lambda path: path[0] + transition_cost(path[1], len(parts))
    )[2]
    alignment = []
    while backpointer:
        backpointer, match_idx = backpointer
        alignment.append(match_idx)
    return alignment[::-1]


def _structural_distance(term: Term, other: Term) -> float:
    """Return the fraction of child and grandchild labels that are required in one term but missing from the other.

    A term without children carries little information, so the distance is 0.5 if exactly one term is empty.
    """
    if bool(term.parts) != bool(other.parts):
        return 0.5
    labels = _descendant_labels(term)
    other_labels = _descendant_labels(other)
    n_missing = sum(
        labels.get(key, False) or other_labels.get(key, False)
        for key in labels.keys() ^ other_labels.keys()
    )
    return n_missing and n_missing / (
        n_missing + len(labels.keys() & other_labels.keys())
    )


def _descendant_labels(term: Term) -> dict[tuple, bool]:
    """Map the label path of each child and grandchild to whether it is required."""
    is_required = {}
    for child in term.parts:
        is_required[child.label, None] = not child.optional
        is_required.update(
            {
                (child.label, grandchild.label): not (
                    child.optional or grandchild.optional
                )
                for grandchild in child.parts
            }
        )
    return is_required
