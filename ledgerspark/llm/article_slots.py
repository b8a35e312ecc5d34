"""Identify which text slots in a site's wrapper contain article content.

Selection uses statistics across all pages: the article *body* is the element whose own paragraphs contain the most
non-link, non-constant text. It outranks menus, boilerplate notices and lists of short records even when they are not
marked as such or an individual page's article is short. Semantic markup takes precedence when present.
"""

from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

from ledgerspark.llm.html_tokens import (
    CHROME,
    CONTENT,
    FLOW_TAGS,
    HEADER,
    HEADINGS,
    SUSPECT,
    get_label_role,
    get_label_tag,
)
from ledgerspark.llm.wrappers import TEXT, Term

# Slot types within an article: a body paragraph, part of a record list, or any other content.
# Records after a page's last paragraph are treated as reader comments.
BODY, RECORD, OTHER = "body", "record", "other"

# Constant text is boilerplate if it appears in at least this fraction of articles, or on at least this many pages
# when its container has no variable text.
_STANDING_SHARE, _STANDING_PAGES = 0.9, 5
_HEADLINE_BONUS = 3
_GENERIC_LAYOUT_LABELS = ("div", "table", "tr", "td")


@dataclass(frozen=True)
class _TextSlot:
    """A text node with its wrapper index (``number``), ancestors (``path``) and paragraph container (``box``)."""

    text: Term
    number: int
    path: tuple[Term, ...]
    box: Term
    roles: frozenset[str]

    @property
    def tag(self) -> str:
        return get_label_tag(self.path[-1].label)

    @property
    def is_furniture(self) -> bool:
        return not self.roles.isdisjoint((CHROME, HEADER, SUSPECT))


class SiteTemplate:
    """A wrapper's text slots in document order and its candidate body containers, ranked best first.

    A host may have several layouts. A container that mostly co-occurs with a higher-ranked one is never a candidate,
    which prevents extracting the sidebar from a page that has no article.
    """

    def __init__(self, wrapper: Term):
        terms = wrapper.walk()
        self._listed = {child for term in terms for child in _find_list_items(term)}
        self._page_frames = _page_frames(terms)
        self._slots = [
            self._slot(index, path)
            for index, path in enumerate(_iter_text_paths((wrapper,)))
        ]
        self._within: dict[Term, list[_TextSlot]] = defaultdict(list)
        self._boxes: dict[Term, list[_TextSlot]] = defaultdict(list)
        for slot in self._slots:
            for element in slot.path:
                self._within[element].append(slot)
            if not slot.is_furniture and _prose_length(slot.text):
                self._boxes[slot.box].append(slot)
        self._headed = {
            element
            for slot in self._slots
            if slot.tag in ("h2", "h3", "pre")
            for element in slot.path
        }
        self._bodies: list[Term] = []
        remaining_pages = wrapper.pages
        for container in sorted(self._boxes, key=self._merit, reverse=True):
            if container.pages <= 2 * remaining_pages:
                self._bodies.append(container)
                remaining_pages = min(remaining_pages, wrapper.pages - container.pages)
        self._articles: dict[Term, dict[Term, str]] = {}

    def article(self, page_terms: set[Term]) -> dict[Term, str]:
        """Return the article slots for a page with the given terms, mapped to ``BODY``, ``RECORD`` or ``OTHER``."""
        body = next(
            (container for container in self._bodies if container in page_terms), None
        )
        if body is not None and body not in self._articles:
            self._articles[body] = self._article_around(body)
        return self._articles.get(body, {})

    def _merit(self, container: Term) -> tuple[bool, float]:
        """Return a container's ranking key: whether it is marked as content, then its prose score per occurrence."""
        slots = self._boxes[container]
        is_content = any(
            get_label_role(term.label) == CONTENT and term not in self._listed
            for term in slots[0].path
        )
        bonus = (
            _HEADLINE_BONUS
            if len(slots) > 1 and any(slot.tag == "h1" for slot in slots)
            else 1
        )
        return (
            is_content,
            bonus * sum(_prose_length(slot.text) for slot in slots) / container.count,
        )

    def _article_around(self, body: Term) -> dict[Term, str]:
        """Classify the slots from the headline to the end of the body, excluding template boilerplate."""
        content_slots = self._frame(body)
        first = content_slots[0].number
        last = content_slots[-1].number
        headline = self._headline(content_slots)
        span = self._slots[
            min(first, headline.number) if headline else first : last + 1
        ]
        span = [
            slot for slot in span if not slot.is_furniture and _prose_length(slot.text)
        ]
        variable_slots = [slot for slot in span if not slot.text.is_constant]
        # If the body is constant too, the pages are duplicates of one article and constant text may not be boilerplate.
        if any(slot.box is body for slot in variable_slots):
            variable_containers = {slot.box for slot in variable_slots}
            span = [
                slot
                for slot in span
                if not _is_recurring_boilerplate(
                    slot, body, slot.box in variable_containers
                )
            ]
        slot_types = {
            slot.text: BODY if slot.box is body else OTHER
            for slot in (*span, headline)
            if slot
        }
        return slot_types | {
            slot.text: RECORD for slot in span if self._is_in_record(slot, body)
        }

    def _slot(self, index: int, path: tuple[Term, ...]) -> _TextSlot:
        *ancestors, text = path
        container = next(
            term for term in reversed(ancestors) if not self._is_paragraph(term)
        )
        roles = frozenset(
            get_label_role(term.label)
            for term in ancestors
            if term not in self._page_frames
        )
        return _TextSlot(text, index, tuple(ancestors), container, roles)

    def _is_paragraph(self, element: Term) -> bool:
        return get_label_tag(element.label) in FLOW_TAGS or (
            element in self._listed and _is_text_only(element)
        )

    def _frame(self, body: Term) -> list[_TextSlot]:
        """Return the slots of the enclosing content element, or else of the body and the siblings that continue it."""
        path = self._boxes[body][0].path
        path = path[: path.index(body) + 1]
        for element in reversed(path):
            if get_label_role(element.label) == CONTENT or len(path) == 1:
                return self._within[element]
        siblings = path[-2].parts
        has_shared_headline = len(path) > 2 and any(
            get_label_tag(sibling.label) == "h1" for sibling in siblings
        )
        min_score = self._merit(body)[1] / 3

        def is_continuation(sibling: Term) -> bool:
            if sibling is body or (
                body in self._listed
                and _sibling_group_key(sibling) == _sibling_group_key(body)
            ):
                return True
            return (
                has_shared_headline
                and sibling in self._boxes
                and self._merit(sibling)[1] >= min_score
            )

        return [
            slot
            for sibling in filter(is_continuation, siblings)
            for slot in self._within[sibling]
        ]

    def _headline(self, content_slots: list[_TextSlot]) -> _TextSlot | None:
        """Find the content's first ``h1``, the nearest earlier one that isn't the site name, or a heading just above."""
        first = content_slots[0].number
        preceding = self._slots[:first][::-1]
        candidates = [
            slot for slot in (*content_slots, *preceding) if slot.tag == "h1"
        ] + preceding[:1]
        last_menu = next(
            (
                slot.number
                for slot in preceding
                if slot.text.count > 1 and not _prose_length(slot.text)
            ),
            -1,
        )
        for slot in candidates:
            if slot.tag in HEADINGS and slot.roles.isdisjoint((CHROME, SUSPECT)):
                if slot.number >= first or not _may_be_site_name(
                    slot, slot.number < last_menu
                ):
                    return slot
        return None

    def _is_in_record(self, slot: _TextSlot, body: Term) -> bool:
        """Check whether a slot belongs to a list of records without headings."""
        unshared_ancestors = [
            element for element in slot.path if element not in self._boxes[body][0].path
        ]
        return slot.box is not body and any(
            record in self._listed
            and (body in slot.path or record.label != body.label)
            and get_label_tag(record.label) in ("div", "article")
            and (depth > 0 or len(self._within[record]) > 1)
            and record not in self._headed
            for depth, record in enumerate(unshared_ancestors)
        )


def _prose_length(text: Term) -> float:
    """Count a slot's non-link characters across the site. Constant text counts once, and mostly linked text as 0."""
    if 2 * text.link_chars > text.chars:
        return 0
    return (text.chars - text.link_chars) / (text.pages if text.is_constant else 1)


def _may_be_site_name(heading: _TextSlot, is_above_menu: bool) -> bool:
    """Check whether a heading is constant across pages or, if seen on one page, is in a page header or above a menu."""
    if heading.text.pages > 1:
        return heading.text.is_constant
    return CONTENT not in heading.roles and (HEADER in heading.roles or is_above_menu)


def _is_recurring_boilerplate(
    slot: _TextSlot, body: Term, in_variable_container: bool
) -> bool:
    if (
        not slot.text.is_constant
        or slot.tag == "th"
        or (slot.tag in HEADINGS and in_variable_container)
    ):
        return False
    page_count = slot.text.pages
    return page_count >= _STANDING_SHARE * body.pages or (
        page_count >= _STANDING_PAGES and not in_variable_container
    )


def _iter_text_paths(path: tuple[Term, ...]) -> Iterator[tuple[Term, ...]]:
    if path[-1].label == TEXT:
        yield path
    for child in path[-1].parts:
        yield from _iter_text_paths((*path, child))


def _find_list_items(element: Term) -> list[Term]:
    """Return children in a group of similar siblings. Generic layout elements count only if one was seen to repeat."""
    label_counts = Counter(
        child.label
        for child in element.parts
        if child.label not in _GENERIC_LAYOUT_LABELS
    )
    repeating = {
        _sibling_group_key(child)
        for child in element.parts
        if child.repeated or child.count > element.count
    }
    return [
        child
        for child in element.parts
        if _sibling_group_key(child) in repeating or label_counts[child.label] > 1
    ]


def _sibling_group_key(element: Term) -> Term | tuple[str, ...]:
    """Return the grouping key for similar siblings. Generic containers must be text-only or share the same fields."""
    if element.label not in _GENERIC_LAYOUT_LABELS or _is_text_only(element):
        return (element.label,)
    return (
        (element.label, *(child.label for child in element.parts))
        if len(element.parts) > 1
        else element
    )


def _is_text_only(element: Term) -> bool:
    return all(child.label == TEXT for child in element.parts)


def _page_frames(terms: list[Term]) -> set[Term]:
    """Find ``SUSPECT`` elements that contain the headline and much of the prose, e.g. a form wrapping a whole page."""
    prose_chars, titled_terms = {}, set()
    for term in reversed(terms):
        prose_chars[term] = _prose_length(term) + sum(
            prose_chars[child]
            for child in term.parts
            if get_label_role(child.label) != CHROME
        )
        if get_label_tag(term.label) in ("h1", "main") or not titled_terms.isdisjoint(
            term.parts
        ):
            titled_terms.add(term)
    chars_per_page = prose_chars[terms[0]] / terms[0].pages
    return {
        term
        for term in titled_terms
        if get_label_role(term.label) == SUSPECT
        and 4 * prose_chars[term] / term.pages > chars_per_page
    }
