"""Tokenize HTML into a balanced stream of block elements and text, in linear time even for malformed markup.

Inline elements are merged into the surrounding text. Block elements are labeled ``tag.name:role``, where the name comes
from the element's first class or its id, and the role is inferred from its markup.
"""

import re
from html import unescape

# Roles: main content, definite boilerplate, header, and likely boilerplate.
CONTENT = "content"
CHROME = "chrome"
HEADER = "header"
SUSPECT = "suspect"
CLOSE_TOKEN = "/"
# Elements nested deeper than this only act as text separators, so traversals stay within the recursion limit.
MAX_DEPTH = 100

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
FLOW_TAGS = HEADINGS | frozenset(
    "p pre blockquote address ul ol li dl dt dd figure figcaption caption summary".split()
)
_BLOCK_TAGS = FLOW_TAGS | frozenset(
    "article aside center details dialog div fieldset footer form header hgroup hr legend main menu nav section table "
    "td th tr".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_CONTROL_TAGS = frozenset(
    "audio button canvas datalist object select svg video".split()
)
# Maps a start tag to (open tags it implicitly closes, scope boundaries that stop the search).
_IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    **dict.fromkeys(("dt", "dd"), ({"dt", "dd"}, {"dl"})),
    **dict.fromkeys(("td", "th"), ({"td", "th"}, {"table"})),
    "tr": ({"tr"}, {"table"}),
    **dict.fromkeys(HEADINGS, (HEADINGS, _BLOCK_TAGS)),
}

# Tags and ARIA roles that identify main content or boilerplate.
_CONTENT_MARKERS = frozenset("article main articlebody".split())
_BOILERPLATE_MARKERS = frozenset(
    "nav aside footer dialog menu navigation complementary contentinfo search alert alertdialog menubar".split()
)
# Keywords matched against class names and ids.
_HEADER_WORDS = frozenset("header masthead banner topbar".split())
_ADVERT_WORDS = frozenset(
    "ad ads adsbygoogle advert adverts advertisement advertising sponsor sponsored promo".split()
)
_BOILERPLATE_HINT_WORDS = _ADVERT_WORDS | frozenset(
    "nav navbar navigation menu breadcrumb breadcrumbs pagination pager toolbar footer copyright sidebar aside widget "
    "related recommended trending share sharing social newsletter subscribe signup login cookie cookies consent gdpr "
    "notice disclaimer popup modal comment comments reply replies respond disqus byline".split()
)

_MARKUP_RE = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
        | (script|style|title|textarea|noscript|template|iframe)(?=[\s/>])[^>]*(?:(?<=/)>|.*?(?:</\1[^>]*>?|\Z))
        | (/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?
        | [!?/][^>]*>? )""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE_RE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_WORD_RE = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Numbers in names are usually post or comment ids, so drop them unless they are a grid column width.
_NAME_PART_RE = re.compile(r"(?:col|span|grid)[a-z_-]{0,8}[0-9]{1,2}$|[a-z]+")
# Classes that describe a page's layout or topic rather than the element.
_MODIFIER_RE = re.compile(r"(?i)(?:has|with|without|no|tag|category)[-_]")
_OVERLONG_CHAR_REF_RE = re.compile(r"&#[0-9]{100,};?")

# A token is a label, ``CLOSE_TOKEN``, or a (text, link character count) tuple.
Token = str | tuple[str, int]


def get_label_tag(label: str) -> str:
    """Return the tag part of a label."""
    return label.partition(":")[0].partition(".")[0]


def get_label_role(label: str) -> str:
    """Return the role part of a label, or an empty string if no role was inferred."""
    return label.partition(":")[2]


def tokenize(html: str) -> list[Token]:
    """Tokenize a page, skipping scripts, styles, comments, controls, and inline elements that are hidden or ads."""
    stream = _TokenStream()
    parts = _MARKUP_RE.split(html.removeprefix("\ufeff"))
    stream.add_text(parts[0])
    for slash, tag, attributes, text in zip(
        parts[2::5], parts[3::5], parts[4::5], parts[5::5]
    ):
        if tag:
            tag = tag.lower()
            if tag not in _BLOCK_TAGS:
                stream.inline(tag, attributes, bool(slash))
            elif slash:
                stream.close(tag)
            else:
                stream.open(tag, attributes)
        if text:
            stream.add_text(text)
    stream.close_from(0)
    return stream.tokens


class _TokenStream:
    """Tokenizer state: the emitted tokens, the stack of open elements, and the text buffer."""

    def __init__(self):
        self.tokens: list[Token] = []
        self._open: list[str] = []
        self._too_deep = 0
        self._pieces: list[str] = []
        self._link_chars = 0
        self._link_depth: int | None = None
        self._muted: list[str] = []

    def add_text(self, text: str) -> None:
        if not self._muted:
            self._pieces.append(
                unescape(_OVERLONG_CHAR_REF_RE.sub("\ufffd", text))
                if "&" in text
                else text
            )
            if self._link_depth is not None:
                self._link_chars += len(self._pieces[-1].strip())

    def inline(self, tag: str, attributes: str, is_end_tag: bool) -> None:
        has_content = not (is_end_tag or tag in _VOID_TAGS or attributes.endswith("/"))
        if self._muted:
            if tag == self._muted[0] and is_end_tag:
                self._muted.pop()
            elif tag == self._muted[0] and has_content:
                self._muted.append(tag)
        elif has_content and _is_hidden_or_ad(tag, attributes):
            self._muted.append(tag)
        elif tag == "a":
            self._link_depth = len(self._open) if "href" in attributes.lower() else None
        elif tag == "br":
            self._pieces.append(" ")

    def open(self, tag: str, attributes: str) -> None:
        depth = len(self._open) - (self._open[-1:] == ["p"])
        if tag in _IMPLIED_END_TAGS:
            tags_to_close, boundaries = _IMPLIED_END_TAGS[tag]
            indices = (
                i
                for i in reversed(range(depth))
                if self._open[i] in tags_to_close or self._open[i] in boundaries
            )
            if (i := next(indices, None)) is not None and self._open[
                i
            ] in tags_to_close:
                depth = i
        self.close_from(depth)
        if depth == MAX_DEPTH:
            self._too_deep += tag == self._open[-1]
            return
        self._open.append(tag)
        self.tokens.append(_build_label(tag, attributes))
        if tag in _VOID_TAGS:
            self.close_from(depth)

    def close(self, tag: str) -> None:
        depth = len(self._open)
        if self._too_deep and tag == self._open[-1]:
            self._too_deep -= 1
        elif tag in self._open:
            depth -= self._open[::-1].index(tag) + 1
        self.close_from(depth)

    def close_from(self, depth: int) -> None:
        """Flush the text buffer and close all open elements at ``depth`` or deeper."""
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                self.tokens.append((text, min(self._link_chars, len(text))))
            self._pieces, self._link_chars = [], 0
        self._muted.clear()
        if depth < len(self._open):
            self.tokens += [CLOSE_TOKEN] * (len(self._open) - depth)
            del self._open[depth:]
            self._too_deep = 0
            if depth < (self._link_depth or 0):
                self._link_depth = None


def _build_label(tag: str, attributes: str) -> str:
    if not attributes and tag in FLOW_TAGS:
        return tag
    attr_map = _parse_attributes(attributes)
    # Ignore heading and paragraph ids, which are anchors that repeat the element's text.
    names = f"{attr_map.get('class', '')} {'' if tag in FLOW_TAGS - {'ul', 'ol'} else attr_map.get('id', '')}".split()
    markers = {
        tag,
        *f"{attr_map.get('role', '')} {attr_map.get('itemprop', '')}".lower().split(),
    }
    words = _extract_name_words(names)
    role_rules = (
        (CHROME, markers & _BOILERPLATE_MARKERS or _is_hidden(attr_map)),
        (SUSPECT, words & _BOILERPLATE_HINT_WORDS or tag == "form"),
        (HEADER, (markers | words) & _HEADER_WORDS and tag not in HEADINGS),
        (CONTENT, markers & _CONTENT_MARKERS),
    )
    name = "-".join(_NAME_PART_RE.findall(names[0].lower())) if names else ""
    return (
        tag
        + (name and f".{name}")
        + next((f":{role}" for role, applies in role_rules if applies), "")
    )


def _is_hidden_or_ad(tag: str, attributes: str) -> bool:
    if tag in _CONTROL_TAGS or not re.search("(?i)class|style|hidden", attributes):
        return tag in _CONTROL_TAGS
    attr_map = _parse_attributes(attributes)
    return _is_hidden(attr_map) or bool(
        _extract_name_words(attr_map.get("class", "").split()) & _ADVERT_WORDS
    )


def _parse_attributes(attributes: str) -> dict[str, str]:
    return {
        name.lower(): "".join(value_groups)
        for name, *value_groups in _ATTRIBUTE_RE.findall(attributes)
    }


def _extract_name_words(names: list[str]) -> set[str]:
    return {
        word.lower()
        for name in names
        if not _MODIFIER_RE.match(name)
        for word in _WORD_RE.findall(name)
    }


def _is_hidden(attr_map: dict[str, str]) -> bool:
    style = attr_map.get("style", "").replace(" ", "").lower()
    return (
        "hidden" in attr_map or "display:none" in style or "visibility:hidden" in style
    )
