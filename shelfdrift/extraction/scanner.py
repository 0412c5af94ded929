"""Single-pass HTML scanner that records where the selected elements start and end.

No DOM tree is built. An unclosed element ends with its parent or the document, and an unmatched
end tag is ignored. The contents of comments, scripts and styles are skipped.
"""

import re
from collections import defaultdict
from collections.abc import Mapping
from functools import lru_cache
from html import unescape
from typing import NamedTuple

from shelfdrift.extraction.selectors import Field, PageSpec, Selector

# Elements that have no end tag in HTML.
VOID_ELEMENTS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

_TAG_REST = r"""(?:[^>=]++|=\s*+"[^"]*+"?|=\s*+'[^']*+'?|=)*+"""
# Splitting on this gives text at even indices, and a tag (None for other markup) at odd indices.
_MARKUP = re.compile(
    r"<(?:!--.*?(?:-->|\Z)"
    rf"|(?i:script(?=[\s/>]){_TAG_REST}.*?(?:</script\s*>|\Z))"
    rf"|(?i:style(?=[\s/>]){_TAG_REST}.*?(?:</style\s*>|\Z))"
    rf"|(/?[A-Za-z]{_TAG_REST})>"
    r"|/?[A-Za-z].*"
    r"|[!?/][^>]*+>?)",
    re.DOTALL | re.ASCII,
)
_TAG_NAME = re.compile(r"/?([^\s/]+)", re.ASCII)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""", re.ASCII
)
# Entities in attributes require a semicolon, so query strings like "?a=1&copy=2" stay intact.
_ENTITY = re.compile(r"&#?\w+;")
# Used to truncate numeric entities: eight digits already exceed every code point, and int()
# raises an error on thousands of digits.
_LONG_NUMERIC_ENTITY = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
_MAX_CACHED_TAGS = 4096
# A tag can embed an entire image, so the entry limit alone does not bound the cache's memory.
_MAX_CACHED_CHARS = 1024 * 1024

FieldValues = dict[str, str | int | None]


class _Tag(NamedTuple):
    name: str
    closes: bool
    has_content: bool = False
    attributes: Mapping[str, str] = {}
    is_card: bool = False
    card_fields: tuple[str, ...] = ()
    page_fields: tuple[str, ...] = ()


class PageScanner:
    """Extracts fields for one page specification. Parsed tags are cached, as sites repeat them."""

    def __init__(self, spec: PageSpec):
        self._spec = spec
        self._card = Selector.of(spec.card)
        self._in_card = {
            name: Selector.of(f.selector) for name, f in spec.fields.items()
        }
        self._in_page = {
            name: Selector.of(f.selector) for name, f in spec.page_fields.items()
        }
        selectors = [self._card, *self._in_card.values(), *self._in_page.values()]
        self._selected_names = {selector.tag for selector in selectors}
        self._tag = lru_cache(_MAX_CACHED_TAGS)(self._examine)
        self._examined_chars = 0

    def scan(self, html: str | None) -> tuple[list[FieldValues], FieldValues]:
        """Return the fields of every card in document order, and the page-level fields."""
        if self._examined_chars > _MAX_CACHED_CHARS:
            self._tag.cache_clear()
            self._examined_chars = 0
        tokens = _MARKUP.split(html or "")
        cards, page, ends = self._locate(tokens)

        def extract_field(field: Field, start: int | None) -> str | int | None:
            if field.flag:
                return int(start is not None)
            if start is None:
                return None
            if field.attribute:
                return self._tag(tokens[start]).attributes.get(field.attribute)
            return "".join(
                map(_decode_entities, tokens[start + 1 : ends.get(start) : 2])
            )

        def extract_fields(
            fields: Mapping[str, Field], starts: dict[str, int]
        ) -> FieldValues:
            return {
                name: extract_field(field, starts.get(name))
                for name, field in fields.items()
            }

        spec = self._spec
        return [extract_fields(spec.fields, card) for card in cards], extract_fields(
            spec.page_fields, page
        )

    def _locate(
        self, tokens: list
    ) -> tuple[list[dict[str, int]], dict[str, int], dict[int, int]]:
        """Return the token indices where card fields start, page fields start and elements end."""
        cards, page, ends = [], {}, {}
        stack = []
        open_count = defaultdict(int)
        open_cards = {}
        for index in range(1, len(tokens), 2):
            if tokens[index] is None:
                continue
            name, is_end_tag, has_content, _, is_card, card_fields, page_fields = (
                self._tag(tokens[index])
            )
            if is_end_tag:
                closed_name = None
                while closed_name != name and open_count[name]:
                    closed_name, start = stack.pop()
                    open_count[closed_name] -= 1
                    open_cards.pop(start, None)
                    ends[start] = index
                continue
            for field in page_fields:
                page.setdefault(field, index)
            for field in card_fields:
                # Stop early: if a card already has this field, so do all enclosing cards.
                for card in reversed(open_cards.values()):
                    if card.setdefault(field, index) != index:
                        break
            if is_card:
                cards.append({})
                if has_content:
                    open_cards[index] = cards[-1]
            if has_content:
                stack.append((name, index))
                open_count[name] += 1
            else:
                ends[index] = index
        return cards, page, ends

    def _examine(self, text: str) -> _Tag:
        self._examined_chars += len(text)
        name_match = _TAG_NAME.match(text)
        name = name_match[1].lower()
        if text[0] == "/":
            return _Tag(name, closes=True)
        has_content = name not in VOID_ELEMENTS
        if name not in self._selected_names and not (has_content and text[-1] == "/"):
            return _Tag(name, False, has_content)
        attributes, offset = {}, name_match.end()
        for match in _ATTRIBUTE.finditer(text, offset):
            raw_value = match[2] or match[3] or match[4] or ""
            offset = match.end()
            attributes.setdefault(
                match[1].lower(),
                _ENTITY.sub(lambda e: _decode_entities(e[0]), raw_value),
            )
        self_closing = text[offset:].endswith("/")

        def match_fields(selectors: dict[str, Selector]) -> tuple[str, ...]:
            return tuple(
                field for field, s in selectors.items() if s.matches(name, attributes)
            )

        return _Tag(
            name,
            closes=False,
            has_content=has_content and not self_closing,
            attributes=attributes,
            is_card=self._card.matches(name, attributes),
            card_fields=match_fields(self._in_card),
            page_fields=match_fields(self._in_page),
        )


def _decode_entities(text: str) -> str:
    return unescape(_LONG_NUMERIC_ENTITY.sub(r"&#\1", text)) if "&" in text else text
