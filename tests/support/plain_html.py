"""Naive reference HTML extraction: build a DOM tree with the standard library and traverse it."""

from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

from shelfdrift.extraction import Field, PageSpec
from shelfdrift.extraction.scanner import VOID_ELEMENTS
from shelfdrift.extraction.selectors import Selector


@dataclass
class _Element:
    tag: str
    attributes: dict[str, str]
    children: list = field(default_factory=list)

    def select(self, selector: Selector) -> Iterator["_Element"]:
        for child in self.children:
            if isinstance(child, _Element):
                if selector.matches(child.tag, child.attributes):
                    yield child
                yield from child.select(selector)

    def text(self) -> str:
        return "".join(c if isinstance(c, str) else c.text() for c in self.children)

    def value(self, field_spec: Field) -> str | int | None:
        element = next(self.select(Selector.of(field_spec.selector)), None)
        if field_spec.flag:
            return int(element is not None)
        if element is None:
            return None
        return (
            element.attributes.get(field_spec.attribute)
            if field_spec.attribute
            else element.text()
        )


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.path = [_Element("", {})]

    def handle_starttag(self, tag, attrs):
        element = _Element(tag, {name: value or "" for name, value in reversed(attrs)})
        self.path[-1].children.append(element)
        if tag not in VOID_ELEMENTS:
            self.path.append(element)

    def handle_endtag(self, tag):
        depths = [
            depth for depth, element in enumerate(self.path) if element.tag == tag
        ]
        if depths:
            del self.path[depths[-1] :]

    def handle_data(self, data):
        if self.path[-1].tag not in ("script", "style"):
            self.path[-1].children.append(data)


def parse_page(html: str | None, spec: PageSpec) -> tuple[list[dict], dict]:
    """Return the fields of each card in document order, along with the page-level fields."""
    builder = _TreeBuilder()
    builder.feed(html or "")
    builder.close()
    root = builder.path[0]
    cards = [
        {name: element.value(field_spec) for name, field_spec in spec.fields.items()}
        for element in root.select(Selector.of(spec.card))
    ]
    return cards, {
        name: root.value(field_spec) for name, field_spec in spec.page_fields.items()
    }


def extract_cards(page: dict, spec: PageSpec) -> list[dict]:
    """Return one row per card, with the page's columns, page-level fields and card position."""
    cards, page_fields = parse_page(page["html"], spec)
    return [
        page | page_fields | card | {"pos_in_pg": n} for n, card in enumerate(cards, 1)
    ]
