"""Selectors and page specifications that describe a site's markup, validated on construction."""

import re
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Any

_SELECTOR = re.compile(
    r"(?P<tag>[A-Za-z][\w-]*)"
    r'(?:\.(?P<token>[\w-]+)|\[(?P<attribute>[\w:-]+)(?P<test>\*?=)"(?P<value>[^"]*)"\])?'
)
_RESERVED_NAMES = {"cards", "html", "pos_in_pg"}


@dataclass(frozen=True)
class Selector:
    """A simple CSS selector: a tag name with at most one attribute condition."""

    tag: str
    attribute: str | None = None
    test: str | None = None
    value: str | None = None

    @classmethod
    def of(cls, text: str) -> "Selector":
        """Parse ``tag``, ``tag.class``, ``tag[attr="value"]`` or ``tag[attr*="substring"]``."""
        match = _SELECTOR.fullmatch(text) if isinstance(text, str) else None
        if not match:
            raise ValueError(f"malformed selector: {text!r}")
        tag = match["tag"].lower()
        if match["token"]:
            return cls(tag, "class", "~=", match["token"])
        if match["attribute"]:
            return cls(tag, match["attribute"].lower(), match["test"], match["value"])
        return cls(tag)

    def matches(self, tag: str, attributes: Mapping[str, str]) -> bool:
        """Return whether an element with this lowercase tag name and these attributes matches."""
        if tag != self.tag or self.attribute is None:
            return tag == self.tag
        actual = attributes.get(self.attribute)
        if actual is None:
            return False
        if self.test == "~=":
            return self.value in re.split("[ \t\n\f\r]", actual)
        return self.value in actual if self.test == "*=" else self.value == actual


@dataclass(frozen=True)
class Field:
    """A column extracted from the first element that matches ``selector``.

    The value is the element's text by default, or the value of ``attribute`` if given. With
    ``flag`` set, it is 1 if a matching element exists and 0 otherwise.
    """

    selector: str
    attribute: str | None = None
    flag: bool = False

    def __post_init__(self):
        Selector.of(self.selector)
        if self.attribute is not None and not re.fullmatch(
            r"[a-z][a-z0-9_:-]*", self.attribute
        ):
            raise ValueError(f"not a lower-case attribute name: {self.attribute!r}")
        if self.attribute and self.flag:
            raise ValueError("a field is either an attribute or a flag")


@dataclass(frozen=True)
class PageSpec:
    """A site's card selector, card-level fields and page-level fields."""

    card: str
    fields: Mapping[str, Field]
    page_fields: Mapping[str, Field] = field(default_factory=dict)

    def __post_init__(self):
        Selector.of(self.card)
        if not self.fields:
            raise ValueError("a card needs at least one field")
        used_names = set(_RESERVED_NAMES)
        for name, definition in [*self.fields.items(), *self.page_fields.items()]:
            if not isinstance(definition, Field):
                raise ValueError(f"field {name!r} is not a Field")
            if not name.isidentifier() or name.lower() in used_names:
                raise ValueError(
                    f"field name {name!r} is malformed, reserved or used twice"
                )
            used_names.add(name.lower())

    @classmethod
    def from_config(cls, config: Mapping[str, Any]) -> "PageSpec":
        """Build a specification from JSON-like config, where a plain string defines a text field."""

        def parse_fields(section: str) -> dict[str, Field]:
            return {
                name: Field(value) if isinstance(value, str) else Field(**value)
                for name, value in config.get(section, {}).items()
            }

        try:
            sections = {
                section: parse_fields(section) for section in ("fields", "page_fields")
            }
            return cls(**{**config, **sections})
        except (AttributeError, TypeError) as error:
            raise ValueError(f"malformed page specification: {error}") from error
