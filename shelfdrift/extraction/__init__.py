"""Extract rows from captured HTML using caller-supplied selectors."""

from shelfdrift.extraction.pages import explode_cards, extract_cards, parse_pages
from shelfdrift.extraction.selectors import Field, PageSpec

__all__ = ["Field", "PageSpec", "explode_cards", "extract_cards", "parse_pages"]
