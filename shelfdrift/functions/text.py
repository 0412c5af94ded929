"""Text helpers that handle Unicode whitespace, which is common in scraped pages."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The Unicode White_Space property, as regex character classes and as literal characters.
SPACE = r"\p{IsWhite_Space}"
NOT_SPACE = r"\P{IsWhite_Space}"
SPACE_CHARACTERS = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008"
    "\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)

HTML_ESCAPES = {"&": "&amp;", "<": "&lt;", ">": "&gt;", '"': "&quot;"}


def null_as_empty(text: Column) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def trim(text: Column) -> Column:
    """Strip leading and trailing whitespace."""
    return F.btrim(text, F.lit(SPACE_CHARACTERS))


def normalize_compact(text: Column) -> Column:
    """Lowercase the text and remove all whitespace, so ``1 KG`` equals ``1kg``."""
    return F.regexp_replace(F.lower(text), f"{SPACE}+", "")


def split_words(text: Column) -> Column:
    """Split the text on whitespace into lowercase tokens, preserving order and punctuation."""
    return F.regexp_extract_all(F.lower(text), F.lit(f"{NOT_SPACE}+"), 0)


def words(text: Column) -> Column:
    """Return the distinct tokens from :func:`split_words`."""
    return F.array_distinct(split_words(text))


def first_word(text: Column) -> Column:
    """Return the first word in lowercase, or an empty string if the text is blank."""
    return F.lower(F.regexp_extract(text, f"{NOT_SPACE}+", 0))


def letter_trigrams(text: Column) -> Column:
    """Return the distinct character (code point) trigrams, ignoring case and whitespace."""
    return F.array_distinct(
        F.regexp_extract_all(normalize_compact(text), F.lit("(?s)(?=(...))."), 1)
    )


def word_trigrams(text: Column) -> Column:
    """Return the distinct word trigrams, lowercased and joined by single spaces."""
    normalized = F.array_join(split_words(text), " ")
    trigram_pattern = "(?=([^ ]++ [^ ]++ [^ ]++))"
    return F.array_distinct(
        F.regexp_extract_all(normalized, F.lit(f"(?:^| ){trigram_pattern}"), 1)
    )


def jaccard(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two arrays of distinct values, or 0 if both are empty."""
    intersection_size = F.size(F.array_intersect(left, right))
    return intersection_size / F.greatest(
        F.size(left) + F.size(right) - intersection_size, F.lit(1)
    )


def escape_html(text: Column) -> Column:
    """Escape scraped text for use inside an HTML element or a double-quoted attribute."""
    for character, entity in HTML_ESCAPES.items():
        text = F.replace(text, F.lit(character), F.lit(entity))
    return text
