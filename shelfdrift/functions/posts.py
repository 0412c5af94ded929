"""Column expressions for social posts: permalink, text, date label, headline and hashtags."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfdrift.functions.text import null_as_empty

HEADLINE_WIDTH = 65


def canonical_url(href: Column) -> Column:
    """Strip the tracking query string from a URL; a null URL becomes an empty string."""
    return F.substring_index(null_as_empty(href), "?", 1)


def compose_post_text(caption: Column, tags: Column) -> Column:
    """Join caption and hashtags with a newline and drop ASCII apostrophes, to match the ledger."""
    joined = F.concat(null_as_empty(caption), F.lit("\n"), null_as_empty(tags))
    return F.replace(joined, F.lit("'"))


def pick_date_label(aria_label: Column, link_text: Column) -> Column:
    """Return the date link's ARIA label, falling back to its visible text if null or empty."""
    return F.when(aria_label != "", aria_label).otherwise(null_as_empty(link_text))


def headline(text: Column, width: int = HEADLINE_WIDTH) -> Column:
    """Truncate text of ``width`` or more characters and append `` ...``, for use in messages."""
    truncated = F.concat(F.substring(text, 1, width), F.lit(" ..."))
    return F.when(F.length(text) < width, text).otherwise(truncated)


def hashtags(text: Column) -> Column:
    """Extract the distinct lowercase hashtags in any Unicode script, including the ``#``."""
    matches = F.regexp_extract_all(text, F.lit(r"#[\p{L}\p{M}\p{Nd}_]+"), 0)
    return F.array_distinct(F.transform(matches, lambda tag: F.lower(tag)))
