"""Parse scraped prices and review counts. Malformed input becomes null instead of raising."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfdrift.functions.text import NOT_SPACE, SPACE

MONEY_TYPE = "decimal(18,2)"


def whole_text(text: Column) -> Column:
    """Return the text unchanged, for prices formatted as a bare number such as ``1,250``."""
    return text


def second_token(text: Column) -> Column:
    """Extract the number after the currency word, for prices formatted as ``Tk 1,250``."""
    return F.regexp_extract(
        text, rf"\A{SPACE}*+{NOT_SPACE}++{SPACE}++({NOT_SPACE}+)", 1
    )


def after_sign(text: Column) -> Column:
    """Drop the two-character currency prefix, for prices formatted as ``৳ 1,250``."""
    return F.substr(text, F.lit(3))


def parse_price(number: Column) -> Column:
    """Parse ASCII digits with optional commas and decimals as ``MONEY_TYPE``, rounding half up."""
    without_commas = F.replace(number, F.lit(","))
    digits = F.regexp_extract(
        without_commas, rf"\A{SPACE}*+([0-9]++(?:\.[0-9]++)?){SPACE}*+\z", 1
    )
    return F.when(digits != "", digits).try_cast(MONEY_TYPE)


def paid_price() -> Column:
    """Return a listing's effective price: ``offer_price``, falling back to ``list_price``."""
    return F.coalesce("offer_price", "list_price")


def discount_fraction(base: Column, value: Column) -> Column:
    """Return the discount from a positive ``base`` to ``value``, as a fraction of ``base``."""
    return F.try_divide((base - value).cast("double"), base.cast("double"))


def review_count(text: Column) -> Column:
    """Parse a bracketed count such as ``(12)``; abbreviations like ``(2.1k)`` return null."""
    return F.regexp_extract(text, r"(?s)\A.([0-9]{1,9}).\z", 1).try_cast("int")
