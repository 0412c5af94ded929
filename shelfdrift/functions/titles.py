"""Column expressions for product titles: keyword relevance, brand and pack size."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfdrift.functions.text import SPACE, trim

NO_PACK_SIZE = "not found"

# Pack-size units. Families are listed by priority and units in match order;
# a dot matches any character except a newline.
UNIT_FAMILIES = {
    "mass": "grams gram gm kg k.g g oz",
    "volume": "liters litres litre liter ltr. ltr l ml",
    "pieces": "pieces piece pcs pc ps pics pic pes",
    "packaging": "packs pack pair ply boxes box sachets sachet ton inches inch sets set "
    "sheets sheet rolls roll",
}

# Unit spellings that can be normalized for comparison, keyed by (base unit, conversion factor).
COMPARABLE_UNITS = {
    ("g", 1): "g gm gms gram grams",
    ("g", 1000): "kg k.g",
    ("ml", 1): "ml",
    ("ml", 1000): "l ltr liter liters litre litres",
    ("pc", 1): "pc pcs piece pieces pic pics",
}

_NUMERIC_CHAR = r"[\p{Nd}.+±]"
# Anchor matches to the start of a numeric run, so that matching stays linear on long runs.
_NUMBER_PATTERN = f"{_NUMERIC_CHAR}(?<!{_NUMERIC_CHAR}.){_NUMERIC_CHAR}*+"
_PACK_SIZE_PATTERN = r"\A([0-9]{1,9}(?:\.[0-9]{1,6})?)([a-z][a-z.]*)\z"


def is_relevant(keyword: Column, title: Column) -> Column:
    """Check whether the keyword, ignoring spaces, is a subsequence of the lowercased title.

    The rule is intentionally lenient: ``facewash`` matches ``Face Wash``. Most titles contain the
    keyword verbatim, so the per-character scan only runs on the rest.
    """
    lower_title = F.lower(title)

    def consume_char(remaining: Column, char: Column) -> Column:
        return F.when(
            F.contains(remaining, char),
            F.substr(remaining, F.position(char, remaining) + 1),
        )

    keyword_chars = F.regexp_extract_all(keyword, F.lit("[^ ]"), 0)
    is_subsequence = F.aggregate(keyword_chars, lower_title, consume_char).isNotNull()
    return title.isNotNull() & (F.contains(lower_title, keyword) | is_subsequence)


def first_matching_brand(
    lower_title_col: str, brand_entries: Sequence[tuple[str, str, str]]
) -> Column:
    """Return the brand of the first ``(brand, first word, second word)`` entry matching a title.

    ``lower_title_col`` names a column of lowercased titles. The first word must be followed by a
    space; the second, which is empty for a one-word brand, may appear anywhere.
    """

    def to_sql_literal(text: str) -> str:
        # Hex literals need no escaping, whatever characters the brand dictionary contains.
        return f"string(X'{text.encode().hex()}')"

    def contains_sql(text: str) -> str:
        return (
            f"contains({lower_title_col}, {to_sql_literal(text)})" if text else "true"
        )

    when_clauses = " ".join(
        f"WHEN {contains_sql(first_word + ' ')} AND {contains_sql(second_word)} THEN {to_sql_literal(brand)}"
        for brand, first_word, second_word in brand_entries
    )
    return (
        F.expr(f"CASE {when_clauses} END")
        if brand_entries
        else F.lit(None).cast("string")
    )


def extract_grammage(title: Column) -> Column:
    """Extract the raw pack size from the title, or return ``not found``.

    Uses the leftmost match of the highest-priority unit family that matches. ``get`` is removed
    first, so that ``Buy 1 Get 1`` is not parsed as one gram.
    """
    title_suffix = F.regexp_extract(title, f"(?s){_NUMERIC_CHAR}.*", 0)
    search_text = F.regexp_replace(title_suffix, "(?i)get", "")

    def find_first_match(units: str) -> Column:
        unit_pattern = "|".join(units.split()).replace(".", r"[^\n]")
        pattern = F.lit(f"{_NUMBER_PATTERN}{SPACE}*+(?iu:{unit_pattern})")
        return F.get(F.regexp_extract_all(search_text, pattern, 0), 0)

    return F.coalesce(
        *map(find_first_match, UNIT_FAMILIES.values()), F.lit(NO_PACK_SIZE)
    )


def derive_basepack(title: Column, grammage: Column) -> Column:
    """Derive the product name by removing the pack size and extra spaces from the title."""
    name = F.replace(title, grammage)
    # Checking for a double space is much cheaper than running a regex that does not match.
    collapsed = F.when(name.contains("  "), F.regexp_replace(name, "  +", " "))
    return trim(collapsed.otherwise(name))


def strip_quantity(title: Column, quantity: Column) -> Column:
    """Remove a pack size supplied by another field from the title, and trim the result."""
    return trim(F.coalesce(F.replace(title, quantity), title))


def split_at_first_digit(title: Column) -> tuple[Column, Column]:
    """Split a title into an approximate name and size.

    The name is the text before the first digit. The size is the remainder, up to the next
    occurrence of the name.
    """
    name = F.regexp_extract(title, r"\A\P{Nd}*+", 0)
    remainder = F.substr(title, F.length(name) + 1)
    return name, F.call_function("substring_index", remainder, name, F.lit(1))


def parse_pack_size(normalized_size: Column) -> tuple[Column, Column]:
    """Parse a size such as ``1.5kg`` into its base unit (``g``, ``ml`` or ``pc``) and exact amount.

    Both are null unless the size is a single number followed by a single comparable unit.
    """
    map_entries = ", ".join(
        f"'{spelling}', named_struct('unit', '{unit}', 'factor', {factor})"
        for (unit, factor), spellings in COMPARABLE_UNITS.items()
        for spelling in spellings.split()
    )
    conversion = F.try_element_at(
        F.expr(f"map({map_entries})"),
        F.regexp_extract(normalized_size, _PACK_SIZE_PATTERN, 2),
    )
    amount = F.regexp_extract(normalized_size, _PACK_SIZE_PATTERN, 1).try_cast(
        "decimal(15,6)"
    )
    return conversion["unit"], (amount * conversion["factor"]).cast("decimal(18,6)")
