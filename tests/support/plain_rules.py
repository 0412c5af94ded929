"""Pure-Python reference implementations of the title, price and date label rules."""

import calendar
import re
from datetime import date, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal

from shelfdrift.functions.titles import UNIT_FAMILIES


def relevant(keyword: str, title: str | None) -> bool:
    """Return whether the keyword, ignoring spaces, is a subsequence of the lowercased title."""
    remaining = keyword.replace(" ", "")
    for char in (title or "").lower():
        remaining = remaining.removeprefix(char)
    return title is not None and not remaining


def match_brand(title: str | None, brands: list[dict]) -> str | None:
    """Return the highest-priority brand that matches the title, if any."""
    for entry in sorted(brands, key=lambda entry: -entry["priority"]):
        substrings = [
            word + suffix
            for word, suffix in zip(entry["brand"].lower().split(), (" ", ""))
        ]
        if substrings and all(
            substring in (title or "").lower() for substring in substrings
        ):
            return entry["brand"]
    return None


def pack_size(title: str) -> tuple[str, str]:
    """Split a title into product name and pack size by trying every unit at every position."""
    search_text = "".join(re.split("[gG][eE][tT]", title))
    matches = (
        re.match(rf"(?i)[\d.+±]+\s*{unit}", search_text[start:])
        for units in UNIT_FAMILIES.values()
        for start, character in enumerate(search_text)
        if character.isdecimal() or character in ".+±"
        for unit in units.split()
    )
    size = next((match[0] for match in matches if match), "not found")
    tokens = "".join(title.split(size)).split(" ")
    return " ".join(filter(None, tokens)).strip(), size


def parse_amount(text: str | None) -> Decimal | None:
    """Parse a number without a currency prefix to two decimal places, or return None if invalid."""
    digits = (text or "").replace(",", "").strip()
    if not re.fullmatch(r"[0-9]+(\.[0-9]+)?", digits):
        return None
    if Decimal(digits) >= Decimal("9999999999999999.995"):
        return None
    return Decimal(digits).quantize(Decimal("0.01"), ROUND_HALF_UP)


def parse_prices(row: dict, bare: bool = False) -> dict:
    """Parse ``list_price`` and ``offer_price`` from a card, or from a sheet row if ``bare`` is set."""

    def parse_column(column: str) -> Decimal | None:
        text = row.get(column) or ""
        if bare:
            return parse_amount(text)
        if row["profile"] == "marketplace":
            return parse_amount(text[2:] if column == "original_price" else text)
        return parse_amount("".join(text.split()[1:2]))

    if row["profile"] == "grocer":
        return {
            "list_price": parse_column("price"),
            "offer_price": parse_column("price_if_discounted"),
        }
    original = parse_column("original_price")
    current = parse_column("current_price")
    return {
        "list_price": current if original is None else original,
        "offer_price": current,
    }


def parse_label_date(label: str, local_time: datetime) -> date | None:
    """Resolve a post's date label relative to ``local_time``, the local time of the capture."""
    months = [name.lower() for name in calendar.month_name]
    units = {"s": "seconds", "m": "minutes", "h": "hours", "d": "days", "w": "weeks"}
    tokens = label.partition(" at")[0].lower().split()
    try:
        match tokens:
            case [number, unit] if re.fullmatch("[0-9]{1,3}", number) and unit in units:
                return (local_time - timedelta(**{units[unit]: int(number)})).date()
            case [number, "y"] if re.fullmatch("[0-9]{1,3}", number):
                year = local_time.year - int(number)
                last_day = calendar.monthrange(year, local_time.month)[1]
                return date(year, local_time.month, min(local_time.day, last_day))
            case [day, month, *year] if re.fullmatch(
                r"(?a)\d\d? \w+( \d{4})?", " ".join(tokens)
            ):
                return date(
                    int(year[0]) if year else local_time.year,
                    months.index(month),
                    int(day),
                )
    except ValueError:
        return None
    return None
