"""Operators on raw listings: one row per product card on a result page, with unparsed text."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfdrift.functions.prices import parse_price
from shelfdrift.functions.titles import derive_basepack, extract_grammage
from shelfdrift.operators.rows import with_pushdown_barrier
from shelfdrift.profiles import SHOPS, PriceField, profile_has

# Rows that match on these columns are duplicates of the same card.
CARD_KEY = ["profile", "capture_id", "pos_in_pg"]
SEARCH_KEY = ["source", "snapshot_date", "keyword"]
PRICE_TEXT_COLUMNS = ["price", "price_if_discounted", "current_price", "original_price"]
CARD_TEXT_COLUMNS = [
    "sku",
    "quantity",
    *PRICE_TEXT_COLUMNS,
    "buy_option",
    "offer",
    "rating",
    "reviews",
]
# Placeholders that scrapers and spreadsheet exports use for missing values.
NULL_MARKERS = ["", "nan"]


def union_listings(listings_by_profile: Mapping[str, DataFrame]) -> DataFrame:
    """Union the listings of several profiles by column name, keeping duplicates.

    Missing columns are filled with null, except ``pg_no``, which is 1 for unpaginated results.
    """
    labelled_dfs = [
        df.withColumns(
            {"profile": F.lit(name)}
            | ({} if "pg_no" in df.columns else {"pg_no": F.lit(1)})
        )
        for name, df in listings_by_profile.items()
    ]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), labelled_dfs)


def normalize_missing(
    df: DataFrame, columns: list[str] = CARD_TEXT_COLUMNS
) -> DataFrame:
    """Replace ``''`` and ``nan`` with null in ``columns``, ignoring any that ``df`` lacks."""
    return df.replace(
        NULL_MARKERS, None, [name for name in df.columns if name in columns]
    )


def with_prices(listings: DataFrame, bare: bool = False) -> DataFrame:
    """Add ``list_price`` and ``offer_price``, parsed using the price format of each row's profile.

    Set ``bare`` if the price columns hold plain numbers, as in a spreadsheet, instead of card text.
    An unknown profile falls back to the format of the last known one.
    """
    available_columns = listings.columns

    def parse_by_profile(fields: Mapping[str, PriceField]) -> Column:
        text_by_profile = {
            name: F.col(field.column) if bare else field.style(F.col(field.column))
            for name, field in fields.items()
            if field.column in available_columns
        }
        _, price_text = text_by_profile.popitem()
        for name, text in text_by_profile.items():
            price_text = F.when(F.expr(f"profile = '{name}'"), text).otherwise(
                price_text
            )
        return parse_price(price_text)

    parsed = listings.withColumns(
        {
            "list_price": parse_by_profile(
                {name: shop.list_price for name, shop in SHOPS.items()}
            ),
            "offer_price": parse_by_profile(
                {name: shop.offer_price for name, shop in SHOPS.items()}
            ),
        }
    )
    fallback_list_price = F.when(~profile_has("list_price_first"), F.col("offer_price"))
    priced = parsed.withColumn(
        "list_price", F.coalesce("list_price", fallback_list_price)
    )
    return with_pushdown_barrier(priced, "list_price", "offer_price")


def has_price() -> Column:
    """Return whether :func:`with_prices` parsed the price that the row's profile always shows."""
    required_price = F.when(profile_has("list_price_first"), F.col("list_price"))
    return required_price.otherwise(F.col("offer_price")).isNotNull()


def with_pack_size(listings: DataFrame) -> DataFrame:
    """Split ``sku`` into its pack size (``grammage``) and the remaining title (``basepack``)."""
    df = listings.withColumn("grammage", extract_grammage(F.col("sku")))
    df = with_pushdown_barrier(df, "grammage")
    return df.withColumn("basepack", derive_basepack(F.col("sku"), F.col("grammage")))
