"""Build snapshots: a run's valid listings, typed and with titles split into name and pack size."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfdrift.extraction import explode_cards
from shelfdrift.functions.dates import parse_report_time
from shelfdrift.functions.text import trim
from shelfdrift.functions.titles import (
    derive_basepack,
    extract_grammage,
    is_relevant,
    strip_quantity,
)
from shelfdrift.operators.brands import tag_brands
from shelfdrift.operators.listings import (
    CARD_KEY,
    PRICE_TEXT_COLUMNS,
    SEARCH_KEY,
    has_price,
    normalize_missing,
    with_prices,
)
from shelfdrift.operators.paging import (
    RESULT_PAGE_KEY,
    filter_to_kept_pages,
    compute_page_novelty,
)
from shelfdrift.operators.rows import (
    across_tasks,
    with_pushdown_barrier,
    filter_without_pushdown,
)
from shelfdrift.profiles import profile_has
from shelfdrift.sources.workspace import materialize, checkpoint

SHOP_KEY = ["profile", "source"]
SHOP_RUN_KEY = [*SHOP_KEY, "snapshot_date"]
LISTING_COLUMNS = [
    "keyword",
    "sku",
    "basepack",
    "grammage",
    "list_price",
    "offer_price",
    "own_brand",
    "report_time",
]


class ValidatedCards(NamedTuple):
    """All runs that had cards, plus their snapshot rows and rejected cards with ``copies`` counts.

    A card is rejected if it has no title or no parseable price; ``reason`` records which.
    """

    runs: DataFrame
    snapshots: DataFrame
    rejected: DataFrame


def drop_cards_after_cutoff(pages: DataFrame) -> DataFrame:
    """Explode parsed pages into cards, dropping pages past the end of a paginated search."""
    paginated = pages.filter(profile_has("paged"))
    # The join needs this partitioning anyway; making it explicit keeps later cleaning parallel.
    kept_pages = filter_to_kept_pages(
        across_tasks(paginated, *RESULT_PAGE_KEY),
        compute_page_novelty(explode_cards(paginated)),
    )
    return explode_cards(kept_pages.unionByName(pages.filter(~profile_has("paged"))))


def clean_listings(listings: DataFrame, brands: DataFrame) -> DataFrame:
    """Convert relevant listings with a title and a price to snapshot rows, keeping duplicates."""
    valid_listings = filter_without_pushdown(
        with_prices(normalize_missing(listings)), _is_usable(_matches_keyword())
    )
    return tag_brands(split_card_titles(valid_listings), brands).select(
        *SHOP_RUN_KEY, *LISTING_COLUMNS
    )


def validate_cards(
    listings: DataFrame, brands: DataFrame, by_date: bool = False
) -> ValidatedCards:
    """Split cards into snapshot rows and rejected rows, parsing each card only once.

    Set ``by_date`` to partition by date, so a job that processes a few dates at a time reads only
    their cards.
    """
    reason = F.when(F.col("sku").isNull(), "no title").when(
        ~has_price(), "no readable price"
    )
    price_columns = [name for name in PRICE_TEXT_COLUMNS if name in listings.columns]
    rejected_fields = [
        "capture_id",
        "pos_in_pg",
        "keyword",
        "sku",
        *price_columns,
        reason.alias("reason"),
    ]
    validated = with_prices(normalize_missing(listings)).withColumns(
        {
            "rejected": F.when(reason.isNotNull(), F.struct(*rejected_fields)),
            "sku": F.when(_is_usable(_matches_keyword()), F.col("sku")),
        }
    )
    tagged = tag_brands(
        split_card_titles(with_pushdown_barrier(validated, "sku")), brands
    )
    cards = tagged.groupBy(*SHOP_RUN_KEY, *LISTING_COLUMNS, "rejected").agg(
        F.count("*").alias("copies")
    )
    cards = materialize(cards, ["snapshot_date"]) if by_date else checkpoint(cards)
    copies = (
        F.when(profile_has("keeps_repeats"), F.col("copies"))
        .otherwise(1)
        .alias("copies")
    )
    rejected = cards.filter("rejected IS NOT NULL").select(
        *SHOP_RUN_KEY, "rejected.*", "copies"
    )
    return ValidatedCards(
        cards.select(*SHOP_RUN_KEY),
        cards.filter("sku IS NOT NULL").select(*SHOP_RUN_KEY, *LISTING_COLUMNS, copies),
        rejected.select(
            *CARD_KEY, *SEARCH_KEY, "sku", *price_columns, "reason", "copies"
        ),
    )


def clean_sheet(sheet: DataFrame) -> DataFrame:
    """Convert last week's all-string sheet to snapshot rows, reusing relevance and brand labels."""
    priced = with_prices(normalize_sheet(sheet), bare=True)
    valid_rows = split_sheet_titles(
        filter_without_pushdown(priced, _is_usable(F.col("relevance") == "relevant"))
    )
    timestamped = valid_rows.withColumn(
        "report_time", parse_report_time(F.col("report_time"))
    )
    return timestamped.select(*SHOP_KEY, *LISTING_COLUMNS)


def normalize_sheet(sheet: DataFrame) -> DataFrame:
    """Normalize a sheet's missing values to null."""
    return normalize_missing(sheet, sheet.drop(*SHOP_KEY).columns)


def split_card_titles(cards: DataFrame) -> DataFrame:
    """Add ``basepack`` and ``grammage`` to cards."""
    return _split_titles(cards, name_beside_size=trim(F.col("sku")))


def split_sheet_titles(sheet: DataFrame) -> DataFrame:
    """Add ``basepack`` and ``grammage`` to a sheet, where grocer titles end with the quantity."""
    return _split_titles(
        sheet, name_beside_size=strip_quantity(F.col("sku"), F.col("quantity"))
    )


def count_copies(rows: DataFrame) -> DataFrame:
    """Deduplicate rows and count their ``copies``, always 1 unless the profile keeps duplicates.

    An existing ``copies`` column is summed.
    """
    total = F.sum("copies") if "copies" in rows.columns else F.count("*")
    copies = F.when(profile_has("keeps_repeats"), total).otherwise(1)
    return rows.groupBy(*rows.drop("copies").columns).agg(copies.alias("copies"))


def _matches_keyword() -> Column:
    return is_relevant(F.col("keyword"), F.col("sku"))


def _is_usable(relevant: Column) -> Column:
    return (
        F.col("sku").isNotNull()
        & has_price()
        & (profile_has("trusts_search") | relevant)
    )


def _split_titles(listings: DataFrame, name_beside_size: Column) -> DataFrame:
    has_separate_size = profile_has("separate_size")
    title = F.col("sku")
    quantity = F.col("quantity") if "quantity" in listings.columns else F.lit(None)
    grammage = F.when(has_separate_size, quantity).otherwise(extract_grammage(title))
    derived_name = derive_basepack(title, F.col("grammage"))
    basepack = F.when(has_separate_size, name_beside_size).otherwise(derived_name)
    return listings.withColumn("grammage", grammage).withColumn("basepack", basepack)
