"""Jobs that read, parse and rank the raw listings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfdrift.functions import titles
from shelfdrift.operators import paging
from shelfdrift.operators.brands import tag_brands
from shelfdrift.operators.listings import (
    CARD_KEY,
    SEARCH_KEY,
    normalize_missing,
    with_pack_size,
    with_prices,
)
from shelfdrift.plans.inputs import (
    read_listings_for_parsing,
    read_brands,
    read_listings,
)
from shelfdrift.profiles import GROCER, MARKETPLACE
from shelfdrift.sources.published import PublishedFolder
from shelfdrift.sources.workspace import checkpoint


def accumulate_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union all shops' raw listings under one schema, normalizing missing values to null."""
    fields = {**GROCER.page.fields, **MARKETPLACE.page.fields}
    return normalize_missing(read_listings(spark, data_dir)).select(
        "profile",
        "capture_id",
        *SEARCH_KEY,
        "pg_no",
        "pos_in_pg",
        *fields,
        "report_time"
    )


def keyword_relevance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each distinct keyword and title pair as relevant or irrelevant."""
    is_relevant = titles.is_relevant(F.col("keyword"), F.col("sku"))
    pairs = _select_distinct_titles(read_listings(spark, data_dir), "keyword")
    return pairs.withColumn(
        "relevance", F.when(is_relevant, "relevant").otherwise("irrelevant")
    )


def tag_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag every title with its own-brand dictionary entry, leaving competitors untagged."""
    all_titles = _select_distinct_titles(read_listings(spark, data_dir))
    return tag_brands(all_titles, read_brands(spark, data_dir))


def split_pack_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split every marketplace and darkstore title into pack size and product name."""
    listings = read_listings(spark, data_dir, ["marketplace", "darkstore"])
    return with_pack_size(_select_distinct_titles(listings))


def split_at_first_digit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heuristically split marketplace titles into name and size at the first digit."""
    name, size = titles.split_at_first_digit(F.col("sku"))
    listings = read_listings(spark, data_dir, ["marketplace"])
    return _select_distinct_titles(listings).withColumns(
        {"basepack": name, "grammage": size}
    )


def parse_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each card's price strings into list and offer prices using its shop's format."""
    priced_listings = with_prices(read_listings_for_parsing(spark, data_dir))
    return priced_listings.select(*CARD_KEY, "list_price", "offer_price").distinct()


def position_across_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each marketplace card's overall position across all result pages of its search."""
    listings = read_listings(spark, data_dir, ["marketplace"])
    ranked = paging.with_position(
        listings.select(*CARD_KEY, *paging.RESULT_PAGE_KEY).distinct()
    )
    return ranked.select("capture_id", "pos_in_pg", *paging.RESULT_PAGE_KEY, "position")


def novelty_cutoff(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Truncate each marketplace search at its first stale page and write the preceding cards."""
    listings = read_listings(spark, data_dir, ["marketplace"])
    novelty = checkpoint(paging.compute_page_novelty(listings))
    folder = PublishedFolder(spark, output_dir, "kept_cards")
    folder.publish({"cards": paging.filter_to_kept_pages(listings.distinct(), novelty)})
    return paging.build_novelty_report(listings, novelty)


def _select_distinct_titles(listings: DataFrame, *context: str) -> DataFrame:
    return listings.filter(F.col("sku").isNotNull()).select(*context, "sku").distinct()
