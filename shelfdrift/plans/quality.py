"""Jobs that run data quality checks on the scraped data."""

from pyspark.sql import DataFrame, SparkSession

from shelfdrift.analytics import quality
from shelfdrift.plans.inputs import (
    read_listings_for_parsing,
    read_brands,
    read_listings,
    read_watchlist,
    load_snapshot_history,
)


def selector_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect runs in which a markup change silently caused missing titles or prices."""
    return quality.selector_health(read_listings_for_parsing(spark, data_dir))


def watchlist_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each run for missing keywords, keywords not on the watchlist and pagination gaps."""
    watchlist = read_watchlist(spark, data_dir)
    return quality.watchlist_coverage(read_listings(spark, data_dir), watchlist)


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each title's list-price outliers as probable data entry or scraping errors."""
    return quality.find_price_outliers(read_listings_for_parsing(spark, data_dir))


def ambiguous_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products with multiple list prices in one search, which cause spurious changes."""
    return quality.find_ambiguous_listings(load_snapshot_history(spark, data_dir))


def brand_misspellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match untagged titles against own brands to suggest brand dictionary entries."""
    return quality.find_brand_misspellings(
        read_listings(spark, data_dir), read_brands(spark, data_dir)
    )
