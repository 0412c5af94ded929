"""Jobs that analyse shop assortments and product visibility in search results."""

from pyspark.sql import DataFrame, SparkSession

from shelfdrift.analytics import assortment, matching, search
from shelfdrift.plans.inputs import (
    read_listings_for_parsing,
    load_prices_by_run,
    read_brands,
    read_listings,
    load_snapshot_history,
)
from shelfdrift.sources.versions import versioned_output


def product_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinguish real launches and discontinuations from intermittently listed products."""
    return assortment.product_lifecycle(
        load_prices_by_run(spark, data_dir, branded=True)
    )


def launch_rollout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the weekly rollout of each newly launched product across shops."""
    return assortment.launch_rollout(load_prices_by_run(spark, data_dir))


def stock_out_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find out-of-stock periods for grocer products, based on their buy button text."""
    return assortment.stock_out_periods(read_listings(spark, data_dir, ["grocer"]))


def assortment_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find widely listed products that are missing from a shop's latest run."""
    return assortment.assortment_gaps(load_snapshot_history(spark, data_dir))


def approx_assortment_size(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate the distinct title count per keyword and week from stored, mergeable sketches."""
    output = versioned_output(spark, output_dir, "title_sketches")
    version = output.publish(
        {"sketches": assortment.title_sketches(read_listings(spark, data_dir))}
    )
    return assortment.assortment_size(version.read("sketches"))


def renamed_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match dropped and new listings that are likely the same product with a reworded title."""
    return matching.find_renamed_listings(load_prices_by_run(spark, data_dir))


def product_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster a product's title variants across sellers and shops under one canonical name."""
    return matching.cluster_products(load_snapshot_history(spark, data_dir))


def similar_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the closest marketplace title for every darkstore title."""
    darkstore = read_listings(spark, data_dir, ["darkstore"])
    return matching.match_closest_titles(
        darkstore, read_listings(spark, data_dir, ["marketplace"])
    )


def share_of_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the own-brand share of each search's results, overall and in the top ten."""
    return search.share_of_search(
        read_listings_for_parsing(spark, data_dir), read_brands(spark, data_dir)
    )


def brand_rank_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each own brand's best marketplace rank per keyword, with entries and exits."""
    listings = read_listings_for_parsing(spark, data_dir, ["marketplace"])
    return search.brand_rank_changes(listings, read_brands(spark, data_dir))


def keyword_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keywords that return the same titles within a shop."""
    return search.keyword_overlap(read_listings(spark, data_dir))


def frequent_title_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each week's most frequent marketplace title words, such as brands, claims and scents."""
    return search.frequent_title_words(read_listings(spark, data_dir, ["marketplace"]))


def review_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the growth of each marketplace title's review count as a proxy for demand."""
    return search.review_growth(read_listings(spark, data_dir, ["marketplace"]))
