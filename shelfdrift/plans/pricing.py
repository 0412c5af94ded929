"""Jobs that analyze prices and promotions over the listing history."""

from pyspark.sql import DataFrame, SparkSession

from shelfdrift.analytics import pack_sizes, pricing, products, promotions, search
from shelfdrift.analytics.products import PRODUCT_KEY
from shelfdrift.operators.runs import RUN_KEY
from shelfdrift.plans.inputs import (
    read_listings_for_parsing,
    load_prices_by_date,
    load_prices_by_run,
    read_brands,
    read_listings,
    materialize_snapshots,
)


def product_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the snapshots to one price per product, shop and run."""
    return load_prices_by_run(spark, data_dir, branded=True).select(
        *RUN_KEY,
        *PRODUCT_KEY,
        "run_no",
        "week",
        "price",
        "list_price",
        "on_offer",
        "is_own"
    )


def unit_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's price per gram, milliliter or piece."""
    return products.unit_prices(load_prices_by_run(spark, data_dir)).select(
        *RUN_KEY,
        *PRODUCT_KEY,
        "run_no",
        "unit",
        "amount",
        "unit_price",
        "unit_list_price"
    )


def top_price_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each week's top 20 list-price increases and cuts for own and competitor brands."""
    return pricing.top_price_moves(load_prices_by_run(spark, data_dir, branded=True))


def chained_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each shop's chained list-price index, controlling for launches and delistings."""
    return pricing.chained_price_index(load_prices_by_run(spark, data_dir))


def own_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare own-brand and competitor unit prices per keyword and week."""
    snapshots = materialize_snapshots(spark, data_dir)
    unit_prices_df = products.unit_prices(products.product_prices(snapshots))
    return pricing.own_price_index(unit_prices_df, snapshots)


def cross_shop_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each product's price across shops and identify the cheapest shop."""
    return pricing.cross_shop_prices(load_prices_by_date(spark, data_dir))


def rival_price_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count competitor price cuts in the two weeks before and after own-brand price cuts."""
    snapshots = materialize_snapshots(spark, data_dir)
    prices = products.with_run_calendar(products.product_prices(snapshots))
    return pricing.competitor_price_response(prices, snapshots)


def repricing_waves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinguish manufacturer repricing (most shops within three weeks) from isolated changes."""
    return pricing.repricing_waves(load_prices_by_run(spark, data_dir))


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate lower, median and upper selling price quantiles per keyword and week."""
    return pricing.price_quantiles(read_listings_for_parsing(spark, data_dir))


def shrinkflation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find packs replaced by slightly smaller ones that cost more per unit."""
    return pack_sizes.detect_shrinkflation(
        products.unit_prices(load_prices_by_run(spark, data_dir))
    )


def pack_size_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace successive pack size reductions back to the original size."""
    return pack_sizes.pack_size_lineage(shrinkflation(spark, data_dir))


def promo_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group weekly offers into promotions with start, end, discount depth and prior price."""
    return promotions.promo_episodes(load_prices_by_run(spark, data_dir))


def promotion_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the uplift in review velocity of marketplace titles by discount depth."""
    listings = read_listings_for_parsing(spark, data_dir, ["marketplace"])
    return search.promotion_uplift(listings, read_brands(spark, data_dir))


def inflated_discounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find marketplace discounts whose reference price was not charged in the last 30 days."""
    return promotions.find_inflated_discounts(
        read_listings_for_parsing(spark, data_dir, ["marketplace"])
    )


def offer_tag_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report vouchers and offer tags that started or ended since the shop's last run."""
    listings = read_listings(spark, data_dir, ["marketplace", "darkstore"])
    return promotions.offer_tag_changes(listings)


def unbadged_undercutting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find marketplace sellers without the mall badge who sell far below the badged price."""
    listings = read_listings_for_parsing(spark, data_dir, ["marketplace"])
    return promotions.find_unbadged_undercutting(listings, read_brands(spark, data_dir))
