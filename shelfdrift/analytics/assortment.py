"""Assortment analytics: launches, discontinuations, stock-outs and gaps."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfdrift.analytics.products import PRODUCT_KEY, SHOP_PRODUCT_KEY, run_window
from shelfdrift.functions.dates import week_start
from shelfdrift.functions.text import trim
from shelfdrift.operators.joins import (
    find_skewed_groups,
    null_safe_join,
    hint_shuffle_join,
    sliced_join,
)
from shelfdrift.sources.workspace import checkpoint

OUT_OF_STOCK = "out of stock"
# HLL title sketches use 2 ** 14 registers, giving about 1% error in at most 8 KB.
HLL_LG_CONFIG_K = 14


def product_lifecycle(prices: DataFrame, min_absent_runs: int = 3) -> DataFrame:
    """Summarize each product's listing history per shop and flag launches and discontinuations.

    Products appear intermittently in search results, so both flags require an absence of at least
    ``min_absent_runs`` runs.
    """
    missed_runs = F.col("run_no") - F.lag("run_no").over(run_window()) - 1
    return (
        prices.withColumn("missed", F.coalesce(missed_runs, F.lit(0)))
        .groupBy(*SHOP_PRODUCT_KEY)
        .agg(
            F.min("snapshot_date").alias("first_seen"),
            F.max("snapshot_date").alias("last_seen"),
            F.count("*").alias("runs_seen"),
            F.count_if(F.col("missed") > 0).alias("comebacks"),
            F.max("missed").alias("longest_absence"),
            (F.min("run_no") > min_absent_runs).alias("launched"),
            (F.min("runs_after") >= min_absent_runs).alias("discontinued"),
            F.bool_or("is_own").alias("is_own"),
        )
    )


def launch_rollout(prices: DataFrame, baseline_runs: int = 2) -> DataFrame:
    """Track the weekly rollout of new products listed by at least two shops.

    A product is new if no shop listed it within that shop's first ``baseline_runs`` runs.
    """
    shop_product_window = Window.partitionBy(*SHOP_PRODUCT_KEY).orderBy("snapshot_date")
    previous_week = F.col("week_before")
    weekly = (
        prices.withColumn("week_before", F.lag("week").over(shop_product_window))
        .filter(~previous_week.eqNullSafe(F.col("week")))
        .groupBy(*PRODUCT_KEY, "week")
        .agg(
            F.count("*").alias("shops"),
            F.count_if(previous_week.isNull()).alias("new_shops"),
            F.min("run_no").alias("earliest_run"),
            F.min(F.struct("snapshot_date", "source")).alias("earliest"),
        )
    )
    cumulative_window = Window.partitionBy(*PRODUCT_KEY).orderBy("week")
    full_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_launch = (F.min("earliest_run").over(full_window) > baseline_runs) & (
        F.sum("new_shops").over(full_window) >= 2
    )
    rollout = weekly.select(
        *PRODUCT_KEY,
        "week",
        F.first("week").over(cumulative_window).alias("launch_week"),
        F.first("earliest.source").over(cumulative_window).alias("first_source"),
        "shops",
        "new_shops",
        F.sum("new_shops").over(cumulative_window).alias("shops_so_far"),
        is_launch.alias("is_launch"),
    )
    return rollout.filter("is_launch").drop("is_launch")


def stock_out_periods(listings: DataFrame) -> DataFrame:
    """Find the periods during which all of a product's buy buttons read ``out of stock``."""
    listing_key = ["source", "sku", "quantity"]
    daily = (
        listings.filter((F.col("sku") != "") & F.col("buy_option").isNotNull())
        .groupBy(*listing_key, "snapshot_date")
        .agg(
            F.bool_and(F.lower(trim(F.col("buy_option"))) == OUT_OF_STOCK).alias(
                "is_out"
            )
        )
    )
    date_window = Window.partitionBy(*listing_key).orderBy("snapshot_date")
    with_period_ids = daily.withColumns(
        {
            "spell": F.count_if(~F.col("is_out")).over(date_window),
            "next_date": F.lead("snapshot_date").over(date_window),
        }
    )
    return (
        with_period_ids.filter("is_out")
        .groupBy(*listing_key, "spell")
        .agg(
            F.min("snapshot_date").alias("first_date"),
            F.max("snapshot_date").alias("last_date"),
            F.count("*").alias("runs"),
            F.max_by("next_date", "snapshot_date").alias("back_on"),
        )
        .drop("spell")
    )


def assortment_gaps(
    snapshots: DataFrame, min_shops: int = 2, min_percent: int = 10
) -> DataFrame:
    """Find products widely listed under a keyword but entirely missing from a shop's latest run.

    Shops are joined only to products listed by at least ``min_percent`` percent of them, which
    bounds the join output to a constant multiple of the number of current listings.
    """
    last_seen = F.max("snapshot_date")
    last_seen_as_own = F.max(
        F.when(F.col("own_brand").isNotNull(), F.col("snapshot_date"))
    )
    last_listings = checkpoint(
        snapshots.groupBy(*SHOP_PRODUCT_KEY, "keyword").agg(
            last_seen.alias("snapshot_date"),
            last_seen_as_own.eqNullSafe(last_seen).alias("is_own"),
        )
    )
    latest_runs = last_listings.groupBy("source").agg(
        F.max("snapshot_date").alias("latest_run")
    )
    current_listings = null_safe_join(last_listings, latest_runs, ["source"]).filter(
        "snapshot_date = latest_run"
    )
    searches = current_listings.select("source", "keyword", "latest_run").distinct()
    keyword_counts = searches.groupBy("keyword").agg(
        F.count("*").alias("shops_searched")
    )
    product_counts = current_listings.groupBy("keyword", *PRODUCT_KEY).agg(
        F.count("*").alias("shops_showing"), F.bool_or("is_own").alias("is_own")
    )
    shop_count = F.col("shops_showing")
    common_products = null_safe_join(
        product_counts.filter(shop_count >= min_shops), keyword_counts, ["keyword"]
    ).filter(100 * shop_count >= min_percent * F.col("shops_searched"))
    common_products = checkpoint(common_products)
    skewed_groups = find_skewed_groups(searches, ["keyword"], common_products)
    expected_listings = sliced_join(
        searches, common_products, ["keyword"], skewed_groups
    )
    last_listed_dates = last_listings.groupBy(*SHOP_PRODUCT_KEY).agg(
        F.max("snapshot_date").alias("last_listed")
    )
    return (
        null_safe_join(
            expected_listings,
            hint_shuffle_join(last_listed_dates),
            SHOP_PRODUCT_KEY,
            "left",
        )
        .filter(~F.col("last_listed").eqNullSafe(F.col("latest_run")))
        .select(
            "source",
            "keyword",
            *PRODUCT_KEY,
            shop_count,
            "shops_searched",
            "is_own",
            "last_listed",
        )
    )


def title_sketches(listings: DataFrame) -> DataFrame:
    """Compute the listing count and a mergeable HLL sketch of titles per keyword and week."""
    return (
        listings.filter(F.col("sku") != "")
        .groupBy("keyword", week_start("snapshot_date").alias("week"))
        .agg(
            F.count("*").alias("listings"),
            F.hll_sketch_agg("sku", HLL_LG_CONFIG_K).alias("sketch"),
        )
    )


def assortment_size(sketches: DataFrame) -> DataFrame:
    """Estimate distinct titles over a keyword and week cube of :func:`title_sketches` output."""
    return sketches.cube("keyword", "week").agg(
        F.sum("listings").alias("listings"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("titles"),
    )
