"""Data quality checks for scraping errors that could be mistaken for market changes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfdrift.analytics.products import PRODUCT_KEY
from shelfdrift.functions.text import trim, split_words, words
from shelfdrift.operators.brands import tag_brands
from shelfdrift.operators.joins import broadcast_if_small, null_safe_join
from shelfdrift.operators.listings import (
    CARD_KEY,
    SEARCH_KEY,
    has_price,
    normalize_missing,
    with_prices,
)
from shelfdrift.operators.paging import RESULT_PAGE_KEY
from shelfdrift.operators.ranking import compute_exact_medians
from shelfdrift.operators.rows import filter_without_pushdown
from shelfdrift.operators.runs import RUN_KEY
from shelfdrift.operators.snapshots import SHOP_KEY, SHOP_RUN_KEY, count_copies
from shelfdrift.operators.spelling import join_within_one_edit
from shelfdrift.sources.workspace import checkpoint


def selector_health(listings: DataFrame, alert_points: int = 20) -> DataFrame:
    """Count the cards with a missing title or price in each run.

    ``alert`` is true when their share rose by more than ``alert_points`` percentage points since
    the previous run, as can happen after a markup change.
    """
    no_title = F.col("no_title")
    no_price = F.col("no_price")
    run_stats = (
        with_prices(normalize_missing(listings))
        .withColumns({"no_title": F.col("sku").isNull(), "no_price": ~has_price()})
        .select(*CARD_KEY, *RUN_KEY, no_title, no_price)
        .distinct()
        .groupBy(*SHOP_RUN_KEY)
        .agg(
            F.count("*").alias("cards"),
            F.count_if(no_title).alias("no_title"),
            F.count_if(no_price).alias("no_price"),
            F.count_if(no_title | no_price).alias("unusable"),
        )
    )
    shop_window = Window.partitionBy(*SHOP_KEY).orderBy("snapshot_date")
    # Compare the shares by cross-multiplying. Cast to decimal to avoid overflow.
    unusable, cards = (
        F.col(name).cast("decimal(16,0)") for name in ("unusable", "cards")
    )
    prev_unusable = F.lag(unusable).over(shop_window)
    prev_cards = F.lag(cards).over(shop_window)
    is_spike = (
        100 * (unusable * prev_cards - prev_unusable * cards)
        > alert_points * cards * prev_cards
    )
    return run_stats.withColumns(
        {
            "previous_share": F.lag(F.col("unusable") / F.col("cards")).over(
                shop_window
            ),
            "alert": F.coalesce(is_spike, F.lit(False)),
        }
    )


def watchlist_coverage(listings: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Label each run's keywords ``ok``, ``missing`` or ``unwatched`` and count missing pages."""
    actual = checkpoint(
        listings.groupBy(*RESULT_PAGE_KEY)
        .agg(F.count_distinct(*CARD_KEY).alias("cards"))
        .groupBy(*SEARCH_KEY)
        .agg(
            F.sum("cards").alias("cards"),
            (F.max("pg_no") - F.count("*")).alias("missing_pages"),
        )
    )
    targets = watchlist.select("source", F.col("target").alias("keyword")).distinct()
    expected = (
        actual.select(*RUN_KEY)
        .distinct()
        .join(targets, "source")
        .withColumn("due", F.lit(True))
    )
    status = (
        F.when(F.col("cards").isNull(), "missing")
        .when(F.col("due").isNull(), "unwatched")
        .otherwise("ok")
    )
    coverage = null_safe_join(actual, expected, SEARCH_KEY, "full").withColumn(
        "status", status
    )
    return coverage.select(*SEARCH_KEY, "cards", "missing_pages", "status").fillna(0)


def find_price_outliers(
    listings: DataFrame, factor: int = 3, min_cards: int = 3
) -> DataFrame:
    """Return cards whose list price is more than ``factor`` times above or below the median.

    The median is computed per shop, title and quantity.
    """
    title_key = ["source", "sku", "quantity"]
    price = F.col("list_price")
    median = F.col("median")
    priced = with_prices(normalize_missing(listings)).dropna(
        subset=["sku", "list_price"]
    )
    cards = checkpoint(
        priced.select(*CARD_KEY, *title_key, "snapshot_date", price).distinct()
    )
    outlier_groups = compute_exact_medians(cards, title_key, "list_price").filter(
        (F.col("size") >= min_cards)
        & ((F.col("highest") > factor * median) | (factor * F.col("lowest") < median))
    )
    return (
        null_safe_join(cards, broadcast_if_small(outlier_groups), title_key)
        .filter((price > factor * median) | (factor * price < median))
        .select(
            *CARD_KEY,
            *RUN_KEY,
            "sku",
            price,
            median.cast("double").alias("usual_price")
        )
    )


def find_ambiguous_listings(snapshots: DataFrame) -> DataFrame:
    """Find products with several list prices in one search and count the false changes they cause.

    ``phantom_pairs`` is the number of ordered pairs of listings with different prices. It is
    derived from counts, so the pairs are never materialized.
    """
    group_key = [*SEARCH_KEY, *PRODUCT_KEY]
    listings = F.col("listings")
    return (
        count_copies(snapshots)
        .groupBy(*group_key, "list_price")
        .agg(F.sum("copies").alias("listings"))
        .groupBy(*group_key)
        .agg(
            F.sum(listings).alias("listings"),
            F.count("*").alias("prices"),
            F.min("list_price").alias("lowest"),
            F.max("list_price").alias("highest"),
            (F.sum(listings) * F.sum(listings) - F.sum(listings * listings)).alias(
                "phantom_pairs"
            ),
        )
        .filter(F.col("prices") > 1)
    )


def find_brand_misspellings(
    listings: DataFrame, brands: DataFrame, min_length: int = 5
) -> DataFrame:
    """Find words in untagged titles that are within one edit of a single-word own brand."""
    brand_words = (
        brands.withColumn("words", split_words(F.col("brand")))
        .filter((F.size("words") == 1) & (F.length(trim(F.col("brand"))) >= min_length))
        .select("brand", F.get("words", 0).alias("entry"))
    )
    titles = tag_brands(listings.select("sku").distinct(), brands)
    vocabulary = (
        filter_without_pushdown(titles, F.col("own_brand").isNull())
        .select(F.explode(words(F.col("sku"))).alias("word"))
        .groupBy("word")
        .agg(F.count("*").alias("titles"))
    )
    fuzzy_matches = join_within_one_edit(vocabulary, "word", brand_words, "entry")
    return fuzzy_matches.select("brand", "word", "distance", "titles")
