"""Price trends over time and price comparisons across brands and shops."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfdrift.analytics.products import (
    PRODUCT_KEY,
    SHOP_PRODUCT_KEY,
    adjacent_run_value,
    with_keywords,
)
from shelfdrift.functions.dates import week_start
from shelfdrift.functions.prices import paid_price, discount_fraction
from shelfdrift.functions.text import null_as_empty, normalize_compact
from shelfdrift.operators.joins import null_safe_join, hint_shuffle_join
from shelfdrift.operators.listings import CARD_KEY, with_prices
from shelfdrift.operators.ranking import (
    compute_exact_medians,
    compute_percentiles,
    top_n_per_group,
)
from shelfdrift.operators.runs import RUN_KEY
from shelfdrift.sources.workspace import checkpoint


def top_price_moves(prices: DataFrame, top_n: int = 20) -> DataFrame:
    """Rank each week's largest relative list price rises and cuts for own brands and competitors."""
    old_price = F.col("old_price")
    new_price = F.col("new_price")
    price_changes = (
        prices.withColumn("old_price", adjacent_run_value(-1, "list_price"))
        .withColumnRenamed("list_price", "new_price")
        .filter(old_price != new_price)
        .withColumn("direction", F.when(new_price > old_price, "rise").otherwise("cut"))
        .withColumn(
            "magnitude", _ratio_sort_key(F.abs(new_price - old_price), old_price)
        )
    )
    group_key = ["week", "is_own", "direction"]
    order_by = [F.desc("magnitude"), *SHOP_PRODUCT_KEY, "snapshot_date"]
    return top_n_per_group(price_changes, group_key, order_by, top_n, "place").select(
        *group_key,
        "place",
        *RUN_KEY,
        *PRODUCT_KEY,
        old_price,
        new_price,
        (-discount_fraction(old_price, new_price)).alias("relative_change"),
    )


def chained_price_index(prices: DataFrame) -> DataFrame:
    """Compute a chained list price index (base 100) per shop from products in consecutive runs.

    Each link is the geometric mean of matched price ratios, so launches and delistings do not
    affect the index.
    """
    log_ratio = F.log(
        F.col("list_price").cast("double")
        / adjacent_run_value(-1, "list_price").cast("double")
    )
    links = (
        prices.withColumn("log_ratio", log_ratio)
        .groupBy(*RUN_KEY)
        .agg(
            F.count("log_ratio").alias("matched"),
            F.coalesce(F.avg("log_ratio"), F.lit(0.0)).alias("log_link"),
        )
    )
    log_index = F.sum("log_link").over(
        Window.partitionBy("source").orderBy("snapshot_date")
    )
    return links.select(
        *RUN_KEY,
        "matched",
        F.exp("log_link").alias("link"),
        (100 * F.exp(log_index)).alias("price_index"),
    )


def own_price_index(unit_prices: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Compute own-brand median unit price as a percentage of competitors' per week, keyword and unit."""
    market_key = ["week", "keyword", "unit"]
    medians = compute_exact_medians(
        with_keywords(unit_prices, snapshots), [*market_key, "is_own"], "unit_price"
    )
    segments = {"own": F.col("is_own"), "other": ~F.col("is_own")}
    count_aggs = [
        F.sum(F.when(condition, F.col("size")).otherwise(0)).alias(
            f"{segment}_products"
        )
        for segment, condition in segments.items()
    ]
    median_aggs = [
        F.max(F.when(condition, F.col("median"))).alias(f"{segment}_median")
        for segment, condition in segments.items()
    ]
    price_index = 100 * F.col("own_median") / F.col("other_median")
    return (
        medians.groupBy(*market_key)
        .agg(*count_aggs, *median_aggs)
        .withColumn("price_index", price_index)
    )


def cross_shop_prices(prices: DataFrame) -> DataFrame:
    """Return the weekly price range and cheapest shop for each product sold by multiple shops."""
    group_key = ["week", "product", "pack"]
    shop_prices = prices.groupBy(
        "week",
        F.lower("basepack").alias("product"),
        null_as_empty(normalize_compact(F.col("grammage"))).alias("pack"),
        "source",
    ).agg(F.min("price").alias("price"))
    price_stats = compute_exact_medians(
        shop_prices, group_key, "price", at_lowest=["source"]
    )
    return price_stats.filter(F.col("size") >= 2).select(
        *group_key,
        F.col("size").alias("shops"),
        "lowest",
        F.col("median").cast("double").alias("median_price"),
        "highest",
        F.col("source").alias("cheapest_source"),
    )


def competitor_price_response(
    prices: DataFrame,
    snapshots: DataFrame,
    min_cut_percent: int = 5,
    window_days: int = 14,
) -> DataFrame:
    """Count competitor price cuts in the days before and after each search with own-brand cuts."""
    price_cuts = prices.withColumn(
        "price_before", adjacent_run_value(-1, "price")
    ).filter(100 * F.col("price") <= (100 - min_cut_percent) * F.col("price_before"))
    search_key = ["source", "keyword", "snapshot_date"]
    daily = (
        with_keywords(price_cuts, snapshots)
        .groupBy(*search_key)
        .agg(
            F.count_if("is_own").alias("own_cuts"),
            F.count_if(~F.col("is_own")).alias("rivals"),
        )
        .withColumn("day", F.unix_date("snapshot_date"))
    )
    day_window = Window.partitionBy("source", "keyword").orderBy("day")
    lookback = day_window.rangeBetween(-window_days, -1)
    lookahead = day_window.rangeBetween(1, window_days)
    first_response_day = F.min(F.when(F.col("rivals") > 0, F.col("day"))).over(
        lookahead
    )
    return daily.select(
        *search_key,
        "own_cuts",
        F.coalesce(F.sum("rivals").over(lookback), F.lit(0)).alias("rival_cuts_before"),
        F.coalesce(F.sum("rivals").over(lookahead), F.lit(0)).alias("rival_cuts_after"),
        (first_response_day - F.col("day")).alias("days_to_response"),
    ).filter(F.col("own_cuts") > 0)


def repricing_waves(
    prices: DataFrame, window_weeks: int = 3, min_shops: int = 3
) -> DataFrame:
    """Find windows in which at least half of a product's shops raised, or half cut, its list price.

    This indicates repricing by the manufacturer rather than by an individual shop. Each window
    starts in a week with such a change. Among overlapping windows, the one in which the most shops
    changed price is kept, with ties going to the earliest.
    """
    old_price = F.col("old_price")
    new_price = F.col("list_price")
    start = F.col("start")
    window_starts = F.array(
        *(F.date_sub("week", 7 * offset) for offset in range(window_weeks))
    )
    price_pairs = prices.withColumn(
        "old_price", adjacent_run_value(-1, "list_price")
    ).filter(old_price.isNotNull())
    price_pairs = checkpoint(
        price_pairs.select(*SHOP_PRODUCT_KEY, "week", old_price, new_price)
    )
    price_pairs = price_pairs.withColumn("start", F.explode(window_starts))
    price_changes = price_pairs.filter(old_price != new_price).withColumns(
        {
            "direction": F.when(new_price > old_price, "rise").otherwise("cut"),
            "change": -discount_fraction(old_price, new_price),
        }
    )
    wave_key = [*PRODUCT_KEY, "direction", "start"]
    candidates = price_changes.groupBy(*wave_key).agg(
        F.count_distinct("source").alias("shops_moved"), F.min("week").alias("week")
    )
    candidates = candidates.filter(
        (F.col("week") == start) & (F.col("shops_moved") >= min_shops)
    )
    shop_counts = price_pairs.groupBy(*PRODUCT_KEY, start).agg(
        F.count_distinct("source").alias("shops_compared")
    )

    priority = F.struct("shops_moved", (-F.unix_date(start)).alias("early"))
    overlap_days = 7 * (window_weeks - 1)
    wave_window = Window.partitionBy(*PRODUCT_KEY, "direction").orderBy(
        F.unix_date(start)
    )
    waves = checkpoint(
        null_safe_join(
            candidates, hint_shuffle_join(shop_counts), [*PRODUCT_KEY, "start"]
        )
        .filter("2 * shops_moved >= shops_compared")
        .withColumn(
            "strongest",
            F.max(priority).over(wave_window.rangeBetween(-overlap_days, overlap_days)),
        )
        .filter(priority == F.col("strongest"))
    )
    medians = compute_exact_medians(
        null_safe_join(price_changes, hint_shuffle_join(waves), wave_key, "left_semi"),
        wave_key,
        "change",
    )
    return null_safe_join(waves, hint_shuffle_join(medians), wave_key).selectExpr(
        *PRODUCT_KEY,
        "direction",
        "week",
        "shops_moved",
        "shops_compared",
        "median AS median_change",
    )


def price_quantiles(
    listings: DataFrame, percentiles: Sequence[int] = (10, 50, 90)
) -> DataFrame:
    """Compute percentiles of the paid price per keyword and week."""
    priced = with_prices(listings).withColumn("paid", paid_price())
    cards = (
        priced.filter(F.col("paid") > 0)
        .select(*CARD_KEY, "keyword", week_start("snapshot_date").alias("week"), "paid")
        .distinct()
    )
    quantiles = compute_percentiles(cards, ["keyword", "week"], "paid", percentiles)
    return quantiles.withColumnRenamed("size", "prices")


def _ratio_sort_key(numerator: Column, denominator: Column) -> Column:
    """Build an exact sort key for a price ratio using long division to 36 decimal places.

    Prices have at most 18 digits, so any two distinct ratios differ within that precision.
    """
    remainder, divisor = (
        (100 * operand).cast("decimal(18,0)") for operand in (numerator, denominator)
    )
    quotient_parts = []
    for _ in range(3):
        quotient_parts.append(F.call_function("div", remainder, divisor))
        remainder = (remainder % divisor) * 10**18
    return F.struct(*quotient_parts)
