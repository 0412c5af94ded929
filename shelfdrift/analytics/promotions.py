"""Promotion analytics: duration, discount depth, inflated discounts and undercutting."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfdrift.analytics.products import (
    PRODUCT_KEY,
    SHOP_PRODUCT_KEY,
    adjacent_run_value,
    run_window,
)
from shelfdrift.functions.dates import week_start
from shelfdrift.functions.prices import discount_fraction
from shelfdrift.functions.text import trim
from shelfdrift.functions.titles import NO_PACK_SIZE
from shelfdrift.operators.brands import tag_brands
from shelfdrift.operators.joins import null_safe_join, hint_shuffle_join
from shelfdrift.operators.listings import with_pack_size, with_prices
from shelfdrift.operators.ranking import compute_exact_medians
from shelfdrift.operators.runs import RUN_KEY, build_run_calendar
from shelfdrift.sources.workspace import checkpoint

_CARD_RUN_KEY = ["capture_id", "pos_in_pg", *RUN_KEY]


def promo_episodes(prices: DataFrame) -> DataFrame:
    """Group a product's consecutive runs on offer into episodes, with the preceding regular price."""
    cumulative_window = run_window()
    regular_price = F.when(~F.col("on_offer"), F.col("price"))
    with_episode_ids = prices.withColumns(
        {
            # Gaps and islands: the running count of runs without an offer is constant in a promotion.
            "episode": F.col("run_no") - F.count_if("on_offer").over(cumulative_window),
            "price_before": F.last(regular_price, ignorenulls=True).over(
                cumulative_window
            ),
        }
    )
    return (
        with_episode_ids.filter("on_offer")
        .groupBy(*SHOP_PRODUCT_KEY, "episode")
        .agg(
            F.min("snapshot_date").alias("first_date"),
            F.max("snapshot_date").alias("last_date"),
            F.count("*").alias("runs"),
            F.min("price").alias("lowest_price"),
            F.max(discount_fraction(F.col("list_price"), F.col("price"))).alias(
                "max_depth"
            ),
            F.max("price_before").alias("price_before"),
            F.bool_or(F.col("runs_after") == 0).alias("ongoing"),
        )
        .drop("episode")
    )


def find_inflated_discounts(listings: DataFrame, lookback_days: int = 30) -> DataFrame:
    """Find discounted cards whose list price exceeds the title's highest recent selling price.

    The title must have been offered without a discount in the previous ``lookback_days`` days, so
    long-running sales are not flagged.
    """
    list_price = F.col("list_price")
    offer_price = F.col("offer_price")
    cards = checkpoint(_select_priced_cards(listings))
    daily = cards.groupBy(*RUN_KEY, "sku").agg(
        F.min(offer_price).alias("lowest"),
        F.max(offer_price).alias("highest"),
        F.bool_or(list_price == offer_price).alias("undiscounted"),
    )
    day_window = Window.partitionBy("source", "sku").orderBy(
        F.unix_date("snapshot_date")
    )
    lookback = day_window.rangeBetween(-lookback_days, -1)
    history = daily.select(
        *RUN_KEY,
        "sku",
        F.min("lowest").over(lookback).alias("lowest_before"),
        F.max("highest").over(lookback).alias("highest_before"),
        F.bool_or("undiscounted").over(lookback).alias("was_undiscounted"),
    ).filter("was_undiscounted")
    return (
        cards.filter(list_price > offer_price)
        .distinct()
        .join(hint_shuffle_join(history), [*RUN_KEY, "sku"])
        .filter(list_price > F.col("highest_before"))
        .select(
            *cards.columns,
            "lowest_before",
            "highest_before",
            discount_fraction(list_price, offer_price).alias("claimed_depth"),
            discount_fraction(F.col("lowest_before"), offer_price).alias("real_depth"),
        )
    )


def offer_tag_changes(listings: DataFrame) -> DataFrame:
    """Detect vouchers and tags that ``started`` or ``ended`` on a title between consecutive runs.

    A tag missing from an adjacent run counts as a change only if the title is listed in that run.
    """
    title_key = ["source", "sku"]
    title_tags = (
        listings.filter(F.col("sku") != "")
        .select(*RUN_KEY, "sku", F.lower(trim(F.col("offer"))).alias("tag"))
        .join(build_run_calendar(listings), RUN_KEY)
    )

    def build_event(
        event_type: str, offset: int, adjacent_run_col: str, event_date_col: str
    ) -> Column:
        event = F.struct(
            F.lit(event_type).alias("event"),
            F.col(adjacent_run_col).alias("other_run"),
            F.col(event_date_col).alias("snapshot_date"),
        )
        return F.when(
            adjacent_run_value(offset, "run_no", [*title_key, "tag"]).isNull(), event
        )

    events = F.array(
        build_event(
            "started",
            -1,
            adjacent_run_col="previous_run",
            event_date_col="snapshot_date",
        ),
        build_event("ended", 1, adjacent_run_col="next_run", event_date_col="next_run"),
    )
    title_runs = title_tags.select(
        *title_key, F.col("snapshot_date").alias("other_run")
    ).distinct()
    candidates = (
        title_tags.filter(F.col("tag") != "")
        .distinct()
        .withColumn("edges", events)
        .select(*title_key, "tag", F.inline("edges"))
        .filter(F.col("other_run").isNotNull())
    )
    confirmed = null_safe_join(
        candidates,
        hint_shuffle_join(title_runs),
        [*title_key, "other_run"],
        "left_semi",
    )
    return confirmed.select(*RUN_KEY, "sku", "tag", "event")


def find_unbadged_undercutting(
    listings: DataFrame, brands: DataFrame, threshold_percent: int = 75
) -> DataFrame:
    """Find cards with no mall badge priced below ``threshold_percent`` of the weekly badged median."""
    product_week_key = [*PRODUCT_KEY, "week"]
    sized_cards = with_pack_size(
        _select_priced_cards(listings, "in_mall").drop("list_price").distinct()
    )
    sized_cards = sized_cards.filter(F.col("grammage") != NO_PACK_SIZE)
    cards = checkpoint(sized_cards.withColumn("week", week_start("snapshot_date")))
    mall_medians = compute_exact_medians(
        cards.filter(F.col("in_mall") == 1), product_week_key, "offer_price"
    )
    underpriced = null_safe_join(
        cards.filter(F.col("in_mall") == 0),
        hint_shuffle_join(mall_medians),
        product_week_key,
    ).filter(100 * F.col("offer_price") < threshold_percent * F.col("median"))
    mall_price = F.col("median").cast("double").alias("mall_price")
    return tag_brands(underpriced, brands).select(
        *_CARD_RUN_KEY, *PRODUCT_KEY, "own_brand", "offer_price", mall_price
    )


def _select_priced_cards(listings: DataFrame, *extra_columns: str) -> DataFrame:
    priced = with_prices(listings.filter(F.col("sku") != ""))
    valid_cards = priced.filter(F.col("offer_price") > 0)
    return valid_cards.select(
        *_CARD_RUN_KEY, "sku", "list_price", "offer_price", *extra_columns
    )
