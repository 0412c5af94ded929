"""Search visibility and demand metrics: brand share, rankings, keywords and review growth."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfdrift.functions.dates import week_start
from shelfdrift.functions.prices import review_count
from shelfdrift.functions.text import words
from shelfdrift.functions.titles import is_relevant
from shelfdrift.operators.brands import tag_brands
from shelfdrift.operators.joins import (
    find_skewed_groups,
    null_safe_join,
    hint_shuffle_join,
    sliced_join,
)
from shelfdrift.operators.listings import (
    CARD_KEY,
    SEARCH_KEY,
    normalize_missing,
    with_prices,
)
from shelfdrift.operators.paging import RESULT_PAGE_KEY, with_position
from shelfdrift.operators.rows import fingerprint
from shelfdrift.operators.runs import build_run_calendar
from shelfdrift.sources.workspace import checkpoint

# Exclusive lower bounds in percent. A discount falls in the highest band whose bound it exceeds.
DISCOUNT_BANDS = {"light": 0, "medium": 10, "deep": 25}


def share_of_search(listings: DataFrame, brands: DataFrame) -> DataFrame:
    """Compute own brands' share of the relevant cards in each search.

    Includes the unweighted share, the share weighted by 1 / rank and the count in the top ten.
    """
    relevant = F.col("is_relevant")
    own = F.col("is_relevant") & F.col("is_branded")
    cards = tag_brands(normalize_missing(listings), brands).select(
        *CARD_KEY,
        *RESULT_PAGE_KEY,
        is_relevant(F.col("keyword"), F.col("sku")).alias("is_relevant"),
        F.col("own_brand").isNotNull().alias("is_branded"),
    )

    def sum_reciprocal_ranks(condition: Column) -> Column:
        return F.sum(F.when(condition, 1 / F.col("position")).otherwise(0.0))

    return (
        with_position(checkpoint(cards.distinct()))
        .groupBy(*SEARCH_KEY)
        .agg(
            F.count("*").alias("cards"),
            F.count_if(relevant).alias("relevant"),
            F.count_if(own).alias("own"),
            F.count_if(own & (F.col("position") <= 10)).alias("own_top10"),
            F.try_divide(F.count_if(own), F.count_if(relevant)).alias("own_share"),
            F.try_divide(
                sum_reciprocal_ranks(own), sum_reciprocal_ranks(relevant)
            ).alias("weighted_share"),
        )
    )


def brand_rank_changes(listings: DataFrame, brands: DataFrame) -> DataFrame:
    """Compare each own brand's best rank in a search with the previous run for that keyword."""
    series_key = ["source", "keyword"]
    cards = tag_brands(listings, brands).select(
        *CARD_KEY, *RESULT_PAGE_KEY, "own_brand"
    )
    cards = checkpoint(cards.distinct())
    best_ranks = (
        with_position(cards)
        .filter(F.col("own_brand").isNotNull())
        .groupBy(*SEARCH_KEY, "own_brand")
        .agg(F.min("position").alias("position"))
        .join(build_run_calendar(cards, series_key), SEARCH_KEY)
    )
    # Each rank is the current value for its own run and the previous value for the next run.
    current_run_date = F.when(F.col("run_no") > 1, F.col("snapshot_date"))
    is_current = F.col("compared_on") == F.col("snapshot_date")
    return (
        best_ranks.withColumn(
            "compared_on", F.explode(F.array(current_run_date, "next_run"))
        )
        .filter(F.col("compared_on").isNotNull())
        .groupBy(*series_key, "compared_on", "own_brand")
        .agg(
            F.min(F.when(is_current, F.col("position"))).alias("best_position"),
            F.min(F.when(~is_current, F.col("position"))).alias("previous_position"),
        )
        .withColumnRenamed("compared_on", "snapshot_date")
        .withColumn(
            "places_gained", F.col("previous_position") - F.col("best_position")
        )
    )


def keyword_overlap(listings: DataFrame) -> DataFrame:
    """Find keyword pairs in a shop that return the same titles and so report changes twice."""
    title_key = ["source", "sku"]
    title_keywords = checkpoint(
        listings.filter(F.col("sku") != "").select(*title_key, "keyword").distinct()
    )
    title_counts = title_keywords.groupBy("source", "keyword").agg(
        F.count("*").alias("titles")
    )

    def add_suffix(df: DataFrame, suffix: str) -> DataFrame:
        return df.withColumnsRenamed(
            {name: f"{name}_{suffix}" for name in ("keyword", "titles")}
        )

    # Pre-aggregate titles with the same keyword set, so only one per set enters the self-join.
    representatives = (
        title_keywords.groupBy(*title_key)
        .agg(fingerprint("keyword"), F.count("*").alias("keywords"))
        .filter("keywords > 1")
        .groupBy("source", "fingerprint")
        .agg(F.min("sku").alias("sku"), F.count("*").alias("alike"))
    )
    keyword_sets = checkpoint(
        null_safe_join(
            title_keywords,
            hint_shuffle_join(representatives.drop("fingerprint")),
            title_key,
        )
    )
    skewed_groups = find_skewed_groups(keyword_sets, title_key)
    overlaps = (
        sliced_join(
            add_suffix(keyword_sets, "a"),
            add_suffix(keyword_sets.drop("alike"), "b"),
            title_key,
            skewed_groups,
        )
        .filter(F.col("keyword_a") < F.col("keyword_b"))
        .groupBy("source", "keyword_a", "keyword_b")
        .agg(F.sum("alike").alias("shared"))
    )
    for suffix in "ab":
        overlaps = null_safe_join(
            overlaps, add_suffix(title_counts, suffix), ["source", f"keyword_{suffix}"]
        )
    union_size = F.col("titles_a") + F.col("titles_b") - F.col("shared")
    return overlaps.select(
        "source", "keyword_a", "keyword_b", "titles_a", "titles_b", "shared"
    ).withColumn("jaccard", F.col("shared") / union_size)


def frequent_title_words(listings: DataFrame, min_percent: int = 2) -> DataFrame:
    """Return title words found on at least ``min_percent`` of a week's cards, with exact counts."""
    titles = (
        listings.filter(F.col("sku").isNotNull())
        .groupBy(week_start("snapshot_date").alias("week"), "sku")
        .agg(F.count_distinct(*CARD_KEY).alias("cards"))
    )
    weekly_totals = titles.groupBy("week").agg(F.sum("cards").alias("week_cards"))
    word_counts = (
        titles.withColumn("word", F.explode(words(F.col("sku"))))
        .groupBy("week", "word")
        .agg(F.sum("cards").alias("cards"))
    )
    return (
        null_safe_join(word_counts, weekly_totals, ["week"])
        .filter(100 * F.col("cards") >= min_percent * F.col("week_cards"))
        .select("week", "word", "week_cards", "cards")
    )


def review_growth(listings: DataFrame) -> DataFrame:
    """Compute each title's review count per run and its daily growth, as a proxy for demand."""
    daily_counts = (
        listings.filter(F.col("sku") != "")
        .groupBy("source", "sku", "snapshot_date")
        .agg(F.max(review_count(F.col("reviews"))).alias("review_count"))
        .filter(F.col("review_count").isNotNull())
    )
    title_window = Window.partitionBy("source", "sku").orderBy("snapshot_date")
    gained = F.col("review_count") - F.lag("review_count").over(title_window)
    elapsed_days = F.datediff(
        "snapshot_date", F.lag("snapshot_date").over(title_window)
    )
    return daily_counts.withColumns(
        {"gained": gained, "per_day": gained / elapsed_days}
    )


def promotion_uplift(listings: DataFrame, brands: DataFrame) -> DataFrame:
    """Estimate the ratio of discounted to baseline review rates per own brand and discount band.

    Each title's baseline is its own undiscounted weeks, and titles are pooled with the
    Mantel-Haenszel rate ratio, so best sellers that are always on offer do not confound the result.
    """
    title_key = ["source", "sku"]
    daily_key = [*title_key, "snapshot_date"]
    list_price = F.col("list_price")
    offer_price = F.col("offer_price")
    band_conditions = (
        100 * (list_price - offer_price) > percent * list_price
        for percent in DISCOUNT_BANDS.values()
    )
    discount_level = sum(condition.cast("int") for condition in band_conditions)
    priced = with_prices(listings).filter((list_price > 0) & (offer_price > 0))
    daily_levels = priced.groupBy(*daily_key).agg(F.max(discount_level).alias("level"))

    title_window = Window.partitionBy(*title_key)
    prev_date = F.lag("snapshot_date").over(title_window.orderBy("snapshot_date"))
    intervals = review_growth(listings).withColumn(
        "days", F.datediff("snapshot_date", prev_date)
    )
    sum_cols = ("gained", "days")
    baseline_cols = {
        f"plain_{name}": F.when(F.col("level") == 0, F.col(name)) for name in sum_cols
    }
    strata = (
        intervals.filter("gained >= 0")
        .join(hint_shuffle_join(daily_levels), daily_key)
        .groupBy(*title_key, "level")
        .agg(*(F.sum(name).alias(name) for name in sum_cols))
        .withColumns(
            {
                name: F.max(value).over(title_window)
                for name, value in baseline_cols.items()
            }
        )
        .filter("level > 0 AND plain_days IS NOT NULL")
    )
    total_days = F.col("days") + F.col("plain_days")
    weighted_promo = F.sum(F.col("gained") * F.col("plain_days") / total_days)
    weighted_baseline = F.sum(F.col("plain_gained") * F.col("days") / total_days)
    band = F.element_at(F.lit(list(DISCOUNT_BANDS)), F.col("level")).alias("band")
    return (
        tag_brands(strata, brands)
        .groupBy("own_brand", band)
        .agg(
            F.count("*").alias("titles"),
            F.try_divide(weighted_promo, weighted_baseline).alias("uplift"),
        )
    )
