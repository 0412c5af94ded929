"""Competitor post analytics: edits, cadence, hashtags and comparison with promotions."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfdrift.functions.dates import week_start
from shelfdrift.functions.posts import hashtags
from shelfdrift.functions.text import first_word, trim
from shelfdrift.operators.joins import null_safe_join, hint_shuffle_join
from shelfdrift.operators.ranking import top_n_per_group

POST_KEY = ["page_url", "post_url"]


def resolve_post_dates(ledger: DataFrame) -> DataFrame:
    """Return one row per dated post, with its earliest resolved ``day`` and that day's ``week``."""
    return (
        ledger.filter(F.col("post_date_refined").isNotNull())
        .groupBy(*POST_KEY)
        .agg(F.min("post_date_refined").alias("day"))
        .withColumn("week", week_start("day"))
    )


def post_edits(posts: DataFrame) -> DataFrame:
    """Return one row for each change in a post's text between consecutive captures.

    Each hour is first reduced to its first and last captures and those adjacent to a change. This
    keeps the window over a post's full history small, however often the post was scraped.
    """
    text = F.col("post_text")
    order_cols = ["captured_at", "capture_id", "pos_in_pg"]
    hour_bucket = [F.col("captured_at").cast("date"), F.hour("captured_at")]
    hour_window = Window.partitionBy(*POST_KEY, *hour_bucket).orderBy(*order_cols)
    is_unchanged = (F.lag(text).over(hour_window) == text) & (
        F.lead(text).over(hour_window) == text
    )
    boundary_rows = (
        posts.select(*POST_KEY, *order_cols, text, "report_time")
        .distinct()
        .withColumn("unchanged", is_unchanged)
        .filter(~F.col("unchanged").eqNullSafe(True))
    )
    post_window = Window.partitionBy(*POST_KEY).orderBy(*order_cols)
    return (
        boundary_rows.withColumns(
            {
                "old_text": F.lag(text).over(post_window),
                "last_seen_old": F.lag("report_time").over(post_window),
            }
        )
        .filter(F.col("old_text") != text)
        .select(
            *POST_KEY,
            F.row_number().over(post_window).alias("edit_no"),
            "old_text",
            text.alias("new_text"),
            "last_seen_old",
            F.col("report_time").alias("first_seen_new"),
        )
    )


def posting_cadence(ledger: DataFrame) -> DataFrame:
    """Summarize each page's active days, the gaps between them and its peak rolling 7-day count."""
    page_window = Window.partitionBy("page_url").orderBy("day_no")
    daily_counts = (
        resolve_post_dates(ledger)
        .groupBy("page_url", "day")
        .agg(F.count("*").alias("posts"))
        .withColumn("day_no", F.unix_date("day"))
        .withColumn("gap", F.col("day_no") - F.lag("day_no").over(page_window))
        .withColumn("week_posts", F.sum("posts").over(page_window.rangeBetween(-6, 0)))
    )
    return daily_counts.groupBy("page_url").agg(
        F.sum("posts").alias("posts"),
        F.count("*").alias("active_days"),
        F.min("day").alias("first_date"),
        F.max("day").alias("last_date"),
        F.median("gap").alias("median_gap"),
        F.max("gap").alias("longest_gap"),
        F.max("week_posts").alias("busiest_week"),
    )


def hashtag_trends(ledger: DataFrame, size: int = 20) -> DataFrame:
    """Return each week's top ``size`` hashtags, with their post counts for the previous week."""
    post_tags = ledger.select(
        *POST_KEY, F.explode(hashtags(F.col("post_text"))).alias("hashtag")
    )
    weekly_counts = (
        null_safe_join(
            post_tags.distinct(),
            hint_shuffle_join(resolve_post_dates(ledger)),
            POST_KEY,
        )
        .groupBy("week", "hashtag")
        .agg(F.count("*").alias("posts"), F.count_distinct("page_url").alias("pages"))
    )
    prev_week_window = (
        Window.partitionBy("hashtag").orderBy(F.unix_date("week")).rangeBetween(-7, -7)
    )
    trends = weekly_counts.withColumn(
        "posts_before", F.coalesce(F.sum("posts").over(prev_week_window), F.lit(0))
    )
    top_hashtags = top_n_per_group(
        trends, ["week"], [F.desc("posts"), "hashtag"], size, "place"
    )
    return top_hashtags.select(
        "week", "hashtag", "place", "posts", "pages", "posts_before"
    )


def posts_and_promotions(ledger: DataFrame, prices: DataFrame) -> DataFrame:
    """Join each competitor's weekly post count with its listing and offer counts.

    A competitor is identified by the first word of its page name and matched to the products
    whose names start with that word.
    """
    page_competitors = (
        ledger.filter(trim(F.col("page")) != "")
        .groupBy("page_url")
        .agg(first_word(F.min("page")).alias("competitor"))
    )
    post_counts = (
        null_safe_join(resolve_post_dates(ledger), page_competitors, ["page_url"])
        .groupBy("competitor", "week")
        .agg(F.count("*").alias("posts"))
    )
    listing_counts = prices.groupBy(
        first_word(F.col("basepack")).alias("competitor"), "week"
    ).agg(F.count("*").alias("listings"), F.count_if("on_offer").alias("on_offer"))
    listing_counts = null_safe_join(
        listing_counts, page_competitors.select("competitor").distinct(), ["competitor"]
    )
    return post_counts.join(listing_counts, ["competitor", "week"], "full").fillna(0)
