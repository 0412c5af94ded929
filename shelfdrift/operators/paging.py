"""Paginated search results: overall ranking and end-of-results detection."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfdrift.functions.titles import is_relevant
from shelfdrift.operators.listings import SEARCH_KEY
from shelfdrift.operators.rows import filter_without_pushdown

RESULT_PAGE_KEY = [*SEARCH_KEY, "pg_no"]

# A block holds the cards of at most 2 ** 10 captures.
_BLOCK_BITS = 10


def with_position(cards: DataFrame) -> DataFrame:
    """Number each search's distinct cards from 1, ordered by page, capture and position on page.

    Cards are ranked within bounded blocks of captures and offset by the sizes of the preceding
    blocks, so a very large search is not sorted in a single task.
    """
    block_key = [*RESULT_PAGE_KEY, "block"]
    blocked_cards = cards.withColumn("block", F.shiftright("capture_id", _BLOCK_BITS))
    search_window = Window.partitionBy(*SEARCH_KEY).orderBy("pg_no", "block")
    offsets = (
        blocked_cards.groupBy(*block_key)
        .count()
        .select(
            *block_key,
            (F.sum("count").over(search_window) - F.col("count")).alias("cards_before")
        )
    )
    block_window = Window.partitionBy(*block_key).orderBy(
        "capture_id", "pos_in_pg", "profile"
    )
    return (
        blocked_cards.withColumn("position", F.row_number().over(block_window))
        .join(offsets, block_key)
        .withColumn("position", (F.col("cards_before") + F.col("position")).cast("int"))
        .drop("block", "cards_before")
    )


def compute_page_novelty(cards: DataFrame) -> DataFrame:
    """Return the pages that add relevant titles, with a ``new_titles`` count and a ``kept`` flag.

    Shops pad results with duplicates and loose matches. A page is kept if it and every preceding
    page add a title, i.e. if it is the n-th such page and its page number is n.
    """
    first_pages = cards.groupBy(*SEARCH_KEY, "sku").agg(F.min("pg_no").alias("pg_no"))
    search_window = Window.partitionBy(*SEARCH_KEY).orderBy("pg_no")
    return (
        filter_without_pushdown(
            first_pages, is_relevant(F.col("keyword"), F.col("sku"))
        )
        .groupBy(*RESULT_PAGE_KEY)
        .agg(F.count("*").alias("new_titles"))
        .withColumn(
            "kept",
            F.count_if(F.col("pg_no") >= 1).over(search_window) == F.col("pg_no"),
        )
    )


def build_novelty_report(cards: DataFrame, novelty: DataFrame) -> DataFrame:
    """Return every page with its distinct card count and :func:`compute_page_novelty` result."""
    card_counts = cards.groupBy(*RESULT_PAGE_KEY).agg(
        F.count_distinct("capture_id", "pos_in_pg").alias("cards")
    )
    return card_counts.join(novelty, RESULT_PAGE_KEY, "left").fillna(
        {"new_titles": 0, "kept": False}
    )


def filter_to_kept_pages(df: DataFrame, novelty: DataFrame) -> DataFrame:
    """Return the rows on pages that ``novelty`` marks as ``kept``."""
    return df.join(
        novelty.filter("kept").select(*RESULT_PAGE_KEY), RESULT_PAGE_KEY, "left_semi"
    )
