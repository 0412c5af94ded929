"""Filter and deduplicate captured result pages."""

from collections.abc import Sequence
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfdrift.extraction import parse_pages
from shelfdrift.functions.dates import truncate_to_second, to_local_time
from shelfdrift.operators.joins import null_safe_join, apply_with_semi_join
from shelfdrift.sources.settings import SiteSettings

PAGE_KEY = ["profile", "source", "snapshot_date", "keyword", "pg_no"]


def filter_by_watchlist(df: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Return the rows whose source and keyword are on the watchlist."""
    return null_safe_join(
        df,
        _select_watchlist_keys(watchlist).distinct(),
        ["source", "keyword"],
        "left_semi",
    )


def select_pages(
    captures: DataFrame, watchlist: DataFrame, sites: SiteSettings
) -> DataFrame:
    """Return the latest non-empty fetch and the number of ``attempts`` for each watchlist page."""
    html_chars = F.length("html").alias("html_chars")
    fetches = captures.select(
        *PAGE_KEY, "capture_id", "captured_at", html_chars
    ).distinct()
    flagged_fetches = fetches.withColumn("usable", F.col("html_chars") > 0)
    return filter_by_watchlist(
        _select_latest_usable_fetches(
            flagged_fetches, ["html_chars"], sites.utc_offset
        ),
        watchlist,
    )


def select_parsed_pages(
    captures: DataFrame, watchlist: DataFrame, sites: SiteSettings
) -> DataFrame:
    """Return the same pages as :func:`select_pages`, with their parsed ``cards``.

    Pages outside the watchlist are not parsed. Superseded fetches are parsed and then discarded:
    they are rare, so this is cheaper than shuffling all the HTML to deduplicate first.
    """
    is_usable = (F.col("html") != "").alias("usable")
    pages = captures.select(*PAGE_KEY, "capture_id", "captured_at", "html", is_usable)
    parse = partial(parse_pages, specs=sites.shop_pages)
    parsed = apply_with_semi_join(parse, pages, _select_watchlist_keys(watchlist))
    return _select_latest_usable_fetches(parsed, ["cards"], sites.utc_offset).drop(
        "attempts"
    )


def _select_watchlist_keys(watchlist: DataFrame) -> DataFrame:
    return watchlist.select("source", F.col("target").alias("keyword"))


def _select_latest_usable_fetches(
    fetches: DataFrame, content_cols: Sequence[str], utc_offset: timedelta
) -> DataFrame:
    sort_key = F.when(F.col("usable"), F.struct("captured_at", "capture_id"))
    latest_fetch = F.max_by(
        F.struct("captured_at", "capture_id", *content_cols), sort_key
    )
    return (
        fetches.groupBy(*PAGE_KEY)
        .agg(latest_fetch.alias("fetch"), F.count("*").alias("attempts"))
        .filter(F.col("fetch").isNotNull())
        .select(
            *PAGE_KEY,
            "fetch.capture_id",
            truncate_to_second(
                to_local_time(F.col("fetch.captured_at"), utc_offset)
            ).alias("report_time"),
            *(f"fetch.{name}" for name in content_cols),
            "attempts",
        )
    )
