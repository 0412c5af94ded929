"""Extract posts from articles on competitors' social pages and build messages for new posts."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfdrift.extraction import parse_pages
from shelfdrift.functions.dates import truncate_to_minute, to_local_time, resolve_date
from shelfdrift.functions.posts import (
    canonical_url,
    compose_post_text,
    headline,
    pick_date_label,
)
from shelfdrift.functions.text import escape_html, null_as_empty
from shelfdrift.operators.joins import hint_shuffle_join, apply_with_semi_join
from shelfdrift.operators.rows import with_pushdown_barrier
from shelfdrift.sources.settings import SiteSettings

# The ``source`` value that identifies social pages in the watchlist.
SOCIAL_SOURCE = "social"
MESSAGE_SCHEMA = (
    "capture_id bigint, page_url string, page string, cover_url string, new_posts bigint, "
    "items_html string"
)


def select_watched_pages(watchlist: DataFrame) -> DataFrame:
    """Return the distinct ``page_url`` values of the social pages in the watchlist."""
    social_pages = watchlist.filter(F.col("source") == SOCIAL_SOURCE)
    return social_pages.select(F.col("target").alias("page_url")).distinct()


def parse_social_pages(
    captures: DataFrame, keys_df: DataFrame, sites: SiteSettings
) -> DataFrame:
    """Parse ``cards`` and ``cover_url`` from each capture that has HTML and matches ``keys_df``."""
    parse = partial(parse_pages, specs=sites.social_page)
    return apply_with_semi_join(parse, captures.filter(F.col("html") != ""), keys_df)


def to_posts(
    articles: DataFrame, sites: SiteSettings, *passthrough_cols: str
) -> DataFrame:
    """Convert articles with a permalink to posts with combined text, date label and resolved date.

    Articles without a link are placeholders or comments. This is row-wise, so it works on streams.
    """
    local_capture_time = to_local_time(F.col("captured_at"), sites.utc_offset)
    posts = (
        articles.select(
            "capture_id",
            "pos_in_pg",
            compose_post_text(F.col("caption"), F.col("tags")).alias("post_text"),
            pick_date_label(F.col("aria_label"), F.col("link_text")).alias("post_date"),
            canonical_url(F.col("href")).alias("post_url"),
            null_as_empty(F.col("page")).alias("page"),
            "page_url",
            truncate_to_minute(local_capture_time).alias("report_time"),
            "captured_at",
            *passthrough_cols,
        )
        .filter(F.col("post_url") != "")
        .withColumn(
            "post_date_refined", resolve_date(F.col("post_date"), local_capture_time)
        )
    )
    return with_pushdown_barrier(posts, "post_date_refined")


def page_name() -> Column:
    """Return the page name from the first element of a capture's ``cards``."""
    return null_as_empty(F.get("cards", 0)["page"])


def message_item() -> Column:
    """Format a post as an HTML message line: its headline, then its date label as a link."""
    fields = [headline(F.col("post_text")), F.col("post_url"), F.col("post_date")]
    return F.format_string('<br>%s [<a href="%s">%s</a>]', *map(escape_html, fields))


def message_aggregates() -> list[Column]:
    """Return aggregates for a capture's post count and HTML items, bounded in size by one page."""
    items = F.sort_array(
        F.collect_list(F.struct("pos_in_pg", message_item().alias("html")))
    )
    return [
        F.count("*").alias("new_posts"),
        F.array_join(items["html"], "").alias("items_html"),
    ]


def build_page_headers(pages: DataFrame) -> DataFrame:
    """Return the message header of each parsed capture: page URL, page name and cover URL."""
    return pages.select(
        "capture_id", "page_url", page_name().alias("page"), "cover_url"
    )


def build_article_headers(articles: DataFrame) -> DataFrame:
    """Build headers like :func:`build_page_headers` from articles alone, with a null cover URL."""
    return articles.groupBy("capture_id").agg(
        F.min_by("page_url", "pos_in_pg").alias("page_url"),
        F.min_by(null_as_empty(F.col("page")), "pos_in_pg").alias("page"),
        F.lit(None).cast("string").alias("cover_url"),
    )


def post_digest(added_posts: DataFrame, headers: DataFrame) -> DataFrame:
    """Build one message per capture that added posts, listing them in page order."""
    return headers.join(
        hint_shuffle_join(added_posts.groupBy("capture_id").agg(*message_aggregates())),
        "capture_id",
    )
