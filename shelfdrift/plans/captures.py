"""Jobs that extract structured rows from captured pages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfdrift.extraction import Field, PageSpec, extract_cards, parse_pages
from shelfdrift.operators.captures import select_pages
from shelfdrift.sources.settings import read_settings
from shelfdrift.sources.tables import read_for_parsing, read_table

ARTICLE_PAGE = PageSpec(
    card="article",
    fields={"title": Field("h1")},
    page_fields={"advert": Field("div.ad"), "first_link": Field("a", attribute="href")},
)


def scan_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the result pages to process: watchlist keywords only, one valid capture per page."""
    captures = read_table(spark, data_dir, "shop_captures")
    watchlist = read_table(spark, data_dir, "watchlist")
    return select_pages(captures, watchlist, read_settings(spark, data_dir))


def extract_grocer_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse grocer pages into cards with name, quantity, prices and button text."""
    return _parse_shop_cards(spark, data_dir, "grocer")


def extract_marketplace_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse marketplace pages into cards with title, prices, voucher, rating and badges."""
    return _parse_shop_cards(spark, data_dir, "marketplace")


def extract_darkstore_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse darkstore pages into cards with title, prices and offer tag."""
    return _parse_shop_cards(spark, data_dir, "darkstore")


def extract_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse social pages into articles with page name, date label, link, caption and hashtags."""
    spec = read_settings(spark, data_dir).social_page
    articles = extract_cards(read_for_parsing(spark, data_dir, "social_captures"), spec)
    return articles.select(
        "capture_id", "pos_in_pg", "page_url", *spec.fields, "captured_at"
    )


def extract_cover_image(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the cover image URL of every captured social page."""
    spec = read_settings(spark, data_dir).social_page
    parsed = parse_pages(read_for_parsing(spark, data_dir, "social_captures"), spec)
    return parsed.select("capture_id", "page_url", "cover_url").distinct()


def extract_with_selectors(
    spark: SparkSession, data_dir: str, spec: PageSpec = ARTICLE_PAGE
) -> DataFrame:
    """Extract rows from the ``pages`` table of any site, using the selectors in ``spec``."""
    pages = read_for_parsing(spark, data_dir, "pages").select("page_id", "html")
    cards = extract_cards(pages, spec)
    return cards.select("page_id", "pos_in_pg", *spec.fields, *spec.page_fields)


def _parse_shop_cards(spark: SparkSession, data_dir: str, profile: str) -> DataFrame:
    spec = read_settings(spark, data_dir).shop_pages[profile]
    captures = read_for_parsing(spark, data_dir, "shop_captures")
    pages = captures.filter(F.col("profile") == profile)
    cards = extract_cards(pages.select("capture_id", "source", "keyword", "html"), spec)
    return cards.select("capture_id", "pos_in_pg", "source", "keyword", *spec.fields)
