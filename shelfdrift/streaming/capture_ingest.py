"""Parse a stream of shop pages into product cards with prices and brand tags."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from shelfdrift.extraction import explode_cards, parse_pages
from shelfdrift.operators.brands import tag_brands
from shelfdrift.operators.captures import filter_by_watchlist
from shelfdrift.operators.listings import SEARCH_KEY, with_prices
from shelfdrift.sources.settings import SiteSettings
from shelfdrift.sources.workspace import checkpoint
from shelfdrift.streaming.repeats import deduplicate_stream
from shelfdrift.streaming.runtime import start_append_sink, read_appended

_SCHEMA = (
    "capture_id bigint, pos_in_pg int, profile string, source string, snapshot_date date, "
    "keyword string, sku string, list_price decimal(18,2), offer_price decimal(18,2), "
    "own_brand string"
)


def start_cards_stream(
    captures: DataFrame,
    watchlist: DataFrame,
    brands: DataFrame,
    sites: SiteSettings,
    output_dir: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a stream that appends the cards of watchlisted pages, deduplicated by capture ID.

    Pages are parsed before any shuffle, and the state store holds one ID per capture.
    """
    columns = StructType.fromDDL(_SCHEMA).names

    def build_cards(batch_df: DataFrame) -> dict[str, DataFrame]:
        cards = explode_cards(filter_by_watchlist(checkpoint(batch_df), watchlist))
        return {"cards": tag_brands(with_prices(cards), brands).select(*columns)}

    pages = parse_pages(
        captures.select("capture_id", "profile", *SEARCH_KEY, "html"), sites.shop_pages
    )
    return start_append_sink(
        deduplicate_stream(pages, ["capture_id"]),
        output_dir,
        build_cards,
        trigger_interval,
    )


def read_cards(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read all cards written so far."""
    return read_appended(spark, output_dir, "cards", _SCHEMA)
