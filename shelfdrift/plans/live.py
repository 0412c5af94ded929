"""Streaming jobs that maintain live tables.

With ``arrivals``, a job ingests the files added to that folder since its last run with the same
``output_dir``. With a trigger interval in ``every``, such as ``5 minutes``, it runs continuously.
Without ``arrivals``, it builds its table by replaying the data folder's stored table or archive.
"""

from pyspark.sql import DataFrame, SparkSession

from shelfdrift.operators.listings import union_listings
from shelfdrift.plans.inputs import read_brands, read_watchlist
from shelfdrift.plans.ledger_store import LedgerStore
from shelfdrift.plans.outputs import open_listing_archive
from shelfdrift.sources import files
from shelfdrift.sources.settings import read_settings
from shelfdrift.sources.workspace import one_run, resolve_output_folder
from shelfdrift.streaming import new_posts, runtime
from shelfdrift.streaming.capture_ingest import start_cards_stream, read_cards
from shelfdrift.streaming.offer_share import start_offer_share_stream, read_offer_share
from shelfdrift.streaming.price_changes import (
    start_price_changes_stream,
    read_price_changes,
)
from shelfdrift.streaming.scrape_sessions import start_sessions_stream, read_sessions


def stream_new_posts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    arrivals: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Emit each competitor post when it is first seen, deduplicating across restarts."""
    output_dir = resolve_output_folder(spark, output_dir, "new-posts")
    raw_posts = _replay_as_stream(spark, data_dir, "raw_posts", output_dir, arrivals)
    ledger = LedgerStore(spark, data_dir, output_dir).ledger()
    site_settings = read_settings(spark, data_dir)
    new_posts.start_new_posts_stream(
        raw_posts, ledger, site_settings, output_dir, every
    ).awaitTermination()
    return new_posts.read_new_posts(spark, output_dir)


@one_run()
def stream_post_messages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    arrivals: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Build messages from social page captures, reporting each new post once; return the posts."""
    output_dir = resolve_output_folder(spark, output_dir, "post-messages")
    captures = _replay_as_stream(
        spark, data_dir, "social_captures", output_dir, arrivals
    )
    ledger = LedgerStore(spark, data_dir, output_dir).ledger()
    watchlist = read_watchlist(spark, data_dir)
    site_settings = read_settings(spark, data_dir)
    query = new_posts.start_post_messages_stream(
        captures, watchlist, ledger, site_settings, output_dir, every
    )
    query.awaitTermination()
    return new_posts.read_message_items(spark, output_dir)


def stream_capture_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    arrivals: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Parse incoming shop pages into priced, brand-tagged cards with exactly-once semantics."""
    output_dir = resolve_output_folder(spark, output_dir, "cards")
    captures = _replay_as_stream(spark, data_dir, "shop_captures", output_dir, arrivals)
    watchlist = read_watchlist(spark, data_dir)
    brands = read_brands(spark, data_dir)
    site_settings = read_settings(spark, data_dir)
    start_cards_stream(
        captures, watchlist, brands, site_settings, output_dir, every
    ).awaitTermination()
    return read_cards(spark, output_dir)


def stream_price_changes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    arrivals: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain a live table of darkstore price changes, correcting it for late-arriving pages."""
    output_dir = resolve_output_folder(spark, output_dir, "price-changes")
    cards = _replay_as_stream(
        spark, data_dir, "darkstore_listings", output_dir, arrivals
    )
    start_price_changes_stream(
        union_listings({"darkstore": cards}), output_dir, every
    ).awaitTermination()
    return read_price_changes(spark, output_dir)


def stream_scrape_sessions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    arrivals: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Sessionize scraping activity per marketplace, tracking pages and elapsed time."""
    output_dir = resolve_output_folder(spark, output_dir, "sessions")
    cards = _replay_as_stream(
        spark, data_dir, "marketplace_listings", output_dir, arrivals
    )
    start_sessions_stream(cards, output_dir, every).awaitTermination()
    return read_sessions(spark, output_dir)


def stream_offer_share(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    arrivals: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Aggregate own-brand and competitor grocer discounts over a sliding two-week window."""
    output_dir = resolve_output_folder(spark, output_dir, "offer-share")
    cards = _replay_as_stream(spark, data_dir, "grocer_listings", output_dir, arrivals)
    listings = union_listings({"grocer": cards})
    brands = read_brands(spark, data_dir)
    start_offer_share_stream(listings, brands, output_dir, every).awaitTermination()
    return read_offer_share(spark, output_dir)


def _replay_as_stream(
    spark: SparkSession,
    data_dir: str,
    table: str,
    output_dir: str,
    arrivals: str | None,
) -> DataFrame:
    if arrivals:
        return runtime.read_file_stream(spark, arrivals, table)
    archive = open_listing_archive(spark, data_dir, table.removesuffix("_listings"))
    replay_dir = f"{output_dir}/replay"
    if versions := archive.live_versions():
        size_bytes = sum(
            files.get_size_in_bytes(spark, version.path) for version in versions
        )
        capture_key = ["source", "snapshot_date", "capture_id"]
        return runtime.replay_rows(
            archive.read(), capture_key, size_bytes, table, replay_dir
        )
    return runtime.replay_table(spark, data_dir, table, replay_dir)
