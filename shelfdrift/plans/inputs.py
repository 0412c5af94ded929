"""Shared loaders that build job input DataFrames from a data directory."""

from collections.abc import Callable, Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfdrift.analytics import products
from shelfdrift.operators.changes import build_change_history
from shelfdrift.operators.listings import union_listings
from shelfdrift.operators.runs import in_date_range
from shelfdrift.operators.snapshots import SHOP_KEY, clean_listings
from shelfdrift.plans.outputs import open_archived_lookups, open_listing_archive
from shelfdrift.profiles import ALL_PROFILES
from shelfdrift.sources import files
from shelfdrift.sources.tables import read_for_parsing, read_table, table_path
from shelfdrift.sources.workspace import materialize, checkpoint


def read_listings(
    spark: SparkSession, data_dir: str, profiles: Iterable[str] = ALL_PROFILES
) -> DataFrame:
    """Read and union the listing history of the given profiles, from the archive if one exists."""
    return union_listings(
        {
            name: _read_listing_history(spark, data_dir, name, read_table)
            for name in profiles
        }
    )


def read_listings_for_parsing(
    spark: SparkSession, data_dir: str, profiles: Iterable[str] = ALL_PROFILES
) -> DataFrame:
    """Like :func:`read_listings`, for jobs that parse every card before their first shuffle."""
    tables = {
        name: _read_listing_history(spark, data_dir, name, read_for_parsing)
        for name in profiles
    }
    return union_listings(tables)


def read_brands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the own-brand lookup table."""
    return _read_lookup_table(spark, data_dir, "brands")


def read_watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the watchlist of keywords and social pages."""
    return _read_lookup_table(spark, data_dir, "watchlist")


def load_snapshot_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and clean the full listing history."""
    return clean_listings(
        read_listings_for_parsing(spark, data_dir), read_brands(spark, data_dir)
    )


def materialize_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Checkpoint :func:`load_snapshot_history` for jobs that need both prices and keywords."""
    return checkpoint(
        load_snapshot_history(spark, data_dir).drop("profile", "sku", "report_time")
    )


def load_change_history(
    spark: SparkSession,
    data_dir: str,
    since: date | None = None,
    until: date | None = None,
    itemised: bool = True,
) -> DataFrame:
    """Return the changes, with counts, between each run in a date range and its previous run."""
    snapshots = load_snapshot_history(spark, data_dir).drop("sku")
    start_date = since
    if since:
        # Only each shop's latest earlier run date is needed here, which avoids splitting titles.
        earlier_snapshots = snapshots.filter(F.col("snapshot_date") < since)
        last_runs = earlier_snapshots.groupBy(*SHOP_KEY).agg(
            F.max("snapshot_date").alias("day")
        )
        start_date = last_runs.agg(F.min("day")).first()[0] or since
    snapshots_in_range = materialize(snapshots.filter(in_date_range(start_date, until)))
    return build_change_history(snapshots_in_range, itemised).filter(
        in_date_range(since, until)
    )


def load_prices_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one price per product, shop and date."""
    return products.product_prices(load_snapshot_history(spark, data_dir))


def load_prices_by_run(
    spark: SparkSession, data_dir: str, branded: bool = False
) -> DataFrame:
    """Like :func:`load_prices_by_date`, adding each date's position in its shop's run sequence.

    Brand tagging is a third of the parsing cost, so ``is_own`` is included only if ``branded``.
    """
    prices = load_prices_by_date(spark, data_dir)
    return products.with_run_calendar(prices if branded else prices.drop("is_own"))


def _read_listing_history(
    spark: SparkSession, data_dir: str, profile: str, reader: Callable[..., DataFrame]
) -> DataFrame:
    archive = open_listing_archive(spark, data_dir, profile)
    if archive.live_versions():
        return archive.read()
    return reader(spark, data_dir, f"{profile}_listings")


def _read_lookup_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a lookup table from the data directory, falling back to the archived copy."""
    archived = open_archived_lookups(spark, data_dir)
    if not files.exists(spark, table_path(data_dir, name)) and archived.has(f"{name}/"):
        return archived.read(name)
    return read_table(spark, data_dir, name)
