"""Maintain a table of price changes, correcting it when late data arrives."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfdrift.operators.listings import with_prices
from shelfdrift.sources.keyed import ROWS_TABLE, KeyedFolder
from shelfdrift.sources.workspace import checkpoint
from shelfdrift.streaming.runtime import (
    BUCKET_COLUMN,
    bucket_filter,
    read_upserted,
    shop_bucket,
    start_upsert_sink,
)

_TITLE_KEY = [BUCKET_COLUMN, "source", "sku"]
_TITLE_DATE_KEY = [*_TITLE_KEY, "snapshot_date"]
_SCHEMA = (
    "source string, sku string, snapshot_date date, previous_date date, "
    "old_price decimal(18,2), new_price decimal(18,2)"
)


def start_price_changes_stream(
    listings: DataFrame, output_dir: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Start a stream that upserts each title's lowest daily price and its previous snapshot's price."""
    priced_listings = with_prices(listings.filter(F.col("sku") != "")).select(
        "*", shop_bucket()
    )
    offers = priced_listings.select(
        *_TITLE_DATE_KEY, F.col("offer_price").alias("new_price")
    )
    return start_upsert_sink(
        offers, output_dir, _TITLE_KEY, _recompute_price_series, trigger_interval
    )


def read_price_changes(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the rows where a title's price differs from its price on the previous snapshot date."""
    daily_prices = read_upserted(spark, output_dir, _TITLE_KEY, _SCHEMA)
    return daily_prices.filter(F.col("old_price") != F.col("new_price"))


def _recompute_price_series(
    offers: DataFrame, table: KeyedFolder
) -> tuple[DataFrame, dict]:
    """Recompute each affected title's full series, since a late price also affects the next date."""
    batch_prices = daily_prices = checkpoint(_min_price_per_day(offers))
    if table.live_versions():
        existing_prices = (
            table.read()
            .filter(bucket_filter(batch_prices))
            .join(batch_prices, _TITLE_KEY, "left_semi")
        )
        daily_prices = _min_price_per_day(
            batch_prices.unionByName(existing_prices.select(*batch_prices.columns))
        )
    date_window = Window.partitionBy(*_TITLE_KEY).orderBy("snapshot_date")
    price_series = daily_prices.select(
        *_TITLE_DATE_KEY,
        F.lag("snapshot_date").over(date_window).alias("previous_date"),
        F.lag("new_price").over(date_window).alias("old_price"),
        "new_price",
    )
    return batch_prices, {ROWS_TABLE: price_series}


def _min_price_per_day(offers: DataFrame) -> DataFrame:
    return (
        offers.groupBy(*_TITLE_DATE_KEY)
        .agg(F.min("new_price").alias("new_price"))
        .dropna()
    )
