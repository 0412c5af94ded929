"""Track discounted listing counts and discount depth over two-week sliding windows."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfdrift.functions.prices import discount_fraction
from shelfdrift.operators.brands import tag_brands
from shelfdrift.operators.listings import CARD_KEY, with_prices
from shelfdrift.sources.keyed import ROWS_TABLE, KeyedFolder
from shelfdrift.sources.workspace import checkpoint
from shelfdrift.streaming.repeats import deduplicate_stream
from shelfdrift.streaming.runtime import read_upserted, start_upsert_sink

_KEY_COLUMNS = ["window_start", "keyword", "is_own"]
_SCHEMA = (
    "window_start date, keyword string, is_own boolean, cards bigint, discounted bigint, "
    "total_depth double"
)
# Windows are aligned to the Unix epoch (a Thursday), so shift them four days to start on Monday.
_MONDAY_WINDOW_OFFSET = "4 days"


def start_offer_share_stream(
    listings: DataFrame,
    brands: DataFrame,
    output_dir: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a stream that upserts discount counts per keyword for own brands and competitors.

    Windows start on Mondays.
    """
    list_price = F.col("list_price")
    offer_price = F.col("offer_price")
    priced_listings = with_prices(listings).filter(list_price > 0)
    discount_depth = F.when(
        offer_price < list_price, discount_fraction(list_price, offer_price)
    )
    cards = priced_listings.select(
        *CARD_KEY, "report_time", "keyword", "sku", discount_depth.alias("depth")
    )
    update_fn = partial(_merge_window_counts, brands=brands)
    return start_upsert_sink(
        deduplicate_stream(cards, CARD_KEY),
        output_dir,
        _KEY_COLUMNS,
        update_fn,
        trigger_interval,
    )


def read_offer_share(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the current counts and mean discount depth for every window."""
    windows = read_upserted(spark, output_dir, _KEY_COLUMNS, _SCHEMA)
    mean_depth = F.try_divide("total_depth", "discounted")
    return windows.withColumn("mean_depth", mean_depth).drop("total_depth")


def _merge_window_counts(
    cards: DataFrame, table: KeyedFolder, brands: DataFrame
) -> tuple[DataFrame, dict]:
    """Add a micro-batch's window aggregates to the stored totals.

    The table holds one row per window, keyword and ``is_own`` value, regardless of input volume.
    """
    window = F.window("report_time", "14 days", "7 days", _MONDAY_WINDOW_OFFSET)
    totals = batch_totals = checkpoint(
        tag_brands(checkpoint(cards), brands)
        .withColumn("window_start", window["start"].cast("date"))
        .withColumn("is_own", F.col("own_brand").isNotNull())
        .groupBy(*_KEY_COLUMNS)
        .agg(
            F.count("*").alias("cards"),
            F.count("depth").alias("discounted"),
            F.sum("depth").alias("total_depth"),
        )
    )
    if table.live_versions():
        combined = batch_totals.unionByName(
            table.read().join(batch_totals, _KEY_COLUMNS, "left_semi")
        )
        sum_exprs = (
            F.sum(name).alias(name) for name in batch_totals.drop(*_KEY_COLUMNS).columns
        )
        totals = combined.groupBy(*_KEY_COLUMNS).agg(*sum_exprs)
    return batch_totals, {ROWS_TABLE: totals}
