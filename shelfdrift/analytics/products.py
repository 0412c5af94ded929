"""Prices at the product, shop and run grain, used by price, promotion and assortment analytics."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from shelfdrift.functions.dates import week_start
from shelfdrift.functions.prices import paid_price
from shelfdrift.functions.text import normalize_compact
from shelfdrift.functions.titles import parse_pack_size
from shelfdrift.operators.joins import null_safe_join, hint_shuffle_join
from shelfdrift.operators.rows import with_pushdown_barrier
from shelfdrift.operators.runs import RUN_KEY, build_run_calendar
from shelfdrift.sources.workspace import checkpoint

PRODUCT_KEY = ["basepack", "grammage"]
SHOP_PRODUCT_KEY = ["source", *PRODUCT_KEY]


def product_prices(snapshots: DataFrame) -> DataFrame:
    """Return the lowest paid ``price`` per product and run across keywords, pages and sellers.

    ``list_price`` is the minimum among the listings at that price. Zero prices are scraping errors
    and are ignored.
    """
    return (
        snapshots.withColumn("price", paid_price())
        .filter((F.col("price") > 0) & (F.col("list_price") > 0))
        .groupBy(*RUN_KEY, *PRODUCT_KEY)
        .agg(
            F.min(F.struct("price", "list_price")).alias("cheapest"),
            F.bool_or(F.col("own_brand").isNotNull()).alias("is_own"),
        )
        .select(
            *RUN_KEY,
            *PRODUCT_KEY,
            week_start("snapshot_date").alias("week"),
            "cheapest.*",
            "is_own",
        )
        .withColumn("on_offer", F.col("price") < F.col("list_price"))
    )


def with_run_calendar(prices: DataFrame) -> DataFrame:
    """Add the columns of :func:`~shelfdrift.operators.runs.build_run_calendar` to product prices."""
    prices = checkpoint(prices)
    return prices.join(build_run_calendar(prices), RUN_KEY)


def with_keywords(prices: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Join prices to keywords, producing one row per keyword that returned the product in that run."""
    join_key = [*RUN_KEY, *PRODUCT_KEY]
    return null_safe_join(
        prices,
        hint_shuffle_join(snapshots.select(*join_key, "keyword").distinct()),
        join_key,
    )


def unit_prices(prices: DataFrame) -> DataFrame:
    """Add prices per gram, millilitre or piece, dropping products without a comparable pack size."""
    unit, amount = parse_pack_size(F.col("size"))
    parsed = (
        prices.withColumn("size", normalize_compact(F.col("grammage")))
        .withColumns({"unit": unit, "amount": amount})
        .drop("size")
    )
    comparable = with_pushdown_barrier(parsed, "unit", "amount").filter(
        F.col("amount") > 0
    )
    return comparable.withColumns(
        {
            f"unit_{col_name}": F.col(col_name).cast("double")
            / F.col("amount").cast("double")
            for col_name in ("price", "list_price")
        }
    )


def run_window(partition_key: list[str] = SHOP_PRODUCT_KEY) -> WindowSpec:
    """Return a window ordered by run number and partitioned by shop and product by default."""
    return Window.partitionBy(*partition_key).orderBy("run_no")


def adjacent_run_value(
    offset: int, col_name: str, partition_key: list[str] = SHOP_PRODUCT_KEY
) -> Column:
    """Return a column's value in the shop's previous (-1) or next (1) run, or null if absent from it."""
    window = run_window(partition_key)
    is_adjacent = F.lead("run_no", offset).over(window) == F.col("run_no") + offset
    return F.when(is_adjacent, F.lead(col_name, offset).over(window))
