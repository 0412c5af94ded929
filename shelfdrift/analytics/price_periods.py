"""Price history as validity periods (SCD Type 2) for point-in-time lookups."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfdrift.analytics.products import SHOP_PRODUCT_KEY, with_run_calendar
from shelfdrift.operators.joins import broadcast_if_small, null_safe_join
from shelfdrift.operators.runs import RUN_KEY

_PRICE_COLUMNS = ["price", "list_price"]
_PERIOD_COLUMNS = [*SHOP_PRODUCT_KEY, "valid_from", "valid_to", *_PRICE_COLUMNS, "runs"]


def build_price_periods(prices: DataFrame) -> DataFrame:
    """Collapse consecutive runs in which a product's prices are unchanged into validity periods.

    ``valid_to`` is exclusive, and is null if the period includes the shop's latest run.
    """
    return _merge_adjacent_periods(_to_single_run_periods(prices))


def extend_periods(periods: DataFrame, newer_prices: DataFrame) -> DataFrame:
    """Append runs newer than all those in ``periods``, giving the same result as a full rebuild.

    Closed periods are unchanged. Open periods are closed at their shop's first new run unless that
    run extends them.
    """
    first_new_runs = newer_prices.groupBy("source").agg(
        F.min("snapshot_date").alias("valid_to")
    )
    is_open = F.col("valid_to").isNull()
    end_dated = null_safe_join(
        periods.filter(is_open).drop("valid_to"), first_new_runs, ["source"], "left"
    )
    merged = _merge_adjacent_periods(
        end_dated.unionByName(_to_single_run_periods(newer_prices))
    )
    return periods.filter(~is_open).unionByName(merged)


def revise_periods(
    periods: DataFrame,
    existing_runs: DataFrame,
    revised_runs: DataFrame,
    prices: DataFrame,
) -> DataFrame:
    """Upsert the prices of ``revised_runs``, giving the same result as a full rebuild.

    If a revised run is not newer than all of its shop's existing runs, that shop's periods are first
    exploded back into per-run prices.
    """
    snapshot_date = F.col("snapshot_date")
    run_dates = F.col("dates")
    calendars = existing_runs.groupBy("source").agg(
        F.collect_set(snapshot_date).alias("dates")
    )
    earliest_revisions = revised_runs.groupBy("source").agg(
        F.min(snapshot_date).alias("earliest")
    )
    shops_to_rebuild = calendars.join(earliest_revisions, "source").filter(
        F.col("earliest") <= F.array_max(run_dates)
    )
    shops_to_rebuild = broadcast_if_small(shops_to_rebuild)
    retained_prices = (
        periods.join(shops_to_rebuild, "source")
        .withColumn("snapshot_date", F.explode(run_dates))
        .filter(snapshot_date >= F.col("valid_from"))
        .filter(F.col("valid_to").isNull() | (snapshot_date < F.col("valid_to")))
        .join(revised_runs, RUN_KEY, "left_anti")
    )
    prices_to_apply = with_run_calendar(
        prices.unionByName(retained_prices.select(*prices.columns))
    )
    return extend_periods(
        periods.join(shops_to_rebuild, "source", "left_anti"), prices_to_apply
    )


def _to_single_run_periods(prices: DataFrame) -> DataFrame:
    bounds = {"valid_from": F.col("snapshot_date"), "valid_to": F.col("next_run")}
    return prices.withColumns({**bounds, "runs": F.lit(1).cast("bigint")}).select(
        *_PERIOD_COLUMNS
    )


def _merge_adjacent_periods(periods: DataFrame) -> DataFrame:
    price_window = Window.partitionBy(*SHOP_PRODUCT_KEY, *_PRICE_COLUMNS).orderBy(
        "valid_from"
    )
    starts_new_period = (
        ~F.lag("valid_to").over(price_window).eqNullSafe(F.col("valid_from"))
    )
    all_closed = F.count("valid_to") == F.count("*")
    return (
        periods.withColumn("after_gap", starts_new_period)
        .withColumn("stretch", F.count_if("after_gap").over(price_window))
        .groupBy(*SHOP_PRODUCT_KEY, *_PRICE_COLUMNS, "stretch")
        .agg(
            F.min("valid_from").alias("valid_from"),
            F.when(all_closed, F.max("valid_to")).alias("valid_to"),
            F.sum("runs").alias("runs"),
        )
        .select(*_PERIOD_COLUMNS)
    )
