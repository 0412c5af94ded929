"""Jobs that build and maintain tables over the full listing history."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfdrift.analytics import price_periods, products
from shelfdrift.functions.dates import week_start
from shelfdrift.operators import shelf, summaries
from shelfdrift.operators.joins import broadcast_if_small
from shelfdrift.operators.rows import fingerprint
from shelfdrift.operators.runs import RUN_KEY, in_date_range
from shelfdrift.operators.snapshots import SHOP_RUN_KEY, clean_listings, validate_cards
from shelfdrift.plans.inputs import (
    load_change_history,
    read_listings_for_parsing,
    read_brands,
    read_listings,
)
from shelfdrift.plans.outputs import by_run, change_log_table, store_snapshots
from shelfdrift.sources.keyed import ROWS_TABLE
from shelfdrift.sources.versions import versioned_output
from shelfdrift.sources.workspace import (
    materialize,
    checkpoint,
    one_run,
    resolve_output_folder,
    materialize_step,
)


@one_run()
def build_snapshots(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    since: date | None = None,
    until: date | None = None,
) -> DataFrame:
    """Clean the listing history and write it as snapshots, quarantining invalid rows.

    Only the runs from ``since`` to ``until`` are built, overwritten and returned.
    """
    listings = read_listings_for_parsing(spark, data_dir).filter(
        in_date_range(since, until)
    )
    cards = validate_cards(listings, read_brands(spark, data_dir))
    output_dir = resolve_output_folder(spark, output_dir, "history")
    return store_snapshots(output_dir, cards.runs, cards).read(ROWS_TABLE)


@one_run()
def change_log_backfill(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    since: date | None = None,
    until: date | None = None,
) -> DataFrame:
    """Backfill the stored change log by comparing each run with the previous one.

    Only the runs from ``since`` to ``until`` are compared, overwritten and returned.
    """
    changes = materialize_step(
        spark, lambda: load_change_history(spark, data_dir, since, until)
    )
    runs = (
        read_listings(spark, data_dir)
        .select(*SHOP_RUN_KEY)
        .filter(in_date_range(since, until))
    )
    table = change_log_table(spark, resolve_output_folder(spark, output_dir, "history"))
    return table.replace(runs, {ROWS_TABLE: by_run(changes)}).read(ROWS_TABLE)


def change_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the change history by week, change type and keyword, with all subtotals."""
    return summaries.rollup_changes(
        checkpoint(load_change_history(spark, data_dir, itemised=False))
    )


@one_run()
def current_shelf_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the snapshots, one week at a time, into a table of each listing's latest state.

    A week is reprocessed only if its listings have changed since it was last merged.
    """
    output = versioned_output(spark, output_dir, "shelf")
    version = output.latest()
    listings = read_listings(spark, data_dir)
    merged_weeks = version.labels.get("weeks", {}) if version else {}
    week = week_start("snapshot_date").cast("string").alias("week")
    fingerprints = listings.groupBy(week).agg(fingerprint(*listings.columns)).collect()
    pending_weeks = {
        week_key: digest
        for week_key, digest in sorted(fingerprints)
        if merged_weeks.get(week_key) != digest
    }
    if pending_weeks or not version:
        cards = read_listings_for_parsing(spark, data_dir).filter(
            week.isin(list(pending_weeks))
        )
        snapshots = clean_listings(cards, read_brands(spark, data_dir)).withColumn(
            "week", week
        )
        staged = materialize(
            snapshots.drop("sku", "own_brand").hint("rebalance", "week"), ["week"]
        )
        for week_key in pending_weeks or [""]:
            existing = version.read("shelf") if version else None
            merged = shelf.upsert_shelf(
                existing, staged.filter(F.col("week") == week_key)
            )
            merged_weeks = merged_weeks | {week_key: pending_weeks.get(week_key)}
            version = output.publish({"shelf": merged}, weeks=merged_weeks)
            output.retire_all_but([version])
    return shelf.with_listed_flag(version.read("shelf"))


@one_run()
def price_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally maintain each product's price history as validity periods (SCD Type 2).

    Only new runs and runs whose listings have changed, e.g. through a late-arriving page, are
    parsed. They overwrite their data in ``output_dir``; stored runs no longer in the input are kept.
    """
    output = versioned_output(spark, output_dir, "price_history")
    previous_version = output.latest()
    listings = read_listings(spark, data_dir)
    runs = listings.groupBy(*RUN_KEY).agg(fingerprint(*listings.columns))
    if previous_version:
        runs = runs.join(previous_version.read("runs"), runs.columns, "left_anti")
    pending_runs = broadcast_if_small(runs)
    cards = read_listings_for_parsing(spark, data_dir).join(
        pending_runs, RUN_KEY, "left_semi"
    )
    prices = products.product_prices(
        clean_listings(cards, read_brands(spark, data_dir))
    )
    prices = checkpoint(
        prices.select(*RUN_KEY, *products.PRODUCT_KEY, "price", "list_price")
    )
    runs = pending_runs.join(
        prices.select(*RUN_KEY, F.lit(True).alias("priced")).distinct(), RUN_KEY, "left"
    )
    if previous_version:
        periods = previous_version.read("periods")
        processed_runs = previous_version.read("runs")
        periods = price_periods.revise_periods(
            periods, processed_runs.filter("priced"), pending_runs, prices
        )
        runs = runs.unionByName(processed_runs.join(pending_runs, RUN_KEY, "left_anti"))
    else:
        periods = price_periods.build_price_periods(products.with_run_calendar(prices))
    version = output.publish({"periods": periods, "runs": runs})
    output.retire_all_but([version])
    return version.read("periods")
