"""Weekly job steps that store runs and compare them with stored history instead of a sheet."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfdrift.operators import summaries
from shelfdrift.operators.captures import select_parsed_pages
from shelfdrift.operators.changes import detect_run_changes
from shelfdrift.operators.joins import broadcast_if_small
from shelfdrift.operators.listings import union_listings
from shelfdrift.operators.rows import repeat_in_order
from shelfdrift.operators.snapshots import (
    SHOP_RUN_KEY,
    drop_cards_after_cutoff,
    validate_cards,
)
from shelfdrift.plans import outputs
from shelfdrift.plans.inputs import read_brands, read_watchlist
from shelfdrift.profiles import ALL_PROFILES
from shelfdrift.sources.settings import read_settings
from shelfdrift.sources.tables import read_for_parsing, read_if_present
from shelfdrift.sources.versions import Version
from shelfdrift.sources.workspace import checkpoint, one_run


class RunReports(NamedTuple):
    """A set of runs, their changes with duplicate counts, and the version holding their reports."""

    runs: DataFrame
    changes: DataFrame
    version: Version


def filter_by_profiles(profiles: Sequence[str], df: DataFrame) -> DataFrame:
    """Filter by profile; selecting all also keeps unknown profiles, so they show up in totals."""
    if set(profiles) == set(ALL_PROFILES):
        return df
    return df.filter(F.col("profile").isin(*profiles))


def load_selected_pages(
    spark: SparkSession, data_dir: str, profiles: Sequence[str] = ALL_PROFILES
) -> DataFrame:
    """Load the latest valid capture of each watched page, with its parsed cards."""
    captures = filter_by_profiles(
        profiles, read_for_parsing(spark, data_dir, "shop_captures")
    )
    watchlist = read_watchlist(spark, data_dir)
    return select_parsed_pages(captures, watchlist, read_settings(spark, data_dir))


@one_run()
def store_history(spark: SparkSession, data_dir: str, output_dir: str) -> None:
    """Backfill snapshots for runs in the listing tables that are missing from ``output_dir``."""
    tables = {
        name: read_if_present(spark, data_dir, f"{name}_listings")
        for name in ALL_PROFILES
    }
    history = union_listings(tables)
    snapshot_table = outputs.snapshot_table(spark, output_dir)
    if snapshot_table.live_versions():
        history = history.join(
            broadcast_if_small(snapshot_table.keys()), SHOP_RUN_KEY, "left_anti"
        )
    if not history.isEmpty():
        cards = validate_cards(history, read_brands(spark, data_dir))
        outputs.store_snapshots(output_dir, cards.runs, cards)


def store_captured_runs(
    spark: SparkSession, data_dir: str, output_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Store the snapshots of the captured runs and return those runs and their pages."""
    pages = checkpoint(load_selected_pages(spark, data_dir))
    cards = validate_cards(drop_cards_after_cutoff(pages), read_brands(spark, data_dir))
    # A scrape with no valid cards does not count as a run and must not overwrite a stored one.
    runs = broadcast_if_small(cards.snapshots.select(*SHOP_RUN_KEY).distinct())
    pages, rejected = (
        df.join(runs, SHOP_RUN_KEY, "left_semi") for df in (pages, cards.rejected)
    )
    outputs.store_snapshots(output_dir, runs, cards._replace(rejected=rejected))
    return runs, pages


def report_captured_runs(
    spark: SparkSession, data_dir: str, output_dir: str
) -> RunReports:
    """Store the captured runs and their change reports against each shop's previous run."""
    runs, pages = store_captured_runs(spark, data_dir, output_dir)
    changes_df = checkpoint(
        detect_run_changes(outputs.load_stored_snapshots(spark, output_dir), runs)
    )
    change_counts = checkpoint(summaries.preaggregate_changes(changes_df, SHOP_RUN_KEY))
    summary = summaries.change_summary(change_counts, SHOP_RUN_KEY)
    report_tables = {
        "detail": repeat_in_order(changes_df, [*SHOP_RUN_KEY, *summaries.REPORT_ORDER]),
        "summary": summaries.change_pivot(change_counts, SHOP_RUN_KEY),
        "outbox": summaries.change_digest(summary, pages, SHOP_RUN_KEY),
    }
    version = outputs.run_report_table(spark, output_dir).replace(runs, report_tables)
    return RunReports(runs, changes_df, version)
