"""The weekly shelf job, which compares this week's captured pages with last week's listings."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfdrift.extraction import explode_cards
from shelfdrift.operators import changes, summaries, triage
from shelfdrift.operators.joins import broadcast_if_small
from shelfdrift.operators.listings import normalize_missing
from shelfdrift.operators.rows import repeat_in_order, repeat_rows
from shelfdrift.operators.runs import build_run_date_filter
from shelfdrift.operators.snapshots import (
    SHOP_KEY,
    SHOP_RUN_KEY,
    ValidatedCards,
    drop_cards_after_cutoff,
    clean_sheet,
    count_copies,
    split_card_titles,
    split_sheet_titles,
    normalize_sheet,
    validate_cards,
)
from shelfdrift.plans import outputs, stored_runs
from shelfdrift.plans.inputs import read_brands
from shelfdrift.plans.latest_reports import LatestReports
from shelfdrift.plans.listings import accumulate_listings
from shelfdrift.plans.outputs import (
    load_report,
    store_report,
    store_snapshots,
    load_stored_snapshots,
)
from shelfdrift.plans.stored_runs import filter_by_profiles, load_selected_pages
from shelfdrift.profiles import ALL_PROFILES, get_shop_profiles
from shelfdrift.sources import sheets
from shelfdrift.sources.keyed import ROWS_TABLE
from shelfdrift.sources.published import PublishedFolder
from shelfdrift.sources.tables import (
    check_schemas,
    find_input_path,
    read_if_present,
    read_previous_listings,
    read_table,
)
from shelfdrift.sources.versions import Output
from shelfdrift.sources.workspace import (
    checkpoint,
    checkpoint_all,
    one_run,
    resolve_output_folder,
    run_concurrently,
)


@dataclass(frozen=True)
class _WeeklyInputs:
    """Selected pages, their cards and last week's snapshot with counts, each computed once."""

    pages: DataFrame
    cards: ValidatedCards
    previous: DataFrame

    def sides(self) -> tuple[DataFrame, DataFrame]:
        """Return the previous and current snapshots, excluding unknown (unparseable) profiles."""
        return (
            self.previous.filter(F.col("profile").isin(*ALL_PROFILES)),
            self.cards.snapshots,
        )

    def changes(self) -> DataFrame:
        """Return the changes of all five types, with duplicate counts."""
        return changes.change_log(*self.sides())

    def tallies(self) -> DataFrame:
        """Return the changes without their values, for jobs that only need counts."""
        return changes.change_log(*self.sides(), itemised=False)


@one_run()
def weekly_shelf_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    profiles: Sequence[str] = ALL_PROFILES,
    against_stored: bool = False,
) -> DataFrame:
    """Run the weekly job for all shops, store reports and snapshots, and return per-shop totals.

    With ``against_stored``, the baseline is the snapshot that an earlier run wrote to
    ``output_dir`` and no sheet is needed; in the first week every listing is new. In both modes the
    job is idempotent and safe to restart.
    """
    profiles = [shop.name for shop in get_shop_profiles(profiles)]
    sheet_tables = [] if against_stored else ["previous_listings"]
    check_schemas(
        spark, data_dir, ["shop_captures", "watchlist", "brands", *sheet_tables]
    )
    output_dir = resolve_output_folder(spark, output_dir, "weekly")
    captures = filter_by_profiles(
        profiles, read_table(spark, data_dir, "shop_captures")
    )
    if against_stored:
        last_week = previous = _load_prior_snapshots(captures, output_dir)
    else:
        last_week = filter_by_profiles(
            profiles, read_previous_listings(spark, data_dir)
        )
        previous = clean_sheet(last_week)
    inputs = _read_week(spark, data_dir, profiles, previous)
    counts = [
        inputs.pages.select(*SHOP_KEY, F.lit(1).alias("pages")),
        inputs.previous.select(*SHOP_KEY, F.col("copies").alias("previous_rows")),
        inputs.cards.snapshots.select(*SHOP_KEY, F.col("copies").alias("present_rows")),
        captures.select(*SHOP_KEY),
        last_week.select(*SHOP_KEY),
    ]

    def write_report() -> None:
        store_report(
            output_dir, profiles, checkpoint(inputs.changes()), inputs.pages, counts
        )

    run_concurrently(
        spark,
        [partial(store_snapshots, output_dir, captures, inputs.cards), write_report],
    )
    return load_report(spark, output_dir, profiles, "totals")


@one_run()
def weekly_run_from_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store each captured run and report its changes against the same shop's previous run.

    No sheet is needed: any runs in the listing tables that are missing from ``output_dir`` are
    backfilled first. Every listing in a shop's first run is new. Reports are keyed by run, so a
    rerun overwrites only its own reports.
    """
    output_dir = resolve_output_folder(spark, output_dir, "weekly")
    stored_runs.store_history(spark, data_dir, output_dir)
    return stored_runs.report_captured_runs(spark, data_dir, output_dir).version.read(
        "detail"
    )


@one_run()
def publish_latest_reports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish each shop's latest report as sheets under ``latest/`` and return their index.

    A variant of ``weekly_run_from_history`` for users who need stable file paths. Stored runs newer
    than the published reports are processed first; among those, a shop's first run gets an empty
    report. Captured runs come next, and a late-arriving run never overwrites a newer report.
    """
    output_dir = resolve_output_folder(spark, output_dir, "weekly")
    stored_runs.store_history(spark, data_dir, output_dir)
    latest_reports = LatestReports(spark, output_dir)
    history = load_stored_snapshots(spark, output_dir)
    unpublished_runs = checkpoint(latest_reports.due(history, on_equal_dates=False))
    if not unpublished_runs.isEmpty():
        changes_df = changes.detect_run_changes(history, unpublished_runs)
        latest_reports.publish(
            unpublished_runs, changes_df.filter("previous_date IS NOT NULL")
        )
    run_reports = stored_runs.report_captured_runs(spark, data_dir, output_dir)
    latest_reports.publish(run_reports.runs, run_reports.changes)
    return latest_reports.index()


@one_run()
def archive_captured_listings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the captured week's full cards into the listing archive and return the whole archive.

    The archive is seeded from the listing tables, if any, and a captured run overwrites its stored
    rows. The brands and watchlist tables are archived too, so every listings job, including
    streaming jobs, can use ``output_dir`` as its data directory.
    """
    output_dir = resolve_output_folder(spark, output_dir, "archive")
    cards = explode_cards(checkpoint(load_selected_pages(spark, data_dir)))

    def update_archive(profile: str) -> None:
        archive = outputs.open_listing_archive(spark, output_dir, profile)
        history = read_if_present(spark, data_dir, f"{profile}_listings")
        captured = cards.filter(F.col("profile") == profile).select(*history.columns)
        for df in [captured] if archive.live_versions() else [history, captured]:
            archive.replace(
                df, {ROWS_TABLE: Output(df, partition_by=["snapshot_date"])}
            )

    lookup_names = [
        name
        for name in ("brands", "watchlist")
        if find_input_path(spark, data_dir, name)
    ]
    lookups = {name: read_table(spark, data_dir, name) for name in lookup_names}
    publish_lookups = partial(
        outputs.open_archived_lookups(spark, output_dir).publish, lookups, ()
    )
    run_concurrently(
        spark,
        [
            publish_lookups,
            *(partial(update_archive, profile) for profile in ALL_PROFILES),
        ],
    )
    return accumulate_listings(spark, output_dir)


@one_run()
def export_change_sheets(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each shop's detail and summary as CSV for spreadsheets, and read the detail back.

    File names under ``sheets/`` are stable across runs. A scanned shop with no changes gets
    header-only files.
    """
    inputs = _read_week(spark, data_dir)
    changes_df = checkpoint(inputs.changes())
    shops = checkpoint(
        changes_df.select(*SHOP_KEY).union(inputs.pages.select(*SHOP_KEY)).distinct()
    )
    folder = PublishedFolder(spark, output_dir, "sheets")
    folder.publish(outputs.build_report_sheets(changes_df, shops) | {"entries": shops})
    return sheets.with_row_numbers(folder.read("detail"), folder.read("entries"))


@one_run()
def change_triage(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Classify the week's changes and store confirmed ones separately from false positives."""
    inputs = _read_week(spark, data_dir)
    previous_listings = split_sheet_titles(
        normalize_sheet(read_previous_listings(spark, data_dir))
    )
    current_listings = split_card_titles(normalize_missing(explode_cards(inputs.pages)))
    classified = triage.with_verdicts(
        inputs.changes(), *inputs.sides(), previous_listings, current_listings
    )
    classified = checkpoint(classified)
    is_confirmed = F.col("verdict") == triage.CONFIRMED_VERDICT
    sort_columns = [*SHOP_KEY, *summaries.REPORT_ORDER]
    tables = {
        "standing": repeat_in_order(classified.filter(is_confirmed), sort_columns),
        "set_aside": repeat_in_order(classified.filter(~is_confirmed), sort_columns),
    }
    published = PublishedFolder(spark, output_dir, "triage").publish(tables)
    return published.read("standing").union(published.read("set_aside"))


def grocer_change_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store and return the week's grocer changes, keeping duplicate listings."""
    return _change_report(spark, data_dir, output_dir, "grocer")


def marketplace_change_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store and return the week's marketplace changes, cutting off searches with no new titles."""
    return _change_report(spark, data_dir, output_dir, "marketplace")


def darkstore_change_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store and return the week's darkstore changes, with no relevance filter on search results."""
    return _change_report(spark, data_dir, output_dir, "darkstore")


@one_run()
def ingest_captures(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store and return every shop's current snapshot, quarantining invalid cards."""
    cards = drop_cards_after_cutoff(checkpoint(load_selected_pages(spark, data_dir)))
    cards = validate_cards(cards, read_brands(spark, data_dir))
    runs = read_table(spark, data_dir, "shop_captures")
    output_dir = resolve_output_folder(spark, output_dir, "ingest")
    return store_snapshots(output_dir, runs, cards).read(ROWS_TABLE)


def load_previous_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load last week's all-string sheet from Parquet or CSV as a typed and filtered snapshot."""
    return repeat_rows(
        count_copies(clean_sheet(read_previous_listings(spark, data_dir)))
    )


@one_run()
def change_pivot(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count own-brand and competitor changes by keyword and type, and store the pivot as CSV."""
    pivot = checkpoint(summaries.change_pivot(_read_week(spark, data_dir).tallies()))
    tables = {
        "summary": Output(pivot.orderBy(*SHOP_KEY, "keyword"), "csv"),
        "counts": pivot,
    }
    return (
        PublishedFolder(spark, output_dir, "summaries").publish(tables).read("counts")
    )


def change_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count own-brand and competitor changes by shop and type, with the period covered."""
    return summaries.change_summary(_read_week(spark, data_dir).tallies())


@one_run()
def change_digest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each shop's weekly message to an outbox table. Nothing is sent."""
    inputs = _read_week(spark, data_dir)
    digest = summaries.change_digest(
        summaries.change_summary(inputs.tallies()), inputs.pages
    )
    folder = PublishedFolder(spark, output_dir, "digests")
    return folder.publish({"outbox": digest}).read("outbox")


def preview_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five rows of each shop's change report."""
    return summaries.preview_changes(_read_week(spark, data_dir).changes())


def changes_by_keyword(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count own-brand and competitor changes, with one row per shop, keyword and change type."""
    counts = summaries.changes_by_keyword(_read_week(spark, data_dir).tallies())
    return counts.orderBy(*SHOP_KEY, *summaries.REPORT_ORDER)


def change_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the week's changes for all shops in report order, without storing anything."""
    changes_df = checkpoint(_read_week(spark, data_dir).changes())
    return repeat_in_order(changes_df, [*SHOP_KEY, *summaries.REPORT_ORDER])


def price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the week's list price changes."""
    return _select_changes_of_kind(spark, data_dir, changes.PRICE_CHANGE.label)


def offer_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the week's offer price changes, including offers that start or end."""
    return _select_changes_of_kind(spark, data_dir, changes.OFFER_CHANGE.label)


def grammage_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products whose pack size changed this week while the list price stayed the same."""
    return _select_changes_of_kind(spark, data_dir, changes.GRAMMAGE_CHANGE.label)


def new_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products that were not listed under any keyword last week."""
    return _select_changes_of_kind(spark, data_dir, changes.NEW)


def dropped_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products that are no longer listed under any keyword this week."""
    return _select_changes_of_kind(spark, data_dir, changes.DROPPED)


def _select_changes_of_kind(
    spark: SparkSession, data_dir: str, label: str
) -> DataFrame:
    return repeat_rows(
        _read_week(spark, data_dir).changes().filter(F.col("attr_changed") == label)
    )


@one_run()
def _change_report(
    spark: SparkSession, data_dir: str, output_dir: str | None, profile: str
) -> DataFrame:
    inputs = _read_week(spark, data_dir, [profile])
    output_dir = resolve_output_folder(spark, output_dir, profile)
    store_report(output_dir, [profile], checkpoint(inputs.changes()), inputs.pages)
    return load_report(spark, output_dir, profile, "detail").drop("profile")


def _read_week(
    spark: SparkSession,
    data_dir: str,
    profiles: Sequence[str] = ALL_PROFILES,
    previous: DataFrame | None = None,
) -> _WeeklyInputs:
    if previous is None:
        previous = clean_sheet(
            filter_by_profiles(profiles, read_previous_listings(spark, data_dir))
        )
    pages = load_selected_pages(spark, data_dir, profiles)
    pages, previous = checkpoint_all(pages, count_copies(previous))
    cards = validate_cards(drop_cards_after_cutoff(pages), read_brands(spark, data_dir))
    return _WeeklyInputs(pages, cards, previous)


def _load_prior_snapshots(captures: DataFrame, output_dir: str) -> DataFrame:
    """Load each captured shop's latest stored snapshot that predates its earliest capture."""
    snapshots = load_stored_snapshots(captures.sparkSession, output_dir)
    first_capture_dates = captures.groupBy(*SHOP_KEY).agg(
        F.min("snapshot_date").alias("this_run")
    )
    prior_runs = broadcast_if_small(
        snapshots.select(*SHOP_RUN_KEY)
        .distinct()
        .join(first_capture_dates, SHOP_KEY)
        .filter(F.col("snapshot_date") < F.col("this_run"))
        .groupBy(*SHOP_KEY)
        .agg(F.max("snapshot_date").alias("snapshot_date"))
    )
    return snapshots.filter(build_run_date_filter(prior_runs)).join(
        prior_runs, SHOP_RUN_KEY, "left_semi"
    )
