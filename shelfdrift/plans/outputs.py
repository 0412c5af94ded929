"""Storage layout, readers and writers for the snapshots and reports in an output folder."""

from collections.abc import Sequence
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfdrift.operators import summaries
from shelfdrift.operators.rows import repeat_in_order
from shelfdrift.operators.snapshots import SHOP_KEY, SHOP_RUN_KEY, ValidatedCards
from shelfdrift.profiles import ALL_PROFILES
from shelfdrift.sources.keyed import ROWS_TABLE, KeyedFolder
from shelfdrift.sources.published import (
    FILE_NAME_COLUMN,
    PART_NAME_FORMAT,
    PublishedFolder,
)
from shelfdrift.sources.sheets import shop_sheets
from shelfdrift.sources.versions import Output, Version
from shelfdrift.sources.workspace import checkpoint, run_concurrently

REJECTED = "rejected"
# Rows are sorted by these columns so that reading one shop's run skips all other row groups.
_RUN_ORDER = ["snapshot_date", "source", "profile"]
_UNKNOWN_PROFILE = "unknown"
_SNAPSHOT_SCHEMA = (
    "profile string, source string, snapshot_date date, keyword string, sku string, "
    "basepack string, grammage string, list_price decimal(18,2), offer_price decimal(18,2), "
    "own_brand string, report_time timestamp_ntz"
)


def snapshot_table(spark: SparkSession, output_dir: str) -> KeyedFolder:
    """Return the snapshot table, keyed by shop and run, with invalid cards in ``rejected``."""
    return KeyedFolder(spark, f"{output_dir}/snapshots", _RUN_ORDER)


def change_log_table(spark: SparkSession, output_dir: str) -> KeyedFolder:
    """Return the change history table, keyed by shop and run."""
    return KeyedFolder(spark, f"{output_dir}/change_log", _RUN_ORDER)


def run_report_table(spark: SparkSession, output_dir: str) -> KeyedFolder:
    """Return the ``detail``, ``summary`` and ``outbox`` report tables, keyed by shop and run."""
    return KeyedFolder(spark, f"{output_dir}/run_reports", _RUN_ORDER)


def open_listing_archive(
    spark: SparkSession, base_dir: str, profile: str
) -> KeyedFolder:
    """Open a profile's raw listing archive, keyed by run, with the schema of its listing table."""
    return KeyedFolder(spark, f"{base_dir}/archive/{profile}_listings", _RUN_ORDER[:2])


def open_archived_lookups(spark: SparkSession, base_dir: str) -> PublishedFolder:
    """Open the ``brands`` and ``watchlist`` lookup tables of the latest archived week."""
    return PublishedFolder(spark, base_dir, "archive_lookups")


def by_run(counted: DataFrame) -> Output:
    """Expand counted rows into an output partitioned by date and sorted by shop."""
    return Output(repeat_in_order(counted, _RUN_ORDER), partition_by=["snapshot_date"])


def store_snapshots(output_dir: str, runs: DataFrame, cards: ValidatedCards) -> Version:
    """Overwrite the snapshots for ``runs`` and quarantine their rejected cards."""

    def sort_rejected() -> DataFrame:
        # Checkpoint this small subset so the sort, which reads it three times, does not recompute it.
        return repeat_in_order(checkpoint(cards.rejected), SHOP_RUN_KEY)

    sort_tasks = partial(by_run, cards.snapshots), sort_rejected
    tables = dict(
        zip((ROWS_TABLE, REJECTED), run_concurrently(runs.sparkSession, sort_tasks))
    )
    return snapshot_table(runs.sparkSession, output_dir).replace(runs, tables)


def load_stored_snapshots(spark: SparkSession, output_dir: str) -> DataFrame:
    """Load all stored snapshots, or an empty DataFrame if none have been written."""
    table = snapshot_table(spark, output_dir)
    return (
        table.read()
        if table.live_versions()
        else spark.createDataFrame([], _SNAPSHOT_SCHEMA)
    )


def load_snapshot(
    spark: SparkSession, output_dir: str, source: str, snapshot_date: date
) -> DataFrame:
    """Load the stored snapshot for one shop and date."""
    snapshots = snapshot_table(spark, output_dir).read()
    return snapshots.filter(
        (F.col("source") == source) & (F.col("snapshot_date") == snapshot_date)
    )


def store_report(
    output_dir: str,
    profiles: Sequence[str],
    changes: DataFrame,
    pages: DataFrame,
    counts: Sequence[DataFrame] = (),
) -> None:
    """Atomically replace the ``detail``, ``summary`` sheet and ``outbox`` of the given profiles.

    If per-shop ``counts`` are given, also write ``totals`` with their sums and the change count.
    """
    spark = changes.sparkSession
    sort_columns = [FILE_NAME_COLUMN, *SHOP_KEY, *summaries.REPORT_ORDER]
    detail, change_counts = run_concurrently(
        spark,
        [
            partial(
                repeat_in_order, _with_output_path(changes, "detail"), sort_columns
            ),
            partial(checkpoint, summaries.preaggregate_changes(changes)),
        ],
    )
    pivot = _with_output_path(summaries.change_pivot(change_counts), "summary").orderBy(
        FILE_NAME_COLUMN, *SHOP_KEY, "keyword"
    )
    outbox = _with_output_path(
        summaries.change_digest(summaries.change_summary(change_counts), pages),
        "outbox",
    )
    tables = {"detail": detail, "summary": Output(pivot, "csv"), "outbox": outbox}
    if counts:
        counts = [*counts, change_counts.selectExpr(*SHOP_KEY, "copies AS changes")]
        all_counts = reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True), counts
        ).fillna(0)
        agg_exprs = (
            F.sum(name).alias(name) for name in all_counts.drop(*SHOP_KEY).columns
        )
        tables["totals"] = _with_output_path(
            all_counts.groupBy(*SHOP_KEY).agg(*agg_exprs), "totals"
        )
    _open_reports_folder(spark, output_dir).publish(
        tables, replaces=_get_profile_folders(profiles)
    )


def load_report(
    spark: SparkSession, output_dir: str, profiles: str | Sequence[str], table: str
) -> DataFrame:
    """Load one table from the latest complete report for one or more profiles."""
    reports = _open_reports_folder(spark, output_dir)
    folders = _get_profile_folders(
        [profiles] if isinstance(profiles, str) else profiles
    )
    if not all(map(reports.has, set(folders) - {f"{_UNKNOWN_PROFILE}/"})):
        raise FileNotFoundError(f"no complete {profiles} report in {output_dir}")
    return reports.read(table, folders)


def build_report_sheets(changes: DataFrame, shops: DataFrame) -> dict[str, Output]:
    """Build the ``detail`` and ``summary`` sheets for ``shops`` from their counted changes."""
    pivot = summaries.change_pivot(changes).withColumn("copies", F.lit(1))
    sheet_builders = {
        "detail": partial(
            shop_sheets, "detail", changes, shops, summaries.REPORT_ORDER
        ),
        "summary": partial(shop_sheets, "summary", pivot, shops, ["keyword"]),
    }
    return dict(
        zip(
            sheet_builders,
            run_concurrently(changes.sparkSession, sheet_builders.values()),
        )
    )


def _open_reports_folder(spark: SparkSession, output_dir: str) -> PublishedFolder:
    return PublishedFolder(spark, output_dir, "reports")


def _with_output_path(df: DataFrame, table: str) -> DataFrame:
    profile = F.col("profile")
    folder = F.when(profile.isin(*ALL_PROFILES), profile).otherwise(_UNKNOWN_PROFILE)
    return df.withColumn(
        FILE_NAME_COLUMN, F.concat(folder, F.lit(f"/{table}/{PART_NAME_FORMAT}"))
    )


def _get_profile_folders(profiles: Sequence[str]) -> list[str]:
    """Return each profile's report folder, plus ``unknown/`` when all profiles are requested."""
    unknown = [_UNKNOWN_PROFILE] if set(profiles) == set(ALL_PROFILES) else []
    return [f"{profile}/" for profile in [*profiles, *unknown]]
