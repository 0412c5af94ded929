"""Publish each shop's latest report at a fixed path, along with an index of all reports.

``latest/`` contains ``index.csv`` and, for each shop, ``shops/<shop>/detail.csv`` and
``summary.csv``. CSV cells are sanitized on export, so an exact copy of the index is also stored.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfdrift.functions.dates import week_start
from shelfdrift.operators import summaries
from shelfdrift.operators.joins import broadcast_if_small, hint_shuffle_join
from shelfdrift.operators.rows import empty_dataframe
from shelfdrift.operators.snapshots import SHOP_KEY, SHOP_RUN_KEY
from shelfdrift.plans.outputs import build_report_sheets
from shelfdrift.sources import sheets
from shelfdrift.sources.published import PublishedFolder
from shelfdrift.sources.workspace import checkpoint, one_run

LATEST_FOLDER = "latest"

_EXACT_INDEX = "entries"
_ENTRY_SCHEMA = (
    "profile string, source string, snapshot_date date, changes_own bigint, changes_other bigint, "
    "stale boolean, path string"
)


class LatestReports:
    """Reads and publishes the latest reports in an output directory."""

    def __init__(self, spark: SparkSession, output_dir: str):
        self._folder = PublishedFolder(spark, output_dir, LATEST_FOLDER)

    def index(self) -> DataFrame:
        """Return each shop's report date, change counts and detail file ``path``.

        A report is ``stale`` if any shop has a report from a later week.
        """
        if self._folder.has():
            return self._folder.read(_EXACT_INDEX)
        return empty_dataframe(self._folder.spark, _ENTRY_SCHEMA)

    def due(self, runs: DataFrame, on_equal_dates: bool = True) -> DataFrame:
        """Return each shop's latest run in ``runs``, unless its published report is newer."""
        latest_runs = runs.groupBy(*SHOP_KEY).agg(
            F.max("snapshot_date").alias("snapshot_date")
        )
        published = hint_shuffle_join(
            self.index().selectExpr(*SHOP_KEY, "snapshot_date AS published")
        )
        is_due = f"published IS NULL OR snapshot_date {'>=' if on_equal_dates else '>'} published"
        return (
            latest_runs.join(published, SHOP_KEY, "left")
            .filter(is_due)
            .drop("published")
        )

    @one_run()
    def publish(self, runs: DataFrame, changes: DataFrame) -> None:
        """Overwrite the report of each shop whose run is :meth:`due`, even if it has no changes.

        Other shops' files are left untouched. The index is replaced last.
        """
        due_runs = checkpoint(self.due(runs))
        changes = changes.join(broadcast_if_small(due_runs), SHOP_RUN_KEY, "left_semi")
        changes = checkpoint(changes.drop("snapshot_date", "previous_date"))
        updated_entries = due_runs.join(
            hint_shuffle_join(summaries.count_changes_by_shop(changes)),
            SHOP_KEY,
            "left",
        ).fillna(0)
        unchanged_entries = (
            self.index()
            .select(*updated_entries.columns)
            .join(hint_shuffle_join(due_runs), SHOP_KEY, "left_anti")
        )
        entries = checkpoint(updated_entries.unionByName(unchanged_entries))
        week = week_start("snapshot_date")
        entries = entries.withColumns(
            {
                "stale": week < F.lit(entries.agg(F.max(week)).first()[0]),
                "path": F.format_string(
                    f"{LATEST_FOLDER}/%s/detail.csv", sheets.shop_folder_name()
                ),
            }
        )
        index_outputs = {
            _EXACT_INDEX: entries.hint("rebalance"),
            "index": sheets.single_csv_output("index", entries, SHOP_KEY),
        }
        self._folder.publish(
            build_report_sheets(changes, due_runs) | index_outputs, replaces=()
        )
