"""Run calendars and date filters. Shops are scraped on different days and sometimes miss a week."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfdrift.operators.joins import broadcast_if_small

RUN_KEY = ["source", "snapshot_date"]


def in_date_range(since: date | None, until: date | None) -> Column:
    """Return whether ``snapshot_date`` is in an inclusive range, where ``None`` means unbounded."""
    snapshot_date = F.col("snapshot_date")
    return (snapshot_date >= since if since else F.lit(True)) & (
        snapshot_date <= until if until else F.lit(True)
    )


def build_run_date_filter(runs: DataFrame, column: str = "snapshot_date") -> Column:
    """Build a filter on the dates in ``runs``, so that a scan can prune the rest of the history."""
    return F.col(column).isin(
        [row[column] for row in runs.select(column).distinct().collect()]
    )


def build_run_calendar(
    df: DataFrame, series_keys: Sequence[str] = ("source",)
) -> DataFrame:
    """Build a lookup table with the position of each ``snapshot_date`` among its series' runs.

    It has a 1-based ``run_no``, the ``previous_run`` and ``next_run`` dates, and ``runs_after``.
    The window processes one row per date, so its cost does not depend on a shop's size.
    """
    date_window = Window.partitionBy(*series_keys).orderBy("snapshot_date")
    unbounded_window = date_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    run_no = F.row_number().over(date_window)
    return broadcast_if_small(
        df.select(*series_keys, "snapshot_date")
        .distinct()
        .withColumns(
            {
                "run_no": run_no,
                "previous_run": F.lag("snapshot_date").over(date_window),
                "next_run": F.lead("snapshot_date").over(date_window),
                "runs_after": F.count("*").over(unbounded_window) - run_no,
            }
        )
    )
