"""Test that diffing and aggregating the full history shuffles each listing only once."""

import random
from datetime import datetime, time, timedelta
from decimal import Decimal
from itertools import pairwise

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfdrift.operators import joins
from shelfdrift.operators.changes import build_change_history, change_log
from shelfdrift.operators.snapshots import SHOP_RUN_KEY, count_copies
from shelfdrift.operators.summaries import rollup_changes
from tests.support.compare import collect_tuples
from tests.support.tables import MONDAY
from tests.support.work import collect_all_shuffles

DAYS = [MONDAY + timedelta(weeks=week) for week in (0, 1, 2, 5, 6)]
SCHEMA = (
    "profile string, source string, basepack string, keyword string, grammage string, "
    "list_price decimal(18,2), offer_price decimal(18,2), own_brand string, "
    "report_time timestamp_ntz, snapshot_date date"
)


@pytest.fixture(scope="module")
def snapshots(spark) -> DataFrame:
    """Build five snapshots with one hot product key and rare keys that drop out and reappear."""
    rng = random.Random(0)
    prices = [Decimal(5), Decimal(6), None]
    names = [*"A" * 30, *"BCDEFGHIJKLMNOPQ", None]
    column_values = [
        ["grocer", "marketplace"],
        ["shop"],
        names,
        ["soap", None],
        ["1g", None],
    ]
    column_values += [prices, prices, ["own", None]]
    rows = [
        (
            *map(rng.choice, column_values),
            datetime.combine(day, time(rng.randrange(2))),
            day,
        )
        for day in DAYS * 100
    ]
    return spark.createDataFrame(rows, SCHEMA).checkpoint()


@pytest.mark.parametrize("rows_per_slice", [500, 15])
def test_change_history_matches_diffs_of_consecutive_snapshots(
    snapshots, monkeypatch, rows_per_slice
):
    counted_df = count_copies(snapshots)
    day = F.col("snapshot_date")
    next_run_date = F.create_map(
        *(F.lit(run_date) for pair in pairwise(DAYS) for run_date in pair)
    )[day]
    previous_df = counted_df.filter(day < DAYS[-1]).withColumn(
        "snapshot_date", next_run_date
    )
    expected = collect_tuples(
        change_log(previous_df, counted_df.filter(day > DAYS[0]), SHOP_RUN_KEY)
    )
    monkeypatch.setattr(joins, "ROWS_PER_SLICE", rows_per_slice)
    assert collect_tuples(build_change_history(snapshots)) == expected


def test_listing_is_shuffled_once_for_both_comparisons(snapshots):
    counted_df = count_copies(snapshots).checkpoint()
    shuffles = collect_all_shuffles(lambda: build_change_history(counted_df))
    assert (
        sum(row_count for columns, row_count in shuffles if "basepack" in columns)
        == counted_df.count()
    )


def test_listing_is_shuffled_once_when_runs_exceed_broadcast_threshold(
    snapshots, monkeypatch
):
    expected = collect_tuples(build_change_history(snapshots))
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 500)
    shuffles = collect_all_shuffles(lambda: build_change_history(snapshots))
    assert (
        sum(row_count for columns, row_count in shuffles if "basepack" in columns)
        == snapshots.count()
    )
    assert collect_tuples(build_change_history(snapshots)) == expected


def test_task_count_scales_with_shop_size(snapshots, monkeypatch):
    expected = collect_tuples(build_change_history(snapshots))
    monkeypatch.setattr("shelfdrift.operators.rows.SORT_TASK_BYTES", 10_000)
    changes_df = (
        build_change_history(snapshots)
        .withColumn("task", F.spark_partition_id())
        .checkpoint()
    )
    assert len(set(collect_tuples(changes_df, "task"))) > 10
    assert collect_tuples(changes_df.drop("task")) == expected


def test_rollup_does_not_shuffle_products_per_grouping_set(spark):
    history_df = (
        spark.range(1000)
        .selectExpr(
            *(
                "'shop' AS source",
                "DATE '2024-01-01' AS snapshot_date",
                "'soap' AS keyword",
            ),
            *(
                "string(id) AS basepack",
                "string(NULL) AS grammage",
                "'price' AS attr_changed",
            ),
            *("string(NULL) AS own_brand", "2L AS copies"),
        )
        .checkpoint()
    )
    shuffles = collect_all_shuffles(lambda: rollup_changes(history_df))
    assert (
        sum(row_count for columns, row_count in shuffles if "basepack" in columns)
        <= 2000
    )
    totals = collect_tuples(
        rollup_changes(history_df), "changes_own", "changes_other", "products", "shops"
    )
    assert totals == [(0, 2000, 1000, 1)] * 8
