"""Tests for snapshot comparison and the search pagination cutoff, using hand-computed cases."""

import random
from collections import Counter
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from shelfdrift.operators import joins
from shelfdrift.operators.changes import DROPPED, NEW, change_log
from shelfdrift.operators.joins import ROWS_PER_SLICE
from shelfdrift.operators.rows import COPIES_PER_CHUNK, repeat_in_order, repeat_rows
from shelfdrift.operators.snapshots import count_copies
from shelfdrift.plans.listings import novelty_cutoff
from shelfdrift.sources.published import PublishedFolder
from tests.support.compare import collect_tuples
from tests.support.tables import card, write_tables

THEN = datetime(2024, 1, 1, 9)
NOW = datetime(2024, 1, 8, 9)
SCHEMA = (
    "basepack string, grammage string, list_price decimal(18,2), offer_price decimal(18,2), "
    "keyword string, profile string, source string, own_brand string, report_time timestamp_ntz"
)


def listing(name, size="100g", listed=50, offer=50, keyword="soap") -> tuple:
    return name, size, Decimal(listed), offer and Decimal(offer), keyword


def build_change_log(spark, previous, current, profile="marketplace", itemised=True):
    snapshot_dfs = [
        spark.createDataFrame(
            [(*row, profile, "shop", None, report_time) for row in rows], SCHEMA
        )
        for rows, report_time in [(previous, THEN), (current, NOW)]
    ]
    return change_log(*map(count_copies, snapshot_dfs), itemised=itemised)


def collect_change_tuples(changes_df) -> list[tuple]:
    return collect_tuples(
        repeat_rows(changes_df), "basepack", "attr_changed", "attr_previous", "attr_now"
    )


def test_detects_all_change_types(spark):
    multi_seller_listings = [listing("H"), listing("H", listed=60, offer=60)]
    previous = [*map(listing, "ABCDFG"), *multi_seller_listings]
    current = [
        listing("A"),
        listing("B", listed=55, offer=55),
        listing("C", offer=45),
        listing("D", size="90g"),
        listing("E"),
        listing("G", listed=60, offer=60, keyword="other"),
        *multi_seller_listings,
    ]
    assert collect_change_tuples(build_change_log(spark, previous, current)) == [
        ("B", "offer price", "50.00", "55.00"),
        ("B", "price", "50.00", "55.00"),
        ("C", "offer price", "50.00", "45.00"),
        ("D", DROPPED, "-", "-"),
        ("D", "grammage", "100g", "90g"),
        ("D", NEW, "-", "-"),
        ("E", NEW, "-", "-"),
        ("F", DROPPED, "-", "-"),
        ("H", "offer price", "50.00", "60.00"),
        ("H", "offer price", "60.00", "50.00"),
        ("H", "price", "50.00", "60.00"),
        ("H", "price", "60.00", "50.00"),
    ]


def test_grocer_duplicates_multiply_and_comparison_is_null_safe(spark):
    previous = [listing("A", size=None, offer=None)] * 2 + [
        listing("B", size=None, offer=None)
    ]
    current = [listing("A", size=None, offer=45)] * 3 + [
        listing("B", size=None, offer=None)
    ]
    new_offer = ("A", "offer price", None, "45.00")
    assert (
        collect_change_tuples(build_change_log(spark, previous, current, "grocer"))
        == [new_offer] * 6
    )
    assert collect_change_tuples(
        build_change_log(spark, previous, current, "darkstore")
    ) == [new_offer]


def test_empty_snapshot_yields_null_window_bound(spark):
    columns = ("attr_changed", "report_time_from", "report_time_to")
    assert collect_tuples(build_change_log(spark, [], [listing("A")]), *columns) == [
        (NEW, None, NOW)
    ]
    assert collect_tuples(build_change_log(spark, [listing("A")], []), *columns) == [
        (DROPPED, THEN, None)
    ]


def test_skewed_join_key_preserves_all_pairs(spark):
    row_count = 3 * ROWS_PER_SLICE
    current = [listing("A", listed=price) for price in range(row_count)] + [
        listing("B", listed=7)
    ]
    previous = [listing("A", listed=price) for price in range(20)] + [listing("B")]
    changes_df = build_change_log(spark, previous, current)
    change_counts = Counter(
        collect_tuples(changes_df, "basepack", "attr_changed", "copies")
    )
    assert change_counts == {
        ("A", "price", 1): 20 * row_count - 20,
        ("B", "price", 1): 1,
    }


@pytest.mark.parametrize("profile", ["grocer", "marketplace"])
def test_skew_handling_preserves_changes_and_counts(spark, monkeypatch, profile):
    rng = random.Random(0)
    options = [
        "AAAAAABC",
        ["1g", "2g", "3g", None],
        [5, 6, 7, 8],
        [4, 5, None],
        ["soap", "tea"],
    ]
    previous, current = (
        [listing(*map(rng.choice, options)) for _ in range(60)] for _ in "ab"
    )
    previous = [*previous, listing("A", "old")]
    current = [*current, listing("A", "new")]
    baseline_df = build_change_log(spark, previous, current, profile)

    monkeypatch.setattr(joins, "ROWS_PER_SLICE", 15)
    assert collect_tuples(
        build_change_log(spark, previous, current, profile)
    ) == collect_tuples(baseline_df)
    counts_df = build_change_log(spark, previous, current, profile, itemised=False)
    columns = counts_df.drop("copies").columns
    totals = [
        collect_tuples(df.groupBy(*columns).sum("copies"))
        for df in (counts_df, baseline_df)
    ]
    assert totals[0] == totals[1]


def test_large_copy_count_expands_exactly_across_partitions(spark):
    copies = 8 * COPIES_PER_CHUNK + 1
    counts_df = spark.createDataFrame(
        [("b", copies), ("a", 2)], "name string, copies bigint"
    )
    repeated = repeat_in_order(counts_df, ["name"]).withColumn(
        "task", F.spark_partition_id()
    )
    repeated = repeated.collect()
    assert [row.name for row in repeated] == ["a"] * 2 + ["b"] * copies
    assert len({row.task for row in repeated}) > 2


def test_search_stops_at_missing_page_or_page_without_new_titles(spark, tmp_path):
    page_titles = [
        ["soap A", "soap B"],
        ["soap B", "soap C", "x"],
        ["soap A", None],
        ["soap D"],
    ]
    pages = dict(enumerate(page_titles, 1))
    cards = [
        card(title, pg_no=pg_no) for pg_no, titles in pages.items() for title in titles
    ]
    cards += [card(f"tea {pg_no}", keyword="tea", pg_no=pg_no) for pg_no in (1, 3)]
    data_dir = write_tables(tmp_path / "in", marketplace_listings=cards)
    report_df = novelty_cutoff(spark, data_dir, f"{tmp_path}/out")
    assert collect_tuples(report_df, "keyword", "pg_no", "new_titles", "kept") == [
        ("soap", 1, 2, True),
        ("soap", 2, 1, True),
        ("soap", 3, 0, False),
        ("soap", 4, 1, False),
        ("tea", 1, 1, True),
        ("tea", 3, 1, False),
    ]
    stored_df = PublishedFolder(spark, f"{tmp_path}/out", "kept_cards").read("cards")
    assert sorted(row.sku for row in stored_df.collect()) == sorted(
        [*pages[1], *pages[2], "tea 1"]
    )
