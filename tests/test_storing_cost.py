"""Tests that storing snapshots avoids redundant scans of the parsed cards."""

from datetime import timedelta

from pyspark.sql import functions as F

from shelfdrift.functions.dates import week_start
from shelfdrift.operators.snapshots import ValidatedCards, validate_cards
from shelfdrift.plans import inputs, outputs
from shelfdrift.sources import workspace
from tests.support.compare import collect_tuples
from tests.support.plans import read_file_contents, spoilt
from tests.support.tables import MONDAY, card, write_tables


def sort_two_weeks_of_cards(spark, folder, **options) -> ValidatedCards:
    days = MONDAY, MONDAY + timedelta(weeks=1)
    cards = [card(day=day, price=price) for day in days for price in ("৳ 5", "ask")]
    data_dir = write_tables(folder, grocer_listings=cards)
    listings = inputs.read_listings(spark, data_dir)
    return validate_cards(listings, inputs.read_brands(spark, data_dir), **options)


def test_storing_one_week_does_not_scan_other_partitions(
    spark, out, tmp_path, monkeypatch
):
    monkeypatch.setattr(workspace, "shared_folder", lambda _: str(tmp_path))
    all_cards = sort_two_weeks_of_cards(spark, tmp_path / "in", by_date=True)
    with spoilt(
        read_file_contents(
            tmp_path, f"table-*/*={MONDAY + timedelta(weeks=1)}/*.parquet"
        )
    ):
        week_cards = ValidatedCards(
            *(df.filter(week_start("snapshot_date") == MONDAY) for df in all_cards)
        )
        stored = outputs.store_snapshots(out, week_cards.runs, week_cards)
    assert collect_tuples(stored.read("rows"), "snapshot_date", "list_price") == [
        (MONDAY, 5)
    ]
    assert collect_tuples(stored.read("rejected"), "snapshot_date", "price") == [
        (MONDAY, "ask")
    ]


def test_rejected_cards_are_computed_once(spark, out, tmp_path):
    cards = sort_two_weeks_of_cards(spark, tmp_path / "in")
    row_counter = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            row_counter.add(len(batch))
            yield batch

    rejected_df = cards.rejected.mapInArrow(count_rows, cards.rejected.schema)
    stored = outputs.store_snapshots(
        out, cards.runs, cards._replace(rejected=rejected_df)
    )
    assert row_counter.value == stored.read("rejected").count() == 2
