"""Tests that joins to the word dictionaries do not shuffle titles, using synthetic brands."""

from shelfdrift.models.rival_brands import changes_by_rival, build_rival_dictionary
from tests.support.compare import collect_tuples
from tests.support.tables import MONDAY
from tests.support.work import collect_all_shuffles


def test_titles_are_not_shuffled_once_per_word(spark):
    session = spark.newSession()
    # Disable automatic broadcast joins to simulate tables whose size estimates exceed the threshold.
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    brands_df = session.sql("SELECT 'Lumo' AS brand, 1 AS priority")
    listings_df = session.range(200).selectExpr(
        "if(id < 50, 'Lumo', 'Zorik') || ' Fresh Lime Soap ' || id AS sku",
        "if(id < 50, 'Lumo', NULL) AS own_brand",
    )
    history_df = listings_df.selectExpr(
        *("'shop' AS source", "DATE '2024-01-01' AS snapshot_date", "sku AS basepack"),
        *("'price' AS attr_changed", "own_brand", "2L AS copies"),
    )

    def compute_totals():
        return changes_by_rival(
            history_df, build_rival_dictionary(listings_df, brands_df)
        )

    word_shuffles = [
        columns
        for columns, _ in collect_all_shuffles(compute_totals)
        if "word" in columns
    ]
    assert word_shuffles and not any(
        columns & {"sku", "basepack"} for columns in word_shuffles
    )
    assert collect_tuples(compute_totals()) == [(MONDAY, "Zorik", "price", 300, 1)]
