"""Tests that the change log backfill keeps its large intermediate results compressed."""

from unittest import mock

from pyspark.sql.classic.dataframe import DataFrame as ClassicFrame

from shelfdrift.plans.history import change_log_backfill
from tests.support.compare import collect_tuples
from tests.support.tables import MONDAY, card, write_tables


def test_backfill_does_not_checkpoint_row_level_listings_or_changes(
    spark, tmp_path, out
):
    cards = [
        card(day=MONDAY.replace(day=day), current_price=f"Tk {day}")
        for day in (1, 8, 15)
    ]
    data_dir = write_tables(tmp_path / "data", darkstore_listings=cards)
    session = spark.newSession()
    spy = mock.create_autospec(
        ClassicFrame.checkpoint, side_effect=ClassicFrame.checkpoint
    )
    with mock.patch.object(ClassicFrame, "checkpoint", spy):
        changes_df = change_log_backfill(session, data_dir, out)
    checkpointed_dfs = [
        call.args[0]
        for call in spy.call_args_list
        if call.args[0].sparkSession is session
    ]
    assert checkpointed_dfs and not any(
        "basepack" in df.columns for df in checkpointed_dfs
    )
    price_changes = [("1.00", "8.00"), ("8.00", "15.00")]
    expected = [
        (change_type, *prices)
        for change_type in ("offer price", "price")
        for prices in price_changes
    ]
    assert (
        collect_tuples(changes_df, "attr_changed", "attr_previous", "attr_now")
        == expected
    )
