"""The shelf table: the latest state of every listing, maintained by upserting snapshots."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfdrift.operators.joins import null_safe_join

SHELF_KEY = ["source", "keyword", "basepack", "grammage"]
_STATE_COLUMNS = ["list_price", "offer_price", "report_time"]
_SHELF_COLUMNS = [*SHELF_KEY, *_STATE_COLUMNS, "first_seen", "last_seen"]


def upsert_shelf(shelf: DataFrame | None, snapshots: DataFrame) -> DataFrame:
    """Upsert snapshots, keeping each listing's latest record and breaking ties by lowest price.

    The merge is idempotent and order-independent, so weeks may arrive out of order or twice.
    """
    snapshot_date = F.col("snapshot_date")
    df = snapshots.withColumns(
        {"first_seen": snapshot_date, "last_seen": snapshot_date}
    ).select(*_SHELF_COLUMNS)
    if shelf is not None:
        df = df.unionByName(shelf.select(*_SHELF_COLUMNS))
    # Negate the prices so that max_by picks the lowest, while nulls still rank last.
    precedence = F.struct(
        "last_seen", "report_time", -F.col("list_price"), -F.col("offer_price")
    )
    return (
        df.groupBy(*SHELF_KEY)
        .agg(
            F.max_by(F.struct(*_STATE_COLUMNS), precedence).alias("state"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
        .select(*SHELF_KEY, "state.*", "first_seen", "last_seen")
    )


def with_listed_flag(shelf: DataFrame) -> DataFrame:
    """Add a ``listed`` flag that is true if the listing appeared in its shop's latest run."""
    latest_runs = shelf.groupBy("source").agg(F.max("last_seen").alias("latest_run"))
    is_listed = (F.col("last_seen") == F.col("latest_run")).alias("listed")
    return null_safe_join(shelf, latest_runs, ["source"]).select(
        *_SHELF_COLUMNS, is_listed
    )
