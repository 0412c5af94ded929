"""Sessionize streaming scrape activity per shop.

Time is divided into slots the length of the session gap, so a slot never spans two sessions.
Sessionization then runs over a shop's slots, whose count is bounded by the time range, rather than
its cards. A micro-batch rewrites only the affected sessions, and a late card can merge two sessions.
"""

from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfdrift.functions.dates import to_microseconds
from shelfdrift.operators.joins import broadcast_if_small
from shelfdrift.sources.keyed import ROWS_TABLE, KeyedFolder
from shelfdrift.sources.workspace import checkpoint
from shelfdrift.streaming.repeats import deduplicate_stream
from shelfdrift.streaming.runtime import (
    BUCKET_COLUMN,
    bucket_filter,
    read_upserted,
    shop_bucket,
    start_upsert_sink,
)

SESSION_GAP = timedelta(minutes=10)

# A session is keyed by its first slot; a page fetch is keyed by the slot it falls in.
_SLOT_KEY = [BUCKET_COLUMN, "source", "slot"]
_FETCHES_TABLE = "fetches"
_SCHEMA = (
    "source string, started timestamp_ntz, ended timestamp_ntz, pages bigint, cards bigint, "
    "elapsed_minutes double"
)


def start_sessions_stream(
    listings: DataFrame,
    output_dir: str,
    trigger_interval: str | None = None,
    gap: timedelta = SESSION_GAP,
) -> StreamingQuery:
    """Start a stream that upserts each shop's sessions, split on inactivity longer than ``gap``."""
    card_key = ["capture_id", "pos_in_pg"]
    cards = deduplicate_stream(
        listings.select(*card_key, "source", "report_time", shop_bucket()), card_key
    )
    update_fn = partial(_recompute_sessions, gap=gap // timedelta(microseconds=1))
    return start_upsert_sink(cards, output_dir, _SLOT_KEY, update_fn, trigger_interval)


def read_sessions(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read all sessions written so far, including those that are still open."""
    return read_upserted(spark, output_dir, _SLOT_KEY, _SCHEMA).drop("slot")


def _recompute_sessions(
    cards: DataFrame, table: KeyedFolder, gap: int
) -> tuple[DataFrame, dict]:
    event_time = F.col("report_time")
    slot_start = to_microseconds(event_time) - F.pmod(
        to_microseconds(event_time), F.lit(gap)
    )
    intervals = cards.withColumns(
        {
            "slot": slot_start,
            "started": event_time,
            "ended": event_time,
            "cards": F.lit(1),
        }
    )
    batch_fetches = checkpoint(
        intervals.groupBy(*_SLOT_KEY, "capture_id").agg(*_session_aggregates())
    )
    fetches = batch_fetches.withColumn("is_new", F.lit(True))
    if table.live_versions():
        existing_fetches = table.read(_FETCHES_TABLE).filter(
            bucket_filter(batch_fetches)
        )
        fetches = fetches.unionByName(
            existing_fetches.withColumn("is_new", F.lit(False))
        )
    affected_slots = broadcast_if_small(_affected_session_slots(fetches, gap))
    affected_fetches = fetches.join(affected_slots, _SLOT_KEY)
    elapsed_micros = to_microseconds(F.col("ended")) - to_microseconds(F.col("started"))
    sessions = (
        affected_fetches.groupBy(BUCKET_COLUMN, "source", "session")
        .agg(
            F.min("slot").alias("slot"),
            *_session_aggregates(),
            F.count_distinct("capture_id").alias("pages"),
        )
        .select(*_SLOT_KEY, "started", "ended", "pages", "cards")
        .withColumn("elapsed_minutes", elapsed_micros / 60_000_000)
    )
    return affected_fetches, {
        ROWS_TABLE: sessions,
        _FETCHES_TABLE: affected_fetches.select(*batch_fetches.columns),
    }


def _affected_session_slots(fetches: DataFrame, gap: int) -> DataFrame:
    """Return the slots of the sessions that contain a new fetch, with their ``session`` numbers."""
    slot_window = Window.partitionBy("source").orderBy("slot")
    idle_micros = to_microseconds(F.col("started")) - to_microseconds(
        F.lag("ended").over(slot_window)
    )
    return (
        fetches.groupBy(*_SLOT_KEY)
        .agg(*_session_aggregates(), F.bool_or("is_new").alias("is_new"))
        .withColumn("starts_session", idle_micros > gap)
        .withColumn("session", F.count_if("starts_session").over(slot_window))
        .withColumn(
            "is_new", F.bool_or("is_new").over(Window.partitionBy("source", "session"))
        )
        .filter("is_new")
        .select(*_SLOT_KEY, "session")
    )


def _session_aggregates() -> list[Column]:
    return [
        F.min("started").alias("started"),
        F.max("ended").alias("ended"),
        F.sum("cards").alias("cards"),
    ]
