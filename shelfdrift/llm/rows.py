"""Helpers for joining per-text findings back to their source rows.

Operators use only a row's key and text. The caller's columns are packed into one struct, so their
names cannot collide with intermediate columns. The key distinguishes rows even if ``doc_id`` is
null or is reused with a different text. Rows with the same id and text share a key, and therefore
their findings.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfdrift.operators.joins import MAX_BROADCAST_BYTES, hint_shuffle_join
from shelfdrift.sources.workspace import materialize

ROW_KEY = ["_id", "_version"]
ROW_KEY_SCHEMA = "_id long, _version int"
# Spark's hash table uses about 64 bytes per id.
MAX_BROADCAST_IDS = MAX_BROADCAST_BYTES // 64


def row_key() -> list[Column]:
    """Derive the :data:`ROW_KEY` columns from ``doc_id`` and ``text``."""
    text = F.col("text").cast("string")
    return [
        F.coalesce(F.col("doc_id").cast("long"), F.xxhash64(text)).alias("_id"),
        F.hash(text).alias("_version"),
    ]


def select_keyed_texts(documents: DataFrame) -> DataFrame:
    """Select the row key, ``doc_id`` and ``text``, replacing null text with an empty string."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return documents.select(
        *row_key(), F.col("doc_id").cast("long"), text.alias("text")
    )


def prefilter_by_id(rows: DataFrame, lookup_df: DataFrame) -> DataFrame:
    """Drop rows whose ``_id`` is not in the materialized ``lookup_df`` before a row key join.

    This only reduces shuffle volume. If there are too many ids to broadcast, all rows are returned.
    """
    if lookup_df.count() > MAX_BROADCAST_IDS:
        return rows
    return rows.join(F.broadcast(lookup_df.select("_id")), "_id", "left_semi")


def join_findings(documents: DataFrame, findings: DataFrame) -> DataFrame:
    """Pack each document into a ``row`` struct and left join its findings (at most one per key).

    If the ids in ``findings`` are few enough to broadcast, only matching documents are shuffled.
    """
    findings = materialize(findings)
    rows = documents.select(*row_key(), F.struct("*").alias("row"))
    if findings.count() > MAX_BROADCAST_IDS:
        return rows.join(hint_shuffle_join(findings), ROW_KEY, "left")
    ids = F.broadcast(findings.select("_id"))
    matched_df = rows.join(ids, "_id", "left_semi").join(
        hint_shuffle_join(findings), ROW_KEY, "left"
    )
    return matched_df.unionByName(
        rows.join(ids, "_id", "left_anti"), allowMissingColumns=True
    )


def unpack_rows(rows: DataFrame, **results: Column) -> DataFrame:
    """Flatten the ``row`` struct and add ``results``, overwriting columns of the same name."""
    row = F.col("row")
    for name, result in results.items():
        row = row.withField(name, result)
    return rows.select(row.alias("row")).select("row.*")


def join_side(rows: DataFrame, measured_bytes: int) -> DataFrame:
    """Hint a broadcast join if the lookup table is small enough, otherwise a shuffle join."""
    return (
        F.broadcast(rows)
        if measured_bytes <= MAX_BROADCAST_BYTES
        else hint_shuffle_join(rows)
    )
