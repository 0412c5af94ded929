"""Deduplicate streaming DataFrames by key."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def deduplicate_within_batches(df: DataFrame, key_columns: list[str]) -> DataFrame:
    """Keep one row per key in each Arrow batch, without a shuffle.

    Streaming deduplication has no map-side step of its own and would send all duplicates of a hot
    key to one task.
    """

    def keep_first_per_key(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed_keys = pa.table(batch.select(key_columns)).append_column(
                "row", [np.arange(len(batch))]
            )
            first_indices = indexed_keys.group_by(
                key_columns, use_threads=False
            ).aggregate([("row", "min")])
            yield batch.take(first_indices["row_min"].combine_chunks())

    return df.mapInArrow(keep_first_per_key, df.schema)


def deduplicate_stream(df: DataFrame, key_columns: list[str]) -> DataFrame:
    """Keep one row per key over the lifetime of the stream. State never expires."""
    return deduplicate_within_batches(df, key_columns).dropDuplicates(key_columns)
