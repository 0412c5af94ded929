"""Incremental, reversible deduplication of lines repeated across many documents.

A :class:`LineIndex` consists of three tables: line-to-document references, an exact reference count
per line, and one cuckoo filter per shard containing the lines whose count has reached the
threshold. Inserting or deleting documents updates the counts, and lines that cross the threshold
are added to or removed from their filter. To clean documents, their distinct lines are probed
against the filters and the matches are verified against the exact counts, so a false positive never
causes a line to be removed.

Lines are compared by a 128-bit digest, after lowercasing A-Z and trimming ASCII whitespace. They
are aggregated before every shuffle, so a line found in most documents does not become a hot key.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from shelfdrift.llm.batches import (
    to_byte_buffer,
    iter_groups,
    iter_slices,
    split_batches,
)
from shelfdrift.llm.cuckoo import CuckooFilter
from shelfdrift.llm.rows import (
    ROW_KEY,
    ROW_KEY_SCHEMA,
    select_keyed_texts,
    unpack_rows,
    join_findings,
)
from shelfdrift.operators.joins import broadcast_if_small, hint_shuffle_join
from shelfdrift.sources.workspace import materialize

LINES_PER_SHARD = 1_000_000
MIN_SHARDS = 64

_TABLE_SCHEMAS = {
    "references": "line binary, doc_id long",
    "counts": "line binary, holders long, keeper long",
    "filters": "shard int, slots binary",
}
_SETTINGS_SCHEMA = "min_chars int, min_documents int, shards int"
_DROPPED_LINES_TYPE = pa.list_(
    pa.struct([("position", pa.int32()), ("line", pa.string())])
)
_CLEANED_TEXT_TYPE = pa.struct(
    [("text", pa.string()), ("n_lines", pa.int64()), ("dropped", _DROPPED_LINES_TYPE)]
)


@dataclass(frozen=True)
class LineIndex:
    """Index of the lines with at least ``min_chars`` code points in a changing set of documents.

    The index is immutable; :meth:`insert` and :meth:`delete` return a new one whose tables are
    materialized in the shared folder. A line is *frequent* while it appears in at least
    ``min_documents`` documents, and its ``keeper`` is the largest ``doc_id`` among them.
    """

    references: DataFrame
    counts: DataFrame
    filters: DataFrame
    min_chars: int
    min_documents: int
    shards: int

    @classmethod
    def empty(
        cls, spark: SparkSession, min_chars: int = 40, min_documents: int = 5
    ) -> "LineIndex":
        """Create an empty index."""
        if min_documents < 1:
            raise ValueError("min_documents must be at least 1")
        tables = [
            spark.createDataFrame([], schema).limit(0)
            for schema in _TABLE_SCHEMAS.values()
        ]
        return cls(*tables, min_chars, min_documents, MIN_SHARDS)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "LineIndex":
        """Load an index written by :meth:`save`."""
        tables = [
            spark.read.schema(_TABLE_SCHEMAS[name]).parquet(f"{folder}/{name}")
            for name in _TABLE_SCHEMAS
        ]
        return cls(
            *tables,
            *spark.read.schema(_SETTINGS_SCHEMA).parquet(f"{folder}/settings").first(),
        )

    def save(self, folder: str) -> None:
        """Write the index to a new folder. A partially written index cannot be loaded."""
        for name in _TABLE_SCHEMAS:
            getattr(self, name).write.parquet(f"{folder}/{name}")
        settings = [(self.min_chars, self.min_documents, self.shards)]
        spark = self.counts.sparkSession
        spark.createDataFrame(settings, _SETTINGS_SCHEMA).write.parquet(
            f"{folder}/settings"
        )

    def insert(self, documents: DataFrame) -> "LineIndex":
        """Upsert documents by ``doc_id``. Replaying a batch is idempotent.

        Rows with the same id count as one document, and rows with a null id are ignored.
        """
        base_index = self.delete(documents)
        lines = _extract_line_digests(documents, self.min_chars).where(
            F.col("doc_id").isNotNull()
        )
        new_refs = materialize(lines.select("line", "doc_id").distinct())
        counts = base_index.counts.withColumn("before", F.col("holders"))
        return base_index._recounted(
            base_index.references.unionByName(new_refs), counts, new_refs
        )

    def delete(self, documents: DataFrame) -> "LineIndex":
        """Delete documents by ``doc_id``, fully undoing their insertion. Unknown ids are ignored."""
        doc_ids = hint_shuffle_join(documents.select("doc_id"))
        deleted_refs = self.references.join(doc_ids, "doc_id", "left_semi")
        affected_lines = materialize(
            deleted_refs.select("line", F.lit(True).alias("touched")).distinct()
        )
        if affected_lines.isEmpty():
            return self
        references = materialize(self.references.join(doc_ids, "doc_id", "left_anti"))
        is_unaffected = F.col("touched").isNull()
        counts = self.counts.join(
            hint_shuffle_join(affected_lines), "line", "left"
        ).select(
            "line",
            F.when(is_unaffected, F.col("holders")).otherwise(0).alias("holders"),
            F.when(is_unaffected, F.col("keeper")).alias("keeper"),
            F.col("holders").alias("before"),
        )
        refs_to_recount = references.join(
            hint_shuffle_join(affected_lines), "line", "left_semi"
        )
        return self._recounted(references, counts, refs_to_recount)

    def clean(self, documents: DataFrame) -> DataFrame:
        """Remove each frequent line from all documents but its ``keeper``; see :func:`dedup_lines`."""
        lines = materialize(_extract_line_digests(documents, self.min_chars))
        frequent_lines = self.counts.where(F.col("holders") >= self.min_documents)
        confirmed_lines = frequent_lines.join(
            hint_shuffle_join(self._passing(lines)), "line", "left_semi"
        )
        lines_to_remove = (
            lines.join(
                broadcast_if_small(confirmed_lines.select("line", "keeper")), "line"
            )
            .where(~F.col("doc_id").eqNullSafe(F.col("keeper")))
            .groupBy(*ROW_KEY)
            .agg(F.collect_set("line").alias("unwanted"))
        )
        remove_lines_udf = F.arrow_udf(
            _remove_lines, from_arrow_type(_CLEANED_TEXT_TYPE)
        )
        text = F.col("row.text").cast("string")
        return unpack_rows(
            join_findings(documents, lines_to_remove).withColumn(
                "cleaned", remove_lines_udf(text, "unwanted")
            ),
            text=F.coalesce("cleaned.text", text),
            n_lines=F.col("cleaned.n_lines"),
            n_dropped=F.size("cleaned.dropped").cast("long"),
            dropped=F.col("cleaned.dropped"),
        )

    def _recounted(
        self, references: DataFrame, counts: DataFrame, uncounted_refs: DataFrame
    ) -> "LineIndex":
        """Add references to the counts and update the filters for lines that crossed the threshold."""
        increments = uncounted_refs.selectExpr(
            "line", "1L AS holders", "doc_id AS keeper", "0L AS before"
        )
        counts = materialize(
            counts.unionByName(increments)
            .groupBy("line")
            .agg(
                F.sum("holders").alias("holders"),
                F.max("keeper").alias("keeper"),
                F.sum("before").alias("before"),
            )
        )
        shards = max(self.shards, 1 << (counts.count() // LINES_PER_SHARD).bit_length())
        filters = self.filters if shards == self.shards else self.filters.limit(0)
        members = counts.select(
            _shard_id(shards),
            "line",
            (F.col("before") >= self.min_documents).alias("was_frequent"),
            (F.col("holders") >= self.min_documents).alias("is_frequent"),
        ).where("was_frequent OR is_frequent")
        cogrouped = members.groupBy("shard").cogroup(filters.groupBy("shard"))
        return replace(
            self,
            references=references,
            counts=counts.where("holders > 0").drop("before"),
            filters=materialize(
                cogrouped.applyInArrow(_update_filter, _TABLE_SCHEMAS["filters"])
            ),
            shards=shards,
        )

    def _passing(self, lines: DataFrame) -> DataFrame:
        """Return the distinct lines that match their shard's filter, which is sorted ahead of them."""
        probes = lines.select(_shard_id(self.shards), "line").distinct()
        return (
            probes.unionByName(self.filters, allowMissingColumns=True)
            .repartition("shard")
            .sortWithinPartitions("shard", F.col("slots").isNull())
            .mapInArrow(_probe_filters, "line binary")
        )


def dedup_lines(
    documents: DataFrame, min_chars: int = 40, min_documents: int = 5
) -> DataFrame:
    """Deduplicate long, frequent lines, keeping each only in the largest ``doc_id`` containing it.

    ``text`` contains the remaining lines. ``n_lines`` is the original line count, ``n_dropped`` is
    the number removed, and ``dropped`` stores the removed lines and their positions for
    :func:`restore_lines`.

    A null or empty text counts as one empty line and is unchanged; a text with all lines removed
    becomes empty. Rows with the same id count as one document but are cleaned individually. Rows
    with a null id are not counted and have all frequent lines removed. Other columns pass through
    unless their names collide with an output column, and empty input gives an empty result. Text
    size is not limited, but splitting a text into lines takes a few times its size in memory.
    """
    index = LineIndex.empty(documents.sparkSession, min_chars, min_documents)
    return index.insert(documents).clean(documents)


def restore_lines(cleaned: DataFrame) -> DataFrame:
    """Reinsert dropped lines, for example to rerun cleaning after documents were deleted."""
    all_dropped = F.col("n_dropped") == F.col("n_lines")
    lines = F.aggregate(
        "dropped",
        F.when(all_dropped, F.array())
        .otherwise(F.split("text", "\n"))
        .cast("array<string>"),
        lambda acc, dropped: F.array_insert(
            acc, dropped["position"] + 1, dropped["line"]
        ),
    )
    restored = cleaned.withColumn("text", F.array_join(lines, "\n"))
    return restored.drop("n_lines", "n_dropped", "dropped")


def _normalise_line(line: bytes) -> bytes:
    return line.strip().lower()


def _shard_id(shards: int) -> Column:
    return F.pmod(F.xxhash64("line"), F.lit(shards)).cast("int").alias("shard")


def _filter_keys(digests: pa.Array) -> np.ndarray:
    return to_byte_buffer(digests)[0].view("<u8")[::2]


def _extract_line_digests(documents: DataFrame, min_chars: int) -> DataFrame:
    """Return the digests of each row's distinct lines with at least ``min_chars`` code points."""

    def hash_lines(text: bytes) -> set[bytes]:
        lines = map(_normalise_line, text.split(b"\n"))
        long_lines = (
            line for line in lines if len(line.decode(errors="replace")) >= min_chars
        )
        return set(map(xxhash.xxh3_128_digest, long_lines))

    def explode_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text"):
            texts = batch["text"].cast(pa.binary()).to_pylist()
            digests = pa.array(
                [sorted(hash_lines(text)) for text in texts], pa.list_(pa.binary())
            )
            parent_rows = batch.drop_columns(["text"]).take(
                digests.value_parent_indices()
            )
            yield parent_rows.append_column("line", digests.flatten())

    return select_keyed_texts(documents).mapInArrow(
        explode_digests, f"{ROW_KEY_SCHEMA}, doc_id long, line binary"
    )


def _update_filter(members: pa.Table, stored: pa.Table) -> pa.Table:
    """Update a shard's filter incrementally, or build it from the exact counts if missing or full."""
    if not members.num_rows:
        return stored
    keys = _filter_keys(members["line"].combine_chunks())
    was_frequent = members["was_frequent"].to_numpy()
    is_frequent = members["is_frequent"].to_numpy()
    inserted = False
    if stored.num_rows:
        cuckoo = CuckooFilter.from_bytes(stored["slots"][0].as_py())
        cuckoo.delete(keys[was_frequent & ~is_frequent])
        inserted = cuckoo.insert(keys[is_frequent & ~was_frequent])
    if not inserted:
        cuckoo = CuckooFilter.of(keys[is_frequent])
    return pa.table({"shard": members["shard"][:1], "slots": [cuckoo.to_bytes()]})


def _probe_filters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for shard_batches in iter_groups(batches, "shard"):
        cuckoo = None
        for batch in shard_batches:
            if batch["slots"][0].is_valid:
                cuckoo = CuckooFilter.from_bytes(batch["slots"][0].as_py())
                batch = batch[1:]
            if cuckoo is not None:
                yield batch.select(["line"]).filter(
                    cuckoo.contains(_filter_keys(batch["line"]))
                )


def _remove_lines(texts: pa.Array, unwanted: pa.Array) -> pa.Array:
    """Remove lines by digest. An unchanged text is returned as null to avoid sending it back."""

    def clean_text(text: bytes, digests: list[bytes] | None) -> tuple:
        if not digests:
            return None, text.count(b"\n") + 1, []
        digests = set(digests)
        kept_lines = []
        dropped_lines = []
        for position, line in enumerate(text.split(b"\n")):
            if xxhash.xxh3_128_digest(_normalise_line(line)) in digests:
                dropped_lines.append((position, line.decode(errors="replace")))
            else:
                kept_lines.append(line)
        return (
            b"\n".join(kept_lines).decode(errors="replace"),
            len(kept_lines) + len(dropped_lines),
            dropped_lines,
        )

    texts = texts.cast(pa.binary()).fill_null(b"")
    return pa.concat_arrays(
        pa.array(
            map(clean_text, texts[chunk].to_pylist(), unwanted[chunk].to_pylist()),
            _CLEANED_TEXT_TYPE,
        )
        for chunk in iter_slices(texts)
    )
