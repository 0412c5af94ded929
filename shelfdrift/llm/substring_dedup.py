"""Exact substring deduplication using sharded suffix sorting.

A *window* is any ``min_bytes`` consecutive bytes of a text. Its *anchor* (minimizer) is the minimum
hash of the shorter k-grams inside it, so identical windows have the same anchor at any position.
Texts are split into overlapping *pieces*, one per run of windows with the same anchor. The corpus
is sharded by anchor, so all occurrences of a window end up in the same shard.

Before any text is shuffled, pieces whose anchor occurs only once are dropped. Identical pieces are
deduplicated by 128-bit digest into one *variant* and marked as repeated in full. If an anchor still
has an unresolved piece, its pieces are suffix-sorted (:mod:`shelfdrift.llm.induced_sort`), and
adjacent suffixes with a common prefix of ``min_bytes`` are the repeats. To avoid skew, a hot anchor
with many variants, such as at the boundary of a common passage, is first split again using longer
k-grams. In the limit an anchor covers the whole window and has one variant, so no shard is hot.
"""

from collections.abc import Callable, Iterator
from contextlib import closing
from functools import partial, reduce
from urllib.parse import unquote, urlsplit

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from shelfdrift.llm import batches
from shelfdrift.llm.induced_sort import iter_sorted_suffixes
from shelfdrift.llm.rows import (
    ROW_KEY,
    ROW_KEY_SCHEMA,
    select_keyed_texts,
    prefilter_by_id,
    unpack_rows,
    join_findings,
)
from shelfdrift.llm.spill import SpillContext, SpillQueues
from shelfdrift.operators.joins import hint_shuffle_join
from shelfdrift.operators.rows import across_tasks
from shelfdrift.sources.workspace import materialize, shared_folder, materialize_step

MAX_VARIANTS = 512
_REDUCTION_FACTOR = 16
_CHUNK_BYTES = 64 * 1024
_HASH_BASE = 0x9E3779B97F4A7C15
_SEPARATOR = 1
_CODE_BYTES = 4
_RANGE_COLUMNS = [*ROW_KEY, "start", "stop"]
_RANGE_SCHEMA = f"{ROW_KEY_SCHEMA}, start long, stop long"
_SPANS_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))
_REMAINDER_TYPE = pa.struct([("kept", pa.binary()), ("spans", _SPANS_TYPE)])

# Takes a shard's pieces and the window size; returns the ranges of the repeated windows.
_SearchFn = Callable[[Iterator[pa.RecordBatch], int], Iterator[pa.RecordBatch]]


def remove_repeats(
    documents: DataFrame,
    min_bytes: int = 400,
    shard_bytes: int = 1 << 20,
    spill_dir: str | None = None,
    report_words: int | None = None,
) -> DataFrame:
    """Add ``spans``, the byte ranges of repeated substrings, and ``kept``, the remaining bytes.

    A substring of ``min_bytes`` UTF-8 bytes is repeated if it also starts at any other position,
    even within the same text or overlapping itself. All occurrences are removed. Spans are maximal,
    with a ``start`` and an exclusive ``stop``. ``kept`` is binary because a span may end inside a
    multi-byte character.

    A passage of many short words may be shorter than ``min_bytes``. Set ``report_words`` to report
    such passages without removing them: ``n_repeated_words`` counts the words covered by a repeated
    n-gram of that length, ignoring ASCII case and differences in whitespace.

    Suffix sorting spills to ``spill_dir``, which every executor must be able to open as a local
    path. It defaults to the shared folder if that is on a mounted file system. If neither is
    available, each shard is sorted in memory, using about 40 times ``shard_bytes``.

    Null text is treated as empty. All rows count, including duplicates and rows with a null id.
    Other columns pass through unless they share a name with an output column, and empty input
    produces empty output. Texts of any length are processed in chunks, using a few times their
    size in memory.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be at least 1")
    scratch = SpillContext(spill_dir or _get_local_shared_dir(documents.sparkSession))
    fragments = select_keyed_texts(documents).select(
        *ROW_KEY,
        F.lit(0).cast("long").alias("origin"),
        F.col("text").cast("binary").alias("bytes"),
    )
    suffix_search = partial(_find_repeats_in_shard, scratch=scratch)
    findings = _collect_repeated_ranges(
        fragments, min_bytes, shard_bytes, suffix_search
    )
    extra_columns = {}
    if report_words:
        count_words = partial(
            _find_repeated_words, fragments, report_words, shard_bytes
        )
        findings = findings.join(
            hint_shuffle_join(materialize_step(documents.sparkSession, count_words)),
            ROW_KEY,
            "full",
        )
        extra_columns["n_repeated_words"] = F.coalesce("words", F.lit(0))

    text_bytes = F.coalesce(F.col("row.text").cast("string"), F.lit("")).cast("binary")
    remove_ranges_udf = F.arrow_udf(_remove_ranges, from_arrow_type(_REMAINDER_TYPE))
    remainder = remove_ranges_udf(
        F.when(F.col("ranges").isNotNull(), text_bytes), "ranges"
    )
    return unpack_rows(
        join_findings(documents, findings).withColumn("rest", remainder),
        spans=F.col("rest.spans"),
        kept=F.coalesce("rest.kept", text_bytes),
        **extra_columns,
    )


def _get_local_shared_dir(spark: SparkSession) -> str | None:
    shared_folder(spark)
    checkpoint_uri = urlsplit(spark.sparkContext.getCheckpointDir())
    return unquote(checkpoint_uri.path) if checkpoint_uri.scheme == "file" else None


def _collect_repeated_ranges(
    fragments: DataFrame, min_bytes: int, shard_bytes: int, search: _SearchFn
) -> DataFrame:
    """Return the sorted ``ranges`` of repeated bytes for each text that contains repeats."""

    def aggregate_ranges() -> DataFrame:
        range_dfs = _find_repeated_ranges(
            fragments, min_bytes, 2 * min_bytes // 3, shard_bytes, search
        )
        by_text = reduce(DataFrame.union, range_dfs).groupBy(*ROW_KEY)
        return by_text.agg(
            F.sort_array(F.collect_set(F.array("start", "stop"))).alias("ranges")
        )

    return materialize_step(fragments.sparkSession, aggregate_ranges)


def _find_repeated_words(
    texts: DataFrame, min_words: int, shard_bytes: int
) -> DataFrame:
    """Count the ``words`` in repeated n-grams by running the same search over word hash codes."""
    # Materialize so the codes are computed once and no task needs a second Python worker for them.
    encoded_df = materialize(
        texts.withColumn("bytes", F.arrow_udf(_encode_words, "binary")("bytes"))
    )
    findings = _collect_repeated_ranges(
        encoded_df, _CODE_BYTES * min_words, shard_bytes, _find_repeated_code_runs
    )
    word_count_sql = f"""aggregate(
        transform(ranges, r -> array((r[0] + {_CODE_BYTES - 1}) div {_CODE_BYTES},
                                     r[1] div {_CODE_BYTES})),
        named_struct('words', 0L, 'done', 0L),
        (seen, r) -> named_struct(
            'words', seen.words + greatest(r[1] - greatest(r[0], seen.done), 0),
            'done', greatest(r[1], seen.done)))"""
    return findings.select(*ROW_KEY, F.expr(word_count_sql)["words"].alias("words"))


def _encode_words(texts: pa.Array) -> pa.Array:
    """Encode each word with seven hash bits per byte; the high bit marks the start of a code."""
    # Arrow corrupts a slice that is cast from binary to large_string, so use a view instead.
    encoded = []
    texts = texts.view(pa.string() if texts.type == pa.binary() else pa.large_string())
    for text_slice in batches.iter_slices(texts, 4 * batches.SLICE_BYTES):
        words, offsets = batches.tokenize_words(texts[text_slice])
        dict_array = words.dictionary_encode()
        codes = (
            batches.hash_strings(dict_array.dictionary) & 0x7F7F7F7F | 0x80
        ).astype("<u4")
        buffers = pa.py_buffer(offsets * _CODE_BYTES), pa.py_buffer(
            codes[dict_array.indices.to_numpy()]
        )
        encoded.append(
            pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, [None, *buffers])
        )
    return pa.concat_arrays(encoded).cast(pa.binary())


def _find_repeated_code_runs(
    shard: Iterator[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    """Find repeats by sorting prefixes directly, since only code-aligned suffixes are needed."""
    pieces = pa.concat_batches(list(shard))
    data, offsets = batches.to_byte_buffer(pieces["bytes"])
    positions = np.flatnonzero(data >= 0x80)
    positions = positions[
        positions + size <= offsets[np.searchsorted(offsets, positions, "right")]
    ]
    prefixes = sliding_window_view(data, size)[positions].view(f"S{size}").ravel()
    _, inverse, counts = np.unique(prefixes, return_inverse=True, return_counts=True)
    positions = positions[counts[inverse] > 1]
    piece_idx = np.searchsorted(offsets, positions, "right") - 1
    run_starts = batches.run_starts(
        piece_idx, positions - _CODE_BYTES * np.arange(len(positions))
    )
    metadata = pieces.drop_columns(["bytes"]).take(piece_idx[run_starts])
    start = (
        positions[run_starts]
        - offsets[piece_idx[run_starts]]
        + metadata["origin"].to_numpy()
    )
    stop = start + _CODE_BYTES * (np.diff(run_starts, append=len(positions)) - 1) + size
    yield pa.record_batch(
        [*metadata.select(ROW_KEY).columns, start, stop], _RANGE_COLUMNS
    )


def _find_repeated_ranges(
    fragments: DataFrame,
    min_bytes: int,
    kgrams_per_window: int,
    shard_bytes: int,
    search: _SearchFn,
) -> Iterator[DataFrame]:
    """Yield DataFrames of ranges that together cover exactly the fragments' repeated windows.

    A fragment holds the ``bytes`` of a text starting at offset ``origin``. ``kgrams_per_window`` is
    the number of positions in a window at which its anchor can start.
    """
    pieces = materialize(_pieces(fragments, min_bytes, max(kgrams_per_window, 1)))
    repeated_anchors = (
        pieces.groupBy("anchor")
        .agg(F.sum("copies").alias("copies"))
        .where("copies > 1")
    )
    pieces = materialize(
        pieces.join(
            hint_shuffle_join(materialize(repeated_anchors)), "anchor", "left_semi"
        )
    )

    # Any occurrence can represent a variant; ``first`` takes all its columns from the same row.
    first_aggs = (
        F.first(name).alias(name) for name in [*ROW_KEY, "origin", "start", "length"]
    )
    variants = pieces.groupBy("anchor", "digest").agg(
        F.sum("copies").alias("copies"), *first_aggs
    )
    variants = materialize(variants)
    duplicate_digests = variants.where("copies > 1").select("digest")
    yield pieces.join(
        hint_shuffle_join(duplicate_digests), "digest", "left_semi"
    ).select(_RANGE_COLUMNS)

    is_hot = (F.count("*") > MAX_VARIANTS) & F.lit(kgrams_per_window > 1)
    anchors = variants.groupBy("anchor").agg(
        F.min("copies").alias("least"), is_hot.alias("hot")
    )
    unresolved_df = materialize(
        variants.join(
            hint_shuffle_join(materialize(anchors.where("least = 1"))), "anchor"
        )
    )
    bytes_by_hot_flag = dict(unresolved_df.groupBy("hot").sum("length").collect())
    if not bytes_by_hot_flag:
        return
    variant_fragments = materialize(_fetch_variant_fragments(unresolved_df, fragments))
    if False in bytes_by_hot_flag:
        parallelism = fragments.sparkSession.sparkContext.defaultParallelism
        shards = max(parallelism, bytes_by_hot_flag[False] // shard_bytes + 1)
        yield _sorted_repeats(
            variant_fragments.where("NOT hot"), shards, min_bytes, search
        )
    if True in bytes_by_hot_flag:
        hot_df = variant_fragments.where("hot").select(fragments.columns)
        yield from _find_repeated_ranges(
            hot_df,
            min_bytes,
            kgrams_per_window // _REDUCTION_FACTOR,
            shard_bytes,
            search,
        )


def _pieces(fragments: DataFrame, min_bytes: int, kgrams_per_window: int) -> DataFrame:
    """Split fragments into pieces and return each piece's position, anchor and digest.

    Consecutive identical pieces are collapsed into one row and counted in ``copies``.
    """

    def chunk_partition(
        partition: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunker = _WinnowingChunker(min_bytes, kgrams_per_window)
        for batch in batches.split_batches(partition, "bytes"):
            data, offsets = batches.to_byte_buffer(batch["bytes"])
            text_idx, starts, stops, anchors = chunker.pieces(data, offsets)
            view, bounds = memoryview(data), zip(starts.tolist(), stops.tolist())
            digests = np.array(
                [xxhash.xxh3_128_digest(view[a:b]) for a, b in bounds], object
            )
            run_starts = batches.run_starts(text_idx, digests)
            copies = np.diff(run_starts, append=len(digests))
            metadata = batch.drop_columns(["bytes"]).take(text_idx[run_starts])
            shift = metadata["origin"].to_numpy() - offsets[text_idx[run_starts]]
            yield pa.record_batch(
                dict(zip(metadata.column_names, metadata.columns))
                | {
                    "start": starts[run_starts] + shift,
                    "stop": stops[run_starts + copies - 1] + shift,
                    "length": stops[run_starts] - starts[run_starts],
                    "copies": copies,
                    "anchor": anchors[run_starts],
                    "digest": pa.array(digests[run_starts], pa.binary()),
                }
            )

    piece_schema = (
        "origin long, start long, stop long, length long, copies long, anchor long"
    )
    return fragments.mapInArrow(
        chunk_partition, f"{ROW_KEY_SCHEMA}, {piece_schema}, digest binary"
    )


class _WinnowingChunker:
    """Winnowing (Schleimer et al., 2003) with a polynomial rolling hash modulo 2**64.

    Hash collisions only group more pieces under one anchor and do not affect correctness.
    """

    def __init__(self, min_bytes: int, kgrams_per_window: int) -> None:
        self.min_bytes = min_bytes
        self.reach = kgrams_per_window
        size = _CHUNK_BYTES + min_bytes
        self.powers = np.full(size, _HASH_BASE, np.uint64).cumprod()
        self.inverses = (
            np.full(size, pow(_HASH_BASE, -1, 2**64), np.uint64).cumprod()
            * self.powers[0]
        )
        self.places = np.arange(size, dtype=np.uint64)
        self.place_mask = np.uint64((1 << size.bit_length()) - 1)

    def pieces(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the text index, start, stop and anchor of each piece of the concatenated texts."""
        n_windows = len(data) - self.min_bytes + 1
        runs = [self._runs(data, start) for start in range(0, n_windows, _CHUNK_BYTES)]
        run_starts, anchor_positions, anchors = np.hstack(
            [np.zeros((3, 0), np.int64), *runs]
        )
        distinct_idx = batches.run_starts(anchor_positions)
        run_starts = run_starts[distinct_idx]
        anchors = anchors[distinct_idx]
        bounds = np.concatenate([run_starts, offsets, offsets - self.min_bytes + 1])
        bounds = np.unique(bounds.clip(0, max(n_windows, 0)))
        text_idx = np.searchsorted(offsets, bounds[:-1], "right") - 1
        within_text = bounds[:-1] + self.min_bytes <= offsets[text_idx + 1]
        starts = bounds[:-1][within_text]
        stops = bounds[1:][within_text] + self.min_bytes - 1
        return (
            text_idx[within_text],
            starts,
            stops,
            anchors[np.searchsorted(run_starts, starts, "right") - 1],
        )

    def _runs(self, data: np.ndarray, start: int) -> np.ndarray:
        """Return the start, anchor position and anchor of each run in one chunk of windows."""
        chunk = data[start : start + _CHUNK_BYTES + self.min_bytes - 1]
        k = self.min_bytes - self.reach + 1
        prefix_sums = np.zeros(len(chunk) + 1, np.uint64)
        np.cumsum(chunk * self.powers[: len(chunk)], out=prefix_sums[1:])
        hashes = (prefix_sums[k:] - prefix_sums[:-k]) * self.inverses[
            : len(prefix_sums) - k
        ]
        rolling_min = hashes & ~self.place_mask | self.places[: len(hashes)]
        width = 1
        while step := min(width, self.reach - width):
            rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
            width = width + step
        run_starts = batches.run_starts(rolling_min)
        anchor_positions = (rolling_min[run_starts] & self.place_mask).astype(np.int64)
        return np.stack(
            [
                start + run_starts,
                start + anchor_positions,
                hashes[anchor_positions].view(np.int64),
            ]
        )


def _fetch_variant_fragments(variants: DataFrame, fragments: DataFrame) -> DataFrame:
    """Extract each variant's bytes as a new fragment, with its ``anchor`` and ``hot`` flag."""
    fragment_key = [*ROW_KEY, "origin"]
    requested_pieces = F.collect_list(
        F.struct("start", "length", "anchor", "hot")
    ).alias("wanted")
    requests = materialize(variants.groupBy(*fragment_key).agg(requested_pieces))
    sources = prefilter_by_id(fragments, requests).dropDuplicates(fragment_key)
    pieces = F.transform(
        "wanted",
        lambda piece: F.struct(
            piece["start"].alias("origin"),
            piece["anchor"].alias("anchor"),
            piece["hot"].alias("hot"),
            F.substr(
                "bytes", piece["start"] - F.col("origin") + 1, piece["length"]
            ).alias("bytes"),
        ),
    )
    return sources.join(hint_shuffle_join(requests), fragment_key).select(
        *ROW_KEY, F.inline(pieces)
    )


def _sorted_repeats(
    pieces: DataFrame, shards: int, min_bytes: int, search: _SearchFn
) -> DataFrame:
    def search_partition(
        partition: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for shard in batches.iter_groups(partition, "shard"):
            yield from search(batches.split_batches(shard, "bytes"), min_bytes)

    shard = F.pmod(F.xxhash64("anchor"), F.lit(shards)).alias("shard")
    sharded_df = across_tasks(
        pieces.select(shard, *ROW_KEY, "origin", "bytes"), "shard"
    )
    return sharded_df.sortWithinPartitions("shard").mapInArrow(
        search_partition, _RANGE_SCHEMA
    )


def _find_repeats_in_shard(
    shard: Iterator[pa.RecordBatch], min_bytes: int, scratch: SpillContext
) -> Iterator[pa.RecordBatch]:
    """Concatenate the pieces with separators, suffix-sort them and yield the repeated ranges."""
    symbol_queue, metadata_queue = range(2)
    with closing(SpillQueues(scratch, 2)) as queues:
        size = 0
        for batch in shard:
            data, offsets = batches.to_byte_buffer(batch["bytes"])
            symbols = np.insert(
                data + np.uint16(_SEPARATOR + 1), offsets[1:], _SEPARATOR
            )
            bounds = size + offsets + np.arange(len(offsets))
            metadata = [batch[name].to_numpy() for name in [*ROW_KEY, "origin"]]
            queues.append(symbol_queue, symbols)
            queues.append(
                metadata_queue, np.stack([*metadata, bounds[:-1], bounds[1:] - 1])
            )
            size += len(symbols)

        text, write_offset = scratch.array(size + 1, np.uint16), 0
        for symbols in queues.drain(symbol_queue):
            text[write_offset : write_offset + len(symbols)] = symbols
            write_offset += len(symbols)

        is_repeated, prev_suffix = scratch.array(size, bool), 0
        for suffixes, _, lcp in iter_sorted_suffixes(
            text, _SEPARATOR + 257, min_bytes, scratch
        ):
            match_idx = np.flatnonzero(lcp == min_bytes)
            is_repeated[suffixes[match_idx]] = is_repeated[
                np.append(prev_suffix, suffixes)[match_idx]
            ] = True
            prev_suffix = suffixes[-1]

        for ids, versions, origins, starts, stops in queues.drain(metadata_queue):
            positions = starts[0] + np.flatnonzero(is_repeated[starts[0] : stops[-1]])
            positions = positions[
                positions + min_bytes
                <= stops[np.searchsorted(starts, positions, "right") - 1]
            ]
            run_starts = batches.run_starts(positions - np.arange(len(positions)))
            piece_idx = np.searchsorted(starts, positions[run_starts], "right") - 1
            start = positions[run_starts] - starts[piece_idx] + origins[piece_idx]
            stop = start + np.diff(run_starts, append=len(positions)) + min_bytes - 1
            yield pa.record_batch(
                [ids[piece_idx], versions[piece_idx].astype("i4"), start, stop],
                _RANGE_COLUMNS,
            )


def _remove_ranges(texts: pa.Array, ranges: pa.Array) -> pa.Array:
    """Merge each text's sorted ranges into spans and concatenate the bytes outside them."""

    def remove_from_text(
        text: bytes | None, sorted_ranges: list[list[int]] | None
    ) -> tuple:
        spans, segments, cursor = [], [], 0
        for start, stop in sorted_ranges or []:
            if spans and start <= cursor:
                start = spans.pop()[0]
            else:
                segments.append(text[cursor:start])
            cursor = max(cursor, stop)
            spans.append((start, cursor))
        return b"".join([*segments, text[cursor:]]) if spans else None, spans

    return pa.concat_arrays(
        pa.array(
            map(
                remove_from_text,
                texts[text_slice].to_pylist(),
                ranges[text_slice].to_pylist(),
            ),
            _REMAINDER_TYPE,
        )
        for text_slice in batches.iter_slices(texts)
    )
