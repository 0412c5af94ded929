"""Collocation mining with count transducers.

Each task sorts the n-grams of one text shard at a time, builds a weighted acyclic automaton from
them and splits it into lexicographic ranges. The automata of each range are shuffled to one task,
where their union sums the weights. Every subphrase of a frequent phrase is also frequent, so rare
phrases are then pruned, and the counts of a candidate's subphrases are looked up by composition
with the pruned automaton. Every path starts with a language tag, so the weight of the tag's arc is
that language's total word count.

A range boundary may fall among phrases that share a language, first word or first two words, so
even a heavily skewed prefix is spread across many tasks.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfdrift.llm.batches import (
    iter_groups,
    hash_strings,
    mix64,
    split_batches,
    tokenize_words,
)
from shelfdrift.llm.count_automata import (
    PACKED_SCHEMA,
    CountAutomaton,
    encode_paths,
    sort_keys,
    build_symbol_table,
    pad_paths,
)
from shelfdrift.operators.joins import broadcast_if_small, hint_shuffle_join
from shelfdrift.operators.rows import across_tasks
from shelfdrift.sources.workspace import materialize

UNDETERMINED = "und"
# Phrases never span these delimiters.
PHRASE_BOUNDARY_PATTERN = r"[.,;:!?\x0A-\x0D]"
SCORE_SCALE = 1_000_000

# These limits bound per-task memory and do not affect the result.
SHARD_WORDS = 250_000
RANGE_BYTES = 2 * 1024 * 1024
LOOKUPS_PER_TASK = 200_000
MAX_BOUNDS = 8192

_BYTES_PER_WORD = 6
_EXCERPT_CHARS = 80
_EXCERPTS_PER_BOUND = 32
_RANKING_TIERS = (4096, 64, 4, 1)


@dataclass(frozen=True)
class PrefixRanges:
    """Lexicographic range partitioner for phrases; each of the ``bounds`` starts a range.

    There are at most ``MAX_BOUNDS`` bounds of up to 80 characters. If a corpus needs more ranges,
    each one is further split into ``parts`` buckets by a hash of the phrase.
    """

    bounds: pa.ListArray
    parts: int

    @classmethod
    def balanced_for(cls, texts_df: DataFrame, max_words: int) -> "PrefixRanges":
        """Sample excerpts to choose ranges that each cover about ``RANGE_BYTES`` of text."""
        total_bytes = texts_df.agg(F.sum(F.octet_length("text"))).first()[0] or 1
        num_buckets = math.ceil(total_bytes / RANGE_BYTES / MAX_BOUNDS)
        num_ranges = math.ceil(total_bytes / RANGE_BYTES / num_buckets)
        sample_size, sample = _EXCERPTS_PER_BOUND * (num_ranges - 1), []
        if sample_size:
            sample = _sample_excerpts(texts_df, sample_size / total_bytes).collect()
        phrases = sorted(tuple(row[0].split()[: 1 + max_words]) for row in sample)
        bounds = sorted(
            set(phrases[_EXCERPTS_PER_BOUND::_EXCERPTS_PER_BOUND][:MAX_BOUNDS])
        )
        return cls(pa.array(bounds, pa.list_(pa.string())), num_buckets)

    def of(self, words: pa.Array, paths: np.ndarray) -> np.ndarray:
        """Return the range id of each path, whose labels refer to the sorted ``words``."""
        vocab, bound_words = (
            w.to_numpy(zero_copy_only=False) for w in (words, self.bounds.flatten())
        )
        # Double the labels so that an out-of-vocabulary word sorts between its two neighbors.
        bound_labels = (
            np.searchsorted(vocab, bound_words)
            + np.searchsorted(vocab, bound_words, "right")
            + 1
        )
        path_arrays = encode_paths(self.bounds, bound_labels), 2 * paths
        width = max(array.shape[1] for array in path_arrays)
        range_ids = np.searchsorted(
            *(sort_keys(pad_paths(array, width)) for array in path_arrays), "right"
        )
        if self.parts == 1:
            return range_ids
        hashes = np.uint64(0)
        word_hashes = np.append(np.uint64(0), hash_strings(words))
        for labels in paths.T:
            hashes = np.where(labels, mix64(hashes ^ word_hashes[labels]), hashes)
        return range_ids * self.parts + (hashes % self.parts).astype(np.int64)


@dataclass(frozen=True)
class PhraseCounts:
    """The count transducer of a corpus, stored as a DataFrame with one automaton per range."""

    automata: DataFrame
    ranges: PrefixRanges

    def phrases(self) -> DataFrame:
        """Return the ``count`` per ``lang`` and ``phrase``; the empty phrase counts all words."""

        def decode_phrases(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for range_batches in iter_groups(batches, "prefix_range"):
                automaton = CountAutomaton.union(pa.Table.from_batches(range_batches))
                yield pa.record_batch(
                    {"path": automaton.phrases(), "count": automaton.weights}
                )

        paths_df = self.automata.mapInArrow(
            decode_phrases, "path string, count long"
        ).filter("count > 0")
        tag, phrase = (F.get(F.split("path", " ", 2), index) for index in range(2))
        lang = F.unhex(F.substr(tag, F.lit(2))).cast("string")
        return paths_df.select(
            lang.alias("lang"), F.concat_ws("", phrase).alias("phrase"), "count"
        )

    def look_up(self, rows: DataFrame, phrase_col: str) -> DataFrame:
        """Add the ``count`` of each row's phrase in its ``lang``, or 0 if it was pruned as rare.

        Hot ranges are salted: the automaton is replicated to several tasks that split its lookups.
        """
        ranges = self.ranges

        @F.arrow_udf("long")
        def get_range_id(phrases: pa.Array) -> pa.Array:
            word_lists = pc.split_pattern(phrases, " ")
            words, labels = build_symbol_table(word_lists.flatten())
            return pa.array(ranges.of(words, encode_paths(word_lists, labels)))

        def look_up_counts(lookups: pa.Table, automata: pa.Table) -> pa.Table:
            counts = np.zeros(len(lookups), np.int64)
            if len(automata) and len(lookups):
                counts = CountAutomaton.union(automata).compose(
                    lookups["path"].combine_chunks()
                )
            return pa.table({"row": lookups["row"], "count": counts})

        path = F.concat_ws(" ", _tag(F.col("lang")), F.nullif(phrase_col, F.lit("")))
        lookups_df = rows.select(F.struct("*").alias("row"), path.alias("path"))
        lookups_df = materialize(
            lookups_df.withColumn("prefix_range", get_range_id("path"))
        )
        replica_counts = F.ceil(F.count("*") / LOOKUPS_PER_TASK).alias("copies")
        replica_counts = broadcast_if_small(
            lookups_df.groupBy("prefix_range").agg(replica_counts)
        )
        lookups_df, automata_df = (
            df.join(replica_counts, "prefix_range")
            for df in (lookups_df, self.automata)
        )
        lookups_df = lookups_df.withColumn(
            "copy", F.pmod(F.xxhash64("row"), "copies") + 1
        )
        automata_df = automata_df.withColumn(
            "copy", F.explode(F.sequence(F.lit(1), "copies"))
        )
        group_keys = "prefix_range", "copy"
        schema = lookups_df.select(
            "row", F.lit(None).cast("long").alias("count")
        ).schema
        lookups_df, automata_df = (
            across_tasks(df, *group_keys).groupBy(*group_keys)
            for df in (lookups_df, automata_df)
        )
        return (
            lookups_df.cogroup(automata_df)
            .applyInArrow(look_up_counts, schema)
            .select("row.*", "count")
        )


def count_phrases(
    documents_df: DataFrame, max_words: int = 3, min_count: int = 10
) -> PhraseCounts:
    """Count phrases per ``lang`` in the full texts, keeping those seen ``min_count`` times or more.

    A-Z is lowercased, words are split on spaces and tabs, and phrases end at
    ``PHRASE_BOUNDARY_PATTERN``. Occurrences may overlap. Null text is treated as empty and a null
    language as ``und``; duplicate rows are all counted, and no other column is read. Texts of any
    length are sorted ``SHARD_WORDS`` words at a time, but tokenizing a text takes a few times its
    size in memory.
    """
    text = F.make_valid_utf8(F.col("text").cast("string"))
    texts_df = documents_df.filter(F.col("text").isNotNull())
    texts_df = texts_df.select(_tag(F.col("lang")).alias("tag"), text.alias("text"))
    ranges = PrefixRanges.balanced_for(texts_df, max_words)
    shard_words = SHARD_WORDS

    def build_automata(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text", _BYTES_PER_WORD * shard_words):
            for automaton in _build_shard_automata(batch, max_words, shard_words):
                yield automaton.packed(ranges.of(automaton.words, automaton.paths))

    def merge_automata(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for range_batches in iter_groups(
            split_batches(batches, "labels"), "prefix_range"
        ):
            yield _summed(range_batches, min_count, 4 * shard_words)

    # Ranges are similar in size, so round-robin balances them better than hash partitioning.
    num_partitions = int(
        documents_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    partition_id = (F.col("prefix_range") % num_partitions).cast("int")
    partials_df = texts_df.mapInArrow(build_automata, PACKED_SCHEMA).repartitionById(
        num_partitions, partition_id
    )
    merged_df = partials_df.sortWithinPartitions("prefix_range").mapInArrow(
        merge_automata, PACKED_SCHEMA
    )
    return PhraseCounts(materialize(merged_df), ranges)


def score_collocations(
    counts: PhraseCounts, subsumption_percent: int = 50
) -> DataFrame:
    """Score each multi-word phrase by its lowest-scoring split, using exact arithmetic.

    A phrase that occurs ``a`` times, with left and right parts that occur ``l`` and ``r`` times,
    scores ``1000000 * a * a // (l * r)``; ties go to the first split. ``n`` is the language's total
    word count. A phrase is dropped if a longer phrase containing it has at least
    ``subsumption_percent`` percent of its count.
    """
    phrases_df = materialize(counts.phrases())
    words = F.split("phrase", " ")
    candidates_df = phrases_df.filter(F.size(words) > 1).withColumnRenamed("count", "a")
    splits_df = candidates_df.withColumn(
        "cut", F.explode(F.sequence(F.lit(1), F.size(words) - 1))
    )
    sides = F.slice(words, 1, F.col("cut")), F.slice(
        words, F.col("cut") + 1, F.size(words)
    )
    parts = F.posexplode(F.array(*(F.array_join(side, " ") for side in sides)))
    part_counts_df = counts.look_up(
        splits_df.select("*", parts.alias("side", "part")), "part"
    )

    candidate_keys = "lang", "phrase", "a"
    side_counts = (
        F.min_by("count", "side").alias("l"),
        F.max_by("count", "side").alias("r"),
    )
    decimal_casts = {name: f"CAST({name} AS decimal(38, 0))" for name in "alr"}
    score = F.expr(
        "({a} * {a} * {scale}) div ({l} * {r})".format(
            scale=SCORE_SCALE, **decimal_casts
        )
    )
    min_score_split = F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias(
        "weakest"
    )
    splits_df = (
        part_counts_df.drop("part")
        .repartition(*candidate_keys)
        .groupBy(*candidate_keys, "cut")
        .agg(*side_counts)
    )
    scored_df = (
        splits_df.groupBy(*candidate_keys)
        .agg(min_score_split)
        .select(*candidate_keys, "weakest.*")
    )

    subphrases_df = candidates_df.select(
        "lang", F.explode(_subphrases(words)).alias("phrase"), "a"
    )
    superphrase_counts_df = subphrases_df.groupBy("lang", "phrase").agg(
        F.max("a").alias("longer")
    )
    filtered_df = scored_df.join(
        hint_shuffle_join(superphrase_counts_df), ["lang", "phrase"], "left"
    ).filter(
        F.col("longer").isNull()
        | (100 * F.col("longer") < subsumption_percent * F.col("a"))
    )
    word_totals_df = phrases_df.filter("phrase = ''").select(
        "lang", F.col("count").alias("n")
    )
    return filtered_df.join(broadcast_if_small(word_totals_df), "lang").select(
        *candidate_keys, "l", "r", "n", "score"
    )


def top_collocations(scored_df: DataFrame, size: int = 2000) -> DataFrame:
    """Return the top ``size`` phrases per language with their ``rank``.

    Ties are broken by ``a`` and then by byte order. The top-k runs in stages over progressively
    fewer hash buckets, so no task ranks more than a small share of a language.
    """
    sort_order = F.desc("score"), F.desc("a"), "phrase"
    ranked_df = scored_df
    for num_buckets in _RANKING_TIERS:
        bucket_window = Window.partitionBy(
            "lang", F.pmod(F.xxhash64("phrase"), F.lit(num_buckets))
        )
        ranked_df = ranked_df.withColumn(
            "rank", F.row_number().over(bucket_window.orderBy(*sort_order)).cast("long")
        )
        ranked_df = ranked_df.filter(F.col("rank") <= size)
    return ranked_df.select("lang", "rank", *scored_df.drop("lang").columns)


def _tag(lang: Column) -> Column:
    """Hex-encode a language name so that it is a single token, whatever characters it contains."""
    return F.concat(
        F.lit("#"), F.hex(F.coalesce(lang.cast("string"), F.lit(UNDETERMINED)))
    )


def _sample_excerpts(texts_df: DataFrame, samples_per_byte: float) -> DataFrame:
    """Sample excerpts that start at random words, each prefixed with its language tag."""
    texts_df = texts_df.select("tag", F.col("text").cast("binary"))
    num_samples = F.floor(F.length("text") * samples_per_byte + F.rand(0)).cast("int")
    samples_df = texts_df.select("*", F.explode(F.array_repeat(F.lit(0), num_samples)))
    samples_df = samples_df.withColumn("at", (F.rand(1) * F.length("text")).cast("int"))
    offset = F.col("at")
    max_length = F.lit(_EXCERPT_CHARS)
    before = F.substr(
        "text",
        F.greatest(offset - max_length, F.lit(0)) + 1,
        F.least(offset, max_length),
    )
    before, after = (
        F.regexp_replace(
            F.make_valid_utf8(side.cast("string")),
            rf"{PHRASE_BOUNDARY_PATTERN}|\t",
            " ",
        )
        for side in (before, F.substr("text", offset + 1, max_length))
    )
    excerpt = F.lower(F.concat(F.substring_index(before, " ", -1), after))
    return samples_df.select(F.left(F.concat_ws(" ", "tag", excerpt), max_length))


def _build_shard_automata(
    batch: pa.RecordBatch, max_words: int, shard_words: int
) -> Iterator[CountAutomaton]:
    """Yield one automaton per shard, counting the longest n-gram at each word and its prefixes."""
    segments = pc.split_pattern_regex(batch["text"], PHRASE_BOUNDARY_PATTERN)
    all_words, offsets = tokenize_words(segments.flatten())
    row_indices = segments.value_parent_indices().to_numpy()
    for start in range(0, len(all_words), shard_words):
        shard = all_words[start : start + shard_words + max_words - 1]
        words, labels = build_symbol_table(pa.concat_arrays([shard, batch["tag"]]))
        positions = np.arange(min(shard_words, len(shard)))
        segment_ids = np.searchsorted(offsets, start + positions, "right") - 1
        paths = np.zeros((len(positions), 1 + max_words), np.int32)
        paths[:, 0], remaining_words = (
            labels[len(shard) + row_indices[segment_ids]],
            offsets[segment_ids + 1] - start - positions,
        )
        for depth in range(max_words):
            paths[:, 1 + depth] = labels.take(positions + depth, mode="clip") * (
                depth < remaining_words
            )
        paths = paths[np.lexsort(paths.T[::-1])]
        yield CountAutomaton.from_sorted(words, paths, paths != 0)


def _summed(
    rows: Iterable[pa.RecordBatch], min_count: int, max_pending_arcs: int
) -> pa.RecordBatch:
    """Union one range's automata, compacting the buffer after every ``max_pending_arcs`` arcs."""

    def merge_buffer(min_weight: int) -> pa.RecordBatch:
        merged = CountAutomaton.union(pa.Table.from_batches(buffer))
        range_ids = np.full(len(merged.labels), buffer[0]["prefix_range"][0].as_py())
        return merged.packed(range_ids, min_weight).cast(buffer[0].schema)

    buffer, pending_arcs = [], 0
    for batch in rows:
        if pending_arcs >= max_pending_arcs:
            buffer, pending_arcs = [merge_buffer(1)], 0
        buffer.append(batch)
        pending_arcs += len(batch["depths"].flatten())
    return merge_buffer(min_count)


def _subphrases(words: Column) -> Column:
    """Return all contiguous subphrases of two or more words, excluding the full phrase."""

    def build_ngrams(length: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(words) - length + 1)
        return F.transform(
            starts, lambda start: F.array_join(F.slice(words, start, length), " ")
        )

    lengths = F.slice(F.sequence(F.lit(2), F.size(words)), 1, F.size(words) - 2)
    return F.flatten(F.transform(lengths, build_ngrams))
