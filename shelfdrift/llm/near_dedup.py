"""Near-duplicate detection using bottom-k sketches with a single hash function.

A document's sketch is the k smallest 64-bit hashes of its shingles. The k smallest values across
two sketches are a random sample of the union of the two sets, so the fraction present in both
estimates the Jaccard similarity (Cohen and Kaplan, "Summarizing data using bottom-k sketches",
2007). The minimum sketch overlap required of a candidate pair is set five standard deviations below
the threshold, so a pair exactly at the threshold is missed about once in a million.

1. *Inverted index.* Sketch values are counted across the corpus. Each document is indexed under its
   rarest values (prefix filtering), using enough of them to find every sketch with the minimum
   overlap. Common boilerplate therefore indexes only the documents that consist mostly of it.
   Posting lists with the same first document are merged into a *canopy*, so a document is shuffled
   once for all of them.
2. *Tiles.* Canopies are split into tiles of bounded size. Within a tile, candidate pairs are
   filtered by the union-sketch estimate and then verified by exact Jaccard similarity on the full
   sets. Only a spanning forest of the matches is emitted.
3. *Oversized canopies* are first split into random tiles, which connects a large cluster of near
   duplicates in linear time. Shingles unique to one group then give an exact bound on its
   similarity to all other groups, which prunes documents that only share a long passage without
   comparing them. The remaining candidates are compared tile by tile.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfdrift.llm import batches
from shelfdrift.llm.rows import (
    ROW_KEY,
    ROW_KEY_SCHEMA,
    join_side,
    select_keyed_texts,
    prefilter_by_id,
    join_findings,
)
from shelfdrift.operators.components import connected_components
from shelfdrift.operators.joins import hint_shuffle_join
from shelfdrift.operators.rows import across_tasks
from shelfdrift.sources.workspace import materialize, materialize_step

NUM_STD_DEVIATIONS = 5
_MIN_WEIGHT = 1024
_BYTES_PER_ID = 64
_HASH_BATCH_BYTES = 64 * 1024
# Canopy members that share one of these bit flags do not need to be compared.
_IN_LARGEST, _FRINGE = 1, 2
_NUM_MEMBER_KINDS = 4
# Comparing this few blocks costs no more than the initial random tiling, and less than pruning.
_SMALL_BLOCK_COUNT = 2


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for linking documents whose shingle Jaccard similarity is at least ``percent``.

    ``sketch_size`` and ``block_shingles`` (half a tile) affect performance, not the links found.
    """

    percent: int = 75
    shingle_words: int = 5
    sketch_size: int = 128
    block_shingles: int = 512 * 1024

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the sorted, distinct shingle hashes of each text."""
        sets = []
        for chunk in batches.iter_slices(texts, _HASH_BATCH_BYTES):
            words, offsets = batches.tokenize_words(texts[chunk])
            # Pad each text so that shingles never span texts and a short text still fills one.
            padding = self.shingle_words - 1
            hashes = np.insert(
                batches.hash_strings(words), np.repeat(offsets[1:], padding), 0
            )
            shingles = np.zeros(len(hashes) - padding, np.uint64)
            for shift in range(self.shingle_words):
                shingles = batches.mix64(
                    shingles ^ hashes[shift : shift + len(shingles)]
                )
            for index, (start, stop) in enumerate(pairwise(offsets.tolist())):
                count = max(stop - start - padding, min(stop - start, 1))
                ordered = np.sort(shingles[start + index * padding :][:count])
                sets.append(
                    np.append(ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]])
                )
        return sets

    def least_overlap(self, sizes: np.ndarray) -> np.ndarray:
        """Return the minimum union-sketch overlap between a set of each size and any similar set.

        The sample is drawn without replacement, so the margin vanishes for small sets.
        """
        threshold = self.percent / 100
        k = self.sketch_size
        unsampled_fraction = np.maximum(0, 1 - k * threshold / np.maximum(sizes, 1))
        margin = NUM_STD_DEVIATIONS * np.sqrt(
            k * threshold * (1 - threshold) * unsampled_fraction
        )
        return np.maximum(
            1, np.floor(threshold * np.minimum(sizes, k) - margin)
        ).astype(np.int32)


def find_near_duplicates(
    documents: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each document.

    Text is split on ASCII whitespace, with A-Z lower-cased. A text shorter than the shingle size
    forms a single shingle; a null text or one without words has no shingles and is never linked.
    ``component_id`` is the smallest id in the connected component, and that document is ``kept``.

    Each row is evaluated on its own text, so duplicate rows get identical results. A row with a
    null id is kept only if all ids in its group are null. Other columns are ignored, and empty
    input produces an empty result. Text length is unlimited; a task needs memory for a few numbers
    per word of its longest text.
    """
    return _label_duplicates(documents, likeness).drop(*ROW_KEY)


def drop_near_duplicates(
    documents: DataFrame,
    likeness: SimilarityConfig = SimilarityConfig(),
    uncut: DataFrame | None = None,
) -> DataFrame:
    """Keep exactly one row, with all its columns, per :func:`find_near_duplicates` group.

    The row with the smallest id is kept; if that row is duplicated, one copy is kept.

    Removing shared lines reduces near duplicates to their differences, so ``uncut`` can supply the
    original ``text`` of each ``doc_id``. A document that retains less than ``percent`` of its
    original is no longer a near duplicate of it, and is linked through both versions. Within a
    group, the document that lost the fewest shingles this way is kept. An original text is used
    only if it contains all the current lines and the id has exactly one text in each input.
    """
    if uncut is None:
        labels = _label_duplicates(documents, likeness, "group").withColumn(
            "lost", F.lit(0)
        )
    else:
        labels = _label_duplicates_with_untruncated(documents, uncut, likeness)
    labels = materialize(labels.filter("group IS NOT NULL"))
    sort_key = F.struct("lost", F.col("doc_id").isNull(), *ROW_KEY)
    representatives = labels.groupBy("group").agg(
        F.min(sort_key).alias("first"), F.count("*").alias("rows")
    )
    keep_counts = (
        labels.join(
            hint_shuffle_join(materialize(representatives.filter("rows > 1"))), "group"
        )
        .groupBy(*ROW_KEY)
        .agg(F.count_if(sort_key == F.col("first")).alias("staying"))
        .filter("staying != 1")
    )
    rows = join_findings(documents, keep_counts)
    deduplicated = (
        rows.filter("staying > 1").groupBy(*ROW_KEY).agg(F.first("row").alias("row"))
    )
    return (
        rows.filter("staying IS NULL")
        .select("row.*")
        .union(deduplicated.select("row.*"))
    )


def _label_duplicates(
    documents: DataFrame, likeness: SimilarityConfig, *more: str
) -> DataFrame:
    texts = select_keyed_texts(documents)
    sketches = materialize(_build_sketches(texts, likeness))
    # Deduplicate identical shingle sets so that each is searched once, via its first row.
    distinct_sets = materialize(
        sketches.filter("n_shingles > 0")
        .groupBy("digest", "n_shingles", "least_overlap")
        .agg(
            F.min("node").alias("node"),
            F.min("doc_id").alias("first_id"),
            *(F.min_by(name, "node").alias(name) for name in ROW_KEY),
        )
    )
    components = _find_components(
        _with_texts(_assign_canopies(sketches, distinct_sets), texts), likeness
    )
    grouped = materialize(
        _with_groups(distinct_sets.select("node", "digest", "first_id"), components)
    )
    component_ids = materialize(
        grouped.groupBy("group").agg(F.min("first_id").alias("component_id"))
    )
    labeled_sets = grouped.join(hint_shuffle_join(component_ids), "group")
    rows = sketches.select(*ROW_KEY, "doc_id", "n_shingles", "digest")
    component_id = F.coalesce("component_id", "doc_id")
    return rows.join(hint_shuffle_join(labeled_sets), "digest", "left").select(
        *ROW_KEY,
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("doc_id")).alias("kept"),
        *more,
    )


def _label_duplicates_with_untruncated(
    documents: DataFrame, uncut: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    def summarize_texts(df: DataFrame, output_col: str) -> DataFrame:
        line_hashes = F.transform(
            F.array_remove(F.split("text", "\n"), ""), lambda line: F.hash(line)
        )
        hashed = select_keyed_texts(df.filter("doc_id IS NOT NULL")).withColumn(
            "lines", line_hashes
        )
        summary = F.struct(
            F.min("_version").alias("version"),
            F.min(F.octet_length("text").cast("long")).alias("size"),
            F.first("lines").alias("lines"),
        )
        has_one_version = F.min("_version") == F.max("_version")
        return hint_shuffle_join(
            hashed.groupBy("_id").agg(
                F.when(has_one_version, summary).alias(output_col)
            )
        )

    summaries = summarize_texts(documents, "now").join(
        summarize_texts(uncut, "before"), "_id"
    )
    is_truncated = F.expr(f"100 * now.size < {likeness.percent} * before.size")
    is_truncated &= F.size(F.array_except("now.lines", "before.lines")) == 0
    truncated_ids = materialize(
        summaries.filter(is_truncated).selectExpr("_id", "before.version AS earlier")
    )
    truncated_ids = join_side(truncated_ids, truncated_ids.count() * _BYTES_PER_ID)
    originals = (
        select_keyed_texts(uncut)
        .join(truncated_ids, "_id", "left_semi")
        .select("doc_id", "text")
    )
    texts = documents.select("doc_id", "text").union(originals)
    labels = materialize_step(
        texts.sparkSession, partial(_label_duplicates, texts, likeness, "group")
    )

    is_original = F.col("_version") == F.col("earlier")
    version_edges = materialize(
        labels.join(truncated_ids, "_id")
        .groupBy("_id", "earlier")
        .agg(
            F.min("group").alias("a"),
            F.max("group").alias("b"),
            (F.max("n_shingles") - F.min("n_shingles")).alias("lost"),
        )
    )
    current = labels.join(hint_shuffle_join(version_edges), "_id", "left").filter(
        ~is_original.eqNullSafe(True)
    )
    current = current.withColumn("node", F.coalesce("a", "group")).fillna({"lost": 0})
    return _with_groups(
        current.filter("node IS NOT NULL"), connected_components(version_edges)
    )


def _build_sketches(texts: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    def sketch_partition(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches.split_batches(record_batches, "text"):
            sets = likeness.shingle_sets(batch["text"])
            sizes = np.array([len(shingles) for shingles in sets])
            bottom_k = [
                shingles[: likeness.sketch_size].view(np.int64) for shingles in sets
            ]
            yield pa.record_batch(
                {name: batch[name] for name in [*ROW_KEY, "doc_id"]}
                | {
                    "n_shingles": sizes,
                    "least_overlap": likeness.least_overlap(sizes),
                    "digest": [xxhash.xxh3_128_digest(shingles) for shingles in sets],
                    "sketch": pa.array(bottom_k, pa.list_(pa.int64())),
                }
            )

    schema = "doc_id long, n_shingles long, least_overlap int, digest binary, sketch array<long>"
    sketches = texts.mapInArrow(sketch_partition, f"{ROW_KEY_SCHEMA}, {schema}")
    return sketches.withColumn("node", F.monotonically_increasing_id())


def _assign_canopies(sketches: DataFrame, distinct_sets: DataFrame) -> DataFrame:
    """Return the sets that share enough sketch values to have a match, with their ``canopies``.

    Values unique to a set are its rarest, so they count towards its prefix length.
    """
    postings = sketches.select("node", F.explode("sketch").alias("value"))
    value_stats = postings.groupBy("value").agg(
        F.count("*").alias("holders"), F.min("node").alias("canopy")
    )
    shared_values = (
        postings.join(
            hint_shuffle_join(materialize(value_stats.filter("holders > 1"))), "value"
        )
        .groupBy("node")
        .agg(
            F.sort_array(F.collect_list(F.struct("holders", "value", "canopy"))).alias(
                "shared"
            )
        )
    )
    prefix_length = F.size("shared") - F.col("least_overlap") + 1
    return (
        distinct_sets.join(hint_shuffle_join(shared_values), "node")
        .filter(prefix_length > 0)
        .select(
            *ROW_KEY,
            "node",
            "n_shingles",
            F.array_distinct(F.slice("shared.canopy", 1, prefix_length)).alias(
                "canopies"
            ),
        )
    )


def _with_texts(listed: DataFrame, texts: DataFrame) -> DataFrame:
    listed = materialize(listed)
    candidate_texts = (
        prefilter_by_id(texts, listed).select(*ROW_KEY, "text").dropDuplicates(ROW_KEY)
    )
    return materialize(
        candidate_texts.join(hint_shuffle_join(listed), ROW_KEY).drop(*ROW_KEY)
    )


def _with_groups(nodes: DataFrame, components: DataFrame) -> DataFrame:
    joined = nodes.join(hint_shuffle_join(components), "node", "left")
    return joined.withColumn("group", F.coalesce("component", "node")).drop("component")


def _blocks(weight: Column, likeness: SimilarityConfig) -> Column:
    return F.ceil(weight / likeness.block_shingles)


def _block(num_blocks: Column, seed: int = 0) -> Column:
    return F.pmod(F.xxhash64("node", "canopy", F.lit(seed)), num_blocks)


def _find_components(listed: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    """Return the connected ``component`` of each ``node`` that has at least one link."""
    weight = F.greatest("n_shingles", F.lit(_MIN_WEIGHT))
    members = listed.select(
        "node",
        "n_shingles",
        F.least(weight, F.lit(likeness.block_shingles)).alias("weight"),
        "text",
        F.explode("canopies").alias("canopy"),
    )
    canopies = members.groupBy("canopy").agg(
        _blocks(F.sum("weight"), likeness).alias("blocks"),
        F.count("*").alias("members"),
    )
    canopies = materialize(canopies.filter("members > 1").drop("members"))
    random_tiles = F.array_distinct(
        F.array(*(_block(F.col("blocks"), seed) for seed in (1, 2)))
    )
    initial_members = members.join(hint_shuffle_join(canopies), "canopy").withColumn(
        "group", F.col("node")
    )
    components = materialize(
        connected_components(_links(initial_members, random_tiles, likeness))
    )

    oversized = canopies.filter("blocks > 1")
    if oversized.isEmpty():
        return components
    members = members.drop("text").join(
        hint_shuffle_join(oversized), "canopy", "left_semi"
    )
    members = materialize(
        _with_groups(members, components).withColumn("fringe", F.lit(False))
    )
    texts = listed.select("node", "text")
    layout = _plan_block_layout(members, likeness)
    max_blocks_outside_largest = layout.agg(F.max(F.col("blocks")[0])).first()[0]
    if not max_blocks_outside_largest:
        return components
    if max_blocks_outside_largest > _SMALL_BLOCK_COUNT:
        members = _filter_link_candidates(
            members.join(hint_shuffle_join(layout), "canopy", "left_semi"),
            texts,
            likeness,
        )
        layout = _plan_block_layout(members, likeness)
    candidates = _assign_tiles(members, layout).join(hint_shuffle_join(texts), "node")
    new_edges = materialize(_links(candidates, F.col("tiles"), likeness))
    if new_edges.isEmpty():
        return components
    return connected_components(components.toDF("a", "b").union(new_edges))


def _filter_link_candidates(
    members: DataFrame, texts: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Return the members that could still be linked to another group in their canopy.

    For two sets in different groups, the private shingles of both are in the union but not the
    intersection, which bounds their similarity. A member is pruned if it cannot reach the threshold
    even against the canopy's lowest private count. It is flagged as ``fringe`` if any match must
    have fewer private shingles than it does, so two fringe members can never be linked.
    """
    private = F.col("private")
    percent = likeness.percent

    def can_reach_threshold(other_private: Column) -> Column:
        return (100 - percent) * (F.col("n_shingles") - private) >= percent * (
            private + other_private
        )

    nodes = (
        members.select("node", "group")
        .distinct()
        .join(hint_shuffle_join(texts), "node")
    )
    private_counts = members.join(
        hint_shuffle_join(_count_private_shingles(nodes, likeness)), "node", "left"
    )
    private_counts = materialize(private_counts.fillna({"private": 0}))
    min_counts = materialize(
        private_counts.groupBy("canopy").agg(F.min(private).alias("fewest"))
    )
    candidates = private_counts.join(hint_shuffle_join(min_counts), "canopy").filter(
        can_reach_threshold(F.col("fewest"))
    )
    is_fringe = (~can_reach_threshold(private)).alias("fringe")
    return materialize(
        candidates.select("node", "canopy", "group", "weight", is_fringe)
    )


def _count_private_shingles(nodes: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    """Count each node's ``private`` shingles: those that occur in no other group in ``nodes``.

    Shingles are pre-aggregated to one row per batch, so a shared passage does not create hot keys.
    """

    def build_inverted_index(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches.split_batches(record_batches, "text"):
            sets = likeness.shingle_sets(batch["text"])
            shingles = np.concatenate(sets).view(np.int64)
            order = np.argsort(shingles, kind="stable")
            rows = np.repeat(
                np.arange(len(sets)), [len(shingle_set) for shingle_set in sets]
            )[order]
            starts = batches.run_starts(shingles[order])
            groups = batch["group"].to_numpy()[rows]
            offsets = np.append(starts, len(rows))
            yield pa.record_batch(
                {
                    "shingle": shingles[order[starts]],
                    "low": np.minimum.reduceat(groups, starts),
                    "high": np.maximum.reduceat(groups, starts),
                    "nodes": pa.ListArray.from_arrays(
                        offsets, batch["node"].take(rows)
                    ),
                }
            )

    schema = "shingle long, low long, high long, nodes array<long>"
    postings = materialize(nodes.mapInArrow(build_inverted_index, schema))
    shingles = postings.groupBy("shingle").agg(
        (F.min("low") < F.max("high")).alias("shared")
    )
    return (
        postings.filter("low = high")
        .join(
            hint_shuffle_join(materialize(shingles.filter("shared"))),
            "shingle",
            "left_anti",
        )
        .select(F.explode("nodes").alias("node"))
        .groupBy("node")
        .agg(F.count("*").alias("private"))
    )


def _plan_block_layout(members: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    """Return each multi-group canopy's ``largest`` group and number of ``blocks`` per member kind.

    A member's kind is the bitmask of its ``_IN_LARGEST`` and ``_FRINGE`` flags.
    """
    weight = F.col("weight")
    is_fringe = F.col("fringe")
    group_weights = members.groupBy("canopy", "group").agg(
        F.sum(F.when(is_fringe, 0).otherwise(weight)).alias("core"),
        F.sum(F.when(is_fringe, weight).otherwise(0)).alias("rim"),
    )
    largest = F.max(F.struct(F.col("core") + F.col("rim"), "group", "core", "rim"))
    kind_weights = (
        F.sum("core") - largest["core"],
        largest["core"],
        F.sum("rim") - largest["rim"],
        largest["rim"],
    )
    layout = group_weights.groupBy("canopy").agg(
        F.count("*").alias("groups"),
        largest["group"].alias("largest"),
        F.array(
            *(_blocks(total, likeness).cast("int") for total in kind_weights)
        ).alias("blocks"),
    )
    return materialize(layout.filter("groups > 1"))


def _assign_tiles(members: DataFrame, layout: DataFrame) -> DataFrame:
    """Assign ``tiles`` (block pairs) so that canopy members with no common flag are compared."""
    in_largest = F.col("group") == F.col("largest")
    kind = _IN_LARGEST * in_largest.cast("int") + _FRINGE * F.col("fringe").cast("int")

    def get_partner_blocks(other_kind: int) -> Column:
        count = F.when(
            kind.bitwiseAND(other_kind) == 0, F.col("blocks")[other_kind]
        ).otherwise(0)
        return F.transform(
            F.array_repeat(F.lit(other_kind), count),
            lambda base, i: base + _NUM_MEMBER_KINDS * i,
        )

    own_block = (kind + _NUM_MEMBER_KINDS * _block(F.get("blocks", kind))).cast("int")
    partner_blocks = F.array_remove(
        F.concat(*map(get_partner_blocks, range(_NUM_MEMBER_KINDS))), own_block
    )
    tiles = F.transform(
        partner_blocks,
        lambda other_block: F.sort_array(F.array(own_block, other_block)),
    )
    assigned = members.join(hint_shuffle_join(layout), "canopy").filter(
        F.size(partner_blocks) > 0
    )
    return assigned.select("node", "canopy", "group", tiles.alias("tiles"))


def _links(members: DataFrame, tiles: Column, likeness: SimilarityConfig) -> DataFrame:
    """Return spanning edges (``a``, ``b``) between the groups that match within any tile."""

    def find_edges(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for tile in batches.iter_groups(record_batches, "tile"):
            tile = pa.Table.from_batches(tile)
            old_groups = tile["group"].to_numpy()
            new_groups = _merge_similar_groups(
                old_groups,
                likeness.shingle_sets(tile["text"].combine_chunks()),
                likeness,
            )
            if (changed := old_groups != new_groups).any():
                yield pa.record_batch(
                    {"a": old_groups[changed], "b": new_groups[changed]}
                )

    tile_key = F.explode(
        F.transform(tiles, lambda tile_id: F.xxhash64("canopy", tile_id))
    )
    partitioned = across_tasks(
        members.select(tile_key.alias("tile"), "group", "text"), "tile"
    )
    return partitioned.sortWithinPartitions("tile").mapInArrow(
        find_edges, "a long, b long"
    )


def _merge_similar_groups(
    groups: np.ndarray, sets: list[np.ndarray], likeness: SimilarityConfig
) -> np.ndarray:
    """Merge the groups of similar sets, skipping pairs that are already in the same group."""
    groups = groups.copy()
    k = likeness.sketch_size
    percent = likeness.percent
    sizes = np.array([len(shingles) for shingles in sets])
    min_overlaps = likeness.least_overlap(sizes)
    offsets = batches.sizes_to_offsets(sizes)
    vocabulary, shingles = np.unique(np.concatenate(sets), return_inverse=True)
    ranks = np.arange(k)
    bottom_k = shingles.take(offsets[:-1, None] + ranks, mode="clip")
    sketches = np.where(ranks < sizes[:, None], bottom_k, len(vocabulary))
    missing_rank = np.iinfo(np.int32).max
    rank_in_probe = np.full(len(vocabulary) + 1, missing_rank, np.int32)

    for probe, size in enumerate(sizes[:-1]):
        passes_size_filter = percent * np.maximum(sizes, size) <= 100 * np.minimum(
            sizes, size
        )
        candidates = probe + np.flatnonzero(
            (passes_size_filter & (groups != groups[probe]))[probe:]
        )
        if not len(candidates):
            continue
        probe_shingles = shingles[offsets[probe] : offsets[probe + 1]]
        rank_in_probe[probe_shingles] = np.arange(size)

        required = np.maximum(min_overlaps[candidates], min_overlaps[probe])
        probe_ranks = rank_in_probe[sketches[candidates]]
        has_overlap = (probe_ranks < k).sum(axis=1) >= required
        candidates = candidates[has_overlap]
        required = required[has_overlap]
        probe_ranks = probe_ranks[has_overlap]
        rank_in_union = probe_ranks + ranks - (np.cumsum(probe_ranks < k, axis=1) - 1)
        candidates = candidates[(rank_in_union < k).sum(axis=1) >= required]

        indices = np.repeat(offsets[candidates], sizes[candidates]) + batches.places(
            sizes[candidates]
        )
        in_probe = (rank_in_probe[shingles[indices]] != missing_rank).astype(np.int64)
        intersection_sizes = batches.segment_sums(
            in_probe, batches.sizes_to_offsets(sizes[candidates])
        )
        matches = candidates[
            100 * intersection_sizes
            >= percent * (size + sizes[candidates] - intersection_sizes)
        ]
        groups[np.isin(groups, groups[matches], kind="sort")] = groups[probe]
        rank_in_probe[probe_shingles] = missing_rank
    return groups
