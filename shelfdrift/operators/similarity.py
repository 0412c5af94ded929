"""Exact similarity joins on token sets, using prefix filtering.

Tokens are ordered by ascending frequency. Two sets can only reach a Jaccard threshold if their
prefixes share a token at an early enough position (Xiao et al., "Efficient Similarity Joins for
Near Duplicate Detection", 2008), so frequent tokens can be skipped without missing any pair.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfdrift.functions.text import jaccard
from shelfdrift.operators.joins import (
    broadcast_if_small,
    find_skewed_groups,
    null_safe_join,
    hint_shuffle_join,
    sliced_join,
)
from shelfdrift.operators.rows import with_pushdown_barrier
from shelfdrift.sources.workspace import checkpoint

# Filter tolerance, so that floating-point error cannot drop a pair exactly at the threshold.
_EPSILON = 1e-9
# Each set explodes into dozens of rows, which a task should be able to sort in memory.
SETS_PER_TASK = 25_000


def build_token_sets(df: DataFrame, tokens: Column) -> DataFrame:
    """Add the distinct ``tokens`` of each row, their ``size`` and a stable ``set_id``."""
    with_ids = df.withColumns(
        {"tokens": tokens, "set_id": F.monotonically_increasing_id()}
    )
    return checkpoint(with_ids.withColumn("size", F.size("tokens")))


def repartition_sets(sets: DataFrame) -> DataFrame:
    """Repartition sets according to their count, before exploding them into one row per token."""
    parallelism = sets.sparkSession.sparkContext.defaultParallelism
    return sets.repartition(
        max(parallelism, sets.count() // SETS_PER_TASK + 1), "set_id"
    )


def find_similar_pairs(sets: DataFrame, threshold: float) -> DataFrame:
    """Return all pairs ``a``, ``b`` of sets whose ``similarity`` is at least the threshold.

    ``sets`` is the output of :func:`build_token_sets`.
    """
    sets = sets.withColumn("threshold", F.lit(threshold))
    prefixes = _build_prefix_index(sets)
    return _verify(_generate_ordered_candidates(prefixes, prefixes), sets)


def find_similar_cross_pairs(
    sets: DataFrame,
    threshold: float | Column,
    is_left: Column,
    within: Sequence[str] = (),
) -> DataFrame:
    """Return similar pairs of a left set ``a`` and a right set ``b`` with equal ``within`` columns.

    The threshold may be a column that is higher for some left sets than for all other sets.
    """
    sets = sets.withColumn("threshold", F.lit(threshold))
    prefixes = _build_prefix_index(sets, is_left.alias("is_left"), within=within)
    candidates = _generate_candidates(
        prefixes.filter("is_left"), prefixes.filter("NOT is_left")
    )
    pairs = _verify(candidates, sets, is_left)
    return pairs.filter(
        " AND ".join(f"a.{name} <=> b.{name}" for name in within) or "true"
    )


def find_connecting_pairs(sets: DataFrame, threshold: float) -> DataFrame:
    """Return id pairs ``a``, ``b`` with the connected components of :func:`find_similar_pairs`.

    Sets that share a skewed token are first compared with one representative, the hub. Those that
    match it are already connected and are not compared with each other, so a large group of
    near-duplicates takes linear time.
    """
    sets = sets.withColumn("threshold", F.lit(threshold))

    def verify_edges(id_pairs: DataFrame) -> DataFrame:
        return _verify(id_pairs, sets).select("a.set_id", "b.set_id").toDF("a", "b")

    prefixes = _build_prefix_index(sets)
    skewed_tokens = find_skewed_groups(prefixes, ["token"])
    if skewed_tokens is None:
        return verify_edges(_generate_ordered_candidates(prefixes, prefixes))
    hubs = (
        null_safe_join(prefixes, skewed_tokens, ["token"], "left_semi")
        .groupBy("token")
        .agg(F.min_by("set_id", F.xxhash64("set_id")).alias("b_id"))
    )
    probes = null_safe_join(prefixes, hubs, ["token"], "left").withColumn(
        "a_id", F.col("set_id")
    )
    hub_edges = checkpoint(verify_edges(probes))
    matches = hub_edges.toDF("a_id", "b_id").withColumn("matches_hub", F.lit(True))
    probes = checkpoint(
        null_safe_join(probes, hint_shuffle_join(matches), ["a_id", "b_id"], "left")
    )
    # Sets that match the hub probe with a rehashed token, which indexes only the unmatched sets.
    rehashed_token = F.xxhash64("token")
    probe_token = F.when(F.col("matches_hub"), rehashed_token).otherwise(F.col("token"))
    unmatched = probes.filter(F.col("matches_hub").isNull()).withColumn(
        "token", rehashed_token
    )
    candidates = _generate_ordered_candidates(
        probes.withColumn("token", probe_token), probes.union(unmatched)
    )
    return hub_edges.union(verify_edges(candidates))


def with_similarity(
    id_pairs: DataFrame, sets: DataFrame, is_left: Column | None = None
) -> DataFrame:
    """Resolve ``a_id`` and ``b_id`` to structs ``a`` and ``b`` and add their exact ``similarity``.

    If ``is_left`` is true for every ``a`` and for no ``b``, each set is shuffled for one side only.
    """
    pairs = id_pairs.select("a_id", "b_id").distinct()
    sources = (
        [sets] * 2 if is_left is None else [sets.filter(is_left), sets.filter(~is_left)]
    )
    for side, source in zip("ab", sources):
        side_sets = source.select(
            F.col("set_id").alias(f"{side}_id"), F.struct("*").alias(side)
        )
        pairs = pairs.join(hint_shuffle_join(side_sets), f"{side}_id")
    similarity = jaccard(F.col("a.tokens"), F.col("b.tokens")).alias("similarity")
    return with_pushdown_barrier(pairs.select("a", "b", similarity), "similarity")


def _build_prefix_index(
    sets: DataFrame, *extra_columns: Column, within: Sequence[str] = ()
) -> DataFrame:
    """Index each set by its rarest shared tokens, with the count ``remaining`` from each onward.

    ``bits`` is a 64-bit signature in which each token flips one bit, so the Hamming distance of two
    signatures is a lower bound on the number of tokens in which the sets differ.
    """
    signature = F.expr(
        "aggregate(tokens, 0L, (bits, token) -> bits ^ shiftleft(1L, hash(token) & 63))"
    )
    token_hash = F.xxhash64(*within, "token").alias("token")
    postings = (
        repartition_sets(sets)
        .withColumn("bits", signature)
        .withColumn("token", F.explode("tokens"))
        .select("set_id", "size", "threshold", "bits", token_hash, *extra_columns)
    )
    token_counts = (
        sets.withColumn("token", F.explode("tokens")).groupBy(token_hash).count()
    )
    shared_tokens = broadcast_if_small(token_counts.filter(F.col("count") > 1))
    frequency_window = Window.partitionBy("set_id").orderBy(F.desc("count"), "token")
    remaining = F.col("remaining")
    return checkpoint(
        postings.join(shared_tokens, "token")
        .withColumn("remaining", F.row_number().over(frequency_window))
        .filter(_can_reach_threshold(remaining, both_sizes=F.col("size") + remaining))
        .drop("count")
    )


def _generate_ordered_candidates(smaller: DataFrame, larger: DataFrame) -> DataFrame:
    """Generate candidate pairs in one direction only, using a shorter prefix for the smaller set."""
    short_prefixes = smaller.filter(
        _can_reach_threshold(F.col("remaining"), both_sizes=2 * F.col("size"))
    )
    return _generate_candidates(short_prefixes, larger).filter(
        "a_size < b_size OR (a_size = b_size AND a_id < b_id)"
    )


def _generate_candidates(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return id pairs that share a prefix token and pass the positional and signature filters."""

    def select_exprs(side: str) -> list[str]:
        aliased = (f"{name} AS {side}_{name}" for name in ("size", "remaining", "bits"))
        return ["token", f"set_id AS {side}_id", *aliased]

    left = left.selectExpr(*select_exprs("a"), "threshold")
    right = right.selectExpr(*select_exprs("b"))
    both_sizes = F.col("a_size") + F.col("b_size")
    positional_filter = _can_reach_threshold(
        F.least("a_remaining", "b_remaining"), both_sizes
    )
    if find_skewed_groups(left, ["token"], right) is None:
        pairs = sliced_join(left, right, ["token"], None).filter(positional_filter)
    else:
        # Prune whole blocks first, so a skewed token does not generate a pair for every member.
        blocks = _pack_into_blocks(right)
        joined = sliced_join(
            left, blocks, ["token"], find_skewed_groups(left, ["token"], blocks)
        )
        pairs = (
            joined.filter(positional_filter)
            .select("*", F.inline("members"))
            .drop("members")
        )
    hamming_distance = F.bit_count(F.col("a_bits").bitwiseXOR(F.col("b_bits")))
    return pairs.filter(
        _can_reach_threshold((both_sizes - hamming_distance) / 2, both_sizes)
    )


def _pack_into_blocks(right: DataFrame) -> DataFrame:
    """Group sets by token, size and token position into bounded ``members`` arrays."""
    keys = ["token", "b_size", "b_remaining"]
    block_id = F.lit(0)
    if (skewed_groups := find_skewed_groups(right, keys)) is not None:
        right = null_safe_join(right, skewed_groups, keys, "left")
        block_id = F.pmod(F.hash("b_id"), "slices")
    members = F.collect_list(F.struct("b_id", "b_bits")).alias("members")
    return checkpoint(
        right.groupBy(*keys, block_id.alias("block")).agg(members).drop("block")
    )


def _verify(
    id_pairs: DataFrame, sets: DataFrame, is_left: Column | None = None
) -> DataFrame:
    pairs = with_similarity(id_pairs, sets, is_left)
    return pairs.filter(F.col("similarity") >= F.col("a.threshold"))


def _can_reach_threshold(max_overlap: Column, both_sizes: Column) -> Column:
    return max_overlap >= (F.col("threshold") - _EPSILON) * (both_sizes - max_overlap)
