"""Approximate nearest neighbour search over token sets, using a MinHash LSH forest.

Each tree buckets a set by increasingly long prefixes of its MinHash signature. A query takes one
candidate, chosen by content hash, from its deepest non-empty bucket (Bawa et al., "LSH Forest",
2005). The best candidate sets the threshold for an exact search, which only has to find clearly
better matches and so prunes well. Candidates per query therefore do not grow with bucket size.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfdrift.operators.joins import hint_shuffle_join
from shelfdrift.operators.ranking import top_n_per_group
from shelfdrift.operators.rows import with_pushdown_barrier
from shelfdrift.operators.similarity import (
    find_similar_cross_pairs,
    repartition_sets,
    with_similarity,
)
from shelfdrift.sources.workspace import checkpoint

# A neighbour of similarity 0.6 shares a shallow bucket with probability 1 - (1 - 0.6 ** 3) ** 20,
# which is above 99 percent.
NUM_TREES = 20
PREFIX_DEPTHS = (3, 6, 12, 24)
# A neighbour counts as nearest if its similarity is within this tolerance of the best match.
SIMILARITY_TOLERANCE = 0.05


def nearest_neighbours(sets: DataFrame, threshold: float) -> DataFrame:
    """Match each ``is_query`` set ``a`` to a nearest other set ``b`` at or above the threshold."""
    minhash_sql = ", ".join(
        f"min(hash(token, {seed}))" for seed in range(NUM_TREES * PREFIX_DEPTHS[0])
    )
    content_hash = F.xxhash64("tokens").alias("content")
    signatures = checkpoint(
        with_pushdown_barrier(
            repartition_sets(sets).select("*", content_hash), "content"
        )
        .select("set_id", "is_query", "content", F.explode("tokens").alias("token"))
        .groupBy("set_id", "is_query", "content")
        .agg(F.expr(f"array({minhash_sql})").alias("signature"))
    )
    bucket_members = _assign_lsh_buckets(signatures.filter("NOT is_query"), "b_id")
    representatives = bucket_members.groupBy("bucket").agg(
        F.min_by("b_id", "content").alias("b_id")
    )
    probes = _assign_lsh_buckets(signatures.filter("is_query"), "a_id").join(
        hint_shuffle_join(representatives), "bucket"
    )
    candidates = probes.groupBy("a_id", "tree").agg(
        F.max_by("b_id", "depth").alias("b_id")
    )
    matches = checkpoint(
        _select_most_similar(
            _to_id_pairs(with_similarity(candidates, sets, F.col("is_query")))
        )
    )
    matches = _refine_with_exact_search(matches, sets, threshold)
    return with_similarity(
        matches.filter(F.col("similarity") >= threshold), sets, F.col("is_query")
    )


def _assign_lsh_buckets(signatures: DataFrame, id_col: str) -> DataFrame:
    """Bucket each set per tree and depth, reading its signature cyclically from a tree's offset."""
    prefix = F.slice("ring", F.col("tree") * PREFIX_DEPTHS[0] + 1, F.col("depth"))
    bucket = F.xxhash64("tree", prefix).alias("bucket")
    return (
        signatures.withColumn("ring", F.concat("signature", "signature"))
        .withColumn("tree", F.explode(F.sequence(F.lit(0), F.lit(NUM_TREES - 1))))
        .withColumn("depth", F.explode(F.lit(list(PREFIX_DEPTHS))))
        .select(F.col("set_id").alias(id_col), "content", "tree", "depth", bucket)
    )


def _refine_with_exact_search(
    matches: DataFrame, sets: DataFrame, threshold: float
) -> DataFrame:
    """Search all sets for clearly better matches, using a raised threshold that prunes well."""
    raised_threshold = F.least(
        F.col("similarity") + SIMILARITY_TOLERANCE, F.lit(1.0)
    ).alias("bar")
    query_thresholds = matches.filter(F.col("similarity") >= threshold).select(
        F.expr("a_id AS set_id"), raised_threshold
    )
    search_sets = checkpoint(
        sets.join(hint_shuffle_join(query_thresholds), "set_id", "left").fillna(
            {"bar": threshold}
        )
    )
    better_matches = find_similar_cross_pairs(
        search_sets, F.col("bar"), F.col("is_query")
    )
    return _select_most_similar(matches.unionByName(_to_id_pairs(better_matches)))


def _to_id_pairs(pairs: DataFrame) -> DataFrame:
    """Project pairs for ranking. The tie-breaker is a content hash, since ids vary between runs."""
    id_pairs = pairs.select(
        "a.set_id", "b.set_id", "similarity", F.xxhash64("b.tokens")
    )
    return id_pairs.toDF("a_id", "b_id", "similarity", "tie_break")


def _select_most_similar(scored_pairs: DataFrame) -> DataFrame:
    order_by = [F.desc("similarity"), "tie_break"]
    return top_n_per_group(scored_pairs, ["a_id"], order_by, 1, "place").drop("place")
