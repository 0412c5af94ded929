"""Fuzzy matching of product names, listing titles and campaign posts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfdrift.analytics.products import adjacent_run_value
from shelfdrift.functions.text import letter_trigrams, word_trigrams, words
from shelfdrift.operators.components import connected_components
from shelfdrift.operators.joins import null_safe_join, hint_shuffle_join
from shelfdrift.operators.neighbours import nearest_neighbours
from shelfdrift.operators.ranking import top_n_per_group
from shelfdrift.operators.rows import across_tasks
from shelfdrift.operators.runs import RUN_KEY
from shelfdrift.operators.similarity import (
    find_connecting_pairs,
    find_similar_cross_pairs,
    find_similar_pairs,
    build_token_sets,
)
from shelfdrift.sources.workspace import checkpoint

# Two names match if they share at least four words for every word that appears in only one of them.
_SHARED_WORDS_PER_MISMATCH = 4
SAME_PRODUCT_THRESHOLD = _SHARED_WORDS_PER_MISMATCH / (_SHARED_WORDS_PER_MISMATCH + 1)
# A name with up to this many words has at most two unmatched words in any matching pair.
_MAX_SHORT_NAME_WORDS = 3 * (_SHARED_WORDS_PER_MISMATCH + 1) - 1


def find_renamed_listings(prices: DataFrame, threshold: float = 0.7) -> DataFrame:
    """Match each delisted product to the most similar new one with the same size and list price."""
    removed_date = F.when(adjacent_run_value(1, "run_no").isNull(), F.col("next_run"))
    added_date = F.when(
        adjacent_run_value(-1, "run_no").isNull() & (F.col("run_no") > 1),
        F.col("snapshot_date"),
    )
    events = F.array(
        F.struct(removed_date.alias("snapshot_date"), F.lit(True).alias("is_dropped")),
        F.struct(added_date.alias("snapshot_date"), F.lit(False).alias("is_dropped")),
    )
    listing_changes = (
        prices.withColumn("moves", events)
        .select("source", "basepack", "grammage", "list_price", F.inline("moves"))
        .filter(F.col("snapshot_date").isNotNull())
    )
    token_sets = build_token_sets(listing_changes, words(F.col("basepack")))
    pairs = find_similar_cross_pairs(
        token_sets, threshold, F.col("is_dropped"), [*RUN_KEY, "grammage", "list_price"]
    )
    best_matches = top_n_per_group(
        pairs, ["a.set_id"], [F.desc("similarity"), "b.basepack"], 1, "place"
    )
    return best_matches.select(
        "a.source",
        "a.snapshot_date",
        F.col("a.basepack").alias("old_basepack"),
        "a.grammage",
        F.col("b.basepack").alias("new_basepack"),
        "a.list_price",
        "similarity",
    )


def cluster_products(snapshots: DataFrame) -> DataFrame:
    """Cluster product names into connected components, linking at word Jaccard similarity >= 0.8."""
    shop_products = checkpoint(snapshots.select("basepack", "source").distinct())
    tokens = F.sort_array(words(F.col("basepack")))
    token_sets = build_token_sets(
        across_tasks(shop_products.select("basepack").distinct(), "basepack"), tokens
    )
    # Select long names, plus any short names with enough words to match a long one.
    long_candidates = token_sets.filter(
        F.col("size") > _MAX_SHORT_NAME_WORDS * SAME_PRODUCT_THRESHOLD
    )
    edges = _link_short_names(token_sets).unionByName(
        find_connecting_pairs(long_candidates, SAME_PRODUCT_THRESHOLD)
    )
    components = connected_components(edges)
    assignments = checkpoint(
        token_sets.join(
            components.withColumnRenamed("node", "set_id"), "set_id", "left"
        ).select("basepack", F.coalesce("component", "set_id").alias("cluster"))
    )
    cluster_stats = (
        shop_products.join(hint_shuffle_join(assignments), "basepack")
        .groupBy("cluster")
        .agg(
            F.min("basepack").alias("cluster_name"),
            F.count_distinct("basepack").alias("members"),
            F.count_distinct("source").alias("shops"),
        )
    )
    return null_safe_join(assignments, cluster_stats, ["cluster"]).drop("cluster")


def _link_short_names(token_sets: DataFrame) -> DataFrame:
    """Build enough edges to connect all similar short names without pairwise comparison.

    Each name gets one blocking key (``core``) for every way of deleting up to as many words as a
    match allows. If two names in a block match, both also match the name with the fewest deletions
    (``hub``). Edges to that name are therefore sufficient, and even a large block takes linear work.
    """
    size = F.col("size")
    first_pos = F.col("first")
    second_pos = F.col("second")
    max_deletions = F.floor(size / (_SHARED_WORDS_PER_MISMATCH + 1))
    # Positions of deleted words are 1-based; 0 means no deletion.
    first_positions = F.sequence(
        F.lit(0), F.when(max_deletions >= 1, size).otherwise(0)
    )
    second_positions = F.sequence(
        F.lit(0),
        F.when((max_deletions >= 2) & (first_pos > 0), first_pos - 1).otherwise(0),
    )
    remaining_tokens = F.filter(
        "tokens", lambda _, index: (index + 1 != first_pos) & (index + 1 != second_pos)
    )
    num_deletions = (first_pos > 0).cast("int") + (second_pos > 0).cast("int")
    blocking_keys = (
        token_sets.filter(size.between(1, _MAX_SHORT_NAME_WORDS))
        .withColumn("first", F.explode(first_positions))
        .withColumn("second", F.explode(second_positions))
        .select(
            "set_id",
            size,
            num_deletions.alias("odd"),
            F.array_join(remaining_tokens, " ").alias("core"),
        )
    )
    hubs = (
        blocking_keys.groupBy("core")
        .agg(F.min(F.struct("odd", "set_id")).alias("hub"), F.count("*").alias("names"))
        .filter(F.col("names") > 1)
    )
    return (
        null_safe_join(blocking_keys, hint_shuffle_join(hubs), ["core"])
        .filter(
            _SHARED_WORDS_PER_MISMATCH * (F.col("odd") + F.col("hub.odd"))
            <= size - F.col("odd")
        )
        .select(F.col("set_id").alias("a"), F.col("hub.set_id").alias("b"))
    )


def match_closest_titles(
    queries: DataFrame, catalogue: DataFrame, threshold: float = 0.6
) -> DataFrame:
    """Match each ``sku`` in ``queries`` to the most similar catalogue title by character trigrams.

    A title with an identical trigram set is always found. Other matches use approximate search, but
    reported similarities are exact. The match is null if its similarity is below the threshold.
    """

    def select_titles(df: DataFrame, is_query: bool) -> DataFrame:
        return df.filter(F.col("sku") != "").select(
            "sku", F.lit(is_query).alias("is_query")
        )

    titles = (
        select_titles(queries, True)
        .unionByName(select_titles(catalogue, False))
        .distinct()
    )
    # Hash the trigrams: intersecting integer sets is several times faster than string sets.
    trigram_hashes = F.transform(
        letter_trigrams(F.col("sku")), lambda trigram: F.xxhash64(trigram)
    )
    titles = across_tasks(titles, "sku").withColumn(
        "tokens", F.sort_array(trigram_hashes)
    )
    titles = checkpoint(titles)
    distinct_sets = (
        titles.filter(F.size("tokens") > 0)
        .groupBy("tokens")
        .agg(F.min(F.when(~F.col("is_query"), F.col("sku"))).alias("match_sku"))
        .withColumn("is_query", F.col("match_sku").isNull())
    )
    token_sets = build_token_sets(distinct_sets, F.col("tokens"))
    exact_matches = token_sets.filter(~F.col("is_query")).select(
        "tokens", "match_sku", F.lit(1.0)
    )
    nearest = nearest_neighbours(token_sets, threshold).select(
        "a.tokens", "b.match_sku", "similarity"
    )
    matched = null_safe_join(
        titles.filter("is_query"),
        hint_shuffle_join(nearest.union(exact_matches)),
        ["tokens"],
        "left",
    )
    return matched.select("sku", "match_sku", "similarity")


def find_near_duplicate_posts(ledger: DataFrame, threshold: float = 0.7) -> DataFrame:
    """Find all near-duplicate post pairs by word trigrams and count the pages using either text."""
    text_pages = ledger.select("post_text", "page_url").distinct()
    page_counts = text_pages.groupBy("post_text").agg(F.count("*").alias("pages"))
    token_sets = build_token_sets(
        across_tasks(page_counts, "post_text"), word_trigrams(F.col("post_text"))
    )
    side_structs = [F.struct(f"{side}.pages", f"{side}.post_text") for side in "ab"]
    pairs = checkpoint(
        find_similar_pairs(token_sets, threshold).select(
            F.least(*side_structs).alias("rarer"),
            F.greatest(*side_structs).alias("commoner"),
            "similarity",
        )
    )
    # Expand only the less frequent text's pages, so a text on every page does not fan out per pair.
    pair_pages = pairs.join(
        hint_shuffle_join(text_pages), F.col("rarer.post_text") == F.col("post_text")
    )
    pair_pages = pair_pages.withColumn("post_text", F.col("commoner.post_text"))
    text_columns = ["rarer.post_text", "commoner.post_text"]
    return (
        pair_pages.join(
            hint_shuffle_join(text_pages.withColumn("has_both", F.lit(True))),
            text_pages.columns,
            "left",
        )
        .groupBy(
            F.least(*text_columns).alias("text_a"),
            F.greatest(*text_columns).alias("text_b"),
            "similarity",
        )
        .agg(
            (F.max("commoner.pages") + F.count_if(F.col("has_both").isNull())).alias(
                "pages"
            )
        )
    )
