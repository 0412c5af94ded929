"""Unsupervised theme detection for competitors' posts, such as offers, launches and contests.

Posts are clustered by their words into more clusters than there are themes, and clusters with the
same distinctive words are then merged. This determines the number of themes and makes the result
less sensitive to k-means initialization. Feature hashing lets every word contribute, regardless of
vocabulary size.
"""

import logging
from typing import NamedTuple

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfdrift.analytics.social import POST_KEY
from shelfdrift.functions.dates import week_start
from shelfdrift.operators.joins import hint_shuffle_join
from shelfdrift.sources.workspace import checkpoint

# Merge clusters whose deviations from the mean post vector have at least this cosine similarity.
MERGE_COSINE_THRESHOLD = 0.3
THEME_NAME_WORDS = 3
# If a few words account for most of a group's deviation, its posts only share boilerplate such as
# "stay tuned". Those words are dropped and the posts are reclustered.
TYPICAL_WORD_SHARE = 0.15
TYPICAL_PHRASE_SHARE = 0.7
# A word is page-specific, like a brand name, if all other pages combined use it at less than this
# fraction of the rate expected from their post counts.
SHARED_WORD_RATE = 0.4
NO_THEME = "(no theme)"

_LOG = logging.getLogger(__name__)


class _Theme(NamedTuple):
    clusters: list[int]
    typical_features: list[int]
    stock_features: list[int]


def assign_post_themes(
    post_history_df: DataFrame,
    num_clusters: int = 12,
    num_features: int = 2**16,
    tolerance: float = 0.01,
    max_iter: int = 200,
    seed: int = 1,
) -> DataFrame:
    """Return one row per post with its ``week`` and a ``theme`` named after the theme's top words.

    Each post's earliest text is used. K-means runs until none of the ``num_clusters`` centroids
    moves by more than ``tolerance``, and is rerun until no group is defined by boilerplate alone.
    """
    first_text = F.min(F.struct("report_time", "post_text"))["post_text"]
    words = F.array_distinct(
        F.regexp_extract_all(F.lower("text"), F.lit(r"[\p{L}\p{M}]{3,}"), 0)
    )
    posts_df = checkpoint(
        post_history_df.groupBy(*POST_KEY)
        .agg(
            week_start(F.min("post_date_refined")).alias("week"),
            first_text.alias("text"),
        )
        .select(*POST_KEY, "week", words.alias("words"))
    )
    # HashingTF hashes integers the same way as ``hash``, so features can be mapped back to words.
    term = F.hash("word")
    hash_cols = {"term": term, "feature": F.pmod(F.hash(term), F.lit(num_features))}
    post_words_df = checkpoint(_extract_shared_words(posts_df).withColumns(hash_cols))
    kmeans = KMeans(
        k=num_clusters, seed=seed, tol=tolerance, maxIter=max_iter, solver="row"
    )
    labels_df = posts_df.select(*POST_KEY, F.lit(NO_THEME).alias("theme"))
    while not post_words_df.isEmpty():
        clustered_df, themes = _cluster_posts(post_words_df, kmeans, num_features)
        boilerplate_features = [
            feature for theme in themes for feature in theme.stock_features
        ]
        if (
            not boilerplate_features
            or sum(not theme.stock_features for theme in themes) < 2
        ):
            labels_df = _name_themes(clustered_df, themes, post_words_df)
            break
        post_words_df = post_words_df.filter(
            ~F.col("feature").isin(boilerplate_features)
        )
    return (
        posts_df.drop("words")
        .join(hint_shuffle_join(labels_df), POST_KEY, "left")
        .fillna({"theme": NO_THEME})
    )


def compute_theme_shares(post_themes_df: DataFrame) -> DataFrame:
    """Compute each theme's post count and share per page and week; undated posts have a null week."""
    counts_df = post_themes_df.groupBy("page_url", "week", "theme").agg(
        F.count("*").alias("posts")
    )
    total_posts = F.sum("posts").over(Window.partitionBy("page_url", "week"))
    return counts_df.withColumn("share", F.col("posts") / total_posts)


def _extract_shared_words(posts_df: DataFrame) -> DataFrame:
    """Return one row per post and ``word``, keeping recurring words that are not page-specific."""
    post_words_df = posts_df.select(*POST_KEY, F.explode("words").alias("word"))
    other_pages_share = 1 - F.count("*") / max(posts_df.count(), 1)
    pages_df = posts_df.groupBy("page_url").agg(other_pages_share.alias("elsewhere"))
    min_posts = F.col("count") / (1 - SHARED_WORD_RATE * F.col("elsewhere"))
    shared_words_df = (
        post_words_df.groupBy("word", "page_url")
        .count()
        .join(hint_shuffle_join(pages_df), "page_url")
        .groupBy("word")
        .agg(F.sum("count").alias("posts"), F.max(min_posts).alias("needed"))
        .filter("posts >= 2 AND posts >= needed")
    )
    return post_words_df.join(
        hint_shuffle_join(checkpoint(shared_words_df)), "word", "left_semi"
    )


def _cluster_posts(
    post_words_df: DataFrame, kmeans: KMeans, num_features: int
) -> tuple[DataFrame, list[_Theme]]:
    """Cluster the posts that have words; return them with a ``prediction`` column, and the themes."""
    terms_df = post_words_df.groupBy(*POST_KEY).agg(
        F.collect_list("term").alias("terms")
    )
    counts_df = HashingTF(
        inputCol="terms", outputCol="counts", numFeatures=num_features
    ).transform(terms_df)
    vectors_df = Normalizer(inputCol="counts", outputCol="features").transform(
        counts_df
    )
    vectors_df = checkpoint(
        vectors_df.select(*POST_KEY, "features").sortWithinPartitions(*POST_KEY)
    )
    model = kmeans.fit(vectors_df)
    if model.summary.numIter >= kmeans.getMaxIter():
        _LOG.warning("the clusters had not settled after %d steps", kmeans.getMaxIter())
    centroids = np.array(model.clusterCenters())
    weights = np.maximum(model.summary.clusterSizes[: len(centroids)], 1)
    return model.transform(vectors_df), _merge_similar_clusters(centroids, weights)


def _name_themes(
    clustered_df: DataFrame, themes: list[_Theme], post_words_df: DataFrame
) -> DataFrame:
    """Name each theme by mapping its top features to their most frequent words in its own posts."""
    cluster_themes = sorted(
        (cluster, theme_id)
        for theme_id, theme in enumerate(themes)
        for cluster in theme.clusters
    )
    theme_id_col = F.get(
        F.lit([theme_id for _, theme_id in cluster_themes]), "prediction"
    )
    post_themes_df = clustered_df.select(*POST_KEY, theme_id_col.alias("no"))
    top_features = [feature for theme in themes for feature in theme.typical_features]
    top_words_df = (
        post_themes_df.join(
            hint_shuffle_join(
                post_words_df.filter(F.col("feature").isin(top_features))
            ),
            POST_KEY,
        )
        .groupBy("no", "feature", "word")
        .count()
        .groupBy("no", "feature")
        .agg(F.max(F.struct("count", "word"))["word"])
    )
    word_lookup = {
        (theme_id, feature): word for theme_id, feature, word in top_words_df.collect()
    }
    theme_names = [
        ", ".join(
            filter(
                None,
                (
                    word_lookup.get((theme_id, feature))
                    for feature in theme.typical_features
                ),
            )
        )
        for theme_id, theme in enumerate(themes)
    ]
    return post_themes_df.select(
        *POST_KEY, F.get(F.lit(theme_names), "no").alias("theme")
    )


def _merge_similar_clusters(centroids: np.ndarray, weights: np.ndarray) -> list[_Theme]:
    """Merge the two most similar cluster groups until no pair meets the cosine threshold."""
    global_mean = np.average(centroids, axis=0, weights=weights)
    groups = [[cluster] for cluster in range(len(centroids))]
    while True:
        deviations = np.array(
            [np.average(centroids[g], 0, weights[g]) - global_mean for g in groups]
        )
        directions = deviations / np.maximum(
            np.linalg.norm(deviations, axis=1, keepdims=True), 1e-12
        )
        similarities = np.triu(directions @ directions.T, k=1)
        if similarities.max() < MERGE_COSINE_THRESHOLD:
            break
        target_idx, source_idx = np.unravel_index(
            similarities.argmax(), similarities.shape
        )
        groups[target_idx] += groups.pop(source_idx)
    themes = []
    for clusters, direction in zip(groups, directions):
        top_features = np.lexsort((-global_mean, -direction))[:THEME_NAME_WORDS]
        shares = np.maximum(direction, 0) ** 2
        shares /= max(shares.sum(), 1e-12)
        dominant_features = np.flatnonzero(shares > TYPICAL_WORD_SHARE)
        boilerplate_features = (
            dominant_features.tolist()
            if shares[dominant_features].sum() > TYPICAL_PHRASE_SHARE
            else []
        )
        themes.append(_Theme(clusters, top_features.tolist(), boilerplate_features))
    return themes
