"""Test iterative operators and similarity joins against brute force on adversarial data."""

import random
from decimal import Decimal
from fractions import Fraction
from itertools import combinations, pairwise

import pytest
from pyspark.sql import functions as F

from shelfdrift.analytics.matching import match_closest_titles, cluster_products
from shelfdrift.analytics.pack_sizes import pack_size_lineage
from shelfdrift.models.price_levels import shop_price_levels
from shelfdrift.operators import joins
from shelfdrift.operators.components import connected_components
from shelfdrift.operators.similarity import (
    find_similar_cross_pairs,
    find_similar_pairs,
    build_token_sets,
)
from tests.support.compare import collect_dicts, collect_tuples
from tests.support.exact import components, exact_price_levels, title_similarity
from tests.support.plain_jobs import group_by


def make_set_families(seed: int) -> list[frozenset[str]]:
    """Generate sets of 0 to 30 tokens, with variants above and below any similarity threshold."""
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(60)]
    token_sets = {frozenset()}
    for size in range(1, 30):
        base_tokens = rng.sample(vocabulary, size)
        for _ in range(5):
            sampled_tokens = rng.sample(base_tokens, max(size - rng.randrange(4), 0))
            token_sets.add(
                frozenset(sampled_tokens + rng.sample(vocabulary, rng.randrange(3)))
            )
    return sorted(token_sets, key=sorted)


def brute_force_similar_pairs(
    token_sets: list[frozenset], threshold: Fraction
) -> list[tuple[int, int]]:
    return [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(token_sets), 2)
        if len(a & b) >= threshold * len(a | b)
    ]


def partition(df, member_col: str, label_col: str) -> set[frozenset]:
    groups = group_by(collect_dicts(df), label_col).values()
    return {frozenset(row[member_col] for row in group) for group in groups}


@pytest.mark.parametrize(
    ("threshold", "rows_per_slice"),
    [(Fraction(7, 10), joins.ROWS_PER_SLICE), (Fraction(1, 2), 3)],
)
def test_similarity_join_finds_all_pairs(spark, monkeypatch, threshold, rows_per_slice):
    monkeypatch.setattr(joins, "ROWS_PER_SLICE", rows_per_slice)
    token_sets = make_set_families(1)
    rows = [(n, n % 3 or None, sorted(words)) for n, words in enumerate(token_sets)]
    df = spark.createDataFrame(rows, "n int, block int, words array<string>")
    sets_df = build_token_sets(df, F.col("words"))
    expected = brute_force_similar_pairs(token_sets, threshold)

    def collect_id_pairs(pairs_df) -> list[tuple]:
        return sorted(
            tuple(sorted(pair)) for pair in pairs_df.select("a.n", "b.n").collect()
        )

    assert collect_id_pairs(find_similar_pairs(sets_df, float(threshold))) == expected
    cross_pairs_df = find_similar_cross_pairs(
        sets_df, float(threshold), F.col("n") % 2 == 0, within=["block"]
    )
    assert collect_id_pairs(cross_pairs_df) == [
        (i, j) for i, j in expected if (j - i) % 6 == 3
    ]


@pytest.mark.parametrize("rows_per_slice", [joins.ROWS_PER_SLICE, 3])
def test_clusters_of_short_and_long_names_are_exact(spark, monkeypatch, rows_per_slice):
    monkeypatch.setattr(joins, "ROWS_PER_SLICE", rows_per_slice)
    token_sets = make_set_families(2) + [
        frozenset(map(str, range(n, n + 9))) for n in range(40)
    ]
    names = [" ".join(sorted(words)) for words in token_sets]
    edges = [
        (names[i], names[j])
        for i, j in brute_force_similar_pairs(token_sets, Fraction(4, 5))
    ]
    listings_df = spark.createDataFrame(zip(names), "basepack string").withColumn(
        "source", F.lit("a")
    )
    clusters = partition(cluster_products(listings_df), "basepack", "cluster_name")
    assert clusters == components([*edges, *zip(names, names)])


@pytest.mark.parametrize("shared_words", [8, 20])
def test_clusters_large_near_duplicate_group_without_pairwise_comparison(
    spark, shared_words
):
    common_prefix = " ".join(f"w{i}" for i in range(shared_words))
    names_df = spark.range(12_000).select(
        F.format_string(f"{common_prefix} x%d", "id").alias("basepack"),
        F.lit("shop").alias("source"),
    )
    assert collect_tuples(cluster_products(names_df).groupBy("members").count()) == [
        (12_000, 12_000)
    ]


def test_title_matching_in_full_buckets_is_accurate_and_independent_of_partitioning(
    spark,
):
    rng = random.Random(4)
    titles = [
        "Fine Black Tea " + "".join(rng.choices("abcde", k=9)) for _ in range(300)
    ]
    dfs = [
        spark.createDataFrame(zip(subset), "sku string")
        for subset in (titles[:60], titles[60:])
    ]
    matches = sorted(match_closest_titles(*dfs).collect())
    assert matches == sorted(
        match_closest_titles(*(df.repartition(5) for df in dfs)).collect()
    )
    for row in matches:
        max_similarity = max(title_similarity(row.sku, title) for title in titles[60:])
        if max_similarity >= 0.6:
            assert (
                row.similarity
                == title_similarity(row.sku, row.match_sku)
                >= max_similarity - 0.05
            )


def test_connected_components_of_chain_star_and_cycle(spark):
    star_edges = [(500, leaf) for leaf in range(501, 700)]
    edges = [*pairwise(range(200)), *star_edges, (900, 901), (901, 900)]
    edges_df = spark.createDataFrame([*edges, (999, 999)], "a bigint, b bigint")
    assert partition(connected_components(edges_df), "node", "component") == components(
        edges
    )


def test_lineage_selects_largest_original_size_and_shortest_path(spark):
    size_changes = [*pairwise(range(100, 60, -1)), (100, 90), (200, 70)]
    rows = [("soap", "g", Decimal(old), Decimal(new)) for old, new in size_changes]
    schema = "basepack string, unit string, old_amount decimal(18,6), new_amount decimal(18,6)"
    lineage_df = pack_size_lineage(spark.createDataFrame(rows, schema))
    assert collect_tuples(
        lineage_df, "amount", "original_amount", "shrinks", "is_last"
    ) == [
        *((amount, 200, 71 - amount, amount == 61) for amount in range(61, 71)),
        *((amount, 100, 91 - amount, False) for amount in range(71, 91)),
        *((amount, 100, 100 - amount, False) for amount in range(91, 100)),
    ]


def test_price_levels_of_chain_disconnected_pair_and_isolated_shop(spark):
    listings = [
        (f"s{n + offset}", f"p{n}", 10.0 + (n + 1) * offset)
        for n in range(7)
        for offset in (0, 1)
    ]
    listings += [("x", "q", 10.0), ("y", "q", 40.0), ("lone", "r", 99.0)]
    prices = [
        dict(zip(("source", "basepack", "list_price"), row), grammage=None)
        for row in listings
    ]
    schema = "source string, basepack string, grammage string, list_price double"
    levels_df = shop_price_levels(spark.createDataFrame(prices, schema))
    expected = dict(collect_tuples(exact_price_levels(prices), "source", "price_level"))
    assert (expected["x"], expected["y"], expected["lone"]) == pytest.approx(
        (0.5, 2, 1)
    )
    assert dict(collect_tuples(levels_df, "source", "price_level")) == pytest.approx(
        expected, rel=2e-4
    )
