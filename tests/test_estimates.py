"""Tests that sketches, similarity searches and model fits stay within their stated error bounds."""

import math
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from shelfdrift.models.price_tiers import find_optimal_splits
from tests.support.compare import assert_same_rows, collect_tuples
from tests.support.exact import exact_price_levels, title_similarity
from tests.support.expected import sql_result
from tests.support.marks import parametrize_jobs
from tests.support.plain_jobs import group_by, select_columns
from tests.support.tables import read_rows

LARGER_AND_EDGE_CASE_FOLDERS = ("larger", "odd")


def within_cluster_sum_of_squares(log_prices: np.ndarray, splits) -> float:
    return sum(
        len(cluster) * cluster.var()
        for cluster in np.split(log_prices, splits)
        if len(cluster)
    )


@parametrize_jobs("approx_assortment_size", folders=LARGER_AND_EDGE_CASE_FOLDERS)
def test_distinct_title_counts_are_within_tolerance(rows, data_dir):
    titles = defaultdict(list)
    for row in filter(lambda row: row["sku"], sql_result(data_dir, "raw_listings")):
        day = row["snapshot_date"]
        for keyword in (row["keyword"], None):
            for week in (day.fromordinal(day.toordinal() - day.weekday()), None):
                titles[keyword, week].append(row["sku"])
    assert Counter(collect_tuples(rows, "keyword", "week")) == Counter(list(titles))
    for row in rows:
        group_titles = titles[row["keyword"], row["week"]]
        assert row["listings"] == len(group_titles)
        assert row["titles"] == pytest.approx(len(set(group_titles)), rel=0.03, abs=1)


@parametrize_jobs("approx_price_quantiles", folders=LARGER_AND_EDGE_CASE_FOLDERS)
def test_quantiles_are_observed_prices_within_rank_tolerance(rows, data_dir):
    prices = defaultdict(list)
    for card in sql_result(data_dir, "priced_cards"):
        if effective_price := (
            card["list_price"] if card["offer_price"] is None else card["offer_price"]
        ):
            prices[card["keyword"], card["week"]].append(effective_price)
    assert collect_tuples(rows, "keyword", "week") == sorted(prices)
    for row in rows:
        group = prices[row["keyword"], row["week"]]
        assert row["prices"] == len(group)
        for percentile in (10, 50, 90):
            estimate = row[f"p{percentile}"]
            assert estimate in group
            assert 100 * sum(price < estimate for price in group) <= (
                percentile + 1
            ) * len(group)
            assert 100 * sum(price <= estimate for price in group) >= (
                percentile - 1
            ) * len(group)


@parametrize_jobs("similar_titles", folders=("sample", *LARGER_AND_EDGE_CASE_FOLDERS))
def test_title_matching_meets_recall_target(rows, data_dir):
    queries, catalogue = (
        {row["sku"] for row in read_rows(data_dir, f"{profile}_listings") if row["sku"]}
        for profile in ("darkstore", "marketplace")
    )
    assert sorted(row["sku"] for row in rows) == sorted(queries)
    within_tolerance = []
    for row in rows:
        scores = {title: title_similarity(row["sku"], title) for title in catalogue}
        best_score = max(scores.values())
        match_score = scores.get(row["match_sku"])
        assert row["similarity"] == match_score and (
            match_score is None or match_score >= 0.6
        )
        if best_score == 1:
            assert match_score == 1
        elif best_score >= 0.6:
            within_tolerance.append(
                match_score is not None and match_score >= best_score - 0.05
            )
    assert sum(within_tolerance) >= math.floor(0.95 * len(within_tolerance))


@parametrize_jobs("shop_price_levels", folders=LARGER_AND_EDGE_CASE_FOLDERS)
def test_price_levels_match_least_squares_solution(rows, data_dir):
    expected = exact_price_levels(sql_result(data_dir, "product_prices"))
    count_columns = ("source", "products", "shared_products")
    assert collect_tuples(rows, *count_columns) == collect_tuples(
        expected, *count_columns
    )
    expected_levels = dict(collect_tuples(expected, "source", "price_level"))
    assert dict(collect_tuples(rows, "source", "price_level")) == pytest.approx(
        expected_levels, rel=2e-4
    )


@parametrize_jobs("price_tiers", folders=("sample", "odd"))
def test_tiers_minimize_within_cluster_variance_per_market(rows, data_dir):
    unit_prices = group_by(sql_result(data_dir, "unit_prices"), "basepack", "grammage")
    products = group_by(
        sql_result(data_dir, "build_snapshots"), "keyword", "basepack", "grammage"
    )
    expected = [
        select_columns(observations, "basepack", "grammage", "unit")[0]
        | {
            "keyword": keyword,
            "unit_price": float(np.median([obs["unit_price"] for obs in observations])),
        }
        for keyword, *product in products
        if (observations := unit_prices[tuple(product)])
    ]
    assert_same_rows(select_columns(rows, *expected[0]), expected)
    for market in group_by(rows, "keyword", "unit").values():
        prices, tiers = zip(*sorted((row["unit_price"], row["tier"]) for row in market))
        assert list(tiers) == sorted(tiers) and set(tiers) == set(
            range(1, max(tiers) + 1)
        )
        assert len(set(zip(prices, tiers))) == len(set(prices)) and max(tiers) <= 3
        log_prices = np.log(prices)
        min_cost = min(
            within_cluster_sum_of_squares(log_prices, splits)
            for splits in combinations(range(len(log_prices) + 1), 2)
        )
        assert (
            within_cluster_sum_of_squares(log_prices, np.searchsorted(tiers, [2, 3]))
            <= min_cost + 1e-9
        )


def test_optimal_splits_weight_bins_by_count():
    rng = np.random.default_rng(3)
    for num_bins in range(4, 30):
        values = np.sort(rng.normal(size=num_bins))
        counts = rng.integers(1, 50, num_bins)
        log_prices, offsets = np.repeat(values, counts), np.cumsum(counts) - counts
        min_cost = min(
            within_cluster_sum_of_squares(log_prices, splits)
            for splits in combinations(offsets, 2)
        )
        assert within_cluster_sum_of_squares(
            log_prices, offsets[find_optimal_splits(counts, values * counts)]
        ) == pytest.approx(min_cost)
