"""Cluster each market's log unit prices into budget, middle and premium tiers.

Each task receives a histogram of one market and finds the optimal splits at bin boundaries.
Splitting inside a bin of n products and width w could lower the square root of the cost (the sum of
squared errors) by at most ``sqrt(4 * n) * w``. Bins are refined until this bound is negligible for
all of them, which guarantees a cost within 3% of the optimum regardless of data size or outliers.
"""

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfdrift.analytics.products import PRODUCT_KEY
from shelfdrift.operators.joins import null_safe_join, hint_shuffle_join
from shelfdrift.operators.ranking import compute_exact_medians
from shelfdrift.sources.workspace import materialize

# Approximate number of bins added per pass to a market that needs refinement.
BINS_PER_PASS = 4096
NEGLIGIBLE_COST_SHARE = 1 / 40_000

_MARKET_KEY = ["keyword", "unit"]
_BIN_TIER_SCHEMA = "keyword string, unit string, cell long, low double, high double, tier int, parts int"


def split_into_tiers(unit_prices: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Return each keyword's products with their median unit price and a ``tier`` from 1 to 3."""
    median_prices = compute_exact_medians(
        unit_prices, [*PRODUCT_KEY, "unit"], "unit_price"
    )
    products = null_safe_join(
        snapshots.select("keyword", *PRODUCT_KEY).distinct(),
        hint_shuffle_join(median_prices),
        PRODUCT_KEY,
    )
    return with_tiers(
        products.selectExpr("keyword", *PRODUCT_KEY, "unit", "median AS unit_price")
    )


def with_tiers(products: DataFrame) -> DataFrame:
    """Add the ``tier`` of each ``unit_price`` within its keyword and unit."""
    price = F.col("log_price")
    low = F.col("low")
    high = F.col("high")
    # Round so that floating-point error from division cannot separate equal prices.
    log_price = F.round(F.log("unit_price"), 9).alias("log_price")
    pending = materialize(products.select("*", log_price, F.expr("0L AS cell")))
    tiered_dfs = []
    while not tiered_dfs or not pending.isEmpty():
        bins = pending.groupBy(*_MARKET_KEY, "cell").agg(
            F.count("*").alias("products"),
            F.avg(price).alias("mean"),
            F.var_pop(price).alias("variance"),
            F.min(price).alias("low"),
            F.max(price).alias("high"),
        )
        bin_tiers = bins.groupBy(*_MARKET_KEY).applyInArrow(
            _assign_bin_tiers, _BIN_TIER_SCHEMA
        )
        joined = materialize(
            null_safe_join(
                pending, hint_shuffle_join(bin_tiers), [*_MARKET_KEY, "cell"]
            )
        )
        tiered_dfs.append(
            joined.filter("tier IS NOT NULL").select(*products.columns, "tier")
        )
        sub_bin = F.floor(F.try_divide(price - low, high - low) * F.col("parts"))
        rebinned = joined.filter("tier IS NULL").withColumn(
            "cell", F.xxhash64("cell", sub_bin)
        )
        pending = rebinned.select(*pending.columns)
    return reduce(DataFrame.union, tiered_dfs)


def find_optimal_splits(counts: np.ndarray, totals: np.ndarray) -> list[int]:
    """Return the start indices of tiers 2 and 3 that minimise squared error over sorted bins.

    This is equivalent to maximising the sum of ``total ** 2 / count`` over the tiers.
    """
    num_bins = len(counts)
    if num_bins <= 3:
        return list(range(1, num_bins))
    cum_counts, cum_totals = (
        np.concatenate([[0], np.cumsum(values)]) for values in (counts, totals)
    )

    def score_segment(start, end):
        return (cum_totals[end] - cum_totals[start]) ** 2 / (
            cum_counts[end] - cum_counts[start]
        )

    def find_best_split(middle_start: int) -> tuple[float, int, int]:
        premium_starts = np.arange(middle_start + 1, num_bins)
        scores = (
            score_segment(0, middle_start)
            + score_segment(middle_start, premium_starts)
            + score_segment(premium_starts, num_bins)
        )
        return scores.max(), middle_start, int(premium_starts[scores.argmax()])

    return list(max(map(find_best_split, range(1, num_bins - 1)))[1:])


def _assign_bin_tiers(histogram: pa.Table) -> pa.Table:
    """Assign a ``tier`` to each bin of one market.

    While any bin is too coarse to meet the error bound, all tiers are null and ``parts`` gives the
    number of sub-bins to split each bin into.
    """
    bins = histogram.sort_by("low")
    counts, means, variances, lows, highs = (
        bins[name].to_numpy()
        for name in ("products", "mean", "variance", "low", "high")
    )
    means = means - np.average(means, weights=counts)
    tiers = np.searchsorted(
        find_optimal_splits(counts, counts * means), np.arange(len(counts)), "right"
    )
    centroids = np.bincount(tiers, counts * means) / np.bincount(tiers, counts)
    cost = counts @ (variances + (means - centroids[tiers]) ** 2)
    is_coarse = counts * (highs - lows) ** 2 > NEGLIGIBLE_COST_SHARE * cost
    num_sub_bins = is_coarse * max(2, BINS_PER_PASS // max(1, is_coarse.sum()))
    masked_tiers = pa.array(tiers + 1, pa.int32(), np.full(len(tiers), is_coarse.any()))
    bin_tiers = bins.select([*_MARKET_KEY, "cell", "low", "high"]).append_column(
        "tier", masked_tiers
    )
    return bin_tiers.append_column("parts", pa.array(num_sub_bins, pa.int32()))
