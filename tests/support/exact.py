"""Exact reference solutions to similarity, graph and least-squares problems, for small inputs."""

from collections.abc import Hashable, Iterable
from functools import cache

import numpy as np

from tests.support.plain_jobs import group_by


def title_similarity(left: str, right: str) -> float:
    """Return the Jaccard similarity of two titles' character trigrams."""
    return len(_trigrams(left) & _trigrams(right)) / max(
        len(_trigrams(left) | _trigrams(right)), 1
    )


def components(edges: Iterable[tuple[Hashable, Hashable]]) -> set[frozenset]:
    """Return the connected components of an undirected graph."""
    groups = set()
    for edge in edges:
        overlapping = {group for group in groups if not group.isdisjoint(edge)}
        groups = groups - overlapping | {frozenset(edge).union(*overlapping)}
    return groups


def exact_price_levels(prices: list[dict]) -> list[dict]:
    """Compute shop price levels with a dense least-squares solve.

    In the minimum-norm solution, the log levels average 0 within each connected component.
    """
    shops = sorted({row["source"] for row in prices})
    matrix = np.zeros((len(shops), len(shops)))
    target = np.zeros(len(shops))
    product_counts, shared_counts = np.zeros((2, len(shops)), int)
    for observations in group_by(prices, "basepack", "grammage").values():
        by_shop = group_by(observations, "source")
        indices = [shops.index(source) for (source,) in by_shop]
        list_prices = [
            [float(row["list_price"]) for row in shop_rows]
            for shop_rows in by_shop.values()
        ]
        log_prices = np.array(
            [np.log(shop_prices).mean() for shop_prices in list_prices]
        )
        matrix[np.ix_(indices, indices)] += np.eye(len(indices)) - 1 / len(indices)
        target[indices] += log_prices - log_prices.mean()
        product_counts[indices] += 1
        shared_counts[indices] += len(indices) > 1
    levels = np.exp(np.linalg.lstsq(matrix, target, rcond=1e-10)[0])
    columns = ("source", "price_level", "products", "shared_products")
    rows = zip(shops, levels.tolist(), product_counts.tolist(), shared_counts.tolist())
    return [dict(zip(columns, row)) for row in rows]


@cache
def _trigrams(title: str) -> frozenset:
    chars = "".join(title.lower().split())
    return frozenset(zip(chars, chars[1:], chars[2:]))
