"""Order-independent comparison of results as multisets of rows."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame


def collect_dicts(result: DataFrame | list[dict]) -> list[dict]:
    """Collect a result as a list of dictionaries."""
    return result if isinstance(result, list) else result.toArrow().to_pylist()


def collect_tuples(result: DataFrame | list[dict], *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, nulls first."""
    tuples = [
        tuple(row[name] for name in columns or row) for row in collect_dicts(result)
    ]
    return sorted(tuples, key=_sort_key)


def assert_same_rows(
    actual: DataFrame | list[dict], expected: DataFrame | list[dict]
) -> None:
    """Assert equal columns and rows, counting duplicates and comparing floats with a tolerance."""
    actual = collect_dicts(actual)
    expected = collect_dicts(expected)
    columns = sorted((expected or actual or [{}])[0])
    assert not actual or sorted(actual[0]) == columns
    count_message = f"{len(actual)} rows, expected {len(expected)}"
    for got, wanted in zip(
        collect_tuples(actual, *columns), collect_tuples(expected, *columns)
    ):
        assert all(
            map(_values_match, got, wanted)
        ), f"{count_message}\n{columns}\n{got}\nexpected\n{wanted}"
    assert len(actual) == len(expected), count_message


def area_under_curve(labels: Sequence[int], scores: Sequence[float]) -> float:
    """Return ROC AUC: the probability that a positive outscores a negative, ties counting half."""
    counts_by_score = {}
    for label, score in zip(labels, scores):
        counts_by_score.setdefault(score, [0, 0])[label] += 1
    concordant_pairs = negatives = 0
    for _, (tied_negatives, positives) in sorted(counts_by_score.items()):
        concordant_pairs += positives * (negatives + tied_negatives / 2)
        negatives += tied_negatives
    return concordant_pairs / (negatives * sum(labels))


def _sort_key(row: tuple) -> tuple:
    non_float_key = [
        (v is not None, 0 if v is None or isinstance(v, float) else v) for v in row
    ]
    return non_float_key, [value for value in row if isinstance(value, float)]


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
