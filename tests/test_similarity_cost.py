"""Tests that a similarity join shuffles sets and their prefixes rather than every token or class."""

import random

from pyspark.sql import functions as F

from shelfdrift.operators import joins
from shelfdrift.operators.similarity import find_similar_cross_pairs, build_token_sets
from tests.support.compare import collect_tuples
from tests.support.work import collect_all_shuffles


def test_finds_all_pairs_and_shuffles_few_rows_with_frequent_tokens(spark, monkeypatch):
    monkeypatch.setattr(joins, "ROWS_PER_SLICE", 20)
    rng = random.Random(0)
    input_sets = [set(rng.sample(range(50), 40)) for _ in range(400)]
    df = spark.createDataFrame(
        list(enumerate(map(sorted, input_sets))), "id int, given array<int>"
    )
    token_sets = build_token_sets(df, F.col("given"))
    results = []

    def find_pairs():
        results.append(
            find_similar_cross_pairs(token_sets, 0.8, F.col("id") < 40).selectExpr(
                "a.id a", "b.id b"
            )
        )
        return results[0]

    assert sum(count for _, count in collect_all_shuffles(find_pairs)) < sum(
        map(len, input_sets)
    )
    expected = [
        (a, b)
        for a in range(40)
        for b in range(40, 400)
        if len(input_sets[a] & input_sets[b]) >= 36
    ]
    assert expected and sorted(collect_tuples(results[0])) == expected
