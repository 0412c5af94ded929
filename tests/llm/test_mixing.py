"""Test source mixing against exactly computed targets on synthetic documents."""

import math
import random
from collections import defaultdict
from fractions import Fraction
from itertools import cycle

import pytest
from pyspark.sql import functions as F

from shelfdrift.llm import rows as keyed_rows
from shelfdrift.llm.mixing import mix_sources, explode_copies
from tests.llm.corpus import documents, edge_case_rows, uses_python_udf, split_words

SOURCE_TEXT_SCHEMA = "doc_id long, text string, source string"
TOKEN_COUNT_SCHEMA = "doc_id long, tokens long, source string"


def exact_targets(sizes: dict) -> dict:
    weights = dict(
        zip(sorted(sizes, key=lambda name: (name is None, name)), cycle([5, 2, 1]))
    )
    targets, remaining_budget = {}, Fraction(3, 2) * sum(sizes.values())
    while True:
        shares = {
            name: remaining_budget * weight / sum(weights.values())
            for name, weight in weights.items()
        }
        capped_sources = [name for name in shares if shares[name] > 2 * sizes[name]]
        if not capped_sources:
            return targets | shares
        for name in capped_sources:
            targets[name] = 2 * sizes[name]
            remaining_budget -= targets[name]
            del weights[name]


def group_by_source(rows: list) -> dict[str, list]:
    rows_by_source = defaultdict(list)
    for row in rows:
        rows_by_source[row.source].append(row)
    return rows_by_source


@pytest.fixture(scope="module")
def sized(spark):
    rng = random.Random(0)
    sources = ["B", "a", "hot", "hot", "hot", "hot", "é", "￿", "😀", "", None]
    rows = [
        (n, int(rng.lognormvariate(4, 1.3)), rng.choice(sources)) for n in range(4000)
    ]
    return spark.createDataFrame(
        [*rows, (-1, 0, "blank"), (-2, None, "blank")], TOKEN_COUNT_SCHEMA
    )


@pytest.fixture(scope="module")
def mixed(sized) -> list:
    return sorted(mix_sources(sized, [5, 2, 1], F.col("tokens")).collect())


def test_targets_are_allocated_by_weight_and_met_within_half_a_document(mixed):
    rows_by_source = group_by_source(mixed)
    targets = exact_targets(
        {name: sum(row.size for row in rows) for name, rows in rows_by_source.items()}
    )
    for name, rows in rows_by_source.items():
        assert all(row.target == pytest.approx(float(targets[name])) for row in rows)
        assert all(
            math.floor(row.rate) <= row.copies <= math.ceil(row.rate) <= 2
            for row in rows
        )
        deviation = sum(row.size * row.copies for row in rows) - targets[name]
        assert abs(deviation) <= max(row.size for row in rows) / 2


def test_rates_use_one_exponential_tilt_per_source_and_meet_target(mixed):
    tilt_signs = set()
    for rows in group_by_source(mixed).values():
        assert sum(row.size * row.rate for row in rows) == pytest.approx(
            rows[0].target, rel=1e-5
        )
        if tilts := [math.log(row.rate) / row.size for row in rows if 0 < row.rate < 2]:
            assert min(tilts) == pytest.approx(max(tilts))
            tilt_signs.add(tilts[0] > 0)
    assert tilt_signs == {True, False}


def test_result_is_independent_of_partitioning_and_broadcast(sized, mixed, monkeypatch):
    monkeypatch.setattr(keyed_rows, "MAX_BROADCAST_BYTES", 0)
    assert (
        sorted(mix_sources(sized.repartition(5), [5, 2, 1], F.col("tokens")).collect())
        == mixed
    )


def test_handles_edge_cases_with_weights_dataframe(spark):
    input_rows = [(*row, "kept") for row in edge_case_rows(random.Random(1))] + [
        (1, "a b c", "unlisted")
    ]
    weights_df = spark.createDataFrame(
        [("kept", 1.0), ("absent", 9.0)], ["source", "weight"]
    )
    result_df = mix_sources(
        documents(spark, input_rows, SOURCE_TEXT_SCHEMA), weights_df, budget=3.0
    )
    assert not uses_python_udf(result_df)
    for row in (rows := result_df.collect()):
        assert row.size == len(split_words(row.text)) and row.row == "mine"
        assert row.copies == (2 if row.size and row.source == "kept" else 0)
    assert len(rows) == len(input_rows)
    copy_numbers = [row.copy for row in explode_copies(result_df).collect()]
    assert (
        copy_numbers.count(1)
        == copy_numbers.count(2)
        == sum(row.copies for row in rows) / 2
    )


def test_handles_empty_input(spark):
    assert mix_sources(documents(spark, [], SOURCE_TEXT_SCHEMA), [5, 2, 1]).isEmpty()


def test_duplicate_rows_are_rounded_individually(spark):
    input_df = spark.createDataFrame(
        [(1, 4, "web")] * 1000 + [(None, 4, "web")] * 200, TOKEN_COUNT_SCHEMA
    )
    mixed_rows = mix_sources(input_df, [1], F.col("tokens")).collect()
    assert len(mixed_rows) == 1200 and sum(row.copies for row in mixed_rows) == 1800
