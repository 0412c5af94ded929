"""Test collocation extraction against a reference n-gram counter on synthetic text."""

import random
import re
from collections import Counter
from unittest import mock

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfdrift.llm import collocations
from shelfdrift.llm.collocations import (
    count_phrases,
    score_collocations,
    top_collocations,
)
from tests.llm.corpus import documents, ascii_lower, edge_case_rows

DOCUMENT_SCHEMA = "doc_id long, text string, lang string"


def make_corpus(rng: random.Random) -> list[tuple]:
    words = [
        "of the",
        "New York City",
        "new york",
        "a",
        "a\x01",
        "b",
        "É",
        "é",
        "x\ty",
        "ha ha ha",
    ]
    words += [*".,;:!?\n\r\x0b\x0c\xa0#", "#756E64", "we hold these truths"]
    languages = ["en", "und", None, "", "a b\n"]
    texts = [
        (n, " ".join(rng.choices(words, k=rng.randint(0, 150)))) for n in range(80)
    ]
    return [(*row, rng.choice(languages)) for row in texts + edge_case_rows(rng)]


def reference_counts(rows: list[tuple], max_words: int) -> Counter:
    counts = Counter()
    for _, text, lang in rows:
        for segment in re.split(r"[.,;:!?\x0A-\x0D]", ascii_lower(text)):
            words = re.findall(r"[^\x20\x09]+", segment)
            for start in range(len(words)):
                for size in range(min(max_words, len(words) - start) + 1):
                    counts[
                        "und" if lang is None else lang,
                        tuple(words[start : start + size]),
                    ] += 1
    return counts


def reference_collocations(counts: Counter, min_count: int, top_k: int) -> list[tuple]:
    candidates = {
        key: freq
        for key, freq in counts.items()
        if len(key[1]) > 1 and freq >= min_count
    }
    scored = {}
    for (lang, words), freq in candidates.items():
        phrase = " ".join(words)
        if not any(
            other_lang == lang
            and 2 * other_freq >= freq
            and f" {phrase} " in f" {' '.join(other_words)} "
            for (other_lang, other_words), other_freq in candidates.items()
            if other_words != words
        ):
            split_points = range(1, len(words))
            split_counts = [
                (counts[lang, words[:k]], counts[lang, words[k:]]) for k in split_points
            ]
            left, right = min(
                split_counts,
                key=lambda pair: 10**6 * freq * freq // (pair[0] * pair[1]),
            )
            row = (
                phrase,
                freq,
                left,
                right,
                counts[lang, ()],
                10**6 * freq * freq // (left * right),
            )
            scored.setdefault(lang, []).append(row)
    return sorted(
        (lang, rank, *row)
        for lang, rows in scored.items()
        for rank, row in enumerate(
            sorted(rows, key=lambda r: (-r[5], -r[1], r[0]))[:top_k], 1
        )
    )


@pytest.fixture
def tiny_tasks(monkeypatch):
    sizes = {
        "SHARD_WORDS": 700,
        "RANGE_BYTES": 5000,
        "LOOKUPS_PER_TASK": 100,
        "MAX_BOUNDS": 30,
    }
    for name, size in sizes.items():
        monkeypatch.setattr(collocations, name, size)


def test_top_collocations_match_reference(spark):
    rows = make_corpus(random.Random(0))
    counts = count_phrases(documents(spark, rows, DOCUMENT_SCHEMA), min_count=3)
    actual = top_collocations(score_collocations(counts), size=40).collect()
    assert len(actual) == 4 * 40
    assert sorted(actual) == reference_collocations(reference_counts(rows, 3), 3, 40)


def test_four_grams_match_reference_with_many_shards_and_ranges(spark, tiny_tasks):
    rows = make_corpus(random.Random(1))
    expected = reference_counts(rows, 4)
    counts = count_phrases(
        documents(spark, rows, DOCUMENT_SCHEMA), max_words=4, min_count=2
    )
    assert len(counts.ranges.bounds) > 10 and counts.ranges.parts > 1
    frequent = [
        (lang, " ".join(words), n) for (lang, words), n in expected.items() if n >= 2
    ]
    assert sorted(counts.phrases().collect()) == sorted(frequent)
    actual = top_collocations(score_collocations(counts), size=10**6).collect()
    assert sorted(actual) == reference_collocations(expected, 2, 10**6)

    lookup_keys = [
        ("en", "of the"),
        (None, "york"),
        ("en", "the unheard of"),
        ("xx", "a"),
        ("en", ""),
    ]
    actual = counts.look_up(
        spark.createDataFrame(lookup_keys, "lang string, words string"), "words"
    )
    assert set(actual.collect()) == {
        (lang, words, expected[lang or "und", tuple(words.split())])
        for lang, words in lookup_keys
    }


def test_common_bigram_prefix_does_not_skew_ranges(spark, monkeypatch):
    monkeypatch.setattr(collocations, "RANGE_BYTES", 10_000)
    docs_df = spark.range(20_000).selectExpr(
        "concat('of the w', id) AS text", "'en' AS lang"
    )
    automata_df = count_phrases(docs_df, min_count=1).automata
    sizes = np.array(automata_df.select(F.size("depths")).collect())
    assert sizes.max() < 0.15 * sizes.sum()


def test_scores_are_exact_beyond_64_bits(spark):
    freq = 3 * 10**13
    left = 9 * 10**13 + 1
    right = 10**14
    rows = [
        ("en", "", 10**15),
        ("en", "x", left),
        ("en", "y", right),
        ("en", "x y", freq),
    ]
    phrases_df = spark.createDataFrame(rows, "lang string, phrase string, count long")
    counts = mock.Mock(**{"phrases.return_value": phrases_df})
    parts_df = phrases_df.withColumnRenamed("phrase", "part")
    counts.look_up = lambda df, column: df.join(parts_df, ["lang", column])
    assert (
        score_collocations(counts).first().score
        == 10**6 * freq * freq // (left * right)
        == 99_999
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, None, None), (2, " . ", "en"), (3, "rare words", "en")]]
)
def test_returns_no_collocations_without_frequent_phrases(spark, rows):
    counts = count_phrases(documents(spark, rows, DOCUMENT_SCHEMA))
    assert top_collocations(score_collocations(counts)).isEmpty()
