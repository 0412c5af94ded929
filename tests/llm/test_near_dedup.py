"""Test near-duplicate clustering against a brute-force all-pairs comparison on synthetic text."""

import random
from collections import Counter
from itertools import combinations

import pytest

from shelfdrift.llm import near_dedup
from shelfdrift.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from tests.llm.corpus import documents, edge_case_rows, random_text, split_words


def brute_force(rows: list[tuple]) -> Counter:
    shingle_sets = []
    for _, text in rows:
        words = split_words(text)
        shingle_sets.append(
            {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}
        )
    labels = list(range(len(rows)))
    for a, b in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and 100 * overlap >= 75 * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            labels = [labels[a] if label == labels[b] else label for label in labels]
    results = Counter()
    for (doc_id, _), shingles, doc_label in zip(rows, shingle_sets, labels):
        member_ids = [
            row[0]
            for row, label in zip(rows, labels)
            if label == doc_label and row[0] is not None
        ]
        min_id = min(member_ids, default=None)
        results[doc_id, len(shingles), min_id, doc_id == min_id] += 1
    return results


def run_near_dedup(
    spark, rows: list[tuple], config: SimilarityConfig = SimilarityConfig()
) -> Counter:
    return Counter(
        map(tuple, find_near_duplicates(documents(spark, rows), config).collect())
    )


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    words = text.split()
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = random_text(rng, 1)
    return " ".join(words)


def test_threshold_transitive_chains_short_texts_and_edge_cases_match_brute_force(
    spark,
):
    rng = random.Random(0)
    texts = [
        "One two",
        "one\tTWO ",
        "two one",
        "É b",
        "é b",
        "a a a a a",
        "a " * 50,
        "a a a a",
    ]
    for n_shingles in (4, 40, 400, 4000):
        for n_shared in (3 * n_shingles // 4, 3 * n_shingles // 4 - 1):
            words = random_text(rng, n_shingles + 4).split()
            texts += [" ".join(words), " ".join(words[: n_shared + 4])]
    texts.append(random_text(rng, 300))
    for _ in range(25):
        texts.append(apply_random_edits(rng, texts[-1], rng.randint(6, 11)))
    rows = list(enumerate(rng.sample(texts, len(texts)))) + edge_case_rows(rng)
    rows += [(None, rows[0][1]), (9100, apply_random_edits(rng, rows[-1][1], 900))]
    assert run_near_dedup(spark, rows) == brute_force(rows)


def test_finds_matches_across_blocks_of_large_canopies(spark):
    rng = random.Random(1)
    passage = random_text(rng, 64)
    texts = [f"{passage} {random_text(rng, rng.randint(9, 19))}" for _ in range(70)]
    original = random_text(rng, 200)
    texts += [apply_random_edits(rng, original, rng.randint(1, 8)) for _ in range(70)]
    rows = list(enumerate(texts))
    expected = brute_force(rows)
    assert 10 < sum(is_canonical for *_, is_canonical in expected) < 100
    assert (
        run_near_dedup(spark, rows, SimilarityConfig(block_shingles=6 * 1024))
        == expected
    )


@pytest.fixture
def shipped(monkeypatch) -> list[int]:
    """Record the number of texts shuffled to tiles in each pass over the canopies."""
    counts_per_pass = []
    original_links = near_dedup._links

    def links_spy(members_df, tiles, config):
        counts_per_pass.append(
            sum(len(row[0]) for row in members_df.select(tiles).collect())
        )
        return original_links(members_df, tiles, config)

    monkeypatch.setattr(near_dedup, "_links", links_spy)
    return counts_per_pass


def with_unique_suffixes(passage: str, lengths: list[int]) -> list[str]:
    """Return one text per length: the passage followed by that many globally unique words."""
    tag = "".join(passage.split()[:3])
    suffixes = (
        [f"{tag}-{n}-{i}" for i in range(length)] for n, length in enumerate(lengths)
    )
    return [" ".join([passage, *suffix]) for suffix in suffixes]


def test_finds_matches_exactly_at_unique_shingle_bound(spark):
    # Two texts that share 60 shingles match if their suffixes total at most 20 words.
    rng = random.Random(5)
    texts = with_unique_suffixes(random_text(rng, 64), [3] + [17] * 40 + [18] * 20)
    texts += with_unique_suffixes(random_text(rng, 64), [10] * 3 + [11] * 60)
    texts += with_unique_suffixes(random_text(rng, 64), [0] + [20] * 5 + [21] * 50)
    rows = list(enumerate(texts))
    expected = brute_force(rows)
    assert sum(is_canonical for *_, is_canonical in expected) == 21 + 61 + 51
    assert (
        run_near_dedup(spark, rows, SimilarityConfig(block_shingles=4 * 1024))
        == expected
    )


def test_outliers_join_large_cluster_through_single_match(spark):
    rows = list(
        enumerate(
            with_unique_suffixes(
                random_text(random.Random(7), 64), [0] + [2] * 80 + [20, 20, 21]
            )
        )
    )
    expected = brute_force(rows)
    assert sum(is_canonical for *_, is_canonical in expected) == 2
    assert (
        run_near_dedup(spark, rows, SimilarityConfig(block_shingles=8 * 1024))
        == expected
    )


def test_shared_passage_does_not_trigger_all_pairs_comparison(spark, shipped):
    rng = random.Random(6)
    texts = with_unique_suffixes(
        random_text(rng, 84), [rng.randint(15, 26) for _ in range(900)]
    )
    texts += [f"{text} twin" for text in texts[:300]]
    result = run_near_dedup(
        spark, list(enumerate(texts)), SimilarityConfig(block_shingles=20 * 1024)
    )
    assert {row[0]: row[2] for row in result} == {n: n % 900 for n in range(1200)}
    # The texts fill 60 blocks, so comparing all block pairs would shuffle each text 59 times.
    assert sum(shipped[1:]) < 3 * 1200


def test_shuffle_volume_is_bounded_for_large_cluster(spark, shipped):
    rng = random.Random(2)
    original = random_text(rng, 200)
    rows = [
        (n, apply_random_edits(rng, original, 1) if n % 3 else original)
        for n in range(1500)
    ]
    result = run_near_dedup(spark, rows, SimilarityConfig(block_shingles=20 * 1024))
    assert {component for _, _, component, _ in result} == {
        0
    } and result.total() == 1500
    assert sum(shipped) < 8 * 1000


def test_keeps_one_row_per_cluster_and_preserves_schema(spark):
    text = random_text(random.Random(3), 50)
    other_text = random_text(random.Random(4), 50)
    rows = [
        (5, text),
        (2, f"{text} x"),
        (2, f"{text} x"),
        (None, text),
        (7, None),
        (8, None),
    ]
    input_df = documents(spark, [*rows, (None, other_text), (None, f"{other_text} y")])
    deduped_df = drop_near_duplicates(input_df)
    assert deduped_df.dtypes == input_df.dtypes
    assert Counter(row.doc_id for row in deduped_df.collect()) == {
        2: 1,
        7: 1,
        8: 1,
        None: 1,
    }


def test_handles_empty_input(spark):
    assert not run_near_dedup(spark, [])
