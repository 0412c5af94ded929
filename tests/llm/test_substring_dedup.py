"""Tests for suffix sorting and substring deduplication against brute force, on synthetic texts."""

import random
import tracemalloc
from collections import Counter
from itertools import pairwise
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfdrift.llm import rows as keyed_rows
from shelfdrift.llm import substring_dedup
from shelfdrift.llm.induced_sort import COMMON, POSITION, iter_sorted_suffixes
from shelfdrift.llm.spill import SpillContext
from shelfdrift.llm.substring_dedup import remove_repeats
from tests.llm.corpus import documents, edge_case_rows, random_text, split_words


def brute_force(rows: list[tuple], size: int) -> Counter:
    texts = [(text or "").encode() for _, text in rows]
    counts = Counter(
        text[i : i + size] for text in texts for i in range(len(text) - size + 1)
    )
    results = Counter()
    for (doc_id, _), text in zip(rows, texts):
        duplicate_mask = np.zeros(len(text), bool)
        for i in range(len(text) - size + 1):
            if counts[text[i : i + size]] > 1:
                duplicate_mask[i : i + size] = True
        boundaries = np.flatnonzero(
            np.diff(duplicate_mask, prepend=False, append=False)
        ).tolist()
        deduped = np.frombuffer(text, np.uint8)[~duplicate_mask].tobytes()
        results[doc_id, deduped, tuple(zip(boundaries[::2], boundaries[1::2]))] += 1
    return results


def run_substring_dedup(spark, rows: list[tuple], size: int, **options) -> Counter:
    result = remove_repeats(documents(spark, rows), size, **options).collect()
    assert all(row.row == row["_id"] == "mine" for row in result)
    return Counter(
        (row.doc_id, bytes(row.kept), tuple(map(tuple, row.spans))) for row in result
    )


@settings(max_examples=120, deadline=None)
@given(
    unit=st.lists(st.sampled_from([1, 1, 1, 2, 2, 3, 9]), max_size=40),
    repeats=st.integers(1, 4),
    cap=st.sampled_from([1, 2, 7, 300]),
    block=st.sampled_from([2, 9, 1000]),
)
def test_suffix_order_and_lcp_match_naive_sort(unit, repeats, cap, block):
    text = unit * repeats + [0]
    blocks = iter_sorted_suffixes(
        np.array(text, np.uint16), 10, cap, SpillContext(None, block)
    )
    tuples = np.hstack([np.zeros((3, 0), int), *blocks])
    order = sorted(range(len(text) - 1), key=lambda i: text[i:], reverse=True)
    lcp = [
        min(cap, len(commonprefix([text[a:], text[b:]]))) for a, b in pairwise(order)
    ]
    assert tuples[POSITION].tolist() == order
    assert tuples[COMMON, 1:].tolist() == lcp


def test_large_text_spills_to_disk_with_bounded_memory(tmp_path):
    text = np.append(np.random.default_rng(0).integers(1, 5, 600_000), 0).astype(
        np.uint8
    )
    data = text.tobytes()
    count = 0
    previous_prefix = b"\xff"
    tracemalloc.start()
    for tuples in iter_sorted_suffixes(
        text, 5, 50, SpillContext(str(tmp_path), block=8192)
    ):
        prefix = data[tuples[POSITION, 0] :][:50]
        assert prefix <= previous_prefix
        count = count + tuples.shape[1]
        previous_prefix = prefix
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert count == len(text) - 1
    all_tuples_bytes = count * tuples[:, 0].nbytes
    assert peak_bytes < all_tuples_bytes / 3
    assert not list(tmp_path.iterdir())


def test_handles_length_threshold_duplicates_and_edge_cases(spark):
    rng = random.Random(0)
    exact, short, long = (
        random_text(rng, 200, "abcdef")[:size] for size in (400, 399, 900)
    )
    rows = [
        (1, f"{random_text(rng, 50)}<{exact}>{random_text(rng, 70)}"),
        (2, f"({exact})"),
        (3, f"<{short}>{random_text(rng, 90)}"),
        (4, f"{random_text(rng, 90)}({short})"),
        (5, f"{long}é{random_text(rng, 100)}{long}è"),
        (6, "z" * 400),
        (7, "y" * 401),
        (8, "ab " * 3000),
        (9, exact[:200]),
        (10, exact[200:]),
        *edge_case_rows(rng),
    ]
    rows.append((11, rows[-1][1][61_000:63_000]))
    assert run_substring_dedup(spark, rows, 400) == brute_force(rows, 400)


@pytest.mark.parametrize("size", [1, 11])
def test_handles_small_alphabet_with_dense_repeats(spark, tmp_path, size):
    rng = random.Random(size)
    rows = [(n, "".join(rng.choices("ab", k=rng.randint(0, 60)))) for n in range(60)]
    result = run_substring_dedup(
        spark, rows, size, shard_bytes=500, spill_dir=str(tmp_path)
    )
    assert result == brute_force(rows, size)


def test_splits_frequent_passage_until_no_anchor_is_skewed(spark, monkeypatch):
    max_group_sizes = []
    original_sort = substring_dedup._sorted_repeats

    def spy_sorted_repeats(segments_df, *args):
        max_group_sizes.append(
            segments_df.groupBy("anchor").count().groupBy().max("count").first()[0]
        )
        return original_sort(segments_df, *args)

    monkeypatch.setattr(substring_dedup, "_sorted_repeats", spy_sorted_repeats)
    monkeypatch.setattr(substring_dedup, "MAX_VARIANTS", 6)
    monkeypatch.setattr(keyed_rows, "MAX_BROADCAST_IDS", 0)
    rng = random.Random(1)
    passages = random_text(rng, 30), random_text(rng, 30)[:55]
    rows = [
        (n, random_text(rng, 20) + passages[n % 2] + random_text(rng, 20))
        for n in range(300)
    ]
    assert run_substring_dedup(spark, rows, 60) == brute_force(rows, 60)
    assert len(max_group_sizes) > 1 and max(max_group_sizes) <= 6


def test_handles_empty_input(spark):
    assert not run_substring_dedup(spark, [], 400)


def test_repeated_ngrams_of_short_words_are_reported_but_not_removed(spark):
    rng = random.Random(5)
    passages = [random_text(rng, size, "ab") for size in (11, 12, 13, 40)] + [
        "a " * 12,
        "b " * 13,
    ]
    texts = [
        f"{random_text(rng, 9)} {passage} {random_text(rng, 5)}" for passage in passages
    ]
    texts += [
        f"{random_text(rng, 3)}\n{text.upper()}  {random_text(rng, 1)}"
        for text in passages[:4]
    ]
    rows = [*enumerate(texts), *edge_case_rows(rng)]
    ngrams_by_doc = [
        list(zip(*(split_words(text)[i:] for i in range(12)))) for _, text in rows
    ]
    counts = Counter(ngram for ngrams in ngrams_by_doc for ngram in ngrams)
    covered = [
        {
            i + n
            for i, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for n in range(12)
        }
        for ngrams in ngrams_by_doc
    ]
    actual = remove_repeats(documents(spark, rows), report_words=12).collect()
    expected = Counter(
        (doc_id, len(positions)) for (doc_id, _), positions in zip(rows, covered)
    )
    assert Counter((row.doc_id, row.n_repeated_words) for row in actual) == expected
    assert {row.doc_id for row in actual if row.spans} == {9005}


def test_word_encoding_is_independent_of_batch_position():
    texts = [random_text(random.Random(size), size).encode() for size in (300, 7, 900)]
    unbatched = [
        substring_dedup._encode_words(pa.array([text]))[0].as_py() for text in texts
    ]
    assert [len(codes) for codes in unbatched] == [4 * 300, 4 * 7, 4 * 900]
    assert (
        substring_dedup._encode_words(pa.array(texts * 1000)).to_pylist()
        == unbatched * 1000
    )
