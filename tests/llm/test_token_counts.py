"""Tests for token counts against the ``tokenizers`` library and naive BPE, on synthetic texts."""

import json
import os
import random
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shelfdrift.llm import token_counts
from shelfdrift.llm.merge_transducer import ALPHABET_SIZE, WORD_END, MergeTransducer
from shelfdrift.llm.queries import TOKENIZER_FILE
from shelfdrift.llm.token_counts import (
    TokenCounter,
    WordTokenizer,
    count_tokens,
    token_budget,
)
from tests.llm.corpus import CONFLICTING_COLUMNS, documents, edge_case_rows

TOKENIZER_DIR = Path(os.environ["TOKENIZER_DIR"])
EDGE_CASE_FRAGMENTS = [
    *"'sdt a!1\n\x00\x1c\x85\xa0²İΣǅé́中😀",
    *(
        "re",
        "ll",
        "'S",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
        "<|startoftext|>",
        "<|",
        "가",
    ),
]


@pytest.fixture(scope="module")
def tokenizer() -> WordTokenizer:
    return WordTokenizer.from_config(
        json.loads((TOKENIZER_DIR / TOKENIZER_FILE).read_text("utf-8"))
    )


@pytest.fixture(scope="module")
def counter(tokenizer) -> TokenCounter:
    return TokenCounter(tokenizer.merges, tokenizer.special_tokens)


@pytest.fixture(scope="module")
def expected():
    reference = Tokenizer.from_file(str(TOKENIZER_DIR / TOKENIZER_FILE))
    return lambda texts: [
        len(ids) for ids in reference.encode_batch(texts, add_special_tokens=False)
    ]


def reference_bpe(symbols: list[int], merges: list[tuple[int, int]]) -> list[int]:
    """Apply naive byte-pair encoding, always merging the lowest-ranked, leftmost pair first."""
    while candidates := [
        (merges.index(p), i) for i, p in enumerate(pairwise(symbols)) if p in merges
    ]:
        rank, i = min(candidates)
        symbols = [*symbols[:i], ALPHABET_SIZE + rank, *symbols[i + 2 :]]
    return symbols


@pytest.mark.parametrize("seed", range(20))
def test_random_merge_tables_match_reference_bpe(seed, monkeypatch):
    monkeypatch.setattr(token_counts, "CHUNK_SYMBOLS", 1 + seed)
    rng, merges = random.Random(seed), []
    vocab = {symbol: (symbol,) for symbol in (0, 1, WORD_END, WORD_END + 1)}
    while len(merges) < 25:
        left, right = rng.choices(list(vocab), k=2)
        merged = vocab[left] + vocab[right]
        if vocab[left][-1] < WORD_END and merged not in vocab.values():
            vocab[ALPHABET_SIZE + len(merges)] = merged
            merges.append((left, right))
    words = [rng.choices((0, 1), (1, seed), k=rng.randint(1, 60)) for _ in range(100)]
    words = [[*word[:-1], word[-1] + WORD_END] for word in words]
    emitted = token_counts.count_emitted_tokens(
        MergeTransducer(np.array(merges)), np.concatenate(words)
    )
    counts = np.add.reduceat(emitted, np.cumsum([0, *map(len, words[:-1])]))
    assert counts.tolist() == [len(reference_bpe(word, merges)) for word in words]


@settings(max_examples=50, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join) | st.text(),
        max_size=20,
    )
)
def test_edge_case_texts_match_reference_tokenizer(counter, expected, texts):
    assert counter.count(pa.array(texts, pa.string())).tolist() == expected(texts)


def test_unicode_characters_and_vocab_tokens_match_reference_tokenizer(
    counter, expected
):
    characters = [chr(code) for code in range(0x32000) if not 0xD800 <= code < 0xE000]
    texts = ["".join(characters[i : i + 100]) for i in range(0, len(characters), 100)]
    vocab = json.loads((TOKENIZER_DIR / TOKENIZER_FILE).read_text("utf-8"))["model"][
        "vocab"
    ]
    tokens = [token.replace("</w>", " ") for token in vocab]
    texts += ["".join(random.Random(seed).sample(tokens, 2000)) for seed in range(50)]
    assert counter.count(pa.array(texts)).tolist() == expected(texts)


def test_scan_propagates_state_through_non_synchronising_runs(counter, expected):
    texts = [
        prefix + unit * 30_001
        for prefix in ("", "x", "!")
        for unit in ("a", "-", "ha", "abc")
    ]
    assert counter.count(pa.array(texts)).tolist() == expected(texts)


def test_small_blocks_and_state_eviction_do_not_change_counts(
    counter, expected, monkeypatch
):
    monkeypatch.setattr(token_counts, "BLOCK_BYTES", 500)
    monkeypatch.setattr(token_counts, "MAX_STATES", 50)
    texts = [
        "".join(random.Random(size).choices(EDGE_CASE_FRAGMENTS, k=size))
        for size in (0, 3, 2000, 40)
    ]
    assert counter.count(pa.array(texts)).tolist() == expected(texts)


def test_count_tokens_preserves_columns_and_avoids_shuffle(spark, tokenizer, expected):
    rows = [*edge_case_rows(random.Random(0)), (1, "a b c"), (2, "a b c d")]
    counts_df = count_tokens(documents(spark, rows), tokenizer, limit=3)
    actual = counts_df.collect()
    assert [row[:-3] for row in actual] == [
        (*row, *["mine"] * len(CONFLICTING_COLUMNS)) for row in rows
    ]
    texts = [text or "" for _, text in rows]
    sizes = [len(text.encode()) for text in texts]
    assert [row[-3:] for row in actual] == [
        (b, n, n > 3) for b, n in zip(sizes, expected(texts))
    ]
    assert "Exchange" not in counts_df._jdf.queryExecution().executedPlan().toString()
    assert count_tokens(counts_df, tokenizer).columns == counts_df.columns
    assert count_tokens(documents(spark, []), tokenizer).isEmpty()


def test_token_budget_aggregates_tokens_sequences_and_truncation_loss(spark, tokenizer):
    rows = [("web", "a b c d e"), ("web", "a"), (None, None)]
    counts_df = count_tokens(
        spark.createDataFrame(rows, "source string, text string"), tokenizer
    )
    totals = token_budget(counts_df, ["source"], limit=2).collect()
    assert set(totals) == {("web", 2, 10, 6, 4, 3), (None, 1, 0, 0, 0, 0)}


def test_rejects_unsupported_tokenizer(spark):
    with pytest.raises(ValueError, match="word ends"):
        WordTokenizer.load(spark, "byte_bpe_50k.json")
