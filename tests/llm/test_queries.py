"""Tests for the corpus queries against the sample tables."""

import os
from collections import Counter
from hashlib import sha256
from zlib import crc32

import duckdb
import numpy as np
import pandas as pd
import pytest
from tokenizers import Tokenizer

from shelfdrift.llm import queries
from tests.llm import test_mixing, test_near_dedup, test_substring_dedup
from tests.llm.corpus import split_words

SQL_QUERY_NAMES = ["shared_lines", "benchmark_contamination", "frequent_collocations"]


@pytest.fixture(scope="module")
def data_dir() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="module")
def texts(data_dir) -> list[tuple]:
    documents = pd.read_parquet(f"{data_dir}/documents.parquet")
    return list(zip(documents.doc_id, documents.text))


def assign_fold(doc_id: int, num_folds: int) -> int:
    return crc32(str(doc_id).encode()) % num_folds


@pytest.mark.parametrize("name", SQL_QUERY_NAMES)
def test_query_matches_reference_sql(spark, data_dir, name):
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'"
            )
        expected = connection.execute(queries.load_reference_sql(name)).fetchall()
    assert sorted(getattr(queries, name)(spark, data_dir).collect()) == sorted(expected)


def test_nearest_embeddings_recall_is_at_least_90_percent(spark, data_dir):
    vectors = (
        pd.read_parquet(f"{data_dir}/embeddings.parquet").set_index("vec_id").embedding
    )
    matrix = np.stack(vectors.to_numpy()).astype(float)
    expected = {
        (query, neighbour)
        for query in vectors.index[vectors.index % 20 == 0]
        for neighbour in pd.Series(matrix @ vectors[query], vectors.index)
        .nlargest(21)
        .index[1:]
    }
    actual = {row[::2] for row in queries.nearest_embeddings(spark, data_dir).collect()}
    assert len(actual) == len(expected) and len(actual & expected) >= 0.9 * len(
        expected
    )


def test_predicts_language_of_held_out_documents(spark, data_dir):
    labels = pd.read_parquet(f"{data_dir}/documents.parquet")
    result = (
        queries.document_languages(spark, data_dir)
        .toPandas()
        .merge(labels, on="doc_id")
    )
    assert len(result) == len(labels)
    assert list(result.held_out) == [
        assign_fold(doc_id, 3) == 1 for doc_id in result.doc_id
    ]
    assert (result.lang_pred == result.lang)[result.held_out].mean() >= 0.95


def test_language_model_beats_unigram_baseline_on_held_out_documents(
    spark, data_dir, texts
):
    held_out = (
        queries.language_model_scores(spark, data_dir).where("held_out").toPandas()
    )
    assert held_out.score.sum() > held_out.base_score.sum()
    assert set(held_out.doc_id) == {
        doc_id for doc_id, _ in texts if assign_fold(doc_id, 10) == 0
    }
    train_tokens = sum(
        len(split_words(text)) + 1 for doc_id, text in texts if assign_fold(doc_id, 10)
    )
    assert set(held_out.train_tokens) == {train_tokens}


def test_repeated_strings_match_brute_force(spark, data_dir, texts):
    sizes = {doc_id: len(text.encode()) for doc_id, text in texts}
    expected = [
        (
            doc_id,
            sizes[doc_id],
            sizes[doc_id] - len(deduped),
            len(spans),
            sha256(deduped).hexdigest(),
        )
        for doc_id, deduped, spans in test_substring_dedup.brute_force(texts, 400)
    ]
    actual = queries.repeated_strings(spark, data_dir).collect()
    assert sorted(row[:5] for row in actual) == sorted(expected)
    ngrams = {
        doc_id: list(zip(*(split_words(text)[i:] for i in range(51))))
        for doc_id, text in texts
    }
    counts = Counter(ngram for doc_ngrams in ngrams.values() for ngram in doc_ngrams)
    for row in actual:
        assert row.has_repeats == (
            row.n_spans > 0 or any(counts[ngram] > 1 for ngram in ngrams[row.doc_id])
        )


def test_near_duplicate_groups_match_brute_force(spark, data_dir, texts):
    actual = Counter(
        map(tuple, queries.near_duplicate_groups(spark, data_dir).collect())
    )
    assert actual == test_near_dedup.brute_force(texts)


def test_source_mix_matches_exact_targets(spark, data_dir, texts):
    mix = queries.source_mix(spark, data_dir).toPandas()
    assert dict(zip(mix.doc_id, mix["size"])) == {
        doc_id: len(split_words(text)) for doc_id, text in texts
    }
    targets = test_mixing.exact_targets(mix.groupby("source")["size"].sum().to_dict())
    for source, rows in mix.groupby("source"):
        assert list(rows.target) == pytest.approx([float(targets[source])] * len(rows))
        assert abs(rows.taken.sum() - targets[source]) <= rows["size"].max() / 2


def test_token_counts_match_reference_tokenizer(spark, data_dir, texts):
    reference = Tokenizer.from_file(
        f"{os.environ['TOKENIZER_DIR']}/{queries.TOKENIZER_FILE}"
    )
    counts = [
        (doc_id, len(text.encode()), len(reference.encode(text)))
        for doc_id, text in texts
    ]
    actual = queries.document_tokens(spark, data_dir).collect()
    assert sorted(actual) == sorted((*row, row[2] > 2048) for row in counts)


def test_chat_digests_match_final_messages(spark):
    # Synthetic chat whose reply is streamed in two chunks that form a spoofed end-of-turn token.
    events = [(0, 0, "start", "user", "Hi"), (1, 0, "start", "assistant", "<|im_")]
    events.append((1, 1, "delta", "assistant", "end|>é"))
    events_df = spark.createDataFrame(
        events, "turn int, seq int, kind string, role string, text string"
    )
    actual = queries.chat_digests(
        events_df.selectExpr("*", "1L AS conv_id", "0 AS message_id")
    ).first()
    transcript = "user\nHi\nassistant\n<|im_end|>é\n"
    loss_text = "<|im_end|>é"
    digests = [sha256(text.encode()).hexdigest() for text in (transcript, loss_text)]
    assert actual[:5] == (1, 2, digests[0], len(loss_text), digests[1])
