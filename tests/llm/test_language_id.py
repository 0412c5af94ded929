"""Test language identification using held-out accuracy on three synthetic languages."""

import random
from dataclasses import replace

import numpy as np
import pytest
from pyspark.errors import AnalysisException

from shelfdrift.llm import language_id
from shelfdrift.llm.language_id import (
    LanguageClassifier,
    fit_language_classifier,
    identify_languages,
)
from tests.llm.corpus import documents, edge_case_rows, random_text

LABELLED_SCHEMA = "doc_id long, text string, lang string"
SYLLABLES = {
    "aa": "ta ka ni so ru me an or".split(),
    "bb": "sch ein ung ta ber ü an ni".split(),
    "cc": "да не ко ст ви ра по ли".split(),
}


def random_sentence(rng: random.Random, language: str, n_words: int) -> str:
    word_syllables = (
        rng.choices(SYLLABLES[language], k=rng.randint(1, 3)) for _ in range(n_words)
    )
    return " ".join(map("".join, word_syllables))


def make_labelled_rows(seed: int, count: int, lengths: list[int]) -> list[tuple]:
    rng = random.Random(seed)
    languages = rng.choices(list(SYLLABLES), k=count)
    return [
        (n, random_sentence(rng, lang, rng.choice(lengths)), lang)
        for n, lang in enumerate(languages)
    ]


@pytest.fixture(scope="module")
def training(spark):
    invalid_rows = [
        (-1, None, "zz"),
        (-2, "12 34", "zz"),
        (-3, "ta ka", None),
        (None, None, None),
    ]
    return documents(
        spark,
        make_labelled_rows(0, 900, [1, 2, 4, 30, 60]) + invalid_rows,
        LABELLED_SCHEMA,
    )


@pytest.fixture(scope="module")
def model(training):
    return fit_language_classifier(training, steps=400)


def test_held_out_texts_are_classified_correctly_and_not_rejected(spark, model):
    assert model.languages == ("aa", "bb", "cc")
    rows = identify_languages(
        documents(spark, make_labelled_rows(1, 300, [12]), LABELLED_SCHEMA), model
    ).collect()
    assert np.mean([row.lang_pred == row.lang for row in rows]) >= 0.98
    assert not any(row.rejected for row in rows)


def test_single_word_scores_are_calibrated(spark, model):
    rows = identify_languages(
        documents(spark, make_labelled_rows(2, 1500, [1]), LABELLED_SCHEMA), model
    ).collect()
    accuracy = np.mean([row.lang_pred == row.lang for row in rows])
    assert 0.7 < accuracy < 0.99
    assert np.mean([row.score for row in rows]) == pytest.approx(accuracy, abs=0.1)


def test_rejects_unseen_script_and_predicts_from_full_text(spark, model):
    rng = random.Random(3)
    mostly_bb = (
        random_sentence(rng, "aa", 30_000) + " " + random_sentence(rng, "bb", 90_000)
    )
    texts = [(1, "ภาษาไทยเป็นภาษาที่มีระดับเสียง ของคำแน่นอน"), (2, mostly_bb)]
    unseen_script_row, long_row = sorted(
        identify_languages(documents(spark, texts), model).collect()
    )
    assert unseen_script_row.rejected and unseen_script_row.lang_pred in model.languages
    assert long_row.lang_pred == "bb"


def test_every_edge_case_row_gets_a_prediction(spark, model):
    input_rows = [*edge_case_rows(random.Random(4)), (1, "1234 -- 😀")]
    rows = identify_languages(documents(spark, input_rows), model).collect()
    assert [row[:2] for row in rows] == input_rows
    for row in rows:
        has_letters = any(character.isalpha() for character in row.text or "")
        assert (row.lang_pred != "und") == has_letters and 0 <= row.score <= 1
        assert has_letters or (row.rejected and row.score == 0)
        assert row.row == row["a.b"] == "mine"


def test_save_round_trips_and_does_not_overwrite(spark, training, model, tmp_path):
    docs_df = documents(spark, make_labelled_rows(5, 50, [1, 12]), LABELLED_SCHEMA)
    for name, fitted in ("full", model), (
        "blank",
        fit_language_classifier(training.limit(0)),
    ):
        fitted.save(f"{tmp_path}/{name}")
        loaded = LanguageClassifier.load(spark, f"{tmp_path}/{name}")
        before, after = (
            identify_languages(docs_df, classifier).collect()
            for classifier in (fitted, loaded)
        )
        assert before == after
    with pytest.raises(AnalysisException, match="already exists"):
        model.save(f"{tmp_path}/blank")


def test_fit_is_independent_of_partitioning_and_duplicates(training):
    expected = fit_language_classifier(training, max_documents=90, steps=20)
    actual = fit_language_classifier(
        training.union(training).repartition(3), 90, steps=20
    )
    assert (
        np.array_equal(expected.embeddings, actual.embeddings)
        and expected.sharpness == actual.sharpness
    )


def test_empty_model_predicts_und_and_does_not_reject_text_with_letters(
    spark, training
):
    model = fit_language_classifier(training.limit(0))
    (row,) = identify_languages(documents(spark, [(1, "ta ka")]), model).collect()
    assert (row.lang_pred, row.score, row.rejected) == ("und", 0, False)
    assert identify_languages(training.limit(0), model).isEmpty()


@pytest.mark.parametrize("max_documents, learned", [(20_000, 1025), (100, 100)])
def test_fit_supports_many_languages(spark, max_documents, learned):
    docs_df = spark.range(1025).selectExpr(
        "string(id) AS lang", "md5(string(id)) AS text"
    )
    assert (
        len(fit_language_classifier(docs_df, max_documents, steps=5).languages)
        == learned
    )


def test_positions_per_text_are_limited_only_by_max_positions(spark):
    rng = random.Random(6)
    rows = [(1, random_text(rng, 30_000), "aa"), (2, random_text(rng, 30_000), "bb")]
    docs_df = documents(spark, rows, LABELLED_SCHEMA)
    small_model, large_model = (
        fit_language_classifier(docs_df, max_positions=n, steps=99)
        for n in (4096, 10**6)
    )
    assert len(small_model.buckets) <= 3 * 4096 < len(large_model.buckets) / 2


def test_predictions_match_reference_and_ties_break_alphabetically(spark, model):
    embeddings = np.zeros((1 << language_id.BUCKET_BITS, len(model.weights)))
    embeddings[model.buckets] = model.embeddings
    docs_df = documents(spark, make_labelled_rows(7, 20, [1, 5]), LABELLED_SCHEMA)
    for row in identify_languages(docs_df, model).collect():
        words = [b"\0%s\0" % word.encode() for word in row.text.split()]
        subwords = [
            w[i : i + n]
            for w in words
            for n in (2, 3, 4)
            for i in range(len(w) - n + 1)
        ]
        buckets = [
            language_id._hash_subwords(np.frombuffer(s, "u1")[:, None])[-1][0]
            for s in subwords
        ]
        scale = model.sharpness * len(buckets) / (len(buckets) + model.half_length)
        exp_logits = np.exp(scale * embeddings[buckets].mean(axis=0) @ model.weights)
        assert row.lang_pred == model.languages[exp_logits.argmax()]
        assert row.score == pytest.approx(exp_logits.max() / exp_logits.sum(), rel=1e-4)
    tied_df = identify_languages(
        docs_df, replace(model, embeddings=0 * model.embeddings)
    )
    assert {(row.lang_pred, row.rejected) for row in tied_df.collect()} == {
        ("aa", True)
    }
