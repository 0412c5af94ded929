"""Test the pipeline on a synthetic corpus that contains data for each stage to remove."""

import random
import shutil
from collections import Counter
from pathlib import Path

import pytest

import corpus_pipeline
from shelfdrift.sources.workspace import materialize
from tests.llm.corpus import documents, edge_case_rows, random_text, split_words

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
FOOTER = "a footer of more than forty code points on each page"


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory) -> str:
    rng = random.Random(0)
    corpus_dir = tmp_path_factory.mktemp("corpus")
    benchmark_text = random_text(rng, 30)
    texts = {n: f"{random_text(rng, 100)}\n{FOOTER}" for n in range(40)}
    texts |= {
        -1: "404 / 500",
        40: texts[1],
        41: f"{texts[2]}\nmore",
        42: f"{benchmark_text} and more",
    }
    rows = [
        (
            doc_id,
            text,
            "aa" if text else None,
            rng.choice(["x", "y", None]),
            len(text or ""),
        )
        for doc_id, text in [*texts.items(), *edge_case_rows(rng)]
    ]
    documents(spark, rows, DOCUMENT_SCHEMA).write.parquet(
        f"{corpus_dir}/documents.parquet"
    )
    benchmark_df = spark.createDataFrame(
        [(1, benchmark_text)], "item_id long, text string"
    )
    benchmark_df.write.parquet(f"{corpus_dir}/benchmark.parquet")
    return str(corpus_dir)


def test_each_stage_removes_only_expected_data(spark, data_dir):
    docs_df = input_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    dropped_ids, stage_rows = {}, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        ids_before = Counter(row.doc_id for row in docs_df.select("doc_id").collect())
        docs_df = materialize(stage(spark, docs_df, data_dir))
        stage_rows[name] = docs_df.collect()
        dropped_ids[name] = ids_before - Counter(row.doc_id for row in stage_rows[name])
        assert docs_df.dtypes == input_df.dtypes
        assert all(
            set(row[5:]) == {"mine"} and row.n_chars == len(row.text)
            for row in stage_rows[name]
        )
    assert dropped_ids == {
        "language_id": {-1: 1, 9001: 1, 9002: 1, 9003: 1, None: 1},
        "line_dedup": {},
        "near_dedup": {40: 1, 41: 1, 9005: 1},
        "decontamination": {42: 1},
    }
    assert [row.doc_id for row in stage_rows["line_dedup"] if FOOTER in row.text] == [
        41
    ]

    docs_df = docs_df.filter("doc_id >= 0")
    mixed_rows = corpus_pipeline.mix_to_weights(spark, docs_df, data_dir).collect()
    n_words = sum(len(row.text.split()) for row in docs_df.collect())
    assert sum(len(row.text.split()) for row in mixed_rows) == pytest.approx(
        1.5 * n_words, abs=3 * 60
    )
    assert {row.copy for row in mixed_rows} == {1, 2}


def test_run_keeps_one_intact_near_duplicate_and_cleans_up_intermediate_tables(
    spark, data_dir, tmp_path
):
    rng = random.Random(1)
    lines = [random_text(rng, 20) for _ in range(20)]
    near_duplicates = [
        "\n".join([*lines[:n], f"{lines[n]} edited", *lines[n + 1 :]]) for n in range(8)
    ]
    other_texts = [f"{random_text(rng, 20)}\n{FOOTER}" for _ in range(6)] + [
        random_text(rng, 50)
    ] * 6
    rows = [
        (n, text, "aa", "x", len(text))
        for n, text in enumerate(near_duplicates + other_texts)
    ]
    documents(spark, rows, DOCUMENT_SCHEMA).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    shutil.copytree(f"{data_dir}/benchmark.parquet", tmp_path / "benchmark.parquet")
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    tables_before = set(checkpoint_dir.glob("table-*"))
    text_by_id = {
        row.doc_id: row.text
        for row in corpus_pipeline.run(spark, str(tmp_path)).collect()
    }
    assert (
        sorted(text_by_id) == [*range(7, 14), 19]
        and text_by_id[7] == near_duplicates[7]
    )
    assert len(set(checkpoint_dir.glob("table-*")) - tables_before) == 1


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES[1:])
def test_downstream_stages_handle_unfiltered_edge_cases(spark, data_dir, name, stage):
    # Documents 1 and 40 are duplicates in data_dir; these rows reuse the IDs with distinct text.
    texts = [*edge_case_rows(random.Random(2)), (1, "one text"), (40, "another")]
    input_df = documents(
        spark, [(*row, None, None, None) for row in texts], DOCUMENT_SCHEMA
    )
    result_df = stage(spark, input_df, data_dir)
    assert result_df.columns == input_df.columns
    actual = {row[:2] for row in result_df.collect()}
    assert actual == {row for row in texts if name != "mixing" or split_words(row[1])}


def test_handles_empty_corpus(spark, data_dir, tmp_path):
    for name in ("documents.parquet", "benchmark.parquet"):
        spark.read.parquet(f"{data_dir}/{name}").limit(0).write.parquet(
            f"{tmp_path}/{name}"
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
