"""Test dataset manifests against in-memory reference Merkle trees on synthetic rows."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from shelfdrift.llm import bitmap_rank, merkle_manifest, queries
from shelfdrift.llm.merkle_manifest import audit_dataset, build_manifest
from tests.llm import plain_merkle
from tests.llm.corpus import documents, edge_case_rows, uses_python_udf

DOCUMENT_SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"


def make_rows(group_sizes: dict[str | None, int]) -> list[tuple]:
    ids = random.Random(0).sample(range(-2000, 2000), sum(group_sizes.values()))
    return [
        (ids.pop(), "web", lang, n, f"é{n}")
        for lang in group_sizes
        for n in range(group_sizes[lang])
    ]


def assert_manifest_matches_reference(
    spark, rows: list[tuple], fanout: int = 2
) -> None:
    manifest_df = build_manifest(documents(spark, rows, DOCUMENT_SCHEMA), fanout=fanout)
    assert manifest_df.orderBy("group", "position").collect() == plain_merkle.manifest(
        rows, fanout
    )
    assert not uses_python_udf(manifest_df)


@pytest.mark.parametrize("fanout, slots", [(2, 256), (3, 9)])
def test_manifest_matches_reference_across_group_sizes(
    spark, monkeypatch, fanout, slots
):
    monkeypatch.setattr(merkle_manifest, "BLOCK_SLOTS", slots)
    group_sizes = {None: 3, "": 1, "Z": 2, "a": 256, "é": 257, "�": 513, "😀": 9}
    assert_manifest_matches_reference(
        spark, make_rows(group_sizes | {f"x{n}": n for n in range(8, 12)}), fanout
    )


def test_manifest_matches_reference_for_edge_cases_and_extreme_ids(spark):
    ids = (-(2**63), -1, 0, 63, 64, 2**63 - 1, *[7] * 1200)
    texts = [*edge_case_rows(random.Random(0)), *((doc_id, "same") for doc_id in ids)]
    assert_manifest_matches_reference(
        spark, [(doc_id, None, "en", None, text) for doc_id, text in texts]
    )


def test_single_row_is_root_and_empty_input_gives_empty_manifest(spark):
    assert_manifest_matches_reference(spark, make_rows({"en": 1}))
    assert build_manifest(documents(spark, [], DOCUMENT_SCHEMA)).isEmpty()


def test_proofs_verify_only_unmodified_rows(spark):
    rows = make_rows({"en": 21, "de": 6, None: 1})
    source_col = F.when(F.col("doc_id") % 3 != 0, F.col("source"))
    proofs = queries.manifest_proofs(
        documents(spark, rows, DOCUMENT_SCHEMA), source=source_col
    ).collect()
    modified_rows = {
        row[0]: (row[0], None, *row[2:]) for row in rows if row[0] % 3 == 0
    }
    assert sorted(proofs) == plain_merkle.build_proofs(rows, modified_rows)
    assert (
        {row.doc_id for row in proofs if not row.verified}
        == set(modified_rows)
        != set()
    )


def test_audit_reports_changed_rows_despite_forged_manifest_entry(spark):
    rows = [(n, "web", "en", 1, "x") for n in range(6)]
    manifest_df = build_manifest(spark.createDataFrame(rows, DOCUMENT_SCHEMA))
    current_rows = [
        rows[0],
        rows[0],
        (2, "web", "de", 1, "x"),
        (3, "web", "en", 1, "y"),
        *rows[4:],
    ]
    forged_leaf = F.when(
        F.col("doc_id") == 3, plain_merkle.leaf_of(current_rows[3])
    ).otherwise(F.col("leaf"))
    manifest_df = manifest_df.withColumn("leaf", forged_leaf)
    root = plain_merkle.manifest(rows)[0][5]
    audit_df = audit_dataset(
        spark.createDataFrame(current_rows, DOCUMENT_SCHEMA), manifest_df, root
    )
    assert dict(audit_df.collect()) == {
        0: "added",
        1: "missing",
        2: "altered",
        3: "added",
    }


def test_large_group_is_ranked_across_multiple_partitions(spark, monkeypatch):
    monkeypatch.setattr(bitmap_rank, "PAGE_BITS", 5)
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    input_df = session.range(0, 90_000, 3).selectExpr("'en' AS group", "id")
    ranked_df = bitmap_rank.with_positions(input_df, "id").withColumn(
        "task", F.spark_partition_id()
    )
    ranked_rows = ranked_df.collect()
    assert all(
        row.position == row.id // 3 and row.width == 30_000 for row in ranked_rows
    )
    assert max(Counter(row.task for row in ranked_rows).values()) < 0.4 * 30_000
