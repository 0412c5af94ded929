"""Test cuckoo filters, and compare line deduplication with brute force on synthetic text."""

import random
from collections import Counter, defaultdict
from dataclasses import replace

import numpy as np
import pytest

from shelfdrift.llm import line_dedup
from shelfdrift.llm.cuckoo import CuckooFilter
from shelfdrift.llm.line_dedup import LineIndex, dedup_lines, restore_lines
from tests.llm.corpus import documents, ascii_lower, edge_case_rows, random_text


def normalize_line(line: str) -> str:
    return ascii_lower(line.strip(" \t\n\v\f\r"))


def brute_force(rows: list[tuple]) -> Counter:
    doc_ids_by_line = defaultdict(set)
    results = Counter()
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalize_line(line)] |= {doc_id} - {None}
    owner_by_line = {
        key: max(ids)
        for key, ids in doc_ids_by_line.items()
        if len(key) >= 40 and len(ids) >= 5
    }
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if owner_by_line.get(normalize_line(line), doc_id) == doc_id
        ]
        results[
            doc_id,
            text and "\n".join(retained_lines),
            len(lines),
            len(lines) - len(retained_lines),
        ] += 1
    return results


def collect_results(cleaned_df) -> Counter:
    return Counter(
        map(
            tuple, cleaned_df.select("doc_id", "text", "n_lines", "n_dropped").collect()
        )
    )


@pytest.fixture(scope="module")
def corpus() -> list[tuple]:
    rng = random.Random(0)
    lines = [random_text(rng, 14) for _ in range(150)]
    return [(n, "\n".join(rng.choices(lines, k=9))) for n in range(100)]


def test_cuckoo_filter_has_no_false_negatives_after_evictions_and_deletes():
    keys = np.random.default_rng(0).integers(2**64, size=200_000, dtype=np.uint64)
    cuckoo = CuckooFilter.of(keys[:1500])
    inserted_keys = keys[: int(0.9 * cuckoo.table.size)]
    assert cuckoo.insert(inserted_keys[1500:]) and cuckoo.contains(inserted_keys).all()
    assert cuckoo.contains(keys[len(inserted_keys) :]).mean() < 3e-4
    cuckoo = CuckooFilter.from_bytes(cuckoo.to_bytes())
    cuckoo.delete(inserted_keys[::2])
    assert (
        cuckoo.contains(inserted_keys[1::2]).all()
        and cuckoo.contains(inserted_keys[::2]).mean() < 0.01
    )
    cuckoo.delete(inserted_keys[1::2])
    assert not cuckoo.table.any() and not cuckoo.insert(keys)


def test_dedup_handles_thresholds_normalization_and_edge_cases_and_is_reversible(spark):
    common = "é" * 38 + "Ab"
    short = "😀" * 39
    rare = "r" * 40
    rows = [(n, f"{short}\n \t{common}\r\n\n{common.lower()}\n") for n in range(1, 5)]
    rows += [
        (0, common),
        (5, f"{common}\n{short}\n{common}"),
        (6, common.upper()),
        (None, common),
    ]
    rows += [(n, f"{rare}\n{rare}") for n in (7, 8, 9, 10, 10, None)] + edge_case_rows(
        random.Random(1)
    )
    input_df = documents(spark, rows)
    cleaned_df = dedup_lines(input_df)
    assert collect_results(cleaned_df) == brute_force(rows)
    assert Counter(restore_lines(cleaned_df).collect()) == Counter(input_df.collect())


def test_index_matches_brute_force_after_inserts_and_deletes(spark, corpus, tmp_path):
    index = LineIndex.empty(spark).insert(documents(spark, corpus[:60]))
    index.insert(documents(spark, corpus[50:])).save(f"{tmp_path}/index")
    index = LineIndex.load(spark, f"{tmp_path}/index")
    assert collect_results(index.clean(documents(spark, corpus))) == brute_force(corpus)

    index = index.delete(documents(spark, [*corpus[70:], (777, "never inserted")]))
    assert collect_results(index.clean(documents(spark, corpus[:70]))) == brute_force(
        corpus[:70]
    )
    filters = [CuckooFilter.from_bytes(row.slots) for row in index.filters.collect()]
    n_frequent = index.counts.filter("holders >= 5").count()
    assert sum(np.count_nonzero(cuckoo.table) for cuckoo in filters) == n_frequent


def test_index_adds_shards_as_it_grows(spark, corpus, monkeypatch):
    index = LineIndex.empty(spark).insert(documents(spark, corpus[:60]))
    monkeypatch.setattr(line_dedup, "LINES_PER_SHARD", 1)
    resharded_index = index.insert(documents(spark, corpus[60:]))
    assert resharded_index.shards > index.shards
    assert collect_results(
        resharded_index.clean(documents(spark, corpus))
    ) == brute_force(corpus)


def test_filter_false_positives_do_not_drop_lines(spark, corpus):
    all_lines_index = LineIndex.empty(spark, min_documents=1).insert(
        documents(spark, corpus)
    )
    index = replace(all_lines_index, min_documents=5)
    assert collect_results(index.clean(documents(spark, corpus))) == brute_force(corpus)


def test_handles_empty_input(spark):
    assert dedup_lines(documents(spark, [])).isEmpty()
