"""Test benchmark decontamination against a brute-force sliding-window search on synthetic text."""

import random
import re
from collections import Counter

import pytest

from shelfdrift.llm import rows as keyed_rows
from shelfdrift.llm.decontamination import find_contamination
from tests.llm.corpus import (
    documents,
    ascii_lower,
    edge_case_rows,
    random_text,
    uses_python_udf,
)

ITEM_SCHEMA = "item_id long, text string"


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def window_matches(window: list[str], passage: list[str], percent: int) -> bool:
    if percent == 100:
        return window == passage
    offsets = range(max(len(window) - 4, 1))
    n_matching = sum(window[i : i + 5] == passage[i : i + 5] for i in offsets)
    return 100 * n_matching >= percent * len(offsets)


def brute_force(rows: list[tuple], items: list[tuple], percent: int = 100) -> Counter:
    tokenized_items = [
        (item_id, words) for item_id, text in items if (words := split_words(text))
    ]
    windows = [
        (i, w[start : start + 13])
        for i, w in tokenized_items
        for start in range(max(len(w) - 12, 1))
    ]
    results = Counter()
    for doc_id, text in rows:
        words, hit_positions, matched_ids = split_words(text), set(), set()
        for item_id, window in windows:
            for start in range(len(words) - len(window) + 1):
                if window_matches(window, words[start : start + len(window)], percent):
                    hit_positions.update(range(start, start + len(window)))
                    matched_ids.add(item_id)
        contaminated = bool(hit_positions) and 20 * len(hit_positions) >= len(words)
        results[
            doc_id,
            len(words),
            len(hit_positions),
            tuple(sorted(matched_ids - {None})),
            contaminated,
        ] += 1
    return results


def run_decontamination(
    spark, rows: list[tuple], items: list[tuple], **options
) -> Counter:
    result_df = find_contamination(
        documents(spark, rows), documents(spark, items, ITEM_SCHEMA), **options
    )
    assert not uses_python_udf(result_df)
    return Counter(
        (row.doc_id, row.n_words, row.n_hit, tuple(row.item_ids), row.contaminated)
        for row in result_df.collect()
        if row.words == "mine"
    )


def test_windows_short_items_threshold_and_edge_cases_match_brute_force(spark):
    rng = random.Random(0)
    words = random_text(rng, 20).split()
    window = " ".join(words[3:16])
    item = " ".join(words)
    items = [
        (10, item),
        (10, item),
        (9, window),
        (3, "Été, 42"),
        (4, "solo"),
        (None, "no id here"),
    ]
    items += [(5, None), (6, "?! _"), (7, "ha " * 20)]
    rows = [
        (1, f"{window} {random_text(rng, 247)}"),
        (2, f"{random_text(rng, 248)} {window}"),
        (3, " ".join(words[:12])),
        (4, "_-\n".join(words).replace("a", "A")),
        (5, "ÉTé 42 and été 42, SOLO solos"),
        (6, "no id here " + "ha " * 40),
        (7, " ".join(words[:8] + ["other"] + words[9:])),
        *edge_case_rows(rng),
    ]
    rows += [rows[0], (None, item), (9006, item)]
    assert run_decontamination(spark, rows, items) == brute_force(rows, items)


@pytest.mark.parametrize("percent", [100, 40])
def test_two_word_vocabulary_matches_brute_force_without_broadcast(
    spark, monkeypatch, percent
):
    monkeypatch.setattr(keyed_rows, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(keyed_rows, "MAX_BROADCAST_IDS", 0)
    rng = random.Random(percent)
    rows = [(n, " ".join(rng.choices("ab", k=rng.randint(0, 120)))) for n in range(60)]
    items = [(n, " ".join(rng.choices("ab", k=8 + n))) for n in range(12)]
    actual = run_decontamination(spark, rows, items, containment_percent=percent)
    assert actual == brute_force(rows, items, percent)


def test_handles_empty_inputs(spark):
    assert run_decontamination(spark, [(1, "a b")], []) == {(1, 2, 0, (), False): 1}
    assert not run_decontamination(spark, [], [(1, "a b")])
