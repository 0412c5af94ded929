"""Tests for model accuracy on held-out data and for leakage of that data into training."""

import random
from collections import Counter
from datetime import date
from itertools import product
from pathlib import Path

import numpy as np
import pytest
from pyspark.ml import PipelineModel

from shelfdrift.models.fair_price import predict_fair_prices
from shelfdrift.models.post_themes import NO_THEME, assign_post_themes
from shelfdrift.models.price_tiers import with_tiers
from shelfdrift.models.relevance import predict_relevance_scores, with_relevance_terms
from shelfdrift.models.training import TrainingConfig
from shelfdrift.plans import learning
from shelfdrift.sources.ledgers import read_ledger
from shelfdrift.sources.tables import read_previous_listings
from tests.support.compare import (
    area_under_curve,
    assert_same_rows,
    collect_dicts,
    collect_tuples,
)
from tests.support.expected import sql_result
from tests.support.marks import parametrize_jobs
from tests.support.plain_jobs import group_by, select_columns
from tests.support.tables import card, read_rows, write_tables

LARGER_FOLDERS = ("larger",)


def held_out_auc(rows: list[dict], label_col: str, score_col: str = "score") -> float:
    eval_rows = [
        row for row in rows if row.get("held_out", True) and row[label_col] is not None
    ]
    return area_under_curve(*zip(*collect_tuples(eval_rows, label_col, score_col)))


def scores(result, *key_cols: str, name: str = "score") -> dict:
    return {row[:-1]: row[-1] for row in collect_tuples(result, *key_cols, name)}


def rewritten(folder: Path, data_dir: str, table: str, get_overrides) -> str:
    updated_rows = [row | get_overrides(row) for row in read_rows(data_dir, table)]
    return write_tables(folder, **{table: updated_rows})


@parametrize_jobs(
    "relevance_model",
    "product_match_model",
    "drop_risk_model",
    folders=("larger", "odd"),
)
def test_every_row_gets_a_probability(rows):
    assert rows and all(0 <= row.get("score", row.get("risk")) <= 1 for row in rows)


@parametrize_jobs("relevance_model", folders=("larger", "odd"))
def test_relevance_labels_are_majority_votes(rows, data_dir):
    expected = []
    for pair, listings in group_by(
        read_rows(data_dir, "previous_listings"), "keyword", "sku"
    ).items():
        votes = Counter(listing["relevance"] for listing in listings)
        positives = votes["relevant"]
        negatives = votes["irrelevant"]
        if {None, "", "nan"}.isdisjoint(pair):
            expected.append(
                (
                    *pair,
                    int(positives >= negatives) if positives + negatives else None,
                    len(pair[1]) % 4 == 0,
                )
            )
    assert collect_tuples(rows, "keyword", "sku", "label", "held_out") == sorted(
        expected
    )


@parametrize_jobs("relevance_model", folders=LARGER_FOLDERS)
def test_relevance_model_does_not_leak_held_out_labels(spark, rows, data_dir, tmp_path):
    assert held_out_auc(rows, "label") > 0.9

    def corrupt_held_out_label(row: dict) -> dict:
        return {"relevance": "irrelevant"} if len(row["sku"] or "") % 4 == 0 else {}

    corrupted_dir = rewritten(
        tmp_path / "in", data_dir, "previous_listings", corrupt_held_out_label
    )
    retrained_df = learning.relevance_model(spark, corrupted_dir, str(tmp_path))
    expected = scores(rows, "keyword", "sku")
    assert scores(retrained_df, "keyword", "sku") == pytest.approx(expected, abs=1e-6)

    saved_model = PipelineModel.load(f"{tmp_path}/models/relevance/v000001/model")
    pair_df = spark.createDataFrame(
        [next(iter(expected))], "keyword string, sku string"
    )
    probability = saved_model.transform(with_relevance_terms(pair_df)).first()[
        "probability"
    ][1]
    assert probability == pytest.approx(next(iter(expected.values())), abs=1e-6)


@parametrize_jobs("product_match_model", folders=LARGER_FOLDERS)
def test_matching_is_symmetric_and_ignores_held_out_labels(
    spark, rows, data_dir, tmp_path
):
    assert held_out_auc(rows, "same_product") > 0.95

    def swap_skus_and_corrupt_label(row: dict) -> dict:
        label = 1 if row["pair_id"] % 5 == 0 else row["same_product"]
        return {"sku_a": row["sku_b"], "sku_b": row["sku_a"], "same_product": label}

    swapped_dir = rewritten(
        tmp_path, data_dir, "match_labels", swap_skus_and_corrupt_label
    )
    retrained_scores = scores(
        learning.product_match_model(spark, swapped_dir), "pair_id"
    )
    assert retrained_scores == pytest.approx(scores(rows, "pair_id"), abs=1e-6)


@parametrize_jobs("drop_risk_model", folders=("larger", "odd"))
def test_drop_labels_come_from_last_two_runs(rows, data_dir):
    expected = []
    for (source,), cards in group_by(
        read_rows(data_dir, "marketplace_listings"), "source"
    ).items():
        runs = sorted(group_by(cards, "snapshot_date").items())[-2:]
        titles = [{card["sku"] for card in run if card["sku"]} for _, run in runs]
        expected += [
            (source, *runs[0][0], sku, int(sku not in titles[1])) for sku in titles[0]
        ]
        expected += [(source, *runs[1][0], sku, None) for sku in titles[1]]
    assert collect_tuples(rows, "source", "snapshot_date", "sku", "dropped") == sorted(
        expected
    )


@parametrize_jobs("drop_risk_model", folders=LARGER_FOLDERS)
def test_drop_risk_model_does_not_leak_last_run(spark, rows, data_dir, tmp_path):
    assert held_out_auc(rows, "dropped", "risk") > 0.59
    last_runs = {
        (row["source"], row["snapshot_date"]) for row in rows if row["dropped"] is None
    }

    def corrupt_last_run(row: dict) -> dict:
        return (
            {"sku": "other"}
            if (row["source"], row["snapshot_date"]) in last_runs
            else {}
        )

    corrupted_dir = rewritten(
        tmp_path, data_dir, "marketplace_listings", corrupt_last_run
    )
    retrained_df = learning.drop_risk_model(spark, corrupted_dir).dropna()
    labeled_rows = [row for row in rows if row["dropped"] is not None]
    expected = scores(labeled_rows, "source", "sku", name="risk")
    assert scores(retrained_df, "source", "sku", name="risk") == pytest.approx(
        expected, abs=1e-6
    )


@parametrize_jobs("fair_price_model", folders=("larger", "odd"))
def test_typical_prices_are_medians(rows, data_dir):
    price_key = ("source", "snapshot_date", "basepack", "grammage")
    pack_key = ("basepack", "unit", "amount")
    list_prices = scores(
        sql_result(data_dir, "product_prices"), *price_key, name="list_price"
    )
    expected = [
        dict(zip(pack_key, values))
        | {
            "typical_price": float(
                np.median(
                    [list_prices[key] for key in collect_tuples(pack_rows, *price_key)]
                )
            )
        }
        for values, pack_rows in group_by(
            sql_result(data_dir, "unit_prices"), *pack_key
        ).items()
    ]
    assert_same_rows(select_columns(rows, *expected[0]), expected)
    assert all(row["fair_price"] > 0 for row in rows)


@parametrize_jobs("fair_price_model", folders=LARGER_FOLDERS)
def test_fair_price_model_beats_median_baseline_without_leakage(spark, rows, tmp_path):
    splits = group_by(rows, "held_out")
    log_typical, log_fair = np.log(
        collect_tuples(splits[(True,)], "typical_price", "fair_price")
    ).T
    log_median = np.log(np.median(collect_tuples(splits[(False,)], "typical_price")))
    assert (
        np.abs(log_fair - log_typical).mean()
        < 0.35 * np.abs(log_median - log_typical).mean()
    )

    pack_key = ("basepack", "unit", "amount")
    corrupted_rows = [row | {"list_price": 1.0} for row in splits[(True,)]]
    corrupted_rows += [
        row | {"list_price": row["typical_price"]} for row in splits[(False,)]
    ]
    schema = "basepack string, unit string, amount decimal(18,6), list_price double"
    retrained_df = predict_fair_prices(
        spark.createDataFrame(corrupted_rows, schema), str(tmp_path)
    )
    expected = scores(rows, *pack_key, name="fair_price")
    assert scores(retrained_df, *pack_key, name="fair_price") == pytest.approx(
        expected, rel=1e-6
    )


def test_recovers_themes_from_synthetic_posts(spark, tmp_path):
    # Each synthetic post has four theme words, filler words, the page name and sometimes a sign-off.
    topics = [
        "sale discount offer save bargain voucher cashback deal".split(),
        "contest win prize winner quiz draw guess selfie".split(),
        "festival wishes joy peace greetings holiday feast cheers".split(),
    ]
    filler = "our your today fresh with the and every".split()
    pages = ["alpha", "beta", "gamma", "delta", "omega"]
    rng = random.Random(5)
    ledger = [{"page_url": "alpha", "post_url": "blank", "post_text": "\n"}]
    for i in range(600):
        page = pages[i % 5]
        words = [page, *rng.sample(topics[i % 3], 4), *rng.sample(filler, 3)]
        text = " ".join(words) + (" stay tuned" if rng.random() < 0.2 else "")
        ledger.append({"page_url": page, "post_url": str(i), "post_text": text})
    posts_df = read_ledger(spark, write_tables(tmp_path, post_ledger=ledger))
    themes = dict(collect_tuples(assign_post_themes(posts_df), "post_url", "theme"))
    assert themes.pop("blank") == NO_THEME
    assert len(set(themes.values())) == 3
    is_correct = [
        set(name.split(", ")) < set(topics[int(post) % 3])
        for post, name in themes.items()
    ]
    assert np.mean(is_correct) > 0.98


@parametrize_jobs("post_themes")
def test_theme_shares_cover_every_post(rows, data_dir):
    posts = group_by(read_rows(data_dir, "post_ledger"), "page_url", "post_url")
    assert sum(row["posts"] for row in rows) == len(posts)
    for themes in group_by(rows, "page_url", "week").values():
        assert sum(theme["share"] for theme in themes) == pytest.approx(1)


def test_discovers_rival_brands_despite_filler_words_and_typos(spark, tmp_path):
    templates = [
        "{} Rose Soap {}g",
        "Fresh {} Mint Soap {}g",
        "🔥 {} Soap {} ml",
        "Soap {1}g by {0} ",
    ]
    titles = [
        template.format(brand, size)
        for brand in ("Lumo", "Zestova", "KIROVEL")
        for template in templates
        for size in (50, 75)
    ]
    titles += ["Zestva Rose Soap", "Oneoff Soap", None]
    cards = [card(title, price="৳ 5") for title in titles]
    cards.append(card("Zestva Rose Soap", day=date(2024, 1, 8), price="৳ 6"))
    brands = [{"priority": 1, "brand": "Lumo"}]
    data_dir = write_tables(tmp_path, grocer_listings=cards, brands=brands)
    rivals_df = learning.rival_brand_discovery(spark, data_dir)
    assert collect_tuples(rivals_df, "rival_brand", "titles") == [
        ("Kirovel", 8),
        ("Zestova", 9),
    ]
    changes = collect_dicts(learning.changes_by_rival(spark, data_dir))
    assert collect_tuples(changes, "rival_brand", "attr_changed", "changes") == [
        (None, "dropped from results", 1),
        ("Kirovel", "dropped from results", 8),
        ("Zestova", "dropped from results", 8),
        ("Zestova", "price", 1),
    ]


@parametrize_jobs("changes_by_rival")
def test_changes_by_rival_sum_to_total_competitor_changes(rows, data_dir):
    change_log = sql_result(data_dir, "change_log_backfill")
    assert sum(row["changes"] for row in rows) == sum(
        row["own_brand"] is None for row in change_log
    )


def test_training_warns_only_when_it_does_not_converge(
    spark, folders, tmp_path, caplog
):
    listings_df = read_previous_listings(spark, folders["sample"])
    predict_relevance_scores(listings_df, str(tmp_path))
    assert "not settled" not in caplog.text
    predict_relevance_scores(listings_df, str(tmp_path), TrainingConfig(max_steps=2))
    assert "not settled after 2 steps" in caplog.text


def test_finds_theme_among_thousands_of_more_frequent_words(spark, tmp_path):
    # Each of the 4,200 filler words appears in 30 synthetic posts, and each topic word in 20.
    filler = ["".join(letters) for letters in product("bcdfghjkl", repeat=4)][:4200]
    topic = "contest win prize winner quiz draw guess selfie".split()
    rng = random.Random(6)
    words = [word for _ in range(30) for word in rng.sample(filler, len(filler))]
    texts = [" ".join(topic)] * 20 + [
        " ".join(words[offset::300]) for offset in range(300)
    ]
    ledger = [
        {"page_url": f"page {i % 5}", "post_url": str(i), "post_text": text}
        for i, text in enumerate(texts)
    ]
    posts_df = read_ledger(spark, write_tables(tmp_path, post_ledger=ledger))
    themes = dict(collect_tuples(assign_post_themes(posts_df), "post_url", "theme"))
    assert all(set(themes[str(i)].split(", ")) < set(topic) for i in range(20))


@pytest.mark.parametrize("size", [4096, 4097, 50_000])
def test_outlier_does_not_merge_close_tiers_at_any_size(spark, size):
    price_expr = "CASE WHEN id = 0 THEN 1e5 WHEN id % 2 = 0 THEN 10.02d ELSE 10d END AS unit_price"
    products_df = spark.range(size).selectExpr(
        "'soap' AS keyword", "'g' AS unit", price_expr
    )
    assert collect_tuples(with_tiers(products_df).distinct(), "unit_price", "tier") == [
        (10, 1),
        (10.02, 2),
        (1e5, 3),
    ]


def test_rivals_exclude_misspelled_own_brand_and_include_long_and_two_word_names(
    spark, tmp_path
):
    long_name = "Z" + "estova" * 7
    title_counts = {
        "Lumovera": 9,
        "Lumover": 4,
        "Dew Clean": 9,
        "Dew Kirovel": 4,
        long_name: 4,
    }
    cards = [
        card(f"{brand} Soap {size}g")
        for brand in title_counts
        for size in range(title_counts[brand])
    ]
    brands = [
        {"priority": 1, "brand": "Lumovera"},
        {"priority": 2, "brand": "Dew Clean"},
    ]
    data_dir = write_tables(tmp_path, grocer_listings=cards, brands=brands)
    rivals = collect_tuples(
        learning.rival_brand_discovery(spark, data_dir), "rival_brand"
    )
    assert rivals == [("Dew Kirovel",), (long_name,)]


@parametrize_jobs("rival_brand_discovery", folders=LARGER_FOLDERS)
def test_discovers_most_rivals_with_a_social_page(rows, data_dir):
    page_names = {row["page"] for row in read_rows(data_dir, "post_ledger")}
    brands_with_page = {
        name.split()[0].lower() for name in page_names if name and name.strip()
    }
    discovered = {row["rival_brand"].split()[0].lower() for row in rows}
    assert len(brands_with_page & discovered) >= 0.8 * len(brands_with_page)
