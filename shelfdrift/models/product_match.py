"""Predict whether two titles refer to the same product and pack size, trained on labelled pairs."""

import sys
import unicodedata
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfdrift.functions.text import jaccard, letter_trigrams, normalize_compact, words
from shelfdrift.functions.titles import (
    derive_basepack,
    extract_grammage,
    parse_pack_size,
)
from shelfdrift.models.training import TrainingConfig, classify, categorical_term
from shelfdrift.sources.workspace import checkpoint


def predict_match_scores(
    pairs: DataFrame, model_dir: str, config: TrainingConfig = TrainingConfig()
) -> DataFrame:
    """Train a classifier and score every pair, holding out ``pair_id`` values divisible by five."""
    examples = with_match_terms(pairs).select(
        "pair_id",
        F.col("same_product").alias("label"),
        (F.col("pair_id") % 5 == 0).alias("held_out"),
        "terms",
    )
    scored = classify(
        checkpoint(examples), ~F.col("held_out"), model_dir, config, penalty=1.0
    )
    return scored.withColumnRenamed("label", "same_product").drop("terms")


def with_match_terms(pairs: DataFrame) -> DataFrame:
    """Add the model's input ``terms``, which are symmetric in ``sku_a`` and ``sku_b``.

    Words found in only one title are included as terms, so the model can learn that ``Imported``
    is irrelevant while a different scent indicates a different product.
    """
    features = _with_title_features(_with_title_features(pairs, "a"), "b").withColumns(
        {
            "only_a": _unmatched_words("words_a", "words_b"),
            "only_b": _unmatched_words("words_b", "words_a"),
        }
    )
    is_same_size = F.col("size_a") == F.col("size_b")
    min_unmatched = F.least(F.size("only_a"), F.size("only_b"), F.lit(3))
    max_unmatched = F.least(F.greatest(F.size("only_a"), F.size("only_b")), F.lit(5))
    similarity = jaccard(
        letter_trigrams(F.col("name_a")), letter_trigrams(F.col("name_b"))
    )
    comparison_terms = F.array(
        categorical_term("same size", is_same_size),
        categorical_term("replaced words", min_unmatched),
        categorical_term("odd words", F.struct(min_unmatched, max_unmatched)),
        categorical_term(
            "size and replaced words", F.struct(is_same_size, min_unmatched)
        ),
        categorical_term("closeness", F.floor(5 * similarity)),
    )
    terms = F.concat(comparison_terms, "only_a", "only_b").alias("terms")
    return features.select(*pairs.columns, terms)


def _with_title_features(pairs: DataFrame, side: str) -> DataFrame:
    """Add the product name, its words and the pack size in base units for one side of the pair."""
    title_col, grammage_col, name_col = (
        f"{prefix}_{side}" for prefix in ("title", "grammage", "name")
    )
    unit, amount = parse_pack_size(normalize_compact(F.col(grammage_col)))
    cleaned_name = F.regexp_replace(name_col, r"[^\p{L}\p{M}\p{Nd}']+", " ")
    return (
        pairs.withColumn(
            title_col, F.translate(f"sku_{side}", *_build_digit_translation())
        )
        .withColumn(grammage_col, extract_grammage(F.col(title_col)))
        .withColumn(name_col, derive_basepack(F.col(title_col), F.col(grammage_col)))
        .withColumn(f"size_{side}", F.concat(amount.cast("string"), unit))
        .withColumn(
            f"words_{side}",
            F.filter(words(cleaned_name), lambda word: F.length(word) > 1),
        )
    )


def _unmatched_words(left_col: str, right_col: str) -> Column:
    """Return words only in ``left_col``, except those one edit from a word only in ``right_col``."""
    right_only = F.array_except(right_col, left_col)
    return F.filter(
        F.array_except(left_col, right_col),
        lambda word: ~F.exists(
            right_only, lambda candidate: F.levenshtein(word, candidate, 1) >= 0
        ),
    )


@cache
def _build_digit_translation() -> tuple[str, str]:
    digits = "".join(filter(str.isdecimal, map(chr, range(sys.maxunicode + 1))))
    return digits, "".join(str(unicodedata.decimal(digit)) for digit in digits)
