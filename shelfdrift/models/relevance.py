"""Search relevance model trained on the manual labels in last week's sheet.

The letter-order rule misses synonyms (a ``cleaner`` sold as ``Window Spray``) and accepts
accessories (a ``Jam Spoon``). Weights on title words and keyword-word pairs capture both.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfdrift.functions.text import normalize_compact, split_words, words
from shelfdrift.functions.titles import NO_PACK_SIZE, is_relevant
from shelfdrift.models.training import TrainingConfig, classify, categorical_term
from shelfdrift.operators.listings import normalize_missing, with_pack_size
from shelfdrift.sources.workspace import checkpoint


def predict_relevance_scores(
    sheet: DataFrame, model_dir: str, config: TrainingConfig = TrainingConfig()
) -> DataFrame:
    """Train a classifier and score every keyword-title pair.

    Titles whose length is a multiple of four are held out.
    """
    binary_label = F.when(F.col("relevance") == "relevant", 1).when(
        F.col("relevance") == "irrelevant", 0
    )
    pairs = (
        normalize_missing(sheet, ["keyword", "sku"])
        .dropna(subset=["keyword", "sku"])
        .groupBy("keyword", "sku")
        .agg((F.avg(binary_label) >= 0.5).cast("int").alias("label"))
        .withColumn("held_out", F.length("sku") % 4 == 0)
    )
    examples = checkpoint(with_relevance_terms(pairs))
    return classify(examples, ~F.col("held_out"), model_dir, config, penalty=1.0).drop(
        "terms"
    )


def with_relevance_terms(pairs: DataFrame) -> DataFrame:
    """Add the model's input ``terms``, derived only from ``keyword`` and ``sku``."""
    keyword, title = F.col("keyword"), F.col("sku")
    query_words = split_words(keyword)
    category = F.try_element_at(query_words, F.lit(-1))
    has_phrase = F.contains(normalize_compact(title), normalize_compact(keyword))
    has_size = F.col("grammage") != NO_PACK_SIZE
    num_unmatched = F.size(
        F.filter(query_words, lambda word: ~F.contains(F.lower(title), word))
    )
    match_terms = F.array(
        categorical_term("phrase", has_phrase),
        categorical_term("letters", is_relevant(keyword, title)),
        categorical_term("unmet words", F.struct(num_unmatched, F.size(query_words))),
        categorical_term("size", has_size),
        categorical_term("phrase and size", F.struct(has_phrase, has_size)),
    )
    other_words = F.array_except(words(F.col("basepack")), query_words)
    interaction_terms = F.transform(
        other_words, lambda word: F.concat_ws(" ", category, word)
    )
    terms = F.concat(match_terms, other_words, interaction_terms).alias("terms")
    return with_pack_size(pairs).select(*pairs.columns, terms)
