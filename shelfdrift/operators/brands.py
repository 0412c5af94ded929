"""Tag titles with matching entries from the own-brand dictionary.

An entry matches if the title contains its first word followed by a space, and its second word at
any position. Matching is case-insensitive. If several entries match, the one with the highest
priority is used. Competitor titles stay untagged.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfdrift.functions.text import split_words
from shelfdrift.functions.titles import first_matching_brand
from shelfdrift.operators.joins import null_safe_join, hint_shuffle_join

MAX_INLINE_ENTRIES = 200


def tag_brands(
    listings: DataFrame, brands: DataFrame, max_inline_entries: int = MAX_INLINE_ENTRIES
) -> DataFrame:
    """Add ``own_brand`` for each ``sku``.

    A dictionary of up to ``max_inline_entries`` is inlined as an expression to avoid a shuffle. A
    larger one requires a join, so streaming input must be tagged per micro-batch.
    """
    entries = (
        brands.withColumn("words", split_words(F.col("brand")))
        .filter(F.size("words") > 0)
        .select(
            "priority",
            "brand",
            F.get("words", 0).alias("first"),
            F.coalesce(F.get("words", 1), F.lit("")).alias("second"),
        )
    )
    top_entries = (
        entries.orderBy(F.desc("priority")).limit(max_inline_entries + 1).collect()
    )
    if len(top_entries) > max_inline_entries:
        return null_safe_join(
            listings,
            hint_shuffle_join(_match_brands_by_title(listings, entries)),
            ["sku"],
            "left",
        )
    ranked_entries = [
        (entry["brand"], entry["first"], entry["second"]) for entry in top_entries
    ]
    return (
        listings.withColumn("_lowered", F.lower("sku"))
        .withColumn("own_brand", first_matching_brand("_lowered", ranked_entries))
        .drop("_lowered")
    )


def _match_brands_by_title(listings: DataFrame, entries: DataFrame) -> DataFrame:
    """Return the highest-priority matching brand for each title, using an equi-join.

    An entry's first word must be followed by a space, so it is always a suffix of a title word.
    These suffixes serve as the join key.
    """
    max_length = entries.agg(F.max(F.length("first"))).first()[0]
    words_before_space = F.regexp_extract_all("lowered", F.lit("(?<![^ ])([^ ]++) "), 1)
    suffix_lengths = F.sequence(F.lit(1), F.least(F.length("word"), F.lit(max_length)))
    suffixes = (
        listings.select("sku")
        .distinct()
        .withColumn("lowered", F.lower("sku"))
        .withColumn("word", F.explode(F.array_distinct(words_before_space)))
        .withColumn("length", F.explode(suffix_lengths))
        .withColumn("first", F.right("word", "length"))
    )
    return (
        suffixes.join(entries, "first")
        .filter(F.contains("lowered", "second"))
        .groupBy("sku")
        .agg(F.max_by("brand", "priority").alias("own_brand"))
    )
