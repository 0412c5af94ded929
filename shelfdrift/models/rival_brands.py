"""Discover competitor brands from titles that the own-brand dictionary leaves untagged.

Titles start with their brand, though often after filler such as ``Imported``. Filler, scents and
categories are treated as generic because they are also common in own-brand titles. A title's lead
word is its first non-generic word, and a brand is a word that is the lead word in most titles
containing it. A lead word within one edit of a more frequent dictionary word is excluded as a
misspelt own brand.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfdrift.functions.dates import week_start
from shelfdrift.operators.brands import tag_brands
from shelfdrift.operators.joins import (
    broadcast_if_small,
    null_safe_join,
    hint_shuffle_join,
)
from shelfdrift.operators.spelling import join_within_one_edit
from shelfdrift.sources.workspace import materialize, checkpoint

# A word is generic if its rate in own-brand titles is at least this fraction of its rate in others.
GENERIC_RATE = 0.1
# A lead word is a misspelling if a brand one edit away is at least this many times as frequent
# as a lead word.
MISSPELLING_RATIO = 5
MIN_TITLES = 3
# A generic word joins a brand name if it precedes the brand in at least this share of its titles.
TWO_WORD_SHARE = 0.8

# Match two or more letters with no adjacent digit, which excludes pack sizes.
_WORD_PATTERN = r"(?<![\p{L}\p{M}\p{N}'])\p{L}[\p{L}\p{M}']++(?![\p{L}\p{M}\p{N}'])"


def build_rival_dictionary(listings: DataFrame, brands: DataFrame) -> DataFrame:
    """Build a lookup table from lowercase ``word`` to ``rival_brand``, including misspellings."""
    tagged = tag_brands(listings.select("sku").distinct(), brands)
    titles = checkpoint(
        tagged.select("sku", F.col("own_brand").isNotNull().alias("is_own"))
    )
    own_count = F.count_if("is_own")
    other_count = F.count_if(~F.col("is_own"))
    num_own_titles, num_other_titles = titles.agg(own_count, other_count).first()
    tokens = (
        titles.withColumn("words", _extract_brand_words(F.col("sku")))
        .select("*", F.posexplode("words").alias("place", "word"))
        .withColumn("before", F.get("words", F.col("place") - 1))
    )
    is_generic = own_count / max(num_own_titles, 1) >= GENERIC_RATE * other_count / max(
        num_other_titles, 1
    )
    distinctive_words = (
        tokens.groupBy("word")
        .agg(other_count.alias("titles"), is_generic.alias("generic"))
        .filter(~F.col("generic"))
    )
    has_dominant_prefix = F.max("count") >= TWO_WORD_SHARE * F.sum("count")
    prefix = F.when(has_dominant_prefix, F.max_by("before", "count"))
    candidates = checkpoint(
        null_safe_join(
            tokens.filter(~F.col("is_own")),
            broadcast_if_small(distinctive_words),
            ["word"],
        )
        .groupBy("sku")
        .agg(F.min(F.struct("place", "word", "titles", "before")).alias("lead"))
        .groupBy("lead.word", "lead.titles", "lead.before")
        .count()
        .groupBy("word", "titles")
        .agg(
            F.sum("count").alias("led"),
            F.concat_ws(" ", prefix, "word").alias("spelled"),
        )
        .filter(2 * F.col("led") > F.col("titles"))
    )
    own_brand_words = (
        tokens.filter("is_own")
        .join(
            brands.select(
                F.explode(_extract_brand_words(F.col("brand"))).alias("word")
            ),
            "word",
            "semi",
        )
        .groupBy(F.col("word").alias("own_word"))
        .agg(F.count("*").alias("own_titles"))
    )
    own_brand_typos = join_within_one_edit(
        candidates, "word", own_brand_words, "own_word"
    ).filter("led < own_titles")
    candidates = checkpoint(
        candidates.join(hint_shuffle_join(own_brand_typos), "word", "left_anti")
    )
    brand_names = candidates.filter(F.col("led") >= MIN_TITLES).select(
        F.col("word").alias("name"), F.col("led").alias("name_led"), "spelled"
    )
    is_misspelling = (F.col("name_led") >= MISSPELLING_RATIO * F.col("led")) & (
        F.length("name") >= 5
    )
    return (
        join_within_one_edit(candidates.drop("spelled"), "word", brand_names, "name")
        .filter((F.col("distance") == 0) | is_misspelling)
        .groupBy("word")
        .agg(
            F.initcap(F.max(F.struct("name_led", "spelled"))["spelled"]).alias(
                "rival_brand"
            )
        )
    )


def tag_rivals(df: DataFrame, title_col: str, rival_dictionary: DataFrame) -> DataFrame:
    """Add the first ``rival_brand`` mentioned in ``title_col``, or null if there is none."""
    exploded_words = F.posexplode(_extract_brand_words(F.col(title_col))).alias(
        "place", "word"
    )
    tokens = df.select(title_col).distinct().select(title_col, exploded_words)
    mentions = null_safe_join(tokens, broadcast_if_small(rival_dictionary), ["word"])
    first_mentions = mentions.groupBy(title_col).agg(
        F.min_by("rival_brand", "place").alias("rival_brand")
    )
    return null_safe_join(df, hint_shuffle_join(first_mentions), [title_col], "left")


def discover_rival_brands(listings: DataFrame, brands: DataFrame) -> DataFrame:
    """Return each discovered competitor's title, listing and shop counts and an example title."""
    listing_counts = checkpoint(
        listings.groupBy("sku", "source").agg(F.count("*").alias("listings"))
    )
    untagged = tag_brands(listing_counts, brands).filter(F.col("own_brand").isNull())
    return (
        tag_rivals(untagged, "sku", build_rival_dictionary(listing_counts, brands))
        .filter(F.col("rival_brand").isNotNull())
        .groupBy("rival_brand")
        .agg(
            F.count_distinct("sku").alias("titles"),
            F.sum("listings").alias("listings"),
            F.count_distinct("source").alias("shops"),
            F.max(F.struct("listings", "sku"))["sku"].alias("example_title"),
        )
    )


def changes_by_rival(history: DataFrame, rival_dictionary: DataFrame) -> DataFrame:
    """Count competitor changes by week, brand and change type; unrecognised brands are null."""
    required_cols = [
        week_start("snapshot_date").alias("week"),
        "source",
        "basepack",
        "attr_changed",
    ]
    changes = materialize(
        history.filter(F.col("own_brand").isNull()).select(*required_cols, "copies")
    )
    return (
        tag_rivals(changes, "basepack", rival_dictionary)
        .groupBy("week", "rival_brand", "attr_changed")
        .agg(
            F.sum("copies").alias("changes"), F.count_distinct("source").alias("shops")
        )
    )


def _extract_brand_words(title: Column) -> Column:
    return F.array_distinct(
        F.regexp_extract_all(F.lower(title), F.lit(_WORD_PATTERN), 0)
    )
