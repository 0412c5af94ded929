"""Rank rows by id within each group using compressed bitmaps instead of a sort.

A group's ids are the set bits of a sparse bitmap that stores only non-empty 64-bit words. Each task
builds the words for its own rows, and these are merged with a bitwise ``OR``. A rank directory
stores the cumulative popcount before each word, so a rank query is one lookup and one popcount
(Jacobson, "Space-efficient static trees and graphs", 1989). The directory's prefix sums are
computed in pages of bounded size, so groups may be arbitrarily skewed.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfdrift.operators.joins import null_safe_join, hint_shuffle_join
from shelfdrift.operators.ranking import with_running_total
from shelfdrift.sources.workspace import materialize

PAGE_BITS = 15

_WORD_BITS = 6
# Null ids sort first, using a sentinel word index below that of the smallest possible id.
_NULL_WORD = -(1 << 63 - _WORD_BITS) - 1


def with_positions(rows: DataFrame, tie_breaker: str) -> DataFrame:
    """Add each row's 0-based ``position`` by id in its ``group``, and the group size as ``width``.

    ``rows`` must have a long ``id`` column and is scanned more than once. Null is treated as a
    separate group. A bit can only represent one row, so words with null or duplicate ids fall back
    to sorting their rows by ``id`` and ``tie_breaker``, with null ids first.
    """
    bit_mask = F.expr("shiftleft(1L, int(id & 63))")
    keyed_df = rows.withColumn(
        "word", F.coalesce(F.shiftright("id", _WORD_BITS), F.lit(_NULL_WORD))
    )
    bits = F.when(
        F.bit_count(F.bit_or(bit_mask)) == F.count("*"), F.bit_or(bit_mask)
    ).alias("bits")
    bitmaps_df = materialize(
        keyed_df.groupBy("group", "word").agg(bits, F.count("*").alias("ones"))
    )
    min_word, max_word, num_fallback_words = bitmaps_df.agg(
        F.min("word"), F.max("word"), F.count_if(F.isnull("bits"))
    ).first()

    key_bits = 0 if min_word is None else (max_word - min_word).bit_length()
    directory_df = _with_rank_directory(
        bitmaps_df.withColumn("key", F.col("word") - (min_word or 0)), key_bits
    )
    directory_df = directory_df.select("group", "word", "bits", "before", "width")
    joined_df = null_safe_join(
        keyed_df, hint_shuffle_join(directory_df), ["group", "word"]
    )
    lower_bits = F.col("bits").bitwiseAND(F.expr("~shiftleft(-1L, int(id & 63))"))

    def add_position(df: DataFrame, rank_in_word: Column) -> DataFrame:
        return df.select(
            *rows.columns, (F.col("before") + rank_in_word).alias("position"), "width"
        )

    ranked_df = add_position(
        joined_df.filter("bits IS NOT NULL"), F.bit_count(lower_bits)
    )
    if not num_fallback_words:
        return ranked_df
    fallback_df = joined_df.filter("bits IS NULL").withColumn("one", F.lit(1))
    # Duplicate rows are interchangeable, and a unique id lets them be spread across tasks.
    fallback_df = materialize(
        fallback_df.withColumn("copy", F.monotonically_increasing_id())
    )
    fallback_df = with_running_total(
        fallback_df, ["group", "word"], ["id", tie_breaker, "copy"], "one"
    )
    return ranked_df.unionByName(add_position(fallback_df, F.col("rank") - 1))


def _with_rank_directory(entries: DataFrame, key_bits: int) -> DataFrame:
    """Add each group's exclusive prefix sum (``before``) and total (``width``) of ``ones``.

    The prefix sum is ordered by ``key``.
    """
    entries = entries.withColumn("page", F.shiftright("key", PAGE_BITS))
    page_window = Window.partitionBy("group", "page")
    page_prefix_sum = F.sum("ones").over(page_window.orderBy("key")) - F.col("ones")
    if key_bits <= PAGE_BITS:
        return entries.withColumns(
            {"before": page_prefix_sum, "width": F.sum("ones").over(page_window)}
        )
    pages_df = entries.groupBy("group", F.col("page").alias("key")).agg(
        F.sum("ones").alias("ones")
    )
    pages_df = _with_rank_directory(materialize(pages_df), key_bits - PAGE_BITS)
    pages_df = pages_df.select("group", F.col("key").alias("page"), "before", "width")
    joined_df = null_safe_join(
        entries.withColumn("in_page", page_prefix_sum),
        hint_shuffle_join(pages_df),
        ["group", "page"],
    )
    return joined_df.withColumn("before", F.col("before") + F.col("in_page"))
