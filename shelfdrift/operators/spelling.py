"""Fuzzy matching of words within an edit distance of one."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_within_one_edit(
    left: DataFrame, left_column: str, right: DataFrame, right_column: str
) -> DataFrame:
    """Join rows whose words have a Levenshtein ``distance`` of 0 or 1.

    Such words are equal after deleting at most one character from each, so candidates come from an
    equi-join on deletion variants. Left words too long or too short to match are filtered first.
    """
    length = F.length(right_column)
    allowed_lengths = right.select(
        F.explode(F.sequence(length - 1, length + 1)).alias("length")
    ).distinct()
    candidates = left.join(
        allowed_lengths, F.length(left_column) == F.col("length"), "left_semi"
    )
    return (
        _with_deletion_variants(candidates, left_column)
        .join(_with_deletion_variants(right, right_column), "shortened")
        .drop("shortened")
        .withColumn("distance", F.levenshtein(left_column, right_column))
        .filter(F.col("distance") <= 1)
        .distinct()
    )


def _with_deletion_variants(df: DataFrame, column: str) -> DataFrame:
    positions = df.withColumn(
        "_place", F.explode(F.sequence(F.lit(1), F.length(column) + 1))
    )
    variant = F.concat(
        F.left(column, F.col("_place") - 1), F.substr(column, F.col("_place") + 1)
    )
    return positions.withColumn("shortened", variant).drop("_place")
