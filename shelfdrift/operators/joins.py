"""Null-safe and skew-aware equi-joins, and size-based join strategy hints."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfdrift.operators.rows import across_tasks, filter_without_pushdown
from shelfdrift.sources.workspace import checkpoint

MAX_BROADCAST_BYTES = 64 * 1024 * 1024
ROWS_PER_SLICE = 500
MAX_SALT_BUCKETS = 4096


def hint_shuffle_join(rows: DataFrame) -> DataFrame:
    """Hint a sort-merge join, so that a side that grows with the data is never broadcast.

    The planner relies on compressed file sizes, which greatly underestimate these tables.
    """
    return rows.hint("merge")


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Checkpoint and measure a lookup table, then hint a broadcast if it fits, else a shuffle join.

    Adaptive execution would make the same choice, but only after shuffling the other side.
    """
    return hint_join_by_size(*_checkpoint_and_measure(rows))


def hint_join_by_size(rows: DataFrame, size: int) -> DataFrame:
    """Hint a broadcast if ``size`` in bytes is within the limit, otherwise a shuffle join."""
    return F.broadcast(rows) if size <= MAX_BROADCAST_BYTES else hint_shuffle_join(rows)


def apply_with_semi_join(
    transform: Callable[[DataFrame], DataFrame], rows: DataFrame, keys_df: DataFrame
) -> DataFrame:
    """Apply a transform that shrinks wide rows, keeping only the rows that match ``keys_df``.

    If ``keys_df`` can be broadcast, the semi join runs first so unmatched rows skip the transform.
    Otherwise the transform runs first, so that the wide rows are never shuffled.
    """
    keys_df, size = _checkpoint_and_measure(keys_df)
    if size <= MAX_BROADCAST_BYTES:
        return transform(
            null_safe_join(rows, F.broadcast(keys_df), keys_df.columns, "left_semi")
        )
    return null_safe_join(
        transform(rows), hint_shuffle_join(keys_df), keys_df.columns, "left_semi"
    )


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on same-named keys using null-safe equality. Each key column appears once."""
    aliases = {key: f"_right_{key}" for key in keys}
    # Sorting by a hash first lets a sort-merge join skip most comparisons of long, similar strings.
    conditions = [
        f"xxhash64({', '.join(aliases)}) = xxhash64({', '.join(aliases.values())})"
    ]
    conditions += [f"{key} <=> {alias}" for key, alias in aliases.items()]
    joined = left.join(
        right.withColumnsRenamed(aliases), F.expr(" AND ".join(conditions)), how
    )
    if how == "full":
        joined = joined.withColumns(
            {key: F.coalesce(key, alias) for key, alias in aliases.items()}
        )
    return joined.drop(*aliases.values())


def find_skewed_groups(
    rows: DataFrame, keys: Sequence[str], right_df: DataFrame | None = None
) -> DataFrame | None:
    """Return the groups too large to join in one task, or ``None`` if there are none.

    ``slices`` is the number of salt buckets, based on the group's larger side, and ``cuts_left`` is
    true if that side is ``rows``. Rows are first counted by a 32-bit hash, so only potentially
    skewed keys are shuffled.
    """
    all_keys = rows.select(*keys, F.lit(True).alias("_is_left"))
    if right_df is not None:
        all_keys = all_keys.union(right_df.select(*keys, F.lit(False)))
    left_count = F.count_if("_is_left")
    right_count = F.count_if(~F.col("_is_left"))
    num_buckets = F.least(
        F.ceil(F.greatest(left_count, right_count) / ROWS_PER_SLICE),
        F.lit(MAX_SALT_BUCKETS),
    )
    all_keys = all_keys.withColumn("_hash", F.hash(*keys))
    by_hash = all_keys.groupBy("_hash").agg(num_buckets.alias("slices"))
    candidate_hashes, size = _checkpoint_and_measure(
        by_hash.filter("slices > 1").select("_hash")
    )
    if not size:
        return None
    by_key = (
        all_keys.join(hint_join_by_size(candidate_hashes, size), "_hash", "left_semi")
        .groupBy(*keys)
        .agg(
            num_buckets.cast("int").alias("slices"),
            (left_count >= right_count).alias("cuts_left"),
        )
    )
    skewed_groups, size = _checkpoint_and_measure(by_key.filter("slices > 1"))
    return hint_join_by_size(skewed_groups, size) if size else None


def sliced_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    skewed_groups: DataFrame | None,
) -> DataFrame:
    """Run a many-to-many inner :func:`null_safe_join`, salting skewed groups across many tasks.

    Adaptive execution splits partitions by input size, so it misses a small input with a huge
    output. Here a skewed group's larger side is salted, and its other side is replicated to each
    bucket. ``skewed_groups`` comes from :func:`find_skewed_groups` on some or all of the keys.
    """
    if skewed_groups is None:
        return null_safe_join(left, hint_shuffle_join(right), keys)
    group_keys = skewed_groups.drop("slices", "cuts_left").columns
    num_buckets = F.coalesce("slices", F.lit(1))
    salt_left = F.coalesce("cuts_left", F.lit(True))

    def salt_and_repartition(
        df: DataFrame, is_salted: Column, key_alias: str
    ) -> DataFrame:
        hashed_salt = F.array(F.pmod(F.hash(*df.columns), num_buckets))
        salt = F.explode(
            F.when(is_salted, hashed_salt).otherwise(
                F.sequence(F.lit(0), num_buckets - 1)
            )
        )
        salted = null_safe_join(df, skewed_groups, group_keys, "left").withColumn(
            "_slice", salt
        )
        salted_key = F.struct(*keys, "_slice")
        hashed = salted.select(
            *df.columns,
            salted_key.alias(key_alias),
            F.xxhash64(salted_key).alias("_hash"),
        )
        return across_tasks(hashed, "_hash")

    left = salt_and_repartition(left, salt_left, "_left")
    right = salt_and_repartition(right, ~salt_left, "_right")
    # Join on the hash alone to preserve the partitioning; the actual keys are compared afterwards.
    joined = left.join(hint_shuffle_join(right.drop(*keys)), "_hash")
    return filter_without_pushdown(joined, F.col("_left") == F.col("_right")).drop(
        "_hash", "_left", "_right"
    )


def _checkpoint_and_measure(rows: DataFrame) -> tuple[DataFrame, int]:
    """Return the checkpointed rows and their JSON size in bytes, which approximates memory use."""
    rows = checkpoint(rows)
    return (
        rows,
        rows.selectExpr("sum(octet_length(to_json(struct(*))))").first()[0] or 0,
    )
