"""Helpers to control predicate pushdown and partitioning, and to expand rows stored with counts."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

COPIES_PER_CHUNK = 10_000
# Approximate maximum size of a sort task. Much smaller tasks are worthwhile while cores are idle.
SORT_TASK_BYTES = 128 * 1024 * 1024
_MIN_ROWS_PER_SORT_TASK = 20_000


def empty_dataframe(spark: SparkSession, schema: str | StructType) -> DataFrame:
    """Create a DataFrame that the planner knows is empty, without starting a Python worker."""
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    null_cols = (F.lit(None).cast(field.dataType).alias(field.name) for field in fields)
    return spark.range(0).select(*null_cols).limit(0)


def with_pushdown_barrier(rows: DataFrame, *names: str) -> DataFrame:
    """Stop later filters from re-evaluating the named expensive columns, which move to the end.

    Predicate pushdown inlines the expressions that a filter references, which would parse a price
    once per reference. Spark does not push predicates through the output of a generator.
    """
    other_cols = [name for name in rows.columns if name not in names]
    return rows.select(*other_cols, F.inline(F.array(F.struct(*names))))


def filter_without_pushdown(rows: DataFrame, condition: Column) -> DataFrame:
    """Apply an expensive filter at this point in the plan, not to the larger input upstream."""
    return (
        with_pushdown_barrier(rows.withColumn("_keep", condition), "_keep")
        .filter("_keep")
        .drop("_keep")
    )


def across_tasks(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition across all shuffle partitions, ahead of work that is costly for its input size.

    Adaptive execution coalesces small partitions unless the partition count is explicit.
    """
    return rows.repartition(_get_shuffle_partitions(rows), *keys)


def repeat_rows(counted: DataFrame, counting: str | None = None) -> DataFrame:
    """Repeat each row ``copies`` times.

    Large counts are split into chunks, which are distributed across tasks before being exploded.
    The column named by ``counting`` is incremented by one for each successive copy.
    """
    rows = _explode_copies(counted, _get_shuffle_partitions(counted))
    if counting:
        rows = rows.withColumn(counting, F.col(counting) + F.col("_copy"))
    return rows.drop("_copy")


def repeat_in_order(counted: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Repeat rows like :func:`repeat_rows`, sorted by ``order_by`` and then all other columns.

    The input is read more than once because it is measured first: the sort gets as many partitions
    as the data size requires, regardless of core count and shuffle settings. Range partitioning
    follows the explode, so even the copies of a single row are sorted by many tasks.
    """
    row_bytes = estimate_row_bytes(counted)
    totals = counted.agg(
        F.sum("copies"),
        F.sum(row_bytes),
        F.sum(row_bytes * F.col("copies").cast("long")),
    )
    row_count, distinct_bytes, total_bytes = (total or 0 for total in totals.first())
    num_partitions = estimate_sort_tasks(counted.sparkSession, row_count, total_bytes)

    rows = _explode_copies(
        counted,
        num_partitions if total_bytes - distinct_bytes > SORT_TASK_BYTES else None,
    )
    sort_keys = list(dict.fromkeys([*order_by, *rows.columns]))
    return (
        rows.repartitionByRange(num_partitions, *sort_keys)
        .sortWithinPartitions(*sort_keys)
        .drop("_copy")
    )


def estimate_row_bytes(rows: DataFrame) -> Column:
    """Estimate the in-memory size of each row in bytes."""
    string_cols = [name for name, dtype in rows.dtypes if dtype == "string"]
    return F.octet_length(F.concat_ws("", *string_cols)) + 8 * len(rows.columns)


def estimate_sort_tasks(spark: SparkSession, count: int, size: int) -> int:
    """Estimate how many tasks can sort ``count`` rows totalling ``size`` bytes without spilling."""
    target_parallelism = min(
        2 * spark.sparkContext.defaultParallelism, count // _MIN_ROWS_PER_SORT_TASK
    )
    return max(1, target_parallelism, math.ceil(size / SORT_TASK_BYTES))


def fingerprint(*columns: str) -> Column:
    """Return an order-independent checksum of a multiset of rows: two sums of 64-bit hashes."""
    hash_inputs = [*columns, *(F.isnull(name) for name in columns)]
    hash_sums = (
        F.sum(F.xxhash64(F.lit(seed), *hash_inputs).cast("decimal(28, 0)"))
        for seed in range(2)
    )
    return F.concat_ws(" ", *hash_sums).alias("fingerprint")


def _explode_copies(counted: DataFrame, num_partitions: int | None) -> DataFrame:
    """Explode to one row per copy, indexed by ``_copy``, optionally repartitioning beforehand."""
    columns = [name for name in counted.columns if name != "copies"]
    chunk_starts = F.sequence(F.lit(0), F.col("copies") - 1, F.lit(COPIES_PER_CHUNK))
    chunks = counted.withColumn("_start", F.explode(chunk_starts))
    if num_partitions:
        chunks = chunks.repartition(num_partitions, *columns, "_start")
    chunk_end = F.least("copies", F.col("_start") + COPIES_PER_CHUNK) - 1
    return chunks.select(
        *columns, F.explode(F.sequence("_start", chunk_end)).alias("_copy")
    )


def _get_shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
