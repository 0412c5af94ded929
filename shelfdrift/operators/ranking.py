"""Order statistics that avoid shuffling an entire large group to a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfdrift.operators.joins import (
    broadcast_if_small,
    find_skewed_groups,
    null_safe_join,
)
from shelfdrift.sources.workspace import checkpoint


def top_n_per_group(
    df: DataFrame,
    group_keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1 in ``rank_col``.

    Spark applies the limit in every task before the shuffle, so only the top rows are shuffled.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= n)


def with_running_total(
    df: DataFrame, group_keys: Sequence[str], order_by: Sequence[str], weight_col: str
) -> DataFrame:
    """Add each group's total weight as ``size`` and its inclusive running total as ``rank``.

    Skewed groups are range-partitioned into similar sizes. Their rows are summed within each range
    and offset by the totals of the preceding ranges, so a very large group is sorted by many tasks.
    """

    def with_window_sums(
        input_df: DataFrame, keys: Sequence[str], sort_keys: Sequence[str]
    ) -> DataFrame:
        window = Window.partitionBy(*keys).orderBy(*sort_keys)
        frame_start = Window.unboundedPreceding
        frame_ends = {"rank": Window.currentRow, "size": Window.unboundedFollowing}
        frames = {
            name: window.rowsBetween(frame_start, end)
            for name, end in frame_ends.items()
        }
        return input_df.withColumns(
            {name: F.sum(weight_col).over(frames[name]) for name in frames}
        )

    df = checkpoint(df)
    skewed_groups = find_skewed_groups(df, group_keys)
    if skewed_groups is None:
        return with_window_sums(df, group_keys, order_by)
    unskewed_df, skewed_df = (
        null_safe_join(df, skewed_groups, group_keys, how)
        for how in ("left_anti", "left_semi")
    )
    partitioned = skewed_df.repartitionByRange(*group_keys, *order_by).withColumn(
        "_range", F.spark_partition_id()
    )
    partitioned = checkpoint(partitioned)
    range_key = [*group_keys, "_range"]
    range_totals = with_window_sums(
        partitioned.groupBy(*range_key).agg(F.sum(weight_col).alias(weight_col)),
        group_keys,
        ["_range"],
    )
    offsets = range_totals.select(
        *range_key, (F.col("rank") - F.col(weight_col)).alias("_before"), "size"
    )
    skewed_totals = (
        null_safe_join(
            with_window_sums(partitioned, range_key, order_by).drop("size"),
            broadcast_if_small(offsets),
            range_key,
        )
        .withColumn("rank", F.col("_before") + F.col("rank"))
        .drop("_range", "_before")
    )
    return with_window_sums(unskewed_df, group_keys, order_by).unionByName(
        skewed_totals
    )


def compute_exact_medians(
    df: DataFrame,
    group_keys: Sequence[str],
    value_col: str,
    at_lowest: Sequence[str] = (),
) -> DataFrame:
    """Return each group's exact ``median``, ``size``, ``lowest`` and ``highest`` value.

    ``value_col`` must be non-null. Rows are first counted per value, so only a group's distinct
    values are sorted, however many rows it has. The median of decimals is a decimal and can be
    compared exactly. Each ``at_lowest`` column gets its minimum among rows with the lowest value.
    """
    lower_median = F.min(F.when(2 * F.col("rank") >= F.col("size"), F.col(value_col)))
    upper_median = F.min(F.when(2 * F.col("rank") > F.col("size"), F.col(value_col)))
    return (
        _rank_distinct_values(df, group_keys, value_col, at_lowest)
        .groupBy(*group_keys)
        .agg(
            ((lower_median + upper_median) / 2).alias("median"),
            F.max("size").alias("size"),
            F.min(value_col).alias("lowest"),
            F.max(value_col).alias("highest"),
            *(F.min_by(name, value_col).alias(name) for name in at_lowest),
        )
    )


def compute_percentiles(
    df: DataFrame, group_keys: Sequence[str], value_col: str, percents: Sequence[int]
) -> DataFrame:
    """Return each group's ``size`` and exact percentiles (``p10`` etc.), without interpolation."""
    conditions = {
        percent: 100 * F.col("rank") >= percent * F.col("size") for percent in percents
    }
    percentile_cols = [
        F.min(F.when(condition, F.col(value_col))).alias(f"p{p}")
        for p, condition in conditions.items()
    ]
    ranked = _rank_distinct_values(df, group_keys, value_col)
    return ranked.groupBy(*group_keys).agg(
        F.max("size").alias("size"), *percentile_cols
    )


def _rank_distinct_values(
    df: DataFrame,
    group_keys: Sequence[str],
    value_col: str,
    min_cols: Sequence[str] = (),
) -> DataFrame:
    """Return each distinct value with its group's ``size`` and cumulative row count as ``rank``."""
    histogram = df.groupBy(*group_keys, value_col).agg(
        F.count("*").alias("rows"), *(F.min(name).alias(name) for name in min_cols)
    )
    return with_running_total(histogram, group_keys, [value_col], "rows")
