"""Parallel record splitting for large multiline CSV files.

Spark reads each multiline CSV file in a single task, because a line alone does not show whether it
starts inside a quoted field. However, quotes come in pairs, so a line starts inside a field if and
only if an odd number of quotes precede it. This module reads the file as plain text in blocks,
computes a running total of the per-block quote counts, and reassembles only the records that span
multiple lines.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfdrift.sources.workspace import materialize

_BLOCK_KEY = ["file", "block"]
_OPEN_CELL_PATTERN = r'"(?:[^"]++|"")*+'
_CELL_PATTERN = rf'(?:{_OPEN_CELL_PATTERN}"|[^",]*+)'
_LINE_PATTERN = (
    rf"\A(?:{_CELL_PATTERN},)*+(?:{_CELL_PATTERN}\r?|{_OPEN_CELL_PATTERN})\z"
)


def split_records(spark: SparkSession, path: str) -> DataFrame | None:
    """Split a file or folder into ``record`` rows, without headers, line endings or blank lines.

    Returns ``None`` if quote counting is unreliable (e.g. a quote appears in an unquoted field or
    is never closed), or if the files' headers differ.
    """
    lines = materialize(_read_indexed_lines(spark, path))
    requoted_line = F.when(F.col("continues"), F.concat(F.lit('"'), "value")).otherwise(
        F.col("value")
    )
    block_stats = lines.groupBy(*_BLOCK_KEY).agg(
        F.every(requoted_line.rlike(_LINE_PATTERN)).alias("regular"),
        F.sum("quotes").alias("quotes"),
        F.max("start").alias("last_start"),
    )
    block_stats = materialize(block_stats)
    is_well_formed = F.every("regular") & (F.sum("quotes") % 2 == 0)
    if (
        not block_stats.groupBy("file")
        .agg(is_well_formed.alias("sound"))
        .filter("NOT sound")
        .isEmpty()
    ):
        return None

    is_single_line = ~F.col("continues") & (F.col("quotes") % 2 == 0)
    multiline_records = materialize(
        _merge_multiline_records(lines.filter(~is_single_line), block_stats)
    )
    records = (
        lines.filter(is_single_line)
        .select(multiline_records.columns)
        .union(multiline_records)
    )
    records = records.withColumn("record", F.regexp_replace("value", r"\r\z", ""))
    records = records.filter("record != ''")
    is_header = F.expr("start.block = 0 AND start.line = 1")
    if records.filter(is_header).select("record").distinct().count() != 1:
        return None
    return records.filter(~is_header).select("record")


def _read_indexed_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read lines with their position (``place``), ``continues`` flag and record ``start``.

    ``start`` is null if the record begins in an earlier block. A file's header has line number 1.
    """
    quote_count = F.octet_length("value") - F.octet_length(
        F.replace("value", F.lit('"'))
    )
    lines = spark.read.text(path, lineSep="\n").select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("order"),
        quote_count.alias("quotes"),
        "value",
    )
    block_quote_counts = lines.groupBy(*_BLOCK_KEY).agg(F.sum("quotes").alias("quotes"))
    lines = _with_preceding_block_aggregate(lines, block_quote_counts, F.sum("quotes"))

    running_window = (
        Window.partitionBy(*_BLOCK_KEY)
        .orderBy("order")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    preceding_quotes = (
        F.coalesce("earlier", F.lit(0))
        + F.sum("quotes").over(running_window)
        - F.col("quotes")
    )
    line_number = F.count_if(~F.col("value").isin("", "\r")).over(running_window)
    lines = lines.withColumns(
        {"continues": preceding_quotes % 2 == 1, "line": line_number}
    )
    record_start = F.last(
        F.when(~F.col("continues"), F.struct("block", "line")), ignorenulls=True
    )
    position = F.struct("block", "order").alias("place")
    return lines.select(
        *_BLOCK_KEY,
        position,
        "quotes",
        "continues",
        record_start.over(running_window).alias("start"),
        "value",
    )


def _merge_multiline_records(lines: DataFrame, block_stats: DataFrame) -> DataFrame:
    """Reassemble multiline records, which may span any number of blocks."""
    lines = _with_preceding_block_aggregate(lines, block_stats, F.max("last_start"))
    sorted_lines = F.sort_array(F.collect_list(F.struct("place", "value")))
    grouped = lines.groupBy("file", F.coalesce("start", "earlier").alias("start"))
    return grouped.agg(F.array_join(sorted_lines["value"], "\n").alias("value")).drop(
        "file"
    )


def _with_preceding_block_aggregate(
    lines: DataFrame, block_stats: DataFrame, agg_expr: Column
) -> DataFrame:
    """Add an ``earlier`` column that aggregates over all preceding blocks of the same file."""
    preceding_window = (
        Window.partitionBy("file")
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    block_aggregates = block_stats.select(
        *_BLOCK_KEY, agg_expr.over(preceding_window).alias("earlier")
    )
    return lines.join(block_aggregates.hint("shuffle_hash"), _BLOCK_KEY)
