"""Readers for input tables, each stored in a data folder as a ``<name>.parquet`` file or folder."""

import logging
import math
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfdrift.sources import files
from shelfdrift.sources.csv_records import split_records
from shelfdrift.sources.schemas import SCHEMAS

# Spreadsheet CSV dialect: doubled quotes, multiline cells and untrimmed values.
CSV_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "lineSep": "\n",
    "escape": '"',
    # If unset, this defaults to NUL, which is then stripped from quoted cells.
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "enforceSchema": "false",
}
CSV_TASK_BYTES = 64 * 1024 * 1024
# Files larger than this are split and read by multiple tasks.
CSV_SPLIT_BYTES = 1024 * 1024 * 1024

# Spark creates no input splits smaller than _MIN_SPLIT_BYTES. Compressed pages and titles are so
# expensive to parse per byte that _MIN_TASK_BYTES already justifies a task.
_MIN_SPLIT_BYTES = 4 * 1024 * 1024
_MIN_TASK_BYTES = 64 * 1024
# Approximate size ratio of CSV to Parquet for the same rows.
_CSV_EXPANSION_FACTOR = 8
_FILE_OPTIONS = ("header", "multiLine", "lineSep", "enforceSchema")
_LOG = logging.getLogger(__name__)


def table_path(data_dir: str, name: str) -> str:
    """Return the Parquet path of a table in a data folder."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_if_present(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table of past results, which is empty if it does not exist yet."""
    if files.exists(spark, table_path(data_dir, name)):
        return read_table(spark, data_dir, name)
    return spark.createDataFrame([], SCHEMAS[name])


def read_for_parsing(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with enough partitions for expensive per-row processing.

    A table too small for Spark to split is repartitioned to use the idle cores. A large one is not
    shuffled.
    """
    df = read_table(spark, data_dir, name)
    file_count, size = files.get_file_count_and_size(spark, table_path(data_dir, name))
    split_count = max(file_count, size // _MIN_SPLIT_BYTES, 1)
    task_count = estimate_task_count(spark, size)
    return (
        df.repartition(task_count, "_metadata.row_index")
        if task_count >= 2 * split_count
        else df
    )


def estimate_task_count(spark: SparkSession, size_in_bytes: int) -> int:
    """Estimate the task count for a compressed input of this size, capped at the core count."""
    cores = spark.sparkContext.defaultParallelism
    return max(1, min(cores, size_in_bytes // _MIN_TASK_BYTES))


def find_input_path(spark: SparkSession, data_dir: str, name: str) -> str | None:
    """Return the first of ``<name>.parquet`` and ``<name>.csv`` that exists, or ``None``."""
    paths = table_path(data_dir, name), f"{data_dir}/{name}.csv"
    return next((path for path in paths if files.exists(spark, path)), None)


def read_csv(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a table's columns as strings from a spreadsheet CSV export.

    These files are maintained externally, so columns are matched by header name, extra ones are
    ignored and a missing one raises ``ValueError``. Spark cannot split multiline CSV files, so very
    large files are split by :func:`split_records`, which takes several passes. Other files are
    repartitioned by size after reading.
    """
    df = _read_csv(spark, path)
    columns = StructType.fromDDL(SCHEMAS[name]).names
    if missing := [column for column in columns if column not in df.columns]:
        raise ValueError(f"unexpected input: {path} has no column {', '.join(missing)}")
    size = files.get_size_in_bytes(spark, path)
    if size > CSV_SPLIT_BYTES and _largest_file_bytes(spark, path) > CSV_SPLIT_BYTES:
        if (records := split_records(spark, path)) is not None:
            return _parse_csv_columns(records, df.columns, columns)
        _LOG.warning(
            "%s has irregular quotes or headers; each file is read by one task", path
        )
    task_count = max(
        estimate_task_count(spark, size // _CSV_EXPANSION_FACTOR),
        math.ceil(size / CSV_TASK_BYTES),
    )
    return (
        df.select(*columns).repartition(task_count)
        if task_count > 1
        else df.select(*columns)
    )


def read_previous_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read last week's sheet from Parquet or, failing that, from ``previous_listings.csv``."""
    path = find_input_path(spark, data_dir, "previous_listings")
    if path and path.endswith(".csv"):
        return read_csv(spark, path, "previous_listings")
    return read_for_parsing(spark, data_dir, "previous_listings")


def check_schemas(spark: SparkSession, data_dir: str, names: Iterable[str]) -> None:
    """Raise ``ValueError`` if a declared column is missing from a table or has the wrong type.

    Spark would read a missing column as nulls, and a whole shop would be reported as dropped.
    """
    errors = []
    for name in names:
        actual_types = _read_column_types(spark, data_dir, name)
        for field in StructType.fromDDL(SCHEMAS[name]):
            expected = field.dataType.simpleString()
            actual = actual_types.get(field.name, "missing")
            if actual != expected:
                errors.append(f"{name}.{field.name} is {actual}, expected {expected}")
    if errors:
        raise ValueError("unexpected input: " + "; ".join(errors))


def _read_column_types(spark: SparkSession, data_dir: str, name: str) -> dict[str, str]:
    path = find_input_path(spark, data_dir, name)
    if path == table_path(data_dir, name):
        return dict(spark.read.parquet(path).dtypes)
    if path and name == "previous_listings":
        return dict(_read_csv(spark, path).dtypes)
    raise ValueError(f"unexpected input: {table_path(data_dir, name)} does not exist")


def _read_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV and strip CRLF line endings here, as Spark would also rewrite those inside cells."""
    df = spark.read.options(**CSV_OPTIONS).csv(path, inferSchema=False)
    last_column = "".join(df.columns[-1:])
    if not last_column.endswith("\r"):
        return df
    return df.withColumn(last_column[:-1], F.regexp_replace(df[-1], r"\r\z", "")).drop(
        last_column
    )


def _largest_file_bytes(spark: SparkSession, path: str) -> int:
    return spark.read.format("binaryFile").load(path).agg(F.max("length")).first()[0]


def _parse_csv_columns(
    records: DataFrame, header: list[str], columns: list[str]
) -> DataFrame:
    options = {
        name: value for name, value in CSV_OPTIONS.items() if name not in _FILE_OPTIONS
    }
    schema = ", ".join(f"cell{index} string" for index in range(len(header)))
    parsed_df = records.select(F.inline(F.array(F.from_csv("record", schema, options))))
    return parsed_df.select(
        *(parsed_df[header.index(name)].alias(name) for name in columns)
    )
