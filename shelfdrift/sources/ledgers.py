"""Read a data folder's post history from a Parquet table or a spreadsheet CSV export."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfdrift.functions.dates import truncate_to_minute
from shelfdrift.functions.text import null_as_empty
from shelfdrift.sources.tables import find_input_path, read_csv, read_if_present

_DATE_PATTERN = r"[+-]?[0-9]{4,6}-[0-9]{1,2}-[0-9]{1,2}"
# Maps each non-string column to its data type, validation regex and error reason.
_TYPED_COLUMNS = {
    "post_date_refined": ("date", _DATE_PATTERN, "malformed date"),
    "if_new": ("int", r"[+-]?[0-9]+", "malformed flag"),
    "report_time": (
        "timestamp_ntz",
        _DATE_PATTERN + r"[ T][0-9]{1,2}:[0-9:.]+",
        "malformed time",
    ),
}


def read_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``post_ledger`` from Parquet, falling back to CSV and then to an empty DataFrame."""
    path = find_input_path(spark, data_dir, "post_ledger")
    if path and path.endswith(".csv"):
        return cast_ledger_columns(read_csv(spark, path, "post_ledger"))
    return read_if_present(spark, data_dir, "post_ledger")


def cast_ledger_columns(raw_df: DataFrame) -> DataFrame:
    """Cast raw string columns to the ledger schema.

    No row is dropped, since its post would then be reported as new again. Null strings become
    ``''``. Empty or malformed dates and times become null, and empty or malformed flags become 0.
    Times are truncated to the minute.
    """
    string_columns = {
        name: null_as_empty(F.col(name))
        for name in raw_df.columns
        if name not in _TYPED_COLUMNS
    }
    return raw_df.withColumns(
        {
            **string_columns,
            "post_date_refined": _parse_cell("post_date_refined"),
            "if_new": F.coalesce(_parse_cell("if_new"), F.lit(0)),
            "report_time": truncate_to_minute(_parse_cell("report_time")),
        }
    )


def find_malformed_ledger_rows(raw_df: DataFrame) -> DataFrame:
    """Return the raw rows that contain an unparseable value, with a ``reason`` column added.

    Of the typed columns, only the date may be empty.
    """
    is_malformed = {name: _parse_cell(name).isNull() for name in _TYPED_COLUMNS}
    is_malformed["post_date_refined"] &= F.trim("post_date_refined") != ""
    reasons = (
        F.when(is_malformed[name], reason)
        for name, (_, _, reason) in _TYPED_COLUMNS.items()
    )
    return raw_df.withColumn("reason", F.concat_ws(", ", *reasons)).filter(
        "reason != ''"
    )


def _parse_cell(name: str) -> Column:
    """Cast a column to its declared type, returning null for values that fail its regex.

    A plain Spark cast would accept a bare year or a spreadsheet serial number as a date.
    """
    data_type, pattern, _ = _TYPED_COLUMNS[name]
    return F.when(
        F.trim(name).rlike(rf"\A{pattern}\z"), F.trim(name).try_cast(data_type)
    )
