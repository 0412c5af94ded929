"""Helpers for writing and reading small test datasets without Spark."""

import csv
import shutil
from collections.abc import Iterable, Sequence
from datetime import date, datetime
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from shelfdrift.sources.schemas import SCHEMAS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}

MONDAY = date(2024, 1, 1)
_capture_ids = count(1)


def write_rows(path: Path, table: str, rows: Iterable[dict]) -> None:
    """Write rows to a single Parquet file using the table's schema; omitted columns are null."""
    columns = [column.split() for column in SCHEMAS[table].split(", ")]
    schema = pa.schema([(name, _ARROW_TYPES[data_type]) for name, data_type in columns])
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), schema), path)


def write_csv(
    path: Path,
    rows: list[dict],
    columns: list[str] | None = None,
    encoding: str = "utf-8",
    **csv_options,
) -> None:
    """Write rows to a CSV file with a header, like a spreadsheet export."""
    path.parent.mkdir(parents=True, exist_ok=True)
    with path.open("w", newline="", encoding=encoding) as csv_file:
        writer = csv.DictWriter(csv_file, columns or list(rows[0]), **csv_options)
        writer.writeheader()
        writer.writerows(rows)


def write_tables(
    folder: Path, without: Sequence[str] = (), **tables: Iterable[dict]
) -> str:
    """Write all tables except those in ``without`` to a data folder; unspecified tables are empty."""
    for name in SCHEMAS.keys() - without:
        write_rows(folder / f"{name}.parquet", name, tables.get(name, []))
    return str(folder)


def read_rows(data_dir: str, table: str) -> list[dict]:
    """Read all rows of a table."""
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def copy_filtered_tables(
    data_dir: str, folder: Path, tables: list[str], predicate
) -> str:
    """Copy a data folder, filtering the rows of the given tables by ``predicate``."""
    shutil.copytree(data_dir, folder)
    for table in tables:
        write_rows(
            folder / f"{table}.parquet",
            table,
            filter(predicate, read_rows(data_dir, table)),
        )
    return str(folder)


def card(sku: str | None = "Lumo Soap 100g", day: date = MONDAY, **fields) -> dict:
    """Build a listing row with a unique capture ID and defaults for all required columns."""
    return {
        "capture_id": next(_capture_ids),
        "source": "shop",
        "snapshot_date": day,
        "keyword": "soap",
        "pg_no": 1,
        "pos_in_pg": 1,
        "sku": sku,
        "in_mall": 0,
        "in_mart": 0,
        "report_time": datetime(day.year, day.month, day.day, 9),
    } | fields
