"""Tests for parallel reads of a CSV file, checked against Python's csv module. All data is synthetic."""

import csv
import random
from collections import Counter

import pytest

from shelfdrift.sources import csv_records, tables
from shelfdrift.sources.schemas import SCHEMAS

COLUMNS = [column.split()[0] for column in SCHEMAS["previous_listings"].split(",")]
FRAGMENTS = [
    "tea",
    " ",
    ",",
    '"',
    '""',
    "\n",
    "\r\n",
    "\r",
    "\n\n",
    "৳ 1,250",
    "\\",
    "#",
    "\0",
]


@pytest.fixture(autouse=True)
def small_blocks(spark, monkeypatch):
    monkeypatch.setattr(tables, "CSV_SPLIT_BYTES", 0)
    spark.conf.set("spark.sql.files.maxPartitionBytes", 4000)
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


def write_sheet(path, rows, header=COLUMNS, encoding="utf-8", **dialect) -> str:
    with open(path, "w", newline="", encoding=encoding) as file:
        csv.writer(file, **dialect).writerows([header, *rows])
    return str(path)


def edge_case_rows(count: int) -> list[list[str]]:
    rng = random.Random(count)
    return [
        ["".join(rng.choices(FRAGMENTS, k=rng.choice([0, 1, 1, 4]))) for _ in COLUMNS]
        for _ in range(count)
    ]


def count_normalized_rows(rows) -> Counter:
    return Counter(tuple(cell or None for cell in row) for row in rows if row)


def read(spark, path) -> Counter:
    return Counter(
        map(tuple, tables.read_csv(spark, str(path), "previous_listings").collect())
    )


def test_preserves_cells_across_block_boundaries(spark, tmp_path):
    multi_block_row = ['a "long", cell\n' * 900, *COLUMNS[1:]]
    rows = [
        [],
        *edge_case_rows(150),
        multi_block_row,
        [],
        COLUMNS,
        COLUMNS,
        *edge_case_rows(40),
    ]
    path = write_sheet(tmp_path / "sheet.csv", rows, encoding="utf-8-sig")
    assert read(spark, path) == count_normalized_rows(rows)
    blocks = (
        csv_records._read_indexed_lines(spark, path).groupBy("block").count().collect()
    )
    sizes = [block["count"] for block in blocks]
    assert max(sizes) < sum(sizes) / 3


def test_handles_headers_and_line_endings_per_file(spark, tmp_path):
    first_rows = edge_case_rows(120)
    second_rows = edge_case_rows(130)
    write_sheet(
        tmp_path / "a.csv", first_rows, quoting=csv.QUOTE_ALL, lineterminator="\n"
    )
    write_sheet(tmp_path / "b.csv", second_rows, quoting=csv.QUOTE_ALL)
    write_sheet(tmp_path / "c.csv", [], quoting=csv.QUOTE_ALL)
    assert read(spark, tmp_path) == count_normalized_rows(first_rows + second_rows)


@pytest.mark.parametrize(
    "body", ['5" pipe,a\nb,c\n7" pipe,d\n', 'a,"never closed\nb,c\n']
)
def test_malformed_quotes_fall_back_to_sequential_reader(spark, tmp_path, caplog, body):
    path = tmp_path / "sheet.csv"
    path.write_text(",".join(COLUMNS) + "\n" + body)
    assert read(spark, path) == count_normalized_rows(
        tables._read_csv(spark, str(path)).collect()
    )
    assert "one task" in caplog.text


def test_files_with_different_headers_are_not_merged(spark, tmp_path):
    write_sheet(tmp_path / "a.csv", edge_case_rows(2))
    write_sheet(tmp_path / "b.csv", edge_case_rows(3), COLUMNS[::-1])
    assert csv_records.split_records(spark, str(tmp_path)) is None


def test_many_small_files_are_read_in_one_pass(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "CSV_SPLIT_BYTES", 1000)
    for i in range(20):
        write_sheet(tmp_path / f"{i}.csv", [COLUMNS])
    df = tables.read_csv(spark, str(tmp_path), "previous_listings")
    assert [name.endswith(".csv") for name in df.inputFiles()] == [True] * 20
