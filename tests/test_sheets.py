"""Tests for CSV exports as a spreadsheet would parse them. The adversarial titles are synthetic."""

import csv
from pathlib import Path

from shelfdrift.plans import weekly
from shelfdrift.sources import sheets
from shelfdrift.sources.published import PublishedFolder
from tests.support.compare import collect_dicts, collect_tuples

SPECIAL_CHARS_TEXT = ' "a", b\\"\r\nc\\ 😀\t'


def read_csv_rows(path: Path) -> list[list[str]]:
    with path.open(encoding="utf-8", newline="") as file:
        return list(csv.reader(file))


def test_sheets_split_at_row_limit_preserve_text_and_escape_formulas(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(sheets, "ROWS_PER_SHEET", 4)
    titles = [
        (None, "=1+1", 1),
        ("a", "-", 1),
        ("b", SPECIAL_CHARS_TEXT, 3),
        ("c", "", 1),
        ("d", "-5", 1),
    ]
    schema = "profile string, source string, keyword string, title string, copies long"
    counts_df = spark.createDataFrame(
        [("grocer", "a/b", *row) for row in reversed(titles)], schema
    )
    shops_df = spark.createDataFrame(
        [("grocer", "a/b"), ("grocer", "quiet")], ["profile", "source"]
    )
    export = PublishedFolder(spark, str(tmp_path), "sheets")
    export.publish(
        {"detail": sheets.shop_sheets("detail", counts_df, shops_df, ["keyword"])}
    )

    header = ["keyword", "title"]
    assert [
        (path.name, read_csv_rows(path)) for path in sorted(tmp_path.rglob("*.csv"))
    ] == [
        ("detail-2.csv", [header, ["b", SPECIAL_CHARS_TEXT], ["c", ""], ["d", "'-5"]]),
        (
            "detail.csv",
            [
                header,
                ["", "'=1+1"],
                ["a", "-"],
                ["b", SPECIAL_CHARS_TEXT],
                ["b", SPECIAL_CHARS_TEXT],
            ],
        ),
        ("detail.csv", [header]),
    ]
    actual = collect_tuples(
        sheets.with_row_numbers(export.read("detail"), shops_df), "row_no", "title"
    )
    assert actual == list(
        enumerate(
            [
                "'=1+1",
                "-",
                SPECIAL_CHARS_TEXT,
                SPECIAL_CHARS_TEXT,
                SPECIAL_CHARS_TEXT,
                None,
                "'-5",
            ],
            1,
        )
    )


def test_summary_files_match_returned_counts_after_rerun(spark, folders, tmp_path):
    for _ in range(2):
        pivot = collect_dicts(weekly.change_pivot(spark, folders["odd"], str(tmp_path)))
        weekly.export_change_sheets(spark, folders["odd"], str(tmp_path))
    expected = [
        ["" if cell is None else str(cell) for cell in row.values()] for row in pivot
    ]
    for pattern, first_column in [
        ("summaries/**/*.csv", 0),
        ("sheets/**/summary.csv", 2),
    ]:
        files = [read_csv_rows(path) for path in tmp_path.glob(pattern)]
        assert all(file[0] == list(pivot[0])[first_column:] for file in files)
        stored_rows = [row for file in files for row in file[1:]]
        assert sorted(stored_rows) == sorted(row[first_column:] for row in expected)
