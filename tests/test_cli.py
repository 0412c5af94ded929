"""Tests for the command-line interface."""

import json
from datetime import date

import pytest

from shelfdrift.catalog import JOBS
from shelfdrift.cli import build_parser, main
from tests.support.compare import collect_tuples
from tests.support.tables import write_tables


def test_help_lists_every_job():
    help_text = build_parser().format_help()
    assert all(name in help_text for name in JOBS)


def test_only_specified_options_are_passed_to_job():
    argv = ["change_log_backfill", "in", "--output-dir", "out", "--since", "2024-01-08"]
    assert vars(build_parser().parse_args(argv)) == {
        "job": "change_log_backfill",
        "data_dir": "in",
        "output_dir": "out",
        "since": date(2024, 1, 8),
        "result": None,
    }


@pytest.mark.parametrize(
    "arguments",
    [
        "weekly_shelf_run in",
        "weekly_shelf_run in --output-dir out --profiles bakery",
        "tag_brand in --since 2024-01-08",
        "extract_with_selectors in --spec nowhere.json",
    ],
)
def test_invalid_options_are_rejected(arguments):
    with pytest.raises(SystemExit):
        build_parser().parse_args(arguments.split())


def test_extracts_new_site_from_selector_file(spark, tmp_path):
    page = {"page_id": 1, "html": "<li><a href=/tea>Tea</a></li><li>Soap</li>"}
    data_dir = write_tables(tmp_path / "in", pages=[page])
    spec = {
        "card": "li",
        "fields": {"name": "a", "link": {"selector": "a", "attribute": "href"}},
    }
    (tmp_path / "site.json").write_text(json.dumps(spec))
    result_path = f"{tmp_path}/result"
    options = ["--spec", f"{tmp_path}/site.json", "--result", result_path]
    main(["extract_with_selectors", data_dir, *options])
    assert collect_tuples(spark.read.parquet(result_path)) == [
        (1, 1, "Tea", "/tea"),
        (1, 2, None, None),
    ]
