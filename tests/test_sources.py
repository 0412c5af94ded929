"""Tests for reading inputs and writing outputs."""

import csv
import json
from datetime import date, datetime
from unittest import mock

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from shelfdrift.plans.weekly import ingest_captures, load_previous_snapshot
from shelfdrift.sources.keyed import ROWS_TABLE, KeyedFolder
from shelfdrift.sources.ledgers import read_ledger
from shelfdrift.sources.settings import SiteSettings
from shelfdrift.sources.tables import check_schemas, read_previous_listings
from shelfdrift.sources.versions import Output, VersionedFolder
from shelfdrift.sources.workspace import (
    CHECKPOINT_SETTING,
    resolve_output_folder,
    shared_folder,
)
from tests.support.compare import assert_same_rows, collect_tuples
from tests.support.plain_jobs import previous_snapshot
from tests.support.stops import stopped_at
from tests.support.tables import card, read_rows, write_csv, write_tables


def test_multi_file_csv_input_produces_same_snapshot(spark, folders, tmp_path):
    listings = read_rows(folders["odd"], "previous_listings")
    write_csv(tmp_path / "previous_listings.csv" / "first.csv", listings[:100])
    write_csv(tmp_path / "previous_listings.csv" / "second.csv", listings[100:])
    check_schemas(spark, str(tmp_path), ["previous_listings"])
    snapshot_df = load_previous_snapshot(spark, str(tmp_path))
    assert_same_rows(snapshot_df, previous_snapshot(folders["odd"]))


@pytest.mark.parametrize("lineterminator", ["\n", "\r\n"])
@pytest.mark.parametrize("quoting", [csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
def test_special_characters_round_trip_through_csv(
    spark, folders, tmp_path, lineterminator, quoting
):
    cells = [
        'say "hi", twice',
        "a\nb",
        "a\r\nb",
        "a\rb",
        " padded ",
        "back\\",
        '\\"',
        "#1",
        '""',
    ]
    columns = ["remarks", *sorted(read_rows(folders["odd"], "previous_listings")[0])]
    rows = [{"source": cell, "sku": cell} for cell in cells]
    path = tmp_path / "previous_listings.csv"
    write_csv(path, rows, columns, lineterminator=lineterminator, quoting=quoting)
    assert collect_tuples(
        read_previous_listings(spark, str(tmp_path)), "source", "sku"
    ) == collect_tuples(rows)


def test_missing_ledger_reads_as_empty(spark, tmp_path):
    ledger = read_ledger(spark, str(tmp_path))
    assert ledger.isEmpty() and "if_new" in ledger.columns


def test_schema_validation_reports_all_errors(spark, tmp_path):
    data_dir = write_tables(tmp_path)
    pq.write_table(pa.table({"priority": ["1"]}), tmp_path / "brands.parquet")
    with pytest.raises(ValueError, match="priority is string.*brand is missing"):
        check_schemas(spark, data_dir, ["watchlist", "brands"])
    with pytest.raises(ValueError, match="does not exist"):
        check_schemas(spark, f"{data_dir}/nowhere", ["watchlist"])


def test_site_settings_override_selectors_and_utc_offset(spark, tmp_path):
    html = "<li class=tile><h2>Soap</h2><div class=price>৳ 5</div></li>"
    capture = card(profile="grocer", html=html, captured_at=datetime(2024, 1, 1))
    watchlist = [{"source": "shop", "target": "soap"}]
    data_dir = write_tables(tmp_path, shop_captures=[capture], watchlist=watchlist)
    overrides = {
        "utc_offset_hours": 5.5,
        "grocer": {"card": "li.tile", "fields": {"sku": "h2"}},
    }
    (tmp_path / "sites.json").write_text(json.dumps(overrides))
    snapshot = collect_tuples(
        ingest_captures(spark, data_dir), "sku", "list_price", "report_time"
    )
    assert snapshot == [("Soap", 5, datetime(2024, 1, 1, 5, 30))]


@pytest.mark.parametrize(
    "config",
    [
        {"bakery": {}},
        {"grocer": {"fields": {"title": "h2"}}},
        {"social": {"cards": "article"}},
    ],
)
def test_unknown_site_setting_keys_are_rejected(config):
    with pytest.raises(ValueError):
        SiteSettings.from_config(config)


def test_readers_skip_uncommitted_version(spark, tmp_path):
    folder = VersionedFolder(spark, str(tmp_path))
    assert folder.latest() is None
    folder.publish({"numbers": spark.range(1)}, week=1)
    with stopped_at("v000002"):
        folder.publish({"numbers": spark.range(2)}, week=2)
    assert folder.latest().labels == {"week": 1}
    folder.publish({"numbers": spark.range(3)}, week=2)
    assert [version.read("numbers").count() for version in folder.versions()] == [3, 1]


def test_csv_and_partitioned_outputs_round_trip(spark, tmp_path):
    rows = [(date(2024, 1, 1), ' a,"b"\n'), (date(2024, 1, 8), None)]
    df = spark.createDataFrame(rows, "day date, text string")
    outputs = {
        "sheet": Output(df, format="csv"),
        "by_day": Output(df, partition_by=["day"]),
        "nothing": Output(df.limit(0), partition_by=["day"]),
    }
    version = VersionedFolder(spark, str(tmp_path)).publish(outputs)
    assert [collect_tuples(version.read(name)) for name in outputs] == [rows, rows, []]


def test_replace_overwrites_only_specified_keys(spark, tmp_path):
    table = KeyedFolder(spark, str(tmp_path), ["key"])

    def replace_keys(keys: str, *rows: tuple) -> None:
        keys_df = spark.createDataFrame([(key,) for key in keys], "key string")
        table.replace(
            keys_df,
            {ROWS_TABLE: spark.createDataFrame(list(rows), "key string, value int")},
        )

    replace_keys("abc", ("a", 1), ("a", 1), ("b", 1), ("c", 1))
    replace_keys("bcd", ("b", 2), ("d", 2))
    replace_keys("d", ("d", 3))
    expected = [("a", 1), ("a", 1), ("b", 2), ("d", 3)]
    assert collect_tuples(table.read()) == expected
    table.compact()
    assert len(table.live_versions()) == 1 and collect_tuples(table.read()) == expected
    replace_keys("a")
    assert collect_tuples(table.read()) == expected[2:]


def test_compaction_merges_small_versions_without_rewriting_large_version(
    spark, tmp_path
):
    table = KeyedFolder(spark, str(tmp_path), ["id"])
    df = spark.range(50_000).selectExpr("id", "xxhash64(id) AS value")
    table.replace(df, {ROWS_TABLE: df})
    for deleted_id in range(3):
        table.replace(
            spark.range(deleted_id, deleted_id + 1), {ROWS_TABLE: df.limit(0)}
        )
        if deleted_id:
            table.compact(max_ratio=2)
    assert [version.number for version in table.live_versions()] == [6, 1]
    assert collect_tuples(table.read().selectExpr("min(id)", "count(*)")) == [
        (3, 50_000 - 3)
    ]


def test_default_output_folder_is_unique_and_under_shared_folder(spark):
    assert resolve_output_folder(spark, None, "job").startswith(
        spark.conf.get(CHECKPOINT_SETTING)
    )
    assert resolve_output_folder(spark, None, "job") != resolve_output_folder(
        spark, None, "job"
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_configured_shared_folder(master):
    session = mock.Mock(
        **{"conf.get.return_value": None, "sparkContext.master": master}
    )
    session.sparkContext.getCheckpointDir.return_value = None
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        shared_folder(session)
