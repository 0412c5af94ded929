"""Tests that output paths are stable, stores stay compact, and runs delete only their own files."""

import csv
import shutil
from datetime import date, timedelta
from itertools import count
from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql import functions as F

from shelfdrift.cli import main
from shelfdrift.plans import history, outputs, upkeep, weekly
from shelfdrift.sources import files, keyed, workspace
from shelfdrift.sources.keyed import ROWS_TABLE, KeyedFolder
from shelfdrift.sources.published import PublishedFolder
from shelfdrift.sources.versions import Output
from shelfdrift.sources.workspace import (
    materialize,
    checkpoint_all,
    one_run,
    delete_or_expire,
    materialize_step,
)
from tests.support.compare import assert_same_rows, collect_dicts, collect_tuples
from tests.support.plans import read_file_contents, count_scans
from tests.support.stops import stopped_at
from tests.support.tables import MONDAY, card, write_csv, write_tables

WEEKS = [MONDAY + timedelta(weeks=i) for i in range(4)]


def write_capture_data(folder: Path, day: date, **prices: int) -> str:
    """Write a data folder where each named grocer lists one soap at the given price."""
    page_template = (
        "<div class=product><div class=name>Soap</div><div class=price>৳ {}</div>"
    )
    pages = [
        card(day=day, profile="grocer", source=s, html=page_template.format(prices[s]))
        for s in prices
    ]
    return write_tables(
        folder,
        shop_captures=[page | {"captured_at": page["report_time"]} for page in pages],
        watchlist=[{"source": shop, "target": "soap"} for shop in prices],
    )


def list_relative_paths(folder: str | Path) -> set[str]:
    return {
        str(path.relative_to(folder)) for path in read_file_contents(folder, "**/*")
    }


def sheet(path: str) -> list[dict]:
    with open(path, encoding="utf-8", newline="") as file:
        return list(csv.DictReader(file))


def test_intermediates_are_cleaned_up_even_when_run_fails(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(workspace, "shared_folder", lambda _: str(tmp_path))
    with pytest.raises(ZeroDivisionError), one_run():
        df = materialize_step(
            spark,
            lambda: materialize(spark.range(3)).union(materialize(spark.range(2))),
        )
        assert df.count() == 5 and len(list(tmp_path.iterdir())) == 1
        checkpoint_path = (
            checkpoint_all(df, df)[1]._jdf.logicalPlan().rdd().getCheckpointFile().get()
        )
        assert files.exists(spark, checkpoint_path)
        raise ZeroDivisionError
    assert not list(tmp_path.iterdir()) and not files.exists(spark, checkpoint_path)


def test_preexisting_folder_is_marked_expired_instead_of_deleted(spark, tmp_path):
    (tmp_path / "theirs").mkdir()
    with one_run():
        with pytest.raises(FileExistsError):
            workspace.register_folder(spark, f"{tmp_path}/theirs")
        Path(workspace.register_folder(spark, f"{tmp_path}/ours")).mkdir()
        for name in ("theirs", "ours"):
            delete_or_expire(spark, f"{tmp_path}/{name}")
    assert [path.name for path in sorted(tmp_path.rglob("*"))] == ["theirs", "_EXPIRED"]


def test_repeated_runs_leave_one_report_and_no_intermediates(spark, out, tmp_path):
    checkpoint_dir = Path(spark.conf.get(workspace.CHECKPOINT_SETTING))
    paths_before = {*checkpoint_dir.glob("table-*"), *checkpoint_dir.glob("*/rdd-*")}
    for i, day in enumerate(WEEKS[:3]):
        data_dir = write_capture_data(tmp_path / str(day), day, shop=50 + i)
        weekly.weekly_shelf_run(spark, data_dir, out, against_stored=True)
    table_formats = {
        "detail": "parquet",
        "summary": "csv",
        "outbox": "parquet",
        "totals": "parquet",
    }
    expected = {
        f"grocer/{table}/part-000001.{fmt}" for table, fmt in table_formats.items()
    }
    assert list_relative_paths(f"{out}/reports") == expected | {"_MANIFEST.json"}
    detail_df = spark.read.parquet(f"{out}/reports/grocer/detail")
    assert collect_tuples(detail_df, "attr_previous", "attr_now") == [
        ("51.00", "52.00")
    ]
    assert (
        not list_relative_paths(f"{out}/_staging")
        and upkeep.list_expired_outputs(spark, out).isEmpty()
    )
    assert {
        *checkpoint_dir.glob("table-*"),
        *checkpoint_dir.glob("*/rdd-*"),
    } <= paths_before


def test_publishing_fewer_partitions_clears_stale_rows_and_keeps_unrelated_files(
    spark, out
):
    folder = PublishedFolder(spark, out, "numbers")
    write_csv(Path(folder.root, "sheet", "notes.csv"), [{"note": "ours"}])
    for num_partitions in (3, 1):
        df = spark.range(
            num_partitions, 2 * num_partitions, numPartitions=num_partitions
        )
        folder.publish({"plain": df, "sheet": Output(df, "csv")})
    assert sheet(f"{folder.root}/sheet/notes.csv") == [{"note": "ours"}]
    assert (
        collect_tuples(folder.read("plain"))
        == collect_tuples(folder.read("sheet"))
        == [(1,)]
    )
    assert collect_tuples(spark.read.parquet(f"{folder.root}/plain")) == [(1,)]
    assert sheet(f"{folder.root}/sheet/part-000003.csv") == []
    expired = [
        Path(path).name
        for (path,) in collect_tuples(upkeep.list_expired_outputs(spark, out), "path")
    ]
    assert expired == [
        f"part-00000{n}.{fmt}" for fmt in ("parquet", "csv") for n in (2, 3)
    ]


@pytest.mark.parametrize("moves, visible", [(0, "old"), (1, "new"), (3, "new")])
def test_interrupted_publish_is_atomic(spark, out, moves, visible):
    def make_tables(text: str) -> dict:
        return dict.fromkeys(
            "ab", spark.range(2, numPartitions=2).select(F.lit(text).alias("t"))
        )

    def failing_move(*args) -> None:
        if next(move_counter) >= moves:
            raise OSError("stopped by the test")
        original_move(*args)

    folder = PublishedFolder(spark, out, "texts").publish(make_tables("old"))
    move_counter, original_move = count(), files.move
    with mock.patch.object(files, "move", failing_move), pytest.raises(OSError):
        folder.publish(make_tables("new"))
    assert collect_tuples(folder.read("a").union(folder.read("b"))) == [(visible,)] * 4
    folder.publish({}, replaces=())
    assert collect_tuples(spark.read.parquet(f"{folder.root}/[ab]")) == [(visible,)] * 4
    assert not read_file_contents(f"{out}/_staging")


def test_latest_report_per_shop_has_stable_path(spark, out, tmp_path):
    def publish(day: date, **prices: int) -> list[tuple]:
        data_dir = write_capture_data(tmp_path / str(day), day, **prices)
        index_df = weekly.publish_latest_reports(spark, data_dir, out)
        return collect_tuples(
            index_df, "source", "snapshot_date", "changes_other", "stale"
        )

    assert publish(WEEKS[1], a=5, b=5, c=5) == [
        (shop, WEEKS[1], 1, False) for shop in "abc"
    ]
    paths_before = list_relative_paths(f"{out}/latest")
    with stopped_at("/latest", after_publishing=True):
        publish(WEEKS[3], a=6, b=5)
    expected_index = [
        ("a", WEEKS[3], 1, False),
        ("b", WEEKS[3], 0, False),
        ("c", WEEKS[1], 1, True),
    ]
    assert publish(WEEKS[0], a=1, b=1, c=1) == expected_index
    assert list_relative_paths(f"{out}/latest") == paths_before
    details = [
        sheet(f"{out}/{entry['path']}") for entry in sheet(f"{out}/latest/index.csv")
    ]
    assert [[row["attr_now"] for row in rows] for rows in details] == [
        ["6.00"],
        [],
        ["-"],
    ]


def test_scan_and_version_counts_stay_bounded_after_fifty_weeks(spark, out):
    table = outputs.snapshot_table(spark, out)
    with one_run():
        for week in range(50):
            date_expr = f"DATE '{MONDAY + timedelta(weeks=week)}' AS snapshot_date"
            run_df = spark.sql(
                f"SELECT 'grocer' AS profile, 'shop' AS source, {date_expr}"
            )
            table.replace(
                run_df, {ROWS_TABLE: Output(run_df, partition_by=["snapshot_date"])}
            )
    assert count_scans(table.read()) <= 4 and table.read().count() == 50
    assert len(table.live_versions()) <= keyed.MAX_LIVE_VERSIONS
    assert len(list(Path(out, "snapshots").iterdir())) <= 2 * keyed.MAX_LIVE_VERSIONS


def test_snapshot_store_remains_usable_after_compaction(spark, out, tmp_path):
    for i, day in enumerate([WEEKS[0], WEEKS[1], WEEKS[1]]):
        data_dir = write_capture_data(tmp_path / str(i), day, a=i + 1, b=9)
        weekly.ingest_captures(spark, data_dir, out)
    rows_before = collect_dicts(outputs.load_stored_snapshots(spark, out))
    with stopped_at("snapshots/v000004"):
        upkeep.compact_stores(spark, out)
    assert_same_rows(outputs.load_stored_snapshots(spark, out), rows_before)

    (stats,) = collect_dicts(upkeep.compact_stores(spark, out))
    assert stats["files_after"] < stats["files_before"] / 3
    assert stats["bytes_expired"] == stats["bytes_before"]
    main(["compact_stores", out])
    expired = [
        Path(path).name
        for (path,) in collect_tuples(upkeep.list_expired_outputs(spark, out), "path")
    ]
    assert expired == ["v000001", "v000002", "v000003", "v000004"]

    pruned_dir = shutil.copytree(
        out, f"{tmp_path}/needed", ignore=shutil.ignore_patterns(*expired)
    )
    assert_same_rows(outputs.load_stored_snapshots(spark, pruned_dir), rows_before)
    assert len(read_file_contents(pruned_dir, "snapshots/*/rows/**/*.parquet")) == 1
    changes_df = weekly.weekly_run_from_history(
        spark, write_capture_data(tmp_path / "4", WEEKS[1], a=7), pruned_dir
    )
    assert collect_tuples(changes_df, "attr_previous", "attr_now") == [("1.00", "7.00")]
    prices = [
        collect_tuples(
            outputs.load_snapshot(spark, pruned_dir, s, WEEKS[1]), "list_price"
        )
        for s in "ab"
    ]
    assert prices == [[(7,)], [(9,)]]


def test_compaction_splits_hot_key_by_target_file_size(spark, out, monkeypatch):
    monkeypatch.setattr(keyed, "COMPACTED_FILE_BYTES", 100_000)
    table = KeyedFolder(spark, out, ["key"])
    df = spark.range(50_000).selectExpr("'hot' AS key", "xxhash64(id) AS value")
    with one_run():
        for _ in range(2):
            table.replace(df, {ROWS_TABLE: df})
        table.compact()
        table.retire_superseded()
    assert [path.name for path in Path(out).iterdir()] == ["v000003"]
    assert 4 <= len(table.read().inputFiles()) <= 9 and collect_tuples(
        table.read()
    ) == collect_tuples(df)


def test_compaction_aborts_and_preserves_data_if_rows_would_change(
    spark, out, monkeypatch
):
    table = KeyedFolder(spark, out, ["id"])
    df = spark.range(3).withColumn("value", F.lit(1))
    original_compacted = table._compacted
    monkeypatch.setattr(
        table, "_compacted", lambda *args: original_compacted(*args).rows.replace(1, 2)
    )
    with one_run(), pytest.raises(RuntimeError, match="would change"):
        table.replace(df, {ROWS_TABLE: df})
        table.compact()
    assert collect_tuples(table.read()) == collect_tuples(df)


def test_multi_week_upsert_retains_only_latest_version(spark, out, tmp_path):
    cards = [card(day=day, price="৳ 5") for day in WEEKS]
    history.current_shelf_upsert(
        spark, write_tables(tmp_path / "in", grocer_listings=cards), out
    )
    assert [path.name for path in Path(out, "shelf").iterdir()] == ["v000004"]
