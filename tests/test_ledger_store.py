"""Test that the cost of an incremental ledger run scales with its input. All posts are synthetic."""

import csv
from datetime import date, datetime, timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from shelfdrift.operators import joins, ledger
from shelfdrift.plans import ledger_store, live, social, upkeep
from shelfdrift.plans.ledger_store import PAGE_TOTAL_COLUMNS, LedgerStore
from shelfdrift.sources import keyed
from shelfdrift.sources.published import PublishedFolder
from tests.support import plain_jobs as plain
from tests.support.compare import assert_same_rows, collect_dicts, collect_tuples
from tests.support.expected import sql_result
from tests.support.plans import (
    read_file_contents,
    count_scans,
    collect_shuffles,
    spoilt,
)
from tests.support.stops import stopped_at
from tests.support.tables import (
    card,
    copy_filtered_tables,
    read_rows,
    write_csv,
    write_tables,
)

NINE_AM = datetime(2024, 1, 1, 9)
OLD_POST = dict.fromkeys(plain.LEDGER_COLUMNS, "") | {
    "if_new": "1",
    "report_time": "2023-12-05 09:30",
}


def write_scan_data(data_dir: Path, *scans: tuple, known: list[dict] = ()) -> str:
    """Write a data directory with one capture per (page URL, day offset, captions) tuple."""
    post_template = '<div role="article"><a class="lk ts" href="/p">?</a><div class="tx cap">{}</div></div>'
    captures = [
        card(
            page_url=url,
            captured_at=NINE_AM + timedelta(day),
            html="".join(map(post_template.format, captions)),
        )
        for url, day, captions in scans
    ]
    watchlist = [{"source": "social", "target": url} for url, _, _ in scans]
    return write_tables(
        data_dir, social_captures=captures, watchlist=watchlist, post_ledger=known
    )


@pytest.mark.parametrize("broadcast_bytes, most_rows", [(1000, 100), (0, 100_000)])
def test_single_page_lookup_shuffles_hashes_instead_of_stored_text(
    spark, monkeypatch, broadcast_bytes, most_rows
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", broadcast_bytes)
    columns = "string(id % 1000) AS page_url", "string(id) AS post_text"
    posts_df = spark.range(105_000).selectExpr(
        *columns, "date(NULL) AS post_date_refined"
    )
    existing_df = posts_df.filter("post_text < 100000")
    unseen_df = ledger.unseen_posts(
        posts_df.filter("page_url = '7' AND post_text > 98000"), existing_df
    )
    shuffles = collect_shuffles(unseen_df)
    assert unseen_df.count() == 5
    assert max(count for _, count in shuffles) == most_rows
    assert [
        count for column_names, count in shuffles if "post_text" in column_names
    ] == [7]


def test_run_reads_and_writes_only_affected_buckets(spark, out, tmp_path):
    existing_posts = [
        card(page_url=f"p{n}", post_text="a\n", post_url="/p", if_new=1)
        for n in range(40)
    ]
    social.social_post_monitor(
        spark,
        write_scan_data(tmp_path / "1", ("p0", 0, "b"), known=existing_posts),
        out,
    )
    files_before = read_file_contents(out, "ledger/*/rows/**/*.parquet")
    (bucket,) = spark.sql(
        f"SELECT pmod(hash('p1'), {ledger_store.BUCKET_COUNTS[0]})"
    ).first()
    second_run_dir = write_scan_data(tmp_path / "2", ("p1", 1, "ac"))
    with spoilt(
        {
            path: files_before[path]
            for path in files_before
            if f"bucket={bucket}" not in path.parts
        }
    ):
        totals_df = social.social_monitor_run(spark, second_run_dir, out)
    assert collect_tuples(
        totals_df.filter("page_url IS NULL"), *PAGE_TOTAL_COLUMNS
    ) == [(1, 2, 1, 1, 41, 42, 40)]
    (new_file,) = (
        read_file_contents(out, "ledger/*/rows/**/*.parquet").keys()
        - files_before.keys()
    )
    assert collect_tuples(spark.read.parquet(str(new_file)), "post_text") == [("c\n",)]

    files_before_rerun = read_file_contents(f"{out}/ledger", "**/*")
    with spoilt(read_file_contents(out, "ledger/*/rows/**/*.parquet")):
        totals_df = social.social_monitor_run(spark, second_run_dir, out)
    assert collect_tuples(
        totals_df.filter("page_url IS NULL"), *PAGE_TOTAL_COLUMNS
    ) == [(0, 0, 0, 0, 42, 42, 40)]
    assert read_file_contents(f"{out}/ledger", "**/*") == files_before_rerun


def test_outbox_and_ledger_query_plans_stay_bounded_across_runs(
    spark, out, tmp_path, monkeypatch
):
    monkeypatch.setattr(keyed, "MAX_LIVE_VERSIONS", 3)
    monkeypatch.setattr(ledger_store, "ROWS_PER_BUCKET", 0.01)
    scans = [
        ("p", 4, "ab"),
        ("q", 0, "a"),
        ("p", 6, "bcc"),
        ("p", 5, "c"),
        ("p", 1, "db"),
    ]
    for i, scan in enumerate(scans):
        outbox_df = social.post_digest(
            spark, write_scan_data(tmp_path / str(i), scan), out
        )
        store = LedgerStore(spark, None, out)
        assert count_scans(outbox_df) == 1 and count_scans(store.ledger()) <= 3
    assert collect_tuples(outbox_df, "page_url", "new_posts") == [
        ("p", 1),
        ("p", 2),
        ("p", 2),
        ("q", 1),
    ]
    assert collect_tuples(store.outbox(after_step=3), "new_posts") == [(1,)]
    expected = plain.social_monitor(write_scan_data(tmp_path / "all", *scans))[0]
    assert_same_rows(store.ledger(), expected)
    assert len({path.name for path in Path(out).glob("ledger/*/rows/bucket=*")}) > 2
    upkeep.compact_stores(spark, out)
    assert_same_rows(store.ledger(), expected)
    assert store.outbox().count() == 4
    assert collect_tuples(store.totals(), "ledger_rows", "flagged_new") == [
        (1, 1),
        (4, 0),
    ]
    early_scans_dir = write_scan_data(
        tmp_path / "early", *(scan for scan in scans if scan[1] < 5)
    )
    assert_same_rows(
        store.ledger(before=NINE_AM + timedelta(5)),
        plain.social_monitor(early_scans_dir)[0],
    )


@pytest.mark.parametrize("after_publishing", [False, True])
def test_restart_reports_same_totals_as_uninterrupted_run(
    spark, odd, out, after_publishing
):
    with stopped_at("ledger/v000001", after_publishing):
        social.social_monitor_run(spark, odd, out)
    assert_same_rows(
        social.social_monitor_run(spark, odd, out), plain.social_totals(odd)
    )
    outbox_df = LedgerStore(spark, odd, out).outbox().drop("step")
    assert_same_rows(outbox_df, plain.social_monitor(odd)[1])


def test_row_count_mismatch_aborts_publish(spark, odd, out, monkeypatch):
    original_summed = ledger_store._summed
    inflated_count = F.col("ledger_rows") + 1
    monkeypatch.setattr(
        ledger_store,
        "_summed",
        lambda events_df: original_summed(events_df).withColumn(
            "ledger_rows", inflated_count
        ),
    )
    with pytest.raises(RuntimeError, match="disagree"):
        social.merge_ledger(spark, odd, out)
    assert LedgerStore(spark, None, out).ledger().isEmpty()


def test_posts_in_csv_ledger_are_not_reported_as_new(spark, folders, tmp_path):
    sample_dir = folders["sample"]
    tables = {"raw_posts": read_rows(sample_dir, "raw_posts")}
    data_dir = write_tables(tmp_path / "in", without=["post_ledger"], **tables)
    write_csv(Path(data_dir, "post_ledger.csv"), read_rows(sample_dir, "post_ledger"))
    columns = *plain.POST_KEY, "post_url", "if_new", "report_time"
    expected = sql_result(sample_dir, "merge_ledger")
    assert collect_tuples(
        social.merge_ledger(spark, data_dir), *columns
    ) == collect_tuples(expected, *columns)
    unseen_keys = set(
        collect_tuples(sql_result(sample_dir, "unseen_posts"), *plain.POST_KEY)
    )
    assert (
        set(collect_tuples(live.stream_new_posts(spark, data_dir), *plain.POST_KEY))
        == unseen_keys
    )


@pytest.mark.parametrize(
    "encoding, style",
    [("utf-8", {"lineterminator": "\n"}), ("utf-8-sig", {"quoting": csv.QUOTE_ALL})],
)
def test_csv_import_is_lossless_and_idempotent(spark, out, tmp_path, encoding, style):
    texts = [
        "\n",
        "",
        ' "a", b\\ ',
        "a\r\nb\r",
        "nan",
        "=1+1",
        "#x",
        "😀,\0৳",
        "twice",
        "twice",
    ]
    rows = [
        OLD_POST | {"post_text": text, "page": text, "notes": "ours"} for text in texts
    ]
    write_csv(tmp_path / "sheet.csv", rows, sorted(rows[0]), encoding, **style)
    typed_values = {
        "post_date_refined": None,
        "if_new": 1,
        "report_time": datetime(2023, 12, 5, 9, 30),
    }
    for _ in range(2):
        imported_df = upkeep.import_ledger(spark, f"{tmp_path}/sheet.csv", out)
        assert_same_rows(
            imported_df,
            plain.select_columns(
                (row | typed_values for row in rows), *plain.LEDGER_COLUMNS
            ),
        )


def test_import_reports_malformed_values_without_dropping_rows(spark, out, tmp_path):
    rows = [
        OLD_POST
        | {"post_date_refined": "2023-12-05", "report_time": "2023-12-05 09:30:59"},
        OLD_POST
        | {"post_text": "b", "post_date_refined": "2023-11-31", "if_new": "yes"},
        OLD_POST
        | {"post_text": "c", "post_date_refined": "45265", "report_time": "########"},
    ]
    write_csv(tmp_path / "sheet.csv", rows)
    imported_df = upkeep.import_ledger(spark, f"{tmp_path}/sheet.csv", out)
    assert collect_tuples(
        imported_df, "post_text", "post_date_refined", "if_new", "report_time"
    ) == [
        ("", date(2023, 12, 5), 1, datetime(2023, 12, 5, 9, 30)),
        ("b", None, 0, datetime(2023, 12, 5, 9, 30)),
        ("c", None, 1, None),
    ]
    assert collect_tuples(
        PublishedFolder(spark, out, "ledger_import").read("faults"), "reason"
    ) == [
        ("malformed date, malformed flag",),
        ("malformed date, malformed time",),
    ]


def test_csv_with_missing_column_is_rejected_not_treated_as_absent(
    spark, out, tmp_path
):
    data_dir = write_tables(tmp_path / "in", without=["post_ledger"])
    write_csv(
        Path(data_dir, "post_ledger.csv"),
        plain.select_columns([OLD_POST], *plain.LEDGER_COLUMNS[1:]),
    )
    with pytest.raises(ValueError, match="no column post_text"):
        upkeep.import_ledger(spark, f"{data_dir}/post_ledger.csv", out)
    with pytest.raises(ValueError, match="no column post_text"):
        social.social_post_monitor(spark, data_dir, out)
    assert not Path(out).exists()


def test_backfill_after_initial_scans_produces_same_ledger(spark, odd, out, tmp_path):
    social.merge_ledger(
        spark,
        copy_filtered_tables(odd, tmp_path / "in", ["post_ledger"], lambda _: False),
        out,
    )
    store = LedgerStore(spark, None, out)
    store.take_over(spark.read.parquet(f"{odd}/post_ledger.parquet"))
    expected = sql_result(odd, "merge_ledger")
    assert_same_rows(store.ledger(), expected)
    flagged_count = sum(row["flagged_new"] for row in collect_dicts(store.totals()))
    assert flagged_count == sum(row["if_new"] == 1 for row in expected)
