"""Tests for failure recovery, idempotency and incremental runs of jobs that persist results."""

import logging
from datetime import date, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from shelfdrift.plans import (
    assortment,
    history,
    live,
    outputs,
    pricing,
    quality,
    social,
    weekly,
)
from shelfdrift.plans.ledger_store import LedgerStore
from shelfdrift.profiles import ALL_PROFILES
from tests.support import plain_jobs as plain
from tests.support.compare import assert_same_rows, collect_dicts, collect_tuples
from tests.support.expected import sql_result
from tests.support.odd_tables import THIS_WEEK
from tests.support.stops import stopped_at
from tests.support.tables import (
    MONDAY,
    card,
    copy_filtered_tables,
    read_rows,
    write_rows,
    write_tables,
)

LISTING_JOBS = [f"{profile}_listings" for profile in ALL_PROFILES]
WEEKS = [MONDAY + timedelta(weeks=i) for i in range(4)]


def read_stored_detail(spark, out: str) -> list[dict]:
    reports = [
        outputs.load_report(spark, out, profile, "detail") for profile in ALL_PROFILES
    ]
    return [row for report in reports for row in collect_dicts(report)]


def test_weekly_job_recovers_from_failure_and_rerun_overwrites_output(
    spark, odd, out, tmp_path
):
    with stopped_at("/reports"):
        weekly.weekly_shelf_run(spark, odd, out)
    with pytest.raises(FileNotFoundError):
        outputs.load_report(spark, out, "grocer", "detail")

    weekly.weekly_shelf_run(spark, odd, out)
    assert_same_rows(read_stored_detail(spark, out), plain.weekly_changes(odd))
    assert_same_rows(
        outputs.snapshot_table(spark, out).read(), plain.present_snapshot(odd)
    )
    for table, job in [
        ("summary", weekly.change_pivot),
        ("outbox", weekly.change_digest),
    ]:
        # An empty keyword is written as an empty cell, which is read back as null.
        expected_df = job(spark, odd).filter("profile = 'grocer'").replace("", None)
        assert_same_rows(outputs.load_report(spark, out, "grocer", table), expected_df)
    part_files = sorted(Path(out).glob("reports/*/detail/*.parquet"))
    sort_cols = ["profile", "source", "keyword", "attr_changed"]
    stored_rows = [
        row
        for path in part_files
        for row in pq.read_table(path, columns=sort_cols).to_pylist()
    ]
    assert [tuple(row.values()) for row in stored_rows] == collect_tuples(
        plain.weekly_changes(odd), *sort_cols
    )

    weekly.weekly_shelf_run(
        spark, write_tables(tmp_path / "quiet"), out, profiles=["grocer"]
    )
    non_grocer_rows = [
        row for row in plain.weekly_changes(odd) if row["profile"] != "grocer"
    ]
    assert_same_rows(read_stored_detail(spark, out), non_grocer_rows)


def test_weekly_job_validates_input_before_writing(spark, out, tmp_path):
    data_dir = write_tables(tmp_path / "in")
    with pytest.raises(ValueError, match="profiles"):
        weekly.weekly_shelf_run(spark, data_dir, out, profiles=["bakery"])
    pq.write_table(pa.table({"source": ["shop"]}), f"{data_dir}/watchlist.parquet")
    with pytest.raises(ValueError, match="watchlist.target is missing"):
        weekly.weekly_shelf_run(spark, data_dir, out)
    assert not Path(out).exists()


def test_next_week_is_compared_with_stored_snapshot(spark, out, tmp_path):
    def write_week(day: date, price: int) -> str:
        html = f"<div class=product><div class=name>Soap</div><div class=price>৳ {price}</div>"
        capture = card(day=day, profile="grocer", html=html)
        return write_tables(
            tmp_path / str(day),
            shop_captures=[capture | {"captured_at": capture["report_time"]}],
            watchlist=[{"source": "shop", "target": "soap"}],
        )

    weekly.weekly_shelf_run(spark, write_week(WEEKS[0], 50), out, against_stored=True)
    assert collect_tuples(read_stored_detail(spark, out), "attr_changed") == [
        ("new in results",)
    ]
    next_week_dir = write_week(WEEKS[1], 60)
    for _ in range(2):
        weekly.weekly_shelf_run(spark, next_week_dir, out, against_stored=True)
        changes = collect_tuples(
            read_stored_detail(spark, out), "attr_previous", "attr_now"
        )
        assert changes == [("50.00", "60.00")]


def test_invalid_cards_are_quarantined_with_rejection_reason(spark, odd, out):
    weekly.ingest_captures(spark, odd, out)
    rejected_df = outputs.snapshot_table(spark, out).read(outputs.REJECTED)
    reasons = {
        (row["sku"] is None, row["reason"]) for row in collect_dicts(rejected_df)
    }
    assert reasons == {(True, "no title"), (False, "no readable price")}
    shop_rows = plain.group_by(plain.present_snapshot(odd), "source")[("g2",)]
    assert_same_rows(outputs.load_snapshot(spark, out, "g2", THIS_WEEK), shop_rows)


def test_rebuild_overwrites_run_even_with_no_valid_rows(spark, out, tmp_path):
    initial_cards = [
        card(source=shop, day=day, price="৳ 5") for shop in "ab" for day in WEEKS[:2]
    ]
    history.build_snapshots(
        spark, write_tables(tmp_path / "1", grocer_listings=initial_cards), out
    )
    rerun_cards = [card(source="a", day=WEEKS[1], price="sold out")]
    history.build_snapshots(
        spark, write_tables(tmp_path / "2", grocer_listings=rerun_cards), out
    )
    table = outputs.snapshot_table(spark, out)
    expected_runs = [("a", WEEKS[0]), ("b", WEEKS[0]), ("b", WEEKS[1])]
    assert collect_tuples(table.read(), "source", "snapshot_date") == expected_runs
    assert collect_tuples(table.read(outputs.REJECTED), "source", "price") == [
        ("a", "sold out")
    ]


def test_change_log_backfill_preserves_runs_outside_date_range(spark, out, tmp_path):
    def write_weekly_prices(name: str, *prices: int | str) -> str:
        cards = [card(day=day, price=f"৳ {price}") for day, price in zip(WEEKS, prices)]
        return write_tables(tmp_path / name, grocer_listings=cards)

    def read_change_log() -> list[tuple]:
        return collect_tuples(
            outputs.change_log_table(spark, out).read(), "attr_previous", "attr_now"
        )

    history.change_log_backfill(spark, write_weekly_prices("first", 1, 2, 3, 4), out)
    corrected_dir = write_weekly_prices("corrected", 5, 6, "unknown", 8)
    with stopped_at("change_log/v000002"):
        history.change_log_backfill(spark, corrected_dir, out, since=WEEKS[3])
    assert read_change_log() == [("1.00", "2.00"), ("2.00", "3.00"), ("3.00", "4.00")]
    history.change_log_backfill(spark, corrected_dir, out, since=WEEKS[3])
    assert read_change_log() == [("1.00", "2.00"), ("2.00", "3.00"), ("6.00", "8.00")]
    history.change_log_backfill(
        spark, corrected_dir, out, since=WEEKS[2], until=WEEKS[2]
    )
    assert read_change_log() == [("1.00", "2.00"), ("6.00", "8.00")]


def test_shelf_upsert_is_order_independent_and_idempotent(spark, odd, out, tmp_path):
    recent_dir = copy_filtered_tables(
        odd,
        tmp_path / "in",
        LISTING_JOBS,
        lambda row: row["snapshot_date"].year == 2024,
    )
    history.current_shelf_upsert(spark, recent_dir, out)
    with stopped_at("shelf/v000003"):
        history.current_shelf_upsert(spark, odd, out)
    shelf_df = history.current_shelf_upsert(spark, odd, out)
    assert_same_rows(shelf_df, sql_result(odd, "current_shelf_upsert"))
    versions = set(Path(out, "shelf").iterdir())
    assert_same_rows(history.current_shelf_upsert(spark, odd, out), shelf_df)
    assert set(Path(out, "shelf").iterdir()) == versions


@pytest.mark.parametrize(
    "left_out", [range(49, 99), range(14, 21)], ids=["newest", "late"]
)
def test_incremental_price_history_matches_full_rebuild(
    spark, folders, out, tmp_path, left_out
):
    def is_in_initial_load(row: dict) -> bool:
        return (row["snapshot_date"] - date(2023, 11, 6)).days not in left_out

    sample_dir = folders["sample"]
    tables = {name: read_rows(sample_dir, name) for name in [*LISTING_JOBS, "brands"]}
    full_dir = write_tables(tmp_path / "whole", **tables)
    history.price_history(
        spark,
        copy_filtered_tables(
            full_dir, tmp_path / "part", LISTING_JOBS, is_in_initial_load
        ),
        out,
    )
    assert_same_rows(
        history.price_history(spark, full_dir, out),
        sql_result(sample_dir, "price_history"),
    )


def test_monitor_restart_does_not_duplicate_scans_or_messages(
    spark, odd, out, tmp_path, caplog
):
    expected_ledger, expected_messages = plain.social_monitor(odd)
    earlier_dir = copy_filtered_tables(
        odd, tmp_path / "in", ["social_captures"], lambda r: r["captured_at"].day == 26
    )
    social.social_post_monitor(spark, earlier_dir, out)
    with stopped_at("ledger/v000002"):
        social.social_post_monitor(spark, odd, out)
    assert_same_rows(
        LedgerStore(spark, odd, out).ledger(), plain.social_monitor(earlier_dir)[0]
    )
    with caplog.at_level(logging.INFO, "shelfdrift"):
        assert_same_rows(social.social_post_monitor(spark, odd, out), expected_ledger)
    assert f"has {len(expected_ledger)} rows" in caplog.text
    assert_same_rows(social.post_digest(spark, odd, out), expected_messages)
    assert_same_rows(LedgerStore(spark, odd, out).ledger(), expected_ledger)


def test_ledger_versions_resume_from_last_committed_week(spark, odd, out):
    with stopped_at("ledger/v000002"):
        social.ledger_versions(spark, odd, out)
    for _ in range(2):
        totals_df = social.ledger_versions(spark, odd, out)
        assert_same_rows(totals_df, sql_result(odd, "ledger_versions"))
    assert_same_rows(
        LedgerStore(spark, odd, out).ledger(), sql_result(odd, "merge_ledger")
    )


def test_price_history_with_late_arriving_page_matches_full_rebuild(
    spark, out, tmp_path
):
    initial_cards = [card(day=day, price="৳ 50") for day in WEEKS[:2]]
    late_cards = [
        card(day=WEEKS[1], price="৳ 40"),
        card("Other Soap", WEEKS[1], price="৳ 7"),
    ]
    new_cards = [card(day=WEEKS[2], price="৳ 40")]
    history.price_history(
        spark, write_tables(tmp_path / "1", grocer_listings=initial_cards), out
    )
    recent_dir = write_tables(
        tmp_path / "2", grocer_listings=initial_cards[1:] + late_cards + new_cards
    )
    full_dir = write_tables(
        tmp_path / "3", grocer_listings=initial_cards + late_cards + new_cards
    )
    for data_dir in (recent_dir, full_dir):
        periods_df = history.price_history(spark, data_dir, out)
        assert_same_rows(periods_df, sql_result(full_dir, "price_history"))


def test_out_of_order_scans_match_single_run_ledger_and_totals(
    spark, odd, out, tmp_path
):
    capture_times = sorted({row["captured_at"] for row in read_rows(odd, "raw_posts")})
    cutoff = capture_times[len(capture_times) // 2]
    later_dir = copy_filtered_tables(
        odd, tmp_path / "in", ["raw_posts"], lambda row: row["captured_at"] >= cutoff
    )
    social.merge_ledger(spark, later_dir, f"{out}/merged")
    merged_df = social.merge_ledger(spark, odd, f"{out}/merged")
    assert_same_rows(merged_df, sql_result(odd, "merge_ledger"))

    social.ledger_versions(spark, later_dir, out)
    earlier_dir = copy_filtered_tables(
        odd, tmp_path / "late", ["raw_posts"], lambda r: r["captured_at"] < cutoff
    )
    next_version = len(list(Path(out, "ledger").iterdir())) + 1
    with stopped_at(f"ledger/v{next_version:06d}"):
        social.ledger_versions(spark, earlier_dir, out)
    totals_df = social.ledger_versions(spark, earlier_dir, out)
    assert_same_rows(totals_df, sql_result(odd, "ledger_versions"))
    assert_same_rows(LedgerStore(spark, odd, out).ledger(), merged_df)


def test_reprocessed_week_restores_flags_cleared_by_later_scans(spark, out, tmp_path):
    def make_scan(page_url: str, day: date) -> dict:
        article = card(day=day, page_url=page_url, href="/1", caption=str(day))
        return article | {"captured_at": article["report_time"]}

    initial_ledger = [card(page_url="b", post_text="old", post_url="/0", if_new=1)]
    scans = [
        make_scan("a", WEEKS[1]),
        make_scan("b", WEEKS[1]),
        make_scan("a", WEEKS[0]),
    ]
    for num_scans in (2, 3):
        data_dir = write_tables(
            tmp_path / str(num_scans),
            post_ledger=initial_ledger,
            raw_posts=scans[:num_scans],
        )
        totals_df = social.ledger_versions(spark, data_dir, out)
    assert collect_tuples(totals_df) == [(WEEKS[0], 1, 1, 2, 2), (WEEKS[1], 2, 2, 4, 2)]


def test_late_captures_correct_ledger_without_duplicate_messages(
    spark, odd, out, tmp_path
):
    later_dir = copy_filtered_tables(
        odd, tmp_path / "in", ["social_captures"], lambda r: r["captured_at"].day != 26
    )
    sent_messages = collect_dicts(social.post_digest(spark, later_dir, out))
    expected_ledger, _ = plain.social_monitor(odd)
    outbox = collect_dicts(social.post_digest(spark, odd, out))
    assert_same_rows(LedgerStore(spark, odd, out).ledger(), expected_ledger)
    known_posts = plain.group_by(plain.social_monitor(later_dir)[0], *plain.POST_KEY)
    new_posts = [
        row
        for row in collect_tuples(expected_ledger, *plain.POST_KEY)
        if row not in known_posts
    ]
    assert all(message in outbox for message in sent_messages)
    assert sum(
        message["new_posts"] for message in outbox if message not in sent_messages
    ) == len(new_posts)


def test_processes_two_weeks_end_to_end_into_empty_output_dir(spark, out, tmp_path):
    def write_week(day: date, price: int, reviews: int) -> str:
        html = (
            f"<div class=gridItem--k3><div id=id-title>Soap</div><span class=currency--q7>{price}"
            f"</span><span class=rating__review--z5>({reviews})</span></div>"
        )
        capture = card(day=day, profile="marketplace", html=html)
        tables = {
            "shop_captures": [capture | {"captured_at": capture["report_time"]}],
            "watchlist": [{"source": "shop", "target": "soap"}],
            "brands": [],
        }
        for name, rows in tables.items():
            write_rows(tmp_path / str(day) / f"{name}.parquet", name, rows)
        return str(tmp_path / str(day))

    first_dir = write_week(WEEKS[0], 50, 10)
    second_dir = write_week(WEEKS[2], 60, 24)
    for job, failure_path in [
        (weekly.archive_captured_listings, "marketplace_listings/v000003"),
        (weekly.weekly_run_from_history, "run_reports/v000002"),
    ]:
        job(spark, first_dir, out)
        with stopped_at(failure_path):
            job(spark, second_dir, out)
        job(spark, second_dir, out)

    reports = outputs.run_report_table(spark, out)
    assert collect_tuples(
        reports.read("detail"), "snapshot_date", "previous_date", "attr_changed"
    ) == [
        (WEEKS[0], None, "new in results"),
        (WEEKS[2], WEEKS[0], "offer price"),
        (WEEKS[2], WEEKS[0], "price"),
    ]
    assert collect_tuples(reports.read("summary"), "new_other", "price_other") == [
        (None, 1),
        (1, None),
    ]
    assert collect_tuples(reports.read("outbox"), "subject", "changes") == [
        ("CI shop: 01-Jan-24", 1),
        ("CI shop: 15-Jan-24", 2),
    ]
    assert collect_tuples(assortment.review_growth(spark, out), "gained") == [
        (None,),
        (14,),
    ]
    health_df = quality.selector_health(spark, out)
    assert collect_tuples(health_df, "snapshot_date") == [(WEEKS[0],), (WEEKS[2],)]
    assert collect_tuples(pricing.product_prices(spark, out), "price") == [(50,), (60,)]
    assert collect_tuples(quality.watchlist_coverage(spark, out), "status") == [
        ("ok",),
        ("ok",),
    ]
    assert assortment.share_of_search(spark, out).count() == 2
    for _ in range(2):
        sessions_df = live.stream_scrape_sessions(spark, out, f"{tmp_path}/live")
        assert collect_tuples(sessions_df, "cards") == [(1,), (1,)]
