"""Test jobs that cannot be expressed in SQL against a brute-force Python reference."""

import re
from collections import Counter

from shelfdrift.plans.captures import ARTICLE_PAGE
from shelfdrift.profiles import SHOPS, SOCIAL_PAGE
from tests.support import plain_jobs as plain
from tests.support import plain_rules as rules
from tests.support.compare import assert_same_rows, collect_tuples
from tests.support.expected import sql_result
from tests.support.marks import parametrize_jobs
from tests.support.plain_html import extract_cards, parse_page
from tests.support.plain_jobs import (
    POST_KEY,
    SHOP_KEY,
    distinct,
    group_by,
    select_columns,
)
from tests.support.tables import read_rows

CHANGE_TYPES = {
    "price": "price",
    "offer": "offer price",
    "grammage": "grammage",
    "new": "new in results",
    "dropped": "dropped from results",
}


def count_by_ownership(changes: list[dict], prefix: str = "changes") -> dict:
    own_count = sum(change["own_brand"] is not None for change in changes)
    counts = (own_count, len(changes) - own_count) if changes else (None, None)
    return dict(zip((f"{prefix}_own", f"{prefix}_other"), counts))


def expected_summary(data_dir: str) -> list[dict]:
    key = (*SHOP_KEY, "attr_changed")
    return [
        dict(zip(key, values))
        | count_by_ownership(changes)
        | {
            name: max(filter(None, (change[name] for change in changes)), default=None)
            for name in ("report_time_from", "report_time_to")
        }
        for values, changes in group_by(plain.weekly_changes(data_dir), *key).items()
    ]


@parametrize_jobs(
    *(f"extract_{profile}_cards" for profile in SHOPS), folders=("larger", "odd")
)
def test_extract_shop_cards(job, rows, data_dir):
    shop = SHOPS[job.split("_")[1]]
    captures = group_by(distinct(read_rows(data_dir, "shop_captures")), "profile")[
        (shop.name,)
    ]
    cards = [card for capture in captures for card in extract_cards(capture, shop.page)]
    columns = ["capture_id", "pos_in_pg", "source", "keyword", *shop.page.fields]
    assert_same_rows(rows, select_columns(cards, *columns))


@parametrize_jobs("extract_posts", folders=("larger", "odd"))
def test_extract_posts(rows, data_dir):
    captures = distinct(read_rows(data_dir, "social_captures"))
    articles = [
        article
        for capture in captures
        for article in extract_cards(capture, SOCIAL_PAGE)
    ]
    columns = [
        "capture_id",
        "pos_in_pg",
        "page_url",
        "captured_at",
        *SOCIAL_PAGE.fields,
    ]
    assert_same_rows(rows, select_columns(articles, *columns))


@parametrize_jobs("extract_cover_image", folders=("larger", "odd"))
def test_extract_cover_image(rows, data_dir):
    captures = distinct(read_rows(data_dir, "social_captures"))
    covers = [
        capture | parse_page(capture["html"], SOCIAL_PAGE)[1] for capture in captures
    ]
    assert_same_rows(
        rows, select_columns(covers, "capture_id", "page_url", "cover_url")
    )


@parametrize_jobs("extract_with_selectors", folders=("larger", "odd"))
def test_extract_with_custom_selectors(rows, data_dir):
    cards = [
        card
        for page in read_rows(data_dir, "pages")
        for card in extract_cards(page, ARTICLE_PAGE)
    ]
    assert_same_rows(
        rows,
        select_columns(cards, "page_id", "pos_in_pg", "title", "advert", "first_link"),
    )


@parametrize_jobs("ingest_captures")
def test_ingest_builds_current_snapshot(rows, data_dir):
    assert_same_rows(rows, plain.present_snapshot(data_dir))


@parametrize_jobs("change_report", folders=("larger", "odd"))
def test_change_report_for_all_shops(rows, data_dir):
    assert {row["attr_changed"] for row in rows} == set(CHANGE_TYPES.values())
    assert_same_rows(rows, plain.weekly_changes(data_dir))
    sort_columns = (*SHOP_KEY, "keyword", "attr_changed")
    assert [
        tuple(row[name] for name in sort_columns) for row in rows
    ] == collect_tuples(rows, *sort_columns)


@parametrize_jobs(*(f"{profile}_change_report" for profile in SHOPS))
def test_change_report_for_single_profile(job, rows, data_dir):
    profile = job.split("_")[0]
    expected = group_by(plain.weekly_changes(data_dir), "profile")[(profile,)]
    assert_same_rows([row | {"profile": profile} for row in rows], expected)


@parametrize_jobs(
    *[
        "price_changes",
        "offer_changes",
        "grammage_changes",
        "new_listings",
        "dropped_listings",
    ],
    folders=("odd",),
)
def test_single_change_type(job, rows, data_dir):
    change_type = CHANGE_TYPES[job.split("_")[0]]
    assert_same_rows(
        rows, group_by(plain.weekly_changes(data_dir), "attr_changed")[(change_type,)]
    )


@parametrize_jobs("weekly_shelf_run")
def test_totals_per_shop(rows, data_dir):
    groups_by_metric = {
        "pages": group_by(plain.selected_pages(data_dir), *SHOP_KEY),
        "previous_rows": group_by(plain.previous_snapshot(data_dir), *SHOP_KEY),
        "present_rows": group_by(plain.present_snapshot(data_dir), *SHOP_KEY),
        "changes": group_by(plain.weekly_changes(data_dir), *SHOP_KEY),
    }
    inputs = read_rows(data_dir, "shop_captures") + read_rows(
        data_dir, "previous_listings"
    )
    expected = [
        dict(zip(SHOP_KEY, shop))
        | {metric: len(groups[shop]) for metric, groups in groups_by_metric.items()}
        for shop in group_by(inputs, *SHOP_KEY)
    ]
    assert_same_rows(rows, expected)


@parametrize_jobs("changes_by_keyword", folders=("odd",))
def test_counts_by_keyword(rows, data_dir):
    key = (*SHOP_KEY, "keyword", "attr_changed")
    groups = group_by(plain.weekly_changes(data_dir), *key)
    assert_same_rows(
        rows, [dict(zip(key, k)) | count_by_ownership(c) for k, c in groups.items()]
    )


@parametrize_jobs("change_pivot")
def test_change_pivot(rows, data_dir):
    key, expected = (*SHOP_KEY, "keyword"), []
    for values, changes in group_by(plain.weekly_changes(data_dir), *key).items():
        expected.append(dict(zip(key, values)))
        for prefix, change_type in CHANGE_TYPES.items():
            expected[-1] |= count_by_ownership(
                group_by(changes, "attr_changed")[(change_type,)], prefix
            )
    assert_same_rows(rows, expected)


@parametrize_jobs("change_summary")
def test_change_summary(rows, data_dir):
    assert_same_rows(rows, expected_summary(data_dir))


@parametrize_jobs("change_digest")
def test_change_digest(rows, data_dir):
    pages = group_by(plain.selected_pages(data_dir), *SHOP_KEY)
    summaries = group_by(expected_summary(data_dir), *SHOP_KEY)
    assert collect_tuples(rows, *SHOP_KEY) == sorted(pages)
    for shop, (message,) in group_by(rows, *SHOP_KEY).items():
        report_time = max(page["report_time"] for page in pages[shop])
        assert message["subject"] == f"CI {shop[1]}: {report_time:%d-%b-%y}"
        assert message["kinds"] == len(summaries[shop])
        assert message["changes"] == len(
            group_by(plain.weekly_changes(data_dir), *SHOP_KEY)[shop]
        )
        header, *html_rows = re.findall("<tr>(.*?)</tr>", message["body_html"])
        cells = [
            ["" if v is None else str(v) for v in row.values()][2:]
            for row in summaries[shop]
        ]
        assert header.count("<th>") == 5
        assert sorted(
            re.findall("<td>(.*?)</td>", html_row) for html_row in html_rows
        ) == sorted(cells)


@parametrize_jobs("preview_changes")
def test_preview_changes(rows, data_dir):
    reports = group_by(plain.weekly_changes(data_dir), *SHOP_KEY)
    previews = group_by(rows, *SHOP_KEY)
    assert previews.keys() == reports.keys()
    for shop, report in reports.items():
        first_rows = collect_tuples(report, "keyword", "attr_changed")[:5]
        expected = [(row_no, *values) for row_no, values in enumerate(first_rows, 1)]
        assert (
            collect_tuples(previews[shop], "row_no", "keyword", "attr_changed")
            == expected
        )
        assert Counter(collect_tuples(previews[shop], *report[0])) <= Counter(
            collect_tuples(report)
        )


@parametrize_jobs("social_post_monitor")
def test_social_monitor_ledger(rows, data_dir):
    assert_same_rows(rows, plain.social_monitor(data_dir)[0])


@parametrize_jobs("social_monitor_run")
def test_totals_per_page(rows, data_dir):
    assert_same_rows(rows, plain.social_totals(data_dir))


@parametrize_jobs("post_digest")
def test_post_digest(rows, data_dir):
    assert rows
    assert_same_rows(rows, plain.social_monitor(data_dir)[1])


@parametrize_jobs("merge_ledger")
def test_batch_merge_matches_sequential_merges(rows, data_dir):
    scans = group_by(
        distinct(read_rows(data_dir, "raw_posts")), "captured_at", "page_url"
    )
    assert_same_rows(
        rows, plain.apply_scans(read_rows(data_dir, "post_ledger"), scans)[0]
    )


@parametrize_jobs("stream_new_posts")
def test_stream_new_posts(rows, data_dir):
    posts = list(filter(None, map(plain.as_post, read_rows(data_dir, "raw_posts"))))
    existing_keys = set(collect_tuples(read_rows(data_dir, "post_ledger"), *POST_KEY))
    assert Counter(collect_tuples(rows, *POST_KEY)) == Counter(
        set(collect_tuples(posts, *POST_KEY)) - existing_keys
    )
    assert set(collect_tuples(rows)) <= set(collect_tuples(posts, *rows[0]))


@parametrize_jobs("stream_capture_ingest")
def test_stream_capture_ingest(rows, data_dir):
    brands = read_rows(data_dir, "brands")
    cards = [
        card
        | rules.parse_prices(card)
        | {"own_brand": rules.match_brand(card["sku"], brands)}
        for capture in plain.watched_captures(data_dir)
        for card in extract_cards(capture, SHOPS[capture["profile"]].page)
    ]
    assert_same_rows(rows, select_columns(cards, *rows[0]))


@parametrize_jobs("archive_captured_listings")
def test_archive_merges_history_and_captured_cards(rows, data_dir):
    run_key = (*SHOP_KEY, "snapshot_date")
    history = sql_result(data_dir, "accumulate_listings")
    cards = [
        {name: card.get(name) for name in history[0]}
        | ({} if card["profile"] == "marketplace" else {"pg_no": 1})
        for card in plain.captured_cards(data_dir)
    ]
    runs = group_by(history, *run_key) | group_by(cards, *run_key)
    assert_same_rows(rows, [row for run_rows in runs.values() for row in run_rows])


@parametrize_jobs("weekly_run_from_history")
def test_changes_against_stored_history(rows, data_dir):
    assert_same_rows(rows, plain.changes_against_history(data_dir))


@parametrize_jobs("publish_latest_reports")
def test_latest_reports_index(rows, data_dir):
    expected = plain.latest_reports(data_dir)
    assert_same_rows(select_columns(rows, *expected[0]), expected)
    assert len({row["path"] for row in rows}) == len(rows)


@parametrize_jobs("change_triage")
def test_change_triage(rows, data_dir):
    assert len({row["verdict"] for row in rows}) > 2
    assert_same_rows(rows, plain.triaged_changes(data_dir))


@parametrize_jobs("export_change_sheets")
def test_exported_sheets_round_trip(rows, data_dir):
    def format_cell(value) -> str | None:
        text = "" if value is None else str(value)
        return f"'{text}" if re.match("(?s)[=+@]|-.", text) else text or None

    changes = plain.weekly_changes(data_dir)
    cells = [
        {name: format_cell(row[name]) for name in row}
        | select_columns([row], *SHOP_KEY)[0]
        for row in changes
    ]
    assert_same_rows(select_columns(rows, *changes[0]), cells)
    for shop, sheet_rows in group_by(rows, *SHOP_KEY).items():
        sort_keys = collect_tuples(
            group_by(changes, *SHOP_KEY)[shop], "keyword", "attr_changed"
        )
        expected = [
            (row_no, format_cell(keyword), change_type)
            for row_no, (keyword, change_type) in enumerate(sort_keys, 1)
        ]
        assert (
            collect_tuples(sheet_rows, "row_no", "keyword", "attr_changed") == expected
        )


@parametrize_jobs("stream_post_messages")
def test_stream_emits_each_new_post_exactly_once(rows, data_dir):
    existing_keys = set(collect_tuples(read_rows(data_dir, "post_ledger"), *POST_KEY))
    new_keys = (
        set(collect_tuples(plain.social_monitor(data_dir)[0], *POST_KEY))
        - existing_keys
    )
    assert Counter(collect_tuples(rows, *POST_KEY)) == Counter(new_keys)
    for capture_rows in group_by(rows, "capture_id").values():
        assert {row["new_posts"] for row in capture_rows} == {len(capture_rows)}
