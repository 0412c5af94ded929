"""Brute-force reference implementations of the jobs that parse HTML or process scans sequentially."""

import re
from collections import defaultdict
from collections.abc import Iterable
from datetime import datetime, timedelta
from functools import cache
from html import escape
from itertools import product

from shelfdrift.profiles import SHOPS, SOCIAL_PAGE
from tests.support import plain_rules as rules
from tests.support.expected import sql_result
from tests.support.plain_html import extract_cards
from tests.support.tables import read_rows

LOCAL_UTC_OFFSET = timedelta(hours=6)
SHOP_KEY = ("profile", "source")
LISTING_COLUMNS = (
    "keyword sku basepack grammage list_price offer_price own_brand report_time".split()
)
LEDGER_COLUMNS = "post_text post_date post_date_refined post_url page page_url if_new report_time".split()
POST_KEY = ("page_url", "post_text", "post_date_refined")


def select_columns(rows: Iterable[dict], *columns: str) -> list[dict]:
    """Project each row onto the given columns."""
    return [{name: row[name] for name in columns} for row in rows]


def group_by(rows: Iterable[dict], *columns: str) -> dict[tuple, list[dict]]:
    """Group rows by the given columns."""
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[name] for name in columns)].append(row)
    return groups


def distinct(rows: Iterable[dict]) -> list[dict]:
    """Remove duplicate rows."""
    return list({tuple(row.items()): row for row in rows}.values())


def watched_captures(data_dir: str) -> list[dict]:
    """Return the deduplicated shop captures for keywords on the watchlist."""
    watched = group_by(read_rows(data_dir, "watchlist"), "source", "target")
    captures = distinct(read_rows(data_dir, "shop_captures"))
    return [row for row in captures if (row["source"], row["keyword"]) in watched]


def selected_pages(data_dir: str) -> list[dict]:
    """Return the latest non-empty capture of each watched page."""
    valid_captures = [row for row in watched_captures(data_dir) if row["html"]]
    pages = [
        max(captures, key=lambda row: (row["captured_at"], row["capture_id"]))
        for captures in group_by(
            valid_captures, *SHOP_KEY, "snapshot_date", "keyword", "pg_no"
        ).values()
    ]
    return [
        p
        | {"report_time": (p["captured_at"] + LOCAL_UTC_OFFSET).replace(microsecond=0)}
        for p in pages
    ]


@cache
def present_snapshot(data_dir: str) -> list[dict]:
    """Build the current snapshot from valid cards, processing each search in page order."""
    brands, rows = read_rows(data_dir, "brands"), []
    searches = group_by(selected_pages(data_dir), *SHOP_KEY, "snapshot_date", "keyword")
    for (profile, *_, keyword), pages in searches.items():
        seen_titles = set()
        for expected_pg_no, page in enumerate(
            sorted(pages, key=lambda page: page["pg_no"]), 1
        ):
            cards = extract_cards(page, SHOPS[profile].page)
            titles = {
                card["sku"] for card in cards if rules.relevant(keyword, card["sku"])
            }
            if profile == "marketplace" and (
                page["pg_no"] != expected_pg_no or titles <= seen_titles
            ):
                break
            seen_titles |= titles
            for card in cards:
                fields = _normalize_nulls(
                    {name: card[name] for name in SHOPS[profile].page.fields}
                )
                card = card | fields | rules.parse_prices(card)
                if _is_usable(card, card["sku"] in titles):
                    listing = _with_name_and_size(card, card["sku"])
                    rows.append(
                        listing | {"own_brand": rules.match_brand(card["sku"], brands)}
                    )
    return _deduplicate_non_grocer_rows(
        select_columns(rows, *SHOP_KEY, "snapshot_date", *LISTING_COLUMNS)
    )


@cache
def previous_snapshot(data_dir: str) -> list[dict]:
    """Build the previous snapshot from the valid rows of last week's sheet."""
    rows = []
    for row in map(_normalize_nulls, read_rows(data_dir, "previous_listings")):
        row |= rules.parse_prices(row, bare=True) | {
            "report_time": _parse_sheet_time(row["report_time"])
        }
        if _is_usable(row, row["relevance"] == "relevant"):
            rows.append(
                _with_name_and_size(row, row["sku"].replace(row["quantity"] or "", ""))
            )
    return _deduplicate_non_grocer_rows(
        select_columns(rows, *SHOP_KEY, *LISTING_COLUMNS)
    )


@cache
def weekly_changes(data_dir: str) -> list[dict]:
    """Compute the weekly changes by comparing all pairs of previous and current rows per shop."""
    previous = group_by(previous_snapshot(data_dir), *SHOP_KEY)
    current = group_by(present_snapshot(data_dir), *SHOP_KEY)
    shops = [shop for shop in {*previous, *current} if shop[0] in SHOPS]
    changes = [
        change
        for shop in shops
        for change in _diff_listings(previous[shop], current[shop])
    ]
    return _deduplicate_non_grocer_rows(changes)


def captured_cards(data_dir: str) -> list[dict]:
    """Extract all cards from the selected pages of known profiles, with missing text as null."""
    pages = [page for page in selected_pages(data_dir) if page["profile"] in SHOPS]
    return [
        card
        | _normalize_nulls(
            {name: card[name] for name in SHOPS[page["profile"]].page.fields}
        )
        for page in pages
        for card in extract_cards(page, SHOPS[page["profile"]].page)
    ]


def changes_against_history(data_dir: str) -> list[dict]:
    """Diff each captured run against the latest earlier run of the same shop."""
    new_runs = group_by(present_snapshot(data_dir), *SHOP_KEY, "snapshot_date")
    runs = (
        group_by(sql_result(data_dir, "build_snapshots"), *SHOP_KEY, "snapshot_date")
        | new_runs
    )
    changes = []
    for (*shop, day), current in new_runs.items():
        previous_day = max(
            (
                run_day
                for *run_shop, run_day in runs
                if run_shop == shop and run_day < day
            ),
            default=None,
        )
        dates = {"snapshot_date": day, "previous_date": previous_day}
        changes += [
            change | dates
            for change in _diff_listings(runs.get((*shop, previous_day), []), current)
        ]
    return _deduplicate_non_grocer_rows(changes)


def latest_reports(data_dir: str) -> list[dict]:
    """Return the report index after publishing all historical runs, then all captured runs."""
    latest_by_shop = {}
    for snapshots, changes in [
        (
            sql_result(data_dir, "build_snapshots"),
            sql_result(data_dir, "change_log_backfill"),
        ),
        (present_snapshot(data_dir), changes_against_history(data_dir)),
    ]:
        reports = group_by(changes, *SHOP_KEY, "snapshot_date")
        for run in group_by(snapshots, *SHOP_KEY, "snapshot_date"):
            own_brand_count = sum(
                change["own_brand"] is not None for change in reports[run]
            )
            if run[2] >= latest_by_shop.get(run[:2], run)[2]:
                latest_by_shop[run[:2]] = (
                    *run,
                    own_brand_count,
                    len(reports[run]) - own_brand_count,
                )
    latest_week = max(entry[2].isocalendar()[:2] for entry in latest_by_shop.values())
    columns = *SHOP_KEY, "snapshot_date", "changes_own", "changes_other"
    return [
        dict(zip(columns, entry), stale=entry[2].isocalendar()[:2] < latest_week)
        for entry in latest_by_shop.values()
    ]


def triaged_changes(data_dir: str) -> list[dict]:
    """Assign a verdict to each weekly change by checking it against all rows of its shop."""
    sheet = [
        row
        for row in map(_normalize_nulls, read_rows(data_dir, "previous_listings"))
        if row["sku"]
    ]
    unfiltered_rows = {
        "new in results": [
            _with_name_and_size(r, r["sku"].replace(r["quantity"] or "", ""))
            for r in sheet
        ],
        "dropped from results": [
            _with_name_and_size(c, c["sku"])
            for c in captured_cards(data_dir)
            if c["sku"]
        ],
    }

    def find_matches(rows: list[dict], change: dict, *columns: str) -> list[dict]:
        return [
            row
            for row in rows
            if all(row[c] == change[c] for c in (*SHOP_KEY, *columns))
        ]

    def classify_change(change: dict) -> str:
        if (change_type := change["attr_changed"]) in unfiltered_rows:
            if find_matches(
                unfiltered_rows[change_type], change, "basepack", "grammage"
            ):
                return "filtered out"
            return (
                "stands"
                if find_matches(unfiltered_rows[change_type], change, "keyword")
                else "search missing"
            )
        value_column = {
            "price": "list_price",
            "offer price": "offer_price",
            "grammage": "grammage",
        }[change_type]
        for snapshot in (previous_snapshot(data_dir), present_snapshot(data_dir)):
            rows = find_matches(
                snapshot, change, *{"keyword", "basepack", "grammage"} - {value_column}
            )
            values = {
                None if row[value_column] is None else str(row[value_column])
                for row in rows
            }
            if not {change["attr_previous"], change["attr_now"]} <= values:
                return "stands"
        return "side by side"

    return [
        change | {"verdict": classify_change(change)}
        for change in weekly_changes(data_dir)
    ]


def apply_scans(
    ledger: list[dict], scans: dict[tuple, list]
) -> tuple[list[dict], list[dict]]:
    """Return the final ledger and the new posts, given articles keyed by ``(captured_at, page_url)``."""
    ledger, new_posts = [dict(row) for row in ledger], []
    for (_, page_url), articles in sorted(scans.items()):
        page_rows = [row for row in ledger if row["page_url"] == page_url]
        existing_posts = group_by(page_rows, *POST_KEY)
        for row in page_rows:
            row["if_new"] = 0
        for post in filter(None, map(as_post, articles)):
            if tuple(post[name] for name in POST_KEY) not in existing_posts:
                ledger.append(post | {"if_new": 1})
                new_posts.append(post)
    return select_columns(ledger, *LEDGER_COLUMNS), new_posts


def as_post(article: dict) -> dict | None:
    """Return the article with the post columns added, or None if it has no link."""
    fields = {name: article[name] or "" for name in SOCIAL_PAGE.fields}
    local_time = article["captured_at"] + LOCAL_UTC_OFFSET
    label = fields["aria_label"] or fields["link_text"]
    post = article | {
        "post_text": "{caption}\n{tags}".format(**fields).replace("'", ""),
        "post_date": label,
        "post_date_refined": rules.parse_label_date(label, local_time),
        "post_url": fields["href"].partition("?")[0],
        "page": fields["page"],
        "report_time": local_time.replace(second=0, microsecond=0),
    }
    return post if post["post_url"] else None


@cache
def social_monitor(data_dir: str) -> tuple[list[dict], list[dict]]:
    """Return the ledger and the messages after processing all watched social captures."""
    watched = group_by(read_rows(data_dir, "watchlist"), "source", "target")
    scans, page_names = defaultdict(list), {}
    for capture in distinct(read_rows(data_dir, "social_captures")):
        if capture["html"] and ("social", capture["page_url"]) in watched:
            articles = extract_cards(capture, SOCIAL_PAGE)
            scans[capture["captured_at"], capture["page_url"]] += articles
            page_names[capture["capture_id"]] = articles and articles[0]["page"] or ""
    ledger, new_posts = apply_scans(read_rows(data_dir, "post_ledger"), scans)
    messages = [
        select_columns(posts, "capture_id", "page_url", "cover_url")[0]
        | {"page": page_names[capture_id], "new_posts": len(posts)}
        | {"items_html": "".join(map(_format_message_item, posts))}
        for (capture_id,), posts in group_by(new_posts, "capture_id").items()
    ]
    return ledger, messages


def social_totals(data_dir: str) -> list[dict]:
    """Compute the per-page and overall totals for the monitor's first run."""
    watchlist = group_by(read_rows(data_dir, "watchlist"), "source")
    watched = {row["target"] for row in watchlist[("social",)]}
    captures = distinct(read_rows(data_dir, "social_captures"))
    captures = [row for row in captures if row["html"] and row["page_url"] in watched]
    articles = [
        article
        for capture in captures
        for article in extract_cards(capture, SOCIAL_PAGE)
    ]
    initial_ledger, (ledger, messages) = read_rows(
        data_dir, "post_ledger"
    ), social_monitor(data_dir)
    metric_rows = {
        "scans": distinct(select_columns(captures, "page_url", "captured_at")),
        "posts_seen": list(filter(as_post, articles)),
        "new_posts": ledger[len(initial_ledger) :],
        "messages": messages,
        "ledger_before": initial_ledger,
        "ledger_rows": ledger,
        "flagged_new": [row for row in ledger if row["if_new"] == 1],
    }
    return [
        {"page_url": url}
        | {
            name: sum(url in (None, row["page_url"]) for row in metric_rows[name])
            for name in metric_rows
        }
        for url in {None, *watched, *(row["page_url"] for row in initial_ledger)}
    ]


def _format_message_item(post: dict) -> str:
    headline = re.sub(r"(?s)\A(.{65}).*", r"\1 ...", post["post_text"])
    values = [headline, post["post_url"], post["post_date"]]
    return '<br>{} [<a href="{}">{}</a>]'.format(
        *(escape(s).replace("&#x27;", "'") for s in values)
    )


def _diff_listings(previous: list[dict], current: list[dict]) -> Iterable[dict]:
    window_start = min(
        filter(None, (row["report_time"] for row in previous)), default=None
    )
    window_end = max((row["report_time"] for row in current), default=None)

    def build_change(
        row: dict, change_type: str, values: tuple, end_time: datetime | None
    ) -> dict:
        old_value, new_value = (
            None if value is None else str(value) for value in values
        )
        return select_columns(
            [row], *SHOP_KEY, "keyword", "basepack", "grammage", "own_brand"
        )[0] | {
            "attr_changed": change_type,
            "attr_previous": old_value,
            "attr_now": new_value,
            "report_time_from": window_start,
            "report_time_to": end_time,
        }

    for old, new in product(previous, current):
        if (old["keyword"], old["basepack"]) == (new["keyword"], new["basepack"]):
            for change_type, join_key, value_column in [
                ("price", "grammage", "list_price"),
                ("offer price", "grammage", "offer_price"),
                ("grammage", "list_price", "grammage"),
            ]:
                if (
                    old[join_key] == new[join_key]
                    and old[value_column] != new[value_column]
                ):
                    yield build_change(
                        new,
                        change_type,
                        (old[value_column], new[value_column]),
                        new["report_time"],
                    )
    old_products, new_products = (
        group_by(snapshot, "basepack", "grammage") for snapshot in (previous, current)
    )
    for key in new_products.keys() - old_products.keys():
        for row in new_products[key]:
            yield build_change(row, "new in results", ("-", "-"), row["report_time"])
    for key in old_products.keys() - new_products.keys():
        for row in old_products[key]:
            yield build_change(row, "dropped from results", ("-", "-"), window_end)


def _normalize_nulls(row: dict) -> dict:
    return {
        name: None if value in ("", "nan") else value for name, value in row.items()
    }


def _is_usable(row: dict, is_relevant: bool) -> bool:
    price = row["list_price" if row["profile"] == "grocer" else "offer_price"]
    return None not in (row["sku"], price) and (
        is_relevant or row["profile"] == "darkstore"
    )


def _with_name_and_size(row: dict, grocer_name: str) -> dict:
    if row["profile"] == "grocer":
        return row | {"basepack": grocer_name.strip(), "grammage": row["quantity"]}
    return row | dict(zip(("basepack", "grammage"), rules.pack_size(row["sku"])))


def _parse_sheet_time(text: str | None) -> datetime | None:
    try:
        timestamp = datetime.strptime(text or "", "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None
    return timestamp if str(timestamp) == text else None


def _deduplicate_non_grocer_rows(rows: list[dict]) -> list[dict]:
    non_grocer_rows = distinct(row for row in rows if row["profile"] != "grocer")
    return [row for row in rows if row["profile"] == "grocer"] + non_grocer_rows
