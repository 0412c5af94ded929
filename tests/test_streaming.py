"""Tests for streaming jobs across restarts, with late-arriving and duplicate files."""

import os
from datetime import datetime, timedelta
from decimal import Decimal
from itertools import count
from pathlib import Path

import pytest

from shelfdrift.plans import live
from shelfdrift.sources import keyed
from shelfdrift.sources.ledgers import read_ledger
from shelfdrift.sources.settings import read_settings
from shelfdrift.streaming import new_posts, runtime
from tests.support.compare import collect_tuples
from tests.support.plans import read_file_contents, spoilt
from tests.support.stops import stopped_at
from tests.support.tables import MONDAY, card, write_rows, write_tables

NINE_AM = datetime(2024, 1, 1, 9)


class StreamHarness:
    """Manage the data, landing and output directories of a streaming job under test."""

    def __init__(self, spark, folder):
        self.spark = spark
        self.folder = folder
        self._numbers = count()
        self.arrivals = str(folder / "arrivals")
        self.out = str(folder / "out")
        self.data_dir = write_tables(
            folder / "data",
            brands=[{"priority": 1, "brand": "Lumo"}],
            watchlist=[{"source": "shop", "target": "soap"}],
            post_ledger=[{"page_url": "page", "post_text": "known\n"}],
        )

    def deliver(self, table: str, *rows: dict) -> None:
        write_rows(
            self.folder / "arrivals" / f"{next(self._numbers)}.parquet", table, rows
        )

    def run(self, job, *columns: str) -> list[tuple]:
        return collect_tuples(
            job(self.spark, self.data_dir, self.out, self.arrivals), *columns
        )


@pytest.fixture
def site(spark, tmp_path) -> StreamHarness:
    return StreamHarness(spark, tmp_path)


def article(caption: str, days_later: int = 0) -> dict:
    captured_at = NINE_AM + timedelta(days_later)
    return card() | {
        "page_url": "page",
        "href": "/1",
        "caption": caption,
        "captured_at": captured_at,
    }


def test_post_is_emitted_once_despite_late_duplicates(site):
    site.deliver("raw_posts", article("a"), article("a"), article("known"))
    assert site.run(live.stream_new_posts, "post_text") == [("a\n",)]
    site.deliver(
        "raw_posts", article("a", days_later=900), article("b", days_later=-900)
    )
    os.utime(f"{site.arrivals}/1.parquet", (10**9, 10**9))
    assert site.run(live.stream_new_posts, "post_text") == [("a\n",), ("b\n",)]


def test_expired_posts_are_evicted_from_state(spark, site):
    ledger = read_ledger(spark, site.data_dir)
    settings = read_settings(spark, site.data_dir)
    for caption, days_later in [("a", 0), ("b", 50), ("a", 51)]:
        site.deliver("raw_posts", article(caption, days_later))
        articles = runtime.read_file_stream(spark, site.arrivals, "raw_posts")
        query = new_posts.start_new_posts_stream(
            articles, ledger, settings, site.out, forget_after="9 days"
        )
        query.awaitTermination()
    emitted_posts = collect_tuples(
        new_posts.read_new_posts(spark, site.out), "post_text"
    )
    assert emitted_posts == [("a\n",), ("a\n",), ("b\n",)]


def test_ingest_deduplicates_captures_but_keeps_new_fetches(site):
    html = "<div class=product><div class=name>Lumo Soap</div><div class=price>৳ 5"
    first, second = (card(profile="grocer", html=html) for _ in range(2))
    site.deliver(
        "shop_captures", first, card(profile="grocer", html=html, keyword="unwatched")
    )
    expected_row = ("Lumo", Decimal(5))
    assert site.run(live.stream_capture_ingest, "own_brand", "list_price") == [
        expected_row
    ]
    site.deliver("shop_captures", first, second, card(profile="grocer", html="<<a b='"))
    assert (
        site.run(live.stream_capture_ingest, "own_brand", "list_price")
        == [expected_row] * 2
    )


def test_late_prices_update_and_retract_changes(site, monkeypatch):
    monkeypatch.setattr(keyed, "MAX_LIVE_VERSIONS", 2)

    def process_prices(*prices: tuple[int, int]) -> list[tuple]:
        cards = [
            card(day=MONDAY + timedelta(d), current_price=f"Tk {p}") for d, p in prices
        ]
        site.deliver("darkstore_listings", *cards)
        return site.run(live.stream_price_changes, "old_price", "new_price")

    assert process_prices((0, 50), (14, 60)) == [(50, 60)]
    assert process_prices((7, 55)) == [(50, 55), (55, 60)]
    assert process_prices((7, 50), (14, 50)) == []


def test_late_page_merges_two_sessions(site):
    def make_card_at(minutes: float, **fields) -> dict:
        return card(report_time=NINE_AM + timedelta(minutes=minutes), **fields)

    columns = ("elapsed_minutes", "pages", "cards")
    first_page = [
        make_card_at(0, capture_id=-1),
        make_card_at(0, capture_id=-1, pos_in_pg=2),
    ]
    site.deliver(
        "marketplace_listings", *first_page, make_card_at(20), make_card_at(30.001)
    )
    assert site.run(live.stream_scrape_sessions, *columns) == [
        (0, 1, 1),
        (0, 1, 1),
        (0, 1, 2),
    ]
    site.deliver("marketplace_listings", make_card_at(10), *first_page)
    assert site.run(live.stream_scrape_sessions, *columns) == [(0, 1, 1), (20, 3, 4)]


@pytest.mark.parametrize("after_publishing", [False, True])
def test_interrupted_batch_is_counted_exactly_once(site, after_publishing):
    first = card()
    site.deliver("marketplace_listings", first)
    with stopped_at("table/v000001", after_publishing):
        site.run(live.stream_scrape_sessions)
    site.deliver("marketplace_listings", first, card())
    assert site.run(live.stream_scrape_sessions, "cards") == [(2,)]


def test_offer_windows_include_late_cards_and_ignore_duplicates(site):
    columns = ("window_start", "cards", "discounted", "mean_depth")
    previous_monday = MONDAY - timedelta(7)
    discounted = card(price="৳ 8", price_if_discounted="৳ 6")
    site.deliver("grocer_listings", discounted)
    expected_windows = [(previous_monday, 1, 1, 0.25), (MONDAY, 1, 1, 0.25)]
    assert site.run(live.stream_offer_share, *columns) == expected_windows
    site.deliver(
        "grocer_listings", discounted, card(day=MONDAY - timedelta(1), price="৳ 8")
    )
    assert site.run(live.stream_offer_share, *columns) == [
        (previous_monday - timedelta(7), 1, 0, None),
        (previous_monday, 2, 1, 0.25),
        (MONDAY, 1, 1, 0.25),
    ]


def test_replay_runs_multiple_batches_and_is_idempotent(spark, folders, tmp_path):
    first, second = (
        collect_tuples(live.stream_new_posts(spark, folders["odd"], str(tmp_path)))
        for _ in range(2)
    )
    assert first == second
    assert len(list((tmp_path / "progress" / "commits").glob("[1-9]*"))) == 3


def test_small_replay_uses_few_partitions_without_modifying_parent_session(
    spark, folders, tmp_path
):
    partitions_key = "spark.sql.shuffle.partitions"
    parent_session = spark.newSession()
    parent_session.conf.set(partitions_key, "5000")
    parent_session.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    replay_session = runtime.replay_table(
        parent_session, folders["odd"], "raw_posts", str(tmp_path)
    ).sparkSession
    assert (
        int(replay_session.conf.get(partitions_key))
        == spark.sparkContext.defaultParallelism
    )
    assert replay_session.conf.get("spark.sql.session.timeZone") == "Asia/Tokyo"
    assert parent_session.conf.get(partitions_key) == "5000"


@pytest.mark.parametrize("follow", [live.stream_new_posts, live.stream_price_changes])
def test_stream_starts_with_empty_landing_directory(site, follow):
    (site.folder / "arrivals").mkdir()
    assert site.run(follow) == []


@pytest.mark.parametrize("files", [1, 2, 3])
def test_replay_rerun_ingests_newly_added_file(spark, tmp_path, files):
    for i in range(files + 1):
        path = tmp_path / "raw_posts.parquet" / f"{i}.parquet"
        write_rows(path, "raw_posts", [article(str(i))])
        if i + 1 >= files:
            posts = live.stream_new_posts(spark, str(tmp_path), f"{tmp_path}/out")
            assert collect_tuples(posts, "post_text") == [
                (f"{n}\n",) for n in range(i + 1)
            ]


def test_streams_tag_brands_with_large_dictionary(site):
    brands = [{"priority": i, "brand": f"Make{i}x"} for i in range(1000)]
    write_rows(Path(site.data_dir, "brands.parquet"), "brands", brands)
    titles = ["make0x Soap", "Make7x and Make999x Soap", "Other Soap"]
    cards = (
        f"<div class=product><div class=name>{title}</div></div>" for title in titles
    )
    site.deliver("shop_captures", card(profile="grocer", html="".join(cards)))
    tags = site.run(live.stream_capture_ingest, "pos_in_pg", "own_brand")
    assert tags == [(1, "Make0x"), (2, "Make999x"), (3, None)]

    listings = [card(title, price="৳ 8") for title in titles]
    write_rows(
        Path(site.data_dir, "grocer_listings.parquet"), "grocer_listings", listings
    )
    shares = live.stream_offer_share(site.spark, site.data_dir)
    assert set(collect_tuples(shares, "is_own", "cards")) == {(False, 1), (True, 2)}


def test_only_first_batch_reads_ledger(site):
    site.deliver("raw_posts", article("a"))
    site.run(live.stream_new_posts)
    site.deliver("raw_posts", article("known"), article("b"))
    with spoilt(
        read_file_contents(site.data_dir, "post_ledger.parquet")
        | read_file_contents(f"{site.out}/known")
    ):
        assert site.run(live.stream_new_posts, "post_text") == [("a\n",), ("b\n",)]


def test_reader_skips_metadata_logs_before_latest_compaction(spark, site):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "1")
    for i in range(23):
        site.deliver("raw_posts", article(str(i)), article("0"), article("known"))
    ledger = read_ledger(session, site.data_dir)
    settings = read_settings(session, site.data_dir)
    articles = runtime.read_file_stream(
        session, site.arrivals, "raw_posts", files_per_batch=1
    )
    new_posts.start_new_posts_stream(
        articles, ledger, settings, site.out
    ).awaitTermination()
    log_files = read_file_contents(site.out, "posts/_spark_metadata/[0-9]*")
    recent_log_names = "19.compact", "20", "21", "22", "23"
    with spoilt(
        {
            path: log_files[path]
            for path in log_files
            if path.name not in recent_log_names
        }
    ):
        assert new_posts.read_new_posts(spark, site.out).count() == 23


def test_written_but_uncommitted_batch_is_not_duplicated(site):
    site.deliver("raw_posts", article("a"))
    site.run(live.stream_new_posts)
    (site.folder / "out/progress/commits/1").unlink()
    (site.folder / "out/progress/commits/.1.crc").unlink(missing_ok=True)
    site.deliver("raw_posts", article("a"), article("b"), article("known"))
    assert site.run(live.stream_new_posts, "post_text") == [("a\n",), ("b\n",)]


def test_message_stream_parses_only_watchlist_pages_exactly_once(
    spark, site, monkeypatch
):
    monkeypatch.setattr(keyed, "MAX_LIVE_VERSIONS", 2)
    html = '<div role="article"><a class="lk ts" href="/p">?</a><div class="tx cap">{}</div></div>'
    for i in range(5):
        pages = (
            card(page_url=url, captured_at=NINE_AM, html=html.format(i)) for url in "pq"
        )
        site.deliver("social_captures", *pages)
    captures = runtime.read_file_stream(
        spark, site.arrivals, "social_captures", files_per_batch=1
    )
    watchlist = spark.sql("SELECT 'social' AS source, 'p' AS target")
    ledger = read_ledger(spark, site.data_dir)
    settings = read_settings(spark, site.data_dir)
    query = new_posts.start_post_messages_stream(
        captures, watchlist, ledger, settings, site.out
    )
    query.awaitTermination()
    _, parser_input_plan = query._jsq.explainInternal(False).split("MapInArrow")
    assert "LeftSemi" in parser_input_plan and query.lastProgress.numInputRows == 2
    assert (
        collect_tuples(new_posts.read_outbox(spark, site.out), "page_url")
        == [("p",)] * 5
    )
    assert len(list(Path(site.out, "table").iterdir())) <= 4


@pytest.mark.parametrize(
    "follow, table, expected",
    [
        (live.stream_price_changes, "darkstore_listings", ["busy"]),
        (
            live.stream_scrape_sessions,
            "marketplace_listings",
            ["busy", "busy", "quiet"],
        ),
    ],
)
def test_batch_does_not_read_buckets_of_other_shops(site, follow, table, expected):
    site.deliver(
        table, *(card(source=shop, current_price="Tk 5") for shop in ("busy", "quiet"))
    )
    site.run(follow)
    (quiet_bucket,) = (
        site.spark.sql("SELECT 'quiet' AS source").select(runtime.shop_bucket()).first()
    )
    site.deliver(
        table, card(day=MONDAY + timedelta(7), source="busy", current_price="Tk 6")
    )
    with spoilt(
        read_file_contents(site.out, f"table/**/bucket={quiet_bucket}/*.parquet")
    ):
        follow(site.spark, site.data_dir, site.out, site.arrivals)
    assert site.run(follow, "source") == [(shop,) for shop in expected]


@pytest.mark.parametrize("after_publishing", [False, True])
def test_message_stream_recovers_from_failure_and_deduplicates_late_captures(
    site, after_publishing
):
    def make_capture(capture_id: int, days_later: int, *captions: str) -> dict:
        post_template = '<div role="article"><a class="lk ts" href="/p">?</a><div class="tx cap">{}</div>'
        html = "".join(f"{post_template.format(caption)}</div>" for caption in captions)
        captured_at = NINE_AM + timedelta(days_later)
        return {
            "capture_id": capture_id,
            "page_url": "page",
            "captured_at": captured_at,
            "html": html,
        }

    watchlist = [{"source": "social", "target": "page"}]
    write_rows(Path(site.data_dir, "watchlist.parquet"), "watchlist", watchlist)
    site.deliver(
        "social_captures",
        make_capture(1, 5, "c", "a"),
        make_capture(2, 4, "known", "b", "a", "a"),
    )
    with stopped_at("table/v000001", after_publishing):
        site.run(live.stream_post_messages)
    site.deliver(
        "social_captures",
        make_capture(3, -900, "a", "known", "d"),
        make_capture(1, 5, "c", "a"),
    )
    items = site.run(
        live.stream_post_messages, "post_text", "capture_id", "pos_in_pg", "new_posts"
    )
    assert items == [
        ("a\n", 2, 3, 2),
        ("b\n", 2, 2, 2),
        ("c\n", 1, 1, 1),
        ("d\n", 3, 3, 1),
    ]
    outbox = dict(
        collect_tuples(
            new_posts.read_outbox(site.spark, site.out), "capture_id", "items_html"
        )
    )
    assert outbox[2] == '<br>b\n [<a href="/p">?</a>]<br>a\n [<a href="/p">?</a>]'
