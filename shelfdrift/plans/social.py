"""Jobs that monitor competitors' social pages."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfdrift.analytics import matching, social
from shelfdrift.extraction import explode_cards
from shelfdrift.functions.dates import week_start
from shelfdrift.functions.posts import headline
from shelfdrift.operators import ledger, posts
from shelfdrift.operators.joins import hint_shuffle_join
from shelfdrift.plans.inputs import load_prices_by_date, read_watchlist
from shelfdrift.plans.ledger_store import PAGE_TOTAL_COLUMNS, LedgerStore
from shelfdrift.sources.ledgers import read_ledger
from shelfdrift.sources.published import PublishedFolder
from shelfdrift.sources.settings import read_settings
from shelfdrift.sources.tables import read_for_parsing, read_table
from shelfdrift.sources.workspace import (
    materialize,
    checkpoint,
    one_run,
    resolve_output_folder,
)


def social_monitor_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the monitor, then store and return per-page totals and a grand total (null ``page_url``).

    A run is complete only once its totals are published under ``ledger_totals/``, so a restarted
    run reports the same totals as an uninterrupted one.
    """
    output_dir = resolve_output_folder(spark, output_dir, "ledger")
    report = PublishedFolder(spark, output_dir, "ledger_totals")
    store = _open_ledger_store(
        spark, data_dir, output_dir, run=f"after {report.edition()}"
    )
    watched_pages = posts.select_watched_pages(read_watchlist(spark, data_dir))
    pages = store.totals().unionByName(watched_pages, allowMissingColumns=True)
    sum_exprs = [
        F.expr(f"nvl(sum({name}), 0)").alias(name) for name in PAGE_TOTAL_COLUMNS
    ]
    grand_total = pages.agg(F.lit(None).cast("string"), *sum_exprs)
    totals = pages.groupBy("page_url").agg(*sum_exprs).union(grand_total)
    return report.publish({"totals": totals}).read("totals")


def social_post_monitor(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge captured social pages into the ledger, write their messages and return the ledger.

    The ledger and messages are published atomically, so a restart never loses or duplicates a
    message.
    """
    return _open_ledger_store(spark, data_dir, output_dir).ledger()


def post_digest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the monitor and return its outbox, with one message per scan that found new posts."""
    return _open_ledger_store(spark, data_dir, output_dir).outbox().drop("step")


def clean_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize raw articles into posts with a permalink, text, date label and local time."""
    return (
        _read_posts(spark, data_dir).drop("captured_at", "post_date_refined").distinct()
    )


def resolve_post_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve posts' relative and calendar date labels to local dates as of the scan time."""
    columns = ["capture_id", "pos_in_pg", "post_date", "post_date_refined"]
    return _read_posts(spark, data_dir).select(*columns).distinct()


def merge_ledger(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge scanned articles into the stored ledger, flagging previously unseen posts."""
    return _merge_articles(spark, data_dir, output_dir).ledger()


def ledger_totals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge scanned articles and count scans, new posts, ledger rows and flags per page."""
    return _merge_articles(spark, data_dir, output_dir).totals().drop("messages")


def article_digest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge scanned articles and return the outbox, with one message per scan that found new posts.

    Equivalent to ``post_digest`` for a scraper that delivers articles instead of whole pages.
    """
    return (
        _merge_articles(spark, data_dir, output_dir, announcing=True)
        .outbox()
        .drop("cover_url", "step")
    )


def ledger_as_of(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    until: date | None = None,
) -> DataFrame:
    """Merge scanned articles and return the ledger as of the end of the UTC day ``until``.

    Defaults to the Sunday before the last scanned week. Late-arriving scans are treated as if they
    had arrived on time.
    """
    store = _merge_articles(spark, data_dir, output_dir)
    if until:
        return store.ledger(before=until + timedelta(days=1))
    return store.ledger(
        store.scans().agg(week_start(F.max("captured_at").cast("date"))).first()[0]
    )


def unseen_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every occurrence of a post that is not in the ledger, without storing anything."""
    return ledger.unseen_posts(
        _read_posts(spark, data_dir), read_ledger(spark, data_dir)
    ).distinct()


def select_new_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the posts that each page's latest scan would report as new, with a headline each."""
    ledger_df = read_ledger(spark, data_dir)
    scans = read_table(spark, data_dir, "raw_posts")
    merged = ledger.merge_ledger(
        ledger_df, _select_added_posts(spark, data_dir, ledger_df), scans
    )
    new_posts = ledger.select_new_posts(merged, scans)
    return new_posts.withColumn("headline", headline(F.col("post_text")))


@one_run()
def ledger_versions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store one ledger version per week of scans and return the weekly totals.

    A late-arriving scan updates the totals of its week and all later weeks.
    ``LedgerStore.ledger(before)`` returns the full ledger as of the end of any week.
    """
    store = LedgerStore(spark, data_dir, output_dir)
    week = week_start(F.col("captured_at").cast("date"))
    articles = store.pending(_read_articles(spark, data_dir))
    scans = checkpoint(articles.select(*ledger.SCAN_KEY).distinct())
    posts_df = posts.to_posts(articles, read_settings(spark, data_dir)).withColumn(
        "week", week
    )
    posts_df = materialize(posts_df.hint("rebalance", "week"), ["week"])
    # Run one iteration even when there are no scans, so the initial ledger is still stored.
    for (monday,) in sorted(scans.select(week).distinct().collect()) or [(None,)]:
        store.apply(
            posts_df.filter(F.col("week") == F.lit(monday)),
            scans.filter(week == F.lit(monday)),
        )
    return ledger.compute_weekly_totals(store.rows(), store.scans())


def compact_ledger(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store a copy of the ledger deduplicated by post and text, leaving the original unchanged."""
    compacted = ledger.compact_ledger(LedgerStore(spark, data_dir, output_dir).ledger())
    folder = PublishedFolder(spark, output_dir, "compacted_ledger")
    return folder.publish({"posts": compacted}).read("posts")


def post_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find posts whose text was edited between scans, which the ledger reports as new."""
    return social.post_edits(_read_posts(spark, data_dir))


def posting_cadence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute posting frequency, bursts and inactive periods for each competitor page."""
    return social.posting_cadence(read_ledger(spark, data_dir))


def hashtag_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 hashtags per week, with the previous week for comparison."""
    return social.hashtag_trends(read_ledger(spark, data_dir))


def near_duplicate_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find campaign texts that competitors reuse with small changes."""
    return matching.find_near_duplicate_posts(read_ledger(spark, data_dir))


def posts_and_promotions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each competitor's weekly social activity with the offers in its listings."""
    ledger_df = read_ledger(spark, data_dir)
    added_posts = checkpoint(_select_added_posts(spark, data_dir, ledger_df))
    all_posts = ledger_df.unionByName(added_posts, allowMissingColumns=True)
    return social.posts_and_promotions(all_posts, load_prices_by_date(spark, data_dir))


def _read_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_for_parsing(spark, data_dir, "raw_posts")


def _read_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return posts.to_posts(
        _read_articles(spark, data_dir), read_settings(spark, data_dir)
    )


@one_run()
def _open_ledger_store(
    spark: SparkSession, data_dir: str, output_dir: str | None, run: str = ""
) -> LedgerStore:
    store = LedgerStore(spark, data_dir, output_dir, run)
    settings = read_settings(spark, data_dir)
    watched_pages = posts.select_watched_pages(read_watchlist(spark, data_dir))
    scans = read_table(spark, data_dir, "social_captures").select(*ledger.SCAN_KEY)
    pending_scans = (
        store.pending(scans)
        .distinct()
        .join(hint_shuffle_join(watched_pages), "page_url")
    )
    captures = read_for_parsing(spark, data_dir, "social_captures")
    pages = posts.parse_social_pages(captures, pending_scans, settings)
    pages = checkpoint(pages.dropDuplicates(["capture_id"]))
    store.apply(
        posts.to_posts(explode_cards(pages), settings),
        pages,
        posts.build_page_headers(pages),
    )
    return store


@one_run()
def _merge_articles(
    spark: SparkSession, data_dir: str, output_dir: str | None, announcing: bool = False
) -> LedgerStore:
    store = LedgerStore(spark, data_dir, output_dir)
    articles = store.pending(_read_articles(spark, data_dir))
    headers = posts.build_article_headers(articles) if announcing else None
    store.apply(
        posts.to_posts(articles, read_settings(spark, data_dir)), articles, headers
    )
    return store


def _select_added_posts(
    spark: SparkSession, data_dir: str, known: DataFrame
) -> DataFrame:
    posts_df = checkpoint(_read_posts(spark, data_dir))
    return ledger.select_added_posts(
        posts_df, ledger.select_known_digests(known, posts_df)
    )
