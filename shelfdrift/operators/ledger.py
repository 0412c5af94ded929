"""The ledger of all posts seen, with ``if_new`` set on those added by their page's latest scan.

Applying scans sequentially has a closed form, so any number of them can be merged in one pass:
a new post is added by the first scan that contains it, and stays flagged if no later scan exists.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfdrift.functions.dates import week_start
from shelfdrift.operators.joins import (
    broadcast_if_small,
    null_safe_join,
    hint_shuffle_join,
    apply_with_semi_join,
)

SCAN_KEY = ["page_url", "captured_at"]
# The post URL is not part of the identity key, so an edited post is announced again.
POST_IDENTITY_KEY = ["page_url", "post_text", "post_date_refined"]
LEDGER_COLUMNS = [
    "post_text",
    "post_date",
    "post_date_refined",
    "post_url",
    "page",
    "page_url",
    "if_new",
    "report_time",
]


def with_digests(df: DataFrame) -> DataFrame:
    """Add a SHA-256 ``digest`` of the identity key and a null ``captured_at``, each if missing."""
    defaults = {
        "captured_at": F.lit(None).cast("timestamp_ntz"),
        "digest": F.unhex(F.sha2(F.to_json(F.struct(*POST_IDENTITY_KEY)), 256)),
    }
    return df.withColumns(
        {name: defaults[name] for name in defaults if name not in df.columns}
    )


def select_known_digests(ledger: DataFrame, posts: DataFrame) -> DataFrame:
    """Return the scan key and ``digest`` of each ledger row whose page appears in ``posts``.

    Rows of other pages are filtered out at read time, and post text is never shuffled.
    """

    def select_digests(df: DataFrame) -> DataFrame:
        return with_digests(df).select(*SCAN_KEY, "digest")

    return apply_with_semi_join(
        select_digests, ledger, posts.select("page_url").distinct()
    )


def unseen_posts(posts: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return the posts whose identity key is not in the ledger."""
    known_digests = select_known_digests(ledger, posts).select("digest").distinct()
    return (
        with_digests(posts)
        .join(hint_shuffle_join(known_digests), "digest", "left_anti")
        .select(*posts.columns)
    )


def select_added_posts(posts: DataFrame, known_digests: DataFrame) -> DataFrame:
    """Return the rows to insert into the ledger: all rows of an unseen post in its earliest scan.

    ``known_digests`` comes from :func:`select_known_digests`. A late-arriving scan that predates
    the one that added a post adds the post instead; such rows are marked with ``was_known``.
    """
    posts = with_digests(posts)
    occurrences = posts.selectExpr("digest", "captured_at", "true AS is_fresh").union(
        known_digests.selectExpr("digest", "captured_at", "false")
    )
    first_seen = occurrences.groupBy("digest").agg(
        F.min(F.struct("captured_at", "is_fresh")).alias("first"),
        F.bool_or(~F.col("is_fresh")).alias("was_known"),
    )
    new_keys = first_seen.filter("first.is_fresh").select(
        "digest", "first.captured_at", "was_known"
    )
    added_posts = posts.join(
        hint_shuffle_join(new_keys), ["digest", "captured_at"]
    ).distinct()
    return added_posts.withColumn("if_new", F.lit(1))


def get_last_scans(scans: DataFrame) -> DataFrame:
    """Return the latest scan time of each page as ``last_scan``."""
    return scans.groupBy("page_url").agg(F.max("captured_at").alias("last_scan"))


def with_new_post_flags(df: DataFrame, last_scans: DataFrame) -> DataFrame:
    """Return ledger rows with ``if_new`` cleared unless ``captured_at`` is the page's last scan.

    ``last_scans`` comes from :func:`get_last_scans`. A scan clears its page's flags even if it
    found no posts; unscanned pages keep theirs.
    """
    is_current = F.col("captured_at").eqNullSafe(F.col("last_scan"))
    if_new = F.when(is_current, F.col("if_new")).otherwise(0)
    return (
        null_safe_join(df, last_scans, ["page_url"], "left")
        .withColumn("if_new", if_new)
        .select(*LEDGER_COLUMNS)
    )


def merge_ledger(
    ledger: DataFrame, added_posts: DataFrame, scans: DataFrame
) -> DataFrame:
    """Append the output of :func:`select_added_posts` and update the flags for ``scans``."""
    combined = ledger.unionByName(added_posts, allowMissingColumns=True)
    return with_new_post_flags(combined, broadcast_if_small(get_last_scans(scans)))


def compute_weekly_totals(df: DataFrame, scans: DataFrame) -> DataFrame:
    """Return weekly counts of scans and ``added`` posts, with the ledger's size and flag count.

    ``scans`` must be distinct, and ``df`` must have its original flags. A page's flags at the end
    of a week are those of its latest scan so far, so only week-over-week deltas are summed.
    """
    events = scans.selectExpr(
        *SCAN_KEY, "1 AS scans", "0 AS added", "0 AS flags"
    ).union(df.selectExpr(*SCAN_KEY, "0", "1", "if(if_new = 1, 1, 0)"))
    sums = {name: F.sum(name).alias(name) for name in ("scans", "added", "flags")}
    last_flags = F.max_by("flags", F.struct("captured_at")).alias("flags")
    previous_flags = F.lag("flags", 1, 0).over(
        Window.partitionBy("page_url").orderBy("week")
    )
    cumulative_window = Window.orderBy("week")
    return (
        events.groupBy(*SCAN_KEY)
        .agg(*sums.values())
        .groupBy(
            "page_url", week_start(F.col("captured_at").cast("date")).alias("week")
        )
        .agg(sums["scans"], sums["added"], last_flags)
        .withColumn("flags", F.col("flags") - previous_flags)
        .groupBy("week")
        .agg(*sums.values())
        .select(
            "week",
            "scans",
            "added",
            F.sum("added").over(cumulative_window).alias("ledger_rows"),
            F.sum("flags").over(cumulative_window).alias("flagged_new"),
        )
        .filter("week IS NOT NULL")
    )


def select_new_posts(ledger: DataFrame, scans: DataFrame) -> DataFrame:
    """Return the posts to announce: ledger rows flagged as new on the scanned pages."""
    scanned_pages = scans.select("page_url").distinct()
    flagged = ledger.filter(F.col("if_new") == 1).select(*LEDGER_COLUMNS)
    return null_safe_join(flagged, scanned_pages, ["page_url"], "left_semi")


def compact_ledger(ledger: DataFrame) -> DataFrame:
    """Deduplicate the ledger by page, post URL and text, preferring the earliest dated entry.

    A relative label such as ``1 w`` resolves to a different date in each scan, creating duplicates.
    """
    sort_keys = [
        F.col("post_date_refined").isNull(),
        "report_time",
        "post_date_refined",
    ]
    for name in ("post_date", "page"):
        sort_keys += [F.col(name).isNull(), name]
    dedup_key = ["page_url", "post_url", "post_text"]
    return (
        ledger.groupBy(*dedup_key)
        .agg(
            F.min(F.struct(*sort_keys)).alias("entry"),
            F.min("if_new").alias("if_new"),
            F.count("*").alias("copies"),
        )
        .select(*dedup_key, "entry.*", "if_new", "copies")
        .select(
            *dedup_key,
            "post_date",
            "post_date_refined",
            "page",
            "if_new",
            "report_time",
            "copies"
        )
    )
