"""Emit each competitor post once, the first time it is seen.

The streaming state holds a 256-bit digest of every post. It is seeded with the ledger's digests in
the first micro-batch, so later batches never read the ledger. Posts that other writers add to the
ledger after that are not picked up.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfdrift.extraction import explode_cards
from shelfdrift.operators import posts as social
from shelfdrift.operators.joins import hint_shuffle_join
from shelfdrift.operators.ledger import POST_IDENTITY_KEY, LEDGER_COLUMNS, with_digests
from shelfdrift.sources.settings import SiteSettings
from shelfdrift.sources.versions import VersionedFolder
from shelfdrift.sources.workspace import checkpoint
from shelfdrift.streaming.repeats import deduplicate_within_batches
from shelfdrift.streaming.runtime import (
    start_append_sink,
    has_completed_batch,
    read_appended,
    start_file_sink,
)

_POST_SCHEMA = (
    "page_url string, post_text string, post_date_refined date, post_url string, "
    "post_date string, report_time timestamp_ntz"
)
_KNOWN_DIGESTS_SCHEMA = "digest binary, captured_at timestamp_ntz"


def start_new_posts_stream(
    articles: DataFrame,
    ledger: DataFrame,
    sites: SiteSettings,
    output_dir: str,
    trigger_interval: str | None = None,
    forget_after: str | None = None,
) -> StreamingQuery:
    """Start a stream that writes one row per post not seen in the ledger or an earlier batch.

    State is unbounded by default. ``forget_after`` (e.g. ``90 days``) bounds it with a watermark.
    The trade-off is that older captures are dropped, and a post that is still visible after its
    state expires is emitted again.
    """
    spark = articles.sparkSession
    digests_path = _snapshot_ledger_digests(ledger, output_dir)

    def start_query(posts_df: DataFrame, interval: str | None) -> StreamingQuery:
        known_digests = spark.readStream.schema(_KNOWN_DIGESTS_SCHEMA).parquet(
            digests_path
        )
        combined = posts_df.unionByName(known_digests, allowMissingColumns=True)
        if forget_after:
            combined = combined.withColumn(
                "seen_at", F.col("captured_at").cast("timestamp")
            )
            combined = combined.withWatermark("seen_at", forget_after)
        deduplicate = (
            combined.dropDuplicatesWithinWatermark
            if forget_after
            else combined.dropDuplicates
        )
        new_posts = deduplicate(["digest"]).filter("post_text IS NOT NULL")
        return start_file_sink(
            _to_ledger_rows(new_posts), output_dir, "posts", interval
        )

    posts = with_digests(social.to_posts(articles, sites))
    if not has_completed_batch(spark, output_dir):
        # Deduplication keeps an arbitrary row within a batch, so load the ledger in its own batch.
        empty_stream = spark.readStream.schema(posts.schema).parquet(
            f"{digests_path}/none-*"
        )
        start_query(empty_stream, None).awaitTermination()
    return start_query(deduplicate_within_batches(posts, ["digest"]), trigger_interval)


def start_post_messages_stream(
    captures: DataFrame,
    watchlist: DataFrame,
    ledger: DataFrame,
    sites: SiteSettings,
    output_dir: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a stream that writes new posts and one outbox message per capture with new posts.

    Each watchlisted page is parsed once. A single aggregation tracks each post's earliest
    occurrence and the first and last batch it appeared in; the post is new if those batches are the
    same. Partial aggregation runs before the shuffle, so frequently seen posts do not cause skew.
    """

    def build_outputs(batch_df: DataFrame) -> dict[str, DataFrame]:
        batch_posts = checkpoint(batch_df)
        group_columns = [
            "capture_id",
            "page_url",
            F.col("page_name").alias("page"),
            "cover_url",
        ]
        outbox = batch_posts.groupBy(*group_columns).agg(*social.message_aggregates())
        return {"posts": _to_ledger_rows(batch_posts), "outbox": outbox}

    pages = social.parse_social_pages(
        captures, social.select_watched_pages(watchlist), sites
    )
    articles = explode_cards(pages.withColumn("page_name", social.page_name()))
    posts = social.to_posts(articles, sites, "page_name", "cover_url")
    occurrences = with_digests(posts).select(
        "digest",
        F.current_timestamp().alias("batch"),
        F.struct(*posts.columns).alias("post"),
    )
    reader = captures.sparkSession.readStream.schema(_KNOWN_DIGESTS_SCHEMA)
    known_digests = reader.parquet(_snapshot_ledger_digests(ledger, output_dir))
    combined = occurrences.union(
        known_digests.select("digest", F.timestamp_seconds(F.lit(0)), F.lit(None))
    )
    sort_key = F.struct("post.captured_at", "post.capture_id", "post.pos_in_pg")
    first_occurrences = combined.groupBy("digest").agg(
        F.min_by("post", sort_key).alias("post"),
        (F.min("batch") == F.max("batch")).alias("is_new"),
    )
    new_posts = first_occurrences.filter("is_new AND post IS NOT NULL").select("post.*")
    return start_append_sink(new_posts, output_dir, build_outputs, trigger_interval)


def read_new_posts(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the posts written so far by :func:`start_new_posts_stream`."""
    return spark.read.schema(_POST_SCHEMA).parquet(f"{output_dir}/posts")


def read_outbox(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the messages written so far by :func:`start_post_messages_stream`."""
    return read_appended(spark, output_dir, "outbox", social.MESSAGE_SCHEMA)


def read_message_items(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read each emitted post with its HTML item, joined to the message that contains it."""
    posts = read_appended(
        spark, output_dir, "posts", f"{_POST_SCHEMA}, capture_id bigint, pos_in_pg int"
    )
    item_html = social.message_item().alias("item_html")
    return posts.join(
        hint_shuffle_join(read_outbox(spark, output_dir)), ["capture_id", "page_url"]
    ).select(
        *POST_IDENTITY_KEY,
        "capture_id",
        "pos_in_pg",
        item_html,
        "page",
        "cover_url",
        "new_posts",
    )


def _snapshot_ledger_digests(ledger: DataFrame, output_dir: str) -> str:
    """Return the path of the ledger digest snapshot, writing it when the stream first starts."""
    folder = VersionedFolder(ledger.sparkSession, f"{output_dir}/known")
    digests = (
        with_digests(ledger)
        .groupBy("digest")
        .agg(F.max("report_time").alias("captured_at"))
    )
    return f"{(folder.latest() or folder.publish({'digests': digests})).path}/digests"


def _to_ledger_rows(posts: DataFrame) -> DataFrame:
    return posts.withColumn("if_new", F.lit(1)).select(
        *LEDGER_COLUMNS, "capture_id", "pos_in_pg"
    )
