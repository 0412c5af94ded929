"""Incremental storage for the post ledger.

Rows are keyed by the scan that added them, partitioned by page bucket, and carry a digest that
identifies the post. A run reads the digests of the scanned pages, then writes the new rows and one
totals row per page. Flags are never rewritten: they are derived from each page's last scan at read
time. Scans may arrive in any order across any number of runs and produce the same ledger as a
single run; a late-arriving scan rewrites only the scans whose posts are reassigned to it.
"""

import logging
import uuid
from bisect import bisect_left
from dataclasses import dataclass
from datetime import date, datetime
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfdrift.operators import ledger
from shelfdrift.operators.joins import (
    broadcast_if_small,
    null_safe_join,
    hint_shuffle_join,
    hint_join_by_size,
)
from shelfdrift.operators.ledger import LEDGER_COLUMNS, SCAN_KEY
from shelfdrift.operators.posts import MESSAGE_SCHEMA, post_digest
from shelfdrift.operators.rows import empty_dataframe
from shelfdrift.sources.keyed import ROWS_TABLE, KeyedFolder
from shelfdrift.sources.ledgers import read_ledger
from shelfdrift.sources.schemas import SCHEMAS
from shelfdrift.sources.versions import Output, Version, union_versions
from shelfdrift.sources.workspace import (
    checkpoint,
    one_run,
    resolve_output_folder,
    run_concurrently,
)

RUN_TOTAL_COLUMNS = ["scans", "posts_seen", "new_posts", "messages"]
PAGE_TOTAL_COLUMNS = [*RUN_TOTAL_COLUMNS, "ledger_before", "ledger_rows", "flagged_new"]
# The bucket count doubles as the ledger grows; existing rows are not repartitioned.
ROWS_PER_BUCKET = 2_000_000
BUCKET_COUNTS = [2**power for power in range(3, 15)]

_SCAN_SCHEMA = "page_url string, captured_at timestamp_ntz"
_STORED_COLUMNS = [*LEDGER_COLUMNS, "captured_at", "digest"]
_SCANS = "scans"
_OUTBOX = "outbox"
_TOTALS = "totals"
_LOG = logging.getLogger(__name__)


@dataclass
class _LedgerUpdate:
    """A pending update: rows to write, events to aggregate into totals, and scans to overwrite."""

    written: list[DataFrame]
    events: list[DataFrame]
    rewritten: DataFrame
    rewritten_rows: int = 0


class LedgerFolder(KeyedFolder):
    """Versioned storage for ledger rows, all scans and messages, and the latest totals.

    Rows are keyed by scan, which is null for inherited rows. A version supersedes only the scans
    that it rewrites, so reads rarely need a shuffle.
    """

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, f"{output_dir}/ledger", SCAN_KEY, folders=["bucket"])

    def _current(self, versions: list[Version], name: str) -> DataFrame:
        if name in (_SCANS, _OUTBOX, _TOTALS):
            return union_versions(versions[:1] if name == _TOTALS else versions, name)
        return super()._current(versions, name)


class LedgerStore:
    """The ledger in an output folder, seeded from the ledger in ``data_dir`` if one is given.

    Totals accumulate across updates committed under the same ``run`` name.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str | None,
        output_dir: str | None,
        run: str = "",
    ):
        self._spark = spark
        self._data_dir = data_dir
        self._run = run or uuid.uuid4().hex
        self._table = LedgerFolder(
            spark, resolve_output_folder(spark, output_dir, "ledger")
        )

    def ledger(self, before: date | datetime | None = None) -> DataFrame:
        """Return the latest committed ledger, or its state from scans prior to ``before`` (UTC)."""
        if not (latest := self._latest()):
            return self._initial()
        if before is None:
            last_scans = latest.read(_TOTALS).select("page_url", "last_scan")
            last_scans = hint_join_by_size(last_scans, latest.labels["page_bytes"])
            return ledger.with_new_post_flags(self.rows(), last_scans)
        before_cutoff = F.expr(
            f"captured_at IS NULL OR captured_at < TIMESTAMP_NTZ '{before}'"
        )
        last_scans = hint_shuffle_join(
            ledger.get_last_scans(self.scans().filter(before_cutoff))
        )
        return ledger.with_new_post_flags(self.rows().filter(before_cutoff), last_scans)

    def rows(self) -> DataFrame:
        """Return the stored rows with their original flags and their scan's ``captured_at``."""
        return self._table.read().select(*_STORED_COLUMNS)

    def scans(self) -> DataFrame:
        """Return the keys of all applied scans."""
        return self._table.read(_SCANS).select(*SCAN_KEY)

    def outbox(self, after_step: int = 0) -> DataFrame:
        """Read messages after ``after_step`` in one table scan, with the ``step`` that wrote each."""
        return self._table.read(_OUTBOX).filter(F.col("step") > after_step)

    def totals(self) -> DataFrame:
        """Return this run's ``PAGE_TOTAL_COLUMNS`` per known page, without reading stored rows."""
        if latest := self._latest():
            return self._totals_in(latest).drop("last_scan")
        initial_events = _to_delta_events(
            ledger.with_digests(self._initial()), "ledger_before"
        )
        return _summed([initial_events]).drop("last_scan")

    def pending(self, rows: DataFrame) -> DataFrame:
        """Filter ``rows`` to the scans that have not been applied yet."""
        if not self._latest():
            return rows
        scans = broadcast_if_small(rows.select(*SCAN_KEY).distinct())
        applied_scans = self._table.read(_SCANS).filter(_build_bucket_filter(scans))
        applied_scans = applied_scans.join(scans, SCAN_KEY, "left_semi").select(
            *SCAN_KEY
        )
        return rows.join(broadcast_if_small(applied_scans), SCAN_KEY, "left_anti")

    @one_run()
    def apply(
        self,
        posts: DataFrame,
        pending_scans: DataFrame,
        capture_headers: DataFrame | None = None,
    ) -> None:
        """Merge :meth:`pending` scans and their posts into the ledger.

        Nothing is written if a version already exists and there are no pending scans.

        If ``capture_headers`` is given, create a message for each capture with previously unseen
        posts. Messages are committed with the rows, so a restart neither loses nor duplicates them.
        """

        def load_existing_state() -> tuple[DataFrame, DataFrame, DataFrame, int]:
            scans = checkpoint(pending_scans.select(*SCAN_KEY).distinct())
            known, ledger_size = self._known(scans, latest)
            return scans, known, ledger.select_known_digests(known, scans), ledger_size

        latest = self._latest()
        materialize_posts = partial(checkpoint, ledger.with_digests(posts))
        posts, (scans, known, digests, ledger_size) = run_concurrently(
            self._spark, [materialize_posts, load_existing_state]
        )
        if latest and scans.isEmpty():
            _LOG.info("no scan is new; the ledger has %d rows", ledger_size)
            return
        added_posts = checkpoint(ledger.select_added_posts(posts, digests))
        update = self._entering(
            added_posts, added_posts.filter("was_known"), known, latest
        )
        update.events += [
            scans.withColumn("scans", F.lit(1)),
            posts.selectExpr(
                *SCAN_KEY, "capture_id", "pos_in_pg", "1 AS posts_seen"
            ).distinct(),
        ]
        if capture_headers is None:
            outbox = self._no_rows(MESSAGE_SCHEMA)
        else:
            new_posts = added_posts.filter("NOT was_known")
            outbox = post_digest(new_posts, capture_headers)
            update.events.append(
                new_posts.selectExpr(
                    *SCAN_KEY, "capture_id", "1 AS messages"
                ).distinct()
            )
        self._store(update, scans, outbox, ledger_size, latest)

    @one_run()
    def take_over(self, history: DataFrame) -> None:
        """Upsert historical rows that predate all scans, replacing stored rows for the same posts."""
        rows = checkpoint(ledger.with_digests(history))
        latest = self._latest()
        known, ledger_size = self._known(rows, latest)
        update = self._entering(rows, rows, known, latest)
        self._store(
            update,
            self._no_rows(_SCAN_SCHEMA),
            self._no_rows(MESSAGE_SCHEMA),
            ledger_size + rows.count(),
            latest,
        )

    def _entering(
        self,
        rows: DataFrame,
        conflicting_rows: DataFrame,
        known: DataFrame,
        latest: Version | None,
    ) -> _LedgerUpdate:
        """Build the update that upserts ``rows``.

        ``conflicting_rows`` is the subset that may replace stored rows or extend a stored scan.
        """
        previous_totals = (
            self._totals_in(latest)
            if latest
            else _to_delta_events(known, "ledger_before")
        )
        update = _LedgerUpdate(
            [rows],
            [previous_totals, _to_delta_events(rows, "new_posts")],
            self._no_rows(_SCAN_SCHEMA),
        )
        if not latest:
            update.written.append(known)
        elif not conflicting_rows.isEmpty():
            conflicting_digests = hint_shuffle_join(
                conflicting_rows.select("digest").distinct()
            )
            superseded_scans = (
                ledger.select_known_digests(known, conflicting_rows)
                .join(conflicting_digests, "digest")
                .select(*SCAN_KEY)
            )
            affected_scans = broadcast_if_small(
                superseded_scans.union(conflicting_rows.select(*SCAN_KEY)).distinct()
            )
            affected_rows = checkpoint(
                null_safe_join(known, affected_scans, SCAN_KEY, "left_semi")
            )
            update.written.append(
                affected_rows.join(conflicting_digests, "digest", "left_anti")
            )
            update.events.append(
                _to_delta_events(
                    affected_rows.join(conflicting_digests, "digest"),
                    "new_posts",
                    sign=-1,
                )
            )
            update.rewritten, update.rewritten_rows = (
                affected_rows.select(*SCAN_KEY),
                affected_rows.count(),
            )
        return update

    def _store(
        self,
        update: _LedgerUpdate,
        scans: DataFrame,
        outbox: DataFrame,
        size: int,
        latest: Version | None,
    ) -> None:
        """Write the update, and commit only if the observed row count matches the totals."""
        rows = reduce(
            DataFrame.union, (df.select(*_STORED_COLUMNS) for df in update.written)
        )
        retained_count = (
            latest.labels["ledger_rows"] - update.rewritten_rows if latest else 0
        )
        bucket_count_index = bisect_left(BUCKET_COUNTS, size / ROWS_PER_BUCKET)
        bucket = _page_bucket(
            BUCKET_COUNTS[min(bucket_count_index, len(BUCKET_COUNTS) - 1)]
        )
        metrics = {
            "ledger_rows": "ledger_rows",
            "page_bytes": "octet_length(page_url) + 64",
        }
        metrics = [
            F.expr(f"nvl(sum({value}), 0)").alias(name)
            for name, value in metrics.items()
        ]
        tables = {
            ROWS_TABLE: Output(
                rows.select("*", bucket), totals=[F.count("*").alias("rows_written")]
            ),
            _SCANS: scans.select("*", bucket),
            _OUTBOX: outbox.withColumn("step", F.lit(self._table.folder.next_number())),
            _TOTALS: Output(_summed(update.events), totals=metrics),
        }

        def validate_row_count(version: Version) -> None:
            stored_count = retained_count + version.labels["rows_written"]
            if stored_count != version.labels["ledger_rows"]:
                raise RuntimeError(
                    f"the totals in {version.path} disagree with its {stored_count} rows"
                )

        version = self._table.replace(
            update.rewritten, tables, validate_row_count, run=self._run
        )
        _LOG.info(
            "the ledger in %s has %d rows", version.path, version.labels["ledger_rows"]
        )

    def _known(self, pages: DataFrame, latest: Version | None) -> tuple[DataFrame, int]:
        """Return the stored rows in the given pages' buckets, and the ledger's total row count.

        If no version exists yet, return all rows of the initial ledger instead.
        """
        if latest:
            return (
                self._table.read().filter(_build_bucket_filter(pages)),
                latest.labels["ledger_rows"],
            )
        initial_rows = checkpoint(ledger.with_digests(self._initial()))
        return initial_rows, initial_rows.count()

    def _totals_in(self, version: Version) -> DataFrame:
        totals = version.read(_TOTALS)
        if version.labels["run"] == self._run:
            return totals
        zeroed_run_totals = dict.fromkeys(RUN_TOTAL_COLUMNS, F.lit(0).cast("long"))
        return totals.withColumns(
            {**zeroed_run_totals, "ledger_before": F.col("ledger_rows")}
        )

    def _no_rows(self, schema: str) -> DataFrame:
        return empty_dataframe(self._spark, schema)

    def _initial(self) -> DataFrame:
        if self._data_dir is None:
            return self._no_rows(SCHEMAS["post_ledger"])
        return read_ledger(self._spark, self._data_dir)

    def _latest(self) -> Version | None:
        return self._table.folder.latest()


def _page_bucket(buckets: int) -> Column:
    return F.pmod(F.hash("page_url"), F.lit(buckets)).alias("bucket")


def _build_bucket_filter(pages: DataFrame) -> Column:
    """Build a partition pruning filter for the pages' buckets under every possible bucket count."""
    finest_buckets = pages.select(_page_bucket(BUCKET_COUNTS[-1])).distinct().collect()
    bucket_ids = {
        row["bucket"] % count for row in finest_buckets for count in BUCKET_COUNTS
    }
    return F.expr(f"bucket IN ({', '.join(map(str, [-1, *bucket_ids]))})")


def _to_delta_events(rows: DataFrame, count_column: str, sign: int = 1) -> DataFrame:
    """Convert rows to page total deltas: ``sign`` is 1 for inserts and -1 for deletes."""
    count_exprs = f"{sign} AS {count_column}", f"{sign} AS ledger_rows"
    return rows.selectExpr(
        *SCAN_KEY, *count_exprs, f"if(if_new = 1, {sign}, 0) AS flagged_new"
    )


def _summed(events: list[DataFrame]) -> DataFrame:
    """Sum previous totals and deltas per page, taking ``flagged_new`` from the last scan only."""
    events = [df.withColumnRenamed("last_scan", "captured_at") for df in events]
    rows = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), events)
    rows = rows.withColumns(
        {name: F.lit(0) for name in PAGE_TOTAL_COLUMNS if name not in rows.columns}
    )
    agg_exprs = {
        name: F.expr(f"nvl(sum({name}), 0)").alias(name) for name in PAGE_TOTAL_COLUMNS
    }
    scan_totals = rows.groupBy(*SCAN_KEY).agg(*agg_exprs.values())
    agg_exprs["flagged_new"] = F.max_by("flagged_new", F.struct("captured_at")).alias(
        "flagged_new"
    )
    return scan_totals.groupBy("page_url").agg(
        *agg_exprs.values(), F.max("captured_at").alias("last_scan")
    )
