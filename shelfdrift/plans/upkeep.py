"""Output folder maintenance: ledger import, compaction and listing of expired outputs."""

import logging
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

from shelfdrift.plans import outputs
from shelfdrift.plans.ledger_store import LedgerFolder, LedgerStore
from shelfdrift.profiles import ALL_PROFILES
from shelfdrift.sources import files
from shelfdrift.sources.keyed import KeyedFolder
from shelfdrift.sources.ledgers import find_malformed_ledger_rows, cast_ledger_columns
from shelfdrift.sources.published import PublishedFolder
from shelfdrift.sources.tables import read_csv
from shelfdrift.sources.versions import MANIFEST
from shelfdrift.sources.workspace import EXPIRED_MARKER, checkpoint, one_run

_COMPACTION_SCHEMA = (
    "store string, files_before bigint, bytes_before bigint, files_after bigint, "
    "bytes_after bigint, bytes_expired bigint"
)
# Maximum nesting depth of versions and staged publications within an output folder.
_MAX_FOLDER_DEPTH = 3
_LOG = logging.getLogger(__name__)


@one_run()
def import_ledger(spark: SparkSession, sheet: str, output_dir: str) -> DataFrame:
    """Import a spreadsheet's CSV post history into the stored ledger and return the ledger.

    A sheet with a missing column is rejected before anything is written. Rows with a malformed
    date, flag or time are still imported, and listed with the reason in ``ledger_import/faults``.
    Posts are upserted, so the import is idempotent.
    """
    raw_df = checkpoint(read_csv(spark, sheet, "post_ledger"))
    store = LedgerStore(spark, None, output_dir)
    store.take_over(cast_ledger_columns(raw_df))
    report = PublishedFolder(spark, output_dir, "ledger_import")
    if (
        malformed_count := report.publish(
            {"faults": find_malformed_ledger_rows(raw_df)}
        )
        .read("faults")
        .count()
    ):
        _LOG.warning(
            "%d rows have a malformed cell; see %s/faults", malformed_count, report.root
        )
    return store.ledger()


@one_run()
def compact_stores(spark: SparkSession, output_dir: str) -> DataFrame:
    """Compact small files in the snapshot, run report, archive and ledger tables; return the sizes.

    Rows are unchanged, and an interruption at any point neither loses nor duplicates any. The
    ``after`` sizes cover only live files. ``bytes_expired`` is the size of files from earlier runs
    that no reader needs; ``list_expired_outputs`` lists them.
    """
    sizes = []
    for table in _open_keyed_tables(spark, output_dir):
        if table.live_versions():
            root = table.folder.root
            before = files.get_file_count_and_size(spark, root)
            table.compact()
            table.retire_superseded()
            after = files.get_file_count_and_size(spark, table.folder.latest().path)
            expired_bytes = files.get_size_in_bytes(spark, root) - after[1]
            _LOG.info(
                "%s: %d files of %d bytes became %d of %d bytes", root, *before, *after
            )
            sizes.append(
                (root.removeprefix(f"{output_dir}/"), *before, *after, expired_bytes)
            )
    return spark.createDataFrame(sizes, _COMPACTION_SCHEMA)


def list_expired_outputs(spark: SparkSession, output_dir: str) -> DataFrame:
    """List the outputs of earlier runs that are no longer needed and are safe to delete.

    These are superseded or incomplete folders, and published files that no longer have any rows.
    """
    paths = list(_find_expired_folders(spark, output_dir, _MAX_FOLDER_DEPTH))
    for name in files.list_child_folders(spark, output_dir):
        paths += PublishedFolder(spark, output_dir, name).emptied()
    sizes = [
        (path, *files.get_file_count_and_size(spark, path)) for path in sorted(paths)
    ]
    return spark.createDataFrame(sizes, "path string, files bigint, bytes bigint")


def _open_keyed_tables(spark: SparkSession, output_dir: str) -> list[KeyedFolder]:
    factories = (
        outputs.snapshot_table,
        outputs.change_log_table,
        outputs.run_report_table,
        LedgerFolder,
    )
    archives = [
        outputs.open_listing_archive(spark, output_dir, profile)
        for profile in ALL_PROFILES
    ]
    return [factory(spark, output_dir) for factory in factories] + archives


def _find_expired_folders(
    spark: SparkSession, folder: str, depth: int
) -> Iterator[str]:
    for name in files.list_child_folders(spark, folder):
        path = f"{folder}/{name}"
        if files.exists(spark, f"{path}/{EXPIRED_MARKER}"):
            yield path
        elif depth > 1 and not files.exists(spark, f"{path}/{MANIFEST}"):
            yield from _find_expired_folders(spark, path, depth - 1)
