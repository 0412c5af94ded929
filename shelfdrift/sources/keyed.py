"""Incrementally written, versioned tables that are compacted to keep reads cheap.

A write to a :class:`KeyedFolder` replaces only the keys that it covers. This works like a dynamic
partition overwrite without its three drawbacks: it needs no folder per key, an interrupted write
cannot lose a key, and a key with no new rows still has its old rows removed.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import replace
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfdrift.operators.rows import fingerprint
from shelfdrift.sources import files
from shelfdrift.sources.versions import (
    ROW_POSITION_COLUMNS,
    ConfirmCallback,
    Output,
    Version,
    VersionedFolder,
    as_output,
    union_versions,
)
from shelfdrift.sources.workspace import run_concurrently

ROWS_TABLE = "rows"
# Upper bound on the number of versions that a reader has to merge.
MAX_LIVE_VERSIONS = 16
COMPACTED_FILE_BYTES = 128 * 1024 * 1024

_COVERED = "covered"
# Label on a compacted version that holds the number of the oldest version it supersedes.
_REACHES = "reaches"
_SMALL_ROW_GROUPS = {"parquet.block.size": str(16 * 1024 * 1024)}

_Tables = Mapping[str, DataFrame | Output]


class AppendOnlyFolder:
    """A versioned folder in which each version appends rows to a set of tables.

    Tables are partitioned by whichever ``folders`` columns they have, so filters on those columns
    benefit from partition pruning. Compacted files are sorted by the ``key`` columns.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        key: Sequence[str] = (),
        folders: Sequence[str] = (),
    ):
        self.folder = VersionedFolder(spark, root)
        self.key, self.folders = list(key), list(folders)

    def append(
        self, tables: _Tables, confirm: ConfirmCallback | None = None, **labels: Any
    ) -> Version:
        """Append rows to all the tables atomically.

        Versions superseded by a compaction are retained until the next one, for in-flight readers.
        """
        if len(self.live_versions()) >= MAX_LIVE_VERSIONS:
            self.retire_superseded()
            self.compact(max_ratio=2)
        outputs = {name: as_output(table) for name, table in tables.items()}
        for name, output in outputs.items():
            if partition_columns := _existing_columns(self.folders, output.rows):
                rows = output.rows.hint("rebalance", *partition_columns)
                outputs[name] = replace(
                    output, rows=rows, partition_by=partition_columns
                )
        return self.folder.publish(outputs, confirm, **labels)

    def read(self, name: str = ROWS_TABLE) -> DataFrame:
        """Read the current contents of a table."""
        if not (versions := self.live_versions()):
            raise FileNotFoundError(f"no complete version in {self.folder.root}")
        return self._content(versions, name)

    def live_versions(self) -> list[Version]:
        """Return the versions not superseded by a compaction, newest first."""
        live, versions = [], self.folder.versions()
        while version := next(versions, None):
            live.append(version)
            if _REACHES in version.labels:
                versions = self.folder.versions(before=version.labels[_REACHES])
        return live

    def compact(self, max_ratio: float = math.inf) -> None:
        """Merge the newest versions into one, with a file count based on their total size.

        The newest two are always merged. Older versions are added until one exceeds ``max_ratio``
        times the combined size of all newer ones. With a small ratio, write amplification is
        logarithmic in the table size. The result is committed only after validating that the rows
        of every key are unchanged.
        """
        spark = self.folder.spark
        versions = self.live_versions()
        if len(versions) < 2 and all(
            _REACHES in version.labels for version in versions
        ):
            return
        sizes = [files.get_size_in_bytes(spark, version.path) for version in versions]
        count = 2
        while count < len(versions) and sizes[count] <= max_ratio * sum(sizes[:count]):
            count += 1
        to_merge = versions[:count]

        def validate_compaction(compacted: Version) -> None:
            checks = [
                partial(self._confirm, to_merge, compacted, name)
                for name in compacted.tables
            ]
            run_concurrently(spark, checks)

        tables = {name: self._compacted(to_merge, name) for name in to_merge[0].tables}
        compaction_label = {
            _REACHES: to_merge[-1].labels.get(_REACHES, to_merge[-1].number)
        }
        self.folder.publish(
            tables, validate_compaction, **{**to_merge[0].labels, **compaction_label}
        )

    def retire_superseded(self) -> None:
        """Delete or expire superseded versions and the leftovers of interrupted writes."""
        self.folder.retire_all_but(self.live_versions())

    def _current(self, versions: list[Version], name: str) -> DataFrame:
        """Return the rows from :func:`union_versions` that have not been replaced."""
        return union_versions(versions, name)

    def _content(self, versions: list[Version], name: str) -> DataFrame:
        return self._current(versions, name).drop(*ROW_POSITION_COLUMNS)

    def _compacted(self, versions: list[Version], name: str) -> Output:
        rows = self._current(versions, name)
        size = sum(
            files.get_size_in_bytes(rows.sparkSession, f"{v.path}/{name}")
            for v in versions
        )
        # Sorting by original position preserves row order within a key, and lets even duplicate
        # rows be split across files.
        sort_columns = [
            *_existing_columns([*self.folders, *self.key], rows),
            *ROW_POSITION_COLUMNS,
        ]
        partitioned_df = rows.repartitionByRange(
            size // COMPACTED_FILE_BYTES + 1, *sort_columns
        )
        sorted_df = partitioned_df.sortWithinPartitions(*sort_columns).drop(
            *ROW_POSITION_COLUMNS
        )
        return Output(
            sorted_df,
            partition_by=_existing_columns(self.folders, rows),
            options=_SMALL_ROW_GROUPS,
        )

    def _confirm(
        self, source_versions: list[Version], compacted: Version, name: str
    ) -> None:
        def fingerprint_by_key(rows: DataFrame) -> DataFrame:
            return rows.groupBy(_existing_columns(self.key, rows)).agg(
                fingerprint(*rows.columns)
            )

        fingerprints = fingerprint_by_key(self._content(source_versions, name)).union(
            fingerprint_by_key(compacted.read(name))
        )
        if (
            mismatch := fingerprints.groupBy(fingerprints.columns)
            .count()
            .filter("count != 2")
            .first()
        ):
            raise RuntimeError(
                f"{compacted.path}/{name} would change the rows of {mismatch}"
            )


class KeyedFolder(AppendOnlyFolder):
    """A versioned folder in which each key's rows come from the latest version that covers it."""

    def replace(
        self,
        covered: DataFrame,
        tables: _Tables,
        confirm: ConfirmCallback | None = None,
        **labels: Any,
    ) -> Version:
        """Overwrite all rows of every key in ``covered`` with the rows in ``tables``."""
        keys = covered.select(*self.key).distinct()
        return self.append({**tables, _COVERED: keys}, confirm, **labels)

    def keys(self) -> DataFrame:
        """Return every key ever written, even without rows. Overwritten keys may be duplicated."""
        return union_versions(self.live_versions(), _COVERED).drop(
            *ROW_POSITION_COLUMNS
        )

    def _current(self, versions: list[Version], name: str) -> DataFrame:
        stored_df = union_versions(versions, name)
        if len(versions) == 1:
            return stored_df
        newer_keys_df = union_versions(versions[:-1], _COVERED).alias("later")
        join_conditions = [
            F.expr(f"stored.{column} <=> later.{column}") for column in self.key
        ]
        join_conditions.append(F.col("stored.version") < F.col("later.version"))
        return stored_df.alias("stored").join(
            newer_keys_df, join_conditions, "left_anti"
        )


def _existing_columns(names: Sequence[str], rows: DataFrame) -> list[str]:
    return [name for name in dict.fromkeys(names) if name in rows.columns]
