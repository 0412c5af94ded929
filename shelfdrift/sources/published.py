"""Outputs with stable file names across runs, so that old files do not accumulate.

A publication is written to a staging folder next to the published one and is committed by
replacing the manifest. Each staged file then atomically replaces its previous version. As a result,
a published path never holds a partial file, :meth:`PublishedFolder.read` never mixes two
publications, and the next writer completes an interrupted one. A reader whose files are replaced
mid-read must retry. Each folder supports only one writer at a time.
"""

import json
import uuid
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import replace
from functools import partial
from itertools import groupby
from posixpath import dirname
from typing import Any
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from shelfdrift.sources import files
from shelfdrift.sources.versions import (
    MANIFEST,
    Output,
    as_output,
    read_with_description,
)
from shelfdrift.sources.workspace import (
    register_folder,
    one_run,
    resolve_output_folder,
    delete_or_expire,
    run_concurrently,
)

# Optional column that sets each row's output file name; ``{}`` is replaced by a sequence number.
FILE_NAME_COLUMN = "file_name"
PART_NAME_FORMAT = "part-{:06}"

_STAGING_DIR = "_staging"
_MOVE_THREADS = 16


class PublishedFolder:
    """Named tables in files such as ``summary/part-000001.csv``."""

    def __init__(self, spark: SparkSession, output_dir: str | None, name: str):
        output_dir = resolve_output_folder(spark, output_dir, name)
        self.spark = spark
        self.root = f"{output_dir}/{name}"
        self._staging = f"{output_dir}/{_STAGING_DIR}/{name}"

    @one_run()
    def publish(
        self, tables: Mapping[str, DataFrame | Output], replaces: Sequence[str] = ("",)
    ) -> "PublishedFolder":
        """Overwrite each folder that receives a file, and files matching a prefix in ``replaces``.

        An overwritten file with no new rows is emptied rather than deleted.
        """
        outputs = {name: as_output(table) for name, table in tables.items()}
        previous_manifest = self._finish()
        attempt_id = uuid.uuid4().hex
        staging_dir = register_folder(self.spark, f"{self._staging}/{attempt_id}")
        try:
            writes = [
                partial(_write_to_staging, outputs[name], f"{staging_dir}/{name}")
                for name in outputs
            ]
            run_concurrently(self.spark, writes)
            manifest = self._planned(
                previous_manifest, outputs, attempt_id, tuple(replaces)
            )
            files.publish_text(
                self.spark, f"{self.root}/{MANIFEST}", json.dumps(manifest)
            )
        except BaseException:
            if self._manifest()["attempt"] != attempt_id:
                delete_or_expire(self.spark, staging_dir)
            raise
        self._finish()
        return self

    def has(self, prefix: str = "") -> bool:
        """Return whether any publication has covered names with this prefix, even without rows."""
        manifest = self._manifest()
        return any(
            name.startswith(prefix)
            for name in [*manifest["covered"], *manifest["files"]]
        )

    def read(self, table: str, prefixes: Sequence[str] = ("",)) -> DataFrame:
        """Read a table as last published, optionally only the files matching ``prefixes``."""
        manifest = self._manifest()
        if table not in manifest["tables"]:
            raise FileNotFoundError(f"no complete {table} in {self.root}")
        pending_moves = self._waiting(manifest)
        paths = [
            pending_moves.get(name, f"{self.root}/{name}")
            for name, file_table in sorted(manifest["files"].items())
            if file_table == table and name.startswith(tuple(prefixes))
        ]
        return read_with_description(self.spark, manifest["tables"][table], paths)

    def emptied(self) -> list[str]:
        """Return the paths of emptied files that no longer belong to any table."""
        paths = (f"{self.root}/{name}" for name in self._manifest()["emptied"])
        return [path for path in paths if files.exists(self.spark, path)]

    def edition(self) -> str:
        """Return the unique ID of the latest publication."""
        return self._manifest()["attempt"]

    def _planned(
        self,
        previous_manifest: dict,
        outputs: Mapping[str, Output],
        attempt_id: str,
        replaces: tuple[str, ...],
    ) -> dict[str, Any]:
        """Stage empty replacements for stale files and build the new publication's manifest."""
        staging_dir = f"{self._staging}/{attempt_id}"
        moves = {}
        table_by_file = {}
        for table, output in outputs.items():
            for name, staged_name in self._names(staging_dir, table, output.format):
                moves[name], table_by_file[name] = staged_name, table
        overwritten_dirs = set(map(dirname, table_by_file))
        emptied = set(previous_manifest["emptied"]) - set(table_by_file)
        descriptions = previous_manifest["tables"] | {
            table: replace(
                output, rows=output.rows.drop(FILE_NAME_COLUMN)
            ).description()
            for table, output in outputs.items()
        }
        for name, table in previous_manifest["files"].items():
            if name not in moves and (
                name.startswith(replaces) or dirname(name) in overwritten_dirs
            ):
                emptied.add(name)
                moves[name] = f"empty-{len(moves)}"
                content = _empty_file_bytes(self.spark, descriptions[table])
                files.write_bytes(self.spark, f"{staging_dir}/{moves[name]}", content)
            else:
                table_by_file.setdefault(name, table)
        return {
            "tables": descriptions,
            "files": table_by_file,
            "covered": sorted({*previous_manifest["covered"], *replaces}),
            "emptied": sorted(emptied),
            "attempt": attempt_id,
            "moves": moves,
        }

    def _names(
        self, staging_dir: str, table: str, file_format: str
    ) -> Iterator[tuple[str, str]]:
        """Yield ``(published name, staged name)`` for each file that Spark wrote for a table."""
        staged_files = sorted(
            files.list_data_files(self.spark, f"{staging_dir}/{table}")
        )
        for folder, parts in groupby(staged_files, dirname):
            template = (
                unquote(folder.removeprefix(f"{FILE_NAME_COLUMN}="))
                or f"{table}/{PART_NAME_FORMAT}"
            )
            for number, part in enumerate(parts, 1):
                yield f"{template.format(number)}.{file_format}", f"{table}/{part}"

    def _finish(self) -> dict[str, Any]:
        """Move the last publication's remaining staged files into place and return its manifest."""
        manifest = self._manifest()
        pending_moves = self._waiting(manifest)
        root = files.qualify_path(self.spark, self.root)

        def move_files(names: Sequence[str]) -> None:
            for name in names:
                files.move(self.spark, pending_moves[name], f"{root}/{name}")

        # Move tables in the order they were given, so that an index can be published last.
        for _, table_files in groupby(pending_moves, manifest["files"].get):
            names = list(table_files)
            batches = (names[offset::_MOVE_THREADS] for offset in range(_MOVE_THREADS))
            run_concurrently(
                self.spark, [partial(move_files, batch) for batch in batches if batch]
            )
        for attempt_id in files.list_child_folders(self.spark, self._staging):
            delete_or_expire(self.spark, f"{self._staging}/{attempt_id}")
        return manifest

    def _waiting(self, manifest: dict[str, Any]) -> dict[str, str]:
        if not manifest["moves"]:
            return {}
        staging_dir = files.qualify_path(
            self.spark, f"{self._staging}/{manifest['attempt']}"
        )
        staged_files = set(files.list_data_files(self.spark, staging_dir))
        return {
            name: f"{staging_dir}/{src}"
            for name, src in manifest["moves"].items()
            if src in staged_files
        }

    def _manifest(self) -> dict[str, Any]:
        if files.exists(self.spark, f"{self.root}/{MANIFEST}"):
            return json.loads(files.read_text(self.spark, f"{self.root}/{MANIFEST}"))
        return {
            "tables": {},
            "files": {},
            "covered": [],
            "emptied": [],
            "attempt": "",
            "moves": {},
        }


def _write_to_staging(output: Output, path: str) -> None:
    partition_columns = (
        [FILE_NAME_COLUMN] if FILE_NAME_COLUMN in output.rows.columns else []
    )
    replace(output, partition_by=partition_columns).write(path)


def _empty_file_bytes(spark: SparkSession, description: Mapping[str, Any]) -> bytes:
    schema = read_with_description(spark, description, []).schema
    if description["format"] == "csv":
        return f"{','.join(schema.names)}\n".encode()
    buffer = pa.BufferOutputStream()
    pq.write_table(to_arrow_schema(schema).empty_table(), buffer)
    return buffer.getvalue().to_pybytes()
