"""Versioned outputs with atomic commits.

Every write goes to a new numbered folder and is committed by writing a manifest last. Nothing is
overwritten, so a job can read one version while it writes the next, and an interruption loses only
the uncommitted version. Each folder supports only one writer at a time.
"""

import json
import math
import re
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial, reduce
from typing import Any

from pyspark.ml.util import MLWritable
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfdrift.operators.rows import empty_dataframe
from shelfdrift.session import set_conf_if_unset
from shelfdrift.sources import files
from shelfdrift.sources.tables import CSV_OPTIONS
from shelfdrift.sources.workspace import (
    register_folder,
    resolve_output_folder,
    delete_or_expire,
    run_concurrently,
)

MANIFEST = "_MANIFEST.json"
# A row's storage position: version number, part file number and row index within that file.
ROW_POSITION_COLUMNS = ["version", "part", "row_index"]

_FORMAT_OPTIONS = {"parquet": {}, "csv": CSV_OPTIONS}
_LISTING_PARALLELISM_SETTING = (
    "spark.sql.sources.parallelPartitionDiscovery.parallelism"
)


@dataclass(frozen=True)
class Output:
    """A DataFrame with its write settings and optional metrics (``totals``) to collect on write."""

    rows: DataFrame
    format: str = "parquet"
    partition_by: Sequence[str] = ()
    options: Mapping[str, str] = field(default_factory=dict)
    totals: Sequence[Column] = ()

    def write(self, path: str) -> dict[str, Any]:
        """Write to a path that must not exist yet and return the totals observed while writing."""
        observation = Observation()
        df = self.rows.observe(observation, *self.totals) if self.totals else self.rows
        writer = df.write.format(self.format).options(**_FORMAT_OPTIONS[self.format])
        writer.options(**self.options).partitionBy(*self.partition_by).save(path)
        return observation.get if self.totals else {}

    def description(self) -> dict[str, Any]:
        """Return the table metadata recorded in the manifest."""
        schema = self.rows.schema.jsonValue()
        return {
            "format": self.format,
            "partition_by": list(self.partition_by),
            "schema": schema,
        }


@dataclass(frozen=True)
class Version:
    """A complete version, consisting of named tables and labels that describe their contents."""

    spark: SparkSession
    path: str
    number: int
    tables: Mapping[str, Mapping[str, Any]]
    labels: Mapping[str, Any]

    def read(self, name: str) -> DataFrame:
        """Read a table with the schema that it was written with."""
        return read_with_description(
            self.spark, self.tables[name], [f"{self.path}/{name}"]
        )


# Pre-commit hook that validates a written version and raises an error if it is invalid.
ConfirmCallback = Callable[[Version], None]


@dataclass(frozen=True)
class VersionedFolder:
    """A folder of versions ``v000001``, ``v000002`` and so on."""

    spark: SparkSession
    root: str

    def versions(self, before: float = math.inf) -> Iterator[Version]:
        """Yield the committed versions numbered below ``before``, newest first."""
        for number in sorted(self._numbers(), reverse=True):
            path = self._path(number)
            if number < before and files.exists(self.spark, f"{path}/{MANIFEST}"):
                manifest = json.loads(files.read_text(self.spark, f"{path}/{MANIFEST}"))
                yield Version(self.spark, path, number, **manifest)

    def latest(self) -> Version | None:
        """Return the latest committed version, or ``None`` if there is none."""
        return next(self.versions(), None)

    def next_number(self) -> int:
        """Return the next version number, skipping those used by uncommitted versions."""
        return max(self._numbers(), default=0) + 1

    def publish(
        self,
        tables: Mapping[str, DataFrame | Output],
        confirm: ConfirmCallback | None = None,
        **labels: Any,
    ) -> Version:
        """Write tables as the next version, adding their observed totals to its labels.

        All tables are committed atomically, unless ``confirm`` rejects the written data by raising.
        """
        number = self.next_number()
        path = register_folder(self.spark, self._path(number))
        outputs = {name: as_output(table) for name, table in tables.items()}
        writes = [
            partial(output.write, f"{path}/{name}") for name, output in outputs.items()
        ]
        for totals in run_concurrently(self.spark, writes):
            labels |= totals
        descriptions = {name: output.description() for name, output in outputs.items()}
        version = Version(self.spark, path, number, descriptions, labels)
        if confirm:
            confirm(version)
        return self._complete(version)

    def publish_model(self, model: MLWritable) -> str:
        """Save a trained model as the next version and return the path to load it from."""
        number = self.next_number()
        version = Version(self.spark, self._path(number), number, tables={}, labels={})
        model.save(f"{version.path}/model")
        return f"{self._complete(version).path}/model"

    def retire_all_but(self, retained_versions: Iterable[Version]) -> None:
        """Delete or expire all other versions, whether committed or not.

        See :func:`~shelfdrift.sources.workspace.delete_or_expire`.
        """
        for number in set(self._numbers()) - {
            version.number for version in retained_versions
        }:
            delete_or_expire(self.spark, self._path(number))

    def _complete(self, version: Version) -> Version:
        manifest = json.dumps({"tables": version.tables, "labels": version.labels})
        files.publish_text(self.spark, f"{version.path}/{MANIFEST}", manifest)
        return version

    def _numbers(self) -> list[int]:
        names = files.list_child_names(self.spark, self.root)
        return [int(name[1:]) for name in names if re.fullmatch("v[0-9]{6,}", name)]

    def _path(self, number: int) -> str:
        return f"{self.root}/v{number:06d}"


def as_output(table: DataFrame | Output) -> Output:
    """Wrap a DataFrame in a default Parquet output, or return an existing output unchanged."""
    return table if isinstance(table, Output) else Output(table)


def read_with_description(
    spark: SparkSession, description: Mapping[str, Any], paths: Sequence[str]
) -> DataFrame:
    """Read any number of paths that share the same table metadata in a single scan."""
    schema = StructType.fromJson(description["schema"])
    file_format = description["format"]
    if not paths:
        return empty_dataframe(spark, schema)
    # Spark would otherwise launch one task per path just for file listing.
    set_conf_if_unset(
        spark, _LISTING_PARALLELISM_SETTING, 4 * spark.sparkContext.defaultParallelism
    )
    reader = spark.read.format(file_format).options(**_FORMAT_OPTIONS[file_format])
    # Spark would otherwise reject partition folders under multiple root paths.
    reader = reader.option("ignoreInvalidPartitionPaths", "true")
    return reader.schema(schema).load(list(paths)).select(*schema.names)


def union_versions(versions: Iterable[Version], name: str) -> DataFrame:
    """Union a table across versions, adding ``ROW_POSITION_COLUMNS`` to each row.

    Versions with the same partition columns are read in a single scan.
    """
    versions_by_partitioning = {}
    for version in versions:
        versions_by_partitioning.setdefault(
            tuple(version.tables[name]["partition_by"]), []
        ).append(version)
    dfs = []
    for partition_columns, group in versions_by_partitioning.items():
        paths = [f"{version.path}/{name}" for version in group]
        df = read_with_description(group[0].spark, group[0].tables[name], paths)
        relative_path = F.substring_index(
            "_metadata.file_path", "/", -3 - len(partition_columns)
        )
        version_number = F.substr(F.substring_index(relative_path, "/", 1), F.lit(2))
        part_number = F.substr(
            F.substring_index("_metadata.file_name", "-", 2), F.lit(len("part-") + 1)
        )
        position = (
            version_number.cast("int"),
            part_number.cast("int"),
            F.col("_metadata.row_index"),
        )
        dfs.append(df.withColumns(dict(zip(ROW_POSITION_COLUMNS, position))))
    return reduce(DataFrame.unionByName, dfs)


def versioned_output(
    spark: SparkSession, output_dir: str | None, name: str
) -> VersionedFolder:
    """Return a job's named output under ``output_dir``, or under a new folder if none is given."""
    return VersionedFolder(
        spark, f"{resolve_output_folder(spark, output_dir, name)}/{name}"
    )
