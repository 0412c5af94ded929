"""Manage intermediate results in the cluster's shared directory and clean up obsolete directories.

Intermediates survive executor loss but are deleted when the enclosing :func:`one_run` exits. A run
only deletes directories that it created. Obsolete directories from earlier runs are marked with an
``_EXPIRED`` file and can be deleted by the storage administrator.
"""

import re
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from dataclasses import dataclass, field
from functools import partial
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from shelfdrift.sources import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"
EXPIRED_MARKER = "_EXPIRED"

Result = TypeVar("Result")


@dataclass
class _Scope:
    """Tracks the directories created by a run and the intermediates of its innermost step."""

    made: set[str] = field(default_factory=set)
    intermediates: list[tuple[SparkSession, str]] = field(default_factory=list)


_SCOPE: ContextVar[_Scope] = ContextVar("scope")


@contextmanager
def one_run(made: set[str] | None = None) -> Iterator[None]:
    """Delete the checkpoints and intermediate tables created in this scope on exit, even on failure.

    Anything returned from the scope must therefore read only persisted outputs. A nested scope is a
    step of the enclosing run. Steps in other threads, such as streaming micro-batches, share their
    created directories by passing the same set as ``made``.
    """
    scope = _Scope(_SCOPE.get(_Scope()).made if made is None else made)
    token = _SCOPE.set(scope)
    try:
        yield
    finally:
        _SCOPE.reset(token)
        for spark, folder in scope.intermediates:
            files.remove(spark, folder)


def register_folder(spark: SparkSession, folder: str) -> str:
    """Register a directory that the current run is about to create. It must not exist yet."""
    if files.exists(spark, folder):
        raise FileExistsError(folder)
    _SCOPE.get(_Scope()).made.add(folder)
    return folder


def delete_or_expire(spark: SparkSession, folder: str) -> None:
    """Delete a directory if the current run created it; otherwise mark it as expired."""
    created_dirs = _SCOPE.get(_Scope()).made
    if folder in created_dirs:
        files.remove(spark, folder)
        created_dirs.remove(folder)
    elif not files.exists(spark, f"{folder}/{EXPIRED_MARKER}"):
        files.write_bytes(spark, f"{folder}/{EXPIRED_MARKER}", b"")


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Only a local session may leave it unset, in which case it gets a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="shelfdrift-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def resolve_output_folder(spark: SparkSession, chosen: str | None, purpose: str) -> str:
    """Return ``chosen`` if provided, otherwise a unique path under the shared directory."""
    return chosen or f"{shared_folder(spark)}/{purpose}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to the shared directory so that multiple plans can reuse it."""
    shared_folder(rows.sparkSession)
    checkpointed_df = rows.checkpoint()
    folder = checkpointed_df._jdf.logicalPlan().rdd().getCheckpointFile().get()
    _SCOPE.get(_Scope()).intermediates.append((rows.sparkSession, folder))
    return checkpointed_df


def checkpoint_all(*dfs: DataFrame) -> list[DataFrame]:
    """Checkpoint independent DataFrames concurrently."""
    spark = dfs[0].sparkSession
    shared_folder(spark)
    return run_concurrently(spark, [partial(checkpoint, df) for df in dfs])


def materialize(rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Truncate lineage by writing to Parquet, which gives the planner accurate size statistics.

    Use this in iterative jobs: a checkpoint inherits size estimates, which multiply with every join.
    """
    return materialize_step(rows.sparkSession, lambda: rows, partition_by)


def materialize_step(
    spark: SparkSession, step: Callable[[], DataFrame], partition_by: Sequence[str] = ()
) -> DataFrame:
    """Run a step, :func:`materialize` its result, then delete the step's own intermediates."""
    path = resolve_output_folder(spark, None, "table")
    _SCOPE.get(_Scope()).intermediates.append((spark, path))
    with one_run():
        rows = step()
        rows.write.partitionBy(*partition_by).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions concurrently so that none waits on another's straggler tasks."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]
