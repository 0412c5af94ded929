"""Shared fixtures: the Spark session, test data directories and cached job results."""

import os
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from functools import cache

import pytest
from pyspark.sql import SparkSession

from shelfdrift.catalog import JOBS
from shelfdrift.session import get_session
from tests.support.compare import collect_dicts
from tests.support.odd_tables import write_edge_case_tables
from tests.support.tables import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    spark_conf = {
        "spark.default.parallelism": "2",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.ui.explainMode": "simple",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "6g",
        # Without checksum files, Hadoop spawns far fewer subprocesses for local files.
        "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        # Test jobs are too short to benefit from the optimising JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    }
    session = get_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


class DataFolders(dict):
    """Maps dataset names to directories. Only the external samples require ``TEST_DATA_DIR``."""

    def __missing__(self, name: str) -> str:
        scale_factor = {"sample": "sf0.001", "larger": "sf0.01"}[name]
        return f"{os.environ['TEST_DATA_DIR']}/{scale_factor}"


@pytest.fixture(scope="session")
def folders(tmp_path_factory) -> DataFolders:
    """Return the external (``sample``, ``larger``) and generated (``odd``, ``empty``) dataset paths."""
    return DataFolders(
        odd=write_edge_case_tables(tmp_path_factory.mktemp("odd")),
        empty=write_tables(tmp_path_factory.mktemp("empty")),
    )


@pytest.fixture(scope="session")
def result_of(request, spark, folders) -> Iterator[Callable[[str, str], list[dict]]]:
    """Provide a function that returns a job's cached result rows for a named dataset.

    Small jobs spend most of their time waiting, so the ``job`` and ``folder`` combinations used by
    the selected tests are submitted up front and run concurrently.
    """
    pool = ThreadPoolExecutor(max_workers=5)

    @cache
    def submit_job(job: str, folder: str) -> Future:
        return pool.submit(lambda: collect_dicts(JOBS[job](spark, folders[folder])))

    for item in request.session.items:
        params = item.callspec.params if hasattr(item, "callspec") else {}
        if {"job", "folder"} <= params.keys():
            submit_job(params["job"], params["folder"])
    yield lambda job, folder: submit_job(job, folder).result()
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def rows(result_of, job, folder) -> list[dict]:
    """Return the result rows for the test's ``job`` and ``folder`` parameters."""
    return result_of(job, folder)


@pytest.fixture
def data_dir(folders, folder) -> str:
    """Return the dataset path for the test's ``folder`` parameter."""
    return folders[folder]


@pytest.fixture
def odd(folders) -> str:
    """Return the path of the edge-case tables."""
    return folders["odd"]


@pytest.fixture
def out(tmp_path) -> str:
    """An output folder that does not exist yet."""
    return str(tmp_path / "out")
