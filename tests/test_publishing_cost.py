"""Tests that publishing and reading one file per shop scales to many shops."""

from pathlib import Path
from unittest import mock

from py4j.clientserver import ClientServerConnection

from shelfdrift.sources import files
from shelfdrift.sources.published import FILE_NAME_COLUMN, PublishedFolder
from shelfdrift.sources.versions import Output
from tests.support.compare import collect_tuples

NUM_FILES = 200


def make_multi_file_output(spark) -> dict[str, Output]:
    df = spark.range(NUM_FILES).selectExpr(
        "id", f"concat('shops/', id, '/detail') AS {FILE_NAME_COLUMN}"
    )
    return {"detail": Output(df, "csv")}


def test_publish_makes_few_jvm_calls_per_file(spark, out):
    def send_and_count(connection, command: str) -> str:
        # Exclude Py4J memory commands ("m"), which only release objects on Python garbage collection.
        calls.append(not command.startswith("m"))
        return original_send(connection, command)

    calls = []
    original_send = ClientServerConnection.send_command
    folder = PublishedFolder(spark, f"{out} 100%", "sheets")
    tables = make_multi_file_output(spark)
    with mock.patch.object(ClientServerConnection, "send_command", send_and_count):
        folder.publish(tables)
    assert 0 < sum(calls) < 10 * NUM_FILES
    assert len(list(Path(folder.root).glob("shops/*/*"))) == NUM_FILES
    assert collect_tuples(folder.read("detail")) == collect_tuples(
        spark.range(NUM_FILES)
    )


def test_get_mounted_path_resolves_only_local_paths(spark):
    for path in ("/a b/c%2F", "file:/a b/c%2F", "file:///a b/c%2F"):
        assert files.get_mounted_path(spark, path) == "/a b/c%2F"
    for path in ("hdfs:///a", "s3a://bucket/a", "viewfs://store/a", "file://host/a"):
        assert files.get_mounted_path(spark, path) is None


def test_read_does_not_launch_a_listing_task_per_file(spark, out):
    folder = PublishedFolder(spark.newSession(), out, "sheets").publish(
        make_multi_file_output(spark)
    )
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", out)
    try:
        assert len(folder.read("detail").inputFiles()) == NUM_FILES
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(out))
    assert (
        sum(tracker.getStageInfo(s).numTasks for job in jobs for s in job.stageIds)
        < NUM_FILES / 2
    )
