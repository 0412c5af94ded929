"""Helpers for inspecting Spark query plans and verifying that files are not read."""

from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import DataFrame


def count_scans(df: DataFrame) -> int:
    """Count the table scans in the optimized plan."""
    return df._jdf.queryExecution().optimizedPlan().collectLeaves().size()


def collect_shuffles(df: DataFrame) -> list[tuple[set[str], int]]:
    """Execute the query and return the column names and row count of each shuffle."""

    def find_shuffles(node) -> Iterator[tuple[set[str], int]]:
        if node.nodeName() == "Exchange":
            row_count = node.metrics().apply("shuffleRecordsWritten").value()
            yield set(node.schema().fieldNames()), row_count
        children = [node.children().apply(i) for i in range(node.children().size())]
        for child in (
            [node.plan()] if node.nodeName().endswith("QueryStage") else children
        ):
            yield from find_shuffles(child)

    df.collect()
    return list(find_shuffles(df._jdf.queryExecution().executedPlan().executedPlan()))


def read_file_contents(
    folder: str | Path, pattern: str = "**/*.parquet"
) -> dict[Path, bytes]:
    """Return the contents of the files matching ``pattern``, keyed by path."""
    return {
        path: path.read_bytes() for path in Path(folder).glob(pattern) if path.is_file()
    }


@contextmanager
def spoilt(files: dict[Path, bytes]) -> Iterator[None]:
    """Temporarily corrupt files to verify that they are not read."""
    assert files
    for path in files:
        path.write_bytes(b"spoilt by the test")
    yield
    for path, content in files.items():
        path.write_bytes(content)
