"""Helpers for reading corpus tables from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from shelfdrift.sources.tables import table_path

ARROW_BATCH_BYTES = 4 * 1024 * 1024


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the size of Arrow batches sent to Python, unless the session already sets a limit.

    The JVM and the Python worker each hold several copies of a batch, all off the executor's heap.
    """
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(config_key, None) is None:
        spark.conf.set(config_key, ARROW_BATCH_BYTES)


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read ``documents``, ``benchmark``, ``embeddings`` or ``conversations`` with all columns."""
    return spark.read.parquet(table_path(data_dir, table_name))
