"""File sources and exactly-once sinks for the streaming jobs."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from shelfdrift.operators.joins import broadcast_if_small
from shelfdrift.sources import files
from shelfdrift.sources.keyed import AppendOnlyFolder, KeyedFolder
from shelfdrift.sources.schemas import SCHEMAS
from shelfdrift.sources.tables import read_table, table_path, estimate_task_count
from shelfdrift.sources.versions import Output, VersionedFolder, union_versions
from shelfdrift.sources.workspace import one_run

# Caps the micro-batch size, which also limits how many rows a hot key can send to one task.
FILES_PER_BATCH = 1000
# An upsert table whose key starts with this column is partitioned by it.
BUCKET_COLUMN = "bucket"
NUM_BUCKETS = 256
_BYTES_PER_STATE_PARTITION = 4 * 1024 * 1024
_BYTES_PER_FILE = 128 * 1024 * 1024

# Takes a micro-batch; returns the rows to append by table name.
AppendFn = Callable[[DataFrame], dict[str, DataFrame]]
# Takes a micro-batch and the target table; returns the affected keys and their new rows by table name.
UpdateFn = Callable[[DataFrame, KeyedFolder], tuple[DataFrame, dict[str, DataFrame]]]


def read_file_stream(
    spark: SparkSession,
    input_dir: str,
    table: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream the Parquet files that land in a directory, using the declared schema of ``table``."""
    reader = spark.readStream.schema(SCHEMAS[table]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # By default, Spark ignores files that are more than a week older than the newest file.
    return reader.option("maxFileAge", "36500d").parquet(input_dir)


def replay_table(
    spark: SparkSession, data_dir: str, table: str, parts_dir: str, batches: int = 3
) -> DataFrame:
    """Replay a stored table as a stream of a few micro-batches to backfill a streaming table.

    The data is staged as evenly sized files in ``parts_dir``, which also tracks the source files.
    Later runs stage only new or modified source files, and the stream resumes with those.
    """
    size = files.get_size_in_bytes(spark, table_path(data_dir, table))
    metadata_columns = [
        f"_metadata.file_{field}" for field in ("path", "size", "modification_time")
    ]
    return replay_rows(
        read_table(spark, data_dir, table),
        metadata_columns,
        size,
        table,
        parts_dir,
        batches,
    )


@one_run()
def replay_rows(
    rows: DataFrame,
    origin: Sequence[str],
    size: int,
    table: str,
    parts_dir: str,
    batches: int = 3,
) -> DataFrame:
    """Stage and stream rows, skipping those whose ``origin`` has already been staged.

    ``size`` is the approximate on-disk size of the rows in bytes.
    """
    spark = rows.sparkSession
    staging_folder = VersionedFolder(spark, parts_dir)
    files_per_batch = max(
        estimate_task_count(spark, size // batches), size // batches // _BYTES_PER_FILE
    )
    unstaged = rows.select(
        "*", F.to_json(F.struct(*origin), {"timeZone": "UTC"}).alias("origin")
    )
    if latest_version := staging_folder.latest():
        origins = broadcast_if_small(
            union_versions(staging_folder.versions(), "origins").select("origin")
        )
        unstaged = unstaged.join(origins, "origin", "left_anti")
    if (row_count := unstaged.count()) or not latest_version:
        write_options = {
            "maxRecordsPerFile": str(math.ceil(row_count / batches / files_per_batch))
        }
        origins = unstaged.select("origin").distinct()
        staging_folder.publish(
            {
                table: Output(unstaged.drop("origin"), options=write_options),
                "origins": origins,
            }
        )
    session = _session_for_input_size(spark, size)
    files_per_batch = min(files_per_batch, FILES_PER_BATCH)
    return read_file_stream(session, f"{parts_dir}/v*/{table}", table, files_per_batch)


def start_file_sink(
    rows: DataFrame, output_dir: str, table_name: str, trigger_interval: str | None
) -> StreamingQuery:
    """Append the rows to a Parquet directory using Spark's file sink.

    The sink's metadata log is compacted automatically, so any Spark job can read the directory
    directly and opens only a few log files regardless of the number of batches.
    """
    writer = rows.writeStream.format("parquet")
    return _configure_writer(writer, output_dir, trigger_interval).start(
        f"{output_dir}/{table_name}"
    )


def has_completed_batch(spark: SparkSession, output_dir: str) -> bool:
    """Return whether the stream writing to ``output_dir`` has committed a micro-batch."""
    return any(
        map(
            str.isdigit, files.list_child_names(spark, f"{output_dir}/progress/commits")
        )
    )


def start_append_sink(
    rows: DataFrame, output_dir: str, append_fn: AppendFn, trigger_interval: str | None
) -> StreamingQuery:
    """Atomically append each micro-batch's outputs to the tables read by :func:`read_appended`."""

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        _append_table(batch_df.sparkSession, output_dir).append(
            append_fn(batch_df), batch=batch_id
        )

    return _start_batch_sink(rows, output_dir, append_batch, trigger_interval)


def read_appended(
    spark: SparkSession, output_dir: str, table_name: str, schema: str
) -> DataFrame:
    """Read the columns in ``schema`` from the batches committed by :func:`start_append_sink`."""
    table = _append_table(spark, output_dir)
    empty_df = spark.createDataFrame([], schema)
    return (
        table.read(table_name).select(*empty_df.columns)
        if table.folder.latest()
        else empty_df
    )


def start_upsert_sink(
    rows: DataFrame,
    output_dir: str,
    key_columns: Sequence[str],
    update_fn: UpdateFn,
    trigger_interval: str | None,
) -> StreamingQuery:
    """Upsert each micro-batch by replacing the stored rows of the affected keys."""

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        table = _upsert_table(batch_df.sparkSession, output_dir, key_columns)
        table.replace(*update_fn(batch_df, table), batch=batch_id)

    return _start_batch_sink(rows, output_dir, upsert_batch, trigger_interval)


def read_upserted(
    spark: SparkSession, output_dir: str, key_columns: Sequence[str], schema: str
) -> DataFrame:
    """Read the table written by :func:`start_upsert_sink`.

    Before the first batch, return an empty DataFrame with the given schema.
    """
    table = _upsert_table(spark, output_dir, key_columns)
    return (
        table.read().drop(BUCKET_COLUMN)
        if table.live_versions()
        else spark.createDataFrame([], schema)
    )


def shop_bucket() -> Column:
    """Return the hash bucket of a row's shop.

    Shops are scraped one at a time, so a micro-batch touches few partitions.
    """
    return F.pmod(F.hash("source"), F.lit(NUM_BUCKETS)).alias(BUCKET_COLUMN)


def bucket_filter(rows: DataFrame) -> Column:
    """Build a partition-pruning predicate for the buckets present in ``rows``."""
    return F.col(BUCKET_COLUMN).isin(
        [row[BUCKET_COLUMN] for row in rows.select(BUCKET_COLUMN).distinct().collect()]
    )


def _append_table(spark: SparkSession, output_dir: str) -> AppendOnlyFolder:
    return AppendOnlyFolder(spark, f"{output_dir}/table")


def _upsert_table(
    spark: SparkSession, output_dir: str, key_columns: Sequence[str]
) -> KeyedFolder:
    return KeyedFolder(
        spark,
        f"{output_dir}/table",
        key_columns,
        [BUCKET_COLUMN] if BUCKET_COLUMN in key_columns else [],
    )


def _start_batch_sink(
    rows: DataFrame,
    output_dir: str,
    write_batch: Callable[[DataFrame, int], None],
    trigger_interval: str | None,
) -> StreamingQuery:
    """Start an idempotent ``foreachBatch`` sink.

    Each table version records its batch ID, so a batch replayed after a restart is written once.
    """

    def write_idempotently(batch_df: DataFrame, batch_id: int) -> None:
        latest_version = _append_table(
            batch_df.sparkSession, output_dir
        ).folder.latest()
        if latest_version and latest_version.labels["batch"] == batch_id:
            # The batch must still be executed so that Spark commits the state store.
            batch_df.write.format("noop").mode("append").save()
        else:
            # Restore the AQE setting: stateful queries disable AQE, and their batches inherit that.
            batch_df.sparkSession.conf.set("spark.sql.adaptive.enabled", aqe_enabled)
            with one_run(created_dirs):
                write_batch(batch_df, batch_id)

    aqe_enabled = rows.sparkSession.conf.get("spark.sql.adaptive.enabled")
    created_dirs = set()
    writer = rows.writeStream.outputMode("update").foreachBatch(write_idempotently)
    return _configure_writer(writer, output_dir, trigger_interval).start()


def _configure_writer(
    writer: DataStreamWriter, output_dir: str, trigger_interval: str | None
) -> DataStreamWriter:
    """Set the checkpoint location and trigger, using ``availableNow`` if no interval is given."""
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return writer.trigger(**trigger).option(
        "checkpointLocation", f"{output_dir}/progress"
    )


def _session_for_input_size(spark: SparkSession, size_in_bytes: int) -> SparkSession:
    """Return the session, or a copy with fewer shuffle partitions if the input is too small for them.

    State store partitions are never coalesced, and even empty ones commit files in every batch.
    """
    partitions_key = "spark.sql.shuffle.partitions"
    num_cores = spark.sparkContext.defaultParallelism
    target_partitions = max(num_cores, size_in_bytes // _BYTES_PER_STATE_PARTITION)
    if int(spark.conf.get(partitions_key)) <= 2 * target_partitions:
        return spark
    session = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if session.conf.isModifiable(key):
            session.conf.set(key, value)
    session.conf.set(partitions_key, target_partitions)
    return session
