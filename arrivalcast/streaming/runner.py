"""Helpers for starting streaming queries and replaying a static table as a stream."""

from collections.abc import Callable
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from arrivalcast.operators.partitioning import get_shuffle_partitions
from arrivalcast.storage.files import FileEntry, FileSystem
from arrivalcast.storage.scratch import create_scratch_folder

# Checkpoint only the changed keys, and disable row count tracking to avoid an extra read per write.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_SETTINGS_LOCK = Lock()
_MIN_ROWS_PER_FILE = 50_000


def start_query(
    spark: SparkSession, writer: DataStreamWriter, folder: str, **trigger
) -> StreamingQuery:
    """Start ``writer`` with its checkpoint in ``folder``, using RocksDB unless a state store is already configured."""
    if trigger:
        writer = writer.trigger(**trigger)
    with _SETTINGS_LOCK:
        missing_conf = {
            key: value
            for key, value in _STATE_DEFAULTS.items()
            if spark.conf.get(key, None) is None
        }
        try:
            for key, value in missing_conf.items():
                spark.conf.set(key, value)
            # The query copies the session config on start, so the config can be restored immediately.
            return writer.option("checkpointLocation", f"{folder}/checkpoint").start()
        finally:
            for key in missing_conf:
                spark.conf.unset(key)


def replay(
    df: DataFrame,
    start_job: Callable[[DataFrame], StreamingQuery],
    num_batches: int = 3,
) -> None:
    """Stream all rows of ``df`` through a job in stored order, restarting the query before the last batch."""
    spark = df.sparkSession
    input_dir = create_scratch_folder(spark, "inbox")
    fs = FileSystem(spark, input_dir)
    batch_dirs = _split_into_batches(df, fs, num_batches)
    stream = (
        spark.readStream.schema(df.schema)
        .option("recursiveFileLookup", True)
        .parquet(input_dir)
    )
    for run_batch_dirs in (batch_dirs[:-1], batch_dirs[-1:]):
        query = start_job(stream)
        try:
            for batch_dir in run_batch_dirs:
                fs.move(batch_dir.path, f"{input_dir}/{batch_dir.name}")
                query.processAllAvailable()
        finally:
            query.stop()


def _split_into_batches(
    df: DataFrame, fs: FileSystem, num_batches: int
) -> list[FileEntry]:
    """Split ``df`` into folders of consecutive rows. Moving a folder puts all its files in one micro-batch."""
    folder = create_scratch_folder(df.sparkSession, "replay")
    rows_per_batch = max(df.count() // num_batches, 1)
    rows_per_file = min(
        rows_per_batch,
        max(
            rows_per_batch // get_shuffle_partitions(df.sparkSession),
            _MIN_ROWS_PER_FILE,
        ),
    )
    df.write.option("maxRecordsPerFile", rows_per_file).parquet(f"{folder}/parts")
    part_files = [
        entry
        for entry in fs.children(f"{folder}/parts")
        if entry.name.endswith(".parquet")
    ]
    for index, part_file in enumerate(part_files):
        fs.move(
            part_file.path,
            f"{folder}/deliveries/{index * num_batches // len(part_files):05}/{part_file.name}",
        )
    return fs.children(f"{folder}/deliveries")
