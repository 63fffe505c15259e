"""Read a folder as a stream and publish the output of each micro-batch."""

from collections.abc import Callable
from os import fspath
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery
from pyspark.sql.types import StructType

from tidygrid.errors import MissingInputError
from tidygrid.model import DECLARED_SCHEMAS
from tidygrid.sources import files
from tidygrid.sources.store import TableStore
from tidygrid.sources.tables import Folder
from tidygrid.sources.workbooks import XLSX_READ_OPTIONS, with_file_metadata
from tidygrid.streaming.sink import BatchSink

# Approximate input size per core for each micro-batch.
BATCH_BYTES_PER_CORE = 128 * 2**20

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


class WorkbookStream(NamedTuple):
    """A stream of workbooks. `watched` is the source folder when reading .xlsx files directly."""

    files: DataFrame
    watched: str | None = None


def read_stream(
    spark: SparkSession, folder: Folder, name: str, schema: StructType | None = None
) -> DataFrame:
    """Stream `<folder>/<name>.parquet`, a file or folder, using its declared schema by default."""
    if not files.exists(spark, f"{fspath(folder)}/{name}.parquet"):
        raise MissingInputError(f"There is no table {name} in {fspath(folder)}.")
    # Braces turn the path into a glob; a plain path would have to be a folder.
    path_glob = f"{fspath(folder)}/{{{name}.parquet}}"
    return _create_stream_reader(spark, schema or DECLARED_SCHEMAS[name]).parquet(
        path_glob
    )


def read_workbook_stream(spark: SparkSession, folder: Folder) -> WorkbookStream:
    """Stream a folder's `workbooks` table or, if it has none, the .xlsx files that land under it.

    These files have a `uri` instead of a `file_seq`. Each is read only once, so it must land by an
    atomic rename, and a new version needs a new file name.
    """
    folder = files.qualify_path(spark, fspath(folder))
    if files.exists(spark, f"{folder}/workbooks.parquet"):
        return WorkbookStream(read_stream(spark, folder, "workbooks"))
    binary_files = _create_stream_reader(spark, _BINARY_FILE_SCHEMA).load(
        folder, "binaryFile", **XLSX_READ_OPTIONS
    )
    return WorkbookStream(
        with_file_metadata(
            binary_files.withColumn("uri", binary_files["path"]), folder
        ),
        folder,
    )


def _create_stream_reader(
    spark: SparkSession, schema: StructType | str
) -> DataStreamReader:
    batch_bytes = BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    # By default, Spark ignores files more than a week older than the newest file it has seen.
    options = {"maxBytesPerTrigger": batch_bytes, "maxFileAge": "36500d"}
    return spark.readStream.schema(schema).options(**options)


def start_foreach_batch(
    stream_df: DataFrame,
    store: TableStore,
    job_name: str,
    process_batch: Callable[[DataFrame, BatchSink], object],
    *,
    mode: str = "append",
    every: str | None = None,
) -> StreamingQuery:
    """Call `process_batch(batch_df, sink)` per micro-batch and publish its writes as one release.

    The query stops after processing all available input, unless `every` sets a trigger interval
    such as '1 minute'. Its checkpoint is stored alongside the tables, so restarting it on the same
    store resumes where it left off.
    """

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        sink = BatchSink(store, f"{job_name}-{batch_id}", first=batch_id == 0)
        process_batch(batch_df, sink)
        store.publish(sink.written, sink.base, job=job_name, batch=batch_id)

    writer = (
        stream_df.writeStream.foreachBatch(publish_batch)
        .outputMode(mode)
        .option("checkpointLocation", f"{store.location}/progress/{job_name}")
        .trigger(**({"processingTime": every} if every else {"availableNow": True}))
    )
    conf = stream_df.sparkSession.conf
    if conf.get(_STATE_STORE_PROVIDER_KEY, None):
        return writer.start()
    # State never expires here, so keep it on disk in RocksDB. The query copies the config on start.
    conf.set(_STATE_STORE_PROVIDER_KEY, _ROCKSDB_PROVIDER)
    try:
        return writer.start()
    finally:
        conf.unset(_STATE_STORE_PROVIDER_KEY)
