"""Direct file I/O from Spark tasks, in a folder shared by all executors.

Each task attempt writes under a unique file name and returns that name as a row. Only rows from
successful attempts reach the folder's index, so a lost executor leaves at most an orphaned file.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby
from typing import TypeVar
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidygrid.sources import files

Item = TypeVar("Item")

_INDEX_FILE = "index.parquet"


def validate_output_folder(spark: SparkSession, folder: str) -> str:
    """Return the folder's fully qualified path, raising if it already holds a completed output."""
    if files.exists(spark, f"{folder}/{_INDEX_FILE}"):
        raise FileExistsError(f"{folder} already holds an output; choose a new folder.")
    return files.qualify_path(spark, folder)


def write_index(index: DataFrame, folder: str) -> DataFrame:
    """Write and return the index, committing the files listed in its `file` column."""
    index.write.parquet(f"{folder}/{_INDEX_FILE}")
    return read_index(index.sparkSession, folder)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per committed file, including its fully qualified `path`."""
    prefix = files.qualify_path(spark, folder).rstrip("/")
    index = spark.read.parquet(f"{prefix}/{_INDEX_FILE}")
    return index.withColumn("path", F.concat(F.lit(f"{prefix}/"), "file"))


def group_by_file_size(
    items: Iterable[Item], get_size: Callable[[Item], int], target_size: int
) -> Iterator[Iterator[Item]]:
    """Lazily group consecutive items, closing each group once its size reaches `target_size`."""
    file_index = current_size = 0

    def assign_file_index(item: Item) -> int:
        nonlocal file_index, current_size
        if current_size >= target_size:
            file_index, current_size = file_index + 1, 0
        current_size += get_size(item)
        return file_index

    return (group for _, group in groupby(items, assign_file_index))


def create_file(folder: str, suffix: str) -> tuple[str, pa.NativeFile]:
    """Create a unique file for the current task; return its relative name and output stream."""
    name = f"shard-{TaskContext.get().partitionId():06}-{uuid4().hex}{suffix}"
    filesystem, path = _resolve_filesystem(folder)
    filesystem.create_dir(path)
    return name, filesystem.open_output_stream(
        f"{path}/{name}", compression=None, buffer_size=2**20
    )


def open_file(location: str) -> pa.NativeFile:
    """Open a file to read its raw bytes, memory-mapping it if it is on a mounted disk."""
    filesystem, path = _resolve_filesystem(location)
    return filesystem.open_input_file(path)


def _resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark path or URI to an Arrow filesystem and path."""
    scheme, separator, remainder = location.partition(":/")
    if not separator or scheme == "file":
        return fs.LocalFileSystem(use_mmap=True), (
            f"/{remainder.lstrip('/')}" if separator else location
        )
    scheme = "s3" if scheme == "s3a" else scheme
    return fs.FileSystem.from_uri(f"{scheme}:/{quote(remainder, safe='/:@')}")
