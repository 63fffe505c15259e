"""Apply vectorised functions to a DataFrame in chunks of bounded size."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from tidygrid.llm.arrays import numbers_of, sizes_to_offsets, run_boundaries
from tidygrid.session import ARROW_BATCH_BYTES, DEFAULT_SPARK_CONF

Batches = Iterator[pa.RecordBatch]
Columns = Sequence[pa.Array | np.ndarray | list]

# Bytes of text per chunk. Arrays derived from a chunk use up to 100 times as much memory.
CHUNK_BYTES = 2**20

_STRING_TYPES = (pa.string(), pa.large_string(), pa.binary(), pa.large_binary())


def map_batches(
    df: DataFrame,
    func: Callable[[Batches], Iterable[Columns]],
    schema: StructType | str,
) -> DataFrame:
    """Run `mapInArrow` with a function that yields sequences of columns in `schema` order.

    Sets the recommended Arrow batch size if the session has not configured one. With Spark's
    default, every running task holds several 64 MiB copies in off-heap memory.
    """
    conf = df.sparkSession.conf
    if conf.get(ARROW_BATCH_BYTES, None) is None:
        conf.set(ARROW_BATCH_BYTES, DEFAULT_SPARK_CONF[ARROW_BATCH_BYTES])
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    input_names = df.columns
    arrow_schema = to_arrow_schema(schema)

    def to_arrow_array(
        column: pa.Array | np.ndarray | list, dtype: pa.DataType
    ) -> pa.Array:
        return (
            column.cast(dtype)
            if isinstance(column, pa.Array)
            else pa.array(column, dtype)
        )

    def process_partition(batches: Batches) -> Batches:
        for columns in func(
            batch.rename_columns(input_names) for batch in batches if batch.num_rows
        ):
            if len(columns[0]):
                yield pa.record_batch(
                    list(map(to_arrow_array, columns, arrow_schema.types)),
                    schema=arrow_schema,
                )

    # Use positional column names, because Spark would parse `meta.url` as a nested field.
    return df.toDF(*(f"column{i}" for i in range(len(input_names)))).mapInArrow(
        process_partition, schema
    )


def add_computed_columns(
    df: DataFrame,
    compute: Callable[[pa.RecordBatch], Columns],
    added_ddl: str,
    dropped: Sequence[str] = (),
) -> DataFrame:
    """Append the columns that `compute` returns for each chunk and remove the `dropped` ones.

    Other columns pass through; any that conflicts with an added column is renamed `input_<name>`.
    """
    added_schema = StructType.fromDDL(added_ddl)
    passthrough_indices = [
        i for i, name in enumerate(df.columns) if name.lower() not in dropped
    ]
    names = _resolve_name_conflicts(
        [df.columns[i] for i in passthrough_indices], added_schema.names
    )
    passthrough_fields = [
        StructField(name, df.schema[i].dataType)
        for name, i in zip(names, passthrough_indices)
    ]

    def append_columns(batches: Batches) -> Iterator[Columns]:
        for chunk in split_batches_by_size(batches):
            yield [*(chunk.column(i) for i in passthrough_indices), *compute(chunk)]

    return map_batches(
        df, append_columns, StructType([*passthrough_fields, *added_schema])
    )


def rename_conflicting_columns(df: DataFrame, *reserved_names: str) -> DataFrame:
    """Add an `input_` prefix to any column whose name is in `reserved_names`."""
    return df.toDF(*_resolve_name_conflicts(df.columns, reserved_names))


def _resolve_name_conflicts(
    names: Sequence[str], reserved_names: Sequence[str]
) -> list[str]:
    reserved = {name.lower() for name in reserved_names}
    used_names = reserved | {name.lower() for name in names}

    def make_unique(name: str) -> str:
        return make_unique(f"input_{name}") if name.lower() in used_names else name

    return [make_unique(name) if name.lower() in reserved else name for name in names]


def split_batches_by_size(batches: Batches) -> Batches:
    """Split batches by the byte size of their strings and lists. Oversized values stay intact."""
    for batch in batches:
        row_bytes = sum(
            map(_value_bytes, batch.columns), np.zeros(batch.num_rows, np.int64)
        )
        yield from split_by_label(
            batch, sizes_to_offsets(row_bytes)[:-1] // CHUNK_BYTES
        )


def _value_bytes(column: pa.Array) -> np.ndarray | int:
    if pa.types.is_list(column.type):
        return 8 * numbers_of(column.value_lengths().fill_null(0))
    return (
        numbers_of(pc.binary_length(column).fill_null(0))
        if column.type in _STRING_TYPES
        else 0
    )


def split_by_label(batch: pa.RecordBatch, labels: np.ndarray) -> Batches:
    """Split a batch into one slice per run of equal labels."""
    boundaries = np.flatnonzero(run_boundaries(labels)).tolist()
    return (batch[start:end] for start, end in zip(boundaries, boundaries[1:]))


def coalesce_batches(batches: Iterable[pa.RecordBatch], min_bytes: int) -> Batches:
    """Concatenate small batches until they reach `min_bytes`. The last may be smaller."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        if batch.num_rows:
            buffer.append(batch)
            buffered_bytes += batch.nbytes
        if buffered_bytes >= min_bytes:
            yield pa.concat_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def rebatch_by_group(batches: Batches, key: str, target_rows: int) -> Batches:
    """Resize batches sorted by `key` to about `target_rows` rows without splitting a group."""
    remainder = None
    for batch in batches:
        batch = pa.concat_batches([remainder, batch]) if remainder else batch
        boundaries = np.flatnonzero(run_boundaries(numbers_of(batch[key])))
        *complete, remainder = split_by_label(
            batch, np.repeat(boundaries[:-1], np.diff(boundaries)) // target_rows
        )
        yield from complete
    if remainder:
        yield remainder
