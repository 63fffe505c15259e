"""Deduplicate streams and convert corrections to deltas using Spark's keyed state.

A batch looks up only its own keys, regardless of key distribution or how long the stream has run.
Spark does no partial aggregation before these stateful operators, so each task first runs a
map-side combine. This reduces a hot key to a few rows before the shuffle.
"""

import sys
from collections.abc import Callable, Iterator, Sequence
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

# Pickle these functions by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A task buffers about this many rows or bytes, whichever limit is reached first, before combining
# and emitting them. Sorting and grouping need several times the buffer's size in memory.
COMBINED_ROWS = 2**19
MAX_COMBINE_BYTES = 4 * 2**20


def deduplicate_stream(rows: DataFrame, key: str) -> DataFrame:
    """Emit each row only in the first batch it appears in. Rows sharing a `key` are duplicates."""
    return combine_within_partitions(rows, _drop_duplicates).dropDuplicates([key])


def to_signed_changelog(
    rows: DataFrame, group_keys: Sequence[str], keys: Sequence[str]
) -> DataFrame:
    """Emit each batch's changes to the latest version of every record, as rows with a `sign`.

    A record is identified by `group_keys` and `keys`. Its latest version is the row with the
    highest `last_seq`, with `first_seq` set to the minimum across all its rows. A superseded
    version is retracted with -1 and its replacement is emitted with 1, so signed sums always equal
    sums over the latest versions. Duplicates produce no output.

    A group's records are stored and read together, so their number must be bounded. No column may
    contain nulls.
    """
    arrow_schema = to_arrow_schema(rows.schema.toNullable())
    deduplicate = partial(last_versions, keys=[*group_keys, *keys])

    def update_state(
        _: tuple, pdf_iter: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        state_batches = (
            [pa.ipc.read_record_batch(state.get[0], arrow_schema)]
            if state.exists
            else []
        )
        before = after = pa.Table.from_batches(state_batches, arrow_schema)
        for pdf in pdf_iter:
            incoming = pa.Table.from_pandas(
                pdf, arrow_schema, preserve_index=False, nthreads=1
            )
            after = deduplicate(pa.concat_tables([after, incoming]))
        changes = _signed_diff(before, after)
        if changes.num_rows:
            state.update(
                (after.combine_chunks().to_batches()[0].serialize().to_pybytes(),)
            )
            yield changes.to_pandas(use_threads=False)

    output_schema = rows.schema.toNullable().add("sign", "long")
    grouped = combine_within_partitions(rows, deduplicate).groupBy(*group_keys)
    return grouped.applyInPandasWithState(
        update_state,
        output_schema,
        "versions binary",
        "append",
        GroupStateTimeout.NoTimeout,
    )


def combine_within_partitions(
    rows: DataFrame, reduce_fn: Callable[[pa.Table], pa.Table]
) -> DataFrame:
    """Apply `reduce_fn` to bounded chunks of each partition as a map-side combine."""

    def combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, num_rows, num_bytes = [], 0, 0
        for batch in batches:
            buffer.append(batch)
            num_rows += batch.num_rows
            num_bytes += batch.nbytes
            if num_rows >= COMBINED_ROWS or num_bytes >= MAX_COMBINE_BYTES:
                yield from reduce_fn(pa.Table.from_batches(buffer)).to_batches()
                buffer, num_rows, num_bytes = [], 0, 0
        if num_rows:
            yield from reduce_fn(pa.Table.from_batches(buffer)).to_batches()

    return rows.mapInArrow(combine, rows.schema.toNullable())


def last_versions(rows: pa.Table, keys: Sequence[str]) -> pa.Table:
    """Return the row with the highest `last_seq` per key, with that key's minimum `first_seq`."""
    sorted_rows = rows.sort_by("last_seq")
    indexed_rows = sorted_rows.append_column(
        "_place", pa.array(np.arange(rows.num_rows))
    )
    aggregations = [("_place", "max"), ("first_seq", "min")]
    bounds = indexed_rows.group_by(keys, use_threads=False).aggregate(aggregations)
    first_seq_index = rows.schema.get_field_index("first_seq")
    return sorted_rows.take(bounds["_place_max"]).set_column(
        first_seq_index, "first_seq", bounds["first_seq_min"]
    )


def _drop_duplicates(rows: pa.Table) -> pa.Table:
    return rows.group_by(rows.column_names, use_threads=False).aggregate([])


def _signed_diff(before: pa.Table, after: pa.Table) -> pa.Table:
    """Return the symmetric difference, with `sign` -1 for removed rows and 1 for added rows."""
    columns = before.column_names
    signs = pa.array(np.repeat([-1, 1], [before.num_rows, after.num_rows]))
    signed_rows = pa.concat_tables([before, after]).append_column("sign", signs)
    net_counts = signed_rows.group_by(columns, use_threads=False).aggregate(
        [("sign", "sum")]
    )
    changes = net_counts.filter(pc.not_equal(net_counts["sign_sum"], 0))
    return changes.select([*columns, "sign_sum"]).rename_columns([*columns, "sign"])
