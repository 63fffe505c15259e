"""Assign ordered, gap-free ids without moving all rows to a single partition."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidygrid.operators.ranges import literal_array
from tidygrid.operators.sizing import estimate_num_partitions
from tidygrid.sources.scratch import Scratch

SLICE_COL = "_slice"
SERIAL_COL = "_serial"

SMALL_INPUT_ROWS = 10_000

# Estimated memory per reading or fact row during a sort.
SORT_ROW_BYTES = 250


def split_into_sorted_slices(
    rows: DataFrame,
    order: Sequence[str],
    scratch: Scratch,
    num_slices: int | None = None,
) -> DataFrame:
    """Range-partition the rows into sorted, evenly sized slices.

    `SLICE_COL` is the partition id, and `SERIAL_COL` is consecutive within each slice. Boundaries
    are sampled and would change on recomputation, so the result is materialized before use.
    """
    return scratch.keep(
        rows.repartitionByRange(*([num_slices] if num_slices else []), *order)
        .sortWithinPartitions(*order)
        .withColumns(
            {
                SLICE_COL: F.spark_partition_id(),
                SERIAL_COL: F.monotonically_increasing_id(),
            }
        )
    )


def assign_row_numbers(
    rows: DataFrame,
    name: str,
    *,
    series: str,
    order: Sequence[str],
    after: Mapping[str, int],
    scratch: Scratch,
    known_rows: int | None = None,
) -> DataFrame:
    """Add the column `name` with consecutive row numbers per series, sorted by `order`.

    `after` maps every value of the `series` column to the number after which its numbering starts.
    `order` must not have ties within a series. Pass `known_rows` if the row count is available:
    small inputs then skip range partitioning, and larger inputs get slices sized to be sorted in
    memory.
    """
    if known_rows is not None and known_rows <= SMALL_INPUT_ROWS:
        start = _lookup_by_series(
            series, {value: F.lit(last_id) for value, last_id in after.items()}
        )
        window = Window.partitionBy(series).orderBy(*order)
        return rows.withColumn(name, start.cast("bigint") + F.row_number().over(window))

    num_slices = known_rows and estimate_num_partitions(
        rows.sparkSession, known_rows, SORT_ROW_BYTES
    )
    sliced_df = split_into_sorted_slices(rows, [series, *order], scratch, num_slices)
    offset = F.get(
        _lookup_by_series(series, _compute_slice_offsets(sliced_df, series, after)),
        F.col(SLICE_COL),
    )
    return sliced_df.select(*rows.columns, (F.col(SERIAL_COL) + offset).alias(name))


def _compute_slice_offsets(
    sliced_df: DataFrame, series: str, after: Mapping[str, int]
) -> dict[str, Column]:
    """Return, for each series, an array of per-slice offsets to add to `SERIAL_COL`.

    The rows are sorted by series, so the driver collects at most (slices + series) counts.
    """
    slice_stats = (
        sliced_df.groupBy(SLICE_COL, series)
        .agg(F.count("*"), F.min(SERIAL_COL))
        .collect()
    )
    num_slices = 1 + max((row[SLICE_COL] for row in slice_stats), default=0)
    offsets = {value: [0] * num_slices for value in after}
    last_ids = dict(after)
    for slice_id, value, row_count, first_serial in sorted(slice_stats):
        offsets[value][slice_id] = last_ids[value] + 1 - first_serial
        last_ids[value] += row_count
    return {
        value: literal_array(series_offsets, "bigint")
        for value, series_offsets in offsets.items()
    }


def _lookup_by_series(series: str, mapping: Mapping[str, Column]) -> Column:
    entries = (
        expr for value, constant in mapping.items() for expr in (F.lit(value), constant)
    )
    return F.create_map(*entries)[F.col(series)]


def assign_global_row_numbers(
    rows: DataFrame,
    name: str,
    order: Sequence[str],
    scratch: Scratch,
    known_rows: int | None = None,
) -> DataFrame:
    """Apply `assign_row_numbers` to all rows as a single series starting at 1."""
    single_series_df = rows.withColumn("_series", F.lit("all"))
    options = {
        "series": "_series",
        "order": order,
        "after": {"all": 0},
        "scratch": scratch,
    }
    return assign_row_numbers(
        single_series_df, name, known_rows=known_rows, **options
    ).drop("_series")
