"""Skew-aware window functions that stay parallel when one group holds much of the data.

A standard window processes each group in a single task. `apply_over_groups` first detects groups
that are too large for that. These are split into sorted slices, each slice is evaluated
independently, and one summary row per slice propagates results across slice boundaries. All other
groups use a standard window.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tidygrid.functions import ColumnOrName
from tidygrid.operators.numbering import SERIAL_COL, SLICE_COL, split_into_sorted_slices
from tidygrid.operators.skew import detect_skewed_groups, get_shuffle_partitions
from tidygrid.sources.scratch import Scratch

_GROUP_COL = "_group"


@dataclass(frozen=True)
class WindowFunction:
    """A window function that can be evaluated per slice and then merged."""

    inside: Callable[[WindowSpec], Column]
    summary: Column
    across: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


def lag(column: str) -> WindowFunction:
    """Return the previous row's value of a non-null column, or null for a group's first row."""
    return WindowFunction(
        inside=F.lag(column).over,
        summary=F.max_by(column, SERIAL_COL),
        across=lambda last_value, window: F.lag(last_value).over(window),
        combine=F.coalesce,
    )


def lead(column: str) -> WindowFunction:
    """Return the next row's value of a non-null column, or null for a group's last row."""
    return WindowFunction(
        inside=F.lead(column).over,
        summary=F.min_by(column, SERIAL_COL),
        across=lambda first_value, window: F.lead(first_value).over(window),
        combine=F.coalesce,
    )


def row_number() -> WindowFunction:
    """Return the 1-based row number within the group."""
    return WindowFunction(
        inside=lambda rows: F.row_number().over(rows).cast("bigint"),
        summary=F.count("*"),
        across=lambda slice_size, window: F.sum(slice_size).over(window) - slice_size,
        combine=lambda row_num, offset: row_num + offset,
    )


def running_min(column: str) -> WindowFunction:
    """Return the minimum up to and including the current row; null until a value is non-null."""
    return WindowFunction(
        inside=lambda rows: F.min(column).over(
            rows.rowsBetween(Window.unboundedPreceding, 0)
        ),
        summary=F.min(column),
        across=lambda slice_min, window: F.min(slice_min).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        ),
        combine=F.least,
    )


def group_aggregate(
    agg_func: Callable[[ColumnOrName], Column], column: ColumnOrName
) -> WindowFunction:
    """Aggregate a column over the whole group with `F.sum`, `F.min` or `F.max`."""
    return WindowFunction(
        inside=lambda rows: agg_func(column).over(_with_unbounded_frame(rows)),
        summary=agg_func(column),
        across=lambda partial_agg, window: agg_func(partial_agg).over(
            _with_unbounded_frame(window)
        ),
        combine=lambda _, final_agg: final_agg,
    )


def group_size() -> WindowFunction:
    """Return the number of rows in the group."""
    return group_aggregate(F.sum, F.lit(1))


def _with_unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


@dataclass(frozen=True)
class WindowGroups:
    """Evaluates window functions over groups that each fit in a single task."""

    keys: Sequence[str]
    order: Sequence[str]

    def add(self, rows: DataFrame, **functions: WindowFunction) -> DataFrame:
        """Add one column per window function."""
        window = Window.partitionBy(*self.keys).orderBy(*self.order)
        return rows.withColumns(
            {name: func.inside(window) for name, func in functions.items()}
        )


class SlicedWindowGroups(WindowGroups):
    """Evaluates window functions over groups split by `split_into_sorted_slices`."""

    def add(self, rows: DataFrame, **functions: WindowFunction) -> DataFrame:
        # Pack the keys into a struct to make the join null-safe.
        rows = rows.withColumn(_GROUP_COL, F.struct(*self.keys))
        cross_slice_window = Window.partitionBy(_GROUP_COL).orderBy(SLICE_COL)
        cross_slice_cols = [
            func.across(F.col(name), cross_slice_window).alias(name)
            for name, func in functions.items()
        ]
        cross_slice_df = (
            rows.groupBy(_GROUP_COL, SLICE_COL)
            .agg(*(func.summary.alias(name) for name, func in functions.items()))
            .select(
                _GROUP_COL, SLICE_COL, F.struct(*cross_slice_cols).alias("_carried")
            )
        )
        slice_window = Window.partitionBy(_GROUP_COL, SLICE_COL).orderBy(SERIAL_COL)
        combined_cols = {
            name: func.combine(func.inside(slice_window), F.col("_carried")[name])
            for name, func in functions.items()
        }
        return (
            rows.join(cross_slice_df, [_GROUP_COL, SLICE_COL])
            .withColumns(combined_cols)
            .drop(_GROUP_COL, "_carried")
        )


def apply_over_groups(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    transform: Callable[[DataFrame, WindowGroups], DataFrame],
    *,
    distinct: bool = False,
) -> DataFrame:
    """Apply `transform`, which adds window columns to the rows through `WindowGroups.add`.

    `transform` may add columns and filter between its windows, but must not drop columns. With
    `distinct`, rows are deduplicated first. `rows` is read twice, so it should be cheap to compute.
    """
    is_skewed = detect_skewed_groups(rows, keys)
    unskewed_df = rows if is_skewed is None else rows.where(~is_skewed)
    if distinct:
        unskewed_df = unskewed_df.repartition(*keys).distinct()
    result_df = transform(unskewed_df, WindowGroups(keys, order_by))
    if is_skewed is None:
        return result_df

    # Use a fixed number of slices, because Spark would otherwise coalesce them by compressed size.
    num_partitions = get_shuffle_partitions(rows)
    skewed_df = rows.where(is_skewed).distinct() if distinct else rows.where(is_skewed)
    sliced_df = split_into_sorted_slices(
        skewed_df, [*keys, *order_by], Scratch(rows.sparkSession), num_partitions
    )
    skewed_result_df = transform(
        sliced_df.repartitionById(num_partitions, SLICE_COL),
        SlicedWindowGroups(keys, order_by),
    )
    return result_df.unionByName(skewed_result_df.drop(SLICE_COL, SERIAL_COL))


def with_window_columns(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    **functions: WindowFunction,
) -> DataFrame:
    """Add window columns in a single step. Convenience wrapper around `apply_over_groups`."""
    return apply_over_groups(
        rows, keys, order_by, lambda df, groups: groups.add(df, **functions)
    )
