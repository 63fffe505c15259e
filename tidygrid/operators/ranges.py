"""Partition an integer key into ranges so that jobs can skip most of a table."""

import json
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidygrid.operators.skew import get_shuffle_partitions

LOWEST, HIGHEST = -(2**63), 2**63 - 1

_SAMPLES_PER_RANGE = 16
_MAX_INTERVALS = 32


@dataclass(frozen=True)
class KeySample:
    """A random sample of a table, used to split it into key ranges of about `size` rows."""

    rows: pa.Table
    size: int

    @classmethod
    def of(cls, df: DataFrame, size: int) -> "KeySample":
        """Sample `df`, whose first column must be the key."""
        return cls(
            df.sample(min(_SAMPLES_PER_RANGE / size, 1.0), seed=0).toArrow(), size
        )

    def where(self, column: str, value: object) -> "KeySample":
        return KeySample(self.rows.filter(pc.field(column) == value), self.size)

    def even_ranges(self, fixed: Iterable[int] = ()) -> list[int]:
        """Return the sorted lower bounds of evenly sized ranges, starting at `LOWEST`.

        Each `fixed` value starts a range, and a key with enough rows to fill a range gets its own.
        """
        keys = np.sort(self.rows[0].to_numpy())
        samples_per_range = min(_SAMPLES_PER_RANGE, self.size)
        starts = {LOWEST, *fixed}
        for segment in np.split(keys, np.searchsorted(keys, sorted(starts))):
            num_ranges = max(round(len(segment) / samples_per_range), 1)
            starts.update(
                segment[np.arange(1, num_ranges) * len(segment) // num_ranges].tolist()
            )
        values, counts = np.unique(keys, return_counts=True)
        for hot_key in values[counts >= samples_per_range].tolist():
            starts |= {hot_key, min(hot_key + 1, HIGHEST)}
        return sorted(starts)


def range_index(key: str, starts: Sequence[int]) -> Column:
    """Binary search the sorted `starts` for the index of the last value at or below the key."""
    steps = literal_array(
        [2**power for power in reversed(range(len(starts).bit_length()))], "int"
    )
    bounds = literal_array(starts, "bigint")

    def advance(index: Column, step: Column) -> Column:
        return F.when(
            F.get(bounds, index + step) <= F.col(key), index + step
        ).otherwise(index)

    return F.aggregate(steps, F.lit(0), advance)


def range_start(key: str, starts: Sequence[int]) -> Column:
    """Return the lower bound of the range containing the key."""
    return F.get(literal_array(starts, "bigint"), range_index(key, starts))


def literal_array(values: Sequence[int | float], element_type: str) -> Column:
    """Build a large array literal, sending it to the JVM as a single JSON string."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")


def find_cluster_starts(df: DataFrame, key: str, num_clusters: int) -> list[int]:
    """Split an integer key's values at the widest gaps and return each cluster's first value.

    This gives the tightest coverage for that number of intervals. Gaps are computed within slices
    of the distinct values, so neither a hot key nor a dense range overloads a single task.
    """
    values_df = df.select(F.col(key).cast("bigint").alias("value")).distinct()
    num_slices = max(2 * num_clusters, get_shuffle_partitions(df))
    probabilities = literal_array([i / num_slices for i in range(num_slices)], "double")
    quantiles = values_df.agg(
        F.percentile_approx("value", probabilities, 100 * num_slices)
    ).first()[0]
    slice_starts = sorted(set(quantiles or ()))
    if len(slice_starts) <= num_clusters:
        return slice_starts

    next_in_slice = F.lead("value").over(Window.partitionBy("slice").orderBy("value"))
    next_slice_start = F.get(literal_array(slice_starts, "bigint"), F.col("slice") + 1)
    widest_gaps_df = (
        values_df.withColumn("slice", range_index("value", slice_starts))
        .withColumn("next", F.coalesce(next_in_slice, next_slice_start))
        .where("next IS NOT NULL")
        # A null (overflowed) gap is the widest. Break ties by hash to spread out the boundaries.
        .orderBy(F.try_subtract("next", "value").desc_nulls_first(), F.xxhash64("next"))
        .limit(num_clusters - 1)
    )
    return sorted([slice_starts[0], *(row["next"] for row in widest_gaps_df.collect())])


def build_range_filter(df: DataFrame, key: str) -> Column:
    """Build a predicate covering a non-null integer key's values in `df`, with few false positives.

    It consists of a bounded number of intervals, one for each cluster of values, so predicate
    pushdown can skip Parquet files and pages before a join finds the exact matches. A few
    late-arriving or outlier keys get their own intervals.
    """
    starts = find_cluster_starts(df, key, _MAX_INTERVALS)
    if not starts:
        return F.lit(False)
    bounds = df.groupBy(range_index(key, starts)).agg(F.min(key), F.max(key)).collect()
    return F.expr(
        " OR ".join(f"{key} >= {low}L AND {key} <= {high}L" for _, low, high in bounds)
    )
