"""Range-partition fact tables by source so that a load rewrites only the affected partitions.

Each partition is labelled with the lower bound of its `source_id` range. A job reads the partitions
containing its sources and splits its output into evenly sized partitions again. Regardless of table
size, each source causes at most one partition of other sources' rows to be rewritten, and a large
source causes none.
"""

import math
from bisect import bisect_right
from collections.abc import Mapping
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession

from tidygrid.model.star import FACTS, Fact
from tidygrid.operators.ranges import LOWEST, KeySample, range_start
from tidygrid.sources.store import Snapshot, StoredTable

# Spark config key for the target number of rows per partition.
PART_ROWS_CONF = "spark.tidygrid.factPartRows"


def get_rows_per_part(spark: SparkSession, fact_count: int) -> int:
    """Return the target number of rows per partition.

    By default, partition size and count both grow with the square root of the total fact count:
    a million facts give 125 partitions of 8,000 rows, and a trillion give 125,000 of 8 million.
    """
    return max(int(spark.conf.get(PART_ROWS_CONF, str(8 * math.isqrt(fact_count)))), 1)


@dataclass(frozen=True)
class FactParts:
    """A release's fact tables and the lower bounds of the partitions unaffected by a job."""

    base: Snapshot
    spared: Mapping[Fact, frozenset[int]]

    @classmethod
    def for_sources(cls, base: Snapshot, sources_df: DataFrame) -> "FactParts":
        """Determine which partitions are affected by changes to the sources in `sources_df`."""
        bounds_by_fact = {fact: _starts(base.stored(fact.name)) for fact in FACTS}
        all_bounds, affected_bounds = sorted(set().union(*bounds_by_fact.values())), []
        if all_bounds:
            ranges_df = sources_df.select(
                range_start("source_id", all_bounds)
            ).distinct()
            affected_bounds = [start for (start,) in ranges_df.collect()]

        def get_unaffected_bounds(bounds: list[int]) -> frozenset[int]:
            return frozenset(bounds) - {
                bounds[bisect_right(bounds, start) - 1]
                for start in affected_bounds
                if bounds
            }

        return cls(
            base,
            {
                fact: get_unaffected_bounds(bounds)
                for fact, bounds in bounds_by_fact.items()
            },
        )

    def spared_labels(self, fact: Fact) -> list[str]:
        return [str(start) for start in sorted(self.spared[fact])]

    def touched(self, fact: Fact) -> DataFrame:
        """Read the partitions that must be rewritten, without listing any other directory."""
        return (
            self.base.stored(fact.name)
            .without(*self.spared_labels(fact))
            .read(self.base.spark)
        )

    def new_starts(self, fact: Fact, sample: KeySample) -> list[int]:
        """Return lower bounds for evenly sized partitions that do not overlap unaffected ones."""
        unaffected = self.spared[fact]
        stored_bounds = _starts(self.base.stored(fact.name))
        fixed_bounds = [
            curr
            for prev, curr in pairwise(stored_bounds)
            if (prev in unaffected) != (curr in unaffected)
        ]
        return sample.even_ranges(fixed_bounds)

    def completed(self, fact: Fact, written: StoredTable) -> StoredTable:
        """Combine the rewritten partitions with the unaffected ones, which keep their paths."""
        unaffected = self.base.stored(fact.name).only(self.spared_labels(fact))
        return written.select(fact.columns).over(unaffected)


def _starts(table: StoredTable) -> list[int]:
    """Return the sorted lower bounds of a table's range partitions.

    A table with any other layout, such as a restored one, has none and is rewritten in full.
    """
    if table.parts and all(label.removeprefix("-").isdigit() for label in table.parts):
        return sorted({LOWEST, *map(int, table.parts)})
    return []
