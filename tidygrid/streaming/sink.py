"""Accumulate, append and upsert into published tables from a streaming micro-batch.

A batch writes only its own rows, as a new part of each table. Once `LOOSE_PARTS` parts accumulate
at one compaction level, they are compacted into one part at the next, so a row is rewritten only a
few times over the life of a stream. Parts can be sorted so that later batches can use
`build_range_filter` to skip files and pages outside their key ranges.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidygrid.operators.ranges import build_range_filter
from tidygrid.sources.store import StoredTable, TableStore
from tidygrid.sources.tables import Tables

LOOSE_PARTS = 16

Reducer = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read upsert table. A key may appear in several parts until they are compacted.

    `settle` deduplicates to one row per key, regardless of row order or repeated rows.
    """

    name: str
    settle: Reducer

    def read(self, tables: Tables) -> DataFrame:
        """Return the current row for each key."""
        return self.settle(tables[self.name])


class BatchSink:
    """Collects the tables that one batch writes on top of the current release, `base`.

    `first` marks the stream's first batch, which has no prior state.
    """

    def __init__(self, store: TableStore, label: str, *, first: bool = False) -> None:
        self.base = store.latest()
        self.written: dict[str, StoredTable] = {}
        self._store = store
        self._label = label
        self._first = first

    def earlier(self, name: str, template_df: DataFrame) -> DataFrame:
        """Read a table, excluding any previous attempt of this batch. A new table is empty."""
        return (
            self._stored(name, template_df).without(self._label).read(self._store.spark)
        )

    def nearby(self, name: str, rows: DataFrame, key: str) -> Column:
        """Return a range filter on `key` for data skipping. A new table has nothing to skip."""
        return build_range_filter(rows, key) if name in self.base else F.lit(True)

    def unseen(self, name: str, rows: DataFrame, key: str) -> DataFrame:
        """Return the rows whose integer `key` no earlier batch has written to the table."""
        existing_df = self.earlier(name, rows).where(self.nearby(name, rows, key))
        return rows.join(existing_df, key, "anti")

    def current(self, name: str) -> DataFrame:
        """Read a table that this batch has written to, as it will be published."""
        return self.written[name].read(self._store.spark)

    def added(self, name: str) -> DataFrame:
        """Return the rows that this batch has appended to a table."""
        return self.written[name].only([self._label]).read(self._store.spark)

    def accumulate(
        self, name: str, deltas_df: DataFrame, aggregate_fn: Reducer
    ) -> None:
        """Apply a stateful stream's deltas to a report, unless a previous attempt already did."""
        stored = (
            StoredTable(deltas_df.schema) if self._first else self.base.stored(name)
        )
        if self._label in stored.parts:
            # Spark commits a batch's state only when its rows are consumed.
            deltas_df.write.format("noop").mode("append").save()
        else:
            report_df = aggregate_fn(
                deltas_df.unionByName(stored.read(self._store.spark))
            )
            self.written[name] = self._store.write(name, report_df, self._label)

    def append(
        self,
        name: str,
        rows: DataFrame,
        merge_fn: Reducer = lambda rows: rows,
        sorted_by: Sequence[str] = (),
    ) -> None:
        """Append the rows as this batch's part, replacing any part from a previous attempt."""

        def merge_and_sort(df: DataFrame) -> DataFrame:
            return merge_fn(df).orderBy(*sorted_by)

        stored = self._stored(name, rows).without(self._label)
        compacted = self._merged(
            name, stored, merge_and_sort if sorted_by else merge_fn
        )
        part_df = rows.sortWithinPartitions(*sorted_by) if sorted_by else rows
        self.written[name] = self._store.write(name, part_df, self._label).over(
            compacted
        )

    def upsert(self, table: UpsertTable, updates_df: DataFrame) -> None:
        """Append updates without reading the table; `UpsertTable.read` picks the latest per key."""
        self.append(table.name, table.settle(updates_df), table.settle)

    def _merged(self, name: str, table: StoredTable, merge_fn: Reducer) -> StoredTable:
        """Compact parts level by level. A part's label has one '+' per compaction level."""
        for level in count():
            candidates = table.only(
                label for label in table.parts if label.count("+") == level
            )
            if len(candidates.parts) < LOOSE_PARTS:
                return table
            rows = merge_fn(candidates.read(self._store.spark))
            compacted = self._store.write(name, rows, self._label + "+" * (level + 1))
            table = compacted.over(table.without(*candidates.parts))

    def _stored(self, name: str, template_df: DataFrame) -> StoredTable:
        return self.base.tables.get(name, StoredTable(template_df.schema))
