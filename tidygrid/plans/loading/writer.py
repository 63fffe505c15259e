"""Write the eight star schema tables for a load or merge, and validate the inserted rows."""

from collections.abc import Callable, Sequence
from itertools import accumulate, chain

from pyspark.sql import Column, DataFrame, Observation, Row, Window
from pyspark.sql import functions as F

from tidygrid.model.star import DIMENSIONS, FACTS, TABLES, Dimension, Fact, Table
from tidygrid.operators import constraints, union_all
from tidygrid.operators.members import (
    get_assigned_ids,
    count_missing_members,
    upsert_dimension,
)
from tidygrid.operators.numbering import SORT_ROW_BYTES, assign_row_numbers
from tidygrid.operators.ranges import KeySample, literal_array, range_index, range_start
from tidygrid.operators.sizing import get_rows_per_task, estimate_num_partitions
from tidygrid.plans.loading.parts import FactParts, get_rows_per_part
from tidygrid.session import map_concurrently, run_concurrently
from tidygrid.sources.footers import collect_table_stats
from tidygrid.sources.scratch import Scratch
from tidygrid.sources.store import Snapshot, StoredTable, TableStore

TableChanges = dict[str, StoredTable]

_PART_COL = "from_source"
_PART_NO_COL = "_part_no"


class StarWriter:
    """Writes a new version of the tables in `base` for a single job.

    Row-level constraint violations, including foreign keys, are counted during the write. Only key
    columns are read back. Existing rows are not validated, so bad data left by one source cannot
    block the others.

    Referential integrity is checked in two steps: new facts must reference assigned members, and
    each assigned member must exist in its written dimension. This allows all eight tables to be
    written concurrently.
    """

    def __init__(self, warehouse: TableStore, base: Snapshot) -> None:
        self.base = base
        self._warehouse = warehouse
        self._spark = warehouse.spark
        self._extents = collect_table_stats(base, TABLES)
        self._written: dict[Table, StoredTable] = {}
        self._row_rules: dict[Table, Observation] = {}
        self._starts: dict[Fact, list[int]] = {}
        self._breaches: list[Row] = []

    def numbered(
        self, df: DataFrame, order_by: Sequence[str], scratch: Scratch
    ) -> DataFrame:
        """Add a sequential `fact_id`, continuing from the highest id in each subject's table."""
        max_ids = {fact.subject: self._extents[fact].highest_id for fact in FACTS}
        options = {
            "series": "subject",
            "order": order_by,
            "after": max_ids,
            "scratch": scratch,
        }
        return assign_row_numbers(df, "fact_id", **options)

    def numbered_by_source(
        self, df: DataFrame, order_col: str, scratch: Scratch
    ) -> DataFrame:
        """Add `fact_id` ordered by source and `order_col`, using the planned partitions.

        Partitions are source ranges, so their row counts give each one's id offset, and a single
        shuffle serves both id assignment and the write. Falls back to `numbered` if a partition
        is too large for one task.
        """
        order_by = ["source_id", order_col]
        row_counts = self._part_sizes(df)
        if max(chain(*row_counts.values())) > get_rows_per_task(
            self._spark, SORT_ROW_BYTES
        ):
            return self.numbered(df, order_by, scratch)

        def assign_ids(fact: Fact) -> DataFrame:
            def lookup_by_partition(values: Sequence[int]) -> Column:
                return F.get(literal_array(values, "bigint"), F.col(_PART_NO_COL))

            id_offsets = list(
                accumulate(row_counts[fact], initial=self._extents[fact].highest_id)
            )
            row_number = F.row_number().over(
                Window.partitionBy(_PART_NO_COL).orderBy(*order_by)
            )
            return (
                df.where(F.col("subject") == fact.subject)
                .withColumn(_PART_NO_COL, range_index("source_id", self._starts[fact]))
                .repartition(
                    estimate_num_partitions(
                        self._spark, sum(row_counts[fact]), SORT_ROW_BYTES
                    ),
                    _PART_NO_COL,
                )
                .withColumn("fact_id", lookup_by_partition(id_offsets) + row_number)
                .withColumns(
                    {
                        "subject": F.lit(fact.subject),
                        _PART_COL: lookup_by_partition(self._starts[fact]),
                    }
                )
            )

        return union_all(map(assign_ids, FACTS))

    def write_dimensions(self, members: DataFrame, vocabulary: DataFrame) -> None:
        """Upsert the assigned members into the five dimensions."""

        def write_dimension(dimension: Dimension) -> None:
            df = upsert_dimension(
                dimension, self.base[dimension.name], members, vocabulary
            )
            observed_df = self._watched(dimension, df).select(*dimension.columns)
            self._written[dimension] = self._warehouse.write(
                dimension.name, observed_df
            )

        map_concurrently(self._spark, write_dimension, DIMENSIONS)
        written_dfs = {
            dim.name: self._written[dim].read(self._spark) for dim in DIMENSIONS
        }
        violations_df = self._repeated_keys(DIMENSIONS).union(
            count_missing_members(members, written_dfs)
        )
        self._breaches.extend(violations_df.collect())

    def plan_parts(
        self, partitions: FactParts, *dfs: DataFrame, delivered: int
    ) -> None:
        """Choose `source_id` partition bounds for `dfs`, which must have a `subject` column.

        `delivered` is the approximate incoming row count, used only to size the partitions.
        """
        keys_df = union_all(df.select("source_id", "subject") for df in dfs)
        stored_count = sum(self._extents[fact].rows for fact in FACTS)
        sample = KeySample.of(
            keys_df, get_rows_per_part(self._spark, max(stored_count, delivered))
        )
        for fact in FACTS:
            self._starts[fact] = partitions.new_starts(
                fact, sample.where("subject", fact.subject)
            )

    def clustered(self, fact: Fact, df: DataFrame) -> DataFrame:
        """Cluster rows by output partition. Spark splits a skewed source across tasks."""
        return self._with_part(fact, df).hint("rebalance", _PART_COL).drop(_PART_COL)

    def with_neighbours(
        self, fact: Fact, inserts_df: DataFrame, stored_df: DataFrame
    ) -> DataFrame:
        """Union new facts from `numbered_by_source` with stored facts in the same partitions."""
        retained_df = self._with_part(fact, stored_df).hint("rebalance", _PART_COL)
        return (
            self._with_part(fact, inserts_df)
            .select(*fact.columns, _PART_COL)
            .unionByName(retained_df)
        )

    def write_facts(
        self, members: DataFrame, build_fact_rows: Callable[[Fact], DataFrame]
    ) -> None:
        """Rewrite the affected partitions. Rows must be sorted by source or `clustered`."""
        member_ids = {
            dimension.name: get_assigned_ids(dimension, members)
            for dimension in DIMENSIONS
        }

        def write_fact(fact: Fact) -> None:
            df = build_fact_rows(fact)
            observed_df = self._watched(
                fact, constraints.with_foreign_key_flags(fact, df, member_ids)
            )
            output_df = self._with_part(fact, observed_df.select(*df.columns))
            self._written[fact] = self._warehouse.write_parts(
                fact.name, output_df, _PART_COL
            )
            self._breaches.extend(self._repeated_keys([fact]).collect())

        map_concurrently(self._spark, write_fact, FACTS)

    def finish(self, partitions: FactParts) -> TableChanges:
        """Return the eight complete tables to publish. Call after writing dimensions and facts.

        Raises `ConstraintViolationError`, listing every violated rule, if any new row is invalid.
        """
        violation_counts = (
            observation.get.items() for observation in self._row_rules.values()
        )
        constraints.assert_no_violations(chain(self._breaches, *violation_counts))
        return {dim.name: self._written[dim] for dim in DIMENSIONS} | {
            fact.name: partitions.completed(fact, self._written[fact]) for fact in FACTS
        }

    def _part_sizes(self, df: DataFrame) -> dict[Fact, list[int]]:
        index_exprs = (
            F.when(F.col("subject") == fact.subject, range_index("source_id", bounds))
            for fact, bounds in self._starts.items()
        )
        source_counts_df = df.groupBy("subject", "source_id").count()
        partition_counts_df = source_counts_df.groupBy(
            "subject", F.coalesce(*index_exprs)
        ).sum("count")
        row_counts = {
            (subject, index): count
            for subject, index, count in partition_counts_df.collect()
        }
        return {
            fact: [
                row_counts.get((fact.subject, index), 0) for index in range(len(bounds))
            ]
            for fact, bounds in self._starts.items()
        }

    def _with_part(self, fact: Fact, df: DataFrame) -> DataFrame:
        if _PART_COL in df.columns:
            return df
        return df.withColumn(_PART_COL, range_start("source_id", self._starts[fact]))

    def _repeated_keys(self, tables: Sequence[Table]) -> DataFrame:
        inserted_dfs = {
            t: self._written[t].read(self._spark).where(self._is_new(t)) for t in tables
        }
        return constraints.count_key_violations(
            constraints.find_duplicate_keys(inserted_dfs)
        )

    def _watched(self, table: Table, df: DataFrame) -> DataFrame:
        self._row_rules[table] = Observation()
        violation_aggs = constraints.violation_count_aggs(table, self._is_new(table))
        return df.observe(self._row_rules[table], *violation_aggs)

    def _is_new(self, table: Table) -> Column:
        return F.isnull(table.id) | (F.col(table.id) > self._extents[table].highest_id)
