"""Deduplicate dimension members by natural key so that each appears once in reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidygrid.model.star import DIMENSIONS, FACTS, Dimension, Fact
from tidygrid.operators import union_all, windows
from tidygrid.operators.constraints import (
    find_foreign_key_violations,
    find_duplicate_rows,
    count_key_violations,
    find_duplicate_keys,
    assert_no_violations,
)
from tidygrid.operators.facts import to_common_schema
from tidygrid.operators.lookups import broadcast_if_small
from tidygrid.operators.skew import skew_aware_join
from tidygrid.plans.loading.create import open_working_copy
from tidygrid.session import map_concurrently, run_concurrently
from tidygrid.sources.scratch import Scratch
from tidygrid.sources.store import Snapshot, StoredTable, TableStore
from tidygrid.sources.tables import DataSource, Tables, open_tables

MERGED_MEMBERS = "merged_members"
SUPERSEDED_FACTS = "superseded_facts"

_SUPERSEDED = "superseded"


def consolidate_members(warehouse: TableStore) -> Snapshot:
    """Keep the member with the lowest id per natural key and remap fact foreign keys to it.

    If remapping makes facts of different members share a grain key, only the fact with the highest
    id is kept. The others are moved to `superseded_facts`, never summed. `merged_members` maps each
    removed id to its replacement. Both audit tables retain the rows from earlier runs.
    """
    spark, base = warehouse.spark, warehouse.latest()
    run_label = f"release-{base.number}"
    with Scratch(spark) as scratch:
        duplicates_df = find_duplicate_rows(
            {dim: base[dim.name] for dim in DIMENSIONS}, scratch
        )
        id_mapping_df = duplicates_df.where("row_id <> first_id").selectExpr(
            "table_name", "row_id AS merged_id", "first_id AS kept_id"
        )
        merge_log = warehouse.write(MERGED_MEMBERS, id_mapping_df, run_label)
    merges_df = merge_log.read(spark)

    def drop_merged_members(dimension: Dimension) -> DataFrame:
        return base[dimension.name].join(
            _get_dimension_merges(dimension, merges_df), dimension.id, "anti"
        )

    def write_by_action(fact: Fact) -> tuple[Fact, StoredTable]:
        return fact, warehouse.write_parts(
            fact.name, _remap_foreign_keys(fact, base, merges_df), "action"
        )

    written, fact_tables = run_concurrently(
        spark,
        lambda: warehouse.write_all(
            {dim.name: drop_merged_members(dim) for dim in DIMENSIONS}
        ),
        lambda: dict(map_concurrently(spark, write_by_action, FACTS)),
    )
    written |= {
        fact.name: table.without(_SUPERSEDED) for fact, table in fact_tables.items()
    }
    _verify_consolidation(
        base, {name: table.read(spark) for name, table in written.items()}
    )

    superseded_df = union_all(
        to_common_schema(fact, table.only([_SUPERSEDED]).read(spark))
        for fact, table in fact_tables.items()
    )
    audit_tables = {
        MERGED_MEMBERS: merge_log,
        SUPERSEDED_FACTS: warehouse.write(SUPERSEDED_FACTS, superseded_df, run_label),
    }
    written |= {
        name: table.over(base.tables.get(name)) for name, table in audit_tables.items()
    }
    return warehouse.publish(written, base, job="consolidate", run=run_label)


def member_consolidation(
    spark: SparkSession, data: DataSource, output: str | None = None
) -> DataFrame:
    """Merge duplicate members and return every fact with its resulting ids and action."""
    release = consolidate_members(
        open_working_copy(spark, open_tables(spark, data), output)
    )
    retained_dfs = (
        to_common_schema(
            fact, release.stored(fact.name).read_labelled(spark, "action"), "action"
        )
        for fact in FACTS
    )
    superseded = release.stored(SUPERSEDED_FACTS).only([release.notes["run"]])
    return union_all(
        [*retained_dfs, superseded.read(spark).withColumn("action", F.lit(_SUPERSEDED))]
    )


def _get_dimension_merges(dimension: Dimension, merges_df: DataFrame) -> DataFrame:
    dim_merges_df = merges_df.where(F.col("table_name") == dimension.name)
    return dim_merges_df.selectExpr(
        f"merged_id AS {dimension.id}", f"kept_id AS kept_{dimension.id}"
    )


def _remap_foreign_keys(fact: Fact, tables: Tables, merges_df: DataFrame) -> DataFrame:
    """Remap a fact table's foreign keys to the retained members and add an `action` column."""
    fk_cols = [dimension.id for dimension in fact.dimensions]
    df = tables[fact.name].withColumn("before", F.array(*fk_cols))
    for dimension in fact.dimensions:
        df = skew_aware_join(
            df, _get_dimension_merges(dimension, merges_df), [dimension.id], "left"
        )
    remapped_df = df.withColumns(
        {name: F.coalesce(f"kept_{name}", name) for name in fk_cols}
    )
    windowed_df = windows.with_window_columns(
        remapped_df.select(*fact.columns, "before"),
        fact.unique_key,
        [fact.id],
        winner=windows.group_aggregate(F.max, fact.id),
        lowest=windows.group_aggregate(F.min, "before"),
        highest=windows.group_aggregate(F.max, "before"),
    )
    action = (
        F.when(F.expr(f"lowest <> highest AND {fact.id} < winner"), _SUPERSEDED)
        .when(F.col("before") != F.array(*fk_cols), "repointed")
        .otherwise("unchanged")
    )
    return windowed_df.select(*fact.columns, action.alias("action"))


def _verify_consolidation(before: Snapshot, after: Tables) -> None:
    """Check that natural keys are unique and that consolidation has not orphaned any facts."""
    original_ids_df = union_all(
        before[dim.name].selectExpr(
            f"'{dim.id}' AS column_name", f"{dim.id} AS missing_id"
        )
        for dim in DIMENSIONS
    )
    orphaned_df = (
        union_all(
            find_foreign_key_violations(fact, after[fact.name], after) for fact in FACTS
        )
        .join(
            broadcast_if_small(original_ids_df), ["column_name", "missing_id"], "semi"
        )
        .selectExpr("table_name || ': ' || column_name || ' keeps its member' AS rule")
    )
    key_violations_df = count_key_violations(
        find_duplicate_keys({dim: after[dim.name] for dim in DIMENSIONS})
    )
    assert_no_violations(
        orphaned_df.groupBy("rule").count().union(key_violations_df).collect()
    )
