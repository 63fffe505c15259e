"""Run standalone dimension upserts and preview the surrogate keys that a load would assign."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tidygrid.model import terms
from tidygrid.model.star import (
    DIM_CLIENT,
    DIM_DATE,
    DIM_REGION,
    DIM_SYSTEM,
    DIM_TECHNOLOGY,
    Dimension,
)
from tidygrid.operators import union_all
from tidygrid.operators.dedupe import deduplicate_latest
from tidygrid.operators.members import (
    assign_member_ids,
    get_distinct_members,
    match_members,
    resolve_keys,
    upsert_dimension,
)
from tidygrid.plans.loading.create import plan_initial_release, open_working_copy
from tidygrid.plans.staging import read_valid_rows
from tidygrid.session import map_concurrently
from tidygrid.sources.scratch import Scratch
from tidygrid.sources.store import StoredTable, TableStore
from tidygrid.sources.tables import DataSource, Tables, open_tables, read_vocabulary


def _write_by_action(
    warehouse: TableStore,
    existing_tables: Tables,
    members: DataFrame,
    vocabulary: DataFrame,
    dimensions: Sequence[Dimension],
) -> dict[str, StoredTable]:
    """Upsert each dimension and write the result partitioned by `action`."""

    def write_dimension(dimension: Dimension) -> tuple[str, StoredTable]:
        upserted = upsert_dimension(
            dimension, existing_tables[dimension.name], members, vocabulary
        )
        return dimension.name, warehouse.write_parts(dimension.name, upserted, "action")

    return dict(map_concurrently(warehouse.spark, write_dimension, dimensions))


def date_upsert(
    spark: SparkSession, data: DataSource, output: str | None = None
) -> DataFrame:
    """Upsert staged dates, refresh their calendar attributes and return the date dimension."""
    return _run_upsert(spark, data, output, [DIM_DATE])[DIM_DATE]


def region_upsert(
    spark: SparkSession, data: DataSource, output: str | None = None
) -> DataFrame:
    """Upsert staged regions, ignoring case and accents when matching, and return the dimension."""
    return _run_upsert(spark, data, output, [DIM_REGION])[DIM_REGION]


def dimension_upsert(
    spark: SparkSession, data: DataSource, output: str | None = None
) -> DataFrame:
    """Upsert staged names into the system, technology and client dimensions; return their union."""
    upserted = _run_upsert(
        spark, data, output, [DIM_SYSTEM, DIM_TECHNOLOGY, DIM_CLIENT]
    )
    return union_all(
        df.selectExpr(
            f"'{dimension.name}' AS table_name",
            f"{dimension.id} AS member_id",
            f"{dimension.label} AS name",
            f"{dimension.attributes[0]} AS category",
            f"{dimension.attributes[1]} AS detail",
            "es_renovable" if dimension is DIM_TECHNOLOGY else "NULL AS es_renovable",
            "action",
        )
        for dimension, df in upserted.items()
    )


def _run_upsert(
    spark: SparkSession,
    data: DataSource,
    output: str | None,
    dimensions: Sequence[Dimension],
) -> dict[Dimension, DataFrame]:
    tables = open_tables(spark, data)
    warehouse = open_working_copy(spark, tables, output)
    base = plan_initial_release(warehouse.latest())
    with Scratch(spark) as scratch:
        members = assign_member_ids(
            read_valid_rows(spark, tables), base, scratch, dimensions
        )
        vocabulary = read_vocabulary(spark, tables)
        written = _write_by_action(warehouse, base, members, vocabulary, dimensions)
    warehouse.publish(written, base, job="upsert dimensions")
    return {dim: written[dim.name].read_labelled(spark, "action") for dim in dimensions}


def member_matches(spark: SparkSession, data: DataSource) -> DataFrame:
    """Match each staged date and name to its existing dimension member and stored spelling."""
    tables = open_tables(spark, data)
    matched = match_members(
        get_distinct_members(read_valid_rows(spark, tables)), tables
    )
    outcome_expr = """CASE WHEN member_id IS NULL THEN 'new'
        WHEN stored_spelling = member THEN 'exact' ELSE 'respelled' END AS outcome"""
    return matched.selectExpr(
        "dimension", "member", "member_id", "stored_spelling", outcome_expr
    )


def planned_member_ids(spark: SparkSession, data: DataSource) -> DataFrame:
    """Preview the existing or new id of each staged date and name without applying the merge."""
    tables = open_tables(spark, data)
    members = assign_member_ids(read_valid_rows(spark, tables), tables, Scratch(spark))
    return members.select("dimension", "member", "member_id", "is_new")


def resolve_surrogate_keys(spark: SparkSession, data: DataSource) -> DataFrame:
    """Return the latest staged rows with their surrogate keys, null where no member matches."""
    tables = open_tables(spark, data)
    valid_rows = read_valid_rows(spark, tables)
    members = Scratch(spark).keep(
        match_members(get_distinct_members(valid_rows), tables)
    )
    resolved_expr = f"""id_date IS NOT NULL AND id_sistema IS NOT NULL AND id_item IS NOT NULL
        AND (id_region IS NOT NULL OR subject <> '{terms.CAPACITY}') AS resolved"""
    return resolve_keys(deduplicate_latest(valid_rows), members).selectExpr(
        "last_seq AS row_seq",
        "subject",
        "source_id",
        "id_date",
        "id_sistema",
        "id_item",
        "id_region",
        "medida",
        resolved_expr,
    )
