"""Convert the three fact tables to a common schema and join them to their dimensions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidygrid.functions.text import fold_name, folded
from tidygrid.model.star import DIM_DATE, FACTS, Fact, Table
from tidygrid.operators import union_all
from tidygrid.operators.skew import skew_aware_join
from tidygrid.sources.tables import Tables


def to_common_schema(fact: Fact, df: DataFrame, *extra_cols: str) -> DataFrame:
    """Project a fact table onto the common fact schema, followed by `extra_cols`."""
    return df.selectExpr(
        f"'{fact.subject}' AS subject",
        f"{fact.id} AS fact_id",
        "source_id",
        "id_date",
        "id_sistema",
        f"{fact.item.id} AS id_item",
        "id_region" if fact.regional else "CAST(NULL AS BIGINT) AS id_region",
        (
            "nivel_geografico"
            if fact.regional
            else "CAST(NULL AS STRING) AS nivel_geografico"
        ),
        f"{fact.measure} AS medida",
        *extra_cols,
    )


def union_facts(tables: Tables) -> DataFrame:
    """Union the three fact tables in the common schema."""
    return union_all(to_common_schema(fact, tables[fact.name]) for fact in FACTS)


def to_fact_schema(fact: Fact, df: DataFrame) -> DataFrame:
    """Filter to the fact's subject and restore its column names, reversing `to_common_schema`."""
    return df.where(f"subject = '{fact.subject}'").withColumnsRenamed(
        {"fact_id": fact.id, "id_item": fact.item.id, "medida": fact.measure}
    )


def join_dimensions(tables: Tables, fact: Fact) -> DataFrame:
    """Inner join a fact table to its dimensions, keeping dimension values exactly as stored.

    Two dimensions have a `pais` column; these are renamed to `pais_sistema` and `pais_region`.
    """
    joined_df = scan_df = tables[fact.name]
    for dimension in fact.dimensions:
        country_col = f"pais_{dimension.name.removeprefix('dim_')}"
        dimension_df = tables[dimension.name].withColumnRenamed("pais", country_col)
        joined_df = skew_aware_join(
            joined_df, dimension_df, [dimension.id], "inner", scan_df
        )
    return joined_df


def build_reporting_view(tables: Tables, fact: Fact) -> DataFrame:
    """Join a fact table to its dimensions for reporting, with the measure renamed to `medida`.

    Year, quarter and month are derived from `fecha` because the stored values can be stale.
    Normalized names are added as `system_key`, `technology_key`, `client_key` and `region_key`.
    """
    dates_df = tables[DIM_DATE.name].selectExpr(
        "id_date",
        "fecha",
        "year(fecha) AS anio",
        "quarter(fecha) AS trimestre",
        "month(fecha) AS mes",
        "trunc(fecha, 'month') AS month_start",
    )
    reporting_tables = {fact.name: tables[fact.name], DIM_DATE.name: dates_df} | {
        dim.name: tables[dim.name].withColumn(f"{dim.topic}_key", folded(dim.label))
        for dim in fact.dimensions
        if dim is not DIM_DATE
    }
    return join_dimensions(reporting_tables, fact).withColumnRenamed(
        fact.measure, "medida"
    )


def is_on_grid(*grids: str) -> Column:
    """Return whether a reporting view row's system matches one of `grids` by normalized name."""
    return F.col("system_key").isin([fold_name(grid) for grid in grids])


def get_max_ids(tables: Tables, table_specs: Sequence[Table]) -> dict[Table, int]:
    """Return each table's maximum id, after which new ids start; 0 for an empty table."""
    ids_df = union_all(
        tables[table.name].selectExpr(f"'{table.name}' AS name", f"{table.id} AS id")
        for table in table_specs
    )
    max_id_by_name = dict(ids_df.groupBy("name").max("id").collect())
    return {table: max_id_by_name.get(table.name, 0) for table in table_specs}
