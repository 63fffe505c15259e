"""Reports that combine two fact tables.

Both sides are unioned and summed in a single aggregation. Joining them would cause fan-out,
repeating each row once for every matching row on the other side.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidygrid.functions.numbers import as_total, ratio, total
from tidygrid.model import terms
from tidygrid.model.star import FACT_CAPACITY, FACT_GENERATION, FACT_SALES
from tidygrid.operators.facts import is_on_grid, build_reporting_view
from tidygrid.sources.tables import DataSource, open_tables

MWH_PER_GWH = 1000


def capacity_factor(spark: SparkSession, data: DataSource) -> DataFrame:
    """Return the ratio of actual to maximum possible generation per source, year and technology."""
    tables = open_tables(spark, data)
    group_keys = ("source_id", "anio", "tecnologia")
    is_national_grid = is_on_grid(terms.NATIONAL_GRID)
    generation_df = build_reporting_view(tables, FACT_GENERATION).where(
        is_national_grid
    )
    capacity_df = build_reporting_view(tables, FACT_CAPACITY).where(
        is_national_grid & (F.col("nivel_geografico") == terms.SYSTEM_LEVEL)
    )
    hours_in_year = 24 * F.expr("dayofyear(make_date(anio, 12, 31))")
    return (
        generation_df.selectExpr(*group_keys, "medida AS gwh")
        .unionByName(
            capacity_df.selectExpr(*group_keys, "medida AS mw"),
            allowMissingColumns=True,
        )
        .groupBy(*group_keys)
        .agg(total("gwh").alias("gwh"), total("mw").alias("mw"))
        .withColumn(
            "capacity_factor",
            F.when(F.col("mw") > 0, ratio("gwh", "mw") * MWH_PER_GWH / hours_in_year),
        )
    )


def energy_balance(spark: SparkSession, data: DataSource) -> DataFrame:
    """Compare each source's annual generation with the sum of its monthly sales."""
    tables = open_tables(spark, data)
    group_keys = ("source_id", "anio")
    generation_df = build_reporting_view(tables, FACT_GENERATION).selectExpr(
        *group_keys, "medida AS generated"
    )
    sales_df = build_reporting_view(tables, FACT_SALES).selectExpr(
        *group_keys, "medida AS sold", "mes"
    )
    return (
        generation_df.unionByName(sales_df, allowMissingColumns=True)
        .groupBy(*group_keys)
        .agg(
            total("generated").alias("generated_gwh"),
            total("sold").alias("sold_gwh"),
            # Count distinct months with a bitmask to avoid a second shuffle.
            F.expr("coalesce(bit_count(bit_or(shiftleft(1, mes))), 0) AS sales_months"),
        )
        .withColumn("surplus_gwh", as_total(F.col("generated_gwh") - F.col("sold_gwh")))
        .withColumn("sold_share", ratio("sold_gwh", "generated_gwh"))
    )
