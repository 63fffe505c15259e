"""Reports on the distribution of installed capacity and its change over time.

Capacity is a semi-additive year-end snapshot, and its table includes the same plants up to three
times: for the national grid, by legacy grid and by region. Every report therefore filters to one
geographic level and never sums across years or grids.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidygrid.functions.numbers import ratio, total, sum_or_zero
from tidygrid.model import terms
from tidygrid.model.star import FACT_CAPACITY
from tidygrid.plans.reports import read_star, share_of_group_total
from tidygrid.sources.tables import DataSource

# Normalized names of the technologies that get their own column in the pivot table.
MATRIX_TECHNOLOGIES = (
    "hidraulica",
    "carbon",
    "diesel",
    "gas natural",
    "eolica",
    "solar",
    "termosolar",
    "geotermica",
    "otros termicos",
)


def _read_capacity_at_level(
    spark: SparkSession, data: DataSource, level: str
) -> DataFrame:
    return read_star(spark, data, FACT_CAPACITY).where(
        F.col("nivel_geografico") == level
    )


def capacity_by_region(spark: SparkSession, data: DataSource) -> DataFrame:
    """Return installed capacity by year, zone, region and technology."""
    region_keys = ("anio", "zona_geografica", "region")
    return (
        _read_capacity_at_level(spark, data, terms.REGION_LEVEL)
        .groupBy(*region_keys, "tecnologia")
        .agg(total("medida").alias("mw"))
        .withColumn("region_share", share_of_group_total("mw", *region_keys))
    )


def capacity_by_system(spark: SparkSession, data: DataSource) -> DataFrame:
    """Return installed capacity by year, grid and technology."""
    return (
        _read_capacity_at_level(spark, data, terms.SYSTEM_LEVEL)
        .groupBy("anio", "nombre_sistema", "tecnologia")
        .agg(total("medida").alias("mw"))
        .withColumn(
            "system_share", share_of_group_total("mw", "anio", "nombre_sistema")
        )
    )


def capacity_region_matrix(spark: SparkSession, data: DataSource) -> DataFrame:
    """Pivot capacity by technology per source, year and region. Null means unreported, not zero."""
    technology_key = F.col("technology_key")
    technology_aggs = [
        total("medida", technology_key == name).alias(name.replace(" ", "_"))
        for name in MATRIX_TECHNOLOGIES
    ]
    return (
        _read_capacity_at_level(spark, data, terms.REGION_LEVEL)
        .groupBy("source_id", "anio", "region")
        .agg(
            *technology_aggs,
            total("medida", ~technology_key.isin(*MATRIX_TECHNOLOGIES)).alias(
                "other_mw"
            ),
            total("medida").alias("total_mw"),
        )
    )


def capacity_concentration(spark: SparkSession, data: DataSource) -> DataFrame:
    """Return the top region and the Herfindahl index across regions, per year and technology."""
    squared_mw = F.pow("regional", 2)
    return (
        _read_capacity_at_level(spark, data, terms.REGION_LEVEL)
        .groupBy("anio", "tecnologia", "region")
        .agg(total("medida").alias("regional"))
        .where("regional > 0")
        .groupBy("anio", "tecnologia")
        .agg(
            F.count("*").alias("regions"),
            total("regional").alias("mw"),
            F.expr("min_by(region, struct(-regional, region)) AS top_region"),
            ratio(F.max("regional"), F.sum("regional")).alias("top_share"),
            ratio(F.sum(squared_mw), F.pow(F.sum("regional"), 2)).alias(
                "concentration"
            ),
        )
    )


def capacity_additions(spark: SparkSession, data: DataSource) -> DataFrame:
    """Return capacity added and retired per year, region and technology.

    A year-over-year change requires the source to report both years, as missing data is not zero.
    """
    series_keys = ("source_id", "region", "tecnologia")
    prior_year_window = (
        Window.partitionBy(*series_keys).orderBy("anio").rangeBetween(-1, -1)
    )
    change = F.col("change")
    return (
        _read_capacity_at_level(spark, data, terms.REGION_LEVEL)
        .groupBy(*series_keys, "anio")
        .agg(total("medida").alias("stock"))
        .withColumn("change", F.col("stock") - F.first("stock").over(prior_year_window))
        .where(change.isNotNull())
        .groupBy("anio", "region", "tecnologia")
        .agg(
            F.count("*").alias("sources"),
            sum_or_zero(change, change > 0).alias("added_mw"),
            sum_or_zero(-change, change < 0).alias("retired_mw"),
            total(change).alias("net_mw"),
        )
    )
