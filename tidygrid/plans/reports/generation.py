"""Electricity generation reports by year, technology and source."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidygrid.functions.numbers import as_total, ratio, total, sum_or_zero
from tidygrid.model.star import FACT_GENERATION
from tidygrid.plans.reports import read_star, share_of_group_total
from tidygrid.sources.tables import DataSource


def generation_trend(spark: SparkSession, data: DataSource) -> DataFrame:
    """Return annual generation and year-over-year change, per source and overall (null source).

    The change is relative to the previous calendar year, so it is null if that year has no rows.
    """
    prev_year_window = (
        Window.partitionBy("source_id").orderBy("anio").rangeBetween(-1, -1)
    )
    return (
        read_star(spark, data, FACT_GENERATION)
        .groupingSets([["source_id", "anio"], ["anio"]], "source_id", "anio")
        .agg(total("medida").alias("gwh"))
        .withColumn("before", F.first("gwh").over(prev_year_window))
        .withColumn("delta_gwh", as_total(F.col("gwh") - F.col("before")))
        .select(
            "source_id",
            "anio",
            "gwh",
            "delta_gwh",
            ratio("delta_gwh", "before").alias("growth"),
        )
    )


def renewable_share(spark: SparkSession, data: DataSource) -> DataFrame:
    """Each year's generation, split into renewable and other."""
    return (
        read_star(spark, data, FACT_GENERATION)
        .groupBy("anio", "es_renovable")
        .agg(total("medida").alias("gwh"))
        .withColumn("share", share_of_group_total("gwh", "anio"))
    )


def top_technologies(
    spark: SparkSession, data: DataSource, count: int = 5
) -> DataFrame:
    """Return the top `count` technologies by generation, per year and overall (null year)."""
    rank_window = Window.partitionBy("anio").orderBy(F.desc("gwh"), "tecnologia")
    return (
        read_star(spark, data, FACT_GENERATION)
        .groupBy("anio", "tecnologia")
        .agg(total("medida").alias("gwh"))
        .groupingSets([["anio", "tecnologia"], ["tecnologia"]], "anio", "tecnologia")
        .agg(total("gwh").alias("gwh"))
        .withColumns(
            {
                "rank_no": F.row_number().over(rank_window),
                "share": share_of_group_total("gwh", "anio"),
            }
        )
        .where(F.col("rank_no") <= count)
        .select("anio", "rank_no", "tecnologia", "gwh", "share")
    )


def top_sources(spark: SparkSession, data: DataSource, count: int = 10) -> DataFrame:
    """Return the top `count` producers per technology and year, with their total market shares.

    Market totals are aggregated separately so that the window only computes a rank. Each task
    can then apply the top-N limit locally before the shuffle.
    """
    market_keys = ["anio", "tecnologia"]
    producers_df = (
        read_star(spark, data, FACT_GENERATION)
        .groupBy(*market_keys, "source_id")
        .agg(total("medida").alias("gwh"))
        .where("gwh > 0")
    )
    rank_window = Window.partitionBy(*market_keys).orderBy(F.desc("gwh"), "source_id")
    return (
        producers_df.withColumn("rank_no", F.row_number().over(rank_window))
        .where(F.col("rank_no") <= count)
        .join(
            producers_df.groupBy(*market_keys).agg(total("gwh").alias("market_gwh")),
            market_keys,
        )
        .select(
            *market_keys,
            "rank_no",
            "source_id",
            "gwh",
            ratio("gwh", "market_gwh").alias("share"),
            ratio(F.sum("gwh").over(rank_window), "market_gwh").alias(
                "cumulative_share"
            ),
        )
    )


def generation_cube(spark: SparkSession, data: DataSource) -> DataFrame:
    """Build a cube of generation and producer counts by year, category and resource type.

    `rolled_up` is the grouping ID bitmask (year = 4, category = 2, resource type = 1). It
    distinguishes subtotals from null dimension values.
    """
    cube_cols = ("anio", "categoria_tecnologia", "tipo_recurso")
    return (
        read_star(spark, data, FACT_GENERATION)
        .groupBy(*cube_cols, "source_id")
        .agg(
            total("medida").alias("gwh"),
            F.bool_or(F.col("medida") > 0).alias("produces"),
        )
        .cube(*cube_cols)
        .agg(
            F.grouping_id().cast("int").alias("rolled_up"),
            total("gwh").alias("gwh"),
            F.count_distinct(F.when(F.col("produces"), F.col("source_id"))).alias(
                "producers"
            ),
        )
        .select("rolled_up", *cube_cols, "gwh", "producers")
    )


def renewable_crossover(spark: SparkSession, data: DataSource) -> DataFrame:
    """Return each source's first majority-renewable year and its longest streak of such years."""
    renewable_gwh = sum_or_zero("medida", F.col("es_renovable"))
    # Gaps and islands: year minus row number is constant across consecutive years.
    row_number = F.row_number().over(
        Window.partitionBy("source_id", "green").orderBy("anio")
    )
    streaks_df = (
        read_star(spark, data, FACT_GENERATION)
        .groupBy("source_id", "anio")
        .agg(total("medida").alias("gwh"), renewable_gwh.alias("renewable"))
        .withColumn("green", F.expr("gwh > 0 AND renewable > gwh - renewable"))
        .withColumn("run", F.col("anio") - row_number)
        .groupBy("source_id", "green", "run")
        .agg(F.count("*").alias("length"), F.min("anio").alias("start"))
    )
    return streaks_df.groupBy("source_id").agg(
        F.expr("int(sum(length)) AS years"),
        F.expr("int(sum(if(green, length, 0))) AS green_years"),
        F.expr("min(start) FILTER (WHERE green) AS first_green_year"),
        F.expr("int(max(if(green, length, 0))) AS longest_run"),
        F.expr(
            "min_by(start, struct(-length, start)) FILTER (WHERE green) AS run_start"
        ),
    )
