"""Energy sales reports. The 'Total' client type is not a subtotal and is always included."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidygrid.functions.numbers import ratio, total
from tidygrid.functions.periods import month_index
from tidygrid.model.star import FACT_SALES
from tidygrid.plans.reports import get_monthly_sales, read_star, share_of_group_total
from tidygrid.sources.tables import DataSource


def sales_trend(spark: SparkSession, data: DataSource) -> DataFrame:
    """Roll up sales and distinct source counts by month, quarter and year, with a grand total."""
    period_cols = ("anio", "trimestre", "mes")
    period_kind_sql = """CASE grouping_id()
        WHEN 0 THEN 'month' WHEN 1 THEN 'quarter' WHEN 3 THEN 'year' ELSE 'all' END"""
    return (
        read_star(spark, data, FACT_SALES)
        .groupBy(*period_cols, "source_id")
        .agg(total("medida").alias("gwh"))
        .rollup(*period_cols)
        .agg(
            F.expr(period_kind_sql).alias("period_kind"),
            total("gwh").alias("gwh"),
            F.count_distinct("source_id").alias("sources"),
        )
        .select("period_kind", *period_cols, "gwh", "sources")
    )


def sales_by_client(spark: SparkSession, data: DataSource) -> DataFrame:
    """Return annual sales and shares by client type."""
    return (
        read_star(spark, data, FACT_SALES)
        .groupBy("anio", "tipo_cliente")
        .agg(
            total("medida").alias("gwh"), F.count_distinct("source_id").alias("sources")
        )
        .withColumn("share", share_of_group_total("gwh", "anio"))
    )


def sales_rolling_year(spark: SparkSession, data: DataSource) -> DataFrame:
    """Return monthly sales per source, with YTD and trailing 12-month totals and YoY growth.

    Window frames cover calendar months rather than rows, so missing months never extend them.
    """
    source_window = Window.partitionBy("source_id").orderBy("month_no")
    ytd_window = Window.partitionBy("source_id", F.year("month_start")).orderBy(
        "month_no"
    )
    trailing_window = source_window.rangeBetween(-11, 0)
    return (
        get_monthly_sales(spark, data)
        .withColumn("month_no", month_index("month_start"))
        .withColumns(
            {
                "trailing_gwh": F.sum("gwh").over(trailing_window),
                "trailing_months": F.count("*").over(trailing_window).cast("int"),
                "year_before": F.first("gwh").over(
                    source_window.rangeBetween(-12, -12)
                ),
            }
        )
        .select(
            "source_id",
            "month_start",
            "gwh",
            F.sum("gwh").over(ytd_window).alias("ytd_gwh"),
            "trailing_gwh",
            "trailing_months",
            ratio(F.col("gwh") - F.col("year_before"), "year_before").alias(
                "year_growth"
            ),
        )
    )


def sales_seasonality(spark: SparkSession, data: DataSource) -> DataFrame:
    """Compute monthly seasonal indices per source from complete years (average month = 1)."""
    year_window = Window.partitionBy("source_id", "anio")
    return (
        get_monthly_sales(spark, data)
        .where("gwh > 0")
        .withColumn("anio", F.year("month_start"))
        .withColumns(
            {
                "months": F.count("*").over(year_window),
                "index": 12 * share_of_group_total("gwh", "source_id", "anio"),
            }
        )
        .where("months = 12")
        .groupBy("source_id", F.month("month_start").alias("mes"))
        .agg(
            F.count("*").cast("int").alias("years"),
            F.avg("index").alias("season_index"),
            F.min("index").alias("min_index"),
            F.max("index").alias("max_index"),
        )
    )
