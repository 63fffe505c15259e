"""Forecast monthly sales for each source.

The model combines trend and seasonality on a log scale. All parameters are medians, making them
robust to outliers such as a misplaced decimal point or a double-counted month. Each source has at
most one row per month, so partitioning windows by source is safe.
"""

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidygrid.functions.periods import month_start
from tidygrid.model.terms import MIN_YEAR
from tidygrid.plans.reports import get_monthly_sales
from tidygrid.sources.scratch import Scratch
from tidygrid.sources.store import TableStore
from tidygrid.sources.tables import DataSource

SALES_MODEL = "sales_model"

MIN_HISTORY_MONTHS = 24

# Half-life, in months, of an observation's weight when estimating the current sales level.
LEVEL_HALF_LIFE = 12

# Upper bound that keeps forecasts finite, however steep the trend.
_MAX_LOG_SALES = math.log(1e32)


def sales_forecast(
    spark: SparkSession, data: DataSource, output: str | None = None
) -> DataFrame:
    """Forecast the latest stored year from earlier years, with actuals and a prior-year baseline.

    The fitted parameters are published as `sales_model` and read back to produce the forecast.
    """
    sales = Scratch(spark).keep(get_monthly_sales(spark, data))
    year = F.year("month_start")
    test_year = sales.agg(F.max(year)).first()[0] or MIN_YEAR

    store = TableStore(spark, output)
    fitted = store.write(
        SALES_MODEL, fit_sales_model(sales.where(year < test_year), test_year)
    )
    model = store.publish({SALES_MODEL: fitted}, job="fit sales model")[SALES_MODEL]

    join_keys = ["source_id", "month_start"]
    actual = sales.where(year == test_year).withColumnRenamed("gwh", "actual_gwh")
    naive = sales.where(year == test_year - 1).selectExpr(
        "source_id", "add_months(month_start, 12) AS month_start", "gwh AS naive_gwh"
    )
    return (
        predict_sales(model, test_year)
        .join(actual, join_keys, "left")
        .join(naive, join_keys, "left")
        .select(*join_keys, "actual_gwh", "naive_gwh", "forecast_gwh")
    )


def fit_sales_model(sales: DataFrame, base_year: int) -> DataFrame:
    """Fit one row of parameters per source with enough (source_id, month_start, gwh) history.

    `levels` maps each month to its expected log sales in `base_year`, `usual_level` is the
    fallback for months with no sales history, and `trend` is the yearly change in log sales.
    """
    source_window = Window.partitionBy("source_id")
    month_window = Window.partitionBy("source_id", "mes")
    prior_year_window = month_window.orderBy("years").rangeBetween(-1, -1)
    yearly_change = F.col("log_gwh") - F.first("log_gwh").over(prior_year_window)
    trend = F.coalesce(F.median("change").over(source_window), F.lit(0.0))
    age_months = F.months_between(
        F.max("month_start").over(source_window), "month_start"
    )
    weight = F.greatest(
        F.ceil(2**40 * F.pow(0.5, age_months / LEVEL_HALF_LIFE)), F.lit(1)
    )
    return (
        sales.withColumns(
            {"history": F.count("*").over(source_window), "weight": weight}
        )
        .where(F.col("history") >= MIN_HISTORY_MONTHS)
        .selectExpr(
            "source_id",
            "history",
            "weight",
            "month(month_start) AS mes",
            f"year(month_start) - {base_year} AS years",
            "ln(gwh) AS log_gwh",
        )
        .withColumn("change", yearly_change)
        .withColumn("trend", trend)
        .withColumn("detrended", F.expr("log_gwh - trend * years"))
        .withColumn("season", F.median("detrended").over(month_window))
        .groupBy("source_id", "history", "trend")
        .agg(
            F.expr("coalesce(percentile(detrended - season, 0.5, weight), 0) AS drift"),
            F.expr(
                "map_from_entries(sort_array(collect_set(struct(mes, season)))) AS seasons"
            ),
            F.median("season").alias("usual_season"),
        )
        .selectExpr(
            "source_id",
            "history",
            f"{base_year} AS base_year",
            "trend",
            "transform_values(seasons, (mes, season) -> season + drift) AS levels",
            "usual_season + drift AS usual_level",
        )
    )


def predict_sales(model: DataFrame, year: int) -> DataFrame:
    """Return `forecast_gwh` per modelled source and month of `year`; 0 if it has no past sales."""
    log_forecast = F.expr(
        f"coalesce(levels[mes], usual_level) + trend * ({year} - base_year)"
    )
    forecast = F.when(F.isnull("usual_level"), 0.0).otherwise(
        F.exp(F.least(log_forecast, F.lit(_MAX_LOG_SALES)))
    )
    return model.withColumn("mes", F.expr("explode(sequence(1, 12))")).select(
        "source_id",
        month_start(F.lit(year), "mes").alias("month_start"),
        forecast.alias("forecast_gwh"),
    )
