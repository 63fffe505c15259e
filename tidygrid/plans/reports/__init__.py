"""Reports on generation, sales and capacity.

All reports read the reporting view: facts with valid foreign keys, dated by the date dimension's
`fecha`. They reflect the warehouse as stored, including duplicate grain keys and negative measures.
The audits detect those rows, and the repair job removes them.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidygrid.functions.numbers import ratio, total
from tidygrid.model.star import FACT_SALES, Fact
from tidygrid.operators.facts import build_reporting_view
from tidygrid.sources.tables import DataSource, open_tables


def read_star(spark: SparkSession, data: DataSource, fact: Fact) -> DataFrame:
    """Read the reporting view of one fact table in `data`."""
    return build_reporting_view(open_tables(spark, data), fact)


def get_monthly_sales(spark: SparkSession, data: DataSource) -> DataFrame:
    """Return total sales (`gwh`) per source and `month_start`.

    The result is safe to window by source: each has one row per month, regardless of fact count.
    """
    return (
        read_star(spark, data, FACT_SALES)
        .groupBy("source_id", "month_start")
        .agg(total("medida").alias("gwh"))
    )


def share_of_group_total(value_col: str, *keys: str) -> Column:
    """Return each row's share of the total for its `keys`. Intended for pre-aggregated rows."""
    return ratio(value_col, F.sum(value_col).over(Window.partitionBy(*keys)))
