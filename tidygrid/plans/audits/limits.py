"""Quantiles of stored measures, used as plausibility thresholds for incoming data."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidygrid.model import terms
from tidygrid.model.star import FACTS, Fact
from tidygrid.operators import union_all
from tidygrid.operators.facts import build_reporting_view
from tidygrid.operators.lookups import broadcast_if_small
from tidygrid.sources.scratch import Scratch
from tidygrid.sources.tables import DataSource, Tables, open_tables

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# A quantile's rank error is at most the group size divided by this value.
_QUANTILE_ACCURACY = 2000

_GROUP_KEYS = ["subject", "item", "anio"]


def approx_measure_quantiles(spark: SparkSession, data: DataSource) -> DataFrame:
    """Estimate quantiles of positive measures per item and year. Each is an actual stored value."""
    tables = open_tables(spark, data)
    measures_df = union_all(_select_positive_measures(tables, fact) for fact in FACTS)
    approx_quantiles = F.percentile_approx(
        "size", list(QUANTILES.values()), _QUANTILE_ACCURACY
    )
    estimates_df = Scratch(spark).keep(
        measures_df.groupBy(*_GROUP_KEYS).agg(
            F.count("*").alias("row_count"), approx_quantiles.alias("estimates")
        )
    )
    return _resolve_estimates_to_measures(
        measures_df.join(broadcast_if_small(estimates_df), _GROUP_KEYS)
    )


def _select_positive_measures(tables: Tables, fact: Fact) -> DataFrame:
    df = build_reporting_view(tables, fact).where("medida > 0")
    if fact.regional:
        df = df.where(F.col("nivel_geografico") == terms.REGION_LEVEL)
    return df.selectExpr(
        f"'{fact.subject}' AS subject",
        f"{fact.item.label} AS item",
        "anio",
        "medida",
        "double(medida) AS size",
    )


def _resolve_estimates_to_measures(measures_df: DataFrame) -> DataFrame:
    """Map the double-precision estimates back to exact measures.

    Thousands of large measures can round to the same double, so those that equal an estimate are
    ranked exactly. All other measures are only counted, bucketed by the next higher estimate.
    """
    cumulative_window = Window.partitionBy(*_GROUP_KEYS).orderBy(
        F.asc_nulls_last("estimate"), "candidate"
    )
    quantile_cols = [
        F.expr(f"""coalesce(
                min(candidate) FILTER (WHERE estimate = estimates[{i}] AND reached >= {quantile}),
                max(candidate) FILTER (WHERE estimate = estimates[{i}])) AS {name}""")
        for i, (name, quantile) in enumerate(QUANTILES.items())
    ]
    upper_bounds = [
        f"if(size <= estimates[{i}], estimates[{i}], NULL)"
        for i in range(len(QUANTILES))
    ]
    return (
        measures_df.groupBy(
            *_GROUP_KEYS,
            "row_count",
            "estimates",
            F.expr(f"coalesce({', '.join(upper_bounds)}) AS estimate"),
            F.expr("if(array_contains(estimates, size), medida, NULL) AS candidate"),
        )
        .count()
        .withColumn(
            "reached", F.sum("count").over(cumulative_window) / F.col("row_count")
        )
        .groupBy(*_GROUP_KEYS, "row_count")
        .agg(*quantile_cols)
    )
