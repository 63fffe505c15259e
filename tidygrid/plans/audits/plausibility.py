"""Plausibility checks for values that satisfy all constraints but are probably wrong."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidygrid.functions.numbers import as_total, ratio, total
from tidygrid.functions.periods import month_index
from tidygrid.functions.text import fold_name
from tidygrid.model import terms
from tidygrid.model.star import FACT_CAPACITY, FACT_SALES
from tidygrid.operators import windows
from tidygrid.operators.facts import is_on_grid
from tidygrid.plans.reports import read_star
from tidygrid.sources.tables import DataSource

# An outlier differs from its year's median by more than this factor, in a year with enough rows.
OUTLIER_FACTOR = 4
OUTLIER_MIN_ROWS = 6

_SERIES_KEYS = ("source_id", "id_sistema", "id_tipo_cliente")


def capacity_reconciliation(spark: SparkSession, data: DataSource) -> DataFrame:
    """Find national capacity totals that differ from their breakdown by legacy grid or region."""
    level = F.col("nivel_geografico")
    is_system_level = level == terms.SYSTEM_LEVEL
    gap_cols = {
        f"{breakdown}_gap": as_total(F.col(f"{breakdown}_mw") - F.col("national_mw"))
        for breakdown in ("grids", "regions")
    }
    return (
        read_star(spark, data, FACT_CAPACITY)
        .groupBy("source_id", "anio", "tecnologia")
        .agg(
            total("medida", is_system_level & is_on_grid(terms.NATIONAL_GRID)).alias(
                "national_mw"
            ),
            total("medida", is_system_level & is_on_grid(*terms.LEGACY_GRIDS)).alias(
                "grids_mw"
            ),
            total("medida", level == terms.REGION_LEVEL).alias("regions_mw"),
        )
        .withColumns(gap_cols)
        .where("grids_gap <> 0 OR regions_gap <> 0")
    )


def sales_overlaps(spark: SparkSession, data: DataSource) -> DataFrame:
    """Find months reported for both legacy and national grids, or as both a total and details."""
    is_total = F.col("client_key") == fold_name(terms.TOTAL_CLIENT)
    return (
        read_star(spark, data, FACT_SALES)
        .groupBy("source_id", "month_start", "id_sistema")
        .agg(
            F.bool_or(is_on_grid(terms.NATIONAL_GRID)).alias("national"),
            F.bool_or(is_on_grid(*terms.LEGACY_GRIDS)).alias("old"),
            (F.bool_or(is_total) & F.bool_or(~is_total)).alias("doubled"),
            total("medida").alias("gwh"),
        )
        .groupBy("source_id", "month_start")
        .agg(
            (F.bool_or("national") & F.bool_or("old")).alias("systems_overlap"),
            F.bool_or("doubled").alias("total_overlap"),
            total("gwh").alias("gwh"),
        )
        .where("systems_overlap OR total_overlap")
    )


def sales_gaps(spark: SparkSession, data: DataSource) -> DataFrame:
    """Find ranges of missing months within each sales time series."""
    series_window = Window.partitionBy(*_SERIES_KEYS).orderBy("month_start")
    return (
        read_star(spark, data, FACT_SALES)
        .select(*_SERIES_KEYS, "month_start")
        .distinct()
        .withColumn("resumed", F.lead("month_start").over(series_window))
        .select(
            *_SERIES_KEYS,
            F.add_months("month_start", 1).alias("gap_start"),
            F.add_months("resumed", -1).alias("gap_end"),
            (month_index("resumed") - month_index("month_start") - 1).alias("months"),
        )
        .where("months > 0")
    )


def sales_outliers(spark: SparkSession, data: DataSource) -> DataFrame:
    """Find sales far from the exact median of their series and year (decimal or sign errors)."""
    group_keys = (*_SERIES_KEYS, "anio")
    sales_df = read_star(spark, data, FACT_SALES).select(
        *group_keys, "id_venta", "fecha", "medida"
    )
    median = F.col("twice_median").cast("double") / 2
    return (
        windows.apply_over_groups(
            sales_df, group_keys, ["medida", "id_venta"], _with_twice_median
        )
        .where(f"size >= {OUTLIER_MIN_ROWS} AND twice_median > 0")
        .where(
            f"2 * medida > {OUTLIER_FACTOR} * twice_median"
            f" OR {2 * OUTLIER_FACTOR} * medida < twice_median"
        )
        .select(
            "id_venta",
            "source_id",
            "fecha",
            F.col("medida").alias("gwh"),
            median.alias("median_gwh"),
            ratio("medida", median).alias("ratio"),
        )
    )


def _with_twice_median(rows: DataFrame, years: windows.WindowGroups) -> DataFrame:
    """Add the sum of the lower and upper middle values, left undivided to keep it exact."""
    ranked_df = years.add(rows, place=windows.row_number(), size=windows.group_size())
    median_contribution = F.expr(
        "if(place = (size + 1) div 2, medida, 0) + if(place = size div 2 + 1, medida, 0)"
    )
    return years.add(
        ranked_df, twice_median=windows.group_aggregate(F.sum, median_contribution)
    )
