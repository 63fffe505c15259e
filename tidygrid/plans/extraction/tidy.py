"""Jobs that convert sheets to tidy rows.

Each `extract_` job publishes two tables: `<layout>` with the tidy rows, and `<layout>_rejected`
with the rejected readings, including their position and rejection reason.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidygrid.functions.numbers import (
    amount,
    as_measure,
    number_text,
    range_violation,
    ratio,
    total,
    sum_or_zero,
    parse_year,
)
from tidygrid.functions.periods import month_number
from tidygrid.functions.text import folded
from tidygrid.model.inputs import FILE_KEYS, GRAIN_KEYS, POSITION_KEYS
from tidygrid.operators import layouts
from tidygrid.operators.dedupe import deduplicate_latest
from tidygrid.operators.lookups import broadcast_if_small
from tidygrid.operators.readings import extract_readings, extraction_order
from tidygrid.sources.scratch import Scratch
from tidygrid.sources.staged import to_staged_rows
from tidygrid.sources.store import TableStore
from tidygrid.sources.tables import (
    DataSource,
    estimate_cell_partitions,
    repartition_cells,
    open_tables,
    read_cells,
    read_vocabulary,
)

REJECTED_COLUMNS = (
    *POSITION_KEYS,
    "source_id",
    "layout",
    "fecha",
    "header",
    "cell_value",
    "reason",
)

# Output column names for a reading's item, region, level and measure, by subject.
_GENERATION_COLUMN_MAP = {"item": "tecnologia", "medida": "energia_gwh"}
_SALES_COLUMN_MAP = {"item": "tipo_cliente", "medida": "energia_gwh"}
_CAPACITY_COLUMN_MAP = {
    "item": "tecnologia",
    "region": "region",
    "nivel_geografico": "nivel_geografico",
    "medida": "capacidad_mw",
}


def extract_generation(
    spark: SparkSession, data: DataSource, output: str | None = None
) -> DataFrame:
    """Extract annual rows from the year-by-technology generation sheets."""
    return _extract_layout(
        spark, data, output, layouts.GENERATION_LAYOUT, _GENERATION_COLUMN_MAP
    )


def extract_sales(
    spark: SparkSession, data: DataSource, output: str | None = None
) -> DataFrame:
    """Extract rows by grid and client type from the monthly sales ledgers."""
    return _extract_layout(spark, data, output, layouts.SALES_LAYOUT, _SALES_COLUMN_MAP)


def extract_capacity_system(
    spark: SparkSession, data: DataSource, output: str | None = None
) -> DataFrame:
    """Extract year-end rows from the three per-grid capacity sheets."""
    return _extract_layout(
        spark, data, output, layouts.CAPACITY_BY_SYSTEM_LAYOUT, _CAPACITY_COLUMN_MAP
    )


def extract_capacity_region(
    spark: SparkSession, data: DataSource, output: str | None = None
) -> DataFrame:
    """Extract year-end rows from side-by-side panels of yearly region-by-technology blocks."""
    return _extract_layout(
        spark, data, output, layouts.CAPACITY_BY_REGION_LAYOUT, _CAPACITY_COLUMN_MAP
    )


def _extract_layout(
    spark: SparkSession,
    data: DataSource,
    output: str | None,
    layout: layouts.Layout,
    column_map: dict[str, str],
) -> DataFrame:
    tables = open_tables(spark, data)
    readings_df = extract_readings(
        read_cells(tables), read_vocabulary(spark, tables), [layout]
    )
    tidy_cols = (*POSITION_KEYS, "source_id", "fecha", "sistema", *column_map.values())
    is_rejected = F.isnotnull("reason")
    rejection_cols = [
        F.when(is_rejected, F.col(c)).alias(c)
        for c in REJECTED_COLUMNS
        if c not in tidy_cols
    ]
    route = F.when(is_rejected, "rejected").otherwise("accepted").alias("route")
    routed_df = readings_df.withColumnsRenamed(column_map).select(
        *tidy_cols, *rejection_cols, route
    )

    store = TableStore(spark, output)
    written_table = store.write_parts(layout.name, routed_df, "route")
    output_tables = {
        layout.name: written_table.only(["accepted"]).select(tidy_cols),
        f"{layout.name}_rejected": written_table.only(["rejected"]).select(
            REJECTED_COLUMNS
        ),
    }
    return store.publish(output_tables, job=f"extract {layout.name}")[layout.name]


def stage_readings(
    spark: SparkSession, data: DataSource, output: str | None = None
) -> DataFrame:
    """Publish the readings of all four layouts as one `staged_rows` table, in extraction order.

    A rejected reading is staged without its item or its measure, so that validation catches it.
    """
    tables = open_tables(spark, data)
    readings_df = extract_readings(read_cells(tables), read_vocabulary(spark, tables))
    sequenced_df = _with_staged_at(readings_df, tables["sheet_cells"]).withColumn(
        "place", extraction_order()
    )
    store = TableStore(spark, output)
    with Scratch(spark) as scratch:
        written_table = store.write(
            "staged_rows", to_staged_rows(sequenced_df, scratch)
        )
    return store.publish({"staged_rows": written_table}, job="stage readings")[
        "staged_rows"
    ]


def _with_staged_at(readings_df: DataFrame, cells_df: DataFrame) -> DataFrame:
    """Add `staged_at`, the time at which a reading's file landed.

    The readings are already partitioned by file_seq, so joining on that key alone avoids shuffling
    or sorting them.
    """
    arrival_key = F.struct("source_id", "layout")
    arrivals_df = (
        cells_df.dropna(subset=list(FILE_KEYS))
        .groupBy(*FILE_KEYS)
        .agg(F.min("landed_at").alias("landed_at"))
        .repartition(estimate_cell_partitions(cells_df), "file_seq")
        .groupBy("file_seq")
        .agg(
            F.map_from_entries(
                F.collect_list(F.struct(arrival_key, "landed_at"))
            ).alias("arrivals")
        )
    )
    joined_df = readings_df.where("source_id IS NOT NULL").join(
        arrivals_df.hint("shuffle_hash"), "file_seq"
    )
    return joined_df.withColumn(
        "staged_at", F.try_element_at("arrivals", arrival_key)
    ).drop("arrivals")


def cleanse_cells(spark: SparkSession, data: DataSource) -> DataFrame:
    """Parse every distinct cell as a label, measure, year and month, as input for new layouts."""
    label_key = F.when(F.col("kind") == "text", folded("cell_value"))
    status = F.when(F.isnull("amount"), "not_numeric").otherwise(
        range_violation("amount")
    )
    return (
        repartition_cells(
            open_tables(spark, data)["sheet_cells"], "file_seq", "sheet_no", "row_no"
        )
        .select(*POSITION_KEYS, "kind", "cell_value")
        .distinct()
        .withColumns(
            {"label_key": label_key, "number": number_text("kind", "cell_value")}
        )
        .withColumn("amount", amount("number"))
        .select(
            *POSITION_KEYS,
            "label_key",
            F.coalesce(status, F.lit("ok")).alias("measure_status"),
            as_measure("amount").alias("medida"),
            parse_year("number").alias("anio"),
            month_number("label_key").alias("mes"),
        )
    )


def renewable_share_from_sheets(spark: SparkSession, data: DataSource) -> DataFrame:
    """The renewable share of each year's generation, straight from the sheets.

    Later editions replace earlier ones. A source with any rejected reading is left out, as a load
    would leave it out.
    """
    tables = open_tables(spark, data)
    vocabulary_df = read_vocabulary(spark, tables)
    readings_df = extract_readings(
        read_cells(tables), vocabulary_df, [layouts.GENERATION_LAYOUT]
    )
    technologies_df = vocabulary_df.where("topic = 'technology'").selectExpr(
        "term AS item", "renewable"
    )
    source_years_df = (
        deduplicate_latest(readings_df, extraction_order(), [*GRAIN_KEYS, "reason"])
        .join(broadcast_if_small(technologies_df), "item", "left")
        .groupBy("source_id", F.year("fecha").alias("anio"))
        .agg(
            F.count("reason").alias("rejected"),
            total("medida").alias("gwh"),
            sum_or_zero("medida", F.col("renewable")).alias("renewable_gwh"),
        )
    )
    # Each source now has one row per year regardless of input size, so the window stays small.
    return (
        source_years_df.withColumn(
            "rejected", F.expr("sum(rejected) OVER (PARTITION BY source_id)")
        )
        .where("rejected = 0")
        .groupBy("anio")
        .agg(
            F.count("*").alias("sources"),
            total("gwh").alias("gwh"),
            total("renewable_gwh").alias("renewable_gwh"),
        )
        .withColumn("share", ratio("renewable_gwh", "gwh"))
    )
