"""BI outputs: denormalized views of the three star schemas and the six dashboard datasets."""

from pyspark.sql import DataFrame, SparkSession

from tidygrid.functions.numbers import total
from tidygrid.model import terms
from tidygrid.model.star import FACT_CAPACITY, FACT_GENERATION, FACT_SALES, FACTS, Fact
from tidygrid.operators import union_all
from tidygrid.operators.facts import build_reporting_view, join_dimensions
from tidygrid.sources.store import TableStore
from tidygrid.sources.tables import DataSource, Tables, open_tables

# Fact table -> dataset name -> SQL expressions for (label, detail).
DATA_SETS = {
    FACT_GENERATION: {
        "generation": ("NULL", "NULL"),
        "renewable": ("if(es_renovable, 'renewable', 'other')", "NULL"),
        "technology": ("tecnologia", "NULL"),
    },
    FACT_SALES: {
        "sales_month": ("lpad(mes, 2, '0')", "NULL"),
        "sales_client": ("tipo_cliente", "NULL"),
    },
    FACT_CAPACITY: {"capacity_region": ("region", "tecnologia")},
}

_LABEL_COLUMNS = ("mes", "tecnologia", "es_renovable", "tipo_cliente", "region")
_OPTIONAL_COLUMNS = (
    "es_renovable",
    "region",
    "zona_geografica",
    "pais_region",
    "nivel_geografico",
)


def register_views(tables: Tables) -> dict[Fact, DataFrame]:
    """Register the `star_generation`, `star_sales` and `star_capacity` temp views."""
    views = {fact: join_dimensions(tables, fact) for fact in FACTS}
    for fact, view in views.items():
        view.createOrReplaceTempView(f"star_{fact.subject}")
    return views


def star_join(spark: SparkSession, data: DataSource) -> DataFrame:
    """Return all facts with their stored dimension attributes and register the three temp views."""
    return union_all(
        view.selectExpr(
            f"'{fact.subject}' AS subject",
            f"{fact.id} AS fact_id",
            "source_id",
            "fecha",
            "anio",
            "trimestre",
            "mes",
            "nombre_mes",
            "nombre_sistema",
            "tipo_sistema",
            "pais_sistema",
            f"{fact.item.label} AS item",
            f"{fact.item.attributes[0]} AS item_group",
            f"{fact.item.attributes[1]} AS item_detail",
            *(
                name if name in view.columns else f"NULL AS {name}"
                for name in _OPTIONAL_COLUMNS
            ),
            f"{fact.measure} AS medida",
        )
        for fact, view in register_views(open_tables(spark, data)).items()
    )


def report_refresh(
    spark: SparkSession, data: DataSource, output: str | None = None
) -> DataFrame:
    """Atomically replace all six datasets from a single warehouse snapshot.

    Each fact table is scanned once, regardless of how many datasets it feeds.
    """
    tables = open_tables(spark, data)
    totals_df = (
        union_all(_dataset_subtotals(tables, fact) for fact in FACTS)
        .groupBy("report", "anio", "label", "detail")
        .agg(total("amount").alias("amount"))
    )
    store = TableStore(spark, output)
    partitions = store.write_parts("reports", totals_df, "report")
    dataset_names = [name for datasets in DATA_SETS.values() for name in datasets]
    snapshot = store.publish(
        {name: partitions.only([name]) for name in dataset_names}, job="refresh reports"
    )
    return union_all(
        snapshot[name].selectExpr(f"'{name}' AS report", "*") for name in dataset_names
    )


def _dataset_subtotals(tables: Tables, fact: Fact) -> DataFrame:
    """Aggregate one fact table and unpivot each subtotal into one labeled row per dataset."""
    view_df = build_reporting_view(tables, fact)
    if fact.regional:
        view_df = view_df.where(f"nivel_geografico = '{terms.REGION_LEVEL}'")
    stack_args = ", ".join(
        f"'{name}', string({label}), string({detail})"
        for name, (label, detail) in DATA_SETS[fact].items()
    )
    return (
        view_df.groupBy(
            "anio", *(name for name in _LABEL_COLUMNS if name in view_df.columns)
        )
        .agg(total("medida").alias("amount"))
        .selectExpr(
            f"stack({len(DATA_SETS[fact])}, {stack_args}) AS (report, label, detail)",
            "anio",
            "amount",
        )
    )
