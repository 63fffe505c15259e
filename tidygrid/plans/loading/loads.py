"""Entry points for a full load from cells, Excel files or staged rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidygrid.functions.numbers import total
from tidygrid.model import terms
from tidygrid.model.star import DIM_DATE, FACTS
from tidygrid.operators import union_all
from tidygrid.operators.alignment import (
    realign,
    select_safe_realignments,
    evaluate_realignments,
)
from tidygrid.operators.facts import union_facts, to_common_schema, join_dimensions
from tidygrid.operators.layouts import LAYOUT_NAMES
from tidygrid.operators.lookups import broadcast_if_small
from tidygrid.plans.loading.create import open_working_copy
from tidygrid.plans.loading.delivery import Delivery, first_reason, summarize_sheets
from tidygrid.plans.loading.replace import REFUSED_SOURCES, replace_facts
from tidygrid.sources.scratch import Scratch
from tidygrid.sources.staged import read_staged
from tidygrid.sources.store import Snapshot, TableStore
from tidygrid.sources.tables import (
    DataSource,
    Tables,
    repartition_cells,
    open_tables,
    read_validated_table,
    read_vocabulary,
    repartition_if_few_splits,
)
from tidygrid.sources.workbooks import read_workbooks, write_cells


def load_sheets(
    spark: SparkSession,
    data: DataSource,
    warehouse: str | None = None,
    *,
    from_workbooks: bool = False,
    realign_sheets: bool = False,
    drop_existing: bool = False,
    dry_run: bool = False,
) -> Snapshot | DataFrame:
    """Extract every source's sheets and load them into the given warehouse location.

    Missing tables are created; `drop_existing` recreates all of them empty. Reads the
    `sheet_cells` table, or the raw Excel files if `from_workbooks` is set. `realign_sheets`
    corrects shifted tables before extraction.

    Returns the published snapshot. With `dry_run`, returns a per-source summary instead, without
    opening the warehouse.
    """
    tables = open_tables(spark, data)
    options = {"from_workbooks": from_workbooks, "realign_sheets": realign_sheets}
    if dry_run:
        return summarize_sheets(
            build_sheet_delivery(spark, tables, Scratch(spark), **options)
        )
    with Scratch(spark) as scratch:
        delivery = build_sheet_delivery(spark, tables, scratch, **options)
        vocabulary = read_vocabulary(spark, tables)
        store = TableStore(spark, warehouse)
        return replace_facts(delivery, vocabulary, store, drop_existing=drop_existing)


def build_sheet_delivery(
    spark: SparkSession,
    tables: Tables,
    scratch: Scratch,
    *,
    from_workbooks: bool = False,
    realign_sheets: bool = False,
) -> Delivery:
    """Build the load input from the cell table or the raw workbooks."""
    builder = (
        _build_delivery_from_workbooks if from_workbooks else _build_delivery_from_cells
    )
    return builder(tables, read_vocabulary(spark, tables), scratch, realign_sheets)


def _build_delivery_from_cells(
    tables: Tables, vocabulary: DataFrame, scratch: Scratch, realign_sheets: bool
) -> Delivery:
    cells = read_validated_table(tables, "sheet_cells")
    return Delivery.of_sheets(
        _realign_if_enabled(cells, vocabulary, scratch, realign_sheets), vocabulary
    )


def _build_delivery_from_workbooks(
    tables: Tables, vocabulary: DataFrame, scratch: Scratch, realign_sheets: bool
) -> Delivery:
    spark = vocabulary.sparkSession
    workbooks = read_workbooks(spark, tables)
    labelled_workbooks = workbooks.where(F.col("layout").isin(LAYOUT_NAMES))
    scanned = write_cells(labelled_workbooks, TableStore(spark, scratch.new_path()))
    cells = _realign_if_enabled(
        scanned.cells.read(spark), vocabulary, scratch, realign_sheets
    )
    files = workbooks.unionByName(
        scanned.unreadable.read(spark), allowMissingColumns=True
    )
    return Delivery.of_sheets(cells, vocabulary).with_files(files)


def _realign_if_enabled(
    cells: DataFrame, vocabulary: DataFrame, scratch: Scratch, realign_sheets: bool
) -> DataFrame:
    if not realign_sheets:
        return repartition_cells(cells, "file_seq")
    cells = repartition_if_few_splits(cells, "file_seq")
    return realign(
        cells,
        scratch.keep(
            select_safe_realignments(evaluate_realignments(cells, vocabulary, scratch))
        ),
    )


def load_staged_rows(
    tables: Tables, warehouse: TableStore, *, drop_existing: bool = False
) -> Snapshot:
    """Validate the `staged_rows` table and replace the facts of every source that passes."""
    vocabulary = read_vocabulary(warehouse.spark, tables)
    delivery = Delivery.of_staged_rows(read_staged(tables, checked=True), vocabulary)
    return replace_facts(delivery, vocabulary, warehouse, drop_existing=drop_existing)


def dry_run(spark: SparkSession, data: DataSource) -> DataFrame:
    """Summarize what each source's sheets would load, without accessing the warehouse."""
    return load_sheets(spark, data, dry_run=True)


def load_refusals(spark: SparkSession, data: DataSource) -> DataFrame:
    """Return every reason a sheet load would refuse a source, including conflicts."""
    scratch = Scratch(spark)
    return (
        build_sheet_delivery(spark, open_tables(spark, data), scratch)
        .kept(scratch)
        .refusals(scratch)
    )


def load_star_fresh(
    spark: SparkSession, data: DataSource, output: str | None = None
) -> DataFrame:
    """Rebuild the star schema from the sheets and return the facts with their dimension labels."""
    snapshot = load_sheets(spark, data, output, drop_existing=True)
    return union_all(
        to_common_schema(
            fact,
            join_dimensions(snapshot, fact),
            "fecha",
            "nombre_sistema AS sistema",
            f"{fact.item.label} AS item",
            "region" if fact.regional else "NULL AS region",
            "zona_geografica" if fact.regional else "NULL AS zona_geografica",
        )
        for fact in FACTS
    )


def reload_star(
    spark: SparkSession, data: DataSource, output: str | None = None
) -> DataFrame:
    """Run the regular sheet load against the existing warehouse and return all resulting facts."""
    tables = open_tables(spark, data)
    warehouse = open_working_copy(spark, tables, output)
    return union_facts(load_sheets(spark, tables, warehouse.location))


def fact_full_refresh(
    spark: SparkSession, data: DataSource, output: str | None = None
) -> DataFrame:
    """Load the staged rows into the existing warehouse and return all resulting facts."""
    tables = open_tables(spark, data)
    return union_facts(
        load_staged_rows(tables, open_working_copy(spark, tables, output))
    )


def load_star_from_workbooks(
    spark: SparkSession, data: DataSource, output: str | None = None
) -> DataFrame:
    """Build the star schema from Excel files and return a load summary per source and subject."""
    tables = open_tables(spark, data)
    workbooks = read_workbooks(spark, tables)
    inputs = {"workbooks": workbooks, "vocabulary": read_vocabulary(spark, tables)}
    snapshot = load_sheets(
        spark, inputs, output, from_workbooks=True, drop_existing=True
    )
    refused = (
        snapshot[REFUSED_SOURCES]
        .groupBy("source_id")
        .agg(first_reason().alias("status"))
    )
    load_stats = (
        union_facts(snapshot)
        .join(broadcast_if_small(snapshot[DIM_DATE.name]), "id_date")
        .groupBy("source_id", "subject")
        .agg(
            F.count("*").alias("fact_rows"),
            total("medida").alias("total"),
            F.min("fecha").alias("first_fecha"),
            F.max("fecha").alias("last_fecha"),
        )
    )
    return (
        workbooks.select("source_id")
        .distinct()
        .join(refused, "source_id", "left")
        .withColumn("subject", F.explode(F.lit(list(terms.SUBJECTS))))
        .join(load_stats, ["source_id", "subject"], "left")
        .fillna({"status": "loaded", "fact_rows": 0})
    )
