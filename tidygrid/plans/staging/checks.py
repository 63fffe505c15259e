"""Data quality checks for extracted rows before they are loaded."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidygrid.model import terms
from tidygrid.model.inputs import STAGED_ROWS_SCHEMA
from tidygrid.operators.dedupe import colliding_grains, deduplicate_latest
from tidygrid.operators.validation import INVALID_ROWS, invalid_rows, filter_valid_rows
from tidygrid.plans.staging import read_valid_rows
from tidygrid.sources.staged import read_staged
from tidygrid.sources.store import TableStore
from tidygrid.sources.tables import DataSource, open_tables, read_vocabulary

# Staged column -> (subjects that require it, maximum length for string columns).
REQUIRED_COLUMNS = {
    "fecha": (terms.SUBJECTS, None),
    "sistema": (terms.SUBJECTS, terms.MAX_NAME_LENGTH),
    "tecnologia": ((terms.GENERATION, terms.CAPACITY), terms.MAX_NAME_LENGTH),
    "tipo_cliente": ((terms.SALES,), terms.MAX_NAME_LENGTH),
    "region": ((terms.CAPACITY,), terms.MAX_NAME_LENGTH),
    "nivel_geografico": ((terms.CAPACITY,), terms.MAX_LEVEL_LENGTH),
    "medida": (terms.SUBJECTS, None),
}


def validate_staging(
    spark: SparkSession, data: DataSource, output: str | None = None
) -> DataFrame:
    """Validate the staged rows and return one row per rule violation.

    Valid rows are published as `staged_rows`, ready to be loaded, and rejected rows as
    `invalid_rows`.
    """
    tables = open_tables(spark, data)
    staged_df = read_staged(tables, checked=True)
    vocabulary = read_vocabulary(spark, tables)
    output_tables = {
        "staged_rows": filter_valid_rows(staged_df, vocabulary)
        .select(*STAGED_ROWS_SCHEMA.names)
        .distinct(),
        INVALID_ROWS: invalid_rows(staged_df, vocabulary),
    }
    store = TableStore(spark, output)
    snapshot = store.publish(store.write_all(output_tables), job="validate")
    violations_df = snapshot[INVALID_ROWS].select("*", F.inline("broken_rules"))
    return violations_df.select("row_seq", "rule", "source_id", "subject", "problem")


def profile_required_columns(spark: SparkSession, data: DataSource) -> DataFrame:
    """Count null and over-length values per source, subject and required column."""
    length_cols = [
        (F.length(name) if max_length else F.when(F.isnotnull(name), 0)).alias(name)
        for name, (_, max_length) in REQUIRED_COLUMNS.items()
    ]
    profile_structs = [
        F.struct(
            F.col("subject").isin(*subjects).alias("required"),
            F.lit(name).alias("column_name"),
            F.count("*").alias("row_count"),
            F.count_if(F.isnull(name)).alias("null_count"),
            F.count_if(F.col(name) > (max_length or 0)).alias("too_long"),
            (F.max(name) if max_length else F.lit(None).cast("int")).alias(
                "max_length"
            ),
        )
        for name, (subjects, max_length) in REQUIRED_COLUMNS.items()
    ]
    return (
        read_staged(open_tables(spark, data))
        .select("row_seq", "source_id", "subject", *length_cols)
        .distinct()
        .groupBy("source_id", "subject")
        .agg(F.array(*profile_structs).alias("profiles"))
        .select("source_id", "subject", F.inline("profiles"))
        .where("required")
        .drop("required")
    )


def region_collisions(spark: SparkSession, data: DataSource) -> DataFrame:
    """Find deduplicated records whose grain keys collide once region names are normalized."""
    latest_df = deduplicate_latest(read_valid_rows(spark, data))
    return colliding_grains(latest_df).withColumnRenamed("item", "tecnologia")
