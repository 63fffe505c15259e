"""Read table statistics from Parquet footers without scanning rows."""

from collections.abc import Sequence
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidygrid.model.star import Table
from tidygrid.operators import union_all
from tidygrid.sources.store import Snapshot

# Only the DataSource V2 Parquet reader supports aggregate pushdown.
_AGGREGATE_PUSHDOWN_CONF = {
    "spark.sql.parquet.aggregatePushdown": "true",
    "spark.sql.sources.useV1SourceList": "",
}


class TableStats(NamedTuple):
    """A table's row count and maximum ID, the high-water mark for assigning new IDs."""

    rows: int = 0
    highest_id: int = 0


def collect_table_stats(
    snapshot: Snapshot, tables: Sequence[Table]
) -> dict[Table, TableStats]:
    """Collect stats for each table, falling back to an ID scan if footer statistics are missing."""
    stats_rows = []
    if tables_with_data := [
        table for table in tables if snapshot.stored(table.name).parts
    ]:
        try:
            stats_rows = query_table_stats(
                create_pushdown_session(snapshot.spark), snapshot, tables_with_data
            ).collect()
        except (Py4JJavaError, PySparkException):
            stats_rows = query_table_stats(
                snapshot.spark, snapshot, tables_with_data
            ).collect()
    # Footers with no row groups yield null, even for the count.
    stats_by_name = {
        row.name: TableStats(row.rows or 0, row.highest_id or 0) for row in stats_rows
    }
    return {table: stats_by_name.get(table.name, TableStats()) for table in tables}


def query_table_stats(
    spark: SparkSession, snapshot: Snapshot, tables: Sequence[Table]
) -> DataFrame:
    """Return one (rows, highest_id, name) row per table."""
    return union_all(
        snapshot.stored(table.name)
        .read(spark)
        .agg(F.count("*").alias("rows"), F.max(table.id).alias("highest_id"))
        .withColumn("name", F.lit(table.name))
        for table in tables
    )


def create_pushdown_session(spark: SparkSession) -> SparkSession:
    """Copy the session with aggregate pushdown enabled, leaving the caller's config unchanged."""
    session = spark.newSession()
    target_conf = spark.conf.getAll | _AGGREGATE_PUSHDOWN_CONF
    for key, value in target_conf.items() - session.conf.getAll.items():
        if session.conf.isModifiable(key) or not key.startswith("spark."):
            session.conf.set(key, value)
    return session
