"""Staging jobs for extracted rows: validation, deduplication and revision history."""

from pyspark.sql import DataFrame, SparkSession

from tidygrid.operators.validation import filter_valid_rows
from tidygrid.sources.staged import read_staged
from tidygrid.sources.tables import DataSource, open_tables, read_vocabulary


def read_valid_rows(spark: SparkSession, data: DataSource) -> DataFrame:
    """Read the staged rows in `data` that pass all validation rules."""
    tables = open_tables(spark, data)
    return filter_valid_rows(read_staged(tables), read_vocabulary(spark, tables))
