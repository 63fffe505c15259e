"""Open, validate and repartition the input tables of a query."""

from collections.abc import Mapping, Sequence
from os import PathLike, fspath

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from tidygrid.errors import SchemaMismatchError
from tidygrid.model import DECLARED_SCHEMAS
from tidygrid.model.inputs import VOCABULARY_SCHEMA
from tidygrid.model.vocabulary import build_default_vocabulary
from tidygrid.operators.sizing import estimate_num_partitions
from tidygrid.sources.store import Snapshot, TableStore

Folder = str | PathLike
Tables = Mapping[str, DataFrame]

# Query input: a folder of <table>.parquet, a published location, or DataFrames keyed by name.
DataSource = Folder | Tables

# Estimated memory per cell in a task's sort buffers or hash tables.
_BYTES_PER_CELL = 250


def open_tables(spark: SparkSession, data: DataSource) -> Tables:
    """Return the tables in `data`. For a location, all tables come from the same release."""
    return (
        data if isinstance(data, Mapping) else TableStore(spark, fspath(data)).latest()
    )


def read_validated_table(tables: Tables, name: str) -> DataFrame:
    """Read a table and validate its actual columns and types against the declared schema.

    Reading Parquet with a declared schema would otherwise fill a missing column with nulls.
    """
    df = tables[name]
    actual_schema = df.schema
    if isinstance(tables, Snapshot) and (partitions := tables.stored(name).parts):
        actual_schema = tables.spark.read.parquet(*partitions.values()).schema
    validate_schema(name, actual_schema, DECLARED_SCHEMAS[name])
    return df


def validate_schema(
    name: str, actual_schema: StructType, expected_schema: StructType
) -> None:
    """Raise `SchemaMismatchError` listing any expected columns that are missing or mistyped."""
    actual_types = {field.name: _normalize_type_name(field) for field in actual_schema}
    mismatches = [
        f"{field.name} should be {_normalize_type_name(field)} but is {actual_types.get(field.name, 'absent')}"
        for field in expected_schema
        if actual_types.get(field.name) != _normalize_type_name(field)
    ]
    if mismatches:
        raise SchemaMismatchError(f"In {name}, {'; '.join(mismatches)}.")


def _normalize_type_name(field: StructField) -> str:
    """Return the type name without `_ntz`. All timestamps are UTC, so both types are equivalent."""
    return field.dataType.simpleString().removesuffix("_ntz")


def read_vocabulary(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return the supplied vocabulary, falling back to the built-in default."""
    if "vocabulary" in tables:
        return tables["vocabulary"]
    return create_local_dataframe(spark, build_default_vocabulary(), VOCABULARY_SCHEMA)


def read_cells(tables: Tables) -> DataFrame:
    """Read `sheet_cells` repartitioned by file, for jobs that process each file separately."""
    return repartition_cells(tables["sheet_cells"], "file_seq")


def scan_cells(tables: Tables) -> DataFrame:
    """Read `sheet_cells` for jobs that aggregate each file to a few rows during the scan."""
    return repartition_if_few_splits(tables["sheet_cells"], "file_seq")


def repartition_cells(cells: DataFrame, *keys: str) -> DataFrame:
    """Repartition cells into bounded partitions, so grouping by `keys` needs no further shuffle.

    Grouping during the scan would hold a whole input split, tens of millions of cells, in memory.
    """
    return cells.repartition(estimate_cell_partitions(cells), *keys)


def estimate_cell_partitions(cells: DataFrame) -> int:
    """Return the number of partitions that `repartition_cells` uses."""
    return estimate_num_partitions(cells.sparkSession, cells.count(), _BYTES_PER_CELL)


def create_local_dataframe(
    spark: SparkSession, rows: Sequence[Sequence], schema: StructType
) -> DataFrame:
    """Create a small DataFrame from local rows, using Arrow so the optimiser knows its size."""
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def repartition_if_few_splits(
    df: DataFrame, *keys: str, splits_per_core: float = 0.5
) -> DataFrame:
    """Repartition a scan only if it has too few input splits to keep the cores busy.

    Cells compress so well that one small split can hold millions of them.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() > splits_per_core * num_cores:
        return df
    return df.repartition(num_cores, *keys)
