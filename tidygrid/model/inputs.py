"""Schemas and key columns of the input tables."""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Types for a measure in GWh or MW and for a sum of measures. Always decimal, never float.
MEASURE_TYPE = DecimalType(20, 6)
TOTAL = DecimalType(38, 6)

FILE_KEYS = ("file_seq", "source_id", "layout")
POSITION_KEYS = ("file_seq", "sheet_no", "row_no", "col_no")

# The grain of a measure. `item` is a client type for sales and a technology otherwise.
GRAIN_KEYS = ("subject", "source_id", "fecha", "sistema", "item", "region")


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


WORKBOOKS_SCHEMA = build_schema(
    file_seq=LongType(),
    source_id=LongType(),
    layout=StringType(),
    file_path=StringType(),
    landed_at=TimestampNTZType(),
    content=BinaryType(),
)

# Metadata for the uploads expected in a watched folder.
FILE_METADATA_SCHEMA = StructType(
    [column for column in WORKBOOKS_SCHEMA if column.name != "content"]
)

SHEET_CELLS_SCHEMA = build_schema(
    source_id=LongType(),
    layout=StringType(),
    file_seq=LongType(),
    file_path=StringType(),
    landed_at=TimestampNTZType(),
    sheet_no=IntegerType(),
    row_no=IntegerType(),
    col_no=IntegerType(),
    kind=StringType(),
    cell_value=StringType(),
)

STAGED_ROWS_SCHEMA = build_schema(
    row_seq=LongType(),
    source_id=LongType(),
    staged_at=TimestampNTZType(),
    subject=StringType(),
    fecha=DateType(),
    sistema=StringType(),
    tecnologia=StringType(),
    tipo_cliente=StringType(),
    region=StringType(),
    nivel_geografico=StringType(),
    medida=MEASURE_TYPE,
)

VOCABULARY_SCHEMA = build_schema(
    term=StringType(),
    topic=StringType(),
    meaning=StringType(),
    detail=StringType(),
    renewable=BooleanType(),
)

INPUT_SCHEMAS = {
    "workbooks": WORKBOOKS_SCHEMA,
    "sheet_cells": SHEET_CELLS_SCHEMA,
    "staged_rows": STAGED_ROWS_SCHEMA,
    "vocabulary": VOCABULARY_SCHEMA,
}
