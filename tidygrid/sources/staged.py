"""Read staged rows from a location written by either a batch or a streaming job."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidygrid.model.inputs import STAGED_ROWS_SCHEMA
from tidygrid.model.terms import SALES
from tidygrid.operators.numbering import assign_global_row_numbers
from tidygrid.sources.scratch import Scratch
from tidygrid.sources.tables import Tables, read_validated_table

# The table that streaming jobs append readings to. Its `place` column holds the extraction order.
STAGED_READINGS = "staged_readings"


def read_staged(tables: Tables, *, checked: bool = False) -> DataFrame:
    """Return `staged_rows`, falling back to a stream's readings converted to the same schema.

    A stream cannot assign row numbers itself, because an earlier file version may arrive late.
    """
    if "staged_rows" not in tables and STAGED_READINGS in tables:
        readings = tables[STAGED_READINGS]
        return to_staged_rows(readings, Scratch(readings.sparkSession))
    return (
        read_validated_table(tables, "staged_rows")
        if checked
        else tables["staged_rows"]
    )


def to_staged_rows(readings: DataFrame, scratch: Scratch) -> DataFrame:
    """Convert readings with `staged_at` and `place` to staged rows, numbered by source and place."""
    is_sale = F.col("subject") == SALES
    item = F.col("item")
    with_item_columns = readings.withColumns(
        {"tecnologia": F.when(~is_sale, item), "tipo_cliente": F.when(is_sale, item)}
    )
    staged_df = with_item_columns.select(
        "place", *(name for name in STAGED_ROWS_SCHEMA.names if name != "row_seq")
    )
    # The sort reads its input twice and needs the row count to size partitions that fit in memory.
    staged_df, row_count = scratch.keep_counted(staged_df)
    numbered_df = assign_global_row_numbers(
        staged_df, "row_seq", ["source_id", "place"], scratch, row_count
    )
    return numbered_df.select(*STAGED_ROWS_SCHEMA.names)
