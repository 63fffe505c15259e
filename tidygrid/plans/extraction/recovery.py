"""Recovery of sheets whose cells have shifted, for example because a column was inserted."""

from pyspark.sql import DataFrame, SparkSession

from tidygrid.model.inputs import POSITION_KEYS
from tidygrid.operators.alignment import (
    SHEET_KEYS,
    extract_realigned_readings,
    select_safe_realignments,
    evaluate_realignments,
)
from tidygrid.operators.skew import skew_aware_join
from tidygrid.sources.scratch import Scratch
from tidygrid.sources.tables import DataSource, open_tables, read_vocabulary, scan_cells


def layout_recovery(spark: SparkSession, data: DataSource) -> DataFrame:
    """Report each sheet's header row, year column and panels, and the effect of realigning it.

    For misaligned sheets, the last four columns count the accepted and rejected readings before
    and after realignment. A load with `realign_sheets` realigns sheets marked 'shifted', but not
    those marked 'unsafe', which would lose readings.
    """
    tables = open_tables(spark, data)
    vocabulary_df = read_vocabulary(spark, tables)
    return evaluate_realignments(
        scan_cells(tables), vocabulary_df, Scratch(spark)
    ).drop("moves")


def recovered_readings(spark: SparkSession, data: DataSource) -> DataFrame:
    """Return the readings of shifted sheets after realignment, at their original cell positions."""
    tables = open_tables(spark, data)
    scratch = Scratch(spark)
    vocabulary_df = read_vocabulary(spark, tables)
    realignments_df = scratch.keep(
        select_safe_realignments(
            evaluate_realignments(scan_cells(tables), vocabulary_df, scratch)
        )
    )
    shifted_cells_df = skew_aware_join(
        tables["sheet_cells"], realignments_df, SHEET_KEYS, "semi"
    )
    return extract_realigned_readings(
        shifted_cells_df, realignments_df, vocabulary_df
    ).select(
        *POSITION_KEYS,
        "source_id",
        "layout",
        "fecha",
        "sistema",
        "item",
        "region",
        "medida",
        "reason"
    )
