"""Detect and realign tables that are offset from their expected position in a sheet.

Years, month names and technology headers are recognisable at any position, so they act as anchors.
Each sheet row with anchors votes for candidate panel start columns. The columns with the most
votes are selected, and each panel is realigned independently. There is no limit on the shift.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidygrid.functions.numbers import number_text, parse_year
from tidygrid.functions.periods import MONTH_NUMBERS
from tidygrid.functions.text import header_key
from tidygrid.operators.layouts import (
    LAYOUTS,
    Layout,
    MonthlyLedgerLayout,
    RegionBlocksLayout,
    per_layout,
    with_layout_no,
)
from tidygrid.operators.readings import extract_readings, with_technology
from tidygrid.operators.skew import skew_aware_join
from tidygrid.sources.scratch import Scratch

SHEET_KEYS = ("file_seq", "sheet_no", "source_id", "layout")
SHIFTED = "shifted"
UNSAFE = "unsafe"

# Normalized headers of the year and month columns. Each identifies its column and the header row.
YEAR_HEADER = "ano"
MONTH_HEADER = "mes"


def locate_tables(cells: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Locate the table on each sheet that is expected to contain one.

    `status` is 'in_place', 'shifted' or 'not_found'. `panel_cols` lists the start columns of all
    detected panels, and `year_col` and `col_shift` describe the leftmost. `votes` counts the
    supporting rows. `moves` holds each panel's column range, `low` to `high`, and its `shift`.
    """
    sheet_window = Window.partitionBy(*SHEET_KEYS)
    best_header = F.max(
        F.when(
            F.size("headers") > 0, F.expr("struct(size(headers), -row_no AS minus_row)")
        )
    )
    nearest_panel = (
        "array_min(transform(panels, at -> struct(abs(first_col - at) AS away, at)))"
    )
    candidates = (
        _find_anchor_rows(cells, vocabulary)
        .withColumn("header_row", -best_header.over(sheet_window)["minus_row"])
        .withColumn(
            "first_col", F.explode_outer(per_layout(LAYOUTS, _panel_start_columns))
        )
        .groupBy(*SHEET_KEYS, "layout_no", "header_row", "first_col")
        .agg(F.count("first_col").alias("votes"), F.min("row_no").alias("top_row"))
        .withColumn(
            "panels", per_layout(LAYOUTS, lambda layout: F.lit(list(layout.panels)))
        )
        .withColumn("width", per_layout(LAYOUTS, lambda layout: layout.width))
        .withColumn("nearest", F.expr(nearest_panel))
    )
    candidate = (
        "struct(-votes AS minus_votes, nearest.away, first_col, nearest.at, top_row)"
    )
    is_found = F.size("chosen") > 0
    status = (
        F.when(~is_found, "not_found")
        .when(
            F.expr("row_shift = 0 AND forall(moves, move -> move.shift = 0)"),
            "in_place",
        )
        .otherwise(SHIFTED)
    )
    return (
        candidates.groupBy(*SHEET_KEYS, "layout_no", "header_row", "panels", "width")
        .agg(
            F.expr(
                f"sort_array(collect_list(if(votes > 0, {candidate}, NULL))) AS ranked"
            )
        )
        .withColumn("chosen", _select_best_panels())
        .withColumn("first_cols", F.sort_array("chosen.first_col"))
        .withColumns(
            {"top_row": F.array_min("chosen.top_row"), "moves": _panel_moves()}
        )
        .withColumn("header_row", F.when(is_found, per_layout(LAYOUTS, _header_row)))
        .withColumn("row_shift", F.when(is_found, per_layout(LAYOUTS, _row_shift)))
        .select(
            *SHEET_KEYS,
            status.alias("status"),
            "header_row",
            F.array_min("first_cols").alias("year_col"),
            F.when(is_found, F.expr("array_join(first_cols, ',')")).alias("panel_cols"),
            "row_shift",
            F.expr("get(moves.shift, 0) AS col_shift"),
            F.expr(
                "aggregate(chosen.minus_votes, 0L, (total, less) -> total - less) AS votes"
            ),
            "moves",
        )
    )


def evaluate_realignments(
    cells: DataFrame, vocabulary: DataFrame, scratch: Scratch
) -> DataFrame:
    """Run `locate_tables` and count the accepted and rejected readings of each shifted sheet.

    Readings are counted before and after realignment. If realigning would lose any reading that
    was originally accepted, the status becomes 'unsafe' and the sheet is left unchanged.
    """
    locations = scratch.keep(locate_tables(cells, vocabulary))
    realignments = scratch.keep(select_safe_realignments(locations))
    shifted_cells = scratch.keep(
        skew_aware_join(cells, realignments, SHEET_KEYS, "semi")
    )
    original_readings, realigned_readings = (
        readings.selectExpr(
            *SHEET_KEYS, "row_no", "col_no", "reason", f"{is_moved} AS is_moved"
        )
        for readings, is_moved in (
            (extract_readings(shifted_cells, vocabulary), False),
            (extract_realigned_readings(shifted_cells, realignments, vocabulary), True),
        )
    )
    outcomes = {
        "accepted_as_sent": "reason IS NULL AND NOT is_moved",
        "rejected_as_sent": "reason IS NOT NULL AND NOT is_moved",
        "accepted_realigned": "reason IS NULL AND is_moved",
        "rejected_realigned": "reason IS NOT NULL AND is_moved",
    }
    outcome_counts = (
        original_readings.unionByName(realigned_readings)
        .groupBy(*SHEET_KEYS, "row_no", "col_no")
        .agg(
            *(
                F.count_if(F.expr(predicate)).alias(name)
                for name, predicate in outcomes.items()
            )
        )
        .groupBy(*SHEET_KEYS)
        .agg(
            F.expr("any(accepted_as_sent > accepted_realigned) AS loses"),
            *(F.sum(name).alias(name) for name in outcomes),
        )
    )
    zero_if_shifted = F.when(F.col("status") == SHIFTED, 0)
    return (
        locations.join(outcome_counts, list(SHEET_KEYS), "left")
        .withColumns({name: F.coalesce(name, zero_if_shifted) for name in outcomes})
        .withColumn("status", F.when(F.col("loses"), UNSAFE).otherwise(F.col("status")))
        .drop("loses")
    )


def select_safe_realignments(locations: DataFrame) -> DataFrame:
    """Select the sheets with status 'shifted' and the columns that `realign` needs."""
    shifted_sheets = locations.where(F.col("status") == SHIFTED)
    return shifted_sheets.select(*SHEET_KEYS, "status", "row_shift", "moves")


def realign(cells: DataFrame, locations: DataFrame) -> DataFrame:
    """Move the panels of shifted sheets to the positions their layout expects.

    When several panels move, cells outside them are dropped so they cannot end up inside a panel.
    """
    shift = "get(filter(moves, move -> col_no BETWEEN move.low AND move.high), 0).shift"
    return (
        skew_aware_join(cells, select_safe_realignments(locations), SHEET_KEYS, "left")
        .withColumn("row_no", F.expr("row_no - coalesce(row_shift, 0)"))
        .withColumn("col_no", F.expr(f"if(moves IS NULL, col_no, col_no - {shift})"))
        .where("moves IS NULL OR col_no IS NOT NULL")
        .select(*cells.columns)
    )


def extract_realigned_readings(
    cells: DataFrame, locations: DataFrame, vocabulary: DataFrame
) -> DataFrame:
    """Extract readings from realigned sheets and map them back to their original positions."""
    shift = "get(filter(moves, move -> col_no + move.shift BETWEEN move.low AND move.high), 0).shift"
    readings = extract_readings(realign(cells, locations), vocabulary)
    return readings.join(
        select_safe_realignments(locations), list(SHEET_KEYS)
    ).withColumns(
        {"row_no": F.expr("row_no + row_shift"), "col_no": F.expr(f"col_no + {shift}")}
    )


def _select_best_panels() -> Column:
    """Greedily select the top non-overlapping `ranked` candidates, up to the number of panels."""
    no_overlap = "forall(taken.first_col, at -> abs(at - next.first_col) >= width)"
    is_eligible = f"size(taken) < size(panels) AND {no_overlap}"
    merge = f"(taken, next) -> if({is_eligible}, array_append(taken, next), taken)"
    return F.expr(f"aggregate(ranked, slice(ranked, 1, 0), {merge})")


def _panel_moves() -> Column:
    """Map multiple panels to the layout's positions in order, or a single panel to the nearest."""
    format_move = "named_struct('low', {}, 'high', {}, 'shift', {})".format
    sheet_move = format_move(1 - 2**31, 2**31 - 1, "it.first_col - it.at")
    panel_move = format_move("at", "at + width - 1", "at - panels[no]")
    single_panel_moves = f"transform(chosen, it -> {sheet_move})"
    multi_panel_moves = f"transform(first_cols, (at, no) -> {panel_move})"
    return F.expr(f"if(size(chosen) = 1, {single_panel_moves}, {multi_panel_moves})")


def _find_anchor_rows(cells: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Collect the sorted column numbers of `years`, `months` and `headers` for each sheet row."""
    on_data_sheet = per_layout(
        LAYOUTS, lambda layout: F.col("sheet_no").isin(*layout.sheets)
    )
    parsed_cells = (
        with_layout_no(cells, LAYOUTS)
        .where(on_data_sheet)
        .withColumn("number", number_text("kind", "cell_value"))
        .withColumn(
            "header_key", F.when(F.col("kind") == "text", header_key("cell_value"))
        )
    )
    key = F.col("header_key")
    anchors = {
        "years": parse_year("number").isNotNull() | (key == YEAR_HEADER),
        "months": key.isin(*MONTH_NUMBERS, MONTH_HEADER),
        "headers": F.isnotnull("tecnologia") | key.isin(YEAR_HEADER, MONTH_HEADER),
    }
    return (
        with_technology(parsed_cells, vocabulary)
        .withColumns(
            {
                name: F.when(predicate, F.col("col_no"))
                for name, predicate in anchors.items()
            }
        )
        .groupBy(*SHEET_KEYS, "layout_no", "row_no")
        .agg(*(F.sort_array(F.collect_set(name)).alias(name) for name in anchors))
    )


def _panel_start_columns(layout: Layout) -> Column:
    """Infer candidate panel start columns from one row's anchors."""
    match layout:
        case MonthlyLedgerLayout():
            month_offset = layout.month_column - layout.panels[0]
            return F.expr(
                f"array(coalesce(get(months, 0) - {month_offset}, get(years, 0)))"
            )
        case RegionBlocksLayout():
            # A measure can look like a year, but only a real year has adjacent headers.
            return F.expr(
                "filter(years, year -> arrays_overlap(headers, array(year + 1, year + 2)))"
            )
    return F.slice("years", 1, 1)


def _header_row(layout: Layout) -> Column:
    """Return the header row, or else the row above the data. Region blocks use their top row."""
    if isinstance(layout, RegionBlocksLayout):
        return F.col("top_row")
    return F.coalesce("header_row", F.col("top_row") - 1)


def _row_shift(layout: Layout) -> Column:
    """Return the row offset, which is always 0 for region blocks as they can start in any row."""
    return (
        F.lit(0)
        if isinstance(layout, RegionBlocksLayout)
        else F.col("header_row") - layout.header_row
    )
