"""Layout definitions that locate the measures in each type of workbook.

A layout defines its rules as column expressions over cells and grouped rows. `per_layout` combines
them so that any mix of layouts is extracted in one pass over the cells. Row-level rules can use
these columns in addition to `cells`:

    own_year    the year in the row's first cell
    label       that cell's trimmed text
    last_year   `own_year`, forward-filled
    mes         the result of `Layout.month`
    has_detail  the result of `Layout.has_detail`
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidygrid.functions.numbers import is_numeric
from tidygrid.functions.periods import month_number, month_start, year_end
from tidygrid.functions.text import folded
from tidygrid.model import terms
from tidygrid.operators.reshape import cell_at, panel_start_column

# Roles of data and header rows. Any other role is the reason the row is dropped.
DATA_ROW = "data"
HEADER_ROW = "header"


@dataclass(frozen=True, kw_only=True, eq=False)
class Layout(ABC):
    """Base layout: panels of `width` columns, each with years or labels in its first column.

    `header_row` and `total_column` locate the first header and the row totals in a well-formed
    sheet. If two layouts report the same grain, the higher `number` takes precedence.
    """

    number: int
    name: str
    subject: str
    width: int
    sheets: tuple[int, ...] = (1,)
    panels: tuple[int, ...] = (1,)
    header_row: int = 2
    total_column: int | None = None
    level: str | None = None

    @property
    @abstractmethod
    def first_row(self) -> int:
        """The first row number included in extraction."""

    @property
    def summed_columns(self) -> Sequence[int]:
        """The columns that sum to `total_column`."""
        return range(self.panels[0] + 1, self.panels[0] + self.width)

    def covers(self) -> Column:
        """Return a filter for this layout's cell range, simple enough for Parquet pushdown."""
        return F.expr(
            f"layout = '{self.name}' AND sheet_no IN ({', '.join(map(str, self.sheets))})"
            f" AND row_no >= {self.first_row}"
            f" AND col_no BETWEEN {min(self.panels)} AND {max(self.panels) + self.width - 1}"
        )

    def panel(self) -> Column:
        return panel_start_column(self.panels, self.width)

    def month(self) -> Column | None:
        return None

    def has_detail(self) -> Column | None:
        return None

    def is_header(self) -> Column | None:
        """Return whether a row contains the technology headers for the rows below it."""
        return None

    @abstractmethod
    def role(self) -> Column:
        """Return `DATA_ROW`, `HEADER_ROW`, or the reason the row is dropped."""

    @abstractmethod
    def period(self) -> Column:
        """Return the reporting date of a data row."""

    def region(self) -> Column | None:
        return None

    def is_measure(self) -> Column:
        """Return whether a cell in a data row is expected to contain a measure."""
        return F.col("col_no") > F.col("panel")

    @abstractmethod
    def system(self) -> Column:
        """Return the grid of a measure cell."""

    def client(self) -> Column | None:
        """Return the client type of a measure cell, if its position determines one."""
        return None


@dataclass(frozen=True, kw_only=True, eq=False)
class YearMatrixLayout(Layout):
    """Layout with a technology header row, one row per year and one sheet per grid in `systems`."""

    systems: tuple[str, ...]
    fixed_region: str | None = None

    @property
    def first_row(self) -> int:
        return self.header_row

    def is_header(self) -> Column:
        return F.col("row_no") == self.header_row

    def role(self) -> Column:
        return (
            F.when(self.is_header(), HEADER_ROW)
            .when(F.isnull("own_year"), "no_year")
            .otherwise(DATA_ROW)
        )

    def period(self) -> Column:
        return year_end("own_year")

    def region(self) -> Column | None:
        return None if self.fixed_region is None else F.lit(self.fixed_region)

    def system(self) -> Column:
        return _case_lookup(
            "sheet_no", dict(zip(self.sheets, self.systems, strict=True))
        )


@dataclass(frozen=True, kw_only=True, eq=False)
class MonthlyLedgerLayout(Layout):
    """Layout with one row per month, where each year appears only once.

    `columns` maps column numbers to (grid, client type). The total column is treated as a measure
    only in rows where none of the `details` columns is numeric.
    """

    month_column: int
    columns: Mapping[int, tuple[str, str]]
    details: tuple[int, ...]

    @property
    def first_row(self) -> int:
        return self.header_row + 1

    @property
    def summed_columns(self) -> Sequence[int]:
        return self.details

    def month(self) -> Column:
        cell = cell_at(self.month_column)
        return F.when(cell["kind"] == "text", month_number(folded(cell["cell_value"])))

    def role(self) -> Column:
        return (
            F.when(F.isnull("last_year"), "no_year")
            .when(F.isnull("mes"), "no_month")
            .otherwise(DATA_ROW)
        )

    def period(self) -> Column:
        return month_start("last_year", "mes")

    def has_detail(self) -> Column:
        """Return whether any `details` cell is numeric, including zero and negative values."""
        any_numeric = F.lit(False)
        for cell in map(cell_at, self.details):
            any_numeric |= cell.isNotNull() & is_numeric(
                cell["kind"], cell["cell_value"]
            )
        return any_numeric

    def is_measure(self) -> Column:
        column = F.col("col_no")
        return column.isin(*self.columns) & (
            (column != self.total_column) | ~F.col("has_detail")
        )

    def system(self) -> Column:
        return _case_lookup(
            "col_no", {col_no: system for col_no, (system, _) in self.columns.items()}
        )

    def client(self) -> Column:
        return _case_lookup(
            "col_no", {col_no: client for col_no, (_, client) in self.columns.items()}
        )


@dataclass(frozen=True, kw_only=True, eq=False)
class RegionBlocksLayout(Layout):
    """Layout of yearly blocks: a header with the year and technologies, then one row per region."""

    grid: str

    @property
    def first_row(self) -> int:
        return 0

    def is_header(self) -> Column:
        return F.isnotnull("own_year")

    def role(self) -> Column:
        return (
            F.when(self.is_header(), HEADER_ROW)
            .when(F.isnull("last_year"), "no_year")
            .when(F.isnull("label"), "no_label")
            .when(folded("label") == "total", "total")
            .otherwise(DATA_ROW)
        )

    def period(self) -> Column:
        return year_end("last_year")

    def region(self) -> Column:
        return F.col("label")

    def system(self) -> Column:
        return F.lit(self.grid)


def with_layout_no(cells_df: DataFrame, layouts: Sequence[Layout]) -> DataFrame:
    """Add `layout_no`, which is much cheaper to sort and compare than the layout's name."""
    return cells_df.withColumn(
        "layout_no",
        _case_lookup("layout", {layout.name: layout.number for layout in layouts}),
    )


def per_layout(
    layouts: Sequence[Layout], rule: Callable[[Layout], Column | str | int | None]
) -> Column:
    """Build a CASE expression on `layout_no` from each layout's `rule` result; null for None."""
    results = {
        layout.number: result
        for layout in layouts
        if (result := rule(layout)) is not None
    }
    if not any(isinstance(result, Column) for result in results.values()):
        return _case_lookup("layout_no", results)
    first, *rest = [
        (F.expr(f"layout_no = {layout_no}"), result)
        for layout_no, result in results.items()
    ]
    case_expr = F.when(*first)
    for branch in rest:
        case_expr = case_expr.when(*branch)
    return case_expr


def _case_lookup(column: str, mapping: Mapping[int | str, int | str]) -> Column:
    cases = " ".join(f"WHEN {key!r} THEN {value!r}" for key, value in mapping.items())
    return F.expr(f"CASE {column} {cases} END" if cases else "NULL")


GENERATION_LAYOUT = YearMatrixLayout(
    number=1,
    name="generation",
    subject=terms.GENERATION,
    width=14,
    total_column=15,
    systems=(terms.NATIONAL_GRID,),
)

SALES_LAYOUT = MonthlyLedgerLayout(
    number=2,
    name="sales",
    subject=terms.SALES,
    width=9,
    month_column=2,
    columns={
        3: (terms.CENTRAL_GRID, terms.DISTRIBUTOR),
        4: (terms.CENTRAL_GRID, terms.FREE_CLIENT),
        5: (terms.CENTRAL_GRID, terms.TOTAL_CLIENT),
        6: (terms.NORTHERN_GRID, terms.DISTRIBUTOR),
        7: (terms.NORTHERN_GRID, terms.FREE_CLIENT),
        8: (terms.NATIONAL_GRID, terms.DISTRIBUTOR),
        9: (terms.NATIONAL_GRID, terms.FREE_CLIENT),
    },
    total_column=5,
    details=(3, 4),
)

CAPACITY_BY_SYSTEM_LAYOUT = YearMatrixLayout(
    number=3,
    name="capacity_system",
    subject=terms.CAPACITY,
    width=10,
    total_column=11,
    sheets=(1, 2, 3),
    systems=(terms.NATIONAL_GRID, terms.CENTRAL_GRID, terms.NORTHERN_GRID),
    fixed_region=terms.ALL_REGIONS,
    level=terms.SYSTEM_LEVEL,
)

CAPACITY_BY_REGION_LAYOUT = RegionBlocksLayout(
    number=4,
    name="capacity_region",
    subject=terms.CAPACITY,
    width=10,
    panels=(1, 13),
    grid=terms.NATIONAL_GRID,
    level=terms.REGION_LEVEL,
)

# The four workbooks that every source must deliver.
LAYOUTS = (
    GENERATION_LAYOUT,
    SALES_LAYOUT,
    CAPACITY_BY_SYSTEM_LAYOUT,
    CAPACITY_BY_REGION_LAYOUT,
)
LAYOUT_NAMES = [layout.name for layout in LAYOUTS]
LAYOUTS_WITH_HEADERS = (
    GENERATION_LAYOUT,
    CAPACITY_BY_SYSTEM_LAYOUT,
    CAPACITY_BY_REGION_LAYOUT,
)


def missing_layouts_agg(column: str = "layout") -> Column:
    """Return an aggregate of the sorted names of required layouts missing from the group."""
    checks = (
        f"if(any({column} <=> '{name}'), NULL, '{name}')"
        for name in sorted(LAYOUT_NAMES)
    )
    return F.expr(f"array_compact(array({', '.join(checks)}))")
