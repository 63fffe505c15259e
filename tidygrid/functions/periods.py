"""Spanish month names and the dates that represent years, months and quarters."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidygrid.functions import ColumnOrName, as_column

MONTH_NAMES = (
    "Enero",
    "Febrero",
    "Marzo",
    "Abril",
    "Mayo",
    "Junio",
    "Julio",
    "Agosto",
    "Septiembre",
    "Octubre",
    "Noviembre",
    "Diciembre",
)

# Maps normalised month names to month numbers. September has a second accepted spelling.
MONTH_NUMBERS = {name.lower(): number for number, name in enumerate(MONTH_NAMES, 1)} | {
    "setiembre": 9
}


def month_number(month_name: ColumnOrName) -> Column:
    """Map a `folded` month name to 1-12, and anything else, including abbreviations, to null."""
    entries = ", ".join(f"'{name}', {number}" for name, number in MONTH_NUMBERS.items())
    return F.try_element_at(F.expr(f"map({entries})"), month_name)


def year_end(year: ColumnOrName) -> Column:
    """Return 31 December of the year, the date used for annual values."""
    return F.make_date(year, F.lit(12), F.lit(31))


def month_start(year: ColumnOrName, month: ColumnOrName) -> Column:
    """Return the first day of the month, the date used for monthly values."""
    return F.make_date(year, month, F.lit(1))


def quarter_end(date: ColumnOrName) -> Column:
    """Return the last day of the calendar quarter containing a date or timestamp."""
    return F.last_day(F.add_months(F.trunc(as_column(date).cast("date"), "quarter"), 2))


def month_index(date: ColumnOrName) -> Column:
    """Return a sequential calendar month index for range-based window frames."""
    return F.year(date) * 12 + F.month(date)


def calendar_attributes(date: ColumnOrName) -> dict[str, Column]:
    """Return the date dimension columns derived from a date."""
    return {
        "anio": F.year(date),
        "trimestre": F.quarter(date),
        "mes": F.month(date),
        "nombre_mes": F.try_element_at(F.lit(list(MONTH_NAMES)), F.month(date)),
    }
