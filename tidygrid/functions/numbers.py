"""Exact numeric parsing of cell text, and arithmetic helpers shared by reports.

Parsing takes two steps so that each result can be stored in a column and computed once:
`number_text` checks whether a cell is numeric, then `amount` or `parse_year` parses that text.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidygrid.functions import ColumnOrName, as_column
from tidygrid.functions.text import trimmed
from tidygrid.model.inputs import MEASURE_TYPE, TOTAL
from tidygrid.model.terms import MIN_YEAR, MAX_YEAR

# The largest value that a measure column can hold.
MAX_MEASURE = Decimal("99999999999999.999999")

# Possessive quantifiers keep the match linear on long runs of digits.
_NUMBER_PATTERN = (
    r"\A(?U:\s*+)[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+(?U:\s*+)\z"
)
_EXACT_MEASURE_PATTERN = r"\A\d{1,14}+(?:\.\d{0,6}+)?+\z"


def is_numeric(cell_type: ColumnOrName, value: ColumnOrName) -> Column:
    """Check whether a number or text cell holds a finite number. Commas are not accepted."""
    return as_column(cell_type).isin("number", "text") & as_column(value).rlike(
        _NUMBER_PATTERN
    )


def number_text(cell_type: ColumnOrName, value: ColumnOrName) -> Column:
    """Return the trimmed value of a numeric cell, or null for any other cell."""
    return F.when(is_numeric(cell_type, value), trimmed(value))


def amount(col_name: str) -> Column:
    """Parse a `number_text` column of any precision, rounding half-even to six decimal places.

    A cast rounds half-up, which differs only when the seventh decimal is the last nonzero digit.
    Magnitudes are clamped to 10^15, since a cast would return null and hide the overflow.
    """
    return F.expr(f"""CASE
        WHEN {col_name} RLIKE r'{_EXACT_MEASURE_PATTERN}' THEN CAST({col_name} AS DECIMAL(22, 6))
        WHEN abs(double({col_name})) < 1e-7 THEN 0
        WHEN abs(double({col_name})) >= 1e15 THEN bigint(sign(double({col_name})) * 1e15)
        WHEN {_decimal_places_sql(col_name)} = 7 THEN bround(CAST({col_name} AS DECIMAL(22, 7)), 6)
        ELSE CAST({col_name} AS DECIMAL(22, 6)) END""")


def range_violation(value: ColumnOrName) -> Column:
    """Return 'negative' or 'overflow' for an amount outside the measure range, otherwise null."""
    value = as_column(value)
    return F.when(value < 0, "negative").when(value > F.lit(MAX_MEASURE), "overflow")


def as_measure(value: ColumnOrName) -> Column:
    """Cast an amount to the measure type, or return null if it has a `range_violation`."""
    value = as_column(value)
    return F.when(value >= 0, value.try_cast(MEASURE_TYPE.simpleString()))


def parse_year(col_name: str) -> Column:
    """Parse a `number_text` column as a year, accepting in-range whole numbers like '2020.0'."""
    return F.expr(f"""CASE WHEN double({col_name}) BETWEEN {MIN_YEAR} AND {MAX_YEAR}
        AND (length({col_name}) = 4 OR {_decimal_places_sql(col_name)} <= 0)
        THEN int(double({col_name})) END""")


def _decimal_places_sql(col_name: str) -> str:
    """Build SQL for the decimal place of the last nonzero digit, after applying the exponent."""
    digits = f"regexp_replace({col_name}, '[.]|[eE].*', '')"
    last_significant = f"length(trim(TRAILING '0' FROM {digits}))"
    point_position = f"length(regexp_extract({col_name}, '^[^.eE]*', 0))"
    exponent = (
        f"coalesce(try_cast(regexp_extract({col_name}, '[eE](.*)') AS DOUBLE), 0)"
    )
    return f"{last_significant} - {point_position} - {exponent}"


def as_total(value: ColumnOrName) -> Column:
    """Cast a value to the type used for all sums of measures."""
    return as_column(value).cast(TOTAL.simpleString())


def total(value: ColumnOrName, where: Column | None = None) -> Column:
    """Sum a measure exactly over the rows matching `where`; return null if none match."""
    return as_total(F.sum(value if where is None else F.when(where, as_column(value))))


def sum_or_zero(value: ColumnOrName, where: Column | None = None) -> Column:
    """Sum a measure like `total`, but return 0 if no rows match."""
    return F.coalesce(total(value, where), F.lit(0))


def ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide as doubles, returning null if the denominator is 0.

    Decimal division would keep only six decimal places.
    """
    return F.try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )
