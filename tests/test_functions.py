"""Test the cleansing expressions against Python's `decimal` and `unicodedata` modules."""

import re
import sys
import timeit
import unicodedata
from datetime import date, datetime
from decimal import ROUND_HALF_EVEN, Decimal

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tidygrid.functions import numbers, periods, text

NUMBER_PATTERN = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")

NUMBER_LIKE_STRATEGY = st.one_of(
    st.from_regex(
        r"[+-]?[0-9]{0,16}\.?[0-9]{0,45}([eE][+-]?[0-9]{1,2})?", fullmatch=True
    ),
    st.from_regex(r"-?[0-9]{1,14}\.[0-9]{6}(50{0,40}1?|49{1,40})", fullmatch=True),
    st.from_regex(r"[0-9]{0,3}50{0,3}e-(7|8|9|10)", fullmatch=True),
    st.from_regex(r"(1899|1900|2020|2100|2101)(\.0{0,40}1?|0e-1)?", fullmatch=True),
    st.text("0123456789.eE+-,d \t\xa0", max_size=6),
)


def evaluate_columns(spark, values, *columns):
    """Evaluate the column expressions on each input, in order, supplied as the `value` column."""
    rows = spark.createDataFrame(pa.table({"value": values})).select(*columns).collect()
    return [tuple(row) if len(columns) > 1 else row[0] for row in rows]


def parse_numbers(spark, values, kind="text"):
    cells_df = spark.createDataFrame(pa.table({"value": values}))
    amount = numbers.amount("number")
    parsed_df = cells_df.withColumn(
        "number", numbers.number_text(F.lit(kind), "value")
    ).select(
        numbers.as_measure(amount),
        numbers.range_violation(amount),
        numbers.parse_year("number"),
    )
    return [tuple(row) for row in parsed_df.collect()]


def reference_parse_number(value):
    if not NUMBER_PATTERN.fullmatch(value.strip()):
        return None, None, None
    exact = Decimal(value.strip())
    year = int(exact) if 1900 <= exact <= 2100 and exact == int(exact) else None
    rounded = (
        exact
        if abs(exact) > 10**16
        else exact.quantize(Decimal("1e-6"), ROUND_HALF_EVEN)
    )
    violation = (
        "negative"
        if rounded < 0
        else "overflow" if rounded > numbers.MAX_MEASURE else None
    )
    return None if violation else rounded, violation, year


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(st.lists(NUMBER_LIKE_STRATEGY, min_size=25, max_size=60, unique=True))
def test_number_parsing_matches_decimal_reference(spark, values):
    assert parse_numbers(spark, values) == [
        reference_parse_number(value) for value in values
    ]


def test_rounds_half_even_before_range_check(spark):
    cases = {
        "0.0000025": (Decimal("0.000002"), None),
        "0.0000035": (Decimal("0.000004"), None),
        "0.0000025" + "0" * 60 + "1": (Decimal("0.000003"), None),
        "0.0000034" + "9" * 60: (Decimal("0.000003"), None),
        "25" + "0" * 50 + "e-57": (Decimal("0.000002"), None),
        "-0.0000005": (0, None),
        "-0.0000006": (None, "negative"),
        "99999999999999.9999994": (numbers.MAX_MEASURE, None),
        "99999999999999.9999995": (None, "overflow"),
        "999999999999999.9999995": (None, "overflow"),
        "9" * 30_000: (None, "overflow"),
        "1e99999999999": (None, "overflow"),
        "-1e400": (None, "negative"),
        "1e-99999999999": (0, None),
        "0e999": (0, None),
    }
    assert [row[:2] for row in parse_numbers(spark, list(cases))] == list(
        cases.values()
    )


def test_malformed_values_and_non_numeric_cell_types_parse_to_null(spark):
    invalid_values = [
        None,
        "",
        "-",
        ".",
        "1,5",
        "1d",
        "1_000",
        "NaN",
        "Infinity",
        "0x1F",
        "1e",
        "١٢",
        "9" * 30_000 + "x",
    ]
    assert set(parse_numbers(spark, invalid_values)) == {(None, None, None)}
    assert parse_numbers(spark, ["2020"], kind="date") == [(None, None, None)]


def test_parse_year_accepts_only_integers_in_range(spark):
    cases = {
        "1900": 1900,
        "2100": 2100,
        "2020.0": 2020,
        " 2.02e3\n": 2020,
        "+02020.": 2020,
    }
    cases |= dict.fromkeys(
        ["1899", "2101", "2020.5", "2018*", "-2020", "2020." + "0" * 40 + "1"]
    )
    assert [row[2] for row in parse_numbers(spark, list(cases))] == list(cases.values())


def test_normalization_matches_unicodedata_for_all_unicode_3_2_characters(spark):
    characters = [
        chr(code_point)
        for code_point in range(sys.maxunicode + 1)
        if unicodedata.ucd_3_2_0.category(chr(code_point)) not in ("Cn", "Co", "Cs")
    ]
    values = [
        " ".join(characters[start : start + 50])
        for start in range(0, len(characters), 50)
    ]
    assert evaluate_columns(spark, values, text.folded("value")) == [
        text.fold_name(value) for value in values
    ]


def test_normalization_trims_whitespace_and_preserves_inner_spaces(spark):
    values = [
        " EÓLICA ",
        "Ñuble",
        "\tLos  Ríos\u3000",
        "Gas\xa0Natural",
        "ﬁn",
        text.WHITE_SPACE,
        None,
    ]
    expected = ["eolica", "nuble", "los  rios", "gas natural", "fin", "", None]
    assert evaluate_columns(spark, values, text.folded("value")) == expected


def test_normalization_handles_multi_character_decompositions_at_any_position(spark):
    values = [
        "½",
        "ǆ\nﬃ…😀",
        "a\u0301한글ĳ㍿'\\",
        "\U0001f248\U000e0100x",
        "Ā…" * 15_000,
    ]
    assert evaluate_columns(spark, values, text.folded("value")) == list(
        map(text.fold_name, values)
    )


def test_uncommon_spaces_and_accents_normalize_about_as_fast_as_spanish(spark):
    def time_normalization(label: str, num_rows: int) -> float:
        labels_df = spark.range(0, num_rows, 1, 1).select(
            F.concat(F.lit(label), "id").alias("label")
        )
        length_df = labels_df.select(F.sum(F.length(text.folded("label"))))
        return min(
            timeit.repeat(lambda: length_df.select("*").collect(), number=1, repeat=3)
        )

    spanish_time, *other_times = (
        time_normalization(label, 50_000)
        for label in ("Los Ríos", "Los\xa0Lagos", "Ainsè")
    )
    assert max(other_times) < 2 * spanish_time
    assert time_normalization("è" * 30_000, 10) < 2 * time_normalization(
        "é" * 30_000, 10
    )


def test_header_key_removes_asterisks(spark):
    values = ["Petróleo *", "**Otros**", "Otros (*)"]
    assert evaluate_columns(spark, values, text.header_key("value")) == [
        "petroleo",
        "otros",
        "otros ()",
    ]


def test_month_number_parses_spanish_month_names(spark):
    values = ["enero", "septiembre", "setiembre", "diciembre", "sep", None]
    assert evaluate_columns(spark, values, periods.month_number("value")) == [
        1,
        9,
        9,
        12,
        None,
        None,
    ]


def test_calendar_attributes_use_spanish_month_names(spark):
    attributes = periods.calendar_attributes("value").values()
    actual = evaluate_columns(spark, [date(2020, 9, 1), None], *attributes)
    assert actual == [(2020, 3, 9, "Septiembre"), (None, None, None, None)]


def test_quarter_end_handles_boundary_timestamps(spark):
    timestamps = [datetime(2024, 3, 31, 23, 59, 59), datetime(2024, 4, 1)]
    actual = evaluate_columns(spark, timestamps, periods.quarter_end("value"))
    assert actual == [date(2024, 3, 31), date(2024, 6, 30)]
