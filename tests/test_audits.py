"""Tests for data quality audits, using small tables and hand-computed expected results."""

from datetime import date
from decimal import Decimal

from tests.stars import generated, capacity_row, sold, star
from tidygrid.plans.audits import integrity, plausibility


def test_check_constraints_allow_boundary_values_and_zero(answer):
    dates = [
        (1, date(2020, 1, 1), 1900, 4, 12, ""),
        (2, date(2020, 2, 1), 2101, 1, 0, ""),
    ]
    capacity = [(1, 1, 9, 9, 9, 9, "REGION", 0), (2, 1, 9, 9, 9, 9, "region", -1)]
    assert answer(
        integrity.check_constraints, dim_date=dates, fact_capacidad_instalada=capacity
    ) == [
        ("dim_date", 2, "anio", 2101, None),
        ("dim_date", 2, "mes", 0, None),
        ("fact_capacidad_instalada", 2, "capacidad_instalada_mw", -1, None),
        ("fact_capacidad_instalada", 2, "nivel_geografico", None, "region"),
    ]


def test_unique_grain_normalizes_keys_and_ignores_geographic_level(answer):
    regions = [
        (3, "Chile", None, "Biobío"),
        (5, "CHILE", None, " biobio"),
        (6, "Perú", None, "Biobío"),
    ]
    capacity = [
        (1, 1, 9, 9, 9, 9, "REGION", 1),
        (2, 1, 9, 9, 9, 9, "SISTEMA", 2),
        (3, 2, 9, 9, 9, 9, "REGION", 1),
    ]
    assert answer(
        integrity.unique_grain, dim_region=regions, fact_capacidad_instalada=capacity
    ) == [
        ("dim_region", 3, 3, 2),
        ("dim_region", 5, 3, 2),
        ("fact_capacidad_instalada", 1, 1, 2),
        ("fact_capacidad_instalada", 2, 1, 2),
    ]


def test_referential_integrity_reports_each_orphaned_foreign_key(answer):
    tables = star([generated(1, 2020, "Solar", 0), (4, 999, 0, -1, 5)])
    assert answer(integrity.referential_integrity, **tables) == [
        ("fact_generacion_electrica", 2, "id_date", 4, 999),
        ("fact_generacion_electrica", 2, "id_tecnologia", 4, -1),
    ]


def test_stale_attributes_ignores_unknown_dimension_members(answer):
    dates = [(1, date(2020, 9, 1), 2020, 3, 9, "Setiembre")]
    regions = [
        (1, "Chile", None, "MAULE"),
        (2, "Chile", "Norte", "Atacama"),
        (3, "Chile", "?", "Otra"),
    ]
    assert answer(integrity.stale_attributes, dim_date=dates, dim_region=regions) == [
        ("dim_date", 1, "nombre_mes", "Setiembre", "Septiembre"),
        ("dim_region", 1, "zona_geografica", None, "Centro Sur"),
    ]


def test_capacity_mismatch_requires_both_totals_to_exist_and_differ(answer):
    mw_by_location = {"SIC": 6, "sing": 4, "Maule": 7}
    facts = [
        capacity_row(1, 2020, "Solar", mw, location)
        for location, mw in mw_by_location.items()
    ]
    facts += [
        capacity_row(1, 2020, "Solar", 10),
        capacity_row(1, 2021, "Solar", 5, "Maule"),
    ]
    facts += [
        capacity_row(1, 2022, "Solar", 5),
        capacity_row(1, 2022, "Solar", 5, "Maule"),
    ]
    assert answer(plausibility.capacity_reconciliation, **star(capacity=facts)) == [
        (1, 2020, "Solar", 10, 10, 7, 0, -3)
    ]


def test_sales_total_overlaps_only_detail_rows_of_same_system(answer):
    facts = [sold(1, 2020, 1, 0), sold(1, 2020, 1, 2, system="sing")]
    facts += [sold(1, 2020, 2, 3, "Total", "SIC"), sold(1, 2020, 2, 1, system="SIC")]
    facts += [sold(1, 2020, 3, 3, "Total", "SIC"), sold(1, 2020, 3, 1, system="sing")]
    assert answer(plausibility.sales_overlaps, **star(sales=facts)) == [
        (1, date(2020, 1, 1), True, False, 2),
        (1, date(2020, 2, 1), False, True, 4),
    ]


def test_sales_gaps_are_bounded_by_observed_months_and_span_years(answer):
    facts = [
        sold(1, 2020, 9, 1),
        sold(1, 2020, 10, 0),
        sold(1, 2020, 10, 0),
        sold(1, 2021, 2, 1),
    ]
    assert answer(
        plausibility.sales_gaps, **star(sales=[*facts, sold(1, 2020, 12, 1, "Total")])
    ) == [(1, 0, 0, date(2020, 11, 1), date(2021, 1, 1), 3)]


def test_sales_outliers_exclude_values_at_threshold_and_sparse_years(answer):
    sales_by_year = {
        2020: ["1.5", 2, 7, 9, 32, 34],
        2021: [1, 8, 8, 8, 99],
        2022: [0, 0, 0, 0, 0, 99],
    }
    facts = [
        sold(1, year, *sale)
        for year, values in sales_by_year.items()
        for sale in enumerate(values, 1)
    ]
    assert answer(plausibility.sales_outliers, **star(sales=facts)) == [
        (1, 1, date(2020, 1, 1), Decimal("1.5"), 8, 0.1875),
        (6, 1, date(2020, 6, 1), 34, 8, 4.25),
    ]
