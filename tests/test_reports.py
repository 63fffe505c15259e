"""Test reports on small fact tables against hand-calculated results."""

from datetime import date

import pytest

from tests.stars import SEN, TECHNOLOGIES, generated, capacity_row, sold, star
from tidygrid.plans.reports import balance, capacity, dashboard, generation, sales


def test_growth_rate_is_null_when_prior_year_is_missing_or_zero(answer):
    gwh_by_year = {2018: 0, 2019: 4, 2020: 5, 2022: 8}
    facts = [generated(1, year, "Solar", gwh) for year, gwh in gwh_by_year.items()]
    facts += [
        generated(2, 2021, "Solar", 6),
        generated(2, 2021, "Solar", -2),
        (2, 999, 0, 0, 50),
    ]
    assert answer(generation.generation_trend, **star(facts)) == [
        (None, 2018, 0, None, None),
        (None, 2019, 4, 4, None),
        (None, 2020, 5, 1, 0.25),
        (None, 2021, 4, -1, -0.2),
        (None, 2022, 8, 4, 1),
        (1, 2018, 0, None, None),
        (1, 2019, 4, 4, None),
        (1, 2020, 5, 1, 0.25),
        (1, 2022, 8, None, None),
        (2, 2021, 4, None, None),
    ]


def test_renewable_share_is_null_when_annual_total_is_zero(answer):
    facts = [generated(1, 2020, "Solar", 1), generated(2, 2020, "Carbón", 3)]
    facts += [generated(1, 2021, "Solar", 2), generated(1, 2021, "Carbón", -2)]
    assert answer(generation.renewable_share, **star(facts)) == [
        (2020, False, 3, 0.75),
        (2020, True, 1, 0.25),
        (2021, False, -2, None),
        (2021, True, 2, None),
    ]


def test_top_technologies_breaks_ties_by_name_and_reports_share_of_overall_total(
    answer,
):
    facts = [
        generated(1, 2020, name, 5 if name == "Solar" else 1) for name in TECHNOLOGIES
    ]
    ranking = [
        ("Solar", 5, 0.5),
        *((name, 1, 0.1) for name in sorted(TECHNOLOGIES)[:4]),
    ]
    assert answer(generation.top_technologies, **star(facts)) == [
        (year, rank, *row)
        for year in (None, 2020)
        for rank, row in enumerate(ranking, 1)
    ]


def test_top_sources_breaks_ties_by_id_and_excludes_non_positive_totals(answer):
    gwh_by_source = dict.fromkeys(range(1, 12), 1) | {20: 5, 21: -3, 22: 0}
    facts = [
        generated(source, 2020, "Solar", gwh) for source, gwh in gwh_by_source.items()
    ]
    assert [row[2:] for row in answer(generation.top_sources, **star(facts))] == [
        (1, 20, 5, 5 / 16, 5 / 16),
        *(
            (source + 1, source, 1, 1 / 16, (5 + source) / 16)
            for source in range(1, 10)
        ),
    ]


def test_renewable_crossover_requires_majority_and_resets_streak_on_missing_year(
    answer,
):
    facts = [generated(1, year, "Solar", 1) for year in (2018, 2019, 2020, 2022, 2023)]
    facts += [generated(1, 2018, "Carbón", 1), generated(2, 2020, "Solar", 0)]
    assert answer(generation.renewable_crossover, **star(facts)) == [
        (1, 5, 4, 2019, 2, 2019),
        (2, 1, 0, None, 0, None),
    ]


def test_cube_distinguishes_null_values_from_subtotals(answer):
    facts = [generated(1, 2020, "Solar", 3), generated(1, 2020, "Carbón", 2)]
    cube = answer(
        generation.generation_cube, **star([*facts, generated(2, 2020, "Carbón", 0)])
    )
    assert len(cube) == 12
    assert [row for row in cube if row[0] in (5, 7)] == [
        (5, None, None, None, 2, 1),
        (5, None, "Renovable", None, 3, 1),
        (7, None, None, None, 5, 1),
    ]


def test_sales_trend_derives_periods_from_date_and_counts_distinct_sources(answer):
    facts = [sold(1, 2020, 3, 1), sold(1, 2020, 4, 2, "Total"), sold(2, 2020, 4, 4)]
    assert answer(sales.sales_trend, **star(sales=facts)) == [
        ("all", None, None, None, 7, 2),
        ("month", 2020, 1, 3, 1, 1),
        ("month", 2020, 2, 4, 6, 2),
        ("quarter", 2020, 1, None, 1, 1),
        ("quarter", 2020, 2, None, 6, 2),
        ("year", 2020, None, None, 7, 2),
    ]


def test_sales_by_client_treats_total_as_regular_client_type(answer):
    facts = [
        sold(1, 2020, 1, 1, "Total"),
        sold(1, 2020, 2, 1),
        sold(1, 2020, 3, 2),
        sold(1, 2021, 1, 0),
    ]
    assert answer(sales.sales_by_client, **star(sales=facts)) == [
        (2020, "Libre", 3, 1, 0.75),
        (2020, "Total", 1, 1, 0.25),
        (2021, "Libre", 0, 1, None),
    ]


def test_rolling_year_window_spans_calendar_months_not_rows(answer):
    facts = [
        sold(1, 2020, 1, 4),
        sold(1, 2020, 2, 0),
        sold(1, 2021, 1, 6),
        sold(1, 2021, 2, 1),
    ]
    assert answer(sales.sales_rolling_year, **star(sales=facts)) == [
        (1, date(2020, 1, 1), 4, 4, 4, 1, None),
        (1, date(2020, 2, 1), 0, 4, 4, 2, None),
        (1, date(2021, 1, 1), 6, 6, 6, 2, 0.5),
        (1, date(2021, 2, 1), 1, 7, 7, 2, None),
    ]


def test_seasonality_uses_only_years_with_twelve_positive_months(answer):
    january_gwh_by_year = {2020: 13, 2021: 1, 2022: 0}
    facts = [
        sold(1, year, month, gwh if month == 1 else 1)
        for year, gwh in january_gwh_by_year.items()
        for month in range(1, 13)
    ]
    assert answer(sales.sales_seasonality, **star(sales=facts)) == [
        (1, 1, 2, 3.75, 1, 6.5),
        *((1, month, 2, 0.75, 0.5, 1) for month in range(2, 13)),
    ]


PLANTS = [
    capacity_row(1, 2020, "Solar", 1, "Maule"),
    capacity_row(2, 2020, "Solar", 2, "Maule"),
    capacity_row(1, 2020, "Biomasa", 1, "Maule"),
    capacity_row(1, 2020, "Solar", 3, "Biobío"),
    capacity_row(1, 2020, "Solar", 0, "Atacama"),
    capacity_row(1, 2020, "Solar", 6),
    capacity_row(1, 2020, "Carbón", 2),
    capacity_row(1, 2020, "Solar", 0, "SIC"),
]


def test_region_and_system_capacity_are_reported_separately(answer):
    assert answer(capacity.capacity_by_region, **star(capacity=PLANTS)) == [
        (2020, None, "Atacama", "Solar", 0, None),
        (2020, None, "Biobío", "Solar", 3, 1),
        (2020, None, "Maule", "Biomasa", 1, 0.25),
        (2020, None, "Maule", "Solar", 3, 0.75),
    ]
    assert answer(capacity.capacity_by_system, **star(capacity=PLANTS)) == [
        (2020, "SIC", "Solar", 0, None),
        (2020, SEN, "Carbón", 2, 0.25),
        (2020, SEN, "Solar", 6, 0.75),
    ]


def test_concentration_breaks_ties_by_name_and_excludes_zero_capacity_regions(answer):
    assert answer(capacity.capacity_concentration, **star(capacity=PLANTS)) == [
        (2020, "Biomasa", 1, 1, "Maule", 1, 1),
        (2020, "Solar", 2, 6, "Biobío", 0.5, 0.5),
    ]


def test_region_matrix_distinguishes_zero_from_null(answer):
    matrix = answer(capacity.capacity_region_matrix, **star(capacity=PLANTS))
    assert [(row[0], row[2], row[4], row[8], *row[-2:]) for row in matrix] == [
        (1, "Atacama", None, 0, None, 0),
        (1, "Biobío", None, 3, None, 3),
        (1, "Maule", None, 1, 1, 2),
        (2, "Maule", None, 2, None, 2),
    ]


def test_additions_require_consecutive_years_and_are_not_netted_against_retirements(
    answer,
):
    capacity_by_source = {
        1: {2020: 5, 2021: 8, 2023: 9},
        2: {2020: 4, 2021: 3},
        3: {2020: 1, 2021: 1},
        4: {2021: 7},
    }
    facts = [
        capacity_row(source, year, "Solar", mw, "Maule")
        for source, mw_by_year in capacity_by_source.items()
        for year, mw in mw_by_year.items()
    ]
    assert answer(capacity.capacity_additions, **star(capacity=facts)) == [
        (2021, "Maule", "Solar", 3, 3, 1, 2)
    ]


def test_capacity_factor_handles_leap_years_and_is_not_capped(answer):
    gwh_by_year = {2020: "8.784", 2021: "17.52", 2022: 1, 2023: 1}
    capacity_facts = [
        capacity_row(1, year, "Solar", mw)
        for year, mw in {2020: 2, 2021: 1, 2022: 0}.items()
    ]
    capacity_facts += [
        capacity_row(1, 2020, "Solar", 9, "SIC"),
        capacity_row(1, 2023, "Solar", 9, "Maule"),
    ]
    tables = star(
        [generated(1, year, "Solar", gwh) for year, gwh in gwh_by_year.items()],
        (),
        capacity_facts,
    )
    assert [row[-2:] for row in answer(balance.capacity_factor, **tables)] == [
        (2, pytest.approx(0.5)),
        (1, pytest.approx(2)),
        (0, None),
        (None, None),
    ]


def test_energy_balance_includes_years_with_only_generation_or_sales(answer):
    generation_facts = [
        generated(1, year, "Solar", gwh)
        for year, gwh in {2020: 8, 2021: 0, 2022: 1}.items()
    ]
    sales_facts = [
        sold(1, 2020, 1, 1),
        sold(1, 2020, 1, 1, "Total"),
        sold(1, 2021, 5, 3),
        sold(1, 2023, 1, 4),
    ]
    assert answer(balance.energy_balance, **star(generation_facts, sales_facts)) == [
        (1, 2020, 8, 2, 1, 6, 0.25),
        (1, 2021, 0, 3, 1, -3, None),
        (1, 2022, 1, None, 0, None, None),
        (1, 2023, None, 4, 1, None, None),
    ]


def test_star_join_preserves_dimension_attributes_and_drops_orphan_facts(answer):
    (row,) = answer(
        dashboard.star_join, **star([generated(7, 2020, "Solar", -1), (7, 0, 9, 0, 1)])
    )
    assert row == (
        *(
            "generation",
            1,
            7,
            date(2020, 12, 31),
            2000,
            1,
            1,
            "Enero",
            SEN,
            None,
            "Chile",
        ),
        *("Solar", "Renovable", "Recurso", True, None, None, None, None, -1),
    )
