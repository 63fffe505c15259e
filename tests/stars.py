"""Builders for a star schema small enough to verify by hand, with dimensions looked up by name."""

from collections.abc import Sequence
from datetime import date
from decimal import Decimal

from tidygrid.model.terms import NATIONAL_GRID

SEN = NATIONAL_GRID

# Each dimension member's surrogate key is its list index.
DATES = [
    day
    for year in range(2018, 2026)
    for day in (*(date(year, month, 1) for month in range(1, 13)), date(year, 12, 31))
]
SYSTEMS = [SEN, "SIC", "sing"]
TECHNOLOGIES = ["Solar", "Eólica", "Carbón", "Diésel", "Gas Natural", "Biomasa"]
RENEWABLE = {"Solar", "Eólica", "Biomasa"}
CLIENTS = ["Libre", "Distribuidor", "Total"]
REGIONS = ["Todas las regiones", "Maule", "Biobío", "Atacama"]


def generated(source_id: int, year: int, technology: str, gwh: object) -> tuple:
    return (
        source_id,
        DATES.index(date(year, 12, 31)),
        0,
        TECHNOLOGIES.index(technology),
        Decimal(gwh),
    )


def sold(
    source_id: int,
    year: int,
    month: int,
    gwh: object,
    client: str = "Libre",
    system: str = SEN,
) -> tuple:
    date_id = DATES.index(date(year, month, 1))
    return (
        source_id,
        date_id,
        SYSTEMS.index(system),
        CLIENTS.index(client),
        Decimal(gwh),
    )


def capacity_row(
    source_id: int, year: int, technology: str, mw: object, location: str = SEN
) -> tuple:
    """Build a capacity fact: system-level if `location` is in SYSTEMS, otherwise region-level."""
    is_system = location in SYSTEMS
    return (
        source_id,
        DATES.index(date(year, 12, 31)),
        SYSTEMS.index(location) if is_system else 0,
        TECHNOLOGIES.index(technology),
        0 if is_system else REGIONS.index(location),
        "SISTEMA" if is_system else "REGION",
        Decimal(mw),
    )


def star(
    generation: Sequence = (), sales: Sequence = (), capacity: Sequence = ()
) -> dict:
    """Build the eight tables. Fact IDs start at 1, and all stored calendar attributes are stale."""

    def assign_ids(facts: Sequence) -> list[tuple]:
        return [(fact_id, *fact) for fact_id, fact in enumerate(facts, 1)]

    return {
        "dim_date": [(key, day, 2000, 1, 1, "Enero") for key, day in enumerate(DATES)],
        "dim_sistema": [(key, name, None, "Chile") for key, name in enumerate(SYSTEMS)],
        "dim_tecnologia": [
            (
                key,
                name,
                "Renovable" if name in RENEWABLE else None,
                "Recurso",
                name in RENEWABLE,
            )
            for key, name in enumerate(TECHNOLOGIES)
        ],
        "dim_tipo_cliente": [
            (key, name, None, None) for key, name in enumerate(CLIENTS)
        ],
        "dim_region": [(key, "Chile", None, name) for key, name in enumerate(REGIONS)],
        "fact_generacion_electrica": assign_ids(generation),
        "fact_ventas_energia": assign_ids(sales),
        "fact_capacidad_instalada": assign_ids(capacity),
    }
