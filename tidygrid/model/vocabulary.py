"""Default lookup rules, used when no `vocabulary` table is supplied."""

from tidygrid.model import terms

# Normalized header key (case and accents folded, asterisks removed) -> canonical technology name.
ALIASES = {
    "hidrico": "Hidráulica",
    "hidraulica": "Hidráulica",
    "hidroelectrica": "Hidráulica",
    "carbon": "Carbón",
    "diesel": "Diésel",
    "petroleo": "Diésel",
    "gas": "Gas Natural",
    "gas natural": "Gas Natural",
    "eolico": "Eólica",
    "eolica": "Eólica",
    "solar": "Solar",
    "termosolar": "Termosolar",
    "geotermico": "Geotérmica",
    "geotermica": "Geotérmica",
    "otros": "Otros térmicos",
    "otros termicos": "Otros térmicos",
    "fuel oil": "Fuel Oil",
    "petcoke": "Petcoke",
    "cogeneracion": "Cogeneración",
    "biogas": "Biogás",
    "biomasa": "Biomasa",
}

# Technology -> (category, resource, renewable flag).
TECHNOLOGIES = {
    "Hidráulica": ("Renovable convencional", "Agua", True),
    "Eólica": ("Renovable no convencional", "Viento", True),
    "Solar": ("Renovable no convencional", "Sol", True),
    "Termosolar": ("Renovable no convencional", "Sol", True),
    "Geotérmica": ("Renovable no convencional", "Geotermia", True),
    "Biogás": ("Renovable no convencional", "Biogás", True),
    "Biomasa": ("Renovable no convencional", "Biomasa", True),
    "Carbón": ("Térmica fósil", "Carbón", False),
    "Diésel": ("Térmica fósil", "Derivado del petróleo", False),
    "Gas Natural": ("Térmica fósil", "Gas natural", False),
    "Fuel Oil": ("Térmica fósil", "Derivado del petróleo", False),
    "Petcoke": ("Térmica fósil", "Derivado del petróleo", False),
    "Cogeneración": ("Térmica", "Mixto", False),
    "Otros térmicos": ("Térmica", "Mixto", False),
}

# Grid -> grid type.
SYSTEMS = {
    terms.NATIONAL_GRID: "Nacional consolidado",
    terms.CENTRAL_GRID: "Sistema interconectado histórico",
    terms.NORTHERN_GRID: "Sistema interconectado histórico",
}

# Client type -> (segment, description).
CLIENTS = {
    terms.DISTRIBUTOR: ("Regulado", "Entregas a redes de reparto con tarifa fijada."),
    terms.FREE_CLIENT: (
        "No regulado",
        "Entregas a grandes consumos con precio pactado.",
    ),
    terms.TOTAL_CLIENT: (
        "Agregado",
        "Cifra única cuando la planilla no separa clientes.",
    ),
}

# Region (exact spelling) -> zone, listed from north to south.
ZONES = {
    "Arica y Parinacota": "Norte",
    "Tarapacá": "Norte",
    "Antofagasta": "Norte",
    "Atacama": "Norte",
    "Coquimbo": "Norte Chico",
    "Valparaíso": "Centro",
    "Metropolitana": "Centro",
    "O'Higgins": "Centro",
    "Maule": "Centro Sur",
    "Ñuble": "Centro Sur",
    "Biobío": "Centro Sur",
    "La Araucanía": "Sur",
    "Los Ríos": "Sur",
    "Los Lagos": "Sur",
    terms.ALL_REGIONS: "Nacional",
}


def build_default_vocabulary() -> list[tuple]:
    """Return the default lookup rules as rows of the vocabulary table."""
    return [
        *((key, "alias", name, None, None) for key, name in ALIASES.items()),
        *(
            (name, "technology", *attributes)
            for name, attributes in TECHNOLOGIES.items()
        ),
        *(
            (name, "system", grid_type, None, None)
            for name, grid_type in SYSTEMS.items()
        ),
        *((name, "client", *attributes, None) for name, attributes in CLIENTS.items()),
        *((name, "region", zone, None, None) for name, zone in ZONES.items()),
    ]
