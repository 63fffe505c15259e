"""Domain constants shared by sheets, staged rows and the warehouse."""

GENERATION = "generation"
SALES = "sales"
CAPACITY = "capacity"
SUBJECTS = (GENERATION, SALES, CAPACITY)

COUNTRY = "Chile"

# The national grid and the two grids that merged into it.
NATIONAL_GRID = "Sistema Eléctrico Nacional"
CENTRAL_GRID = "SIC"
NORTHERN_GRID = "SING"
LEGACY_GRIDS = (CENTRAL_GRID, NORTHERN_GRID)

# Client types. `TOTAL_CLIENT` is a placeholder for a missing breakdown, not a subtotal.
DISTRIBUTOR = "Distribuidor"
FREE_CLIENT = "Libre"
TOTAL_CLIENT = "Total"

# Capacity is reported either for a whole grid (under a placeholder region) or per region.
SYSTEM_LEVEL = "SISTEMA"
REGION_LEVEL = "REGION"
LEVELS = (SYSTEM_LEVEL, REGION_LEVEL)
ALL_REGIONS = "Todas las regiones"
UNCLASSIFIED_ZONE = "Sin clasificar"

MIN_YEAR = 1900
MAX_YEAR = 2100

# Maximum lengths of names and geographic levels in the warehouse, in characters.
MAX_NAME_LENGTH = 100
MAX_LEVEL_LENGTH = 20
