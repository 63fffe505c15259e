"""The warehouse star schema: three fact tables and five shared dimensions.

Schemas, audits, upserts and the DDL for relational databases are all derived from these
declarations. Table and column names are exposed to BI tools, so they stay in Spanish.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from tidygrid.model import terms
from tidygrid.model.inputs import MEASURE_TYPE


@dataclass(frozen=True)
class Field:
    """A column definition. `check` is a SQL check constraint valid in both Spark and databases."""

    name: str
    type: DataType
    nullable: bool = False
    max_length: int | None = None
    default: str | bool | None = None
    check: str | None = None


@dataclass(frozen=True, kw_only=True, eq=False)
class Table:
    """A warehouse table whose first column is its primary key."""

    name: str
    fields: tuple[Field, ...]
    unique_key: tuple[str, ...]

    @property
    def id(self) -> str:
        return self.fields[0].name

    @property
    def columns(self) -> list[str]:
        return [column.name for column in self.fields]

    @property
    def attributes(self) -> list[str]:
        """The columns outside the primary and unique keys, which an upsert overwrites."""
        return [name for name in self.columns[1:] if name not in self.unique_key]

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(f.name, f.type, f.nullable) for f in self.fields]
        )

    def __getitem__(self, column: str) -> Field:
        return self.fields[self.columns.index(column)]


@dataclass(frozen=True, kw_only=True, eq=False)
class Dimension(Table):
    """A dimension table. `described_by` maps attributes to their vocabulary columns."""

    topic: str
    described_by: Mapping[str, str] = field(default_factory=dict)

    @property
    def label(self) -> str:
        """The natural key column used to look up a member for incoming rows."""
        return self.unique_key[-1]


@dataclass(frozen=True, kw_only=True, eq=False)
class Fact(Table):
    """A fact table with one measure per source and combination of dimension members."""

    subject: str
    dimensions: tuple[Dimension, ...]
    item: Dimension

    @property
    def measure(self) -> str:
        return self.fields[-1].name

    @property
    def regional(self) -> bool:
        """Whether the table has region and geographic level columns."""
        return "id_region" in self.columns


def _id_field(name: str) -> Field:
    return Field(name, LongType())


def _text_field(name: str, max_length: int = terms.MAX_NAME_LENGTH, **options) -> Field:
    return Field(name, StringType(), max_length=max_length, **options)


def _bounded_int_field(name: str, min_value: int, max_value: int) -> Field:
    return Field(
        name, IntegerType(), check=f"{name} BETWEEN {min_value} AND {max_value}"
    )


DIM_DATE = Dimension(
    name="dim_date",
    topic="date",
    fields=(
        _id_field("id_date"),
        Field("fecha", DateType()),
        _bounded_int_field("anio", terms.MIN_YEAR, terms.MAX_YEAR),
        _bounded_int_field("trimestre", 1, 4),
        _bounded_int_field("mes", 1, 12),
        _text_field("nombre_mes", 20),
    ),
    unique_key=("fecha",),
)

DIM_SYSTEM = Dimension(
    name="dim_sistema",
    topic="system",
    fields=(
        _id_field("id_sistema"),
        _text_field("nombre_sistema"),
        _text_field("tipo_sistema", nullable=True),
        _text_field("pais", default=terms.COUNTRY),
    ),
    unique_key=("nombre_sistema",),
    described_by={"tipo_sistema": "meaning"},
)

DIM_TECHNOLOGY = Dimension(
    name="dim_tecnologia",
    topic="technology",
    fields=(
        _id_field("id_tecnologia"),
        _text_field("tecnologia"),
        _text_field("categoria_tecnologia", nullable=True),
        _text_field("tipo_recurso", nullable=True),
        Field("es_renovable", BooleanType(), default=False),
    ),
    unique_key=("tecnologia",),
    described_by={
        "categoria_tecnologia": "meaning",
        "tipo_recurso": "detail",
        "es_renovable": "renewable",
    },
)

DIM_CLIENT = Dimension(
    name="dim_tipo_cliente",
    topic="client",
    fields=(
        _id_field("id_tipo_cliente"),
        _text_field("tipo_cliente"),
        _text_field("segmento_cliente", nullable=True),
        _text_field("descripcion", 255, nullable=True),
    ),
    unique_key=("tipo_cliente",),
    described_by={"segmento_cliente": "meaning", "descripcion": "detail"},
)

DIM_REGION = Dimension(
    name="dim_region",
    topic="region",
    fields=(
        _id_field("id_region"),
        _text_field("pais", default=terms.COUNTRY),
        _text_field("zona_geografica", nullable=True, default=terms.UNCLASSIFIED_ZONE),
        _text_field("region"),
    ),
    unique_key=("pais", "region"),
    described_by={"zona_geografica": "meaning"},
)


def _build_fact(
    name: str,
    *,
    subject: str,
    id_column: str,
    item: Dimension,
    measure: str,
    regional: bool = False,
) -> Fact:
    dimensions = (DIM_DATE, DIM_SYSTEM, item, *([DIM_REGION] if regional else []))
    grain = ("source_id", *(dimension.id for dimension in dimensions))
    level_field = _text_field(
        "nivel_geografico",
        terms.MAX_LEVEL_LENGTH,
        check=f"nivel_geografico IN ('{terms.SYSTEM_LEVEL}', '{terms.REGION_LEVEL}')",
    )
    fields = (
        _id_field(id_column),
        *map(_id_field, grain),
        *([level_field] if regional else []),
        Field(measure, MEASURE_TYPE, check=f"{measure} >= 0"),
    )
    return Fact(
        name=name,
        fields=fields,
        unique_key=grain,
        subject=subject,
        dimensions=dimensions,
        item=item,
    )


FACT_GENERATION = _build_fact(
    "fact_generacion_electrica",
    subject=terms.GENERATION,
    id_column="id_generacion",
    item=DIM_TECHNOLOGY,
    measure="energia_generada_gwh",
)

FACT_SALES = _build_fact(
    "fact_ventas_energia",
    subject=terms.SALES,
    id_column="id_venta",
    item=DIM_CLIENT,
    measure="energia_vendida_gwh",
)

FACT_CAPACITY = _build_fact(
    "fact_capacidad_instalada",
    subject=terms.CAPACITY,
    id_column="id_capacidad",
    item=DIM_TECHNOLOGY,
    measure="capacidad_instalada_mw",
    regional=True,
)

DIMENSIONS = (DIM_DATE, DIM_SYSTEM, DIM_TECHNOLOGY, DIM_CLIENT, DIM_REGION)
FACTS = (FACT_GENERATION, FACT_SALES, FACT_CAPACITY)
TABLES = (*DIMENSIONS, *FACTS)

# The fact tables of the national star schema, aggregated across all sources.
NATIONAL_FACTS = tuple(
    replace(
        fact,
        fields=tuple(column for column in fact.fields if column.name != "source_id"),
        unique_key=tuple(dimension.id for dimension in fact.dimensions),
    )
    for fact in FACTS
)
