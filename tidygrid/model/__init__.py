"""The data model: domain terms, input schemas, the star schema and the vocabulary."""

from tidygrid.model.inputs import INPUT_SCHEMAS
from tidygrid.model.star import TABLES

DECLARED_SCHEMAS = INPUT_SCHEMAS | {table.name: table.schema for table in TABLES}
