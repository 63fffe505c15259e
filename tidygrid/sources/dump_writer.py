"""Export the warehouse as a MySQL dump.

    <output_dir>/schema.sql                DROP and CREATE statements, with declared row counts
    <output_dir>/rows/<table>/part-*.txt   INSERT statements, ordered by ID

Executors write the data files. Each file sets its own session variables, so once the schema is
applied they can be loaded in any order or in parallel. The schema is written last, so an
interrupted dump has no schema file.
"""

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, StringType

from tidygrid.errors import ConcurrentUpdateError
from tidygrid.model.star import TABLES, Fact, Field, Table
from tidygrid.operators.ranges import KeySample, range_index
from tidygrid.session import map_concurrently
from tidygrid.sources import files
from tidygrid.sources.ddl import excess_widths
from tidygrid.sources.tables import Tables

STATEMENT_ROWS = 1000
FILE_ROWS = 2_000_000

# Special character -> escape code that follows the backslash in a string literal.
ESCAPES = {"\\": "\\", "'": "'", '"': '"', "\0": "0", "\n": "n", "\r": "r", "\x1a": "Z"}

DUMP_HEADER = """-- MySQL dump written by tidygrid
SET NAMES utf8mb4;
SET @OLD_SQL_MODE=@@SQL_MODE, SQL_MODE='NO_AUTO_VALUE_ON_ZERO';
SET @OLD_FOREIGN_KEY_CHECKS=@@FOREIGN_KEY_CHECKS, FOREIGN_KEY_CHECKS=0;"""

DUMP_FOOTER = """SET FOREIGN_KEY_CHECKS=@OLD_FOREIGN_KEY_CHECKS;
SET SQL_MODE=@OLD_SQL_MODE;
-- Dump completed"""

# Keeps three VARCHAR columns within MySQL's row size limit.
_MAX_VARCHAR_LENGTH = 5000


def write_dump(tables: Tables, output_dir: str) -> None:
    """Dump all eight tables to a new directory, including invalid rows."""
    spark = tables[TABLES[0].name].sparkSession
    if files.exists(spark, f"{output_dir}/schema.sql"):
        raise ConcurrentUpdateError(f"There is a dump in {output_dir} already.")

    def dump_table(table: Table) -> str:
        df = tables[table.name]
        row_count = _write_rows(table, df, f"{output_dir}/rows/{table.name}")
        ddl = definition(table, excess_widths(table, df))
        return f"-- Rows in `{table.name}`: {row_count}\n{ddl}"

    sections = [DUMP_HEADER, *map_concurrently(spark, dump_table, TABLES), DUMP_FOOTER]
    files.create_text_atomically(
        spark, f"{output_dir}/schema.sql", "\n\n".join(sections) + "\n"
    )


def definition(table: Table, column_widths: dict[str, int]) -> str:
    """Build DDL to recreate a table, without UNIQUE or CHECK constraints that rows may violate."""

    def format_column_ddl(column: Field) -> str:
        mysql_type = (
            "tinyint(1)" if column.type == BooleanType() else column.type.simpleString()
        )
        if width := column_widths.get(column.name, column.max_length):
            mysql_type = (
                f"varchar({width})" if width <= _MAX_VARCHAR_LENGTH else "longtext"
            )
        return f"`{column.name}` {mysql_type} {'DEFAULT NULL' if column.nullable else 'NOT NULL'}"

    lines = [*map(format_column_ddl, table.fields), f"PRIMARY KEY (`{table.id}`)"]
    for dimension in table.dimensions if isinstance(table, Fact) else ():
        lines.append(
            f"FOREIGN KEY (`{dimension.id}`) REFERENCES `{dimension.name}` (`{dimension.id}`)"
        )
    body = ",\n  ".join(lines)
    return (
        f"DROP TABLE IF EXISTS `{table.name}`;\nCREATE TABLE `{table.name}` (\n  {body}\n)"
        " ENGINE=InnoDB DEFAULT CHARSET=utf8mb4 COLLATE=utf8mb4_unicode_ci;"
    )


def format_sql_tuple(table: Table) -> Column:
    """Format a row as a VALUES tuple for an INSERT statement."""
    return F.concat(
        F.lit("("),
        F.concat_ws(",", *map(_format_sql_literal, table.fields)),
        F.lit(")"),
    )


def _format_sql_literal(column: Field) -> Column:
    value = F.col(column.name)
    text = (value.cast("int") if column.type == BooleanType() else value).cast("string")
    if column.type == StringType():
        for character, code in ESCAPES.items():
            text = F.replace(text, F.lit(character), F.lit(f"\\{code}"))
    if column.type in (StringType(), DateType()):
        text = F.concat(F.lit("'"), text, F.lit("'"))
    return F.coalesce(text, F.lit("NULL"))


def _write_rows(table: Table, rows: DataFrame, output_dir: str) -> int:
    """Write batched INSERT statements and return the row count.

    Range partitioning by ID groups the rows into both files and statements with a single shuffle.
    """
    lower_bounds = KeySample.of(rows.select(table.id), FILE_ROWS).even_ranges()
    tuples_df = rows.select(
        range_index(table.id, lower_bounds).alias("file"),
        F.struct(table.id, format_sql_tuple(table).alias("text")).alias("tuple"),
    ).repartitionById(len(lower_bounds), "file")
    row_number = F.row_number().over(
        Window.partitionBy("file").orderBy(f"tuple.{table.id}")
    )
    values = F.array_join(F.sort_array(F.collect_list("tuple"))["text"], ",")
    statements_df = (
        tuples_df.withColumn("number", F.ceil(row_number / STATEMENT_ROWS))
        .groupBy("file", "number")
        .agg(values.alias("values"), F.count("*").alias("rows"))
    )
    is_last = (
        F.lead("number").over(Window.partitionBy("file").orderBy("number")).isNull()
    )
    lines = F.concat_ws(
        "\n",
        F.when(F.col("number") == 1, DUMP_HEADER),
        F.concat(F.lit(f"INSERT INTO `{table.name}` VALUES "), "values", F.lit(";")),
        F.when(is_last, DUMP_FOOTER),
    )
    observation = Observation()
    observed_df = statements_df.withColumn("lines", lines).observe(
        observation, F.sum("rows").alias("rows")
    )
    observed_df.select("lines").write.text(output_dir)
    return observation.get["rows"] or 0
