"""Parse a MySQL dump into typed tables without a database.

Newlines in string literals are escaped, so a semicolon at the end of a line always terminates a
statement. Spark can therefore split even a single large file across tasks, which parse statements
into rows with built-in functions. Only the table definitions are parsed on the driver.
"""

import operator
import re
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidygrid.errors import IncompleteDumpError, MissingInputError
from tidygrid.session import map_concurrently
from tidygrid.sources import files
from tidygrid.sources.dump_writer import ESCAPES
from tidygrid.sources.scratch import Scratch
from tidygrid.sources.store import TableStore

# Possessive quantifiers prevent Java regex stack overflows on long strings and statements.
_QUOTED_STRING_PATTERN = r"'(?:[^'\\]++|\\.|'')*+'"
_TUPLE_PATTERN = rf"\((?:[^'()]++|{_QUOTED_STRING_PATTERN})*+\)"
_VALUE_PATTERN = rf"{_QUOTED_STRING_PATTERN}|[^\s,()']++"
_TUPLE_LIST_PATTERN = rf"\A{_TUPLE_PATTERN}(?:\s*+,\s*+{_TUPLE_PATTERN})*+\s*+;?\s*+\z"
_LEADING_COMMENTS_PATTERN = r"\A(?:\s++|--[^\n]*+)*+"
_INSERT_PATTERN = r"(?i)\A(?:INSERT|REPLACE)[ A-Z]*? INTO `?(\w+)`?\s*(?:\(([^)]*)\))?\s*(?:VALUES\s*)?"
_CREATE_TABLE_PATTERN = r"(?i)\ACREATE TABLE (?:IF NOT EXISTS )?`?(\w+)"
_COLUMN_PATTERN = re.compile(
    r"^\s*`(\w+)` (\w+)(\([\d, ]+\))?( unsigned)?(.*)", re.MULTILINE
)

# Header pattern -> footer pattern. Their match counts are equal in a complete file.
_HEADER_FOOTER_PATTERNS = {
    r"(?m)^-- (MySQL|MariaDB) dump": r"(?m)^-- Dump completed",
    r"SET @OLD_SQL_MODE=": r"SET SQL_MODE=@OLD_SQL_MODE",
    r"(?m)^LOCK TABLES": r"(?m)^UNLOCK TABLES",
}

# Decimals keep their precision and scale; all other unlisted types are read as strings.
_MYSQL_TO_SPARK_TYPES = {
    "tinyint(1)": "boolean",
    "tinyint": "int",
    "smallint": "int",
    "mediumint": "int",
    "int": "int",
    "int unsigned": "bigint",
    "bigint": "bigint",
    "bigint unsigned": "decimal(20, 0)",
    "float": "float",
    "double": "double",
    "date": "date",
    "datetime": "timestamp_ntz",
    "timestamp": "timestamp_ntz",
}

_OTHER = "other-statements"
_BROKEN = "broken-statements"


class DumpReader:
    """Reader for selected tables in a MySQL dump file or a `write_dump` directory.

    The dump is scanned once and written to `scratch`, partitioned by table. Raises
    `IncompleteDumpError` if a file is truncated, a table is missing or a row count differs from
    the declared count. Truncation between statements cannot be detected in a dump without
    comments, settings or locks.
    """

    def __init__(
        self, spark: SparkSession, path: str, names: Sequence[str], scratch: Scratch
    ) -> None:
        records_df = _split_statements(_read_statements(spark, path), names)
        self._spark = spark
        self._parts = TableStore(spark, scratch.new_path()).write_parts(
            "dump", records_df, "part"
        )
        non_inserts_df = self.tuples(_OTHER)
        corrupt_files_df = (
            self.tuples(_BROKEN)
            .select("file")
            .union(_find_truncated_files(non_inserts_df))
        )
        if first_corrupt := corrupt_files_df.first():
            raise IncompleteDumpError(f"{first_corrupt.file} is cut off or damaged.")
        self.schemas = _parse_table_schemas(non_inserts_df, names)
        if missing_tables := [name for name in names if name not in self.schemas]:
            raise IncompleteDumpError(
                f"The dump in {path} does not define {', '.join(missing_tables)}."
            )
        declared_counts = _parse_declared_row_counts(non_inserts_df, names)
        actual_counts = map_concurrently(
            spark, lambda name: self.tuples(name).count(), declared_counts
        )
        if mismatched := [
            name
            for name, count in zip(declared_counts, actual_counts)
            if count != declared_counts[name]
        ]:
            raise IncompleteDumpError(
                f"The dump in {path} has not all rows of {', '.join(mismatched)}."
            )

    def tuples(self, name: str) -> DataFrame:
        """Return a table's rows as raw SQL tuples in the `text` column."""
        return self._parts.only([name]).read(self._spark)

    def typed(self, name: str) -> DataFrame:
        """Return each row's raw `text`, parsed `row` struct and schema validity flag `fits`."""
        schema = self.schemas[name]
        column_count = F.coalesce(F.array_size("named"), F.lit(len(schema)))
        values = []
        checks = [F.size("tokens") == column_count]
        for index, field in enumerate(schema):
            insert_index = F.array_position("named", field.name).cast("int") - 1
            token = F.nullif(
                F.get("tokens", F.coalesce(insert_index, F.lit(index))), F.lit("NULL")
            )
            value = _parse_sql_literal(token, field.dataType.typeName()).try_cast(
                field.dataType
            )
            values.append(value.alias(field.name))
            checks.append(value.isNotNull() | (token.isNull() & F.lit(field.nullable)))
        tokens = F.regexp_extract_all("text", F.lit(_VALUE_PATTERN), 0)
        matches_schema = reduce(operator.and_, checks)
        tokenized_df = self.tuples(name).withColumn("tokens", tokens)
        return tokenized_df.select(
            "text", F.struct(*values).alias("row"), matches_schema.alias("fits")
        )


def _read_statements(spark: SparkSession, path: str) -> DataFrame:
    """Read each raw `statement`, its `body` without leading comments, and its source `file`."""
    if not files.exists(spark, path):
        raise MissingInputError(f"There is no dump in {path}.")
    head, tail = files.read_head_and_tail(spark, path, 4096) or (b"", b"")
    if not re.search(rb"(\A|;|(?m:^)--[^\n]*)\s*\Z", tail):
        raise IncompleteDumpError(f"{path} ends inside a statement.")
    terminator = ";\r\n" if b"\r\n" in head else ";\n"
    return spark.read.text(path, lineSep=terminator, recursiveFileLookup=True).select(
        F.col("value").alias("statement"),
        F.regexp_replace("value", _LEADING_COMMENTS_PATTERN, "").alias("body"),
        F.col("_metadata.file_path").alias("file"),
    )


def _split_statements(statements_df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Explode the requested tables' INSERTs into one (part, text, named, file) row per tuple.

    Non-INSERT statements and malformed INSERTs are passed through unsplit.
    """
    insert_cols = F.regexp_extract_all(
        F.regexp_extract("head", _INSERT_PATTERN, 2), F.lit(r"\w+"), 0
    )
    parsed_df = statements_df.withColumn(
        "head", F.regexp_extract("body", _INSERT_PATTERN, 0)
    ).withColumns(
        {
            "target": F.regexp_extract("head", _INSERT_PATTERN, 1),
            "named": F.when(F.size(insert_cols) > 0, insert_cols),
            "tuples": F.substr("body", F.length("head") + 1),
        }
    )
    partition_key = (
        F.when(F.col("target") == "", _OTHER)
        .when(F.col("tuples").rlike(_TUPLE_LIST_PATTERN), F.col("target"))
        .otherwise(_BROKEN)
    )
    is_passthrough = F.col("part").isin(_OTHER, _BROKEN)
    tuples = F.when(
        F.col("part").isin(*names),
        F.regexp_extract_all("tuples", F.lit(_TUPLE_PATTERN), 0),
    )
    texts = F.when(is_passthrough, F.array("statement")).otherwise(tuples)
    source_file = F.when(is_passthrough, F.col("file"))
    classified_df = parsed_df.withColumn("part", partition_key)
    return classified_df.select(
        "part", F.explode(texts).alias("text"), "named", source_file.alias("file")
    )


def _find_truncated_files(non_inserts_df: DataFrame) -> DataFrame:
    def count_matches(pattern: str) -> Column:
        return F.sum(F.regexp_count("text", F.lit(pattern)))

    is_complete = reduce(
        operator.and_,
        (
            count_matches(header) == count_matches(footer)
            for header, footer in _HEADER_FOOTER_PATTERNS.items()
        ),
    )
    return (
        non_inserts_df.groupBy("file")
        .agg(is_complete.alias("closed"))
        .where("NOT closed")
        .select("file")
    )


def _parse_table_schemas(
    non_inserts_df: DataFrame, names: Sequence[str]
) -> dict[str, StructType]:
    table_name = F.regexp_extract(
        F.regexp_replace("text", _LEADING_COMMENTS_PATTERN, ""),
        _CREATE_TABLE_PATTERN,
        1,
    )
    ddl_df = (
        non_inserts_df.where(table_name.isin(*names))
        .groupBy(table_name)
        .agg(F.max("text"))
    )
    return {
        table_name: _parse_create_table(ddl) for table_name, ddl in ddl_df.collect()
    }


def _parse_create_table(ddl: str) -> StructType:
    def format_column_ddl(
        name: str, mysql_type: str, type_args: str, unsigned: str, modifiers: str
    ) -> str:
        mysql_type = mysql_type.lower()
        mapped_type = (
            _MYSQL_TO_SPARK_TYPES.get(mysql_type + type_args)
            or _MYSQL_TO_SPARK_TYPES.get(mysql_type + unsigned)
            or _MYSQL_TO_SPARK_TYPES.get(mysql_type)
        )
        spark_type = mapped_type or (
            mysql_type + type_args if mysql_type == "decimal" else "string"
        )
        return f"`{name}` {spark_type}{' NOT NULL' if 'NOT NULL' in modifiers else ''}"

    return StructType.fromDDL(
        ", ".join(format_column_ddl(*groups) for groups in _COLUMN_PATTERN.findall(ddl))
    )


def _parse_declared_row_counts(
    non_inserts_df: DataFrame, names: Sequence[str]
) -> dict[str, int]:
    table_name, row_count = (
        F.regexp_extract("text", r"-- Rows in `(\w+)`: (\d+)", group)
        for group in (1, 2)
    )
    counts_df = (
        non_inserts_df.where(table_name.isin(*names))
        .groupBy(table_name)
        .agg(F.max(row_count.try_cast("bigint")))
    )
    return dict(counts_df.collect())


def _parse_sql_literal(token: Column, type_name: str) -> Column:
    """Unquote and unescape a SQL literal.

    Strings are split on escaped backslashes first, so those cannot escape the next character.
    """
    if type_name != "string":
        return F.btrim(token, F.lit("'"))
    control_escapes = {c: code for c, code in ESCAPES.items() if c != code} | {
        "\t": "t",
        "\b": "b",
    }

    def unescape(segment: Column) -> Column:
        for character, code in control_escapes.items():
            segment = F.replace(segment, F.lit(f"\\{code}"), F.lit(character))
        return F.regexp_replace(segment, r"\\(.)|'(')", "$1$2")

    segments = F.split(F.substring(token, 2, F.length(token) - 2), r"\\\\")
    text = F.array_join(F.transform(segments, unescape), "\\")
    return F.when(token.startswith("'"), text).otherwise(token)
