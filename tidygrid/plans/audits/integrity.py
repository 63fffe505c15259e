"""Integrity checks for rows that violate warehouse constraints or contradict the vocabulary."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidygrid.functions.text import folded
from tidygrid.model.star import DIM_DATE, DIMENSIONS, FACTS, TABLES, Dimension
from tidygrid.operators import constraints, union_all
from tidygrid.operators.members import build_dimension_rows, get_stored_labels
from tidygrid.sources.scratch import Scratch
from tidygrid.sources.tables import DataSource, open_tables, read_vocabulary


def check_constraints(spark: SparkSession, data: DataSource) -> DataFrame:
    """Find out-of-range years, quarters and months, negative measures and unknown levels."""
    tables = open_tables(spark, data)
    return union_all(
        constraints.find_check_violations(table, tables[table.name])
        for table in TABLES
        if any(column.check for column in table.fields)
    )


def unique_grain(spark: SparkSession, data: DataSource) -> DataFrame:
    """Find dimension members with a duplicate natural key and facts with a duplicate grain.

    Results identify rows by ID, so a duplicate primary key raises `ConstraintViolationError`.
    """
    tables = open_tables(spark, data)
    return constraints.find_duplicate_rows(
        {table: tables[table.name] for table in TABLES}, Scratch(spark)
    )


def referential_integrity(spark: SparkSession, data: DataSource) -> DataFrame:
    """Find foreign keys in fact tables that have no matching dimension member."""
    tables = open_tables(spark, data)
    return union_all(
        constraints.find_foreign_key_violations(fact, tables[fact.name], tables)
        for fact in FACTS
    )


def stale_attributes(spark: SparkSession, data: DataSource) -> DataFrame:
    """Find stored dimension attributes that do not match the vocabulary or the calendar.

    A load refreshes only the members it references, so the others can stay stale for a long time.
    Members whose name matches no vocabulary term cannot be checked and are excluded.
    """
    tables = open_tables(spark, data)
    vocabulary_df = read_vocabulary(spark, tables)
    return union_all(
        _find_stale_attributes(dim, tables[dim.name], vocabulary_df)
        for dim in DIMENSIONS
    )


def _find_stale_attributes(
    dimension: Dimension, stored_df: DataFrame, vocabulary_df: DataFrame
) -> DataFrame:
    members_df = get_stored_labels(dimension, stored_df).withColumn(
        "key", folded("label")
    )
    if dimension is DIM_DATE:
        members_df = members_df.withColumn("term", F.col("label"))
    else:
        terms_df = vocabulary_df.where(F.col("topic") == dimension.topic)
        members_df = members_df.join(
            terms_df.select("term", folded("term").alias("key")), "key"
        )
    assignments_df = members_df.selectExpr(
        "dimension",
        "member_id",
        "false AS is_new",
        *(f"term AS {name}" for name in ("member", "smallest", "greatest")),
    )
    stack_args = ", ".join(
        f"'{name}', string(held.{name}), string(fresh.{name})"
        for name in dimension.attributes
    )
    expected_df = build_dimension_rows(dimension, assignments_df, vocabulary_df)
    return (
        stored_df.alias("held")
        .join(expected_df.alias("fresh"), dimension.id)
        .selectExpr(
            f"'{dimension.name}' AS table_name",
            f"{dimension.id} AS row_id",
            f"stack({len(dimension.attributes)}, {stack_args}) AS (column_name, stored, expected)",
        )
        .where("stored IS DISTINCT FROM expected")
    )
