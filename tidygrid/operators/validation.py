"""Validation rules that extracted rows must pass before they are loaded into the warehouse."""

import operator
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidygrid.functions.text import trimmed
from tidygrid.model import terms
from tidygrid.operators.lookups import broadcast_if_small

# Name of the table to which jobs publish the output of `invalid_rows`.
INVALID_ROWS = "invalid_rows"


@dataclass(frozen=True)
class ValidationRule:
    """A SQL condition on one column. A null result counts as a failure."""

    name: str
    column: str
    condition: str
    blank_is_missing: bool = False

    def broken(self) -> Column:
        return F.expr(f"({self.condition}) IS NOT TRUE")

    def problem(self) -> Column:
        """Classify the failing value as 'missing' or 'invalid'."""
        is_missing = F.isnull(self.column)
        if self.blank_is_missing:
            is_missing |= trimmed(self.column) == ""
        return F.when(is_missing, "missing").otherwise("invalid")


_NOT_CAPACITY_SQL = f"subject <> '{terms.CAPACITY}'"

VALUE_RULES = (
    ValidationRule("subject", "subject", f"subject IN {terms.SUBJECTS}"),
    ValidationRule(
        "fecha",
        "fecha",
        f"fecha BETWEEN DATE '{terms.MIN_YEAR}-01-01' AND DATE '{terms.MAX_YEAR}-12-31'",
    ),
    ValidationRule("sistema", "sistema", "known_system", blank_is_missing=True),
    ValidationRule("item", "item", "known_item", blank_is_missing=True),
    ValidationRule("medida", "medida", "medida >= 0"),
    ValidationRule(
        "nivel",
        "nivel_geografico",
        f"{_NOT_CAPACITY_SQL} OR nivel_geografico IN {terms.LEVELS}",
    ),
)
REGION_RULE = ValidationRule(
    "region",
    "region",
    f"{_NOT_CAPACITY_SQL} OR length(region) <= {terms.MAX_NAME_LENGTH}",
)
RULES = (*VALUE_RULES, REGION_RULE)


def with_item(staged_df: DataFrame) -> DataFrame:
    """Add `item` to staged rows: the client type for sales, otherwise the technology."""
    return staged_df.withColumn(
        "item", F.expr(f"if(subject = '{terms.SALES}', tipo_cliente, tecnologia)")
    )


def with_known_name_flags(df: DataFrame, vocabulary_df: DataFrame) -> DataFrame:
    """Add the flags used by the `sistema` and `item` rules. Names must match a term exactly."""
    systems_df = vocabulary_df.where("topic = 'system'").selectExpr(
        "term AS sistema", "true AS known_system"
    )
    items_df = vocabulary_df.where("topic IN ('client', 'technology')").selectExpr(
        "term AS item", "topic = 'client' AS is_sale", "true AS known_item"
    )
    return (
        df.withColumn("is_sale", F.col("subject") == terms.SALES)
        .join(broadcast_if_small(systems_df), "sistema", "left")
        .join(broadcast_if_small(items_df), ["item", "is_sale"], "left")
        .drop("is_sale")
    )


def passes_rules(rules: Sequence[ValidationRule] = RULES) -> Column:
    """Return true if all rules pass, else false or null. Supports Parquet predicate pushdown."""
    return reduce(operator.and_, (F.expr(rule.condition) for rule in rules))


def first_failed_rule(rules: Sequence[ValidationRule] = RULES) -> Column:
    """Return the name of the first rule that a row fails, or null for a valid row."""
    return F.coalesce(*(F.when(rule.broken(), rule.name) for rule in rules))


def all_failed_rules(rules: Sequence[ValidationRule] = RULES) -> Column:
    """Return every rule that a row fails, as an array of (rule, problem) structs."""
    failures = [
        F.when(
            rule.broken(),
            F.struct(F.lit(rule.name).alias("rule"), rule.problem().alias("problem")),
        )
        for rule in rules
    ]
    return F.array_compact(F.array(*failures))


def clear_non_capacity_regions(df: DataFrame) -> DataFrame:
    """Set region and level to null on non-capacity rows, where they must not affect the grain."""
    is_capacity = F.col("subject") == terms.CAPACITY
    return df.withColumns(
        {
            name: F.when(is_capacity, F.col(name))
            for name in ("region", "nivel_geografico")
        }
    )


def with_validation_columns(
    staged_df: DataFrame, vocabulary_df: DataFrame
) -> DataFrame:
    """Add the derived columns that the validation rules reference."""
    return with_known_name_flags(with_item(staged_df), vocabulary_df)


def filter_valid_rows(staged_df: DataFrame, vocabulary_df: DataFrame) -> DataFrame:
    """Return staged rows that pass all rules, with their grain columns. Duplicates are kept."""
    valid_df = with_validation_columns(staged_df, vocabulary_df).where(passes_rules())
    return clear_non_capacity_regions(valid_df).select(*staged_df.columns, "item")


def invalid_rows(staged_df: DataFrame, vocabulary_df: DataFrame) -> DataFrame:
    """Return distinct staged rows that fail validation, unmodified, with `broken_rules` added."""
    invalid_df = (
        with_validation_columns(staged_df, vocabulary_df)
        .where(~passes_rules().eqNullSafe(True))
        .distinct()
    )
    return invalid_df.select(
        *staged_df.columns, all_failed_rules().alias("broken_rules")
    )
