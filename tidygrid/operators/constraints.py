"""Queries that validate the warehouse constraints, since Parquet enforces none of them."""

from collections.abc import Iterable, Mapping
from itertools import starmap

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tidygrid.errors import ConstraintViolationError
from tidygrid.functions.text import folded
from tidygrid.model.inputs import MEASURE_TYPE
from tidygrid.model.star import FACTS, TABLES, Dimension, Fact, Field, Table
from tidygrid.operators import union_all, windows
from tidygrid.operators.skew import skew_aware_join
from tidygrid.sources.scratch import Scratch
from tidygrid.sources.tables import Tables

VERDICT_KEPT = "kept"

# A common schema for every table's unique key: a dimension's names, or the ids of a fact's grain.
_ID_COLUMNS = tuple(
    f"id_{index}" for index in range(max(len(fact.unique_key) for fact in FACTS))
)
_KEY_COLUMNS = ("table_no", "names", *_ID_COLUMNS)


def find_check_violations(table: Table, df: DataFrame) -> DataFrame:
    """Return one row per check constraint violation, with the offending number or text."""
    checked_fields = [column for column in table.fields if column.check]
    violations_sql = ", ".join(
        f"if(NOT ({c.check}), {_violation_struct_sql(c)}, NULL)" for c in checked_fields
    )
    return (
        df.where(" OR ".join(f"NOT ({column.check})" for column in checked_fields))
        .selectExpr(*_row_identity_sql(table), f"inline(array({violations_sql}))")
        .where("column_name IS NOT NULL")
    )


def _violation_struct_sql(column: Field) -> str:
    number, text = (
        ("NULL", column.name) if column.type == StringType() else (column.name, "NULL")
    )
    return f"""struct(
        '{column.name}' AS column_name,
        CAST({number} AS {MEASURE_TYPE.simpleString()}) AS bad_number,
        CAST({text} AS STRING) AS bad_text)"""


def _row_identity_sql(table: Table) -> tuple[str, str]:
    return f"'{table.name}' AS table_name", f"{table.id} AS row_id"


def find_duplicate_keys(table_dfs: Mapping[Table, DataFrame]) -> DataFrame:
    """Return one row per duplicate natural key or grain, plus rows for duplicate ids (`is_id`).

    Both checks share one scan of each table and one shuffle of the keys alone. Partial aggregation
    reduces even a hot key to one row per task, and ids are tracked in 64-bit bitmaps.
    `surplus` counts the rows beyond the first, and `first_id` and `group_size` describe a key.
    """
    is_id = F.grouping("block") == 0
    group_size = F.count("*")
    distinct_id_count = F.bit_count(F.bit_or(F.expr("shiftleft(1L, int(row_id & 63))")))
    return (
        _select_normalized_keys(table_dfs)
        .withColumn("block", F.shiftright("row_id", 6))
        .groupingSets(
            [["table_no", "block"], list(_KEY_COLUMNS)], "block", *_KEY_COLUMNS
        )
        .agg(
            is_id.alias("is_id"),
            F.min("row_id").alias("first_id"),
            group_size.alias("group_size"),
            (group_size - F.when(is_id, distinct_id_count).otherwise(1)).alias(
                "surplus"
            ),
        )
        .where("surplus > 0")
    )


def count_key_violations(duplicate_keys: DataFrame) -> DataFrame:
    """Aggregate `find_duplicate_keys` output into (rule, breaches) per table and key type."""
    rule = F.concat(_table_name(), F.expr("if(is_id, ': primary key', ': unique key')"))
    return duplicate_keys.groupBy(rule.alias("rule")).agg(
        F.sum("surplus").alias("breaches")
    )


def find_duplicate_rows(
    table_dfs: Mapping[Table, DataFrame], scratch: Scratch
) -> DataFrame:
    """Return every row with a duplicate natural key or grain, with its group's lowest id and size.

    Rows are identified by id, so a duplicate primary key raises `ConstraintViolationError`.
    """
    duplicate_keys = scratch.keep(find_duplicate_keys(table_dfs))
    assert_no_violations(count_key_violations(duplicate_keys.where("is_id")).collect())

    # Use a struct as the join key to make the join null-safe.
    join_key = F.struct(*_KEY_COLUMNS).alias("key")
    duplicate_groups = duplicate_keys.select(join_key, "first_id", "group_size")
    row_keys = _select_normalized_keys(table_dfs).select(
        join_key, _table_name().alias("table_name"), "row_id"
    )
    return skew_aware_join(row_keys, duplicate_groups, ["key"], "inner").drop("key")


def _select_normalized_keys(table_dfs: Mapping[Table, DataFrame]) -> DataFrame:
    """Select `row_id` and the unique key of every row, normalizing case and accents in names."""

    def select_keys(table: Table, df: DataFrame) -> DataFrame:
        names = F.lit(None).cast("string")
        ids = list(table.unique_key)
        if isinstance(table, Dimension):
            parts = (
                folded(c) if table[c].type == StringType() else c
                for c in table.unique_key
            )
            names, ids = F.to_json(F.array(*parts)), []
        padded_ids = [
            *ids,
            *[F.lit(None).cast("bigint")] * (len(_ID_COLUMNS) - len(ids)),
        ]
        keys = df.select(table.id, F.lit(TABLES.index(table)), names, *padded_ids)
        return keys.toDF("row_id", *_KEY_COLUMNS)

    return union_all(starmap(select_keys, table_dfs.items()))


def _table_name() -> Column:
    return F.get(F.lit([table.name for table in TABLES]), F.col("table_no"))


def find_foreign_key_violations(fact: Fact, df: DataFrame, tables: Tables) -> DataFrame:
    """Return one row per fact row and orphaned foreign key, computed in a single pass."""
    violations_sql = ", ".join(
        f"if({_is_orphan_sql(dimension)}, struct('{dimension.id}' AS column_name, source_id,"
        f" {dimension.id} AS missing_id), NULL)"
        for dimension in fact.dimensions
    )
    return (
        with_foreign_key_flags(fact, df, tables)
        .where(" OR ".join(map(_is_orphan_sql, fact.dimensions)))
        .selectExpr(*_row_identity_sql(fact), f"inline(array({violations_sql}))")
        .where("column_name IS NOT NULL")
    )


def with_foreign_key_flags(fact: Fact, df: DataFrame, tables: Tables) -> DataFrame:
    """Add a flag per foreign key: true if the key exists in its dimension, otherwise null."""
    flagged = df
    for dimension in fact.dimensions:
        ids = tables[dimension.name].selectExpr(
            dimension.id, f"true AS _has_{dimension.topic}"
        )
        flagged = skew_aware_join(flagged, ids, [dimension.id], "left", df)
    return flagged


def _is_orphan_sql(dimension: Dimension) -> str:
    return f"_has_{dimension.topic} IS NULL"


def with_verdict(fact: Fact, tables: Tables) -> DataFrame:
    """Label each row of a fact table with the first `verdict` that applies.

    The verdicts are 'orphan', 'negative', 'bad_level', 'superseded' (by a valid row of the same
    grain with a higher id) and `VERDICT_KEPT`. The kept rows satisfy every constraint.
    """
    is_orphan = F.expr(" OR ".join(map(_is_orphan_sql, fact.dimensions)))
    violation = F.when(is_orphan, "orphan").when(
        ~F.expr(fact[fact.measure].check), "negative"
    )
    if fact.regional:
        violation = violation.when(~F.expr(fact["nivel_geografico"].check), "bad_level")
    validated = with_foreign_key_flags(fact, tables[fact.name], tables).select(
        *fact.columns, violation.alias("fault")
    )
    valid_id = F.when(F.isnull("fault"), F.col(fact.id))
    ranked = windows.with_window_columns(
        validated,
        fact.unique_key,
        [fact.id],
        winner=windows.group_aggregate(F.max, valid_id),
    )
    verdict = f"coalesce(fault, if({fact.id} = winner, '{VERDICT_KEPT}', 'superseded')) AS verdict"
    return ranked.selectExpr(*fact.columns, verdict)


def violation_count_aggs(table: Table, row_filter: Column) -> list[Column]:
    """Build one named violation count per row-level constraint, over rows matching `row_filter`.

    The aggregates need no shuffle, so they suit `DataFrame.observe`. Fact tables must first be
    passed through `with_foreign_key_flags`.
    """
    conditions = [
        f"{column.name} IS NOT NULL" for column in table.fields if not column.nullable
    ]
    conditions += [
        f"length({c.name}) <= {c.max_length}" for c in table.fields if c.max_length
    ]
    conditions += [column.check for column in table.fields if column.check]
    violation_predicates = {condition: f"NOT ({condition})" for condition in conditions}
    if isinstance(table, Fact):
        violation_predicates |= {
            f"{d.id} is in {d.name}": _is_orphan_sql(d) for d in table.dimensions
        }
    return [
        F.count_if(F.expr(predicate) & row_filter).alias(f"{table.name}: {rule}")
        for rule, predicate in violation_predicates.items()
    ]


def assert_no_violations(violation_counts: Iterable[tuple[str, int]]) -> None:
    """Raise `ConstraintViolationError` if any rule has violations."""
    if failed_rules := sorted(
        (rule, count) for rule, count in violation_counts if count
    ):
        raise ConstraintViolationError(
            "; ".join(f"{rule} fails {count} times" for rule, count in failed_rules)
        )
