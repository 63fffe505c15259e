"""Match dimension members, assign their surrogate keys and upsert them.

All five dimensions are processed as one long-format (dimension, member) table, where `dimension` is
the topic and `member` is a raw name or a yyyy-mm-dd date. Names are normalized there once per
distinct spelling, so the much larger input can join on the exact spelling.
"""

from collections.abc import Sequence
from itertools import chain

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidygrid.functions.periods import calendar_attributes
from tidygrid.functions.text import fold_name, folded
from tidygrid.model import terms
from tidygrid.model.star import (
    DIM_CLIENT,
    DIM_DATE,
    DIM_REGION,
    DIM_SYSTEM,
    DIM_TECHNOLOGY,
    DIMENSIONS,
    Dimension,
)
from tidygrid.operators import union_all
from tidygrid.operators.dedupe import apply_updates
from tidygrid.operators.facts import get_max_ids
from tidygrid.operators.lookups import broadcast_if_small, is_broadcastable
from tidygrid.operators.numbering import assign_row_numbers
from tidygrid.operators.skew import skew_aware_join
from tidygrid.session import run_concurrently
from tidygrid.sources.scratch import Scratch
from tidygrid.sources.tables import Tables

_ITEM_TOPIC_SQL = (
    f"if(subject = '{terms.SALES}', '{DIM_CLIENT.topic}', '{DIM_TECHNOLOGY.topic}')"
)


def explode_member_references(rows: DataFrame, *extra_cols: str) -> DataFrame:
    """Return one row per member reference, with `dimension`, `member` and `extra_cols`."""
    explode_sql = f"""explode(map(
        '{DIM_DATE.topic}', CAST(fecha AS STRING),
        '{DIM_SYSTEM.topic}', sistema,
        {_ITEM_TOPIC_SQL}, item,
        '{DIM_REGION.topic}', region
    )) AS (dimension, member)"""
    return rows.selectExpr(explode_sql, *extra_cols).where("member IS NOT NULL")


def get_distinct_members(rows: DataFrame) -> DataFrame:
    """Return the distinct (dimension, member) pairs referenced by the rows."""
    grouping_sets = [["fecha"], ["sistema"], ["subject", "item"], ["region"]]

    # All subjects except sales share an item dimension, so only sales needs to be distinguished.
    references_df = rows.withColumn(
        "subject", F.when(F.col("subject") == terms.SALES, terms.SALES)
    )

    # Sources share dates and names, so deduplicating first leaves few combinations to expand.
    distinct_df = references_df.select(*chain(*grouping_sets)).distinct()
    return explode_member_references(
        distinct_df.groupingSets(grouping_sets, *chain(*grouping_sets)).count()
    )


def match_members(
    members: DataFrame, tables: Tables, dimensions: Sequence[Dimension] = DIMENSIONS
) -> DataFrame:
    """Add the normalized `member_key` and look up its `member_id` and `stored_spelling`.

    If several stored members match, the lowest id is used. Both columns are null if none matches.
    """
    stored_df = (
        union_all(
            get_stored_labels(dimension, tables[dimension.name])
            for dimension in dimensions
        )
        .withColumn("member_key", folded("label"))
        .groupBy("dimension", "member_key")
        .agg(
            F.min("member_id").alias("member_id"),
            F.min_by("label", "member_id").alias("stored_spelling"),
        )
    )
    return (
        members.where(
            F.col("dimension").isin([dimension.topic for dimension in dimensions])
        )
        .withColumn("member_key", folded("member"))
        .join(stored_df, ["dimension", "member_key"], "left")
    )


def get_stored_labels(dimension: Dimension, rows: DataFrame) -> DataFrame:
    """Return (dimension, label, member_id) for the stored members that incoming rows can match.

    A member qualifies if its other natural key columns, such as country, have their default values.
    """
    for column in dimension.unique_key[:-1]:
        rows = rows.where(folded(column) == fold_name(dimension[column].default))
    return rows.selectExpr(
        f"'{dimension.topic}' AS dimension",
        f"CAST({dimension.label} AS STRING) AS label",
        f"{dimension.id} AS member_id",
    )


def assign_member_ids(
    rows: DataFrame,
    tables: Tables,
    scratch: Scratch,
    dimensions: Sequence[Dimension] = DIMENSIONS,
) -> DataFrame:
    """Return each referenced (dimension, member) with its `member_id` and an `is_new` flag.

    Spellings with the same normalized key share an id; `smallest` and `greatest` hold their minimum
    and maximum. New ids continue from the maximum stored id, ordered by `smallest`.
    """
    member_window = Window.partitionBy("dimension", "member_key")
    spelling_bounds = {
        "smallest": F.min("member").over(member_window),
        "greatest": F.max("member").over(member_window),
    }

    def materialize_matches() -> tuple[DataFrame, int]:
        members_df = match_members(get_distinct_members(rows), tables, dimensions)
        return scratch.keep_counted(members_df.withColumns(spelling_bounds))

    (matched_df, row_count), max_ids = run_concurrently(
        rows.sparkSession, materialize_matches, lambda: get_max_ids(tables, dimensions)
    )
    new_members_df = assign_row_numbers(
        matched_df.where("member_id IS NULL AND member = smallest").select(
            "dimension", "smallest"
        ),
        "new_id",
        series="dimension",
        order=["smallest"],
        after={dimension.topic: max_id for dimension, max_id in max_ids.items()},
        scratch=scratch,
        known_rows=row_count,
    )
    return scratch.keep(
        matched_df.join(new_members_df, ["dimension", "smallest"], "left").selectExpr(
            "dimension",
            "member",
            "coalesce(member_id, new_id) AS member_id",
            "new_id IS NOT NULL AS is_new",
            "smallest",
            "greatest",
        )
    )


def get_assigned_ids(dimension: Dimension, members: DataFrame) -> DataFrame:
    """Return a dimension's distinct assigned member ids, aliased to its id column name."""
    dimension_members_df = members.where(
        f"dimension = '{dimension.topic}' AND member = greatest"
    )
    return _materialize_if_large(
        dimension_members_df.selectExpr(f"member_id AS {dimension.id}")
    )


def count_missing_members(members: DataFrame, tables: Tables) -> DataFrame:
    """Return (rule, breaches) for each dimension table that is missing assigned member ids."""
    stored_ids_df = union_all(
        tables[dim.name].selectExpr(
            f"'{dim.topic}' AS dimension", f"{dim.id} AS member_id"
        )
        for dim in DIMENSIONS
    )
    return (
        members.where("member = greatest")
        .join(stored_ids_df, ["dimension", "member_id"], "anti")
        .groupBy(F.format_string("every %s has its member", "dimension").alias("rule"))
        .agg(F.count("*").alias("breaches"))
    )


def _materialize_if_large(lookup_df: DataFrame) -> DataFrame:
    return (
        lookup_df
        if is_broadcastable(lookup_df)
        else Scratch(lookup_df.sparkSession).keep(lookup_df)
    )


def resolve_keys(rows: DataFrame, members: DataFrame) -> DataFrame:
    """Add id_date, id_sistema, id_item and id_region from matched or assigned members.

    If `members` is too large to broadcast, each lookup is materialized and sized separately, so
    that a large number of region spellings does not force a skewed shuffle on the three grid keys.
    """

    def build_lookup(dimensions: Sequence[Dimension], *columns: str) -> DataFrame:
        topics = [dimension.topic for dimension in dimensions]
        return _materialize_if_large(
            members.where(F.col("dimension").isin(topics)).selectExpr(*columns)
        )

    dates_df = build_lookup(
        [DIM_DATE], "try_cast(member AS DATE) AS fecha", "member_id AS id_date"
    )
    systems_df = build_lookup(
        [DIM_SYSTEM], "member AS sistema", "member_id AS id_sistema"
    )
    regions_df = build_lookup(
        [DIM_REGION], "member AS region", "member_id AS id_region"
    )
    items_df = build_lookup(
        [DIM_TECHNOLOGY, DIM_CLIENT],
        "dimension",
        "member AS item",
        "member_id AS id_item",
    )
    scan_df = rows.withColumn("dimension", F.expr(_ITEM_TOPIC_SQL))
    resolved_df = skew_aware_join(scan_df, regions_df, ["region"], "left")
    resolved_df = skew_aware_join(resolved_df, dates_df, ["fecha"], "left", scan_df)
    resolved_df = skew_aware_join(resolved_df, systems_df, ["sistema"], "left", scan_df)
    return skew_aware_join(
        resolved_df, items_df, ["dimension", "item"], "left", scan_df
    ).drop("dimension")


def upsert_dimension(
    dimension: Dimension,
    stored_df: DataFrame,
    members: DataFrame,
    vocabulary_df: DataFrame,
) -> DataFrame:
    """Upsert assigned members and return the full dimension, with an `action` for each row.

    Existing members keep their id and spelling and take the incoming attributes, nulls included.
    Unreferenced members are left unchanged, and no member is ever deleted.
    """
    incoming_df = build_dimension_rows(dimension, members, vocabulary_df)
    inserted_df = incoming_df.where("is_new").selectExpr(
        *dimension.columns, "'inserted' AS action"
    )
    return apply_updates(
        stored_df, incoming_df, [dimension.id], dimension.attributes
    ).unionByName(inserted_df)


def build_dimension_rows(
    dimension: Dimension, members: DataFrame, vocabulary_df: DataFrame
) -> DataFrame:
    """Convert assigned members to dimension rows.

    The label comes from the smallest spelling and the attributes from the greatest, as if the
    spellings had been upserted one by one in ascending order.
    """
    label = F.col("smallest").try_cast(dimension[dimension.label].type.simpleString())
    values = {dimension.id: F.col("member_id"), dimension.label: label}
    values |= {name: F.col(source) for name, source in dimension.described_by.items()}
    if dimension is DIM_DATE:
        values |= calendar_attributes(label)
    df = members.where(f"dimension = '{dimension.topic}' AND member = greatest")
    if dimension.described_by:
        topic_terms_df = vocabulary_df.where(f"topic = '{dimension.topic}'")
        df = df.join(
            broadcast_if_small(topic_terms_df), F.expr("member = term"), "left"
        )
    columns = [
        _coalesce_default(dimension, name, values.get(name))
        for name in dimension.columns
    ]
    return df.select(*columns, "is_new")


def _coalesce_default(dimension: Dimension, name: str, value: Column | None) -> Column:
    default = F.lit(dimension[name].default)
    return (default if value is None else F.coalesce(value, default)).alias(name)
