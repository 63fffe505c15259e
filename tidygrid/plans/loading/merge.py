"""Incrementally upsert staged rows into the fact tables, and preview a full reload."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tidygrid.functions.numbers import sum_or_zero
from tidygrid.functions.text import folded
from tidygrid.model.inputs import GRAIN_KEYS
from tidygrid.model.star import FACTS, Fact
from tidygrid.operators import union_all
from tidygrid.operators.dedupe import (
    change_count_aggs,
    deduplicate_latest,
    apply_updates,
    pair_old_and_new_values,
)
from tidygrid.operators.facts import (
    union_facts,
    to_common_schema,
    build_reporting_view,
    to_fact_schema,
)
from tidygrid.operators.lookups import broadcast_if_small
from tidygrid.operators.members import assign_member_ids, resolve_keys
from tidygrid.operators.skew import skew_aware_join
from tidygrid.operators.validation import INVALID_ROWS, invalid_rows, filter_valid_rows
from tidygrid.plans.loading.create import plan_initial_release, open_working_copy
from tidygrid.plans.loading.parts import FactParts
from tidygrid.plans.loading.writer import StarWriter
from tidygrid.session import run_concurrently
from tidygrid.sources.scratch import Scratch
from tidygrid.sources.staged import read_staged
from tidygrid.sources.store import Snapshot, StoredTable, TableStore
from tidygrid.sources.tables import (
    DataSource,
    Tables,
    open_tables,
    read_vocabulary,
    repartition_if_few_splits,
)

_ID_GRAIN_KEYS = (
    "subject",
    "source_id",
    "id_date",
    "id_sistema",
    "id_item",
    "id_region",
)


def merge_staged_rows(tables: Tables, warehouse: TableStore) -> Snapshot:
    """Upsert valid staged rows into the warehouse and quarantine the rest in `invalid_rows`.

    Existing facts keep their ids and take the new values, new facts get the next ids, and nothing
    is deleted. Only partitions containing the incoming sources are rewritten. Their files also
    record each row's `action`: 'inserted', 'updated' or 'unchanged'.
    """
    spark = warehouse.spark
    staged_df = read_staged(tables, checked=True)
    vocabulary = read_vocabulary(spark, tables)
    valid_df = filter_valid_rows(
        repartition_if_few_splits(staged_df, "source_id", "fecha"), vocabulary
    )
    base = plan_initial_release(warehouse.latest())
    with Scratch(spark) as scratch:
        members, partitions, quarantine, writer = run_concurrently(
            spark,
            lambda: assign_member_ids(valid_df, base, scratch),
            lambda: FactParts.for_sources(base, valid_df),
            lambda: warehouse.write(INVALID_ROWS, invalid_rows(staged_df, vocabulary)),
            lambda: StarWriter(warehouse, base),
        )
        affected_dfs = {fact.name: partitions.touched(fact) for fact in FACTS}
        stored_df = union_facts(affected_dfs)
        (incoming_df, incoming_count), _ = run_concurrently(
            spark,
            lambda: scratch.keep_counted(
                _deduplicate_and_flag_stored(resolve_keys(valid_df, members), stored_df)
            ),
            lambda: writer.write_dimensions(members, vocabulary),
        )
        unmatched_df = incoming_df.where("NOT is_stored")
        new_facts_df, _ = run_concurrently(
            spark,
            lambda: writer.numbered(unmatched_df, ["last_seq"], scratch),
            lambda: writer.plan_parts(
                partitions, stored_df, unmatched_df, delivered=incoming_count
            ),
        )

        def build_fact_rows(fact: Fact) -> DataFrame:
            inserts_df = to_fact_schema(fact, new_facts_df).selectExpr(
                *fact.columns, "'inserted' AS action"
            )
            updates_df = to_fact_schema(fact, incoming_df.where("is_stored"))
            updated_df = apply_updates(
                affected_dfs[fact.name], updates_df, fact.unique_key, fact.attributes
            )
            return writer.clustered(fact, updated_df.unionByName(inserts_df))

        writer.write_facts(members, build_fact_rows)
        changes = writer.finish(partitions) | {INVALID_ROWS: quarantine}
    unaffected_labels = {fact.name: partitions.spared_labels(fact) for fact in FACTS}
    return warehouse.publish(changes, base, job="merge", spared=unaffected_labels)


def _deduplicate_and_flag_stored(
    resolved_df: DataFrame, stored_df: DataFrame
) -> DataFrame:
    """Keep the latest incoming row per grain key and flag keys that are already stored.

    A single shuffle deduplicates revisions and spelling variants, and matches existing facts.
    """
    combined_df = resolved_df.unionByName(
        stored_df.select(*_ID_GRAIN_KEYS), allowMissingColumns=True
    )
    latest_df = deduplicate_latest(
        combined_df, keys=_ID_GRAIN_KEYS, is_stored=F.bool_or(F.isnull("row_seq"))
    )
    return latest_df.where("last_seq IS NOT NULL").drop("first_seq")


def fact_merge(
    spark: SparkSession, data: DataSource, output: str | None = None
) -> DataFrame:
    """Upsert corrections and new periods, and return every fact with its merge action."""
    tables = open_tables(spark, data)
    release = merge_staged_rows(tables, open_working_copy(spark, tables, output))

    def read_with_action(fact: Fact) -> DataFrame:
        stored = release.stored(fact.name)
        unaffected = stored.only(release.notes["spared"][fact.name])
        schema = StructType([*stored.schema, StructField("action", StringType())])
        rewritten_df = StoredTable(
            schema, stored.without(*unaffected.parts).parts
        ).read(spark)
        return rewritten_df.unionByName(
            unaffected.read(spark).withColumn("action", F.lit("unchanged"))
        )

    return union_all(
        to_common_schema(fact, read_with_action(fact), "action") for fact in FACTS
    )


def load_diff(spark: SparkSession, data: DataSource) -> DataFrame:
    """Summarize what a reload would insert, delete and update per incoming source and subject."""
    tables = open_tables(spark, data)
    vocabulary = read_vocabulary(spark, tables)
    valid_df = filter_valid_rows(read_staged(tables), vocabulary)
    source_ids_df = Scratch(spark).keep(valid_df.select("source_id").distinct())
    staged_df = _normalize_staged_rows(valid_df, vocabulary)
    stored_df = union_all(_normalize_stored_rows(tables, fact) for fact in FACTS)
    replaced_df = skew_aware_join(stored_df, source_ids_df, ["source_id"], "semi")
    return (
        pair_old_and_new_values(staged_df.unionByName(replaced_df), GRAIN_KEYS)
        .groupBy("source_id", "subject")
        .agg(
            *change_count_aggs(),
            sum_or_zero("old").alias("old_total"),
            sum_or_zero("new").alias("new_total"),
        )
    )


def _normalize_staged_rows(valid_df: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Normalize staged names. Systems and items are normalized only once per vocabulary term."""
    lookup_df = vocabulary.select("term", folded("term").alias("key"))
    df = valid_df.withColumn("region", folded("region"))
    for column in ("sistema", "item"):
        df = df.join(
            broadcast_if_small(lookup_df.withColumnRenamed("term", column)), column
        )
        df = df.drop(column).withColumnRenamed("key", column)
    return df.selectExpr(*GRAIN_KEYS, "medida", "row_seq AS seq", "true AS is_new")


def _normalize_stored_rows(tables: Tables, fact: Fact) -> DataFrame:
    """Return the reporting view's rows with normalized names, for comparison with staged rows."""
    return build_reporting_view(tables, fact).selectExpr(
        f"'{fact.subject}' AS subject",
        "source_id",
        "fecha",
        "system_key AS sistema",
        f"{fact.item.topic}_key AS item",
        "region_key AS region" if fact.regional else "NULL AS region",
        "medida",
        f"{fact.id} AS seq",
        "false AS is_new",
    )
