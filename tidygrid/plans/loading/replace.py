"""Full load: replace the facts of every accepted source and publish all tables atomically."""

from dataclasses import replace

from pyspark.sql import DataFrame

from tidygrid.model.star import FACTS, Fact
from tidygrid.operators.facts import union_facts, to_fact_schema
from tidygrid.operators.members import assign_member_ids, resolve_keys
from tidygrid.operators.skew import skew_aware_join
from tidygrid.plans.loading.create import plan_initial_release
from tidygrid.plans.loading.delivery import Delivery
from tidygrid.plans.loading.parts import FactParts
from tidygrid.plans.loading.writer import TableChanges, StarWriter
from tidygrid.session import run_concurrently
from tidygrid.sources.scratch import Scratch
from tidygrid.sources.store import Snapshot, TableStore

REFUSED_SOURCES = "refused_sources"


def replace_facts(
    delivery: Delivery,
    vocabulary: DataFrame,
    warehouse: TableStore,
    *,
    drop_existing: bool = False
) -> Snapshot:
    """Load a delivery and publish the eight tables, plus `refused_sources`.

    Each source loads entirely or not at all. Rejected and absent sources keep their stored facts.
    Accepted sources have all their facts replaced, even for subjects missing from the delivery.
    New ids continue from the highest stored id, ordered by source and then by first occurrence.
    """
    base = plan_initial_release(warehouse.latest(), drop_existing=drop_existing)
    with Scratch(warehouse.spark) as scratch:
        (incoming_df, incoming_count), writer = run_concurrently(
            warehouse.spark,
            lambda: scratch.keep_counted(delivery.rows),
            lambda: StarWriter(warehouse, base),
        )
        materialized = replace(delivery, rows=incoming_df)
        rejections = warehouse.write(REFUSED_SOURCES, materialized.refusals(scratch))
        accepted = materialized.without(rejections.read(warehouse.spark))
        written = write_replacement(
            accepted.figures,
            accepted.sources,
            vocabulary,
            writer,
            scratch,
            incoming_count,
        )
    return warehouse.publish(written | {REFUSED_SOURCES: rejections}, base, job="load")


def write_replacement(
    incoming_df: DataFrame,
    sources_df: DataFrame,
    vocabulary: DataFrame,
    writer: StarWriter,
    scratch: Scratch,
    delivered: int,
) -> TableChanges:
    """Replace all facts of the sources in `sources_df` with `incoming_df`.

    Returns the eight tables, written and validated but not yet published. Only fact partitions
    containing those sources are rewritten. Partition size is derived from the stored fact count
    and `delivered`, the incoming row count.
    """
    base = writer.base

    def partition_and_assign_ids() -> tuple[FactParts, dict[str, DataFrame], DataFrame]:
        source_ids_df = sources_df.select("source_id")
        if any(base.stored(fact.name).parts for fact in FACTS):
            source_ids_df = scratch.keep(source_ids_df)
        partitions = FactParts.for_sources(base, source_ids_df)
        retained_dfs = {
            fact.name: skew_aware_join(
                partitions.touched(fact), source_ids_df, ["source_id"], "anti"
            )
            for fact in FACTS
        }
        writer.plan_parts(
            partitions, incoming_df, union_facts(retained_dfs), delivered=delivered
        )
        return (
            partitions,
            retained_dfs,
            writer.numbered_by_source(incoming_df, "first_seq", scratch),
        )

    members, (partitions, retained_dfs, numbered_df) = run_concurrently(
        base.spark,
        lambda: assign_member_ids(incoming_df, base, scratch),
        partition_and_assign_ids,
    )
    new_facts_df = resolve_keys(numbered_df, members)

    def build_fact_rows(fact: Fact) -> DataFrame:
        return writer.with_neighbours(
            fact, to_fact_schema(fact, new_facts_df), retained_dfs[fact.name]
        )

    run_concurrently(
        base.spark,
        lambda: writer.write_facts(members, build_fact_rows),
        lambda: writer.write_dimensions(members, vocabulary),
    )
    return writer.finish(partitions)
