"""Repair fact tables by quarantining rows that violate constraints."""

from pyspark.sql import DataFrame, SparkSession

from tidygrid.model.star import FACTS, Fact
from tidygrid.operators import union_all
from tidygrid.operators.constraints import VERDICT_KEPT, with_verdict
from tidygrid.operators.facts import union_facts, to_common_schema
from tidygrid.plans.loading.create import open_working_copy
from tidygrid.session import map_concurrently
from tidygrid.sources.store import Snapshot, StoredTable, TableStore
from tidygrid.sources.tables import DataSource, open_tables

QUARANTINED_FACTS = "quarantined_facts"


def repair_facts(warehouse: TableStore) -> Snapshot:
    """Move each invalid fact, unchanged and with its `verdict`, to `quarantined_facts`.

    Rows quarantined by earlier runs are retained.
    """
    spark = warehouse.spark
    base = warehouse.latest()

    def write_by_verdict(fact: Fact) -> tuple[Fact, StoredTable]:
        return fact, warehouse.write_parts(
            fact.name, with_verdict(fact, base), "verdict"
        )

    fact_tables = dict(map_concurrently(spark, write_by_verdict, FACTS))
    invalid_df = union_all(
        to_common_schema(
            fact, table.without(VERDICT_KEPT).read_labelled(spark, "verdict"), "verdict"
        )
        for fact, table in fact_tables.items()
    )
    run_label = f"release-{base.number}"
    quarantine = warehouse.write(QUARANTINED_FACTS, invalid_df, run_label)
    changes = {
        fact.name: table.only([VERDICT_KEPT]) for fact, table in fact_tables.items()
    }
    changes[QUARANTINED_FACTS] = quarantine.over(base.tables.get(QUARANTINED_FACTS))
    return warehouse.publish(changes, base, job="repair", run=run_label)


def warehouse_repair(
    spark: SparkSession, data: DataSource, output: str | None = None
) -> DataFrame:
    """Run a repair and return every fact it kept or quarantined, with its `verdict`."""
    release = repair_facts(open_working_copy(spark, open_tables(spark, data), output))
    valid_df = union_facts(release).selectExpr("*", f"'{VERDICT_KEPT}' AS verdict")
    quarantine = release.stored(QUARANTINED_FACTS).only([release.notes["run"]])
    return valid_df.unionByName(quarantine.read(spark))
