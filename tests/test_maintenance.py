"""Test backup, repair, dashboards and publishing to a database."""

import shutil

import pytest

from tests.builders import collect_sorted_rows, write_tables
from tidygrid.errors import IncompleteBackupError
from tidygrid.model.star import DIM_REGION, TABLES
from tidygrid.operators.facts import union_facts
from tidygrid.plans.audits import integrity
from tidygrid.plans.loading.create import (
    plan_initial_release,
    create_warehouse,
    open_working_copy,
)
from tidygrid.plans.maintenance.backup import back_up_warehouse, restore
from tidygrid.plans.maintenance.consolidate import (
    MERGED_MEMBERS,
    member_consolidation,
)
from tidygrid.plans.maintenance.repair import (
    QUARANTINED_FACTS,
    repair_facts,
    warehouse_repair,
)
from tidygrid.plans.reports.dashboard import report_refresh, star_join
from tidygrid.sources.store import TableStore
from tidygrid.sources.tables import open_tables


@pytest.fixture(scope="module")
def backup(spark, awkward_data, tmp_path_factory):
    backup_dir = tmp_path_factory.mktemp("backup")
    back_up_warehouse(spark, awkward_data, str(backup_dir))
    return backup_dir


def test_restore_preserves_rows_and_data_types(spark, awkward_data, backup, tmp_path):
    create_warehouse(spark, str(tmp_path))
    restored = restore(spark, str(backup), str(tmp_path))
    original = open_tables(spark, awkward_data)
    for table in TABLES:
        assert restored[table.name].dtypes == original[table.name].dtypes
        assert collect_sorted_rows(restored[table.name]) == collect_sorted_rows(
            original[table.name]
        )


def test_empty_warehouse_can_be_backed_up(spark, tmp_path):
    back_up_warehouse(
        spark,
        plan_initial_release(TableStore(spark).latest()),
        str(tmp_path / "backup"),
    )
    assert union_facts(
        restore(spark, str(tmp_path / "backup"), str(tmp_path / "restored"))
    ).isEmpty()


@pytest.mark.parametrize("lost", ["releases", "dim_region", "*.parquet"])
def test_restore_rejects_incomplete_backup(spark, backup, tmp_path, lost):
    shutil.copytree(backup, tmp_path / "partial", ignore=shutil.ignore_patterns(lost))
    with pytest.raises(IncompleteBackupError):
        restore(spark, str(tmp_path / "partial"), str(tmp_path / "warehouse"))
    assert TableStore(spark, str(tmp_path / "warehouse")).latest().number == 0


def test_repair_passes_audits_and_is_idempotent(spark, awkward_data):
    warehouse = open_working_copy(spark, open_tables(spark, awkward_data), None)
    first_release = repair_facts(warehouse)
    for audit in (
        integrity.check_constraints,
        integrity.unique_grain,
        integrity.referential_integrity,
    ):
        assert audit(spark, first_release).where("table_name LIKE 'fact%'").isEmpty()
    second_release = repair_facts(warehouse)
    assert collect_sorted_rows(union_facts(second_release)) == collect_sorted_rows(
        union_facts(first_release)
    )
    assert collect_sorted_rows(
        second_release[QUARANTINED_FACTS]
    ) == collect_sorted_rows(first_release[QUARANTINED_FACTS])


def test_refresh_overwrites_all_six_reports(spark, awkward_data, empty_data, tmp_path):
    assert (
        report_refresh(spark, awkward_data, str(tmp_path))
        .select("report")
        .distinct()
        .count()
        == 6
    )
    report_refresh(spark, empty_data, str(tmp_path))
    assert [df.count() for df in open_tables(spark, tmp_path).values()] == [0] * 6


def test_star_join_registers_sql_view_per_subject(spark, awkward_data):
    for subject, count in collect_sorted_rows(
        star_join(spark, awkward_data).groupBy("subject").count()
    ):
        assert (
            spark.sql(f"SELECT count(pais_sistema) FROM star_{subject}").first()[0]
            == count
        )


def test_second_repair_does_not_report_resolved_violations(
    spark, awkward_data, tmp_path
):
    first_df, second_df = (
        warehouse_repair(spark, awkward_data, str(tmp_path)) for _ in range(2)
    )
    assert (
        collect_sorted_rows(second_df)
        == collect_sorted_rows(first_df.where("verdict = 'kept'"))
        != collect_sorted_rows(first_df)
    )


DUPLICATE_REGIONS = [(1, "Chile", None, "Biobío"), (2, "Chile", None, "BIOBIO")]


def test_consolidation_merges_duplicate_members_without_summing_facts(spark, tmp_path):
    regions = [
        (1, "Chile", None, "Biobío"),
        (4, " CHILE", None, "biobio"),
        (5, "Perú", None, "Biobío"),
    ]
    # Each tuple is (fact ID, source ID, region ID).
    facts = [
        (1, 1, 4),
        (2, 1, 1),
        (3, 2, 4),
        (4, 2, 4),
        (5, 1, 5),
        (6, 1, 99),
        (7, 3, 1),
        (8, 3, 4),
    ]
    capacity_rows = [
        (fact_id, source, 1, 1, 1, region, "REGION", fact_id)
        for fact_id, source, region in facts
    ]
    data_dir = write_tables(
        tmp_path / "data", dim_region=regions, fact_capacidad_instalada=capacity_rows
    )
    first_df, second_df = (
        member_consolidation(spark, data_dir, str(tmp_path / "out")) for _ in range(2)
    )
    assert collect_sorted_rows(first_df, "medida", "id_region", "action") == [
        (1, 1, "superseded"),
        (2, 1, "unchanged"),
        (3, 1, "repointed"),
        (4, 1, "repointed"),
        (5, 5, "unchanged"),
        (6, 99, "unchanged"),
        (7, 1, "superseded"),
        (8, 1, "repointed"),
    ]
    assert collect_sorted_rows(second_df, "fact_id", "action") == [
        (fact_id, "unchanged") for fact_id in (2, 3, 4, 5, 6, 8)
    ]
    release = open_tables(spark, tmp_path / "out")
    assert collect_sorted_rows(release[DIM_REGION.name]) == [regions[0], regions[2]]
    assert collect_sorted_rows(release[MERGED_MEMBERS]) == [("dim_region", 4, 1)]
