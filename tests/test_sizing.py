"""Task count grows with the input while task size stays bounded, with no unnecessary shuffles."""

import re
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tests.builders import collect_sorted_rows, build_sheet_cells, staged, write_tables
from tests.compare import assert_matches_sql
from tidygrid.operators import sizing
from tidygrid.operators.facts import union_facts
from tidygrid.plans.extraction.tidy import cleanse_cells, stage_readings
from tidygrid.plans.loading import loads
from tidygrid.plans.loading.create import open_working_copy
from tidygrid.plans.loading.delivery import Delivery
from tidygrid.plans.loading.parts import PART_ROWS_CONF
from tidygrid.plans.loading.replace import replace_facts
from tidygrid.plans.staging.versions import dedup_last_wins
from tidygrid.sources.scratch import Scratch
from tidygrid.sources.tables import open_tables, read_vocabulary


def max_partition_rows(df) -> int:
    return max(
        collect_sorted_rows(df.groupBy(F.spark_partition_id()).count(), "count")
    )[0]


def test_task_size_is_bounded_for_any_row_count(spark):
    rows_per_task = sizing.get_rows_per_task(spark, 250)
    assert (
        sizing.estimate_num_partitions(spark, 0, 250)
        == spark.sparkContext.defaultParallelism
    )
    assert 10**8 / sizing.estimate_num_partitions(spark, 10**8, 250) <= rows_per_task
    for num_rows in (10**9, 10**10, 10**12):
        assert (
            num_rows / sizing.estimate_num_partitions(spark, num_rows, 250)
            <= sizing.MAX_TASK_SIZE_FACTOR * rows_per_task
        )


def test_dedup_last_wins_bounds_partition_size(spark, tmp_path, configure):
    configure(sizing.TASK_BYTES_CONF, "90000")
    data = write_tables(
        tmp_path, staged_rows=[staged(i, source_id=i) for i in range(2000)]
    )
    result = dedup_last_wins(spark, data)
    assert max_partition_rows(result) < 150
    assert assert_matches_sql(result, dedup_last_wins, data) == 2000


def test_cleanse_cells_bounds_partition_size_for_long_sheet(spark, tmp_path, configure):
    configure(sizing.TASK_BYTES_CONF, "50000")
    cells = build_sheet_cells("generation", {i: [i] for i in range(1, 2001)})
    data = write_tables(tmp_path, sheet_cells=cells * 2)
    result = cleanse_cells(spark, data)
    assert max_partition_rows(result) < 150
    assert assert_matches_sql(result, cleanse_cells, data) == 2000


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def kept_plans(monkeypatch) -> list[str]:
    """Capture the physical plan of every intermediate result materialized during a test."""
    original_keep, plans = Scratch.keep, []

    def record_plan_and_keep(scratch, df):
        plans.append(get_physical_plan(df))
        return original_keep(scratch, df)

    monkeypatch.setattr(Scratch, "keep", record_plan_and_keep)
    return plans


def test_stage_readings_extracts_and_timestamps_in_one_shuffle(
    spark, tmp_path, configure, kept_plans
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.files.maxPartitionBytes", "100")
    grid = {2: ["Año", "Solar"], 3: [2020, 1], 4: [2021, 2]}
    cells = [
        cell | {"landed_at": datetime(2024, file_seq, 10 - cell["row_no"])}
        for file_seq in (1, 2, 3)
        for cell in build_sheet_cells("generation", grid, file_seq=file_seq)
    ]
    result = stage_readings(spark, write_tables(tmp_path, sheet_cells=cells))
    assert collect_sorted_rows(result, "row_seq", "staged_at") == [
        (i + 1, datetime(2024, 1 + i // 2, 6)) for i in range(6)
    ]
    (plan,) = [plan for plan in kept_plans if "collect_set" in plan]
    readings_plan = plan[: plan.index("FileScan")]
    assert len(re.findall("Exchange", readings_plan)) == 1
    assert "SortMergeJoin" not in plan


@pytest.mark.parametrize(("task_bytes", "sliced"), [(2**27, False), (500, True)])
def test_new_facts_are_written_twice_only_if_part_exceeds_task_size(
    spark, awkward_data, configure, kept_plans, task_bytes, sliced
):
    configure(PART_ROWS_CONF, "4")
    tables = open_tables(spark, awkward_data)
    scratch = Scratch(spark)
    delivery = loads.build_sheet_delivery(spark, tables, scratch)
    configure(sizing.TASK_BYTES_CONF, str(task_bytes))
    warehouse = open_working_copy(spark, tables, None)
    facts_df = union_facts(
        replace_facts(delivery, read_vocabulary(spark, tables), warehouse)
    )
    assert assert_matches_sql(facts_df, loads.reload_star, awkward_data) > 0
    assert any("rangepartitioning" in plan for plan in kept_plans) == sliced


def test_staged_rows_delivery_bounds_partition_size(spark, tmp_path, configure):
    configure(sizing.TASK_BYTES_CONF, "90000")
    rows = [staged(i, i, source_id=i // 2) for i in range(2000)] + [
        staged(-1, -1, source_id=0)
    ]
    tables = open_tables(spark, write_tables(tmp_path, staged_rows=rows))
    result = Delivery.of_staged_rows(
        tables["staged_rows"], read_vocabulary(spark, tables)
    ).rows
    assert max_partition_rows(result) < 100
    assert collect_sorted_rows(result, "first_seq", "medida", "detail") == [
        (-1, -1, "medida"),
        *((i, i + 1, None) for i in range(0, 2000, 2)),
    ]


def test_load_shuffles_cells_once_and_readings_once(spark, awkward_data, configure):
    configure("spark.sql.files.maxPartitionBytes", "100")
    delivery = loads.build_sheet_delivery(
        spark, open_tables(spark, awkward_data), Scratch(spark)
    )
    plan = get_physical_plan(delivery.rows)
    assert re.findall(r"Exchange hashpartitioning\((\w+)#", plan) == [
        "subject",
        "file_seq",
    ]
