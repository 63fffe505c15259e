"""Test the physical plan properties that determine whether a job scales."""

import re

import pytest
from pyspark.sql import functions as F

from tests.builders import delivery, collect_sorted_rows, build_workbook_rows
from tests.compare import assert_matches_sql
from tests.metrics import sum_plan_metric
from tidygrid.catalog import all_queries
from tidygrid.model.star import TABLES
from tidygrid.operators.constraints import find_duplicate_keys
from tidygrid.operators.dedupe import deduplicate_latest
from tidygrid.operators.lookups import BROADCAST_THRESHOLD_CONF
from tidygrid.operators.members import resolve_keys
from tidygrid.operators.readings import extract_readings
from tidygrid.plans.loading.delivery import Delivery
from tidygrid.plans.loading.loads import reload_star
from tidygrid.plans.staging import read_valid_rows
from tidygrid.sources import workbooks
from tidygrid.sources.scratch import Scratch
from tidygrid.sources.tables import open_tables, repartition_if_few_splits

# The JVM interprets methods above this bytecode size instead of JIT-compiling them.
JIT_LIMIT_BYTES = 8000


@pytest.fixture
def plan_of(configure):
    configure("spark.sql.maxMetadataStringLength", "10000")
    return lambda df: df._jdf.queryExecution().executedPlan().toString()


def test_all_layouts_are_extracted_in_one_filtered_scan(spark, sample_data, plan_of):
    tables = open_tables(spark, sample_data)
    plan = plan_of(extract_readings(tables["sheet_cells"], tables["vocabulary"]))
    (scan,) = re.findall(r"FileScan.*sheet_cells.*", plan)
    assert "EqualTo(layout,generation)" in scan
    assert "file_path" not in scan
    shuffle_keys = re.findall(r"Exchange hashpartitioning\((\w+)#\w+, (\w+)", plan)
    assert shuffle_keys == [("file_seq", "sheet_no")] * 2
    assert "Python" not in plan


def test_extraction_codegen_stays_below_jit_limit(spark, sample_data, configure):
    configure("spark.sql.adaptive.enabled", "false")
    tables = open_tables(spark, sample_data)
    extracted_df = Delivery.of_sheets(tables["sheet_cells"], tables["vocabulary"]).rows
    stages = extracted_df._jdf.queryExecution().debug().codegenToSeq()
    max_method_size = max(
        stages.apply(i)._3().maxMethodCodeSize() for i in range(stages.size())
    )
    assert 0 < max_method_size < JIT_LIMIT_BYTES


def test_staged_rows_use_predicate_pushdown_and_hash_aggregation(
    spark, sample_data, plan_of
):
    plan = plan_of(all_queries()["region_collisions"](spark, sample_data))
    assert "EqualTo(subject,capacity)" in plan
    assert "GreaterThanOrEqual(medida,0" in plan
    assert re.search(r"HashAggregate.*partial_max_by", plan)


def test_rankings_apply_window_group_limit_before_shuffle(spark, sample_data, plan_of):
    assert re.search(
        r"WindowGroupLimit.*Partial",
        plan_of(all_queries()["top_sources"](spark, sample_data)),
    )


def test_reports_use_only_equi_joins_and_avoid_single_partition(
    spark, sample_data, plan_of
):
    for name, query in all_queries().items():
        if ".reports." in query.__module__ or ".audits." in query.__module__:
            plan = plan_of(query(spark, sample_data))
            assert not re.search(
                "Cartesian|NestedLoop|SinglePartition|Python", plan
            ), name


def test_repartitions_only_scans_with_few_splits(spark):
    df = spark.range(0, 100, numPartitions=spark.sparkContext.defaultParallelism)
    assert repartition_if_few_splits(df, "id") is df
    assert (
        repartition_if_few_splits(df.coalesce(1), "id").rdd.getNumPartitions()
        == df.rdd.getNumPartitions()
    )


@pytest.mark.parametrize(
    "name", ["sales_trend", "dedup_last_wins", "rejected_readings"]
)
def test_lookups_are_broadcast_only_within_threshold(
    spark, sample_data, configure, plan_of, name
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    assert "SortMergeJoin" not in plan_of(all_queries()[name](spark, sample_data))
    configure(BROADCAST_THRESHOLD_CONF, "100")
    assert "Broadcast" not in plan_of(all_queries()[name](spark, sample_data))


def test_load_is_correct_with_broadcast_disabled(
    spark, awkward_data, configure, many_partitions
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure(BROADCAST_THRESHOLD_CONF, "-1")
    assert (
        assert_matches_sql(reload_star(spark, awkward_data), reload_star, awkward_data)
        > 0
    )


@pytest.mark.parametrize("name", ["cleanse_cells", "rejected_readings"])
def test_result_filter_is_pushed_down_to_scan(spark, sample_data, plan_of, name):
    plan = plan_of(all_queries()[name](spark, sample_data).where("file_seq = 5"))
    assert re.search(r"PushedFilters: .*EqualTo\(file_seq,5\)", plan)


def test_readings_are_deduplicated_without_sort_aggregate(spark, sample_data, plan_of):
    assert "SortAggregate" not in plan_of(all_queries()["dry_run"](spark, sample_data))


def test_dry_run_scans_cells_once(spark, sample_data, plan_of):
    plan = plan_of(all_queries()["dry_run"](spark, sample_data))
    (scan,) = re.findall(r"FileScan.*sheet_cells.*", plan)
    assert "file_path" not in scan


def test_duplicate_key_check_uses_one_scan_per_table_and_one_shuffle(
    spark, sample_data, plan_of
):
    tables = open_tables(spark, sample_data)
    plan = plan_of(find_duplicate_keys({table: tables[table.name] for table in TABLES}))
    assert (plan.count("FileScan"), plan.count("Exchange")) == (len(TABLES), 1)
    assert "Sort" not in plan


def test_version_counting_shuffles_fewer_bytes_than_distinct(spark, sample_data):
    valid_df = read_valid_rows(spark, sample_data).drop(
        "staged_at", "tecnologia", "tipo_cliente"
    )
    baseline_df = deduplicate_latest(valid_df.distinct(), versions=F.count("*"))
    optimized_df = all_queries()["dedup_last_wins"](spark, sample_data)
    shuffle_bytes = [
        sum_plan_metric(df, "Exchange", "shuffleBytesWritten")
        for df in (optimized_df, baseline_df)
    ]
    assert 0 < shuffle_bytes[0] < 0.6 * shuffle_bytes[1]


def test_load_diff_filters_out_other_sources_before_shuffle(
    spark, sample_data, plan_of
):
    plan = plan_of(all_queries()["load_diff"](spark, sample_data))
    assert plan.rindex("Exchange hashpartitioning") < plan.index("LeftSemi")


def test_small_lookups_are_broadcast_when_region_lookup_is_too_large(
    spark, configure, plan_of
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure(BROADCAST_THRESHOLD_CONF, "50000")
    members_df = spark.range(20_000).selectExpr(
        "if(id < 3, 'system', 'region') AS dimension",
        "md5(string(id)) AS member",
        "id AS member_id",
    )
    column_exprs = [
        f"string(id) AS {name}" for name in ("subject", "sistema", "item", "region")
    ]
    input_df = spark.range(10).selectExpr(
        "date_from_unix_date(id) AS fecha", *column_exprs
    )
    plan = plan_of(resolve_keys(input_df, Scratch(spark).keep(members_df)))
    assert (plan.count("BroadcastHashJoin"), plan.count("SortMergeJoin")) == (3, 1)


def test_large_folder_is_read_without_shuffling_file_contents(
    spark, tmp_path, configure, plan_of, monkeypatch
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr(workbooks, "FILES_PER_BROADCAST", 5)
    for index in range(12):
        (tmp_path / f"{index:02}.xlsx").write_bytes(
            build_workbook_rows(delivery(1))[0]["content"]
        )
    workbooks_df = workbooks.read_workbook_folder(spark, str(tmp_path))
    plan = plan_of(workbooks_df)
    assert "Exchange hashpartitioning" not in plan
    assert len(re.findall(r"FileScan binaryFile.*DataFilters: .*xxhash64", plan)) == 3
    assert collect_sorted_rows(workbooks_df, "file_seq", "right(file_path, 7)") == [
        (index + 1, f"{index:02}.xlsx") for index in range(12)
    ]
