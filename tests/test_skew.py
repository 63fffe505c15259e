"""Row numbering, windows and joins stay correct when skewed keys are split across tasks."""

import re
from collections import defaultdict
from random import Random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.awkward import generate_edge_case_tables
from tests.builders import collect_sorted_rows, build_sheet_cells, staged, write_tables
from tests.compare import assert_matches_sql
from tests.metrics import sum_plan_metric
from tidygrid.catalog import all_queries
from tidygrid.operators import lookups, skew, windows
from tidygrid.operators.numbering import (
    SLICE_COL,
    assign_row_numbers,
    split_into_sorted_slices,
)
from tidygrid.sources.scratch import Scratch

pytestmark = pytest.mark.usefixtures("many_partitions")


@pytest.fixture
def lopsided(spark):
    """Return a skewed DataFrame in which a third of the keys are null and a third are 'hot'."""
    rng = Random(1)
    keys = [rng.choice([None, "hot", f"key {rng.randrange(300)}"]) for _ in range(3000)]
    columns = {
        "key": keys,
        "seq": rng.sample(range(-(10**12), 10**12), len(keys)),
        "value": [rng.randrange(5) for _ in keys],
    }
    return spark.createDataFrame(pa.table(columns)).repartition(5)


def test_slices_are_balanced_despite_key_skew(spark, lopsided):
    sizes = collect_sorted_rows(
        split_into_sorted_slices(lopsided, ["key", "seq"], Scratch(spark))
        .groupBy(SLICE_COL)
        .count(),
        "count",
    )
    assert len(sizes) == 8
    assert max(sizes)[0] < 3000 / 5


def test_row_numbers_are_consecutive_from_each_series_offset(spark, lopsided):
    offsets = {"hot": 2**40, "other": 0, "unused": 7}
    df = lopsided.withColumn("key", F.expr("if(key = 'hot', key, 'other')"))
    numbered_df = assign_row_numbers(
        df,
        "id",
        series="key",
        order=["value", "seq"],
        after=offsets,
        scratch=Scratch(spark),
    )
    last_ids = dict(offsets)
    for key, _, _, row_id in collect_sorted_rows(
        numbered_df, "key", "value", "seq", "id"
    ):
        last_ids[key] += 1
        assert row_id == last_ids[key]
    assert sum(last_ids.values()) - sum(offsets.values()) == 3000


def test_detects_skew_only_for_oversized_groups(lopsided, configure):
    assert skew.detect_skewed_groups(lopsided, ["key"]) is None
    configure(skew.MAX_GROUP_ROWS_CONF, "10")
    skewed_keys = set(
        collect_sorted_rows(
            lopsided.where(skew.detect_skewed_groups(lopsided, ["key"])), "key"
        )
    )
    assert {(None,), ("hot",)} <= skewed_keys
    assert len(skewed_keys) < 20


@pytest.mark.parametrize("unsliced_rows", ["10", "1000000"])
def test_window_functions_match_python_reference(lopsided, configure, unsliced_rows):
    configure(skew.MAX_GROUP_ROWS_CONF, unsliced_rows)
    result = windows.with_window_columns(
        lopsided,
        ["key"],
        ["seq"],
        before=windows.lag("value"),
        after=windows.lead("value"),
        place=windows.row_number(),
        size=windows.group_size(),
        least=windows.group_aggregate(F.min, "seq"),
    )
    groups = defaultdict(list)
    for row in collect_sorted_rows(lopsided):
        groups[row[0]].append(row)
    expected = []
    for rows in groups.values():
        values = [None, *(row[2] for row in rows), None]
        expected += [
            (
                *row,
                values[row_number - 1],
                values[row_number + 1],
                row_number,
                len(rows),
                rows[0][1],
            )
            for row_number, row in enumerate(rows, 1)
        ]
    assert collect_sorted_rows(result) == expected


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_unsalted_join(spark, lopsided, configure, how):
    configure(skew.MAX_GROUP_ROWS_CONF, "10")
    configure(lookups.BROADCAST_THRESHOLD_CONF, "-1")
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    keys = ["hot", "hot", None, "absent", *(f"key {i}" for i in range(150))]
    right_df = spark.createDataFrame(pa.table({"key": keys, "no": range(len(keys))}))
    joined_df = skew.skew_aware_join(lopsided, right_df, ["key"], how)
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        lopsided.join(right_df, "key", how)
    )
    key_partitions = collect_sorted_rows(joined_df, "key", "spark_partition_id()")
    assert (
        how == "anti"
        or len({partition_id for key, partition_id in key_partitions if key == "hot"})
        > 1
    )


@pytest.fixture(scope="module")
def hot_data(tmp_path_factory):
    """Write the edge-case tables with half of the files, staged rows and facts in one group."""
    rng = Random(2)
    tables = generate_edge_case_tables()
    for file_seq in range(1000, 1120):
        grid = {2: ["Año", "Solar"], 3: [2020, rng.choice([1, 1, 1, 2])]}
        tables["sheet_cells"] += build_sheet_cells(
            "generation", grid, file_seq=file_seq
        )
    tables["staged_rows"] += [
        staged(10_000 + i, rng.choice([1, 1, 1, 2])) for i in range(800)
    ] * 2
    for name in ("fact_generacion_electrica", "fact_ventas_energia"):
        tables[name] += [
            (10_000 + i, 1, 0, 0, 1, staged(0, rng.choice([0, 4, 4, 5, 90]))["medida"])
            for i in range(700)
        ]
    return write_tables(tmp_path_factory.mktemp("hot"), **tables)


@pytest.mark.parametrize(
    "name",
    ["revision_history", "edition_changes", "duplicate_workbooks", "sales_outliers"],
)
def test_queries_slice_skewed_group_and_match_sql(spark, configure, hot_data, name):
    configure(skew.MAX_GROUP_ROWS_CONF, "60")
    query = all_queries()[name]
    result = query(spark, hot_data)
    assert SLICE_COL in result._jdf.queryExecution().optimizedPlan().toString()
    assert assert_matches_sql(result, query, hot_data) > 0


def test_unique_grain_uses_salted_join_for_skewed_grain(spark, configure, hot_data):
    configure(skew.MAX_GROUP_ROWS_CONF, "60")
    configure(lookups.BROADCAST_THRESHOLD_CONF, "-1")
    query = all_queries()["unique_grain"]
    result = query(spark, hot_data)
    assert "_salt" in result._jdf.queryExecution().optimizedPlan().toString()
    assert assert_matches_sql(result, query, hot_data) > 1400


@pytest.mark.parametrize(
    "name", ["fact_full_refresh", "fact_merge", "warehouse_repair"]
)
def test_jobs_match_sql_when_skewed_keys_are_split(spark, configure, hot_data, name):
    configure(skew.MAX_GROUP_ROWS_CONF, "10")
    configure(lookups.BROADCAST_THRESHOLD_CONF, "-1")
    query = all_queries()[name]
    assert assert_matches_sql(query(spark, hot_data), query, hot_data) > 0


@pytest.mark.parametrize(
    "name", ["star_join", "referential_integrity", "resolve_surrogate_keys"]
)
def test_dimensions_too_large_to_broadcast_use_salted_join(
    spark, configure, hot_data, name
):
    configure(skew.MAX_GROUP_ROWS_CONF, "10")
    configure(lookups.BROADCAST_THRESHOLD_CONF, "-1")
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    query = all_queries()[name]
    result = query(spark, hot_data)
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"hashpartitioning\((id_)?sistema#\w+, _salt", plan)
    assert assert_matches_sql(result, query, hot_data) > 0


def test_versions_of_skewed_grain_are_shuffled_as_bitmaps(spark, tmp_path, configure):
    configure(skew.MAX_GROUP_ROWS_CONF, "100")
    revisions = [staged(seq, seq % 7) for seq in range(-3200, 3200)]
    other_rows = [staged(10**15 + 64 * i, source_id=2 + i // 2) for i in range(20)]
    data = write_tables(tmp_path, staged_rows=(revisions + other_rows) * 2)
    result = all_queries()["dedup_last_wins"](spark, data)
    assert sum_plan_metric(result, "Exchange", "shuffleRecordsWritten") < 200
    rows = collect_sorted_rows(
        result, "source_id", "medida", "first_seq", "last_seq", "versions"
    )
    assert rows[0] == (1, 3199 % 7, -3200, 3199, 6400)
    assert [row[-1] for row in rows[1:]] == [2] * 10
