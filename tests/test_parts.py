"""Test that load cost scales with input size: source range partitions and IDs from Parquet footers."""

from bisect import bisect_right
from collections import Counter
from datetime import date
from itertools import pairwise
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest

from tests.builders import collect_sorted_rows, staged, write_tables
from tests.stars import generated, star
from tidygrid.model.star import FACT_GENERATION, TABLES
from tidygrid.operators.ranges import (
    HIGHEST,
    LOWEST,
    KeySample,
    find_cluster_starts,
    build_range_filter,
    range_start,
)
from tidygrid.plans.loading.create import create_warehouse
from tidygrid.plans.loading.loads import load_staged_rows
from tidygrid.plans.loading.merge import merge_staged_rows
from tidygrid.plans.loading.parts import PART_ROWS_CONF, get_rows_per_part
from tidygrid.sources import footers
from tidygrid.sources.store import TableStore
from tidygrid.sources.tables import open_tables


@pytest.fixture
def deliver(spark, tmp_path_factory):
    """Provide a function that loads ten years per source into a shared warehouse.

    Each call returns the stored generation fact table.
    """
    warehouse = TableStore(spark)

    def load(sources, medida=1, job=load_staged_rows):
        grain_keys = [
            (source, date(2000 + year, 12, 31))
            for source in sources
            for year in range(10)
        ]
        rows = [
            staged(i, medida, source_id=source, fecha=day)
            for i, (source, day) in enumerate(grain_keys)
        ]
        data_dir = write_tables(tmp_path_factory.mktemp("delivery"), staged_rows=rows)
        return job(open_tables(spark, data_dir), warehouse).stored(FACT_GENERATION.name)

    return load


def list_data_files(table) -> set[Path]:
    partition_dirs = (Path(uri.removeprefix("file:")) for uri in table.parts.values())
    return {
        path for directory in partition_dirs for path in directory.glob("*.parquet")
    }


def test_incremental_load_has_bounded_write_amplification(spark, configure, deliver):
    configure(PART_ROWS_CONF, "20")
    before = deliver(range(1000))
    after = deliver(Random(0).sample(range(1000), 20), medida=2)
    rewritten_count = sum(
        pq.read_metadata(path).num_rows
        for path in list_data_files(after) - list_data_files(before)
    )
    assert 200 <= rewritten_count <= 500
    agg_exprs = ["count(*)", "sum(energia_generada_gwh)", "max(id_generacion)"]
    assert collect_sorted_rows(after.read(spark), *agg_exprs) == [
        (10_000, 10_200, 10_200)
    ]


def test_loads_and_merges_preserve_range_partitioning_by_source(
    spark, configure, deliver
):
    configure(PART_ROWS_CONF, "30")
    deliver(range(0, 200, 10))
    deliver([LOWEST, 0, 95, 96, 97, 98, 100, HIGHEST], 2)
    table = deliver([-5, 97, 150], 3, merge_staged_rows)
    lower_bounds = sorted(map(int, table.parts))
    rows = collect_sorted_rows(
        table.read_labelled(spark, "part"), "source_id", "part", "energia_generada_gwh"
    )
    assert all(
        lower_bounds[bisect_right(lower_bounds, source) - 1] == int(partition)
        for source, partition, _ in rows
    )
    assert Counter(medida for *_, medida in rows) == {1: 170, 2: 70, 3: 30}


def test_load_does_not_scan_unaffected_partitions(spark, configure, deliver):
    configure(PART_ROWS_CONF, "10")
    unaffected_partition = deliver([1, 2]).only(["2"])
    for path in list_data_files(unaffected_partition):
        # Simulate corruption by zeroing the row data while leaving the Parquet footer intact.
        content = path.read_bytes()
        footer_size = 8 + int.from_bytes(content[-8:-4], "little")
        path.write_bytes(
            content[:4] + bytes(len(content) - footer_size - 4) + content[-footer_size:]
        )
        path.with_name(f".{path.name}.crc").write_bytes(b"")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        unaffected_partition.read(spark).collect()
    rewritten_df = deliver([1]).without("2").read(spark)
    assert collect_sorted_rows(
        rewritten_df, "min(id_generacion)", "max(id_generacion)"
    ) == [(21, 30)]


@pytest.mark.parametrize("statistics", [True, False])
def test_table_stats_are_correct_with_and_without_parquet_statistics(
    spark, tmp_path, statistics
):
    tables = star([generated(source, 2020, "Solar", 1) for source in range(7)])
    path = write_tables(tmp_path, **tables) / f"{FACT_GENERATION.name}.parquet"
    pq.write_table(
        pq.read_table(path), path, row_group_size=3, write_statistics=statistics
    )
    original_conf = spark.conf.getAll
    table_stats = footers.collect_table_stats(open_tables(spark, tmp_path), TABLES)
    assert [table_stats[table] for table in TABLES[-4:]] == [
        (4, 3),
        (7, 7),
        (0, 0),
        (0, 0),
    ]
    assert spark.conf.getAll == original_conf


def test_table_stats_are_zero_for_new_tables(spark, tmp_path):
    release = create_warehouse(spark, str(tmp_path))
    assert set(footers.collect_table_stats(release, TABLES).values()) == {(0, 0)}


def test_default_partition_count_scales_with_row_count(spark):
    assert [
        num_rows // get_rows_per_part(spark, num_rows)
        for num_rows in (0, 10**6, 10**12)
    ] == [0, 125, 125_000]


def test_ranges_are_balanced_and_isolate_hot_key(spark):
    df = spark.range(30_000).selectExpr("if(id % 3 = 0, 5000, id) AS key")
    lower_bounds = KeySample.of(df, 2000).even_ranges(fixed=[20_000])
    row_counts = dict(
        collect_sorted_rows(df.groupBy(range_start("key", lower_bounds)).count())
    )
    assert lower_bounds[0] == LOWEST and 20_000 in lower_bounds
    assert row_counts.pop(5000) == 10_001
    assert max(row_counts.values()) < 4000 and len(row_counts) < 16


def test_range_filter_is_exact_for_small_key_sets(spark):
    keys = [3, 4, 700, 9999]
    assert (
        collect_sorted_rows(
            spark.range(10_000).where(build_range_filter(spark.range(0), "id"))
        )
        == []
    )
    for target_keys in (keys, [LOWEST, 17, HIGHEST]):
        keys_df = spark.createDataFrame([(key,) for key in target_keys], "id bigint")
        filtered_df = (
            spark.range(10_000)
            .union(keys_df)
            .distinct()
            .where(build_range_filter(keys_df, "id"))
        )
        assert collect_sorted_rows(filtered_df) == collect_sorted_rows(keys_df)


@pytest.mark.parametrize("size", [1, 8, 9, 3000])
def test_clusters_start_after_widest_gaps(spark, many_partitions, size):
    keys = sorted(Random(size).sample(range(-(10**15), 10**15), size))
    keys_df = spark.createDataFrame(
        [(key,) for key in keys + keys[:1] * 5000], "id bigint"
    )
    widest_gaps = sorted(pairwise(keys), key=lambda gap: gap[0] - gap[1])[:7]
    assert find_cluster_starts(keys_df, "id", 8) == sorted(
        [keys[0], *(gap_end for _, gap_end in widest_gaps)]
    )


def test_trailing_cluster_and_outlier_keys_do_not_widen_range_filter(spark):
    target_keys = [*range(0, 9000, 450), *range(9500, 10_000)]
    keys_df = spark.createDataFrame(
        [(key,) for key in [LOWEST, *target_keys, HIGHEST]], "id bigint"
    )
    assert collect_sorted_rows(
        spark.range(10_000).where(build_range_filter(keys_df, "id"))
    ) == [(key,) for key in target_keys]
