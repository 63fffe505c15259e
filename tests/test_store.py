"""Tests for publishing tables, opening inputs and managing scratch space."""

import shutil
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from tests.builders import collect_sorted_rows, staged, write_tables
from tidygrid.errors import (
    ConcurrentUpdateError,
    MissingInputError,
    SchemaMismatchError,
)
from tidygrid.plans.staging.checks import validate_staging
from tidygrid.sources.scratch import Scratch, get_scratch_root
from tidygrid.sources.store import TableStore
from tidygrid.sources.tables import open_tables


def test_written_tables_are_invisible_until_published_atomically(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    first_release = store.publish(
        store.write_all({"a": spark.range(1), "b": spark.range(2)})
    )
    pending = store.write_all({"b": spark.range(3), "c": spark.range(4)})
    assert {name: df.count() for name, df in store.latest().items()} == {"a": 1, "b": 2}
    store.publish(pending)
    assert {name: df.count() for name, df in store.latest().items()} == {
        "a": 1,
        "b": 3,
        "c": 4,
    }
    assert store.release(first_release.number)["b"].count() == 2


def test_second_concurrent_publish_fails(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    base = store.latest()
    store.publish({"a": store.write("a", spark.range(1))}, base)
    with pytest.raises(ConcurrentUpdateError):
        store.publish({"a": store.write("a", spark.range(2))}, base)
    assert store.latest()["a"].count() == 1


def test_copied_store_reads_from_new_location(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "año uno"))
    labelled_df = spark.range(4).selectExpr("id", "if(id < 3, 'low', 'high') AS side")
    store.publish({"a": store.write_parts("a", labelled_df, "side")})
    shutil.copytree(tmp_path / "año uno", tmp_path / "copy")
    copied_df = (
        TableStore(spark, str(tmp_path / "copy"))
        .latest()
        .stored("a")
        .read_labelled(spark, "side")
    )
    assert collect_sorted_rows(copied_df) == collect_sorted_rows(labelled_df)
    assert all("/copy/" in file for file in copied_df.inputFiles())


def test_publish_keeps_existing_parquet_tables_visible(spark, tmp_path):
    store = TableStore(spark, str(write_tables(tmp_path, staged_rows=[staged(1)])))
    release = store.publish({"extra": store.write("extra", spark.range(2))})
    assert (release["staged_rows"].count(), release["extra"].count()) == (1, 2)
    assert release.get("absent") is None


def test_unused_folders_excludes_those_referenced_by_recent_releases(spark):
    store = TableStore(spark)
    old, new, unpublished = (store.write("a", spark.range(size)) for size in (1, 2, 3))
    partitioned = store.write_parts(
        "b", spark.range(2).selectExpr("id", "id AS side"), "side"
    )
    store.publish({"a": old, "b": partitioned})
    store.publish({"a": new})
    assert store.unused_folders(2) == [*unpublished.parts.values()]
    assert set(store.unused_folders(1)) == {
        *old.parts.values(),
        *unpublished.parts.values(),
    }


def test_missing_input_error_includes_table_name(spark, tmp_path):
    with pytest.raises(MissingInputError, match="staged_rows"):
        validate_staging(spark, tmp_path)


def test_schema_mismatch_reports_columns_before_writing_output(spark, tmp_path):
    valid_df = open_tables(
        spark, write_tables(tmp_path / "good", staged_rows=[staged(1)])
    )["staged_rows"]
    mismatched_df = valid_df.drop("region").withColumn(
        "medida", valid_df.medida.cast("double")
    )
    mismatched_df.write.parquet(str(tmp_path / "bad" / "staged_rows.parquet"))
    with pytest.raises(
        SchemaMismatchError,
        match="region should be string but is absent; medida .* double",
    ):
        validate_staging(spark, tmp_path / "bad", str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_validation_publishes_valid_and_invalid_rows_separately(spark, tmp_path):
    data = write_tables(
        tmp_path / "data", staged_rows=[staged(1), staged(2, -1, sistema=" ")] * 2
    )
    violations_df = validate_staging(spark, data, str(tmp_path / "out"))
    assert collect_sorted_rows(violations_df, "rule", "problem") == [
        ("medida", "invalid"),
        ("sistema", "missing"),
    ]
    published = open_tables(spark, tmp_path / "out")
    assert collect_sorted_rows(published["staged_rows"], "row_seq") == [(1,)]
    assert collect_sorted_rows(published["invalid_rows"], "row_seq") == [(2,)]


def test_scratch_uses_shared_root_and_deletes_only_its_own_files(spark):
    retained_df = Scratch(spark).keep(spark.range(3))
    with Scratch(spark) as scratch:
        file = Path(urlparse(scratch.keep(spark.range(3)).inputFiles()[0]).path)
        assert file.is_relative_to(urlparse(get_scratch_root(spark)).path)
    assert not file.exists()
    assert retained_df.count() == 3


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(MissingInputError, match="spark.checkpoint.dir"):
        get_scratch_root(SimpleNamespace(conf={}, sparkContext=context))
