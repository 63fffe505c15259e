"""End-to-end CLI tests, from Excel ingestion to reporting."""

import pytest

from tests.builders import (
    delivery,
    collect_sorted_rows,
    staged,
    build_workbook_rows,
    write_tables,
)
from tidygrid import cli
from tidygrid.sources.tables import open_tables


def run(*args) -> int:
    return cli.main([str(arg) for arg in args])


def write_landing_files(landing_dir, cells):
    for workbook in build_workbook_rows(cells):
        path = landing_dir / str(workbook["source_id"]) / f"{workbook['layout']}.xlsx"
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(workbook["content"])
    return landing_dir


def test_loads_excel_files_into_queryable_warehouse(spark, tmp_path, capsys):
    landing_dir = write_landing_files(
        tmp_path / "landing", delivery(1) + delivery(2, solar=-1)
    )
    warehouse_dir = tmp_path / "warehouse"
    assert (
        run("load", landing_dir, warehouse_dir, "--dry-run")
        == cli.EXIT_SOURCES_REJECTED
    )
    assert not warehouse_dir.exists()

    assert run("create", warehouse_dir) == cli.EXIT_SUCCESS
    assert run("load", landing_dir, warehouse_dir) == cli.EXIT_SOURCES_REJECTED
    assert "negative" in capsys.readouterr().out

    assert run("backup", warehouse_dir, tmp_path / "backup") == cli.EXIT_SUCCESS
    assert run("create", warehouse_dir, "--drop-existing") == cli.EXIT_SUCCESS
    assert run("restore", tmp_path / "backup", warehouse_dir) == cli.EXIT_SUCCESS

    assert run("export", warehouse_dir, tmp_path / "dump") == cli.EXIT_SUCCESS
    assert run("import", tmp_path / "dump", warehouse_dir) == cli.EXIT_SUCCESS
    assert (
        run("national", warehouse_dir, f"jdbc:derby:memory:{tmp_path.name};create=true")
        == cli.EXIT_SUCCESS
    )

    assert (
        run("query", "renewable_share", warehouse_dir, "--save", tmp_path / "share")
        == cli.EXIT_SUCCESS
    )
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path / "share"))) == [
        (2020, True, 5, 1.0)
    ]
    assert (
        run("sql", warehouse_dir, "SELECT zona_geografica FROM star_capacity")
        == cli.EXIT_SUCCESS
    )
    assert "Centro Sur" in capsys.readouterr().out


def test_plain_tables_support_clone_repair_and_merge(spark, awkward_data, tmp_path):
    warehouse_dir = tmp_path / "warehouse"
    corrections_dir = write_tables(
        tmp_path / "new", staged_rows=[staged(1, source_id=77)]
    )
    assert run("clone", awkward_data, warehouse_dir) == cli.EXIT_SUCCESS
    assert run("repair", warehouse_dir) == cli.EXIT_SUCCESS
    assert run("merge", corrections_dir, warehouse_dir) == cli.EXIT_SUCCESS
    generation_df = open_tables(spark, warehouse_dir)["fact_generacion_electrica"]
    assert collect_sorted_rows(
        generation_df, "min(energia_generada_gwh)", "max(source_id)"
    ) == [(0, 77)]


def test_missing_input_prints_error_instead_of_traceback(spark, tmp_path, capsys):
    assert run("query", "sales_trend", tmp_path) == cli.EXIT_FAILURE
    assert "There is no table" in capsys.readouterr().err


@pytest.mark.parametrize(
    "arguments",
    [
        ["load", "data"],
        ["load", "data", "warehouse", "--input", "staged", "--dry-run"],
        ["query", "sales_trend", "data", "--every", "1 minute"],
        ["query", "no_such_query", "data"],
    ],
)
def test_invalid_arguments_exit_with_usage_error(arguments):
    with pytest.raises(SystemExit, match="2"):
        run(*arguments)


def test_list_prints_query_descriptions(capsys):
    assert run("list") == cli.EXIT_SUCCESS
    assert (
        "renewable_share              Each year's generation" in capsys.readouterr().out
    )


def test_dry_run_reports_grain_conflicts(spark, tmp_path, capsys):
    data_dir = write_tables(tmp_path, sheet_cells=delivery(1, ["Biobío", "BIOBIO"]))
    assert (
        run("load", data_dir, "--input", "cells", "--dry-run")
        == cli.EXIT_SOURCES_REJECTED
    )
    assert "colliding_grains" in capsys.readouterr().out
