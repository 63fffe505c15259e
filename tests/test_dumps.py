"""Tests for SQL dump export and import. All dumps, including the corrupt ones, are synthetic."""

import shutil
from datetime import date
from decimal import Decimal
from itertools import product

import pytest

from tests.builders import collect_sorted_rows, write_tables
from tests.compare import assert_matches_sql
from tests.stars import sold, star
from tidygrid import cli
from tidygrid.errors import ConcurrentUpdateError, IncompleteDumpError
from tidygrid.model.star import DIMENSIONS, NATIONAL_FACTS, TABLES
from tidygrid.plans.maintenance.exchange import (
    export_dump,
    import_dump,
    sql_dump_exchange,
)
from tidygrid.sources import dump_writer
from tidygrid.sources.store import TableStore
from tidygrid.sources.tables import open_tables

NAME_FRAGMENTS = ["\\", "'", '"', "n", "\0", "\n", "\r", "\x1a", ";", "),(", ""]
NAMES = [
    *map("".join, product(NAME_FRAGMENTS, repeat=3)),
    "NULL",
    "\t😀 ",
    "-- Dump completed",
    "\\'" * 15_000,
]
REGIONS = [
    (key, "Chile", None if key % 2 else "", name) for key, name in enumerate(NAMES)
]

INSERT_CLAUSES = {
    "dim_date": "VALUES (1,'2020-01-01',2020,1,1,'Enero')",
    "dim_sistema": "(`pais`, `id_sistema`, `nombre_sistema`) VALUES ('Chile',1,'SIC')",
    "dim_tecnologia": "VALUES\n(1,'Eólica',NULL,'NULL',1),\n(2,'Diésel','',NULL,0)",
    "dim_region": r"VALUES (1,'Chile',NULL,'O\'Higgins'),(2,'Chile','a\tb','O''Higgins; \\n')",
    "fact_ventas_energia": "VALUES (1,1,1,1,2283.600000),(2,1,1,2,-0.500000)",
}


def build_mysql_dump(
    insert_clauses: dict = INSERT_CLAUSES, comments: bool = True
) -> str:
    """Build a single-file dump in mysqldump format, with 32-bit IDs and no source_id column."""
    lines = [
        "-- MySQL dump 10.13",
        "/*!40101 SET @OLD_SQL_MODE=@@SQL_MODE */;",
    ] * comments
    lines += [
        "CREATE TABLE `notes` (\n  `text` text\n);",
        "INSERT INTO `notes` VALUES ('(');",
    ]
    for table in (*DIMENSIONS, *NATIONAL_FACTS):
        lines += [f"\n--\n-- Table structure for table `{table.name}`\n--\n"] * comments
        lines.append(dump_writer.definition(table, {}).replace("bigint", "int(11)"))
        lines += [f"LOCK TABLES `{table.name}` WRITE;"] * comments
        if table.name in insert_clauses:
            lines.append(f"INSERT INTO `{table.name}` {insert_clauses[table.name]};")
        lines += ["UNLOCK TABLES;"] * comments
    lines += [
        "/*!40101 SET SQL_MODE=@OLD_SQL_MODE */;",
        "-- Dump completed on 2025",
    ] * comments
    return "\n".join(lines) + "\n"


@pytest.fixture(scope="module")
def exchanged(spark, tmp_path_factory):
    """Return a directory with `data`, its `dump` (small files and INSERTs), and the imported `copy`."""
    base_dir = tmp_path_factory.mktemp("exchange")
    sales = [sold(i // 12, 2020, i % 12 + 1, Decimal(i - 1) / 2) for i in range(40)]
    data_dir = write_tables(
        base_dir / "data", **star(sales=sales) | {"dim_region": REGIONS}
    )
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(dump_writer, "FILE_ROWS", 500)
        patch.setattr(dump_writer, "STATEMENT_ROWS", 15)
        result_df = sql_dump_exchange(
            spark, data_dir, str(base_dir / "copy"), str(base_dir / "dump")
        )
    assert_matches_sql(result_df, sql_dump_exchange, data_dir)
    return base_dir


def test_round_trip_preserves_quotes_and_escapes(spark, exchanged):
    imported_tables = open_tables(spark, exchanged / "copy")
    assert collect_sorted_rows(imported_tables["dim_region"]) == REGIONS
    for table in TABLES:
        assert imported_tables[table.name].schema == table.schema.toNullable()


def test_part_files_are_independently_loadable_after_schema(exchanged):
    schema_sql = (exchanged / "dump" / "schema.sql").read_text()
    counts = [
        schema_sql.count(clause)
        for clause in ("DROP TABLE", "PRIMARY KEY", "  FOREIGN KEY")
    ]
    assert counts == [8, 8, 10]
    assert (
        "`region` longtext NOT NULL" in schema_sql
        and "`es_renovable` tinyint(1) NOT" in schema_sql
    )
    assert len(list(exchanged.glob("dump/rows/dim_region/part-*"))) > 1

    (path,) = exchanged.glob("dump/rows/fact_ventas_energia/part-*")
    sql = path.read_text()
    assert sql.index("SET NAMES utf8mb4") < sql.index("CHECKS=0") < sql.index("INSERT")
    assert "VALUES (1,0,26,0,0,-0.500000),(2,0,27,0,0,0.000000),(3," in sql
    assert [line.count("(") for line in sql.splitlines() if "INSERT" in line] == [
        15,
        15,
        10,
    ]


def test_export_does_not_overwrite_existing_dump(spark, exchanged):
    with pytest.raises(ConcurrentUpdateError):
        export_dump(spark, exchanged / "data", str(exchanged / "dump"))


@pytest.mark.parametrize("lost", ["schema.sql", "part-00001*"])
def test_import_rejects_dump_with_missing_file(spark, exchanged, tmp_path, lost):
    shutil.copytree(
        exchanged / "dump", tmp_path / "dump", ignore=shutil.ignore_patterns(lost)
    )
    with pytest.raises(IncompleteDumpError, match="dim_region"):
        import_dump(spark, str(tmp_path / "dump"), str(tmp_path / "warehouse"))


def test_imports_mysql_dump_across_partitions_and_preserves_types(
    spark, tmp_path, configure
):
    configure("spark.sql.files.maxPartitionBytes", "1500")
    (tmp_path / "dump.sql").write_text(build_mysql_dump(), "utf-8", newline="\r\n")
    tables = import_dump(spark, str(tmp_path / "dump.sql"), str(tmp_path / "warehouse"))
    sales_df = tables["fact_ventas_energia"]
    assert [dtype for _, dtype in sales_df.dtypes] == ["int"] * 4 + ["decimal(20,6)"]
    assert collect_sorted_rows(sales_df) == [
        (1, 1, 1, 1, Decimal("2283.6")),
        (2, 1, 1, 2, Decimal("-0.5")),
    ]
    assert collect_sorted_rows(tables["dim_date"]) == [
        (1, date(2020, 1, 1), 2020, 1, 1, "Enero")
    ]
    assert collect_sorted_rows(tables["dim_sistema"]) == [(1, "SIC", None, "Chile")]
    assert collect_sorted_rows(tables["dim_tecnologia"]) == [
        (1, "Eólica", None, "NULL", True),
        (2, "Diésel", "", None, False),
    ]
    assert collect_sorted_rows(tables["dim_region"], "zona_geografica", "region") == [
        (None, "O'Higgins"),
        ("a\tb", "O'Higgins; \\n"),
    ]


def test_cli_import_adds_source_id_to_match_warehouse_schema(spark, tmp_path):
    (tmp_path / "dump.sql").write_text(build_mysql_dump(comments=False), "utf-8")
    args = [
        "import",
        str(tmp_path / "dump.sql"),
        str(tmp_path / "star"),
        "--source-id",
        "7",
    ]
    assert cli.main(args) == cli.EXIT_SUCCESS
    tables = open_tables(spark, tmp_path / "star")
    assert [tables[t.name].schema for t in TABLES] == [
        t.schema.toNullable() for t in TABLES
    ]
    assert collect_sorted_rows(
        tables["fact_ventas_energia"], "id_venta", "source_id"
    ) == [(1, 7), (2, 7)]


def truncate_after(dump: str, marker: str) -> str:
    return dump[: dump.rindex(marker) + len(marker)]


CORRUPT_DUMPS = {
    "empty": "",
    "inside a text": truncate_after(build_mysql_dump(), "O''Higgins;"),
    "after a table": truncate_after(build_mysql_dump(), "UNLOCK TABLES;\n"),
    "before the last line": truncate_after(build_mysql_dump(), "*/;\n"),
    "after a row": build_mysql_dump(comments=False)
    + "INSERT INTO `dim_sistema` VALUES (2,'a','b','c')",
    "in the middle": build_mysql_dump().replace("600000),(2,", "600000,(2,"),
    "impossible date": build_mysql_dump(
        {"dim_date": "VALUES (1,'2020-02-30',2020,1,2,'Febrero')"}
    ),
    "missing value": build_mysql_dump({"dim_tipo_cliente": "VALUES (1,'Libre',NULL)"}),
}


@pytest.mark.parametrize("damage", CORRUPT_DUMPS)
def test_truncated_or_corrupt_dump_is_not_committed(spark, tmp_path, damage):
    (tmp_path / "dump.sql").write_text(CORRUPT_DUMPS[damage], "utf-8")
    with pytest.raises(IncompleteDumpError):
        import_dump(spark, str(tmp_path / "dump.sql"), str(tmp_path / "warehouse"))
    assert TableStore(spark, str(tmp_path / "warehouse")).latest().number == 0
