"""Shared fixtures for the Spark session and input datasets."""

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import SparkSession

from tests.awkward import generate_edge_case_tables
from tests.builders import collect_sorted_rows, write_table, write_tables
from tidygrid.session import build_session
from tidygrid.sources.store import TableStore

pytest.register_assert_rewrite("tests.compare")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    """Create a local session that retries failed tasks, as a cluster would."""
    session = build_session(
        "local[*,2]",
        {
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("FATAL")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[str, str], None]]:
    """Override Spark config values for one test and restore them afterwards."""
    original_conf = {}

    def set_conf(key: str, value: str) -> None:
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def many_partitions(configure: Callable[[str, str], None]) -> None:
    """Disable AQE partition coalescing so that small inputs are still split across tasks."""
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")


@pytest.fixture
def answer(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> Callable[..., list]:
    """Return a function that runs a query on the given tables and collects its sorted rows."""
    return lambda query, **tables: collect_sorted_rows(
        query(spark, write_tables(tmp_path_factory.mktemp("tables"), **tables))
    )


@pytest.fixture
def run_bumpily(spark, tmp_path, monkeypatch):
    """Run a streaming query once per input file, injecting a failure in the second micro-batch.

    The failure occurs after the batch is published but before Spark commits it, forcing a replay.
    """

    def run(query, table, batches):
        original_publish = TableStore.publish

        def publish_then_fail(*args, **kwargs):
            original_publish(*args, **kwargs)
            raise OSError("power cut")

        for batch_no, rows in enumerate(batches):
            write_table(
                tmp_path / "inbox" / f"{table}.parquet" / f"{batch_no}.parquet",
                table,
                rows,
            )
            if batch_no != 1:
                result = query(spark, tmp_path / "inbox", str(tmp_path / "out"))
                continue
            with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
                patch.setattr(TableStore, "publish", publish_then_fail)
                query(spark, tmp_path / "inbox", str(tmp_path / "out"))
        return result

    return run


@pytest.fixture(scope="session")
def sample_data() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("Set TEST_DATA_DIR to the folder that holds sf0.01.")
    return Path(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory: pytest.TempPathFactory) -> Path:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory: pytest.TempPathFactory) -> Path:
    return write_tables(tmp_path_factory.mktemp("empty"))
