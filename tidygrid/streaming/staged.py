"""Incrementally update tables from a stream of extracted rows."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidygrid.functions.numbers import total
from tidygrid.model import terms
from tidygrid.model.inputs import GRAIN_KEYS
from tidygrid.operators.dedupe import deduplicate_latest
from tidygrid.operators.validation import (
    INVALID_ROWS,
    with_validation_columns,
    invalid_rows,
    passes_rules,
    filter_valid_rows,
)
from tidygrid.session import run_concurrently
from tidygrid.sources.scratch import Scratch
from tidygrid.sources.store import Snapshot, TableStore
from tidygrid.sources.tables import Folder, open_tables, read_vocabulary
from tidygrid.streaming.runtime import read_stream, start_foreach_batch
from tidygrid.streaming.sink import BatchSink, UpsertTable
from tidygrid.streaming.state import deduplicate_stream, to_signed_changelog

SALES_TOTALS = "sales_totals"
DAILY_INTAKE = "daily_intake"

_VALUE_COLUMNS = (*GRAIN_KEYS, "row_seq", "staged_at", "nivel_geografico", "medida")
_SALES_KEYS = ("fecha", "sistema", "tipo_cliente")


def start_current_values(
    staged: DataFrame,
    vocabulary: DataFrame,
    store: TableStore,
    every: str | None = None,
) -> StreamingQuery:
    """Upsert valid rows into `current_values` and append the rest to `invalid_rows`."""

    def quarantine_invalid_rows(batch_df: DataFrame, sink: BatchSink) -> None:
        with Scratch(store.spark) as scratch:
            invalid_df = scratch.keep(invalid_rows(batch_df, vocabulary))
            new_invalid_df = sink.unseen(INVALID_ROWS, invalid_df, "row_seq")
            sink.append(INVALID_ROWS, new_invalid_df, sorted_by=["row_seq"])

    def process_batch(batch_df: DataFrame, sink: BatchSink) -> None:
        updates_df = filter_valid_rows(batch_df, vocabulary).select(*_VALUE_COLUMNS)
        run_concurrently(
            store.spark,
            lambda: sink.upsert(CURRENT_VALUES, updates_df),
            lambda: quarantine_invalid_rows(batch_df, sink),
        )

    return start_foreach_batch(
        staged, store, CURRENT_VALUES.name, process_batch, every=every
    )


def _get_latest_values(rows: DataFrame) -> DataFrame:
    latest_df = deduplicate_latest(rows, staged_at=F.max_by("staged_at", "row_seq"))
    return latest_df.withColumnRenamed("last_seq", "row_seq").select(*_VALUE_COLUMNS)


CURRENT_VALUES = UpsertTable("current_values", _get_latest_values)


def start_sales_totals(
    staged: DataFrame,
    vocabulary: DataFrame,
    store: TableStore,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain `sales_totals`, the sales per month and client type, applying all corrections.

    Keyed state tracks each grain's contribution, with one entry per source and decade. Entry size
    is bounded by the calendar and the vocabulary, at about a thousand records for monthly data.
    """
    sales_df = filter_valid_rows(
        staged.where(F.col("subject") == terms.SALES), vocabulary
    ).selectExpr(
        *("source_id", "year(fecha) div 10 AS decade", *_SALES_KEYS),
        *("medida", "row_seq AS first_seq", "row_seq AS last_seq"),
    )
    deltas_df = to_signed_changelog(
        sales_df, ["source_id", "decade"], _SALES_KEYS
    ).selectExpr(
        "trunc(fecha, 'month') AS month_start",
        "tipo_cliente",
        "if(sign < 0, -medida, medida) AS gwh",
        "sign AS grains",
        "if(first_seq < last_seq, sign, 0) AS revised_grains",
    )

    def process_batch(batch_df: DataFrame, sink: BatchSink) -> None:
        sink.accumulate(SALES_TOTALS, batch_df, _aggregate_monthly_sales)

    return start_foreach_batch(
        deltas_df, store, SALES_TOTALS, process_batch, every=every
    )


def _aggregate_monthly_sales(rows: DataFrame) -> DataFrame:
    return rows.groupBy("month_start", "tipo_cliente").agg(
        total("gwh").alias("gwh"),
        F.sum("grains").alias("grains"),
        F.sum("revised_grains").alias("revised_grains"),
    )


def start_daily_intake(
    staged: DataFrame,
    vocabulary: DataFrame,
    store: TableStore,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain `daily_intake`: volume and quality of deduplicated rows by arrival date and subject.

    Keyed state retains every row_seq indefinitely, since a duplicate may arrive at any time.
    """
    validated_df = (
        with_validation_columns(staged, vocabulary)
        .withColumn("valid", passes_rules().eqNullSafe(True))
        .selectExpr(
            "row_seq",
            "date(staged_at) AS staged_on",
            "subject",
            "if(valid, fecha, NULL) AS valid_fecha",
            "valid AND medida = 0 AS is_zero",
        )
    )
    deltas_df = deduplicate_stream(validated_df, "row_seq").selectExpr(
        "staged_on",
        "subject",
        "1L AS row_count",
        "bigint(valid_fecha IS NULL) AS invalid_rows",
        "bigint(is_zero) AS zero_rows",
        "valid_fecha AS oldest_fecha",
        "valid_fecha AS newest_fecha",
    )

    def process_batch(batch_df: DataFrame, sink: BatchSink) -> None:
        sink.accumulate(DAILY_INTAKE, batch_df, _aggregate_daily_intake)

    return start_foreach_batch(
        deltas_df, store, DAILY_INTAKE, process_batch, every=every
    )


def _aggregate_daily_intake(rows: DataFrame) -> DataFrame:
    return rows.groupBy("staged_on", "subject").agg(
        *(
            F.sum(name).alias(name)
            for name in ("row_count", "invalid_rows", "zero_rows")
        ),
        F.min("oldest_fecha").alias("oldest_fecha"),
        F.max("newest_fecha").alias("newest_fecha"),
    )


def stream_current_values(
    spark: SparkSession,
    data: Folder,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Process pending staged rows and return the latest value for each grain."""
    return CURRENT_VALUES.read(
        _run_stream(start_current_values, spark, data, output, every)
    )


def stream_sales_totals(
    spark: SparkSession,
    data: Folder,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Process pending staged rows and return monthly sales by client type."""
    return _run_stream(start_sales_totals, spark, data, output, every)[SALES_TOTALS]


def stream_daily_intake(
    spark: SparkSession,
    data: Folder,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Process pending staged rows and return daily volume and quality metrics."""
    return _run_stream(start_daily_intake, spark, data, output, every)[DAILY_INTAKE]


def _run_stream(
    start_query: Callable[[DataFrame, DataFrame, TableStore], StreamingQuery],
    spark: SparkSession,
    data: Folder,
    output: str | None,
    every: str | None,
) -> Snapshot:
    store = TableStore(spark, output)
    vocabulary = read_vocabulary(spark, open_tables(spark, data))
    start_query(
        read_stream(spark, data, "staged_rows"), vocabulary, store, every
    ).awaitTermination()
    return store.latest()
