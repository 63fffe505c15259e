"""Keep the ingestion and source readiness tables up to date from a stream of landed workbooks."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidygrid.functions.numbers import total
from tidygrid.model.inputs import FILE_KEYS, GRAIN_KEYS, POSITION_KEYS
from tidygrid.operators import union_all
from tidygrid.operators.layouts import LAYOUT_NAMES
from tidygrid.operators.lookups import broadcast_if_small
from tidygrid.operators.readings import extract_readings, extraction_order
from tidygrid.operators.validation import ValidationRule, first_failed_rule
from tidygrid.session import map_concurrently, run_concurrently
from tidygrid.sources.scratch import Scratch
from tidygrid.sources.staged import STAGED_READINGS
from tidygrid.sources.store import TableStore
from tidygrid.sources.tables import Folder, open_tables, read_vocabulary
from tidygrid.sources.workbooks import (
    find_new_empty_files,
    assign_file_seq,
    write_cells,
)
from tidygrid.streaming.runtime import (
    WorkbookStream,
    read_stream,
    read_workbook_stream,
    start_foreach_batch,
)
from tidygrid.streaming.sink import BatchSink, UpsertTable

INGESTED_FILES = "ingested_files"
QUARANTINED_FILES = "quarantined_files"


def start_workbook_ingest(
    stream: WorkbookStream,
    vocabulary: DataFrame,
    store: TableStore,
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that extracts each landed file once and records it in `ingested_files`.

    Each file is staged atomically: either all its readings are appended to `staged_readings`, or
    it is listed in `quarantined_files` with its rejection reasons.
    """

    def process_batch(batch_df: DataFrame, sink: BatchSink) -> None:
        with Scratch(store.spark) as scratch:
            ingest_batch(
                prepare_workbook_batch(batch_df, stream, sink, scratch),
                vocabulary,
                sink,
                scratch,
            )

    return start_foreach_batch(
        stream.files, store, INGESTED_FILES, process_batch, every=every
    )


def prepare_workbook_batch(
    batch_df: DataFrame, stream: WorkbookStream, sink: BatchSink, scratch: Scratch
) -> DataFrame:
    """Convert a micro-batch to a workbooks table, adding a watched folder's new zero-byte files."""
    if stream.watched is None:
        return batch_df
    ingested_files = sink.earlier(
        INGESTED_FILES, batch_df.selectExpr("0L AS file_seq", "file_path")
    )
    known_paths = ingested_files.select("file_path").union(batch_df.select("file_path"))
    landed_files = batch_df.unionByName(
        find_new_empty_files(stream.watched, known_paths, scratch)
    )
    return assign_file_seq(
        landed_files, ingested_files.agg(F.max("file_seq")).first()[0] or 0, scratch
    )


def ingest_batch(
    batch_df: DataFrame,
    vocabulary: DataFrame,
    sink: BatchSink,
    scratch: Scratch,
    rules: Sequence[ValidationRule] = (),
) -> DataFrame:
    """Append a micro-batch to the three ingestion tables and return its new files, without content.

    Readings that fail any of the `rules` are also rejected. Files are deduplicated on `file_seq`
    alone, so their content goes straight from the scan to the decoder.
    """
    spark = batch_df.sparkSession
    has_layout = F.col("layout").isin(LAYOUT_NAMES).eqNullSafe(True)

    def find_new_files() -> DataFrame:
        batch_files = scratch.keep(
            batch_df.drop("content").dropDuplicates(["file_seq"])
        )
        return scratch.keep(sink.unseen(INGESTED_FILES, batch_files, "file_seq"))

    new_files, scan_result = run_concurrently(
        spark,
        find_new_files,
        lambda: write_cells(
            batch_df.where(has_layout), TableStore(spark, scratch.new_path())
        ),
    )

    arrival_times = broadcast_if_small(
        new_files.selectExpr("file_seq", "landed_at AS staged_at")
    )
    readings = scratch.keep(
        extract_readings(scan_result.cells.read(spark), vocabulary)
        .join(arrival_times, "file_seq")
        .select(
            *POSITION_KEYS,
            "layout",
            *GRAIN_KEYS,
            "nivel_geografico",
            "medida",
            "staged_at",
            extraction_order().alias("place"),
            F.coalesce("reason", *(first_failed_rule([rule]) for rule in rules)).alias(
                "reason"
            ),
        )
        .withColumn(
            "sound", F.count("reason").over(Window.partitionBy("file_seq")) == 0
        )
    )
    unreadable_files = scan_result.unreadable.read(spark).dropDuplicates(["file_seq"])
    failure_dfs = [
        new_files.where(~has_layout).selectExpr(
            *FILE_KEYS, "'no_layout' AS status", "NULL AS detail"
        ),
        unreadable_files.join(arrival_times, "file_seq").selectExpr(
            *FILE_KEYS, "'unreadable' AS status", "problem AS detail"
        ),
        readings.where("reason IS NOT NULL").selectExpr(
            *FILE_KEYS, "'rejected' AS status", "reason AS detail"
        ),
    ]
    failures_by_reason = union_all(failure_dfs).groupBy(*FILE_KEYS, "status", "detail")
    outputs = {
        INGESTED_FILES: new_files,
        STAGED_READINGS: readings.where("sound").drop("sound", "reason"),
        QUARANTINED_FILES: failures_by_reason.agg(F.count("*").alias("cases")),
    }
    map_concurrently(
        spark,
        lambda name: sink.append(name, outputs[name], sorted_by=["source_id"]),
        outputs,
    )
    return new_files


def stream_workbook_ingest(
    spark: SparkSession,
    data: Folder,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Process all available workbooks and return the ingestion status of each.

    `data` contains a `workbooks` table, or is itself a watched folder of .xlsx files. Any job that
    consumes staged rows can read the output.
    """
    store = TableStore(spark, output)
    vocabulary = read_vocabulary(spark, open_tables(spark, data))
    workbooks = read_workbook_stream(spark, data)
    start_workbook_ingest(workbooks, vocabulary, store, every).awaitTermination()

    release = store.latest()
    quarantine_summary = (
        release[QUARANTINED_FILES]
        .groupBy("file_seq", "status")
        .agg(F.expr("sum(if(status = 'rejected', cases, 0)) AS rejected"))
    )
    staged_summary = (
        release[STAGED_READINGS]
        .groupBy("file_seq")
        .agg(
            F.count("*").alias("staged_readings"),
            total("medida").alias("total"),
            F.max("fecha").alias("last_fecha"),
        )
    )
    return (
        release[INGESTED_FILES]
        .select(*FILE_KEYS)
        .join(quarantine_summary, "file_seq", "left")
        .join(staged_summary, "file_seq", "left")
        .fillna({"status": "staged", "rejected": 0, "staged_readings": 0})
    )


def start_source_readiness(
    workbooks: DataFrame, store: TableStore, every: str | None = None
) -> StreamingQuery:
    """Maintain `source_readiness`: each source's missing layouts, or when it became complete."""
    delivered_layout = F.when(F.isnotnull("content"), F.col("layout"))
    layout_names = sorted(LAYOUT_NAMES)
    missing_layouts = F.array_compact(
        F.array(*(F.when(F.isnull(name), name) for name in layout_names))
    )
    readiness_df = (
        workbooks.groupBy("source_id")
        .agg(
            F.count_if(delivered_layout.isin(layout_names)).alias("files"),
            *(
                F.min(F.when(delivered_layout == name, F.col("landed_at"))).alias(name)
                for name in layout_names
            ),
        )
        .withColumn("absent", missing_layouts)
        .select(
            "source_id",
            "files",
            (len(layout_names) - F.size("absent")).alias("layouts"),
            F.array_join("absent", ",").alias("missing"),
            F.when(F.size("absent") == 0, F.greatest(*layout_names)).alias("ready_at"),
        )
    )

    def process_batch(batch_df: DataFrame, sink: BatchSink) -> None:
        sink.upsert(SOURCE_READINESS, batch_df)

    return start_foreach_batch(
        readiness_df,
        store,
        SOURCE_READINESS.name,
        process_batch,
        mode="update",
        every=every,
    )


def _get_latest_states(states: DataFrame) -> DataFrame:
    """Return each source's latest state by file count, since only a new file changes the state."""
    latest_state = F.max_by(F.struct(*states.columns), "files")
    return (
        states.groupBy("source_id").agg(latest_state.alias("state")).select("state.*")
    )


SOURCE_READINESS = UpsertTable("source_readiness", _get_latest_states)


def stream_source_ready(
    spark: SparkSession,
    data: Folder,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Process all available workbooks and return which sources are ready to load, and since when."""
    store = TableStore(spark, output)
    start_source_readiness(
        read_stream(spark, data, "workbooks"), store, every
    ).awaitTermination()
    return SOURCE_READINESS.read(store.latest())
