"""Incrementally load the star schema from a stream of landed workbooks in a single job."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidygrid.functions.text import folded
from tidygrid.model.inputs import GRAIN_KEYS
from tidygrid.model.star import FACTS
from tidygrid.operators import union_all
from tidygrid.operators.dedupe import deduplicate_latest
from tidygrid.operators.facts import build_reporting_view
from tidygrid.operators.layouts import missing_layouts_agg
from tidygrid.operators.skew import skew_aware_join
from tidygrid.operators.validation import REGION_RULE
from tidygrid.plans.loading.create import plan_initial_release
from tidygrid.plans.loading.replace import write_replacement
from tidygrid.plans.loading.writer import StarWriter
from tidygrid.sources.scratch import Scratch
from tidygrid.sources.staged import STAGED_READINGS
from tidygrid.sources.store import TableStore
from tidygrid.sources.tables import Folder, open_tables, read_vocabulary
from tidygrid.streaming.landing import (
    INGESTED_FILES,
    QUARANTINED_FILES,
    ingest_batch,
    prepare_workbook_batch,
)
from tidygrid.streaming.runtime import (
    WorkbookStream,
    read_workbook_stream,
    start_foreach_batch,
)
from tidygrid.streaming.sink import BatchSink


def start_load_star(
    stream: WorkbookStream,
    vocabulary: DataFrame,
    store: TableStore,
    every: str | None = None,
) -> StreamingQuery:
    """Stage each batch of files and refresh the facts for their sources in a single release.

    An invalid file is quarantined without blocking its source. A source's facts are loaded once it
    has a valid file for every layout, and from then on all of its valid files are included.
    """

    def process_batch(batch_df: DataFrame, sink: BatchSink) -> None:
        with Scratch(store.spark) as scratch:
            workbooks = prepare_workbook_batch(batch_df, stream, sink, scratch)
            ingested_df = ingest_batch(
                workbooks, vocabulary, sink, scratch, [REGION_RULE]
            )
            range_filter = sink.nearby(INGESTED_FILES, ingested_df, "source_id")
            quarantined_df = sink.current(QUARANTINED_FILES).where(range_filter)
            valid_files_df = (
                sink.current(INGESTED_FILES)
                .where(range_filter)
                .join(quarantined_df, "file_seq", "anti")
            )
            ready_sources_df = scratch.keep(
                valid_files_df.groupBy("source_id")
                .agg(missing_layouts_agg().alias("absent"))
                .where("size(absent) = 0")
                .join(ingested_df.select("source_id").distinct(), "source_id", "semi")
                .select("source_id")
            )
            staged_df = sink.current(STAGED_READINGS).where(range_filter)
            readings_df = skew_aware_join(
                staged_df, ready_sources_df, ["source_id"], "semi"
            )
            latest_df, row_count = scratch.keep_counted(
                _get_latest_readings(readings_df)
            )
            writer = StarWriter(store, plan_initial_release(sink.base))
            sink.written |= write_replacement(
                latest_df, ready_sources_df, vocabulary, writer, scratch, row_count
            )

    return start_foreach_batch(stream.files, store, "star", process_batch, every=every)


def _get_latest_readings(readings_df: DataFrame) -> DataFrame:
    """Return the latest reading per grain, merging region spellings under the minimum spelling."""
    per_spelling_df = deduplicate_latest(readings_df, "place").withColumn(
        "region_key", folded("region")
    )
    keys = [*GRAIN_KEYS[:-1], "region_key"]
    return deduplicate_latest(per_spelling_df, "last_seq", keys, region=F.min("region"))


def stream_load_star(
    spark: SparkSession,
    data: Folder,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Process pending workbooks and return the warehouse facts with their dimension labels.

    `data` holds a `workbooks` table, or is itself a watched folder of .xlsx files.
    """
    store = TableStore(spark, output)
    vocabulary = read_vocabulary(spark, open_tables(spark, data))
    start_load_star(
        read_workbook_stream(spark, data), vocabulary, store, every
    ).awaitTermination()
    release = plan_initial_release(store.latest())
    return union_all(
        build_reporting_view(release, fact).selectExpr(
            f"'{fact.subject}' AS subject",
            "source_id",
            "fecha",
            "nombre_sistema AS sistema",
            f"{fact.item.label} AS item",
            *(
                name if fact.regional else f"CAST(NULL AS STRING) AS {name}"
                for name in ("region_key", "nivel_geografico")
            ),
            "medida",
        )
        for fact in FACTS
    )
