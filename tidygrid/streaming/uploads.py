"""Track failed uploads and whether a readable version has replaced each one."""

import re
from os import fspath

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidygrid.model.inputs import FILE_METADATA_SCHEMA
from tidygrid.operators import windows
from tidygrid.operators.layouts import LAYOUT_NAMES
from tidygrid.operators.skew import skew_aware_join
from tidygrid.sources import files
from tidygrid.sources.scratch import Scratch
from tidygrid.sources.store import TableStore
from tidygrid.sources.tables import Folder
from tidygrid.sources.workbooks import find_new_empty_files, with_validation_status
from tidygrid.streaming.runtime import (
    read_stream,
    read_workbook_stream,
    start_foreach_batch,
)
from tidygrid.streaming.sink import BatchSink, UpsertTable

UPLOADS = "uploads"
UPLOAD_EVENTS = "upload_events"

_UPLOAD_COLUMNS = [*FILE_METADATA_SCHEMA.names, "size_bytes", "problem"]
_SERIES_KEYS = ["source_id", "layout"]


def _get_latest_uploads(rows: DataFrame) -> DataFrame:
    """Return the latest record for each file, by release number."""
    latest_record = F.max_by(F.struct(*rows.columns), "noted_in")
    return rows.groupBy("file_seq").agg(latest_record.alias("file")).select("file.*")


# A row with a null `problem` is a tombstone: it clears the failure of an absent file that has
# since landed.
FAILED_UPLOADS = UpsertTable("failed_uploads", _get_latest_uploads)


def stream_failed_uploads(
    spark: SparkSession,
    data: Folder,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Process pending announced uploads and return the unreadable ones, each with its `state`.

    The state is 'unassigned' if the layout is unknown, 'replaced' if the source has a later
    readable version (`replaced_by` identifies the first), 'stale' if it has only earlier ones,
    and 'missing' otherwise.

    `data` holds a `workbooks` table, or is a watched folder of .xlsx files with an
    `announced_files` table, whose `file_path` may be absolute or relative to that folder.
    """
    store = TableStore(spark, output)
    stream = read_workbook_stream(spark, data)
    if stream.watched is None:
        query = start_failed_uploads(stream.files, store, every)
    else:
        announced_df = read_stream(spark, data, "announced_files", FILE_METADATA_SCHEMA)
        query = start_announced_uploads(announced_df, stream.files, data, store, every)
    query.awaitTermination()
    return (
        FAILED_UPLOADS.read(store.latest())
        .where("problem IS NOT NULL")
        .drop("noted_in")
    )


def start_failed_uploads(
    workbooks_df: DataFrame, store: TableStore, every: str | None = None
) -> StreamingQuery:
    """Maintain `failed_uploads` from a stream of file records that include their content."""

    def process_batch(batch_df: DataFrame, sink: BatchSink) -> None:
        _record_uploads(with_validation_status(batch_df), sink)

    return start_foreach_batch(
        workbooks_df, store, FAILED_UPLOADS.name, process_batch, every=every
    )


def start_announced_uploads(
    announced_df: DataFrame,
    landed_df: DataFrame,
    folder: Folder,
    store: TableStore,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain `failed_uploads` when announcements and files arrive separately, in either order.

    An announced file is 'absent' until it lands. An unannounced file is recorded, but is neither
    reported nor counted as a version.
    """
    folder = files.qualify_path(store.spark, fspath(folder))
    contents_df = landed_df.select("file_path", "content")
    events_df = announced_df.unionByName(contents_df, allowMissingColumns=True)

    def process_batch(batch_df: DataFrame, sink: BatchSink) -> None:
        with Scratch(store.spark) as scratch:
            validated_df = scratch.keep(with_validation_status(batch_df))
            history_df = sink.earlier(UPLOAD_EVENTS, validated_df)
            known_files_df = history_df.union(validated_df).where("file_seq IS NULL")
            empty_files_df = find_new_empty_files(
                folder, known_files_df, scratch
            ).select("file_path", "content")
            batch_events_df = validated_df.unionByName(
                with_validation_status(empty_files_df), allowMissingColumns=True
            )
            sink.append(UPLOAD_EVENTS, batch_events_df)
        new_events_df = sink.added(UPLOAD_EVENTS).withColumns(
            {"path": _relative_file_path(folder), "is_new": F.lit(True)}
        )
        old_events_df = history_df.withColumns(
            {"path": _relative_file_path(folder), "is_new": F.lit(False)}
        )
        matched_df = skew_aware_join(
            old_events_df, new_events_df.select("path"), ["path"], "semi"
        )
        _record_uploads(
            _join_announced_and_landed(new_events_df.unionByName(matched_df)), sink
        )

    return start_foreach_batch(
        events_df, store, FAILED_UPLOADS.name, process_batch, every=every
    )


def with_upload_state(uploads_df: DataFrame) -> DataFrame:
    """Add `replaced_by` and `state`. A skewed source with many versions is split across tasks."""
    has_known_layout = F.col("layout").isin(LAYOUT_NAMES).eqNullSafe(True)
    versions_df = uploads_df.withColumns(
        {
            "readable_seq": F.when(
                has_known_layout & F.isnull("problem"), F.col("file_seq")
            ),
            "age": F.bitwise_not("file_seq"),
        }
    )
    windowed_df = windows.with_window_columns(
        versions_df,
        _SERIES_KEYS,
        ["age"],
        replaced_by=windows.running_min("readable_seq"),
        first_readable=windows.group_aggregate(F.min, "readable_seq"),
    )
    state = (
        F.when(~has_known_layout, "unassigned")
        .when(F.isnotnull("replaced_by"), "replaced")
        .when(F.isnotnull("first_readable"), "stale")
        .otherwise("missing")
    )
    return windowed_df.select(*uploads_df.columns, "replaced_by", state.alias("state"))


def _record_uploads(validated_df: DataFrame, sink: BatchSink) -> None:
    """Log the uploads and recompute the failure records for their sources."""
    release_col = F.lit(sink.base.number + 1).alias("noted_in")
    sink.append(
        UPLOADS,
        validated_df.select(*_UPLOAD_COLUMNS, release_col),
        sorted_by=["source_id"],
    )
    new_uploads_df = sink.added(UPLOADS)
    candidates_df = sink.current(UPLOADS).where(
        sink.nearby(UPLOADS, new_uploads_df, "source_id")
    )
    history_df = skew_aware_join(
        candidates_df,
        new_uploads_df.select("source_id").distinct(),
        ["source_id"],
        "semi",
    )
    ever_failed_df = history_df.where("problem IS NOT NULL").select("file_seq")
    updates_df = with_upload_state(
        _get_latest_uploads(history_df).drop("noted_in")
    ).join(ever_failed_df, "file_seq", "semi")
    sink.append(
        FAILED_UPLOADS.name, updates_df.select("*", release_col), FAILED_UPLOADS.settle
    )


def _join_announced_and_landed(events_df: DataFrame) -> DataFrame:
    """Left join announcements to landed files on path, keeping rows where either side is new."""
    announced_df = events_df.where("file_seq IS NOT NULL").drop("size_bytes", "problem")
    landed_df = events_df.where("file_seq IS NULL").selectExpr(
        "path", "size_bytes", "problem", "is_new AS has_landed"
    )
    return (
        announced_df.join(landed_df, "path", "left")
        .where("is_new OR has_landed")
        .withColumn("problem", F.expr("if(size_bytes IS NULL, 'absent', problem)"))
    )


def _relative_file_path(folder: str) -> Column:
    """Strip any leading `folder` prefix from `file_path`, with or without a URI scheme."""
    scheme_pattern = r"^(\w+:(//[^/]*)?)?"
    return F.regexp_replace(
        "file_path", rf"{scheme_pattern}\Q{re.sub(scheme_pattern, '', folder)}\E/", ""
    )
