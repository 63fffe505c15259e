"""Load Excel workbooks into a table of binary files, and decode their content into cells."""

import math
from collections.abc import Mapping
from typing import NamedTuple

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructType

from tidygrid.errors import MissingInputError
from tidygrid.model.inputs import SHEET_CELLS_SCHEMA, WORKBOOKS_SCHEMA, build_schema
from tidygrid.operators import union_all
from tidygrid.operators.lookups import broadcast_if_small
from tidygrid.operators.numbering import assign_global_row_numbers
from tidygrid.sources import files, xlsx
from tidygrid.sources.scratch import Scratch
from tidygrid.sources.store import Snapshot, StoredTable, TableStore
from tidygrid.sources.tables import Tables, repartition_if_few_splits

# Serialize the decoder with each task, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(xlsx)

_METADATA_COLUMNS = [
    name for name in SHEET_CELLS_SCHEMA.names if name in WORKBOOKS_SCHEMA.names
]
_STATUS_SCHEMA = build_schema(
    route=StringType(), problem=StringType(), cell_count=LongType()
)

# Reader options that find workbooks recursively and skip Excel's lock files.
XLSX_READ_OPTIONS = {"recursiveFileLookup": True, "pathGlobFilter": "[!~]*.{xlsx,XLSX}"}

FILES_PER_BROADCAST = 250_000

# Maps each layout to a regex for its file paths, relative to the landing folder.
LAYOUT_PATTERNS = {
    "capacity_region": r"capacity.region|cap[^/]*regi[oó]n",
    "capacity_system": r"capacity.system|cap[^/]*(tecnolog|sistema)",
    "sales": r"(?<!\p{L})(sales|ventas)",
    "generation": r"generation|generaci[oó]n|gen.de.energ",
}


class ScannedWorkbooks(NamedTuple):
    """The decoded cells, the readable files with their `cell_count`, and the unreadable files."""

    cells: StoredTable
    readable: StoredTable
    unreadable: StoredTable


def write_cells(workbooks: DataFrame, store: TableStore) -> ScannedWorkbooks:
    """Decode every file once, in batches of bounded size, and write the result without publishing.

    A corrupt file contributes no cells. If a large file flushed cells before the corruption was
    detected, the `EARLY` partition, shared by all large files, is rewritten without those cells.
    """
    decoded_df = _repartition_by_file(
        workbooks.select(*_METADATA_COLUMNS, "content")
    ).mapInArrow(
        xlsx.decode_batches, StructType([*SHEET_CELLS_SCHEMA, *_STATUS_SCHEMA])
    )
    decoded_table = store.write_parts("sheet_cells", decoded_df, "route")
    cells = decoded_table.only([xlsx.CELL, xlsx.EARLY]).select(SHEET_CELLS_SCHEMA.names)
    early_cells = cells.only([xlsx.EARLY])
    unreadable_files = decoded_table.only([xlsx.UNREADABLE])
    if early_cells.parts:
        corrupt_files = (
            unreadable_files.read(store.spark)
            .where("cell_count > 0")
            .select("file_seq")
        )
        if not corrupt_files.isEmpty():
            valid_cells = early_cells.read(store.spark).join(
                broadcast_if_small(corrupt_files), "file_seq", "anti"
            )
            cells = store.write(
                "sheet_cells", valid_cells.to(SHEET_CELLS_SCHEMA), xlsx.EARLY
            ).over(cells)
    return ScannedWorkbooks(
        cells,
        decoded_table.only([xlsx.READABLE]).select([*_METADATA_COLUMNS, "cell_count"]),
        unreadable_files.select([*_METADATA_COLUMNS, "problem"]),
    )


def with_validation_status(workbooks: DataFrame) -> DataFrame:
    """Replace `content` with `size_bytes` and `problem`, which is null for a readable file.

    The problem is 'absent' for null content and 'empty' for zero bytes. Any other unreadable file
    is 'damaged' if it starts with the zip signature, and 'not_workbook' otherwise.
    """

    @F.arrow_udf("boolean")
    def is_readable_udf(contents: pa.Array) -> pa.Array:
        return pa.array(
            [xlsx.is_readable(content.as_py()) for content in contents], pa.bool_()
        )

    problem = (
        F.when(F.isnull("content"), "absent")
        .when(F.length("content") == 0, "empty")
        .when(is_readable_udf("content"), None)
        .when(F.startswith("content", F.lit(b"PK")), "damaged")
        .otherwise("not_workbook")
    )
    status_columns = {
        "size_bytes": F.length("content").cast("bigint"),
        "problem": problem,
    }
    return _repartition_by_file(workbooks).withColumns(status_columns).drop("content")


def _repartition_by_file(workbooks: DataFrame) -> DataFrame:
    """Repartition by file when there are few input splits, since workbooks are not splittable.

    Decoding costs far more than shuffling the bytes, so any input with up to one split per core is
    worth rebalancing.
    """
    return repartition_if_few_splits(
        workbooks, *workbooks.drop("content").columns, splits_per_core=1
    )


def read_workbooks(spark: SparkSession, tables: Tables) -> DataFrame:
    """Read the `workbooks` table, falling back to the location's .xlsx files if it has none."""
    if "workbooks" not in tables and isinstance(tables, Snapshot):
        return read_workbook_folder(spark, tables.location)
    return tables["workbooks"]


def read_workbook_folder(
    spark: SparkSession,
    folder: str,
    layout_patterns: Mapping[str, str] = LAYOUT_PATTERNS,
) -> DataFrame:
    """Recursively read the .xlsx files in a folder as a workbooks table.

    The source ID is the first numeric subfolder name, or 0 if there is none. The layout is the
    first whose pattern matches the path. Files are numbered by modification time, then by path,
    so that later versions take precedence.
    """
    folder = files.qualify_path(spark, folder)
    return assign_file_seq(
        with_file_metadata(_read_xlsx_files(spark, folder), folder, layout_patterns)
    )


def with_file_metadata(
    binary_files: DataFrame,
    folder: str,
    layout_patterns: Mapping[str, str] = LAYOUT_PATTERNS,
) -> DataFrame:
    """Convert binary files under a folder to a workbooks table with `uri` instead of `file_seq`."""
    relative_path = F.substr("path", F.lit(len(folder) + 1))
    source_id = F.regexp_extract(relative_path, r"/(\d{1,18})/", 1).try_cast("bigint")
    layout_matches = [
        F.when(relative_path.rlike(f"(?iu){pattern}"), name)
        for name, pattern in layout_patterns.items()
    ]
    return binary_files.select(
        "uri",
        F.coalesce(source_id, F.lit(0)).alias("source_id"),
        F.coalesce(*layout_matches).alias("layout"),
        F.col("path").alias("file_path"),
        F.expr(
            "convert_timezone('UTC', CAST(modificationTime AS TIMESTAMP_NTZ)) AS landed_at"
        ),
        "content",
    )


def assign_file_seq(
    workbooks: DataFrame, after: int = 0, scratch: Scratch | None = None
) -> DataFrame:
    """Assign each file a `file_seq`, starting at `after` + 1, without shuffling its content.

    The sequence numbers are broadcast in hash buckets of bounded size. Spark filters each bucket's
    files by URI before opening any of them.
    """
    sort_columns = ["landed_at", "file_path"]
    scratch = scratch or Scratch(workbooks.sparkSession)
    listed_files = scratch.keep(
        workbooks.select(F.xxhash64("uri").alias("lot"), *sort_columns)
    )
    numbered_files = assign_global_row_numbers(
        listed_files, "file_seq", sort_columns, scratch
    )
    num_buckets = max(math.ceil(listed_files.count() / FILES_PER_BROADCAST), 1)

    def join_bucket(bucket: int) -> DataFrame:
        bucket_files = numbered_files.where(f"pmod(lot, {num_buckets}) = {bucket}")
        file_seq_lookup = bucket_files.selectExpr(
            "file_path", f"file_seq + {after} AS file_seq"
        )
        bucket_workbooks = workbooks.where(
            f"pmod(xxhash64(uri), {num_buckets}) = {bucket}"
        )
        return bucket_workbooks.join(F.broadcast(file_seq_lookup), "file_path").select(
            *WORKBOOKS_SCHEMA.names
        )

    return union_all(map(join_bucket, range(num_buckets)))


def find_new_empty_files(
    folder: str, known_files: DataFrame, scratch: Scratch
) -> DataFrame:
    """Return a folder's zero-byte .xlsx files with their metadata, except paths in `known_files`.

    A stream silently skips zero-byte files, so each micro-batch looks them up here. This only
    lists the folder, unless the listing contains unknown files.
    """
    binary_files = known_files.sparkSession.read.load(
        folder, "binaryFile", **XLSX_READ_OPTIONS
    )
    known_paths = known_files.selectExpr("file_path AS path")
    new_files = scratch.keep(
        _list_file_placeholders(binary_files).join(known_paths, "path", "anti")
    )
    empty_files = (
        new_files.limit(0)
        if new_files.isEmpty()
        else scratch.keep(_find_empty_files(new_files, binary_files))
    )
    return with_file_metadata(empty_files, folder)


def _read_xlsx_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the .xlsx files under a folder with their `uri`, excluding lock files."""
    if files.exists(spark, folder):
        binary_files = spark.read.load(folder, "binaryFile", **XLSX_READ_OPTIONS)
        if not (listed_files := _list_file_placeholders(binary_files)).isEmpty():
            non_empty_files = binary_files.withColumn(
                "uri", F.col("_metadata.file_path")
            ).drop("length")
            return non_empty_files.unionByName(
                Scratch(spark).keep(_find_empty_files(listed_files, binary_files))
            )
    raise MissingInputError(f"There are no .xlsx files in {folder}.")


def _list_file_placeholders(binary_files: DataFrame) -> DataFrame:
    """Return a row per input file, with empty content and the epoch as a placeholder timestamp."""
    path_expr = "replace(url_decode(replace(uri, '+', '%2B')), ':///', ':/') AS path"
    placeholder_exprs = ["timestamp_seconds(0) AS modificationTime", "X'' AS content"]
    return files.list_input_files(binary_files).selectExpr(
        "uri", path_expr, *placeholder_exprs
    )


def _find_empty_files(listed_files: DataFrame, binary_files: DataFrame) -> DataFrame:
    """Find zero-byte files. Spark lists them but returns no rows, which hides failed uploads."""
    return listed_files.join(binary_files.select("path"), "path", "anti")
