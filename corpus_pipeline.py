"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the output of the previous stage and the directory containing the `labels` and
`benchmark` tables. Its output is written to the shared checkpoint directory and read back, so
losing an executor reruns only a few tasks of one stage. All stages but the last preserve their
input columns.

Null and empty texts, null and duplicate ids, and extra columns are all supported, as documented
by each operator. A stage accepts an optional `scratch` for intermediate results, which must stay
available until the stage's output has been written.
"""

from contextlib import nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidygrid.llm.corpus import select_distinct_documents
from tidygrid.llm.decontamination import decontaminate
from tidygrid.llm.encoding import resolve_tokenizer_path
from tidygrid.llm.packing import split_into_pieces, pack_pieces
from tidygrid.llm.quality import select_resampled_documents
from tidygrid.llm.queries import BYTE_TOKENIZER, read_labels, read_table
from tidygrid.llm.simhash import find_near_duplicates
from tidygrid.llm.substring_dedup import remove_repeated_passages
from tidygrid.sources.scratch import Scratch
from tidygrid.sources.tables import repartition_if_few_splits


def select_quality(
    spark: SparkSession, docs: DataFrame, sf_dir: str, scratch: Scratch | None = None
) -> DataFrame:
    """Select documents similar to those labelled high quality, using importance resampling.

    Null and empty texts have weight 1, duplicate rows are kept or dropped together, and long texts
    are scored in full. Extra columns of any name are preserved. Empty input yields empty output.
    """
    return select_resampled_documents(docs, read_labels(spark, sf_dir))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str, scratch: Scratch | None = None
) -> DataFrame:
    """Keep the document with the smallest id in each SimHash cluster, ordering nulls last.

    Texts without words form one cluster, duplicate rows collapse to one, and long texts are hashed
    in full. Extra columns of any name are preserved. Empty input yields empty output.
    """
    scratch = scratch or Scratch(spark)
    clusters_df = find_near_duplicates(
        docs, shingle_words=3, max_distance=3, scratch=scratch
    )
    return select_distinct_documents(docs, clusters_df, "is_first", scratch)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str, scratch: Scratch | None = None
) -> DataFrame:
    """Remove passages that occur in an earlier document, and drop documents left blank as a result.

    `n_chars` is recomputed for modified texts. Null and empty texts are kept, rows with the same id
    are not deduplicated against each other, and long texts are searched in full. Extra columns of
    any name are preserved. Empty input yields empty output.
    """
    deduped_df = remove_repeated_passages(
        _nest_extra_columns(docs), window=13, scratch=scratch
    )
    is_modified = F.size("removed") > 0
    retained_df = deduped_df.where(~is_modified | F.col("kept_text").rlike(r"\S"))
    document = F.col("document").withField("text", F.col("kept_text"))
    if "n_chars" in docs.columns:
        n_chars = F.when(is_modified, F.length("kept_text")).otherwise(
            F.col("document.n_chars")
        )
        document = document.withField("n_chars", n_chars)
    return retained_df.select(document.alias("document")).select("document.*")


def drop_contaminated(
    spark: SparkSession, docs: DataFrame, sf_dir: str, scratch: Scratch | None = None
) -> DataFrame:
    """Drop the documents that share ten consecutive words with a benchmark item.

    Each row's full text is checked independently, regardless of its id. Null and empty texts are
    kept. Extra columns of any name are preserved. Empty input yields empty output.
    """
    benchmark_df = read_table(spark, sf_dir, "benchmark")
    overlap_df = decontaminate(
        _nest_extra_columns(docs), benchmark_df, window=10, scratch=scratch
    )
    document = F.col("document").withField("text", F.col("text"))
    return (
        overlap_df.where("size(removed) = 0")
        .select(document.alias("document"))
        .select("document.*")
    )


def pack_sequences(
    spark: SparkSession, docs: DataFrame, sf_dir: str, scratch: Scratch | None = None
) -> DataFrame:
    """Return each document piece with its token ids and its position in a 2,048-token sequence.

    Every row is packed, regardless of its id. A null or empty text becomes a single end token, and
    a long text is split into pieces. Extra columns are ignored. Empty input yields empty output.
    """
    pieces_df = split_into_pieces(
        docs, resolve_tokenizer_path(BYTE_TOKENIZER), 2048, end_id=0
    )
    return pack_pieces(pieces_df, 2048, scratch=scratch)


STAGES = [
    ("quality_classifier", select_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_contaminated),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`.

    A stage's intermediate results are deleted as soon as its output is checkpointed. That
    checkpoint is deleted as soon as the next stage has written its own.
    """
    docs = read_table(spark, sf_dir, "documents")
    previous_checkpoint = nullcontext()
    for _, stage in STAGES:
        checkpoint = Scratch(spark)
        with previous_checkpoint, Scratch(spark) as scratch:
            docs = checkpoint.keep(
                stage(spark, repartition_if_few_splits(docs, "doc_id"), sf_dir, scratch)
            )
        previous_checkpoint = checkpoint
    return docs


def _nest_extra_columns(docs: DataFrame) -> DataFrame:
    """Select id and text, nesting other columns in a struct to avoid output name collisions."""
    passthrough_struct = F.struct("*").withField("text", F.lit(None).cast("string"))
    return docs.select("doc_id", "text", passthrough_struct.alias("document"))
