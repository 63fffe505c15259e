"""Shared corpus helpers for handling the `doc_id` and `text` columns and identifying rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidygrid.operators.skew import skew_aware_join
from tidygrid.sources.scratch import Scratch


def cast_corpus_columns(docs_df: DataFrame) -> DataFrame:
    """Cast `doc_id` to bigint and `text` to string, leaving other columns unchanged."""
    return docs_df.withColumns(
        {"doc_id": F.col("doc_id").cast("bigint"), "text": F.col("text").cast("string")}
    )


def select_id_and_text(docs_df: DataFrame) -> DataFrame:
    return cast_corpus_columns(docs_df).select("doc_id", "text")


def row_hash() -> Column:
    """Return a hash that distinguishes different texts with the same or a null `doc_id`."""
    return F.xxhash64("doc_id", "text", F.isnull("text")).alias("row_hash")


def select_distinct_documents(
    docs_df: DataFrame, flags_df: DataFrame, flag_col: str, scratch: Scratch
) -> DataFrame:
    """Return the flagged documents with all their columns, deduplicated by id and text.

    `flags_df` has doc_id, row_hash and the boolean `flag_col` for every row. Only the keys to drop
    or deduplicate are joined. As long as they can be broadcast, no text is shuffled.
    """
    non_null_id = F.coalesce("doc_id", F.lit(0)).alias("number")
    join_keys = ["number", "row_hash"]
    counts_df = flags_df.groupBy(non_null_id, "row_hash").agg(
        F.count_if(flag_col).alias("times")
    )
    exceptions_df = scratch.keep(counts_df.where("times <> 1"))
    duplicates_df = exceptions_df.where("times > 1")
    keyed_df = cast_corpus_columns(docs_df).select(
        non_null_id, row_hash(), F.struct("*").alias("document")
    )
    selected_df = skew_aware_join(keyed_df, exceptions_df, join_keys, "anti")
    if not duplicates_df.isEmpty():
        selected_df = selected_df.union(
            skew_aware_join(keyed_df, duplicates_df, join_keys, "semi").dropDuplicates(
                join_keys
            )
        )
    return selected_df.select("document.*")


def get_valid_labels(labels_df: DataFrame) -> DataFrame:
    """Return (doc_id, label), dropping rows with nulls. The label is 1 if `wanted`, else 0."""
    return labels_df.selectExpr(
        "bigint(doc_id) AS doc_id", "int(boolean(wanted)) AS label"
    ).dropna()


def sample_labels(labels_df: DataFrame, limit: int, seed: int) -> DataFrame:
    """Sample (doc_id, label) by hash for at most `limit` documents. The label is 1 if `wanted`.

    Rows with nulls are ignored, and conflicting labels resolve to 0.
    """
    valid_df = get_valid_labels(labels_df)
    hash_fraction = F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 1) / 2.0**63
    sampled_df = valid_df.where(hash_fraction * valid_df.count() < 2 * limit)
    return (
        sampled_df.groupBy("doc_id")
        .agg(F.min("label").alias("label"))
        .orderBy(hash_fraction)
        .limit(limit)
    )


def normalize_whitespace(text_col: str) -> Column:
    """Trim text and collapse whitespace to single spaces. Null becomes an empty string."""
    return F.trim(
        F.regexp_replace(F.coalesce(text_col, F.lit("")), r"[\x09-\x0D]\s*| \s+", " ")
    )


def total_span_length(spans_col: str) -> Column:
    """Return the number of words or bytes covered by an array of disjoint spans."""
    zero = F.lit(0).cast("bigint")
    return F.aggregate(
        spans_col, zero, lambda acc, span: acc + span["end"] - span["start"]
    )
