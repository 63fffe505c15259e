"""Queries that run each operator on a full table with standard settings, summarised per document.

Texts and token ids are reported as digests, which makes two runs cheap to compare.
"""

from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidygrid.llm.corpus import (
    total_span_length,
    select_id_and_text,
    normalize_whitespace,
)
from tidygrid.llm.decontamination import decontaminate
from tidygrid.llm.encoding import resolve_tokenizer_path
from tidygrid.llm.gram_classifier import fit_classifier
from tidygrid.llm.packing import split_into_pieces, pack_pieces
from tidygrid.llm.quality import importance_resample
from tidygrid.llm.quality_rules import apply_quality_rules
from tidygrid.llm.simhash import find_near_duplicates
from tidygrid.llm.substring_dedup import remove_repeated_passages
from tidygrid.llm.suffix_dedup import remove_repeated_bytes
from tidygrid.llm.token_counts import count_tokens
from tidygrid.llm.token_files import read_token_documents, write_token_files
from tidygrid.llm.vector_codes import fit_quantiser
from tidygrid.llm.warc import read_warc, write_warc
from tidygrid.operators.skew import skew_aware_join
from tidygrid.sources.scratch import Scratch, new_scratch_path
from tidygrid.sources.tables import repartition_if_few_splits

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def read_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Read ids and texts from the `documents` table, repartitioning if needed to use all cores."""
    return repartition_if_few_splits(
        select_id_and_text(read_table(spark, folder, "documents")), "doc_id"
    )


def read_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Read `labels` as (doc_id, wanted), where wanted means good quality and not flagged toxic."""
    labels = read_table(spark, folder, "labels")
    return labels.selectExpr("doc_id", "quality = 1 AND NOT toxic <=> 1 AS wanted")


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash (3-word shingles) and component (Hamming distance <= 3)."""
    components_df = find_near_duplicates(
        read_texts(spark, folder), shingle_words=3, max_distance=3
    )
    fingerprint = F.lower(F.lpad(F.hex("simhash"), 16, "0"))
    return components_df.select(
        "doc_id", fingerprint.alias("fingerprint"), "component_id"
    )


def token_counts(spark: SparkSession, folder: str, max_tokens: int = 1024) -> DataFrame:
    """Count bytes and tokens per document, and flag documents that exceed `max_tokens`."""
    counts_df = count_tokens(
        read_texts(spark, folder), resolve_tokenizer_path(BYTE_TOKENIZER)
    )
    return counts_df.withColumn("over_limit", F.col("n_tokens") > max_tokens)


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams and summarise the matched items."""
    benchmark_df = read_table(spark, folder, "benchmark")
    return decontaminate(read_texts(spark, folder), benchmark_df, window=10).select(
        "doc_id",
        "n_words",
        total_span_length("removed").alias("n_hit"),
        _count("item_ids").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (_count("removed") > 0).alias("contaminated"),
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pack document pieces into 2,048-token sequences and return each piece's position."""
    pieces_df = split_into_pieces(
        read_texts(spark, folder),
        resolve_tokenizer_path(BYTE_TOKENIZER),
        2048,
        end_id=0,
    )
    return pack_pieces(
        pieces_df.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), 2048
    )


def archived_pages(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write `pages` to WARC with duplicate payloads as revisit records, then read it back."""
    pages_df = repartition_if_few_splits(
        read_table(spark, folder, "pages").select("page_id", "url", "html"), "page_id"
    )
    archives = write_warc(
        pages_df, output or new_scratch_path(spark, "archives"), least_revisit_bytes=0
    )
    return read_warc(archives).select(
        "page_id",
        "payload_bytes",
        F.substring_index("payload_digest", ":", -1).alias("payload_digest"),
        "record_type",
        "refers_to",
        "problem",
    )


def quality_selection(spark: SparkSession, folder: str) -> DataFrame:
    """Return importance weights and sampling results, targeting the documents labelled good."""
    scored_df = importance_resample(
        read_texts(spark, folder), read_labels(spark, folder)
    )
    return scored_df.drop("row_hash")


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Remove 400-byte substrings that occur more than once and return each document's remainder."""
    remaining_bytes = F.coalesce("kept", F.lit(b""))
    return remove_repeated_bytes(read_texts(spark, folder), window=400).select(
        "doc_id",
        "n_bytes",
        total_span_length("removed").alias("n_removed"),
        _count("removed").alias("n_spans"),
        F.sha2(remaining_bytes, 256).alias("kept_sha256"),
        remaining_bytes.alias("kept"),
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove word 13-grams seen in an earlier document and summarise the remaining text."""
    return remove_repeated_passages(read_texts(spark, folder), window=13).select(
        "doc_id",
        "n_words",
        total_span_length("removed").alias("n_removed"),
        F.sha2(normalize_whitespace("kept_text"), 256).alias("kept_sha256"),
    )


def stored_tokens(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write all token ids to Arrow stream files, then read back a summary row per document."""
    output = output or new_scratch_path(spark, "tokens")
    docs = read_table(spark, folder, "documents")
    write_token_files(docs, output, resolve_tokenizer_path(WORD_TOKENIZER), end_id=1)
    tokens_df = read_token_documents(spark, output)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def embedding_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Quantise valid embeddings to 16 one-byte codes, with squared error per vector and label."""
    vectors_df = read_table(spark, folder, "embeddings").select(
        "vec_id", "embedding", "label"
    )
    quantiser = fit_quantiser(vectors_df, parts=16, entries=64, rounds=2, scale=256)
    scratch = Scratch(spark)

    # Wrap the label in a struct to make the join null-safe.
    encoded_df = scratch.keep(
        quantiser.encode(vectors_df).withColumn("label", F.struct("label"))
    )
    label_errors_df = scratch.keep(
        encoded_df.groupBy("label").agg(F.try_sum("error").alias("label_error"))
    )
    serialised_codebooks = ",".join(map(str, quantiser.codebooks.ravel().tolist()))
    return skew_aware_join(encoded_df, label_errors_df, ["label"], "inner").select(
        "vec_id",
        F.lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        F.lit(sha256(serialised_codebooks.encode()).hexdigest()).alias(
            "codebooks_sha256"
        ),
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's rule metrics, quality probability, and whether it passes both checks."""
    docs = read_texts(spark, folder)
    labels = read_table(spark, folder, "labels").selectExpr(
        "doc_id", "quality = 1 AS wanted"
    )
    return apply_quality_rules(docs, fit_classifier(docs, labels), keep_text=False)


def _count(array_col: str) -> Column:
    return F.size(array_col).cast("bigint")
