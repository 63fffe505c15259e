"""Store token ids in Arrow stream files as fixed-length sequences that support zero-copy reads.

Documents are packed in ascending id order and may span sequences, but never files. Each file has
one row per sequence:

- `ids`: a fixed-size list of uint16 token ids, or uint32 for a larger vocabulary;
- `mask`: a fixed-size list of booleans, false for padding in the file's last sequence;
- `documents`: the `doc_id` and `end` offset of each document that ends in the sequence.
"""

from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidygrid.llm.arrays import build_list_array, list_parent_indices
from tidygrid.llm.chunks import Batches, Columns, map_batches, split_batches_by_size
from tidygrid.llm.corpus import select_id_and_text, row_hash
from tidygrid.llm.encoding import TOKEN_DTYPE, BroadcastEncoder
from tidygrid.llm.storage import (
    create_file,
    open_file,
    group_by_file_size,
    read_index,
    validate_output_folder,
    write_index,
)
from tidygrid.llm.texts import to_binary_array
from tidygrid.operators.skew import get_shuffle_partitions
from tidygrid.sources.scratch import Scratch

SEQUENCES_PER_BATCH = 256


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer: str,
    end_id: int,
    sequence_length: int = 2048,
    file_tokens: int = 2**29,
) -> DataFrame:
    """Write each document's token ids followed by `end_id`, and return an index with a row per file.

    The index has `file`, `path`, `documents`, `tokens` and `start`, the token count of all
    preceding files. A null or empty text is written as just `end_id`. Null ids sort last, and rows
    with duplicate ids are all written, ordered by text hash. An empty corpus produces no files,
    and other columns are ignored. Long texts are encoded whole, using up to about 100 bytes of
    memory per input byte.

    Files roll over after the chunk of documents that reaches `file_tokens`, so file size does not
    grow with the corpus.
    """
    spark = docs.sparkSession
    folder = validate_output_folder(spark, folder)
    broadcast_encoder = BroadcastEncoder(spark, tokenizer)

    def write_partition(batches: Batches) -> Iterator[Columns]:
        if (first_batch := next(batches, None)) is None:
            return
        encoder = broadcast_encoder.local()
        dtype = (
            np.uint16 if max(encoder.vocabulary_size - 1, end_id) < 2**16 else np.uint32
        )
        encoded = (
            (chunk["doc_id"], *encoder.encode_documents(chunk["text"], end_id))
            for chunk in split_batches_by_size(chain([first_batch], batches))
        )
        for part, chunks in enumerate(
            group_by_file_size(encoded, lambda chunk: len(chunk[1]), file_tokens)
        ):
            yield *_write_file(
                folder, _iter_sequence_batches(chunks, dtype, sequence_length)
            ), [part]

    # Partition ranges are fixed before the shuffle, so a retried task writes the same documents.
    sort_keys = [F.col("doc_id").asc_nulls_last(), "row_hash"]
    hashed_df = select_id_and_text(docs).select("*", row_hash())
    sorted_df = hashed_df.repartitionByRange(*sort_keys).sortWithinPartitions(
        *sort_keys
    )
    files_df = map_batches(
        sorted_df,
        write_partition,
        "file string, documents bigint, tokens bigint, part int",
    )
    with Scratch(spark) as scratch:
        index_df = scratch.keep(files_df.withColumn("shard", F.spark_partition_id()))
        start_offset = F.sum("tokens").over(Window.orderBy("shard", "part")) - F.col(
            "tokens"
        )
        return write_index(index_df.withColumn("start", start_offset), folder)


def read_token_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read (doc_id, start, n_tokens, ids), failing if a file's token count differs from the index.

    `start` is the token count of all preceding documents, excluding padding. `ids` holds
    little-endian uint32 token ids, including the end id.
    """

    def read_partition(batches: Batches) -> Iterator[Columns]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            yield from _read_documents(entry["path"], entry["start"], entry["tokens"])

    index_df = read_index(spark, folder)
    repartitioned_df = index_df.repartition(get_shuffle_partitions(index_df), "file")
    return map_batches(
        repartitioned_df,
        read_partition,
        "doc_id bigint, start bigint, n_tokens bigint, ids binary",
    )


class TokenFile:
    """Random-access sequence reader for data loaders. Returns views of the memory-mapped file."""

    def __init__(self, path: str) -> None:
        with open_file(path) as source:
            self._batches = list(pa.ipc.open_stream(source))
        self._count = sum(batch.num_rows for batch in self._batches)

    def __len__(self) -> int:
        return self._count

    def __getitem__(self, number: int) -> tuple[pa.Array, pa.BooleanArray]:
        """Return the token ids and mask of the sequence at index `number`."""
        batch_idx, row_idx = divmod(
            range(self._count)[number], self._batches[0].num_rows
        )
        return (
            self._batches[batch_idx]["ids"][row_idx].values,
            self._batches[batch_idx]["mask"][row_idx].values,
        )


def _iter_sequence_batches(
    encoded: Iterable[tuple[pa.Array, np.ndarray, np.ndarray]],
    dtype: type,
    sequence_length: int,
) -> Batches:
    """Pack (doc_ids, ids, offsets) chunks into fixed-size batches. The last batch may be partial."""
    tokens_per_batch = SEQUENCES_PER_BATCH * sequence_length
    ids = np.empty(0, dtype)
    doc_ends = np.empty(0, np.int64)
    doc_ids = pa.array([], pa.int64())
    for chunk_doc_ids, chunk_token_ids, offsets in encoded:
        doc_ids = pa.concat_arrays([doc_ids, chunk_doc_ids])
        doc_ends = np.append(doc_ends, len(ids) + offsets[1:])
        ids = np.append(ids, chunk_token_ids.astype(dtype))
        while len(ids) >= tokens_per_batch:
            num_docs = int(np.searchsorted(doc_ends, tokens_per_batch, "right"))
            yield _build_record_batch(
                ids[:tokens_per_batch],
                doc_ids[:num_docs],
                doc_ends[:num_docs],
                sequence_length,
            )
            ids = ids[tokens_per_batch:]
            doc_ids = doc_ids[num_docs:]
            doc_ends = doc_ends[num_docs:] - tokens_per_batch
    if len(ids):
        yield _build_record_batch(ids, doc_ids, doc_ends, sequence_length)


def _build_record_batch(
    ids: np.ndarray, doc_ids: pa.Array, doc_ends: np.ndarray, sequence_length: int
) -> pa.RecordBatch:
    padding = (0, -len(ids) % sequence_length)
    padded_ids = np.pad(ids, padding)
    mask = np.pad(np.ones(len(ids), bool), padding)
    rows, last_token_idx = np.divmod(doc_ends - 1, sequence_length)
    doc_entries = pa.StructArray.from_arrays(
        [doc_ids, (last_token_idx + 1).astype(np.int32)], ["doc_id", "end"]
    )
    return pa.record_batch(
        {
            "ids": pa.FixedSizeListArray.from_arrays(padded_ids, sequence_length),
            "mask": pa.FixedSizeListArray.from_arrays(mask, sequence_length),
            "documents": build_list_array(
                doc_entries, rows, len(padded_ids) // sequence_length
            ),
        }
    )


def _write_file(folder: str, batches: Batches) -> Columns:
    """Write batches to a new file and return its index row. Requires at least one batch."""
    first_batch = next(batches)
    num_docs = num_tokens = 0
    file_name, stream = create_file(folder, ".arrows")
    with stream, pa.ipc.new_stream(stream, first_batch.schema) as writer:
        for batch in chain([first_batch], batches):
            writer.write_batch(batch)
            num_docs += len(batch["documents"].values)
            num_tokens += batch["mask"].values.true_count
    return [file_name], [num_docs], [num_tokens]


def _read_documents(
    path: str, start_offset: int, expected_tokens: int
) -> Iterator[Columns]:
    """Yield the documents in a file, one batch at a time."""
    pending_ids = np.empty(0, TOKEN_DTYPE)
    position = start_offset
    with open_file(path) as source:
        for batch in pa.ipc.open_stream(source):
            doc_ids, doc_ends = batch["documents"].flatten().flatten()
            rows, sequence_length = (
                list_parent_indices(batch["documents"]),
                batch["ids"].type.list_size,
            )
            offsets = np.append(
                0, len(pending_ids) + rows * sequence_length + doc_ends.to_numpy()
            )
            unpadded_ids = batch["ids"].flatten().filter(batch["mask"].flatten())
            ids = np.concatenate(
                [pending_ids, unpadded_ids.to_numpy()], dtype=TOKEN_DTYPE
            )
            ids_column = to_binary_array(ids.tobytes(), offsets * TOKEN_DTYPE.itemsize)
            yield doc_ids, position + offsets[:-1], np.diff(offsets), ids_column
            pending_ids, position = ids[offsets[-1] :], position + offsets[-1]
    if position - start_offset != expected_tokens:
        raise OSError(
            f"{path} holds {position - start_offset} tokens instead of {expected_tokens}."
        )
