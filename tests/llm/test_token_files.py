"""Test token file round trips against the tokenizer library, and sequence-level access."""

import zlib
from collections import Counter
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import (
    create_test_df,
    library_ids,
    generate_text,
    ranked,
    read_rows,
)
from tidygrid.llm.encoding import TOKEN_DTYPE, resolve_tokenizer_path
from tidygrid.llm.queries import WORD_TOKENIZER, stored_tokens
from tidygrid.llm.token_files import TokenFile, read_token_documents, write_token_files

DOCS = [(doc_id, generate_text(doc_id, 40 * doc_id)) for doc_id in range(30)]


def write(spark, output_dir, end_id: int = 1):
    tokenizer_path = resolve_tokenizer_path(WORD_TOKENIZER)
    return write_token_files(
        create_test_df(spark, DOCS),
        str(output_dir),
        tokenizer_path,
        end_id,
        sequence_length=8,
    )


def test_round_trip_preserves_documents_and_order(spark, folder, many_partitions):
    rows = stored_tokens(spark, folder).orderBy("start").collect()
    assert Counter(
        (row.doc_id, row.n_tokens, row.ids_crc32) for row in rows
    ) == Counter(
        (doc_id, len(ids), zlib.crc32(ids))
        for doc_id, text in read_rows(folder, "documents")
        for ids in [np.array([*library_ids(WORD_TOKENIZER, text), 1], TOKEN_DTYPE)]
    )
    assert [row.doc_id for row in rows] == sorted(
        (row.doc_id for row in rows), key=ranked
    )
    assert [row.start for row in rows] == [
        0,
        *accumulate(row.n_tokens for row in rows),
    ][:-1]


@pytest.mark.parametrize("end_id, kind", [(1, pa.uint16()), (70_000, pa.uint32())])
def test_sequences_are_fixed_length_zero_copy_views(
    spark, tmp_path, many_partitions, end_id, kind
):
    index = write(spark, tmp_path / "token files", end_id).orderBy("start").collect()
    allocated_before = pa.total_allocated_bytes()
    sequences = [sequence for entry in index for sequence in TokenFile(entry.path)]
    assert pa.total_allocated_bytes() <= allocated_before
    assert len(index) > 1
    assert {(len(ids), len(mask), ids.type) for ids, mask in sequences} == {
        (8, 8, kind)
    }
    assert [
        token for ids, mask in sequences for token in ids.filter(mask).to_pylist()
    ] == [
        token
        for _, text in DOCS
        for token in [*library_ids(WORD_TOKENIZER, text), end_id]
    ]


def test_splits_large_partition_into_ordered_files(spark, tmp_path, configure):
    configure("spark.sql.shuffle.partitions", "1")
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "1")
    expected = [[*library_ids(WORD_TOKENIZER, text), 1] for _, text in DOCS]
    tokenizer_path = resolve_tokenizer_path(WORD_TOKENIZER)
    index_df = write_token_files(
        create_test_df(spark, DOCS), str(tmp_path), tokenizer_path, 1, file_tokens=3000
    )
    token_counts = [entry.tokens for entry in index_df.collect()]
    assert len(token_counts) > 10 and max(token_counts) < 3000 + max(map(len, expected))
    rows = read_token_documents(spark, str(tmp_path)).orderBy("start").collect()
    assert [np.frombuffer(row.ids, TOKEN_DTYPE).tolist() for row in rows] == expected
    assert [row.start for row in rows] == [0, *accumulate(map(len, expected))][:-1]


def test_read_ignores_files_from_failed_attempts(spark, tmp_path):
    file_name = write(spark, tmp_path).first().file
    (tmp_path / f"other-{file_name}").write_bytes((tmp_path / file_name).read_bytes())
    assert read_token_documents(spark, str(tmp_path)).count() == len(DOCS)


def test_read_raises_on_truncated_file(spark, tmp_path):
    file_path = tmp_path / write(spark, tmp_path).first().file
    file_path.write_bytes(pa.ipc.open_stream(file_path.read_bytes()).schema.serialize())
    with pytest.raises(Exception, match="holds 0 tokens instead of"):
        read_token_documents(spark, str(tmp_path)).collect()


def test_write_raises_if_output_exists(spark, tmp_path):
    write(spark, tmp_path)
    with pytest.raises(FileExistsError):
        write(spark, tmp_path)
