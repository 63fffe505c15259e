"""Small synthetic test corpora and helpers for comparing results."""

import math
import random
from collections import Counter
from collections.abc import Iterable
from functools import cache
from hashlib import sha256
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidygrid.llm.encoding import resolve_tokenizer_path

Docs = list[tuple[int | None, str | None]]

SCHEMAS = {
    "documents": pa.schema({"doc_id": pa.int64(), "text": pa.string()}),
    "benchmark": pa.schema({"item_id": pa.int64(), "text": pa.string()}),
    "labels": pa.schema(
        {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()}
    ),
    "embeddings": pa.schema(
        {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32()), "label": pa.int32()}
    ),
    "pages": pa.schema(
        {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
    ),
}

# The operators' output and intermediate column names, plus one that looks like a nested field path.
CONFLICTING_COLUMNS = """
    anchor blocks certified component_id content document edited fingerprint first found ids
    item_ids keep kept kept_text label log_weight n_bytes N_TOKENS n_words number offset original
    payload piece pool rank removed root row_hash sequence_id serial shard simhash start turn
    code error grade input_runs probability runs meta.url
""".split()


def generate_text(seed: int, n_words: int, vocab_size: int = 3000) -> str:
    """Generate random text, with word frequencies skewed towards low word ids."""
    rng = random.Random(seed)
    return " ".join(f"w{int(vocab_size * rng.random() ** 2):x}" for _ in range(n_words))


def edge_case_docs() -> Docs:
    """Return docs with nulls, empty and very long texts, duplicate rows and ids, and special characters."""
    shared_text = generate_text(1, 150)
    return [
        (5, None),
        (6, ""),
        (7, " \t\n\x0b\x0c\r "),
        (8, "one"),
        (9, "Two  WORDS"),
        (10, "two words"),
        (
            11,
            "É\u00a0ñ \u00a0 \u2003x\u3000 \x1c \x85 y 漢字 😀😀 e\u0301 <\u0338 ΑΣ İ \x00 nul",
        ),
        (
            12,
            "it's <|endoftext|>they'll  've\n\n\nA1,000.5!! <|startoftext|> <|ENDOFTEXT|>'",
        ),
        (13, shared_text),
        (13, shared_text),
        (14, f"{generate_text(2, 40)}\n{shared_text}\n\n{generate_text(3, 40)}"),
        (14, generate_text(4, 120)),
        (None, shared_text),
        (None, generate_text(5, 120)),
        (None, None),
        (-3, generate_text(6, 200)),
        (2**62 + 1, generate_text(6, 200).replace(" ", "\t\t", 30)),
        (15, "again " * 3000),
        (16, "x" * 5000),
        (17, f"{generate_text(7, 230_000)} {shared_text}"),
    ]


def edge_case_vectors() -> list[tuple]:
    """Return invalid, short, extreme, duplicate and ordinary vectors, with some null ids and labels."""
    rng = random.Random(0)

    def generate_vector(dim: int = 32) -> list[float]:
        return [rng.gauss(0, 0.1) for _ in range(dim)]

    duplicate = generate_vector()
    invalid = [
        None,
        *(
            [*generate_vector(31), value]
            for value in (None, math.nan, math.inf, -math.inf)
        ),
    ]
    edge_cases = [
        [],
        generate_vector(5),
        [5e5, -5e5] * 16,
        [-0.0, -1e-30] * 16,
        duplicate,
        duplicate,
    ]
    return [
        *(
            (-index, vector, index % 2)
            for index, vector in enumerate(invalid + edge_cases)
        ),
        *((index // 2, generate_vector(), index % 3 or None) for index in range(200)),
        *[(None, duplicate, 7)] * 100,
    ]


def to_arrow_table(name: str, rows: Iterable[tuple]) -> pa.Table:
    schema = SCHEMAS[name]
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def write_tables(folder: Path, **tables: list[tuple]) -> str:
    """Write every input table to `folder`. Omitted tables are empty."""
    for name in SCHEMAS:
        pq.write_table(
            to_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def read_rows(folder: Path | str, name: str) -> list[tuple]:
    table = pq.read_table(Path(folder, f"{name}.parquet"), columns=SCHEMAS[name].names)
    return list(zip(*(column.to_pylist() for column in table.columns)))


def create_test_df(
    spark: SparkSession, rows: Iterable[tuple], name: str = "documents"
) -> DataFrame:
    """Create a three-partition DataFrame with extra columns that test for name collisions."""
    df = spark.createDataFrame(to_arrow_table(name, rows)).repartition(3)
    return df.withColumns(
        {column: F.lit("in the way") for column in CONFLICTING_COLUMNS}
    )


def collect_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect the rows as a multiset for order-independent comparison."""
    return Counter(map(tuple, df.select(*columns or "*").collect()))


def ranked(doc_id: int | None) -> float:
    """Return the sort key for an id, ordering nulls last."""
    return float("inf") if doc_id is None else doc_id


def encode_utf8(text: str | None) -> bytes:
    return (text or "").encode()


def hex_digest(data: bytes) -> str:
    return sha256(data).hexdigest()


@cache
def _library(name: str) -> Tokenizer:
    return Tokenizer.from_file(resolve_tokenizer_path(name))


@cache
def library_ids(name: str, text: str | None) -> list[int]:
    """Return reference token ids by encoding the full text with the `tokenizers` library."""
    return _library(name).encode(text or "", add_special_tokens=False).ids
