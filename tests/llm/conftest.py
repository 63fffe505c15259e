"""Dataset fixtures for comparing each query with its reference implementation."""

import pytest

from tests.llm.corpora import (
    edge_case_docs,
    edge_case_vectors,
    generate_text,
    write_tables,
)


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory: pytest.TempPathFactory) -> str:
    docs = edge_case_docs()
    benchmark = [
        (10, " ".join(generate_text(1, 150).upper().split()[20:45])),
        (9, "two, words!"),
        (9, "two, words!"),
        (2, "Two words"),
        (None, "one"),
        (3, None),
        (4, "?!"),
        (5, "again " * 10),
        (6, "漢字 😀😀"),
    ]
    labels = [
        (13, 1, 0),
        (17, 1, None),
        (15, 0, 0),
        (15, 1, 0),
        (None, 1, 0),
        (8, None, None),
    ]
    urls = [
        None,
        "",
        "https://example.org/a b\r\nWARC-Type: forged",
        "https://example.org/ñ",
    ]
    pages = [
        (doc_id, urls[index % 4], text) for index, (doc_id, text) in enumerate(docs)
    ]
    folder = tmp_path_factory.mktemp("odd corpus")
    tables = {
        "benchmark": benchmark,
        "labels": labels,
        "pages": pages,
        "embeddings": edge_case_vectors(),
    }
    return write_tables(folder, documents=docs, **tables)


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty corpus"))


@pytest.fixture(params=["sample_data", "odd_corpus", "empty_corpus"])
def folder(request: pytest.FixtureRequest) -> str:
    return str(request.getfixturevalue(request.param))
