"""Test run detection and suffix trees against brute-force reference implementations."""

from collections import Counter
from os.path import commonprefix

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpora import (
    collect_multiset,
    create_test_df,
    edge_case_docs,
    generate_text,
    read_rows,
    encode_utf8,
)
from tidygrid.llm.arrays import sizes_to_offsets
from tidygrid.llm.periodic_runs import collapse_runs, find_runs, longest_run
from tidygrid.llm.suffix_trees import RangeMinima, SuffixForest, build_suffix_tree

WORD_IDS_STRATEGY = st.one_of(
    *(st.lists(st.integers(0, max_id), max_size=70) for max_id in (1, 2, 9))
)


def reference_find_runs(
    words: list, min_length: int = 12
) -> list[tuple[int, int, int]]:
    """Return (start, length, period) for each run, trying every period in ascending order."""
    word_ids = np.unique(np.array(words, object), return_inverse=True)[1]
    periods = {}
    for period in range(1, len(words) // 2 + 1):
        matches = word_ids[period:] == word_ids[:-period]
        spans = np.flatnonzero(np.diff(matches, prepend=False, append=False)).reshape(
            -1, 2
        )
        is_long_enough = spans[:, 1] - spans[:, 0] >= max(period, min_length - period)
        for start, end in spans[is_long_enough].tolist():
            periods.setdefault((start, end - start + period), period)
    runs = [(*span, period) for span, period in periods.items()]
    return sorted(runs, key=lambda run: run[::2])


def reference_collapse_runs(
    words: list[bytes], runs: list[tuple[int, int, int]]
) -> bytes:
    removed = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    return b" ".join(word for i, word in enumerate(words) if i not in removed)


def collect_runs_by_id(df) -> dict:
    return {row.doc_id: list(map(tuple, row.runs)) for row in df.collect()}


@given(st.lists(WORD_IDS_STRATEGY, min_size=1, max_size=4), st.integers(0, 14))
def test_finds_each_run_once_with_minimal_period(texts, min_length):
    words = np.array(sum(texts, []), np.int64)
    offsets = sizes_to_offsets(list(map(len, texts)))
    assert find_runs(words, offsets, min_length).T.tolist() == [
        [row, *run]
        for row, text in enumerate(texts)
        for run in reference_find_runs(text, min_length)
    ]


def test_fibonacci_word_has_known_run_count():
    words = [[0], [0, 1]]
    while len(words) < 20:
        words.append(words[-1] + words[-2])
    runs = find_runs(np.array(words[-1]), np.array([0, len(words[-1])]), 0)
    assert runs.shape[1] == 2 * len(words[-3]) - 3


@given(WORD_IDS_STRATEGY)
def test_suffix_tree_branches_exactly_where_suffixes_diverge(word_ids):
    text = [word_id + 1 for word_id in word_ids] + [0]
    parents, depths, suffixes = build_suffix_tree(text).tolist()
    paths = [
        tuple(text[start : start + depth]) for start, depth in zip(suffixes, depths)
    ]
    leaves = sorted(paths[: len(text)])
    assert sorted(paths[len(text) :]) == sorted(
        {(), *map(commonprefix, zip(leaves, leaves[1:]))}
    )
    for path, parent in zip(paths, parents):
        ancestors = [other for other in paths if other == path[: len(other)] != path]
        assert paths[parent] == max(ancestors, key=len, default=())


@given(WORD_IDS_STRATEGY, WORD_IDS_STRATEGY)
def test_common_extensions_and_suffix_ranks_match_brute_force(preceding_ids, word_ids):
    text = [word_id + 1 for word_id in word_ids] + [0]
    offset = len(preceding_ids) + 1
    symbols = np.array([word_id + 1 for word_id in preceding_ids] + [0] + text)
    forest = SuffixForest(symbols, np.array([0, offset, len(symbols)]))
    left, right = np.triu_indices(len(text), 1)
    assert forest.common_extension(left + offset, right + offset).tolist() == [
        len(commonprefix([text[i:], text[j:]])) for i, j in zip(left, right)
    ]
    suffix_array = sorted(range(len(text)), key=lambda start: text[start:])
    assert np.argsort(forest.ranks[offset:]).tolist() == suffix_array


def test_range_minima_match_brute_force_across_blocks():
    values = np.random.default_rng(0).integers(0, 1000, 300)
    starts, ends = np.triu_indices(len(values) + 1, 1)
    expected = [values[start:end].min() for start, end in zip(starts, ends)]
    assert RangeMinima(values).between(starts, ends).tolist() == expected


def test_collapse_runs_matches_reference_on_full_corpus(spark, folder):
    docs = read_rows(folder, "documents")
    expected = Counter()
    for doc_id, text in docs:
        words = encode_utf8(text).split()
        # The only document too long for the brute-force scan is random text with no runs.
        runs = reference_find_runs(words) if len(words) < 100_000 else []
        expected[
            doc_id, len(words), tuple(runs), reference_collapse_runs(words, runs)
        ] += 1
    assert expected == Counter(
        (
            row.doc_id,
            row.n_words,
            tuple(row.runs),
            b" ".join(encode_utf8(row.kept_text).split()),
        )
        for row in collapse_runs(create_test_df(spark, docs)).collect()
    )


def test_finds_long_periods_and_runs_at_end_of_long_text(spark):
    prefix = generate_text(1, 50_000)
    period = f"first {generate_text(2, 29_998)} last "
    docs = [(1, f"{prefix} {period * 2}"), (2, f"{prefix} {'again ' * 200_000}")]
    assert collect_runs_by_id(collapse_runs(create_test_df(spark, docs))) == {
        1: [(50_000, 60_000, 30_000)],
        2: [(50_000, 200_000, 1)],
    }


def test_collapse_runs_keeps_first_period_and_preserves_whitespace(spark):
    docs = [
        (1, "Dear  all,\nha ha\tha ha\nbye\n"),
        (2, "ha Ha ha HA"),
        (3, None),
        (4, ""),
    ]
    result_df = collapse_runs(create_test_df(spark, docs), min_length=4)
    assert collect_runs_by_id(result_df) == {1: [(2, 4, 1)], 2: [], 3: [], 4: []}
    assert collect_multiset(result_df, "doc_id", "kept_text") == Counter(
        [(1, "Dear  all,\nha bye\n"), *docs[1:]]
    )


def test_longest_run_returns_first_on_tie(spark):
    docs = [(1, "a a . b c b c . d d d d"), (2, "none")]
    result_df = collapse_runs(create_test_df(spark, docs), min_length=2)
    assert collect_multiset(result_df, "doc_id", longest_run("runs")) == Counter(
        [(1, (3, 4, 2)), (2, None)]
    )


def test_preserves_columns_with_conflicting_or_dotted_names(spark):
    result_df = collapse_runs(create_test_df(spark, edge_case_docs()[:5]))
    preserved_columns = [
        "input_input_runs",
        "input_runs",
        "input_n_words",
        "`meta.url`",
    ]
    assert collect_multiset(result_df, *preserved_columns) == {("in the way",) * 4: 5}
