"""Suffix trees over the documents in a chunk, for constant-time longest common extension queries.

The trees are built online (Ukkonen, 1995). The longest common prefix of two suffixes is given by
the string depth of their leaves' lowest common ancestor, which is the minimum-depth node between
the two leaves in an Euler tour (Bender and Farach-Colton, 2000).
"""

from itertools import pairwise

import numpy as np

from tidygrid.llm.arrays import sizes_to_offsets, run_boundaries

_BLOCK_BITS = 4


class SuffixForest:
    """One suffix tree per text, where text i is `symbols[offsets[i]:offsets[i + 1]]`.

    Symbols are non-negative integers, and every text must end with a sentinel that appears nowhere
    else in it. `ranks` orders the suffixes of a text lexicographically.
    """

    def __init__(self, symbols: np.ndarray, offsets: np.ndarray) -> None:
        trees = [
            build_suffix_tree(symbols[start:end].tolist())
            for start, end in pairwise(offsets.tolist())
        ]
        node_counts = [tree.shape[1] for tree in trees]
        text_lengths = np.diff(offsets)
        node_offsets = sizes_to_offsets(node_counts)[:-1]
        parents, depths, suffixes = np.concatenate(trees, axis=1)
        parents = parents + np.repeat(node_offsets, node_counts)
        parent_depths = depths[parents]
        edge_symbols = symbols[
            suffixes + np.repeat(offsets[:-1], node_counts) + parent_depths
        ]

        entry_times, exit_times = euler_tour(parents, edge_symbols, depths)
        tour_depths = np.empty(2 * len(parents), np.int32)
        tour_depths[entry_times], tour_depths[exit_times] = depths, parent_depths
        self._depths = RangeMinima(tour_depths)
        self.ranks = entry_times[
            np.arange(len(symbols))
            + np.repeat(node_offsets - offsets[:-1], text_lengths)
        ]

    def common_extension(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the longest common prefix length for pairs of distinct positions in one text."""
        left_ranks = self.ranks[left]
        right_ranks = self.ranks[right]
        return self._depths.between(
            np.minimum(left_ranks, right_ranks), np.maximum(left_ranks, right_ranks) + 1
        )


def build_suffix_tree(text: list[int]) -> np.ndarray:
    """Build a suffix tree as three rows: each node's parent, string depth and a descendant suffix.

    Node i is the leaf for the suffix starting at i. The leaves are followed by the root, which is
    its own parent, and then by the other internal nodes.
    """
    root, root_edges = len(text), {}
    parents = [root] * (root + 1)
    suffix_links = [root] * (root + 1)
    suffixes = list(range(root + 1))
    depths = suffixes[::-1]
    children = [None] * root + [root_edges]

    # `suffix` is the longest suffix without a leaf, and `active_node` is on its path. `pending_node`
    # is the internal node that still needs a suffix link, or else leaf 0, whose link is unused.
    active_node, suffix = root, 0
    for end, symbol in enumerate(text):
        pending_node = 0
        while suffix < end:
            edges = children[active_node]
            edge_symbol = text[suffix + depths[active_node]]
            if edge_symbol not in edges:
                edges[edge_symbol] = suffix
                parents[suffix] = suffix_links[pending_node] = active_node
                pending_node = 0
            else:
                child = edges[edge_symbol]
                match_length = end - suffix
                if depths[child] <= match_length:
                    active_node = child
                    continue
                expected = text[suffixes[child] + match_length]
                if expected == symbol:
                    suffix_links[pending_node] = active_node
                    break
                split_node = len(parents)
                parents.append(active_node)
                suffix_links.append(root)
                depths.append(match_length)
                suffixes.append(suffix)
                children.append({expected: child, symbol: suffix})
                edges[edge_symbol] = parents[child] = parents[suffix] = suffix_links[
                    pending_node
                ] = split_node
                pending_node = split_node
            active_node = suffix_links[active_node]
            suffix += 1
        else:
            if symbol not in root_edges:
                root_edges[symbol] = suffix
                suffix += 1

    tree = np.empty((3, len(parents)), np.int32)
    tree[0], tree[1, root:], tree[2, root:] = (
        parents,
        depths[root:],
        [0, *suffixes[root + 1 :]],
    )
    tree[1, :root], tree[2, :root] = np.arange(root, 0, -1), np.arange(root)
    return tree


def euler_tour(
    parents: np.ndarray, edge_symbols: np.ndarray, depths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's entry and exit time in an Euler tour of the forest.

    Children are visited in `edge_symbols` order. `depths` must increase from parent to child.
    """
    num_nodes = len(parents)
    parents = np.where(parents == np.arange(num_nodes), num_nodes, parents)
    degrees = np.bincount(parents)
    internal_nodes = np.flatnonzero(degrees[:num_nodes])
    internal_nodes = internal_nodes[np.argsort(depths[internal_nodes])]
    top_down_edges = list(
        zip(internal_nodes.tolist(), parents[internal_nodes].tolist())
    )

    # Touring a subtree takes two steps for its root and two for each descendant.
    subtree_steps = 2 * degrees + 2
    steps_view = memoryview(subtree_steps)
    for node, parent in reversed(top_down_edges):
        steps_view[parent] += steps_view[node] - 2

    # A node is entered one step after its parent, plus the steps of its preceding siblings.
    sibling_order = np.argsort(parents << 32 | edge_symbols)
    offsets = sizes_to_offsets(subtree_steps[sibling_order])[:-1]
    is_first = run_boundaries(parents[sibling_order])[:-1]
    entry_times = np.full(num_nodes + 1, -1)
    entry_times[sibling_order] = 1 + offsets - np.maximum.accumulate(offsets * is_first)
    entry_view = memoryview(entry_times)
    for node, parent in top_down_edges:
        entry_view[node] += entry_view[parent]
    entry_times = entry_times[:num_nodes] + entry_times[parents] * (
        degrees[:num_nodes] == 0
    )
    return entry_times, entry_times + subtree_steps[:num_nodes] - 1


class RangeMinima:
    """Constant-time range minimum queries, storing about six numbers per input value.

    A query combines the two ends of the range, up to a block each, with the full blocks in between.
    """

    def __init__(self, values: np.ndarray) -> None:
        self._ends = _build_sparse_table(values, _BLOCK_BITS + 1)
        block_minima = self._ends[-1, :: 2**_BLOCK_BITS]
        self._blocks = _build_sparse_table(block_minima, len(block_minima).bit_length())

    def between(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return the minimum of each half-open range. Ranges must be non-empty."""
        minima = _query_sparse_table(self._ends, starts, ends)
        start_blocks = -(-starts >> _BLOCK_BITS)
        end_blocks = ends >> _BLOCK_BITS
        long_ranges = np.flatnonzero(start_blocks < end_blocks)
        block_minima = _query_sparse_table(
            self._blocks, start_blocks[long_ranges], end_blocks[long_ranges]
        )
        minima[long_ranges] = np.minimum(minima[long_ranges], block_minima)
        return minima


def _build_sparse_table(values: np.ndarray, num_levels: int) -> np.ndarray:
    """Build a sparse table where entry (k, i) is the minimum of `values[i:i + 2**k]`."""
    table = np.empty((num_levels, len(values)), values.dtype)
    table[0] = values
    for level in range(1, num_levels):
        prev_row = table[level - 1]
        half = 2 ** (level - 1)
        table[level, -half:] = prev_row[-half:]
        np.minimum(prev_row[:-half], prev_row[half:], out=table[level, :-half])
    return table


def _query_sparse_table(
    table: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    levels = np.minimum(np.frexp(ends - starts)[1], len(table)) - 1
    return np.minimum(table[levels, starts], table[levels, ends - (1 << levels)])
