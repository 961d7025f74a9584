from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from scorewright.llm.arrays import split_by_size, label_components
from scorewright.llm.components import connected_components
from tests.llm.support import smallest_linked, table
from tests.support import sorted_tuples


def adjacency_list(edges):
    adjacency = defaultdict(list)
    for left, right in edges:
        adjacency[left].append(right)
        adjacency[right].append(left)
    return adjacency


def test_connected_components_match_dfs_on_chain_star_and_random_graphs(spark):
    rng = random.Random(1)
    chain = [(node, node + 1) for node in range(-20, 20)]
    star = [(500, leaf) for leaf in range(400, 600) if leaf != 500]
    sparse = [tuple(rng.sample(range(1000, 1100), 2)) for _ in range(60)]
    edges = chain + star + sparse
    result = connected_components(
        table(
            spark,
            "node long, other long",
            [*edges, *edges[:5], (7000, 7000), (None, 1)],
        )
    )
    assert dict(sorted_tuples(result)) == smallest_linked(adjacency_list(edges))


@given(st.lists(st.tuples(st.integers(0, 19), st.integers(0, 19))))
def test_label_components_matches_dfs(edges):
    expected = smallest_linked(adjacency_list([*edges, *zip(range(20), range(20))]))
    left, right = np.array(edges, int).reshape(-1, 2).T
    assert dict(enumerate(label_components(20, left, right))) == expected


@given(st.lists(st.none() | st.integers(0, 300)))
def test_split_by_size_covers_batch_and_respects_limit(sizes):
    chunks = [
        sizes[chunk_slice]
        for chunk_slice in split_by_size(pa.array(sizes, pa.int32()), 100)
    ]
    assert sum(chunks, []) == sizes
    assert all(sum(size or 0 for size in chunk[:-1]) <= 100 for chunk in chunks)
