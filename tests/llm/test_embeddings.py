from __future__ import annotations

import math

import numpy as np
import pytest

from scorewright.llm.embeddings import embedding_components
from tests.llm.support import smallest_linked, table
from tests.support import sorted_tuples


def embeddings(spark, rows, element_type="float"):
    return table(
        spark,
        f"vec_id long, embedding array<{element_type}>",
        rows,
        "node cell n_links kept",
    )


@pytest.mark.parametrize(
    ("width", "threshold", "cell_rows", "block_rows"),
    [(4, 0.95, 12, 7), (32, 0.95, 40, 500), (6, 0.3, 100, 30)],
)
def test_link_counts_and_components_match_brute_force(
    spark, width, threshold, cell_rows, block_rows
):
    rng = np.random.default_rng(width)
    centres = rng.normal(size=(150, width))
    clusters = centres[rng.integers(3, size=200)] + rng.normal(
        scale=0.22, size=(200, width)
    )
    vectors = np.concatenate(
        [centres, clusters, clusters[:20], 2 * clusters[:5]]
    ).astype(np.float32)
    vectors = rng.permutation(vectors).astype(float)

    norms = np.linalg.norm(vectors, axis=1)
    adjacency = dict(
        enumerate(
            map(
                np.flatnonzero,
                vectors @ vectors.T / np.outer(norms, norms) >= threshold,
            )
        )
    )
    roots = smallest_linked(
        {node: neighbours.tolist() for node, neighbours in adjacency.items()}
    )
    result = embedding_components(
        embeddings(spark, enumerate(vectors.tolist())),
        threshold,
        cell_rows,
        4096,
        block_rows,
    )
    assert sorted_tuples(result) == [
        (node, len(neighbours) - 1, roots[node], roots[node] == node)
        for node, neighbours in adjacency.items()
    ]


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ] * 2
    cases = [
        (None, [-1.0, 0.0], 0, None),
        (None, [3.0, 3.0], 4, 20),
        *((vec_id, vector, 0, vec_id) for vec_id, vector in enumerate(invalid_vectors)),
        (20, [1e300, 1e300], 4, 20),
        (21, [1e-300, 1e-300], 4, 20),
        (22, [1.0, 1.0], 4, 20),
        (22, [1.0, 1.0], 4, 20),
        (23, [1.0, 1.0, 0.0], 0, 23),
        # Threshold boundary: a cosine similarity of exactly 19 / 20, and one just below it.
        (30, [1.0, 0.0, 0.0, 0.0, 0.0], 1, 30),
        (31, [19.0, 5.0, 3.0, 2.0, 1.0], 1, 30),
        (32, [19.0, -5.0, -3.0, -2.0, -1.000001], 0, 32),
    ]
    result = embedding_components(
        embeddings(spark, [case[:2] for case in cases], "double"), cell_rows=3
    )
    assert sorted_tuples(result) == [
        (id, degree, root, id is not None and id == root)
        for id, _, degree, root in cases
    ]


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_input_without_valid_vectors(spark, rows):
    assert sorted_tuples(embedding_components(embeddings(spark, rows))) == [
        (1, 0, 1, True)
    ] * len(rows)
