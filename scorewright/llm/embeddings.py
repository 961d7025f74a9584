"""Near-duplicate detection for embeddings, using an exact range join on the unit sphere.

Pivots partition the vectors into Voronoi cells. By the triangle inequality, the distance between two vectors in
different cells is at least the sum of their distances to the boundary between those cells. So one vector of every
linked pair lies within half the range of that boundary, and is replicated into the other cell. Each cell is then
joined independently.

The pivots affect the cost but never the result. On vectors with no cluster structure, a fixed fraction of all pairs
is still compared, as is usual for such data in high dimensions.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorewright.functions.numeric import zero_if_null
from scorewright.llm.arrays import offsets, split_by_size, label_components
from scorewright.llm.components import connected_components
from scorewright.llm.tables import save, scratch_path
from scorewright.operators.joins import lookup
from scorewright.storage import scratch_scope

# Widens every pruning bound so that rounding error cannot drop a link.
_DISTANCE_TOLERANCE = 1e-6
_COMPONENTS_PER_BATCH = 1 << 16


def embedding_components(
    embeddings: DataFrame,
    threshold: float = 0.95,
    cell_rows: int = 1024,
    max_pivots: int = 4096,
    block_rows: int = 1536,
) -> DataFrame:
    """Link all rows whose ``embedding`` cosine similarity is at least ``threshold``, in double precision.

    For each row, return ``vec_id``, ``n_links`` (its number of neighbours), ``component_id`` (the smallest id in its
    connected component) and ``kept`` (whether that is its own id). There is one pivot per ``cell_rows`` distinct
    vectors, up to ``max_pivots``, and cells of any size are compared in blocks of about ``block_rows``. These three
    settings do not affect the result. Identical vectors are deduplicated before comparison, and links are counted
    within each tile without materialising the full edge list.

    A vector that is null, empty or zero, or has a null or non-finite element, has no links, and vectors of different
    lengths never link. Duplicate rows link like any identical vectors. A row with a null id can link, but is never
    kept. Other columns are ignored, and an empty input gives an empty result.
    """
    if not -1 <= threshold <= 1 or min(cell_rows, max_pivots, block_rows) < 1:
        raise ValueError("the threshold must be a cosine, and the sizes positive")
    # Spark sorts and joins much faster when the leading key is a long rather than an array.
    hashed = embeddings.select(
        "vec_id", F.xxhash64("embedding").alias("hash"), "embedding"
    )
    output_path = scratch_path(hashed.sparkSession)
    with scratch_scope():
        grouped = hashed.filter(_is_finite_nonzero(F.col("embedding"))).groupBy(
            "hash", "embedding"
        )
        nodes = grouped.agg(
            F.min("vec_id").alias("first_id"), F.count("*").alias("copies")
        )
        nodes = save(nodes.withColumn("node", F.monotonically_increasing_id()))
        pivots = _choose_pivots(
            nodes, min(max_pivots, math.ceil(nodes.count() / cell_rows))
        )
        assigned = save(
            _assign_cells(
                nodes.drop("first_id", "hash"),
                pivots,
                reach=math.sqrt(2 - 2 * threshold) / 2,
            )
        )
        tile_links = save(_join_tiles(_build_tiles(assigned, block_rows), threshold))

        degrees = tile_links.groupBy("node").agg(F.sum("links").alias("links"))
        joined = nodes.join(degrees, "node", "left").join(
            connected_components(tile_links), "node", "left"
        )
        link_counts = joined.withColumn(
            "n_links", zero_if_null("links") + F.col("copies") - 1
        )
        members = link_counts.filter("n_links > 0").withColumn(
            "component", F.coalesce("component", "node")
        )
        min_ids = members.groupBy("component").agg(
            F.min("first_id").alias("component_id")
        )
        labels = save(
            lookup(members, min_ids, "component").select(
                "hash", "embedding", "n_links", "component_id"
            )
        )

        component_id = F.nvl2("n_links", "component_id", "vec_id")
        is_kept = F.coalesce(F.col("vec_id") == component_id, F.lit(False))
        columns = (
            zero_if_null("n_links").alias("n_links"),
            component_id.alias("component_id"),
            is_kept.alias("kept"),
        )
        return save(
            hashed.join(labels, ["hash", "embedding"], "left").select(
                "vec_id", *columns
            ),
            output_path,
        )


def _is_finite_nonzero(vector: Column) -> Column:
    is_finite = F.forall(vector, lambda value: F.abs(value) < math.inf)
    return is_finite & F.exists(vector, lambda value: value != 0)


def _scale_vectors(vectors: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return scaled, zero-padded row vectors and their norms. Power-of-two scaling is exact and avoids overflow."""
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=1)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix, np.linalg.norm(matrix, axis=1)


def _choose_pivots(nodes: DataFrame, n_pivots: int) -> np.ndarray:
    """Sample ``n_pivots`` vectors by hash and normalise them to unit length."""
    sample = nodes.orderBy("hash").limit(n_pivots).select("embedding")
    matrix, norms = _scale_vectors(sample.toArrow()["embedding"].combine_chunks())
    return matrix / norms[:, None]


def _assign_cells(nodes: DataFrame, pivots: np.ndarray, reach: float) -> DataFrame:
    """Add each vector's ``home`` cell and all ``cells`` within ``reach``, as a list and as the bitset ``reached``."""
    pivots_bc = nodes.sparkSession.sparkContext.broadcast(pivots)

    def assign_batch(vectors: pa.Array) -> pa.Array:
        matrix, norms = _scale_vectors(vectors)
        n_dims = min(matrix.shape[1], pivots_bc.value.shape[1])
        cosines = (matrix / norms[:, None])[:, :n_dims] @ pivots_bc.value[:, :n_dims].T
        home = cosines.argmax(axis=1)
        # The distance to the boundary with another cell is the cosine difference divided by the pivot distance.
        pivot_distances = np.sqrt(
            np.maximum(2 - 2 * pivots_bc.value[home] @ pivots_bc.value.T, 0)
        )
        is_near = (
            cosines.max(axis=1, keepdims=True) - cosines
            <= reach * pivot_distances + _DISTANCE_TOLERANCE
        )
        cells = pa.ListArray.from_arrays(
            offsets(is_near.sum(axis=1)), np.nonzero(is_near)[1].copy()
        )
        cell_bitsets = pa.array(map(bytes, np.packbits(is_near, axis=1)), pa.binary())
        return pa.StructArray.from_arrays(
            [pa.array(home), cells, cell_bitsets], ["home", "cells", "reached"]
        )

    @F.arrow_udf("struct<home: long, cells: array<long>, reached: binary>")
    def assign_cells_udf(vectors: pa.Array) -> pa.Array:
        batch_slices = split_by_size(
            pc.list_value_length(vectors), _COMPONENTS_PER_BATCH
        )
        return pa.concat_arrays(
            [assign_batch(vectors[batch_slice]) for batch_slice in batch_slices]
        )

    return nodes.withColumn("placement", assign_cells_udf("embedding")).select(
        *nodes.columns, "placement.*"
    )


def _build_tiles(assigned: DataFrame, block_rows: int) -> DataFrame:
    """Split each cell's home rows and replicas into blocks, and copy each row to its block pairs (tiles)."""
    members = assigned.select(
        "*", F.explode("cells").alias("cell"), F.size("embedding").alias("width")
    ).drop("cells")
    is_home = F.col("home") == F.col("cell")
    block_counts = members.groupBy("width", "cell").agg(
        F.ceil(F.count_if(is_home) / block_rows).alias("resident_blocks"),
        F.ceil(F.count_if(~is_home) / block_rows).alias("visitor_blocks"),
    )
    home_blocks = F.col("resident_blocks")
    replica_blocks = F.col("visitor_blocks")
    node_hash = F.xxhash64("node")
    block = F.when(is_home, F.pmod(node_hash, home_blocks)).otherwise(
        home_blocks + F.pmod(node_hash, replica_blocks)
    )
    partner_blocks = F.sequence(
        F.lit(0),
        F.when(is_home, home_blocks + replica_blocks).otherwise(home_blocks) - 1,
    )
    return (
        members.join(save(block_counts.filter(home_blocks > 0)), ["width", "cell"])
        .select(
            *members.columns,
            block.alias("block"),
            F.explode(partner_blocks).alias("partner"),
        )
        .withColumns(
            {
                "left": F.least("block", "partner"),
                "right": F.greatest("block", "partner"),
            }
        )
        .drop("partner")
    )


def _join_tiles(tiles: DataFrame, threshold: float) -> DataFrame:
    """For each tile and linked ``node``, return its number of ``links`` and its local component root as ``other``."""

    def join_tile(tile: pa.Table) -> pa.Table:
        left, right = _find_tile_edges(tile, threshold)
        nodes = tile["node"].to_numpy()
        copies = tile["copies"].to_numpy()
        degrees = np.bincount(left, copies[right], len(nodes)) + np.bincount(
            right, copies[left], len(nodes)
        )
        order = np.argsort(nodes)
        rank = np.argsort(order)
        roots = nodes[order][label_components(len(nodes), rank[left], rank[right])][
            rank
        ]
        return pa.table(
            {"node": nodes, "links": degrees.astype(np.int64), "other": roots}
        ).filter(degrees > 0)

    return tiles.groupBy("width", "cell", "left", "right").applyInArrow(
        join_tile, "node long, links long, other long"
    )


def _find_tile_edges(tile: pa.Table, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices of the linked pairs owned by this tile. Each pair is owned by exactly one tile."""
    block = tile["block"].to_numpy()
    home = tile["home"].to_numpy()
    left, right = (
        np.flatnonzero(block == tile[side][0].as_py()) for side in ("left", "right")
    )
    matrix, norms = _scale_vectors(tile["embedding"].combine_chunks())
    # Prefilter in single precision, allowing for its worst-case error, to drop rows with no links in this tile.
    unit_f32 = (matrix / norms[:, None]).astype(np.float32)
    is_candidate = (
        unit_f32[left] @ unit_f32[right].T
        >= threshold - _DISTANCE_TOLERANCE * matrix.shape[1]
    )
    left = left[is_candidate.any(axis=1)]
    right = right[is_candidate.any(axis=0)]
    cosines = matrix[left] @ matrix[right].T / np.outer(norms[left], norms[right])
    left_matches, right_matches = np.nonzero(cosines >= threshold)
    left = left[left_matches]
    right = right[right_matches]

    # If both vectors are replicated into each other's cell, the lower-numbered cell owns the pair.
    cell_bitsets = np.frombuffer(
        b"".join(tile["reached"].to_pylist()), np.uint8
    ).reshape(len(matrix), -1)
    is_mutual = np.unpackbits(cell_bitsets, axis=1)[left, home[right]] == 1
    is_owned = np.where(
        block[left] == block[right],
        left < right,
        ~is_mutual | (home[left] <= home[right]),
    )
    return left[is_owned], right[is_owned]
