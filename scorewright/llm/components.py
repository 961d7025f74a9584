"""Distributed connected components for graphs of any size and topology."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorewright.llm.tables import save, scratch_path
from scorewright.operators.joins import lookup
from scorewright.storage import scratch_scope

_EDGES_PER_TASK = 1_000_000
_FIRST_RANDOM_STEP = 3


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each ``node`` with an edge to some ``other`` node to its ``component``, the smallest reachable node id.

    The graph is contracted iteratively: every node selects a leader among itself and its neighbours, and nodes
    with the same leader merge. Selecting the minimum collapses a cluster of duplicates in a step or two. Long chains
    need random selection, which shrinks any graph by a constant factor, so later steps alternate between the two.
    Each step uses partial aggregation and joins that split skewed keys; adjacency lists are never collected.
    """
    output_path = scratch_path(input_edges.sparkSession)
    with scratch_scope():
        edges, leader_mappings = save(_normalise_edges(input_edges)), []
        while num_edges := edges.count():
            step, num_partitions = len(leader_mappings), math.ceil(
                num_edges / _EDGES_PER_TASK
            )
            is_random = step >= _FIRST_RANDOM_STEP and step % 2 == 1
            leaders = (
                _select_random_leaders(edges, step)
                if is_random
                else _select_min_leaders(edges)
            )
            leader_mappings.append(save(leaders.coalesce(num_partitions)))
            edges = save(
                _contract_edges(edges, leader_mappings[-1]).coalesce(num_partitions)
            )

        components = (
            leader_mappings.pop() if leader_mappings else edges.toDF("node", "leader")
        )
        for leaders in reversed(leader_mappings):
            resolved = leaders.join(components.toDF("leader", "last"), "leader", "left")
            components = resolved.select(
                "node", F.coalesce("last", "leader").alias("leader")
            )
        return save(components.toDF("node", "component"), output_path)


def _normalise_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops, orient each edge from the larger node id to the smaller, and deduplicate."""
    endpoints = F.greatest("node", "other").alias("node"), F.least(
        "node", "other"
    ).alias("other")
    return edges.filter("node != other").select(*endpoints).distinct()


def _select_min_leaders(edges: DataFrame) -> DataFrame:
    candidates = edges.select(
        F.explode(F.array("node", "other")).alias("node"), "other"
    )
    return candidates.groupBy("node").agg(F.min("other").alias("leader"))


def _select_random_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Group nodes by the minimum hash in their neighbourhood, and use each group's smallest node as its leader."""
    # Hashing a single long is a bijection, so different nodes never collide.
    min_hash = F.least(
        F.xxhash64(F.lit(seed), "node"), F.xxhash64(F.lit(seed), "other")
    )
    candidates = edges.select(
        min_hash.alias("pick"), F.explode(F.array("node", "other")).alias("member")
    )
    assignments = candidates.groupBy("member").agg(F.min("pick").alias("pick"))
    leaders = assignments.groupBy("pick").agg(F.min("member").alias("leader"))
    return lookup(assignments, leaders, "pick").select(
        F.col("member").alias("node"), "leader"
    )


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    for column in ("node", "other"):
        edges = (
            edges.join(leaders.toDF(column, "leader"), column)
            .drop(column)
            .withColumnRenamed("leader", column)
        )
    return _normalise_edges(edges)
