"""Helpers for building small test corpora. All text in this directory is synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tests.support import make_df

SYLLABLES = ["ba", "do", "ki", "lu", "me", "no", "ra", "si", "tu", "ve"]


def table(
    spark: SparkSession, schema: str, rows: Iterable[tuple], extra_cols: str = ""
) -> DataFrame:
    """Create a DataFrame, adding the space-separated ``extra_cols`` as dummy columns to test name collisions."""
    return make_df(spark, StructType.fromDDL(schema), rows).withColumns(
        {col: F.lit("x") for col in extra_cols.split()}
    )


def documents(
    spark: SparkSession, rows: Iterable[tuple], extra_cols: str = ""
) -> DataFrame:
    return table(spark, "doc_id long, text string", rows, extra_cols)


def random_words(rng: random.Random, n_words: int, vocab_size: int = 300) -> list[str]:
    """Generate synthetic lowercase words with Zipf-distributed frequencies, as in natural language."""
    ranks = rng.choices(
        range(vocab_size), [1 / (rank + 1) for rank in range(vocab_size)], k=n_words
    )
    return ["".join(SYLLABLES[int(digit)] for digit in str(rank)) for rank in ranks]


def smallest_linked(adjacency: Mapping[int, Iterable[int]]) -> dict[int, int]:
    """Map each node to the smallest node in its connected component, using depth-first search."""
    roots: dict[int, int] = {}
    for root in sorted(adjacency):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in roots:
                roots[node] = root
                stack += adjacency[node]
    return roots


def recent_execution_plans(spark: SparkSession) -> dict[int, str]:
    """Return the physical plans of the session's most recent queries, keyed by execution ID."""
    spark._jsc.sc().listenerBus().waitUntilEmpty()
    store = spark._jsparkSession.sharedState().statusStore()
    recent = store.executionsList(max(0, store.executionsCount() - 30), 30)
    return {
        recent.apply(i).executionId(): recent.apply(i).physicalPlanDescription()
        for i in range(recent.size())
    }
