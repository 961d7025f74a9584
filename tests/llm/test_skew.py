"""Tests for data skew: when a third of the rows are duplicates, they must not all go to a single task."""

from __future__ import annotations

import pytest

from scorewright.llm.embeddings import embedding_components
from scorewright.llm.lines import duplicate_lines
from scorewright.llm.simhash import simhash_components
from scorewright.llm.tables import save, scratch_path
from scorewright.llm.warc import write_archives
from tests.llm.support import recent_execution_plans
from tests.support import settings

# Scale down Spark's thresholds so that a few thousand rows trigger AQE skew join handling.
SMALL_CLUSTER = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "2k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.3",
}

# Case name -> (operator, first join key of the join that is skewed by duplicates).
OPERATORS = {
    "lines": (duplicate_lines, "digest_high"),
    "fingerprints": (simhash_components, "node"),
    "embeddings": (embedding_components, "hash"),
    "pages": (lambda df: write_archives(df, scratch_path(df.sparkSession)), "content"),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_aqe_splits_join_skewed_by_duplicates(spark, name):
    seeds_df = spark.range(0, 6000, 1, 8).selectExpr(
        "id", "IF(id % 3 = 0, 0, id) AS seed", "string(seed) AS text"
    )
    embedding_expr = (
        "transform(sequence(1, 24), axis -> float(sign(hash(axis, seed)))) AS embedding"
    )
    id_exprs = (f"id AS {prefix}_id" for prefix in ("doc", "vec", "page"))
    skewed_df = save(
        seeds_df.selectExpr(
            *id_exprs, "text", "text AS html", "'' AS url", embedding_expr
        )
    )

    operator, join_key = OPERATORS[name]
    last_execution_id = max(recent_execution_plans(spark))
    with settings(spark, SMALL_CLUSTER):
        operator(skewed_df)
    plans = [
        plan
        for execution_id, plan in recent_execution_plans(spark).items()
        if execution_id > last_execution_id
    ]
    assert any(
        "(skew=true)" in plan
        and f"]: [{join_key}#" in plan.partition("Left keys")[2][:40]
        for plan in plans
    )
