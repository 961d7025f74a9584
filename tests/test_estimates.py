"""Tests that approximate queries match exact results within their documented error bounds."""

from __future__ import annotations

import math
from datetime import datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from scorewright.plans import sql
from scorewright.plans.replay import (
    EXPANDING_SUMMARY_SQL,
    REPLAY_CUTOFFS_SQL,
    approx_expanding_quantiles,
)
from scorewright.plans.scores import WRITER_SCORES_SQL, approx_metric_quantiles
from scorewright.plans.trends import approx_active_writers
from scorewright.reports.trends import active_writers
from scorewright.scoring import approximate_quantiles
from scorewright.scoring.summary import QUANTILES
from tests.examples import LABELLED
from tests.support import data_dir, make_df, run_sql, sorted_tuples


def assert_ranks_are_close(estimates_df, scores: pd.DataFrame):
    rows = estimates_df.collect()
    assert {row.metrics_id for row in rows} == set(
        scores.dropna(subset="metrics_value").metrics_id
    )
    for row in rows:
        values = np.sort(
            scores[scores.metrics_id == row.metrics_id].metrics_value.dropna()
        )
        assert row.writers == len(values)
        for name, probability in QUANTILES.items():
            min_rank, max_rank = (
                (probability + error) * (len(values) - 1) for error in (-0.005, 0.005)
            )
            assert (
                values[math.floor(min_rank)] <= row[name] <= values[math.ceil(max_rank)]
            )


def test_approx_quantiles_on_sample_data(spark):
    source_dir = data_dir("sf0.01")
    assert_ranks_are_close(
        approx_metric_quantiles(spark, source_dir),
        run_sql(WRITER_SCORES_SQL, source_dir).to_pandas(),
    )


def test_approx_quantiles_across_population_sizes(spark):
    sizes = F.expr("concat(sequence(1, 40), array(5000, 300000))")
    scores_df = (
        spark.range(1)
        .select(F.posexplode(sizes).alias("metrics_id", "size"))
        .select("metrics_id", F.explode(F.sequence(F.lit(1), "size")).alias("writer"))
        .selectExpr("metrics_id", "IF(writer = 1, NULL, sin(writer)) AS metrics_value")
        .repartition(7)
    )
    assert_ranks_are_close(approximate_quantiles(scores_df), scores_df.toPandas())


def test_approx_hourly_quantiles_on_sample_data(spark):
    source_dir = data_dir("sf0.001")
    exact_sql = f"FROM ({EXPANDING_SUMMARY_SQL}) NATURAL JOIN ({REPLAY_CUTOFFS_SQL}) WHERE metrics_id = 3 ORDER BY cutoff"
    exact = run_sql(exact_sql, source_dir)
    estimated = (
        approx_expanding_quantiles(spark, source_dir).toArrow().sort_by("cutoff")
    )
    for name in ("snapshot_no", "cutoff", "writers"):
        assert estimated[name].equals(exact[name])
    for name in QUANTILES:
        np.testing.assert_allclose(estimated[name], exact[name], rtol=0, atol=0.004)


def test_approx_active_writers_on_sample_data(spark):
    source_dir = data_dir("sf0.1")
    exact_sql = f"""
        WITH daily AS (
            SELECT metrics_id, writer_id, date_observation::DATE AS day, count(*) AS n
            FROM ({sql.OBSERVATIONS}) WHERE writer_id IS NOT NULL GROUP BY ALL
        )
        SELECT metrics_id, last_day, sum(n)::BIGINT AS observations, count(DISTINCT writer_id) AS active_writers
        FROM (SELECT DISTINCT metrics_id, day AS last_day FROM daily) JOIN daily USING (metrics_id)
        WHERE day BETWEEN last_day - 29 AND last_day
        GROUP BY ALL ORDER BY ALL
    """
    exact = run_sql(exact_sql, source_dir)
    estimated = (
        approx_active_writers(spark, source_dir)
        .sort("metrics_id", "last_day")
        .toArrow()
    )
    for name in ("metrics_id", "last_day", "observations"):
        assert estimated[name].equals(exact[name])
    np.testing.assert_allclose(
        estimated["active_writers"], exact["active_writers"], rtol=0.05
    )


def test_active_writers_window_spans_thirty_calendar_days(spark):
    start_time = datetime(2018, 1, 1, 23, 59)
    writer_days = [(1, 0), (1, 0), (2, 0), (2, 29), (3, 30), (None, 31)]
    rows = [
        (1, None, writer_id, start_time + timedelta(days=days), None)
        for writer_id, days in writer_days
    ] + [(1, 1, 4, None, None)]
    windows = sorted_tuples(active_writers(make_df(spark, LABELLED, rows)))
    assert [(day.day, *counts) for _, day, *counts in windows] == [
        (1, 3, 2),
        (30, 4, 2),
        (31, 2, 2),
    ]


def test_active_writers_estimate_is_within_five_percent_at_high_cardinality(spark):
    observations_df = spark.range(400_000).selectExpr(
        "1 AS metrics_id",
        "id div 2 AS writer_id",
        "make_timestamp_ntz(2018, 1, 1 + id % 3, 0, 0, 0) AS date_observation",
    )
    assert sorted_tuples(active_writers(observations_df))[-1][2:] == (
        400_000,
        pytest.approx(200_000, rel=0.05),
    )
