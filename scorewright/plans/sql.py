"""Shared fragments for the queries' reference SQL.

The SQL targets DuckDB and favours clarity over scalability. The library never runs it; the tests use it as an
independent reference implementation to validate the Spark plans.
"""

from __future__ import annotations

REAL_ORDER = "test_order = 0 AND site_id <> 31"
CLOSED_ORDER = "state_id BETWEEN 3 AND 6"
SCORE_COLUMNS = "metrics_id, writer_id, metrics_value, top_quantile, observation_count, std_error, date_observation"
METRIC_COLUMNS = {
    1: "customer_rating",
    2: "reassign_rate",
    3: "cancel_rate",
    4: "plagiarism_rate",
    5: "fine_rate",
}
DIRECTION = "CASE metrics_id WHEN 1 THEN 1 ELSE -1 END"
BAND = "CASE WHEN metrics_value < q20 THEN 'low' WHEN metrics_value > q80 THEN 'high' ELSE 'middle' END"

QUANTILES = """
    quantile_cont(metrics_value, 0.5) AS median,
    quantile_cont(metrics_value, 0.2) AS q20,
    quantile_cont(metrics_value, 0.8) AS q80
"""

CURRENT_VERSIONS = """
    SELECT id, metrics_id, writer_id, metrics_value, top_quantile, observation_count, std_error, date_observation
    FROM score_history
    QUALIFY id = max(id) OVER (PARTITION BY metrics_id, writer_id)
"""


def _truncate_to_day(timestamp: str) -> str:
    return f"date_trunc('day', TIMESTAMP '{timestamp}')"


def _before(column: str, end: str | None) -> str:
    return f"{column} < {_truncate_to_day(end)}" if end else "true"


def closed_orders(start: str = "2018-01-01", end: str | None = None) -> str:
    return f"""
        FROM work_orders
        WHERE {REAL_ORDER} AND {CLOSED_ORDER} AND is_paid_order = 1
          AND order_date > {_truncate_to_day(start)} AND {_before("order_date", end)}
    """


def ratings(
    start: str = "2018-01-01", end: str | None = None, covered: str = "is_active = 1"
) -> str:
    return f"""
        SELECT 1 AS metrics_id, order_id, user_id AS writer_id, date_upd AS date_observation,
               value_id::DOUBLE AS metrics_value
        FROM site_users AS account
        JOIN ratings ON receiver_id = user_id
        LEFT JOIN rating_orders USING (rating_id)
        WHERE user_type_id = 2 AND is_test_user = 0 AND ({covered})
          AND NOT EXISTS (FROM user_roles WHERE role_id = 20 AND user_roles.user_id = account.user_id)
          AND date_upd > {_truncate_to_day(start)} AND {_before("date_upd", end)}
        QUALIFY row_number() OVER (PARTITION BY order_id, user_id ORDER BY date_upd DESC, rating_id DESC) = 1
    """


def reassignments(start: str = "2018-01-01", end: str | None = None) -> str:
    return f"""
        WITH priced AS (FROM work_orders WHERE {REAL_ORDER} AND order_total_usd > 0)
        SELECT 2 AS metrics_id, order_id, writer_id, date_create AS date_observation, 1::DOUBLE AS metrics_value,
               (SELECT name FROM reasons WHERE id = reason_id) AS reason
        FROM reassignments
        WHERE order_id IN (SELECT order_id FROM priced WHERE state_id <> 2)
          AND date_create > TIMESTAMP '{start}' AND {_before("date_create", end)}
        UNION ALL
        SELECT 2, order_id, writer_id, date_state_change, 0, NULL
        FROM priced
        WHERE {CLOSED_ORDER} AND writer_id IS NOT NULL AND order_date > TIMESTAMP '{start}'
    """


def cancellations(start: str = "2018-01-01", end: str | None = None) -> str:
    return f"""
        SELECT 3 AS metrics_id, order_id, writer_id, date_state_change AS date_observation,
               (state_id <> 3)::DOUBLE AS metrics_value
        FROM ({closed_orders(start, end)})
        WHERE writer_id IS NOT NULL
    """


def plagiarism(
    start: str = "2018-01-01",
    end: str | None = None,
    complete: int = 95,
    threshold: int = 10,
) -> str:
    return f"""
        WITH drafts AS (
            SELECT draft.* FROM revisions AS draft JOIN work_orders USING (order_id)
            WHERE {REAL_ORDER} AND order_date >= {_truncate_to_day(start)} AND {_before("order_date", end)}
              AND EXISTS (
                  FROM products
                  WHERE products.order_id = draft.order_id
                    AND words_count / nullif(pages::DOUBLE * 255, 0) >= {complete} / 100
              )
        )
        SELECT 4 AS metrics_id, order_id, upload_user_id AS writer_id, updated_at AS date_observation,
               (external_percent >= {threshold})::DOUBLE AS metrics_value
        FROM reports JOIN drafts ON id = revision_id
        WHERE external_percent IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY order_id, upload_user_id ORDER BY updated_at DESC NULLS LAST, id DESC, external_percent DESC
        ) = 1
    """


def fines(
    start: str = "2018-01-01", end: str | None = None, grain: str = "order_id"
) -> str:
    return f"""
        WITH entries AS (
            SELECT order_id, writer_total, value_usd, coalesce(user_id, writer_id) AS charged,
                   coalesce(fine.date_state_change, order_date) AS charged_at
            FROM ({closed_orders(start, end)})
            LEFT JOIN (FROM balance_transactions WHERE state_id = 2 AND type = 9) AS fine USING (order_id)
        )
        SELECT 5 AS metrics_id, order_id, last(charged ORDER BY charged_at, charged) AS writer_id,
               max(charged_at) AS date_observation, count(value_usd)::DOUBLE AS metrics_value,
               writer_total, coalesce(sum(value_usd), 0)::DECIMAL(28, 2) AS total_fine_usd
        FROM entries
        WHERE charged IS NOT NULL
        GROUP BY {grain}, writer_total
    """


def union_all(*extracts: str) -> str:
    columns = "metrics_id, order_id, writer_id, date_observation, metrics_value"
    return " UNION ALL ".join(
        f"SELECT {columns} FROM ({extract})" for extract in extracts
    )


def observations(start: str = "2018-01-01", end: str | None = None) -> str:
    return union_all(
        *(
            extract(start, end)
            for extract in (ratings, reassignments, cancellations, plagiarism, fines)
        )
    )


def events(metrics_id: int, value_expr: str) -> str:
    return f"""
        SELECT {metrics_id} AS metrics_id, event_id AS order_id, user_id AS writer_id, ts AS date_observation,
               ({value_expr})::DOUBLE AS metrics_value
        FROM events
    """


def statistics(observations_sql: str, extra_keys: str = "") -> str:
    return f"""
        SELECT metrics_id, writer_id, avg(metrics_value) AS metrics_value, 0.8::DOUBLE AS top_quantile,
               count(order_id) AS observation_count, stddev_samp(metrics_value) AS value_std,
               value_std / sqrt(nullif(observation_count, 0)) AS std_error,
               max(date_observation) AS date_observation, {extra_keys}
        FROM ({observations_sql})
        WHERE writer_id IS NOT NULL
        GROUP BY metrics_id, writer_id, {extra_keys}
    """


def scores(observations_sql: str) -> str:
    return f"SELECT {SCORE_COLUMNS} FROM ({statistics(observations_sql)})"


def signal_and_noise(min_obs_count: int | str) -> str:
    return f"""
        avg(value_std) FILTER (observation_count >= {min_obs_count}) AS mean_std,
        stddev_samp(metrics_value) FILTER (observation_count >= {min_obs_count}) AS std_mean,
        std_mean / nullif(mean_std, 0) AS signal2noise_ratio
    """


def summary(observations_sql: str, min_obs_count: int) -> str:
    return f"""
        SELECT metrics_id,
               ['customer rating metric', 'reassign rate metric', 'cancel rating metric', 'plag rate metric',
                'fine rate metric', 'event value metric', 'error rate metric'][metrics_id] AS metrics_name,
               {QUANTILES}, 1::DOUBLE AS ban_threshold, {signal_and_noise(min_obs_count)}
        FROM ({statistics(observations_sql)})
        GROUP BY metrics_id
    """


def has_changed(old: str, new: str) -> str:
    """Build the change detection predicate for two rows or structs. A null count in ``old`` means it is missing."""
    change_conditions = [
        f"abs(coalesce({old}.{column}, 0) - coalesce({new}.{column}, 0)) > 1e-8 + 1e-5 * abs(coalesce({new}.{column}, 0))"
        for column in ("metrics_value", "std_error", "top_quantile")
    ]
    return f"({old}.observation_count IS DISTINCT FROM {new}.observation_count OR {' OR '.join(change_conditions)})"


def deduplicate_versions(
    versions_sql: str, order_by: str, stored_sql: str | None = None
) -> str:
    """Build a recursive query that drops versions unchanged from the last retained one per writer and metric."""

    def build_score_struct(alias: str) -> str:
        return f"struct_pack({alias}.observation_count, {alias}.metrics_value, {alias}.std_error, {alias}.top_quantile)"

    return f"""
        WITH RECURSIVE numbered AS MATERIALIZED (
            SELECT *, row_number() OVER (PARTITION BY metrics_id, writer_id ORDER BY {order_by}) AS turn
            FROM ({versions_sql})
        ), walk AS (
            SELECT metrics_id, writer_id, 0::BIGINT AS turn, false AS is_kept, {build_score_struct("held")} AS kept
            FROM (FROM numbered WHERE turn = 1)
            LEFT JOIN ({stored_sql or "FROM numbered WHERE false"}) AS held USING (metrics_id, writer_id)
            UNION ALL
            SELECT metrics_id, writer_id, candidate.turn, {has_changed("kept", "candidate")} AS keep,
                   if(keep, {build_score_struct("candidate")}, kept)
            FROM walk JOIN numbered AS candidate USING (metrics_id, writer_id)
            WHERE candidate.turn = walk.turn + 1
        )
        SELECT * EXCLUDE (turn) FROM numbered SEMI JOIN (FROM walk WHERE is_kept) USING (metrics_id, writer_id, turn)
    """


def replay_ctes(observations_sql: str, period: str = "1 HOUR") -> str:
    """Build two CTEs: ``timed`` (observations with a timestamp) and ``cutoffs`` (snapshot cutoffs per metric)."""
    return f"""
        timed AS MATERIALIZED (FROM ({observations_sql}) WHERE date_observation IS NOT NULL),
        cutoffs AS MATERIALIZED (
            SELECT metrics_id, row_number() OVER (PARTITION BY metrics_id ORDER BY cutoff) AS snapshot_no, cutoff
            FROM (
                SELECT metrics_id, unnest(
                    range(min(date_observation) + INTERVAL {period}, max(date_observation), INTERVAL {period})
                ) AS cutoff
                FROM timed
                GROUP BY metrics_id
            )
        )
    """


def statistics_at_update_cutoffs(cutoffs: str = "cutoffs") -> str:
    """Build a query that rescores a writer from all earlier ``timed`` rows at each cutoff where they have new rows."""
    update_cutoffs_sql = f"""
        SELECT DISTINCT timed.metrics_id, writer_id, snapshot_no, cutoff
        FROM timed ASOF JOIN {cutoffs} AS at_hand ON at_hand.metrics_id = timed.metrics_id AND date_observation < cutoff
    """
    observations_sql = f"FROM ({update_cutoffs_sql}) JOIN timed USING (metrics_id, writer_id) WHERE date_observation < cutoff"
    return statistics(observations_sql, "snapshot_no, cutoff")


OBSERVATIONS = observations()
STATISTICS = statistics(OBSERVATIONS)
ERROR_EVENTS = events(7, "event_type IS NOT DISTINCT FROM 'error'")
