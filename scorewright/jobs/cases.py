"""Select plagiarised drafts by writers with high plagiarism rates for manual review."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorewright.config import MIN_OBS_COUNT, DateRange, Rules
from scorewright.metrics import PLAGIARISM_RATE
from scorewright.metrics.plagiarism import CHECK_SORT_COLUMNS, extract_plagiarism
from scorewright.scoring import summarise, writer_statistics
from scorewright.sinks import ResultStore
from scorewright.sources import Sources
from scorewright.storage import materialize


def plagiarism_cases(
    sources: Sources,
    store: ResultStore,
    dates: DateRange = DateRange(),
    rules: Rules = Rules(),
    min_obs_count: int = MIN_OBS_COUNT,
) -> DataFrame:
    """Upsert the plagiarism summary and return the failed checks of writers above the stored 80th percentile.

    Each row contains the deciding check, the draft's ``words_count``, the maximum ``pages`` among the essays for which
    the draft meets the completeness threshold, and the writer's plagiarism rate and observation count.
    """
    check_results = materialize(
        PLAGIARISM_RATE.label(
            extract_plagiarism(sources, dates, rules), *CHECK_SORT_COLUMNS
        )
    )
    statistics = materialize(writer_statistics(check_results))
    store.upsert_summaries(summarise(statistics, [PLAGIARISM_RATE], min_obs_count))
    summary = store.summary_of(PLAGIARISM_RATE)
    q80 = F.lit(summary and summary.q80).cast("double")

    rates = statistics.selectExpr(
        "writer_id", "metrics_value AS plagiarism_rate", "observation_count"
    )
    draft_columns = [
        "writer_id",
        "order_id",
        "revision_id",
        "external_percent",
        "date_observation",
        "words_count",
    ]
    completeness = F.try_divide(
        "words_count", F.col("pages") * float(rules.words_per_page)
    )
    return (
        check_results.filter("metrics_value = 1")
        .join(rates.filter(F.col("plagiarism_rate") > q80), "writer_id")
        .join(
            sources["revisions"].selectExpr("id AS revision_id", "words_count"),
            "revision_id",
        )
        .join(sources["products"].select("order_id", "pages").distinct(), "order_id")
        .filter(completeness >= rules.min_completeness)
        .groupBy(*draft_columns, "plagiarism_rate", "observation_count")
        .agg(F.max("pages").alias("pages"))
        .select(
            *draft_columns,
            "pages",
            "plagiarism_rate",
            "observation_count",
            q80.alias("q80"),
        )
    )
