"""Corpus pipeline stages built from the operators.

Each stage takes the session, the previous stage's output documents, and the folder containing the ``labels`` and
``benchmark`` tables. Every stage except the tokeniser returns exactly the columns of the ``documents`` table and
drops any others. Nulls pass through unchanged unless noted, text is never truncated, and empty input gives no rows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorewright.llm.decontamination import find_leaks
from scorewright.llm.lines import deduplicate_lines
from scorewright.llm.piece_models import read_piece_model
from scorewright.llm.pieces import encode_documents
from scorewright.llm.quality import fit_quality_model
from scorewright.llm.simhash import simhash_components
from scorewright.llm.tables import (
    DOCUMENT_COLUMNS,
    read_table,
    row_key,
    save,
    scratch_path,
)
from scorewright.storage import scratch_scope

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def keep_good_documents(
    spark: SparkSession, documents: DataFrame, folder: str
) -> DataFrame:
    """Fit a classifier on the labelled documents and drop rows scoring below 0.5. Duplicates get the same score."""
    model = fit_quality_model(documents, read_table(spark, folder, "labels"))
    return documents.select(*DOCUMENT_COLUMNS).filter(model.score(F.col("text")) >= 0.5)


def remove_repeated_lines(
    spark: SparkSession, documents: DataFrame, folder: str
) -> DataFrame:
    """Deduplicate lines and update ``n_chars``. Documents that become blank as a result are dropped."""
    deduplicated = deduplicate_lines(documents.select(*DOCUMENT_COLUMNS))
    is_changed = F.col("n_exact_removed") + F.col("n_near_removed") > 0
    n_chars = F.when(is_changed, F.length("text")).otherwise(F.col("n_chars"))
    filtered = deduplicated.filter(~is_changed | F.col("text").rlike(r"\S"))
    return filtered.withColumn("n_chars", n_chars).select(*DOCUMENT_COLUMNS)


def keep_one_of_each_group(
    spark: SparkSession, documents: DataFrame, folder: str
) -> DataFrame:
    """Keep the row with the smallest id (nulls first) in each near-duplicate group. Blank texts form one group."""
    keyed = documents.select(row_key().alias("key"), *DOCUMENT_COLUMNS)
    components = simhash_components(
        keyed.select(F.col("key").alias("doc_id"), "text"), shingle_words=3, radius=2
    )
    representative_keys = components.filter("doc_id = component_id").select(
        F.col("doc_id").alias("key")
    )
    representatives = keyed.join(representative_keys.hint("merge"), "key", "left_semi")
    return (
        representatives.groupBy("key")
        .agg(F.min(F.struct(*DOCUMENT_COLUMNS)).alias("row"))
        .select("row.*")
    )


def remove_benchmark_leaks(
    spark: SparkSession, documents: DataFrame, folder: str
) -> DataFrame:
    """Drop every row whose text contains a benchmark item, verbatim or re-parameterised."""
    keyed = documents.select(row_key().alias("key"), *DOCUMENT_COLUMNS)
    leaks = find_leaks(
        keyed.select(F.col("key").alias("doc_id"), "text"),
        read_table(spark, folder, "benchmark"),
    )
    contaminated_keys = save(leaks.select(F.col("doc_id").alias("key")).distinct())
    return keyed.join(contaminated_keys.hint("merge"), "key", "left_anti").drop("key")


def tokenise(
    spark: SparkSession,
    documents: DataFrame,
    folder: str,
    model_path: str | None = None,
) -> DataFrame:
    """Tokenise each row with ``encode_documents``."""
    return encode_documents(documents, read_piece_model(model_path))


def run_stages(
    spark: SparkSession, folder: str, stages: Sequence[tuple[str, Stage]]
) -> DataFrame:
    """Run named stages on a folder's ``documents``, materialising each output in the shared scratch folder."""
    documents = read_table(spark, folder, "documents")
    for name, stage in stages:
        output_path = f"{scratch_path(spark)}/{name}"
        with scratch_scope():
            documents = save(stage(spark, documents, folder), output_path)
    return documents
