"""Queries that run the operators with their production settings on a folder of corpus tables.

Where a query can be expressed in DuckDB, its reference SQL is defined next to it and the tests compare the results.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scorewright.llm import katz
from scorewright.llm.decontamination import flag_contamination
from scorewright.llm.embeddings import embedding_components
from scorewright.llm.lines import deduplicate_lines
from scorewright.llm.piece_models import read_piece_model
from scorewright.llm.pieces import encode_documents
from scorewright.llm.quality import fit_quality_model, score_quality
from scorewright.llm.sharding import write_shards
from scorewright.llm.simhash import simhash_components
from scorewright.llm.tables import read_table, save, scratch_path
from scorewright.storage import scratch_scope

SHARDS = 16


def _assign_fold(folds: int) -> Column:
    """Assign each document to a fold by the CRC32 of its id, so that other tools can reproduce the split."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def simhash_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hex SimHash of three-word shingles and its component at Hamming distance <= 2."""
    components = simhash_components(
        read_table(spark, folder, "documents"), shingle_words=3, radius=2
    )
    return components.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def shuffled_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shuffle the documents into 16 shards of equal row counts and return metadata for each written row."""
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1
    documents = read_table(spark, folder, "documents")
    shards = write_shards(
        documents, scratch_path(spark), SHARDS, keys=["doc_id"], size=size
    )
    return shards.select(
        "doc_id",
        size.alias("size"),
        F.crc32("text").alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def katz_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's log10 probability under a trigram model trained on 90% of the documents."""
    output_path = scratch_path(spark)
    with scratch_scope():
        corpus = katz.index_corpus(
            read_table(spark, folder, "documents"), training=_assign_fold(10) != 0
        )
        scores = katz.score_corpus(corpus, katz.fit_model(corpus, scratch_path(spark)))
        return save(
            scores.withColumn("training", ~F.col("training")).withColumnRenamed(
                "training", "held_out"
            ),
            output_path,
        )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents that contain a benchmark item, verbatim or with different numbers, names and units."""
    return flag_contamination(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return every document after removing lines that differ from an earlier line by at most one word."""
    return deduplicate_lines(
        read_table(spark, folder, "documents").select("doc_id", "text")
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's probability of being high quality, using a model trained on two thirds of the labels."""
    documents = read_table(spark, folder, "documents")
    is_held_out = _assign_fold(3) == 1
    model = fit_quality_model(
        documents, read_table(spark, folder, "labels").filter(~is_held_out)
    )
    return score_quality(documents, model).select(
        "doc_id", is_held_out.alias("held_out"), "score", "predicted"
    )


def sentencepiece_ids(
    spark: SparkSession, folder: str, model_path: str | None = None
) -> DataFrame:
    """Return each document's piece ids, whether they match ``sentencepiece``, and whether they decode to its text."""
    return encode_documents(
        read_table(spark, folder, "documents"), read_piece_model(model_path)
    )


def embedding_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vector's neighbour count at cosine similarity >= 0.95, its component and a representative flag."""
    return embedding_components(read_table(spark, folder, "embeddings"), threshold=0.95)


EMBEDDING_NEAR_DUPLICATES_SQL = """
WITH RECURSIVE usable AS (
    SELECT vec_id, embedding::DOUBLE[] AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
      AND len(list_filter(embedding, lambda x: x <> 0)) > 0
), links AS (
    SELECT a.vec_id, b.vec_id AS other
    FROM usable a JOIN usable b ON a.vec_id <> b.vec_id
    WHERE CASE WHEN len(a.vector) = len(b.vector) THEN list_cosine_similarity(a.vector, b.vector) >= 0.95 END
), reached AS (
    SELECT vec_id, vec_id AS root FROM embeddings
    UNION
    SELECT other, root FROM reached JOIN links USING (vec_id) WHERE root < other
)
SELECT vec_id,
       (SELECT count(*) FROM links WHERE links.vec_id = reached.vec_id) AS n_links,
       min(root) AS component_id,
       min(root) = vec_id AS kept
FROM reached
GROUP BY vec_id
"""
