"""Convert raw documents to training tokens: filter by quality, deduplicate, decontaminate and tokenise.

Run it as ``corpus_pipeline.py TABLES OUTPUT``, directly or under spark-submit.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from scorewright import build_session
from scorewright.llm import stages

STAGES = [
    ("quality_classifier", stages.keep_good_documents),
    ("line_dedup", stages.remove_repeated_lines),
    ("simhash_near_dedup", stages.keep_one_of_each_group),
    ("benchmark_decontamination", stages.remove_benchmark_leaks),
    ("sentencepiece_encoding", stages.tokenise),
]


def run(spark: SparkSession, input_dir: str) -> DataFrame:
    """Run all stages on the tables in ``input_dir`` and return the token ids of the remaining documents."""
    return stages.run_stages(spark, input_dir, STAGES)


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training tokens."
    )
    parser.add_argument(
        "tables",
        help="folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="new folder for the piece ids")
    arguments = parser.parse_args()
    run(build_session("corpus pipeline"), arguments.tables).write.parquet(
        arguments.output
    )


if __name__ == "__main__":
    main()
