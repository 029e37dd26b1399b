"""Build packed training sequences from raw documents.

Run with ``spark-submit corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER``. The data directory must contain
``documents.parquet``. Packed sequence segments are written to the output directory, which must not exist yet.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from changewell.llm import stages, tables
from changewell.session import build_session

STAGES = [
    ("language_id", stages.keep_identified_languages),
    ("line_dedup", stages.strip_common_lines),
    ("near_dedup", stages.keep_one_of_near_copies),
    ("substring_dedup", stages.strip_repeated_spans),
    ("packing", stages.pack_for_training),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Filter, deduplicate and pack the documents in ``sf_dir``, returning one row per sequence segment."""
    return stages.run_stages(
        spark, tables.read_documents(spark, sf_dir), sf_dir, STAGES
    )


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate and pack a corpus for training."
    )
    parser.add_argument("data", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the packed pieces")
    args = parser.parse_args()
    run(build_session("corpus-pipeline"), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
