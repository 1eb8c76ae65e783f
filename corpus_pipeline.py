"""Build packed training sequences from raw documents.

Stages: language filtering, quality filtering, near-duplicate removal, benchmark decontamination and sequence packing.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from flatscope.llm import stages
from flatscope.session import session_builder
from flatscope.storage.scratch import materialize

STAGES = [
    ("language_id", stages.filter_language),
    ("quality_classifier", stages.filter_quality),
    ("simhash_near_dedup", stages.drop_near_duplicates),
    ("benchmark_decontamination", stages.decontaminate),
    ("packing", stages.pack),
]


def run(spark: SparkSession, input_dir: str) -> DataFrame:
    """Run the stages on the ``documents`` table, materializing each result in the shared checkpoint directory."""
    docs = stages.read_table(spark, input_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, input_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "input_dir", help="folder of the tables documents, labels and benchmark"
    )
    parser.add_argument("output_dir", help="new folder for the pieces of the sequences")
    options = parser.parse_args()
    run(session_builder().getOrCreate(), options.input_dir).write.parquet(
        options.output_dir
    )
