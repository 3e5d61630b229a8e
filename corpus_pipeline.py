"""Prepare raw documents for training: filter, deduplicate, decontaminate and pack."""

from pyspark.sql import DataFrame, SparkSession

from lakeloom.llm import stages
from lakeloom.llm.documents import materialize_and_release_shuffle
from lakeloom.llm.tables import read_table

STAGES = [
    ("quality_rules", stages.filter_by_rules),
    ("simhash_near_dedup", stages.keep_one_per_group),
    ("suffix_array_dedup", stages.cut_repeated_passages),
    ("benchmark_decontamination", stages.drop_contaminated),
    ("packing", stages.pack),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return packed sequences from the `documents` table, materializing each stage's output in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize_and_release_shuffle(stage(spark, docs, sf_dir), name)
    return docs
