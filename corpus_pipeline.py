"""Cleaning a corpus end to end: each stage reads what the one before it kept."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from geolake.llm import stages
from geolake.session import scratch_path

STAGES = [
    ("quality_rules", stages.keep_usual_documents),
    ("line_dedup", stages.remove_repeated_lines),
    ("near_dedup", stages.keep_one_of_each_group),
    ("benchmark_decontamination", stages.remove_benchmark_passages),
    ("source_mixing", stages.mix_by_source),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; each result is written and read again, so a lost executor repeats one stage at most."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = scratch_path(spark, name)
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
