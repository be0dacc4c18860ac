"""Stages of the corpus pipeline: each takes documents and returns those that go on.

All stages but the last return the columns they were given. ``n_chars``, where there is one, follows
the text. Documents without an id go no further than the first stage, and an empty table stays empty.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geolake.llm import decontamination, line_duplicates, mixing, near_duplicates, quality_rules
from geolake.llm.quality_rules import words_of


def _with_text(docs: DataFrame, text: Column) -> DataFrame:
    changed = docs.withColumn("text", text)
    return changed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else changed


def keep_usual_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    kept = quality_rules.judge_quality(docs).where("kept").select("doc_id").distinct()
    return docs.join(kept, "doc_id", "left_semi")


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut lines that are like an earlier line; a document without a word left goes."""
    found = line_duplicates.repeated_line_numbers(docs).where("repeated").groupBy("doc_id").agg(F.collect_set("line").alias("__removed"))
    numbers = lambda lines: F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), "__removed")
    left = line_duplicates.with_lines(F.col("text"), lambda lines: F.transform(numbers(lines), lambda i: F.get(lines, i)))
    joined = docs.join(found, "doc_id", "left")
    cut = _with_text(joined, F.when(F.col("__removed").isNull(), F.col("text")).otherwise(F.array_join(left, "\n")))
    return cut.where(F.size(words_of(F.col("text"))) > 0).select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of each group of near-duplicates."""
    firsts = near_duplicates.near_duplicate_classes(docs).select(F.col("class_id").alias("doc_id")).distinct()
    return docs.join(firsts, "doc_id", "left_semi")


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that are largely benchmark text and cut stray benchmark passages from the others."""
    found = decontamination.find_benchmark_passages(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    clean = found.where(~decontamination.is_contaminated(F.col("spans"), F.col("n_words"))).select("row.*", F.col("spans").alias("__spans"))
    return _with_text(clean, decontamination.without_spans(F.col("text"), F.col("__spans"))).select(*docs.columns)


def mix_by_source(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat each document as often as the mix of sources takes it; ``repetition`` counts from 1."""
    copies = mixing.mix_sources(docs, mixing.cycling_weights(docs, (3.0, 1.0, 2.0))).where("copies > 0").groupBy("doc_id").agg(F.max("copies").alias("__copies"))
    return docs.join(copies, "doc_id").select(*docs.columns, F.explode(F.sequence(F.lit(1), "__copies")).alias("repetition"))
