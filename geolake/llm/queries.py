"""Ready-to-run jobs over a folder of text tables, one function per job."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geolake.llm import (
    collocations,
    decontamination,
    exact_duplicates,
    filter_audit,
    language_model,
    line_duplicates,
    mixing,
    near_duplicates,
    passages,
    quality_classifier,
    quality_rules,
)
from geolake.session import scratch_path


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def documents_without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove passages of 20 words and more that repeat earlier text; digest of what is left of each document."""
    kept = passages.remove_repeated_passages(_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def document_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Judge every document by repetition, length and its distance from its language."""
    return quality_rules.judge_quality(_table(spark, folder, "documents"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How often a mix of one and a half times the corpus takes each document, with weights 3, 1, 2 in turn."""
    docs = _table(spark, folder, "documents")
    return mixing.mix_sources(docs, mixing.cycling_weights(docs, (3.0, 1.0, 2.0)))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document lie in passages of the benchmark, and from which items."""
    found = decontamination.find_benchmark_passages(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    spans, words = F.col("spans"), F.col("n_words")
    return found.select(
        F.col("row.doc_id").alias("doc_id"),
        "n_words",
        decontamination.hit_words(spans).alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        decontamination.is_contaminated(spans, words).alias("contaminated"),
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near-duplicates that each document belongs to."""
    return near_duplicates.near_duplicate_classes(_table(spark, folder, "documents"))


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The lines of each document that are like an earlier line of the corpus."""
    return line_duplicates.find_repeated_lines(_table(spark, folder, "documents"))


def _id_remainder() -> Column:
    """The remainder by five of a checksum of the id, which deals documents into folds."""
    return F.crc32(F.col("doc_id").cast("string")) % 5


def document_quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document's quality with a network that learned from four fifths of the labels."""
    labels = _table(spark, folder, "labels").where(_id_remainder() != 0)
    scores = quality_classifier.score_quality(_table(spark, folder, "documents"), labels)
    return scores.select("doc_id", (_id_remainder() == 0).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """The log10 probability of every document under a model learned from four fifths of them."""
    scored = language_model.score_texts(_table(spark, folder, "documents"), _id_remainder() != 1)
    return scored.withColumn("held_out", _id_remainder() == 1)


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five document filters remove from each source, at each place of every order they could be applied in."""
    return filter_audit.audit_text_filters(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 phrases of each language that occur most often as a whole, compared with their parts."""
    return collocations.top_collocations(_table(spark, folder, "documents"))


def exact_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents stay when exact copies go, found with a new digest index."""
    index = f"text_digests_{uuid.uuid4().hex[:12]}"
    exact_duplicates.open_index(spark, index, scratch_path(spark, index))
    found = exact_duplicates.deduplicate(_table(spark, folder, "documents"), index)
    return found.withColumn("text_sha256", F.lower(F.hex("digest"))).drop("digest")
