"""Token totals by source, language and tokenizer version, kept up to date by signed changes.

Counting a corpus anew for every change doesn't scale. A batch of inserts, deletes
and revised counts is instead summed into a few signed rows. A batch counts once its line is in
the commit log, and only the attempt that the log names counts. So a batch can be sent again after
a failure, or twice at the same time, and still counts once.

Committed batches are folded into running totals from time to time. A fold is a
table of totals and the list of batches in them, and is used once its line is in the log of folds. Reading takes the
latest fold and the few batches that came after it. A stopped fold changes nothing, and of
two folds at the same time either one is right.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

KEYS = ["source", "lang", "tokenizer"]
_TOTALS = "source string, lang string, tokenizer string, documents long, tokens long"
_COMMITS = "batch string, attempt string, committed_at timestamp"
_FOLDS = "fold string, folded_at timestamp"


def _summed(totals: DataFrame) -> DataFrame:
    return totals.groupBy(*KEYS).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))


def signed_totals(changes: DataFrame) -> DataFrame:
    """Sum ``change, source, lang, tokenizer, tokens, old_tokens`` into one signed row a key.

    ``change`` is ``insert`` (adds a document and its tokens), ``delete`` (takes both
    away) or ``revise`` (replaces ``old_tokens`` by ``tokens``). Null counts are 0, null keys are
    keys of their own, and rows with any other ``change`` are an error. Other columns are
    ignored. An empty table gives an empty table.
    """
    kind, tokens, old = F.col("change"), F.coalesce("tokens", F.lit(0)), F.coalesce("old_tokens", F.lit(0))
    unknown = F.raise_error(F.concat(F.lit("unknown change: "), F.coalesce(kind, F.lit("null"))))
    documents = F.when(kind == "insert", 1).when(kind == "delete", -1).when(kind == "revise", 0).otherwise(unknown.cast("int"))
    signed = F.when(kind == "insert", tokens).when(kind == "delete", -tokens).otherwise(tokens - old)
    return _summed(changes.select(*(F.col(k).cast("string").alias(k) for k in KEYS), documents.cast("long").alias("documents"), signed.cast("long").alias("tokens")))


def _read(spark: SparkSession, path: str, schema: str) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def _log(spark: SparkSession, path: str, time: str, **values: str) -> None:
    spark.range(1).select(*(F.lit(v).alias(k) for k, v in values.items()), F.current_timestamp().alias(time)).write.mode("append").parquet(path)


def _latest(spark: SparkSession, store: str) -> tuple[DataFrame, DataFrame, list[str]]:
    """Totals of the latest fold, the batches in them, and the attempts that count beside them."""
    last = _read(spark, f"{store}/folds", _FOLDS).orderBy(F.desc("folded_at"), "fold").first()
    totals, folded = spark.createDataFrame([], _TOTALS), spark.createDataFrame([], "batch string")
    if last:
        totals = spark.read.schema(_TOTALS).parquet(f"{store}/totals/{last.fold}")
        folded = spark.read.schema("batch string").parquet(f"{store}/folded/{last.fold}")
    commits = _read(spark, f"{store}/commits", _COMMITS).join(folded, "batch", "left_anti")
    counted = commits.groupBy("batch").agg(F.min_by("attempt", F.struct("committed_at", "attempt")).alias("attempt")).collect()
    new = spark.createDataFrame([(r.batch,) for r in counted], "batch string")
    return totals, folded.unionByName(new), [r.attempt for r in counted]


def _current(spark: SparkSession, store: str, totals: DataFrame, attempts: list[str]) -> DataFrame:
    if attempts:
        totals = totals.unionByName(spark.read.schema(_TOTALS).parquet(*(f"{store}/changes/{a}" for a in attempts)))
    return _summed(totals).where((F.col("documents") != 0) | (F.col("tokens") != 0))


def apply_changes(changes: DataFrame, store: str, batch: str, fold_after: int = 32) -> bool:
    """Commit a batch of changes to the totals under ``store``; False if that batch was committed before.

    Once ``fold_after`` batches have come since the last fold, they are folded into the running totals.
    """
    spark = changes.sparkSession
    if _read(spark, f"{store}/commits", _COMMITS).where(F.col("batch") == batch).limit(1).count():
        return False
    attempt = uuid.uuid4().hex
    signed_totals(changes).write.parquet(f"{store}/changes/{attempt}")
    _log(spark, f"{store}/commits", "committed_at", batch=batch, attempt=attempt)
    totals, batches, attempts = _latest(spark, store)
    if len(attempts) >= fold_after:
        fold = uuid.uuid4().hex
        _current(spark, store, totals, attempts).write.parquet(f"{store}/totals/{fold}")
        batches.coalesce(1).write.parquet(f"{store}/folded/{fold}")
        _log(spark, f"{store}/folds", "folded_at", fold=fold)
    return True


def token_totals(spark: SparkSession, store: str) -> DataFrame:
    """``source, lang, tokenizer, documents, tokens`` over all committed batches; keys without documents and tokens are left out.

    A store without batches gives an empty table.
    """
    totals, _, attempts = _latest(spark, store)
    return _current(spark, store, totals, attempts)
