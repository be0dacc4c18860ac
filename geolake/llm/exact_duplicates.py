"""Removing exact copies against a lasting index of text digests.

The index is a table with one row for each different text seen so far, bucketed and sorted
by the text's digest. A batch of new documents is reduced to one row a digest, compared with the
index by a sort-merge anti-join that moves only the new rows, and what is new is appended. A
corpus can so grow for years without its old texts being read again.

Running a batch again gives the same answer, as the index names the document that stays
for each text: after a failure, or a lost answer, send the same batch again. Everything is a DataFrame expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geolake.model import quote
from geolake.session import materialize

#: White space that isn't one single space already.
_UNEVEN_SPACE = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"
#: Parts that a group of copies is dealt into, so that no task gets a large group whole.
_PARTS = 256


def text_digest(text: Column) -> Column:
    """SHA-256 of the text with each run of ASCII white space as one space; null counts as empty."""
    return F.unhex(F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), _UNEVEN_SPACE, " "), 256))


def open_index(spark: SparkSession, table: str, path: str, buckets: int | None = None) -> None:
    """Make the index at ``path`` known as ``table``, creating it if there is none.

    ``buckets`` is fixed when the index is created and must be the same each time it is opened; it defaults to the
    session's number of shuffle partitions. Choose it for the size the index will grow to, at about 40 bytes a text.
    """
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    location = path.replace("'", "\\'")
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {quote(table)} (digest binary, keep_id bigint) USING parquet "
        f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{location}'"
    )


def deduplicate(docs: DataFrame, table: str) -> DataFrame:
    """``doc_id, keep_id, group_size, kept, digest`` for each document, and add new texts to the index ``table``.

    ``keep_id`` is the document that stays for that text: the one in the index, or else the one with the
    smallest ``doc_id`` in ``docs``. ``group_size`` counts the rows of ``docs`` with that text.

    Rows without a ``doc_id`` are left out. A row that repeats a ``doc_id`` with the same text counts in
    ``group_size`` and is kept or not like the other. Other columns are ignored. An empty table gives an empty table.
    """
    spark = docs.sparkSession
    rows = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), text_digest(F.col("text")).alias("digest"))
    rows = materialize(rows.withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(_PARTS)).cast("int")), "digests")
    parts = rows.groupBy("digest", "part").agg(F.count("*").alias("n"), F.min("doc_id").alias("first_id"))
    groups = materialize(parts.groupBy("digest").agg(F.sum("n").alias("group_size"), F.min("first_id").alias("first_id")), "digest-groups")

    new = groups.join(spark.table(quote(table)).hint("merge"), "digest", "left_anti")
    new.select("digest", F.col("first_id").alias("keep_id")).write.insertInto(quote(table))
    spark.catalog.refreshTable(quote(table))

    staying = spark.table(quote(table)).groupBy("digest").agg(F.min("keep_id").alias("keep_id"))
    answers = groups.join(staying.hint("merge"), "digest").select("digest", "keep_id", "group_size")
    # A text's answer goes to each part that has rows of it: to all parts for a large group, to one for a text without copies.
    placed = parts.select("digest", "part").join(answers, "digest")
    return rows.join(placed, ["digest", "part"]).select("doc_id", "keep_id", "group_size", (F.col("doc_id") == F.col("keep_id")).alias("kept"), "digest")


# SQL (DuckDB) stating the result for a table ``documents`` and a new index.
EXACT_DUPLICATES_SQL = r"""
WITH d AS (
  SELECT doc_id, sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g')) AS text_sha256 FROM documents WHERE doc_id IS NOT NULL
)
SELECT doc_id, min(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size, doc_id = min(doc_id) OVER same AS kept, text_sha256
FROM d WINDOW same AS (PARTITION BY text_sha256)
"""
