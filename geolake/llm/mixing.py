"""Mixing sources to target weights by capped water-filling, within a limit of repetitions.

Every source gets its weight's share of the mix, but no more than a set number of
passes over its own words. What a clamped source can't take is shared out again by
weight until no source is above its limit. Documents are then drawn whole: each one
as often as the source's passes say, and some once more for the fraction that is left.
Those are picked at even steps from a random start among documents of like size, so every
document has the same chance, however long it is, and the drawn words follow the target
closely. Everything is a DataFrame expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geolake.llm.quality_rules import words_of
from geolake.session import materialize

#: Documents whose fractional repetitions are settled together.
_GROUP = 256
#: Different random starts of a group.
_STARTS = 1 << 20
#: Up to this many sources, their targets are broadcast (under 100 bytes for each size class, of which there are a few dozen at most).
_BROADCAST_SOURCES = 20_000


def _join_key() -> dict[str, Column]:
    """Columns that stand for a source in joins: a flag for null and the text."""
    return {"no_source": F.col("source").isNull(), "source_key": F.coalesce("source", F.lit(""))}


def water_fill(sources: DataFrame, budget: Column, max_epochs: float = 2.0) -> DataFrame:
    """Add ``target`` to ``source, source_size, weight``: ``budget`` shared by weight, each at most ``max_epochs`` sizes.

    Clamping a source raises the level, target per weight, of all others. Ordered by the
    level at which each is full, the first source that stays below its limit sets the final level.
    Null and negative weights count as 0. If all sources together can't take the budget, all are full.
    """
    weight = F.greatest(F.coalesce(F.col("weight").cast("double"), F.lit(0.0)), F.lit(0.0))
    full = F.col("source_size") * F.lit(float(max_epochs))
    rows = sources.withColumns({"weight": weight, "full": full}).withColumn("full_at", F.when(F.col("weight") > 0, F.col("full") / F.col("weight")))
    everything = Window.partitionBy()
    order = everything.orderBy(F.col("full_at").asc_nulls_last(), F.col("source").asc_nulls_last())
    before = F.coalesce(F.sum(F.when(F.col("weight") > 0, F.col("full"))).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    rest = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    rows = rows.withColumns({"level": F.when(F.col("weight") > 0, (budget - before) / rest), "place": F.row_number().over(order)})
    level = F.min(F.when(F.col("full_at") >= F.col("level"), F.struct("place", "level"))).over(everything)["level"]
    return rows.withColumn("target", F.least("full", F.coalesce(level * F.col("weight"), F.when(F.col("weight") > 0, F.col("full")), F.lit(0.0)))).drop("full", "full_at", "level", "place")


def _drawn(rate: Column, start: Column) -> Column:
    """For a group's documents, in order: how often each is taken, ``rate`` times on average over all ``start`` from 0 to 1."""
    return F.transform("docs", lambda doc, i: F.struct(doc.alias("doc"), (F.floor(start + (i + 1) * rate) - F.floor(start + i * rate)).cast("int").alias("copies")))


def mix_sources(docs: DataFrame, weights: DataFrame, share: float = 1.5, max_epochs: float = 2.0, seed: int = 0) -> DataFrame:
    """How often the mix takes each document: ``doc_id, source, size, source_size, target, copies, taken``.

    ``weights`` has a ``source`` and a ``weight``; the mix holds ``share`` times all words.
    ``copies`` is the source's target over its size, rounded down or up at random so that it is
    right on average for each document and the drawn words come close to the target; ``taken``
    is ``copies`` times ``size``. The same seed and rows give the same mix, however they are partitioned.

    A null text has size 0. A null source is a source of its own, as is each that
    ``weights`` lacks, with weight 0. Repeated rows each count. An empty table gives an
    empty table. Other columns are ignored.
    """
    sized = docs.select(F.col("doc_id").cast("long"), F.col("source").cast("string"), F.size(words_of(F.col("text"))).cast("long").alias("size"))
    sized = sized.withColumn("scale", F.floor(F.log2(F.col("size") + 1)))
    classes = materialize(sized.groupBy("source", "scale").agg(F.sum("size").alias("n_words"), F.count("*").alias("n_docs")), "size-classes")
    totals = classes.groupBy("source").agg(F.sum("n_words").alias("source_size"))
    weighted = totals.join(weights.select(F.col("source").alias("of"), "weight"), F.col("source").eqNullSafe(F.col("of")), "left").drop("of")
    budget = F.lit(float(share)) * F.sum("source_size").over(Window.partitionBy())
    targets = water_fill(weighted.withColumn("budget", budget), F.col("budget"), max_epochs).select(*(c.alias(n) for n, c in _join_key().items()), "source_size", "target")
    # Long documents are few, so their groups are formed by their own number and not by that of all documents.
    classes = classes.select(*(c.alias(n) for n, c in _join_key().items()), "scale", "n_docs").join(targets, ["no_source", "source_key"])
    if totals.count() <= _BROADCAST_SOURCES:
        classes = F.broadcast(classes)
    rows = sized.withColumns(_join_key()).join(classes, ["no_source", "source_key", "scale"])
    shuffled = F.xxhash64(F.lit(seed), "doc_id")
    order = F.struct((-F.col("size")).alias("longest_first"), shuffled.alias("at"), "doc_id", "source", "size")
    part = F.pmod(shuffled, F.ceil(F.col("n_docs") / _GROUP))
    start = F.pmod(F.xxhash64(F.lit(seed), "source_key", "no_source", "scale", "part"), F.lit(_STARTS)) / _STARTS
    groups = (
        rows.groupBy("no_source", "source_key", "scale", "source_size", "target", part.alias("part"))
        .agg(F.sort_array(F.collect_list(order)).alias("docs"))
        .withColumns({"rate": F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0), "start": start})
    )
    return groups.select("source_size", "target", F.explode(_drawn(F.col("rate"), F.col("start"))).alias("row")).select(
        "row.doc.doc_id", "row.doc.source", "row.doc.size", "source_size", "target", "row.copies", (F.col("row.doc.size") * F.col("row.copies")).alias("taken")
    )


def cycling_weights(docs: DataFrame, weights: tuple[float, ...]) -> DataFrame:
    """``source, weight``: the given weights over and over, for sources in code-point order with null last."""
    rank = F.row_number().over(Window.partitionBy().orderBy(F.col("source").asc_nulls_last())) - 1
    return docs.select(F.col("source").cast("string")).distinct().select("source", F.get(F.array(*map(F.lit, weights)), F.pmod(rank, F.lit(len(weights)))).alias("weight"))
