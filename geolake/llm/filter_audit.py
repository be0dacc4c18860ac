"""How document filters interact: what each one removes in every order they could be applied in.

With up to five filters, a document either survives or fails each of their 32 subsets. Those 32
answers are one word: bit ``s`` is set if the document fails none of the filters in subset ``s``. The
word comes from the truth table of each filter, without a loop over subsets. Counting how often each
bit is set over all documents gives the survivors of every subset, and from those follows what any
filter removes at any place in any order. So all orders cost one pass.

The bits are counted by carry-save addition: three words become a word of sums and a word of
carries with twice the weight, which handles 32 counters at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geolake.llm.quality_rules import words_of
from geolake.session import materialize

#: Filters that one word has room for.
MAX_FILTERS = 5
_SUBSETS = np.arange(1 << MAX_FILTERS, dtype=np.uint32)
#: For each filter, the word whose bit ``s`` is set if subset ``s`` has that filter.
_TRUTH = np.array([np.sum(((_SUBSETS >> i) & 1) << _SUBSETS, dtype=np.uint32) for i in range(MAX_FILTERS)], np.uint32)


def survival_words(failed: np.ndarray) -> np.ndarray:
    """The word of each document, from the bits of the filters that it fails."""
    words = np.full(len(failed), 0xFFFFFFFF, np.uint32)
    for i, truth in enumerate(_TRUTH):
        words &= np.where((failed >> i) & 1, ~truth, np.uint32(0xFFFFFFFF))
    return words


def _by_owner(words: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(owner, kind="stable")
    return words[order], owner[order]


def positional_counts(words: np.ndarray, owner: np.ndarray, owners: int) -> np.ndarray:
    """How many of each owner's words have each bit set, as an array of ``owners`` rows and 32 columns."""
    counts, weight = np.zeros((owners, 32), np.int64), 1
    while len(words):
        carries = []
        while True:
            words, owner = _by_owner(words, owner)
            sizes = np.bincount(owner, minlength=owners)
            place = np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            threes = place < (sizes - sizes % 3)[owner]
            if not threes.any():
                break
            a, b, c = words[threes].reshape(-1, 3).T
            whose = owner[threes][::3]
            carries.append(((a & b) | (c & (a ^ b)), whose))
            words, owner = np.r_[a ^ b ^ c, words[~threes]], np.r_[whose, owner[~threes]]
        # At most two words of each owner are left.
        np.add.at(counts, owner, weight * ((words[:, None] >> np.arange(32, dtype=np.uint32)) & 1).astype(np.int64))
        words, owner = (np.concatenate(x) for x in zip(*carries)) if carries else (words[:0], owner[:0])
        weight *= 2
    return counts


def _count_survivors(labels: list[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = pc.dictionary_encode(batch["part"])
            owner, n = parts.indices.to_numpy(), len(parts.dictionary)
            words = survival_words(batch["failed"].to_numpy())
            counts = [positional_counts(words, owner, n)]
            for label in labels:
                chosen = batch[label].to_numpy(zero_copy_only=False)
                counts.append(positional_counts(words[chosen], owner[chosen], n))
            columns = [parts.dictionary.take(pa.array(np.repeat(np.arange(n), 32))), pa.array(np.tile(np.arange(32, dtype=np.int32), n))]
            yield pa.RecordBatch.from_arrays([*columns, *(pa.array(c.ravel()) for c in counts)], names=["part", "subset", "survivors", *labels])

    return run


def subset_survivors(rows: DataFrame, labels: list[str]) -> DataFrame:
    """``part, subset, survivors`` and a count for each label: documents that fail no filter of the subset.

    ``rows`` has a ``part``, ``failed`` (the sum of ``2**i`` over the filters ``i`` that the document fails) and
    a boolean column for each label. All 32 subsets are returned for each part, those of filters that don't exist too.
    """
    schema = ", ".join(["part string", "subset int", *(f"{name} long" for name in ["survivors", *labels])])
    counted = rows.select("part", "failed", *labels).mapInArrow(_count_survivors(labels), schema)
    return counted.groupBy("part", "subset").agg(*(F.sum(name).alias(name) for name in ["survivors", *labels]))


def effects_by_order(survivors: DataFrame, filters: str, labels: list[str]) -> DataFrame:
    """What each filter does at each place of each order: one row per part, order and step.

    ``filters`` has one letter for each filter, in the order of their bits. ``kept`` and ``removed`` count documents after and
    at this step, ``redundant`` those that fail this filter but were removed earlier, ``unique_fails`` those that fail
    only this filter, and ``<label>_lost`` those with the label that are removed here. ``shapley`` is the filter's
    ``removed`` summed over all orders: divided by the number of orders, its fair share of all removals.
    """
    if not 0 < len(filters) <= MAX_FILTERS or len(set(filters)) < len(filters):
        raise ValueError(f"between 1 and {MAX_FILTERS} different letters are needed, not {filters!r}")
    bit = F.create_map(*(F.lit(x) for i, name in enumerate(filters) for x in (name, 1 << i)))
    by_subset = F.map_from_entries(F.collect_list(F.struct("subset", F.struct("survivors", *labels))))
    parts = survivors.groupBy("part").agg(by_subset.alias("of"))
    orders = F.lit(["".join(order) for order in permutations(filters)])
    steps = parts.select("part", "of", F.explode(orders).alias("filter_order")).select("*", F.explode(F.sequence(F.lit(1), F.lit(len(filters)))).alias("step"))
    earlier = F.aggregate(F.split(F.expr("left(filter_order, step - 1)"), ""), F.lit(0), lambda bits, name: bits + F.coalesce(bit[name], F.lit(0)))
    steps = steps.withColumns({"filter": F.expr("substring(filter_order, step, 1)"), "earlier": earlier}).withColumn("own", bit[F.col("filter")])
    everything = (1 << len(filters)) - 1
    of = lambda subset: F.col("of")[subset]
    before, after = of(F.col("earlier")), of(F.col("earlier") + F.col("own"))
    removed = before["survivors"] - after["survivors"]
    counted = steps.select(
        "part",
        "filter_order",
        "step",
        "filter",
        after["survivors"].alias("kept"),
        removed.alias("removed"),
        (of(F.lit(0))["survivors"] - of(F.col("own"))["survivors"] - removed).alias("redundant"),
        (of(everything - F.col("own"))["survivors"] - of(F.lit(everything))["survivors"]).alias("unique_fails"),
        *((before[label] - after[label]).alias(f"{label}_lost") for label in labels),
    )
    return counted.withColumn("shapley", F.sum("removed").over(Window.partitionBy("part", "filter"))).drop("filter")


def text_filters(text: Column, words: Column) -> list[Column]:
    """Whether a text fails each of four rules: too short, too repetitive, too many capitals, or with symbols of markup and code."""
    capitals = F.length(text) - F.length(F.regexp_replace(text, "[A-Z]+", ""))
    return [F.size(words) < 50, 100 * F.size(F.array_distinct(words)) < 65 * F.size(words), 100 * capitals > 5 * F.length(text), text.rlike("[#$%&*|]")]


def audit_text_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Effects of the four ``text_filters`` (A to D) and of removing exact copies (E) for each source; see ``effects_by_order``.

    E fails a document if any document with a smaller ``doc_id`` has the same text, whether that one is removed or not.
    ``labels`` marks documents by ``doc_id`` as good (``quality`` 1) and toxic (``toxic`` 1); documents without labels are neither.

    A null text is empty, and a null source is the source "". Rows that repeat a ``doc_id`` each count, and don't
    make each other copies. A row without ``doc_id`` is a copy if its text has a row with one. Other columns are
    ignored. An empty table gives an empty table.
    """
    text = F.coalesce("text", F.lit(""))
    failed = sum((F.when(fails, 1 << i).otherwise(0) for i, fails in enumerate(text_filters(F.col("text"), F.col("words")))), F.lit(0))
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("source", F.lit("")).alias("part"), text.alias("text"), words_of(text).alias("words"))
    measured = materialize(texts.select("doc_id", "part", F.unhex(F.sha2("text", 256)).alias("digest"), failed.alias("failed")), "failed-filters")

    firsts = measured.groupBy("digest").agg(F.min("doc_id").alias("first_id")).select(F.col("digest").alias("of"), "first_id")
    is_first = F.col("doc_id").eqNullSafe(F.col("first_id")) & (F.col("digest") == F.col("of"))
    marks = labels.groupBy(F.col("doc_id").alias("labelled")).agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    marked = measured.join(firsts, is_first, "left").join(marks, F.col("doc_id") == F.col("labelled"), "left")
    rows = marked.select(
        "part",
        (F.col("failed") + F.when(F.col("of").isNull(), 16).otherwise(0)).alias("failed"),
        *(F.coalesce(name, F.lit(False)).alias(name) for name in ("good", "toxic")),
    )
    return effects_by_order(subset_survivors(rows, ["good", "toxic"]), "ABCDE", ["good", "toxic"])
