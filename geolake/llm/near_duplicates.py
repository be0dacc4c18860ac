"""Grouping near-duplicate documents: ProbMinHash signatures, banding and exact verification.

A document is a weighted set of five-word shingles. Each shingle visits the registers
of the signature in an order and at times of its own, as the arrivals of a process
whose rate is the shingle's weight; a register keeps its first visitor. Two
signatures agree in a register with the probability Jaccard similarity of the two
sets. Texts that repeat shingles get a second signature with all weights 1, since verification
compares plain sets: a passage repeated in only one of two texts must not keep them apart. A shingle stops once all registers have earlier visitors, so long texts cost
little more than one visit per shingle.

Documents that agree in a whole band of registers are candidates. Within a band's bucket each is
first compared with one pivot only, so a bucket of n copies costs n comparisons. Only
documents of a bucket that are still in different groups afterwards are compared with each other, and of
those only pairs that share one of their rarest shingles, as similar texts must.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geolake.llm.words import Words, mix, split_words, text_slices, window_hashes, window_starts
from geolake.operators.components import connected_components
from geolake.session import materialize

_STEP = np.uint64(0x9E3779B97F4A7C15)


def shingles(words: Words, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, hash and count of each distinct shingle; a text shorter than ``width`` words is one shingle."""
    hashes, text = words.hashes(), words.text_of_word()
    at = window_starts(words, width)
    short = np.flatnonzero((words.counts > 0) & (words.counts < width))
    ends = np.zeros(0, np.uint64)
    if len(short):
        order = np.arange(len(hashes), dtype=np.uint64) - words.offsets[text].astype(np.uint64)
        sums = np.r_[np.uint64(0), np.cumsum(mix(hashes + order * _STEP))]
        ends = mix(sums[words.offsets[short + 1]] - sums[words.offsets[short]])
    owner = np.r_[text[at], short]
    values = np.r_[window_hashes(hashes, width)[at] if len(at) else ends[:0], ends]
    # Text and hash share one sort key. The texts can be the lines of one long document, so their number has no fixed bound.
    bits = max(20, len(words.counts).bit_length())
    _, first, counts = np.unique(owner.astype(np.uint64) << np.uint64(64 - bits) | values >> np.uint64(bits), return_index=True, return_counts=True)
    return owner[first], values[first], counts


def prob_min_hash(text: np.ndarray, element: np.ndarray, weight: np.ndarray, texts: int, registers: int) -> np.ndarray:
    """The first element to reach each register, for every text; ``registers`` is a power of two."""
    first = np.full(texts * registers, np.inf)
    owner = np.zeros(texts * registers, np.uint64)
    stride, offset = mix(element ^ _STEP) | np.uint64(1), mix(element + _STEP)
    time = np.zeros(len(element))
    for visit in range(registers):
        drawn = mix(element + np.uint64((visit + 2) * int(_STEP) % 2**64))
        waits = -np.log((drawn >> np.uint64(11)).astype(float) * 2.0**-53 + 2.0**-54)
        # An element reaches its registers without repetition, so its rate falls as fewer are left.
        time = time + waits * registers / (weight * (registers - visit))
        register = text * registers + ((stride * np.uint64(visit) + offset) % np.uint64(registers)).astype(np.int64)
        np.minimum.at(first, register, time)
        won = first[register] == time
        owner[register[won]] = element[won]
        early = time < first.reshape(texts, registers).max(axis=1)[text]
        text, element, weight, time, stride, offset = (x[early] for x in (text, element, weight, time, stride, offset))
        if not len(text):
            break
    return owner.reshape(texts, registers)


def _keys_of_bands(signature: np.ndarray, rows: int) -> np.ndarray:
    """A key for each band of ``rows`` registers, for every text."""
    keys = np.tile(np.arange(signature.shape[1] // rows, dtype=np.uint64), (len(signature), 1))
    for row in range(rows):
        keys = mix(keys * _STEP + signature[:, row::rows])
    return keys


def _band_keys(width: int, bands: int, rows: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in text_slices(batches, "text", 2 << 20):
            words = split_words(table["text"])
            text, element, counts = shingles(words, width)
            plain = _keys_of_bands(prob_min_hash(text, element, np.ones(len(text)), len(table), bands * rows), rows)
            # Without repeated shingles both signatures are equal.
            repeats = np.bincount(text, counts > 1, len(table)) > 0
            own = repeats[text]
            weighted = _keys_of_bands(prob_min_hash((np.cumsum(repeats) - 1)[text[own]], element[own], 1 + np.log(counts[own]), int(repeats.sum()), bands * rows), rows)
            both = np.concatenate([plain, np.zeros_like(plain)], axis=1)
            both[repeats, bands:] = weighted
            used = np.repeat(np.stack([words.counts > 0, repeats], axis=1), bands, axis=1)
            bounds = np.r_[0, np.cumsum(used.sum(axis=1))].astype(np.int32)
            flat = pa.array(both[used].view(np.int64))
            yield pa.RecordBatch.from_arrays([table["doc_id"].combine_chunks(), table["copy_key"].combine_chunks(), pa.ListArray.from_arrays(pa.array(bounds), flat)], names=["doc_id", "copy_key", "keys"])

    return run


def _shingle_rows(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in text_slices(batches, "text", 1 << 20):
            text, values, _ = shingles(split_words(table["text"]), width)
            size = np.bincount(text, minlength=len(table))[text]
            yield pa.RecordBatch.from_arrays([table["doc_id"].combine_chunks().take(pa.array(text)), pa.array(size), pa.array(values.view(np.int64))], names=["doc_id", "size", "shingle"])

    return run


def can_match(least: float) -> Column:
    """Whether two sets can be similar if a shared element, at ``place`` and ``place_v`` of them in order, is the first they share."""
    size, size_v = F.col("size"), F.col("size_v")
    common = least / (1 + least) * (size + size_v) - 1e-9
    return (F.least(size - F.col("place"), size_v - F.col("place_v")) >= common) & (F.least(size, size_v) >= least * F.greatest(size, size_v))


def _pairs_apart(texts: DataFrame, groups: DataFrame, width: int, least: float) -> DataFrame:
    """Pairs ``u, v`` of texts in different groups that share a shingle early enough to be similar, rare shingles first."""
    rows = materialize(texts.mapInArrow(_shingle_rows(width), "doc_id long, size long, shingle long"), "shingles-apart")
    counted = rows.join(rows.groupBy("shingle").agg(F.count("*").alias("n")), "shingle")
    place = F.row_number().over(Window.partitionBy("doc_id").orderBy("n", "shingle")) - 1
    prefixes = counted.withColumn("place", place).where((F.col("n") > 1) & (F.col("place") <= (1 - least) * F.col("size") + 1e-9))
    prefixes = materialize(prefixes.join(groups.withColumnRenamed("node", "doc_id"), "doc_id"), "prefixes-apart")
    others = prefixes.select("shingle", *(F.col(c).alias(f"{c}_v") for c in ("doc_id", "size", "place", "component")))
    pairs = prefixes.join(others, "shingle").where((F.col("component") < F.col("component_v")) & can_match(least))
    return pairs.select(F.col("doc_id").alias("u"), F.col("doc_id_v").alias("v")).distinct()


def _similar(width: int, least: float):
    """Keep pairs whose shingle sets have a Jaccard similarity of at least ``least``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in text_slices(batches, "text_u", 1 << 20):
            keys = []
            for name in ("text_u", "text_v"):
                text, values, _ = shingles(split_words(table[name]), width)
                keys.append(text.astype(np.uint64) << np.uint64(44) | values >> np.uint64(20))
            size = lambda x: np.bincount((x >> np.uint64(44)).astype(np.int64), minlength=len(table))
            both = size(np.intersect1d(*keys, assume_unique=True))
            alike = both >= least * (size(keys[0]) + size(keys[1]) - both)
            yield from table.select(["u", "v"]).filter(pa.array(alike)).combine_chunks().to_batches()

    return run


def similar_pairs(pairs: DataFrame, texts: DataFrame, width: int, least: float) -> DataFrame:
    """The pairs ``u, v`` of ids in ``texts`` whose shingle sets have a Jaccard similarity of at least ``least``."""
    side = lambda name: texts.select(F.col("doc_id").alias(name), F.col("text").alias(f"text_{name}"))
    return pairs.join(side("u"), "u").join(side("v"), "v").select("u", "v", "text_u", "text_v").mapInArrow(_similar(width, least), "u long, v long")


def near_duplicate_classes(docs: DataFrame, width: int = 5, least: float = 0.8, bands: int = 16, rows: int = 4) -> DataFrame:
    """``doc_id, class_id``: documents linked by a similarity of at least ``least`` share a class.

    Similarity is the Jaccard similarity of the sets of ``width``-word shingles; a class is all documents
    that links connect, and its id is the smallest ``doc_id`` in it. Equal texts always share a
    class. A pair at a similarity of 0.8 shares a bucket with a chance of 99.98%, a closer one almost surely.

    A null or empty text has no shingles and is a class of its own. A text of fewer than ``width``
    words is one shingle. Rows without a ``doc_id`` are left out; rows that repeat one give
    one row each. Other columns are ignored. An empty table gives an empty table.
    """
    texts = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text")
    keyed = texts.select("doc_id", F.md5("text").alias("copy_key"), "text")
    signed = materialize(keyed.mapInArrow(_band_keys(width, bands, rows), "doc_id long, copy_key string, keys array<long>"), "signatures")
    firsts = signed.where(F.size("keys") > 0).groupBy("copy_key").agg(F.min("doc_id").alias("node"), F.any_value("keys").alias("keys"))
    firsts = materialize(firsts, "distinct-texts")

    buckets = firsts.select("node", F.explode(F.array_distinct("keys")).alias("key"))
    pivots = buckets.groupBy("key").agg(F.min("node").alias("pivot"), F.count("*").alias("n")).where("n > 1")
    shared = materialize(buckets.join(pivots.select("key", "pivot"), "key"), "shared-buckets")
    candidates = texts.join(shared.select(F.col("node").alias("doc_id")).distinct(), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    candidates = materialize(candidates, "candidate-texts")

    pairs = shared.where("node != pivot").select(F.col("node").alias("u"), F.col("pivot").alias("v")).distinct()
    links = materialize(similar_pairs(pairs, candidates, width, least), "links")
    nodes = shared.select("node").distinct()
    groups = materialize(connected_components(nodes, links), "groups")

    placed = shared.join(groups, "node")
    split = placed.groupBy("key").agg(F.min("component").alias("a"), F.max("component").alias("b")).where("a != b").select("key")
    apart = placed.join(split, "key", "left_semi").select(F.col("node").alias("doc_id")).distinct()
    rest = _pairs_apart(candidates.join(apart, "doc_id", "left_semi"), groups, width, least)
    more = materialize(similar_pairs(rest, candidates, width, least), "more-links")
    groups = connected_components(nodes, links.unionByName(more))

    classes = firsts.join(groups, "node", "left").select("copy_key", F.coalesce("component", "node").alias("class_id"))
    return signed.join(classes, "copy_key", "left").select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"))
