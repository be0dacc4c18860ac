"""Removing lines that are like an earlier line: an exact set-similarity join with prefix filtering.

A line is the set of its tokens, runs of five words. Tokens are ordered by rarity. Two
sets with a Jaccard similarity of 0.8 must share one of their rarest tokens, those of the
prefix, at places that leave room for enough common tokens, and can't differ much in length. Each line also has
a sketch of its whole set, which tells most of the other pairs apart before they are stored. The
pairs that pass these filters are verified on their whole sets; only their lines' texts are looked up, and
documents are read where they are for it: what moves between tasks is the text of those lines.

Single words as tokens would be too common: the number of candidates would grow with
the square of the corpus. Rarity comes from token counts over all documents, kept in a
table of fixed size. Tokens that share a slot look equally common, which costs speed but no matches.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geolake.llm.bitmaps import bitmap, has_bit
from geolake.llm.near_duplicates import can_match, shingles, similar_pairs
from geolake.llm.words import mix, split_words, text_slices
from geolake.session import materialize

#: Slots of the table of token counts.
_SLOTS = 1 << 16
_SLICE = 1 << 20
#: The halves of a line's sketch, of 64 bits each.
_SKETCH = ("sketch_0", "sketch_1")
#: Most bits of the bitmap of wanted lines. If more than a few per cent of them are set, lines move needlessly, but none is missed.
_MOST_BITS = 1 << 27


def with_lines(text: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of the text's lines. They are split once a text, however often ``use`` refers to them."""
    return F.get(F.transform(F.array(F.split(text, "\n")), use), F.lit(0))


def _lines(table: pa.Table) -> tuple[np.ndarray, np.ndarray, pa.ChunkedArray]:
    """Row, number and text of each line."""
    parts = pc.split_pattern(pc.fill_null(table["text"], ""), "\n").combine_chunks()
    parts = pa.concat_arrays(parts.chunks) if isinstance(parts, pa.ChunkedArray) else parts
    row = pc.list_parent_indices(parts).to_numpy()
    first = np.r_[True, np.diff(row) != 0][: len(row)]
    number = np.arange(len(row)) - np.maximum.accumulate(np.where(first, np.arange(len(row)), 0))
    return row, number, pa.chunked_array([parts.flatten()])


def _count_tokens(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(_SLOTS, np.int64)
        for table in text_slices(batches, "text", _SLICE):
            _, tokens, times = shingles(split_words(_lines(table)[2]), width)
            counts += np.bincount((tokens % np.uint64(_SLOTS)).astype(np.int64), weights=times, minlength=_SLOTS).astype(np.int64)
        slots = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(slots), pa.array(counts[slots])], names=["slot", "n"])

    return run


def _sketch(tokens: np.ndarray, starts: np.ndarray) -> list[np.ndarray]:
    """For each set of tokens 128 bits, of which every token flips one."""
    flipped = np.uint64(1) << (tokens >> np.uint64(57) & np.uint64(63))
    upper = tokens >> np.uint64(63) == 1
    return [np.bitwise_xor.reduceat(np.where(own, flipped, np.uint64(0)), starts) if len(starts) else tokens for own in (~upper, upper)]


def _sketches_fit(least: float) -> Column:
    """Whether two sets can be similar by their sketches: these differ in no more bits than the sets do in tokens."""
    differ = sum((F.bit_count(F.col(half).bitwiseXOR(F.col(f"{half}_v"))) for half in _SKETCH), F.lit(0))
    return differ <= (1 - least) / (1 + least) * (F.col("size") + F.col("size_v")) + 1e-9


def _prefixes(width: int, least: float, scale: np.ndarray):
    """Each line's key, size and sketch, and its rarest tokens in order; ``scale`` is the rarity class of each slot."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in text_slices(batches, "text", _SLICE):
            row, number, texts = _lines(table)
            line, tokens, _ = shingles(split_words(texts), width)
            order = np.lexsort((tokens, scale[(tokens % np.uint64(_SLOTS)).astype(np.int64)], line))
            line, tokens = line[order], tokens[order]
            starts = np.flatnonzero(np.r_[True, np.diff(line) != 0][: len(line)])
            sizes = np.diff(np.r_[starts, len(line)])
            keys = mix(np.add.reduceat(mix(tokens), starts)) if len(starts) else tokens
            prefix = sizes - np.ceil(least * sizes - 1e-9).astype(np.int64) + 1
            bounds = np.r_[0, np.cumsum(prefix)].astype(np.int32)
            at = np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], prefix)
            own = line[starts]
            yield pa.RecordBatch.from_arrays(
                [
                    table["doc_id"].combine_chunks().take(pa.array(row[own])),
                    pa.array(number[own].astype(np.int32)),
                    pa.array(keys.view(np.int64)),
                    pa.array(sizes.astype(np.int32)),
                    *(pa.array(half.view(np.int64)) for half in _sketch(tokens, starts)),
                    pa.ListArray.from_arrays(pa.array(bounds), pa.array(tokens[at].view(np.int64))),
                ],
                names=["doc_id", "line", "line_key", "size", *_SKETCH, "prefix"],
            )

    return run


def _pack(buckets: int):
    """Prefix tokens with their line and place, in one row of arrays a partition; equal lines of a batch go once."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.take(pa.array(np.unique(batch["line_key"].to_numpy(), return_index=True)[1]))
            lists = batch["prefix"]
            owner = pc.list_parent_indices(lists).to_numpy()
            tokens = lists.flatten().to_numpy().view(np.uint64)
            if not len(tokens):
                continue
            keys, sizes = batch["line_key"].to_numpy()[owner], batch["size"].to_numpy()[owner]
            place = np.arange(len(owner)) - np.searchsorted(owner, owner)
            bucket = (mix(tokens) % np.uint64(buckets)).astype(np.int64)
            order = np.argsort(bucket, kind="stable")
            ends = np.r_[0, np.cumsum(np.bincount(bucket, minlength=buckets))]
            rows = [(b, *(x[order[ends[b] : ends[b + 1]]].astype(t).tobytes() for x, t in ((tokens, "<u8"), (keys, "<i8"), (sizes, "<i4"), (place, "<i4")))) for b in range(buckets) if ends[b + 1] > ends[b]]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (pa.int32(), *[pa.binary()] * 4))], names=["bucket", "tokens", "keys", "sizes", "places"])

    return run


def _shared_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The prefix tokens of one partition that different lines share, once for each of the lines."""
    rows = [[np.frombuffer(x.as_buffer(), t) for x, t in zip(row, ("<u8", "<i8", "<i4", "<i4"))] for b in batches for row in zip(*(b[c] for c in ("tokens", "keys", "sizes", "places")))]
    if rows:
        tokens, *rest = (np.concatenate(x) for x in zip(*rows))
        order = np.lexsort((rest[0], tokens))
        order = order[np.r_[True, (np.diff(tokens[order]) != 0) | (np.diff(rest[0][order]) != 0)]]
        same = np.diff(tokens[order]) == 0
        order = order[np.r_[same, False] | np.r_[False, same]]
        yield pa.RecordBatch.from_arrays([pa.array(x[order]) for x in (tokens.view(np.int64), *rest)], names=["token", "line_key", "size", "place"])


def _pick_lines(wanted: np.ndarray):
    """The lines whose bit is set in a bitmap: those wanted, and a few others."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in text_slices(batches, "text", _SLICE):
            row, number, texts = _lines(table)
            keys = table["key"].to_numpy().view(np.uint64)[row] ^ number.astype(np.uint64)
            at = np.flatnonzero(has_bit(wanted, keys))
            ids = table["doc_id"].combine_chunks().take(pa.array(row[at]))
            yield pa.RecordBatch.from_arrays([ids, pa.array(number[at].astype(np.int32)), texts.chunk(0).take(pa.array(at))], names=["doc_id", "line", "text"])

    return run


def _texts_of_lines(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """``doc_id, line, text`` of the ``wanted`` lines and of a few others, found without moving the documents."""
    key = F.xxhash64("doc_id")
    bits = min(_MOST_BITS, 1 << max(16, (16 * wanted.count()).bit_length()))
    picked = bitmap(wanted.select(key.bitwiseXOR(F.col("line").cast("long")).alias("key")), bits)
    return docs.select("doc_id", key.alias("key"), "text").mapInArrow(_pick_lines(picked), "doc_id long, line int, text string")


def _matches(pairs: DataFrame, docs: DataFrame, width: int, least: float) -> DataFrame:
    """``line_key`` of each line ``u`` that is similar to its ``v``; ``at_u`` and ``at_v`` say where the two lines are."""
    ends = F.explode(F.array(*(F.struct(F.col(side).alias("line_key"), F.col(f"at_{side}").alias("at")) for side in "uv"))).alias("end")
    wanted = materialize(pairs.select(ends).select("end.line_key", "end.at.*").distinct(), "wanted-lines")
    texts = _texts_of_lines(docs, wanted).join(wanted, ["doc_id", "line"]).select(F.col("line_key").alias("doc_id"), "text")
    texts = materialize(texts.dropDuplicates(["doc_id"]), "line-texts")
    return similar_pairs(pairs.select("u", "v"), texts, width, least).select(F.col("u").alias("line_key")).distinct()


def repeated_line_numbers(docs: DataFrame, width: int = 5, least: float = 0.8) -> DataFrame:
    """``doc_id, line, repeated`` for each line that has a word, lines counted from 0; see ``find_repeated_lines``."""
    texts = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text")
    counts = texts.mapInArrow(_count_tokens(width), "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).collect()
    scale = np.zeros(_SLOTS, np.int8)
    for slot, n in counts:
        scale[slot] = int(n).bit_length()
    lines = materialize(texts.mapInArrow(_prefixes(width, least, scale), "doc_id long, line int, line_key long, size int, sketch_0 long, sketch_1 long, prefix array<long>"), "lines")

    buckets = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    packed = lines.select("line_key", "size", "prefix").mapInArrow(_pack(buckets), "bucket int, tokens binary, keys binary, sizes binary, places binary")
    shared = packed.repartitionById(buckets, "bucket").mapInArrow(_shared_tokens, "token long, line_key long, size int, place int")
    firsts = lines.groupBy("line_key").agg(F.min(F.struct("doc_id", "line")).alias("first"), *(F.any_value(half).alias(half) for half in _SKETCH))
    shared = materialize(shared.join(firsts, "line_key"), "shared-tokens")

    # Each line is first compared with the earliest line of each of its tokens, then those without a match with all others.
    of_line = ["first", "line_key", "size", "place", *_SKETCH]
    lead = shared.groupBy("token").agg(F.min(F.struct(*of_line)).alias("lead"))
    leads = shared.join(lead, "token").select(*of_line, *(F.col(f"lead.{c}").alias(f"{c}_v") for c in of_line))
    fits = (F.col("first_v") < F.col("first")) & can_match(least) & _sketches_fit(least)
    pairs = lambda rows: rows.where(fits).select(F.col("line_key").alias("u"), F.col("line_key_v").alias("v"), F.col("first").alias("at_u"), F.col("first_v").alias("at_v")).distinct()
    tried = materialize(pairs(leads), "tried-lines")
    matched = materialize(_matches(tried, texts, width, least), "matched-lines")
    unmatched = shared.join(matched, "line_key", "left_anti")
    others = shared.select("token", *(F.col(c).alias(f"{c}_v") for c in of_line))
    rest = materialize(pairs(unmatched.join(others, "token")).join(tried, ["u", "v"], "left_anti"), "other-lines")
    matched = matched.unionByName(_matches(rest, texts, width, least))

    known = firsts.select("line_key", "first").join(matched.withColumn("matched", F.lit(True)), "line_key", "left")
    later = F.struct("doc_id", "line") > F.col("first")
    return lines.select("doc_id", "line", "line_key").join(known, "line_key").select("doc_id", "line", (later | F.coalesce("matched", F.lit(False))).alias("repeated"))


def find_repeated_lines(docs: DataFrame, width: int = 5, least: float = 0.8) -> DataFrame:
    """``doc_id, n_lines, n_removed, removed``: the lines of each document that are like an earlier line.

    A line is removed if the Jaccard similarity of its set of ``width``-word runs with that of any
    earlier line is at least ``least``; earlier means a smaller ``doc_id``, or the same document and
    a smaller line number. Lines are judged on the input. ``removed`` has line numbers from 0.

    A line of fewer than ``width`` words is one token, so only equal ones match. Lines without a
    word, and so null and empty texts, have no part: they are never counted or removed. Rows
    without a ``doc_id`` are left out; rows that repeat one count as one document. Other
    columns are ignored. An empty table gives an empty table.
    """
    judged = repeated_line_numbers(docs, width, least).groupBy("doc_id").agg(
        F.count_distinct("line").alias("n_lines"), F.array_sort(F.collect_set(F.when(F.col("repeated"), F.col("line")))).alias("removed")
    )
    whole = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"))
    nothing = F.array().cast("array<int>")
    return whole.join(judged, "doc_id", "left").select("doc_id", F.coalesce("n_lines", F.lit(0)).alias("n_lines"), F.coalesce(F.size("removed"), F.lit(0)).alias("n_removed"), F.coalesce("removed", nothing).alias("removed"))
