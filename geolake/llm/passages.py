"""Removing passages that repeat earlier text, word for word.

Every window of 20 consecutive words gets a Rabin-Karp hash, and Spark brings equal
hashes together to find where each window occurs first. All other occurrences are
removed; overlapping windows merge into maximal intervals.

A window per word makes more records than there are words, so they travel in blocks
of arrays and not as rows. A window's partition is chosen by the least hash of the
short word runs inside it. Neighbouring windows mostly share it, so a block names a
document once for a run of windows, and repeats come back as runs too. Each task
keeps only a window's earliest occurrence among its texts before the shuffle, so a
passage found in a third of all documents reaches its partition once per slice of text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geolake.llm.words import SLICE_BYTES, sliding_min, split_words, text_slices, window_hashes, window_starts

#: Words of the short runs that choose a window's partition.
_ANCHOR = 5
_BLOCKS = "bucket int, docs binary, starts binary, lengths binary, hashes binary"
_SPANS = "doc_id long, start long, length long"


def _runs(doc: np.ndarray, start: np.ndarray, *same: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First index and length of each run of consecutive starts in one document with equal ``same``."""
    breaks = (np.diff(doc) != 0) | (np.diff(start) != 1)
    for values in same:
        breaks |= np.diff(values) != 0
    first = np.flatnonzero(np.r_[np.ones(min(1, len(doc)), bool), breaks])
    return first, np.diff(np.r_[first, len(doc)])


def _block(bucket: int, docs, starts, lengths, hashes) -> tuple:
    return bucket, docs.astype("<i8").tobytes(), starts.astype("<u4").tobytes(), lengths.astype("<u4").tobytes(), hashes.astype("<u8").tobytes()


def _window_blocks(buckets: int, window: int, slice_bytes: int):
    """Blocks of windows by partition; a block without hashes holds windows already known to be repeats."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("bucket", pa.int32()), *((c, pa.binary()) for c in ("docs", "starts", "lengths", "hashes"))])
        for table in text_slices(batches, "text", slice_bytes):
            table = table.take(pc.sort_indices(table["doc_id"]))
            words = split_words(table["text"])
            hashes, at = words.hashes(), window_starts(words, window)
            if not len(at):
                continue
            anchor = min(_ANCHOR, window)
            keys = sliding_min(window_hashes(hashes, anchor), window - anchor + 1)[at] % np.uint64(buckets)
            hashes = window_hashes(hashes, window)[at]
            text = words.text_of_word()[at]
            doc, start = table["doc_id"].to_numpy()[text], at - words.offsets[text]
            _, first, group = np.unique(hashes, return_index=True, return_inverse=True)
            winner = first[group]
            repeat = (doc != doc[winner]) | (start != start[winner])
            rows = []
            if repeat.any():
                head, length = _runs(d := doc[repeat], s := start[repeat])
                rows.append(_block(int(keys[0]), d[head], s[head], length, hashes[:0]))
            kept = np.sort(first)
            kept = kept[np.argsort(keys[kept], kind="stable")]
            head, length = _runs(doc[kept], start[kept], keys[kept])
            key = keys[kept][head]
            cuts = np.flatnonzero(np.r_[True, np.diff(key) != 0, True])
            for a, b in zip(cuts[:-1], cuts[1:]):
                part = kept[head[a] : head[b - 1] + length[b - 1]]
                rows.append(_block(int(key[a]), doc[kept[head[a:b]]], start[kept[head[a:b]]], length[a:b], hashes[part]))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)

    return run


def _later_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All windows of one partition that also start earlier, as runs of starts."""
    schema = pa.schema([(c, pa.int64()) for c in ("doc_id", "start", "length")])
    parts: list[list[np.ndarray]] = [[], [], [], []]
    for batch in batches:
        for row in zip(*(batch[c] for c in ("docs", "starts", "lengths", "hashes"))):
            docs, starts, lengths, hashes = (np.frombuffer(x.as_buffer(), t) for x, t in zip(row, ("<i8", "<u4", "<u4", "<u8")))
            if len(hashes):
                for to, values in zip(parts, (docs, starts, lengths, hashes)):
                    to.append(values)
            else:
                yield pa.RecordBatch.from_arrays([pa.array(x.astype(np.int64)) for x in (docs, starts, lengths)], schema=schema)
    if not parts[3]:
        return
    docs, starts, lengths, hashes = (np.concatenate(x) for x in parts)
    parts.clear()
    order = np.argsort(hashes)
    same = np.diff(hashes[order]) == 0
    order = order[np.r_[same, False] | np.r_[False, same]]
    if not len(order):
        return
    ends = np.cumsum(lengths, dtype=np.int64)
    run = np.searchsorted(ends, order, "right")
    doc, start, value = docs[run], starts[run] + order - (ends - lengths)[run], hashes[order]
    order = np.lexsort((start, doc, value))
    doc, start, value = doc[order], start[order], value[order]
    first = np.flatnonzero(np.r_[True, np.diff(value) != 0])
    winner = np.repeat(first, np.diff(np.r_[first, len(value)]))
    later = (doc != doc[winner]) | (start != start[winner])
    doc, start = doc[later], start[later]
    order = np.lexsort((start, doc))
    doc, start = doc[order], start[order]
    head, length = _runs(doc, start)
    yield pa.RecordBatch.from_arrays([pa.array(x.astype(np.int64)) for x in (doc[head], start[head], length)], schema=schema)


def repeated_windows(docs: DataFrame, window: int = 20, slice_bytes: int = SLICE_BYTES) -> DataFrame:
    """``doc_id, start, length``: runs of window starts whose words also start a window earlier.

    Earlier means a smaller ``doc_id``, or the same document and a smaller start.
    Uses as many partitions as ``spark.sql.shuffle.partitions``; each holds its
    share of all windows in memory, about 20 bytes apiece. Two different windows
    share a 64-bit hash with a chance of one in 2**64.
    """
    buckets = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    blocks = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text").mapInArrow(_window_blocks(buckets, window, slice_bytes), _BLOCKS)
    return blocks.repartitionById(buckets, "bucket").mapInArrow(_later_windows, _SPANS)


def _without_spans(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in text_slices(batches, "text"):
            totals, removed, texts = [], [], []
            for text, spans in zip(table["text"], table["spans"]):
                words = (text.as_py() or "").encode().split()
                totals.append(len(words))
                if spans.is_valid:
                    drop = np.zeros(len(words) + 1, np.int32)
                    starts = np.minimum(spans.values.field("start").to_numpy(), len(words))
                    ends = np.minimum(starts + spans.values.field("length").to_numpy() + window - 1, len(words))
                    np.add.at(drop, starts, 1)
                    np.add.at(drop, ends, -1)
                    kept = np.flatnonzero(np.cumsum(drop[:-1]) == 0)
                    words = [words[i] for i in kept]
                removed.append(totals[-1] - len(words))
                texts.append(b" ".join(words).decode())
            yield pa.RecordBatch.from_arrays(
                [table["doc_id"].combine_chunks(), pa.array(totals, pa.int64()), pa.array(removed, pa.int64()), pa.array(texts, pa.string())],
                names=["doc_id", "n_words", "n_removed", "text"],
            )

    return run


def remove_repeated_passages(docs: DataFrame, window: int = 20) -> DataFrame:
    """``doc_id, n_words, n_removed, text``: each document without the passages that repeat earlier text.

    Words are separated by ASCII white space. A word goes if any window of ``window``
    words that covers it also starts earlier in the corpus; windows are judged on the
    input. ``text`` is the kept words joined by single spaces.

    A null or empty text has no words and gives an empty text. A text of fewer than
    ``window`` words is kept whole. A row without a ``doc_id`` is left out. Rows that
    repeat a ``doc_id`` count as one document and don't remove each other. Other
    columns are ignored. An empty table gives an empty table.
    """
    spans = repeated_windows(docs, window).groupBy("doc_id").agg(F.collect_list(F.struct("start", "length")).alias("spans"))
    whole = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text")
    return whole.join(spans, "doc_id", "left").mapInArrow(_without_spans(window), "doc_id long, n_words long, n_removed long, text string")
