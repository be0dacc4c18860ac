"""Finding and cutting benchmark passages in training documents.

Each task indexes its share of the documents, shard by shard, with an FM-index and
searches it for all benchmark windows at once. A word that no benchmark item uses can't be
part of an occurrence, so only stretches of benchmark words that are long enough for
the shortest window are indexed. Documents never move between machines.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geolake.llm.fm_index import FMIndex
from geolake.llm.words import LETTERS, split_words, text_slices

#: A shard is indexed once it has this many text bytes.
SHARD_BYTES = 24 << 20
#: Benchmark text that is sent to all tasks at once; a larger benchmark takes several passes.
PASS_BYTES = 16 << 20
_SPAN = "struct<start:bigint,end:bigint,from_byte:bigint,to_byte:bigint>"


class Phrases:
    """The windows of some benchmark items, as vocabulary numbers, and the items of each."""

    def __init__(self, items: list[tuple[str, str]], window: int):
        words = split_words(pa.chunked_array([pa.array([text for _, text in items], pa.string())]), LETTERS, lower=True)
        self.vocabulary, symbols = np.unique(words.hashes(), return_inverse=True)
        by_length: dict[int, dict[tuple, set]] = defaultdict(lambda: defaultdict(set))
        for (item, _), begin, end in zip(items, words.offsets[:-1], words.offsets[1:]):
            width = min(window, end - begin)
            for at in range(begin, end - width + 1) if width else ():
                by_length[width][tuple(symbols[at : at + width] + 1)].add(item)
        self.windows = [(width, np.array(list(found), np.int64), [sorted(x) for x in found.values()]) for width, found in sorted(by_length.items())]

    def stretches(self, hashes: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Symbols and word positions of the stretches that may hold a window, each ended by a 0."""
        at = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        inside = self.vocabulary[at] == hashes
        opens, closes = inside.copy(), inside.copy()
        opens[1:] &= ~inside[:-1]
        closes[:-1] &= ~inside[1:]
        for marks, edges in ((opens, offsets[:-1][offsets[:-1] < len(hashes)]), (closes, offsets[1:][offsets[1:] > 0] - 1)):
            marks[edges] = inside[edges]
        starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
        long = ends - starts >= self.windows[0][0]
        starts, lengths = starts[long], (ends - starts)[long] + 1
        place = np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())
        last = np.cumsum(lengths) - 1
        symbols = at[np.minimum(place, len(at) - 1)] + 1
        symbols[last] = 0
        return symbols, place


def _shard(tables: list[pa.Table], phrases: Phrases) -> pa.RecordBatch:
    """The shard's rows with the spans and items found in them added."""
    symbols, places, docs, begins, ends, done = [], [], [0], [], [], 0
    for table in tables:
        words = split_words(table["text"], LETTERS, lower=True)
        found, place = phrases.stretches(words.hashes(), words.offsets)
        first = words.starts.copy()
        sizes = pc.fill_null(pc.binary_length(table["text"]), 0).to_numpy()
        shift = np.repeat(np.cumsum(sizes) - sizes, words.counts)
        symbols.append(found)
        places.append(place + done)
        begins.append(first - shift)
        ends.append(words.ends - shift)
        docs.extend(words.offsets[1:] + done)
        done += len(first)
    text, place, docs = np.concatenate(symbols), np.concatenate(places), np.array(docs)
    spans: list[list[dict]] = [[] for _ in docs[1:]]
    items: list[set] = [set() for _ in docs[1:]]
    hits = []
    if len(text):
        index = FMIndex(text)
        for width, windows, owners in phrases.windows:
            row, at = index.find(windows)
            start = place[at]
            doc = np.searchsorted(docs, start, "right") - 1
            hits.append(np.stack([start, start + width, doc]))
            for d, r in set(zip(doc.tolist(), row.tolist())):
                items[d].update(owners[r])
    if hits and (found := np.concatenate(hits, axis=1)).size:
        start, end, doc = found[:, np.argsort(found[0], kind="stable")]
        reach = np.maximum.accumulate(end)
        opens = np.flatnonzero(np.r_[True, (start[1:] > reach[:-1]) | (doc[1:] != doc[:-1])])
        begin_bytes, end_bytes = np.concatenate(begins), np.concatenate(ends)
        for a, b in zip(opens, np.r_[opens[1:], len(start)] - 1):
            d, s, e = int(doc[a]), int(start[a]), int(reach[b])
            spans[d].append({"start": s - int(docs[d]), "end": e - int(docs[d]), "from_byte": int(begin_bytes[s]), "to_byte": int(end_bytes[e - 1])})
    table = pa.concat_tables(tables).drop_columns(["text"])
    table = table.set_column(table.column_names.index("n_words"), "n_words", pa.array(np.diff(docs), pa.int64()))
    for name, new in (("spans", spans), ("items", [sorted(x) for x in items])):
        at = table.column_names.index(name)
        kind = table.schema.field(name).type
        both = [[*(old or []), *more] for old, more in zip(table[name].to_pylist(), new)]
        table = table.set_column(at, table.schema.field(name), pa.array(both, kind))
    return table.combine_chunks().to_batches()[0]


def _search(phrases: Phrases, shard_bytes: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with_text = (b.append_column("text", pc.struct_field(b["row"], "text").cast(pa.string())) for b in batches if b.num_rows)
        held, size = [], 0
        for table in text_slices(with_text, "text"):
            held.append(table)
            size += pc.sum(pc.binary_length(table["text"])).as_py() or 0
            if size >= shard_bytes:
                yield _shard(held, phrases)
                held, size = [], 0
        if held:
            yield _shard(held, phrases)

    return run


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, window: int = 13, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """``row, n_words, spans, items`` for each document: where windows of benchmark items occur.

    Words are runs of ASCII letters and digits and of all other scripts, A-Z in lower case. A window
    is ``window`` consecutive words of an item; a shorter item is one window. ``row`` holds the
    document's columns. ``spans`` are the merged word ranges inside any occurrence, with their
    UTF-8 byte range in the text. ``items`` are the ids, as text, of the items with an occurrence.

    A null or empty text has no words and no spans. Items without an id or without words are
    ignored; items that repeat an id count as one. Repeated documents are treated alike. A
    benchmark above ``PASS_BYTES`` is searched in several passes, so what is sent to the tasks stays bounded.
    """
    items = benchmark.where("item_id is not null and text is not null").select(F.col("item_id").cast("string"), "text")
    passes = max(1, -(-(items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // PASS_BYTES))
    found = docs.select(F.struct(*docs.columns).alias("row"), F.lit(0).cast("long").alias("n_words"), F.array().cast(f"array<{_SPAN}>").alias("spans"), F.array().cast("array<string>").alias("items"))
    schema = found.schema
    for part in range(passes):
        rows = items.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == part).collect()
        phrases = Phrases([(r.item_id, r.text) for r in rows], window)
        if phrases.windows:
            found = found.mapInArrow(_search(phrases, shard_bytes), schema)
    if passes > 1:
        found = found.withColumn("spans", _merged(F.col("spans")))
    return found.withColumn("items", F.array_sort(F.array_distinct("items")))


def _merged(spans: Column) -> Column:
    """Overlapping spans of several passes as one."""

    def add(done: Column, span: Column) -> Column:
        last = F.element_at(done, -1)
        joined = F.struct(last["start"].alias("start"), F.greatest(last["end"], span["end"]).alias("end"), last["from_byte"].alias("from_byte"), F.greatest(last["to_byte"], span["to_byte"]).alias("to_byte"))
        meets = (F.size(done) > 0) & (span["start"] <= F.get(done, F.size(done) - 1)["end"])
        return F.when(meets, F.concat(F.slice(done, F.lit(1), F.size(done) - 1), F.array(joined))).otherwise(F.concat(done, F.array(span)))

    return F.aggregate(F.array_sort(spans), F.array().cast(f"array<{_SPAN}>"), add)


def hit_words(spans: Column) -> Column:
    """How many words the merged spans hold."""
    return F.aggregate(spans, F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"])


def is_contaminated(spans: Column, n_words: Column, least_percent: int = 5) -> Column:
    """True if benchmark passages make up at least ``least_percent`` percent of the words."""
    return (hit_words(spans) > 0) & (100 * hit_words(spans) >= least_percent * n_words)


def without_spans(text: Column, spans: Column) -> Column:
    """The text with the spans' bytes cut out."""
    whole = F.encode(text, "UTF-8")
    end_before = lambda i: F.coalesce(F.get(spans, i - 1)["to_byte"], F.lit(0)).cast("int")
    next_start = lambda i: F.coalesce(F.get(spans, i)["from_byte"], F.octet_length(text)).cast("int")
    pieces = F.transform(F.sequence(F.lit(0), F.size(spans)), lambda i: F.decode(F.substring(whole, end_before(i) + 1, next_start(i) - end_before(i)), "UTF-8"))
    return F.when(F.size(spans) > 0, F.array_join(pieces, "")).otherwise(text)
