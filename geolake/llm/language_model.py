"""Scoring texts with a language model learned from the corpus: a context tree over bytes beside word frequencies.

Words and byte runs are counted over all training texts, and all of them are part of the model, which
therefore grows with the corpus and is never held in one place. Texts are put into slices. Each slice lists its
different words and byte runs once, in blocks by the bytes that decide where in the tree a run belongs. A
block's lists from all slices meet in one task, which adds up the counts, works out the probabilities and
answers every list. The slices then score their texts with the answers.

Each token's probability is a weighted mean of what the tree gives its bytes and what the word has among all training tokens.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geolake.llm.context_tree import DEPTH, NEAR, ContextTree, Lookup, refine, run_keys
from geolake.llm.words import Words, mix, split_words, text_slices
from geolake.session import materialize

#: Text bytes handled at once.
_SLICE = 1 << 20
#: Text bytes whose words and runs are listed together.
_LISTED = 16 << 20
#: Blocks of byte runs, and as many of words.
_BLOCKS = 512
#: Distinct keys that a task counts before it passes them on.
_HELD = 2_000_000
#: Bytes cost bits, the negative log2 of their probability, rounded to this part of one; so they take half the room.
_STEPS = 2048
#: Turns bits into decimal logarithms.
_BIT = float(np.log10(2))
#: Marks the keys of words, whose hashes fill the bits below; byte runs have smaller marks.
_WORD = np.uint64(0x7F << 56)
_END = 10
#: Turns natural logarithms into decimal ones.
_LOG = float(np.log10(np.e))
#: The part that word frequencies have in a token's probability; the tree, which knows the context, has the rest.
_WORD_SHARE = 0.1


def _word_keys(words: Words) -> np.ndarray:
    return words.hashes() >> np.uint64(8) | _WORD


def _byte_runs(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Packed runs that end at each byte of the texts, and the texts' numbers.

    A text is its words, each followed by a space, and an end mark; end marks also fill the contexts before it.
    """
    lengths, texts = words.ends - words.starts, len(words.counts)
    text = words.text_of_word()
    sizes = np.bincount(text, lengths + 1, texts).astype(np.int64) + 1 + DEPTH
    begins = np.cumsum(sizes) - sizes
    data = np.full(sizes.sum(), _END, np.uint8)
    before = np.cumsum(lengths + 1) - lengths - 1
    first = before + (text + 1) * DEPTH + text
    within = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    data[within + np.repeat(first, lengths)] = words.data[within + np.repeat(words.starts, lengths)]
    data[first + lengths] = 32
    runs = np.zeros(len(data) - DEPTH if len(data) else 0, np.uint64)
    for back in range(DEPTH, -1, -1):
        runs = runs << np.uint64(8) | data[DEPTH - back : len(data) - back]
    owner = np.repeat(np.arange(texts), sizes - DEPTH)
    return runs[np.arange(len(owner)) + owner * DEPTH], owner


def _add_up(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each key once, in order, with the sum of its counts; quick for keys that are a few sorted stretches."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]][: len(keys)])
    return keys[starts], np.add.reduceat(counts[order], starts) if len(starts) else counts


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of words and of the longest byte runs."""
    keys, counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)
    batch = lambda: pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(counts)], names=["key", "n"])
    for table in text_slices(batches, "text", _SLICE):
        words = split_words(table["text"], lower=True)
        new = [np.unique(x, return_counts=True) for x in (_word_keys(words), run_keys(_byte_runs(words)[0], DEPTH + 1))]
        keys, counts = _add_up(*(np.concatenate(x) for x in zip((keys, counts), *new)))
        if len(keys) > _HELD:
            yield batch()
            keys, counts = keys[:0], counts[:0]
    yield batch()


def _pack(values: np.ndarray) -> bytes:
    """Compress numbers with their first bytes together, then their second ones, and so on."""
    width = values.dtype.itemsize
    return pa.compress(np.ascontiguousarray(values.view(np.uint8).reshape(-1, width).T).reshape(-1), codec="zstd", asbytes=True)


def _unpack(data: bytes, size: int, kind: type) -> np.ndarray:
    width = np.dtype(kind).itemsize
    planes = np.frombuffer(pa.decompress(data, decompressed_size=size * width, codec="zstd"), np.uint8)
    return np.ascontiguousarray(planes.reshape(width, size).T).reshape(-1).view(kind)


def _unpack_keys(data: bytes, size: int) -> np.ndarray:
    return np.cumsum(_unpack(data, size, np.uint64), dtype=np.uint64)


def _list_keys(group: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
    """The different words and longest byte runs of a slice, with their counts in its training texts, by block."""
    found = []
    for train in (True, False):
        for batch in _counts(table.filter(pc.equal(table["train"], train)).select(["text"]).to_batches()):
            found.append((batch["key"].to_numpy().view(np.uint64), batch["n"].to_numpy() * train))
    keys, counts = _add_up(*(np.concatenate(x) for x in zip(*found)))
    is_word = keys >= _WORD
    # Runs with the same bytes next to the last one share their contexts.
    near = keys >> np.uint64(8) & np.uint64((1 << 8 * (NEAR + 1)) - 1)
    block = (mix(np.where(is_word, keys, near)) % np.uint64(_BLOCKS)).astype(np.int32) + is_word * np.int32(_BLOCKS)
    order = np.argsort(block, kind="stable")
    keys, counts, ends = keys[order], counts[order], np.cumsum(np.bincount(block, minlength=2 * _BLOCKS))
    parts = [(b, slice(begin, end)) for b, (begin, end) in enumerate(zip(np.r_[0, ends], ends)) if begin < end]
    columns = {
        "slice": pa.array([group[0].as_py()] * len(parts), pa.int64()),
        "block": pa.array([b for b, _ in parts], pa.int32()),
        "size": pa.array([x.stop - x.start for _, x in parts], pa.int32()),
        "keys": pa.array([_pack(np.diff(keys[x], prepend=np.uint64(0))) for _, x in parts], pa.binary()),
        "counts": pa.array([_pack(counts[x]) for _, x in parts], pa.binary()),
    }
    return pa.table(columns)


def _near_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of the runs that the nearest contexts need."""
    runs, counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)
    for batch in batches:
        for row in batch.to_pylist():
            run = _unpack_keys(row["keys"], row["size"]) & np.uint64((1 << 8 * (NEAR + 1)) - 1)
            new = _add_up(run, _unpack(row["counts"], row["size"], np.int64))
            runs, counts = np.concatenate([runs, new[0]]), np.concatenate([counts, new[1]])
            if len(runs) > _HELD:
                runs, counts = _add_up(runs, counts)
                yield pa.RecordBatch.from_arrays([pa.array(runs.view(np.int64)), pa.array(counts)], names=["run", "n"])
                runs, counts = runs[:0], counts[:0]
    runs, counts = _add_up(runs, counts)
    yield pa.RecordBatch.from_arrays([pa.array(runs.view(np.int64)), pa.array(counts)], names=["run", "n"])


class _Block:
    """The counts of one block, added up from the lists of all slices."""

    def __init__(self):
        self.lists, self.waiting = [(np.zeros(0, np.uint64), np.zeros(0, np.int64))], 0

    def add(self, row: dict) -> None:
        self.lists.append((_unpack_keys(row["keys"], row["size"]), _unpack(row["counts"], row["size"], np.int64)))
        self.waiting += row["size"]
        if self.waiting > max(_SLICE, len(self.lists[0][0])):
            self.total()

    def total(self) -> tuple[np.ndarray, np.ndarray]:
        if self.waiting:
            self.lists, self.waiting = [_add_up(*(np.concatenate(x) for x in zip(*self.lists)))], 0
        return self.lists[0]


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and number of the different training words of each block; the rows come ordered by block."""
    rows = (row for batch in batches for row in batch.to_pylist())
    for _, lists in groupby(rows, lambda row: row["block"]):
        block = _Block()
        for row in lists:
            block.add(row)
        counts = block.total()[1]
        yield pa.RecordBatch.from_pydict({"n": [int(counts.sum())], "distinct": [int((counts > 0).sum())]})


def _answer(tree: ContextTree):
    """For each list, its words' counts or the bits that its runs' last bytes cost; a block's counts come before the lists to answer."""

    def bits(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
        runs = keys & np.uint64((1 << 8 * (DEPTH + 1)) - 1)
        return np.round(refine(runs, counts, tree.score(runs)) * (-_STEPS / _BIT)) / _STEPS

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, block, values = None, None, None
        for batch in batches:
            answers = []
            for row in batch.to_pylist():
                if row["block"] != current:
                    current, block, values = row["block"], _Block(), None
                if row["counts"] is not None:
                    block.add(row)
                    continue
                keys, counts = block.total()
                if values is None:
                    values = (counts if current >= _BLOCKS else bits(keys, counts)).astype(np.float32)
                asked = _unpack_keys(row["keys"], row["size"])
                answers.append((row["slice"], row["size"], row["keys"], _pack(values[np.searchsorted(keys, asked)])))
            if answers:
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*answers)], names=["slice", "size", "keys", "answers"])

    return run


def _score(tokens: int, distinct: int, texts: int):
    """Score the texts of a slice with the answers to its lists."""
    smoothed = lambda n: np.log10((n + 0.5) / (tokens + 0.5 * (distinct + 1)))
    spelling = np.log10(1 - _WORD_SHARE) if texts else 0.0

    def run(docs: pa.Table, answers: pa.Table) -> pa.Table:
        rows = answers.select(["size", "keys", "answers"]).to_pylist()
        known = Lookup(
            np.concatenate([_unpack_keys(r["keys"], r["size"]) for r in rows]), np.concatenate([_unpack(r["answers"], r["size"], np.float32) for r in rows])
        )
        done = []
        for table in text_slices(docs.to_batches(), "text", _SLICE):
            words = split_words(table["text"], lower=True)
            n, text = len(table), words.text_of_word()
            count = known.find(_word_keys(words)).astype(float)
            sums = np.r_[0.0, np.cumsum(known.find(run_keys(_byte_runs(words)[0], DEPTH + 1)), dtype=float)] * -_BIT
            # Each word with its space, in texts that each have an end mark, is a range of these bytes.
            length = words.ends - words.starts + 1
            begin = np.cumsum(length) - length + text
            end = np.cumsum(np.bincount(text, length, n)).astype(np.int64) + np.arange(n)
            # The end of each text is a token like its words.
            spelt = np.r_[sums[begin + length] - sums[begin], sums[end + 1] - sums[end]]
            count, text = np.r_[count, np.full(n, float(texts))], np.r_[text, np.arange(n)]
            # A word of no training text has only its spelling.
            frequency = np.where(count > 0, smoothed(count) + np.log10(_WORD_SHARE), -np.inf)
            score = np.logaddexp((spelt + spelling) / _LOG, frequency / _LOG) * _LOG
            columns = {
                "doc_id": table["doc_id"],
                "n_tokens": pa.array(words.counts + 1),
                "n_known": pa.array(np.bincount(text[count > 0], minlength=n)),
                "base_score": pa.array(np.bincount(text, smoothed(count), n)),
                "score": pa.array(np.bincount(text, score, n)),
            }
            done.append(pa.table(columns))
        return pa.concat_tables(done)

    return run


def _learn_tree(lists: DataFrame) -> ContextTree:
    """Build the tree of the nearest contexts from all runs of their length."""
    found = lists.where(F.col("block") < _BLOCKS).select("size", "keys", "counts").mapInArrow(_near_runs, "run long, n long")
    found = found.groupBy("run").agg(F.sum("n").alias("n")).where("n > 0").toArrow()
    run, n = found["run"].to_numpy().astype(np.uint64), found["n"].to_numpy()
    levels = [_add_up(run & np.uint64((1 << 8 * (d + 1)) - 1), n) for d in range(NEAR + 1)] if len(run) else []
    return ContextTree([run for run, _ in levels], [n.astype(float) for _, n in levels], int(n.sum()))


def score_texts(docs: DataFrame, train: Column) -> DataFrame:
    """``doc_id, n_tokens, n_known, train_tokens, base_score, score`` for each document.

    The model learns from the documents for which ``train`` is true. A-Z count as lower case. Tokens are words, separated
    by ASCII white space, and one end of text. ``base_score`` is the log10 probability under smoothed word
    frequencies, ``score`` that under the context tree, of the words' bytes with one space after each, mixed
    word by word with the frequencies of known words.
    ``n_known`` counts the tokens found in training texts, and ``train_tokens`` all tokens there.

    A null or empty text is an end alone. Without training documents every byte is equally
    likely. Rows without a ``doc_id`` are left out; rows that repeat one are added up. Other columns are ignored.
    """
    texts = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text", F.coalesce(train, F.lit(False)).alias("train"))
    size = texts.agg(F.sum(F.octet_length("text")).alias("bytes"), F.count_if("train").alias("learned")).first()
    slices = (size.bytes or 0) // _LISTED + 1
    texts = texts.withColumn("slice", F.pmod(F.xxhash64("doc_id", "text"), F.lit(slices)))
    lists = texts.groupBy("slice").applyInArrow(_list_keys, "slice long, block int, size int, keys binary, counts binary")
    lists = materialize(lists, "word-and-run-lists")

    by_block = lambda rows, *more: rows.repartition("block").sortWithinPartitions("block", *more)
    words = by_block(lists.where(F.col("block") >= _BLOCKS).drop("slice")).mapInArrow(_count_words, "n long, distinct long")
    found = words.agg(F.sum("n").alias("n"), F.sum("distinct").alias("distinct")).first()
    tokens, distinct = (found.n or 0) + size.learned, (found.distinct or 0) + (size.learned > 0)

    # Every list goes to its block twice: first to be counted, then to be answered.
    both = lists.withColumn("asks", F.explode(F.array(F.lit(False), F.lit(True)))).withColumn("counts", F.when(~F.col("asks"), F.col("counts")))
    answers = by_block(both, "asks").mapInArrow(_answer(_learn_tree(lists)), "slice long, size long, keys binary, answers binary")
    schema = "doc_id long, n_tokens long, n_known long, base_score double, score double"
    scored = texts.drop("train").groupBy("slice").cogroup(answers.groupBy("slice")).applyInArrow(_score(tokens, distinct, size.learned), schema)
    sums = scored.groupBy("doc_id").agg(*(F.sum(c).alias(c) for c in ("n_tokens", "n_known", "base_score", "score")))
    return sums.select("doc_id", "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"), "base_score", "score")
