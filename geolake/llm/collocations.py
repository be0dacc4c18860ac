"""Mining phrases that occur together more often than their parts, by dynamic itemset counting.

A phrase can only be frequent if both phrases that are one word shorter are. Counting one length
after the other would read the corpus once a length. Here the corpus is cut into shards that are
read in turn, over and over, and lengths interleave: as soon as both shorter phrases have reached the
threshold, the longer one is counted too, from the next shard on, until it has
seen every shard once. The run ends when no phrase is left to count.

Which phrases have reached the threshold is known to every task from a bitmap of fixed size. Phrases
that share a bit with a frequent one may be counted needlessly, which costs time but changes no result.
Phrases are counted by a 64-bit hash of their words and language.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geolake.llm.bitmaps import bitmap, has_bit
from geolake.llm.words import mix, split_words, text_slices, window_hashes
from geolake.session import materialize, scratch_path

#: Phrases whose counts are added up before they leave a task.
_COUNTED_AT_ONCE = 1 << 22
_SENT_AT_ONCE = 1 << 18
_SEPARATORS = [*range(10, 14), *b".,;:!?"]
_IN_WORD = np.ones(256, bool)
_IN_WORD[[9, 32, *_SEPARATORS]] = False
_ENDS_PIECE = np.zeros(256, bool)
_ENDS_PIECE[_SEPARATORS] = True
_PIECES = "shard int, lang string, n long, words array<string>, codes binary"


def _encode(shards: int):
    """Texts as numbers into a list of their different words, one row a language; the last word of a piece is bit-inverted."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId()
        for table in text_slices(batches, "text"):
            langs = pc.dictionary_encode(table["lang"]).combine_chunks()
            for number, lang in enumerate(langs.dictionary):
                texts = table["text"].filter(pc.equal(langs.indices, number))
                words = split_words(texts, _IN_WORD, lower=True)
                if not len(words.starts):
                    continue
                _, first, codes = np.unique(words.hashes(), return_index=True, return_inverse=True)
                piece = np.cumsum(_ENDS_PIECE[words.data], dtype=np.int32)[words.starts]
                last = np.r_[(np.diff(piece) != 0) | (np.diff(words.text_of_word()) != 0), True]
                spelt = [words.data[start:end].tobytes().decode() for start, end in zip(words.starts[first], words.ends[first])]
                shard = (shard + 1) % shards
                row = [shard, lang.as_py(), len(codes), spelt, np.where(last, ~codes, codes).astype("<i4").tobytes()]
                yield pa.RecordBatch.from_arrays([pa.array([x], t) for x, t in zip(row, (pa.int32(), pa.string(), pa.int64(), pa.list_(pa.string()), pa.binary()))], names=["shard", "lang", "n", "words", "codes"])

    return run


@dataclass
class _Phrases:
    """All phrases of one row: ``keys[k]`` has, for each word, the hash of the ``k + 1`` words that begin with it."""

    lang: str
    words: pa.Array
    codes: np.ndarray
    ends_before: np.ndarray
    keys: list[np.ndarray]

    def in_one_piece(self, size: int) -> np.ndarray:
        n = len(self.codes)
        return self.ends_before[size - 1 : n] == self.ends_before[: max(0, n - size + 1)]


def _word_hashes(lang: str, words: pa.Array) -> np.ndarray:
    """A hash of each word; the same word in two languages is two words."""
    salt = np.frombuffer(hashlib.blake2b(lang.encode(), digest_size=8).digest(), np.uint64)
    return mix(split_words(pa.chunked_array([words]), np.ones(256, bool)).hashes() ^ salt)


def _phrases(batches: Iterator[pa.RecordBatch], longest: int) -> Iterator[_Phrases]:
    for batch in batches:
        for lang, words, codes in zip(batch["lang"], batch["words"], batch["codes"]):
            hashes = _word_hashes(lang.as_py(), words.values)
            codes = np.frombuffer(codes.as_buffer(), "<i4")
            ends = np.r_[0, np.cumsum(codes < 0, dtype=np.int32)]
            codes = np.where(codes < 0, ~codes, codes)
            yield _Phrases(lang.as_py(), words.values, codes, ends, [window_hashes(hashes[codes], size) for size in range(1, longest + 1)])


def _count_active(longest: int, single_words: bool, reached: np.ndarray, reached_a_cycle_ago: np.ndarray):
    """Count the phrases both of whose shorter phrases are in ``reached``, but weren't yet a full cycle ago."""

    def sums(keys: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        found, n = np.unique(np.concatenate(keys), return_counts=True)
        for i in range(0, len(found), _SENT_AT_ONCE):
            yield pa.RecordBatch.from_arrays([pa.array(found[i : i + _SENT_AT_ONCE].view(np.int64)), pa.array(n[i : i + _SENT_AT_ONCE])], names=["key", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = []
        for phrases in _phrases(batches, longest):
            if single_words:
                waiting.append(phrases.keys[0])
            for size in range(2, longest + 1):
                shorter = phrases.keys[size - 2]
                now, before = has_bit(reached, shorter), has_bit(reached_a_cycle_ago, shorter)
                active = now[:-1] & now[1:] & ~(before[:-1] & before[1:]) & phrases.in_one_piece(size)
                waiting.append(phrases.keys[size - 1][active])
            if sum(map(len, waiting)) >= _COUNTED_AT_ONCE:
                yield from sums(waiting)
                waiting = []
        if waiting:
            yield from sums(waiting)

    return run


def _spell(longest: int, frequent: np.ndarray):
    """The words of the phrases in ``frequent``, each once a task, or more often if a task has millions of them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sent = np.zeros(0, np.uint64)
        for phrases in _phrases(batches, longest):
            for size in range(2, longest + 1):
                at = np.flatnonzero(has_bit(frequent, phrases.keys[size - 1]) & phrases.in_one_piece(size))
                keys, first = np.unique(phrases.keys[size - 1][at], return_index=True)
                sent = sent if len(sent) < _COUNTED_AT_ONCE else sent[:0]
                place = np.searchsorted(sent, keys)
                new = np.append(sent, np.uint64(0))[place] != keys
                new |= place == len(sent)
                keys, first = keys[new], first[new]
                sent = np.insert(sent, place[new], keys)
                words = [phrases.words.take(pa.array(phrases.codes[at[first] + k])) for k in range(size)]
                columns = [pa.array([phrases.lang] * len(keys), pa.string()), pc.binary_join_element_wise(*words, " "), pa.array(keys.view(np.int64))]
                yield pa.RecordBatch.from_arrays(columns, names=["lang", "phrase", "key"])

    return run


def _inner_phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add each phrase's ``size`` and, as ``inner``, the hashes of all shorter phrases inside, by length and then by place."""
    for batch in batches:
        for lang in pc.unique(batch["lang"]):
            rows = batch.filter(pc.equal(batch["lang"], lang))
            words = pc.split_pattern(rows["phrase"], " ")
            sizes, begin = pc.list_value_length(words).to_numpy(), words.offsets.to_numpy()[:-1]
            hashes = _word_hashes(lang.as_py(), words.values)
            shorter = [window_hashes(hashes, n) for n in range(1, int(sizes.max()))]
            for size in np.unique(sizes):
                chosen = np.flatnonzero(sizes == size)
                inner = np.stack([shorter[n - 1][begin[chosen] + start] for n in range(1, size) for start in range(size - n + 1)], 1)
                lists = pa.FixedSizeListArray.from_arrays(pa.array(inner.ravel().view(np.int64)), inner.shape[1]).cast(pa.list_(pa.int64()))
                columns = [*rows.take(pa.array(chosen)).columns, pa.array(np.full(len(chosen), size, np.int32)), lists]
                yield pa.RecordBatch.from_arrays(columns, names=[*batch.schema.names, "size", "inner"])


def _count_phrases(pieces: DataFrame, least: int, longest: int, shards: int, slots: int) -> DataFrame:
    """``key, n`` of all phrases of up to ``longest`` words that occur at least ``least`` times."""
    nothing = np.zeros(slots // 64, np.uint64)
    counts, reached = None, [nothing]
    while len(reached) <= shards or not np.array_equal(reached[-1], reached[-1 - shards]):
        step = len(reached)
        a_cycle_ago = reached[-1 - shards] if step > shards else nothing
        shard = pieces.where(F.col("shard") == step % shards).select("lang", "words", "codes")
        new = shard.mapInArrow(_count_active(longest, step <= shards, reached[-1], a_cycle_ago), "key long, n long").withColumn("since", F.lit(step))
        summed = (new if counts is None else counts.unionByName(new)).groupBy("key").agg(F.sum("n").alias("n"), F.min("since").alias("since"))
        # A phrase has seen every shard once a cycle after its first occurrence at the latest.
        counts = materialize(summed.where((F.col("n") >= least) | (F.col("since") + shards - 1 > step)), "phrase-counts")
        reached.append(bitmap(counts.where(F.col("n") >= least), slots))
    return counts.where(F.col("n") >= least).select("key", "n")


def mine_collocations(docs: DataFrame, least: int = 30, longest: int = 4, covered_percent: int = 80, shards: int = 2, slots: int = 1 << 27) -> DataFrame:
    """``lang, phrase, a, l, r, n, score`` of each phrase of 2 to ``longest`` words that occurs at least ``least`` times.

    Texts are cut at punctuation and line breaks, and phrases lie within a piece; A-Z count as a-z. ``a`` is how
    often the phrase occurs, overlaps included, and ``n`` counts all words of the language. Cutting the phrase in two gives parts that
    occur ``l`` and ``r`` times and a score of 2,000,000 ``a / (l + r)``, rounded down; the cut with the lowest score counts, the first
    of equal ones. A phrase inside a longer frequent one is left out if that occurs at least ``covered_percent`` percent as often.

    Each shard is read about ``longest + 1`` times. ``slots`` limits the size in bits of the bitmap of frequent phrases that every task gets; it
    is a power of two. Smaller inputs use about one bit for eight words. A null text has no words; a null language is ``und``. Repeated rows each count. Other
    columns are ignored. An empty table gives an empty table.
    """
    path = scratch_path(docs.sparkSession, "pieces")
    texts = docs.select("text", F.coalesce("lang", F.lit("und")).alias("lang"))
    texts.mapInArrow(_encode(shards), _PIECES).write.option("compression", "zstd").parquet(path)
    pieces = docs.sparkSession.read.schema(_PIECES).parquet(path)
    n_words = pieces.agg(F.sum("n")).first()[0] or 0
    slots = min(slots, max(64, 1 << (n_words // 8).bit_length()))
    counts = _count_phrases(pieces, least, longest, shards, slots)

    spelt = pieces.select("lang", "words", "codes").mapInArrow(_spell(longest, bitmap(counts, slots)), "lang string, phrase string, key long")
    found = spelt.dropDuplicates(["key"]).join(counts, "key").select("lang", "phrase", "key", F.col("n").alias("a"))
    found = materialize(found.mapInArrow(_inner_phrases, "lang string, phrase string, key long, a long, size int, inner array<long>"), "phrases")

    # ``inner`` has the shorter phrases by length, then by place: all but the single words can be covered by this one.
    longer = found.select("a", F.explode(F.slice("inner", F.col("size") + 1, F.size("inner"))).alias("key"))
    most = longer.groupBy("key").agg(F.max("a").alias("longer"))
    open_ = found.join(most, "key", "left").where(F.coalesce(100 * _exact("longer") < covered_percent * _exact("a"), F.lit(True)))

    def part(start: Column, n: Column) -> Column:
        """The hash of the ``n`` words from place ``start`` on."""
        shorter = ((n - 1) * (2 * F.col("size") - n + 2) / 2).cast("int")
        return F.get("inner", shorter + start)

    cuts = open_.select("key", "lang", "phrase", "a", "size", "inner", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("cut"))
    cuts = cuts.select("key", "lang", "phrase", "a", "cut", part(F.lit(0), F.col("cut")).alias("left"), part(F.col("cut"), F.col("size") - F.col("cut")).alias("right"))
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(counts.select(F.col("key").alias(side), F.col("n").alias(name)), side)
    scored = cuts.withColumn("score", F.expr("cast(2000000 * cast(a as decimal(19,0)) as decimal(27,0)) div (cast(l as decimal(19,0)) + r)"))
    lowest = scored.groupBy("key", "lang", "phrase", "a").agg(F.min(F.struct("score", "cut", "l", "r")).alias("lowest"))
    words = pieces.groupBy("lang").agg(F.sum("n").alias("n"))
    return lowest.join(words, "lang").select("lang", "phrase", "a", "lowest.l", "lowest.r", "n", "lowest.score")


def _exact(count: str) -> Column:
    return F.col(count).cast("decimal(19,0)")


def top_collocations(docs: DataFrame, top: int = 2000, **options) -> DataFrame:
    """The ``top`` phrases of each language by score, then by number, then in byte order, with their ``rank``; see ``mine_collocations``."""
    order = Window.partitionBy("lang").orderBy(F.col("score").desc(), F.col("a").desc(), F.col("phrase"))
    ranked = mine_collocations(docs, **options).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")
