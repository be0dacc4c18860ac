import random
import re

import numpy as np
from pyspark.sql import functions as F

from geolake.llm import decontamination
from geolake.llm.fm_index import FMIndex

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def _expected(docs, items, window):
    runs = {}
    for item, text in items:
        words = WORD.findall((text or "").lower())
        for start in range(max(1, len(words) - window + 1)) if words and item is not None else ():
            runs.setdefault(tuple(words[start : start + window]), set()).add(str(item))
    out = {}
    for doc_id, text in docs:
        words, hit, found = WORD.findall((text or "").lower()), set(), set()
        for size in {len(r) for r in runs}:
            for start in range(len(words) - size + 1):
                if owners := runs.get(tuple(words[start : start + size])):
                    hit.update(range(start, start + size))
                    found |= owners
        out[doc_id] = (len(words), len(hit), sorted(found))
    return out


def test_equals_a_plain_search(spark, documents, odd_texts, monkeypatch):
    draw = random.Random(2)
    items = [(i, "".join(draw.choice(["a ", "B-", "c, "]) for _ in range(draw.randint(0, 9)))) for i in range(12)]
    items += [(None, "a b"), (40, None), (3, "d e d")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for pass_bytes in (decontamination.PASS_BYTES, 30):  # a small limit forces several passes
        monkeypatch.setattr(decontamination, "PASS_BYTES", pass_bytes)
        found = decontamination.find_benchmark_passages(documents(odd_texts), benchmark, 5, shard_bytes=400)
        rows = found.select("row.doc_id", "n_words", decontamination.hit_words(F.col("spans")).alias("hit"), "items").collect()
        assert {r.doc_id: (r.n_words, r.hit, r["items"]) for r in rows} == _expected(odd_texts, items, 5)


def test_cuts_the_passage_and_keeps_the_rest(spark, documents):
    benchmark = spark.createDataFrame([(1, "zwei drei vier")], "item_id long, text string")
    found = decontamination.find_benchmark_passages(documents([(1, "Éins, Zwei drei-VIER! fünf"), (2, None)]), benchmark)
    texts = found.select("row.doc_id", decontamination.without_spans(F.col("row.text"), F.col("spans")).alias("text")).collect()
    assert {r.doc_id: r.text for r in texts} == {1: "Éins, ! fünf", 2: None}


def test_index_finds_every_occurrence():
    text = np.array([*np.random.default_rng(1).integers(1, 4, 300), 0, 1, 1, 1, 0])
    phrases = np.array([[1, 1], [2, 3], [3, 1], [9, 9]])
    rows, places = FMIndex(text).find(phrases)
    expected = {(r, i) for r, p in enumerate(phrases) for i in range(len(text) - 1) if (text[i : i + 2] == p).all()}
    assert set(zip(rows.tolist(), places.tolist())) == expected and len(rows) == len(expected)


def test_without_benchmark_or_documents(spark, documents):
    nothing = spark.createDataFrame([], "item_id long, text string")
    assert [r.spans for r in decontamination.find_benchmark_passages(documents([(1, "a b")]), nothing).collect()] == [[]]
    assert decontamination.find_benchmark_passages(documents([]), nothing).collect() == []
