import math
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from geolake.llm import language_model
from geolake.llm.context_tree import ContextTree, refine
from geolake.llm.language_model import score_texts
from geolake.llm.quality_classifier import score_quality


def test_word_scores_equal_plain_counts(documents, odd_texts):
    train = F.col("doc_id") % 3 != 0
    tokens = {i: [*(t or "").lower().split(), None] for i, t in odd_texts}
    counts = Counter(w for i, words in tokens.items() if i % 3 for w in words)
    total, distinct = sum(counts.values()), len(counts)
    rows = score_texts(documents(odd_texts), train).collect()
    assert len(rows) == len(odd_texts)
    for row in rows:
        words = tokens[row.doc_id]
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (distinct + 1))) for w in words)
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(words), sum(counts[w] > 0 for w in words), total)
        assert math.isclose(row.base_score, base, rel_tol=1e-6)
        assert row.score < 0


def test_without_training_texts_all_bytes_are_equally_likely(documents):
    row = score_texts(documents([(1, "ab")]), F.lit(False)).first()
    assert (row.n_known, row.train_tokens) == (0, 0)
    assert math.isclose(row.score, -4 * math.log10(256), rel_tol=1e-5)


def test_rare_words_are_learned_at_any_corpus_size(documents):
    # Invented: 3,000 different words, each found in one text, and held-out texts made of them.
    draw = np.random.default_rng(3)
    words = ["".join(draw.choice(list("abcdefghijklmnopqrstuvwxyz"), 9)) for _ in range(3000)]
    rows = [(i, " ".join(words[k % 3000] for k in range(i * 50, i * 50 + 50))) for i in range(60)]
    held_out = [(1000 + i, " ".join(draw.choice(words, 40))) for i in range(20)]
    scores = []
    for part in (15, 30, 60):
        scored = score_texts(documents([*rows[:part], *held_out]), F.col("doc_id") < 1000).where("doc_id >= 1000").collect()
        scores.append(sum(r.score for r in scored))
    assert scores[0] < scores[1] < scores[2]
    # A tenth of each token's probability comes from its frequency.
    assert scores[2] > sum(r.base_score for r in scored) - 20 * 41


def test_byte_runs_seen_once_are_learned_in_a_large_corpus(documents):
    # Invented: 900,000 letters a to e, and one text with other letters; both held-out words are new.
    letters = np.random.default_rng(5).choice(list("abcde "), (300, 3000))
    rows = [*((i, "".join(x)) for i, x in enumerate(letters)), (300, "qzxvkjwpqy"), (1000, "zxvkjwpq"), (1001, "qwzpkxjv")]
    scores = {r.doc_id: r.score for r in score_texts(documents(rows), F.col("doc_id") < 1000).where("doc_id >= 1000").collect()}
    assert scores[1000] > scores[1001] + 3


def test_longer_contexts_are_distributions():
    # Invented counts of the 256 bytes after three contexts that share their last bytes.
    contexts = np.array([int.from_bytes(x) << 8 for x in (b"abcdef", b"xbcdef", b"xycdef")], np.uint64)
    runs = (contexts[:, None] + np.arange(256, dtype=np.uint64)).reshape(-1)
    counts = np.zeros(len(runs), np.int64)
    counts[[97, 98, 256 + 97]] = 1000, 1, 3
    p = 10 ** refine(runs, counts, np.full(len(runs), -math.log10(256))).reshape(3, 256)
    assert np.allclose(p.sum(axis=1), 1)
    assert p[0, 97] > 0.95 and p[0, 98] > p[0, 99]
    assert p[2, 97] > 0.9


def test_counting_holds_little_besides_its_counts():
    # Invented: 6 MB of random letters in words of seven.
    letters = np.random.default_rng(4).integers(97, 123, (600, 10_000), dtype=np.uint8)
    letters[:, ::8] = 32
    batch = pa.RecordBatch.from_arrays([pa.array([x.tobytes().decode() for x in letters])], names=["text"])
    tracemalloc.start()
    try:
        positions = sum(int(b["n"].to_numpy().sum()) for b in language_model._counts(iter([batch])))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    # Every text has 1,250 words, and a byte run for each letter, each space after a word and its end.
    assert positions == 600 * (1250 + 8750 + 1250 + 1)
    assert peak < 250e6


def test_tree_is_a_distribution_and_learns_contexts():
    text = np.frombuffer(b"abcabcabcabdabcabc" * 20, np.uint8).astype(np.uint64)
    runs, counts = [], []
    for d in range(3):
        packed = sum(text[2 - k : len(text) - k] << np.uint64(8 * k) for k in range(d + 1))
        run, count = np.unique(packed, return_counts=True)
        runs.append(run)
        counts.append(count.astype(float))
    tree = ContextTree(runs, counts, len(text))
    for context in (b"ab", b"zz", b"bd"):
        log_p = tree.score(np.arange(256, dtype=np.uint64) + np.uint64(int.from_bytes(context) << 8))
        assert math.isclose((10**log_p).sum(), 1, abs_tol=1e-4)
    assert 10 ** tree.score(np.array([int.from_bytes(b"abc")], np.uint64))[0] > 0.8


def test_quality_scores_tell_word_lists_from_text(spark, documents):
    # Invented: good texts use common words, bad ones are lists.
    good = [(i, f"the cat of house {i} and the dog is in the garden of town {i % 7} " * 3) for i in range(0, 200, 2)]
    bad = [(i, f"zip{i} | zap{i % 5} | zop | zup{i} | " * 5) for i in range(1, 200, 2)]
    labels = spark.createDataFrame([(i, int(i % 2 == 0)) for i in range(150)] + [(3, None)], "doc_id long, quality int")
    scores = {r.doc_id: r.score for r in score_quality(documents([*good, *bad, (900, None)]), labels).collect()}
    assert 0 <= scores[900] <= 1
    assert all((scores[i] > 0.5) == (i % 2 == 0) for i in range(150, 200))


def test_quality_scores_without_labels(spark, documents):
    none = spark.createDataFrame([], "doc_id long, quality int")
    assert [r.score for r in score_quality(documents([(1, "a")]), none).collect()] == [0.5]
