import math
import random
import re
from collections import Counter

from pyspark.sql import functions as F

from geolake.llm import mixing
from geolake.llm.quality_rules import judge_quality


def _measures(text):
    words = re.findall("[^\x20\x09-\x0d]+", text or "")
    runs = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    times = Counter(runs)
    repeated = {i + k for i, run in enumerate(runs) if times[run] > 1 for k in range(5)}
    lines = [line for line in (text or "").split("\n") if line.split()]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated)


def test_measures_equal_plain_counts(documents, odd_texts):
    rows = [*odd_texts, (900, "a # b|c\na # b|c\n<>"), (901, "x y z " * 4)]
    for r in judge_quality(documents(rows)).collect():
        n, *_, repeated = expected = _measures(dict(rows)[r.doc_id])
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == expected
        assert r.base_failed == (n < 10 or 100 * repeated > 20 * n)
        assert not (r.base_failed and r.kept)


def test_keeps_text_and_rejects_symbols(documents):
    draw = random.Random(1)  # invented sentences
    text = lambda: " ".join(draw.choice("the of and to in house river walk green slow bring under often".split()) + draw.choice(["", "", ""]) for _ in range(120))
    good = [(i, text(), "en") for i in range(40)]
    bad = (99, " ".join(w + "%$#" for w in text().split()), "en")
    kept = {r.doc_id: r.kept for r in judge_quality(documents([*good, bad])).collect()}
    assert all(kept[i] for i in range(40)) and not kept[99]


def test_each_language_is_compared_with_itself(documents):
    draw = random.Random(2)  # invented word sequences
    text = lambda words: " ".join(draw.choice(words.split()) for _ in range(120))
    scripts = {"ru": ("дом река улица зелёный медленно под часто нести ходить лес", 40), "zh": ("房子 河流 街道 绿色 慢慢 下面 经常 带来 走路 森林", 10), None: ("12 345 6 78 901 23 4567 89 10 11", 5)}
    rows = [(lang, text(words)) for lang, (words, n) in scripts.items() for _ in range(n)]
    judged = judge_quality(documents([(i, words, lang) for i, (lang, words) in enumerate(rows)])).collect()
    assert len(judged) == len(rows) and all(r.kept for r in judged)


def _filled(sizes, weights, budget, limit=2.0):
    """Share out by weight, clamp, and share the excess again until nothing is above its limit."""
    target, open_ = dict.fromkeys(sizes, 0.0), {s for s in sizes if weights[s] > 0}
    while open_:
        rest = budget - sum(target[s] for s in sizes if s not in open_)
        share = {s: rest * weights[s] / sum(weights[x] for x in open_) for s in open_}
        above = {s for s in open_ if share[s] > limit * sizes[s]}
        target |= {s: limit * sizes[s] if s in above else share[s] for s in open_}
        if not above:
            break
        open_ -= above
    return target


def test_water_filling_and_drawn_words(documents):
    draw = random.Random(4)
    rows = [(i, "w " * draw.randint(0, 60), None, draw.choice(["a", "b", "B", "é", None])) for i in range(600)]
    docs = documents(rows)
    weights = {"B": 3.0, "a": 1.0, "b": 2.0, "é": 3.0, None: 1.0}
    assert {r.source: r.weight for r in mixing.cycling_weights(docs, (3.0, 1.0, 2.0)).collect()} == weights
    mix = mixing.mix_sources(docs, mixing.cycling_weights(docs, (3.0, 1.0, 2.0))).collect()
    sizes, taken = Counter(), Counter()
    for r in mix:
        sizes[r.source] += r.size
        taken[r.source] += r.taken
        assert 0 <= r.taken <= 2 * r.size
    expected = _filled(sizes, weights, 1.5 * sum(sizes.values()))
    assert len(mix) == len(rows)
    for r in mix:
        assert r.source_size == sizes[r.source] and math.isclose(r.target, expected[r.source])
    assert all(abs(taken[s] - expected[s]) <= 0.02 * expected[s] for s in sizes)


def test_long_documents_are_drawn_as_often_as_short_ones(documents):
    # Invented: in each of 300 sources one long document holds half of the words.
    rows = [(20 * s + i, "w " * (190 if i == 0 else 10), None, f"s{s}") for s in range(300) for i in range(20)]
    docs = documents(rows)
    for share in (0.3, 0.7):
        mix = mixing.mix_sources(docs, mixing.cycling_weights(docs, (1.0,)), share=share).collect()
        for size in (190, 10):
            copies = [r.copies for r in mix if r.size == size]
            assert abs(sum(copies) / len(copies) - share) < 0.1
        assert abs(sum(r.taken for r in mix) / sum(r.size for r in mix) - share) < 0.05


def test_reruns_agree_for_any_partitioning(documents):
    docs = documents([(i, "w " * (i % 17), None, str(i % 3)) for i in range(300)])
    weights = mixing.cycling_weights(docs, (3.0, 1.0, 2.0))
    draw = lambda d: sorted((r.doc_id, r.copies) for r in mixing.mix_sources(d, weights).collect())
    assert draw(docs) == draw(docs.repartition(7, F.col("doc_id") % 5))


def test_clamps_in_turn(spark):
    sources = spark.createDataFrame([("a", 10, 5.0), ("b", 100, 1.0), ("c", 30, 2.0), ("d", 40, 0.0)], "source string, source_size long, weight double")
    found = {r.source: r.target for r in mixing.water_fill(sources, F.lit(150.0)).collect()}
    assert found == {k: float(v) for k, v in _filled({"a": 10, "b": 100, "c": 30, "d": 40}, {"a": 5.0, "b": 1.0, "c": 2.0, "d": 0.0}, 150.0).items()}


def test_empty_tables(documents):
    assert judge_quality(documents([])).collect() == []
    assert mixing.mix_sources(documents([]), mixing.cycling_weights(documents([]), (1.0,))).collect() == []
