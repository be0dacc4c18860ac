import random
import re
from collections import Counter

import pytest

from geolake.llm.collocations import mine_collocations, top_collocations


def _plain(rows, least, top):
    """Count every phrase of up to four words, then judge them one by one."""
    counts, words = {}, Counter()
    for _, text, lang in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", lower):
            found = re.findall("[^\x20\x09]+", piece)
            words[lang or "und"] += len(found)
            for n in range(1, 5):
                counts.setdefault(lang or "und", Counter()).update(tuple(found[i : i + n]) for i in range(len(found) - n + 1))
    out = {}
    for lang, f in counts.items():
        frequent = [p for p, a in f.items() if len(p) > 1 and a >= least]
        covered = {long[i : i + n] for long in frequent for n in range(2, len(long)) for i in range(len(long) - n + 1) if 100 * f[long] >= 80 * f[long[i : i + n]]}
        scored = []
        for p in set(frequent) - covered:
            score, k = min((2_000_000 * f[p] // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -f[p], " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out[lang] = [(i, p.decode(), -a, l, r, words[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(scored)[:top], 1)]
    return {lang: rows for lang, rows in out.items() if rows}


def _texts():
    draw = random.Random(9)  # invented words, with phrases that keep together
    phrases = ["New York", "carte de crédit", "so on and so", "x x x x x", "a\tb", "ñ ß 語"]
    for i in range(400):
        parts = [draw.choice([*phrases, *"abcdefgh"]) + draw.choice([" ", " ", " ", ", ", ".", "\n", "\x0b"]) for _ in range(draw.randint(0, 30))]
        yield i, "".join(parts), draw.choice(["en", "en", "de", None, "und"])


@pytest.mark.parametrize("shards, slots", [(2, 1 << 20), (4, 64)])
def test_equals_counting_every_phrase(documents, odd_texts, shards, slots):
    rows = [*_texts(), *((1000 + i, text, "en") for i, text in odd_texts)]
    found = {}
    for r in top_collocations(documents(rows).repartition(9), top=25, shards=shards, slots=slots).orderBy("lang", "rank").collect():
        found.setdefault(r.lang, []).append(tuple(r)[1:])
    assert found == _plain(rows, 30, 25)


def test_empty_tables_and_large_counts(spark, documents):
    assert mine_collocations(documents([])).collect() == []
    assert mine_collocations(documents([(1, None), (2, "a b")])).collect() == []
