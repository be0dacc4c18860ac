import random
import re
from itertools import permutations

import numpy as np
import pytest

from geolake.llm.filter_audit import audit_text_filters, effects_by_order, positional_counts, survival_words


def _fails(doc, text, rows):
    text = text or ""
    words = re.findall("[^\x20\x09-\x0d]+", text)
    return {
        "A": len(words) < 50,
        "B": 100 * len(set(words)) < 65 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
        "D": bool(re.search(r"[#$%&*|]", text)),
        "E": any(other < doc and (t or "") == text for other, t, *_ in rows),
    }


def _replayed(rows, labels):
    """Apply the filters one after the other, in every order."""
    failed = {doc: _fails(doc, text, rows) for doc, text, *_ in rows}
    parts = {}
    for doc, _, _, source in rows:
        parts.setdefault(source or "", []).append(doc)
    out, shapley = {}, {}
    for part, docs in parts.items():
        for order in permutations("ABCDE"):
            left = list(docs)
            for step, name in enumerate(order, 1):
                gone = [d for d in left if failed[d][name]]
                left = [d for d in left if not failed[d][name]]
                redundant = sum(failed[d][name] for d in docs) - len(gone)
                unique = sum(failed[d][name] and sum(failed[d].values()) == 1 for d in docs)
                lost = [sum(labels.get(d, (0, 0))[k] == 1 for d in gone) for k in (0, 1)]
                out[part, "".join(order), step] = (len(left), len(gone), redundant, unique, *lost)
                shapley[part, name] = shapley.get((part, name), 0) + len(gone)
    return {key: (*value, shapley[key[0], key[1][key[2] - 1]]) for key, value in out.items()}


def test_equals_applying_every_order(spark, documents, odd_texts):
    draw = random.Random(3)  # invented texts that fail some of the filters
    text = lambda: " ".join(draw.choice(["AB", "#", *(f"w{i}" for i in range(draw.choice([20, 300])))]) for _ in range(draw.randint(30, 90)))
    texts = [t for _, t in odd_texts] + [text() for _ in range(80)]
    texts += draw.sample(texts, 30)
    rows = [(i, t, None, draw.choice(["a", "b", "", None])) for i, t in enumerate(texts)]
    labels = {i: (draw.randint(0, 1), draw.choice([0, 1, None])) for i in range(0, len(rows), 2)}
    table = spark.createDataFrame([(i, *x) for i, x in labels.items()], "doc_id long, quality int, toxic int")
    found = {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in audit_text_filters(documents(rows, failed="string", part="string"), table).collect()}
    assert found == _replayed(rows, labels)


def test_words_and_bit_counts():
    failed = np.arange(32)
    words = survival_words(failed)
    assert all((int(words[f]) >> s) & 1 == (f & s == 0) for f in range(32) for s in range(32))
    draw = np.random.default_rng(1)
    words, owner = draw.integers(0, 1 << 32, 5000, dtype=np.uint32), draw.integers(0, 7, 5000)
    counts = positional_counts(words, owner, 8)
    assert all(counts[o, s] == np.sum(words[owner == o] >> np.uint32(s) & 1) for o in range(8) for s in range(32))


def test_fewer_filters_and_odd_tables(spark, documents):
    none = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert audit_text_filters(documents([]), none).collect() == []
    # Rows without an id are copies of a row with one; equal ids don't make copies.
    rows = [(None, "x", None, "s"), (1, "x", None, "s"), (1, "x", None, "s"), (None, "y", None, "s")]
    [row] = audit_text_filters(documents(rows), none).where("filter_order = 'EABCD' and step = 1").collect()
    assert (row.kept, row.removed) == (3, 1)
    survivors = spark.createDataFrame([("p", 0, 9), ("p", 1, 5), ("p", 2, 6), ("p", 3, 4)], "part string, subset int, survivors long")
    found = {(r.filter_order, r.step): (r.kept, r.removed, r.shapley) for r in effects_by_order(survivors, "XY", []).collect()}
    assert found == {("XY", 1): (5, 4, 6), ("XY", 2): (4, 1, 4), ("YX", 1): (6, 3, 4), ("YX", 2): (4, 2, 6)}
    with pytest.raises(ValueError):
        effects_by_order(survivors, "ABCDEF", [])
