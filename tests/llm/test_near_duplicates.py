import random

import pyarrow as pa

from geolake.llm.near_duplicates import near_duplicate_classes, shingles
from geolake.llm.words import split_words


def _shingles(text):
    words = (text or "").split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def _expected(rows, least=0.8):
    sets = {doc_id: _shingles(text) for doc_id, text in rows}
    group = {doc_id: doc_id for doc_id in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and len(sets[a] & sets[b]) >= least * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {k: low if v == high else v for k, v in group.items()}
    return group


def test_equals_comparing_all_pairs(documents, odd_texts):
    draw = random.Random(3)
    base = [f"w{draw.randrange(500)}" for _ in range(200)]
    edited = []
    for i in range(60):  # copies of one text with up to ten words changed, some within reach of others only
        words = list(base)
        for at in draw.sample(range(200), i % 11):
            words[at] = f"x{draw.randrange(10**6)}"
        edited.append((1000 + i, " ".join(words)))
    rows = odd_texts + edited
    found = {r.doc_id: r.class_id for r in near_duplicate_classes(documents(rows)).collect()}
    assert found == _expected(rows)


def test_a_passage_repeated_in_one_copy_only(documents):
    rows = []
    for pair in range(40):  # invented: 20 words stand 1000 times in one text and once in the other, which lacks 12 words at its end
        words = [f"p{pair}w{i}" for i in range(120)]
        rows += [(2 * pair, " ".join(words[:20] * 1000 + words[20:])), (2 * pair + 1, " ".join(words[:108]))]
    found = {r.doc_id: r.class_id for r in near_duplicate_classes(documents(rows)).collect()}
    assert found == _expected(rows) == {i: i - i % 2 for i in range(80)}


def test_empty_table_and_missing_ids(documents):
    assert near_duplicate_classes(documents([(None, "a")])).collect() == []


def test_shingles_of_more_than_a_million_texts():
    n = (1 << 20) + 5
    text, _, counts = shingles(split_words(pa.chunked_array([["same line"] * n])), 5)
    assert (text == range(n)).all() and (counts == 1).all()
