import time

from geolake.llm import line_duplicates, stages
from geolake.llm.line_duplicates import find_repeated_lines
from geolake.session import materialize


def _expected(rows, least=0.8):
    seen, out = [], {}
    for doc_id, text in sorted(rows):
        removed, lines = [], 0
        for number, line in enumerate((text or "").split("\n")):
            words = line.split()
            if words:
                lines += 1
                tokens = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))}
                if any(len(tokens & other) >= least * len(tokens | other) for other in seen):
                    removed.append(number)
                seen.append(tokens)
        out[doc_id] = (lines, len(removed), removed)
    return out


def test_equals_comparing_with_all_earlier_lines(documents, odd_texts):
    long = " ".join(f"w{i}" for i in range(40))
    rows = [*odd_texts, (500, f"{long}\nkurz\n{long} ende"), (501, f"\n{long.replace('w7 ', 'v7 ')}\nkurz")]
    found = {r.doc_id: (r.n_lines, r.n_removed, r.removed) for r in find_repeated_lines(documents(rows)).collect()}
    assert found == _expected(rows)


def test_empty_table(documents):
    assert find_repeated_lines(documents([])).collect() == []


def test_lines_with_a_common_half_are_told_apart_before_their_texts_are_compared(documents, monkeypatch):
    compared = []
    compare = line_duplicates.similar_pairs
    monkeypatch.setattr(line_duplicates, "similar_pairs", lambda pairs, *rest: compared.append(pairs.count()) or compare(pairs, *rest))
    # Invented lines: each half is in 20 lines.
    half = lambda side, i: " ".join(f"{side}{i}x{k}" for k in range(60))
    rows = [(20 * i + j, f"{half('a', i)} {half('b', j)}") for i in range(20) for j in range(20)]
    assert all(r.n_removed == 0 for r in find_repeated_lines(documents(rows)).collect())
    assert sum(compared) < len(rows)


def test_only_wanted_lines_leave_their_documents(documents):
    # Invented: 400 documents of 50 lines, of which one line each in every tenth is wanted.
    docs = documents([(i, "\n".join(f"line {k} of {i}" for k in range(50))) for i in range(400)])
    wanted = documents([(i, None) for i in range(0, 400, 10)]).selectExpr("doc_id", "cast(doc_id % 50 as int) as line")
    found = {(r.doc_id, r.line): r.text for r in line_duplicates._texts_of_lines(docs.select("doc_id", "text"), wanted).collect()}
    assert all(found[i, i % 50] == f"line {i % 50} of {i}" for i in range(0, 400, 10))
    assert len(found) < 400


def test_time_grows_with_the_lines_of_a_document(spark, documents, tmp):
    def seconds(lines):
        # Invented lines, each in two documents with one more word in the second.
        text = lambda end: "\n".join(" ".join(f"w{i}x{k}" for k in range(12)) + end for i in range(lines))
        docs = materialize(documents([(1, text("")), (2, text(" z"))]), "long-documents")
        begin = time.monotonic()
        left = stages.remove_repeated_lines(spark, docs, tmp).collect()
        assert [r.doc_id for r in left] == [1] and left[0].text == text("")
        return time.monotonic() - begin

    seconds(100)
    assert seconds(40_000) < 3 * seconds(20_000)
