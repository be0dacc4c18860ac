from geolake.llm.passages import remove_repeated_passages


def _expected(rows, window):
    seen, out = set(), {}
    for doc_id, text in sorted(rows):
        words = (text or "").split()
        kept = [True] * len(words)
        for start in range(len(words) - window + 1):
            run = tuple(words[start : start + window])
            if run in seen:
                kept[start : start + window] = [False] * window
            seen.add(run)
        out[doc_id] = (len(words), kept.count(False), " ".join(w for w, k in zip(words, kept) if k))
    return out


def test_equals_a_scan_in_order_of_ids(documents, odd_texts):
    for window in (3, 8):
        rows = remove_repeated_passages(documents(odd_texts), window).collect()
        assert {r.doc_id: (r.n_words, r.n_removed, r.text) for r in rows} == _expected(odd_texts, window)


def test_rows_that_repeat_an_id_keep_each_other(documents):
    rows = remove_repeated_passages(documents([(1, "a b c d"), (1, "a b c d"), (2, "a b c d"), (None, "a b c d")]), 3).collect()
    assert sorted((r.doc_id, r.text) for r in rows) == [(1, "a b c d"), (1, "a b c d"), (2, "")]


def test_empty_table(documents):
    assert remove_repeated_passages(documents([])).collect() == []
