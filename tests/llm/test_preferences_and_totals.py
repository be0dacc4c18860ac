import random
from collections import Counter

import pytest

from geolake.llm.preferences import format_preferences
from geolake.llm.token_totals import apply_changes, signed_totals, token_totals

TURNS = "array<struct<role:string,text:string>>"


def test_shared_turns_become_the_prompt(spark):
    # Invented turns.
    pairs = [(1, [("user", "hi"), ("assistant", "yes")], [("user", "hi"), ("assistant", "no"), ("user", "why")]), (2, None, [("user", None)]), (None, [("user", "a")], [("user", "a")]), (4, [], [])]
    rows = {r.pair_id: r for r in format_preferences(spark.createDataFrame(pairs, f"pair_id long, chosen {TURNS}, rejected {TURNS}")).collect()}
    first = rows[1]
    assert (first.n_shared, first.prompt) == (1, "<|user|>\nhi<|end|>\n")
    assert [first.chosen[s.start : s.end] for s in first.chosen_spans] == ["yes<|end|>\n"]
    assert [first.rejected[s.start : s.end] for s in first.rejected_spans] == ["no<|end|>\n"]
    assert first.rejected.endswith("<|user|>\nwhy<|end|>\n")
    assert (rows[2].prompt, rows[2].chosen, rows[2].rejected) == ("", "", "<|user|>\n<|end|>\n")
    assert (rows[None].n_shared, rows[None].chosen, rows[None].rejected) == (1, "", "")
    assert rows[4].n_shared == 0


def _changes(spark, rows):
    return spark.createDataFrame(rows, "change string, source string, lang string, tokenizer string, tokens long, old_tokens long")


def test_a_batch_counts_once(spark, tmp):
    store = f"{tmp}/totals"
    assert token_totals(spark, store).collect() == []
    added = _changes(spark, [("insert", "s", "en", "v1", 5, None), ("insert", "s", None, "v1", 7, None), ("revise", "s", "en", "v1", 9, 5), ("insert", "s", "en", "v2", None, None)])
    assert apply_changes(added, store, "one") and not apply_changes(added, store, "one")
    assert apply_changes(_changes(spark, [("delete", "s", None, "v1", 7, None)]), store, "two")
    assert {(r.source, r.lang, r.tokenizer, r.documents, r.tokens) for r in token_totals(spark, store).collect()} == {("s", "en", "v1", 1, 9), ("s", "en", "v2", 1, 0)}


def test_an_attempt_without_a_commit_does_not_count(spark, tmp):
    store = f"{tmp}/totals"
    apply_changes(_changes(spark, [("insert", "s", "en", "v1", 5, None)]), store, "one")
    signed_totals(_changes(spark, [("insert", "s", "en", "v1", 100, None)])).write.parquet(f"{store}/changes/stopped")
    assert [r.tokens for r in token_totals(spark, store).collect()] == [5]


def test_running_totals_equal_counting_all_changes(spark, tmp):
    store, draw = f"{tmp}/totals", random.Random(3)
    held, expected = {}, Counter()
    for batch in range(7):
        rows = []
        for _ in range(30):
            kind, i = draw.choice(["insert", "revise", "delete"]), draw.randrange(40)
            key, old = held.get(i, ((draw.choice(["a", "b", None]), draw.choice(["en", None]), "v1"), None))
            if (kind == "insert") == (i in held):
                continue
            new = draw.randint(0, 9)
            rows.append((kind, *key, old if kind == "delete" else new, old))
            held[i] = (key, new)
            if kind == "delete":
                del held[i]
        assert apply_changes(_changes(spark, rows), store, str(batch), fold_after=3)
        assert not apply_changes(_changes(spark, rows), store, str(batch // 2), fold_after=3)
    for key, tokens in held.values():
        expected[key] += tokens
    assert {(r.source, r.lang, r.tokenizer): r.tokens for r in token_totals(spark, store).collect()} == dict(expected)
    # Six batches are in the running totals, so only the changes of the seventh are read.
    read = token_totals(spark, store).inputFiles()
    assert len({path.split("/changes/")[1].split("/")[0] for path in read if "/changes/" in path}) == 1


def test_unknown_changes_are_an_error(spark, tmp):
    with pytest.raises(Exception, match="unknown change"):
        apply_changes(_changes(spark, [("drop", "s", "en", "v1", 5, None)]), f"{tmp}/totals", "one")
