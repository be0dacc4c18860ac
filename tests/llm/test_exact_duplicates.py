import re
import uuid
from collections import Counter

from geolake.llm.exact_duplicates import EXACT_DUPLICATES_SQL, deduplicate, open_index
from geolake.llm.queries import exact_duplicate_documents

from ..oracle import assert_same


def _new_index(spark, tmp, buckets=4):
    name = f"digests_{uuid.uuid4().hex}"
    open_index(spark, name, f"{tmp}/index", buckets)
    return name


def _plain(text):
    return re.sub("[\x20\x09-\x0d]+", " ", text or "")


def test_first_of_equal_texts_stays(spark, documents, odd_texts, tmp):
    rows = [*odd_texts, (900, "a b"), (901, "a \t\r\n b"), (902, "a\x0bb"), (903, " a b"), (904, "a b"), (905, "a b")]
    found = {r.doc_id: r for r in deduplicate(documents(rows), _new_index(spark, tmp)).collect()}
    first, times = {}, Counter(_plain(text) for _, text in rows)
    for doc, text in rows:
        first.setdefault(_plain(text), doc)
    assert len(found) == len(rows)
    for doc, text in rows:
        r = found[doc]
        assert (r.keep_id, r.group_size, r.kept) == (first[_plain(text)], times[_plain(text)], first[_plain(text)] == doc)


def test_later_batches_meet_the_index(spark, documents, tmp):
    index = _new_index(spark, tmp)
    kept = lambda rows: {r.doc_id: (r.keep_id, r.kept) for r in deduplicate(documents(rows), index).collect()}
    first, second = [(5, "x"), (6, "y"), (7, "x")], [(1, "x"), (2, "z"), (3, "z"), (6, "y")]
    assert kept(first) == {5: (5, True), 6: (6, True), 7: (5, False)}
    expected = {1: (5, False), 2: (2, True), 3: (2, False), 6: (6, True)}
    assert kept(second) == expected
    # Sending a batch again changes neither the answer nor the index.
    assert kept(second) == expected and spark.table(index).count() == 3
    # The index outlives its entry in the catalog.
    spark.sql(f"DROP TABLE {index}")
    open_index(spark, index, f"{tmp}/index", 4)
    assert kept([(9, "y")]) == {9: (6, False)}


def test_the_index_is_not_moved(spark, documents, tmp):
    index = _new_index(spark, tmp)
    deduplicate(documents([(i, str(i)) for i in range(50)]), index)
    detail = {r.col_name: r.data_type for r in spark.sql(f"DESCRIBE EXTENDED {index}").collect()}
    assert detail["Bucket Columns"] == detail["Sort Columns"] == "[`digest`]"
    new = spark.table(index).select("digest")
    plan = new.join(spark.table(index).hint("merge"), "digest", "left_anti")._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Exchange" not in plan


def test_rows_without_id_and_empty_tables(spark, documents, tmp):
    index = _new_index(spark, tmp)
    assert deduplicate(documents([]), index).collect() == []
    assert [r.doc_id for r in deduplicate(documents([(None, "x"), (1, "x")]), index).collect()] == [1]


def test_equals_sql(spark, data_root):
    for folder in ("sf0.01", "odd"):
        assert_same(exact_duplicate_documents(spark, str(data_root / folder)), str(data_root / folder), EXACT_DUPLICATES_SQL)
