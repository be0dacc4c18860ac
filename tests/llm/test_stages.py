from geolake.llm import stages
from geolake.session import materialize

STAGES = [stages.keep_usual_documents, stages.remove_repeated_lines, stages.keep_one_of_each_group, stages.remove_benchmark_passages, stages.mix_by_source]


def _run(spark, docs, folder):
    out = []
    for stage in STAGES:
        docs = materialize(stage(spark, docs, folder), "stage")
        out.append(docs)
    return out


def test_each_stage_takes_effect(spark, documents, tmp):
    words = lambda start, n: " ".join(f"w{i}" for i in range(start, start + n))
    spark.createDataFrame([(1, words(9000, 20))], "item_id long, text string").write.parquet(f"{tmp}/benchmark.parquet")
    rows = [(1, words(0, 60)), (2, words(0, 59) + " neu"), (3, "kurz"), (4, words(9000, 20)), (5, words(100, 700) + "\n" + words(9000, 15)), (6, None), (7, words(2000, 40) + "\n" + words(100, 700)), (None, words(0, 60))]
    usual, lines, groups, clean, mixed = _run(spark, documents(rows, n_chars="long"), tmp)
    ids = lambda df: {r.doc_id for r in df.collect()}
    assert ids(usual) == {1, 2, 4, 5, 7}
    texts = {r.doc_id: r.text for r in lines.collect()}
    assert set(texts) == {1, 4, 5, 7} and texts[7] == words(2000, 40)
    assert ids(groups) == {1, 4, 5, 7}
    left = {r.doc_id: r for r in clean.collect()}
    assert set(left) == {1, 5, 7} and "w9001" not in left[5].text and left[5].n_chars == len(left[5].text)
    assert "repetition" in mixed.columns and ids(mixed) <= {1, 5, 7}


def test_empty_tables_pass_all_stages(spark, documents, tmp):
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp}/benchmark.parquet")
    docs = documents([])
    for stage in STAGES:
        assert stage(spark, docs, tmp).collect() == []
