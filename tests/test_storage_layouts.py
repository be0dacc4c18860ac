"""Release folders whose files differ, published folders of part files, and outputs that went missing."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from geolake import session
from geolake.model import BUILDINGS, PLACES
from geolake.plans import analytics, extract
from geolake.sources.features import read_release_folder, read_table


def test_release_folder_keeps_columns_that_only_some_files_have(spark, tmp):
    leaf = f"{tmp}/release/r1/theme=buildings/type=building"
    spark.range(3).write.parquet(f"{leaf}")
    spark.range(3, 5).withColumn("roof_color", F.lit("red")).write.mode("append").parquet(leaf)
    rows = {r["id"]: r["roof_color"] for r in read_release_folder(spark, tmp, BUILDINGS, "r1").collect()}
    assert rows == {0: None, 1: None, 2: None, 3: "red", 4: "red"}


def test_resume_redoes_a_missing_output(spark, sf001, tmp, monkeypatch):
    source = extract.FlatTableSource(sf001)
    first = extract.extract_datasets(spark, source, f"{tmp}/out", [PLACES], resume=True)[0]
    missing = lambda path: False if path == first.path else True
    done = []
    monkeypatch.setattr(extract, "extract_dataset", lambda *a, **k: done.append(a) or first)
    extract.extract_datasets(spark, source, f"{tmp}/out", [PLACES], resume=True)
    assert not done
    monkeypatch.setattr(extract, "path_exists", missing)
    extract.extract_datasets(spark, source, f"{tmp}/out", [PLACES], resume=True)
    assert done


def test_sample_does_not_depend_on_splits(spark, tmp):
    spark.range(20_000).repartition(3).write.option("parquet.block.size", 4096).parquet(f"{tmp}/rows")
    draws = []
    for size in ("4k", "64m"):
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        draws.append({r["id"] for r in analytics.sample_rows(spark.read.parquet(f"{tmp}/rows"), 0.1, seed=3).collect()})
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert draws[0] == draws[1] and 1700 < len(draws[0]) < 2300


def test_a_cluster_needs_a_shared_folder():
    class Context:
        master = "spark://host:7077"
        getCheckpointDir = staticmethod(lambda: None)
        getConf = staticmethod(dict)

    class Session:
        sparkContext = Context
        conf = {}

    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.checkpoint_root(Session)


def test_small_extract_files_are_loaded_into_files_near_the_target(spark, tmp_path):
    from geolake.plans import load
    from geolake.sinks import files_bytes, list_files

    extract = str(tmp_path / "extract")
    spark.range(40_000).selectExpr("id", "sha2(string(id), 256) as text").repartition(16).write.parquet(extract)
    target = files_bytes(spark, extract) // 3
    load.create_database(spark, "small_files", str(tmp_path / "warehouse"))
    load.load_table(spark, extract, "small_files", "rows", target_file_bytes=target)
    assert spark.table("small_files.rows").count() == 40_000
    assert list_files(spark, str(tmp_path / "warehouse")).count() <= 8
