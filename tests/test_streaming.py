"""Streaming extract and counts: files arrive in steps, the job stops and resumes exactly once."""

from __future__ import annotations

from pyspark.sql import functions as F

from geolake.model import ADMINS, BUILDINGS, DEFAULT_DATASETS, PLACES
from geolake.plans.extract import FlatTableSource, extract_frame
from geolake.sources.features import read_feature_table
from geolake.streaming import jobs


def _split(spark, df, folder, parts):
    pieces = df.randomSplit([1.0] * parts, seed=1)
    for i, piece in enumerate(pieces):
        piece.coalesce(1).write.parquet(f"{folder}/batch-{i}")


def test_stream_extract_resumes_without_loss_or_duplicates(spark, sf001, tmp):
    table = read_feature_table(spark, sf001, BUILDINGS)
    arriving = f"{tmp}/arriving"
    _split(spark, table, f"{tmp}/all", 4)
    import shutil

    for i in range(2):
        shutil.copytree(f"{tmp}/all/batch-{i}", f"{arriving}/batch-{i}")
    out, ckpt = f"{tmp}/out", f"{tmp}/ckpt"
    source = f"{arriving}/*"
    first = jobs.stream_extract(spark, source, table.schema, out, ckpt, max_files_per_trigger=1).count()
    for i in range(2, 4):
        shutil.copytree(f"{tmp}/all/batch-{i}", f"{arriving}/batch-{i}")
    final = jobs.stream_extract(spark, source, table.schema, out, ckpt, max_files_per_trigger=1)
    again = jobs.stream_extract(spark, source, table.schema, out, ckpt)
    expected = extract_frame(spark, FlatTableSource(sf001), BUILDINGS)
    assert 0 < first < final.count()
    assert again.count() == final.count() == expected.count()
    assert final.exceptAll(expected.select(final.columns)).count() == 0


def test_stream_counts_resume_and_include_empty_streams(spark, sf001, tmp):
    sources = []
    for dataset in DEFAULT_DATASETS:
        df = read_feature_table(spark, sf001, dataset)
        if dataset == ADMINS:
            df = df.limit(0)
        df.write.parquet(f"{tmp}/{dataset.name}/part-a")
        sources.append((dataset, f"{tmp}/{dataset.name}/*", df.schema))
    out, ckpt = f"{tmp}/counts", f"{tmp}/ckpt"
    jobs.stream_count_by_theme(spark, sources, out, ckpt)
    jobs.stream_count_by_theme(spark, sources, out, ckpt)
    got = {r.theme: r.row_count for r in jobs.stream_count_by_theme(spark, sources, out, ckpt).collect()}
    src = FlatTableSource(sf001)
    assert got["places"] == extract_frame(spark, src, PLACES).count()
    assert got["buildings"] == extract_frame(spark, src, BUILDINGS).count()
    assert got["admins"] == 0


def test_stream_region_counts_resume_as_files_arrive(spark, sf001, tmp):
    import shutil

    from geolake.operators.regions import region_theme_counts
    from geolake.plans.reports import union_all

    regions = spark.read.parquet(f"{sf001}/extract_regions.parquet")
    sources, tables = [], []
    for dataset in DEFAULT_DATASETS:
        df = read_feature_table(spark, sf001, dataset)
        a, b = df.randomSplit([1.0, 1.0], seed=3)
        a.write.parquet(f"{tmp}/all/{dataset.name}/part-a")
        b.write.parquet(f"{tmp}/all/{dataset.name}/part-b")
        shutil.copytree(f"{tmp}/all/{dataset.name}/part-a", f"{tmp}/in/{dataset.name}/part-a")
        sources.append((dataset, f"{tmp}/in/{dataset.name}/*", df.schema))
        tables.append(df.where(F.col("release") == "2025-01-22.0").select(F.lit(dataset.theme).alias("theme"), "bbox"))
    out, ckpt = f"{tmp}/counts", f"{tmp}/ckpt"
    partial = {(r.region_id, r.theme): r.cnt for r in jobs.stream_region_counts(spark, sources, regions, out, ckpt).collect()}
    for dataset in DEFAULT_DATASETS:
        shutil.copytree(f"{tmp}/all/{dataset.name}/part-b", f"{tmp}/in/{dataset.name}/part-b")
    final = {(r.region_id, r.theme): r.cnt for r in jobs.stream_region_counts(spark, sources, regions, out, ckpt).collect()}
    expected = {
        (r.region_id, r.theme): r.cnt
        for r in region_theme_counts(union_all(tables), regions, [d.theme for d in DEFAULT_DATASETS]).collect()
    }
    assert final == expected
    assert sum(partial.values()) < sum(final.values())
