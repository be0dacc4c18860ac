"""Sketches, sampling, search and summaries checked against exact computations."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from geolake.functions.text import normalize_text
from geolake.model import ADMINS, BUILDINGS, DEFAULT_DATASETS, PLACES
from geolake.plans import analytics
from geolake.sources.features import read_feature_table


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_quantiles_within_rank_tolerance(spark, data_root, folder):
    df = read_feature_table(spark, str(data_root / folder), BUILDINGS)
    row = analytics.height_quantiles(df).first()
    inside = analytics.in_release_and_region(df)
    heights = sorted(
        r.height for r in inside.where(F.col("height").isNotNull() & ~F.isnan("height") & (F.col("height") > 0)).collect()
    )
    n = len(heights)
    assert row.n == n
    for q, got in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
        exact_rank = math.ceil(q * n)
        ranks = [i + 1 for i, h in enumerate(heights) if h == got]
        assert ranks and min(abs(r - exact_rank) for r in ranks) <= 0.01 * n


def test_approx_distinct_within_two_percent(spark, sf001):
    features = [(d, read_feature_table(spark, sf001, d)) for d in DEFAULT_DATASETS]
    got = {(r.theme, r.release): r.approx_ids for r in analytics.approx_distinct_ids(features).collect()}
    for dataset, df in features:
        for r in df.groupBy("release").agg(F.countDistinct("id").alias("n")).collect():
            assert abs(got[(dataset.theme, r.release)] - r.n) <= 0.02 * r.n


def test_sample_is_repeatable_and_within_bounds(spark, sf001):
    df = read_feature_table(spark, sf001, BUILDINGS)
    n, f = df.count(), 0.05
    a = analytics.sample_rows(df, f, seed=9)
    b = analytics.sample_rows(df, f, seed=9)
    assert sorted(map(str, a.collect())) == sorted(map(str, b.collect()))
    size = a.count()
    assert abs(size - n * f) <= 4 * math.sqrt(n * f * (1 - f))
    assert a.exceptAll(df).count() == 0


def test_name_search_ignores_case_accents_and_spacing(spark, sf001):
    places = read_feature_table(spark, sf001, PLACES)
    base = {tuple(r) for r in analytics.place_name_search(places, "cafe").collect()}
    assert base
    for variant in ("CAFÉ", "  Café ", "ｃａｆｅ"):
        assert {tuple(r) for r in analytics.place_name_search(places, variant).collect()} == base
    with pytest.raises(ValueError):
        analytics.place_name_search(places, "   ")


def test_normalize_text():
    assert normalize_text("  Crème\tBRÛLÉE  ") == "creme brulee"
    assert normalize_text("ﬁ Café") == "fi cafe"
    assert normalize_text(None) is None


def test_building_class_summary_matches_pandas(spark, sf001):
    from pyspark.sql import Window

    # Ids whose top version is tied may keep either row; leave them out so both sides agree.
    df = read_feature_table(spark, sf001, BUILDINGS)
    top = Window.partitionBy("release", "id").orderBy(F.desc("version"))
    ranked = df.withColumn("_r", F.rank().over(top))
    tied = ranked.where(F.col("_r") == 1).groupBy("release", "id").count().where(F.col("count") > 1)
    df = df.join(tied.select("release", "id"), ["release", "id"], "left_anti")
    got = {r["class"]: r for r in analytics.building_class_summary(df).collect()}
    pdf = analytics.in_release_and_region(df).select("id", "version", "class", "height", "num_floors").toPandas()
    pdf = pdf.sort_values("version").groupby("id").tail(1)
    for cls, group in pdf.groupby("class", dropna=False):
        key = None if cls != cls else cls
        row = got[key]
        assert row.buildings == group["id"].nunique()
        measured = group["height"][(group["height"] > 0)]
        assert row.with_height == len(measured)
        if len(measured):
            assert row.avg_height == pytest.approx(measured.mean())


def test_late_updates_and_source_counts(spark, odd):
    features = [(d, read_feature_table(spark, odd, d)) for d in DEFAULT_DATASETS]
    late = analytics.late_source_updates(features)
    assert late.where(F.col("latest_update") <= F.to_timestamp(F.substring("release", 1, 10))).count() == 0
    assert late.groupBy("theme", "release", "id").count().where(F.col("count") > 1).count() == 0
    counts = analytics.source_dataset_counts(features).collect()
    admins_rows = read_feature_table(spark, odd, ADMINS).where(F.col("release") == "2025-01-22.0").count()
    assert sum(r.features for r in counts if r.theme == "admins" and r.dataset is None) <= admins_rows


def test_name_search_matches_python_filter(spark, odd):
    places = read_feature_table(spark, odd, PLACES)
    rows = places.where(F.col("release") == "2025-01-22.0").select("id", F.col("names.primary").alias("name")).collect()
    needle = normalize_text("  Coffee   SHOP ")
    expected = {(r.id, r.name) for r in rows if r.name is not None and needle in normalize_text(r.name)}
    got = {tuple(r) for r in analytics.place_name_search(places, "  Coffee   SHOP ").collect()}
    assert got == expected and got
