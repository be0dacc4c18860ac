"""Extract, publish, load, replace and merge jobs, run against small folders the tests build."""

from __future__ import annotations

import glob
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from geolake.model import ADMINS, BUILDINGS, DEFAULT_RELEASE, PLACES, PREVIOUS_RELEASE, Region
from geolake.plans import extract as ex
from geolake.plans import load as ld
from geolake.plans import reports
from geolake.plans.merge import merge_into_table
from geolake.operators.quality import latest_version
from geolake.sources.features import read_feature_table, read_table


def _codecs(path: str) -> set[str]:
    codecs = set()
    for f in glob.glob(os.path.join(path, "*.parquet")):
        meta = pq.ParquetFile(f).metadata
        for g in range(meta.num_row_groups):
            for c in range(meta.num_columns):
                codecs.add(meta.row_group(g).column(c).compression)
    return codecs


def test_extract_writes_zstd_with_theme_and_type(spark, sf001, tmp):
    src = ex.FlatTableSource(sf001)
    result = ex.extract_dataset(spark, src, PLACES, tmp)
    assert result.path == f"{tmp}/places_place.parquet"
    out = spark.read.parquet(result.path)
    assert out.columns[-2:] == ["theme", "type"] and "release" not in out.columns
    assert out.count() == result.row_count
    assert _codecs(result.path) == {"ZSTD"}
    expected = read_feature_table(spark, sf001, PLACES).where(F.col("release") == DEFAULT_RELEASE)
    count = reports.region_row_count(spark, src, [PLACES]).first()["cnt"]
    assert result.row_count == count
    assert out.select("theme", "type").distinct().collect() == [("places", "place")]
    assert expected.count() >= count


def test_empty_extract_keeps_full_schema(spark, sf001, tmp):
    nowhere = Region(10.0, -89.9, 10.0, -89.9)
    result = ex.extract_dataset(spark, ex.FlatTableSource(sf001), BUILDINGS, tmp, region=nowhere)
    out = spark.read.parquet(result.path)
    assert result.row_count == 0 and out.count() == 0
    assert out.columns == [c for c in read_feature_table(spark, sf001, BUILDINGS).columns if c != "release"] + ["theme", "type"]


def test_extract_all_manifest_and_failure_order(spark, sf001, tmp):
    manifest = ex.extract_all(spark, ex.FlatTableSource(sf001), tmp + "/out//").collect()
    assert [(r.position, r.theme, r.type) for r in manifest] == [(0, "places", "place"), (1, "buildings", "building"), (2, "admins", "administrative_boundary")]
    assert manifest[1].path == f"{tmp}/out/buildings_building.parquet"
    with pytest.raises(ValueError):
        ex.extract_all(spark, ex.FlatTableSource(sf001), tmp + "/bad", ["places:place", "roads"])
    assert not os.path.exists(tmp + "/bad")
    with pytest.raises(ValueError, match="transportation/segment"):
        ex.extract_all(spark, ex.FlatTableSource(sf001), tmp + "/missing", ["places:place", "transportation:segment", "admins:administrative_boundary"])
    assert os.path.exists(tmp + "/missing/places_place.parquet")
    assert not os.path.exists(tmp + "/missing/admins_administrative_boundary.parquet")


def test_restart_after_stop_gives_each_row_once(spark, sf001, tmp):
    src = ex.FlatTableSource(sf001)

    def stop(result):
        if result.position == 1:
            raise KeyboardInterrupt

    with pytest.raises(KeyboardInterrupt):
        ex.extract_all(spark, src, tmp, on_dataset_done=stop)
    first = ex.extract_all(spark, src, tmp).collect()
    second = ex.extract_all(spark, src, tmp).collect()
    assert first == second
    for row in first:
        assert spark.read.parquet(row.path).count() == row.row_count


def test_publish_copies_stale_files_but_extract_and_publish_does_not(spark, sf001, tmp):
    staging = f"{tmp}/staging"
    spark.range(3).write.parquet(f"{staging}/old_extract.parquet")
    os.makedirs(f"{staging}/sub/inner.parquet")
    published = ex.extract_and_publish(spark, ex.FlatTableSource(sf001), staging, f"{tmp}/dest", "/canada/raw/").collect()
    assert [r.uri for r in published] == [f"{tmp}/dest/canada/raw/{d.name}.parquet" for d in (PLACES, BUILDINGS, ADMINS)]
    assert not os.path.exists(f"{tmp}/dest/canada/raw/old_extract.parquet")
    for r in published:
        assert spark.read.parquet(r.uri).count() == r.row_count
    manifest = ex.publish_extracts(spark, staging, f"{tmp}/dest2", "canada/raw").collect()
    names = [r.name for r in manifest]
    assert names == sorted(names) and "old_extract.parquet" in names and len(names) == 4
    copied = spark.read.parquet(f"{tmp}/dest2/canada/raw/places_place.parquet")
    assert copied.schema == spark.read.parquet(f"{staging}/places_place.parquet").schema
    assert ex.publish_extracts(spark, f"{tmp}/empty", f"{tmp}/dest3", "x").count() == 0


def test_release_folder_layout_is_read_with_theme_and_type(spark, sf001, tmp):
    table = read_feature_table(spark, sf001, BUILDINGS)
    for release in (PREVIOUS_RELEASE, DEFAULT_RELEASE):
        part = table.where(F.col("release") == release).drop("release")
        part.write.parquet(f"{tmp}/release/{release}/theme=buildings/type=building")
    src = ex.ReleaseFolderSource(tmp)
    scanned = src.scan(spark, BUILDINGS, DEFAULT_RELEASE)
    assert scanned.columns[-2:] == ["theme", "type"]
    assert scanned.count() == table.where(F.col("release") == DEFAULT_RELEASE).count()
    a = ex.extract_frame(spark, src, BUILDINGS).count()
    b = ex.extract_frame(spark, ex.FlatTableSource(sf001), BUILDINGS).count()
    assert a == b


def test_load_replaces_rows_and_schema_and_survives_a_failed_write(spark, sf001, tmp):
    db = "load_test_db"
    results = ex.extract_datasets(spark, ex.FlatTableSource(sf001), f"{tmp}/x")
    loaded = ld.load_tables(spark, [(r.dataset, r.path) for r in results], db, database_location=f"{tmp}/wh").collect()
    assert [r.table_name for r in loaded] == [d.name for d in (PLACES, BUILDINGS, ADMINS)]
    for r, res in zip(loaded, results):
        t = read_table(spark, db, r.table_name)
        assert t.count() == r.row_count == res.row_count
        assert t.select("_ingested_at").distinct().count() == 1
    # Reload with fewer rows and one column less.
    smaller = spark.read.parquet(results[1].path).limit(10).drop("roof_shape")
    ld.replace_table(spark, smaller, db, "buildings_building")
    t = read_table(spark, db, "buildings_building")
    assert t.count() == 10 and "roof_shape" not in t.columns

    bad = spark.range(5).select(F.expr("assert_true(id < 3)").alias("x"))
    with pytest.raises(Exception):
        ld.replace_table(spark, bad, db, "buildings_building")
    assert read_table(spark, db, "buildings_building").count() == 10

    spark.range(1).createOrReplaceTempView("scratch_view")
    names = {r.table_name for r in ld.list_tables(spark, db).collect()}
    assert names == {d.name for d in (PLACES, BUILDINGS, ADMINS)}
    counts = reports.count_by_theme(spark, db).collect()
    assert [r.row_count for r in counts] == sorted([r.row_count for r in counts], reverse=True)


def test_merge_by_id_is_repeatable(spark, sf001, tmp):
    db = "merge_test_db"
    ld.create_database(spark, db, f"{tmp}/wh")
    latest = latest_version(read_feature_table(spark, sf001, BUILDINGS))
    old = latest.where(F.col("release") == PREVIOUS_RELEASE)
    new = latest.where(F.col("release") == DEFAULT_RELEASE)
    ld.replace_table(spark, old, db, "b")
    counts = merge_into_table(spark, db, "b", new)
    assert counts.get("insert", 0) > 0 and counts.get("delete", 0) > 0
    after = read_table(spark, db, "b")
    assert after.count() == new.count()
    assert after.exceptAll(new.select(after.columns)).count() == 0
    again = merge_into_table(spark, db, "b", new)
    assert set(again) == {"unchanged"}
    assert read_table(spark, db, "b").count() == new.count()


def test_ingestion_stamp_is_one_value(spark, sf001):
    from datetime import datetime, timezone

    from geolake.operators.stamp import stamp_ingestion

    df = read_feature_table(spark, sf001, ADMINS)
    fixed = datetime(2025, 1, 24, 3, 0, tzinfo=timezone.utc)
    stamped = stamp_ingestion(df, fixed)
    assert stamped.count() == df.count()
    assert [r[0] for r in stamped.select("_ingested_at").distinct().collect()] == [datetime(2025, 1, 24, 3, 0)]
    assert stamp_ingestion(df).select("_ingested_at").distinct().count() == 1


def test_ordered_preview_is_repeatable_top_k(spark, sf001):
    table = read_feature_table(spark, sf001, BUILDINGS)
    first = reports.preview_buildings(table, 20, ordered=True).collect()
    assert [r.id for r in first] == sorted(r.id for r in table.select("id").orderBy("id").limit(20).collect())
    assert reports.preview_buildings(table, 20, ordered=True).collect() == first
    assert reports.preview_places(read_feature_table(spark, sf001, PLACES), 7).count() == 7


def test_failed_extract_run_publishes_nothing(spark, sf001, tmp):
    with pytest.raises(ValueError, match="roads/segment"):
        ex.extract_and_publish(
            spark, ex.FlatTableSource(sf001), f"{tmp}/staging", f"{tmp}/dest", "canada/raw", ["places:place", "roads:segment"]
        )
    assert os.path.exists(f"{tmp}/staging/places_place.parquet")
    assert not os.path.exists(f"{tmp}/dest")


def test_sorted_extract_keeps_rows_and_orders_files(spark, sf001, tmp):
    src = ex.FlatTableSource(sf001)
    plain = ex.extract_dataset(spark, src, BUILDINGS, f"{tmp}/plain")
    ordered = ex.extract_dataset(spark, src, BUILDINGS, f"{tmp}/sorted", sort_within_files=True)
    assert plain.row_count == ordered.row_count
    a, b = spark.read.parquet(plain.path), spark.read.parquet(ordered.path)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    for f in glob.glob(os.path.join(ordered.path, "*.parquet")):
        xs = [r["xmin"] for r in pq.read_table(f, columns=["bbox"]).column("bbox").to_pylist() if r and r["xmin"] is not None]
        finite = [x for x in xs if x == x]
        assert finite == sorted(finite)


def test_resume_skips_finished_datasets_and_redoes_the_rest(spark, sf001, tmp):
    src = ex.FlatTableSource(sf001)
    seen = []

    def stop_in_second(result):
        seen.append(result.dataset.name)
        if result.position == 1:
            raise KeyboardInterrupt

    with pytest.raises(KeyboardInterrupt):
        ex.extract_datasets(spark, src, tmp, on_dataset_done=stop_in_second, resume=True)
    first_files = sorted(glob.glob(f"{tmp}/places_place.parquet/*.parquet"))
    results = ex.extract_datasets(spark, src, tmp, resume=True)
    # places was finished and is reused as is; the others are extracted (again).
    assert sorted(glob.glob(f"{tmp}/places_place.parquet/*.parquet")) == first_files
    assert [r.dataset.name for r in results] == ["places_place", "buildings_building", "admins_administrative_boundary"]
    for r in results:
        assert spark.read.parquet(r.path).count() == r.row_count
    # Other parameters never reuse a finished record.
    other = ex.extract_datasets(spark, src, tmp, [PLACES], region=Region(-100.0, 40.0, -90.0, 50.0), resume=True)
    assert other[0].row_count == spark.read.parquet(other[0].path).count() < results[0].row_count


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_extract_rows_equal_a_direct_query(spark, data_root, folder):
    from collections import Counter

    import duckdb

    from geolake import queries

    table_dir = str(data_root / folder)
    got = Counter(
        (r.id, r.version, r.bbox.xmin, r.bbox.xmax, r.bbox.ymin, r.bbox.ymax, r.theme, r.type)
        for r in queries.extract_places(spark, table_dir).collect()
    )
    rows = duckdb.connect().execute(
        f"""SELECT id, version, bbox.xmin, bbox.xmax, bbox.ymin, bbox.ymax, 'places', 'place'
            FROM read_parquet('{data_root / folder / 'places_place'}.parquet')
            WHERE release = '2025-01-22.0'
              AND bbox.xmin < CAST(-52.6 AS FLOAT) AND bbox.xmax > CAST(-141.0 AS FLOAT)
              AND bbox.ymin < CAST(83.1 AS FLOAT) AND bbox.ymax > CAST(41.7 AS FLOAT)"""
    ).fetchall()
    assert got == Counter(tuple(r) for r in rows)


def test_release_scans_together_hold_every_row_once(spark, odd):
    from geolake.sources.features import scan_release

    table = read_feature_table(spark, odd, BUILDINGS)
    releases = [r.release for r in table.select("release").distinct().collect()]
    scans = [scan_release(table, BUILDINGS, r).withColumn("release", F.lit(r)) for r in releases]
    union = scans[0]
    for s in scans[1:]:
        union = union.unionByName(s)
    union = union.drop("theme", "type").select(table.columns)
    assert union.count() == table.count()
    assert union.exceptAll(table).count() == 0 and table.exceptAll(union).count() == 0
    empty = scan_release(table, BUILDINGS, "1999-01-01.0")
    assert empty.count() == 0 and empty.columns[-2:] == ["theme", "type"]
