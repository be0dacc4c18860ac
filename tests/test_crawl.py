"""Crawls that widen a table in place and crawls that read only changed folders. Rows and listings are made up for the test."""

from __future__ import annotations

import uuid

import pytest

from geolake.model import DEFAULT_DATASETS, PREVIOUS_RELEASE, qualified
from geolake.plans import extract
from geolake.plans.crawl import crawl_table
from geolake.plans.refresh import refresh_region_tables
from geolake.plans.reports import region_row_count


def _new(prefix="spark_catalog.test"):
    return f"{prefix}_{uuid.uuid4().hex[:10]}"


def test_widens_a_table_in_place(spark, tmp):
    database, old, new = _new(), f"{tmp}/release=r1", f"{tmp}/release=r%3A2"
    spark.createDataFrame([("a", 1), ("a", 1)], "id string, n int").write.parquet(old)
    crawl_table(spark, tmp, database, "t")
    table = lambda: spark.table(qualified(database, "t"))
    assert table().columns == ["id", "n", "release"] and table().count() == 2
    files = {f.name: f.stat().st_mtime_ns for f in __import__("pathlib").Path(old).iterdir()}

    spark.createDataFrame([("b", 2, "flat")], "id string, n smallint, roof string").write.parquet(new)
    spark.catalog.refreshTable(qualified(database, "t"))
    assert table().count() == 2  # unseen until the next crawl
    for _ in range(2):  # another crawl changes nothing
        crawl_table(spark, tmp, database, "t")
        assert table().dtypes == [("id", "string"), ("n", "int"), ("roof", "string"), ("release", "string")]
        assert sorted(map(tuple, table().collect()), key=str) == [("a", 1, None, "r1"), ("a", 1, None, "r1"), ("b", 2, "flat", "r:2")]
    assert files == {f.name: f.stat().st_mtime_ns for f in __import__("pathlib").Path(old).iterdir()}

    spark.createDataFrame([("c", 1 << 40)], "id string, n bigint").write.parquet(f"{tmp}/release=r3")
    with pytest.raises(ValueError, match="column n "):
        crawl_table(spark, tmp, database, "t")
    assert table().count() == 3


def test_refresh_replaces_six_tables(spark, sf001, tmp, monkeypatch):
    database, source = _new(), extract.FlatTableSource(sf001)

    def run(release):
        rows = refresh_region_tables(spark, source, f"{tmp}/staging", f"{tmp}/bucket", "/canada/raw/", database, release=release).collect()
        return {r.table_name: (r.row_count, r.columns) for r in rows}

    def expected(release):
        return {r["theme"]: r["cnt"] for r in region_row_count(spark, source, release=release).collect()}

    for release in (PREVIOUS_RELEASE, "2025-01-22.0", "2025-01-22.0"):
        found, counts = run(release), expected(release)
        assert len(found) == 6
        for dataset in DEFAULT_DATASETS:
            raw, loaded = found[f"raw_{dataset.name}"], found[dataset.name]
            assert raw[0] == loaded[0] == counts[dataset.theme]
            assert set(loaded[1]) == {*raw[1], "_ingested_at"} and raw[1] == sorted(raw[1])

    # A run that fails while loading leaves the tables after that point as they were.
    from geolake.plans import refresh

    load, done = refresh.load_table, []

    def stop_at_second(*args):
        if done:
            raise RuntimeError("stopped")
        done.append(load(*args))

    monkeypatch.setattr(refresh, "load_table", stop_at_second)
    with pytest.raises(RuntimeError, match="stopped"):
        run(PREVIOUS_RELEASE)
    old, new = expected(PREVIOUS_RELEASE), expected("2025-01-22.0")
    assert [spark.table(qualified(database, d.name)).count() for d in DEFAULT_DATASETS] == [old["places"], new["buildings"], new["admins"]]
