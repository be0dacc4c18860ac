"""Releases whose files disagree in columns and integer types. All rows are made up for the test."""

from __future__ import annotations

import pytest

from geolake.model import BUILDINGS, Region
from geolake.plans.extract import ReleaseFolderSource, extract_dataset
from geolake.sources.schemas import SchemaConflict

BOX = "bbox struct<xmin:float,xmax:float,ymin:float,ymax:float>"


def _write(spark, root, name, rows, schema):
    folder = f"{root}/release/r1/theme=buildings/type=building"
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)


def test_widens_integers_and_fills_missing_columns(spark, tmp):
    near, far = (1.0, 2.0, 1.0, 2.0), (50.0, 51.0, 1.0, 2.0)
    _write(spark, tmp, "a", [("a", near, 1, 7, (1,)), ("far", far, 1, 7, (1,))], f"id string, {BOX}, version int, floors int, more struct<n:int>")
    _write(spark, tmp, "b", [("b", near, 1 << 40, 8, (1 << 33,)), ("c", near, None, None, None)], f"id string, {BOX}, version bigint, floors smallint, more struct<n:bigint>")
    _write(spark, tmp, "c", [("d", near, 3, "flat")], f"id string, {BOX}, version int, roof string")
    result = extract_dataset(spark, ReleaseFolderSource(tmp), BUILDINGS, f"{tmp}/out", "r1", Region(0.0, 0.0, 10.0, 10.0))
    out = spark.read.parquet(result.path)
    assert dict(out.dtypes)["version"] == "bigint" and dict(out.dtypes)["floors"] == "int" and dict(out.dtypes)["more"] == "struct<n:bigint>"
    found = {r.id: (r.version, r.floors, r.more and r.more.n, r.roof, r.theme, r.type) for r in out.collect()}
    where = ("buildings", "building")
    assert found == {"a": (1, 7, 1, None, *where), "b": (1 << 40, 8, 1 << 33, None, *where), "c": (None, None, None, None, *where), "d": (3, None, None, "flat", *where)}


def test_unsafe_difference_names_the_column(spark, tmp):
    _write(spark, tmp, "a", [("a", (1.0, 2.0, 1.0, 2.0), (1.5,))], f"id string, {BOX}, more struct<height:double>")
    _write(spark, tmp, "b", [("b", (1.0, 2.0, 1.0, 2.0), ("tall",))], f"id string, {BOX}, more struct<height:string>")
    with pytest.raises(SchemaConflict, match=r"more\.height is (double|string)"):
        extract_dataset(spark, ReleaseFolderSource(tmp), BUILDINGS, f"{tmp}/out", "r1")
