"""Merged places equal those found by comparing every row with every other."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from geolake.functions.text import normalize_text
from geolake.model import DEFAULT_RELEASE, PLACES
from geolake.operators.proximity import EARTH_RADIUS_M
from geolake.plans.duplicates import merge_places
from geolake.sources.features import read_feature_table

COLUMNS = "id string, version int, names struct<primary:string>, websites array<string>, phones array<string>, confidence double, bbox struct<xmin:float,ymin:float>"


def _distance(a, b):
    (x1, y1), (x2, y2) = (map(math.radians, p) for p in (a, b))
    h = math.sin((y2 - y1) / 2) ** 2 + math.cos(y1) * math.cos(y2) * math.sin((x2 - x1) / 2) ** 2
    return 2 * EARTH_RADIUS_M * math.asin(math.sqrt(h))


def _expected(rows):
    newest = {}
    for r in rows:
        newest[r.id] = max(newest.get(r.id, r.version), r.version)
    rows = [r for r in rows if r.version == newest[r.id]]
    place = {r.id: r.id for r in rows}
    spots = [(r.id, normalize_text(r.names.primary), (r.bbox.xmin, r.bbox.ymin)) for r in rows if r.names and r.names.primary is not None and r.bbox]
    spots = [s for s in spots if not any(v is None or math.isnan(v) for v in s[2])]
    for i, (a, name, spot) in enumerate(spots):
        for b, other, at in spots[:i]:
            if name == other and place[a] != place[b] and _distance(spot, at) <= 100:
                old, new = sorted((place[a], place[b]), reverse=True)
                place = {k: new if v == old else v for k, v in place.items()}
    out = {}
    for p in set(place.values()):
        own = [r for r in rows if place[r.id] == p]
        values = lambda lists: sorted({v for x in lists for v in x or [] if v is not None})
        sure = [r.confidence for r in own if r.confidence is not None and not math.isnan(r.confidence)]
        out[p] = (values([[r.id] for r in own]), values([[r.names.primary] for r in own if r.names]), values(r.websites for r in own), values(r.phones for r in own), max(sure, default=None))
    return out


def _merged(df):
    return {r.place_id: (r.ids, r.names, r.websites, r.phones, r.confidence) for r in merge_places(df).collect()}


def test_merges_over_copies_ties_and_the_antimeridian(spark):
    # Invented places.
    nan = float("nan")
    rows = [
        ("a", 1, ("Café",), ["w1", None], None, nan, (10.0, 50.0)),
        ("b", 1, ("cafe ",), ["w2"], ["p"], 0.5, (10.001, 50.0)),
        ("c", 2, ("CAFE",), None, [], 0.7, (10.002, 50.0)),
        ("c", 1, ("old",), ["gone"], None, 0.9, (0.0, 0.0)),
        ("d", 3, ("Bar",), None, None, None, (180.0, 0.0)),
        ("e", 3, ("bar",), None, None, None, (-180.0, 0.0)),
        ("e", 3, ("Cafe",), None, None, None, (10.0, 50.0)),
        ("f", 1, None, None, None, None, (10.0, 50.0)),
        ("g", 1, ("Cafe",), None, None, 0.1, (nan, 50.0)),
        ("h", 1, ("Cafe",), None, None, 0.1, None),
        ("i", 1, ("Cafe",), None, None, 0.1, (10.01, 50.0)),
    ]
    rows += [(f"z{i}", 1, ("Kiosk",), None, None, 0.1, (20.0, 40.0)) for i in range(300)]
    df = spark.createDataFrame(rows, COLUMNS)
    merged = _merged(df.unionByName(df).repartition(5))
    assert merged == _expected(df.collect())
    assert merged["a"][0] == ["a", "b", "c", "d", "e"] and len(merged["z0"][0]) == 300


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_real_rows(spark, data_root, folder):
    df = read_feature_table(spark, str(data_root / folder), PLACES).where(F.col("release") == DEFAULT_RELEASE)
    assert _merged(df) == _expected(df.select("id", "version", "names", "websites", "phones", "confidence", "bbox").collect())


def test_empty_table(spark):
    assert _merged(spark.createDataFrame([], COLUMNS)) == {}
