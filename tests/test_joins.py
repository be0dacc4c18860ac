"""Spatial joins and graph operators checked against brute-force versions on built rows."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geolake.operators.components import connected_components
from geolake.operators.proximity import EARTH_RADIUS_M, near_pairs
from geolake.operators.regions import features_in_regions, region_counts

NAN = float("nan")
BOX = T.StructType([T.StructField(n, T.FloatType()) for n in ("xmin", "xmax", "ymin", "ymax")])


def f32(v):
    return None if v is None else float(np.float32(v))


def overlaps(box, region):
    xmin, xmax, ymin, ymax = box
    rx0, ry0, rx1, ry1 = (f32(v) for v in region)

    def lt(a, b):  # a < b with NaN above every number, NULL failing
        if a is None or b is None:
            return False
        if math.isnan(a):
            return False
        if math.isnan(b):
            return True
        return a < b

    return lt(xmin, rx1) and lt(rx0, xmax) and lt(ymin, ry1) and lt(ry0, ymax)


def random_boxes(rng, n):
    boxes = []
    for i in range(n):
        kind = rng.random()
        x, y = rng.uniform(-180, 180), rng.uniform(-90, 90)
        w, h = rng.choice([0, 0.01, 1, 5, 40]), rng.choice([0, 0.01, 1, 5, 30])
        box = [x, x + w, y, y + h]
        if kind < 0.05:
            box[1] = NAN
        elif kind < 0.08:
            box[0], box[1] = 170.0, -130.0
        elif kind < 0.1:
            box[rng.randrange(4)] = None
        elif kind < 0.15:
            box = [-141.0, -141.0, 50.0, 50.0]  # touches the west edge of canada
        boxes.append((f"f{i:04d}", tuple(f32(v) for v in box)))
    return boxes


REGIONS = [
    (1, "canada", -141.0, 41.7, -52.6, 83.1),
    (2, "world", -180.0, -90.0, 180.0, 90.0),
    (3, "point", -75.0, 45.0, -75.0, 45.0),
    (4, "thin", 10.0, -90.0, 10.5, 90.0),
    (5, "inverted", 170.0, 40.0, -170.0, 60.0),
    (6, "unset", -100.0, 50.0, -90.0, None),
    (7, "nan", -100.0, NAN, -90.0, 60.0),
]


def test_region_join_matches_nested_loop(spark):
    rng = random.Random(3)
    boxes = random_boxes(rng, 1500)
    feats = spark.createDataFrame(boxes, T.StructType([T.StructField("id", T.StringType()), T.StructField("bbox", BOX)]))
    feats = feats.unionByName(feats.limit(20))  # repeated rows stay repeated
    regions = spark.createDataFrame(REGIONS, "region_id bigint, name string, min_lon double, min_lat double, max_lon double, max_lat double")
    got = sorted((r.region_id, r.id) for r in features_in_regions(feats, regions, cell_degrees=2.0).collect())
    merged = sorted((r.region_id, r.id) for r in features_in_regions(feats, regions, 2.0, broadcast_bytes=0).collect())
    assert merged == got
    rows = [(r.id, tuple(r.bbox) if r.bbox is not None else None) for r in feats.collect()]
    expected = []
    for rid, _, a, b, c, d in REGIONS[:5]:
        if rid == 5:
            continue
        for fid, box in rows:
            if box is not None and overlaps(box, (a, b, c, d)):
                expected.append((rid, fid))
    assert got == sorted(expected)
    counts = {r.region_id: r.cnt for r in region_counts(feats, regions, "x", cell_degrees=2.0).collect()}
    assert set(counts) == {1, 2, 3, 4}
    assert counts[3] == sum(1 for rid, _ in expected if rid == 3)


def haversine(a, b):
    (lon1, lat1), (lon2, lat2) = a, b
    p1, p2 = math.radians(lat1), math.radians(lat2)
    h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(lon2 - lon1) / 2) ** 2
    return 2 * EARTH_RADIUS_M * math.asin(min(1.0, math.sqrt(h)))


def test_near_pairs_match_brute_force(spark):
    rng = random.Random(5)
    points = []
    centres = [(-88.35, 48.41), (179.9995, 10.0), (-179.9995, 10.0), (12.0, 89.9995), (0.0, 0.0)]
    for i in range(600):
        cx, cy = rng.choice(centres)
        lon = cx + rng.uniform(-0.003, 0.003)
        lat = max(-90.0, min(90.0, cy + rng.uniform(-0.002, 0.002)))
        if lon > 180:
            lon -= 360
        if lon < -180:
            lon += 360
        points.append((f"p{i:04d}", rng.choice(["cafe", "bank", "park"]), lon, lat))
    df = spark.createDataFrame(points, "id string, key string, lon double, lat double")
    got = {(r.id_a, r.id_b): r.distance_m for r in near_pairs(df, 100.0).collect()}
    expected = {}
    for i, a in enumerate(points):
        for b in points[i + 1 :]:
            if a[1] == b[1]:
                d = haversine(a[2:], b[2:])
                if d <= 100.0:
                    key = (a[0], b[0]) if a[0] < b[0] else (b[0], a[0])
                    expected[key] = d
    assert set(got) == set(expected)
    assert len(expected) > 50
    for k, d in expected.items():
        assert got[k] == pytest.approx(d, abs=1e-6)


def test_connected_components_match_union_find(spark):
    rng = random.Random(11)
    nodes = [f"n{i:03d}" for i in range(300)]
    edges = []
    for _ in range(220):
        a, b = rng.sample(nodes, 2)
        edges.append((a, b))
    for i in range(40):  # a long chain
        edges.append((f"n{i:03d}", f"n{i + 1:03d}"))
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    expected = {n: min(g) for g in groups.values() for n in g}
    node_df = spark.createDataFrame([(n,) for n in nodes], "node string")
    edge_df = spark.createDataFrame(edges, "u string, v string")
    got = {r.node: r.component for r in connected_components(node_df, edge_df).collect()}
    assert got == expected


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_boundary_chains_match_union_find_on_real_rows(spark, data_root, folder):
    from geolake import queries
    from geolake.functions import wkb
    from geolake.model import ADMINS
    from geolake.sources.features import read_feature_table

    table_dir = str(data_root / folder)
    rows = read_feature_table(spark, table_dir, ADMINS).where(F.col("release") == "2025-01-22.0").select("id", "geometry").collect()
    ids = sorted({r.id for r in rows})
    parent = {i: i for i in ids}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    at_point = {}
    for r in rows:
        for p in wkb.line_endpoints(None if r.geometry is None else bytes(r.geometry)) or []:
            at_point.setdefault(tuple(p), []).append(r.id)
    for members in at_point.values():
        for other in members[1:]:
            a, b = find(members[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = {}
    for i in ids:
        groups.setdefault(find(i), []).append(i)
    expected = {i: min(g) for g in groups.values() for i in g}
    got = {r.id: r.chain_id for r in queries.connect_boundary_segments(spark, table_dir).collect()}
    assert got == expected


def test_named_region_rows_equal_single_region_extracts(spark, odd):
    from geolake import queries
    from geolake.model import BUILDINGS, Region
    from geolake.operators.bbox import filter_region
    from geolake.sources.features import read_feature_table

    got = queries.extract_by_named_regions(spark, odd)
    regions = spark.read.parquet(f"{odd}/extract_regions.parquet").collect()
    buildings = read_feature_table(spark, odd, BUILDINGS).where(F.col("release") == "2025-01-22.0")
    checked = 0
    for r in regions:
        bounds = (r.min_lon, r.min_lat, r.max_lon, r.max_lat)
        try:
            region = Region(*bounds)
        except ValueError:
            assert got.where(F.col("region_id") == r.region_id).count() == 0
            continue
        from collections import Counter

        mine = Counter(tuple(x) for x in got.where(F.col("region_id") == r.region_id).select("id", "version", "class").collect())
        single = Counter(tuple(x) for x in filter_region(buildings, region).select("id", "version", "class").collect())
        assert mine == single, r.name
        checked += 1
    assert checked >= 20
