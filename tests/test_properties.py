"""Property tests of the region filter against a plain-Python reading of the rule."""

from __future__ import annotations

import math

import numpy as np
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import types as T

from geolake.model import Region
from geolake.operators.bbox import filter_region

EDGES = [-141.0, 41.7, -52.6, 83.1, -180.0, 180.0, 0.0]
coordinate = st.one_of(
    st.sampled_from(EDGES),
    st.floats(min_value=-200, max_value=200, allow_nan=False, width=32),
    st.just(float("nan")),
    st.none(),
)
box = st.tuples(coordinate, coordinate, coordinate, coordinate)
bounds = st.tuples(
    st.floats(-180, 180, allow_nan=False), st.floats(-90, 90, allow_nan=False), st.floats(0, 90, allow_nan=False), st.floats(0, 60, allow_nan=False)
)


def f32(v: float) -> float:
    return float(np.float32(v))


def inside(b, region: Region) -> bool:
    xmin, xmax, ymin, ymax = b

    def lt(a, c):
        if a is None or c is None or math.isnan(a):
            return False
        return math.isnan(c) or a < c

    return (
        lt(xmin, f32(region.max_lon))
        and lt(f32(region.min_lon), xmax)
        and lt(ymin, f32(region.max_lat))
        and lt(f32(region.min_lat), ymax)
    )


SCHEMA = T.StructType(
    [
        T.StructField("i", T.IntegerType()),
        T.StructField("bbox", T.StructType([T.StructField(n, T.FloatType()) for n in ("xmin", "xmax", "ymin", "ymax")])),
    ]
)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(box, min_size=1, max_size=40), bounds)
def test_filter_matches_rule_and_laws(spark, boxes, b):
    region = Region(b[0], b[1], b[0] + b[2], b[1] + b[3])
    rows = [(i, tuple(None if v is None else float(np.float32(v)) for v in bx)) for i, bx in enumerate(boxes)]
    df = spark.createDataFrame(rows, SCHEMA)
    kept = filter_region(df, region)
    got = sorted(r.i for r in kept.collect())
    expected = sorted(i for i, bx in rows if inside(bx, region))
    assert got == expected
    assert sorted(r.i for r in filter_region(kept, region).collect()) == got
    wider = Region(region.min_lon - 1, region.min_lat - 1, region.max_lon + 1, region.max_lat + 1)
    assert set(got) <= {r.i for r in filter_region(df, wider).collect()}


finite = st.floats(allow_nan=False, allow_infinity=False, width=64)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.tuples(finite, finite), min_size=1, max_size=4), st.booleans())
def test_wkt_numbers_match_duckdb(points, big_endian):
    import struct

    import duckdb

    from geolake.functions import wkb

    endian = ">" if big_endian else "<"
    order = b"\x00" if big_endian else b"\x01"
    if len(points) == 1:
        blob = order + struct.pack(endian + "I", 1) + struct.pack(endian + "dd", *points[0])
    else:
        blob = order + struct.pack(endian + "II", 2, len(points)) + b"".join(struct.pack(endian + "dd", *p) for p in points)
    expected = duckdb.connect().execute("SELECT ST_AsText(ST_GeomFromWKB(?))", [blob]).fetchone()[0]
    assert wkb.wkb_to_wkt(blob) == expected
