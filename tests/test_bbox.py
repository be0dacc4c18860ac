"""The region test: strict overlap, bounds in the field's own type, NULL/NaN rules, pushdown."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import types as T

from geolake.model import CANADA, Region
from geolake.operators.bbox import filter_region

NAN = float("nan")

# Edge boxes around the default region: (id, xmin, xmax, ymin, ymax, kept).
EDGE_BOXES = [
    ("inside", -75, -75, 45, 45, True),
    ("straddle", -142, -140, 60, 61, True),
    ("cover", -170, -10, 10, 89, True),
    ("seattle", -122.3, -122.3, 47.6, 47.6, True),
    ("nan_max", -80, NAN, 50, 51, True),
    ("touch_w", -142, -141, 50, 51, False),
    ("touch_e", -52.6, -52, 50, 51, False),
    ("touch_s", -80, -79, 41, 41.7, False),
    ("touch_n", -80, -79, 83.1, 84, False),
    ("outside", 2, 2, 48, 48, False),
    ("null_min", None, -70, 50, 51, False),
    ("nan_min", NAN, -70, 50, 51, False),
    ("antimeridian", 170, -130, 50, 51, False),
]


def _boxes(spark, field_type):
    schema = T.StructType(
        [
            T.StructField("id", T.StringType()),
            T.StructField(
                "bbox",
                T.StructType([T.StructField(n, field_type) for n in ("xmin", "xmax", "ymin", "ymax")]),
            ),
        ]
    )
    rows = [(i, tuple(None if v is None else float(v) for v in (a, b, c, d))) for i, a, b, c, d, _ in EDGE_BOXES]
    return spark.createDataFrame(rows, schema)


@pytest.mark.parametrize("field_type", [T.FloatType(), T.DoubleType()])
def test_edge_boxes(spark, field_type):
    kept = {r["id"] for r in filter_region(_boxes(spark, field_type), CANADA).collect()}
    assert kept == {i for i, *_, keep in EDGE_BOXES if keep}


def test_filtering_twice_changes_nothing_and_larger_region_keeps_superset(spark):
    df = _boxes(spark, T.FloatType())
    once = filter_region(df, CANADA)
    assert sorted(r["id"] for r in filter_region(once, CANADA).collect()) == sorted(r["id"] for r in once.collect())
    bigger = Region(-150.0, 40.0, -50.0, 85.0)
    assert {r["id"] for r in once.collect()} <= {r["id"] for r in filter_region(df, bigger).collect()}


@pytest.mark.parametrize(
    "bounds", [(-50.0, 41.7, -52.6, 83.1), (-141.0, 84.0, -52.6, 83.1), (None, 1.0, 2.0, 3.0), (math.nan, 1.0, 2.0, 3.0)]
)
def test_invalid_regions_are_rejected(bounds):
    with pytest.raises(ValueError):
        Region(*bounds)


def test_degenerate_region_is_allowed():
    Region(-75.0, 45.0, -75.0, 45.0)


def test_filters_reach_the_parquet_scan(spark, sf001):
    from geolake.plans.extract import FlatTableSource, extract_frame
    from geolake.model import BUILDINGS

    import contextlib
    import io

    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        df = extract_frame(spark, FlatTableSource(sf001), BUILDINGS)
        buf = io.StringIO()
        with contextlib.redirect_stdout(buf):
            df.explain("formatted")
        plan = buf.getvalue()
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    pushed = plan.split("PushedFilters:")[1].split("\n")[0]
    for predicate in ("LessThan(bbox.xmin", "GreaterThan(bbox.xmax", "LessThan(bbox.ymin", "GreaterThan(bbox.ymax", "EqualTo(release"):
        assert predicate in pushed, (predicate, pushed)
    assert "Exchange" not in plan
