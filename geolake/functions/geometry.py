"""Geometry column functions: Arrow-batched pandas UDFs over well-known-binary columns.

Spark has no built-in WKB reader that rejects malformed input, and no WKT writer,
so these few conversions run in Python. Each UDF takes a whole Arrow batch and
calls the small per-row codec in :mod:`geolake.functions.wkb`; everything around
them (filters, joins, aggregates) stays in the JVM.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geolake.functions import wkb

DECODED_TYPE = T.StructType(
    [
        T.StructField("geom_type", T.StringType()),
        T.StructField("dims", T.IntegerType()),
        T.StructField("coords", T.ArrayType(T.ArrayType(T.ArrayType(T.DoubleType())))),
        T.StructField("part", T.ArrayType(T.IntegerType())),
    ]
)

EXTENT_TYPE = T.StructType(
    [
        T.StructField("gxmin", T.DoubleType()),
        T.StructField("gxmax", T.DoubleType()),
        T.StructField("gymin", T.DoubleType()),
        T.StructField("gymax", T.DoubleType()),
    ]
)


@F.pandas_udf(T.StringType())
def _wkt(geometry: pd.Series) -> pd.Series:
    return geometry.map(wkb.wkb_to_wkt, na_action="ignore").astype(object)


@F.pandas_udf(T.StringType())
def _type_label(geometry: pd.Series) -> pd.Series:
    return geometry.map(wkb.type_label, na_action="ignore").astype(object)


@F.pandas_udf(T.BooleanType())
def _is_valid(geometry: pd.Series) -> pd.Series:
    return geometry.map(lambda b: b is not None and wkb.try_parse(b) is not None).astype(bool)


@F.pandas_udf(DECODED_TYPE)
def _decode(geometry: pd.Series) -> pd.DataFrame:
    decoded = [None if b is None else wkb.decode(b) for b in geometry]
    return pd.DataFrame(
        {
            "geom_type": [d and d["geom_type"] for d in decoded],
            "dims": pd.array([d["dims"] if d else None for d in decoded], dtype="Int32"),
            "coords": [d["coords"] if d else None for d in decoded],
            "part": [d["part"] if d else None for d in decoded],
        }
    )


@F.pandas_udf(EXTENT_TYPE)
def _extent(geometry: pd.Series) -> pd.DataFrame:
    values = [None if b is None else wkb.extent(b) for b in geometry]
    cols = {}
    for i, name in enumerate(("gxmin", "gxmax", "gymin", "gymax")):
        cols[name] = pd.array([v[i] if v else None for v in values], dtype="Float64")
    return pd.DataFrame(cols)


@F.pandas_udf(T.DoubleType())
def _area(geometry: pd.Series) -> pd.Series:
    areas = wkb.polygon_areas(list(geometry))
    return pd.Series(pd.array(areas, dtype="Float64")).mask(pd.isna(areas))


@F.pandas_udf(T.ArrayType(T.ArrayType(T.DoubleType())))
def _line_endpoints(geometry: pd.Series) -> pd.Series:
    return pd.Series([None if b is None else wkb.line_endpoints(b) for b in geometry], dtype=object)


def geometry_to_wkt(col: Column | str) -> Column:
    """Well-known text of a WKB column; NULL for NULL or malformed bytes."""
    return _wkt(F.col(col) if isinstance(col, str) else col)


def geometry_type(col: Column | str) -> Column:
    """``POINT``, ``POLYGON Z``...; ``INVALID`` for malformed bytes, NULL for NULL."""
    return _type_label(F.col(col) if isinstance(col, str) else col)


def is_valid_geometry(col: Column | str) -> Column:
    """True when the bytes are exactly one complete geometry of a known type."""
    return _is_valid(F.col(col) if isinstance(col, str) else col)


def decode_geometry(col: Column | str) -> Column:
    """Struct of geom_type, dims, coords (sequences of points) and part index per sequence."""
    return _decode(F.col(col) if isinstance(col, str) else col)


def geometry_extent(col: Column | str) -> Column:
    """Struct gxmin, gxmax, gymin, gymax over the non-NaN points; NULL when undefined."""
    return _extent(F.col(col) if isinstance(col, str) else col)


def geodesic_area(col: Column | str) -> Column:
    """Ground area in square metres on WGS-84 of a Polygon or MultiPolygon, else NULL."""
    return _area(F.col(col) if isinstance(col, str) else col)


def line_endpoints(col: Column | str) -> Column:
    """End points [x, y] of every line part; NULL for non-line or malformed geometry."""
    return _line_endpoints(F.col(col) if isinstance(col, str) else col)


def register_sql_functions(spark: SparkSession) -> None:
    """Make ``st_astext``, ``st_geometrytype`` and ``st_area_m2`` callable from Spark SQL."""
    spark.udf.register("st_astext", _wkt)
    spark.udf.register("st_geometrytype", _type_label)
    spark.udf.register("st_area_m2", _area)
