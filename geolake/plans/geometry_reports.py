"""Geometry jobs: decoding, WKT rendering, type counts, box checks and footprint areas.

The WKB codec runs in Arrow-batched UDFs; projections are applied before them so
only the id, release and geometry columns cross into Python.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geolake.functions.geometry import decode_geometry, geodesic_area, geometry_extent, geometry_to_wkt, geometry_type
from geolake.model import Dataset
from geolake.plans.reports import union_all

# Tolerance in degrees when testing that a stored box encloses its geometry.
BOX_TOLERANCE = 1e-5


def decoded(df: DataFrame) -> DataFrame:
    """id, release, geom_type, dims, coords (sequences of points) and part index per sequence."""
    d = df.select("id", "release", "geometry").select("id", "release", decode_geometry("geometry").alias("g"))
    return d.select("id", "release", "g.geom_type", "g.dims", "g.coords", "g.part")


def with_wkt(df: DataFrame) -> DataFrame:
    """id, release and the geometry as well-known text."""
    rows = df.select("id", "release", "geometry")
    return rows.select("id", "release", geometry_to_wkt("geometry").alias("wkt_geom"))


def geometry_type_counts(features: Sequence[tuple[Dataset, DataFrame]]) -> DataFrame:
    """Rows per dataset and geometry type (``INVALID`` for malformed bytes, NULL for NULL)."""
    frames = [
        df.select("geometry")
        .select(geometry_type("geometry").alias("geom_type"))
        .groupBy("geom_type")
        .agg(F.count(F.lit(1)).alias("cnt"))
        .withColumn("theme", F.lit(dataset.theme))
        for dataset, df in features
    ]
    return union_all(frames).select("theme", "geom_type", "cnt")


def bbox_geometry_mismatch(features: Sequence[tuple[Dataset, DataFrame]], tolerance: float = BOX_TOLERANCE) -> DataFrame:
    """Rows whose stored box does not enclose their geometry's extent (within ``tolerance``)."""
    frames = []
    for dataset, df in features:
        box = F.col("bbox")
        fields = {f: box.getField(f) for f in ("xmin", "xmax", "ymin", "ymax")}
        finite = F.lit(True)
        for col in fields.values():
            finite = finite & col.isNotNull() & ~F.isnan(col)
        rows = df.where(F.col("geometry").isNotNull() & finite).select("id", "release", "bbox", "geometry")
        rows = rows.select("id", "release", *[c.alias(n) for n, c in fields.items()], geometry_extent("geometry").alias("e"))
        rows = rows.where(F.col("e").isNotNull()).select("id", "release", "xmin", "xmax", "ymin", "ymax", "e.*")
        x0, x1 = F.col("xmin").cast("double"), F.col("xmax").cast("double")
        y0, y1 = F.col("ymin").cast("double"), F.col("ymax").cast("double")
        inside = (
            (F.col("gxmin") >= x0 - tolerance)
            & (F.col("gxmax") <= x1 + tolerance)
            & (F.col("gymin") >= y0 - tolerance)
            & (F.col("gymax") <= y1 + tolerance)
        )
        frames.append(rows.where(~inside).withColumn("theme", F.lit(dataset.theme)))
    return union_all(frames).select("theme", "id", "release", "xmin", "xmax", "ymin", "ymax", "gxmin", "gxmax", "gymin", "gymax")


def footprint_area(buildings: DataFrame) -> DataFrame:
    """id, release and the footprint's ground area in square metres on WGS-84."""
    rows = buildings.select("id", "release", "geometry")
    return rows.select("id", "release", geodesic_area("geometry").alias("area_m2"))


def flat_places(places: DataFrame) -> DataFrame:
    """Places as flat rows: id, name, category, confidence and WKT geometry."""
    return places.select("id", "names", "categories", "confidence", "geometry").select(
        "id",
        F.col("names.primary").alias("name"),
        F.col("categories.primary").alias("category"),
        "confidence",
        geometry_to_wkt("geometry").alias("wkt_geom"),
    )


# SQL (DuckDB) stating the expected result; its core WKB reader and WKT writer use the same text format.
GEOMETRY_TO_WKT_SQL = """
SELECT id, release, try(ST_AsText(ST_GeomFromWKB(geometry))) AS wkt_geom FROM places_place
"""

EXPORT_PLACES_FLAT_SQL = """
SELECT id, names."primary" AS name, categories."primary" AS category, confidence,
       try(ST_AsText(ST_GeomFromWKB(geometry))) AS wkt_geom
FROM places_place WHERE release = '2025-01-22.0'
"""


def footprint_area_by_class(buildings: DataFrame, release: str | None = None, region=None) -> DataFrame:
    """Per building class inside the region: buildings, those with an area, total and median area.

    Rows collapse to the latest version per id first. Areas are geodesic (WGS-84);
    the median is an approximate percentile kept in fixed memory per class.
    """
    from geolake.model import DEFAULT_REGION, DEFAULT_RELEASE
    from geolake.operators.bbox import filter_region
    from geolake.operators.quality import latest_version

    inside = filter_region(buildings.where(F.col("release") == (release or DEFAULT_RELEASE)), region or DEFAULT_REGION)
    latest = latest_version(inside.select("release", "id", "version", "class", "geometry"))
    areas = latest.select("id", "class", geodesic_area("geometry").alias("area"))
    return areas.groupBy("class").agg(
        F.count(F.lit(1)).alias("buildings"),
        F.count("area").alias("with_area"),
        F.sum("area").alias("total_area_m2"),
        F.percentile_approx("area", 0.5, 10_000).alias("median_area_m2"),
    )

GEOMETRY_TYPE_COUNTS_SQL = """
SELECT theme, CASE WHEN geometry IS NULL THEN NULL WHEN w IS NULL THEN 'INVALID'
                   ELSE regexp_extract(w, '^([A-Z]+( ZM| Z| M)?)', 1) END AS geom_type, count(*) AS cnt
FROM (
  SELECT theme, geometry, try(ST_AsText(ST_GeomFromWKB(geometry))) AS w FROM (
    SELECT 'places' AS theme, geometry FROM places_place
    UNION ALL SELECT 'buildings', geometry FROM buildings_building
    UNION ALL SELECT 'admins', geometry FROM admins_administrative_boundary)
) GROUP BY ALL
"""
