"""Pairs of points with equal keys lying within a distance, without comparing all pairs.

Points are placed on the unit sphere and bucketed on a 3-D grid whose cells are
four times the chord of the search distance. A point's own cell is joined with
the cells of the other side, which is replicated only into the neighbouring
cells it lies within one chord of (about 3.4 copies on average). The join key is
(match key, cell), so candidates are points with the same key within a few
hundred metres; the exact great-circle test then decides. There is no
antimeridian or polar special case, and every pair is found exactly once.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Mean Earth radius in metres used for great-circle distances.
EARTH_RADIUS_M = 6371008.8


def unit_vector(lon_deg: Column, lat_deg: Column) -> tuple[Column, Column, Column]:
    lon, lat = F.radians(lon_deg), F.radians(lat_deg)
    return F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat)


def haversine_m(lon1: Column, lat1: Column, lon2: Column, lat2: Column, radius: float = EARTH_RADIUS_M) -> Column:
    """Great-circle distance in metres on a sphere."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dp, dl = p2 - p1, F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    return 2 * radius * F.asin(F.sqrt(F.least(F.lit(1.0), a)))


def near_pairs(
    points: DataFrame, max_distance_m: float = 100.0, radius: float = EARTH_RADIUS_M
) -> DataFrame:
    """Pairs ``id_a < id_b`` with equal ``key`` and distance at most ``max_distance_m``.

    ``points`` has columns id, key, lon, lat (degrees, finite). Returns id_a, id_b,
    key and distance_m.
    """
    chord = 2 * math.sin(max_distance_m / (2 * radius))
    size = 4 * chord
    x, y, z = unit_vector(F.col("lon"), F.col("lat"))
    base = points.select("id", "key", "lon", "lat", (x / size).alias("_x"), (y / size).alias("_y"), (z / size).alias("_z"))
    cells = base.select(
        "*",
        F.floor("_x").cast("long").alias("cx"),
        F.floor("_y").cast("long").alias("cy"),
        F.floor("_z").cast("long").alias("cz"),
    )
    reach = chord / size

    def offsets(scaled: str, cell: str) -> Column:
        frac = F.col(scaled) - F.col(cell)
        return F.array_compact(
            F.array(
                F.when(frac < reach, F.lit(-1)),
                F.lit(0),
                F.when(1 - frac <= reach, F.lit(1)),
            )
        )

    replicated = (
        cells.select(
            F.col("id").alias("id_b"),
            "key",
            F.col("lon").alias("lon_b"),
            F.col("lat").alias("lat_b"),
            "cx",
            "cy",
            "cz",
            offsets("_x", "cx").alias("ox"),
            offsets("_y", "cy").alias("oy"),
            offsets("_z", "cz").alias("oz"),
        )
        .withColumn("dx", F.explode("ox"))
        .withColumn("dy", F.explode("oy"))
        .withColumn("dz", F.explode("oz"))
        .select(
            "id_b",
            "key",
            "lon_b",
            "lat_b",
            (F.col("cx") + F.col("dx")).alias("cx"),
            (F.col("cy") + F.col("dy")).alias("cy"),
            (F.col("cz") + F.col("dz")).alias("cz"),
        )
    )
    probe = cells.select(F.col("id").alias("id_a"), "key", F.col("lon").alias("lon_a"), F.col("lat").alias("lat_a"), "cx", "cy", "cz")
    joined = probe.join(replicated, ["key", "cx", "cy", "cz"]).where(F.col("id_a") < F.col("id_b"))
    dist = haversine_m(F.col("lon_a"), F.col("lat_a"), F.col("lon_b"), F.col("lat_b"), radius)
    return joined.select("id_a", "id_b", "key", dist.alias("distance_m")).where(F.col("distance_m") <= max_distance_m)
