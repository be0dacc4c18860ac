"""The nearest polygon of every point, however far away, without comparing all pairs.

Polygons are kept in a tree of cubes around the globe: one cube that holds everything,
cut into 64 again and again, down to about 200 metres or less. Each cube knows how far its polygons
reach beyond it. Points walk down the tree together, one level a step, and do so twice. First each follows one
cube a level and so finds some polygon near it. Then it follows all cubes that could hold a nearer one, which are few.
So a point next to a dense city never meets the whole
city, and a point in the middle of an ocean needs no wider search than any other.

Cubes know no antimeridian and no poles. All steps but the final distances are DataFrame expressions.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geolake.functions import shapes, wkb
from geolake.operators.proximity import EARTH_RADIUS_M, unit_vector
from geolake.session import materialize

#: Levels of the tree: with 8 the smallest cubes are 194 metres wide, with 10 they are 12 metres wide.
_LEVELS = (8, 9, 10)
#: The tree gets another level when a smallest cube holds more polygons than this.
_MOST_IN_A_CUBE = 256
#: A level of the tree with at most this many cubes goes to all tasks, so that the points stay where they are.
_SENT_CUBES = 200_000


def _numbers(*names: str) -> T.StructType:
    return T.StructType([T.StructField(name, T.DoubleType()) for name in names])


@F.pandas_udf(_numbers("lon", "lat"))
def _point(geometry: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([shapes.point_of(g) or (None, None) for g in geometry], columns=["lon", "lat"], dtype="Float64")


@F.pandas_udf(_numbers("x", "y", "z", "reach"))
def _ball(geometry: pd.Series) -> pd.DataFrame:
    balls = [shapes.ball_around(shapes.rings_of(wkb.try_parse(g))) or (None,) * 4 for g in geometry]
    return pd.DataFrame(balls, columns=["x", "y", "z", "reach"], dtype="Float64")


@F.pandas_udf(T.DoubleType())
def _distance(lon: pd.Series, lat: pd.Series, geometry: pd.Series) -> pd.Series:
    found, last, polygons = np.empty(len(lon)), None, []
    for i, (x, y, g) in enumerate(zip(lon, lat, geometry)):
        if g is not last:
            last, polygons = g, shapes.rings_of(wkb.try_parse(g))
        found[i] = EARTH_RADIUS_M * shapes.distance_to(x, y, polygons)
    return pd.Series(found)


def _width(level: int | Column, levels: int) -> float:
    """Width of the cubes ``level`` steps above the smallest ones, on a globe of radius 1."""
    return 2.000001 / 4 ** (levels - level)


def _cube(levels: int, level: int = 0) -> Column:
    """The cube that holds ``x, y, z``: its place on each axis in 20 bits."""
    place = [F.floor((F.col(axis) + 1) / _width(level, levels)).cast("long") for axis in "xyz"]
    return F.shiftleft(place[0], 40).bitwiseOR(F.shiftleft(place[1], 20)).bitwiseOR(place[2])


def _around(cube: Column, levels_up: Column) -> Column:
    """The cube ``levels_up`` levels above that holds this one."""
    places = [F.shiftright(cube, shift).bitwiseAND((1 << 20) - 1) for shift in (40, 20, 0)]
    x, y, z = (F.call_function("shiftright", place, 2 * levels_up) for place in places)
    return F.shiftleft(x, 40).bitwiseOR(F.shiftleft(y, 20)).bitwiseOR(z)


def _bounds(cube: Column, width: float) -> tuple[Column, Column]:
    """The least and the greatest distance from ``x, y, z`` to a spot in the cube."""
    near, far = [], []
    for axis, shift in zip("xyz", (40, 20, 0)):
        low = F.shiftright(cube, shift).bitwiseAND((1 << 20) - 1) * width - 1
        before, after = low - F.col(axis), F.col(axis) - (low + width)
        near.append(F.greatest(before, after, F.lit(0.0)))
        far.append(F.greatest(F.abs(before), F.abs(after)))
    length = lambda parts: F.sqrt(sum((p * p for p in parts[1:]), parts[0] * parts[0]))
    return length(near), length(far)


def _possible() -> Column:
    """Whether something at least ``near`` away can be the nearest; ``best`` is a distance within which the point surely has a polygon."""
    return F.col("near") <= F.col("best") * (1 + 1e-9) + 1e-12


def _placed(points: DataFrame) -> DataFrame:
    """The points with their places on the globe, which are cheaper to work out than to send along."""
    return points.withColumns(dict(zip("xyz", unit_vector(F.col("lon"), F.col("lat")))))


def nearest_polygons(points: DataFrame, polygons: DataFrame) -> DataFrame:
    """``point, polygon, distance_m``: the nearest polygon of each point, on a sphere; 0 metres inside.

    ``points`` has a unique ``point`` with ``lon`` and ``lat`` in degrees. ``polygons`` has a ``polygon`` id and its
    ``geometry`` as well-known binary; one id may have several, and the nearest counts. Geometries that are no polygons are ignored. Of
    equally near polygons any is returned. Without polygons the result is empty.
    """
    balls = polygons.select("polygon", "geometry", _ball("geometry").alias("ball")).where("ball.reach is not null")
    balls = materialize(balls.select("polygon", "geometry", "ball.*"), "polygons")
    for levels in _LEVELS:
        cubes = balls.groupBy(_cube(levels).alias("cube")).agg(F.max("reach").alias("reach"), F.count("*").alias("n"))
        if levels == _LEVELS[-1] or (cubes.agg(F.max("n")).first()[0] or 0) <= _MOST_IN_A_CUBE:
            break

    level = F.explode(F.sequence(F.lit(1), F.lit(levels))).alias("level")
    held = cubes.select("cube", "reach", level).select("level", _around(F.col("cube"), F.col("level")).alias("cube"), _around(F.col("cube"), F.col("level") - 1).alias("inner"), "reach")
    held = held.groupBy("level", "cube", "inner").agg(F.max("reach").alias("reach"))
    tree = materialize(held.groupBy("level", "cube").agg(F.collect_list(F.struct(F.col("inner").alias("cube"), "reach")).alias("inner")), "polygon-tree")

    sizes = {row["level"]: row["n"] for row in tree.groupBy("level").agg(F.sum(F.size("inner")).alias("n")).collect()}

    def opened(left: DataFrame, level: int) -> DataFrame:
        inner = tree.where(F.col("level") == level).select("cube", "inner")
        return _placed(left.join(F.broadcast(inner) if sizes.get(level, 0) <= _SENT_CUBES else inner, "cube").drop("cube")).withColumn("inner", F.explode("inner"))

    top = F.lit(0).cast("long").alias("cube")
    first = points.select("point", "lon", "lat", top)
    for level in range(levels, 0, -1):
        far = _bounds(F.col("inner.cube"), _width(level - 1, levels))[1]
        first = opened(first, level).groupBy("point", "lon", "lat").agg(F.min_by("inner.cube", far).alias("cube"))
    corner = balls.select("polygon", "geometry", _cube(levels).alias("cube"), *(F.col(axis).alias(f"of_{axis}") for axis in "xyz"), "reach")
    away = F.sqrt(sum(((F.col(axis) - F.col(f"of_{axis}")) ** 2 for axis in "xyz"), F.lit(0.0)))
    known = _placed(first.join(corner.drop("polygon", "geometry", "reach"), "cube")).groupBy("point", "lon", "lat").agg(F.min(away).alias("best"))

    left = materialize(known, "first-distances").select("point", "lon", "lat", "best", top)
    for level in range(levels, 0, -1):
        near = _bounds(F.col("inner.cube"), _width(level - 1, levels))[0] - F.col("inner.reach")
        left = opened(left, level).withColumn("near", near).where(_possible()).select("point", "lon", "lat", "best", F.col("inner.cube").alias("cube"))

    pairs = _placed(left.join(corner, "cube")).withColumn("near", away - F.col("reach")).where(_possible())
    measured = pairs.select("point", F.struct(_distance("lon", "lat", "geometry").alias("distance_m"), "polygon").alias("found"))
    return measured.groupBy("point").agg(F.min("found").alias("found")).select("point", "found.polygon", "found.distance_m")


def _newest(features: DataFrame) -> DataFrame:
    """``id`` and ``geometry`` of the rows with their id's highest version."""
    highest = F.max("version").over(Window.partitionBy("id"))
    return features.select("id", "version", "geometry").withColumn("highest", highest).where("version = highest").select("id", "geometry").distinct()


def link_to_nearest(places: DataFrame, buildings: DataFrame) -> DataFrame:
    """``id, building_id, distance_m``: for each place the building it lies in, or else the nearest one.

    Both have ``id``, ``version`` and ``geometry``; of each id only the rows with the highest version count, and
    of several such rows the least distance. Places without a point have NULL for both.
    """
    located = materialize(_newest(places).select("id", _point("geometry").alias("at")).select("id", "at.*"), "places")
    # Places at the same spot search together.
    spot = F.struct("lon", "lat")
    spots = located.where("lon is not null").select("lon", "lat").distinct().select(spot.alias("point"), "lon", "lat")
    found = nearest_polygons(spots, _newest(buildings).withColumnRenamed("id", "polygon"))
    linked = located.join(found.select("point.*", "polygon", "distance_m"), ["lon", "lat"], "left")
    best = F.min(F.when(F.col("polygon").isNotNull(), F.struct("distance_m", "polygon"))).alias("best")
    return linked.groupBy("id").agg(best).select("id", F.col("best.polygon").alias("building_id"), "best.distance_m")
