"""Joining features to many named regions by box overlap.

Spark has no range join, and a nested-loop join of features against regions does
not scale with either side. Both sides are mapped onto a grid instead (1 degree
for ordinary features, 30 degrees for the few very large ones, so no feature
fans out into thousands of cells): each side is exploded into the grid cells its
box covers (clamped to the world),
the two are equi-joined on the cell, the exact overlap test is applied, and each
pair is kept only in the one cell holding the low corner of the overlap, so a
pair is never emitted twice and needs no later distinct. The exploded region
side is counted first (regions are a small dimension table, so this is cheap):
it is broadcast only when it takes at most ``broadcast_bytes`` bytes; beyond
that bound the same plan runs as a sort-merge join and AQE splits hot cells
(such as a dense city) across tasks. The count matters because the optimizer's
size estimate does not include the explode fan-out (one world-sized region is
65,000 one-degree cells).

The exact test is the one used everywhere else: strict overlap with bounds cast
to the box field type, NULL failing and NaN ordered above every number, and no
antimeridian handling for inverted feature boxes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geolake.operators.bbox import bbox_field_type, region_column_condition

REGION_BOUNDS = ("min_lon", "min_lat", "max_lon", "max_lat")


def region_is_valid() -> Column:
    """Finite, non-NULL bounds with min <= max on both axes (degenerate boxes allowed)."""
    ok = F.lit(True)
    for name in REGION_BOUNDS:
        ok = ok & F.col(name).isNotNull() & ~F.isnan(F.col(name))
    return ok & (F.col("min_lon") <= F.col("max_lon")) & (F.col("min_lat") <= F.col("max_lat"))


def split_regions(regions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid, rejected) regions; rejected ones carry a ``reason``."""
    valid = regions.where(region_is_valid())
    reason = (
        F.when(F.greatest(*[F.col(n).isNull().cast("int") for n in REGION_BOUNDS]) == 1, "null_bound")
        .when(F.greatest(*[F.isnan(F.col(n)).cast("int") for n in REGION_BOUNDS]) == 1, "nan_bound")
        .otherwise("inverted")
    )
    rejected = regions.where(~F.coalesce(region_is_valid(), F.lit(False))).withColumn("reason", reason)
    return valid, rejected


def _cell(value: Column, size: float, lo: float, hi: float) -> Column:
    """Grid index of a coordinate, clamped to the cells of [lo, hi]."""
    first, last = int(lo // size), int(hi // size)
    return F.least(F.greatest(F.floor(value / F.lit(size)), F.lit(first)), F.lit(last)).cast("int")


def _axis(lo_field: Column, hi_field: Column, world: tuple[float, float]) -> tuple[Column, Column]:
    """A feature's interval on one axis as (start, end) in double.

    An inverted interval (lo > hi) covers [hi, lo]; a NaN upper end reaches the
    end of the world, because NaN compares above every bound.
    """
    lo, hi = lo_field.cast("double"), hi_field.cast("double")
    start = F.when(F.isnan(hi), lo).otherwise(F.least(lo, hi))
    end = F.when(F.isnan(hi), F.lit(float(world[1]))).otherwise(F.greatest(lo, hi))
    return start, end


WORLD_X = (-180.0, 180.0)
WORLD_Y = (-90.0, 90.0)


def features_in_regions(
    features: DataFrame,
    regions: DataFrame,
    cell_degrees: float = 1.0,
    region_columns: tuple[str, ...] = ("region_id", "name"),
    broadcast_bytes: int = 256 << 20,
    coarse_degrees: float = 30.0,
    max_fine_cells: int = 64,
) -> DataFrame:
    """Every (feature row, valid region) pair whose boxes strictly overlap.

    Returns the feature columns plus ``region_columns``. Invalid regions (NULL or
    NaN bounds, min > max) are dropped; repeated feature rows stay repeated.

    Two grid levels bound the fan-out of large features: a feature covering at
    most ``max_fine_cells`` cells of ``cell_degrees`` uses that grid, a larger
    one (a country-sized boundary) the ``coarse_degrees`` grid. Regions are
    indexed on both levels and each pair is matched within its feature's level.
    """
    ftype = bbox_field_type(features.schema)
    box = F.col("bbox")
    usable = (
        box.getField("xmin").isNotNull()
        & ~F.isnan(box.getField("xmin"))
        & box.getField("xmax").isNotNull()
        & box.getField("ymin").isNotNull()
        & ~F.isnan(box.getField("ymin"))
        & box.getField("ymax").isNotNull()
    )
    xstart, xend = _axis(box.getField("xmin"), box.getField("xmax"), WORLD_X)
    ystart, yend = _axis(box.getField("ymin"), box.getField("ymax"), WORLD_Y)
    fine_cells = (_cell(xend, cell_degrees, *WORLD_X) - _cell(xstart, cell_degrees, *WORLD_X) + 1) * (
        _cell(yend, cell_degrees, *WORLD_Y) - _cell(ystart, cell_degrees, *WORLD_Y) + 1
    )
    level = F.when(fine_cells <= max_fine_cells, F.lit(0)).otherwise(F.lit(1))

    def by_level(value: Column, world: tuple[float, float]) -> Column:
        return F.when(F.col("_level") == 0, _cell(value, cell_degrees, *world)).otherwise(
            _cell(value, coarse_degrees, *world)
        )

    feats = (
        features.where(usable)
        .withColumn("_fx", xstart)
        .withColumn("_fy", ystart)
        .withColumn("_level", level)
        .withColumn("_cx", F.explode(F.sequence(by_level(xstart, WORLD_X), by_level(xend, WORLD_X))))
        .withColumn("_cy", F.explode(F.sequence(by_level(ystart, WORLD_Y), by_level(yend, WORLD_Y))))
    )

    def as_field(name: str) -> Column:
        # Region bounds as the feature fields see them (rounded to the field type).
        return F.col(name).cast(T.DoubleType()).cast(ftype).cast(T.DoubleType())

    valid = regions.where(region_is_valid()).select(
        *[F.col(c).alias(f"_r_{c}") for c in region_columns],
        *[F.col(n).alias(f"_r_{n}") for n in REGION_BOUNDS],
    )
    bounded = (
        valid.withColumn("_rx0", as_field("_r_min_lon"))
        .withColumn("_ry0", as_field("_r_min_lat"))
        .withColumn("_rx1", as_field("_r_max_lon"))
        .withColumn("_ry1", as_field("_r_max_lat"))
    )
    levels = []
    for index, size in enumerate((cell_degrees, coarse_degrees)):
        levels.append(
            bounded.withColumn("_level", F.lit(index))
            .withColumn("_cx", F.explode(F.sequence(_cell(F.col("_rx0"), size, *WORLD_X), _cell(F.col("_rx1"), size, *WORLD_X))))
            .withColumn("_cy", F.explode(F.sequence(_cell(F.col("_ry0"), size, *WORLD_Y), _cell(F.col("_ry1"), size, *WORLD_Y))))
        )
    regs = levels[0].unionByName(levels[1])
    texts = [F.coalesce(F.octet_length(f.name), F.lit(0)) for f in regs.schema if isinstance(f.dataType, T.StringType)]
    size = regs.agg(F.sum(sum(texts, F.lit(16 * len(regs.columns))))).first()[0] or 0
    build = F.broadcast(regs) if size <= broadcast_bytes else regs.hint("merge")
    joined = feats.join(build, ["_level", "_cx", "_cy"])
    exact = region_column_condition(features.schema, prefix="_r_")
    # Keep each pair only in the cell of the overlap's low corner.
    ref_x = by_level(F.greatest(F.col("_rx0"), F.col("_fx")), WORLD_X)
    ref_y = by_level(F.greatest(F.col("_ry0"), F.col("_fy")), WORLD_Y)
    kept = joined.where(exact & (F.col("_cx") == ref_x) & (F.col("_cy") == ref_y))
    return kept.select(*features.columns, *[F.col(f"_r_{c}").alias(c) for c in region_columns])


def region_counts(
    features: DataFrame, regions: DataFrame, theme: str, cell_degrees: float = 1.0, broadcast_bytes: int = 256 << 20
) -> DataFrame:
    """Feature rows per valid region for one dataset, zero counts included."""
    pairs = features_in_regions(features.select("bbox"), regions, cell_degrees, ("region_id",), broadcast_bytes)
    counts = pairs.groupBy("region_id").agg(F.count(F.lit(1)).alias("cnt"))
    valid = regions.where(region_is_valid()).select("region_id").distinct()
    return (
        valid.join(counts, "region_id", "left")
        .select("region_id", F.lit(theme).alias("theme"), F.coalesce("cnt", F.lit(0)).cast("bigint").alias("cnt"))
    )


def region_theme_counts(
    features: DataFrame, regions: DataFrame, themes: list[str], cell_degrees: float = 1.0, broadcast_bytes: int = 256 << 20
) -> DataFrame:
    """Feature rows per valid region and theme, zero counts included.

    ``features`` holds ``theme`` and ``bbox`` for all datasets at once, so the
    region index is built and joined a single time.
    """
    pairs = features_in_regions(features, regions, cell_degrees, ("region_id",), broadcast_bytes)
    counts = pairs.groupBy("region_id", "theme").agg(F.count(F.lit(1)).alias("cnt"))
    valid = regions.where(region_is_valid()).select("region_id").distinct()
    grid = valid.select("region_id", F.explode(F.array(*[F.lit(t) for t in themes])).alias("theme"))
    return grid.join(counts, ["region_id", "theme"], "left").select(
        "region_id", "theme", F.coalesce("cnt", F.lit(0)).cast("bigint").alias("cnt")
    )


# SQL (DuckDB) stating the expected result: buildings of the default release in every valid named region.
EXTRACT_BY_NAMED_REGIONS_SQL = """
SELECT r.region_id, r.name, b.id, b.version, b.class
FROM buildings_building b JOIN extract_regions r
  ON b.bbox.xmin < CAST(r.max_lon AS FLOAT) AND b.bbox.xmax > CAST(r.min_lon AS FLOAT)
 AND b.bbox.ymin < CAST(r.max_lat AS FLOAT) AND b.bbox.ymax > CAST(r.min_lat AS FLOAT)
WHERE b.release = '2025-01-22.0'
  AND r.min_lon IS NOT NULL AND r.min_lat IS NOT NULL AND r.max_lon IS NOT NULL AND r.max_lat IS NOT NULL
  AND NOT isnan(r.min_lon) AND NOT isnan(r.min_lat) AND NOT isnan(r.max_lon) AND NOT isnan(r.max_lat)
  AND r.min_lon <= r.max_lon AND r.min_lat <= r.max_lat
"""

REGION_BOX_COUNTS_SQL = """
WITH r AS (
  SELECT * FROM extract_regions
  WHERE min_lon IS NOT NULL AND min_lat IS NOT NULL AND max_lon IS NOT NULL AND max_lat IS NOT NULL
    AND NOT isnan(min_lon) AND NOT isnan(min_lat) AND NOT isnan(max_lon) AND NOT isnan(max_lat)
    AND min_lon <= max_lon AND min_lat <= max_lat
), f AS (
  SELECT 'places' AS theme, bbox FROM places_place WHERE release = '2025-01-22.0'
  UNION ALL SELECT 'buildings', bbox FROM buildings_building WHERE release = '2025-01-22.0'
  UNION ALL SELECT 'admins', bbox FROM admins_administrative_boundary WHERE release = '2025-01-22.0'
), t AS (SELECT DISTINCT theme FROM (VALUES ('places'), ('buildings'), ('admins')) v(theme))
SELECT r.region_id, t.theme,
  (SELECT count(*) FROM f WHERE f.theme = t.theme
     AND f.bbox.xmin < CAST(r.max_lon AS FLOAT) AND f.bbox.xmax > CAST(r.min_lon AS FLOAT)
     AND f.bbox.ymin < CAST(r.max_lat AS FLOAT) AND f.bbox.ymax > CAST(r.min_lat AS FLOAT)) AS cnt
FROM r, t
"""
