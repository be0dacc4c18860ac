"""Bounding-box overlap: the region test used by every extract and count.

A feature is inside a region when its box strictly overlaps the region:
``xmin < max_lon AND xmax > min_lon AND ymin < max_lat AND ymax > min_lat``.
Each bound is first cast to the bbox field's own type, so a ``float`` field is
compared against the region rounded to 32-bit float (otherwise boxes ending
exactly on an edge would be kept or dropped depending on the widening rules).
Spark orders NaN above every number and drops NULL comparisons, which gives
the wanted behaviour: a NaN ``xmax`` passes, a NaN ``xmin`` fails, NULL fails.
The four comparisons are on nested fields of a top-level column and reach the
Parquet reader as pushed filters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geolake.model import Region

BBOX_FIELDS = ("xmin", "xmax", "ymin", "ymax")


def bbox_field_type(schema: T.StructType, bbox_col: str = "bbox") -> T.DataType:
    """The numeric type of the box fields; all four must share it."""
    box = schema[bbox_col].dataType
    if not isinstance(box, T.StructType):
        raise TypeError(f"{bbox_col} must be a struct, got {box.simpleString()}")
    types = {box[name].dataType for name in BBOX_FIELDS}
    if len(types) != 1:
        raise TypeError(f"{bbox_col} fields have mixed types: {sorted(t.simpleString() for t in types)}")
    (field_type,) = types
    if not isinstance(field_type, (T.FloatType, T.DoubleType, T.DecimalType, T.IntegerType, T.LongType)):
        raise TypeError(f"{bbox_col} fields must be numeric, got {field_type.simpleString()}")
    return field_type


def bound(value: float, field_type: T.DataType) -> Column:
    """A region bound as a literal of the field's own type."""
    return F.lit(float(value)).cast(field_type)


def overlap_condition(schema: T.StructType, region: Region, bbox_col: str = "bbox") -> Column:
    """Boolean column: the feature box strictly overlaps ``region``."""
    ftype = bbox_field_type(schema, bbox_col)
    box = F.col(bbox_col)
    return (
        (box.getField("xmin") < bound(region.max_lon, ftype))
        & (box.getField("xmax") > bound(region.min_lon, ftype))
        & (box.getField("ymin") < bound(region.max_lat, ftype))
        & (box.getField("ymax") > bound(region.min_lat, ftype))
    )


def filter_region(df: DataFrame, region: Region, bbox_col: str = "bbox") -> DataFrame:
    """Keep whole rows whose box strictly overlaps ``region``; a narrow, shuffle-free filter."""
    return df.where(overlap_condition(df.schema, region, bbox_col))


def region_column_condition(feature_schema: T.StructType, bbox_col: str = "bbox", prefix: str = "") -> Column:
    """The overlap test against region columns ``min_lon .. max_lat`` of a joined row.

    Region bounds are cast to the bbox field type, matching :func:`overlap_condition`.
    """
    ftype = bbox_field_type(feature_schema, bbox_col)
    box = F.col(bbox_col)

    def region_col(name: str) -> Column:
        return F.col(prefix + name).cast(T.DoubleType()).cast(ftype)

    return (
        (box.getField("xmin") < region_col("max_lon"))
        & (box.getField("xmax") > region_col("min_lon"))
        & (box.getField("ymin") < region_col("max_lat"))
        & (box.getField("ymax") > region_col("min_lat"))
    )
