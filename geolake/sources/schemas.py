"""One schema for data files that disagree: columns that some lack, and numbers of different width."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Types of which each can hold every value of the ones before it.
_WIDENING = ([T.ByteType(), T.ShortType(), T.IntegerType(), T.LongType()], [T.FloatType(), T.DoubleType()])


class SchemaConflict(ValueError):
    """Files have types for one column that no common type can hold unchanged."""


def widest(a: T.DataType, b: T.DataType, column: str) -> T.DataType:
    """The type that holds the values of both unchanged; ``column`` names the place in the error if there is none."""
    if a == b:
        return a
    for types in _WIDENING:
        if a in types and b in types:
            return types[max(types.index(a), types.index(b))]
    if isinstance(a, T.StructType) and isinstance(b, T.StructType):
        return merge(a, b, f"{column}.")
    if isinstance(a, T.ArrayType) and isinstance(b, T.ArrayType):
        return T.ArrayType(widest(a.elementType, b.elementType, f"{column}.element"))
    if isinstance(a, T.MapType) and isinstance(b, T.MapType):
        return T.MapType(widest(a.keyType, b.keyType, f"{column}.key"), widest(a.valueType, b.valueType, f"{column}.value"))
    raise SchemaConflict(f"column {column} is {a.simpleString()} in some files and {b.simpleString()} in others")


def merge(a: T.StructType, b: T.StructType, prefix: str = "") -> T.StructType:
    """All columns of both: those of ``a`` in order, then what only ``b`` has. Every column may be NULL."""
    of_b = {field.name: field.dataType for field in b}
    merged = [(field.name, widest(field.dataType, of_b.pop(field.name), prefix + field.name) if field.name in of_b else field.dataType) for field in a]
    return T.StructType([T.StructField(name, kind) for name, kind in [*merged, *of_b.items()]])


def common_schema(spark: SparkSession, folder: str) -> T.StructType:
    """The schema that can read every Parquet file under ``folder``, whatever order they are listed in.

    Footers are read in Spark; the driver gets one example of each different schema. Columns come
    in the order of the file that has most of them.
    """
    from geolake.sources.listing import data_files, list_storage

    listed = data_files(list_storage(spark, folder))
    examples = listed.groupBy("columns").agg(F.min("key").alias("key")).orderBy(F.size("columns").desc(), F.col("columns").cast("string")).collect()
    if not examples:
        raise FileNotFoundError(f"no data files under {folder}")
    return reduce(merge, [spark.read.parquet(f"{folder.rstrip('/')}/{row['key']}").schema for row in examples])
