"""Row-level quality operators: latest-version dedupe, validation with quarantine, release diffs.

All of them group by key with partial (map-side) aggregation, so a key repeated
many times is combined before the shuffle instead of landing whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geolake.functions.geometry import is_valid_geometry
from geolake.session import materialize


def latest_version(df: DataFrame, keys: tuple[str, ...] = ("release", "id"), version: str = "version") -> DataFrame:
    """One row per key: the row with the highest version.

    Rows tied on version are ordered by a hash of their content, so the choice
    does not depend on partitioning and reruns pick the same row. ``max_by``
    keeps a single candidate per key in each task before the shuffle, so exact
    copies and hot ids collapse on the map side. Column order is kept.
    """
    others = [c for c in df.columns if c not in keys]
    # The release comes last, so that a single release gives the same rows whether or not it is a key.
    content = [c for c in others if c != "release"]
    order = F.struct(F.col(version), F.xxhash64(comparable_row(df, content)), *[F.col(c) for c in others if c == "release"])
    best = F.max_by(F.struct(*others), order).alias("best")
    return df.groupBy(*keys).agg(best).select(*[F.col(k) for k in keys], *[F.col(f"best.{c}").alias(c) for c in others]).select(*df.columns)


def comparable(col: Column, dtype: T.DataType) -> Column:
    """A version of ``col`` that supports equality: maps become key-sorted entry arrays."""
    if isinstance(dtype, T.MapType):
        return F.array_sort(F.map_entries(col))
    if isinstance(dtype, T.StructType):
        if not any(_has_map(f.dataType) for f in dtype.fields):
            return col
        return F.when(col.isNotNull(), F.struct(*[comparable(col.getField(f.name), f.dataType).alias(f.name) for f in dtype.fields]))
    if isinstance(dtype, T.ArrayType) and _has_map(dtype.elementType):
        return F.transform(col, lambda x: comparable(x, dtype.elementType))
    return col


def restored(col: Column, dtype: T.DataType) -> Column:
    """The value of type ``dtype`` that :func:`comparable` turned into ``col``."""
    if isinstance(dtype, T.MapType):
        return F.map_from_entries(col)
    if isinstance(dtype, T.StructType) and _has_map(dtype):
        return F.when(col.isNotNull(), F.struct(*[restored(col.getField(f.name), f.dataType).alias(f.name) for f in dtype.fields]))
    if isinstance(dtype, T.ArrayType) and _has_map(dtype):
        return F.transform(col, lambda x: restored(x, dtype.elementType))
    return col


def _has_map(dtype: T.DataType) -> bool:
    if isinstance(dtype, T.MapType):
        return True
    if isinstance(dtype, T.StructType):
        return any(_has_map(f.dataType) for f in dtype.fields)
    if isinstance(dtype, T.ArrayType):
        return _has_map(dtype.elementType)
    return False


def comparable_row(df: DataFrame, columns: list[str]) -> Column:
    """A struct of ``columns`` that can be compared, hashed and grouped."""
    return F.struct(*[comparable(F.col(c), df.schema[c].dataType).alias(c) for c in columns])


# Checks applied in order; the first one failing names the quarantine reason.
VALIDATION_REASONS = ("null_bbox", "nan_bbox", "inverted_bbox", "null_geometry", "bad_geometry", "repeat")


def _bbox_checks() -> tuple[Column, Column, Column]:
    fields = [F.col("bbox").getField(f) for f in ("xmin", "xmax", "ymin", "ymax")]
    null_box = F.col("bbox").isNull()
    for f in fields:
        null_box = null_box | f.isNull()
    nan_box = F.isnan(fields[0])
    for f in fields[1:]:
        nan_box = nan_box | F.isnan(f)
    inverted = (fields[0] > fields[1]) | (fields[2] > fields[3])
    return null_box, nan_box, inverted


def validate_rows(df: DataFrame, repeats_per_task: int = 100_000) -> DataFrame:
    """Every input row with ``status`` ('valid'/'quarantined') and the first failing ``reason``.

    Box and geometry checks are row-local. Exact copies are found by grouping on
    all columns, with a partial count per task so copies collapse before the
    shuffle, which each distinct row crosses once (-0.0 comes back as the equal 0.0); of n equal rows passing the checks one stays valid and n-1 are
    quarantined as ``repeat`` (equal rows failing a check all keep that check). A group of copies may be huge, so its repeats are
    not emitted by the one task that owns the group: the group is cut into chunks
    of at most ``repeats_per_task`` rows, the chunk descriptors are spread over
    the cluster, and each task expands its chunks.
    """
    null_box, nan_box, inverted = _bbox_checks()
    reason = (
        F.when(null_box, "null_bbox")
        .when(nan_box, "nan_bbox")
        .when(inverted, "inverted_bbox")
        .when(F.col("geometry").isNull(), "null_geometry")
        .when(~is_valid_geometry("geometry"), "bad_geometry")
    )
    types = {c: df.schema[c].dataType for c in df.columns}
    checked = df.select(reason.alias("_reason"), *[comparable(F.col(c), t).alias(c) for c, t in types.items()])
    # One grouping over all rows: copies of a failing row keep its reason, copies
    # of a passing row become one valid row and n-1 repeats.
    groups = checked.groupBy("_reason", *df.columns).agg(F.count(F.lit(1)).alias("_n"))
    # The first rows and the repeats both read the groups; materialise them once
    # as a compressed table in the session's shared checkpoint folder.
    flat = groups.select(*[restored(F.col(c), t).alias(c) for c, t in types.items()], "_reason", "_n")
    groups = materialize(flat, "validation-groups")
    columns = [F.col(c) for c in df.columns]
    first = groups.select(*columns, F.col("_reason").alias("reason"))
    chunk = F.lit(repeats_per_task)
    chunks = groups.where(F.col("_n") > 1).select(
        *columns,
        F.coalesce("_reason", F.lit("repeat")).alias("_extra"),
        "_n",
        F.explode(F.sequence(F.lit(0), F.floor((F.col("_n") - 2) / chunk).cast("int"))).alias("_chunk"),
    )
    sized = chunks.select(
        *columns, "_extra", F.least(chunk, F.col("_n") - 1 - F.col("_chunk") * chunk).cast("int").alias("_size")
    )
    spread = sized.repartition(df.sparkSession.sparkContext.defaultParallelism)
    extra = spread.select(*columns, F.explode(F.array_repeat(F.col("_extra"), F.col("_size"))).alias("reason"))
    out = first.unionByName(extra)
    return out.withColumn("status", F.when(F.col("reason").isNull(), "valid").otherwise("quarantined"))


def release_diff(old: DataFrame, new: DataFrame, key: str = "id", version: str = "version") -> DataFrame:
    """Ids added, removed or changed between two deduplicated snapshots of one dataset.

    Both inputs hold one row per id. They are joined on id (a full outer join that
    shuffles each side once) and compared on every column but ``release``; NULL
    equals NULL and NaN equals NaN. Unchanged ids give no row.
    """
    compare_cols = [c for c in old.columns if c not in ("release",) and c in new.columns]
    o = old.select(F.col(key), F.col(version).alias("old_version"), comparable_row(old, compare_cols).alias("o_row"))
    n = new.select(F.col(key), F.col(version).alias("new_version"), comparable_row(new, compare_cols).alias("n_row"))
    joined = o.join(n, key, "full_outer")
    change = (
        F.when(F.col("o_row").isNull(), "added")
        .when(F.col("n_row").isNull(), "removed")
        .when(~F.col("o_row").eqNullSafe(F.col("n_row")), "changed")
    )
    return joined.select(key, change.alias("change"), "old_version", "new_version").where(F.col("change").isNotNull())


# SQL (DuckDB) stating the expected result for validating the buildings table: checks in order,
# then exact copies numbered within their group.
VALIDATE_BUILDINGS_SQL = """
WITH r AS (
  SELECT id, release, CASE
    WHEN bbox IS NULL OR bbox.xmin IS NULL OR bbox.xmax IS NULL OR bbox.ymin IS NULL OR bbox.ymax IS NULL THEN 'null_bbox'
    WHEN isnan(bbox.xmin) OR isnan(bbox.xmax) OR isnan(bbox.ymin) OR isnan(bbox.ymax) THEN 'nan_bbox'
    WHEN bbox.xmin > bbox.xmax OR bbox.ymin > bbox.ymax THEN 'inverted_bbox'
    WHEN geometry IS NULL THEN 'null_geometry'
    WHEN try(ST_GeomFromWKB(geometry)) IS NULL THEN 'bad_geometry'
    WHEN row_number() OVER (PARTITION BY id, release, geometry, bbox, version, sources, subtype, class, names, height,
                            num_floors, is_underground, has_parts, roof_shape) > 1 THEN 'repeat'
  END AS reason
  FROM buildings_building
)
SELECT id, release, CASE WHEN reason IS NULL THEN 'valid' ELSE 'quarantined' END AS status, reason FROM r
"""
