"""Reporting queries over features and loaded tables: row counts, previews and saved results.

Counts are global or low-cardinality aggregates, planned as a partial count per
task and one tiny final merge; they never move feature rows. Previews take their
rows first and render geometry only for the kept rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geolake.functions.geometry import geometry_to_wkt
from geolake.model import DEFAULT_REGION, DEFAULT_RELEASE, Dataset, Region, resolve_datasets
from geolake.operators.bbox import overlap_condition
from geolake.plans.extract import FeatureSource, extract_frame
from geolake.sources.features import read_table

# SQL (DuckDB) stating the expected result over the flat feature tables for the default release and
# region; counts equal those of the loaded tables.
REGION_ROW_COUNT_SQL = """
SELECT theme, type, count(*) FILTER (WHERE release = '2025-01-22.0'
         AND bbox.xmin < CAST(-52.6 AS FLOAT) AND bbox.xmax > CAST(-141.0 AS FLOAT)
         AND bbox.ymin < CAST(83.1 AS FLOAT) AND bbox.ymax > CAST(41.7 AS FLOAT)) AS cnt
FROM (
  SELECT 'places' AS theme, 'place' AS type, release, bbox FROM places_place
  UNION ALL SELECT 'buildings', 'building', release, bbox FROM buildings_building
  UNION ALL SELECT 'admins', 'administrative_boundary', release, bbox FROM admins_administrative_boundary
) GROUP BY theme, type
"""

COUNT_BY_THEME_SQL = """
SELECT theme, cnt AS row_count FROM (
""" + REGION_ROW_COUNT_SQL + """
) ORDER BY row_count DESC
"""

REGION_COUNTS_BY_RELEASE_SQL = """
SELECT theme, type, release, count(*) FILTER (WHERE
         bbox.xmin < CAST(-52.6 AS FLOAT) AND bbox.xmax > CAST(-141.0 AS FLOAT)
         AND bbox.ymin < CAST(83.1 AS FLOAT) AND bbox.ymax > CAST(41.7 AS FLOAT)) AS cnt
FROM (
  SELECT 'places' AS theme, 'place' AS type, release, bbox FROM places_place
  UNION ALL SELECT 'buildings', 'building', release, bbox FROM buildings_building
  UNION ALL SELECT 'admins', 'administrative_boundary', release, bbox FROM admins_administrative_boundary
) GROUP BY theme, type, release
"""


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    """Concatenate frames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, frames)


def table_row_count(df: DataFrame, theme: str, column: str = "row_count") -> DataFrame:
    """One row (theme, count); an empty input still gives its row with 0."""
    return df.agg(F.count(F.lit(1)).alias(column)).select(F.lit(theme).alias("theme"), F.col(column))


def region_row_count(
    spark: SparkSession,
    source: FeatureSource,
    datasets: Sequence = (),
    release: str = DEFAULT_RELEASE,
    region: Region = DEFAULT_REGION,
) -> DataFrame:
    """Exact count of each dataset's features of one release inside the region, without writing."""
    frames = []
    for dataset in resolve_datasets(datasets):
        rows = extract_frame(spark, source, dataset, release, region).select()
        frames.append(
            rows.agg(F.count(F.lit(1)).alias("cnt")).select(
                F.lit(dataset.theme).alias("theme"), F.lit(dataset.type).alias("type"), "cnt"
            )
        )
    return union_all(frames)


def count_by_theme(spark: SparkSession, database: str, datasets: Sequence = ()) -> DataFrame:
    """Row count of each loaded feature table, one row per theme, largest first."""
    frames = [table_row_count(read_table(spark, database, d.name), d.theme) for d in resolve_datasets(datasets)]
    return union_all(frames).orderBy(F.desc("row_count"), "theme")


def region_counts_by_release(
    features: Sequence[tuple[Dataset, DataFrame]], region: Region = DEFAULT_REGION
) -> DataFrame:
    """Rows inside the region per dataset and release present (0 when none is inside).

    One pass per table with a conditional count grouped by release: releases
    with no row in the region keep their row without any join.
    """
    frames = []
    for dataset, df in features:
        inside = overlap_condition(df.schema, region)
        frames.append(
            df.groupBy("release")
            .agg(F.count(F.when(inside, F.lit(1))).alias("cnt"))
            .select(F.lit(dataset.theme).alias("theme"), F.lit(dataset.type).alias("type"), "release", "cnt")
        )
    return union_all(frames)


def _first_rows(df: DataFrame, n: int, ordered: bool) -> DataFrame:
    """Any ``n`` rows, or with ``ordered`` the ``n`` smallest ids (a repeatable preview).

    Any rows are read at once, in growing rounds of splits until there are enough, and come back as a
    table of their own. So a preview reads a few splits, also when it is written. The ordered form stays a top-k (``TakeOrderedAndProject``); the single
    partition after it keeps the geometry UDF from turning it into a full sort.
    """
    if ordered:
        return df.orderBy("id").limit(n).coalesce(1)
    return df.sparkSession.createDataFrame(df.head(n), df.schema)


def place_fields(table: DataFrame) -> DataFrame:
    """What a preview shows of places, with the geometry as stored."""
    return table.select(
        "id", F.col("names.primary").alias("name"), F.col("categories.primary").alias("category"), "confidence", "geometry"
    )


def preview_places(table: DataFrame, n: int = 100, ordered: bool = False) -> DataFrame:
    """Up to ``n`` places: id, name, category, confidence and WKT geometry."""
    kept = _first_rows(place_fields(table), n, ordered)
    return kept.select("id", "name", "category", "confidence", geometry_to_wkt("geometry").alias("wkt_geom"))


def preview_buildings(table: DataFrame, n: int = 100, ordered: bool = False) -> DataFrame:
    """Up to ``n`` buildings: id, height, num_floors, class and WKT geometry."""
    kept = _first_rows(table.select("id", "height", "num_floors", "class", "geometry"), n, ordered)
    return kept.select("id", "height", "num_floors", "class", geometry_to_wkt("geometry").alias("wkt_geom"))


def save_query_result(df: DataFrame, root: str, name: str, fmt: str = "parquet") -> str:
    """Save a query's result under ``root/name``, replacing an earlier result of that name."""
    path = f"{root.rstrip('/')}/{name}"
    writer = df.write.mode("overwrite").format(fmt)
    if fmt == "parquet":
        writer = writer.option("compression", "zstd")
    writer.save(path)
    return path


def read_query_result(spark: SparkSession, root: str, name: str, fmt: str = "parquet") -> DataFrame:
    return spark.read.format(fmt).load(f"{root.rstrip('/')}/{name}")
