"""The history of every feature over all releases, in which each release can be read again."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geolake.model import Dataset
from geolake.plans.reports import union_all


def version_history(features: DataFrame) -> DataFrame:
    """``id, version, valid_from, valid_to``: one row for each run of releases in which a feature has the same version.

    ``features`` has ``id``, ``release`` and ``version``. A feature's version in a release is the highest of its rows there.
    ``valid_to`` is the first release after the run, NULL if the run includes the newest. A feature that is missing from a
    release and returns starts a new row. So the rows with ``valid_from <= r`` and ``valid_to`` NULL or ``> r`` are release ``r``.
    """
    releases = features.select("release").distinct()
    in_order = Window.partitionBy().orderBy("release")
    # One row a release, so a single task may number them.
    numbered = releases.select("release", F.row_number().over(in_order).alias("number"), F.lead("release").over(in_order).alias("next_release"))
    versions = features.groupBy("id", "release").agg(F.max("version").alias("version")).join(numbered, "release")

    of_feature = Window.partitionBy("id").orderBy("number")
    goes_on = (F.lag("number").over(of_feature) == F.col("number") - 1) & (F.lag("version").over(of_feature) == F.col("version"))
    runs = versions.withColumn("starts", F.when(goes_on, 0).otherwise(1)).withColumn("run", F.sum("starts").over(of_feature))
    history = runs.groupBy("id", "run").agg(
        F.first("version").alias("version"), F.min("release").alias("valid_from"), F.max_by("next_release", "number").alias("valid_to")
    )
    return history.select("id", "version", "valid_from", "valid_to")


def feature_history(datasets: list[tuple[Dataset, DataFrame]]) -> DataFrame:
    """The version history of several datasets, each over its own releases, with their ``theme``."""
    return union_all([version_history(df).select(F.lit(dataset.theme).alias("theme"), "*") for dataset, df in datasets])


# SQL (DuckDB) stating the expected result over the three feature tables.
FEATURE_HISTORY_SQL = """
WITH f AS (
  SELECT 'places' AS theme, id, release, version FROM places_place
  UNION ALL SELECT 'buildings', id, release, version FROM buildings_building
  UNION ALL SELECT 'admins', id, release, version FROM admins_administrative_boundary
), r AS (
  SELECT theme, release, row_number() OVER w AS number, lead(release) OVER w AS next_release
  FROM (SELECT DISTINCT theme, release FROM f) WINDOW w AS (PARTITION BY theme ORDER BY release)
), v AS (
  SELECT theme, id, number, release, next_release, max(version) AS version FROM f JOIN r USING (theme, release) GROUP BY ALL
), g AS (
  SELECT *, number - row_number() OVER (PARTITION BY theme, id, version ORDER BY number) AS run FROM v
)
SELECT theme, id, version, min(release) AS valid_from, arg_max(coalesce(next_release, ''), number) AS valid_to_or_empty
FROM g GROUP BY theme, id, version, run
"""
FEATURE_HISTORY_SQL = f"SELECT theme, id, version, valid_from, nullif(valid_to_or_empty, '') AS valid_to FROM ({FEATURE_HISTORY_SQL})"
