"""Merging a newer snapshot into a loaded table by id: update, insert and delete.

On a catalog with ``MERGE INTO`` (Iceberg, Delta) the statement is issued as is.
On the session catalog the merge is computed as one full outer join on id and
written copy-on-write as a new table version, then swapped in atomically (see
:mod:`geolake.plans.load`). Merging the same source again gives the same table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geolake.operators.quality import comparable
from geolake.model import qualified, quote
from geolake.plans.load import _uses_v2_catalog, replace_table
from geolake.sources.features import read_table


def merge_actions(target: DataFrame, source: DataFrame, key: str = "id") -> DataFrame:
    """The merged rows with an ``_action`` column: insert, update, unchanged or delete.

    Both sides hold one row per key. Rows are compared on every column.
    """
    cols = [c for c in source.columns]
    t = target.select(F.col(key), F.struct(*cols).alias("_t"))
    s = source.select(F.col(key), F.struct(*cols).alias("_s"))
    joined = t.join(s, key, "full_outer")
    same = comparable(F.col("_t"), t.schema["_t"].dataType).eqNullSafe(comparable(F.col("_s"), s.schema["_s"].dataType))
    action = (
        F.when(F.col("_t").isNull(), "insert")
        .when(F.col("_s").isNull(), "delete")
        .when(same, "unchanged")
        .otherwise("update")
    )
    row = F.when(F.col("_s").isNull(), F.col("_t")).otherwise(F.col("_s"))
    return joined.select(row.alias("_row"), action.alias("_action")).select("_row.*", "_action")


def merge_into_table(spark: SparkSession, database: str, table: str, source: DataFrame, key: str = "id") -> dict:
    """Merge ``source`` into ``database.table`` by ``key``; returns the count of each action."""
    if _uses_v2_catalog(spark, database):
        view = f"_merge_source_{table}"
        source.createOrReplaceTempView(view)
        # As text, because maps can't be compared; a map in another order only costs a rewrite.
        row = lambda side: "to_json(struct(" + ", ".join(f"{side}.{quote(c)}" for c in source.columns) + "))"
        spark.sql(
            f"MERGE INTO {qualified(database, table)} t USING {view} s ON t.{key} = s.{key} "
            f"WHEN MATCHED AND NOT ({row('t')} <=> {row('s')}) THEN UPDATE SET * WHEN NOT MATCHED THEN INSERT * "
            "WHEN NOT MATCHED BY SOURCE THEN DELETE"
        )
        return {}
    from pyspark.sql import Observation

    current = read_table(spark, database, table)
    actions = merge_actions(current, source, key)
    # The action counts are observed while the new version is written: one pass.
    observation = Observation(f"merge_actions_{uuid.uuid4().hex}")
    names = ("insert", "update", "unchanged", "delete")
    observed = actions.observe(
        observation, *[F.count(F.when(F.col("_action") == name, F.lit(1))).alias(name) for name in names]
    )
    kept = observed.where(F.col("_action") != "delete").drop("_action")
    replace_table(spark, kept, database, table)
    return {name: count for name, count in observation.get.items() if count}
