"""Merging places that a release holds several times under different ids."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geolake.functions.text import normalized
from geolake.operators.components import connected_components
from geolake.operators.proximity import near_pairs
from geolake.session import materialize

_LISTS = ("names", "websites", "phones")


def _values(column: str) -> Column:
    """The distinct values in all the lists of a group, in ascending order, without NULL."""
    return F.array_sort(F.array_distinct(F.array_compact(F.flatten(F.collect_set(column))))).alias(column)


def merge_places(places: DataFrame, max_distance_m: float = 100.0) -> DataFrame:
    """``place_id, ids, names, websites, phones, confidence``: one row for each place of one release.

    Of each id the rows with its highest version count, all of them if several tie. Ids are one
    place if their normalised names are equal and their points at most ``max_distance_m`` apart,
    directly or over other ids. Rows without a name or a point add to their own id only.
    ``place_id`` is the smallest id. ``confidence`` is the highest, NULL and NaN aside.
    Rows without an id are left out, and an empty table gives an empty table.
    """
    box, confidence = F.col("bbox"), F.col("confidence")
    rows = places.where(F.col("id").isNotNull()).select(
        "id",
        "version",
        F.array("names.primary").alias("names"),
        "websites",
        "phones",
        F.when(~F.isnan(confidence), confidence).alias("confidence"),
        F.struct(F.col("names.primary").alias("name"), box["xmin"].cast("double").alias("lon"), box["ymin"].cast("double").alias("lat")).alias("spot"),
    )
    merged = [*(_values(c) for c in _LISTS), F.max("confidence").alias("confidence")]
    versions = rows.groupBy("id", "version").agg(*merged, F.collect_set("spot").alias("spots"))
    newest = F.max_by(F.struct(*_LISTS, "confidence", "spots"), F.struct("version")).alias("newest")
    latest = materialize(versions.groupBy("id").agg(newest).select("id", "newest.*"), "latest-places")

    spots = latest.select("id", F.explode("spots").alias("spot")).select("id", "spot.*")
    spots = spots.where("name is not null and lon is not null and lat is not null and not isnan(lon) and not isnan(lat)")
    spots = materialize(spots.select("id", normalized("name").alias("key"), "lon", "lat"), "place-spots")
    # Copies at one spot are linked to the first of them, so only different spots are compared in pairs.
    firsts = materialize(spots.groupBy("key", "lon", "lat").agg(F.min("id").alias("first")), "first-places")
    copies = spots.join(firsts, ["key", "lon", "lat"]).select(F.col("id").alias("u"), F.col("first").alias("v"))
    near = near_pairs(firsts.withColumnRenamed("first", "id"), max_distance_m).select(F.col("id_a").alias("u"), F.col("id_b").alias("v"))
    groups = connected_components(latest.select(F.col("id").alias("node")), copies.unionByName(near))

    placed = latest.join(groups.withColumnRenamed("node", "id"), "id")
    return placed.groupBy(F.col("component").alias("place_id")).agg(F.array_sort(F.collect_set("id")).alias("ids"), *merged)
