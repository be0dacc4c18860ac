"""Bringing a region's tables up to a release in one run that can be repeated."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geolake.model import DEFAULT_REGION, DEFAULT_RELEASE, Dataset, Region, publish_uri
from geolake.plans.catalog import crawl_raw_extracts, schema_ddl
from geolake.plans.extract import FeatureSource, extract_and_publish
from geolake.plans.load import create_database, load_table, register_external_table
from geolake.plans.reports import union_all
from geolake.sources.features import read_table
from geolake.sources.listing import list_storage


def refresh_region_tables(
    spark: SparkSession,
    source: FeatureSource,
    staging_dir: str,
    dest_root: str,
    prefix: str,
    database: str,
    datasets: Sequence = (),
    release: str = DEFAULT_RELEASE,
    region: Region = DEFAULT_REGION,
    at: datetime | None = None,
    database_location: str | None = None,
) -> DataFrame:
    """Extract, publish, register the published extracts as ``raw_*`` tables, and load them; describe all these tables.

    Raw tables are found by crawling the published folder and read the files there. Loaded tables have
    their own copy, stamped with the ingestion time. Both replace what an earlier run left. The first failure stops the
    run; loaded tables that it didn't reach keep their earlier rows. ``database`` may start with a catalog's name.

    Returns ``table_name, row_count, columns`` as read from the tables by name, ``columns`` in code-point order.
    """
    published = extract_and_publish(spark, source, staging_dir, dest_root, prefix, datasets, release, region).orderBy("position").collect()
    names = {f"raw_{row['theme']}_{row['type']}": row for row in published}
    create_database(spark, database, database_location)
    folder = publish_uri(dest_root, prefix, "")
    crawled = crawl_raw_extracts(list_storage(spark, folder), "").where(F.col("table_name").isin(list(names))).collect()
    if {row["table_name"] for row in crawled} != set(names):
        raise FileNotFoundError(f"not all published extracts were found under {folder}")
    for row in crawled:
        register_external_table(spark, database, row["table_name"], names[row["table_name"]]["uri"], schema_ddl(row["columns"]))
    tables = []
    for raw, row in names.items():
        loaded = Dataset(row["theme"], row["type"]).name
        load_table(spark, row["uri"], database, loaded, at, row["row_count"])
        tables += [raw, loaded]
    described = [
        read_table(spark, database, table).agg(F.count("*").alias("row_count")).select(F.lit(table).alias("table_name"), "row_count", F.lit(sorted(read_table(spark, database, table).columns)).alias("columns"))
        for table in tables
    ]
    return union_all(described)
