"""Crawls that keep a catalog current: tables grow in place, and later crawls read only what changed."""

from __future__ import annotations

import logging
from datetime import datetime
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geolake.model import qualified, quote, text_literal
from geolake.plans.catalog import RELEASE_PREFIX, discover_datasets, schema_ddl
from geolake.plans.load import create_database, register_external_table
from geolake.sources.listing import data_files, is_data_file, list_storage
from geolake.sources.schemas import common_schema, widest
from geolake.session import materialize

log = logging.getLogger(__name__)


def _columns(schema: T.StructType) -> list[dict[str, str]]:
    return [{"name": field.name, "type": field.dataType.simpleString()} for field in schema]


def crawl_table(spark: SparkSession, folder: str, database: str, table: str) -> None:
    """Make ``database.table`` of the data files under ``folder``, or bring the table that exists up to date.

    The files lie in partition folders such as ``release=r1``, of one or more levels. A later crawl adds
    the partitions and columns that are new, and changes nothing else: the table keeps its rows, its columns and their types, and files are
    never rewritten. Rows of files without a column have NULL there. Files that arrive after a crawl stay
    unseen until the next one. A file column that doesn't fit the table's type for it is an error, and the table stays as it is.
    """
    files = data_files(list_storage(spark, folder)).select("folder").distinct().collect()
    partitions = [[part.split("=", 1) for part in row["folder"].split("/") if "=" in part] for row in files]
    keys = {tuple(key for key, _ in partition) for partition in partitions}
    if len(keys) != 1 or not next(iter(keys)):
        raise ValueError(f"the data files under {folder} must lie in partition folders of one kind, not {sorted(keys)}")
    keys = next(iter(keys))
    found, name = common_schema(spark, folder), qualified(database, table)
    create_database(spark, database)
    if not spark.catalog.tableExists(name):
        columns = ", ".join([schema_ddl(_columns(found)), *(f"{quote(key)} string" for key in keys)])
        spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet PARTITIONED BY ({', '.join(map(quote, keys))}) LOCATION {text_literal(folder)}")
    known = {field.name.lower(): field.dataType for field in spark.table(name).schema}
    for field in found:
        kind = known.get(field.name.lower())
        if kind is not None and widest(kind, field.dataType, field.name) != kind:
            raise ValueError(f"column {field.name} of {name} is {kind.simpleString()} and can't hold {field.dataType.simpleString()}")
    new = [field for field in found if field.name.lower() not in known]
    if new:
        spark.sql(f"ALTER TABLE {name} ADD COLUMNS ({schema_ddl(_columns(T.StructType(new)))})")
    for row, partition in zip(files, partitions):
        values = ", ".join(f"{quote(key)} = {text_literal(unquote(value))}" for key, value in partition)
        spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS PARTITION ({values}) LOCATION {text_literal(folder.rstrip('/') + '/' + row['folder'])}")
    spark.catalog.refreshTable(name)


_STATE = "location string, table_name string, files bigint, bytes bigint, columns array<struct<name:string,type:string>>, conflict boolean, last_crawl timestamp"


def _last_state(spark: SparkSession, state: str) -> tuple[DataFrame, datetime | None]:
    """The catalogue after the latest crawl, and the time of that crawl; both empty before the first."""
    try:
        saved = spark.read.schema(f"{_STATE}, crawled_at timestamp").parquet(state)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], _STATE), None
    latest = saved.agg(F.max("crawled_at")).first()[0]
    return saved.where((F.col("crawled_at") == F.lit(latest)) & F.col("location").isNotNull()).drop("crawled_at"), latest


def crawl_changes(
    listing: DataFrame, at: datetime, state: str, database: str, storage_root: str, prefix: str = RELEASE_PREFIX
) -> DataFrame:
    """Crawl the folders under ``prefix`` that changed since the last crawl saved in ``state``; return the whole catalogue.

    The result has a row for each folder with data files, as ``discover_datasets`` describes them, and ``last_crawl``: the
    time of the latest crawl that read the folder. It is saved as the state that the next crawl starts from. The first crawl reads
    every folder, a later one those where an object that is or was a data file was modified. An object counts as
    it was at time ``at``: its row with the latest ``last_modified`` until then.

    The tables of changed folders in ``database`` get the new schema; a location ``bucket/folder`` lies at
    ``{storage_root}/bucket/folder``. Folders with conflicting schemas are logged and their tables left alone. If a crawl fails, its state isn't saved, and the next one does its work.
    """
    spark = listing.sparkSession
    known, before = _last_state(spark, state)
    values = [c for c in listing.columns if c not in ("bucket", "key")]
    objects = (
        listing.where((F.col("last_modified") <= F.lit(at)) & F.col("key").startswith(prefix))
        .groupBy("bucket", "key")
        .agg(F.max_by(F.struct(*values), F.struct("last_modified", "listed_at", "etag")).alias("now"), F.max(is_data_file()).alias("ever_data"))
        .select("bucket", "key", "now.*", "ever_data")
        .withColumn("location", F.regexp_extract(F.concat_ws("/", "bucket", "key"), "^(.*)/[^/]*$", 1))
    )
    changed = objects.where("ever_data")
    if before is not None:
        changed = changed.where(F.col("last_modified") > F.lit(before))
    changed = materialize(changed.select("location").distinct(), "changed-folders")
    crawled = discover_datasets(objects.join(changed, "location", "left_semi").select(*listing.columns), prefix)
    crawled = materialize(crawled.withColumn("last_crawl", F.lit(at)), "crawled-folders")

    create_database(spark, database)
    for row in crawled.collect():
        if row["conflict"]:
            log.warning("schema conflict in %s; table %s not updated", row["location"], row["table_name"])
        else:
            register_external_table(spark, database, row["table_name"], f"{storage_root.rstrip('/')}/{row['location']}", schema_ddl(row["columns"]))

    catalogue = known.join(changed, "location", "left_anti").unionByName(crawled)
    # A row without a location marks the crawl, so that one without any folder is remembered too.
    mark = spark.createDataFrame([(None,) * 7], _STATE)
    saved = materialize(catalogue, "catalogue")
    saved.unionByName(mark).withColumn("crawled_at", F.lit(at)).write.mode("append").parquet(state)
    return saved
