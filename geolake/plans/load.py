"""Load jobs: turn extracts into stamped catalog tables, replacing rows and schema on reload.

Replacement is atomic from a reader's point of view. On a catalog that supports
``DataFrameWriterV2.createOrReplace`` (Iceberg, Delta) the write goes through it
with the table properties for zstd Parquet and 512 MiB files. On Spark's session
catalog, where that call is unsupported, each load writes a new version folder
under the database location and then repoints the table name with one
``CREATE OR REPLACE VIEW``: until that statement runs, readers see the previous
version, and a write that fails midway leaves the old table untouched.
"""

from __future__ import annotations

import json
import math
import uuid
from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geolake.model import qualified, quote, text_literal
from geolake.operators.stamp import load_time, stamp_ingestion
from geolake.sinks import TARGET_FILE_BYTES, files_bytes, records_per_file, write_parquet


def create_database(spark: SparkSession, database: str, location: str | None = None) -> None:
    """Create the namespace if it is absent, optionally at an explicit location."""
    statement = f"CREATE DATABASE IF NOT EXISTS {'.'.join(quote(p) for p in database.split('.'))}"
    if location:
        statement += f" LOCATION {text_literal(location)}"
    spark.sql(statement)


def _uses_v2_catalog(spark: SparkSession, database: str) -> bool:
    parts = database.split(".")
    return len(parts) > 1 and spark.conf.get(f"spark.sql.catalog.{parts[0]}", None) is not None


def database_location(spark: SparkSession, database: str) -> str:
    return spark.catalog.getDatabase(database).locationUri.rstrip("/")


def replace_table(
    spark: SparkSession,
    df: DataFrame,
    database: str,
    table: str,
    *,
    target_file_bytes: int = TARGET_FILE_BYTES,
    records_per_file: int | None = None,
) -> tuple[str, int]:
    """Create ``database.table`` or replace its rows and schema; return (location, rows).

    ``records_per_file`` (estimated from the input's bytes per row) keeps output
    files near ``target_file_bytes``; the write itself never shuffles.
    """
    if _uses_v2_catalog(spark, database):
        from pyspark.sql import Observation

        observation = Observation(f"rows_loaded_{uuid.uuid4().hex}")
        (
            df.observe(observation, F.count(F.lit(1)).alias("rows"))
            .writeTo(qualified(database, table))
            .tableProperty("write.format.default", "parquet")
            .tableProperty("write.parquet.compression-codec", "zstd")
            .tableProperty("write.target-file-size-bytes", str(target_file_bytes))
            .createOrReplace()
        )
        return f"{database}.{table}", int(observation.get["rows"])
    version = f"v-{datetime.now(timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
    location = f"{database_location(spark, database)}/{table}/{version}"
    rows = write_parquet(df, location, max_records_per_file=records_per_file)
    _show_version(spark, database, table, [location, *_versions(spark, database, table)][:_KEPT_VERSIONS])
    return location, rows


#: Loads that a table remembers, the current one included.
_KEPT_VERSIONS = 10
_VERSIONS = "geolake.versions"


def _versions(spark: SparkSession, database: str, table: str) -> list[str]:
    """Where the table's current load and those before it lie, newest first."""
    name = qualified(database, table)
    if not spark.catalog.tableExists(name):
        return []
    properties = {row["key"]: row["value"] for row in spark.sql(f"SHOW TBLPROPERTIES {name}").collect()}
    return json.loads(properties.get(_VERSIONS, "[]"))


def _show_version(spark: SparkSession, database: str, table: str, versions: list[str]) -> None:
    """Let the table's name stand for the first of ``versions``."""
    spark.sql(f"CREATE OR REPLACE VIEW {qualified(database, table)} TBLPROPERTIES ('{_VERSIONS}' = {text_literal(json.dumps(versions))}) AS SELECT * FROM parquet.`{versions[0]}`")


def restore_previous_load(spark: SparkSession, database: str, tables: Sequence[str]) -> None:
    """Bring each table back to the load before its current one: rows, columns, types and stamp.

    If any of them has no earlier load, or that load's files are gone, nothing changes and the error names
    the table. Restoring again goes back one more load. Tables of a catalog with its own versions are restored with that catalog's means.
    """
    if _uses_v2_catalog(spark, database):
        raise ValueError(f"{database} keeps versions itself; roll its tables back there")
    versions = {table: _versions(spark, database, table) for table in tables}
    for table, known in versions.items():
        if len(known) < 2 or not _is_readable(spark, known[1]):
            raise ValueError(f"table {database}.{table} has no earlier load to go back to")
    for table, known in versions.items():
        _show_version(spark, database, table, known[1:])


def _is_readable(spark: SparkSession, location: str) -> bool:
    try:
        return bool(spark.read.parquet(location).columns)
    except AnalysisException:
        return False


LOAD_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("row_count", T.LongType()),
        T.StructField("ingested_at", T.TimestampType()),
    ]
)


def load_table(
    spark: SparkSession,
    extract: str,
    database: str,
    table: str,
    at: datetime | None = None,
    rows: int | None = None,
    target_file_bytes: int = TARGET_FILE_BYTES,
) -> tuple[str, int, datetime]:
    """Load one extract into ``database.table`` stamped with one ingestion time.

    ``rows`` (the extract's row count, when the caller knows it) saves a counting pass.
    Small input files are read together, without a shuffle, so that the table's files
    come near ``target_file_bytes``.
    """
    source = spark.read.parquet(extract)
    rows_in = source.count() if rows is None else rows
    size = files_bytes(spark, extract)
    per_file = records_per_file(rows_in, size, target_file_bytes)
    source = source.coalesce(max(1, math.ceil(size / target_file_bytes)))
    stamp = load_time(at)
    _, rows = replace_table(spark, stamp_ingestion(source, stamp), database, table, target_file_bytes=target_file_bytes, records_per_file=per_file)
    return table, rows, stamp


def load_tables(
    spark: SparkSession,
    extracts: Sequence[tuple],
    database: str,
    at: datetime | None = None,
    database_location: str | None = None,
) -> DataFrame:
    """Load each (dataset, extract path[, row count]) into ``database.{theme}_{type}``, in order.

    Every table gets its own single ``_ingested_at`` (``at`` if given, else the
    time its load starts). The first failure stops the load; earlier tables stay
    loaded. Returns table_name, row_count and ingested_at per table.
    """
    create_database(spark, database, database_location)
    rows = [load_table(spark, item[1], database, item[0].name, at, *item[2:3]) for item in extracts]
    return spark.createDataFrame(rows, LOAD_SCHEMA)


def list_tables(spark: SparkSession, database: str) -> DataFrame:
    """Tables and persistent views of ``database``; session-temporary views are left out."""
    shown = spark.sql(f"SHOW TABLES IN {'.'.join(quote(p) for p in database.split('.'))}")
    return shown.where(~F.col("isTemporary")).select(F.col("tableName").alias("table_name"))


def register_external_table(spark: SparkSession, database: str, table: str, location: str, schema_ddl: str | None = None) -> None:
    """Register Parquet data at ``location`` as ``database.table``, replacing an older entry."""
    columns = f"({schema_ddl}) " if schema_ddl else ""
    spark.sql(f"DROP TABLE IF EXISTS {qualified(database, table)}")
    spark.sql(f"CREATE TABLE {qualified(database, table)} {columns}USING parquet LOCATION {text_literal(location)}")
