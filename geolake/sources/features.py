"""Readers for feature data: flat feature tables, release folders, extracts and catalog tables."""

from __future__ import annotations

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geolake.model import DEFAULT_RELEASE, Dataset, join_path, qualified
from geolake.sources.schemas import common_schema


def feature_table_path(root: str, dataset: Dataset) -> str:
    """Path of a flat feature table ``{root}/{theme}_{type}.parquet`` holding every release."""
    return f"{root.rstrip('/')}/{dataset.name}.parquet"


def read_feature_table(spark: SparkSession, root: str, dataset: Dataset) -> DataFrame:
    """Read a flat feature table with its stored schema; releases are told apart by ``release``."""
    return spark.read.parquet(feature_table_path(root, dataset))


def with_dataset_columns(df: DataFrame, dataset: Dataset) -> DataFrame:
    """Append the constant ``theme`` and ``type`` columns that name the dataset."""
    return df.withColumn("theme", F.lit(dataset.theme)).withColumn("type", F.lit(dataset.type))


def release_condition(release: str) -> Column:
    return F.col("release") == F.lit(release)


def scan_release(features: DataFrame, dataset: Dataset, release: str = DEFAULT_RELEASE) -> DataFrame:
    """One release of one dataset: rows of that release, ``release`` dropped, theme and type added.

    The release test is a plain equality on a top-level column, so it reaches the
    Parquet scan as a pushed filter and skips row groups of other releases.
    """
    return with_dataset_columns(features.where(release_condition(release)).drop("release"), dataset)


def release_folder(root: str, release: str) -> str:
    """Folder of one release in the object-store layout ``{root}/release/{release}``."""
    return join_path(root, "release", release)


def read_release_folder(spark: SparkSession, root: str, dataset: Dataset, release: str = DEFAULT_RELEASE) -> DataFrame:
    """Read a dataset from the partitioned layout ``release/{release}/theme={t}/type={y}``.

    Only the dataset's leaf folder is listed, so other themes are neither scanned nor
    used for schema inference; ``basePath`` keeps ``theme`` and ``type`` as columns. Columns that only
    some files have are kept, with NULL elsewhere. If numbers differ in width, every row gets the widest
    type; any other difference in type is an error that names the column.
    """
    base = release_folder(root, release)
    leaf = join_path(base, f"theme={dataset.theme}", f"type={dataset.type}")
    reader = spark.read.option("basePath", base)
    try:
        return reader.option("mergeSchema", "true").parquet(leaf)
    except Py4JJavaError as error:  # not one of the errors that PySpark translates
        if "CANNOT_MERGE_SCHEMAS" not in str(error):
            raise
    return reader.schema(common_schema(spark, leaf)).parquet(leaf)


def read_table(spark: SparkSession, database: str, table: str) -> DataFrame:
    """Read a catalog table or view by name; ``database`` may start with a catalog's name."""
    return spark.table(qualified(database, table))
