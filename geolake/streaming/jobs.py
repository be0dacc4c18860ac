"""Streaming jobs: extract and count features continuously as release files arrive.

Both jobs are Structured Streaming queries over a file source. Progress (which
files were read) lives in the checkpoint folder, so a stopped job restarts where
it left off: the Parquet file sink commits each batch in its own log, giving
exactly-once output, and the running counts keep their totals in the state store.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geolake.model import BUILDINGS, DEFAULT_REGION, DEFAULT_RELEASE, Dataset, Region, resolve_datasets
from geolake.operators.bbox import filter_region
from geolake.sources.features import scan_release


def single_file_pattern(path: str) -> str:
    """A glob matching exactly one file, for streaming a table stored as one Parquet file."""
    folder, _, name = path.rstrip("/").rpartition("/")
    return f"{folder}/{{{name}}}"


def feature_stream(
    spark: SparkSession, path: str, schema: T.StructType, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A streaming DataFrame over the Parquet files arriving under ``path`` (a folder or a glob)."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def run_extract_stream(
    spark: SparkSession,
    source_path: str,
    schema: T.StructType,
    out: str,
    checkpoint: str,
    dataset: Dataset = BUILDINGS,
    release: str = DEFAULT_RELEASE,
    region: Region = DEFAULT_REGION,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Start the extract stream: release and region filter, appended to zstd Parquet at ``out``.

    With ``available_now`` it processes every file present and stops; otherwise it
    keeps running and the returned query handle controls it.
    """
    stream = feature_stream(spark, source_path, schema, max_files_per_trigger)
    extracted = filter_region(scan_release(stream, dataset, release), region)
    writer = (
        extracted.writeStream.format("parquet")
        .option("compression", "zstd")
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start(out)


def stream_extract(
    spark: SparkSession,
    source_path: str,
    schema: T.StructType,
    out: str,
    checkpoint: str,
    dataset: Dataset = BUILDINGS,
    release: str = DEFAULT_RELEASE,
    region: Region = DEFAULT_REGION,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Run the extract stream over the files present now and return everything extracted so far."""
    query = run_extract_stream(spark, source_path, schema, out, checkpoint, dataset, release, region, max_files_per_trigger)
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"extract stream failed: {query.exception()}")
    return spark.read.parquet(out)


COUNT_SCHEMA = T.StructType([T.StructField("theme", T.StringType()), T.StructField("row_count", T.LongType())])


def run_count_stream(
    spark: SparkSession,
    sources: Sequence[tuple[Dataset, str, T.StructType]],
    out: str,
    checkpoint: str,
    release: str = DEFAULT_RELEASE,
    region: Region = DEFAULT_REGION,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Start the running count per theme over several feature streams.

    Counts are kept in the state store (complete mode); every batch replaces the
    Parquet table at ``out`` with the current totals, which is idempotent if a
    batch is retried.
    """
    frames = []
    for dataset, path, schema in sources:
        stream = feature_stream(spark, path, schema, max_files_per_trigger)
        inside = filter_region(stream.where(F.col("release") == release).select("bbox"), region)
        frames.append(inside.select(F.lit(dataset.theme).alias("theme")))
    union = frames[0]
    for frame in frames[1:]:
        union = union.unionByName(frame)
    counts = union.groupBy("theme").agg(F.count(F.lit(1)).alias("row_count"))

    def write_totals(batch: DataFrame, _batch_id: int) -> None:
        batch.write.mode("overwrite").option("compression", "zstd").parquet(out)

    writer = counts.writeStream.outputMode("complete").option("checkpointLocation", checkpoint).foreachBatch(write_totals)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def stream_count_by_theme(
    spark: SparkSession,
    sources: Sequence[tuple[Dataset, str, T.StructType]],
    out: str,
    checkpoint: str,
    release: str = DEFAULT_RELEASE,
    region: Region = DEFAULT_REGION,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Run the count stream over the files present now; one row per dataset, 0 for an empty stream."""
    query = run_count_stream(spark, sources, out, checkpoint, release, region, max_files_per_trigger)
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"count stream failed: {query.exception()}")
    from geolake.sinks import path_exists

    themes = spark.createDataFrame([(d.theme,) for d, _, _ in sources], "theme string")
    if path_exists(out) is False:
        totals = spark.createDataFrame([], COUNT_SCHEMA)
    else:
        totals = spark.read.parquet(out)
    return themes.join(totals, "theme", "left").select("theme", F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count"))


def default_sources(spark: SparkSession, root: str, datasets: Sequence = ()) -> list[tuple[Dataset, str, T.StructType]]:
    """(dataset, path, schema) for the flat feature tables under ``root``."""
    out = []
    for dataset in resolve_datasets(datasets):
        path = f"{root.rstrip('/')}/{dataset.name}.parquet"
        out.append((dataset, single_file_pattern(path), spark.read.parquet(path).schema))
    return out


def run_region_count_stream(
    spark: SparkSession,
    sources: Sequence[tuple[Dataset, str, T.StructType]],
    regions: DataFrame,
    out: str,
    checkpoint: str,
    release: str = DEFAULT_RELEASE,
    available_now: bool = True,
):
    """Start running feature counts per (region, theme) over several feature streams.

    Each micro-batch is joined with the static region index (the same grid join
    as the batch job) and the counts are kept in the state store; every batch
    replaces the Parquet table at ``out`` with the current totals.
    """
    from geolake.operators.regions import features_in_regions

    frames = []
    for dataset, path, schema in sources:
        stream = feature_stream(spark, path, schema)
        frames.append(stream.where(F.col("release") == release).select(F.lit(dataset.theme).alias("theme"), "bbox"))
    union = frames[0]
    for frame in frames[1:]:
        union = union.unionByName(frame)
    pairs = features_in_regions(union, regions, region_columns=("region_id",))
    counts = pairs.groupBy("region_id", "theme").agg(F.count(F.lit(1)).alias("cnt"))

    def write_totals(batch: DataFrame, _batch_id: int) -> None:
        batch.write.mode("overwrite").option("compression", "zstd").parquet(out)

    writer = counts.writeStream.outputMode("complete").option("checkpointLocation", checkpoint).foreachBatch(write_totals)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def stream_region_counts(
    spark: SparkSession,
    sources: Sequence[tuple[Dataset, str, T.StructType]],
    regions: DataFrame,
    out: str,
    checkpoint: str,
    release: str = DEFAULT_RELEASE,
) -> DataFrame:
    """Run the per-region count stream over the files present now; zero counts included."""
    from geolake.operators.regions import region_is_valid

    query = run_region_count_stream(spark, sources, regions, out, checkpoint, release)
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"region count stream failed: {query.exception()}")
    themes = [d.theme for d, _, _ in sources]
    grid = regions.where(region_is_valid()).select("region_id").distinct().select(
        "region_id", F.explode(F.array(*[F.lit(t) for t in themes])).alias("theme")
    )
    from geolake.sinks import path_exists

    if path_exists(out) is False:
        return grid.select("region_id", "theme", F.lit(0).cast("bigint").alias("cnt"))
    totals = spark.read.parquet(out)
    return grid.join(totals, ["region_id", "theme"], "left").select(
        "region_id", "theme", F.coalesce("cnt", F.lit(0)).cast("bigint").alias("cnt")
    )
