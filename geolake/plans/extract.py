"""Extract jobs: cut a release down to a region and write one zstd Parquet extract per dataset.

Each extract is a single narrow stage, scan -> filter -> write, with the release
and box predicates pushed into the Parquet reader; there is no shuffle and no
Python in the data path. Datasets run in list order and the first failure stops
the run, leaving earlier outputs in place. A rerun overwrites every output, so a
run that was stopped partway and started again ends with each extract holding
exactly one copy of its rows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

from geolake.functions.outline import reaches_into
from geolake.model import DEFAULT_REGION, DEFAULT_RELEASE, Dataset, Region, extract_path, publish_uri, resolve_datasets
from geolake.operators.bbox import filter_region
from geolake.sinks import list_files, path_exists, write_clustered, write_parquet
from geolake.sources.features import read_feature_table, read_release_folder, scan_release


class FeatureSource:
    """Where the features of a release come from."""

    def scan(self, spark: SparkSession, dataset: Dataset, release: str) -> DataFrame:
        raise NotImplementedError


class FlatTableSource(FeatureSource):
    """Flat tables ``{root}/{theme}_{type}.parquet`` that carry a ``release`` column."""

    def __init__(self, root: str):
        self.root = root

    def scan(self, spark: SparkSession, dataset: Dataset, release: str) -> DataFrame:
        try:
            features = read_feature_table(spark, self.root, dataset)
        except AnalysisException as exc:
            raise ValueError(f"unknown dataset {dataset.theme}/{dataset.type}: no table under {self.root}") from exc
        return scan_release(features, dataset, release)


class ReleaseFolderSource(FeatureSource):
    """The partitioned object-store layout ``release/{release}/theme={t}/type={y}/``."""

    def __init__(self, root: str):
        self.root = root

    def scan(self, spark: SparkSession, dataset: Dataset, release: str) -> DataFrame:
        try:
            return read_release_folder(spark, self.root, dataset, release)
        except AnalysisException as exc:
            raise ValueError(f"unknown dataset {dataset.theme}/{dataset.type} in release {release}") from exc


def extract_frame(
    spark: SparkSession, source: FeatureSource, dataset: Dataset, release: str = DEFAULT_RELEASE, region: Region = DEFAULT_REGION
) -> DataFrame:
    """The rows an extract holds: one release of a dataset whose box overlaps the region."""
    return filter_region(source.scan(spark, dataset, release), region)


@dataclass(frozen=True)
class ExtractResult:
    position: int
    dataset: Dataset
    path: str
    row_count: int


MANIFEST_SCHEMA = T.StructType(
    [
        T.StructField("position", T.IntegerType()),
        T.StructField("theme", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField("path", T.StringType()),
        T.StructField("row_count", T.LongType()),
    ]
)


def extract_dataset(
    spark: SparkSession,
    source: FeatureSource,
    dataset: Dataset,
    out_dir: str,
    release: str = DEFAULT_RELEASE,
    region: Region = DEFAULT_REGION,
    position: int = 0,
    sort_within_files: bool = False,
    clustered_files: int | None = None,
) -> ExtractResult:
    """Extract one dataset to ``{out_dir}/{theme}_{type}.parquet``, replacing earlier output.

    With ``sort_within_files`` each output file is sorted by ``bbox.xmin`` (no
    shuffle), so the row-group statistics let later box filters skip most of a
    file; without it rows keep their input order. With ``clustered_files`` the rows are
    shuffled into at most that many files, each with neighbouring features, so that filters skip whole files.
    """
    path = extract_path(out_dir, dataset)
    frame = extract_frame(spark, source, dataset, release, region)
    if clustered_files:
        return ExtractResult(position, dataset, path, write_clustered(frame, path, clustered_files))
    if sort_within_files:
        frame = frame.sortWithinPartitions(F.col("bbox.xmin"))
    rows = write_parquet(frame, path)
    return ExtractResult(position, dataset, path, rows)


PROGRESS_SCHEMA = "dataset string, run_key string, state string, row_count bigint"


def _progress_path(out_dir: str, dataset: Dataset) -> str:
    return f"{out_dir.rstrip('/')}/_progress/{dataset.name}"


def _run_key(source: FeatureSource, dataset: Dataset, release: str, region: Region, sort_within_files: bool) -> str:
    where = f"{type(source).__name__}:{getattr(source, 'root', '')}"
    return f"{where}|{dataset.theme}/{dataset.type}|{release}|{region.as_tuple()}|{sort_within_files}"


def _write_progress(spark: SparkSession, out_dir: str, dataset: Dataset, key: str, state: str, rows: int | None) -> None:
    record = spark.createDataFrame([(dataset.name, key, state, rows)], PROGRESS_SCHEMA)
    record.coalesce(1).write.mode("overwrite").json(_progress_path(out_dir, dataset))


def _progress_record(spark: SparkSession, out_dir: str, dataset: Dataset):
    """The dataset's progress record, or None when it has none."""
    if path_exists(_progress_path(out_dir, dataset)) is False:
        return None
    try:
        rows = spark.read.schema(PROGRESS_SCHEMA).json(_progress_path(out_dir, dataset)).collect()
    except AnalysisException:
        return None
    return rows[0] if len(rows) == 1 else None


def _is_written(spark: SparkSession, path: str) -> bool:
    """Whether there is an output at ``path``; if Arrow can't tell, Spark lists the folder."""
    known = path_exists(path)
    if known is None:
        try:
            return not list_files(spark, path).isEmpty()
        except AnalysisException:
            return False
    return known


def extract_datasets(
    spark: SparkSession,
    source: FeatureSource,
    out_dir: str,
    datasets: Sequence = (),
    release: str = DEFAULT_RELEASE,
    region: Region = DEFAULT_REGION,
    on_dataset_done: Callable[[ExtractResult], None] | None = None,
    sort_within_files: bool = False,
    resume: bool = False,
) -> list[ExtractResult]:
    """Extract each dataset in order; names are validated before any work starts.

    ``on_dataset_done`` is called after each dataset's output is committed, e.g. to
    report progress. An error stops the run; earlier outputs remain.

    With ``resume``, each dataset records its progress under
    ``{out_dir}/_progress/`` ("started" before its output is replaced, "done" with
    the row count once the output is committed), and a dataset whose record says
    done for the same source, release, region and options, and whose output is still there, is not extracted again: a
    restarted run redoes only the unfinished datasets. A run without ``resume``
    leaves only the extracts, but still marks an existing record "started" before
    replacing that output, so a later resume never trusts a replaced output.
    """
    resolved = resolve_datasets(datasets)
    results = []
    for position, dataset in enumerate(resolved):
        key = _run_key(source, dataset, release, region, sort_within_files)
        record = _progress_record(spark, out_dir, dataset)
        written = _is_written(spark, extract_path(out_dir, dataset))
        if resume and written and record is not None and record["state"] == "done" and record["run_key"] == key:
            result = ExtractResult(position, dataset, extract_path(out_dir, dataset), int(record["row_count"]))
        else:
            tracked = resume or record is not None
            if tracked:
                _write_progress(spark, out_dir, dataset, key, "started", None)
            result = extract_dataset(spark, source, dataset, out_dir, release, region, position, sort_within_files)
            if tracked:
                _write_progress(spark, out_dir, dataset, key, "done", result.row_count)
        results.append(result)
        if on_dataset_done is not None:
            on_dataset_done(result)
    return results


def manifest_frame(spark: SparkSession, results: Sequence[ExtractResult]) -> DataFrame:
    """One row per extract: position, theme, type, path, row_count."""
    rows = [(r.position, r.dataset.theme, r.dataset.type, r.path, r.row_count) for r in results]
    return spark.createDataFrame(rows, MANIFEST_SCHEMA)


def extract_all(
    spark: SparkSession,
    source: FeatureSource,
    out_dir: str,
    datasets: Sequence = (),
    release: str = DEFAULT_RELEASE,
    region: Region = DEFAULT_REGION,
    on_dataset_done: Callable[[ExtractResult], None] | None = None,
    sort_within_files: bool = False,
    resume: bool = False,
) -> DataFrame:
    """Extract a list of datasets and return the manifest of output paths and row counts."""
    results = extract_datasets(
        spark, source, out_dir, datasets, release, region, on_dataset_done, sort_within_files, resume
    )
    return manifest_frame(spark, results)


def extract_by_outline(
    spark: SparkSession,
    source: FeatureSource,
    out_dir: str,
    outline: str,
    datasets: Sequence = (),
    release: str = DEFAULT_RELEASE,
    region: Region = DEFAULT_REGION,
) -> list[ExtractResult]:
    """Extract the features that lie in an outline and not just in the region around it.

    ``outline`` is a POLYGON or MULTIPOLYGON in well-known text within ``region``. The region's box test comes first and
    reaches the reader, so only features near the outline are decoded. Features that cross the
    edge are kept whole; those that only touch it, and those without a readable geometry, are left out.
    """
    results = []
    for position, dataset in enumerate(resolve_datasets(datasets)):
        frame = extract_frame(spark, source, dataset, release, region).where(reaches_into(F.col("geometry"), outline))
        path = extract_path(out_dir, dataset)
        results.append(ExtractResult(position, dataset, path, write_parquet(frame, path)))
    return results


def copy_parquet(spark: SparkSession, src: str, dst: str) -> int:
    """Copy a Parquet dataset unchanged (rows and schema) with a distributed read and write."""
    return write_parquet(spark.read.parquet(src), dst)


PUBLISH_SCHEMA = T.StructType(
    [
        T.StructField("position", T.IntegerType()),
        T.StructField("name", T.StringType()),
        T.StructField("uri", T.StringType()),
        T.StructField("row_count", T.LongType()),
    ]
)


def staged_extract_names(spark: SparkSession, staging_dir: str) -> list[str]:
    """Names of the entries directly in ``staging_dir`` that end in ``.parquet``, code-point sorted.

    An entry is a Parquet file or a folder of part files; the listing is Spark's
    own file index, so it works on any Hadoop URI.
    """
    root = staging_dir.rstrip("/")
    files = list_files(spark, root)
    # Listed paths are fully qualified; compare their path part with the folder's.
    folder = uri_path(root)
    path_only = F.regexp_replace(F.col("path"), r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?", "")
    rel = F.when(path_only.startswith(folder + "/"), F.substring(path_only, len(folder) + 2, 1 << 30))
    name = F.substring_index(rel, "/", 1)
    names = files.select(name.alias("name")).where(F.col("name").endswith(".parquet")).distinct()
    return sorted(row["name"] for row in names.collect())


def uri_path(uri: str) -> str:
    """The path part of a URI or plain path, without scheme, authority or trailing slash."""
    from urllib.parse import urlparse

    parsed = urlparse(uri)
    path = parsed.path if parsed.scheme and len(parsed.scheme) > 1 else uri
    return "/" + path.strip("/") if path.startswith("/") else path.rstrip("/")


def publish_extracts(spark: SparkSession, staging_dir: str, dest_root: str, prefix: str) -> DataFrame:
    """Copy every top-level ``*.parquet`` extract in ``staging_dir`` to ``dest_root/prefix``.

    Extracts are copied in code-point order of name; the result lists position,
    name, uri and the rows copied. Stale extracts of earlier runs are included.
    """
    names = []
    if path_exists(staging_dir) is not False:
        try:
            names = staged_extract_names(spark, staging_dir)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
    rows = []
    for position, name in enumerate(names):
        uri = publish_uri(dest_root, prefix, name)
        count = copy_parquet(spark, f"{staging_dir.rstrip('/')}/{name}", uri)
        rows.append((position, name, uri, count))
    return spark.createDataFrame(rows, PUBLISH_SCHEMA)


EXTRACT_PUBLISH_SCHEMA = T.StructType(
    [
        T.StructField("position", T.IntegerType()),
        T.StructField("theme", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField("local_path", T.StringType()),
        T.StructField("uri", T.StringType()),
        T.StructField("row_count", T.LongType()),
    ]
)


def extract_and_publish(
    spark: SparkSession,
    source: FeatureSource,
    staging_dir: str,
    dest_root: str,
    prefix: str,
    datasets: Sequence = (),
    release: str = DEFAULT_RELEASE,
    region: Region = DEFAULT_REGION,
) -> DataFrame:
    """Extract the datasets to ``staging_dir``, then publish only this run's outputs.

    Nothing is published unless every extract succeeds; files already lying in the
    staging folder that this run did not write are left unpublished.
    """
    results = extract_datasets(spark, source, staging_dir, datasets, release, region)
    rows = []
    for result in results:
        uri = publish_uri(dest_root, prefix, f"{result.dataset.name}.parquet")
        copy_parquet(spark, result.path, uri)
        rows.append((result.position, result.dataset.theme, result.dataset.type, result.path, uri, result.row_count))
    return spark.createDataFrame(rows, EXTRACT_PUBLISH_SCHEMA)
