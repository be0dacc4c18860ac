"""Writers: zstd Parquet outputs with row counts taken while writing, and folder listings."""

from __future__ import annotations

import math
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

# Target size of table data files: 512 MiB.
TARGET_FILE_BYTES = 512 * 1024 * 1024


def write_parquet(
    df: DataFrame,
    path: str,
    *,
    mode: str = "overwrite",
    compression: str = "zstd",
    max_records_per_file: int | None = None,
    partition_by: list[str] | None = None,
) -> int:
    """Write ``df`` as Parquet and return the number of rows written.

    The count comes from an observed metric computed by the write itself, so the
    data is read once. The file committer only publishes task output when the job
    commits; a write killed midway leaves hidden ``_temporary`` files that readers
    ignore and that the next overwrite replaces. An empty DataFrame still produces
    a readable file carrying the full schema.
    """
    observation = Observation(f"rows_written_{uuid.uuid4().hex}")
    observed = df.observe(observation, F.count(F.lit(1)).alias("rows"))
    writer = observed.write.mode(mode).option("compression", compression)
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", int(max_records_per_file))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return int(observation.get["rows"])


def write_clustered(df: DataFrame, path: str, files: int = 64, x: str = "bbox.xmin", y: str = "bbox.ymin", compression: str = "zstd") -> int:
    """Write ``df`` as Parquet so that neighbours share files; return the number of rows written.

    The rows are cut into strips of equal row counts by ``x``, and each strip into pieces of equal row counts by ``y``, at most ``files`` in
    all. Each piece becomes one file, of up to about ``rows / files`` rows, however unevenly the rows lie. A reader that
    filters on a small box then skips most files by their statistics. Rows at one and the same
    spot are spread by a hash of their values. Positions must not be NULL. The data is read three times, twice of it only its positions.
    """
    strips = max(1, math.isqrt(files))
    pieces = max(1, files // strips)
    # Less than the gap between two 32-bit coordinates, but enough to tell equal ones apart.
    spread = F.xxhash64(*(c for c, t in df.dtypes if "map<" not in t)) / 2.0**63 * 1e-9
    cut = lambda column, parts: F.percentile_approx(column, F.array(*(F.lit(i / parts) for i in range(1, parts))), F.lit(200 * parts)) if parts > 1 else F.array().cast("array<double>")
    passed = lambda cuts, column: F.size(F.filter(cuts, lambda c: c < column))

    placed = df.withColumns({"__x": F.col(x).cast("double") + spread, "__y": F.col(y).cast("double") + spread})
    x_cuts = placed.agg(cut(F.col("__x"), strips)).first()[0] or []
    placed = placed.withColumn("__strip", passed(F.lit(x_cuts).cast("array<double>"), F.col("__x")))
    found = {row[0]: row[1] for row in placed.groupBy("__strip").agg(cut(F.col("__y"), pieces)).collect()}
    y_cuts = F.array(*(F.lit(found.get(i, [])).cast("array<double>") for i in range(strips)))
    number = F.col("__strip") * pieces + passed(F.get(y_cuts, F.col("__strip")), F.col("__y"))
    dealt = placed.withColumn("__file", number.cast("int")).repartitionById(strips * pieces, "__file")
    return write_parquet(dealt.select(*df.columns), path, compression=compression)


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """Every visible file under ``root`` (recursively): path, length, modificationTime.

    The listing runs through Spark's file index, so it works for any Hadoop URI
    and never reads file contents. Hidden names (``_SUCCESS``, ``.crc``) are skipped.
    """
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(root)
        .select("path", "length", "modificationTime")
    )


def files_bytes(spark: SparkSession, root: str) -> int:
    """Total size in bytes of the visible files under ``root``."""
    total = list_files(spark, root).agg(F.sum("length")).first()[0]
    return int(total or 0)


def records_per_file(rows: int, total_bytes: int, target_bytes: int = TARGET_FILE_BYTES) -> int | None:
    """Rows per output file that keep files near ``target_bytes``, from the input's bytes per row."""
    if rows <= 0 or total_bytes <= 0:
        return None
    return max(1, int(target_bytes * rows / total_bytes))


def path_exists(path: str) -> bool | None:
    """Whether ``path`` exists, asked through Arrow's filesystems; None when Arrow cannot tell.

    Used before reading outputs that may not exist yet, so that a missing folder
    is not reported by Spark as an analysis error.
    """
    import pyarrow.fs as pafs

    uri = "s3://" + path.split("://", 1)[1] if path.startswith(("s3a://", "s3n://")) else path
    if uri.startswith("file:") and not uri.startswith("file://"):
        uri = "file://" + uri[len("file:"):]
    try:
        fs, inner = pafs.FileSystem.from_uri(uri if "://" in uri else "file://" + uri)
        return fs.get_file_info(inner).type != pafs.FileType.NotFound
    except (OSError, ValueError, TypeError):
        return None
