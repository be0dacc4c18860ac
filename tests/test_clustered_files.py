"""Extract files of neighbouring features: sizes, and how many of them a small box meets."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest

from geolake.model import BUILDINGS
from geolake.plans import extract
from geolake.queries import cluster_extract_files
from geolake.sinks import write_clustered


def _extents(rows):
    files = defaultdict(list)
    for r in rows:
        files[r.file].append((r.xmin, r.ymin))
    return [(min(x for x, _ in at), max(x for x, _ in at), min(y for _, y in at), max(y for _, y in at), len(at)) for at in files.values()]


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_small_boxes_meet_few_files(spark, data_root, folder):
    rows = cluster_extract_files(spark, str(data_root / folder)).collect()
    files, n = _extents(rows), len(rows)
    assert len(files) <= 64 and max(f[4] for f in files) <= math.ceil(2 * n / 64)
    excess = 0.0
    for r in rows[:: max(1, n // 500)]:
        met = sum(x0 <= r.xmin + 0.5 and x1 >= r.xmin - 0.5 and y0 <= r.ymin + 0.5 and y1 >= r.ymin - 0.5 for x0, x1, y0, y1, _ in files)
        held = sum(abs(s.xmin - r.xmin) <= 0.5 and abs(s.ymin - r.ymin) <= 0.5 for s in rows)
        excess += met - held * 64 / n
    assert excess / len(rows[:: max(1, n // 500)]) <= 8


def test_rows_are_the_extract(spark, sf001, tmp):
    source = extract.FlatTableSource(sf001)
    result = extract.extract_dataset(spark, source, BUILDINGS, tmp, clustered_files=64)
    plain, written = extract.extract_frame(spark, source, BUILDINGS), spark.read.parquet(result.path)
    assert written.columns == plain.columns and result.row_count == plain.count()
    assert written.exceptAll(plain).count() == plain.exceptAll(written).count() == 0


def test_equal_positions_are_spread(spark, tmp):
    rows = spark.range(6000).selectExpr("id", "named_struct('xmin', float(if(id % 2 = 0, 5, id % 97)), 'ymin', float(5)) AS bbox")
    assert write_clustered(rows, f"{tmp}/a", 16) == 6000
    sizes = [r["count"] for r in spark.read.parquet(f"{tmp}/a").groupBy("_metadata.file_name").count().collect()]
    assert len(sizes) <= 16 and max(sizes) <= 750
    assert write_clustered(rows.limit(0), f"{tmp}/b", 16) == 0 and spark.read.parquet(f"{tmp}/b").count() == 0
    assert write_clustered(rows, f"{tmp}/c", 1) == 6000
