"""Physical plans: pruning reaches the scan, top-k stays below the geometry UDF."""

from __future__ import annotations

import contextlib
import io

from geolake.model import BUILDINGS, PLACES
from geolake.plans import reports
from geolake.plans.extract import FlatTableSource
from geolake.sources.features import read_feature_table


def formatted(df) -> str:
    df.sparkSession.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        buf = io.StringIO()
        with contextlib.redirect_stdout(buf):
            df.explain("formatted")
        return buf.getvalue()
    finally:
        df.sparkSession.conf.unset("spark.sql.maxMetadataStringLength")


def test_row_count_reads_only_box_and_release(spark, sf001):
    plan = formatted(reports.region_row_count(spark, FlatTableSource(sf001), [BUILDINGS]))
    schemas = [line for line in plan.splitlines() if line.startswith("ReadSchema")]
    assert schemas and all(
        s.split(":", 1)[1].strip() == "struct<release:string,bbox:struct<xmin:float,xmax:float,ymin:float,ymax:float>>"
        for s in schemas
    ), schemas


def test_preview_reads_only_needed_nested_fields(spark, sf001):
    plan = formatted(reports.place_fields(read_feature_table(spark, sf001, PLACES)))
    schema = [line for line in plan.splitlines() if line.startswith("ReadSchema")][0]
    assert "names:struct<primary:string>" in schema and "websites" not in schema and "addresses" not in schema


def test_ordered_preview_keeps_top_k_below_the_udf(spark, sf001):
    plan = formatted(reports.preview_buildings(read_feature_table(spark, sf001, BUILDINGS), ordered=True))
    tree = plan.split("\n\n(")[0]
    assert "TakeOrderedAndProject" in tree
    assert tree.index("ArrowEvalPython") < tree.index("TakeOrderedAndProject")
    assert "Sort " not in tree.split("TakeOrderedAndProject")[1]


def test_a_written_preview_reads_few_splits(spark, sf001, tmp):
    from pathlib import Path

    from pyspark import TaskContext
    from pyspark.sql import functions as F

    read_feature_table(spark, sf001, BUILDINGS).repartition(64).write.parquet(f"{tmp}/many")
    splits = Path(tmp) / "splits"
    splits.mkdir()

    def counted(batches):
        (splits / str(TaskContext.get().partitionId())).touch()
        yield from batches

    with_conf = {"spark.sql.files.maxPartitionBytes": "1m", "spark.sql.files.openCostInBytes": "1m"}
    before = {name: spark.conf.get(name) for name in with_conf}
    try:
        for name, value in with_conf.items():
            spark.conf.set(name, value)
        table = spark.read.parquet(f"{tmp}/many")
        preview = reports.preview_buildings(table.mapInArrow(counted, table.schema))
        preview.write.parquet(f"{tmp}/preview")
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    shown = spark.read.parquet(f"{tmp}/preview")
    assert shown.count() == 100 and 0 < len(list(splits.iterdir())) <= 8
    # Each row shown is a row of the table.
    assert shown.select("id", "height", "num_floors", "class").exceptAll(table.select("id", "height", "num_floors", "class")).count() == 0
    assert shown.where(F.col("wkt_geom").isNotNull()).count() > 0
