"""The command-line entry runs the pipeline end to end on a folder built here."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from geolake.__main__ import main
from geolake.model import DEFAULT_DATASETS
from geolake.sources.features import read_feature_table


def test_extract_load_count_and_crawl(spark, sf001, tmp, capsys):
    root = f"{tmp}/bucket"
    for dataset in DEFAULT_DATASETS:
        df = read_feature_table(spark, sf001, dataset).where(F.col("release") == "2025-01-22.0").drop("release")
        df.write.parquet(f"{root}/release/2025-01-22.0/theme={dataset.theme}/type={dataset.type}")
    assert main(["extract", "--source", root, "--out", f"{tmp}/out"]) == 0
    assert sorted(os.listdir(f"{tmp}/out")) == sorted(f"{d.name}.parquet" for d in DEFAULT_DATASETS)
    assert main(["extract", "--source", root, "--out", f"{tmp}/resumed", "--resume", "--sort-within-files"]) == 0
    assert main(["extract", "--source", root, "--out", f"{tmp}/resumed", "--resume", "--sort-within-files"]) == 0
    assert main(["load", "--extracts", f"{tmp}/out", "--database", "cli_db", "--database-location", f"{tmp}/wh"]) == 0
    assert main(["count", "--database", "cli_db"]) == 0
    printed = capsys.readouterr().out
    assert "buildings" in printed and "row_count" in printed
    assert main(["crawl", "--root", root, "--database", "cli_crawl"]) == 0
    from geolake.plans.load import list_tables

    names = {r.table_name for r in list_tables(spark, "cli_crawl").collect()}
    assert names == {f"raw_{d.name}" for d in DEFAULT_DATASETS}
    assert spark.table("cli_crawl.raw_places_place").count() == read_feature_table(spark, sf001, DEFAULT_DATASETS[0]).where(
        F.col("release") == "2025-01-22.0"
    ).count()
