"""Undoing a load. Rows are made up for the test."""

from __future__ import annotations

import uuid

import pytest

from geolake.model import DEFAULT_DATASETS, PREVIOUS_RELEASE
from geolake.plans.extract import FlatTableSource, extract_frame
from geolake.plans.load import create_database, replace_table, restore_previous_load
from geolake.queries import restore_previous_load as restored_tables


def test_goes_back_one_load_at_a_time(spark, tmp):
    database = f"restore_{uuid.uuid4().hex[:10]}"
    create_database(spark, database, f"{tmp}/it's")
    load = lambda table, sql: replace_table(spark, spark.sql(sql), database, table)
    rows = lambda table: [r.asDict() for r in spark.table(f"{database}.{table}").collect()]
    load("a", "SELECT 1 AS x")
    load("a", "SELECT 'two' AS x, 2 AS y")
    load("b", "SELECT 1 AS z")
    with pytest.raises(ValueError, match=r"\.b has no earlier load"):
        restore_previous_load(spark, database, ["a", "b"])
    assert rows("a") == [{"x": "two", "y": 2}]
    load("a", "SELECT 3 AS x")
    restore_previous_load(spark, database, ["a"])
    assert rows("a") == [{"x": "two", "y": 2}]
    restore_previous_load(spark, database, ["a"])
    assert rows("a") == [{"x": 1}]
    load("a", "SELECT 3 AS x")
    assert rows("a") == [{"x": 3}]
    with pytest.raises(ValueError, match="missing"):
        restore_previous_load(spark, database, ["missing"])


def test_only_the_first_release_is_left(spark, sf001):
    found = restored_tables(spark, sf001).collect()
    for dataset in DEFAULT_DATASETS:
        mine = [r for r in found if r.table_name == dataset.name]
        expected = extract_frame(spark, FlatTableSource(sf001), dataset, PREVIOUS_RELEASE).select("id", "version").collect()
        assert sorted((r.id, r.version) for r in mine) == sorted(map(tuple, expected))
        assert len({r.ingested_at for r in mine}) == 1
