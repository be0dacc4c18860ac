"""The shared working folder: taken from the session, fresh paths per run, lossless materialising."""

from __future__ import annotations

from geolake.session import checkpoint_root, materialize, scratch_path


def test_checkpoint_root_comes_from_the_session(spark):
    current = spark.sparkContext.getCheckpointDir()
    assert checkpoint_root(spark) == current.rstrip("/")
    a, b = scratch_path(spark, "job"), scratch_path(spark, "job")
    assert a != b and a.startswith(checkpoint_root(spark) + "/job-")


def test_materialize_round_trips_rows(spark):
    df = spark.range(1000).selectExpr("id", "cast(id % 7 as string) AS k", "array(id, id + 1) AS xs")
    back = materialize(df, "roundtrip")
    assert back.schema.simpleString() == df.schema.simpleString()
    assert back.exceptAll(df).count() == 0 and df.exceptAll(back).count() == 0


def test_path_exists(tmp):
    from geolake.sinks import path_exists

    assert path_exists(tmp) is True
    assert path_exists(f"{tmp}/missing") is False
    assert path_exists(f"file:{tmp}") is True
