"""Learned fills and predictions meet their held-out quality bars; hotspots are sensible."""

from __future__ import annotations

from pyspark.sql import functions as F

from geolake.model import BUILDINGS, DEFAULT_RELEASE, PLACES
from geolake.plans import learning
from geolake.sources.features import read_feature_table


def test_height_model_beats_the_median_by_a_fifth(spark, sf001):
    df = read_feature_table(spark, sf001, BUILDINGS)
    row = learning.evaluate_height_model(df).first()
    assert row.held_out > 100
    assert row.mae_model <= 0.8 * row.mae_median, row


def test_imputed_heights_cover_every_unknown_id(spark, odd):
    df = read_feature_table(spark, odd, BUILDINGS)
    out = learning.impute_building_height(df)
    latest = learning.latest_buildings(df)
    unknown = latest.where(~F.coalesce(learning.known_height(), F.lit(False))).select("id").distinct().count()
    assert out.count() == unknown == out.select("id").distinct().count()
    assert out.where(~(F.col("predicted_height") > 0)).count() == 0


def test_category_model_beats_twice_the_majority_share(spark, sf001):
    df = read_feature_table(spark, sf001, PLACES)
    row = learning.evaluate_category_model(df).first()
    assert row.accuracy >= 2 * row.top_share, row


def test_category_predictions_use_training_labels(spark, odd):
    df = read_feature_table(spark, odd, PLACES)
    out = learning.place_category_classifier(df)
    labels = {r[0] for r in learning.latest_places(df).where(F.col("label").isNotNull()).select("label").distinct().collect()}
    got = out.collect()
    assert got and all(r.predicted_category in labels for r in got)
    assert len({r.id for r in got}) == len(got)


def test_rare_floor_counts_keep_their_own_height(spark):
    # Invented buildings: three metres a floor, but the only two of 50 floors are 100 m higher.
    rows = [(i, 3.0 * (1 + i % 4), 1 + i % 4) for i in range(80)] + [(90, 250.0, 50), (91, 250.0, 50)] + [(92 + i, 7.0, None) for i in range(9)]
    known = spark.createDataFrame(rows, "id int, height double, num_floors int").withColumn("floors_known", F.col("num_floors").isNotNull())
    asked = spark.createDataFrame([(1, 50), (2, 2), (3, 7), (4, None)], "id int, num_floors int").withColumn("floors_known", F.col("num_floors").isNotNull())
    got = {r.id: r.predicted_height for r in learning.predict_height(learning.fit_height_model(known), asked).collect()}
    assert 150 < got[1] < 250 and abs(got[2] - 6) < 1e-9 and abs(got[3] - 21) < 1e-9 and 6 <= got[4] <= 9


def test_only_places_without_any_label_are_predicted(spark, sf001):
    df = read_feature_table(spark, sf001, PLACES).where(F.col("release") == "2025-01-22.0")
    seen = df.groupBy("id").agg(F.count("categories.primary").alias("labels"), F.count("names.primary").alias("names"))
    want = {r.id for r in seen.where("labels = 0 and names > 0").collect()}
    assert {r.id for r in learning.place_category_classifier(df).collect()} == want


def test_hotspots_find_the_dense_city(spark, data_root):
    df = read_feature_table(spark, str(data_root / "sf0.1"), PLACES)
    top = learning.place_hotspots(df).where("dense").orderBy(F.desc("places")).first()
    assert abs(top.centre_lon - (-88.35)) < 0.5 and abs(top.centre_lat - 48.41) < 0.5


def test_naive_bayes_matches_brute_force(spark):
    import math
    import re
    from collections import Counter

    from geolake.functions.text import normalize_text

    # Invented shop names for the test.
    labelled = [
        ("a1", "Blue Cafe", "cafe"), ("a2", "Red Cafe Corner", "cafe"), ("a3", "Corner Bakery", "bakery"),
        ("a4", "Fresh Bakery", "bakery"), ("a5", "City Bank", "bank"), ("a6", "Bank of Hills", "bank"),
        ("a7", "Hill Park", "park"), ("a8", "Green Park Lane", "park"), ("a9", "Café Crème", "cafe"),
        ("a10", "Blue Bank", "bank"),
    ]
    unlabelled = [("u1", "Blue Corner"), ("u2", "Zzz Qqq"), ("u3", "CAFÉ bakery park park"), ("u4", "Hills")]

    def tokens(name):
        words = [w for w in re.split(r"[^\w]+|_", normalize_text(name)) if w]
        return words + [f"{a} {b}" for a, b in zip(words, words[1:])]

    docs = [(tokens(n), lab) for _, n, lab in labelled]
    vocab = {t for ts, _ in docs for t in ts}
    labels = sorted({lab for _, lab in docs})
    counts = {lab: Counter(t for ts, l in docs if l == lab for t in ts) for lab in labels}
    totals = {lab: sum(counts[lab].values()) for lab in labels}
    priors = {lab: math.log(sum(1 for _, l in docs if l == lab) / len(docs)) for lab in labels}

    def brute(name):
        ts = tokens(name)
        scores = {
            lab: priors[lab] + sum(math.log((counts[lab][t] + 0.5) / (totals[lab] + 0.5 * len(vocab))) for t in ts)
            for lab in labels
        }
        return max(scores, key=scores.get)

    train = spark.createDataFrame(labelled, "id string, name string, label string")
    rows = spark.createDataFrame(unlabelled, "id string, name string")
    model = learning.fit_category_model(train)
    got = {r.id: r.predicted_category for r in learning.predict_category(model, rows).collect()}
    assert got == {i: brute(n) for i, n in unlabelled}


def test_hotspots_stay_apart_and_count_every_place(spark):
    # Invented places: a thin spread over 10 x 10 cells, and two crowded cells with one sparse cell between them.
    spread = [(x / 10 - 99.95, y / 10 + 50.05) for x in range(10) for y in range(10)]
    crowds = [(x / 10 - 99.95, 50.55) for x in (3, 5) for _ in range(20)]
    for times in (1, 10):
        rows = [(DEFAULT_RELEASE, str(i), (x, x, y, y)) for i, (x, y) in enumerate((spread + crowds) * times)]
        places = spark.createDataFrame(rows, "release string, id string, bbox struct<xmin:float,xmax:float,ymin:float,ymax:float>")
        found = learning.place_hotspots(places).collect()
        assert [(r.places, r.cells) for r in found if r.dense] == [(21 * times, 1)] * 2
        assert len(found) == 100 and sum(r.places for r in found) == len(rows)
