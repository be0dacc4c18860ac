from geolake.plans.history import FEATURE_HISTORY_SQL, feature_history, version_history
from geolake.queries import feature_version_history

from .oracle import assert_same


def test_features_that_change_vanish_and_return(spark):
    rows = [("a", "r1", 1), ("a", "r2", 1), ("a", "r4", 1), ("b", "r1", 1), ("b", "r2", 2), ("b", "r2", 1), ("b", "r3", 2), ("b", "r4", 1), ("c", "r3", 5), ("c", "r3", 5)]
    features = spark.createDataFrame(rows, "id string, release string, version int")
    found = {tuple(r) for r in version_history(features).collect()}
    assert found == {("a", 1, "r1", "r3"), ("a", 1, "r4", None), ("b", 1, "r1", "r2"), ("b", 2, "r2", "r4"), ("b", 1, "r4", None), ("c", 5, "r3", "r4")}
    for release in ("r1", "r2", "r3", "r4"):
        then = {(i, v) for i, v, since, until in found if since <= release and (until is None or until > release)}
        assert then == {(i, max(v for j, r, v in rows if (j, r) == (i, release))) for i, r, _ in rows if r == release}
    # A newer release only ends rows that were open.
    older = {tuple(r) for r in version_history(features.where("release < 'r4'")).collect()}
    assert {r[:3] for r in older} <= {r[:3] for r in found} and {r for r in older if r[3]} <= found


def test_equals_sql(spark, data_root):
    for folder in ("sf0.01", "odd"):
        assert_same(feature_version_history(spark, str(data_root / folder)), str(data_root / folder), FEATURE_HISTORY_SQL)
