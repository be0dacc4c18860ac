"""Learning jobs: fill missing building heights, predict place categories, find place hotspots.

Training data is split deterministically by a hash of the id, so a retried task
or a rerun sees the same split. Heights come from medians
per floor count, drawn towards floors times a pooled height per floor where a count is
rare (approximate percentiles in fixed memory per group);
category prediction is multinomial naive Bayes over name tokens, kept as
(token, label) weight tables and applied with joins; hotspots
are dense grid cells joined into clusters with connected components.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geolake.functions.text import normalized
from geolake.model import DEFAULT_REGION, DEFAULT_RELEASE, Region
from geolake.operators.components import connected_components
from geolake.operators.quality import latest_version
from geolake.plans.analytics import in_release_and_region
from geolake.session import materialize


def holdout_flag(key: str = "id", fraction: float = 0.2, seed: int = 7) -> Column:
    """True for the rows whose key hashes into the held-out ``fraction``."""
    bucket = F.pmod(F.xxhash64(F.lit(seed), F.col(key)), F.lit(10_000))
    return bucket < int(fraction * 10_000)


# ------------------------------------------------------------------ building height


def known_height() -> Column:
    h = F.col("height")
    return h.isNotNull() & ~F.isnan(h) & (h > 0) & (h <= 1000)


def latest_buildings(buildings: DataFrame, release: str = DEFAULT_RELEASE) -> DataFrame:
    cols = ["release", "id", "version", "height", "num_floors", "class", "subtype", "roof_shape"]
    latest = latest_version(buildings.where(F.col("release") == release).select(*cols))
    return latest.withColumn("floors_known", F.coalesce(F.col("num_floors") > 0, F.lit(False)))


@dataclass
class HeightModel:
    """Heights by floor count, and the numbers that stand in where a count is rare or unknown."""

    floor_heights: DataFrame
    per_floor: float | None
    without_floors: float | None


def _shrunk(median: Column, n: Column, pooled: Column, weight: float) -> Column:
    """A group's median, drawn towards the pooled value as if ``weight`` more rows had that value."""
    return F.coalesce((n * median + weight * pooled) / (n + weight), pooled)


def fit_height_model(train: DataFrame, pooled_weight: float = 20.0) -> HeightModel:
    """Median height of each floor count, drawn towards floors times the pooled height of a floor.

    Every group counts, however small: the fewer its buildings, the closer it stays to the pooled value.
    Buildings without a floor count have one median, drawn towards that of all buildings.
    """
    median = lambda value: F.percentile_approx(value, 0.5, 10_000)
    known, height = F.col("floors_known"), F.col("height")
    pooled = train.agg(
        median(F.when(known, height / F.col("num_floors"))).alias("per_floor"),
        _shrunk(median(F.when(~known, height)), F.count(F.when(~known, 1)), median(height), pooled_weight).alias("without_floors"),
    ).first()
    groups = train.where(known).groupBy("num_floors").agg(median(height).alias("median"), F.count("*").alias("n"))
    by_rate = F.col("num_floors") * F.lit(pooled.per_floor).cast("double")
    heights = groups.select("num_floors", _shrunk(F.col("median"), F.col("n"), by_rate, pooled_weight).alias("floor_height"))
    # Written, so that its real size decides whether it is broadcast.
    return HeightModel(materialize(heights, "floor-heights"), pooled.per_floor, pooled.without_floors)


def predict_height(model: HeightModel, rows: DataFrame) -> DataFrame:
    """Adds ``predicted_height``; only buildings with a floor count take part in a join."""
    counted = rows.where("floors_known").join(model.floor_heights, "num_floors", "left")
    by_rate = F.col("num_floors") * F.lit(model.per_floor).cast("double")
    without = F.lit(model.without_floors).cast("double")
    counted = counted.select(*rows.columns, F.coalesce("floor_height", by_rate, without).alias("predicted_height"))
    return counted.unionByName(rows.where("not floors_known").withColumn("predicted_height", without))


def evaluate_height_model(buildings: DataFrame, release: str = DEFAULT_RELEASE, seed: int = 7) -> DataFrame:
    """Mean absolute error on held-out known ids: the model vs the training median. One row."""
    known = materialize(latest_buildings(buildings, release).where(known_height()), "height-known")
    flagged = known.withColumn("_holdout", holdout_flag(seed=seed))
    train, test = flagged.where(~F.col("_holdout")), flagged.where(F.col("_holdout"))
    train_median = float(train.agg(F.percentile_approx("height", 0.5, 10_000)).first()[0])
    scored = predict_height(fit_height_model(train), test)
    return scored.agg(
        F.avg(F.abs(F.col("predicted_height") - F.col("height"))).alias("mae_model"),
        F.avg(F.abs(F.lit(train_median) - F.col("height"))).alias("mae_median"),
        F.count(F.lit(1)).alias("held_out"),
    )


def impute_building_height(buildings: DataFrame, release: str = DEFAULT_RELEASE, seed: int = 7) -> DataFrame:
    """``id, predicted_height`` for every building of the release whose height is not known.

    The model is trained on known ids outside the held-out 20%, the same split
    :func:`evaluate_height_model` scores.
    """
    # Every model level and the rows to fill read the deduplicated buildings; dedupe once.
    latest = materialize(latest_buildings(buildings, release), "latest-buildings")
    train = latest.where(known_height() & ~holdout_flag(seed=seed))
    missing = latest.where(~F.coalesce(known_height(), F.lit(False)))
    return predict_height(fit_height_model(train), missing).select("id", "predicted_height")


# ------------------------------------------------------------------ place category


def category_label() -> Column:
    return F.lower(F.trim(F.col("categories.primary")))


def latest_places(places: DataFrame, release: str = DEFAULT_RELEASE) -> DataFrame:
    """``id, name, label``: each place's name and label, from the highest version that has one."""
    newest = lambda c: F.max(F.when(F.col(c).isNotNull(), F.struct("version", c))).getField(c).alias(c)
    rows = places.where(F.col("release") == release).select("id", "version", F.col("names.primary").alias("name"), category_label().alias("label"))
    return rows.groupBy("id").agg(newest("name"), newest("label"))


def with_name_tokens(df: DataFrame, name: str = "name", out: str = "tokens") -> DataFrame:
    """Adds ``out``: words of the normalised name plus adjacent word pairs (repeats kept).

    The normalisation (a Python UDF) runs in its own projection; the splitting
    and pairing are built-in array functions.
    """
    return df.withColumn("_norm", normalized(F.col(name))).withColumn(out, name_tokens(F.col("_norm"))).drop("_norm")


def name_tokens(normalised: Column) -> Column:
    """Words of an already normalised name plus adjacent word pairs (repeats kept)."""
    words = F.filter(F.split(normalised, r"[^\p{L}\p{N}]+"), lambda w: F.length(w) > 0)
    pairs = F.transform(
        F.sequence(F.lit(2), F.greatest(F.size(words), F.lit(2))),
        lambda i: F.concat_ws(" ", F.element_at(words, i - 1), F.element_at(words, i)),
    )
    return F.concat(words, F.when(F.size(words) > 1, pairs).otherwise(F.array().cast("array<string>")))


class CategoryModel:
    """Multinomial naive Bayes over name tokens, held as DataFrames.

    ``weights`` has one row per (token, label) seen in training with the
    log-likelihood gain over an unseen token; ``labels`` has one row per label
    with its log prior and the log-likelihood of an unseen token. Nothing is
    collected or broadcast by size of vocabulary times labels.
    """

    def __init__(self, weights: DataFrame, labels: DataFrame, max_tokens: int):
        self.weights = weights
        self.labels = labels
        self.max_tokens = max_tokens


def fit_category_model(labelled: DataFrame, smoothing: float = 0.5) -> CategoryModel:
    """Fit on rows with ``id``, ``name`` and ``label``."""
    # Tokens feed several aggregations; compute them (and the Python normalisation) once.
    docs = materialize(with_name_tokens(labelled.select("id", "label", "name")).select("id", "label", "tokens"), "category-docs")
    tokens = docs.select("label", F.explode("tokens").alias("token"))
    pair_counts = tokens.groupBy("token", "label").agg(F.count(F.lit(1)).alias("n"))
    vocabulary = pair_counts.select("token").distinct().count()
    per_label = docs.groupBy("label").agg(
        F.count(F.lit(1)).alias("docs"), F.sum(F.size("tokens")).alias("token_total")
    )
    stats = docs.agg(F.count(F.lit(1)).alias("docs"), F.max(F.size("tokens")).alias("longest")).first()
    denominator = F.col("token_total") + F.lit(smoothing * vocabulary)
    labels = per_label.select(
        "label",
        (F.log("docs") - F.log(F.lit(float(stats["docs"])))).alias("log_prior"),
        (F.log(F.lit(smoothing)) - F.log(denominator)).alias("log_unseen"),
    )
    # log P(token | label) - log P(unseen token | label) = log(n + a) - log(a).
    weights = pair_counts.select(
        "token", "label", (F.log(F.col("n") + smoothing) - F.log(F.lit(smoothing))).alias("gain")
    )
    return CategoryModel(weights, labels, int(stats["longest"] or 0))


def predict_category(model: CategoryModel, rows: DataFrame) -> DataFrame:
    """Adds ``predicted_category``: the label with the highest posterior, always a training label.

    score(label) = log prior + n * log unseen + sum of gains of the row's tokens
    seen with that label. Candidates are the labels sharing a token with the row,
    plus the best label for a row of n tokens none of which helps.
    """
    scored_rows = materialize(
        with_name_tokens(rows.select("id", "name"), out="_tokens").withColumn("_n", F.size("_tokens")), "category-rows"
    )
    exploded = scored_rows.select("id", "_n", F.explode("_tokens").alias("token"))
    gains = exploded.join(model.weights, "token").groupBy("id", "_n", "label").agg(F.sum("gain").alias("gain"))
    with_prior = gains.join(model.labels, "label").select(
        "id", "label", (F.col("log_prior") + F.col("_n") * F.col("log_unseen") + F.col("gain")).alias("score")
    )
    # Best label when no token contributes, for every token count that occurs.
    longest = max(model.max_tokens, scored_rows.agg(F.max("_n")).first()[0] or 0)
    lengths = model.labels.select("label", "log_prior", "log_unseen", F.explode(F.sequence(F.lit(0), F.lit(longest))).alias("_n"))
    fallback = lengths.groupBy("_n").agg(
        F.max_by("label", F.col("log_prior") + F.col("_n") * F.col("log_unseen")).alias("label"),
        F.max(F.col("log_prior") + F.col("_n") * F.col("log_unseen")).alias("score"),
    )
    base = scored_rows.select("id", "_n").join(fallback, "_n").select("id", "label", "score")
    best = with_prior.unionByName(base).groupBy("id").agg(F.max_by("label", "score").alias("predicted_category"))
    return rows.join(best, "id")


def evaluate_category_model(places: DataFrame, release: str = DEFAULT_RELEASE, seed: int = 7) -> DataFrame:
    """Held-out accuracy and the share of the most common training label. One row."""
    labelled = latest_places(places, release).where(F.col("label").isNotNull() & F.col("name").isNotNull())
    flagged = labelled.withColumn("_holdout", holdout_flag(seed=seed))
    train = flagged.where(~F.col("_holdout"))
    test = flagged.where(F.col("_holdout"))
    model = fit_category_model(train)
    scored = predict_category(model, test.select("id", "name")).join(test.select("id", "label"), "id")
    top_share = float(train.groupBy("label").count().agg(F.max("count") / F.sum("count")).first()[0])
    return scored.agg(
        F.avg((F.col("predicted_category") == F.col("label")).cast("double")).alias("accuracy"),
        F.count(F.lit(1)).alias("held_out"),
        F.lit(top_share).alias("top_share"),
    )


def place_category_classifier(places: DataFrame, release: str = DEFAULT_RELEASE, seed: int = 7) -> DataFrame:
    """``id, predicted_category`` for each place with a name of which no row has a label."""
    latest = latest_places(places, release)
    labelled = latest.where(F.col("label").isNotNull() & F.col("name").isNotNull())
    model = fit_category_model(labelled.where(~holdout_flag(seed=seed)))
    unlabelled = latest.where(F.col("label").isNull() & F.col("name").isNotNull())
    return predict_category(model, unlabelled).select("id", "predicted_category")


# ------------------------------------------------------------------ hotspots


def place_hotspots(
    places: DataFrame,
    cell_degrees: float = 0.1,
    density: float = 3.0,
    release: str = DEFAULT_RELEASE,
    region: Region = DEFAULT_REGION,
) -> DataFrame:
    """Clusters of dense grid cells: cluster_id, centre_lon, centre_lat, places, cells, dense.

    A cell is dense when it holds at least ``density`` times as many places (box centres)
    as occupied cells do on average, so clusters don't grow together as places are added.
    Dense cells touching by side or corner form one cluster (connected components
    over the cell graph). Every other cell is a row of its own with ``dense`` false, so that each
    place is counted once. The centre is the mean position of the row's places.
    """
    inside = in_release_and_region(places.select("release", "id", "bbox"), release, region)
    box = F.col("bbox")
    lon = (box.getField("xmin").cast("double") + box.getField("xmax").cast("double")) / 2
    lat = (box.getField("ymin").cast("double") + box.getField("ymax").cast("double")) / 2
    points = inside.select(lon.alias("lon"), lat.alias("lat")).where(~F.isnan("lon") & ~F.isnan("lat"))
    points = points.withColumn("cx", F.floor(F.col("lon") / cell_degrees).cast("long")).withColumn(
        "cy", F.floor(F.col("lat") / cell_degrees).cast("long")
    )
    cells = points.groupBy("cx", "cy").agg(
        F.count(F.lit(1)).alias("n"), F.sum("lon").alias("sum_lon"), F.sum("lat").alias("sum_lat")
    )
    # One row per occupied cell; both the average and the clusters need them.
    cells = materialize(cells.withColumn("node", F.format_string("%d:%d", "cx", "cy")), "place-cells")
    average = cells.agg(F.avg("n")).first()[0] or 0.0
    dense = cells.where(F.col("n") >= density * average)
    steps = F.array(*[F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy")) for dx in (-1, 0, 1) for dy in (-1, 0, 1) if (dx, dy) != (0, 0)])
    neighbours = dense.select("node", "cx", "cy", F.explode(steps).alias("s")).select(
        F.col("node").alias("u"), F.format_string("%d:%d", F.col("cx") + F.col("s.dx"), F.col("cy") + F.col("s.dy")).alias("v")
    )
    edges = neighbours.join(dense.select(F.col("node").alias("v")), "v").select("u", "v")
    labels = connected_components(dense.select("node"), edges)
    clustered = cells.join(labels, "node", "left")
    return clustered.groupBy(F.coalesce("component", "node").alias("cluster_id")).agg(
        (F.sum("sum_lon") / F.sum("n")).alias("centre_lon"),
        (F.sum("sum_lat") / F.sum("n")).alias("centre_lat"),
        F.sum("n").cast("bigint").alias("places"),
        F.count(F.lit(1)).alias("cells"),
        F.any_value(F.col("component").isNotNull()).alias("dense"),
    )
