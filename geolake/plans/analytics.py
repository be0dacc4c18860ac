"""Analytical queries over feature tables: distributions, grids, top-k, sketches and audits.

Every aggregate here is planned as partial aggregation per task followed by a
shuffle of the partial results, so hot keys (a dense city, a common category,
a popular locality) are combined before they move. Top-k reports sort only the
aggregated rows and take the head with ``TakeOrderedAndProject``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geolake.functions.text import normalized
from geolake.model import DEFAULT_REGION, DEFAULT_RELEASE, Dataset, Region
from geolake.operators.bbox import filter_region
from geolake.operators.quality import latest_version
from geolake.plans.reports import union_all


def in_release_and_region(df: DataFrame, release: str = DEFAULT_RELEASE, region: Region = DEFAULT_REGION) -> DataFrame:
    return filter_region(df.where(F.col("release") == release), region)


def category_key() -> Column:
    """Primary category trimmed and lower-cased; NULL when categories or its primary is NULL."""
    return F.lower(F.trim(F.col("categories.primary")))


def category_counts(places: DataFrame, release: str = DEFAULT_RELEASE, region: Region = DEFAULT_REGION) -> DataFrame:
    """Distinct places per normalised primary category inside the region."""
    inside = in_release_and_region(places, release, region)
    return inside.groupBy(category_key().alias("category")).agg(F.countDistinct("id").alias("places"))


def top_categories(places: DataFrame, n: int = 10, release: str = DEFAULT_RELEASE, region: Region = DEFAULT_REGION) -> DataFrame:
    """The ``n`` categories with most distinct places (NULL left out), ties by category."""
    counts = category_counts(places, release, region).where(F.col("category").isNotNull())
    head = counts.orderBy(F.desc("places"), F.asc("category")).limit(n)
    ranked = head.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("places"), F.asc("category"))))
    return ranked.select(F.col("rank").cast("int"), "category", "places")


def building_class_summary(buildings: DataFrame, release: str = DEFAULT_RELEASE, region: Region = DEFAULT_REGION) -> DataFrame:
    """Per class: distinct buildings, those with a measured height, mean height and floors."""
    inside = in_release_and_region(buildings, release, region)
    latest = latest_version(inside.select("release", "id", "version", "class", "height", "num_floors"))
    measured = (F.col("height") > 0) & ~F.isnan("height")
    floors = F.when(F.col("num_floors") > 0, F.col("num_floors"))
    return latest.groupBy("class").agg(
        F.countDistinct("id").alias("buildings"),
        F.count(F.when(measured, F.lit(1))).alias("with_height"),
        F.avg(F.when(measured, F.col("height"))).alias("avg_height"),
        F.avg(floors).cast("double").alias("avg_floors"),
    )


def grid_cells(df: DataFrame, cells_per_degree: int = 10) -> DataFrame:
    """Adds cell_x, cell_y: the box centre (in double) scaled and floored; NaN centres dropped."""
    box = F.col("bbox")
    cx = (box.getField("xmin").cast("double") + box.getField("xmax").cast("double")) / 2
    cy = (box.getField("ymin").cast("double") + box.getField("ymax").cast("double")) / 2
    return (
        df.withColumn("_cx", cx)
        .withColumn("_cy", cy)
        .where(~F.isnan("_cx") & ~F.isnan("_cy"))
        .withColumn("cell_x", F.floor(F.col("_cx") * cells_per_degree).cast("bigint"))
        .withColumn("cell_y", F.floor(F.col("_cy") * cells_per_degree).cast("bigint"))
        .drop("_cx", "_cy")
    )


def grid_cell_density(
    features: Sequence[tuple[Dataset, DataFrame]], release: str = DEFAULT_RELEASE, region: Region = DEFAULT_REGION
) -> DataFrame:
    """Features per 0.1-degree cell of their box centre, per dataset, inside the region."""
    frames = []
    for dataset, df in features:
        cells = grid_cells(in_release_and_region(df.select("release", "bbox"), release, region))
        frames.append(cells.groupBy("cell_x", "cell_y").agg(F.count(F.lit(1)).alias("cnt")).withColumn("theme", F.lit(dataset.theme)))
    return union_all(frames).select("theme", "cell_x", "cell_y", "cnt")


def top_dense_cells(buildings: DataFrame, n: int = 20, release: str = DEFAULT_RELEASE, region: Region = DEFAULT_REGION) -> DataFrame:
    """The ``n`` cells holding most buildings; ties by cell_x then cell_y."""
    cells = grid_cells(in_release_and_region(buildings.select("release", "bbox"), release, region))
    counts = cells.groupBy("cell_x", "cell_y").agg(F.count(F.lit(1)).alias("cnt"))
    order = [F.desc("cnt"), F.asc("cell_x"), F.asc("cell_y")]
    head = counts.orderBy(*order).limit(n)
    return head.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int")).select("rank", "cell_x", "cell_y", "cnt")


def place_name_search(places: DataFrame, query: str, release: str = DEFAULT_RELEASE) -> DataFrame:
    """Distinct (id, name) whose normalised name contains the normalised query."""
    from geolake.functions.text import normalize_text

    needle = normalize_text(query)
    if not needle:
        raise ValueError("search text is empty after normalisation")
    named = places.where(F.col("release") == release).select("id", F.col("names.primary").alias("name")).where(F.col("name").isNotNull())
    # Match first, then drop repeats: only matching rows are shuffled.
    return named.where(normalized("name").contains(needle)).distinct()


def places_by_locality(places: DataFrame, release: str = DEFAULT_RELEASE) -> DataFrame:
    """Distinct places per (country, region, locality) of their first address."""
    first = F.element_at(F.col("addresses"), 1)
    with_address = places.where((F.col("release") == release) & (F.size("addresses") > 0)).select("id", first.alias("a"))
    return with_address.groupBy(
        F.col("a.country").alias("country"),
        F.col("a.region").alias("region"),
        F.lower(F.trim(F.col("a.locality"))).alias("locality"),
    ).agg(F.countDistinct("id").alias("places"))


def approx_distinct_ids(features: Sequence[tuple[Dataset, DataFrame]], lg_config_k: int = 16) -> DataFrame:
    """HyperLogLog estimate of distinct ids per dataset and release.

    Each group keeps one DataSketches HLL sketch of 2^lg_config_k buckets
    (standard error about 1.04 / sqrt(2^k), 0.4% at k = 16) as a single binary
    buffer, merged across tasks; memory per group is fixed whatever the data size.
    """
    frames = [
        df.groupBy("release")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("id", lg_config_k)).alias("approx_ids"))
        .select(F.lit(dataset.theme).alias("theme"), "release", "approx_ids")
        for dataset, df in features
    ]
    return union_all(frames)


def height_quantiles(
    buildings: DataFrame,
    probabilities: Sequence[float] = (0.5, 0.9, 0.99),
    accuracy: int = 10000,
    release: str = DEFAULT_RELEASE,
    region: Region = DEFAULT_REGION,
) -> DataFrame:
    """Exact count and approximate quantiles of positive, non-NaN heights inside the region."""
    inside = in_release_and_region(buildings.select("release", "bbox", "height"), release, region)
    heights = inside.where(F.col("height").isNotNull() & ~F.isnan("height") & (F.col("height") > 0))
    q = F.percentile_approx("height", list(probabilities), accuracy)
    names = [f"p{int(round(p * 100))}" for p in probabilities]
    return heights.agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "n", *[F.col("q")[i].alias(name) for i, name in enumerate(names)]
    )


def sample_rows(df: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Bernoulli sample: each row kept independently with probability ``fraction``.

    ``df`` reads files. A row is kept by a hash of the seed, its file's name and its place in
    the file, so the same files and seed give the same rows however they are split.
    """
    drawn = F.pmod(F.xxhash64(F.lit(seed), "_metadata.file_name", "_metadata.row_index"), F.lit(1 << 32))
    return df.where(drawn < F.lit(int(fraction * (1 << 32)))).select(*df.columns)


def late_source_updates(features: Sequence[tuple[Dataset, DataFrame]]) -> DataFrame:
    """Features with a source record updated after their release date, with the latest such time."""
    frames = []
    for dataset, df in features:
        release_start = F.try_to_timestamp(F.concat(F.substring("release", 1, 10), F.lit("T00:00:00Z")))
        updates = df.select("release", "id", release_start.alias("release_start"), F.explode("sources").alias("s")).select(
            "release", "id", "release_start", F.try_to_timestamp(F.col("s.update_time")).alias("updated")
        )
        late = updates.where(F.col("updated") > F.col("release_start"))
        frames.append(
            late.groupBy("release", "id").agg(F.max("updated").alias("latest_update")).withColumn("theme", F.lit(dataset.theme))
        )
    return union_all(frames).select("theme", "release", "id", "latest_update")


def source_dataset_counts(features: Sequence[tuple[Dataset, DataFrame]], release: str = DEFAULT_RELEASE) -> DataFrame:
    """Per theme and source dataset: rows citing it at least once, and the entries naming it.

    Rows with a NULL or empty sources list count once under dataset NULL with 0 entries.
    """
    frames = []
    for dataset, df in features:
        names = F.transform(F.col("sources"), lambda s: s["dataset"])
        per_row = F.transform(
            F.array_distinct(names),
            lambda d: F.struct(d.alias("dataset"), F.size(F.filter(names, lambda x: x.eqNullSafe(d))).alias("entries")),
        )
        empty = F.array(F.struct(F.lit(None).cast("string").alias("dataset"), F.lit(0).alias("entries")))
        cited = F.when(F.size(F.col("sources")) > 0, per_row).otherwise(empty)
        exploded = df.where(F.col("release") == release).select(F.explode(cited).alias("c"))
        frames.append(
            exploded.groupBy(F.col("c.dataset").alias("dataset"))
            .agg(F.count(F.lit(1)).alias("features"), F.sum("c.entries").cast("bigint").alias("entries"))
            .withColumn("theme", F.lit(dataset.theme))
        )
    return union_all(frames).select("theme", "dataset", "features", "entries")


# SQL (DuckDB) stating the expected result over the flat feature tables, for the default release and region.
IN_REGION_SQL = """
  release = '2025-01-22.0'
  AND bbox.xmin < CAST(-52.6 AS FLOAT) AND bbox.xmax > CAST(-141.0 AS FLOAT)
  AND bbox.ymin < CAST(83.1 AS FLOAT) AND bbox.ymax > CAST(41.7 AS FLOAT)
"""

CATEGORY_COUNTS_SQL = """
SELECT lower(trim(categories."primary")) AS category, count(DISTINCT id) AS places
FROM places_place WHERE """ + IN_REGION_SQL + """
GROUP BY 1
"""

TOP_CATEGORIES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY places DESC, category) AS INTEGER) AS rank, category, places
FROM (""" + CATEGORY_COUNTS_SQL + """) WHERE category IS NOT NULL
ORDER BY places DESC, category LIMIT 10
"""

GRID_CELL_DENSITY_SQL = """
SELECT theme, floor(cx * 10)::BIGINT AS cell_x, floor(cy * 10)::BIGINT AS cell_y, count(*) AS cnt
FROM (
  SELECT theme, (bbox.xmin::DOUBLE + bbox.xmax::DOUBLE) / 2 AS cx, (bbox.ymin::DOUBLE + bbox.ymax::DOUBLE) / 2 AS cy
  FROM (
    SELECT 'places' AS theme, release, bbox FROM places_place
    UNION ALL SELECT 'buildings', release, bbox FROM buildings_building
    UNION ALL SELECT 'admins', release, bbox FROM admins_administrative_boundary
  ) WHERE """ + IN_REGION_SQL + """
) WHERE NOT isnan(cx) AND NOT isnan(cy)
GROUP BY ALL
"""

TOP_DENSE_CELLS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY cnt DESC, cell_x, cell_y) AS INTEGER) AS rank, cell_x, cell_y, cnt
FROM (SELECT cell_x, cell_y, cnt FROM (""" + GRID_CELL_DENSITY_SQL + """) WHERE theme = 'buildings')
ORDER BY cnt DESC, cell_x, cell_y LIMIT 20
"""

PLACES_BY_LOCALITY_SQL = """
SELECT addresses[1].country AS country, addresses[1].region AS region,
       lower(trim(addresses[1].locality)) AS locality, count(DISTINCT id) AS places
FROM places_place WHERE release = '2025-01-22.0' AND len(addresses) > 0
GROUP BY ALL
"""

SOURCE_DATASET_COUNTS_SQL = """
WITH rows AS (
  SELECT theme, list_transform(sources, lambda s: s.dataset) AS names FROM (
    SELECT 'places' AS theme, release, sources FROM places_place
    UNION ALL SELECT 'buildings', release, sources FROM buildings_building
    UNION ALL SELECT 'admins', release, sources FROM admins_administrative_boundary
  ) WHERE release = '2025-01-22.0'
), cited AS (
  SELECT theme, d AS dataset, len(list_filter(names, lambda x: x IS NOT DISTINCT FROM d)) AS entries
  FROM rows, unnest(list_distinct(names) || CASE WHEN list_contains(names, NULL) THEN [NULL] ELSE [] END) AS u(d)
  WHERE len(names) > 0
  UNION ALL
  SELECT theme, NULL, 0 FROM rows WHERE names IS NULL OR len(names) = 0
)
SELECT theme, dataset, count(*) AS features, sum(entries)::BIGINT AS entries FROM cited GROUP BY ALL
"""

LATE_SOURCE_UPDATES_SQL = """
WITH f AS (
  SELECT 'places' AS theme, release, id, sources FROM places_place
  UNION ALL SELECT 'buildings', release, id, sources FROM buildings_building
  UNION ALL SELECT 'admins', release, id, sources FROM admins_administrative_boundary
), u AS (
  SELECT theme, release, id,
         try_strptime(s.update_time, '%Y-%m-%dT%H:%M:%S.%gZ') AS updated,
         CAST(substr(release, 1, 10) AS DATE)::TIMESTAMP AS release_start
  FROM f, unnest(sources) AS t(s)
)
SELECT theme, release, id, max(updated) AS latest_update FROM u
WHERE updated > release_start
GROUP BY ALL
"""
