"""Ready-to-run jobs over a folder of feature tables.

Each function takes a session and a folder holding the flat tables
(``places_place``, ``buildings_building``, ``admins_administrative_boundary``,
``extract_regions``, ``storage_objects``, ``catalog_columns``, one Parquet each)
and returns a DataFrame. Jobs that write (extracts, loads, published copies)
put their output in a fresh folder under the session's checkpoint root and
return what was written, read back.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geolake.model import ADMINS, BUILDINGS, DEFAULT_DATASETS, DEFAULT_REGION, DEFAULT_RELEASE, PLACES, Dataset
from geolake.plans import extract as extract_plans
from geolake.plans import load as load_plans
from geolake.plans import reports
from geolake.session import materialize, scratch_path
from geolake.sources.features import read_feature_table, read_table


def _source(sf_dir: str) -> extract_plans.FlatTableSource:
    return extract_plans.FlatTableSource(sf_dir)


def _new_database(prefix: str = "maps") -> str:
    return f"{prefix}_{uuid.uuid4().hex[:10]}"


def build_loaded_tables(spark: SparkSession, sf_dir: str, datasets: Sequence[Dataset] = ()) -> str:
    """Extract the given datasets, or all default ones, for the default region and load them; return the database."""
    work = scratch_path(spark, "load")
    results = extract_plans.extract_datasets(spark, _source(sf_dir), f"{work}/extracts", datasets)
    database = _new_database()
    load_plans.load_tables(
        spark, [(r.dataset, r.path, r.row_count) for r in results], database, database_location=f"{work}/warehouse"
    )
    return database


# ------------------------------------------------------------------ extracts


def _extract_one(spark: SparkSession, sf_dir: str, dataset: Dataset) -> DataFrame:
    out = scratch_path(spark, "extract")
    result = extract_plans.extract_dataset(spark, _source(sf_dir), dataset, out)
    return spark.read.parquet(result.path)


def cluster_extract_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The buildings extract in 64 files of neighbouring features: each row's file and corner."""
    result = extract_plans.extract_dataset(spark, _source(sf_dir), BUILDINGS, scratch_path(spark, "clustered"), clustered_files=64)
    corner = (F.col(f"bbox.{name}").alias(name) for name in ("xmin", "ymin"))
    return spark.read.parquet(result.path).select(F.col("_metadata.file_name").alias("file"), "id", "version", *corner)


def extract_places(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Places of the default release inside the default region, written as zstd Parquet."""
    return _extract_one(spark, sf_dir, PLACES)


def extract_buildings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Buildings of the default release inside the default region, written as zstd Parquet."""
    return _extract_one(spark, sf_dir, BUILDINGS)


def extract_admin_boundaries(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Administrative boundaries of the default release inside the default region."""
    return _extract_one(spark, sf_dir, ADMINS)


def extract_all_datasets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the three default datasets in order; manifest of paths and row counts."""
    return extract_plans.extract_all(spark, _source(sf_dir), scratch_path(spark, "extracts"))


def restart_extract_after_stop(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stop an extract run after its first dataset, start it again, and return the final manifest."""
    out = scratch_path(spark, "extracts")

    class Stopped(RuntimeError):
        pass

    def stop_after_first(result: extract_plans.ExtractResult) -> None:
        if result.position == 0:
            raise Stopped("run stopped after its first dataset")

    try:
        extract_plans.extract_all(spark, _source(sf_dir), out, on_dataset_done=stop_after_first, resume=True)
    except Stopped:
        pass
    # The restart skips the dataset that finished and extracts the others.
    return extract_plans.extract_all(spark, _source(sf_dir), out, resume=True)


def extract_and_publish(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the default datasets, then publish this run's outputs under ``canada/raw``."""
    work = scratch_path(spark, "publish")
    return extract_plans.extract_and_publish(
        spark, _source(sf_dir), f"{work}/staging", f"{work}/bucket", "/canada/raw/"
    )


def publish_extracts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish every extract lying in a staging folder filled by an extract run."""
    work = scratch_path(spark, "publish")
    extract_plans.extract_datasets(spark, _source(sf_dir), f"{work}/staging")
    return extract_plans.publish_extracts(spark, f"{work}/staging", f"{work}/bucket", "canada/raw")


def extract_by_outline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Features of the default release that lie in the country's outline, extracted; one row each."""
    from geolake.model import CANADA_OUTLINE

    results = extract_plans.extract_by_outline(spark, _source(sf_dir), scratch_path(spark, "outline"), CANADA_OUTLINE)
    return reports.union_all([spark.read.parquet(r.path).select("theme", "id", "version") for r in results])


def region_row_count(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Features of the default release inside the default region, counted per dataset."""
    return reports.region_row_count(spark, _source(sf_dir))


def release_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All buildings of the default release with theme and type columns."""
    return _source(sf_dir).scan(spark, BUILDINGS, DEFAULT_RELEASE)


def bbox_overlap_filter(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Places of every release whose box strictly overlaps the default region."""
    from geolake.operators.bbox import filter_region

    return _release_last(filter_region(read_feature_table(spark, sf_dir, PLACES), DEFAULT_REGION))


# ------------------------------------------------------------------ loaded tables


def load_feature_tables(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract and load the three default datasets into stamped tables of a new database."""
    work = scratch_path(spark, "load")
    results = extract_plans.extract_datasets(spark, _source(sf_dir), f"{work}/extracts")
    return load_plans.load_tables(
        spark, [(r.dataset, r.path, r.row_count) for r in results], _new_database(), database_location=f"{work}/warehouse"
    )


def restore_previous_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The loaded tables after two loads, of the previous and the default release, of which the second was undone."""
    from geolake.model import PREVIOUS_RELEASE

    work, database = scratch_path(spark, "restore"), _new_database()
    for release in (PREVIOUS_RELEASE, DEFAULT_RELEASE):
        results = extract_plans.extract_datasets(spark, _source(sf_dir), f"{work}/{release}", release=release)
        load_plans.load_tables(spark, [(r.dataset, r.path, r.row_count) for r in results], database, database_location=f"{work}/warehouse")
    names = [d.name for d in DEFAULT_DATASETS]
    load_plans.restore_previous_load(spark, database, names)
    return reports.union_all(
        [read_table(spark, database, name).select(F.lit(name).alias("table_name"), "id", "version", F.col("_ingested_at").alias("ingested_at")) for name in names]
    )


def count_by_theme(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rows of the three loaded feature tables, one row per theme, largest first."""
    return reports.count_by_theme(spark, build_loaded_tables(spark, sf_dir))


def preview_places(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Up to 100 loaded places with name, category, confidence and WKT geometry."""
    database = build_loaded_tables(spark, sf_dir, [PLACES])
    return reports.preview_places(read_table(spark, database, PLACES.name))


def preview_buildings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Up to 100 loaded buildings with height, floors, class and WKT geometry."""
    database = build_loaded_tables(spark, sf_dir, [BUILDINGS])
    return reports.preview_buildings(read_table(spark, database, BUILDINGS.name))


def save_query_results(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Save the row count by theme under a results folder and read it back."""
    database = build_loaded_tables(spark, sf_dir)
    root = scratch_path(spark, "query-results")
    reports.save_query_result(reports.count_by_theme(spark, database), root, "count-by-theme")
    return reports.read_query_result(spark, root, "count-by-theme")


def region_counts_by_release(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Features inside the default region per dataset and release."""
    return reports.region_counts_by_release([(d, read_feature_table(spark, sf_dir, d)) for d in DEFAULT_DATASETS])


# ------------------------------------------------------------------ catalog


def _catalog_columns(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir.rstrip('/')}/catalog_columns.parquet")


def refresh_region_tables(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Raw and loaded tables of the default region and release, brought up to date in one run."""
    from geolake.plans.refresh import refresh_region_tables as refresh

    work = scratch_path(spark, "refresh")
    return refresh(spark, _source(sf_dir), f"{work}/staging", f"{work}/bucket", "canada/raw", _new_database(), database_location=f"{work}/warehouse")


# ------------------------------------------------------------------ feature quality and geometry


def _features(spark: SparkSession, sf_dir: str) -> list[tuple[Dataset, DataFrame]]:
    return [(d, read_feature_table(spark, sf_dir, d)) for d in DEFAULT_DATASETS]


def _release_last(df: DataFrame) -> DataFrame:
    return df.select(*[c for c in df.columns if c != "release"], "release")


def dedupe_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Buildings reduced to one row per release and id, keeping the highest version."""
    from geolake.operators.quality import latest_version

    return _release_last(latest_version(read_feature_table(spark, sf_dir, BUILDINGS)))


def validate_feature_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every building row marked valid or quarantined with its first failing check.

    Valid rows and quarantined rows are also written to separate outputs.
    """
    from geolake.operators.quality import validate_rows
    from geolake.sinks import write_parquet

    checked = validate_rows(read_feature_table(spark, sf_dir, BUILDINGS))
    out = scratch_path(spark, "validated")
    # One pass writes both outputs: status=valid holds the clean rows, status=quarantined the rest.
    write_parquet(checked, out, partition_by=["status"])
    return spark.read.parquet(out).select("id", "release", "status", "reason")


def decode_geometry(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Administrative boundary geometries decoded into type, dimension and coordinates."""
    from geolake.plans.geometry_reports import decoded

    return decoded(read_feature_table(spark, sf_dir, ADMINS))


def geometry_to_wkt(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every place's geometry as well-known text."""
    from geolake.plans.geometry_reports import with_wkt

    return with_wkt(read_feature_table(spark, sf_dir, PLACES))


def geometry_type_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rows per dataset and geometry type, showing malformed and missing geometries."""
    from geolake.plans.geometry_reports import geometry_type_counts as counts

    return counts(_features(spark, sf_dir))


def bbox_geometry_mismatch(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Features whose stored box does not enclose their geometry."""
    from geolake.plans.geometry_reports import bbox_geometry_mismatch as mismatch

    return mismatch(_features(spark, sf_dir))


def building_footprint_area(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ground area in square metres of every building footprint."""
    from geolake.plans.geometry_reports import footprint_area

    return footprint_area(read_feature_table(spark, sf_dir, BUILDINGS))


def export_places_flat(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Places of the default release as flat rows with WKT geometry, written as zstd Parquet."""
    from geolake.plans.geometry_reports import flat_places
    from geolake.sinks import write_parquet

    places = read_feature_table(spark, sf_dir, PLACES).where(F.col("release") == DEFAULT_RELEASE)
    out = scratch_path(spark, "places-flat")
    write_parquet(flat_places(places), out)
    return spark.read.parquet(out)


def release_diff(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Features added, removed or changed between the previous and the default release."""
    from geolake.model import PREVIOUS_RELEASE
    from geolake.operators.quality import latest_version, release_diff as diff

    frames = []
    for dataset, df in _features(spark, sf_dir):
        # Deduping each release on id alone leaves both sides hash-partitioned by id,
        # so the full outer join on id needs no further shuffle.
        old = latest_version(df.where(F.col("release") == PREVIOUS_RELEASE), keys=("id",))
        new = latest_version(df.where(F.col("release") == DEFAULT_RELEASE), keys=("id",))
        frames.append(diff(old, new).withColumn("theme", F.lit(dataset.theme)))
    return reports.union_all(frames).select("theme", "id", "change", "old_version", "new_version")


def feature_version_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every feature's versions over all releases, with the releases in which each was valid."""
    from geolake.plans.history import feature_history

    return feature_history(_features(spark, sf_dir))


def late_source_updates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Features whose source records were updated after their release date."""
    from geolake.plans import analytics

    return analytics.late_source_updates(_features(spark, sf_dir))


def source_dataset_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Features and source entries per contributing dataset, per theme."""
    from geolake.plans import analytics

    return analytics.source_dataset_counts(_features(spark, sf_dir))


# ------------------------------------------------------------------ analytics


def category_counts_in_region(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Distinct places per primary category inside the default region."""
    from geolake.plans import analytics

    return analytics.category_counts(read_feature_table(spark, sf_dir, PLACES))


def top_categories_in_region(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten categories with most distinct places inside the default region."""
    from geolake.plans import analytics

    return analytics.top_categories(read_feature_table(spark, sf_dir, PLACES))


def building_class_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Buildings inside the default region per class: count, measured heights and floors."""
    from geolake.plans import analytics

    return analytics.building_class_summary(read_feature_table(spark, sf_dir, BUILDINGS))


def grid_cell_density(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Features per 0.1-degree cell inside the default region, per dataset."""
    from geolake.plans import analytics

    return analytics.grid_cell_density(_features(spark, sf_dir))


def top_dense_cells(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The twenty 0.1-degree cells holding most buildings inside the default region."""
    from geolake.plans import analytics

    return analytics.top_dense_cells(read_feature_table(spark, sf_dir, BUILDINGS))


def place_name_search(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Places of the default release whose name contains "cafe", ignoring case, accents and spacing."""
    from geolake.plans import analytics

    return analytics.place_name_search(read_feature_table(spark, sf_dir, PLACES), "Café")


def places_by_locality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Distinct places per country, region and locality of their first address."""
    from geolake.plans import analytics

    return analytics.places_by_locality(read_feature_table(spark, sf_dir, PLACES))


def approx_distinct_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimated distinct feature ids per dataset and release."""
    from geolake.plans import analytics

    return analytics.approx_distinct_ids(_features(spark, sf_dir))


def building_height_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile of building heights inside the default region."""
    from geolake.plans import analytics

    return analytics.height_quantiles(read_feature_table(spark, sf_dir, BUILDINGS))


def sample_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A repeatable 1% Bernoulli sample of building rows."""
    from geolake.plans import analytics

    return _release_last(analytics.sample_rows(read_feature_table(spark, sf_dir, BUILDINGS), 0.01, seed=42))


# ------------------------------------------------------------------ tables, merges and regions


def ingestion_stamp(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every administrative boundary row with one ingestion time."""
    from geolake.operators.stamp import stamp_ingestion

    return stamp_ingestion(_release_last(read_feature_table(spark, sf_dir, ADMINS)))


def upsert_features_by_id(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A buildings table of the previous release after merging the default release by id."""
    from geolake.model import PREVIOUS_RELEASE
    from geolake.operators.quality import latest_version
    from geolake.plans.merge import merge_into_table

    work = scratch_path(spark, "merge")
    database = _new_database()
    load_plans.create_database(spark, database, f"{work}/warehouse")
    table = read_feature_table(spark, sf_dir, BUILDINGS)
    old = _release_last(latest_version(table.where(F.col("release") == PREVIOUS_RELEASE), keys=("id",)))
    new = _release_last(latest_version(table.where(F.col("release") == DEFAULT_RELEASE), keys=("id",)))
    load_plans.replace_table(spark, old, database, BUILDINGS.name)
    merge_into_table(spark, database, BUILDINGS.name, new)
    return read_table(spark, database, BUILDINGS.name)


def _regions(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir.rstrip('/')}/extract_regions.parquet")


def extract_by_named_regions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Buildings of the default release in every valid named region, tagged with the region."""
    import logging

    from geolake.operators.regions import features_in_regions, split_regions

    regions = _regions(spark, sf_dir)
    valid, rejected = split_regions(regions)
    for row in rejected.select("region_id", "name", "reason").collect():
        logging.getLogger(__name__).warning("region %s (%s) rejected: %s", row["region_id"], row["name"], row["reason"])
    buildings = read_feature_table(spark, sf_dir, BUILDINGS).where(F.col("release") == DEFAULT_RELEASE)
    pairs = features_in_regions(buildings.select("id", "version", "class", "bbox"), valid)
    return pairs.select(F.col("region_id").cast("bigint"), "name", "id", "version", "class")


def region_box_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Feature rows of the default release per valid named region and dataset, zeros included."""
    from geolake.operators.regions import region_theme_counts

    regions = _regions(spark, sf_dir)
    features = reports.union_all(
        [
            df.where(F.col("release") == DEFAULT_RELEASE).select(F.lit(dataset.theme).alias("theme"), "bbox")
            for dataset, df in _features(spark, sf_dir)
        ]
    )
    themes = [d.theme for d in DEFAULT_DATASETS]
    return region_theme_counts(features, regions, themes).select(F.col("region_id").cast("bigint"), "theme", "cnt")


def duplicate_place_candidates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pairs of distinct places with the same normalised name within 100 metres."""
    from geolake.functions.text import normalized
    from geolake.operators.proximity import near_pairs
    from geolake.operators.quality import latest_version

    places = read_feature_table(spark, sf_dir, PLACES).where(F.col("release") == DEFAULT_RELEASE)
    latest = latest_version(places.select("release", "id", "version", "names", "bbox"))
    points = latest.select(
        "id",
        normalized(F.col("names.primary")).alias("key"),
        F.col("bbox.xmin").cast("double").alias("lon"),
        F.col("bbox.ymin").cast("double").alias("lat"),
    ).where(F.col("key").isNotNull() & F.col("lon").isNotNull() & F.col("lat").isNotNull() & ~F.isnan("lon") & ~F.isnan("lat"))
    # Both sides of the pair join read these points; materialise them once.
    pairs = near_pairs(materialize(points, "place-points"), 100.0)
    return pairs.select("id_a", "id_b", F.col("key").alias("name"), "distance_m")


def merge_duplicate_places(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One record for each place of the default release, with the ids, names and contacts of all its duplicates."""
    from geolake.plans.duplicates import merge_places

    return merge_places(read_feature_table(spark, sf_dir, PLACES).where(F.col("release") == DEFAULT_RELEASE))


def link_places_to_buildings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The building that each place of the default release lies in, or else the nearest one, with the distance."""
    from geolake.operators.nearest import link_to_nearest

    places, buildings = (read_feature_table(spark, sf_dir, d).where(F.col("release") == DEFAULT_RELEASE) for d in (PLACES, BUILDINGS))
    return link_to_nearest(places, buildings)


def connect_boundary_segments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Administrative boundary lines joined into chains through shared end points."""
    from geolake.functions.geometry import line_endpoints
    from geolake.operators.components import connected_components

    admins = read_feature_table(spark, sf_dir, ADMINS).where(F.col("release") == DEFAULT_RELEASE)
    ends = admins.select("id", F.explode(line_endpoints("geometry")).alias("p")).select(
        "id", F.struct(F.col("p")[0].alias("x"), F.col("p")[1].alias("y")).alias("point")
    )
    # Each id is linked to the smallest id sharing an end point: a star per point, not all pairs.
    hub = ends.groupBy("point").agg(F.min("id").alias("hub"))
    edges = ends.join(hub, "point").select(F.col("id").alias("u"), F.col("hub").alias("v")).where(F.col("u") != F.col("v"))
    labels = connected_components(admins.select(F.col("id").alias("node")), edges)
    return labels.select(F.col("node").alias("id"), F.col("component").alias("chain_id"))


def cluster_place_hotspots(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Spatial clusters of places inside the default region: centre and size of each."""
    from geolake.plans.learning import place_hotspots

    return place_hotspots(read_feature_table(spark, sf_dir, PLACES))


def impute_building_height(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predicted heights for buildings of the default release that lack a usable one."""
    from geolake.plans.learning import impute_building_height as impute

    return impute(read_feature_table(spark, sf_dir, BUILDINGS))


def place_category_classifier(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predicted primary categories for named places of the default release without one."""
    from geolake.plans.learning import place_category_classifier as classify

    return classify(read_feature_table(spark, sf_dir, PLACES))


# ------------------------------------------------------------------ streaming


def stream_extract_buildings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Buildings of the default release inside the region, extracted by a file stream."""
    from geolake.streaming.jobs import single_file_pattern, stream_extract

    path = f"{sf_dir.rstrip('/')}/{BUILDINGS.name}.parquet"
    work = scratch_path(spark, "stream-extract")
    schema = spark.read.parquet(path).schema
    return stream_extract(spark, single_file_pattern(path), schema, f"{work}/out", f"{work}/checkpoint")


def stream_count_by_theme(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Running row counts per dataset inside the region over the three feature streams."""
    from geolake.streaming.jobs import default_sources
    from geolake.streaming.jobs import stream_count_by_theme as count_stream

    work = scratch_path(spark, "stream-count")
    return count_stream(spark, default_sources(spark, sf_dir), f"{work}/out", f"{work}/checkpoint")


def building_area_by_class(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Footprint area per building class inside the default region: count, total and median."""
    from geolake.plans.geometry_reports import footprint_area_by_class

    return footprint_area_by_class(read_feature_table(spark, sf_dir, BUILDINGS))


def regional_release_diff(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ids entering, leaving or changing in the default region's extract between the two releases.

    Each release is cut to the region first, so a feature that moves out of the
    region counts as removed and one that moves in as added: exactly the changes
    an incremental load of the regional tables has to apply.
    """
    from geolake.model import PREVIOUS_RELEASE
    from geolake.operators.bbox import filter_region
    from geolake.operators.quality import latest_version, release_diff as diff

    frames = []
    for dataset, df in _features(spark, sf_dir):
        old = latest_version(filter_region(df.where(F.col("release") == PREVIOUS_RELEASE), DEFAULT_REGION), keys=("id",))
        new = latest_version(filter_region(df.where(F.col("release") == DEFAULT_RELEASE), DEFAULT_REGION), keys=("id",))
        frames.append(diff(old, new).withColumn("theme", F.lit(dataset.theme)))
    return reports.union_all(frames).select("theme", "id", "change", "old_version", "new_version")


def stream_region_box_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Running feature counts per valid named region and dataset over the three feature streams."""
    from geolake.streaming.jobs import default_sources, stream_region_counts

    work = scratch_path(spark, "stream-regions")
    counts = stream_region_counts(spark, default_sources(spark, sf_dir), _regions(spark, sf_dir), f"{work}/out", f"{work}/checkpoint")
    return counts.select(F.col("region_id").cast("bigint"), "theme", "cnt")
