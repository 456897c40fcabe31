"""Plant registry, sensor catalog inference and header drift detection."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_size,
    array_union,
    coalesce,
    col,
    collect_list,
    concat_ws,
    explode,
    get,
    lit,
    map_from_entries,
    map_keys,
    map_values,
    min_by,
    nullif,
    posexplode,
    sequence,
    struct,
    transform,
    try_element_at,
    when,
)

from sunsieve.functions.numbers import SENSOR_TYPE, value_at
from sunsieve.functions.text import plant_slug, sanitize_name, trim
from sunsieve.operators.csv_scan import CsvScan, filter_csv_files
from sunsieve.operators.skew import join_lookup
from sunsieve.sources.landing import Landing

UNNAMED_PLANT = "Sin Nombre"
SENSOR_KEY = ["plant_id", "sensor_pos"]


def _plant_name() -> Column:
    return coalesce("plant_name", lit(UNNAMED_PLANT))


def _non_empty_plant_code() -> Column:
    return nullif("plant_code", lit(""))


def plant_code() -> Column:
    """Return the plant's code, falling back to a slug of its name."""
    return coalesce(_non_empty_plant_code(), plant_slug(_plant_name()))


def get_plant_folders(plants: DataFrame) -> DataFrame:
    """Return the ``folder`` of each plant whose code is a portable directory name."""
    folders = plants.select("plant_id", plant_code().alias("folder"))
    return folders.filter(col("folder").rlike(r"\A[A-Za-z0-9_-]+\z"))


def build_plant_registry(plants: DataFrame) -> DataFrame:
    """Fill missing plant fields with a default name, a derived code and an empty email list."""
    return plants.select(
        "plant_id",
        _plant_name().alias("plant_name"),
        plant_code().alias("plant_code"),
        _non_empty_plant_code().isNull().alias("code_derived"),
        coalesce("emails", array()).alias("emails"),
    )


def join_plant_metrics(plants: DataFrame, *metric_dfs: DataFrame) -> DataFrame:
    """Left-join the plant IDs to DataFrames that each have at most one row per plant."""
    combined = plants.select("plant_id")
    for metric_df in metric_dfs:
        combined = combined.join(metric_df, "plant_id", "left")
    return combined


def explode_sensor_values(readings: DataFrame, sensors: DataFrame) -> DataFrame:
    """Join each reading to its plant's ``sensors`` rows and add each sensor's ``value``."""
    value = value_at(col("sensor_values"), col("sensor_pos"))
    return join_lookup(readings, sensors).withColumn("value", value)


def to_wide_readings(
    readings: DataFrame, catalog: DataFrame, plant_id: int
) -> DataFrame:
    """Return one plant's readings in wide format, with one named column per sensor."""
    plant_filter = col("plant_id") == plant_id
    sensors = sorted(
        catalog.filter(plant_filter).select("sensor_pos", "column_name").collect()
    )
    values = [
        value_at(col("sensor_values"), lit(pos)).alias(name) for pos, name in sensors
    ]
    return readings.filter(plant_filter).select("reading_id", "ts", *values)


def _first_file_per_plant(files: DataFrame) -> DataFrame:
    first_file = min_by(struct("*"), "file_path").alias("file")
    return files.groupBy("plant_id").agg(first_file).select("file.*")


def _sample_files(landing: Landing, plants: DataFrame) -> DataFrame:
    """Return each plant's first CSV with a header, scanning the rest only if the first is blank."""
    non_empty_files = filter_csv_files(landing.files()).filter(col("size_bytes") > 0)
    candidates = join_lookup(
        non_empty_files, plants.select("plant_id"), spread_by="file_id"
    )
    scanned = CsvScan(landing, _first_file_per_plant(candidates)).files()
    headerless_plants = scanned.filter(col("header").isNull()).select("plant_id")
    if not headerless_plants.isEmpty():
        fallback_files = join_lookup(candidates, headerless_plants, spread_by="file_id")
        scanned = scanned.unionByName(CsvScan(landing, fallback_files).files())
    return _first_file_per_plant(scanned.filter(col("header").isNotNull()))


def infer_catalogs(landing: Landing, plants: DataFrame) -> DataFrame:
    """Infer each plant's sensor catalog from its first CSV file that has a header.

    ``column_name`` is the sanitized ``label``, suffixed with its position if it duplicates an
    earlier name.
    """
    fields = posexplode(transform("header", trim)).alias("sensor_pos", "label")
    position = col("sensor_pos").cast("bigint")
    is_duplicate_name = position > F.min(position).over(
        Window.partitionBy("plant_id", "name")
    )
    return (
        _sample_files(landing, plants)
        .select("plant_id", "file_path", fields)
        .filter(position > 0)
        .withColumn("name", sanitize_name(col("label")))
        .select(
            "plant_id",
            position.alias("sensor_pos"),
            concat_ws("_", "name", when(is_duplicate_name, position)).alias(
                "column_name"
            ),
            lit(SENSOR_TYPE).alias("data_type"),
            "label",
            "file_path",
        )
    )


def header_drift(files: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the header positions that differ from the plant's catalog, with the type of drift."""
    catalog_names = catalog.groupBy("plant_id").agg(
        map_from_entries(collect_list(struct("sensor_pos", "column_name"))).alias(
            "names"
        )
    )
    position = col("sensor_pos")
    expected = col("expected_name")
    found = col("found_name")
    header_positions = sequence(lit(0), array_size("header").cast("bigint") - 1)
    drift = (
        when(found.isNull(), "missing")
        .when(expected.isNull(), "extra")
        .when(array_contains(map_values("names"), found), "moved")
        .otherwise("renamed")
    )
    return (
        join_lookup(
            files.filter(col("header").isNotNull()), catalog_names, spread_by="file_id"
        )
        .withColumn(
            "sensor_pos", explode(array_union(header_positions, map_keys("names")))
        )
        .filter(position > 0)
        .withColumn("expected_name", try_element_at("names", position))
        .withColumn(
            "found_name", sanitize_name(trim(get("header", position.try_cast("int"))))
        )
        .filter(~expected.eqNullSafe(found))
        .select("file_id", position, "plant_id", expected, found, drift.alias("drift"))
    )
