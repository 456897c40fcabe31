"""Check estimates and models against brute-force results, error bounds or held-out rows."""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import timedelta
from decimal import Decimal
from random import Random
from statistics import mean, pstdev

import numpy as np
import pytest
from pyspark.sql.functions import get, transform, xxhash64

from sunsieve.models import anomalies, range_bounds, sketches, sky
from sunsieve.models.daylight import DaylightModel
from sunsieve.queries import tuning
from sunsieve.sources.warehouse import open_tables
from tests.small_plant import CATALOG, reading
from tests.support import at, create_df, collect_sorted_rows, table


def make_readings_df(spark, rows, interval=timedelta(minutes=7)):
    readings = [
        reading(i, str(at("00:00") + i * interval), *values)
        for i, values in enumerate(rows)
    ]
    return table(spark, "raw_readings", *readings)


def group_sensor_values(readings_df, catalog_df, key_fn):
    positions_by_plant = defaultdict(list)
    for sensor in catalog_df.collect():
        positions_by_plant[sensor.plant_id].append(sensor.sensor_pos)
    groups = defaultdict(list)
    for row in readings_df.collect():
        for position, value in enumerate(row.sensor_values, 1):
            if position in positions_by_plant[row.plant_id] and value is not None:
                groups[(row.plant_id, position, *key_fn(row))].append(value)
    return groups


def clip_by_brute_force(values):
    retained, iterations = values, 0
    while iterations < 20:
        mean_value, max_deviation = mean(retained), 3 * pstdev(retained) + Decimal(
            "1e-6"
        )
        inliers = [
            value for value in retained if abs(value - mean_value) <= max_deviation
        ]
        if len(inliers) == len(retained):
            break
        retained, iterations = inliers, iterations + 1
    return len(values), len(retained), iterations, min(retained), max(retained)


def assert_bounds(readings_df, catalog_df, **options):
    groups = group_sensor_values(
        readings_df, catalog_df, lambda row: [6 <= row.ts.hour <= 17]
    )
    expected = sorted(
        (*key, *clip_by_brute_force(values)) for key, values in groups.items()
    )
    assert (
        collect_sorted_rows(
            range_bounds.suggest_bounds(readings_df, catalog_df, **options)
        )
        == expected
    )
    return expected


@pytest.fixture(params=["sample_fleet", "odd_fleet"])
def tables(request, spark):
    return open_tables(spark, request.getfixturevalue(request.param))


def test_bounds_distinguish_values_beyond_double_precision(spark):
    rows = [("1000000000000.00001", "-1234567890123.00001")] * 100
    rows += [("1000000000000.00005", "-1234567890123.00005"), (None, -(9 * 10**12))]
    readings_df = make_readings_df(spark, rows, timedelta(seconds=1))
    expected = assert_bounds(readings_df, table(spark, "sensor_catalog", *CATALOG))
    assert [row[4:6] for row in expected] == [(100, 1), (100, 2)]


def test_sigma_clipping_is_exact_within_buckets_and_stops_after_twenty_iterations(
    spark,
):
    rng = Random(0)
    rows = [(round(rng.paretovariate(1.5), 9), 0) for _ in range(300)]
    rows += [(None, 3**exponent) for exponent in range(26)] * 8
    readings_df = make_readings_df(spark, rows, timedelta(seconds=1))
    expected = assert_bounds(
        readings_df, table(spark, "sensor_catalog", *CATALOG), buckets=2
    )
    assert max(row[5] for row in expected) == 20


def assert_quantiles(readings_df, catalog_df):
    groups = group_sensor_values(readings_df, catalog_df, lambda row: [])
    estimates = collect_sorted_rows(sketches.sensor_quantiles(readings_df, catalog_df))
    assert [row[:3] for row in estimates] == sorted(
        (*key, len(group)) for key, group in groups.items()
    )
    for plant_id, position, count, *quantile_values in estimates:
        values = sorted(groups[plant_id, position])
        rank_tolerance = 0.002 * count + 1
        for quantile, value in zip(sketches.QUANTILES.values(), quantile_values):
            min_rank = bisect_left(values, value) + 1
            max_rank = bisect_right(values, value)
            assert min_rank <= max_rank
            assert (
                min_rank - rank_tolerance
                <= quantile * count
                <= max_rank + rank_tolerance
            )


def test_quantiles_preserve_values_beyond_double_precision(spark):
    rng = Random(0)
    rows = [
        (
            f"1000000000000.{i:013d}",
            f"{rng.randrange(99999)}.{rng.randrange(10**13):013d}",
        )
        for i in range(3000)
    ]
    assert_quantiles(
        make_readings_df(spark, rows), table(spark, "sensor_catalog", *CATALOG)
    )


def test_daylight_model_beats_clock_baseline_on_held_out_readings(spark, sample_fleet):
    predictions = tuning.learn_daylight_severity(spark, sample_fleet).collect()
    assert (
        len(predictions) == open_tables(spark, sample_fleet)["pending_readings"].count()
    )
    is_correct = [row.predicted == row.label for row in predictions if row.label]
    plant_metrics = (
        tuning.daylight_model_accuracy(spark, sample_fleet).dropna().collect()
    )
    assert sum(
        row.labelled * row.model_accuracy for row in plant_metrics
    ) == pytest.approx(sum(is_correct))
    assert sum(is_correct) > sum(
        row.labelled * row.clock_accuracy for row in plant_metrics
    )
    assert mean(is_correct) >= 0.95


def test_daylight_model_excludes_irradiance_from_features(spark):
    catalog_df = table(spark, "sensor_catalog", *CATALOG)
    plants_df = table(spark, "plants", {})
    model = DaylightModel(
        make_readings_df(spark, [(900, 40), (0, 10)] * 30), catalog_df, plants_df
    )
    held_out_readings = [
        reading(1, "23:00", 0, 40),
        reading(2, "23:00", 900, 40),
        reading(3, "12:00", 900, 10),
        reading(4, "12:00") | {"plant_id": 7},
    ]
    predictions_df = model.predict(table(spark, "raw_readings", *held_out_readings))
    assert collect_sorted_rows(predictions_df, "reading_id", "label", "predicted") == [
        (1, "alarm", "error"),
        (2, "error", "error"),
        (3, "error", "alarm"),
        (4, None, "error"),
    ]


def test_day_profiles_ignore_implausible_values_and_incomplete_days(spark):
    irradiance_by_time = {
        "06:00": 10,
        "08:59": 30,
        "07:00": -999,
        "09:00": 0,
        "12:00": 1500,
        "17:59": 5,
        "18:00": 9,
    }
    rows = [
        reading(i, time, value)
        for i, (time, value) in enumerate(irradiance_by_time.items())
    ]
    readings_df = table(
        spark, "raw_readings", *rows, reading(9, "2024-03-01 12:00", 800)
    )
    profiles_df = sky.build_day_profiles(
        readings_df, table(spark, "sensor_catalog", *CATALOG), table(spark, "plants")
    )
    assert collect_sorted_rows(profiles_df, *sky.PROFILE_HOURS) == [(20, 0, 1500, 5)]


def test_sky_clusters_are_compact_and_deterministic(spark, sample_fleet):
    clustered_df = tuning.cluster_irradiance_days(spark, sample_fleet)
    rows = np.array(collect_sorted_rows(clustered_df, *sky.PROFILE_HOURS, "cluster_no"))
    points = rows[:, :4]
    labels = rows[:, 4].astype(int)
    centroids = np.array(
        [points[labels == cluster_no].mean(axis=0) for cluster_no in range(4)]
    )
    nearest_cluster = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    assert (nearest_cluster == labels).mean() >= 0.98
    assert ((points - centroids[labels]) ** 2).sum() <= (
        (points - points.mean(axis=0)) ** 2
    ).sum() / 2
    assert collect_sorted_rows(
        sky.cluster_days(clustered_df.drop("cluster_no").repartition(5))
    ) == collect_sorted_rows(clustered_df)


def test_four_distinct_profiles_produce_four_clusters(spark):
    profile_rows = [
        (0.0, 0.0, 0.0, irradiance) for irradiance in [0.0] * 50 + [0.001, 1.0, 1500.0]
    ]
    profiles_df = create_df(
        spark, ", ".join(f"{name} double" for name in sky.PROFILE_HOURS), profile_rows
    )
    assert collect_sorted_rows(
        sky.cluster_days(profiles_df).select("cluster_no").distinct()
    ) == [
        (0,),
        (1,),
        (2,),
        (3,),
    ]


def test_detects_only_injected_anomalies(spark):
    rng, rows = Random(0), []
    for _ in range(4500):
        irradiance = rng.uniform(0, 1000)
        values = [
            irradiance,
            1.1 * irradiance,
            20 + 0.03 * irradiance,
            0.01 * irradiance,
        ]
        noisy_values = [
            round(value + rng.gauss(0, noise_std), 2)
            for value, noise_std in zip(values, [9, 9, 1, 0.1])
        ]
        rows.append([None if rng.random() < 0.01 else value for value in noisy_values])
    rows[10], rows[20], rows[30], rows[40] = (
        [900, 990, 21, 9],
        [100, 110, 23, 1e12],
        [],
        [None, 5],
    )
    catalog_rows = [
        {"sensor_pos": position, "column_name": f"s{position}"}
        for position in range(1, 6)
    ]
    anomalies_df = anomalies.find_anomalies(
        make_readings_df(spark, rows), table(spark, "sensor_catalog", *catalog_rows)
    )
    assert collect_sorted_rows(
        anomalies_df, "reading_id", "column_name", "expected_value"
    ) == [
        (10, "s3", pytest.approx(47, abs=1)),
        (20, "s4", pytest.approx(1, abs=0.2)),
    ]


@pytest.mark.parametrize("n_readings", [6, 20, 49])
def test_detects_anomaly_in_short_history(spark, n_readings):
    rng = Random(n_readings)
    rows = [[rng.randrange(1000), rng.randrange(15, 30)] for _ in range(n_readings)]
    rows[3][1] = -999
    anomalies_df = anomalies.find_anomalies(
        make_readings_df(spark, rows), table(spark, "sensor_catalog", *CATALOG)
    )
    assert collect_sorted_rows(anomalies_df, "reading_id", "sensor_pos") == [(3, 2)]


def test_detects_spikes_in_sample_fleet_with_few_false_positives(
    spark, sample_fleet, tmp_path
):
    tables = open_tables(spark, sample_fleet)
    is_injected = (xxhash64("reading_id") % 200 == 0) & get(
        "sensor_values", 0
    ).isNotNull()
    # Inject synthetic spikes into the first sensor.
    spike = is_injected.cast("int") * 50_000
    spiked_values = transform(
        "sensor_values", lambda value, i: value + (i == 0).cast("int") * spike
    )
    readings_df = tables["validated_readings"]
    spiked_df = readings_df.withColumn("sensor_values", spiked_values).to(
        readings_df.schema
    )
    spiked_df.write.parquet(f"{tmp_path}/raw_readings.parquet")
    tables["sensor_catalog"].write.parquet(f"{tmp_path}/sensor_catalog.parquet")
    flagged_ids = set(
        collect_sorted_rows(
            tuning.learn_sensor_anomalies(spark, str(tmp_path)), "reading_id"
        )
    )
    assert (
        set()
        < set(collect_sorted_rows(readings_df.filter(is_injected), "reading_id"))
        <= flagged_ids
    )
    assert len(flagged_ids) < 0.1 * readings_df.count()


def test_find_anomalies_limits_arrow_batch_size(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "2")
    readings_df = table(session, "raw_readings", reading(1, "10:00", 1, 2))
    anomalies.find_anomalies(readings_df, table(session, "sensor_catalog", *CATALOG))
    assert session.conf.get("spark.sql.execution.arrow.maxBytesPerBatch") == str(
        6 << 20
    )
