"""Detect fault patterns in the violation log to guide maintenance."""

from datetime import timedelta

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    arrow_udf,
    call_function,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    getbit,
    inline,
    lit,
    row_number,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from sunsieve.functions.numbers import integer_divide
from sunsieve.functions.times import week_start
from sunsieve.operators.kpis import severity_counts, with_reading_ts
from sunsieve.operators.periods import merge_periods
from sunsieve.operators.severity import ERROR
from sunsieve.operators.skew import Lookup

EPISODE_GAP = timedelta(minutes=30)
_MASK_BITS = 16


def rank_worst_sensors(
    violations: DataFrame, readings: DataFrame, top_n: int = 3
) -> DataFrame:
    """Return the ``top_n`` sensors per plant and week by error readings, then alarm readings."""
    sensor_week_key = ["plant_id", "week_start", "column_name"]
    rank_window = Window.partitionBy("plant_id", "week_start").orderBy(
        desc("error_readings"), desc("alarm_readings"), "column_name"
    )
    return (
        with_reading_ts(violations, readings)
        .withColumn("week_start", week_start(col("ts")))
        .select(*sensor_week_key, "severity", "reading_id")
        .distinct()
        .groupBy(*sensor_week_key)
        .agg(*severity_counts("error_readings", "alarm_readings"))
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= top_n)
        .select(
            "plant_id",
            "week_start",
            "place",
            "column_name",
            "error_readings",
            "alarm_readings",
        )
    )


def violation_episodes(
    violations: DataFrame, readings: DataFrame, max_gap: timedelta = EPISODE_GAP
) -> DataFrame:
    """Sessionize each sensor's violations into episodes, split on gaps longer than ``max_gap``."""
    sensor_key = ["plant_id", "column_name"]
    counts_by_ts = (
        with_reading_ts(violations, readings)
        .groupBy(*sensor_key, col("ts").alias("start_ts"))
        .agg(
            count("*").alias("violations"),
            count_distinct("reading_id").alias("readings"),
            count_if(col("severity") == ERROR).alias("errors"),
        )
    )
    return merge_periods(
        counts_by_ts.withColumn("end_ts", col("start_ts") + lit(max_gap)),
        sensor_key,
        *(F.sum(name).alias(name) for name in ("violations", "readings", "errors")),
        sized_like=violations,
    ).withColumn("end_ts", col("end_ts") - lit(max_gap))


def _build_co_failure_edges(failures: DataFrame, min_readings: int) -> DataFrame:
    """Return each ``sensor_no`` with the higher-numbered ``partners`` it frequently fails with.

    The sensors failing in a reading are packed into bitmasks, identical sets are aggregated, and
    the masks are summed bit by bit for each sensor. This avoids generating a row per sensor pair.
    """
    sensor_no = col("sensor_no")
    mask = col("mask")
    failure_sets = (
        failures.groupBy("plant_id", "reading_id")
        .agg(sort_array(collect_set(sensor_no)).alias("members"))
        .filter(size("members") > 1)
        .groupBy("plant_id", "members")
        .count()
    )
    offsets = transform(
        "members", lambda member: integer_divide(member, _MASK_BITS) * _MASK_BITS
    )
    bits = transform("members", lambda member: (member - col("offset")).cast("int"))
    packed_mask = aggregate(
        F.filter(bits, lambda bit: bit.between(0, _MASK_BITS - 1)),
        lit(0),
        lambda acc, bit: acc + call_function("shiftleft", lit(1), bit),
    )
    frequent_partners = [
        when(
            F.sum(getbit(mask, lit(bit)) * col("count")) >= min_readings,
            col("offset") + bit,
        )
        for bit in range(_MASK_BITS)
    ]
    return (
        failure_sets.withColumn("offset", explode(array_distinct(offsets)))
        .withColumn("mask", packed_mask)
        .select(
            "plant_id", "offset", mask, "count", explode("members").alias("sensor_no")
        )
        .groupBy("plant_id", sensor_no, "offset")
        .agg(array(*frequent_partners).alias("partners"))
        .select(
            "plant_id",
            sensor_no,
            F.filter("partners", lambda x: x > sensor_no).alias("partners"),
        )
        .filter(size("partners") > 0)
    )


def _find_connected_components(edges: list[dict]) -> list[dict]:
    """Run union-find on one plant's edges, labeling each component by its lowest sensor number."""
    parents: dict[int, int] = {}

    def find_root(sensor: int) -> int:
        while parents.setdefault(sensor, sensor) != sensor:
            parents[sensor] = parents[parents[sensor]]
            sensor = parents[sensor]
        return sensor

    for edge in edges:
        for partner in edge["partners"]:
            min_root, max_root = sorted(
                (find_root(edge["sensor_no"]), find_root(partner))
            )
            parents[max_root] = min_root
    return [{"sensor_no": sensor, "group_no": find_root(sensor)} for sensor in parents]


def find_co_failing_groups(violations: DataFrame, min_readings: int = 3) -> DataFrame:
    """Group sensors into the connected components of the co-failure graph.

    Spark reduces the log to edges between sensors that fail together in at least ``min_readings``
    readings. A plant's edge count is bounded by its sensor pairs regardless of log size, so a
    single task can compute its components.
    """
    name_window = Window.partitionBy("plant_id").orderBy("column_name")
    names = violations.select("plant_id", "column_name").distinct()
    sensors = Lookup(names.withColumn("sensor_no", row_number().over(name_window) - 1))
    failures = sensors.join(
        violations, ["plant_id", "column_name"], spread_by="violation_id"
    )

    @arrow_udf("array<struct<sensor_no: int, group_no: int>>")
    def label_components(plant_edges: pa.Array) -> pa.Array:
        member_type = pa.struct({"sensor_no": pa.int32(), "group_no": pa.int32()})
        return pa.array(
            [_find_connected_components(edges) for edges in plant_edges.to_pylist()],
            pa.list_(member_type),
        )

    components = (
        _build_co_failure_edges(failures, min_readings)
        .groupBy("plant_id")
        .agg(collect_list(struct("sensor_no", "partners")).alias("links"))
        .select("plant_id", inline(label_components("links")))
    )
    group_window = Window.partitionBy("plant_id", coalesce("group_no", "sensor_no"))
    return sensors.rows.join(components, ["plant_id", "sensor_no"], "left").select(
        "plant_id",
        "column_name",
        F.min("column_name").over(group_window).alias("group_name"),
        count("*").over(group_window).alias("group_size"),
    )
