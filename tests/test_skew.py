"""Test skew-safe joins, scans and period lookups against brute force on small- and large-fleet plans."""

from datetime import datetime, timedelta
from random import Random

import pytest
from pyspark.sql.functions import col, count, desc, lit, pmod, spark_partition_id, when

from sunsieve.operators import ordering, periods, timeline
from sunsieve.operators.skew import Lookup, find_hot_keys, join_lookup
from tests.support import (
    LARGE_FLEET_SETTINGS,
    at,
    create_df,
    collect_sorted_rows,
    settings,
)

FACT_SCHEMA = "reading_id bigint, plant_id bigint, ts timestamp_ntz"
PERIOD_SCHEMA = (
    "rank bigint, plant_id bigint, start_ts timestamp_ntz, end_ts timestamp_ntz"
)


@pytest.fixture(params=[{}, LARGE_FLEET_SETTINGS], ids=["small", "huge"])
def either_plan(request, spark):
    with settings(spark, request.param):
        yield spark


def random_facts(num_rows, seed=0):
    rng = Random(seed)
    return [
        (
            reading_id,
            rng.choice([1, 1, 1, 2, 3]),
            at("00:00") + timedelta(hours=rng.randrange(400)),
        )
        for reading_id in range(num_rows)
    ]


def random_periods():
    rng = Random(2)
    rows = [
        (*fact, fact[2] + timedelta(hours=rng.choice([-1, 0, 1, 5, 30])))
        for fact in random_facts(80, seed=1)
    ]
    return [*rows, (-1, 2, at("2024-03-30 00:00"), datetime(9999, 1, 1))]


def covering(fact):
    return [
        rank
        for rank, plant_id, start, end in random_periods()
        if plant_id == fact[1] and start <= fact[2] <= end
    ]


def physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def largest_task_share(df):
    partition_sizes = [
        row["count"] for row in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_join_lookup_matches_plain_join(either_plan, how):
    facts_df = create_df(either_plan, FACT_SCHEMA, random_facts(100))
    lookup_df = create_df(
        either_plan,
        "plant_id bigint, tag string",
        [(1, "a"), (1, None), (2, "b"), (7, "c")],
    )
    assert collect_sorted_rows(
        join_lookup(facts_df, lookup_df, how=how)
    ) == collect_sorted_rows(facts_df.join(lookup_df, "plant_id", how))


def test_lookup_is_broadcast_only_within_threshold(spark):
    facts_df = create_df(spark, FACT_SCHEMA, random_facts(10))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1k"}):
        small_join_df, large_join_df = (
            join_lookup(facts_df, spark.range(size).toDF("plant_id"))
            for size in (10, 1000)
        )
        assert "BroadcastExchange" in physical_plan(small_join_df)
        assert "BroadcastExchange" not in physical_plan(large_join_df)


def test_small_input_expanded_by_join_or_explode_is_not_broadcast(spark, tmp_path):
    spark.range(1000, numPartitions=1).withColumn("key", lit(1)).write.parquet(
        f"{tmp_path}/tiny"
    )
    small_df = spark.read.parquet(f"{tmp_path}/tiny")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1m"}):
        assert Lookup(small_df).fits_broadcast
        assert not Lookup(
            small_df.join(small_df.toDF("other", "key"), "key")
        ).fits_broadcast
        assert not Lookup(
            small_df.selectExpr("*", "explode(sequence(1, 1000))")
        ).fits_broadcast


def test_salt_count_scales_with_key_frequency_and_skips_cold_keys(spark):
    key = when(col("id") < 500, -1).when(col("id") < 700, -2).otherwise(col("id"))
    with settings(spark, LARGE_FLEET_SETTINGS | {"spark.sql.shuffle.partitions": "10"}):
        salt_counts_df = find_hot_keys(
            spark.range(1000).select(key.alias("key")), ["key"]
        )
        assert collect_sorted_rows(salt_counts_df) == [(-2, 2), (-1, 5)]


def test_single_hot_plant_is_spread_across_partitions(spark):
    facts_df = spark.range(6000).select(
        col("id").alias("reading_id"), (col("id") * 0).alias("plant_id")
    )
    with settings(spark, LARGE_FLEET_SETTINGS | {"spark.sql.shuffle.partitions": "16"}):
        assert (
            largest_task_share(join_lookup(facts_df, spark.range(3).toDF("plant_id")))
            < 0.5
        )
        numbered_df = ordering.with_row_number(facts_df, ["plant_id"], ["reading_id"])
        assert largest_task_share(numbered_df.filter("row_no > 0")) < 0.3


def test_uniform_or_empty_input_has_no_hot_keys(spark):
    with settings(spark, LARGE_FLEET_SETTINGS):
        assert (
            find_hot_keys(
                spark.range(1000).select((col("id") % 50).alias("key")), ["key"]
            )
            is None
        )
        assert find_hot_keys(spark.range(0), ["id"]) is None


def test_row_number_supports_descending_order(either_plan):
    facts = random_facts(300)
    numbered_df = ordering.with_row_number(
        create_df(either_plan, FACT_SCHEMA, facts),
        ["plant_id"],
        [desc("ts"), "reading_id"],
    )
    assert collect_sorted_rows(numbered_df, "reading_id", "row_no") == [
        (
            reading_id,
            sum(p == plant_id and (t, -n) >= (ts, -reading_id) for n, p, t in facts),
        )
        for reading_id, plant_id, ts in facts
    ]


def test_new_ids_are_unique_and_increasing_within_plant(either_plan):
    facts_df = create_df(either_plan, FACT_SCHEMA, random_facts(300))
    rows = collect_sorted_rows(
        ordering.with_new_id(facts_df, 50, ["plant_id"], ["reading_id"]),
        "new_id",
        "plant_id",
        "reading_id",
    )
    assert len({new_id for new_id, _, _ in rows if new_id > 50}) == 300
    plant_reading_ids = [
        reading_id for _, plant_id, reading_id in rows if plant_id == 1
    ]
    assert plant_reading_ids == sorted(plant_reading_ids)


def test_join_periods_matches_brute_force(either_plan):
    facts = random_facts(200)
    joined_df = periods.join_periods(
        create_df(either_plan, FACT_SCHEMA, facts),
        create_df(either_plan, PERIOD_SCHEMA, random_periods()),
    )
    expected = sorted((fact[0], rank) for fact in facts for rank in covering(fact))
    assert collect_sorted_rows(joined_df, "reading_id", "rank") == expected


def test_covered_flag_matches_on_all_join_keys(either_plan):
    facts = random_facts(200)
    flagged_df = periods.with_covered_flag(
        create_df(either_plan, FACT_SCHEMA, facts).withColumn("label", lit(1)),
        create_df(either_plan, PERIOD_SCHEMA, random_periods()).withColumn(
            "label", pmod("rank", lit(2))
        ),
        ["plant_id", "label"],
    )
    expected = [(fact[0], any(rank % 2 for rank in covering(fact))) for fact in facts]
    assert collect_sorted_rows(flagged_df, "reading_id", "covered") == expected


def test_join_periods_has_inclusive_bounds_at_any_length_and_scans_readings_once(
    spark, tmp_path
):
    start = at("1969-12-31 23:59:30")
    tick = timedelta(microseconds=1)
    period_rows = [
        (exponent, exponent, start, start + 7**exponent * tick)
        for exponent in range(21)
    ]
    boundary_cases = [
        (n, ts)
        for n, _, _, end in period_rows
        for ts in (start - tick, start, end, end + tick)
    ]
    create_df(
        spark, FACT_SCHEMA, [(n, *case) for n, case in enumerate(boundary_cases)]
    ).write.parquet(f"{tmp_path}/in")
    joined_df = periods.join_periods(
        spark.read.parquet(f"{tmp_path}/in"),
        create_df(spark, PERIOD_SCHEMA, period_rows),
    )
    assert physical_plan(joined_df).count("FileScan") == 1
    assert collect_sorted_rows(joined_df, "reading_id") == [
        (n,) for n in range(len(boundary_cases)) if n % 4 in (1, 2)
    ]


def test_covering_period_count_and_top_rank_match_brute_force(either_plan):
    facts = random_facts(200)
    exclusive_end = col("end_ts") + lit(timedelta(microseconds=1))
    periods_df = create_df(either_plan, PERIOD_SCHEMA, random_periods()).withColumn(
        "stop_ts", exclusive_end
    )
    coverage_df = timeline.with_covering_periods(
        create_df(either_plan, FACT_SCHEMA, facts),
        periods_df,
        ["plant_id"],
        "reading_id",
    )
    expected = [
        (fact[0], len(covering(fact)), max(covering(fact), default=None))
        for fact in facts
    ]
    assert (
        collect_sorted_rows(coverage_df, "reading_id", "covering", "top_rank")
        == expected
    )


def test_merges_touching_and_transitively_overlapping_periods(either_plan):
    intervals = [
        "01:00 05:00",
        "02:00 03:00",
        "04:00 06:00",
        "06:00 07:00",
        "07:00:01 07:00:01",
        "09:00 08:00",
    ]
    rows = [
        (rank, 1, *map(at, interval.split())) for rank, interval in enumerate(intervals)
    ]
    merged_df = periods.merge_periods(
        create_df(either_plan, PERIOD_SCHEMA, rows), ["plant_id"], count("*")
    )
    assert collect_sorted_rows(merged_df) == [
        (1, at("01:00"), at("07:00"), 4),
        (1, at("07:00:01"), at("07:00:01"), 1),
    ]
