"""Tests for shuffle volume when lookups are too large to broadcast."""

from collections import Counter

import pytest

from sunsieve.models.range_bounds import suggest_bounds
from sunsieve.operators import history
from sunsieve.operators.dedup import deduplicate_readings, with_kept_id
from sunsieve.operators.kpis import with_reading_ts
from sunsieve.operators.periods import join_periods
from sunsieve.operators.sensor_health import find_stuck_runs
from sunsieve.operators.skew import HOT_KEY_SETTING, Lookup
from tests.small_plant import CATALOG, RANGE_RULE, make_exclusion, reading
from tests.support import collect_sorted_rows, settings, table
from tests.test_plans import make_hourly_readings, find_plan_nodes

LARGE_LOOKUP_SETTINGS = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "1",
    "spark.sql.shuffle.partitions": "3",
}


@pytest.fixture(autouse=True)
def large_lookups(spark):
    with settings(spark, LARGE_LOOKUP_SETTINGS):
        yield


def count_shuffled_rows(df, column):
    """Count rows written by shuffles that include `column`. `df` must already have been executed."""
    shuffles = [
        node
        for node in find_plan_nodes(df, "Exchange")
        if f"{column}#" in str(node.output())
    ]
    return sum(
        node.metrics().apply("shuffleRecordsWritten").value() for node in shuffles
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_sparse_lookup_matches_plain_join_and_shuffles_few_fact_rows(spark, how):
    facts_df = spark.range(2000).selectExpr(
        "id AS reading_id", "nullif(id % 1000, 7) AS key"
    )
    lookup_df = spark.range(100).selectExpr("nullif(id % 50, 3) AS key", "id AS tag")
    joined_df = Lookup(lookup_df, sparse=True).join(facts_df, ["key"], how)
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        facts_df.join(lookup_df, "key", how)
    )
    assert 0 < count_shuffled_rows(joined_df, "reading_id") < 200


@pytest.mark.parametrize("key_type", ["int", "bigint"])
def test_sparse_lookup_matches_int_and_bigint_hot_keys(spark, key_type):
    facts_df = spark.range(100).selectExpr(
        "id AS reading_id", f"{key_type}(least(id, 9)) AS key"
    )
    lookup_df = spark.range(8, 12).selectExpr("id AS key", "id AS tag")
    with settings(spark, {HOT_KEY_SETTING: "1"}):
        joined_df = Lookup(lookup_df, sparse=True).join(facts_df, ["key"], "left")
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        facts_df.join(lookup_df, "key", "left")
    )


def test_deduplication_shuffles_only_readings_with_duplicate_timestamps(spark):
    deduplicated_df = deduplicate_readings(
        table(spark, "raw_readings", *make_hourly_readings(500), reading(500, "03:00"))
    )
    assert sorted(row["reading_id"] for row in deduplicated_df.collect()) == list(
        range(500)
    )
    assert count_shuffled_rows(deduplicated_df, "sensor_values") < 10


def test_timestamp_lookup_shuffles_only_readings_with_violations(spark):
    violations_df = table(spark, "violation_log", {"violation_id": 1, "reading_id": 3})
    joined_df = with_reading_ts(
        violations_df, table(spark, "raw_readings", *make_hourly_readings(500))
    )
    assert [row["ts"].hour for row in joined_df.collect()] == [3]
    assert count_shuffled_rows(joined_df, "ts") < 10


def test_incremental_deduplication_avoids_sort_merge_join(spark):
    incoming_df = table(
        spark, "raw_readings", reading(600, "03:00"), reading(601, "03:30")
    )
    stored_df = table(spark, "raw_readings", *make_hourly_readings(48))
    checkpointed_dfs, df_class = [], type(stored_df)
    original_checkpoint = df_class.checkpoint
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            df_class,
            "checkpoint",
            lambda df: checkpointed_dfs.append(df) or original_checkpoint(df),
        )
        result_df = with_kept_id(incoming_df, stored_df)
    assert collect_sorted_rows(result_df, "reading_id", "kept_id") == [
        (600, 3),
        (601, None),
    ]
    assert not any(find_plan_nodes(df, "SortMergeJoin") for df in checkpointed_dfs)


def test_history_classification_avoids_shuffling_trusted_readings(spark):
    rows = [
        row | {"row_status": "success"}
        for row in (*make_hourly_readings(500), reading(500, "03:00"))
    ]
    exclusion = make_exclusion(
        1, "10:00", "11:00", exclusion_type="Exclusión de periodo marcado"
    )
    readings_df = history.from_store(table(spark, "raw_readings", *rows))
    classified_df, _ = history.judge(readings_df, table(spark, "exclusions", exclusion))
    status_counts = Counter(row["standing"] for row in classified_df.collect())
    assert status_counts == {"trusted": 498, "purged": 2, "later_copy": 1}
    assert count_shuffled_rows(classified_df, "sensor_values") < 20


def test_covered_reading_is_shuffled_only_at_its_period_bin_size(spark):
    periods_df = table(spark, "exclusions", make_exclusion(1, "00:00", "19:00"))
    covered_df = join_periods(
        table(spark, "raw_readings", *make_hourly_readings(20)), periods_df
    )
    assert len(covered_df.collect()) == 20
    assert count_shuffled_rows(covered_df, "cell") < 60


@pytest.mark.parametrize("hot_rows", [1, 1000], ids=["hot", "ordinary"])
def test_histograms_are_shuffled_only_for_hot_plants(spark, monkeypatch, hot_rows):
    readings_df = table(spark, "raw_readings", *make_hourly_readings(48))
    checkpointed_dfs, df_class = [], type(readings_df)
    original_checkpoint = df_class.checkpoint
    monkeypatch.setattr(
        df_class,
        "checkpoint",
        lambda df: checkpointed_dfs.append(df) or original_checkpoint(df),
    )
    with settings(spark, {HOT_KEY_SETTING: str(hot_rows)}):
        bounds_df = suggest_bounds(
            readings_df, table(spark, "sensor_catalog", *CATALOG)
        )
    assert (
        collect_sorted_rows(bounds_df, "suggested_max", "kept_count")
        == [(1, 24)] * 2 + [(99, 24)] * 2
    )
    assert any(count_shuffled_rows(df, "daytime") for df in checkpointed_dfs) == (
        hot_rows == 1
    )


def test_stuck_sensor_detection_shuffles_readings_once(spark, monkeypatch):
    readings_df = table(spark, "raw_readings", *make_hourly_readings(50))
    checkpointed_dfs, df_class = [], type(readings_df)
    original_checkpoint = df_class.checkpoint
    monkeypatch.setattr(
        df_class,
        "checkpoint",
        lambda df: checkpointed_dfs.append(df) or original_checkpoint(df),
    )
    rules_df = table(spark, "validation_rules", RANGE_RULE)
    stuck_runs_df = find_stuck_runs(
        readings_df, rules_df, table(spark, "sensor_catalog", *CATALOG)
    )
    assert collect_sorted_rows(
        stuck_runs_df, "sensor_pos", "readings", "stuck_value"
    ) == [(2, 50, 99)]
    assert (
        sum(count_shuffled_rows(df, "sensor_values") for df in checkpointed_dfs) <= 51
    )
