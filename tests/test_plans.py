"""Tests for the scans and shuffles in the main jobs' physical plans, with auto-broadcast off."""

from datetime import timedelta
from sunsieve.operators.dedup import prune_to_arrival_dates
from sunsieve.operators.skew import HOT_KEY_SETTING
from sunsieve.plans.validating import validate_pending
from sunsieve.streaming.batches import deduplicate_readings
from tests.small_plant import AS_OF, PLANT, reading
from tests.support import LARGE_FLEET_SETTINGS, at, settings, table

NO_BROADCASTS = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def walk_plan(plan):
    yield plan
    for i in range(plan.children().size()):
        yield from walk_plan(plan.children().apply(i))


def find_plan_nodes(df, name_prefix):
    plan = df._jdf.queryExecution().executedPlan()
    return [node for node in walk_plan(plan) if node.nodeName().startswith(name_prefix)]


def make_hourly_readings(count):
    return [
        reading(i, str(at("00:00") + timedelta(hours=i)), 1, 99) for i in range(count)
    ]


def test_validation_shuffles_sensor_values_twice(spark, warehouse_of, monkeypatch):
    warehouse = warehouse_of(**PLANT, raw_readings=make_hourly_readings(50))
    materialized_dfs = []
    df_class = type(spark.range(0))
    original_checkpoint = df_class.checkpoint
    original_write = df_class.write.fget
    monkeypatch.setattr(
        df_class,
        "checkpoint",
        lambda df: materialized_dfs.append(df) or original_checkpoint(df),
    )
    monkeypatch.setattr(
        df_class,
        "write",
        property(lambda df: materialized_dfs.append(df) or original_write(df)),
    )
    with settings(spark, NO_BROADCASTS | {HOT_KEY_SETTING: "1"}):
        warehouse.apply(validate_pending, AS_OF)
        shuffles = [
            node
            for result_df in materialized_dfs
            for node in find_plan_nodes(result_df, "Exchange")
        ]
    assert sum("sensor_values" in node.output().toString() for node in shuffles) == 2


def test_outlier_timestamp_does_not_trigger_scan_of_intervening_dates(
    spark, warehouse_of
):
    warehouse = warehouse_of()
    with settings(spark, LARGE_FLEET_SETTINGS | {"spark.sql.shuffle.partitions": "31"}):
        warehouse.apply(
            deduplicate_readings,
            AS_OF,
            table(spark, "raw_readings", *make_hourly_readings(72)),
        )
    with settings(spark, NO_BROADCASTS):
        late_readings = [reading(100, "1970-01-01"), reading(101, "2024-03-21 10:00")]
        pruned_df = prune_to_arrival_dates(
            warehouse.tables["raw_readings"],
            table(spark, "raw_readings", *late_readings),
        )
        assert len(pruned_df.collect()) == 24
    scan_metrics = [
        node.metrics().apply("numOutputRows")
        for node in find_plan_nodes(pruned_df, "Scan parquet")
    ]
    assert sum(metric.value() for metric in scan_metrics) == 24
