"""Stateful streams that use Spark's state store and write only updated rows.

Neither uses a watermark or timeout: logger data can arrive weeks late, and plants can be inactive
for months. State is limited to one small row per plant and day, or per plant.
"""

from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, when, window, zeroifnull
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from sunsieve.operators.activity import (
    IDLE_METRICS,
    active_run,
    history_rows,
    latest_runs,
)
from sunsieve.operators.inventory import INVENTORY_KEY, day_totals
from sunsieve.plans.loading import add_to_inventory
from sunsieve.sources.warehouse import Step
from sunsieve.streaming.runner import StreamRunner


def loaded_days(readings: DataFrame) -> DataFrame:
    """Compute a stream's running ``daily_inventory`` using one-day event-time windows."""
    daily_df = readings.groupBy("plant_id", window("ts", "1 day")).agg(*day_totals())
    return daily_df.withColumn("inventory_date", col("window.start").cast("date")).drop(
        "window"
    )


def record_loaded_days(step: Step, totals: DataFrame, stream: str) -> None:
    """Add the delta between a stream's current and last recorded totals to the inventory."""
    join_keys = [*INVENTORY_KEY, "stream"]
    totals = totals.withColumn("stream", lit(stream))
    previous_df = step.current("streamed_days", totals).withColumnRenamed(
        "row_total", "counted"
    )
    delta = col("row_total") - zeroifnull("counted")
    add_to_inventory(
        step, totals.join(previous_df, join_keys, "left").withColumn("row_total", delta)
    )
    step.revise("streamed_days", totals)


def stream_inventory(
    runner: StreamRunner, readings: DataFrame, name: str = "main"
) -> StreamingQuery:
    """Start a stream that updates ``load_control`` for the plants and days in each batch."""
    return runner.start(
        loaded_days(readings), record_loaded_days, name, name=name, stateful=True
    )


class _Activity(NamedTuple):
    """A plant's latest run, plus its latest active run and metrics. Run number 0 means no run."""

    run_id: int
    run_number: int
    last_active_run: int
    last_active: str
    error_count: int
    alarm_count: int
    cadence: str
    excluded_minutes: int

    def after(self, run: NamedTuple) -> "_Activity":
        run_number = self.run_number + 1
        if run.files_count <= 0:
            return self._replace(run_id=run.run_id, run_number=run_number)
        metrics = (getattr(run, name) for name in IDLE_METRICS)
        return _Activity(run.run_id, run_number, run_number, run.run_at, *metrics)


_ACTIVITY_SCHEMA = (
    "run_id bigint, run_number bigint, last_active_run bigint, last_active string, "
    "error_count bigint, alarm_count bigint, cadence string, excluded_minutes bigint"
)


def _update_plant_state(
    key: tuple, frames: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Apply a plant's new runs to its state. Groups are small, with one row per fleet run."""
    runs_pdf = pd.concat(frames).sort_values("run_id")
    activity = _Activity(**runs_pdf["recorded"].iloc[0])
    updates = []
    if state.exists and _Activity(*state.get).run_number >= activity.run_number:
        activity = _Activity(*state.get)
    for run in runs_pdf.itertuples():
        if not activity.run_number or run.run_id > activity.run_id:
            activity = activity.after(run)
            updates.append((*key, run.run_at, *activity))
    if updates:
        state.update(tuple(activity))
        yield pd.DataFrame(updates, columns=["plant_id", "run_at", *_Activity._fields])


def _without_nulls(defaults: dict[str, int | str]) -> list[Column]:
    """Fill nulls with defaults so pandas does not cast integers to float and lose precision."""
    spark_types = {int: "long", str: "string"}
    return [
        coalesce(col(name).cast(spark_types[type(default)]), lit(default)).alias(name)
        for name, default in defaults.items()
    ]


def plant_activity(runs_df: DataFrame, recorded_df: DataFrame) -> DataFrame:
    """Build history rows from a stream of runs, which must arrive in ``run_id`` order per plant.

    Each plant resumes from its stream state, or from its row in ``recorded_df`` if that is more
    recent. Runs already covered by either are skipped.
    """
    state_defaults = {
        "run_id": 0,
        "run_number": 0,
        "last_active_run": 0,
        "last_active": "",
    } | IDLE_METRICS
    run_defaults = {"run_id": 0, "run_at": "", "files_count": 0} | IDLE_METRICS
    updates_df = (
        runs_df.select("plant_id", struct(*_without_nulls(run_defaults)).alias("run"))
        .join(recorded_df, "plant_id", "left")
        .select(
            "plant_id",
            "run.*",
            struct(*_without_nulls(state_defaults)).alias("recorded"),
        )
        .groupBy("plant_id")
        .applyInPandasWithState(
            _update_plant_state,
            f"plant_id bigint, run_at string, {_ACTIVITY_SCHEMA}",
            _ACTIVITY_SCHEMA,
            "update",
            GroupStateTimeout.NoTimeout,
        )
    )
    last_active = active_run(
        col("last_active_run"), col("last_active").try_cast("timestamp_ntz")
    )
    activity_df = updates_df.withColumn(
        "active", when(col("last_active_run") > 0, last_active)
    )
    return history_rows(
        activity_df.withColumn("run_at", col("run_at").cast("timestamp_ntz"))
    )


def record_activity(step: Step, rows: DataFrame) -> None:
    """Append rows to the run history and upsert ``latest_runs`` for the affected plants."""
    step.revise("latest_runs", latest_runs(step.append("run_history", rows)))


def stream_activity(
    runner: StreamRunner, runs_df: DataFrame, name: str = "main"
) -> StreamingQuery:
    """Start a stream that updates plant activity and the run history as run events arrive."""
    history_df = plant_activity(runs_df, runner.warehouse.tables["latest_runs"])
    return runner.start(history_df, record_activity, name=name, stateful=True)
