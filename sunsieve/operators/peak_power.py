"""Resolve a plant's peak power from its base value and overrides in operator forms.

Any form overrides the base value during its period, regardless of its flag, and the most recently
submitted form takes precedence. Power changes and zero-length periods stay in effect after their
end time. A blank power is stored as 0 and therefore sets 0 kW, unless ``ignore_zero`` is set.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, lit, max_by, struct, when

from sunsieve.functions.times import moment
from sunsieve.operators.skew import join_lookup
from sunsieve.operators.timeline import with_covering_periods

POWER_CHANGE_PREFIX = "Modificación"


def _base_power(params: DataFrame) -> DataFrame:
    latest = max_by(struct("peak_kw", "created_at"), "param_id")
    return params.groupBy("plant_id").agg(latest.alias("base"))


def _overrides(exclusions: DataFrame, ignore_zero: bool) -> DataFrame:
    is_open_ended = col("exclusion_type").startswith(POWER_CHANGE_PREFIX) | (
        col("start_ts") == col("end_ts")
    )
    candidates = exclusions.filter(col("peak_kw") != 0) if ignore_zero else exclusions
    return candidates.withColumns(
        {
            "stop_ts": when(is_open_ended, None).otherwise(col("end_ts")),
            "rank": struct("form_ts", "exclusion_id", "peak_kw"),
        }
    )


def _resolved_peak_kw() -> Column:
    return coalesce("top_rank.peak_kw", "base.peak_kw").alias("peak_kw")


def effective_peak_power(
    params: DataFrame, exclusions: DataFrame, as_of: datetime, ignore_zero: bool = False
) -> DataFrame:
    """Return the peak power at ``as_of`` and its source for each plant with a base value."""
    now = moment(as_of)
    active_overrides = (
        _overrides(exclusions, ignore_zero)
        .filter(
            (col("start_ts") <= now)
            & (col("stop_ts").isNull() | (col("stop_ts") > now))
        )
        .groupBy("plant_id")
        .agg(
            F.max("rank").alias("top_rank"),
            max_by("exclusion_type", "rank").alias("kind"),
        )
    )
    origin = when(col("top_rank").isNull(), "PARAMETRO_BASE").otherwise(
        concat(lit("EXCLUSION/MODIFICACION ("), "kind", lit(")"))
    )
    return (
        _base_power(params)
        .join(active_overrides, "plant_id", "left")
        .select(
            "plant_id",
            _resolved_peak_kw(),
            coalesce("top_rank.form_ts", "base.created_at").alias("modified_at"),
            origin.alias("origin"),
            "top_rank.exclusion_id",
        )
    )


def with_peak_power(
    readings: DataFrame,
    params: DataFrame,
    exclusions: DataFrame,
    ignore_zero: bool = False,
) -> DataFrame:
    """Add the peak power as of each reading's timestamp, dropping plants with no base value."""
    overrides = _overrides(exclusions, ignore_zero)
    with_overrides = with_covering_periods(
        readings, overrides, ["plant_id"], "reading_id"
    )
    return join_lookup(with_overrides, _base_power(params), sized_like=readings).select(
        *readings.columns, _resolved_peak_kw(), "top_rank.exclusion_id"
    )
