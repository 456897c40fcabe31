"""Range joins between timestamps and periods that avoid a Cartesian product.

A period has ``plant_id``, ``start_ts`` and ``end_ts``. Both bounds are inclusive, and a period
that ends before it starts is empty. A fact has ``plant_id``, ``ts`` and ``reading_id``.
"""

from bisect import bisect_right
from collections.abc import Sequence
from datetime import datetime
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    call_function,
    coalesce,
    col,
    explode,
    lit,
    sequence,
    when,
)

from sunsieve.functions.times import micros_between, moment
from sunsieve.operators.ordering import with_running_aggregates, max_before
from sunsieve.operators.skew import Lookup

PLANT_DAY_KEY = ["plant_id", "day"]
# Time is binned into cells of 2 ** scale microseconds, from about a minute to about seventy years.
_SCALES = (26, 31, 36, 41, 46, 51)
_CELLS_PER_PERIOD = 32


def with_day(facts: DataFrame) -> DataFrame:
    """Add ``day``, the date of ``ts``."""
    return facts.withColumn("day", col("ts").cast("date"))


def to_point_periods(facts: DataFrame) -> DataFrame:
    """Convert fact timestamps to zero-length periods with no ``plant_id``."""
    return facts.select(col("ts").alias("start_ts"), col("ts").alias("end_ts"))


class Dates:
    """The ISO dates that overlap any given period. Collects only one row per start date."""

    def __init__(self, periods: DataFrame):
        start_date, end_date = (
            col(name).cast("date") for name in ("start_ts", "end_ts")
        )
        spans = (
            periods.filter("start_ts <= end_ts")
            .groupBy(start_date)
            .agg(F.max(end_date))
        )
        iso_spans = sorted(
            spans.select(*(spans[n].cast("string") for n in range(2))).collect()
        )
        self._firsts = [start for start, _ in iso_spans]
        self._reach = ["", *accumulate((end for _, end in iso_spans), max)]

    @classmethod
    def of(cls, facts: DataFrame) -> "Dates":
        """Build the set of dates from fact timestamps."""
        return cls(to_point_periods(facts))

    def __contains__(self, day: str) -> bool:
        return day <= self._reach[bisect_right(self._firsts, day)]

    def __bool__(self) -> bool:
        return bool(self._firsts)


def merge_periods(
    periods: DataFrame,
    keys: Sequence[str],
    *aggregates: Column,
    tiebreak: Sequence[str] = (),
    sized_like: DataFrame | None = None,
) -> DataFrame:
    """Transitively merge the periods in each group that overlap or share an endpoint.

    ``aggregates`` are computed over the members of each merged period. ``tiebreak`` orders
    periods with the same start time.
    """
    starts_island = col("reach").isNull() | (col("start_ts") > col("reach"))
    island_start_ts = when(starts_island, col("start_ts"))
    islands = with_running_aggregates(
        periods.filter(col("start_ts") <= col("end_ts")),
        keys,
        ["start_ts", *tiebreak],
        {"reach": max_before(col("end_ts"))},
        {"opened": max_before(island_start_ts)},
        sized_like=sized_like,
    )
    return islands.groupBy(
        *keys, coalesce(island_start_ts, "opened").alias("start_ts")
    ).agg(F.max("end_ts").alias("end_ts"), *aggregates)


def with_covered_flag(
    facts: DataFrame, periods: DataFrame, keys: Sequence[str] = ("plant_id",)
) -> DataFrame:
    """Add ``covered``: whether the fact falls within a period with the same ``keys``.

    Facts and period starts are sorted together, and each fact is compared with the running maximum
    end time. The cost per fact is therefore independent of period count, length and overlap.
    """
    starts = periods.select(
        *keys, col("start_ts").alias("ts"), col("end_ts").alias("until")
    )
    events = with_running_aggregates(
        facts.unionByName(starts.dropna(subset="until"), allowMissingColumns=True),
        keys,
        ["ts", asc_nulls_first("reading_id")],
        {"reach": max_before(col("until"))},
    )
    is_covered = coalesce(col("reach") >= col("ts"), lit(False))
    return events.filter(col("until").isNull()).select(
        *facts.columns, is_covered.alias("covered")
    )


def _time_cell(ts_col: str, scale: Column | int) -> Column:
    micros = micros_between(moment(datetime(1970, 1, 1)), col(ts_col))
    return call_function("shiftright", micros, lit(scale))


def join_periods(facts: DataFrame, periods: DataFrame) -> DataFrame:
    """Range-join facts to periods, returning one row per fact and covering period.

    Each period is indexed by the time cells it overlaps, at the finest scale that yields few cells.
    Each fact probes its own cell at every scale, so it is compared only with periods that cover it
    or have an endpoint nearby. If the facts must be shuffled, uncovered ones are dropped first.
    """
    scale = coalesce(
        *(
            when(
                _time_cell("end_ts", scale) - _time_cell("start_ts", scale)
                <= _CELLS_PER_PERIOD,
                scale,
            )
            for scale in _SCALES[:-1]
        ),
        lit(_SCALES[-1]),
    )
    cells = sequence(
        _time_cell("start_ts", col("scale")), _time_cell("end_ts", col("scale"))
    )
    valid_periods = periods.filter("start_ts <= end_ts")
    periods_by_cell = valid_periods.withColumn("scale", scale).withColumn(
        "cell", explode(cells)
    )
    lookup = Lookup(periods_by_cell, sparse=True)

    def explode_cells(df: DataFrame) -> DataFrame:
        at_all_scales = df.withColumn("scale", explode(lit(list(_SCALES))))
        return at_all_scales.withColumn("cell", _time_cell("ts", col("scale")))

    probe_facts = (
        facts
        if lookup.fits_broadcast
        else with_covered_flag(facts, valid_periods).filter("covered")
    )
    return (
        lookup.join(
            explode_cells(probe_facts),
            ["plant_id", "scale", "cell"],
            sized_like=explode_cells(facts),
        )
        .filter("ts >= start_ts AND ts <= end_ts")
        .drop("scale", "cell", "covered")
    )
