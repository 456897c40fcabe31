"""Count the overlapping periods at each timestamp and find the highest-ranked one.

A period is the half-open interval [``start_ts``, ``stop_ts``), open-ended if ``stop_ts`` is null,
with a ``rank`` that is unique within its group. Starts and stops are the edges of a timeline. Facts
are sorted into it (a sweep line), so the cost does not depend on how many periods overlap.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    asc_nulls_last,
    call_function,
    ceil,
    col,
    explode,
    inline,
    lit,
    log2,
    sequence,
    struct,
    when,
    zeroifnull,
)

from sunsieve.operators.ordering import with_running_aggregates, max_before, sum_before
from sunsieve.operators.skew import join_lookup
from sunsieve.session import materialize


def _shift_right(value: Column, n_bits: Column) -> Column:
    return call_function("shiftright", value, n_bits)


def _levels_up_to(length: Column) -> Column:
    return explode(sequence(lit(0), ceil(log2(length)).cast("int"))).alias("level")


def _top_rank_per_edge(edges: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the highest ``rank`` among the periods open just after each numbered edge.

    As in a segment tree, each period's edge range is split into aligned power-of-two blocks, and
    each edge joins only to the blocks that contain it: O(n log n) rows for n periods.
    """
    edge_ranges = edges.groupBy(*keys, "rank").agg(
        F.min("edge_no").alias("opens"), F.max("edge_no").alias("closes")
    )
    low = _shift_right(col("opens") - 1, col("level")) + 1
    high = _shift_right(col("closes"), col("level"))
    boundary_blocks = array(when(low % 2 == 1, low), when(high % 2 == 1, high - 1))
    blocks = (
        edge_ranges.select("*", _levels_up_to(col("closes") - col("opens")))
        .filter(low < high)
        .withColumn("block_no", explode(array_compact(boundary_blocks)))
        .groupBy(*keys, "level", "block_no")
        .agg(F.max("rank").alias("rank"))
    )
    probes = edges.select(
        *keys, "ts", "edge_no", "covering", _levels_up_to(col("edge_no"))
    )
    probes = probes.withColumn("block_no", _shift_right(col("edge_no"), col("level")))
    return (
        join_lookup(
            probes, blocks, [*keys, "level", "block_no"], "left", spread_by="edge_no"
        )
        .groupBy(*keys, "ts", "edge_no", "covering")
        .agg(F.max("rank").alias("top_rank"))
    )


def _build_timeline(periods: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the ``state`` in effect from each period start or stop until the next one."""
    endpoints = array(
        struct(col("start_ts").alias("ts"), lit(1).alias("change")),
        struct(col("stop_ts").alias("ts"), lit(-1).alias("change")),
    )
    non_empty = periods.filter(
        col("stop_ts").isNull() | (col("start_ts") < col("stop_ts"))
    )
    edges = with_running_aggregates(
        non_empty.select(*keys, "rank", inline(endpoints)),
        keys,
        [asc_nulls_last("ts"), "rank"],
        {"edges_before": sum_before(lit(1)), "open_before": sum_before(col("change"))},
    ).withColumns(
        {
            "edge_no": zeroifnull("edges_before") + 1,
            "covering": zeroifnull("open_before") + col("change"),
        }
    )
    return (
        _top_rank_per_edge(materialize(edges), keys)
        .filter(col("ts").isNotNull())
        .select(*keys, "ts", struct("edge_no", "covering", "top_rank").alias("state"))
    )


def with_covering_periods(
    facts: DataFrame, periods: DataFrame, keys: Sequence[str], id_column: str
) -> DataFrame:
    """Add ``covering``, the number of periods containing a row's ``ts``, and their ``top_rank``."""
    combined = facts.unionByName(
        _build_timeline(periods, keys), allowMissingColumns=True
    )
    # Edges have a null fact ID, so they sort before fact rows with the same timestamp.
    with_state = with_running_aggregates(
        combined,
        keys,
        ["ts", id_column],
        {"latest": max_before(col("state"))},
        sized_like=facts.select(*keys).union(periods.select(*keys)),
    )
    return with_state.filter(col("state").isNull()).select(
        *facts.columns,
        zeroifnull("latest.covering").alias("covering"),
        "latest.top_rank",
    )
