"""Skew-aware running aggregates and row numbers that split hot keys across tasks."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    pmod,
    spark_partition_id,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from sunsieve.operators.skew import Lookup, find_hot_keys, inputs_fit_broadcast
from sunsieve.session import materialize, shuffle_partitions

Order = Sequence[str | Column]
# New IDs are allocated from this many interleaved buckets to avoid a global sort.
ID_BUCKETS = 1024


@dataclass(frozen=True)
class Running:
    """An aggregate of ``value`` over preceding rows; ``combine`` merges two partial results."""

    value: Column
    aggregate: Callable[[Column | str], Column]
    combine: Callable[[Column, Column], Column]


def sum_before(value: Column) -> Running:
    """Define a running sum over a group's preceding rows; null for the first row."""
    return Running(
        value, F.sum, lambda left, right: coalesce(left + right, left, right)
    )


def max_before(value: Column) -> Running:
    """Define a running maximum over a group's preceding rows; null for the first row.

    For a struct whose first field is the sort key, this gives the latest non-null value.
    """
    return Running(value, F.max, greatest)


def min_before(value: Column) -> Running:
    """Define a running minimum over a group's preceding rows; null for the first row."""
    return Running(value, F.min, least)


def _preceding_rows_window(keys: Sequence[str], order: Order) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _apply_window_aggregates(
    df: DataFrame, window: WindowSpec, aggs: Mapping[str, Running]
) -> DataFrame:
    return df.withColumns(
        {name: agg.aggregate(agg.value).over(window) for name, agg in aggs.items()}
    )


def _aggregate_across_slices(
    sliced: DataFrame, keys: Sequence[str], order: Order, aggs: Mapping[str, Running]
) -> DataFrame:
    slice_keys = [*keys, "slice_no"]
    slice_totals = sliced.groupBy(*slice_keys).agg(
        *(agg.aggregate(agg.value).alias(name) for name, agg in aggs.items())
    )
    window = _preceding_rows_window(keys, ["slice_no"])
    prefix_aggs = [
        agg.aggregate(name).over(window).alias(name) for name, agg in aggs.items()
    ]
    # Only a slice's first group can continue from another slice: at most one row per slice.
    prefix_totals = slice_totals.select(
        *slice_keys,
        when(count("*").over(window) > 0, struct(*prefix_aggs)).alias("carried"),
    ).filter(col("carried").isNotNull())
    combined_columns = {
        name: agg.combine(col("carried")[name], col(name)) for name, agg in aggs.items()
    }
    num_partitions = shuffle_partitions(sliced.sparkSession)
    return (
        _apply_window_aggregates(
            sliced.repartitionById(num_partitions, "slice_no"),
            _preceding_rows_window(slice_keys, order),
            aggs,
        )
        .join(broadcast(prefix_totals), slice_keys, "left")
        .withColumns(combined_columns)
        .select(*sliced.columns, *aggs)
    )


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: Order,
    *passes: Mapping[str, Running],
    sized_like: DataFrame | None = None,
) -> DataFrame:
    """Add running aggregates over the preceding rows of each group. ``keys`` must be non-null.

    Each pass maps new column names to aggregates and may reference columns from earlier passes.
    ``order`` should be unique within a group. Only hot keys are range-partitioned into slices.
    They are detected in ``sized_like`` if given, a cheaper DataFrame with groups at least as large.
    """
    size_proxy = df if sized_like is None else sized_like
    hot_keys = (
        None if inputs_fit_broadcast(size_proxy) else find_hot_keys(size_proxy, keys)
    )
    if hot_keys is None:
        return with_running_aggregates_by_group(df, keys, order, *passes)
    cold_rows, hot_rows = (
        df.join(broadcast(hot_keys), list(keys), how).select(*df.columns)
        for how in ("left_anti", "left_semi")
    )
    return with_running_aggregates_by_group(
        cold_rows, keys, order, *passes
    ).unionByName(with_running_aggregates_by_slice(hot_rows, keys, order, *passes))


def with_running_aggregates_by_group(
    df: DataFrame, keys: Sequence[str], order: Order, *passes: Mapping[str, Running]
) -> DataFrame:
    """Add running aggregates for groups that are known to fit in one task."""
    for aggs in passes:
        df = _apply_window_aggregates(df, _preceding_rows_window(keys, order), aggs)
    return df


def with_running_aggregates_by_slice(
    df: DataFrame, keys: Sequence[str], order: Order, *passes: Mapping[str, Running]
) -> DataFrame:
    """Add running aggregates for groups that are known to be large, or when ``keys`` is empty.

    Rows are range-partitioned into evenly sized slices. Each slice is aggregated independently,
    then combined with the totals of the preceding slices.
    """
    # Range boundaries are nondeterministic, so materialize to keep the slices stable.
    sliced = materialize(
        df.repartitionByRange(*keys, *order).withColumn(
            "slice_no", spark_partition_id()
        )
    )
    for aggs in passes:
        sliced = _aggregate_across_slices(sliced, keys, order, aggs)
    return sliced.drop("slice_no")


def join_with_running_aggregates(
    df: DataFrame,
    details: DataFrame,
    keys: Sequence[str],
    order: Order,
    aggs: Mapping[str, Running],
    sized_like: DataFrame | None = None,
) -> DataFrame:
    """Add running aggregates and left-join ``details``, which has at most one row per group.

    That row is sorted first in its group and forward-filled, so the join needs no extra shuffle.
    """
    detail_struct = struct(*details.drop(*keys).columns).alias("head")
    is_data_row = col("head").isNull()
    detail_rows = details.dropna(subset=list(keys)).select(*keys, detail_struct)
    data_aggs = {
        name: replace(agg, value=when(is_data_row, agg.value))
        for name, agg in aggs.items()
    }
    aggregated = with_running_aggregates(
        df.unionByName(detail_rows, allowMissingColumns=True),
        keys,
        [is_data_row, *order],
        data_aggs | {"details": max_before(col("head"))},
        sized_like=df if sized_like is None else sized_like,
    )
    return aggregated.filter(is_data_row).select(*df.columns, *aggs, "details.*")


def with_row_number(
    df: DataFrame,
    keys: Sequence[str],
    order: Order,
    name: str = "row_no",
    sized_like: DataFrame | None = None,
) -> DataFrame:
    """Add a 1-based row number within each group."""
    counted = with_running_aggregates(
        df, keys, order, {name: sum_before(lit(1))}, sized_like=sized_like
    )
    return counted.withColumn(name, zeroifnull(name) + 1)


def exact_medians(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Compute each group's ``samples`` count and exact ``median``.

    For an even count, the median is the mean of the two middle values. Spark's built-in ``median``
    collects a group's values in one task. This counts each distinct value first, then computes
    cumulative counts, splitting hot keys into slices.
    """
    value_counts = materialize(
        df.groupBy(*keys, value_col).agg(count("*").alias("copies"))
    )
    group_sizes = value_counts.groupBy(*keys).agg(
        F.sum("copies").alias("samples"), count("*").alias("rows")
    )
    ranked = with_running_aggregates(
        value_counts, keys, [value_col], {"below": sum_before(col("copies"))}
    )
    count_below = zeroifnull("below")
    samples = col("samples")
    return (
        Lookup(group_sizes, matches="rows")
        .join(ranked, keys, spread_by=value_col)
        .filter(
            (2 * count_below <= samples)
            & (2 * (count_below + col("copies")) >= samples)
        )
        .groupBy(*keys, "samples")
        .agg(avg(value_col).alias("median"))
    )


def with_new_id(
    df: DataFrame,
    last_id: int,
    bucket_by: Sequence[str],
    order: Order = (),
    ids_per_row: Column | int = 1,
) -> DataFrame:
    """Add a unique, deterministic ``new_id`` greater than ``last_id``.

    For rows with the same ``bucket_by`` values, IDs increase in ``order``. Each row reserves
    ``ids_per_row`` IDs, starting at its ``new_id`` and spaced ``ID_BUCKETS`` apart.
    """
    bucketed = df.withColumn("lane", pmod(xxhash64(*bucket_by), lit(ID_BUCKETS)))
    counted = with_running_aggregates(
        bucketed,
        ["lane"],
        [*bucket_by, *order],
        {"taken": sum_before(lit(ids_per_row))},
    )
    new_id = zeroifnull("taken") * ID_BUCKETS + col("lane") + (last_id + 1)
    return counted.select(*df.columns, new_id.alias("new_id"))
