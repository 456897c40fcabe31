"""Detect benchmark passages in training documents using a positional index."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_set,
    explode,
    flatten,
    greatest,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    transform,
)

from sunsieve.llm.positional_index import PositionalIndex, extract_terms
from sunsieve.operators.skew import join_lookup
from sunsieve.session import materialize_with_shuffle_cleanup, scratch_folder


def build_benchmark_windows(benchmark: DataFrame, window: int) -> DataFrame:
    """Return the ``item_id`` and ``terms`` of each distinct sliding window.

    An item with fewer than ``window`` terms produces a single window.
    """
    starts = sequence(lit(1), greatest(size("words") - window + 1, lit(1)))
    return (
        benchmark.select("item_id", extract_terms(col("text")).alias("words"))
        .filter(size("words") > 0)
        .withColumn("start", explode(starts))
        .select("item_id", F.slice("words", col("start"), window).alias("terms"))
        .distinct()
    )


def build_benchmark_index(docs: DataFrame, benchmark: DataFrame) -> PositionalIndex:
    """Build an index of ``docs`` in the shared scratch folder, restricted to benchmark terms."""
    terms = benchmark.select(explode(extract_terms(col("text"))))
    return PositionalIndex.build(
        docs, scratch_folder(docs.sparkSession, "index"), only=terms
    )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    slack: int = 0,
    index: PositionalIndex | None = None,
) -> DataFrame:
    """Find documents that contain ``window`` consecutive terms of any benchmark item.

    Returns one row per matching ``doc_id``, even if the input has duplicate rows, with the sorted
    ``item_ids`` and the sorted ``positions`` of all matched terms. Null and blank texts in either
    input have no terms. An item with a null id contributes positions but is not listed.
    With nonzero ``slack`` (see ``PositionalIndex.search``), positions are reported as if the match
    were exact. If no ``index`` of the documents is given, one is built for this benchmark in the
    shared scratch folder.
    """
    windows = build_benchmark_windows(benchmark, window)
    matches = materialize_with_shuffle_cleanup(
        (index or build_benchmark_index(docs, benchmark)).search(windows, slack)
    )
    spans = collect_set(struct("start", size("terms").alias("length")))
    ranges = transform(
        spans, lambda x: sequence(x["start"], x["start"] + x["length"] - 1)
    )
    positions = sort_array(array_distinct(flatten(ranges))).alias("positions")
    phrases = matches.select("doc_id", "terms").distinct()
    return (
        join_lookup(phrases, windows, ["terms"], spread_by="doc_id")
        .groupBy("doc_id")
        .agg(sort_array(collect_set("item_id")).alias("item_ids"))
        .join(matches.groupBy("doc_id").agg(positions), "doc_id")
    )
