"""In-memory and distributed connected components."""

from itertools import count

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, greatest, least, when

from sunsieve.operators.skew import Lookup
from sunsieve.session import materialize, materialize_with_metric, scratch_folder

_PASSES_PER_MATERIALIZATION = 4


def stored(df: DataFrame, purpose: str, row_group_size: int | None = None) -> DataFrame:
    """Write ``df`` to Parquet in the shared scratch folder and read it back, for iterative joins.

    A checkpoint inherits its plan's size estimate, which every join multiplies. Reading from
    Parquet resets the estimate. For wide rows, ``row_group_size`` limits how many rows a task
    buffers while writing or reading.
    """
    path = scratch_folder(df.sparkSession, purpose)
    write_options = (
        {"parquet.block.row.count.limit": row_group_size} if row_group_size else {}
    )
    df.write.options(**write_options).parquet(path)
    return df.sparkSession.read.parquet(path)


def min_reachable_nodes(
    n_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the smallest node id reachable from each of ``n_nodes`` nodes via the given edges."""
    roots = np.arange(n_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
        roots_differ = roots[left] != roots[right]
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
    return roots


def connected_components(pairs: DataFrame) -> DataFrame:
    """Map each non-root ``id`` to its ``component_id``, the smallest id in its component.

    ``pairs`` is an edge list with two id columns. Each iteration hooks every node to its smallest
    neighbour, applies one step of pointer jumping, and moves the remaining edges to the parents,
    until every component is a star. Path lengths halve with each iteration, and the number of
    edges never grows.
    """
    edges = materialize(
        pairs.toDF("a", "b")
        .filter("a != b")
        .select(greatest("a", "b").alias("high"), least("a", "b").alias("low"))
        .distinct()
    )
    for iteration in count(1):
        parents = Lookup(
            edges.groupBy(col("high").alias("node")).agg(F.min("low").alias("up"))
        )
        edges_with_parents = edges
        for endpoint, other_endpoint in (("high", "low"), ("low", "high")):
            edges_with_parents = parents.join(
                edges_with_parents.withColumn("node", col(endpoint)),
                ["node"],
                "left",
                spread_by=other_endpoint,
                sized_like=edges.select(col(endpoint).alias("node")),
            ).withColumnRenamed("up", f"{endpoint}_parent")
        is_parent_edge = col("low") == col("high_parent")
        src = when(is_parent_edge, col("high")).otherwise(col("high_parent"))
        dst = coalesce("low_parent", "low")
        edges, changed = materialize_with_metric(
            edges_with_parents.groupBy(greatest(src, dst), least(src, dst))
            .agg(bool_or(~is_parent_edge | col("low_parent").isNotNull()))
            .toDF("high", "low", "moved"),
            bool_or("moved"),
        )
        edges = edges.filter("high != low").drop("moved")
        if not changed:
            return edges.toDF("id", "component_id")
        if iteration % _PASSES_PER_MATERIALIZATION == 0:
            edges = stored(edges, "edges")
