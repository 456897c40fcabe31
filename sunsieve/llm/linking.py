"""Shared similarity join helpers: exact-duplicate groups, bounded tiles and link summaries.

These joins never produce one row per pair. Exact duplicates are compared once, using the item with
the lowest ID as their representative. Each candidate group is split into blocks, and each task
compares one tile (a pair of blocks). The task emits per-member link counts and a spanning forest,
which is enough to compute connected components.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
    zeroifnull,
)

from sunsieve.llm.components import connected_components, min_reachable_nodes
from sunsieve.llm.exchange import apply_per_group
from sunsieve.operators.skew import Lookup
from sunsieve.session import materialize_with_shuffle_cleanup

_KEYS_PER_PRODUCT = 2048


def _flatten_lists(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and value of every list element."""
    rows = np.repeat(np.arange(len(lists)), pc.list_value_length(lists).to_numpy())
    return rows, lists.flatten().to_numpy()


def _build_incidence_matrix(
    n_rows: int,
    rows: np.ndarray,
    keys: np.ndarray,
    values: np.ndarray,
    columns: np.ndarray,
) -> np.ndarray:
    in_range_idx = np.flatnonzero((keys >= columns[0]) & (keys <= columns[-1]))
    column_idx = np.searchsorted(columns, keys[in_range_idx])
    is_match = columns[column_idx] == keys[in_range_idx]
    matrix = np.zeros((n_rows, len(columns)))
    matrix[rows[in_range_idx[is_match]], column_idx[is_match]] = values[
        in_range_idx[is_match]
    ]
    return matrix


def pairwise_overlaps(
    left: pa.ListArray, right: pa.ListArray, left_weights: pa.ListArray | None = None
) -> np.ndarray:
    """Return the intersection size, optionally weighted, of every pair of left and right sets."""
    (left_rows, left_keys), (right_rows, right_keys) = _flatten_lists(
        left
    ), _flatten_lists(right)
    weights = (
        np.ones(len(left_keys))
        if left_weights is None
        else left_weights.flatten().to_numpy()
    )
    common_keys = np.intersect1d(left_keys, right_keys)
    overlaps = np.zeros((len(left), len(right)))
    for start in range(0, len(common_keys), _KEYS_PER_PRODUCT):
        columns = common_keys[start : start + _KEYS_PER_PRODUCT]
        left_matrix = _build_incidence_matrix(
            len(left), left_rows, left_keys, weights, columns
        )
        right_matrix = _build_incidence_matrix(
            len(right), right_rows, right_keys, np.ones(len(right_keys)), columns
        )
        overlaps += left_matrix @ right_matrix.T
    return overlaps


def _summarize_links(
    left: pa.RecordBatch, right: pa.RecordBatch, adjacency: np.ndarray
) -> pa.RecordBatch:
    members = pa.concat_batches(
        [side.select(["id", "copies", "home"]) for side in (left, right)]
    )
    ids, nodes = np.unique(members["id"].to_numpy(), return_inverse=True)
    copies = members["copies"].to_numpy()
    is_home = members["home"].to_numpy(zero_copy_only=False)
    degrees = np.concatenate(
        [adjacency @ copies[len(left) :], copies[: len(left)] @ adjacency]
    )
    n_links = np.bincount(nodes, degrees * is_home).astype(np.int64)
    rows, columns = np.nonzero(adjacency)
    roots = ids[min_reachable_nodes(len(ids), nodes[rows], nodes[len(left) + columns])]
    summary = pa.record_batch({"id": ids, "n_links": n_links, "root": roots})
    return summary.filter((n_links > 0) | (roots != ids))


def link_in_tiles(
    members: DataFrame,
    group_col: str,
    compare: Callable[[pa.RecordBatch, pa.RecordBatch], np.ndarray],
) -> DataFrame:
    """Compare members pairwise within each ``group_col`` group and summarize their links.

    Pairs of ``core`` members are skipped because their links are already known. Core members are
    split into ``core_blocks`` blocks and the rest into ``rim_blocks`` blocks. Each member has an
    ``id`` and represents ``copies`` exact duplicates; its links are counted only where ``home`` is
    true. ``compare`` returns the adjacency matrix between the left and right members.

    Returns rows with an ``id``, a partial ``n_links`` count and a ``root`` it is connected to.
    """

    def link_tile(tile: pa.RecordBatch) -> pa.RecordBatch | None:
        if len(tile) < 2:
            return None
        low = tile["low_block"][0].as_py()
        high = tile["high_block"][0].as_py()
        left, right = (
            tile.filter(tile["block"].to_numpy() == block) for block in (low, high)
        )
        if not (len(left) and len(right)):
            return None
        adjacency = (
            np.triu(compare(left, right), 1) if low == high else compare(left, right)
        )
        return _summarize_links(left, right, adjacency) if adjacency.any() else None

    is_core, rim_blocks, core_blocks = map(col, ("core", "rim_blocks", "core_blocks"))
    local_block = pmod(F.hash("id"), when(is_core, core_blocks).otherwise(rim_blocks))
    n_partner_blocks = rim_blocks + when(is_core, 0).otherwise(core_blocks)
    tiles = (
        members.filter(rim_blocks > 0)
        .withColumn("block", when(is_core, rim_blocks).otherwise(0) + local_block)
        .withColumn("partner", explode(sequence(lit(0), n_partner_blocks - 1)))
        .withColumn("low_block", least("block", "partner"))
        .withColumn("high_block", greatest("block", "partner"))
    )
    schema = "id bigint, n_links bigint, root bigint"
    return apply_per_group(
        tiles, [group_col, "low_block", "high_block"], link_tile, schema
    )


class DuplicateGroups:
    """Groups items with an ``id`` by ``fingerprint``. Null fingerprints are never duplicates."""

    def __init__(self, items: DataFrame):
        self._items = items
        groups = (
            items.filter(col("fingerprint").isNotNull())
            .groupBy("fingerprint")
            .agg(F.min("id").alias("id"), count("*").alias("copies"))
        )
        self._classes = materialize_with_shuffle_cleanup(groups)
        self.representatives = self._classes.select("id", "copies")

    def resolve(self, links: DataFrame) -> DataFrame:
        """Return the items with ``n_links`` and ``component_id`` columns added.

        ``links`` summarizes the links between representatives, as returned by ``link_in_tiles``.
        """
        links = materialize_with_shuffle_cleanup(
            links.groupBy("id", "root").agg(F.sum("n_links").alias("n_links"))
        )
        link_counts = links.groupBy("id").agg(F.sum("n_links").alias("n_links"))
        groups = (
            self._classes.join(link_counts, "id", "left")
            .join(connected_components(links.select("id", "root")), "id", "left")
            .select(
                "fingerprint",
                "copies",
                (zeroifnull("n_links") + col("copies") - 1).alias("n_links"),
                coalesce("component_id", "id").alias("component_id"),
            )
        )
        linked_groups = Lookup(groups.filter("n_links > 0"), matches="copies")
        has_fingerprint = col("fingerprint").isNotNull()
        return (
            linked_groups.join(
                self._items.filter(has_fingerprint),
                ["fingerprint"],
                "left",
                spread_by="id",
            )
            .unionByName(self._items.filter(~has_fingerprint), allowMissingColumns=True)
            .withColumn("n_links", zeroifnull("n_links"))
            .withColumn("component_id", coalesce("component_id", "id"))
            .drop("fingerprint", "copies")
        )
