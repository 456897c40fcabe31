"""An exact similarity join of documents in the metric space of Jaccard distance.

Pivots partition the documents into Voronoi regions. By the triangle inequality, a document can
match one in another region only if it lies in a window along the boundary, in which case it is
replicated to that region. Large regions are split recursively. In a final region, documents within
half the distance threshold of the pivot (the core) are all linked without being compared; the
others (the rim) are compared exactly.

Unrelated texts are all at distance 1 from each other, so pivots cannot separate them. The recursion
therefore starts from candidate regions, between which no link is possible, and samples pivots
within each. A few sampled pivots cover very little of a long chain of similar texts. The remainder
is split by local pivots, whose number grows with the region and which are only compared with
nearby documents.
"""

from fractions import Fraction
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bool_or,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    floor,
    get,
    lit,
    min_by,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from sunsieve.llm.arrays import run_sums, mix64
from sunsieve.llm.components import connected_components, stored
from sunsieve.llm.exchange import apply_per_group
from sunsieve.llm.linking import DuplicateGroups, link_in_tiles, pairwise_overlaps
from sunsieve.llm.shingles import ShingleSets
from sunsieve.operators.skew import Lookup, join_lookup
from sunsieve.session import materialize, materialize_with_shuffle_cleanup

_SET_COLUMNS = ["id", "copies", "size", "keys", "weights"]
_MEMBER_SCHEMA = (
    "id bigint, copies bigint, size bigint, keys array<bigint>, weights array<bigint>,"
    " region bigint, home boolean, core boolean, parent_members bigint, cell_kind int"
)
# When a region is split into blocks, this many keys count as one extra member.
_KEYS_PER_MEMBER = 1000
# Cell kinds: a pivot's own cell, or the outlier cell left by sampled or by local pivots.
_AROUND_PIVOT, _BEYOND_SAMPLED, _BEYOND_LOCAL = range(3)
# Sampled and local pivots stop helping once a cell retains more than these fractions of its parent.
_SAMPLED_SHRINKAGE, _LOCAL_SHRINKAGE = 0.75, 0.95
# Maximum number of local pivots indexed per shingle, which keeps the pivot search linear.
_PIVOTS_PER_KEY = 64
# Tolerance that widens windows and narrows cores to absorb floating-point error.
_EPSILON = 1e-9


def _sum_weights(weights: Column | str) -> Column:
    return aggregate(weights, lit(0).cast("long"), lambda acc, weight: acc + weight)


def _rarest(slack: Column) -> Column:
    """Return the length of a set's shortest key prefix covering more than ``slack`` shingles."""
    return aggregate(
        "weights",
        struct(slack.alias("slack"), lit(0).alias("count")),
        lambda acc, weight: struct(
            (acc["slack"] - weight).alias("slack"),
            (acc["count"] + (acc["slack"] >= 0).cast("int")).alias("count"),
        ),
    )["count"]


def _reach(radius: float) -> float:
    """Return the radius of a pivot's own cell, given the join's distance threshold."""
    return (1 - radius) / 2


def _assign_candidate_regions(profiles: DataFrame, threshold: Fraction) -> DataFrame:
    """Assign each set that may have a match to a ``region`` containing all of its matches.

    Uses prefix filtering: a match lacks at most ``slack`` of a set's shingles, so two linked sets
    share one of the rarest ``slack + 1`` shingles of each. Sets with disjoint prefixes need not
    share a region.
    """
    size = col("size")
    weights = col("profile.weight")
    distance_numerator = threshold.denominator - threshold.numerator
    n_unshared = size - _sum_weights(weights)
    slack = (
        call_function("div", size * distance_numerator, lit(threshold.denominator))
        - n_unshared
    )
    sets = materialize_with_shuffle_cleanup(
        profiles.withColumns(
            {"slack": slack, "keys": col("profile.key"), "weights": weights}
        )
        .filter("slack >= 0")
        .select(*_SET_COLUMNS, _rarest(col("slack")).alias("rarest"))
    )
    prefixes = sets.select(
        "id", explode(F.slice("keys", 1, col("rarest"))).alias("key")
    )
    key_stats = prefixes.groupBy("key").agg(
        F.min("id").alias("first"), F.count("*").alias("count")
    )
    shared_keys = Lookup(key_stats.filter("count > 1"), matches="count")
    edges = shared_keys.join(prefixes, ["key"], spread_by="id").select("id", "first")
    return sets.join(connected_components(edges), "id", "left").select(
        *_SET_COLUMNS,
        coalesce("component_id", "id").alias("region"),
        lit(True).alias("home"),
        lit(False).alias("core"),
        lit(None).cast("long").alias("parent_members"),
        lit(_AROUND_PIVOT).alias("cell_kind"),
    )


def _intersection_and_union_sizes(
    left: pa.RecordBatch, right: pa.RecordBatch
) -> tuple[np.ndarray, ...]:
    intersection = pairwise_overlaps(
        left["keys"], right["keys"], left["weights"]
    ).astype(np.int64)
    return (
        intersection,
        np.add.outer(left["size"].to_numpy(), right["size"].to_numpy()) - intersection,
    )


def _jaccard_distances(left: pa.RecordBatch, right: pa.RecordBatch) -> np.ndarray:
    intersection, union = _intersection_and_union_sizes(left, right)
    return 1 - intersection / union


def _select_pivots(sample: pa.RecordBatch, spacing: float) -> pa.RecordBatch:
    """Greedily cluster the sampled sets and build one pivot per cluster.

    A cluster contains the unassigned sets within ``spacing`` of its first set. Its pivot takes
    shingles by majority vote, which makes it more central than any single member. Shingles unique
    to one set appear in no pivot, so they are excluded from the clustering distance. Otherwise
    near-duplicates would each get a pivot and each fall in the windows of all those pivots.
    """
    sample = sample.sort_by("id")
    weights = sample["weights"]
    shared_sizes = run_sums(
        weights.flatten().to_numpy(), weights.value_lengths().to_numpy()
    )
    sample = sample.select(["keys", "weights"]).append_column(
        "size", pa.array(shared_sizes)
    )
    is_close = (_jaccard_distances(sample, sample) <= spacing) | np.eye(
        len(sample), dtype=bool
    )
    unassigned = np.ones(len(sample), bool)
    keys = []
    sizes = []
    while unassigned.any():
        in_cluster = is_close[unassigned.argmax()] & unassigned
        unassigned &= ~in_cluster
        cluster = sample.filter(in_cluster)
        unique_keys, first_indices, key_counts = np.unique(
            cluster["keys"].flatten().to_numpy(), return_index=True, return_counts=True
        )
        is_majority = 2 * key_counts > len(cluster)
        keys.append(unique_keys[is_majority])
        sizes.append(
            cluster["weights"].flatten().to_numpy()[first_indices[is_majority]].sum()
        )
    return pa.record_batch(
        {"keys": pa.array(keys, pa.list_(pa.int64())), "size": sizes}
    )


def _assign_to_pivots(
    block: pa.RecordBatch, radius: float, local: bool = False
) -> pa.RecordBatch:
    """Assign a block of a region's members to the cells of its pivots.

    Sets outside every pivot's cell radius share one outlier cell; otherwise they would fall in
    every window. With ``local``, the sample rows are used directly as pivots and their ids identify
    the cells.
    """
    is_sample = block["is_sample"].to_numpy(zero_copy_only=False)
    members = block.filter(~is_sample)
    sample = block.filter(is_sample)
    cell_radius = _reach(radius)
    distances = np.ones((len(members), 1))
    cell_ids = np.arange(1)
    if len(sample):
        pivots = (
            sample if local else _select_pivots(sample, min(2 * radius, cell_radius))
        )
        cell_ids = pivots["id"].to_numpy() if local else np.arange(len(pivots))
        distances = _jaccard_distances(members, pivots)
    min_distances = distances.min(axis=1)
    home_cells = np.where(
        min_distances <= cell_radius, distances.argmin(axis=1), distances.shape[1]
    )
    window = np.minimum(min_distances + 2 * radius, cell_radius + radius) + _EPSILON
    in_cell = np.column_stack(
        [distances <= window[:, None], min_distances >= cell_radius - radius - _EPSILON]
    )
    in_core = np.column_stack(
        [distances <= radius / 2 - _EPSILON, np.zeros(len(members), bool)]
    )
    member_indices, cell_indices = np.nonzero(in_cell)
    assigned = members.take(member_indices)
    cell_ids, is_outlier_cell = np.append(
        mix64(cell_ids), np.uint64(0)
    ), cell_indices == len(cell_ids)
    region_ids = mix64(
        mix64(mix64(assigned["region"].to_numpy())) + cell_ids[cell_indices]
    )
    return pa.record_batch(
        {name: assigned[name] for name in _SET_COLUMNS}
        | {
            "region": region_ids.view(np.int64),
            "home": assigned["home"].to_numpy(zero_copy_only=False)
            & (cell_indices == home_cells[member_indices]),
            "core": in_core[member_indices, cell_indices],
            "parent_members": assigned["members"],
            "cell_kind": is_outlier_cell
            * np.int32(_BEYOND_LOCAL if local else _BEYOND_SAMPLED),
        }
    )


def _split_regions(
    members: DataFrame, radius: float, n_pivots: int, level: int
) -> DataFrame:
    """Split regions by one level, replicating each region's pivot sample to all of its blocks."""
    n_blocks = col("rim_blocks") + col("core_blocks")
    with_blocks = members.withColumn("block", pmod(F.hash("id"), n_blocks))
    sample = (
        members.filter(pmod(xxhash64("id", lit(level)), "members") < n_pivots)
        .withColumn("block", explode(sequence(lit(0), n_blocks - 1)))
        .withColumn("is_sample", lit(True))
    )
    rows = with_blocks.withColumn("is_sample", lit(False)).unionByName(sample)
    rows = rows.select(*_SET_COLUMNS, "region", "home", "members", "block", "is_sample")
    return apply_per_group(
        rows,
        ["region", "block"],
        lambda block: _assign_to_pivots(block, radius),
        _MEMBER_SCHEMA,
    )


def _split_regions_locally(members: DataFrame, radius: float, level: int) -> DataFrame:
    """Like ``_split_regions``, but pick one pivot per group of sets with the same rarest shingle.

    A set in a pivot's window contains one of the pivot's rarest shingles, so joining on that prefix
    sends each block only the relevant pivots. Pivots with a hot key in their prefix are dropped.
    """
    size = _sum_weights("weights")
    prefix = F.slice(
        "keys", 1, _rarest(floor(size * (_reach(radius) + radius + _EPSILON)))
    )
    pivots = materialize(
        members.groupBy("region", get("keys", 0))
        .agg(
            min_by(struct(*_SET_COLUMNS, "members"), xxhash64("id", lit(level))).alias(
                "pivot"
            )
        )
        .select("region", "pivot.*")
        .withColumn("size", size)
    )
    pivot_prefixes = pivots.select("region", "id", explode(prefix).alias("key"))
    join_keys = ["region", "key"]
    hot_keys = (
        pivot_prefixes.groupBy(*join_keys)
        .count()
        .filter(col("count") > _PIVOTS_PER_KEY)
    )
    hot_key_pivots = join_lookup(
        pivot_prefixes, hot_keys, join_keys, "left_semi", spread_by="id"
    )
    pivots_by_key = pivot_prefixes.join(
        hot_key_pivots, ["region", "id"], "left_anti"
    ).groupBy(*join_keys)
    pivots_by_key = pivots_by_key.agg(collect_list("id").alias("pivots"))
    # Each member may add several pivots to its block, so use fewer members per block.
    n_blocks = (col("rim_blocks") + col("core_blocks")) * 8
    with_blocks = members.withColumn("block", pmod(F.hash("id"), n_blocks))
    block_keys = with_blocks.select(
        "region", "block", explode("keys").alias("key")
    ).distinct()
    block_pivot_ids = join_lookup(
        block_keys, pivots_by_key, join_keys, spread_by="block"
    )
    block_pivot_ids = block_pivot_ids.select(
        "region", "block", explode("pivots").alias("id")
    ).distinct()
    block_pivots = join_lookup(
        block_pivot_ids, pivots, ["region", "id"], spread_by="block"
    )
    rows = with_blocks.select(
        *block_pivots.columns, "home", lit(False).alias("is_sample")
    )
    rows = rows.unionByName(
        block_pivots.withColumns({"home": lit(False), "is_sample": lit(True)})
    )
    return apply_per_group(
        rows,
        ["region", "block"],
        lambda block: _assign_to_pivots(block, radius, True),
        _MEMBER_SCHEMA,
    )


def _classify_regions(members: DataFrame, block_size: int) -> Lookup:
    """Return the regions that may contain a link, flagged if ``final`` or for ``local`` pivots."""
    is_core = col("core")

    def count_blocks(condition: Column) -> Column:
        load = when(condition, F.size("keys") + _KEYS_PER_MEMBER).otherwise(0)
        return ceil(F.sum(load) / (_KEYS_PER_MEMBER * block_size))

    regions = members.groupBy("region", "parent_members", "cell_kind").agg(
        F.count("*").alias("members"),
        bool_or("home").alias("inhabited"),
        count_blocks(is_core).alias("core_blocks"),
        count_blocks(~is_core).alias("rim_blocks"),
        F.sum(when(is_core, col("copies"))).alias("core_copies"),
        F.min(when(is_core, col("id"))).alias("core_root"),
    )
    kind = col("cell_kind")
    retained_ratio = col("members") / col("parent_members")
    is_final = retained_ratio.isNotNull() & (
        (col("members") <= block_size)
        | (col("rim_blocks") == 0)
        | ((kind == _AROUND_PIVOT) & (retained_ratio > _SAMPLED_SHRINKAGE))
        | ((kind == _BEYOND_LOCAL) & (retained_ratio > _LOCAL_SHRINKAGE))
    )
    use_local_pivots = (kind == _BEYOND_LOCAL) | (
        (kind == _BEYOND_SAMPLED) & (retained_ratio > _SAMPLED_SHRINKAGE)
    )
    regions = regions.filter("inhabited AND members > 1")
    regions = regions.withColumns({"final": is_final, "local": use_local_pivots})
    return Lookup(
        regions.drop("parent_members", "cell_kind", "inhabited"), matches="members"
    )


def _split_until_final(
    members: DataFrame, radius: float, n_pivots: int, block_size: int
) -> DataFrame:
    """Split regions level by level and return the members of the final regions."""
    final_dfs, split_modes = [], []
    for level in count():
        members = (
            stored(members, "members", block_size)
            if any(split_modes)
            else materialize(members)
        )
        regions = _classify_regions(members, block_size)
        members = regions.join(members, ["region"], spread_by="id")
        (split_modes,) = (
            regions.rows.filter("NOT final").agg(collect_set("local")).first()
        )
        if level or not split_modes:
            final_dfs.append(members.filter("final"))
        if not split_modes:
            return reduce(DataFrame.unionByName, final_dfs)
        split_dfs = [
            (
                _split_regions_locally(
                    members.filter("NOT final AND local"), radius, level
                )
                if use_local_pivots
                else _split_regions(
                    members.filter("NOT final AND NOT local"), radius, n_pivots, level
                )
            )
            for use_local_pivots in split_modes
        ]
        members = reduce(DataFrame.union, split_dfs)


def _join_within(members: DataFrame, threshold: Fraction) -> DataFrame:
    """Summarise the links in final regions. Only pairs with a non-core member are compared."""

    def meets_threshold(left: pa.RecordBatch, right: pa.RecordBatch) -> np.ndarray:
        intersection, union = _intersection_and_union_sizes(left, right)
        return intersection * threshold.denominator >= union * threshold.numerator

    tile_input = members.select(
        *_SET_COLUMNS, "region", "home", "core", "rim_blocks", "core_blocks"
    )
    link_summaries = link_in_tiles(tile_input, "region", meets_threshold)
    n_core_links = when(col("home"), col("core_copies") - col("copies")).otherwise(0)
    return link_summaries.union(
        members.filter("core").select("id", n_core_links, "core_root")
    )


def jaccard_join(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    n_pivots: int = 32,
    block_size: int = 512,
) -> DataFrame:
    """Link all documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Returns one row per distinct ``doc_id`` with ``n_shingles``, ``n_links`` (the number of other
    documents linked to it) and ``component_id`` (the minimum id in its connected component).
    See ``ShingleSets`` for how the sets are built; null and blank texts are never linked.
    The threshold is compared exactly, as the decimal it is written as. About ``n_pivots`` sets are
    sampled per region and a task holds about ``block_size`` sets; neither affects the result.
    Rows with a null id are dropped. If an id has several texts, the one that sorts last is used.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1")
    exact_threshold = Fraction(threshold).limit_denominator(10**6)
    sets = ShingleSets(docs, shingle_words)
    duplicate_groups = DuplicateGroups(sets.sizes)
    members = _assign_candidate_regions(
        sets.profiles(duplicate_groups.representatives), exact_threshold
    )
    members = _split_until_final(
        members, float(1 - exact_threshold), n_pivots, block_size
    )
    linked = duplicate_groups.resolve(_join_within(members, exact_threshold))
    return linked.select(
        col("id").alias("doc_id"),
        col("size").alias("n_shingles"),
        "component_id",
        "n_links",
    )
