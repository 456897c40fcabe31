"""Skew-resistant joins for data dominated by a single plant, file or timestamp.

Rules, catalogs and exclusions are small relative to the readings, but they grow with the fleet, so
none is broadcast without a size check. The choice is not left to adaptive query execution, which
only detects a small side after it has also shuffled the readings.
"""

import math
import re
from collections.abc import Sequence

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    shiftright,
    shiftrightunsigned,
    struct,
    xxhash64,
    zeroifnull,
)

from sunsieve.session import materialize, materialize_with_metric, shuffle_partitions
from sunsieve.sources.small_files import SmallFiles

HOT_KEY_SETTING = "spark.sunsieve.minHotKeyRows"

_SAMPLE_ROWS_PER_HOT_KEY = 100
# Headroom for the size of compressed files after decoding.
_EXPANSION_FACTOR = 16
# Above this many files, listing a checkpoint to get its size is too expensive.
_MAX_LISTED_FILES = 1000
# 64-bit words and keys per Bloom filter row, giving a false positive rate of about 1%.
_SIEVE_WORDS, _KEYS_PER_SIEVE_ROW = 4, 24
# Caps a Bloom filter at 32 MB of bits. Additional keys only raise the false positive rate.
_MAX_BLOOM_FILTER_ROWS = 1 << 20
_MATCH_ONLY_JOIN_TYPES = ("inner", "semi", "leftsemi", "left_semi")
# Logical plan nodes that never output more rows than they receive.
_NON_EXPANDING_PLAN_NODES = {
    "Aggregate",
    "Deduplicate",
    "Filter",
    "GlobalLimit",
    "LocalLimit",
    "LocalRelation",
    "LogicalRDD",
    "Project",
    "Relation",
    "Union",
    "Window",
}


def hot_key_threshold(spark: SparkSession) -> int:
    """Return the number of rows per key that one task can process without skew handling."""
    return int(spark.conf.get(HOT_KEY_SETTING, "50000"))


def _broadcast_limit(spark: SparkSession) -> int:
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    amount, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    return int(amount) * 1024 ** ["", "k", "m", "g", "t", "p"].index(unit)


def _stored_bytes(spark: SparkSession, leaf: JavaObject) -> float:
    node_name = leaf.nodeName()
    if node_name in ("LogicalRelation", "LocalRelation"):
        return leaf.computeStats().sizeInBytes()
    if node_name == "LogicalRDD" and leaf.rdd().getNumPartitions() <= _MAX_LISTED_FILES:
        checkpoint = leaf.rdd().getCheckpointFile()
        return (
            SmallFiles(spark).size(checkpoint.get())
            if checkpoint.isDefined()
            else math.inf
        )
    return math.inf


def inputs_fit_broadcast(df: DataFrame, expansion_factor: int = 1) -> bool:
    """Return whether input files and checkpoints, times ``expansion_factor``, fit a broadcast."""
    spark = df.sparkSession
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    input_bytes = sum(
        _stored_bytes(spark, leaves.apply(i)) for i in range(leaves.size())
    )
    return input_bytes * expansion_factor <= _broadcast_limit(spark)


def _may_multiply_rows(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().analyzed().treeString()
    return not _NON_EXPANDING_PLAN_NODES.issuperset(
        re.findall(r"^[ :+-]*(\w+)", plan, re.MULTILINE)
    )


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    """Return keys with more rows than both an average shuffle partition and ``HOT_KEY_SETTING``.

    Returns None if there are none. ``salts`` is the number of salt buckets each key needs. There
    are fewer hot keys than shuffle partitions. Key sizes are estimated from a sample; they affect
    only the plan, never the result.
    """
    min_rows = hot_key_threshold(df.sparkSession)
    sample_fraction = min(1.0, _SAMPLE_ROWS_PER_HOT_KEY / min_rows)
    key_counts, (max_count, total_count) = materialize_with_metric(
        df.select(*keys).sample(sample_fraction, seed=0).groupBy(*keys).count(),
        struct(zeroifnull(F.max("count")), zeroifnull(F.sum("count"))),
    )
    limit = max(
        min_rows * sample_fraction, total_count / shuffle_partitions(df.sparkSession)
    )
    if max_count <= limit:
        return None
    return key_counts.select(*keys, ceil(col("count") / limit).alias("salts")).filter(
        "salts > 1"
    )


class KeyBloomFilter:
    """A Bloom filter on the columns of ``keys``, stored as a broadcast table of bounded size.

    It separates fact rows that may match a key from those that cannot, without a shuffle.
    """

    def __init__(self, keys: DataFrame):
        n_rows = min(keys.count() // _KEYS_PER_SIEVE_ROW + 1, _MAX_BLOOM_FILTER_ROWS)
        key_hash = xxhash64(*keys.columns)
        one = lit(1).cast("long")
        row_index = pmod(shiftrightunsigned(key_hash, 6 * _SIEVE_WORDS), lit(n_rows))
        bit_positions = [
            shiftright(key_hash, 6 * i).bitwiseAND(63) for i in range(_SIEVE_WORDS)
        ]
        masks = {
            f"sieve_word_{i}": call_function("shiftleft", one, position.cast("int"))
            for i, position in enumerate(bit_positions)
        }
        words = [bit_or(mask).alias(word) for word, mask in masks.items()]
        self._rows = materialize(keys.groupBy(row_index.alias("sieve_row")).agg(*words))
        bit_checks = [col(word).bitwiseAND(mask) != 0 for word, mask in masks.items()]
        self._tests = [row_index == col("sieve_row"), *bit_checks]

    def passing(self, facts: DataFrame) -> DataFrame:
        """Return all fact rows that match a key, plus a few false positives."""
        return facts.join(broadcast(self._rows), self._tests, "left_semi")

    def others(self, facts: DataFrame) -> DataFrame:
        """Return the fact rows rejected by the filter, the complement of ``passing``."""
        return facts.join(broadcast(self._rows), self._tests, "left_anti")


def _can_use_bloom_filter(facts: DataFrame, keys: DataFrame) -> bool:
    """Return whether broadcasts are enabled and key types match, so equal keys hash equally."""
    same_types = facts.select(*keys.columns).dtypes == keys.dtypes
    return same_types and _broadcast_limit(facts.sparkSession) > 0


def prefilter_by_keys(facts: DataFrame, keys: DataFrame) -> DataFrame:
    """Drop most non-matching fact rows to reduce the shuffle in a join with many ``keys``."""
    if inputs_fit_broadcast(keys) or not _can_use_bloom_filter(facts, keys):
        return facts
    return KeyBloomFilter(keys).passing(facts)


class Lookup:
    """The smaller side of a join, materialized and measured unless it only selects from tiny files.

    ``matches`` names a column holding the number of fact rows that each row joins to. If given, the
    facts need not be sampled for hot keys. A ``sparse`` lookup has no match for most fact rows. If
    it is too large to broadcast, a ``KeyBloomFilter`` keeps those rows out of the shuffle.
    """

    def __init__(self, df: DataFrame, matches: str | None = None, sparse: bool = False):
        self._matches, self._sparse = matches, sparse
        self._sieves: dict[tuple[str, ...], KeyBloomFilter] = {}
        self.rows = df
        self.fits_broadcast = inputs_fit_broadcast(
            df, _EXPANSION_FACTOR
        ) and not _may_multiply_rows(df)
        if not self.fits_broadcast:
            row_bytes = octet_length(struct("*").cast("string"))
            self.rows, size_bytes = materialize_with_metric(df, F.sum(row_bytes))
            self.fits_broadcast = (size_bytes or 0) <= _broadcast_limit(df.sparkSession)

    def join(
        self,
        facts: DataFrame,
        on: Sequence[str],
        how: str = "inner",
        spread_by: str = "reading_id",
        sized_like: DataFrame | None = None,
    ) -> DataFrame:
        """Join ``facts`` (left side) to this lookup: inner, left, left semi or left anti.

        If the lookup fits Spark's broadcast threshold, the facts are not shuffled. Otherwise each
        hot key is salted in proportion to its size, using a hash of ``spread_by``, which should
        distinguish its rows. The salt is therefore deterministic across task retries. Only the
        lookup rows of hot keys are replicated. If given, ``sized_like`` is a cheaper DataFrame
        with the same keys that is used to detect hot keys.
        """
        on = list(on)
        if self.fits_broadcast:
            return facts.join(broadcast(self.rows), on, how)
        sample_source = facts if sized_like is None else sized_like
        hot_keys = None if spread_by in on else self._hot_keys(sample_source, on)
        bloom_filter = self._sieve(facts, tuple(on)) if self._sparse else None
        if bloom_filter is None:
            return self._merge(facts, on, how, spread_by, hot_keys)
        joined = self._merge(bloom_filter.passing(facts), on, how, spread_by, hot_keys)
        if how in _MATCH_ONLY_JOIN_TYPES:
            return joined
        return joined.unionByName(bloom_filter.others(facts), allowMissingColumns=True)

    def candidates(
        self, facts: DataFrame, on: Sequence[str], spread_by: str = "reading_id"
    ) -> DataFrame:
        """Approximate a left semi join, allowing a few false positives if that avoids a shuffle."""
        bloom_filter = None if self.fits_broadcast else self._sieve(facts, tuple(on))
        return (
            bloom_filter.passing(facts)
            if bloom_filter
            else self.join(facts, on, "left_semi", spread_by)
        )

    def _sieve(self, facts: DataFrame, on: tuple[str, ...]) -> KeyBloomFilter | None:
        keys = self.rows.select(*on)
        if not _can_use_bloom_filter(facts, keys):
            return None
        if on not in self._sieves:
            self._sieves[on] = KeyBloomFilter(keys)
        return self._sieves[on]

    def _merge(
        self,
        facts: DataFrame,
        on: list[str],
        how: str,
        spread_by: str,
        hot_keys: DataFrame | None,
    ) -> DataFrame:
        if hot_keys is None:
            return facts.join(self.rows.hint("merge"), on, how)
        n_salts = coalesce("salts", lit(1))
        salted_facts, salted_lookup = (
            side.join(broadcast(hot_keys), on, "left")
            .withColumn("salt", salt)
            .drop("salts")
            for side, salt in (
                (facts, pmod(F.hash(spread_by), n_salts)),
                (self.rows, explode(sequence(lit(0), n_salts - 1))),
            )
        )
        return salted_facts.join(salted_lookup.hint("merge"), [*on, "salt"], how).drop(
            "salt"
        )

    def _hot_keys(self, facts: DataFrame, on: list[str]) -> DataFrame | None:
        if self._matches is None:
            return find_hot_keys(facts, on)
        spark = facts.sparkSession
        matches = col(self._matches)
        max_count, total_count = (
            self.rows.agg(F.max(matches), F.sum(matches)).fillna(0).first()
        )
        limit = max(hot_key_threshold(spark), total_count / shuffle_partitions(spark))
        hot_keys = self.rows.filter(matches > limit).select(
            *on, ceil(matches / limit).alias("salts")
        )
        return hot_keys if max_count > limit else None


def join_lookup(
    facts: DataFrame,
    lookup: DataFrame,
    on: Sequence[str] = ("plant_id",),
    how: str = "inner",
    spread_by: str = "reading_id",
    sized_like: DataFrame | None = None,
) -> DataFrame:
    """Join ``facts`` to a single-use lookup; see ``Lookup.join``."""
    return Lookup(lookup).join(facts, on, how, spread_by, sized_like)
