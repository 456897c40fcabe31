"""Mixes sources to target weights using Sainte-Laguë apportionment of token blocks.

Each source's documents are concatenated in a seeded order and split into fixed-size blocks. Output
slots (the ``seat`` column) are allocated in descending order of each source's target divided by
1, 3, 5, and so on. Consecutive slots form a shard, so every shard and every prefix of shards
approximates the target proportions. Each source fills its slots with its blocks, starting from a
seeded offset in each epoch. Its last slot is truncated to the remaining token budget, so targets
are met regardless of block size.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    ceil,
    col,
    collect_list,
    count,
    desc,
    explode,
    greatest,
    inline,
    least,
    lit,
    pmod,
    regexp_extract_all,
    sequence,
    struct,
    when,
    xxhash64,
)

from sunsieve.functions.numbers import integer_divide
from sunsieve.llm.identity import deduplicate_by_id
from sunsieve.llm.words import SPACE_PATTERN, WORD_PATTERN, word_count
from sunsieve.operators.ordering import with_running_aggregates_by_slice, sum_before
from sunsieve.operators.skew import Lookup
from sunsieve.session import materialize

_SLOTS_PER_ROW = 1024


@dataclass(frozen=True)
class MixConfig:
    """Configuration for mixing sources.

    ``ratio`` is the ratio of output to input tokens, and ``max_epochs`` caps how often any token
    is used. Each block holds ``block_tokens`` tokens and each shard holds ``shard_blocks`` blocks.
    """

    ratio: float = 1.5
    max_epochs: int = 2
    block_tokens: int = 2048
    shard_blocks: int = 1024
    seed: int = 0


@dataclass(frozen=True)
class MixPlan:
    """The token allocation for a mix.

    ``quotas`` holds the number of ``blocks`` per ``shard`` and ``source``. ``pieces`` maps the
    token range [``start``, ``end``) of a ``doc_id`` to its slot (``seat``), ``shard`` and
    ``epoch``. ``documents`` holds each ``doc_id`` with its ``size``, the ``source_size`` and
    ``target`` of its ``source``, and the number of tokens ``taken`` from it, including repeats.
    """

    quotas: DataFrame
    pieces: DataFrame
    documents: DataFrame


def document_sizes(docs: DataFrame) -> DataFrame:
    """Return each document's ``doc_id``, ``source`` and ``size`` in words (0 for null text).

    Drops rows with a null ID and deduplicates the rest by ID (see ``deduplicate_by_id``).
    """
    size = word_count("text").alias("size")
    return materialize(deduplicate_by_id(docs).select("doc_id", "source", size))


def _add_source_targets(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Add each source's weighted token ``target``, redistributing any excess over the epoch cap."""
    weight = col("weight")
    cap = col("source_size") * float(config.max_epochs)
    scale = 0.0
    while True:
        is_capped = weight * scale >= cap
        total_tokens, capped_tokens, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(when(is_capped, cap)),
            F.sum(when(~is_capped, weight)),
        ).first()
        next_scale = (
            (config.ratio * total_tokens - (capped_tokens or 0)) / uncapped_weight
            if uncapped_weight
            else scale
        )
        if next_scale <= scale:
            return sources.withColumn("target", least(cap, weight * scale))
        scale = next_scale


def _allocate_slots(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Return each slot's global index (``seat``), source and index within that source (``turn``).

    Each source is allocated just enough slots to hold its ``tokens``.
    """
    tokens = col("tokens")
    size = col("source_size")
    full_epoch_slots = integer_divide(tokens, size) * col("n_blocks")
    last_slot = full_epoch_slots + ceil(tokens % size / config.block_tokens) - 1
    slots = (
        sources.withColumn("tokens", F.round("target").cast("long"))
        .filter(tokens > 0)
        .withColumn("first", explode(sequence(lit(0), last_slot, lit(_SLOTS_PER_ROW))))
        .repartition("key", "first")
        .withColumn("last", least(col("first") + _SLOTS_PER_ROW - 1, last_slot))
        .withColumn("turn", explode(sequence("first", "last")))
        .withColumn("quotient", col("target") / (2 * col("turn") + 1))
        .select("key", "source_size", "n_blocks", "tokens", "turn", "quotient")
    )
    ranked = with_running_aggregates_by_slice(
        slots, [], [desc("quotient"), "key", "turn"], {"seat": sum_before(lit(1))}
    )
    return ranked.fillna(0, "seat")


def _split_into_blocks(sizes: DataFrame, block_tokens: int, seed: int) -> DataFrame:
    """Return each document's token range for every ``block`` of its source that it overlaps."""
    order_by = [xxhash64("doc_id", lit(seed)), "doc_id"]
    with_offsets = with_running_aggregates_by_slice(
        sizes.filter("size > 0"), ["key"], order_by, {"offset": sum_before(col("size"))}
    ).fillna(0, "offset")
    offset, size = col("offset"), col("size")
    blocks = sequence(
        *(integer_divide(bound, block_tokens) for bound in (offset, offset + size - 1))
    )
    block_start = col("block") * block_tokens - offset
    return with_offsets.withColumn("block", explode(blocks)).select(
        "key",
        "block",
        "doc_id",
        block_start.alias("block_start"),
        greatest(block_start, lit(0)).alias("start"),
        least(block_start + block_tokens, size).alias("end"),
    )


def mix_sources(
    sizes: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> MixPlan:
    """Plan a mix from ``document_sizes`` output, sampling each ``source`` by its ``weight``.

    Null is treated as a regular source. Sources with no positive weight or no tokens get no
    allocation, and duplicate weight rows for a source are summed. Quotient ties are broken by
    source name. A source's last block and last slot may be partial, so its target is met to the
    nearest token. The result is deterministic for a given input and seed, under any partitioning.
    """
    # Use a struct as a null-safe join key: structs compare equal even when their fields are null.
    key = struct("source").alias("key")
    sizes = sizes.select("doc_id", key, "size")
    source_weights = (
        weights.filter("weight > 0").groupBy(key).agg(F.sum("weight").cast("double"))
    )
    source_sizes = sizes.groupBy("key").agg(F.sum("size").alias("source_size"))
    weighted = source_sizes.join(
        source_weights.toDF("key", "weight"), "key", "left"
    ).fillna(0, "weight")
    targets = _add_source_targets(materialize(weighted), config)
    block_tokens = config.block_tokens
    size = col("source_size")
    sources = Lookup(targets.withColumn("n_blocks", ceil(size / block_tokens)))

    # Each epoch cycles through the source's full blocks and ends with its partial block.
    epoch = integer_divide(col("turn"), col("n_blocks"))
    step = pmod("turn", "n_blocks")
    n_full_blocks = integer_divide(size, block_tokens)
    first_block = pmod(xxhash64("key", epoch, lit(config.seed)), n_full_blocks)
    slots = _allocate_slots(sources.rows, config).select(
        "key",
        "seat",
        integer_divide(col("seat"), config.shard_blocks).alias("shard"),
        epoch.alias("epoch"),
        when(step < n_full_blocks, pmod(first_block + step, n_full_blocks))
        .otherwise(step)
        .alias("block"),
        (col("tokens") - epoch * size - step * block_tokens).alias("lacking"),
    )
    blocks = _split_into_blocks(sizes, block_tokens, config.seed)
    pieces = (
        slots.join(blocks.hint("merge"), ["key", "block"])
        .withColumn("end", least("end", col("block_start") + col("lacking")))
        .filter(col("start") < col("end"))
    )
    token_counts = pieces.groupBy("doc_id").agg(
        F.sum(col("end") - col("start")).alias("taken")
    )
    documents = sources.join(sizes, ["key"], spread_by="doc_id").join(
        token_counts, "doc_id", "left"
    )
    return MixPlan(
        quotas=slots.groupBy("shard", "key.source").agg(count("*").alias("blocks")),
        pieces=pieces.select("doc_id", "shard", "seat", "epoch", "start", "end"),
        documents=documents.fillna(0, "taken").select(
            "doc_id", "size", "source_size", "target", "taken", "key.source"
        ),
    )


def extract_mix_texts(docs: DataFrame, plan: MixPlan) -> DataFrame:
    """Return one ``docs`` row per piece in the plan, with its text sliced to the piece's words.

    Adds the columns of ``plan.pieces``, overwriting any existing columns with the same names.
    """
    piece_cols = plan.pieces.drop("doc_id").columns
    by_doc = plan.pieces.groupBy("doc_id").agg(
        collect_list(struct(*piece_cols)).alias("pieces")
    )
    rows = (
        deduplicate_by_id(docs)
        .drop(*piece_cols)
        .select("doc_id", struct("*").alias("row"))
    )
    start = col("start").cast("int")
    end = col("end").cast("int")
    text = array_join(F.slice("words", start + 1, end - start), "")
    return (
        rows.join(by_doc.hint("merge"), "doc_id")
        .withColumn(
            "words",
            regexp_extract_all("row.text", lit(f"{WORD_PATTERN}{SPACE_PATTERN}*"), 0),
        )
        .select("row", "words", inline("pieces"))
        .withColumn("row", col("row").withField("text", text))
        .select("row.*", *piece_cols)
    )
