"""Queries that run the operators with production settings on a folder of ``<table>.parquet``."""

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    crc32,
    length,
    lit,
    lower,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    zeroifnull,
)

from sunsieve.llm import chat, importance, language, mixing, quality, vector_codes
from sunsieve.llm.decontamination import find_contamination, build_benchmark_index
from sunsieve.llm.embedding_dedup import link_embeddings
from sunsieve.llm.jaccard import jaccard_join
from sunsieve.llm.licenses import scan_licenses
from sunsieve.llm.line_templates import drop_template_lines
from sunsieve.llm.repeats import remove_repeats
from sunsieve.llm.suffix_array import remove_repeated_bytes
from sunsieve.llm.words import split_words
from sunsieve.operators.ordering import with_running_aggregates_by_slice, sum_before
from sunsieve.operators.skew import Lookup
from sunsieve.session import materialize

# Assigned round-robin to sources sorted by name.
SOURCE_WEIGHTS = (5, 2, 1)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a corpus table from ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def in_fold(fold: int, n_folds: int) -> Column:
    """Return a predicate that is true when ``doc_id`` hashes to the given fold."""
    return crc32(col("doc_id").cast("string")) % n_folds == fold


def assign_source_weights(sizes: DataFrame) -> DataFrame:
    """Assign each ``source`` a ``weight`` from ``SOURCE_WEIGHTS``; a null source sorts last."""
    ranked = with_running_aggregates_by_slice(
        sizes.select("source").distinct(),
        [],
        [asc_nulls_last("source")],
        {"rank": sum_before(lit(1))},
    )
    weight_index = (zeroifnull("rank") % len(SOURCE_WEIGHTS)).cast("int")
    return ranked.select(
        "source", lit(list(SOURCE_WEIGHTS))[weight_index].alias("weight")
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score document quality with a tree ensemble trained without the ``held_out`` third's labels."""
    held_out = in_fold(1, 3)
    statistics = materialize(
        quality.document_statistics(read_table(spark, folder, "documents"))
    )
    model = quality.fit_quality_model(
        statistics, read_table(spark, folder, "labels").filter(~held_out)
    )
    return quality.score_quality(statistics, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
    )


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations into windows, then hash the turns and loss targets parsed from them.

    Unlike formatting, hashing requires collecting each conversation into a single row.
    """
    turns = chat.parse_new_turns()
    newline = lit("\n")
    lines = transform(
        turns, lambda turn: concat(turn["role"], newline, turn["text"], newline)
    )
    parsed_window = struct(
        "first_turn",
        array_join(lines, "").alias("turns"),
        array_join(chat.extract_loss_texts(), "").alias("loss"),
    )
    loss_text = array_join("windows.loss", "")
    return (
        chat.build_chat_windows(conversations)
        .groupBy("conv_id")
        .agg(
            F.sum(size(turns)).alias("n_turns"),
            F.sum(length("text")).alias("formatted_chars"),
            sort_array(collect_list(parsed_window)).alias("windows"),
        )
        .select(
            "conv_id",
            "n_turns",
            sha2(array_join("windows.turns", ""), 256).alias("turns_sha256"),
            length(loss_text).cast("long").alias("loss_chars"),
            sha2(loss_text, 256).alias("loss_sha256"),
            "formatted_chars",
            size("windows").alias("n_windows"),
        )
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicate documents by four-word shingles, with a Jaccard threshold of 0.85."""
    return jaccard_join(
        read_table(spark, folder, "documents"), shingle_words=4, threshold=0.85
    )


def documents_without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """Remove boilerplate lines whose template recurs across documents."""
    return drop_template_lines(
        read_table(spark, folder, "documents").select("doc_id", "text")
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language with a model trained without the ``held_out`` quarter."""
    docs = read_table(spark, folder, "documents")
    held_out = in_fold(2, 4)
    model = language.fit_language_model(docs.filter(~held_out))
    return language.identify_languages(docs, model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "spans"
    )


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Detect the licenses declared in each document."""
    return scan_licenses(read_table(spark, folder, "documents"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Count the words drawn from each document for a two-epoch mix sized at 150% of the corpus."""
    sizes = mixing.document_sizes(read_table(spark, folder, "documents"))
    return mixing.mix_sources(sizes, assign_source_weights(sizes)).documents


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicate embeddings using a cosine similarity threshold of 0.95."""
    return link_embeddings(read_table(spark, folder, "embeddings"), min_cosine=0.95)


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams and summarize the matched items."""
    docs, benchmark = (
        read_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    index = build_benchmark_index(docs, benchmark)
    matches = find_contamination(docs, benchmark, window=10, index=index).select(
        "doc_id",
        size("positions").alias("n_hit"),
        sort_array(col("item_ids").cast("array<string>")).alias("items"),
    )
    items = coalesce("items", array())
    return (
        index.word_counts()
        .join(matches, "doc_id", "left")
        .select(
            "doc_id",
            "n_words",
            zeroifnull("n_hit").cast("long").alias("n_hit"),
            size(items).cast("long").alias("n_items"),
            sha2(array_join(items, ","), 256).alias("items_sha256"),
            col("n_hit").isNotNull().alias("contaminated"),
        )
    )


def _total_removed_length() -> Column:
    return aggregate(
        "removed_spans",
        lit(0).cast("long"),
        lambda total, span: total + span["end"] - span["start"],
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove 20-word repeats; return per-document word counts and a hash of the remaining words."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return (
        remove_repeats(docs, window=20)
        .select(
            "doc_id",
            split_words("text").alias("kept"),
            _total_removed_length().alias("n_removed"),
        )
        .select(
            "doc_id",
            (size("kept") + col("n_removed")).alias("n_words"),
            "n_removed",
            sha2(array_join("kept", " "), 256).alias("kept_sha256"),
        )
    )


def benchmark_like_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's importance weight for the benchmark and its rank in a 10% sample."""
    docs, target = (
        read_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    weights = importance.importance_weights(
        docs, target, importance.HashedNgramFeatures(longest=1)
    )
    resampled = importance.resample(weights, percent=10, min_words=20, seed=2024)
    return resampled.select("doc_id", "n_features", "weight", "score", "rank")


def repeated_byte_strings(spark: SparkSession, folder: str) -> DataFrame:
    """Remove 400-byte repeats; return per-document byte counts and a hash of the remaining bytes."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    kept_bytes = coalesce("kept_bytes", lit(b""))
    return remove_repeated_bytes(docs, min_bytes=400).select(
        "doc_id",
        (length(kept_bytes) + _total_removed_length()).alias("n_bytes"),
        _total_removed_length().alias("n_removed"),
        size("removed_spans").cast("long").alias("n_spans"),
        sha2(kept_bytes, 256).alias("kept_sha256"),
    )


def compressed_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Quantize each vector to eight 4-bit codebook indices, with per-vector and per-label error."""
    embeddings = read_table(spark, folder, "embeddings").select(
        "vec_id", "embedding", "label"
    )
    compressed = vector_codes.compress_vectors(embeddings)
    serialized_codebooks = ",".join(map(str, compressed.codebooks.ravel().tolist()))
    # Wrap the label for a null-safe join: structs compare equal even when their fields are null.
    labels = compressed.vectors.select("vec_id", struct("label").alias("label"))
    labeled_codes = materialize(compressed.codes.join(labels, "vec_id"))
    label_errors = labeled_codes.groupBy("label").agg(
        F.sum("error").alias("label_error"), count("*")
    )
    label_errors = Lookup(
        label_errors.toDF("label", "label_error", "vectors"), matches="vectors"
    )
    return label_errors.join(labeled_codes, ["label"], spread_by="vec_id").select(
        "vec_id",
        lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        lit(hashlib.sha256(serialized_codebooks.encode()).hexdigest()).alias(
            "codebooks_sha256"
        ),
    )
