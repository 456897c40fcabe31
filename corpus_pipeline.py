"""Build a training mix from raw documents in five stages, each written to a Parquet table.

Each stage takes the session, the previous stage's output, and the corpus directory. All stages
except the last preserve the input columns, including any extra ones. Every stage drops rows with a
null ``doc_id`` and accepts an empty table. Texts are never truncated. From the second stage on,
rows with the same id resolve to the maximum of their ``text`` values.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, size, struct

from sunsieve.llm import language, mixing
from sunsieve.llm.decontamination import find_contamination
from sunsieve.llm.identity import deduplicate_by_id
from sunsieve.llm.jaccard import jaccard_join
from sunsieve.llm.line_templates import drop_template_lines
from sunsieve.llm.queries import assign_source_weights, read_table
from sunsieve.llm.words import WORD_PATTERN
from sunsieve.operators.skew import join_lookup
from sunsieve.session import scratch_folder

logger = logging.getLogger(__name__)

MIN_LANGUAGE_SHARE = 0.5
# Jaccard similarity threshold and shingle size for near-duplicate detection. With these values,
# about one word in 45 may differ.
NEAR_COPY_SIMILARITY, SHINGLE_WORDS = 0.8, 5


def _exclude_documents(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    docs_with_id = docs.filter(col("doc_id").isNotNull())
    rejected_ids = rejected.select("doc_id")
    return join_lookup(
        docs_with_id, rejected_ids, ["doc_id"], "left_anti", spread_by="doc_id"
    ).to(docs.schema)


def _update_char_count(docs: DataFrame) -> DataFrame:
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that are null, have no letters, or have no language covering half their words.

    The model is trained on the documents' own ``lang`` column. If there is no training data, the
    language filter is skipped with a warning. Rows with the same id are kept or dropped together.
    """
    model = language.fit_language_model(docs)
    if not model.languages:
        logger.warning(
            "No document has both a language and letters, so none is dropped for it"
        )
        return docs.filter(col("doc_id").isNotNull())
    predictions = language.identify_languages(docs, model)
    return _exclude_documents(
        docs, predictions.filter(col("score") < MIN_LANGUAGE_SHARE)
    )


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove recurring lines from all but their first document, and drop documents left blank.

    Texts with no lines removed are unchanged, even if null or blank. Rows are not deduplicated.
    """
    rows = docs.select(
        "doc_id", "text", struct("*").withField("text", lit("")).alias("row")
    )
    cleaned = (
        drop_template_lines(rows, keep_first=True)
        .filter((size("dropped_lines") == 0) | col("text").rlike(WORD_PATTERN))
        .select(col("row").withField("text", col("text")).alias("row"))
    )
    return _update_char_count(cleaned.select("row.*"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id row of each near-duplicate cluster. Texts with no words are all kept."""
    components = jaccard_join(docs, SHINGLE_WORDS, NEAR_COPY_SIMILARITY)
    return _exclude_documents(
        deduplicate_by_id(docs), components.filter("doc_id != component_id")
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop all rows of documents containing a benchmark passage. Texts with no words are kept."""
    return _exclude_documents(
        docs, find_contamination(docs, read_table(spark, sf_dir, "benchmark"))
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Build the training mix, with one row per document chunk in each block.

    Texts with no words yield no rows, duplicate rows count once, and null is a separate source.
    """
    sizes = mixing.document_sizes(docs)
    return _update_char_count(
        mixing.extract_mix_texts(
            docs, mixing.mix_sources(sizes, assign_source_weights(sizes))
        )
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_boilerplate),
    ("jaccard_join", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each to the shared scratch folder."""
    docs = read_table(spark, sf_dir, "documents")
    output_dir = scratch_folder(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output_dir}/{name}")
        docs = spark.read.parquet(f"{output_dir}/{name}")
    return docs
