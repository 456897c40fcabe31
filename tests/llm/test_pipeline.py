"""Tests that each corpus pipeline stage removes only the bad data injected for that stage."""

from random import Random

import pytest
from pyspark.sql.functions import col, length

import corpus_pipeline
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    documents,
    replace_random_words,
    random_words,
    with_clashing_columns,
)
from tests.support import create_df, collect_sorted_rows

CLEAN_DOC_IDS = range(20)
NO_TEXT, NO_LETTERS, ONLY_FOOTER, COPY, NEAR_COPY, LEAK = range(100, 106)


def write_corpus(spark, folder, docs, benchmark_text="nothing"):
    docs.write.parquet(f"{folder}/documents.parquet")
    benchmark = create_df(spark, "item_id bigint, text string", [(1, benchmark_text)])
    benchmark.write.parquet(f"{folder}/benchmark.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def stages(spark, tmp_path_factory):
    """Run the stages in order and return the input and each stage's output, keyed by name."""
    rng = Random(0)
    bodies = [
        random_words(rng, 100_000 if doc_id == 5 else 200) for doc_id in CLEAN_DOC_IDS
    ]
    benchmark_text = " ".join(random_words(rng, 15))
    footer = "Viewed {} times since Monday"
    texts = {n: f"{' '.join(bodies[n])}\n{footer.format(n)}" for n in CLEAN_DOC_IDS} | {
        NO_TEXT: None,
        NO_LETTERS: "12 + 34",
        ONLY_FOOTER: footer.format(7),
        COPY: " ".join(bodies[1]),
        NEAR_COPY: " ".join(replace_random_words(rng, bodies[2], 2)),
        LEAK: f"{' '.join(random_words(rng, 100))} {benchmark_text}",
    }
    rows = [
        (n, texts[n], "xx" if n % 5 else None, [None, "a", "b"][n % 3]) for n in texts
    ]
    docs = with_clashing_columns(
        create_df(spark, DOCUMENT_SCHEMA, [*rows, rows[3], (None, *rows[4][1:])])
    )
    outputs = {"input": docs.withColumn("n_chars", length("text").cast("long"))}
    folder = write_corpus(
        spark, tmp_path_factory.mktemp("corpus"), outputs["input"], benchmark_text
    )
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, folder).write.parquet(f"{folder}/{name}")
        docs = outputs[name] = spark.read.parquet(f"{folder}/{name}")
    return outputs


@pytest.mark.parametrize(
    "name, others",
    [
        ("language_id", [3, ONLY_FOOTER, COPY, NEAR_COPY, LEAK]),
        ("line_dedup", [3, COPY, NEAR_COPY, LEAK]),
        ("jaccard_join", [LEAK]),
        ("decontamination", []),
    ],
)
def test_filter_stage_preserves_clean_documents_and_schema(stages, name, others):
    assert collect_sorted_rows(stages[name], "doc_id") == [
        (doc_id,) for doc_id in sorted([*CLEAN_DOC_IDS, *others])
    ]
    assert stages[name].dtypes == stages["input"].dtypes
    assert (
        stages[name]
        .filter("n_chars != length(text) OR dropped_lines != 'extra'")
        .isEmpty()
    )


def test_line_dedup_keeps_footer_only_in_first_document(stages):
    assert collect_sorted_rows(
        stages["line_dedup"].filter(col("text").contains("Monday")), "doc_id"
    ) == [(0,)]


def test_mixing_upsamples_filtered_corpus_to_target_ratio(stages):
    filtered_word_count, mixed_word_count = (
        sum(len(text.split()) for (text,) in collect_sorted_rows(stages[name], "text"))
        for name in ("decontamination", "mixing")
    )
    assert mixed_word_count == pytest.approx(1.5 * filtered_word_count, rel=0.005)


def test_language_filter_keeps_all_documents_in_unlabeled_corpus(spark, caplog):
    docs = documents(spark, {1: "some words", 2: "other words"}).distinct()
    assert collect_sorted_rows(
        corpus_pipeline.keep_known_languages(spark, docs, ""), "doc_id"
    ) == [(1,), (2,)]
    assert "none is dropped" in caplog.text


def test_null_and_blank_texts_pass_through_intermediate_stages(spark, tmp_path):
    docs = documents(spark, {1: None, 2: "", 3: " \n"}).distinct()
    folder = write_corpus(spark, tmp_path, docs)
    for _, stage in corpus_pipeline.STAGES[1:-1]:
        rows = collect_sorted_rows(stage(spark, docs, folder), "doc_id", "text")
        assert rows == [(1, None), (2, ""), (3, " \n")]
    assert corpus_pipeline.mix_to_weights(spark, docs, folder).isEmpty()


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(
        spark, write_corpus(spark, tmp_path, documents(spark, {}))
    ).isEmpty()
