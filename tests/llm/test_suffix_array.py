"""Tests that run-based prefix doubling matches brute-force substring ranking and deduplication."""

import hashlib
from collections import defaultdict
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import settings as trials
from hypothesis import strategies as st

from sunsieve.llm import minimizers, suffix_array
from sunsieve.llm.queries import read_table, repeated_byte_strings
from sunsieve.llm.suffix_array import remove_repeated_bytes, suffix_ranks
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    documents,
    replace_random_words,
    random_words,
)
from tests.support import (
    LARGE_FLEET_SETTINGS,
    create_df,
    collect_sorted_rows,
    sample_folder,
    settings,
)


def find_repeated_positions(texts, length):
    """Map each ``(doc_id, start)`` of a repeated byte substring to its first occurrence."""
    occurrences = defaultdict(list)
    for doc_id, text in sorted(texts.items()):
        data = (text or "").encode()
        for start in range(len(data) - length + 1):
            occurrences[data[start : start + length]].append((doc_id, start))
    return {
        position: group[0]
        for group in occurrences.values()
        if len(group) > 1
        for position in group
    }


def ranks_by_position(ranks):
    position_ranks = [
        ((doc_id, start + offset), (rank_doc, rank_start + offset))
        for doc_id, start, count, rank_doc, rank_start in ranks.collect()
        for offset in range(count)
    ]
    assert len(dict(position_ranks)) == len(position_ranks)
    return dict(position_ranks)


@trials(deadline=None, database=None)
@given(
    st.lists(st.text("ab", max_size=40), min_size=1),
    st.integers(1, 9),
    st.integers(1, 30),
)
def test_equal_substrings_share_anchors_across_chunk_boundaries(texts, length, chunk):
    anchors, positions = defaultdict(set), []
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(minimizers, "_CHUNK", chunk)
        for runs in minimizers.iter_anchored_runs(
            pa.array(texts), length, (length + 1) // 2
        ):
            for row, run_start, count, anchor in zip(*runs):
                for start in range(run_start, run_start + count):
                    positions.append((row, start))
                    anchors[texts[row][start : start + length]].add(anchor)
    assert positions == [
        (n, offset)
        for n, text in enumerate(texts)
        for offset in range(len(text) - length + 1)
    ]
    assert all(len(distinct_anchors) == 1 for distinct_anchors in anchors.values())


def test_removes_repeated_byte_spans(spark):
    texts = {
        1: "abcde-x",
        2: "y+abcd",
        3: "zzzzz!",
        4: "ijkñ",
        5: "ijké",
        6: None,
        7: "",
        8: "bcd",
    }
    cleaned = remove_repeated_bytes(documents(spark, texts), min_bytes=4, seed_bytes=1)
    assert collect_sorted_rows(
        cleaned, "doc_id", "text", "kept_bytes", "removed_spans", "spans"
    ) == [
        (1, "e-x", b"e-x", [(0, 4)], "extra"),
        (2, "y+", b"y+", [(2, 6)], "extra"),
        (3, "!", b"!", [(0, 5)], "extra"),
        (4, "�", b"\xb1", [(0, 4)], "extra"),
        (5, "�", b"\xa9", [(0, 4)], "extra"),
        (6, None, None, [], "extra"),
        (7, "", b"", [], "extra"),
        (8, "bcd", b"bcd", [], "extra"),
    ]


def test_ranks_match_reference_around_length_threshold(spark):
    rng = Random(0)
    base_words = random_words(rng, 400)
    long_text = " ".join(random_words(rng, 60_000))
    texts = [long_text, long_text[-700:], "ab" * 300, "b" + "ab" * 60, "x" * 500]
    texts += [" ".join(replace_random_words(rng, base_words, 12)) for _ in range(10)]
    for length in (109, 110, 111):
        passage = " ".join(random_words(rng, 30))[:length]
        texts += [f"<{passage}>", f"{passage}]", passage[:60], passage[60:]]
    texts_by_id = dict(zip(rng.sample(range(-(2**61), 2**61), len(texts)), texts))
    ranks = suffix_ranks(documents(spark, texts_by_id), min_bytes=110, seed_bytes=20)
    assert ranks_by_position(ranks) == find_repeated_positions(texts_by_id, 110)


def test_salting_skewed_groups_preserves_rank_ties(spark, monkeypatch):
    monkeypatch.setattr(suffix_array, "_GROUP_POSITIONS", 150)
    rng = Random(1)
    texts = {n: "".join(rng.choices("ab", k=rng.randrange(60))) for n in range(100)}
    texts |= {n: f"{n} the same passage {n}" for n in range(100, 200)}
    small_batch_conf = {"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}
    with settings(spark, LARGE_FLEET_SETTINGS | small_batch_conf):
        ranks = ranks_by_position(
            suffix_ranks(documents(spark, texts), min_bytes=12, seed_bytes=6)
        )
    assert ranks == find_repeated_positions(texts, 12)


def test_keep_first_preserves_first_occurrence(spark):
    rng = Random(3)
    texts = {n: "".join(rng.choices("ab", k=rng.randrange(40))) for n in range(30)}
    texts |= {-2: "one passage", -1: "<one passage>", 30: "x" * 20, 31: "one passage"}
    duplicate_starts = [
        position
        for position, first in find_repeated_positions(texts, 8).items()
        if position != first
    ]
    removed_positions = {
        (doc_id, start + offset)
        for doc_id, start in duplicate_starts
        for offset in range(8)
    }
    cleaned = remove_repeated_bytes(
        documents(spark, texts), 8, seed_bytes=4, keep_first=True
    )
    cleaned_texts = dict(collect_sorted_rows(cleaned, "doc_id", "text"))
    assert [cleaned_texts[n] for n in (-2, -1, 30, 31)] == [
        "one passage",
        "<>",
        "x",
        "",
    ]
    assert cleaned_texts == {
        n: "".join(
            char
            for position, char in enumerate(text)
            if (n, position) not in removed_positions
        )
        for n, text in texts.items()
    }


def test_long_duplicate_is_encoded_as_single_run(spark):
    text = " ".join(random_words(Random(2), 15_000))
    ranks = suffix_ranks(documents(spark, {1: text, 2: f"> {text}"}))
    assert collect_sorted_rows(ranks) == [
        (1, 0, len(text) - 399, 1, 0),
        (2, 2, len(text) - 399, 1, 0),
    ]


def test_duplicate_doc_id_resolves_to_max_text(spark):
    rows = [
        (1, "abcd", None, None),
        (1, "wxyz", None, None),
        (2, "abcd wxyz", None, None),
    ]
    cleaned = remove_repeated_bytes(
        create_df(spark, DOCUMENT_SCHEMA, rows), min_bytes=4
    )
    assert collect_sorted_rows(cleaned, "doc_id", "text") == [(1, ""), (2, "abcd ")]


def test_matches_reference_on_sample_documents(spark):
    texts = dict(
        collect_sorted_rows(
            read_table(spark, sample_folder(), "documents"), "doc_id", "text"
        )
    )
    removal_masks = {
        doc_id: bytearray(len(text.encode())) for doc_id, text in texts.items()
    }
    for doc_id, start in find_repeated_positions(texts, 400):
        removal_masks[doc_id][start : start + 400] = b"\1" * 400
    expected = []
    for doc_id, mask in removal_masks.items():
        kept_bytes = bytes(
            byte
            for byte, is_removed in zip(texts[doc_id].encode(), mask)
            if not is_removed
        )
        stats = len(mask), sum(mask), (b"\0" + mask).count(b"\0\1")
        expected.append((doc_id, *stats, hashlib.sha256(kept_bytes).hexdigest()))
    assert (
        collect_sorted_rows(repeated_byte_strings(spark, sample_folder())) == expected
    )
    assert any(map(any, removal_masks.values()))


def test_handles_empty_corpus(spark):
    assert remove_repeated_bytes(documents(spark, {})).isEmpty()
