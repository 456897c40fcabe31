"""Tests that boilerplate lines are removed regardless of their variable fields, and other lines are preserved."""

import math
import re
from collections import Counter, defaultdict
from random import Random

from sunsieve.llm.line_templates import TemplateTree, drop_template_lines
from sunsieve.llm.queries import documents_without_boilerplate, read_table
from tests.llm.corpus import documents, random_words, split_words
from tests.support import (
    LARGE_FLEET_SETTINGS,
    collect_sorted_rows,
    sample_folder,
    settings,
)


def line_field_keys(line, tree):
    tokens = split_words(line)
    masked = [None if re.search("[0-9]|.@.|://", token) else token for token in tokens]
    tokens = (
        masked
        if masked.count(None) < math.ceil(tree.similarity * len(tokens))
        else tokens
    )
    return [(len(tokens), *tokens[: tree.depth], *field) for field in enumerate(tokens)]


def remove_template_lines_brute_force(texts, tree):
    fields_by_line = {
        (doc_id, line_no): line_field_keys(line, tree)
        for doc_id, text in texts.items()
        for line_no, line in enumerate(text.split("\n"))
    }
    support = Counter(field for fields in fields_by_line.values() for field in fields)
    lines_by_template = defaultdict(list)
    for line_key, fields in fields_by_line.items():
        sorted_support = sorted(map(support.get, fields), reverse=True)
        if (
            fields
            and (
                cutoff := sorted_support[
                    math.ceil(tree.similarity * len(sorted_support)) - 1
                ]
            )
            >= tree.min_docs
        ):
            constant_fields = [
                field
                for field in fields
                if support[field] >= max(cutoff / 2, tree.min_docs)
            ]
            lines_by_template[tuple(constant_fields)].append(line_key)
    frequent_groups = [
        line_keys
        for line_keys in lines_by_template.values()
        if len(dict(line_keys)) >= tree.min_docs
    ]
    dropped_keys = set().union(*frequent_groups)
    retained_lines = defaultdict(list)
    for doc_id, text in texts.items():
        numbered_lines = enumerate(text.split("\n"))
        retained_lines[doc_id] += [
            line
            for line_no, line in numbered_lines
            if (doc_id, line_no) not in dropped_keys
        ]
    return [
        (doc_id, "\n".join(lines)) for doc_id, lines in sorted(retained_lines.items())
    ]


def test_dropped_lines_match_hand_computed_example(spark):
    texts = {
        1: "Posted by Ana on day 3\nOnly here.\nTwice only.\n\n1 2",
        2: "Twice only.\nPosted by Ben on day 14\n\n3 4",
        3: "Posted  by Cy on day 15\r\nPosted by hand and by post\n\n5 6",
        4: "Echo.\n" * 100_000 + "Posted by Di on day 9",
        5: "Posted by Ed on day 2",
        6: "",
        7: None,
    }
    cleaned_df = drop_template_lines(documents(spark, texts), TemplateTree(min_docs=3))
    assert collect_sorted_rows(
        cleaned_df, "doc_id", "text", "dropped_lines", "template"
    ) == [
        (1, "Only here.\nTwice only.\n\n1 2", [0], "extra"),
        (1, "Only here.\nTwice only.\n\n1 2", [0], "extra"),
        (2, "Twice only.\n\n3 4", [1], "extra"),
        (3, "Posted by hand and by post\n\n5 6", [0], "extra"),
        (4, ("Echo.\n" * 100_000)[:-1], [100_000], "extra"),
        (5, "", [0], "extra"),
        (6, "", [], "extra"),
        (7, None, [], "extra"),
    ]


def test_keeps_numeric_rows_and_drops_view_counter(spark):
    towns = "Oslo Lima Bern Riga Doha Suva Apia Baku Kyiv Male Rome Oslo".split()
    rows = {
        n: f"{1917 + n} 0.{569 - n} {1033 * n} {town}" for n, town in enumerate(towns)
    }
    texts = {n: f"{row}\nViewed {n} times since Monday" for n, row in rows.items()}
    assert (
        dict(
            collect_sorted_rows(
                drop_template_lines(documents(spark, texts)), "doc_id", "text"
            )
        )
        == rows
    )


def test_hot_template_with_repeated_values_is_kept_only_in_first_document(spark):
    rng = Random(0)
    bodies = {doc_id: " ".join(random_words(rng, 8)) for doc_id in range(3000)}
    template = "Shared with {} from the town of {} just now"
    texts = {
        doc_id: f"{body}\n{template.format(*random_words(rng, 2, 90))}"
        for doc_id, body in bodies.items()
    }
    with settings(spark, LARGE_FLEET_SETTINGS):
        cleaned_df = drop_template_lines(documents(spark, texts), keep_first=True)
        assert dict(collect_sorted_rows(cleaned_df, "doc_id", "text")) == bodies | {
            0: texts[0]
        }


def test_sample_documents_match_brute_force(spark):
    sample_dir = sample_folder("sf0.01")
    texts = dict(
        collect_sorted_rows(
            read_table(spark, sample_dir, "documents"), "doc_id", "text"
        )
    )
    cleaned_rows = collect_sorted_rows(
        documents_without_boilerplate(spark, sample_dir), "doc_id", "text"
    )
    assert cleaned_rows == remove_template_lines_brute_force(texts, TemplateTree())
    assert (
        0.9
        < sum(len(text) for _, text in cleaned_rows) / sum(map(len, texts.values()))
        < 1
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_template_lines(documents(spark, {})).isEmpty()
