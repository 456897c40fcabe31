"""Tests for detecting licence notices by matching sequences of sentences."""

import re
from pathlib import Path
from random import Random

import pytest

from sunsieve.llm.license_rules import (
    CATEGORIES,
    CONTEXT_PATTERNS,
    RESERVED,
    RULES,
    SENTENCE_PATTERNS,
)
from sunsieve.llm.licenses import scan_licenses
from sunsieve.llm.queries import document_licenses, read_table
from tests.llm.corpus import documents, plan_uses_python
from tests.support import collect_sorted_rows, sample_folder

# Abridged public licence notices; the copyright holders are fictional.
BSD_GRANT = """ * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:"""
BSD_SOURCE_CLAUSE = (
    " * 1. Redistributions of source code must retain the above copyright notice."
)
BSD_BINARY_CLAUSE = " * 2. Redistributions in binary form must\n *    reproduce the above copyright notice."
BSD_ENDORSEMENT_CLAUSE = " * 3. No name may be used to endorse or promote products\n * derived from this software."
MIT = """# Permission is hereby granted, free of charge, to any person obtaining
# a copy of this software, to deal in it without restriction:
#
# The above copyright notice and this permission notice shall be included in all copies.
# THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND."""
GPL = """This program is free software; you can redistribute it and/or modify it under
the terms of the GNU General
Public License as published by the Free Software Foundation; either version 2 of the License,
or (at your option) any later version."""

GPL_OPENING = """      GNU GENERAL PUBLIC LICENSE
         Version 3, 29 June 2007

 Everyone is permitted to copy and distribute verbatim copies
 of this license document, but changing it is not allowed."""
GPL_CLOSING = "Use the GNU Lesser General Public License instead of this License."
APACHE_TITLE = (
    "Apache License\n Version 2.0, January 2004\n http://www.apache.org/licenses/"
)

CASES = [
    (None, [], "none"),
    ("", [], "none"),
    ("She studied at MIT. Version 2 of the software is available.", [], "none"),
    (MIT, ["MIT"], "permissive"),
    (GPL, ["GPL-2.0-or-later"], "copyleft"),
    (
        "\n".join([BSD_GRANT, BSD_SOURCE_CLAUSE, BSD_BINARY_CLAUSE]),
        ["BSD-2-Clause"],
        "permissive",
    ),
    ("\n".join([BSD_GRANT, BSD_BINARY_CLAUSE, BSD_SOURCE_CLAUSE]), [], "unknown"),
    (
        "\n".join(
            [
                "Copyright Example Ltd. All rights reserved.",
                BSD_GRANT,
                BSD_SOURCE_CLAUSE,
                BSD_BINARY_CLAUSE,
                BSD_ENDORSEMENT_CLAUSE,
            ]
        ),
        ["BSD-3-Clause"],
        "permissive",
    ),
    ("ALL  RIGHTS\nRESERVED", ["All-Rights-Reserved"], "proprietary"),
    ("Licenced under the LGPLv2.1 or later.", ["LGPL-2.1-or-later"], "copyleft"),
    ("// SPDX-License-Identifier: Apache-2.0", ["Apache-2.0"], "permissive"),
    (
        "It is subject to the terms of the Mozilla Public License, v. 2.0.",
        ["MPL-2.0"],
        "copyleft",
    ),
    (
        "Published under a Creative Commons Attribution-ShareAlike licence",
        ["CC-BY-SA"],
        "copyleft",
    ),
    ("Licensed under CC BY 4.0", ["CC-BY"], "permissive"),
    (
        "Licensed under CC BY-NC-ND 4.0. Released under the MIT License. License: MIT",
        ["CC-BY-NC-ND", "MIT"],
        "restricted",
    ),
    ("This is not licensed under the MIT License.", [], "unknown"),
    (
        "SPDX-License-Identifier: MIT AND GPL-3.0-only",
        ["MIT", "GPL-3.0-only"],
        "copyleft",
    ),
    ("SPDX-License-Identifier: MIT AND Example-1.0", ["MIT", "Other"], "unknown"),
    (
        "SPDX-License-Identifier: (GPL-2.0+ WITH Classpath-exception-2.0) OR GPL-3.0",
        ["GPL-2.0-or-later", "GPL-3.0-only"],
        "copyleft",
    ),
    (
        "Licensed under the MIT License or the GPL version 3.",
        ["MIT", "GPL-3.0-only"],
        "copyleft",
    ),
    (
        "Licensed under the MIT License, which is compatible with the GPL.",
        ["MIT"],
        "permissive",
    ),
    ("The MIT License and the GPL version 3 are popular licences.", [], "none"),
    ("MIT License\n\nCopyright (c) 2020 Example Ltd", ["MIT"], "permissive"),
    ("The MIT License (MIT)\nCopyright (c) 2020 Example Ltd", ["MIT"], "permissive"),
    (APACHE_TITLE, ["Apache-2.0"], "permissive"),
    (GPL_OPENING, ["GPL-3.0-only"], "copyleft"),
    ("\n\n".join([GPL_OPENING, GPL, GPL_CLOSING]), ["GPL-3.0-only"], "copyleft"),
    (
        "This was never released under the MIT License or the ISC License.",
        [],
        "unknown",
    ),
    ("This work is not placed in the public domain.", [], "unknown"),
    ("It isn't licensed under MIT but released under the AGPL.", ["AGPL"], "copyleft"),
    (
        "Licensed under the GPL.\n\nHello.\n\nVersion 2 software is out.",
        ["GPL"],
        "copyleft",
    ),
    ("Licensed under the Example Company Licence.", [], "unknown"),
    (
        "Some words. " * 200_000 + "placed in the public domain",
        ["Public-Domain"],
        "public_domain",
    ),
]


@pytest.fixture(scope="module")
def scanned(spark):
    docs_df = documents(
        spark, {doc_id: text for doc_id, (text, _, _) in enumerate(CASES)}
    )
    return collect_sorted_rows(scan_licenses(docs_df), "doc_id", "licenses", "category")


@pytest.mark.parametrize("number", range(len(CASES)))
def test_detects_licenses_and_category(scanned, number):
    n_rows = 2 if number == 0 else 1
    assert [row[1:] for row in scanned if row[0] == number] == [
        CASES[number][1:]
    ] * n_rows


def test_rules_use_known_sentences_and_have_a_category():
    known_steps = {*SENTENCE_PATTERNS, *" ".join(CONTEXT_PATTERNS).split(), "..."}
    for name, steps in RULES:
        assert {step.rstrip("?") for step in steps.split()} <= known_steps
        assert re.search("|".join(CATEGORIES.values()), name)


def test_identifies_full_license_files(spark):
    license_dir = Path("/usr/share/common-licenses")
    if not license_dir.exists():
        pytest.skip("This system keeps no licence texts")
    expected = {
        "Apache-2.0": "Apache-2.0",
        "BSD": "BSD-3-Clause",
        "GPL-2": "GPL-2.0-only",
        "GPL-3": "GPL-3.0-only",
        "LGPL-2.1": "LGPL-2.1-only",
        "LGPL-3": "LGPL-3.0-only",
        "MPL-2.0": "MPL-2.0",
    }
    docs_df = documents(
        spark, {n: (license_dir / name).read_text() for n, name in enumerate(expected)}
    )
    actual = dict(collect_sorted_rows(scan_licenses(docs_df), "doc_id", "licenses"))
    assert list(actual.values()) == [[name] for name in expected.values()]


def find_match_end(steps, tokens, position):
    """Match rule steps from ``position`` with backtracking; return the end index, or None if they don't match."""
    if not steps:
        return position
    (step, *remaining_steps), token = steps, (tokens + ["["])[position]
    branches = [(remaining_steps, position + 1)] if token == step.rstrip("?") else []
    if step.endswith(("?", "...")):
        branches.append((remaining_steps, position))
    if step == "..." and token != "title" and not token.startswith("["):
        branches.append((steps, position + 1))
    ends = (
        find_match_end(next_steps, tokens, next_position)
        for next_steps, next_position in branches
    )
    return next((end for end in ends if end is not None), None)


def reference_license_names(sentence_ids):
    tokens, is_negated = [], False
    for previous_name, name in zip([None, *sentence_ids], sentence_ids):
        continues_negation = previous_name == "denied" or re.fullmatch(
            r"also|version_.*|or_later|.*_named", name
        )
        is_negated = name == "denied" or (is_negated and continues_negation)
        tokens += [name] if name == "denied" or not is_negated else []
    for name, steps in RULES:
        position = 0
        while position < len(tokens):
            if (end := find_match_end(steps.split(), tokens, position)) is not None:
                tokens[position:end] = [f"[{name}"]
            position += 1
    names = [
        name[1:] if name[0] == "[" else RESERVED
        for name, next_name in zip(tokens, [*tokens[1:], "end"])
        if name[0] == "[" or (name == "reserved" != next_name and next_name[0] != "[")
    ]
    return list(dict.fromkeys(names))


def test_rules_agree_with_reference_matcher_on_shuffled_sentences(spark):
    rng = Random(0)
    fragments = [
        BSD_GRANT,
        BSD_SOURCE_CLAUSE,
        BSD_BINARY_CLAUSE,
        BSD_ENDORSEMENT_CLAUSE,
        GPL_CLOSING,
    ] * 4 + [text or "" for text, _, _ in CASES[:-1]]
    texts = {
        doc_id: "\n\n".join(rng.choices(fragments, k=doc_id % 8))
        for doc_id in range(500)
    }
    rows = collect_sorted_rows(
        scan_licenses(documents(spark, texts)), "sentence_ids", "licenses"
    )
    assert rows == [
        (sentence_ids, reference_license_names(sentence_ids))
        for sentence_ids, _ in rows
    ]


def test_detects_licenses_in_sample_documents(spark):
    license_by_phrase = {
        "MIT License": "MIT",
        "Apache License, Version 2.0": "Apache-2.0",
        "General Public License, version 3": "GPL-3.0-only",
        "CC BY-NC 4.0": "CC-BY-NC",
        "All rights reserved": "All-Rights-Reserved",
    }
    texts = collect_sorted_rows(
        read_table(spark, sample_folder("sf0.01"), "documents"), "doc_id", "text"
    )
    licenses_df = document_licenses(spark, sample_folder("sf0.01"))
    assert collect_sorted_rows(licenses_df, "doc_id", "licenses") == [
        (doc_id, [name for phrase, name in license_by_phrase.items() if phrase in text])
        for doc_id, text in texts
    ]
    assert not plan_uses_python(licenses_df)


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(documents(spark, {})).isEmpty()
