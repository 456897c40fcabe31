"""Tests that chat windows respect the token budget and round-trip exactly. All conversations are synthetic."""

from random import Random

import pytest

from sunsieve.llm import chat
from sunsieve.llm.queries import chat_digests, read_table
from tests.llm.corpus import plan_uses_python, sha256, with_clashing_columns
from tests.support import (
    LARGE_FLEET_SETTINGS,
    create_df,
    collect_sorted_rows,
    sample_folder,
    settings,
)

TURN_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
EDGE_CASE_TOKENS = [
    "<turn>",
    "</turn>\n",
    "<text>",
    "<",
    "\\",
    "<\\",
    "turn>",
    "\n",
    "😀",
    "$1",
    "é",
    " ",
]


def make_edge_case_turns():
    rng = Random(0)
    rows = [(1, -1, "system", "Be <text> brief")]
    for conv_id, n_turns in [(1, 150), (2, 20)]:
        for turn in range(n_turns):
            text = "".join(
                rng.choices(EDGE_CASE_TOKENS, k=rng.choice([0, 3, 10, 40, 150]))
            )
            rows.append((conv_id, turn, ("user", "assistant")[turn % 2], text))
    return rows + [
        (3, 0, None, "no role"),
        (3, 1, "assistant", None),
        (3, None, "assistant", "last"),
        (3, 2, "assistant", "twice"),
        (3, 2, "assistant", "twice"),
        (3, 2, "</turn>\n<text>", "tied"),
        (4, 0, "system", "alone"),
        (5, 0, "system", "long " * 5000),
        (5, 1, "assistant", "longer " * 200_000),
        (None, 0, "user", "of no conversation"),
    ]


def group_sorted_turns(rows):
    conversations = {}
    for conv_id, turn, role, text in rows:
        sort_key = (turn is None, turn or 0)
        conversations.setdefault(conv_id, []).append((sort_key, role or "", text or ""))
    conversations.pop(None, None)
    return {
        key: [turn[1:] for turn in sorted(turns)]
        for key, turns in conversations.items()
    }


def expected_digests(rows):
    digests = []
    for conv_id, turns in sorted(group_sorted_turns(rows).items()):
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        loss_text = "".join(text for role, text in turns if role == "assistant")
        digests.append(
            (conv_id, len(turns), sha256(transcript), len(loss_text), sha256(loss_text))
        )
    return digests


def test_windows_match_hand_computed_example(spark):
    messages = [
        ("system", "s"),
        ("user", "a"),
        ("assistant", "b"),
        ("user", "c"),
        ("assistant", "d"),
    ]
    turns_df = create_df(
        spark, TURN_SCHEMA, [(1, i, *message) for i, message in enumerate(messages)]
    )
    rendered = [f"<turn>{role}<text>{text}</turn>\n" for role, text in messages]
    windows_df = chat.build_chat_windows(turns_df, budget=21, history_tokens=10)
    assert collect_sorted_rows(
        windows_df.select("first_turn", "n_repeated", "text", chat.extract_loss_texts())
    ) == [
        (0, 0, "".join(rendered[:4]), ["b"]),
        (4, 3, "".join([rendered[0], *rendered[2:]]), ["d"]),
    ]
    assert not plan_uses_python(windows_df)


@pytest.mark.parametrize("plan", [{}, LARGE_FLEET_SETTINGS], ids=["small", "hot"])
def test_windows_respect_token_budget_and_cover_each_turn_once(spark, plan):
    rows = make_edge_case_turns()
    with settings(spark, plan):
        windows_df = chat.build_chat_windows(
            with_clashing_columns(create_df(spark, TURN_SCHEMA, rows)), 48, 16
        )
        parsed_columns = {
            "own": chat.parse_new_turns(),
            "targets": chat.extract_loss_texts(),
        }
        windows = windows_df.withColumns(parsed_columns).orderBy("first_turn").collect()
    for conv_id, turns in group_sorted_turns(rows).items():
        conv_windows = [window for window in windows if window.conv_id == conv_id]
        assert [tuple(turn) for window in conv_windows for turn in window.own] == turns
        targets = [text for window in conv_windows for text in window.targets]
        assert targets == [text for role, text in turns if role == "assistant"]
        assert all(
            window.n_tokens <= 48 or len(window.own) == 1 for window in conv_windows
        )
    long_conv_windows = [window for window in windows if window.conv_id == 1]
    assert all(
        window.text.startswith("<turn>system<text>Be <\\text> brief</turn>")
        for window in long_conv_windows
    )
    assert all(window.text.count("<turn>system") == 1 for window in long_conv_windows)
    assert max(window.n_repeated for window in long_conv_windows) > 2


def test_digests_match_input_conversations(spark):
    sample_df = read_table(spark, sample_folder(), "conversations")
    rows = [
        (conv_id + 100, *rest) for conv_id, *rest in sample_df.collect()
    ] + make_edge_case_turns()
    digests_df = chat_digests(create_df(spark, TURN_SCHEMA, rows))
    assert collect_sorted_rows(digests_df, *digests_df.columns[:5]) == expected_digests(
        rows
    )


def test_empty_input_returns_no_rows(spark):
    assert chat_digests(create_df(spark, TURN_SCHEMA, [])).isEmpty()
