"""Test that event logs resolve to final messages and rendered text round-trips exactly. All chats are synthetic."""

import random

import pytest

from seamline.llm.chat import (
    EVENT_SCHEMA,
    KINDS,
    ChatTemplate,
    audit_chats,
    resolve_final_messages,
    format_chats,
    parse_rendered_chats,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    uses_python_execution,
    count_shuffles,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, frame

TEMPLATE = ChatTemplate()
CONTROL_TOKENS = [TEMPLATE.turn_start, TEMPLATE.turn_end, *TEMPLATE.reserved]


def test_resolves_and_renders_event_log():
    events = [
        (1, 7, 1, "delta", None, "😀!"),
        (1, 1, 0, "message", "user", "Helo"),
        (1, 2, 1, "message", "assistant", "What"),
        (1, 3, 1, "delta", None, "?"),
        (1, 4, 0, "edit", None, "Hello"),
        (1, 5, 1, "regenerate", None, None),
        (1, 6, 1, "delta", None, "Hi "),
        (1, 6, 1, "delta", None, "Hi "),
        (1, 8, 2, "message", "user", "Oops"),
        (1, 9, 2, "delete", None, None),
        (1, 10, 0, "thumbs_up", None, "ignored"),
    ]
    formatted_df = format_chats(with_conflicting_columns(frame(events, EVENT_SCHEMA)))
    expected_text = (
        "<|im_start|>user\nHello<|im_end|>\n<|im_start|>assistant\nHi 😀!<|im_end|>\n"
    )
    assert_rows_equal(
        formatted_df,
        [(1, 0, expected_text, [{"start": expected_text.index("Hi"), "length": 5}])],
    )
    assert count_shuffles(formatted_df) == 1 and not uses_python_execution(formatted_df)


def test_final_messages_match_sequential_replay_of_random_events():
    rng, kinds = random.Random(4), [*KINDS, "delta"]
    events = [
        (rng.randrange(30), seq, rng.randrange(6), rng.choice(kinds), "user", f"{seq},")
        for seq in range(900)
    ]
    state = {}
    for conv_id, _, turn, kind, _, text in events:
        prefix = state.get((conv_id, turn), "") if kind == "delta" else ""
        state[conv_id, turn] = (
            None if kind == "delete" or prefix is None else prefix + text
        )
    messages_df = resolve_final_messages(
        frame(rng.sample(events, len(events)) + events[::7], EVENT_SCHEMA),
        turns_per_part=4,
    )
    assert_rows_equal(
        messages_df.select("conv_id", "turn", "text"),
        [(*key, text) for key, text in state.items() if text],
    )


def test_text_and_role_cannot_inject_control_tokens():
    rng = random.Random(5)
    fragments = [
        *CONTROL_TOKENS,
        "\\",
        "<",
        "[",
        "|im_end|>",
        "INST]",
        "/s>",
        "\n",
        "$1",
        "%",
        "x",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "<" + "\\" * 100_000 + "s>",
        *("".join(rng.choices(fragments, k=6)) for _ in range(200)),
    ]
    roles = ["user", "assistant", None, "tool\n<|im_end|>\n+%"]
    turns = [(roles[n % 4], text) for n, text in enumerate(texts)]
    row = parse_rendered_chats(
        format_chats(
            frame(
                [(1, n, n, None, *turn) for n, turn in enumerate(turns)], EVENT_SCHEMA
            )
        )
    ).first()
    assert [tuple(turn) for turn in row.turns] == [
        (role or "", text or "") for role, text in turns
    ]
    assert row.loss_texts == [text or "" for role, text in turns if role == "assistant"]
    assert [row.text.count(token) for token in CONTROL_TOKENS] == [len(turns)] * 2 + [
        0
    ] * len(TEMPLATE.reserved)


def test_handles_nulls_ties_and_empty_input():
    events = [
        (None, None, None, None, None, None),
        (2, None, 0, "message", "user", "before all"),
        (2, 1, 0, "delta", None, "!"),
        (2, 1, 0, "edit", None, "a"),
        (2, 1, 0, "edit", None, "b"),
        (2, 0, None, "delta", "user", "no turn"),
    ]
    expected = [
        (None, None, None, "", ""),
        (2, 0, 0, "user", "b!"),
        (2, None, None, "user", "no turn"),
    ]
    assert_rows_equal(resolve_final_messages(frame(events, EVENT_SCHEMA)), expected)
    assert_rows_equal(
        audit_chats(format_chats(frame(events, EVENT_SCHEMA))).select(
            "conv_id", "n_turns"
        ),
        [(None, 1), (2, 2)],
    )
    assert audit_chats(format_chats(frame([], EVENT_SCHEMA))).collect() == []


@pytest.mark.parametrize("turns_per_part", [7, 100])
def test_splitting_long_conversation_preserves_audit_result(turns_per_part):
    events_df = frame(
        [
            (1, n, n, "message", ("user", "assistant")[n % 2], f"turn {n}")
            for n in range(700)
        ],
        EVENT_SCHEMA,
    )
    parts_df = format_chats(events_df, turns_per_part=turns_per_part)
    assert parts_df.count() == 700 // turns_per_part
    assert_rows_equal(
        audit_chats(parts_df), audit_chats(format_chats(events_df, turns_per_part=1000))
    )
