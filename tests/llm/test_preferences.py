"""Test that preference pairs split at the first differing turn and that loss masks cover exactly the assistant text."""

from __future__ import annotations

from itertools import takewhile
from random import Random

import pyarrow as pa
import pytest

from millrace.llm import jobs
from millrace.llm.bpe import load_vocabulary
from millrace.llm.preferences import ChatTemplate, format_preferences, with_tokens
from tests.llm.support import table, add_conflicting_columns
from tests.support import collect_by_key, get_physical_plan, collect_rows

TURNS_SCHEMA = "pair_id long, turn long, role string, text string"
SHORT_TEMPLATE = ChatTemplate(
    before_role="[", after_role="]", end_of_turn=";", after_turn=" "
)


def make_turns_df(spark, conversations: list[list[tuple]]):
    rows = [
        (pair_id, i, *turn)
        for pair_id, conversation in enumerate(conversations)
        for i, turn in enumerate(conversation)
    ]
    return table(spark, rows[::-1], TURNS_SCHEMA)


def get_masked_spans(row: dict, side: str) -> list[str]:
    return [row[side][span["start"] : span["end"]] for span in row[f"{side}_mask"]]


def test_formats_and_tokenizes_example_pair(spark):
    # Synthetic conversation. The final turns match, but come after the divergence and so are not part of the prompt.
    prefix = [("user", "Hi"), ("assistant", "Hello 😀"), ("user", "2+2?")]
    suffix = [("user", "Sure?<|im_end|>"), ("assistant", "Yes")]
    vocabulary = load_vocabulary()
    side_dfs = (
        make_turns_df(spark, [[*prefix, ("assistant", answer), *suffix]])
        for answer in ("4 😀", "5")
    )
    (row,) = jobs.preference_examples(*side_dfs).toArrow().to_pylist()

    assert row["prompt"] == "".join(
        f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in prefix
    )
    assert get_masked_spans(row, "chosen") == ["4 😀<|im_end|>", "Yes<|im_end|>"]
    assert get_masked_spans(row, "rejected") == ["5<|im_end|>", "Yes<|im_end|>"]
    assert (row["n_prompt_turns"], row["n_chosen_turns"], row["trainable"]) == (
        3,
        3,
        True,
    )
    for side in ("chosen", "rejected"):
        token_ids = row[f"{side}_ids"]
        loss_token_ids = [
            token
            for token, in_loss in zip(token_ids, row[f"{side}_token_mask"], strict=True)
            if in_loss
        ]
        texts = vocabulary.decode(
            pa.array([row["prompt_ids"], token_ids, loss_token_ids])
        ).to_pylist()
        assert texts == [row["prompt"], row[side], "".join(get_masked_spans(row, side))]


@pytest.mark.parametrize("turns_per_row", [None, 4])
def test_concatenated_rows_match_brute_force(spark, turns_per_row):
    rng = Random(0)

    def generate_conversation(max_turns: int) -> list[tuple]:
        return [
            (rng.choice(["user", "assistant"]), rng.choice("ab"))
            for _ in range(rng.randint(0, max_turns))
        ]

    def render(conversation: list[tuple]) -> str:
        return "".join(f"[{role}]{text}; " for role, text in conversation)

    prefixes = [generate_conversation(12) for _ in range(150)]
    sides = {
        side: [prefix + generate_conversation(7) for prefix in prefixes]
        for side in ("chosen", "rejected")
    }
    pairs_df = format_preferences(
        *(make_turns_df(spark, side) for side in sides.values()),
        SHORT_TEMPLATE,
        turns_per_row,
    )
    rows = pairs_df.orderBy("piece").toArrow().to_pylist()
    for row in rows:
        assert (
            row["n_prompt_turns"] + row["n_chosen_turns"] <= 4
            if turns_per_row
            else row["piece"] == 0
        )
    for pair_id, pair in enumerate(zip(*sides.values(), strict=True)):
        prefix_len = len(
            list(
                takewhile(
                    lambda turn_pair: turn_pair[0] == turn_pair[1],
                    zip(*pair, strict=False),
                )
            )
        )
        pair_rows = [row for row in rows if row["pair_id"] == pair_id]
        answers = [
            [f"{text};" for role, text in turns[prefix_len:] if role == "assistant"]
            for turns in pair
        ]
        assert "".join(row["prompt"] for row in pair_rows) == render(
            pair[0][:prefix_len]
        )
        assert ["".join(row[side] for row in pair_rows) for side in sides] == [
            render(turns[prefix_len:]) for turns in pair
        ]
        assert [
            [text for row in pair_rows for text in get_masked_spans(row, side)]
            for side in sides
        ] == answers
        assert all(
            row["trainable"] == (all(answers) and len(pair_rows) == 1)
            for row in pair_rows
        )


def test_chosen_and_rejected_may_use_different_turn_numbers(spark):
    # Synthetic conversation.
    chosen_df = table(
        spark, [(1, 0, "user", "Hi"), (1, 1, "assistant", "Hello")], TURNS_SCHEMA
    )
    rejected_df = table(
        spark, [(1, 10, "user", "Hi"), (1, 5_000, "assistant", "No")], TURNS_SCHEMA
    )
    pairs_df = format_preferences(chosen_df, rejected_df, SHORT_TEMPLATE)
    assert collect_by_key(
        pairs_df, "piece", "prompt", "chosen", "rejected", "trainable"
    ) == {0: ("[user]Hi; ", "[assistant]Hello; ", "[assistant]No; ", True)}


def test_long_pair_produces_one_row_with_one_shuffle(spark):
    # Synthetic conversation with 1,026 turns.
    prefix = [("user", "a"), ("assistant", "b")] * 512 + [("user", "c")]
    pairs_df = format_preferences(
        *(make_turns_df(spark, [[*prefix, ("assistant", answer)]]) for answer in "yn"),
        SHORT_TEMPLATE,
    )
    assert get_physical_plan(pairs_df).count("Exchange") == 1
    assert collect_rows(pairs_df, "prompt", "chosen", "rejected", "trainable") == [
        (
            "[user]a; [assistant]b; " * 512 + "[user]c; ",
            "[assistant]y; ",
            "[assistant]n; ",
            True,
        )
    ]


def test_turns_with_null_pair_id_are_not_grouped_into_one_row(spark):
    side_dfs = (
        table(spark, [(None, 0, "assistant", text) for text in messages], TURNS_SCHEMA)
        for messages in ("aab", "bc")
    )
    assert sorted(
        collect_rows(
            format_preferences(*side_dfs, SHORT_TEMPLATE),
            "prompt",
            "chosen",
            "rejected",
            "trainable",
        )
    ) == [
        ("", "", "[assistant]c; ", False),
        ("", "[assistant]a; ", "", False),
        ("[assistant]b; ", "", "", False),
    ]


def test_turns_with_null_turn_number_respect_turns_per_row(spark):
    numbers = [f"{i:04}" for i in range(3_000)]
    messages_by_side = {
        "chosen": numbers,
        "rejected": numbers[:777] + numbers[778:2_000],
    }
    side_dfs = (
        table(
            spark, [(7, None, "assistant", text) for text in messages * 2], TURNS_SCHEMA
        )
        for messages in messages_by_side.values()
    )
    rows = (
        format_preferences(*side_dfs, SHORT_TEMPLATE, turns_per_row=100)
        .orderBy("piece")
        .toArrow()
        .to_pylist()
    )
    assert [row["n_prompt_turns"] + row["n_chosen_turns"] for row in rows] == [100] * 30
    assert "".join(row["prompt"] for row in rows) == "".join(
        f"[assistant]{i:04}; " for i in range(777)
    )
    for side, messages in messages_by_side.items():
        assert [text for row in rows for text in get_masked_spans(row, side)] == [
            f"{text};" for text in messages[777:]
        ]
    assert not any(row["trainable"] for row in rows)


def test_handles_edge_case_rows_and_empty_input(spark):
    long_text = "word " * 100_000
    shared_turns = [
        (None, None, None, None),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (3, 0, "user", "same"),
    ]
    chosen_df = table(
        spark,
        [
            *shared_turns,
            *shared_turns,
            (1, 5, "assistant", long_text),
            (2, 0, "user", "alone"),
        ],
        TURNS_SCHEMA,
    )
    pairs_df = format_preferences(
        add_conflicting_columns(chosen_df, "side", "piece"),
        table(spark, shared_turns, TURNS_SCHEMA),
        SHORT_TEMPLATE,
    )
    assert collect_by_key(
        with_tokens(pairs_df, load_vocabulary()),
        "pair_id",
        "prompt",
        "chosen",
        "rejected",
        "trainable",
    ) == {
        None: ("[unknown]; ", "", "", False),
        1: ("[user]a; [user]b; ", f"[assistant]{long_text}; ", "", False),
        2: ("", "[user]alone; ", "", False),
        3: ("[user]same; ", "", "", False),
    }
    assert (
        with_tokens(
            format_preferences(make_turns_df(spark, []), make_turns_df(spark, [])),
            load_vocabulary(),
        ).collect()
        == []
    )
