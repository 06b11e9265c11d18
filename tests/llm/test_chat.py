"""Round-trip tests for chat window formatting. All conversations are synthetic."""

from itertools import groupby

import pytest
from tokenizers import Tokenizer

from tests.builders import records, collect_sorted_tuples
from tests.llm.builders import TURN_SCHEMA, random_prose, table, with_clashing_columns
from tickloom.llm import chat
from tickloom.llm.chat import (
    END,
    START,
    format_windows,
    extract_loss_text,
    extract_new_turns,
)
from tickloom.llm.tokens import default_vocabulary


def windows_by_conversation(spark, rows, **options) -> dict[int, list[dict]]:
    windows_df = format_windows(
        with_clashing_columns(table(spark, TURN_SCHEMA, rows)), **options
    )
    parsed_df = windows_df.withColumns(
        {"turns": extract_new_turns(), "loss": extract_loss_text()}
    )
    windows = records(parsed_df.coalesce(1).orderBy("conv_id", "first_turn"))
    return {
        conv_id: list(group)
        for conv_id, group in groupby(windows, lambda window: window["conv_id"])
    }


def flatten_turns(windows: list[dict]) -> list[tuple]:
    return [
        (turn["role"], turn["text"]) for window in windows for turn in window["turns"]
    ]


def test_short_conversation_yields_one_window_with_loss_on_assistant_text(spark):
    rows = [(1, 1, "assistant", "Hi 😀"), (1, 0, "user", "a<|im_end|>")]
    text = "<|im_start|>user\na<\\|im_end|><|im_end|>\n<|im_start|>assistant\nHi 😀<|im_end|>\n"
    actual = collect_sorted_tuples(
        format_windows(table(spark, TURN_SCHEMA, rows)), "text", "loss_spans"
    )
    assert actual == [
        (text, [{"start": text.index("Hi"), "end": text.index("😀") + 1}])
    ]


@pytest.mark.parametrize("budget", [150, 400])
def test_long_conversations_fit_token_budget_and_include_each_answer_in_loss_once(
    spark, rng, monkeypatch, budget
):
    monkeypatch.setattr(chat, "_BLOCK_TURNS", 16)
    conversations = {}
    for i in range(12):
        roles = ["system"] * (i % 2) + ["user", "assistant"] * rng.randint(1, 40)
        conversations[i] = [
            (role, random_prose(rng, rng.choice([1, 3, 8, 15, 20, 90])))
            for role in roles
        ]
    rows = [
        (conv_id, index, *turn)
        for conv_id, turns in conversations.items()
        for index, turn in enumerate(turns)
    ]
    rng.shuffle(rows)
    options = {"budget": budget, "history_tokens": 60, "history_turns": 2}
    actual = windows_by_conversation(spark, rows, **options)
    total_history_turns = 0
    tokenizer = Tokenizer.from_file(default_vocabulary())

    for conv_id, turns in conversations.items():
        assert flatten_turns(actual[conv_id]) == turns
        answers = "".join(text for role, text in turns if role == "assistant")
        assert "".join(window["loss"] for window in actual[conv_id]) == answers
        for window in actual[conv_id]:
            start = window["first_turn"]
            end = window["first_turn"] + len(window["turns"])
            system_turns = turns[: conv_id % 2 if start else 0]
            n_history = window["n_repeated"] - len(system_turns)
            window_turns = system_turns + turns[start - n_history : end]
            rendered = [f"{START}{role}\n{text}{END}\n" for role, text in window_turns]
            token_counts = [
                len(tokenizer.encode(turn, add_special_tokens=False))
                for turn in rendered
            ]
            assert window["text"] == "".join(rendered) and window["n_tokens"] == sum(
                token_counts
            )
            assert (
                n_history <= 2
                and sum(token_counts[len(system_turns) : window["n_repeated"]]) <= 60
            )
            assert window["over_budget"] == (sum(token_counts) > budget)
            assert not window["over_budget"] or len(rendered) == len(system_turns) + 1
            total_history_turns += n_history
    assert total_history_turns


def test_delimiters_in_text_or_role_cannot_inject_turns(spark, rng):
    fragments = [
        START,
        END,
        "<",
        "|",
        "\\",
        "<\\",
        "<\\n",
        "\n",
        "n",
        "assistant\n",
        "é",
    ]

    def random_payload() -> str:
        return "".join(rng.choices(fragments, k=rng.randint(0, 8)))

    turns = [
        (rng.choice(["assistant", random_payload()]), random_payload())
        for _ in range(400)
    ]
    (windows,) = windows_by_conversation(
        spark, [(0, n, *t) for n, t in enumerate(turns)]
    ).values()
    assert flatten_turns(windows) == turns
    assert "".join(w["loss"] for w in windows) == "".join(
        t for r, t in turns if r == "assistant"
    )


def test_handles_edge_case_rows(spark):
    long_text = "word " * 50_000
    rows = [
        (None, None, None, None),
        (None, 0, "user", "no id"),
        (1, None, "user", "last"),
        (1, 5, "user", "b"),
        (1, 5, "user", "a"),
        (1, 5, "assistant", None),
        (1, -3, "assistant", "twice"),
        (1, -3, "assistant", "twice"),
        (2, 0, "assistant", long_text),
    ]
    actual = windows_by_conversation(spark, rows)
    assert flatten_turns(actual[None]) == [("user", "no id"), ("", "")]
    assert [text for _, text in flatten_turns(actual[1])] == [
        "twice",
        "twice",
        "",
        "a",
        "b",
        "last",
    ]
    assert [(window["loss"], window["over_budget"]) for window in actual[2]] == [
        (long_text, True)
    ]
    assert windows_by_conversation(spark, []) == {}
