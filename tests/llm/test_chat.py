"""Tests for chat formatting. All conversations are synthetic."""

import os
import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from closebell.llm import chat
from tests.llm.corpus import make_df, generate_text, write_tables


def test_round_trip_recovers_each_turn_and_target_exactly_once(spark):
    rng = random.Random(0)
    fragments = [
        "<s>",
        "</s>",
        "<sep>",
        r"<\s>",
        r"<\\/s>",
        "<",
        "\\",
        "s>",
        "/",
        "[INST]",
        " ",
        "\n",
        "😀",
        "$1",
        "ok",
    ]
    roles = ["user", "assistant", "assistant", "system", "tool</s>", "", None]
    rows = [
        (
            conv_id,
            turn * 37 - 900,
            rng.choice(roles),
            "".join(rng.choices(fragments, k=rng.randrange(12))),
        )
        for conv_id in [None, *range(60)]
        for turn in range(1 + rng.randrange(90))
    ]
    rows += [
        (1, 100, "assistant", None),
        (1, None, "assistant", "last"),
        (1, None, None, None),
        rows[0],
        rows[99],
    ]
    rows += [
        (2, 0, "assistant", "b"),
        (2, 0, "assistant", "a"),
        (3, 1, "assistant", generate_text(0, 50_000)),
    ]
    rows += [
        (70, 0, "system", generate_text(1, 500)),
        (70, 1, "user", "a"),
        (70, 2, "assistant", "b"),
    ]
    rows.append((71, 0, "system", ""))
    rng.shuffle(rows)

    digests = chat.check_round_trip(
        make_df(spark, "conversations", rows), budget=200, history=70
    )
    actual = {row.conv_id: row[1:5] for row in digests.collect()}

    expected = {}
    for conv_id in {row[0] for row in rows}:
        turns = sorted(
            (turn is None, turn or 0, role or "", text or "")
            for key, turn, role, text in rows
            if key == conv_id
        )
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in turns)
        loss_text = "".join(text for *_, role, text in turns if role == "assistant")
        digests = [
            sha256(text.encode()).hexdigest() for text in (transcript, loss_text)
        ]
        expected[conv_id] = (len(turns), digests[0], len(loss_text), digests[1])
    assert actual == expected


@pytest.mark.parametrize("history", [0, 30])
def test_windows_respect_budget_and_keep_system_turn_and_max_history(spark, history):
    rng = random.Random(1)
    lengths = [6] + [rng.choice([4, 5, 8, 12, 20, 45, 130]) for _ in range(3000)]
    roles = ["system"] + ["user", "assistant"] * 1500
    rows = [
        (1, turn, roles[turn], str(turn).zfill(length))
        for turn, length in enumerate(lengths)
    ]
    token_counts = [length + chat.TEMPLATE_TOKENS_PER_TURN for length in lengths]

    windows = chat.format_conversations(
        make_df(spark, "conversations", rows), 100, history, F.length("text")
    )
    windows = windows.orderBy("first_turn").collect()

    ends = [window.first_turn for window in windows[1:]] + [len(rows)]
    assert windows[0].first_turn == 0
    for window, end in zip(windows, ends):
        first_turn = history_start = max(window.first_turn, 1)
        history_budget = min(
            history, 100 - token_counts[0] - sum(token_counts[first_turn:end])
        )
        while (
            history_start > 1
            and sum(token_counts[history_start - 1 : first_turn]) <= history_budget
        ):
            history_start -= 1
        included_turns = [0, *range(history_start, end)]
        targets = [
            rows[turn][3]
            for turn in range(first_turn, end)
            if roles[turn] == "assistant"
        ]
        assert window.text == "".join(
            f"<s>{roles[turn]}<sep>{rows[turn][3]}</s>" for turn in included_turns
        )
        assert [
            window.text[span.start : span.end] for span in window.loss_spans
        ] == targets
        assert window.n_tokens == sum(token_counts[turn] for turn in included_turns)
        assert window.over_budget == (window.n_tokens > 100)
        assert not window.over_budget or len(included_turns) == 2


def test_token_estimate_is_upper_bound_on_tokenizer_count(spark):
    texts = [
        generate_text(0, 30),
        "".join(map(chr, range(0x4E00, 0x4E64))),
        "😀" * 40,
        "1 2 3 </s> " * 20,
        "q" * 3_000,
    ]
    rows = [
        (1, turn, ["user", "assistant"][turn % 2], texts[turn % 5])
        for turn in range(60)
    ]
    tokenizer = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")

    windows = chat.format_conversations(
        make_df(spark, "conversations", rows), budget=1_024
    ).collect()

    assert {window.over_budget for window in windows} == {True, False}
    for window in windows:
        assert (
            len(tokenizer.encode(window.text, add_special_tokens=False))
            <= window.n_tokens
        )
        assert window.over_budget == (window.n_tokens > 1_024)


def test_only_markers_are_escaped(spark, tmp_path):
    rows = [(1, 0, "user", r"a < b \ <b>"), (1, 1, "assistant", "</s>")]

    (window,) = chat.chat_windows(
        spark, write_tables(tmp_path, conversations=rows)
    ).collect()

    assert window.text == r"<s>user<sep>a < b \ <b></s><s>assistant<sep><\/s></s>"


def test_empty_input_returns_no_windows(spark):
    assert (
        chat.audit_windows(
            chat.format_conversations(make_df(spark, "conversations", []))
        ).collect()
        == []
    )
