"""Test that chat formatting drops duplicate conversations and prefixes of longer ones. All chat turns are synthetic."""

from __future__ import annotations

import random
from collections import defaultdict

from tests.llm.support import read_sample_rows, with_conflicting_columns
from tests.support import assert_same_rows, create_df, collect_tuples
from yardmark.llm import queries
from yardmark.llm.chats import ChatTemplate, format_chats

CHAT_LOGS_SCHEMA = "conv_id long, turn long, role string, text string"


def brute_force_format_chats(rows: list[tuple]) -> list[tuple]:
    chats = defaultdict(list)
    for conv_id, _, role, text in sorted(set(rows)):
        chats[conv_id].append(f"<|im_start|>{role}\n{text}<|im_end|>\n")

    def supersedes(left_id: int, right_id: int) -> bool:
        return chats[left_id][: len(chats[right_id])] == chats[right_id] and (
            chats[left_id] != chats[right_id] or left_id < right_id
        )

    return [
        (chat_id, "".join(turns))
        for chat_id, turns in chats.items()
        if not any(supersedes(other_id, chat_id) for other_id in chats)
    ]


def test_prefix_and_exact_dedup_matches_brute_force_when_split_into_parts(spark):
    rng, rows = random.Random(4), []
    for conv_id in range(200):
        turn_numbers = sorted(rng.sample(range(-5, 30), rng.randint(1, 7)))
        roles = ["user", "assistant"] * 4
        rows += [
            (conv_id, turn, role, rng.choice("aab"))
            for turn, role in zip(turn_numbers, roles)
        ]
    rows += rows[:40]
    expected = brute_force_format_chats(rows)
    transcripts = defaultdict(str)
    assert 10 < len(expected) < 100
    for part in (
        format_chats(create_df(spark, CHAT_LOGS_SCHEMA, rows), part_turns=3)
        .orderBy("conv_id", "part")
        .collect()
    ):
        assert part.n_turns <= 3
        transcripts[part.conv_id] += part.text
    assert_same_rows(transcripts.items(), expected)


def test_transcripts_match_brute_force_on_sample_data(spark, data_root):
    rows = [tuple(row.values()) for row in read_sample_rows(data_root, "conversations")]
    result_df = queries.chat_transcripts(spark, f"{data_root}/sf0.01")
    assert_same_rows(
        result_df.select("conv_id", "text"), brute_force_format_chats(rows)
    )


def test_splits_conversation_with_tied_turn_numbers_into_parts(spark):
    parts_df = format_chats(
        create_df(
            spark, CHAT_LOGS_SCHEMA, [(1, None, "user", str(n)) for n in range(1000)]
        ),
        part_turns=300,
    )
    assert collect_tuples(parts_df.orderBy("part"), "part", "n_turns") == [
        (0, 300),
        (1, 300),
        (2, 300),
        (3, 100),
    ]


def test_trained_spans_cover_assistant_replies(spark):
    turns = [("system", "Be brief 🙂"), ("user", "Hi"), ("assistant", "Hé!")]
    turns += [("user", "More"), ("assistant", "x" * 50_000)]
    logs_df = create_df(
        spark,
        CHAT_LOGS_SCHEMA,
        [(conv_id, n, *turn) for conv_id in (7, 8) for n, turn in enumerate(turns)],
    )
    (chat,) = format_chats(logs_df, ChatTemplate("[", "] ", "</s>")).collect()
    assert (chat.conv_id, chat.n_turns, chat.n_copies, chat.has_markers) == (
        7,
        5,
        2,
        False,
    )
    assert [chat.text[start:end] for start, end in chat.trained_spans] == [
        "Hé!</s>",
        "x" * 50_000 + "</s>",
    ]


def test_handles_nulls_ties_and_conflicting_columns(spark):
    rows = [
        (None, None, "user", "last"),
        (None, 900, None, None),
        (1, 0, "user", "a"),
        (1, 0, "user", "b"),
    ]
    rows += [
        (2, 4, "user", "b"),
        (2, 4, "user", "a"),
        (3, 0, "us", "era;"),
        (4, 0, "user", "a;"),
    ]
    logs_df = with_conflicting_columns(
        create_df(spark, CHAT_LOGS_SCHEMA, rows), "position", "digest", "part"
    )
    result_df = format_chats(logs_df, ChatTemplate("", ":", ";"))
    assert collect_tuples(result_df.filter("conv_id IS NULL"), "text") == [
        ("unknown:;user:last;",)
    ]
    expected = [(None, 2, 1, False), (1, 2, 2, False), (3, 1, 1, True), (4, 1, 1, True)]
    assert_same_rows(
        result_df.select("conv_id", "n_turns", "n_copies", "has_markers"), expected
    )
    assert format_chats(logs_df.limit(0)).count() == 0
