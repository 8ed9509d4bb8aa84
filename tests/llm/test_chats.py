"""Tests for chat formatting. All chat turns are synthetic."""

import hashlib
import random
import re

import duckdb

from spoolway.llm import plans
from spoolway.llm.chats import format_chats
from tests.llm.corpus import get_executed_plan, with_conflicting_columns


def log(spark, rows):
    turns_df = spark.createDataFrame(
        rows, "conv_id long, turn long, role string, text string"
    )
    return with_conflicting_columns(turns_df).selectExpr(
        "*", "-1 AS part", "'x' AS digest"
    )


def format_chatml(turns):
    return "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in turns)


def test_deduplicates_snapshots_regardless_of_turn_numbering_and_splitting(
    crowded_spark,
):
    rng = random.Random(0)
    turns = [("user", "a"), ("assistant", "a"), ("user", "b")]
    chats = [rng.choices(turns, k=rng.randint(1, 5)) for _ in range(150)]
    chats += [turns * 40, turns * 39, turns * 40, [*turns * 20, turns[1]]]
    rows = [
        (conv_id, conv_id % 3 + i * (1 + conv_id % 2), *turn)
        for conv_id, chat in enumerate(chats)
        for i, turn in enumerate(chat)
    ]
    transcripts = {}
    for row in sorted(
        format_chats(log(crowded_spark, rows + rows[::7]), part_turns=4).collect()
    ):
        assert row.n_turns <= 4
        transcripts[row.conv_id] = transcripts.get(row.conv_id, "") + row.text
    maximal_chats = [
        chat
        for chat in chats
        if not any(other[: len(chat)] == chat != other for other in chats)
    ]
    assert transcripts == {
        chats.index(chat): format_chatml(chat) for chat in maximal_chats
    }


def test_edge_case_turns_sort_deterministically_and_loss_spans_cover_assistant_turns(
    spark,
):
    long_answer = "é" * 300_000
    rows = [
        (1, 2, "assistant", long_answer),
        (1, 0, "user", "😀 <|im_end|>"),
        (1, 0, "assistant", "tied"),
        (1, None, None, None),
        (None, 0, "user", "of no conversation"),
    ]
    (row,) = format_chats(log(spark, rows)).collect()
    turns = [
        ("unknown", ""),
        ("assistant", "tied"),
        ("user", "😀 < |im_end|>"),
        ("assistant", long_answer),
    ]
    assert row.text == format_chatml(turns)
    assert [row.text[start:end] for start, end in row.loss_spans] == [
        "tied<|im_end|>",
        f"{long_answer}<|im_end|>",
    ]
    assert format_chats(log(spark, [])).isEmpty()


def test_part_size_is_bounded_with_tied_null_negative_and_duplicate_turns(fine_spark):
    tied_texts = sorted(
        (f"say {i}" for i in range(60)),
        key=lambda text: hashlib.sha256(text.encode()).digest(),
    )
    chats = {
        1: [(None, "user", text) for text in tied_texts],
        2: [(i - 30, "assistant", f"say {i}") for i in range(30)],
        3: [(5, "user", "again")],
        4: [(i, "user", text) for i, text in enumerate(tied_texts[:9])],
        5: [(8, "user", "calm")],
    }
    rows = [(conv_id, *turn) for conv_id, chat in chats.items() for turn in chat] + [
        (3, *chats[3][0])
    ] * 50
    parts = sorted(format_chats(log(fine_spark, rows[::-1]), part_turns=4).collect())
    transcripts = {}
    for row in parts:
        transcripts[row.conv_id] = transcripts.get(row.conv_id, "") + row.text
    assert transcripts == {
        conv_id: format_chatml(turn[1:] for turn in chats[conv_id])
        for conv_id in (1, 2, 3, 5)
    }
    assert max(row.n_turns for row in parts) == 4 and parts[-1].part == 2


def test_plan_matches_reference_sql_without_python_udfs(spark, corpus_dir):
    with duckdb.connect() as conn:
        conn.execute(
            f"CREATE VIEW conversations AS FROM '{corpus_dir}/conversations.parquet'"
        )
        rows = conn.execute(plans.CHAT_TRANSCRIPTS_SQL).fetchall()
    transcripts_df = plans.chat_transcripts(spark, corpus_dir)
    expected = [(*row[:-1], [tuple(span.values()) for span in row[-1]]) for row in rows]
    assert sorted(transcripts_df.collect()) == sorted(expected)
    assert not re.search("Python|Arrow", get_executed_plan(transcripts_df))
