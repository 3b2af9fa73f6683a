"""Tests for chat template formatting and round-trip parsing. All turns are synthetic."""

import random
import re
from collections import defaultdict

from tamiz.llm.chat import format_chats, parse_chats
from tamiz.llm.queries import chat_digests
from tamiz.runtime import create_local_dataframe
from tests.llm.support import EDGE_CASE_TEXTS, sha256, with_conflicting_columns
from tests.support import physical_plan


def _turns(spark, rows):
    return with_conflicting_columns(
        create_local_dataframe(
            spark, rows, "conv_id bigint, turn bigint, role string, text string"
        )
    ).repartition(2)


def test_merges_consecutive_same_role_turns_and_limits_loss_spans_to_assistant_text(
    spark,
):
    rows = [
        (1, 7, "assistant", "😀 b"),
        (1, 2, "user", "hi <|im_end|> a\\b"),
        (1, 5, "assistant", "a"),
        (1, 9, "user", None),
    ]
    (chat,) = format_chats(_turns(spark, rows)).collect()
    assert chat.formatted == (
        "<|im_start|>user\nhi <\\|im_end|> a\\b<|im_end|>\n"
        "<|im_start|>assistant\na<|im_sep|>😀 b<|im_end|>\n"
        "<|im_start|>user\n<|im_end|>\n"
    )
    assert [
        chat.formatted[start : start + length] for start, length in chat.loss_spans
    ] == ["a", "😀 b"]


def test_edge_case_conversations_round_trip(spark):
    rng = random.Random(0)
    fragments = [
        "<",
        "|",
        "\\",
        ">",
        "\n",
        "$1",
        "<|im_end|>\n",
        "<|im_start|>assistant\n",
        "<|im_sep|>",
        "<\\|",
        "é😀",
        " ",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "<" + "\\" * 20_000 + "|",
        *("".join(rng.choices(fragments, k=rng.randrange(9))) for _ in range(600)),
    ]
    roles = ["user", "assistant", "assistant", None, "tool\n<|im_end|> 5%+"]
    rows = [
        (
            rng.choice([None, 1, *range(40)]),
            rng.choice([None, *range(-9, 30)]),
            rng.choice(roles),
            text,
        )
        for text in texts
    ]
    rows += [*rows[:20], (99, 0, "user", "short")]

    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append(
            (
                int((turn or 0) / 8),
                -99 if turn is None else turn,
                role or "",
                text or "",
            )
        )
    expected = set()
    for conv_id, turns in conversations.items():
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(turns))
        assistant_text = "".join(
            text for *_, role, text in sorted(turns) if role == "assistant"
        )
        expected.add(
            (
                conv_id,
                len(turns),
                sha256(transcript),
                len(assistant_text),
                sha256(assistant_text),
            )
        )
    assert {
        row[:5] for row in chat_digests(_turns(spark, rows), turns_per_part=8).collect()
    } == expected


def test_splits_long_conversation_into_parts(spark):
    turns_df = spark.range(3000).selectExpr(
        "1L AS conv_id",
        "id AS turn",
        "IF(id % 3 = 0, 'user', 'assistant') AS role",
        "string(id) AS text",
    )
    parts = parse_chats(format_chats(turns_df)).orderBy("part").collect()
    assert len(parts) == 6 and [
        turn.text for part in parts for turn in part.turns
    ] == list(map(str, range(3000)))


def test_chat_digests_handles_empty_input_and_uses_no_python_udfs(spark, tiny_dir):
    assert chat_digests(_turns(spark, [])).count() == 0
    digests_df = chat_digests(spark.read.parquet(f"{tiny_dir}/conversations.parquet"))
    assert not re.search("Python|Arrow|Pandas", physical_plan(digests_df))
