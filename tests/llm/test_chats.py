"""Tests for chat layouts and the chat template. All conversations are synthetic."""

from __future__ import annotations

import json
import random
from hashlib import sha256
from itertools import groupby

from pyspark.sql import functions as F

from stallwise.llm import chat_template
from stallwise.llm.chat_layouts import LAYOUTS, Layout, TurnSpec, normalize_turns
from stallwise.llm.chat_template import format_turns, parse, render, unescape
from stallwise.llm.conversations import (
    audit,
    split_conversations,
    format_records,
    format_rows,
)
from stallwise.operators.small import create_local_dataframe
from tests.comparing import assert_same_rows

CONVERSATION = [("system", "s"), ("user", "q"), ("assistant", "a")]
RECORDS = {
    "messages": {
        "messages": [{"role": role, "content": text} for role, text in CONVERSATION]
    },
    "message_parts": {
        "system": "s",
        "messages": [
            {
                "role": "user",
                "content": [{"type": "image"}, {"type": "text", "text": "q"}],
            },
            {"role": "assistant", "content": "a"},
        ],
    },
    "from_value": {
        "id": 7,
        "conversations": [
            {"from": r, "value": t} for r, t in zip(("system", "human", "gpt"), "sqa")
        ],
    },
    "contents": {
        "contents": [
            {"role": r, "parts": [{"text": t}]}
            for r, t in zip(("system", "user", "model"), "sqa")
        ]
    },
    "instruction": {"output": "a", "input": "", "instruction": "q", "system": "s"},
    "instruction_response": {
        "system": "s",
        "instruction": "",
        "context": "q",
        "response": "a",
    },
    "completion": {"system": "s", "prompt": "q", "completion": "a"},
    "response": {
        "system": "s",
        "prompt": "q",
        "response": "a",
        "meta": {"tags": ["x"]},
    },
    "question": {"system": "s", "question": "q", "answer": "a"},
}


def records(spark, rows):
    df = create_local_dataframe(spark, rows, "conv_id long, part long, record string")
    return df.withColumns({name: F.lit(1) for name in ("turns", "layout", "formatted")})


def collect_canonical_turns(spark, texts, layouts=LAYOUTS):
    df = records(spark, [(n, 0, text) for n, text in enumerate(texts)])
    return normalize_turns(df, layouts).orderBy("conv_id").collect()


def test_all_layouts_normalize_to_same_turns(spark):
    result = collect_canonical_turns(spark, map(json.dumps, RECORDS.values()))
    assert [row.layout for row in result] == list(RECORDS)
    assert all(row.turns == CONVERSATION and row.problem is None for row in result)
    assert len({row.fingerprint for row in result}) == len(RECORDS)


def test_fingerprints_ignore_values_and_unknown_records_are_reported(spark):
    texts = [
        '{"instruction": "q", "input": "more", "output": 1.50}',
        '{"output": null, "input": true, "instruction": "\\ud83d"}',
        '{"thread": {"posts": [{"by": {"kind": "staff"}, "body": "hello"}]}}',
        '{"prompt": {"text": "nested"}, "completion": "a"}',
        '{"prompt": "cut off',
        "[" * 100_000,
        None,
    ]
    forum_spec = TurnSpec(["body"], role_at="by.kind", each="thread.posts[]")
    result = collect_canonical_turns(
        spark, texts, [*LAYOUTS, Layout("forum", [forum_spec], {"staff": "assistant"})]
    )
    assert result[0].fingerprint == result[1].fingerprint
    assert [row.turns for row in result[:4]] == [
        [("user", "q\n\nmore"), ("assistant", "1.50")],
        [("user", "?\n\ntrue"), ("assistant", "")],
        [("assistant", "hello")],
        None,
    ]
    assert [row.fingerprint is None for row in result[3:]] == [False, True, True, True]


def test_turns_round_trip_without_special_token_injection():
    rng = random.Random(10)
    fragments = [
        "<",
        "|",
        "\\",
        "\n",
        "n",
        ">",
        "😀",
        chat_template.TURN_START,
        chat_template.TURN_END,
    ]

    def make_random_text():
        return "".join(rng.choices(fragments, k=rng.randint(0, 7)))

    for _ in range(3000):
        turns = [
            (rng.choice(["assistant", make_random_text()]), make_random_text())
            for _ in range(3)
        ]
        text, mask = render(turns)
        assert parse(text) == turns and text.count("<|") == 6
        loss_texts = [unescape(text[start:end]) for start, end in mask]
        assert loss_texts == [content for role, content in turns if role == "assistant"]


def test_edge_case_rows_are_formatted_or_dropped(spark):
    long_text = "x" * 300_000
    reply = json.dumps({"role": "assistant", "text": long_text})
    rows = [
        (1, 0, reply),
        (1, 0, reply),
        (None, None, '{"role": null, "text": null}'),
        (2, 0, None),
    ]
    result_df = format_turns(normalize_turns(records(spark, rows)), loss_on_end=True)
    expected_row = (
        1,
        0,
        f"<|im_start|>assistant\n{long_text}<|im_end|>\n",
        [22],
        [300_032],
    )
    assert_same_rows(
        result_df.select(
            "conv_id", "part", "formatted", "loss_mask.start", "loss_mask.end"
        ),
        [
            expected_row,
            expected_row,
            (None, None, "<|im_start|>\n<|im_end|>\n", [], []),
        ],
    )
    assert format_turns(normalize_turns(records(spark, []))).isEmpty()


def test_rejects_entire_conversation_if_content_would_be_lost(spark):
    def make_record(*turns, **extra_fields):
        return json.dumps(
            {"messages": [{"role": "human", "content": "q"}, *turns], **extra_fields}
        )

    rows = [
        (
            1,
            0,
            make_record(
                {"role": "gpt", "content": "a", "name": "x", "tool_calls": None},
                meta={"k": 1},
            ),
        ),
        (2, 0, make_record()),
        (
            2,
            1,
            make_record({"role": "gpt", "tool_calls": [{"function": {"name": "f"}}]}),
        ),
        (3, 0, make_record({"role": "gpt", "content": {"answer": "a"}})),
        (None, 0, make_record()),
        (None, 1, '{"body": "a"}'),
    ]
    result = format_records(records(spark, rows))
    text, mask = render([("user", "q"), ("assistant", "a")])
    assert [tuple(row) for row in result.parts.collect()] == [(1, 0, text, mask)]
    assert_same_rows(
        result.rejected.select("conv_id", "part", "problem"),
        [
            (2, 1, "unread content: messages[].tool_calls[].function.name"),
            (3, 0, "unread content: messages[].content.answer"),
            (None, 1, "unknown layout"),
        ],
    )
    assert collect_canonical_turns(spark, [rows[0][2]])[0].unread == [
        "messages[].name",
        "meta.k",
    ]


def test_turn_rows_are_formatted_in_order_with_bounded_part_size(spark):
    rows = [
        (n % 5 or None, 40 - n, ("user", "assistant")[n % 2], f"<|{n}")
        for n in range(90)
    ]
    rows += [(7, turn, "assistant", "same") for turn in [None, 3] * 50]
    rows += [(7, None, None, None), (7, 9, "gpt", "x" * 2_000_000)]
    turns_df = create_local_dataframe(
        spark, rows, "conv_id long, turn long, role string, text string"
    )
    turns_df = turns_df.withColumns(dict.fromkeys(["part", "turns"], F.lit("extra")))
    assert split_conversations(turns_df).agg(F.max(F.size("turns"))).first()[0] <= 16

    expected = []
    rows.sort(key=lambda row: (row[0] or 0, row[1] is None, row[1] or 0, row[2] or ""))
    for conv_id, conv_rows in groupby(rows, lambda row: row[0]):
        turns = [(role or "", text or "") for *_, role, text in conv_rows]
        loss_text = "".join(text for role, text in turns if role == "assistant")
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        turns_hash, loss_hash = (
            sha256(text.encode()).hexdigest() for text in (transcript, loss_text)
        )
        expected.append(
            (
                conv_id,
                len(turns),
                turns_hash,
                len(loss_text),
                loss_hash,
                len(render(turns)[0]),
            )
        )
    assert_same_rows(audit(format_rows(turns_df)), expected)
    assert audit(format_rows(turns_df.limit(0))).isEmpty()
