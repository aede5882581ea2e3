r"""Render turns as training text with a loss mask, and parse that text back into turns.

A turn consists of ``<|im_start|>``, the role, a newline, the text, ``<|im_end|>`` and a newline.
Roles and texts are escaped by adding a backslash wherever ``<`` and ``|`` are separated by zero or
more backslashes. This keeps control tokens out of the content, is reversed by removing one
backslash, and leaves all other backslashes unchanged. Newlines in roles are also escaped as ``\n``.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from stallwise.errors import InputError
from stallwise.llm.arrays import slices_by_cost, run_sums
from stallwise.llm.frames import Columns, map_batches

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"

_CONTROL_PATTERN = re.compile(r"<(\\*+)\|")
_ESCAPED_CONTROL_PATTERN = re.compile(r"<\\(\\*+)\|")
_ROLE_ESCAPE_PATTERN = re.compile(r"\\([\\n])")
_BATCH_BYTES = 2 << 20
_BYTES_PER_TURN = 64


def escape(text: str) -> str:
    """Escape ``text`` so that it contains no control tokens."""
    return _CONTROL_PATTERN.sub(r"<\\\1|", text)


def unescape(text: str) -> str:
    """Reverse :func:`escape`."""
    return _ESCAPED_CONTROL_PATTERN.sub(r"<\1|", text)


def render(
    turns: Sequence[tuple[str, str]],
    loss_role: str = "assistant",
    loss_on_end: bool = False,
) -> tuple[str, list[tuple[int, int]]]:
    """Return the rendered text and its loss mask as ``[start, end)`` code point spans.

    The mask covers the text of each ``loss_role`` turn, plus its end token if ``loss_on_end`` is
    set.
    """
    parts, mask, offset = [], [], 0
    for role, text in turns:
        escaped_role = role.replace("\\", "\\\\").replace("\n", "\\n")
        header = f"{TURN_START}{escape(escaped_role)}\n"
        body = escape(text)
        if role == loss_role:
            start = offset + len(header)
            mask.append((start, start + len(body) + len(TURN_END) * loss_on_end))
        parts.append(f"{header}{body}{TURN_END}\n")
        offset += len(parts[-1])
    return "".join(parts), mask


def parse(formatted: str) -> list[tuple[str, str]]:
    """Parse text produced by :func:`render` back into ``(role, text)`` turns."""
    *rendered_turns, remainder = formatted.split(f"{TURN_END}\n")
    if remainder or not all(turn.startswith(TURN_START) for turn in rendered_turns):
        raise InputError("the text does not follow the chat template")
    split_turns = (
        unescape(turn.removeprefix(TURN_START)).partition("\n")
        for turn in rendered_turns
    )
    return [
        (
            _ROLE_ESCAPE_PATTERN.sub(lambda match: match[1].replace("n", "\n"), role),
            text,
        )
        for role, _, text in split_turns
    ]


def format_turns(
    turns_df: DataFrame, loss_role: str = "assistant", loss_on_end: bool = False
) -> DataFrame:
    """Render rows of ``conv_id``, ``part`` and ``turns`` as ``formatted`` and ``loss_mask``.

    Concatenating the rendered parts in order gives the full conversation, so rows never need to be
    grouped by conversation. A null role or text is treated as empty, and long texts are not
    truncated. Rows with null ``turns`` are dropped; ``conversations.format_records`` also rejects
    the rest of that conversation. Rows are not deduplicated, and other columns are ignored.
    """

    def render_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for row_slice in slices_by_cost(
                _estimate_row_bytes(batch["turns"]), _BATCH_BYTES
            ):
                rows = batch[row_slice]
                turn_lists = (
                    [(turn["role"] or "", turn["text"] or "") for turn in turns if turn]
                    for turns in rows["turns"].to_pylist()
                )
                texts, masks = zip(
                    *(render(turns, loss_role, loss_on_end) for turns in turn_lists)
                )
                yield {
                    "conv_id": rows["conv_id"],
                    "part": rows["part"],
                    "formatted": list(texts),
                    "loss_mask": list(masks),
                }

    input_df = turns_df.filter("turns IS NOT NULL").selectExpr(
        "bigint(conv_id) AS conv_id", "bigint(part) AS part", "turns"
    )
    mask_type = "array<struct<start: long, end: long>>"
    return map_batches(
        input_df,
        render_batches,
        f"conv_id long, part long, formatted string, loss_mask {mask_type}",
    )


def _estimate_row_bytes(turns: pa.ListArray) -> np.ndarray:
    text_bytes = pc.binary_length(turns.flatten().field("text")).fill_null(0).to_numpy()
    return run_sums(text_bytes + _BYTES_PER_TURN, turns.value_lengths().to_numpy())
