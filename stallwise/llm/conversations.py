"""Assemble and format conversations from turn rows or JSON records, and audit the output.

Each conversation is split into *parts* of a few turns. Concatenating their texts in ``part`` order
gives the full text, so a long conversation never has to fit in a single row.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallwise.llm.arrays import to_list_array, ranges
from stallwise.llm.chat_layouts import LAYOUTS, TURNS_SCHEMA, Layout, normalize_turns
from stallwise.llm.chat_template import format_turns, parse, unescape
from stallwise.llm.frames import (
    Columns,
    map_batches,
    pieces,
    checkpoint_and_cleanup,
    text_slices,
)
from stallwise.operators.columns import require_columns

TURNS_PER_PART = 16

_PART_BYTES = 1 << 20
# Range partition bounds are sampled on the driver, so they use only a prefix of the text.
_BOUND_CHARACTERS = 32
_DIGEST_FIELDS = {
    "conv_id": "long",
    "n_turns": "long",
    "turns_sha256": "string",
    "loss_chars": "long",
    "loss_sha256": "string",
    "formatted_chars": "long",
}


@dataclass(frozen=True)
class FormatResult:
    """The formatted ``parts`` of valid conversations, and the invalid records in ``rejected``."""

    parts: DataFrame
    rejected: DataFrame


def format_rows(
    df: DataFrame, loss_role: str = "assistant", loss_on_end: bool = False
) -> DataFrame:
    """Format a DataFrame with one row per turn; see :func:`split_conversations` for turn order."""
    return format_turns(split_conversations(df), loss_role, loss_on_end)


def format_records(
    records: DataFrame,
    layouts: Sequence[Layout] = LAYOUTS,
    loss_role: str = "assistant",
    loss_on_end: bool = False,
) -> FormatResult:
    """Format rows of ``conv_id``, ``part`` and a JSON ``record`` in any of the given layouts.

    Missing turns would corrupt the training data, so if any record has a ``problem``, its whole
    conversation is dropped and the invalid records are reported. Null ids are matched null-safely.
    """
    normalized = checkpoint_and_cleanup(normalize_turns(records, layouts))
    rejected = normalized.filter("problem IS NOT NULL").drop("turns")
    if not rejected.isEmpty():
        rejected_ids = rejected.select(F.col("conv_id").alias("flawed_id")).distinct()
        normalized = normalized.join(
            rejected_ids, F.equal_null("conv_id", "flawed_id"), "anti"
        )
    return FormatResult(format_turns(normalized, loss_role, loss_on_end), rejected)


def split_conversations(
    df: DataFrame, turns_per_part: int = TURNS_PER_PART
) -> DataFrame:
    """Group rows of ``conv_id``, ``turn``, ``role`` and ``text`` into conversation parts.

    Returns ``conv_id``, ``part`` and ``turns``. Turns are sorted by number (nulls last), then by
    role and text. Null roles and texts become empty strings, duplicate rows are kept as separate
    turns, and other columns are ignored. A part has at most ``turns_per_part`` turns, even with
    ties, and at most 1 MiB of text, except that a single oversized turn is never split.
    """
    require_columns(df, ["conv_id", "turn", "role", "text"], "the conversations")
    turns = df.selectExpr(
        "bigint(conv_id) AS conv_id",
        "turn",
        "nvl(role, '') AS role",
        "nvl(text, '') AS text",
    )
    sort_keys = ["conv_id", F.asc_nulls_last("turn"), "role"]
    partitioned = turns.repartitionByRange(
        *sort_keys, F.left("text", F.lit(_BOUND_CHARACTERS))
    )
    sorted_turns = partitioned.sortWithinPartitions(*sort_keys, "text").withColumn(
        "part", F.monotonically_increasing_id()
    )

    def build_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for chunk in pieces(batches, _PART_BYTES):
            run_ends = pc.run_end_encode(chunk["conv_id"]).run_ends.to_numpy()
            part_starts = np.flatnonzero(
                ranges(0, np.diff(run_ends, prepend=0)) % turns_per_part == 0
            )
            turn_structs = chunk.select(["role", "text"]).to_struct_array()
            yield {
                "conv_id": chunk["conv_id"].take(part_starts),
                "part": chunk["part"].take(part_starts),
                "turns": to_list_array(
                    turn_structs, np.diff(part_starts, append=chunk.num_rows)
                ),
            }

    return map_batches(
        sorted_turns, build_parts, f"conv_id long, part long, turns {TURNS_SCHEMA}"
    )


def audit(parts: DataFrame) -> DataFrame:
    """Count and hash each conversation's turns and loss text, using only its formatted parts.

    Hashing is order-sensitive, so all parts of a conversation are streamed through one task.
    """

    def compute_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        chunks = (
            b[rows]
            for b in batches
            for rows in text_slices(b["formatted"], _PART_BYTES)
        )
        part_rows = (part for batch in chunks for part in batch.to_pylist())
        digests = (
            _digest_conversation(*group)
            for group in groupby(part_rows, itemgetter("conv_id"))
        )
        while rows := list(islice(digests, 10_000)):
            yield dict(zip(_DIGEST_FIELDS, map(list, zip(*rows))))

    sorted_parts = parts.repartition("conv_id").sortWithinPartitions("conv_id", "part")
    return map_batches(
        sorted_parts, compute_digests, ", ".join(map(" ".join, _DIGEST_FIELDS.items()))
    )


def _digest_conversation(conv_id: int | None, parts: Iterable[dict]) -> tuple:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    for part in parts:
        formatted = part["formatted"]
        formatted_chars += len(formatted)
        for role, text in parse(formatted):
            turns_hash.update(f"{role}\n{text}\n".encode())
            n_turns += 1
        for span in part["loss_mask"]:
            text = unescape(formatted[span["start"] : span["end"]])
            loss_hash.update(text.encode())
            loss_chars += len(text)
    return (
        conv_id,
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
    )
