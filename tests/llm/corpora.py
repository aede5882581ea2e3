"""Helpers for building small test corpora. All text in these tests is synthetic."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterable, Sequence

import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stallwise.operators.small import create_local_dataframe

# Column names that the operators also use internally.
CONFLICTING_COLUMNS = (
    *(
        "text_hash",
        "block",
        "key",
        "score",
        "verdict",
        "document",
        "n_tokens",
        "size",
        "row",
    ),
    *("words", "spans", "shard", "segment", "weight", "sample", "toxic", "lot", "a.b"),
)

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def corpus(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build documents from (ID, text, optional source) rows, adding conflicting columns."""
    padded_rows = [(*row, None)[:3] for row in rows]
    docs_df = create_local_dataframe(
        spark, padded_rows, "doc_id long, text string, source string"
    )
    return docs_df.withColumns(
        {name: F.lit("extra") for name in CONFLICTING_COLUMNS}
    ).coalesce(2)


def generate_text(seed: int, n_words: int, vocab_size: int = 5000) -> str:
    """Generate synthetic text with a skewed word frequency distribution."""
    rng = random.Random(seed)
    return " ".join(f"w{int(vocab_size ** rng.random())}" for _ in range(n_words))


def edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows covering nulls, blanks, long texts, and duplicate rows, IDs and texts."""
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\n\v\f\r "),
        (None, None),
        (None, generate_text(9004, 30)),
        (9005, generate_text(9005, 40)),
        (9005, generate_text(9005, 40)),
        (9006, generate_text(9006, 20)),
        (9006, generate_text(9007, 20)),
        (-9007, generate_text(9006, 20)),
        (9008, generate_text(9008, 30_000)),
        (9009, "x" * 200_000),
        (9010, "ÉCOLE école\xa0Straße 数据 😀  nul\x00byte\x1c A"),
    ]


def ascii_lower(text: str | None) -> str:
    """Lowercase ASCII letters only, treating null as an empty string."""
    return (text or "").translate(_LOWER)


def split_on_whitespace(text: str | None) -> list[str]:
    """Lowercase ASCII letters and split the text on ASCII whitespace."""
    return re.findall(r"[^ \t-\r]+", ascii_lower(text))


def unsigned_xxhash64(*values: bytes | int) -> int:
    """Return Spark's ``xxhash64`` of bytes and 64-bit integers as an unsigned value."""
    state = 42
    for value in values:
        data = (
            value if isinstance(value, bytes) else (value % 2**64).to_bytes(8, "little")
        )
        state = xxhash.xxh64_intdigest(data, state)
    return state
