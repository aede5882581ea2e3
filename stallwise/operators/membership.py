"""Bloom and bitmap filters to look up batch keys in a much larger table without shuffling it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stallwise.operators.columns import quoted

# Maximum number of 64-bit words in the filter, regardless of batch size: 32 MB including indexes.
# The false positive rate is 1 in 100 for a batch of ten million keys, 1 in 10,000 for a million.
FILTER_WORDS = 2**21

# Row index column for :func:`filter_by_bitmap`.
PLACE = "_place"

_BITS_PER_KEY = 4


def apply_bloom_filter(
    stored_df: DataFrame, batch_df: DataFrame, key: str, words: int = FILTER_WORDS
) -> DataFrame:
    """Prefilter ``stored_df`` by the batch's keys. An exact join must remove the false positives.

    Builds a blocked Bloom filter in which all bits for a key share one word. Only non-zero words
    are materialised, so the filter is no larger than the batch. It is broadcast, so stored rows
    are filtered during the scan. Building it takes an extra pass over the batch, which should be
    cheap to re-read.
    """
    hash_sql = f"xxhash64({quoted(key)})"
    word_index_sql = f"pmod(shiftright({hash_sql}, 32), {words})"
    bit_mask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright({hash_sql}, {6 * i}) & 63))"
        for i in range(_BITS_PER_KEY)
    )
    bloom_df = batch_df.groupBy(F.expr(f"{word_index_sql} AS _word")).agg(
        F.expr(f"bit_or({bit_mask_sql}) AS _bits")
    )
    return stored_df.join(
        F.broadcast(bloom_df),
        F.expr(f"_word = {word_index_sql} AND ({bit_mask_sql}) & ~_bits = 0"),
        "semi",
    )


def bitmap_word_index(place: str) -> Column:
    """Return the index of the 64-bit bitmap word for the row index in column ``place``."""
    return F.shiftright(quoted(place), 6)


def bitmap_bit_mask(place: str) -> Column:
    """Return the row's bit mask within the word given by :func:`bitmap_word_index`."""
    return F.expr(f"shiftleft(1L, int({quoted(place)} & 63))")


def filter_by_bitmap(
    rows: DataFrame, place: str, bitmap_df: DataFrame, words: int
) -> DataFrame:
    """Return exactly the rows whose bit is set in ``bitmap_df``.

    The bitmap has approximately ``words`` rows of (word index, bits). If it is small enough to
    broadcast, rows are filtered during the scan.
    """
    masks_df = bitmap_df.toDF("_word", "_bits")
    is_set = (F.col("_word") == bitmap_word_index(place)) & (
        bitmap_bit_mask(place).bitwiseAND(masks_df[1]) != 0
    )
    return rows.join(
        F.broadcast(masks_df) if words <= FILTER_WORDS else masks_df, is_set, "semi"
    )
