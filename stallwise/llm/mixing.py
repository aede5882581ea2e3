"""Temperature sampling: rebalance sources of very different sizes within a token budget.

A source's weight is its share of all tokens raised to an exponent, normalised. Exponent 1 keeps the
original distribution and 0 makes it uniform. The exponent is found by bisection to reach the target
entropy, but stays high enough that no source exceeds the epoch limit.

Sampling works on blocks of roughly equal size, so a very large source does not cause task skew.
Each pass over a source (an *epoch*) reads its blocks in a new pseudo-random order, and reading
stops partway through a block once the source's quota is exhausted.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stallwise.errors import InputError
from stallwise.llm.frames import text_or_empty, with_prefix_sum
from stallwise.operators.joins import broadcast_or_salted_join
from stallwise.operators.ordering import with_row_number
from stallwise.workspace import checkpoint

_BISECTION_STEPS = 50
_BLOCK_KEY = ["source_key", "block"]


@dataclass(frozen=True)
class MixtureConfig:
    """Targets and limits for source mixing.

    ``entropy_bits`` is the target entropy of the weights. If unset, ``evening`` is the fraction of
    the gap to close between the corpus entropy and that of uniform weights. ``max_epochs`` limits
    how often a source is read, and takes precedence over both. ``budget_tokens`` defaults to the
    size of the corpus.
    """

    entropy_bits: float | None = None
    evening: float = 0.75
    max_epochs: float = 4.0
    budget_tokens: int | None = None
    block_tokens: int = 16_384
    seed: int = 0

    def __post_init__(self) -> None:
        if not 0 <= self.evening <= 1 or self.max_epochs <= 0 or self.block_tokens < 1:
            raise InputError(
                "evening must be 0 to 1, and max_epochs and block_tokens positive"
            )


@dataclass(frozen=True)
class Temperature:
    """Solved parameters: a source of ``n`` tokens has weight ``n ** exponent / normaliser``."""

    exponent: float
    normaliser: float
    entropy_bits: float
    budget_tokens: float


def word_count() -> Column:
    """Count the words in ``text``, split on ASCII whitespace, plus one end-of-document token."""
    return F.regexp_count(text_or_empty(), F.lit(r"\S+")) + 1


def solve_temperature(
    sizes: np.ndarray, source_counts: np.ndarray, config: MixtureConfig
) -> Temperature:
    """Find the exponent by bisection, given the distinct source sizes and their frequencies."""
    if not len(sizes):
        return Temperature(1.0, 1.0, 0.0, 0.0)
    total_tokens = float(source_counts @ sizes)
    budget = total_tokens if config.budget_tokens is None else config.budget_tokens
    if not 0 <= budget <= total_tokens * config.max_epochs:
        raise InputError(
            f"{config.max_epochs} epochs of {total_tokens:.0f} tokens cannot make {budget}"
        )

    def weights(exponent: float) -> np.ndarray:
        return sizes**exponent / (source_counts @ sizes**exponent)

    def entropy(exponent: float) -> float:
        return float(-source_counts @ (weights(exponent) * np.log2(weights(exponent))))

    target_entropy = config.entropy_bits
    if target_entropy is None:
        target_entropy = entropy(1.0) + config.evening * (entropy(0.0) - entropy(1.0))
    exponent = _lowest_exponent(
        lambda candidate: entropy(candidate) <= target_entropy
        and (budget * weights(candidate) / sizes).max() <= config.max_epochs
    )
    return Temperature(
        exponent, float(source_counts @ sizes**exponent), entropy(exponent), budget
    )


def source_quotas(token_counts: DataFrame, config: MixtureConfig) -> DataFrame:
    """Compute each source's token total, weight and quota from ``source_key`` and ``n_tokens``.

    Only the distinct source sizes are collected to the driver. A corpus of ``t`` tokens has fewer
    than ``sqrt(2 * t)`` of them, regardless of the number of sources.
    """
    sources = checkpoint(
        token_counts.groupBy("source_key").agg(F.sum("n_tokens").alias("source_tokens"))
    )
    size_histogram = (
        sources.groupBy("source_tokens").count().toArrow().sort_by("source_tokens")
    )
    temperature = solve_temperature(*np.array(size_histogram.columns, float), config)
    weight = F.pow("source_tokens", temperature.exponent) / temperature.normaliser
    return sources.withColumns(
        {
            "exponent": F.lit(temperature.exponent),
            "weight": weight,
            "quota": F.round(weight * temperature.budget_tokens).cast("long"),
            "n_blocks": F.ceil(F.col("source_tokens") / config.block_tokens),
        }
    )


def mix_sources(
    docs: DataFrame,
    config: MixtureConfig = MixtureConfig(),
    tokens: Column | None = None,
) -> DataFrame:
    """Sample documents by ``source``, returning one row each time a document is sampled.

    The input columns are nested in ``document`` to avoid name collisions. The other columns are
    ``n_tokens`` (``tokens``, by default :func:`word_count`, and at least 1), ``epoch`` (from 0), the
    source's ``weight``, the ``exponent``, and the read order: ``step`` numbers the blocks so that
    sources are interleaved evenly, and ``offset`` is the document's token offset in its block.

    Each source is within half a document of its quota, and the sample counts of its documents
    differ by at most one. Null is treated as a regular source. A null or empty text has one token,
    and long texts are never truncated. Duplicate rows are sampled as separate documents; ties on id
    and text are broken by a hash of the other columns. The result depends on the rows and the seed,
    never on the partitioning.
    """
    n_tokens = F.greatest(word_count() if tokens is None else tokens, F.lit(1))
    keyed_docs = docs.select(
        F.struct("*").alias("document"),
        F.xxhash64("source").alias("source_key"),
        F.xxhash64(F.lit(config.seed), "doc_id", text_or_empty()).alias("lot"),
        n_tokens.cast("long").alias("n_tokens"),
    )
    token_counts = checkpoint(keyed_docs.drop("document"))
    quotas = source_quotas(token_counts, config)
    schedule = _schedule_block_reads(
        _assign_blocks(token_counts, quotas), quotas, config.seed
    )

    tiebreak_cols = [
        F.col("document")[name].alias(name) for name in docs.columns if name != "text"
    ]
    block_window = Window.partitionBy(*_BLOCK_KEY).orderBy(
        "lot", F.xxhash64(F.to_json(F.struct(*tiebreak_cols)))
    )
    running_window = block_window.rowsBetween(Window.unboundedPreceding, 0)
    offset = F.sum("n_tokens").over(running_window) - F.col("n_tokens")
    candidates = (
        _assign_blocks(keyed_docs, quotas)
        .withColumn("offset", offset)
        .join(schedule, _BLOCK_KEY)
    )
    return candidates.filter("offset + n_tokens / 2 <= allowance").select(
        "document", "n_tokens", "epoch", "step", "offset", "weight", "exponent"
    )


def _lowest_exponent(is_allowed: Callable[[float], bool]) -> float:
    """Bisect for the lowest allowed exponent; entropy and repetition both decrease as it rises."""
    low, high = 0.0, 1.0
    for _ in range(_BISECTION_STEPS):
        middle = (low + high) / 2
        low, high = (low, middle) if is_allowed(middle) else (middle, high)
    return high


def _assign_blocks(docs: DataFrame, quotas: DataFrame) -> DataFrame:
    joined = broadcast_or_salted_join(
        docs, quotas.select("source_key", "n_blocks"), "source_key", ["lot"]
    )
    return joined.withColumn("block", F.pmod("lot", "n_blocks")).drop("n_blocks")


def _schedule_block_reads(
    assignments: DataFrame, quotas: DataFrame, seed: int
) -> DataFrame:
    """Return one row per block read, with the source's remaining token quota as ``allowance``."""
    epochs = quotas.withColumn(
        "n_epochs", F.expr("ceil(quota / source_tokens)")
    ).filter("quota > 0")
    epochs = epochs.withColumn("offered", F.col("n_epochs") * F.col("source_tokens"))
    sources = with_prefix_sum(epochs, ["source_key"], "offered", "source_start")

    blocks = assignments.groupBy(*_BLOCK_KEY).agg(
        F.sum("n_tokens").alias("block_tokens")
    )
    block_reads = (
        broadcast_or_salted_join(blocks, sources, "source_key", ["block"])
        .withColumn("epoch", F.expr("explode(sequence(0L, n_epochs - 1))"))
        .withColumn("turn", F.xxhash64(F.lit(seed), "source_key", "epoch", "block"))
    )
    sort_keys = ["source_key", "epoch", "turn", "block"]
    reads_within_quota = (
        with_prefix_sum(block_reads, sort_keys, "block_tokens", "start")
        .withColumn("allowance", F.expr("quota - (start - source_start)"))
        .filter("allowance > 0")
    )
    progress = F.expr(
        "(quota - allowance + least(block_tokens, allowance) / 2) / quota"
    )
    steps = with_row_number(reads_within_quota, [progress, *sort_keys], "step")
    return steps.select(*_BLOCK_KEY, "epoch", "step", "allowance", "weight", "exponent")
