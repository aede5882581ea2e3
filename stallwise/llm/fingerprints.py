"""Document fingerprinting by consistent weighted sampling, using only Spark SQL functions.

Each document is a bag of words weighted by term frequency. Two documents agree on a sample with
a probability equal to their generalised Jaccard similarity: the sum of the smaller weights over the
sum of the larger (Ioffe, "Improved Consistent Sampling, Weighted Minhash and L1 Sketching", 2010).

For each sample, a hash of the word gives ``r`` and ``c`` from Gamma(2, 1) and ``beta`` from
Uniform(0, 1). Then ``level = floor(ln(weight) / r + beta)``, and the word with the smallest
``a = c / exp(r * (level - beta + 1))`` is selected, together with its level.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stallwise.errors import InputError
from stallwise.llm.frames import text_or_empty
from stallwise.operators.columns import with_computed_columns

SAMPLES = 64

_HEX_DIGITS = 8
# Number of highest-weight words evaluated first to set the pruning threshold for the rest.
_TOP_WORDS = 3


def fingerprint_texts(
    docs: DataFrame, keys: Sequence[str] = ("doc_id",), samples: int = SAMPLES
) -> DataFrame:
    """Return each document's ``keys``, ``text_hash`` and ``signature`` of 32-bit samples.

    Texts are lowercased and split on ASCII whitespace, without truncation. Null, empty and blank
    texts are all treated as a single empty word. Rows are deduplicated by keys and text, with null
    keys comparing equal.

    Individual words are never shuffled. Texts are first partitioned by key, unless they already are.
    """
    if samples < 1:
        raise InputError("a signature needs at least one sample")
    key_aliases = [f"key_{i}" for i in range(len(keys))]
    texts = docs.select(
        *map(Column.alias, map(F.col, keys), key_aliases), text_or_empty().alias("text")
    )
    document_key = [*key_aliases, "text_hash"]
    deduplicated = texts.withColumn("text_hash", F.xxhash64("text")).dropDuplicates(
        document_key
    )
    sampled = (
        _sample_candidates(_weighted_words(deduplicated, document_key), samples)
        .groupBy(*document_key, "sample")
        .agg(F.expr("min_by(shiftright(xxhash64(word, level), 32), ln_a) AS drawn"))
    )
    # Pack the sample index into the upper 32 bits so that the values sort in sample order.
    sorted_samples_sql = f"sort_array(collect_list(sample * {2**32} + drawn + {2**31}))"
    signature = F.expr(
        f"transform({sorted_samples_sql}, draw -> int(draw % {2**32} - {2**31}))"
    )
    return (
        sampled.groupBy(*document_key)
        .agg(signature)
        .toDF(*keys, "text_hash", "signature")
    )


def signature_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of samples on which two signatures agree."""
    matches = F.filter(
        F.zip_with(left, right, lambda a, b: a == b), lambda is_match: is_match
    )
    return F.size(matches) / F.size(left)


def signature_to_hex(signature: Column) -> Column:
    """Encode a signature as a hex string with eight digits per sample."""
    hex_values = F.transform(
        signature, lambda value: F.hex(F.pmod(value, F.lit(1 << 32)))
    )
    return F.lower(
        F.array_join(F.transform(hex_values, lambda h: F.lpad(h, _HEX_DIGITS, "0")), "")
    )


def _weighted_words(texts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each text's distinct word hashes and weights as ``counted``, by descending weight."""
    tokenized = texts.selectExpr(
        *keys,
        r"""sort_array(transform(
            regexp_extract_all(lower(text), '\\S+|^(?=\\s*\\z)', 0), w -> xxhash64(w))) AS words""",
    )
    runs = tokenized.withColumn(
        "cuts",
        F.expr(
            "filter(sequence(0, size(words)), n -> NOT get(words, n) <=> get(words, n - 1))"
        ),
    )
    # Integers sort much faster than structs, so pack each run's length and start into one bigint.
    packed_run_sql = f"bigint(cuts[n] - cuts[n - 1]) * {2**32} + cuts[n - 1]"
    word_counts_sql = f"""transform(
        sort_array(transform(sequence(1, size(cuts) - 1), n -> {packed_run_sql}), false),
        run -> struct(words[int(run % {2**32})] AS word, double(run DIV {2**32}) AS weight))"""
    return runs.selectExpr(*keys, f"{word_counts_sql} AS counted")


def _sample_candidates(texts: DataFrame, samples: int) -> DataFrame:
    """Return one row per sample and candidate ``word``, with its sampling values.

    With ``r = -ln(u)`` and ``c = -ln(v)``, ``a`` is at least ``c * u / weight``, and for a weight
    of 1 it is ``c * u ** (1 - beta)``. Both have lower bounds that avoid the logarithm, the most
    expensive step. A word is pruned if its bound exceeds the ``a`` of a top-weighted word, which
    leaves about twenty candidates for typical prose. Pruning does not change the selected samples.
    """
    per_sample = texts.withColumn(
        "sample", F.expr(f"explode(sequence(0L, {samples - 1}L))")
    )
    with_threshold = per_sample.withColumn("ln_bar", F.lit(math.inf))
    for rank in range(_TOP_WORDS):
        top_word = F.expr(f"counted[least({rank}, size(counted) - 1)]")
        top_word_cols = {name: top_word[name] for name in ("word", "weight")}
        scored = _with_sampling_values(with_threshold.withColumns(top_word_cols))
        with_threshold = scored.selectExpr(
            *per_sample.columns, "least(ln_bar, ln_a) AS ln_bar"
        )
    with_threshold = with_computed_columns(
        with_threshold, bar=F.expr("exp(ln_bar + 1e-9)")
    )
    # Use an outer generator so that Catalyst does not recompute the array for an inferred filter.
    words = with_threshold.select("*", F.inline_outer("counted"))
    c_lower_bound = "2 * (1 - v) / (1 + v)"
    power_lower_bound = """CASE WHEN weight > 1 OR beta < 0.25D THEN u
        WHEN beta < 0.5D THEN sqrt(u * sqrt(u)) ELSE sqrt(u) END"""
    is_candidate = f"(1 - v) * u < bar * weight AND {c_lower_bound} * {power_lower_bound} < bar * weight"
    return _with_sampling_values(words).filter(is_candidate)


def _with_sampling_values(words: DataFrame) -> DataFrame:
    """Add the random variates, ``level`` and ``ln_a`` for each row's ``word`` and ``sample``."""
    return (
        words.withColumn("bits", F.expr("xxhash64(word ^ sample)"))
        .withColumn("u", _uniform("bits", 0, 20) * _uniform("bits", 20, 20))
        .withColumn("v", _uniform("bits", 40, 12) * _uniform("bits", 52, 12))
        .withColumn("beta", _uniform("xxhash64(bits)", 0, 30))
        .withColumns({"r": -F.log("u"), "c": -F.log("v")})
        .withColumn("level", F.expr("floor(ln(weight) / r + beta)"))
        .withColumn("ln_a", F.expr("ln(c) - r * (level - beta + 1)"))
    )


def _uniform(hash_sql: str, bit_offset: int, n_bits: int) -> Column:
    """Map a bit range of a hash to a uniform value in the open interval (0, 1)."""
    return F.expr(
        f"(double(shiftright({hash_sql}, {bit_offset}) & {2**n_bits - 1}) + 0.5D) * {2**-n_bits}D"
    )
