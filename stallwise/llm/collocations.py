"""Collocations: frequent phrases whose parts occur together far more often than by chance."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallwise.llm.frames import checkpoint_and_cleanup, with_prefix_sum
from stallwise.llm.phrase_counts import PhraseCounts, SizingConfig, count_phrases
from stallwise.operators.joins import SaltingPlan, salted_join, broadcast_or_salted_join

SCORE_SCALE = 1000

_SPLIT_EXPRS = {
    "left": "slice(words, 1, cut)",
    "right": "slice(words, cut + 1, n_words)",
}


def mine_collocations(
    docs: DataFrame,
    min_count: int = 100,
    max_words: int = 5,
    covered_percent: int = 100,
    top_k: int = 2000,
    sizing: SizingConfig = SizingConfig(),
) -> DataFrame:
    """Return the ``top_k`` rows of :func:`score_phrases` per language, with a 1-based ``rank``.

    Rows are ranked by score, then occurrences, then the phrase's UTF-8 bytes, so there are no ties.
    See :func:`count_phrases` for the handling of nulls, long texts, duplicate rows and empty input.
    """
    scored = score_phrases(
        count_phrases(docs, min_count, max_words, sizing), covered_percent
    )

    # Phrases may be skewed toward one language, so rank with a distributed prefix sum, not a window.
    sort_keys = ["lang", F.desc("score"), F.desc("occurrences"), "phrase"]
    numbered = with_prefix_sum(
        scored.withColumn("one", F.lit(1)), sort_keys, "one", "place"
    )
    lang_offsets = numbered.groupBy("lang").agg(F.min("place").alias("start"))
    ranked = broadcast_or_salted_join(
        numbered, lang_offsets, "lang", ["phrase"]
    ).filter(f"place - start < {int(top_k)}")
    return ranked.select(
        "lang", F.expr("place - start + 1 AS rank"), *scored.drop("lang").columns
    )


def score_phrases(counts: PhraseCounts, covered_percent: int = 100) -> DataFrame:
    """Score each multi-word phrase by the minimum score over its two-way splits.

    A split after ``cut`` words scores ``floor(1000 * occurrences * n / (left * right))`` in exact
    arithmetic, where ``left`` and ``right`` are the counts of the two subphrases and ``n`` is the
    language's total word count. Ties go to the earliest split. A phrase is dropped if a longer
    phrase containing it has at least ``covered_percent`` percent of its occurrences.
    """
    candidates = counts.phrases.filter("n_words > 1").withColumn(
        "words", F.split("phrase", " ")
    )
    uncovered = candidates.join(
        _max_superphrase_counts(candidates), ["lang", "phrase"], "left"
    ).filter(f"longer IS NULL OR 100 * longer < {int(covered_percent)} * occurrences")
    splits = _join_subphrase_counts(
        uncovered.withColumn("cut", F.expr("explode(sequence(1, n_words - 1))")),
        counts.phrases,
    )

    occurrences, n, left, right = (
        f"CAST(`{name}` AS decimal(19))" for name in ("occurrences", "n", *_SPLIT_EXPRS)
    )
    score_expr = f"({SCORE_SCALE} * {occurrences} * {n}) DIV ({left} * {right})"
    return (
        broadcast_or_salted_join(splits, counts.totals, "lang", ["phrase"])
        .groupBy("lang", "phrase", "occurrences", "n")
        .agg(
            F.min(
                F.struct(F.expr(score_expr).alias("score"), "cut", *_SPLIT_EXPRS)
            ).alias("weakest")
        )
        .select("lang", "phrase", "occurrences", "n", "weakest.*")
    )


def _max_superphrase_counts(candidates: DataFrame) -> DataFrame:
    """Return, as ``longer``, the highest count among longer candidates containing each phrase.

    Only one-word extensions need checking, because any longer candidate contains one that occurs
    at least as often.
    """
    subphrases_expr = "transform(array(1, 2), first -> array_join(slice(words, first, n_words - 1), ' '))"
    subphrases = candidates.selectExpr(
        "lang", f"explode({subphrases_expr}) AS phrase", "occurrences"
    )
    return subphrases.groupBy("lang", "phrase").agg(
        F.max("occurrences").alias("longer")
    )


def _join_subphrase_counts(splits: DataFrame, phrases: DataFrame) -> DataFrame:
    """Join each split to the counts of its left and right subphrases.

    Common words appear in many phrases and skew the join keys, so the joins are salted.
    """
    key_exprs = [
        f"array_join({_SPLIT_EXPRS[side]}, ' ') || ':' || lang AS {side}_key"
        for side in _SPLIT_EXPRS
    ]
    joined = keyed = checkpoint_and_cleanup(
        splits.selectExpr("lang", "phrase", "occurrences", "cut", *key_exprs)
    )
    for side in _SPLIT_EXPRS:
        join_key = f"{side}_key"
        side_counts = phrases.selectExpr(
            f"phrase || ':' || lang AS {join_key}", f"occurrences AS `{side}`"
        )
        joined = salted_join(
            joined,
            side_counts,
            join_key,
            ["phrase"],
            "inner",
            SaltingPlan.measure(keyed, join_key),
        )
    return joined
