"""Character encoding detection from raw file bytes, with a confidence score.

Any byte sequence is valid Latin-1, and nearly any is valid Windows-1251 or KOI8-R, so trial decoding
cannot distinguish them. Their byte bigram distributions do differ. Spark counts the bigrams of the
seller's vocabulary in each encoding, and a file is assigned the encoding under which its bigrams
are most likely. Unseen bigrams fall back to language-independent priors on character class
transitions, such as uppercase followed by lowercase.
"""

from __future__ import annotations

import math
import unicodedata
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stallwise.operators.columns import named, with_computed_columns
from stallwise.operators.dedup import union_all
from stallwise.operators.small import create_local_dataframe
from stallwise.sinks.tables import SnapshotTable
from stallwise.sources.decoding import (
    ENCODINGS,
    NUM_SYMBOLS,
    byte_pairs,
    byte_pair_scores,
)
from stallwise.sources.tables import SellerData

# Candidate encodings and their prior probabilities. The remaining probability mass goes to an
# unknown encoding, which is modelled as random bytes.
ENCODING_PRIORS = {
    "utf-8": 0.6,
    "gbk": 0.1,
    "latin-1": 0.1,
    "windows-1251": 0.1,
    "koi8-r": 0.06,
}

# Below this confidence, fall back to the first default encoding that can decode the file.
MIN_CONFIDENCE = 0.7

# Text columns that supply the seller's vocabulary for training.
TEXT_COLUMNS_BY_TABLE = {
    "order_lines": ("item_name", "status", "delivery_cluster"),
    "products": ("product_name", "category"),
}

# Approximate transition probabilities between byte classes within a word.
_TRANSITION_PRIORS = {
    "gap": {
        "capital": 0.4,
        "small": 0.5,
        "accented": 0.1,
        "sign": 0.1,
        "han": 0.9,
        "lead": 0.9,
    },
    "ascii": {"accented": 0.9, "lead": 0.4, "sign": 0.05, "han": 0.05},
    "accented": {"ascii": 0.6, "gap": 0.33, "accented": 0.05},
    "capital": {"small": 0.6, "capital": 0.25, "gap": 0.13},
    "small": {"small": 0.8, "gap": 0.18},
    "sign": {"gap": 0.7, "ascii": 0.1, "capital": 0.1, "small": 0.05},
    "han": {"han": 0.8, "gap": 0.16, "ascii": 0.02},
    "lead": {"trail": 1.0},
    "trail": {"lead": 0.5, "trail": 0.3, "gap": 0.15, "ascii": 0.05},
}
_RARE_TRANSITION_PRIOR = 0.003

# Cap the weight of observed counts, because a seller's vocabulary is small.
_MAX_INTERPOLATION_WEIGHT = 0.5

# Adjacent bigrams share a byte and are not independent, so each is down-weighted.
_BIGRAM_WEIGHT = 0.6

_COUNTS_SCHEMA = "encoding string, pair int, count bigint"


@dataclass(frozen=True)
class EncodingModel:
    """Byte bigram counts per encoding, bounded at 84,500 rows regardless of input size.

    With no counts, the model uses only the transition priors.
    """

    counts: Sequence[tuple[str, int, int]] = ()

    @classmethod
    def learn(cls, texts: DataFrame) -> EncodingModel:
        """Count byte bigrams in the distinct non-ASCII words of the ``text`` column.

        Each word is also counted in uppercase: the two Russian encodings swap their uppercase and
        lowercase byte ranges, so only the byte sequence distinguishes them.
        """
        case_variants = F.split(F.concat_ws(" ", "text", F.upper("text")), r"\s+")
        all_words = texts.distinct().select(F.explode(case_variants).alias("word"))
        non_ascii_words = all_words.filter(
            "octet_length(word) > length(word)"
        ).distinct()
        word_encodings = non_ascii_words.withColumn(
            "encoding", F.explode(F.lit(list(ENCODING_PRIORS)))
        )
        bigrams = F.explode_outer(byte_pairs(F.col("word"), F.col("encoding"))).alias(
            "pair"
        )
        bigram_counts = (
            word_encodings.select("encoding", bigrams)
            .groupBy("encoding", "pair")
            .count()
        )
        return cls(sorted(map(tuple, bigram_counts.dropna().collect())))

    @classmethod
    def learn_from(cls, data: SellerData) -> EncodingModel:
        """Train on the text columns of the stored tables."""
        texts = [
            data[table].select(F.explode(F.array(*columns)).alias("text"))
            for table, columns in TEXT_COLUMNS_BY_TABLE.items()
        ]
        return cls.learn(union_all(texts))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> EncodingModel:
        """Load the latest model saved at ``path``."""
        return cls(sorted(map(tuple, SnapshotTable(spark, path).read().collect())))

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the bigram counts as a table."""
        counts = create_local_dataframe(spark, self.counts, _COUNTS_SCHEMA).coalesce(1)
        SnapshotTable(spark, path).replace_periods(counts)

    def evidence(self, file_bytes: Column) -> Column:
        """Return each candidate encoding's natural log-likelihood ratio against random bytes.

        The score is ``-inf`` if decoding fails. Scores are additive across a file's lines.
        """
        return byte_pair_scores(
            file_bytes, dict(zip(ENCODING_PRIORS, self._log_odds, strict=True))
        )

    @cached_property
    def _log_odds(self) -> np.ndarray:
        bigram_counts = {
            encoding: np.zeros((NUM_SYMBOLS, NUM_SYMBOLS))
            for encoding in ENCODING_PRIORS
        }
        for encoding, bigram, count in self.counts:
            bigram_counts[encoding][divmod(bigram, NUM_SYMBOLS)] = count
        probs = np.array(
            [
                _estimate_transition_probabilities(bigram_counts[encoding], encoding)
                for encoding in ENCODING_PRIORS
            ]
        )
        log_odds = _BIGRAM_WEIGHT * np.log(probs * NUM_SYMBOLS)
        return log_odds.reshape(len(ENCODING_PRIORS), -1).astype(np.float32)


def with_encoding(files: DataFrame, model: EncodingModel) -> DataFrame:
    """Add ``guess``, ``confidence`` and ``chosen_encoding`` to a DataFrame of whole files."""
    scored_df = with_computed_columns(
        files, evidence=model.evidence(F.col("file_bytes"))
    )
    return _with_chosen_encoding(scored_df, MIN_CONFIDENCE)


def choose_encodings(
    chunks_df: DataFrame,
    keys: Sequence[str],
    model: EncodingModel | None,
    **aggregates: Column,
) -> DataFrame:
    """Detect encodings like :func:`with_encoding` for chunked files, with one row per ``keys``.

    The chosen encoding always decodes the whole file. Without a model, the fallback is always used.
    """
    scores = (model or EncodingModel()).evidence(F.col("file_bytes"))
    scored_df = with_computed_columns(chunks_df, evidence=scores)
    total_scores = F.array(
        *[F.sum(F.col("evidence")[i]) for i in range(len(ENCODING_PRIORS))]
    )
    files = scored_df.groupBy(*keys).agg(*named(evidence=total_scores, **aggregates))
    return _with_chosen_encoding(files, MIN_CONFIDENCE if model else math.inf)


def _with_chosen_encoding(files: DataFrame, min_confidence: float) -> DataFrame:
    names = list(ENCODING_PRIORS)
    scores = F.col("evidence")
    unknown_prior = 1 - sum(ENCODING_PRIORS.values())
    prior_log_odds = F.lit(
        [math.log(prior / unknown_prior) for prior in ENCODING_PRIORS.values()]
    )
    posterior_df = with_computed_columns(
        files, odds=F.zip_with(scores, prior_log_odds, lambda a, b: a + b)
    )
    max_log_odds = F.array_max("odds")
    normalizer = F.aggregate(
        "odds", F.exp(-max_log_odds), lambda acc, x: acc + F.exp(x - max_log_odds)
    )
    # Pure ASCII scores zero, but is unambiguous because all candidates decode it identically.
    is_ascii = F.forall(scores, lambda score: score == 0)
    predictions_df = with_computed_columns(
        posterior_df,
        guess=F.try_element_at(
            F.lit(names), F.array_position("odds", max_log_odds).cast("int")
        ),
        confidence=F.when(is_ascii, 1.0).otherwise(1 / normalizer),
    )
    fallbacks = [
        F.when(scores[names.index(name)] > -math.inf, name) for name in ENCODINGS
    ]
    confident_guess = F.when(F.col("confidence") >= min_confidence, F.col("guess"))
    result_df = predictions_df.withColumn(
        "chosen_encoding", F.coalesce(confident_guess, *fallbacks)
    )
    return result_df.drop("evidence", "odds")


def _estimate_transition_probabilities(
    bigram_counts: np.ndarray, encoding: str
) -> np.ndarray:
    """Estimate P(next | previous) from bigram counts, smoothed with class priors and unigrams."""
    classes = [
        "gap",
        "ascii",
        *(_classify_byte(byte, encoding) for byte in range(128, 256)),
    ]
    same_class = np.equal.outer(classes, classes)
    unigram_counts = bigram_counts.sum(axis=0)
    uniform_probs = 1 / same_class.sum(axis=1)
    within_class_probs = _smooth_witten_bell(
        unigram_counts,
        same_class @ unigram_counts,
        same_class @ np.sign(unigram_counts),
        uniform_probs,
    )
    class_priors = [
        [
            _TRANSITION_PRIORS.get(prev_class, {}).get(
                next_class, _RARE_TRANSITION_PRIOR
            )
            for next_class in classes
        ]
        for prev_class in classes
    ]
    totals, distinct_counts = (
        matrix.sum(axis=1, keepdims=True)
        for matrix in (bigram_counts, np.sign(bigram_counts))
    )
    return _smooth_witten_bell(
        bigram_counts,
        totals,
        distinct_counts,
        np.array(class_priors) * within_class_probs,
    )


def _smooth_witten_bell(
    counts: np.ndarray,
    totals: np.ndarray,
    distinct_counts: np.ndarray,
    backoff_probs: np.ndarray,
) -> np.ndarray:
    """Apply Witten-Bell smoothing, giving counts more weight the more often symbols repeat."""
    weight = (
        _MAX_INTERPOLATION_WEIGHT * totals / np.maximum(totals + distinct_counts, 1)
    )
    return weight * counts / np.maximum(totals, 1) + (1 - weight) * backoff_probs


def _classify_byte(byte: int, encoding: str) -> str:
    if encoding == "utf-8":
        return "trail" if byte < 0xC0 else "lead"
    if encoding == "gbk":
        return "han" if 0xA1 <= byte <= 0xFE else "rare"
    character = bytes([byte]).decode(encoding, "replace")
    name = unicodedata.name(character, "REPLACEMENT")
    if name.startswith("LATIN"):
        return "accented"
    if name.startswith("CYRILLIC") and character.encode("koi8-r", "ignore"):
        return "capital" if character.isupper() else "small"
    return "rare" if name.startswith(("CYRILLIC", "BOX", "REPLACEMENT")) else "sign"
