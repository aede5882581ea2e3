"""Tests that weighted MinHash collision rates match text similarity."""

from __future__ import annotations

import math
from collections import Counter

from pyspark.sql import functions as F

from stallwise.llm import fingerprints
from stallwise.llm.fingerprints import (
    signature_to_hex,
    fingerprint_texts,
    signature_similarity,
)
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpora import (
    corpus,
    unsigned_xxhash64,
    edge_case_rows,
    generate_text,
    split_on_whitespace,
)


def generalised_jaccard(left, right):
    a = Counter(left.split())
    b = Counter(right.split())
    return (a & b).total() / (a | b).total()


def test_collision_rate_approximates_generalised_jaccard_similarity(spark):
    text_pairs = [
        ("a b", "a " * 9 + "b"),
        ("a " * 30 + "b c d", "a " * 20 + "e"),
        (
            generate_text(1, 300, 200),
            generate_text(1, 200, 200) + " " + generate_text(2, 150, 200),
        ),
        ("a", "b"),
    ]
    n_variants = 50
    rows = [
        (
            (pair_index * n_variants + variant) * 2 + side,
            " ".join(f"{w}-{variant}" for w in text.split()),
        )
        for pair_index, pair in enumerate(text_pairs)
        for variant in range(n_variants)
        for side, text in enumerate(pair)
    ]
    grouped = fingerprint_texts(corpus(spark, rows)).groupBy(
        F.expr("doc_id DIV 2 AS pair")
    )
    similarities = grouped.agg(
        signature_similarity(F.min("signature"), F.max("signature")).alias("alike")
    )
    collision_rates = dict(
        similarities.groupBy(F.expr(f"pair DIV {n_variants}")).avg("alike").collect()
    )
    for pair_index, pair in enumerate(text_pairs):
        expected = generalised_jaccard(*pair)
        standard_error = math.sqrt(
            expected * (1 - expected) / n_variants / fingerprints.SAMPLES
        )
        assert abs(collision_rates[pair_index] - expected) <= 4 * standard_error


def reference_minhash(text, sample_index):
    """Compute one weighted MinHash sample by evaluating every word and taking the minimum."""

    def bits_to_uniform(bits, offset, n_bits):
        return ((bits >> offset) % 2**n_bits + 0.5) / 2**n_bits

    def draw_sample(word_hash, weight):
        bits = unsigned_xxhash64(word_hash ^ sample_index)
        r = -math.log(bits_to_uniform(bits, 0, 20) * bits_to_uniform(bits, 20, 20))
        c = -math.log(bits_to_uniform(bits, 40, 12) * bits_to_uniform(bits, 52, 12))
        beta = bits_to_uniform(unsigned_xxhash64(bits), 0, 30)
        level = math.floor(math.log(weight) / r + beta)
        return (
            c / math.exp(r * (level - beta + 1)),
            unsigned_xxhash64(word_hash, level) >> 32,
        )

    weights = Counter(
        unsigned_xxhash64(word.encode())
        for word in split_on_whitespace((text or "").lower()) or [""]
    )
    return min(draw_sample(*item) for item in weights.items())[1]


def test_signatures_match_exhaustive_reference_sampler(spark):
    unique_words_text = " ".join(f"u{n}" for n in range(500))
    rows = [
        *((n, generate_text(n, n * n)) for n in range(30)),
        (30, unique_words_text),
        *edge_case_rows(),
    ]
    expected = {
        (
            doc_id,
            "".join(f"{reference_minhash(text, n):08x}" for n in range(80)),
        )
        for doc_id, text in rows
    }
    signatures = fingerprint_texts(corpus(spark, rows), samples=80)
    assert_same_rows(
        signatures.select("doc_id", signature_to_hex(F.col("signature"))), expected
    )


def test_edge_case_rows_get_full_signatures_without_python_udfs(spark, capsys):
    signatures = fingerprint_texts(corpus(spark, edge_case_rows()))
    actual = collect_rows(
        signatures.select("doc_id", signature_to_hex(F.col("signature")))
    )
    assert len(actual) == len(set(edge_case_rows())) and {
        len(signature) for _, signature in actual
    } == {512}
    by_id = dict(actual)
    assert by_id[9001] == by_id[9002] == by_id[9003] and (9006, by_id[-9007]) in actual
    assert fingerprint_texts(corpus(spark, [])).isEmpty()
    signatures.explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 1 and "Python" not in plan and "Arrow" not in plan
