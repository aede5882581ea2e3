"""Tests for temperature-based source mixing."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from stallwise.errors import InputError
from stallwise.llm import queries
from stallwise.llm.mixing import MixtureConfig, mix_sources, solve_temperature
from stallwise.operators.small import create_local_dataframe
from tests.by_hand.cells import read_stored_rows
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpora import (
    corpus,
    unsigned_xxhash64,
    edge_case_rows,
    generate_text,
    split_on_whitespace,
)

SIZES = np.array([100.0, 900.0, 9000.0])
SOURCES = np.array([2.0, 1.0, 1.0])


def weights(solution):
    return np.repeat(SIZES, [2, 1, 1]) ** solution.exponent / solution.normaliser


def test_exponent_achieves_target_entropy():
    solution = solve_temperature(
        SIZES, SOURCES, MixtureConfig(entropy_bits=1.5, max_epochs=100)
    )
    assert weights(solution).sum() == pytest.approx(1)
    assert -weights(solution) @ np.log2(weights(solution)) == pytest.approx(1.5)


def test_max_epochs_takes_precedence_over_target_entropy():
    solution = solve_temperature(SIZES, SOURCES, MixtureConfig(evening=1, max_epochs=3))
    assert weights(solution)[0] * solution.budget_tokens == pytest.approx(300)
    assert solution.entropy_bits < 2


def test_infeasible_targets_are_clamped_or_rejected():
    for bits, exponent in ((0.1, 1), (5, 0)):
        solution = solve_temperature(
            SIZES, SOURCES, MixtureConfig(entropy_bits=bits, max_epochs=100)
        )
        assert solution.exponent == pytest.approx(exponent, abs=1e-9)
    with pytest.raises(InputError):
        solve_temperature(SIZES, SOURCES, MixtureConfig(budget_tokens=50_000))


def test_sampling_fills_quotas_evenly_regardless_of_partitioning(spark):
    source_names = ["huge"] * 16 + ["middle"] * 3 + [None]
    rows = [
        (n, generate_text(n, 5 + n % 20), source_names[n * 7 % 20]) for n in range(1200)
    ]
    config = MixtureConfig(block_tokens=200)
    mixed = mix_sources(corpus(spark, rows), config)
    sampled_rows = mixed.collect()

    input_tokens = Counter()
    sampled_tokens = Counter()
    steps = defaultdict(list)
    for _, text, source in rows:
        input_tokens[source] += len(split_on_whitespace(text)) + 1
    for row in sampled_rows:
        sampled_tokens[row.document.source] += row.n_tokens
        steps[row.document.source].append(row.step)
    raw_weights = {
        source: tokens ** sampled_rows[0].exponent
        for source, tokens in input_tokens.items()
    }
    sample_counts = Counter(row.document.doc_id for row in sampled_rows)
    last_step = max(steps["huge"])
    for source, weight in raw_weights.items():
        assert (
            abs(
                sampled_tokens[source]
                - input_tokens.total() * weight / sum(raw_weights.values())
            )
            <= 14
        )
        source_sample_counts = [
            sample_counts[doc_id] for doc_id, _, name in rows if name == source
        ]
        assert max(source_sample_counts) - min(source_sample_counts) <= 1
        assert np.mean(steps[source]) == pytest.approx(last_step / 2, rel=0.15)
    assert (
        sampled_tokens["huge"] < input_tokens["huge"]
        and sampled_tokens[None] > 2 * input_tokens[None]
    )
    assert len({(row.step, row.offset) for row in sampled_rows}) == len(sampled_rows)
    assert_same_rows(
        mix_sources(corpus(spark, rows[::-1]).repartition(5), config),
        collect_rows(mixed),
    )


def test_two_epochs_return_each_edge_case_row_twice_with_all_columns(spark):
    docs = corpus(spark, edge_case_rows())
    total_tokens = sum(
        len(split_on_whitespace(text)) + 1 for _, text in edge_case_rows()
    )
    sampled_docs = mix_sources(
        docs, MixtureConfig(budget_tokens=2 * total_tokens)
    ).select("document.*")
    assert sampled_docs.columns == docs.columns
    assert_same_rows(sampled_docs, collect_rows(docs) * 2)


def test_source_mix_query_matches_block_by_block_reference(spark, samples):
    def signed_hash(*values):
        return (unsigned_xxhash64(bytes(4), *values) + 2**63) % 2**64 - 2**63

    def entropy(exponent):
        probabilities = sizes**exponent / (sizes**exponent).sum()
        return -probabilities @ np.log2(probabilities)

    data_dir = str(samples / "sf0.01")
    docs_by_source = defaultdict(list)
    for row in read_stored_rows(data_dir, "documents"):
        doc_hash = signed_hash(row["doc_id"], (row["text"] or "").encode())
        docs_by_source[row["source"]].append(
            (doc_hash, row["doc_id"], len(split_on_whitespace(row["text"])) + 1)
        )
    actual = queries.source_mix(spark, data_dir).collect()
    sizes = np.array([sum(doc[2] for doc in docs) for docs in docs_by_source.values()])
    exponent = actual[0].exponent
    assert entropy(exponent) <= entropy(1) + 0.75 * (entropy(0) - entropy(1)) + 1e-9

    expected = []
    quotas = np.rint(sizes.sum() * sizes**exponent / (sizes**exponent).sum())
    for (source, docs), size, quota in zip(docs_by_source.items(), sizes, quotas):
        source_hash, n_blocks, tokens_read = (
            unsigned_xxhash64(source.encode()),
            math.ceil(size / MixtureConfig.block_tokens),
            0,
        )
        for epoch in range(math.ceil(quota / size)):
            for _, doc_id, n_tokens in sorted(
                docs,
                key=lambda d: (signed_hash(source_hash, epoch, d[0] % n_blocks), d),
            ):
                expected += [(doc_id, source, n_tokens, epoch)] * bool(
                    tokens_read + n_tokens / 2 <= quota
                )
                tokens_read += n_tokens
    assert_same_rows([row[:4] for row in actual], expected)


def test_other_columns_break_ties_between_rows_with_same_id_and_text(spark):
    rows = [(1, "same", "web", n) for n in range(20)]
    results = [
        mix_sources(
            create_local_dataframe(
                spark, input_rows, "doc_id long, text string, source string, n int"
            ),
            MixtureConfig(budget_tokens=10),
        )
        for input_rows in (rows, rows[::-1])
    ]
    assert_same_rows(results[0], collect_rows(results[1]))
