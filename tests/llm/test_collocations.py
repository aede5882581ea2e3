"""Tests comparing phrase counts and collocations against brute-force n-gram counting."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from stallwise.llm import phrase_counts
from stallwise.llm.collocations import mine_collocations, score_phrases
from stallwise.llm.multikey_sort import END, find_frequent_prefixes
from stallwise.llm.phrase_counts import PhraseCounts, SizingConfig, count_phrases
from stallwise.operators.small import create_local_dataframe
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpora import corpus, ascii_lower, edge_case_rows, generate_text

TINY_SIZES = SizingConfig(block_bytes=20_000, shard_suffixes=2_000, coded_words=8)
LONG_WORD = "ü" * 40


def make_language_corpus(spark, rows):
    conflicting_columns = dict.fromkeys(
        ["phrase", "n", "rank", "occurrences"], F.lit("extra")
    )
    return (
        corpus(spark, rows)
        .withColumnRenamed("source", "lang")
        .withColumns(conflicting_columns)
    )


def multilingual_rows():
    rows = [
        (n, generate_text(n, 150, 12).replace("w7", "w7,"), ("en", None)[n % 2])
        for n in range(40)
    ]
    rows += [
        (n, f"New\tYork  City is BIG!new york; {LONG_WORD} é É", "de") for n in range(9)
    ]
    rows += [
        (50, "la " * 3_000, "und"),
        (51, "a b\va b\fa b\ra b\na b:a b?a b\x1ca", ""),
    ]
    return rows + [(*row, "en") for row in edge_case_rows()]


def count_ngrams(rows, max_words):
    counts = Counter()
    for _, text, lang in rows:
        for segment in re.split(r"[.,;:!?\n-\r]", ascii_lower(text)):
            words = tuple(re.findall(r"[^ \t]+", segment))
            spans = (
                (n, n + size)
                for size in range(max_words + 1)
                for n in range(len(words))
            )
            lang_code = "und" if lang is None else lang
            counts.update(
                (lang_code, words[n:end]) for n, end in spans if end <= len(words)
            )
    return counts


def reference_collocations(rows, min_count, percent, top_k):
    counts = count_ngrams(rows, 5)
    candidates = {
        key: count
        for key, count in counts.items()
        if count >= min_count and len(key[1]) > 1
    }
    subsumed = {
        (lang, words[start:end])
        for (lang, words), parent_count in candidates.items()
        for start in range(len(words))
        for end in range(start + 2, len(words) + (start > 0))
        if 100 * parent_count >= percent * counts[lang, words[start:end]]
    }
    scored = []
    for lang, words in candidates.keys() - subsumed:
        count, total_words = counts[lang, words], counts[lang, ()]
        splits = [
            (k, counts[lang, words[:k]], counts[lang, words[k:]])
            for k in range(1, len(words))
        ]
        weakest_split = min(
            (1000 * count * total_words // (left * right), k, left, right)
            for k, left, right in splits
        )
        scored.append((lang, " ".join(words), count, total_words, *weakest_split))
    ranks = Counter()
    for lang, *rest in sorted(
        scored, key=lambda row: (-row[4], -row[2], row[1].encode())
    ):
        ranks[lang] += 1
        if ranks[lang] <= top_k:
            yield lang, ranks[lang], *rest


@given(
    st.lists(st.lists(st.integers(1, 3), max_size=4), max_size=60), st.integers(1, 4)
)
def test_frequent_prefix_counts_match_reference(suffixes, min_count):
    tokens = np.array(
        [word for suffix in suffixes for word in (*suffix, END)], np.int32
    )
    result = find_frequent_prefixes(tokens, min_count)
    phrases = [
        tuple(tokens[start : start + n])
        for start, n in zip(result.starts, result.lengths)
    ]
    counts = Counter(
        tuple(suffix[: n + 1]) for suffix in suffixes for n in range(len(suffix))
    )
    assert sorted(zip(phrases, result.counts)) == sorted(
        x for x in counts.items() if x[1] >= min_count
    )


def test_infrequent_partitions_are_pruned():
    words = np.random.default_rng(11).integers(1, 50, (20_000, 6))
    words[:, -1] = END
    pruned, full = (
        find_frequent_prefixes(words.ravel(), min_count).comparisons
        for min_count in (100, 1)
    )
    assert pruned < 0.6 * full


@pytest.mark.parametrize("sizes", [SizingConfig(), TINY_SIZES])
def test_phrase_counts_match_reference_regardless_of_partitioning(spark, sizes):
    result = count_phrases(
        make_language_corpus(spark, multilingual_rows()), 3, 4, sizes
    )
    expected = count_ngrams(multilingual_rows(), 4).items()
    assert_same_rows(
        result.phrases,
        [
            (lang, " ".join(w), len(w), count)
            for (lang, w), count in expected
            if w and count >= 3
        ],
    )
    assert_same_rows(
        result.totals, [(lang, n) for (lang, words), n in expected if not words]
    )


@pytest.mark.parametrize(("percent", "top"), [(100, 10_000), (40, 25)])
def test_collocations_match_reference(spark, percent, top):
    result_df = mine_collocations(
        make_language_corpus(spark, multilingual_rows()), 4, 5, percent, top
    )
    assert_same_rows(
        result_df, reference_collocations(multilingual_rows(), 4, percent, top)
    )


def test_hot_bigram_does_not_cause_shard_skew(spark, monkeypatch):
    sharded_dfs = []
    original_fn = phrase_counts._counted_in_shards
    monkeypatch.setattr(
        phrase_counts,
        "_counted_in_shards",
        lambda *args: sharded_dfs.append(args[0]) or original_fn(*args),
    )
    text = " ".join(f"of the w{n % 500}" for n in range(1_000))
    docs_df = make_language_corpus(spark, [(n, text, "en") for n in range(20)])
    phrases_df = count_phrases(
        docs_df, 2, 5, SizingConfig(shard_suffixes=4_000)
    ).phrases
    assert collect_rows(
        phrases_df.filter("phrase = 'of the'").select("occurrences")
    ) == [(20_000,)]
    shard_sizes = dict(
        sharded_dfs[0].groupBy("shard").agg(F.sum(F.length("suffixes"))).collect()
    ).values()
    assert max(shard_sizes) < 2 * sum(shard_sizes) / len(shard_sizes)


def test_scores_are_exact_beyond_64_bits(spark):
    count = 10**12 + 1
    left = 3 * 10**12 + 7
    right = 10**13 + 3
    total_words = 10**16 + 9
    rows = [("en", "x y", 2, count), ("en", "x", 1, left), ("en", "y", 1, right)]
    counts = PhraseCounts(
        create_local_dataframe(
            spark, rows, "lang string, phrase string, n_words int, occurrences long"
        ),
        create_local_dataframe(spark, [("en", total_words)], "lang string, n long"),
    )
    assert score_phrases(counts).first().score == 1000 * count * total_words // (
        left * right
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, " .\t")]])
def test_corpus_without_words_returns_no_collocations(spark, rows):
    assert mine_collocations(corpus(spark, rows), min_count=1).collect() == []
