"""Tests that corpus-wide counts reach every block, even when many blocks request the same key."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from stallwise.llm import counting
from stallwise.llm.arrays import to_list_array
from stallwise.llm.counting import BlockedCorpus, grand_totals
from stallwise.llm.frames import select_texts
from tests.comparing import assert_same_rows
from tests.llm.corpora import corpus, generate_text


@pytest.mark.parametrize("n_blocks", [10, 150])
def test_group_size_is_bounded_regardless_of_block_count(spark, monkeypatch, n_blocks):
    original_summed = counting._summed

    def sum_with_size_limit(requests):
        if requests.num_rows > 24:
            raise MemoryError(f"{requests.num_rows} requests in one call")
        return original_summed(requests)

    def count_words(block):
        return np.unique(block.vocabulary[block.words], return_counts=True)

    def lookup_word_counts(block, sums):
        word_indices = np.unique(block.vocabulary[block.words], return_inverse=True)[1]
        counts = to_list_array(sums[0][word_indices], block.per_text)
        return {"doc_id": block.documents.field("doc_id"), "counts": counts}

    monkeypatch.setattr(counting, "_summed", sum_with_size_limit)
    monkeypatch.setattr(counting, "REQUESTS_PER_GROUP", 8)
    monkeypatch.setattr(counting, "WORDS_PER_SHARD", 5)
    rows = [(n, f"everywhere {generate_text(n, 4, 300)}") for n in range(n_blocks)]
    blocks = BlockedCorpus(select_texts(corpus(spark, rows)), block_bytes=1)
    word_counts = blocks.count(count_words)

    totals = Counter(word for _, text in rows for word in text.split())
    expected = [(n, [totals[word] for word in text.split()]) for n, text in rows]
    assert_same_rows(
        blocks.with_counts(
            [word_counts], lookup_word_counts, "doc_id long, counts array<long>"
        ),
        expected,
    )
    assert grand_totals(word_counts) == (totals.total(), len(totals))
