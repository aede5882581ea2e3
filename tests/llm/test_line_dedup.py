"""Tests for the cuckoo filter and for line deduplication with index inserts and deletes."""

from __future__ import annotations

import random
from collections import Counter
from dataclasses import replace

import numpy as np

from stallwise.llm.arrays import mix64
from stallwise.llm.cuckoo import CuckooFilter
from stallwise.llm.line_dedup import LineIndex, drop_repeated_lines
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpora import corpus, ascii_lower, edge_case_rows


def cleaned(rows, indexed_rows, doc_freq_threshold):
    def normalise(line):
        return ascii_lower(line).strip(" \t\n\v\f\r")

    doc_freqs = Counter(
        k
        for _, text in set(indexed_rows)
        for k in set(map(normalise, (text or "").split("\n")))
    )
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if not normalise(line) or doc_freqs[normalise(line)] < doc_freq_threshold
        ]
        yield doc_id, "\n".join(retained_lines), len(lines), len(lines) - len(
            retained_lines
        )


def generate_pages(doc_ids):
    def generate_line(rng):
        template = rng.choice(
            ["line {}", " LINE {}\r", "\xa0line {}", "É {}", "é {}", " "]
        )
        return template.format(int(300 ** rng.random()))

    return [
        (n, "\n".join(map(generate_line, [random.Random(n)] * 12))) for n in doc_ids
    ]


def test_cuckoo_filter_insert_delete_and_overflow():
    keys = mix64(np.arange(1, 200_001, dtype=np.uint64))
    cuckoo_filter = CuckooFilter.holding(keys[:2000])
    assert cuckoo_filter.insert(keys[2000:3800])
    cuckoo_filter = CuckooFilter(cuckoo_filter.to_bytes())
    cuckoo_filter.delete(keys[:1000])
    assert cuckoo_filter.may_hold(keys[1000:3800]).all()
    assert (
        cuckoo_filter.may_hold(keys[:1000]).sum() <= 2
        and cuckoo_filter.may_hold(keys[3800:]).mean() < 1 / 5000
    )
    assert not cuckoo_filter.insert(keys[3800:6000])


def test_handles_edge_case_rows_and_empty_corpus(spark):
    rows = [
        *generate_pages(range(40)),
        *edge_case_rows(),
        (None, "line 1\n"),
        (50, "line 1\n" * 5000),
    ]
    assert_same_rows(
        drop_repeated_lines(corpus(spark, rows), 2), cleaned(rows, rows, 2)
    )
    assert drop_repeated_lines(corpus(spark, [])).isEmpty()


def test_inserts_are_idempotent_and_reversible_after_reload(spark, tmp_path):
    initial_rows = generate_pages(range(30))
    new_rows = generate_pages(range(30, 200))
    docs = corpus(spark, initial_rows + new_rows)
    initial_index = LineIndex.empty(spark, 3, keys_per_shard=32, shards=1).insert(
        corpus(spark, initial_rows)
    )
    initial_index.insert(corpus(spark, new_rows + initial_rows[:9])).save(str(tmp_path))

    full_index = LineIndex.load(spark, str(tmp_path))
    assert full_index.shards > initial_index.shards
    for budget in (10**6, 300):
        assert_same_rows(
            full_index.clean(docs, budget),
            cleaned(initial_rows + new_rows, initial_rows + new_rows, 3),
        )

    reverted_index = full_index.delete(
        corpus(spark, [*new_rows, *new_rows, (777, None)]).drop("text")
    )
    assert_same_rows(reverted_index.counts, collect_rows(initial_index.counts))
    assert_same_rows(
        reverted_index.clean(docs), cleaned(initial_rows + new_rows, initial_rows, 3)
    )
    slots = np.frombuffer(
        b"".join(row.slots for row in reverted_index.filters.collect()), np.uint16
    )
    assert (
        np.count_nonzero(slots) == initial_index.counts.filter("documents >= 3").count()
    )

    # Simulate false positives with stale filters that flag many infrequent lines.
    stale_filter_index = replace(reverted_index, filters=full_index.filters)
    assert_same_rows(
        stale_filter_index.clean(docs),
        cleaned(initial_rows + new_rows, initial_rows, 3),
    )
