"""Tests for phrase and proximity search against a brute-force scan, using a synthetic benchmark."""

from __future__ import annotations

import re

import pyarrow as pa
import pytest

from stallwise.llm import decontamination
from stallwise.llm.decontamination import (
    measure_contamination,
    drop_contaminated,
    find_passages,
)
from stallwise.llm.phrase_index import Segment, build_index, extract_terms
from stallwise.operators.small import create_local_dataframe
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpora import corpus, ascii_lower, edge_case_rows, generate_text


def benchmark(spark, items):
    return create_local_dataframe(spark, items, "item_id long, text string")


def split_words(text):
    return re.findall(r"[0-9a-z\x80-\U0010ffff]+", ascii_lower(text))


def find_match_end(words, start, phrase, slop):
    end = start
    for word in phrase:
        if word not in words[end : start + len(phrase) + slop]:
            return None
        end = words.index(word, end) + 1
    return end


def reference_contamination(text, items, window, slop):
    words = split_words(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item_words in (
        (item_id, split_words(item_text)) for item_id, item_text in items
    ):
        for offset in range(max(len(item_words) - window + 1, 1) if item_words else 0):
            phrase = item_words[offset : offset + window]
            for start in (n for n, word in enumerate(words) if word == phrase[0]):
                if end := find_match_end(words, start, phrase, slop):
                    matched_positions |= set(range(start, end))
                    matched_ids.add("" if item_id is None else str(item_id))
    return len(words), len(matched_positions), sorted(matched_ids)


@pytest.mark.parametrize(("slop", "block_bytes"), [(0, 10**6), (2, 280)])
def test_contamination_matches_brute_force_scan(spark, monkeypatch, slop, block_bytes):
    monkeypatch.setattr(decontamination, "BLOCKS_PER_PASS", 2)
    rows = [
        *((n, generate_text(n, n * 3, 9).replace("w1 ", "W1, ")) for n in range(70)),
        *edge_case_rows(),
    ]
    items = [(n, generate_text(1000 + n, n, 9)) for n in range(3, 13)]
    items += [
        items[4],
        (None, "数据 😀 "),
        (20, None),
        (21, "?!"),
        (22, "école"),
        (3, "nul byte"),
    ]
    index = build_index(corpus(spark, rows), segment_bytes=3000)
    passages = find_passages(index, benchmark(spark, items), 5, slop, block_bytes)
    expected = [
        (doc_id, *reference_contamination(text, items, 5, slop))
        for doc_id, text in rows
    ]
    assert 10 < sum(row[2] > 0 for row in expected) < len(rows)
    assert_same_rows(measure_contamination(index, passages).drop("text_hash"), expected)


def test_passages_have_correct_offsets_and_do_not_span_documents(spark):
    rows = [
        (1, "x a b"),
        (2, "c x"),
        (3, "x a b c d"),
        (4, "a b c"),
        (5, "a x b c"),
        (6, "c b a"),
    ]
    passages = find_passages(
        build_index(corpus(spark, rows)), benchmark(spark, [(7, "a b c d")]), 3, 1
    )
    actual = passages.select("doc_id", "item_id", "start", "end", "exact")
    assert_same_rows(
        actual, [(3, "7", 1, 5, True), (4, "7", 0, 3, True), (5, "7", 0, 4, False)]
    )


def test_drops_only_contaminated_rows_when_ids_are_duplicated(spark):
    docs = corpus(spark, [(1, "a b"), (1, "c"), (None, "a b"), (None, "d"), (2, None)])
    clean_docs = drop_contaminated(docs, benchmark(spark, [(1, "a b")]))
    assert clean_docs.columns == docs.columns
    assert_same_rows(clean_docs, collect_rows(docs.filter("NOT text <=> 'a b'")))
    assert drop_contaminated(docs, benchmark(spark, [])).count() == 5
    empty_index = build_index(corpus(spark, []))
    assert measure_contamination(
        empty_index, find_passages(empty_index, benchmark(spark, [(1, "a b")]))
    ).isEmpty()


def test_decodes_only_candidate_posting_lists_once_across_blocks(spark, monkeypatch):
    (segment_batch,) = (
        build_index(corpus(spark, [(1, f"{generate_text(1, 500)} a b c")]))
        .toArrow()
        .to_batches()
    )
    texts = ["a b c"] * 9 + ["w1 w2 absent"]
    blocks = [
        decontamination._BenchmarkBlock(
            pa.array(["x"]), *extract_terms(pa.array([text]))
        )
        for text in texts
    ]
    decoded_terms = []
    original_opened = Segment.opened

    def opened_spy(segment, terms):
        decoded_terms.extend(segment.terms.take(terms).to_pylist())
        return original_opened(segment, terms)

    monkeypatch.setattr(Segment, "opened", opened_spy)
    block_matches = decontamination._segment_matches(segment_batch, blocks, 3, 0)
    assert [len(matches["start"]) for matches in block_matches] == [1] * 9 + [0]
    assert decoded_terms == [b"a", b"b", b"c"]
