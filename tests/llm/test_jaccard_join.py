"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from stallwise.llm.jaccard_join import JaccardJoin
from stallwise.llm.set_cells import Cell
from stallwise.llm.set_signatures import SignatureScheme, min_cost_boundary
from tests.comparing import assert_same_rows
from tests.llm.corpora import corpus, edge_case_rows, generate_text, split_on_whitespace


def shingles(text, width):
    words = split_on_whitespace(text)
    return frozenset(
        tuple(words[n : n + width])
        for n in range(max(len(words) - width + 1, 1))
        if words
    )


def is_similar(left, right, percent):
    return bool(left) and 100 * len(left & right) >= percent * len(left | right)


def generate_near_duplicates(seed):
    """Generate near-duplicate clusters of varying size by making small edits to earlier texts."""
    rng, texts = random.Random(seed), []
    for cluster_id in range(24):
        members = [
            generate_text(cluster_id, 1 + cluster_id * cluster_id // 5, 60).split()
        ]
        for _ in range(rng.choice([0, 3, 30])):
            words = list(rng.choice(members))
            position = rng.choice([0, len(words), rng.randrange(len(words) + 1)])
            inserted = generate_text(rng.random(), rng.randint(0, 2)).split()
            words[position : position + rng.randint(0, 1)] = inserted
            members.append(words)
        texts += map(" ".join, members)
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize("percent", [30, 50, 80, 100])
@pytest.mark.parametrize("boundary", [0, 1, 4, 7, 99])
def test_similar_sets_share_a_signature_within_size_bounds(percent, boundary):
    rng = random.Random(percent)
    sets = list(
        {frozenset(rng.sample(range(11), rng.randint(1, 11))) for _ in range(250)}
    )
    sizes = np.array([len(s) for s in sets])
    elements = np.array([element for s in sets for element in sorted(s)], np.uint64)
    size_bounds = [{} for _ in sets]
    entries = SignatureScheme(percent, boundary).signatures(elements, sizes, sizes)
    for set_index, signature, max_size in zip(*entries):
        size_bounds[set_index][signature] = max_size
    for a, b in combinations(range(len(sets)), 2):
        if is_similar(sets[a], sets[b], percent):
            shared_keys = size_bounds[a].keys() & size_bounds[b].keys()
            assert any(
                sizes[a] <= size_bounds[b][key] and sizes[b] <= size_bounds[a][key]
                for key in shared_keys
            )


def test_boundary_minimises_total_cost():
    sizes = np.array([2, 5, 9, 40])
    heavy_costs = np.array([10, 10, 10, 10])
    assert min_cost_boundary(sizes, np.array([1, 12, 3, 90]), heavy_costs) == 9
    assert min_cost_boundary(sizes, heavy_costs + 1, heavy_costs) == 0


@pytest.mark.parametrize(("percent", "width", "boundary"), [(80, 5, None), (70, 2, 30)])
def test_components_match_brute_force(spark, percent, width, boundary):
    rows = [
        *generate_near_duplicates(percent),
        *edge_case_rows(),
        (None, generate_text(9005, 40).upper()),
    ]
    sets = [shingles(text, width) for _, text in rows]
    groups = [{n} for n in range(len(rows))]
    for a, b in combinations(range(len(rows)), 2):
        if groups[a] is not groups[b] and is_similar(sets[a], sets[b], percent):
            merged = groups[a] | groups[b]
            groups = [
                merged if n in merged else group for n, group in enumerate(groups)
            ]

    def min_doc_id(members):
        return min(
            (rows[n][0] for n in members if rows[n][0] is not None), default=None
        )

    expected = [
        (
            doc_id,
            len(shingle_set),
            min_doc_id(group),
            min_doc_id(n for n in group if sets[n] == shingle_set),
            len(group),
        )
        for (doc_id, _), shingle_set, group in zip(rows, sets, groups)
    ]
    join = JaccardJoin(
        corpus(spark, rows), percent, width, boundary, 500, block_bytes=9000
    )
    actual = join.components().drop("text_hash").collect()
    assert_same_rows([row[:-1] for row in actual], expected)
    representatives = [(row.doc_id,) for row in actual if row.is_first]
    assert_same_rows(
        representatives, [(min_doc_id(group),) for group in set(map(frozenset, groups))]
    )


def test_pairs_returns_each_similar_pair_of_distinct_sets_once(spark):
    rows = generate_near_duplicates(3)
    min_id_by_set = {shingles(text, 5): doc_id for doc_id, text in reversed(rows)}
    expected = [
        (
            *sorted([min_id_by_set[left], min_id_by_set[right]]),
            len(left & right) / len(left | right),
        )
        for left, right in combinations(min_id_by_set, 2)
        if is_similar(left, right, 80)
    ]
    assert any(jaccard == 0.8 for *_, jaccard in expected)
    assert_same_rows(
        JaccardJoin(corpus(spark, rows), boundary=20, cell_shingles=700).pairs(),
        expected,
    )


def test_link_counts_match_brute_force(spark):
    words = generate_text(1, 160).split()
    rows = [
        *((n, " ".join(words[n % 25 * 2 :][:100])) for n in range(60)),
        *edge_case_rows(),
    ]
    sets = [shingles(text, 5) for _, text in rows]
    expected = [
        (
            doc_id,
            sum(is_similar(shingle_set, other, 80) for other in sets)
            - bool(shingle_set),
        )
        for (doc_id, _), shingle_set in zip(rows, sets)
    ]
    link_counts = JaccardJoin(corpus(spark, rows), cell_shingles=1000).link_counts()
    assert_same_rows(link_counts.select("doc_id", "n_links"), expected)
    assert JaccardJoin(corpus(spark, [])).link_counts().isEmpty()


def templated_pages(n_pages, n_values):
    """Generate 200-word pages in which every tenth word takes one of `n_values` values."""
    rng = random.Random(n_pages)
    return [
        " ".join(
            f"w{n}v{rng.randrange(n_values) if n % 10 == 5 else 0}" for n in range(200)
        )
        for _ in range(n_pages)
    ]


def test_templated_page_components_match_brute_force(spark):
    pages = templated_pages(500, 2)
    sets = [shingles(page, 5) for page in pages]
    component_ids = list(range(len(pages)))
    for a, b in combinations(range(len(pages)), 2):
        if is_similar(sets[a], sets[b], 80):
            min_id, max_id = sorted([component_ids[a], component_ids[b]])
            component_ids = [
                min_id if label == max_id else label for label in component_ids
            ]
    assert 10 < len(set(component_ids)) < 250
    actual = JaccardJoin(
        corpus(spark, enumerate(pages)), cell_shingles=30_000
    ).components()
    assert_same_rows(actual.select("doc_id", "component_id"), enumerate(component_ids))


def test_dissimilar_templated_pages_are_pruned_before_verification(monkeypatch):
    shingle_ids = {}
    verified_candidates = []
    original_verified = Cell._verified
    sets = [shingles(page, 5) for page in templated_pages(400, 3)]
    encoded_sets = [
        sorted(
            (shingle_ids.setdefault(shingle, len(shingle_ids)) for shingle in s),
            reverse=True,
        )
        for s in sets
    ]
    columns = dict.fromkeys(["set_id", "label"], np.arange(len(sets)))
    columns |= {
        "size": list(map(len, sets)),
        "shared": [np.uint64(ids).tobytes() for ids in encoded_sets],
    }

    def verified_spy(*args):
        verified_candidates.extend(args[-1])
        return original_verified(*args)

    monkeypatch.setattr(Cell, "_verified", verified_spy)
    links = Cell(pa.table(columns), SignatureScheme(80), merging=False).inner_links()
    n_similar = sum(is_similar(*pair, 80) for pair in combinations(sets, 2))
    assert len(verified_candidates) == len(links["set_id"]) == n_similar
