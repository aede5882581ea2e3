"""Tests for encoder caching and text splitting. All texts and small vocabularies are synthetic."""

from __future__ import annotations

import json
import random
import string
import tracemalloc
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer, models
from tokenizers.pre_tokenizers import ByteLevel

from stallwise.llm import tokenizing
from stallwise.llm.arrays import flatten_bytes, run_offsets
from stallwise.llm.piece_table import PieceTable
from stallwise.llm.queries import default_tokenizer_path

TEXT_FRAGMENTS = [
    *"  \n\n\t.,!$'7²aZsévà×я数😀\xa0\x85 　\x00",
    "'re",
    "'ll",
    "'ve",
    "the",
    "zé",
]


def read_standard_tokenizer_json():
    return Path(default_tokenizer_path()).read_text(encoding="utf-8")


def random_words(seed, count):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(string.ascii_lowercase[:5], k=9)) for _ in range(count)
    )


def random_tokenizer(rng, without=""):
    """Build a BPE tokenizer with arbitrary merges, including whitespace and partial characters."""
    pre_tokenize = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
    vocabulary = sorted(set(ByteLevel.alphabet()) - set(without))
    candidates = sorted(set(pre_tokenize("".join(TEXT_FRAGMENTS))[0][0]) - set(without))
    merges = []
    fixed_merges = [
        ("Â", "ł"),
        ("Âł", "Âł"),
        ("Ģ", "ã"),
        ("'", "r"),
        ("'", "l"),
        ("e", "a"),
        ("Ċ", "Ċ"),
    ]
    for pair in [*fixed_merges, *[None] * 250]:
        left, right = pair or rng.choices(candidates[: rng.choice([35, 1000])], k=2)
        if left + right not in vocabulary:
            merges.append((left, right))
            vocabulary.append(left + right)
            candidates.append(left + right)
    tokenizer = Tokenizer(
        models.BPE({token: n for n, token in enumerate(vocabulary)}, merges)
    )
    tokenizer.pre_tokenizer = ByteLevel(add_prefix_space=False)
    return tokenizer


def assert_ids_match_library(encoder, tokenizer, texts):
    ids, counts = encoder.encode(pa.array(texts))
    actual = [part.tolist() for part in np.split(ids, run_offsets(counts)[1:-1])]
    assert actual == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_batch_allocations_do_not_scale_with_cache_size():
    def measure_allocated_bytes(n_cached_words):
        encoder = tokenizing.Encoder(read_standard_tokenizer_json())
        pool = pa.default_memory_pool()
        encoder.encode(pa.array([random_words(1, n_cached_words)]))
        batch = pa.array([random_words(1, 50)])
        baseline_bytes = pool.total_bytes_allocated()
        tracemalloc.start()
        try:
            encoder.encode(batch)
            return (
                tracemalloc.get_traced_memory()[1]
                + pool.total_bytes_allocated()
                - baseline_bytes
            )
        finally:
            tracemalloc.stop()

    assert measure_allocated_bytes(50_000) < 2 * measure_allocated_bytes(500)


@pytest.mark.parametrize(
    ("options", "added", "without"),
    [
        ({}, [], ""),
        ({}, ["zé"], ""),
        ({}, ["a!7"], ""),
        ({}, [], "Z"),
        ({"ignore_merges": True}, [], ""),
        ({"end_of_word_suffix": "a"}, [], ""),
    ],
)
def test_splitting_within_words_preserves_ids_for_random_vocabularies(
    options, added, without
):
    rng = random.Random(2)
    for _ in range(8):
        tokenizer = random_tokenizer(rng, without)
        tokenizer.add_tokens(added)
        config = json.loads(tokenizer.to_str())
        tokenizer_json = json.dumps(config | {"model": config["model"] | options})
        fragments = TEXT_FRAGMENTS + added
        texts = [
            "".join(rng.choices(fragments, k=rng.randint(0, 30))) for _ in range(500)
        ]
        assert_ids_match_library(
            tokenizing.Encoder(tokenizer_json),
            Tokenizer.from_str(tokenizer_json),
            texts,
        )


def test_unicode_words_and_single_row_batches_match_full_text_encoding():
    tokenizer_json = read_standard_tokenizer_json()
    encoder = tokenizing.Encoder(tokenizer_json)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    for text in ["", "a", "é", "a\nb", "数", "😀", "a" * 5000]:
        assert_ids_match_library(encoder, tokenizer, [text])
    texts = [f" a{chr(code)}e {chr(code) * 2}" for code in range(0xD800)]
    assert_ids_match_library(encoder, tokenizer, texts)


def test_ids_are_correct_when_cache_fills_mid_text(monkeypatch):
    monkeypatch.setattr(tokenizing, "MOST_REMEMBERED_BYTES", 4000)
    monkeypatch.setattr(tokenizing, "_PIECES_PER_STEP", 37)
    tokenizer_json = read_standard_tokenizer_json()
    texts = [random_words(n % 4, 300).replace(" a", "") for n in range(12)]
    assert_ids_match_library(
        tokenizing.Encoder(tokenizer_json), Tokenizer.from_str(tokenizer_json), texts
    )


def test_piece_table_assigns_unique_ids_across_growth_and_rollback():
    rng, table, unique_pieces = random.Random(3), PieceTable(), []
    for step in range(1, 13):
        pieces = [
            bytes(rng.randrange(19))
            + bytes(rng.choices(b"\0\1\xff", k=rng.randint(1, 5)))
            for _ in range(10 * step**2)
        ]
        raw, sizes = flatten_bytes(pa.array(pieces))
        piece_ids, first_indices = table.number(raw, run_offsets(sizes))
        unique_pieces += [pieces[index] for index in first_indices]
        assert [unique_pieces[piece_id] for piece_id in piece_ids] == pieces
        assert len(table) == len(unique_pieces) == len(set(unique_pieces))
        if step == 4:
            checkpoint = table.mark()
            checkpoint_size = len(unique_pieces)
        elif step in (7, 10):
            table.roll_back(checkpoint)
            del unique_pieces[checkpoint_size:]
