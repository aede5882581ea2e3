"""Tests for Simple-8b encoding, tokenisation and token files."""

from __future__ import annotations

import random
import zlib
from operator import attrgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from stallwise.errors import InputError
from stallwise.llm import simple8b, tokenizing
from stallwise.llm.arrays import run_offsets
from stallwise.llm.queries import default_tokenizer_path, token_file_round_trip
from stallwise.llm.token_files import (
    decode_id_range,
    read_token_range,
    read_tokens,
    write_tokens,
)
from tests.by_hand.cells import read_stored_rows
from tests.comparing import assert_same_rows
from tests.llm.corpora import corpus, edge_case_rows, generate_text

by_start = attrgetter("start")


def reference_pack_ids(ids):
    """Yield Simple-8b words using a non-vectorised reference implementation."""
    escape_from = simple8b.ESCAPE_FROM
    codes = [
        code
        for n in ids
        for code in ([n + 1] if n < escape_from else [0, n - escape_from + 1])
    ]
    while codes:
        for selector, (slots, bits) in enumerate(
            zip(simple8b.SLOTS, simple8b.BITS.tolist())
        ):
            chunk = codes[:slots]
            if len(chunk) == slots and all(
                c < 2**bits if bits else c == 1 for c in chunk
            ):
                payload = (
                    sum(code << bits * n for n, code in enumerate(chunk)) if bits else 0
                )
                yield selector << 60 | payload
                codes = codes[slots:]
                break


def test_simple8b_packs_greedily_and_round_trips_with_every_selector():
    rng = random.Random(4)
    blocks = [[], [0] * 620, [2**32 - 1, 32766, 32767, 32768, 65533, 65534, 0]]
    for _ in range(80):
        runs = [(rng.randint(0, 32), rng.randint(1, 70)) for _ in range(3)]
        blocks.append(
            [rng.getrandbits(bits) for bits, length in runs for _ in range(length)]
        )
    ids = np.array([n for block in blocks for n in block], np.uint32)
    words, words_per_block = simple8b.encode(
        ids, np.array([len(block) for block in blocks])
    )

    assert words.tolist() == [
        word for block in blocks for word in reference_pack_ids(block)
    ]
    assert set((words >> 60).tolist()) == set(range(16))
    decoded, lengths = simple8b.decode(words, words_per_block)
    assert [
        part.tolist() for part in np.split(decoded, run_offsets(lengths)[1:-1])
    ] == blocks


@pytest.mark.parametrize(
    ("name", "special_as_text"),
    [
        ("byte_bpe_50k.json", False),
        ("byte_bpe_50k.json", True),
        ("word_bpe_49k.json", False),
    ],
)
def test_cached_piece_encoding_matches_full_text_encoding(
    monkeypatch, name, special_as_text
):
    monkeypatch.setattr(tokenizing, "MOST_REMEMBERED_BYTES", 5000)
    path = Path(default_tokenizer_path()).with_name(name)
    tokenizer = Tokenizer.from_file(str(path))
    tokenizer.encode_special_tokens = special_as_text
    encoder = tokenizing.Encoder(path.read_text(encoding="utf-8"), special_as_text)
    rng = random.Random(5)
    fragments = [
        *"    \n\n\t\r.,.!'7é数😀\xa0\x85 　\x1c\x00",
        "the",
        "'s",
        "Z",
        "<|endoftext|>",
    ]
    for _ in range(8):
        texts = [
            "".join(rng.choices(fragments, k=rng.randint(0, 25))) for _ in range(400)
        ]
        ids, counts = encoder.encode(pa.array(texts))
        actual = [part.tolist() for part in np.split(ids, run_offsets(counts)[1:-1])]
        assert actual == [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]


def test_token_files_contain_all_rows_in_doc_id_order(spark, tmp_path):
    rows = [
        *((n * 37 % 200, generate_text(n, n)) for n in range(200)),
        *edge_case_rows(),
    ]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        write_tokens(
            corpus(spark, rows), str(tmp_path), default_tokenizer_path(), end_id=50256
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    actual = read_tokens(spark, str(tmp_path)).orderBy("start").collect()

    tokenizer = Tokenizer.from_file(default_tokenizer_path())
    expected = [
        (doc_id, [*tokenizer.encode(text or "").ids, 50256]) for doc_id, text in rows
    ]
    assert sorted(((row.doc_id, row.ids) for row in actual), key=str) == sorted(
        expected, key=str
    )
    assert [row.doc_id for row in actual] == [
        *sorted(n for n, _ in rows if n is not None),
        None,
        None,
    ]
    assert [row.start for row in actual] == run_offsets(
        [len(row.ids) for row in actual]
    )[:-1].tolist()
    assert all(row.ids_crc32 == zlib.crc32(np.array(row.ids, "<u4")) for row in actual)
    assert len(list(tmp_path.glob("shards/part-*"))) > 1

    stored_row = (
        spark.read.parquet(f"{tmp_path}/shards").filter("doc_id = 9008").first()
    )
    for start, stop in [(0, 1), (255, 257), (1000, 5000), (512, 512), (70_000, 10**6)]:
        decoded = decode_id_range(
            stored_row.words, stored_row.block_offsets, start, stop
        )
        assert decoded.tolist() == dict(expected)[9008][start:stop]

    stream = [(row.doc_id, token) for row in actual for token in row.ids]
    long_doc_start = next(row.start for row in actual if row.doc_id == 9008)
    ranges = [
        (0, 10**12),
        (700, long_doc_start + 256),
        (long_doc_start + 255, long_doc_start + 513),
        (9, 9),
        (10**9, 10**10),
    ]
    for start, stop in ranges:
        range_rows = sorted(
            read_token_range(spark, str(tmp_path), start, stop).collect(), key=by_start
        )
        assert [
            (row.doc_id, token) for row in range_rows for token in row.ids
        ] == stream[start:stop]
        assert all(stream[row.start] == (row.doc_id, row.ids[0]) for row in range_rows)


def test_read_token_range_handles_empty_corpus_and_rejects_reversed_range(
    spark, tmp_path
):
    write_tokens(corpus(spark, []), str(tmp_path), default_tokenizer_path())
    assert read_token_range(spark, str(tmp_path), 0, 100).isEmpty()
    with pytest.raises(InputError):
        read_token_range(spark, str(tmp_path), 5, 4)


def test_round_trip_query_matches_tokenizer_ids(spark, small_dir):
    tokenizer = Tokenizer.from_file(default_tokenizer_path())
    expected = []
    start = 0
    for row in read_stored_rows(small_dir, "documents"):
        ids = [*tokenizer.encode(row["text"] or "", add_special_tokens=False).ids, 0]
        expected.append(
            (row["doc_id"], start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        )
        start += len(ids)
    actual_df = token_file_round_trip(spark, small_dir)
    assert_same_rows(
        actual_df.select("doc_id", "start", "n_tokens", "ids_crc32"), expected
    )
