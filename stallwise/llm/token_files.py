"""Write a corpus as Simple-8b encoded token ids and read it back.

A token folder contains two Parquet tables, so it works on any file system and a retried task does
not leave duplicate files.

- ``shards``: one file per range partition and one row per document, sorted by ``doc_id``.
  ``words`` stores the little-endian 64-bit words in blocks of ``BLOCK_IDS`` ids, ``block_offsets``
  indexes each block's first word, and ``shard_offset`` is the document's token offset in its shard.
- ``manifest``: the global token offset of each shard. It is written last.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stallwise.errors import InputError
from stallwise.llm import simple8b
from stallwise.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    to_list_array,
    run_offsets,
    ranges,
    run_sums,
)
from stallwise.llm.frames import (
    Columns,
    freeing_shuffles,
    map_batches,
    partition_offsets,
    pieces,
    release_memory,
    text_slices,
    select_texts,
)
from stallwise.llm.tokenizing import Encoder

BLOCK_IDS = 256

_TEXT_BATCH_BYTES = 4 << 20
_DECODE_BATCH_BYTES = 1 << 20
_SHARDS_SCHEMA = """
    doc_id long, shard int, shard_offset long, n_tokens long, block_offsets array<int>,
    words binary"""
_DOCUMENTS_SCHEMA = (
    "doc_id long, start long, n_tokens long, ids_crc32 long, n_bytes long"
)


def write_tokens(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int = 0,
    special_as_text: bool = False,
) -> None:
    """Tokenize each text, append ``end_id``, and write the ids to a new folder in ``doc_id`` order.

    ``tokenizer_file`` is the path of a ``tokenizers`` JSON file on the driver. With
    ``special_as_text``, special tokens that appear in a text are encoded as ordinary text.

    A null or empty text produces only ``end_id``, and long texts are not truncated. Rows are not
    deduplicated. Rows with the same ``doc_id`` are ordered by text hash, and null ids sort last.
    """
    spark = docs.sparkSession
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    # Workers reuse a broadcast value across tasks, so storing the encoder in it keeps its cache.
    state_bc = spark.sparkContext.broadcast({"definition": definition})

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        worker_state, shard_offset = state_bc.value, 0
        if "encoder" not in worker_state:
            worker_state["encoder"] = Encoder(
                worker_state["definition"], special_as_text
            )
            release_memory()
        for batch in pieces(batches, _TEXT_BATCH_BYTES):
            ids, counts = worker_state["encoder"].encode(batch["text"])
            ids = np.insert(ids, run_offsets(counts)[1:], end_id)
            yield {
                "doc_id": batch["doc_id"],
                "shard": batch["shard"],
                "shard_offset": shard_offset + run_offsets(counts + 1)[:-1],
                **_pack_ids(ids, counts + 1),
            }
            shard_offset += len(ids)

    sorted_df = select_texts(docs).orderBy(F.asc_nulls_last("doc_id"), "text_hash")
    with freeing_shuffles(spark):
        shards = map_batches(
            sorted_df.withColumn("shard", F.spark_partition_id()),
            encode_partition,
            _SHARDS_SCHEMA,
        )
        shards.write.option("parquet.enable.dictionary", "false").parquet(
            f"{folder}/shards"
        )
    manifest = partition_offsets(
        _shards(spark, folder), "shard", "n_tokens", "shard_start"
    )
    manifest.coalesce(1).write.parquet(f"{folder}/manifest")


def read_tokens(spark: SparkSession, folder: str, with_ids: bool = True) -> DataFrame:
    """Decode a token folder into one row per document.

    ``start`` is the document's global token offset and ``n_tokens`` its token count. ``ids_crc32``
    is the checksum of its ids as little-endian 32-bit integers, and ``n_bytes`` is their encoded
    size. The ``ids`` column is included only if ``with_ids`` is true.
    """

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch, ids, counts in _decode_batches(batches):
            ids_per_doc = np.split(
                ids.astype("<u4", copy=False), run_offsets(counts)[1:-1]
            )
            yield {
                "doc_id": batch["doc_id"],
                "start": batch["start"],
                "n_tokens": counts,
                "ids_crc32": [zlib.crc32(token_ids) for token_ids in ids_per_doc],
                "n_bytes": flatten_bytes(batch["words"])[1],
                **(
                    {"ids": to_list_array(ids.astype(np.int64), counts)}
                    if with_ids
                    else {}
                ),
            }

    encoded_df = _placed(spark, folder).select("doc_id", "start", "words")
    return map_batches(
        encoded_df, decode_partition, _DOCUMENTS_SCHEMA + ", ids array<long>" * with_ids
    )


def read_token_range(
    spark: SparkSession, folder: str, start: int, stop: int
) -> DataFrame:
    """Read the token ids at global offsets ``[start, stop)``, e.g. those of one training step.

    Returns one row per overlapping document: ``doc_id``, its ``ids`` within the range, and
    ``start``, the global offset of the first of them. Other shards are pruned at scan time, and
    only overlapping blocks are decoded. Offsets past the last token are ignored.
    """
    if not 0 <= start <= stop:
        raise InputError(f"{start} to {stop} is no range of ids")

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch, ids, counts in _decode_batches(batches):
            low = batch["low"].to_numpy()
            high = batch["high"].to_numpy()
            ids_in_range = ids[
                ranges(run_offsets(counts)[:-1] + low % BLOCK_IDS, high - low)
            ]
            yield {
                "doc_id": batch["doc_id"],
                "start": batch["start"].to_numpy() + low,
                "ids": to_list_array(ids_in_range.astype(np.int64), high - low),
            }

    shard_expr = "nvl(max(shard) FILTER (WHERE shard_start <= {}), 0)".format
    first_shard, last_shard = (
        _read_manifest(spark, folder)
        .selectExpr(shard_expr(start), shard_expr(stop - 1))
        .first()
    )
    bounds = {
        "low": f"greatest({start} - start, 0)",
        "high": f"least({stop} - start, n_tokens)",
    }
    first_byte = f"8 * block_offsets[low DIV {BLOCK_IDS}]"
    end_byte = f"nvl(8 * get(block_offsets, int((high - 1) DIV {BLOCK_IDS}) + 1), length(words))"
    blocks_expr = f"substr(words, {first_byte} + 1, {end_byte} - {first_byte}) AS words"
    encoded_df = (
        _placed(spark, folder)
        .filter(F.col("shard").between(first_shard, last_shard))
        .withColumns({name: F.expr(bound) for name, bound in bounds.items()})
        .filter("low < high")
        .selectExpr("doc_id", "start", *bounds, blocks_expr)
    )
    return map_batches(
        encoded_df, decode_partition, "doc_id long, start long, ids array<long>"
    )


def decode_id_range(
    words: bytes, block_offsets: list[int], start: int, stop: int
) -> np.ndarray:
    """Return ids ``[start, stop)`` of a stored document, decoding only the overlapping blocks."""
    encoded = np.frombuffer(words, "<u8")
    start_block = start // BLOCK_IDS
    stop_block = -(-stop // BLOCK_IDS)
    low, high = np.append(block_offsets, len(encoded)).take(
        [start_block, stop_block], mode="clip"
    )
    ids, _ = simple8b.decode(encoded[low:high], np.array([len(encoded[low:high])]))
    return ids[start - start_block * BLOCK_IDS : stop - start_block * BLOCK_IDS]


def _shards(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(_SHARDS_SCHEMA).parquet(f"{folder}/shards")


def _read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema("shard int, shard_start long").parquet(
        f"{folder}/manifest"
    )


def _placed(spark: SparkSession, folder: str) -> DataFrame:
    """Read documents with their ``start`` offset. The manifest has one row per write task."""
    joined_df = _shards(spark, folder).join(
        F.broadcast(_read_manifest(spark, folder)), "shard"
    )
    return joined_df.withColumn("start", F.expr("shard_start + shard_offset"))


def _decode_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Decode ``words`` in small batches, yielding each batch, its ids and the id count per row."""
    for batch in batches:
        for row_slice in text_slices(batch["words"], _DECODE_BATCH_BYTES):
            raw, sizes = flatten_bytes(batch["words"][row_slice])
            yield batch[row_slice], *simple8b.decode(raw.view("<u8"), sizes // 8)


def _pack_ids(ids: np.ndarray, counts: np.ndarray) -> Columns:
    n_blocks = -(-counts // BLOCK_IDS)
    block_lengths = np.minimum(
        np.repeat(counts, n_blocks) - ranges(0, n_blocks) * BLOCK_IDS, BLOCK_IDS
    )
    words, words_per_block = simple8b.encode(ids, block_lengths)
    words_per_doc = run_sums(words_per_block, n_blocks)
    block_offsets = run_offsets(words_per_block)[:-1] - np.repeat(
        run_offsets(words_per_doc)[:-1], n_blocks
    )
    return {
        "n_tokens": counts,
        "block_offsets": to_list_array(block_offsets.astype(np.int32), n_blocks),
        "words": to_binary_array(words.astype("<u8", copy=False), words_per_doc),
    }
