"""Compute corpus-wide n-gram counts and join them back to the documents that contain them.

The counts do not fit on one machine, and one row per word would make the shuffle many times
larger than the text, so documents are stored in *blocks*. Each block sends its distinct keys and
local counts to the shards that own them, and each shard responds with the global sums (following
Brants et al., "Large Language Models in Machine Translation", 2007). Even a hot key is sent only
once per block. If a shard still has too many requests for one task, they are pre-aggregated in
groups. Each group sends one merged request and fans the response out to its blocks.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallwise.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    to_list_array,
    unique_counts,
    encode_varints,
    decode_varints,
)
from stallwise.llm.frames import (
    Columns,
    arrow_schema,
    discard,
    map_batches,
    pieces,
    checkpoint_and_cleanup,
    single_row_batches,
)
from stallwise.llm.words import WHITESPACE, TokenizedTexts
from stallwise.operators.dedup import union_all
from stallwise.operators.joins import broadcast_or_salted_join

BLOCK_BYTES = 6 << 20
WORDS_PER_SHARD = 1 << 20

# Approximate limit on the number of requests aggregated in one Python call.
REQUESTS_PER_GROUP = 1 << 20

_REQUESTS = "block long, shard long, keys binary, counts binary"
_ANSWERS = "block long, shard long, counts binary, shard_total long, shard_keys long"


@dataclass(frozen=True)
class Block:
    """A batch of documents, dictionary-encoded against a block-local vocabulary of word hashes."""

    number: int
    documents: pa.StructArray
    per_text: np.ndarray
    vocabulary: np.ndarray
    words: np.ndarray

    @classmethod
    def from_row(cls, row: pa.RecordBatch | pa.Table) -> Block:
        """Deserialize a block from one stored row."""
        return cls(
            row["block"][0].as_py(),
            row["documents"][0].values,
            decode_varints(row["per_text"]),
            flatten_bytes(row["vocabulary"])[0].view(np.uint64),
            decode_varints(row["words"]),
        )


class BlockedCorpus:
    """Whitespace-tokenized texts stored in blocks, with their other columns in ``documents``.

    The blocks are checkpointed so that a retried task requests the same keys.
    """

    def __init__(self, texts: DataFrame, block_bytes: int = BLOCK_BYTES):
        metadata_type = texts.drop("text").schema.toNullable().simpleString()
        schema = (
            f"documents array<{metadata_type}>, per_text binary, vocabulary binary, words binary, "
            "n_words long"
        )
        encoded = map_batches(
            texts, lambda rows: map(_encode_block, pieces(rows, block_bytes)), schema
        )
        self._blocks = checkpoint_and_cleanup(
            encoded.withColumn("block", F.monotonically_increasing_id())
        )
        stats = self._blocks.selectExpr("count(*)", "nvl(sum(n_words), 0)")
        self._n_blocks, n_words = stats.first()
        parallelism = texts.sparkSession.sparkContext.defaultParallelism
        self._shards = max(math.ceil(n_words / WORDS_PER_SHARD), parallelism)

    def count(
        self, count_block: Callable[[Block], tuple[np.ndarray, np.ndarray]]
    ) -> DataFrame:
        """Sum per-block key counts across the corpus.

        ``count_block`` must return a block's sorted, distinct 64-bit keys and their counts. Pass
        the result to :meth:`with_counts` or :func:`grand_totals`.
        """
        n_shards = self._shards

        def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for block in map(Block.from_row, single_row_batches(batches)):
                keys, counts = count_block(block)
                shard_ids, lengths = unique_counts((keys >> 32) * n_shards >> 32)
                yield {
                    "block": np.full(len(shard_ids), block.number),
                    "shard": shard_ids.view(np.int64),
                    "keys": to_binary_array(keys, lengths),
                    "counts": encode_varints(counts, lengths),
                }

        return checkpoint_and_cleanup(
            _resolve_count_requests(
                map_batches(self._blocks, build_requests, _REQUESTS), self._n_blocks
            )
        )

    def with_counts(
        self,
        count_dfs: list[DataFrame],
        func: Callable[[Block, list[np.ndarray]], Columns],
        schema: str,
    ) -> DataFrame:
        """Apply ``func`` to each block and its sums from each of ``count_dfs``, in key order."""
        output_schema = arrow_schema(schema)
        n_sources = len(count_dfs)

        def process_block(row: pa.Table, responses: pa.Table) -> pa.Table:
            responses = responses.sort_by("shard")
            source_ids = responses["counting"].to_numpy()
            sums = [
                decode_varints(responses["counts"].filter(source_ids == n))
                for n in range(n_sources)
            ]
            return pa.table(func(Block.from_row(row), sums), output_schema)

        tagged_dfs = [
            responses.select(
                "block", "shard", "counts", F.lit(source_id).alias("counting")
            )
            for source_id, responses in enumerate(count_dfs)
        ]
        by_block = self._blocks.groupBy("block").cogroup(
            union_all(tagged_dfs).groupBy("block")
        )
        return by_block.applyInArrow(process_block, schema)

    def discard(self) -> None:
        """Delete the blocks' checkpoint. Call only after all derived results are materialized."""
        discard(self._blocks)


def grand_totals(count_df: DataFrame) -> tuple[int, int]:
    """Return the sum of all counts and the number of distinct keys with a positive count."""
    shard_stats = count_df.select("shard", "shard_total", "shard_keys").distinct()
    total, n_keys = shard_stats.agg(F.sum("shard_total"), F.sum("shard_keys")).first()
    return total or 0, n_keys or 0


def _encode_block(rows: pa.RecordBatch) -> Columns:
    """Dictionary-encode rows as one block. Frequent words get small ids that fit in one byte."""
    words = TokenizedTexts.split(rows["text"], WHITESPACE)
    encoded = pa.array(words.hashes()).dictionary_encode()
    word_ids = encoded.indices.to_numpy()
    by_frequency = np.argsort(-np.bincount(word_ids), kind="stable")
    return {
        "documents": to_list_array(
            rows.drop_columns("text").to_struct_array(), [rows.num_rows]
        ),
        "per_text": encode_varints(words.per_text),
        "vocabulary": [encoded.dictionary.to_numpy()[by_frequency].tobytes()],
        "words": encode_varints(np.argsort(by_frequency)[word_ids]),
        "n_words": [len(word_ids)],
    }


def _resolve_count_requests(requests: DataFrame, n_senders: int) -> DataFrame:
    """Return one response per request. Assumes at most one request per sender and shard."""
    request_schema = arrow_schema(_REQUESTS)
    response_schema = arrow_schema(_ANSWERS)

    def aggregate_shard(shard_requests: pa.Table) -> pa.Table:
        _, key_indices, sums = _summed(shard_requests)
        totals = sums.sum(), np.count_nonzero(sums)
        return pa.table(
            _build_responses(shard_requests, sums[key_indices], *totals),
            response_schema,
        )

    def merge_requests(group_requests: pa.Table) -> pa.Table:
        keys, _, sums = _summed(group_requests)
        merged = [
            group_requests["group"][:1],
            group_requests["shard"][:1],
            [keys.tobytes()],
            encode_varints(sums),
        ]
        return pa.table(merged, schema=request_schema)

    def fan_out_response(group_requests: pa.Table, response: pa.Table) -> pa.Table:
        totals = (response[name][0].as_py() for name in ("shard_total", "shard_keys"))
        sums = decode_varints(response["counts"])[_summed(group_requests)[1]]
        return pa.table(
            _build_responses(group_requests, sums, *totals), response_schema
        )

    if n_senders <= REQUESTS_PER_GROUP:
        return requests.groupBy("shard").applyInArrow(aggregate_shard, _ANSWERS)
    requests = checkpoint_and_cleanup(requests)
    n_groups = F.ceil(F.count("*") / REQUESTS_PER_GROUP).alias("n_groups")
    hot_shards = requests.groupBy("shard").agg(n_groups).filter("n_groups > 1")
    salt = F.pmod(F.xxhash64("block", F.lit(n_senders)), "n_groups")
    salted = broadcast_or_salted_join(
        requests, hot_shards, "shard", ["block"]
    ).withColumn("group", salt)
    groups = salted.filter("group IS NOT NULL").groupBy("group", "shard")
    group_responses = _resolve_count_requests(
        groups.applyInArrow(merge_requests, _REQUESTS),
        -(-n_senders // REQUESTS_PER_GROUP),
    )
    cogrouped = groups.cogroup(
        checkpoint_and_cleanup(group_responses).groupBy("block", "shard")
    )
    direct_responses = _resolve_count_requests(
        salted.filter("group IS NULL"), REQUESTS_PER_GROUP
    )
    return cogrouped.applyInArrow(fan_out_response, _ANSWERS).union(direct_responses)


def _summed(requests: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct keys, each requested key's index into them, and the sum per key."""
    keys, key_indices = np.unique(
        flatten_bytes(requests["keys"])[0].view(np.uint64), return_inverse=True
    )
    sums = np.zeros(len(keys), np.int64)
    np.add.at(sums, key_indices, decode_varints(requests["counts"]))
    return keys, key_indices, sums


def _build_responses(
    requests: pa.Table, sums: np.ndarray, shard_total: int, shard_keys: int
) -> Columns:
    return {
        "block": requests["block"],
        "shard": requests["shard"],
        "counts": encode_varints(
            sums, pc.binary_length(requests["keys"]).to_numpy() // 8
        ),
        "shard_total": np.full(requests.num_rows, shard_total),
        "shard_keys": np.full(requests.num_rows, shard_keys),
    }
