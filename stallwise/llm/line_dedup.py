"""Remove lines repeated across many documents, with incremental document inserts and deletes.

A line's *key* is its 128-bit hash after trimming ASCII whitespace and lowercasing A-Z. An index
has three tables:

- ``members``: each document's keys, so that a document can be deleted by id alone.
- ``counts``: the exact document frequency of each key.
- ``filters``: one cuckoo filter per shard, containing the keys that are currently frequent.

The filters rule out almost all infrequent lines without a shuffle. The few remaining candidates are
verified against the exact counts, so a false positive never causes a line to be dropped.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stallwise.errors import InputError
from stallwise.llm.arrays import (
    to_binary_array,
    run_offsets,
    run_indices,
    ranges,
    unique_counts,
)
from stallwise.llm.cuckoo import CuckooFilter
from stallwise.llm.frames import (
    DOCUMENT_KEY,
    Columns,
    map_batches,
    pieces,
    checkpoint_and_cleanup,
    select_texts,
)
from stallwise.operators.joins import join_null_safe, salted_join
from stallwise.operators.small import create_local_dataframe
from stallwise.sinks.commits import (
    SUCCESS_MARKER_OPTIONS,
    list_completed_commits,
    next_commit_folder,
)

MAX_BROADCAST_BYTES = 64 << 20

_TEXT_BATCH_BYTES = 4 << 20
_KEY_BYTES = 16
_TABLE_SCHEMAS = {
    "members": "doc_id long, text_hash long, keys array<binary>",
    "counts": "key binary, documents long",
    "filters": "shard long, slots binary",
}
_SETTINGS_SCHEMA = "min_documents long, keys_per_shard long, shards long"


@dataclass(frozen=True)
class LineIndex:
    """Immutable snapshot of the index. Updates return a new version and leave this one usable.

    A key is frequent if it appears in at least ``min_documents`` documents. The shard count doubles
    whenever shards average more than ``keys_per_shard`` frequent keys. Documents are identified by
    id and text: inserting the same pair again has no effect, and null is a valid id.
    """

    members: DataFrame
    counts: DataFrame
    filters: DataFrame
    min_documents: int
    keys_per_shard: int
    shards: int

    @classmethod
    def empty(
        cls,
        spark: SparkSession,
        min_documents: int = 10,
        keys_per_shard: int = 250_000,
        shards: int = 64,
    ) -> LineIndex:
        """Create an empty index."""
        if min(min_documents, keys_per_shard, shards) < 1:
            raise InputError(
                "min_documents, keys_per_shard and shards must be positive"
            )
        tables = (
            create_local_dataframe(spark, [], schema)
            for schema in _TABLE_SCHEMAS.values()
        )
        return cls(*tables, min_documents, keys_per_shard, shards)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> LineIndex:
        """Load the latest fully committed version from the folder."""
        if not (versions := list_completed_commits(spark, folder)):
            raise InputError(f"no line index has been saved at {folder}")
        tables = (
            spark.read.schema(schema).parquet(f"{versions[-1]}/_tables/{name}")
            for name, schema in _TABLE_SCHEMAS.items()
        )
        return cls(
            *tables, *spark.read.schema(_SETTINGS_SCHEMA).parquet(versions[-1]).first()
        )

    def save(self, folder: str) -> None:
        """Write the index as a new version, keeping earlier versions."""
        spark = self.members.sparkSession
        version_path = next_commit_folder(spark, folder)
        for name in _TABLE_SCHEMAS:
            getattr(self, name).write.parquet(f"{version_path}/_tables/{name}")
        settings = [(self.min_documents, self.keys_per_shard, self.shards)]
        writer = create_local_dataframe(
            spark, settings, _SETTINGS_SCHEMA
        ).write.options(**SUCCESS_MARKER_OPTIONS)
        writer.mode("append").parquet(version_path)

    def insert(self, docs: DataFrame) -> LineIndex:
        """Return a new index with the documents added."""

        def extract_line_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for batch in pieces(batches, _TEXT_BATCH_BYTES):
                keys = [
                    sorted(set(line_keys) - {b""})
                    for line_keys in _line_keys(batch["text"])
                ]
                yield {
                    "doc_id": batch["doc_id"],
                    "text_hash": batch["text_hash"],
                    "keys": keys,
                }

        incoming_docs = map_batches(
            select_texts(docs), extract_line_keys, _TABLE_SCHEMAS["members"]
        ).distinct()
        existing_docs = self.members.select(*DOCUMENT_KEY)
        new_docs = checkpoint_and_cleanup(
            join_null_safe(incoming_docs, existing_docs, DOCUMENT_KEY, "anti")
        )
        return self._recounted(self.members.unionByName(new_docs), new_docs, 1)

    def delete(self, ids: DataFrame) -> LineIndex:
        """Return a new index without these ``doc_id`` values or their contribution to counts."""
        ids_to_delete = ids.select("doc_id").distinct()
        deleted_docs = join_null_safe(self.members, ids_to_delete, ["doc_id"], "semi")
        remaining_docs = checkpoint_and_cleanup(
            join_null_safe(self.members, ids_to_delete, ["doc_id"], "anti")
        )
        return self._recounted(remaining_docs, deleted_docs, -1)

    def clean(
        self, docs: DataFrame, broadcast_bytes: int = MAX_BROADCAST_BYTES
    ) -> DataFrame:
        """Drop each row's frequent lines; return ``doc_id``, ``text``, ``n_lines``, ``n_dropped``.

        Text is split on ``\\n``, and blank lines are always kept. A null or empty text counts as
        one empty line. Long texts and lines are not truncated. Up to ``broadcast_bytes`` of filters
        are broadcast; all lines in the remaining shards are checked against the exact counts, which
        gives the same result.
        """
        texts = select_texts(docs)
        candidates = checkpoint_and_cleanup(
            self._flagged(texts, broadcast_bytes)
        ).withColumn("key", F.hex("key"))
        frequent_keys = self.counts.filter(self._is_frequent("documents")).selectExpr(
            "hex(key) AS key"
        )
        frequent_lines = salted_join(
            candidates, frequent_keys, "key", DOCUMENT_KEY, "inner"
        )
        lines_to_drop = frequent_lines.groupBy(*DOCUMENT_KEY).agg(
            F.collect_set("line").alias("dropped")
        )
        return (
            join_null_safe(texts, lines_to_drop, DOCUMENT_KEY)
            .selectExpr(
                "doc_id",
                r"split(text, '\n') AS lines",
                "nvl(dropped, array()) AS dropped",
            )
            .selectExpr(
                "doc_id",
                r"""array_join(
                    transform(array_except(sequence(0, size(lines) - 1), dropped), n -> lines[n]),
                    '\n') AS text""",
                "bigint(size(lines)) AS n_lines",
                "bigint(size(dropped)) AS n_dropped",
            )
        )

    def _is_frequent(self, count_col: str) -> Column:
        return F.col(count_col) >= self.min_documents

    def _recounted(
        self, members: DataFrame, changed_docs: DataFrame, delta: int
    ) -> LineIndex:
        """Apply ``delta`` to the key counts of each changed document and update the filters."""
        count_deltas = changed_docs.selectExpr(
            "explode(keys) AS key", "0L AS before", f"{delta}L AS documents"
        )
        previous_counts = self.counts.withColumn("before", F.col("documents"))
        sum_exprs = [F.sum(name).alias(name) for name in ("before", "documents")]
        counts = checkpoint_and_cleanup(
            previous_counts.unionByName(count_deltas).groupBy("key").agg(*sum_exprs)
        )

        shards = self.shards
        n_frequent = counts.filter(self._is_frequent("documents")).count()
        while n_frequent > shards * self.keys_per_shard:
            shards *= 2
        states = counts.select(
            F.expr(f"bigint(conv(hex(substr(key, 1, 4)), 16, 10)) % {shards} AS shard"),
            "key",
            self._is_frequent("before").alias("was_frequent"),
            self._is_frequent("documents").alias("is_frequent"),
        ).filter("was_frequent OR is_frequent")
        reusable_filters = self.filters.filter(F.lit(shards == self.shards))
        by_shard = states.groupBy("shard").cogroup(reusable_filters.groupBy("shard"))
        filters = checkpoint_and_cleanup(
            by_shard.applyInArrow(_update_filter, _TABLE_SCHEMAS["filters"])
        )
        counts = counts.filter("documents > 0").drop("before")
        return replace(
            self, members=members, counts=counts, filters=filters, shards=shards
        )

    def _flagged(self, texts: DataFrame, broadcast_bytes: int) -> DataFrame:
        """Return the candidate frequent lines that the broadcast filters cannot rule out."""
        max_filter_bytes = self.filters.agg(F.max(F.length("slots"))).first()[0] or 1
        shards = self.shards
        n_broadcast_shards = broadcast_bytes // max_filter_bytes
        filter_rows = self.filters.filter(F.col("shard") < n_broadcast_shards).collect()
        broadcast_filters = texts.sparkSession.sparkContext.broadcast(
            {shard: bytes(slots) for shard, slots in filter_rows}
        )

        def flag_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            filters = {
                shard: CuckooFilter(slots)
                for shard, slots in broadcast_filters.value.items()
            }
            for batch in pieces(batches, _TEXT_BATCH_BYTES):
                yield _flag_lines(batch, filters, shards, n_broadcast_shards)

        return map_batches(
            texts, flag_candidates, "doc_id long, text_hash long, line int, key binary"
        )


def drop_repeated_lines(docs: DataFrame, min_documents: int = 10) -> DataFrame:
    """Index the documents and remove their frequent lines; see :meth:`LineIndex.clean`."""
    return LineIndex.empty(docs.sparkSession, min_documents).insert(docs).clean(docs)


def _line_keys(texts: pa.Array) -> list[list[bytes]]:
    """Return the key of every line in each text. Blank lines have an empty key."""
    return [
        [
            line and xxhash.xxh3_128_digest(line)
            for line in map(bytes.strip, text.split(b"\n"))
        ]
        for text in map(bytes.lower, texts.cast(pa.binary()).to_pylist())
    ]


def _split_keys(keys: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Split each key into a shard hash (first four bytes) and a filter hash (last eight)."""
    return (
        np.frombuffer(keys, ">u4")[::4].astype(np.int64),
        np.frombuffer(keys, "<u8")[1::2],
    )


def _update_filter(states: pa.Table, stored: pa.Table) -> pa.Table:
    _, keys = _split_keys(b"".join(states["key"].to_pylist()))
    was_frequent = states["was_frequent"].to_numpy()
    is_frequent = states["is_frequent"].to_numpy()
    cuckoo_filter = (
        CuckooFilter(stored["slots"][0].as_py()) if stored.num_rows else None
    )
    if cuckoo_filter is not None:
        cuckoo_filter.delete(keys[was_frequent & ~is_frequent])
    if cuckoo_filter is None or not cuckoo_filter.insert(
        keys[is_frequent & ~was_frequent]
    ):
        cuckoo_filter = CuckooFilter.holding(keys[is_frequent])
    shard = (states if states.num_rows else stored)["shard"][:1]
    return pa.table({"shard": shard, "slots": [cuckoo_filter.to_bytes()]})


def _flag_lines(
    batch: pa.RecordBatch,
    filters: dict[int, CuckooFilter],
    shards: int,
    n_broadcast_shards: int,
) -> Columns:
    keys_by_doc = _line_keys(batch["text"])
    n_lines = np.array([len(line_keys) for line_keys in keys_by_doc])
    all_keys = list(chain(*keys_by_doc))
    key_buffer = b"".join(all_keys)
    shard_ids, keys = _split_keys(key_buffer)
    shard_ids %= shards
    is_candidate = shard_ids >= n_broadcast_shards
    unique_shards, shard_sizes = unique_counts(shard_ids)
    for shard, key_indices in zip(
        unique_shards, np.split(np.argsort(shard_ids), run_offsets(shard_sizes)[1:-1])
    ):
        if shard in filters:
            is_candidate[key_indices] = filters[shard].may_hold(keys[key_indices])
    line_indices = np.flatnonzero([bool(key) for key in all_keys])[is_candidate]
    row_indices = run_indices(n_lines)[line_indices]
    candidate_keys = np.frombuffer(key_buffer, np.uint8).reshape(-1, _KEY_BYTES)[
        is_candidate
    ]
    return {
        "doc_id": batch["doc_id"].take(row_indices),
        "text_hash": batch["text_hash"].take(row_indices),
        "line": ranges(0, n_lines)[line_indices].astype(np.int32),
        "key": to_binary_array(
            candidate_keys.ravel(), np.full(len(line_indices), _KEY_BYTES)
        ),
    }
