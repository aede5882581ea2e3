"""Detect benchmark contamination in training documents using the phrase index."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallwise.errors import InputError
from stallwise.llm.arrays import run_offsets, run_indices, ranges
from stallwise.llm.frames import (
    Columns,
    map_batches,
    filter_by_document_key,
    single_row_batches,
    text_or_empty,
    with_prefix_sum,
)
from stallwise.llm.phrase_index import Segment, build_index, extract_terms
from stallwise.operators.dedup import union_all
from stallwise.workspace import checkpoint

WINDOW_WORDS = 10
QUERY_BLOCK_BYTES = 4 << 20
BLOCKS_PER_PASS = 16

_ITEM_OVERHEAD_BYTES = 32
_WINDOWS_AT_ONCE = 1 << 16
_MATCHES = """
    segment long, ordinal int, doc_id long, text_hash long, item_id string, start long, end long,
    exact boolean"""


def find_passages(
    index: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    slop: int = 0,
    block_bytes: int = QUERY_BLOCK_BYTES,
) -> DataFrame:
    """Find where indexed documents contain ``window`` consecutive words of a benchmark item.

    Shorter items must match in full, and items with no words never match. A positive ``slop`` also
    matches windows with up to that many extra words inserted. Each output row is a span of adjacent
    or overlapping matches of one item in one document, from word ``start`` to ``end`` (zero-based,
    end-exclusive). ``exact`` and proximity matches are merged separately. Item ids are cast to
    strings, with null as the empty string.

    The benchmark is broadcast in blocks of about ``block_bytes``, BLOCKS_PER_PASS at a time. A pass
    decodes a term's posting list once, and only if the segment contains every word of some window
    that uses the term.
    """
    if window < 1 or slop < 0:
        raise InputError("the window must be positive and the slop not negative")
    match_dfs = []
    pending_blocks = _split_benchmark(benchmark, block_bytes)
    while blocks := list(islice(pending_blocks, BLOCKS_PER_PASS)):
        broadcasts = [
            index.sparkSession.sparkContext.broadcast(items.toArrow())
            for items in blocks
        ]
        match_dfs.append(checkpoint(_search(index, broadcasts, window, slop)))
        for block in broadcasts:
            block.unpersist()
    return union_all(match_dfs)


def measure_contamination(index: DataFrame, passages: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``text_hash``, ``n_words``, ``n_hit`` and ``item_ids`` per indexed row.

    ``n_hit`` counts the words covered by any passage, and ``item_ids`` lists the distinct matching
    items, sorted. A null or empty text has no words. Duplicate rows are preserved.
    """
    per_document = passages.groupBy("segment", "ordinal").agg(
        F.expr("sort_array(collect_set(item_id)) AS item_ids"),
        F.expr("sort_array(collect_set(struct(start, end))) AS stretches"),
    )
    covered_words_sql = """aggregate(
        stretches,
        struct(0L AS words, 0L AS reached),
        (so_far, next) -> struct(
            so_far.words + greatest(next.end - greatest(next.start, so_far.reached), 0) AS words,
            greatest(next.end, so_far.reached) AS reached)).words"""
    documents = index.selectExpr(
        "segment", "posexplode(documents) AS (ordinal, document)"
    )
    return documents.join(per_document, ["segment", "ordinal"], "left").selectExpr(
        "document.*",
        f"nvl({covered_words_sql}, 0) AS n_hit",
        "nvl(item_ids, array()) AS item_ids",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS, slop: int = 0
) -> DataFrame:
    """Drop documents that contain a benchmark passage, preserving all columns."""
    return filter_by_document_key(
        docs, find_passages(build_index(docs), benchmark, window, slop), "anti"
    )


def _split_benchmark(benchmark: DataFrame, block_bytes: int) -> Iterator[DataFrame]:
    """Split the benchmark into blocks that exceed ``block_bytes`` by at most one item."""
    items = benchmark.select(
        F.expr("nvl(string(item_id), '') AS item_id"),
        text_or_empty().alias("text"),
        (F.octet_length(text_or_empty()) + _ITEM_OVERHEAD_BYTES)
        .cast("long")
        .alias("size"),
    )
    total_bytes = items.agg(F.sum("size")).first()[0] or 0
    if total_bytes <= block_bytes:
        yield items
        return
    with_offsets = with_prefix_sum(items, ["item_id", "text"], "size", "before")
    for start in range(0, total_bytes, block_bytes):
        yield with_offsets.filter(
            F.col("before").between(start, start + block_bytes - 1)
        )


@dataclass(frozen=True)
class _BenchmarkBlock:
    """A block of benchmark items, whose ``words`` are indices into its distinct ``terms``."""

    ids: pa.ChunkedArray
    terms: pa.Array
    words: np.ndarray
    per_item: np.ndarray

    def windows(self, is_missing: np.ndarray, window: int) -> tuple[np.ndarray, ...]:
        """Return the item index, start offset and width of each window with no missing terms."""
        widths = np.minimum(self.per_item, window)
        n_windows = np.where(self.per_item > 0, self.per_item - widths + 1, 0)
        item = run_indices(n_windows)
        starts = ranges(run_offsets(self.per_item)[:-1], n_windows)
        missing_cumsum = run_offsets(is_missing[self.words])
        is_candidate = missing_cumsum[starts + widths[item]] == missing_cumsum[starts]
        return item[is_candidate], starts[is_candidate], widths[item[is_candidate]]


def _search(
    index: DataFrame, shared: Sequence[Broadcast], window: int, slop: int
) -> DataFrame:
    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        blocks = [
            _BenchmarkBlock(bc.value["item_id"], *extract_terms(bc.value["text"]))
            for bc in shared
        ]
        for row in single_row_batches(batches):
            yield from _segment_matches(row, blocks, window, slop)

    return map_batches(index, search_partition, _MATCHES)


def _segment_matches(
    row: pa.RecordBatch, blocks: Sequence[_BenchmarkBlock], window: int, slop: int
) -> Iterator[Columns]:
    segment, documents = Segment.from_row(row), row["documents"][0].values
    term_ids_by_block = [segment.numbers_of(block.terms) for block in blocks]
    is_query_term = np.zeros(len(segment.terms), bool)
    for block, term_ids in zip(blocks, term_ids_by_block):
        _, window_starts, widths = block.windows(term_ids < 0, window)
        for offset in range(widths.max(initial=0)):
            is_query_term[
                term_ids[block.words[window_starts[widths > offset] + offset]]
            ] = True

    segment = segment.opened(np.flatnonzero(is_query_term))
    for block, term_ids in zip(blocks, term_ids_by_block):
        windows = block.windows(term_ids < 0, window)
        match_key, start, end = _item_matches(
            segment, term_ids[block.words], *windows, slop
        )
        ordinal = segment.document_at(start)
        yield {
            "segment": pa.repeat(row["segment"][0], len(start)),
            "ordinal": ordinal.astype(np.int32),
            "doc_id": documents.field("doc_id").take(ordinal),
            "text_hash": documents.field("text_hash").take(ordinal),
            "item_id": block.ids.take(match_key // 2),
            "start": start - segment.document_starts[ordinal],
            "end": end - segment.document_starts[ordinal],
            "exact": match_key % 2 == 1,
        }


def _item_matches(
    segment: Segment,
    words: np.ndarray,
    item: np.ndarray,
    window_starts: np.ndarray,
    widths: np.ndarray,
    slop: int,
) -> np.ndarray:
    """Return matched spans as three rows: match key (``2 * item + exact``), start and end."""
    spans = np.zeros((3, 0), np.int64)
    for width in np.unique(widths):
        window_ids = np.flatnonzero(widths == width)
        for batch in np.split(
            window_ids, range(_WINDOWS_AT_ONCE, len(window_ids), _WINDOWS_AT_ONCE)
        ):
            phrases = words[window_starts[batch, None] + np.arange(width)]
            for phrase, start, end in segment.search(phrases, slop):
                matches = np.stack(
                    [2 * item[batch[phrase]] + (end - start == width), start, end]
                )
                spans = _merge_spans(np.hstack([spans, matches]), segment)
    return spans


def _merge_spans(spans: np.ndarray, segment: Segment) -> np.ndarray:
    """Merge adjacent or overlapping spans that share a match key and document."""
    match_key, start, end = spans[:, np.lexsort(spans[1::-1])]
    group_offset = (
        match_key * 2 * (segment.document_starts[-1] + len(segment.document_starts))
    )
    group_offset += segment.document_at(start)
    running_max_end = np.maximum.accumulate(end + group_offset)
    run_starts = np.flatnonzero(
        start + group_offset > np.append(-1, running_max_end)[:-1]
    )
    return np.stack(
        [match_key[run_starts], start[run_starts], np.maximum.reduceat(end, run_starts)]
    )
