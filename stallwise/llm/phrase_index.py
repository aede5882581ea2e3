"""A positional inverted index with phrase and proximity search.

The index is partitioned by document, as in search engines: each row is a *segment* holding the
terms and positions for a few megabytes of text. Posting lists are therefore bounded by the segment
size, even for frequent terms, and queries are sent to the segments without shuffling the postings.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallwise.llm.arrays import (
    to_binary_array,
    slices_by_cost,
    flatten_bytes,
    to_list_array,
    run_offsets,
    run_indices,
    ranges,
    encode_varints,
    decode_varints,
)
from stallwise.llm.frames import (
    Columns,
    map_batches,
    pieces,
    checkpoint_and_cleanup,
    select_texts,
)
from stallwise.llm.words import NON_ALPHANUMERIC, TokenizedTexts

SEGMENT_BYTES = 4 << 20

_CANDIDATES_PER_BATCH = 1 << 20
_SEGMENTS_SCHEMA = """
    documents array<struct<doc_id: long, text_hash: long, n_words: long>>,
    terms binary, term_sizes binary, frequencies binary, list_sizes binary, gaps binary"""


def build_index(docs: DataFrame, segment_bytes: int = SEGMENT_BYTES) -> DataFrame:
    """Index every word of every row. Write the result as Parquet to reuse it in later searches.

    Words are runs of ASCII letters, digits and any non-ASCII characters, with A-Z lower-cased.
    Documents are never split: one larger than ``segment_bytes`` gets its own segment.
    """
    texts = select_texts(docs)
    segments = map_batches(
        texts,
        lambda rows: map(_build_segment, pieces(rows, segment_bytes)),
        _SEGMENTS_SCHEMA,
    )
    return checkpoint_and_cleanup(
        segments.withColumn("segment", F.monotonically_increasing_id())
    )


def extract_terms(
    texts: pa.Array | pa.ChunkedArray,
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the term dictionary, each word's term ID, and the word count of each text."""
    words = TokenizedTexts.split(texts, NON_ALPHANUMERIC)
    encoded = words.spelled().dictionary_encode()
    return (
        encoded.dictionary,
        encoded.indices.to_numpy().astype(np.int64),
        words.per_text,
    )


@dataclass(frozen=True)
class Segment:
    """An in-memory index segment. Positions are word offsets across all of its documents.

    ``lists`` holds each term's delta-encoded posting list. For terms decoded by :meth:`opened`,
    ``postings`` holds ``term * span + position`` in ascending order, followed by a sentinel.
    """

    terms: pa.Array
    frequencies: np.ndarray
    lists: pa.Array
    document_starts: np.ndarray
    postings: np.ndarray | None = None

    @classmethod
    def from_row(cls, row: pa.RecordBatch) -> Segment:
        """Deserialise one index row without decoding its posting lists."""
        starts = run_offsets(row["documents"][0].values.field("n_words").to_numpy())
        terms = to_binary_array(
            flatten_bytes(row["terms"])[0], decode_varints(row["term_sizes"])
        )
        posting_lists = to_binary_array(
            flatten_bytes(row["gaps"])[0], decode_varints(row["list_sizes"])
        )
        return cls(terms, decode_varints(row["frequencies"]), posting_lists, starts)

    def opened(self, term_ids: np.ndarray) -> Segment:
        """Return a searchable copy with postings decoded for ``term_ids``, which must be ascending."""
        gaps = decode_varints(self.lists.take(term_ids))
        lengths = self.frequencies[term_ids]
        base_offsets = (
            term_ids * self._span - run_offsets(gaps)[run_offsets(lengths)[:-1]]
        )
        postings = np.repeat(base_offsets, lengths) + np.cumsum(gaps)
        return replace(self, postings=np.append(postings, np.iinfo(np.int64).max))

    def numbers_of(self, terms: pa.Array) -> np.ndarray:
        """Return each term's ID in this segment, or -1 if it is absent."""
        return pc.index_in(terms, self.terms).fill_null(-1).to_numpy().astype(np.int64)

    def document_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the document containing each position."""
        return np.searchsorted(self.document_starts, positions, "right") - 1

    def search(self, phrases: np.ndarray, slop: int) -> Iterator[np.ndarray]:
        """Match phrases (rows of term IDs), yielding batches of three rows: phrase, start and end.

        A match has the phrase's words in order, in one document, with at most ``slop`` other words
        among them. The postings of the rarest word, shifted by its offset in the phrase, give the
        candidate starts. These are filtered against the other words' posting lists, rarest first.
        """
        by_rarity = np.argsort(self.frequencies[phrases], axis=1)
        rarest_terms = phrases[np.arange(len(phrases)), by_rarity[:, 0]]
        list_starts = np.searchsorted(self.postings, rarest_terms * self._span)
        lengths = self.frequencies[rarest_terms]
        for batch in slices_by_cost(lengths * (slop + 1), _CANDIDATES_PER_BATCH):
            phrase_ids = run_indices(lengths[batch]) + batch.start
            anchors = (
                self.postings[ranges(list_starts[batch], lengths[batch])] % self._span
            )
            starts = (
                (anchors - by_rarity[phrase_ids, 0])[:, None] - np.arange(slop + 1)
            ).ravel()
            phrase_ids = np.repeat(phrase_ids, slop + 1)[starts >= 0]
            starts = starts[starts >= 0]
            for rank in range(1, phrases.shape[1]):
                offsets = by_rarity[phrase_ids, rank]
                within_slop = (
                    self._next(phrases[phrase_ids, offsets], starts + offsets)
                    <= starts + offsets + slop
                )
                phrase_ids = phrase_ids[within_slop]
                starts = starts[within_slop]
            yield self._in_order(phrases, phrase_ids, starts, slop)

    @property
    def _span(self) -> int:
        return self.document_starts[-1] + 1

    def _next(self, term_ids: np.ndarray, min_positions: np.ndarray) -> np.ndarray:
        """Return each term's first position >= ``min_positions``, or a value past the segment end."""
        base_offsets = term_ids * self._span
        next_postings = self.postings[
            np.searchsorted(self.postings, base_offsets + min_positions)
        ]
        return np.minimum(next_postings - base_offsets, 2 * self._span)

    def _in_order(
        self, phrases: np.ndarray, phrase_ids: np.ndarray, starts: np.ndarray, slop: int
    ) -> np.ndarray:
        """Greedily match words in order, keeping matches within the slop and document bounds."""
        width = phrases.shape[1]
        ends = starts + width
        is_match = np.ones(len(starts), bool)
        if slop:
            ends = starts + 1
            is_match = self._next(phrases[phrase_ids, 0], starts) == starts
            for offset in range(1, width):
                ends = self._next(phrases[phrase_ids, offset], ends) + 1
        document_ends = self.document_starts[self.document_at(starts) + 1]
        is_match &= ends <= np.minimum(starts + width + slop, document_ends)
        return np.stack([phrase_ids, starts, ends])[:, is_match]


def _build_segment(rows: pa.RecordBatch) -> Columns:
    terms, term_ids, word_counts = extract_terms(rows["text"])
    span = len(term_ids) + 1
    positions = np.sort(term_ids * span + np.arange(len(term_ids))) % span
    documents = rows.drop_columns("text").append_column(
        "n_words", pa.array(word_counts)
    )
    term_bytes, term_sizes = flatten_bytes(terms)
    frequencies = np.bincount(term_ids)
    gaps = np.diff(positions, prepend=0)
    list_starts = run_offsets(frequencies)[:-1]
    gaps[list_starts] = positions[list_starts]
    encoded_gaps, list_sizes = flatten_bytes(encode_varints(gaps, frequencies))
    return {
        "documents": to_list_array(documents.to_struct_array(), [rows.num_rows]),
        "terms": [term_bytes.tobytes()],
        "term_sizes": encode_varints(term_sizes),
        "frequencies": encode_varints(frequencies),
        "list_sizes": encode_varints(list_sizes),
        "gaps": [encoded_gaps.tobytes()],
    }
