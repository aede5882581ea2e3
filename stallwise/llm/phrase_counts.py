"""Exact counts of all frequent phrases (n-grams) in a corpus, per language.

Every word starts a *suffix*, truncated to the maximum phrase length. Suffixes are partitioned into
shards by prefix, so that all occurrences of a phrase land in one shard, and each shard is counted
with a multikey quicksort. The corpus is scanned three times and its raw text is never shuffled:

1. A small sample of the suffixes identifies the *hot* phrases, which would cause shard skew.
2. Words and hot phrases are counted map-side, and Spark sums the partial counts.
3. Each suffix is truncated at its first rare word and routed by its shortest prefix that is not
   hot. Suffixes whose prefixes are all hot are not shuffled.

Sampling only determines where phrases are counted. It never affects the counts.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallwise.errors import InputError
from stallwise.llm.arrays import (
    GOLDEN_RATIO_64,
    lookup_sorted,
    flatten_bytes,
    to_list_array,
    mix64,
    run_offsets,
    run_indices,
    ranges,
    run_sums,
    unique_counts,
    encode_varints,
    decode_varints,
)
from stallwise.llm.frames import (
    Columns,
    arrow_schema,
    map_batches,
    checkpoint_and_cleanup,
    text_slices,
    select_texts,
)
from stallwise.llm.multikey_sort import (
    END,
    build_terminated_suffixes,
    find_frequent_prefixes,
)
from stallwise.llm.words import TokenizedTexts

UNKNOWN_LANGUAGE = "und"

# Clause delimiters. A phrase never spans one of these.
PIECE_BREAKS = b".,;:!?\n\v\f\r"

MOST_BUSY_PHRASES = 1 << 22
MOST_CODED_BYTES = 32

_COUNTS = "lang string, phrase binary, n_words int, occurrences long"
_MOST_TASKS = 200_000
_SAMPLES_OF_BUSY = 32
_SIEVE_BITS = 22

# Escape code for a word missing from the codebook, which is shuffled with the suffix as a literal.
_SPELLED = END + 1
_FIRST_CODE = END + 2


@dataclass(frozen=True)
class SizingConfig:
    """Block, shard and codebook sizes. These affect performance only, not results.

    A task reads ``block_bytes`` of text and sorts about ``shard_suffixes`` suffixes at a time. The
    ``coded_words`` most frequent words are broadcast and shuffled as codes, the rest as literals.
    """

    block_bytes: int = 4 << 20
    shard_suffixes: int = 1 << 20
    coded_words: int = 1 << 19


@dataclass(frozen=True)
class PhraseCounts:
    """``phrases`` has ``lang``, ``phrase``, ``n_words`` and ``occurrences``, including unigrams.

    ``totals`` has the total word count ``n`` for each ``lang``.
    """

    phrases: DataFrame
    totals: DataFrame


def count_phrases(
    docs: DataFrame,
    min_count: int = 100,
    max_words: int = 5,
    config: SizingConfig = SizingConfig(),
) -> PhraseCounts:
    """Count phrases of up to ``max_words`` words seen at least ``min_count`` times in a language.

    A-Z is lower-cased. Texts are split into clauses on ``PIECE_BREAKS``, and clauses into words on
    spaces and tabs. Overlapping occurrences and duplicate rows are all counted. Null text is treated
    as empty, long texts are read in full, and a null or missing ``lang`` defaults to ``und``.
    Phrases are compared by their words, not by hashes. Empty input produces no rows.
    """
    if min_count < 1 or max_words < 2:
        raise InputError("min_count must be at least 1 and max_words at least 2")
    sc = docs.sparkSession.sparkContext
    lang = F.col("lang").cast("string") if "lang" in docs.columns else F.lit(None)
    texts = select_texts(docs, lang=F.coalesce(lang, F.lit(UNKNOWN_LANGUAGE))).select(
        "lang", "text"
    )

    hot_hashes = sc.broadcast(_find_hot_phrases(texts, max_words, config))
    map_side_counts = checkpoint_and_cleanup(
        _count_words_and_hot_phrases(texts, hot_hashes, min_count, max_words, config)
    )
    totals = map_side_counts.filter("n_words = 0").selectExpr(
        "lang", "occurrences AS n"
    )
    n_shards = (totals.agg(F.sum("n")).first()[0] or 0) // config.shard_suffixes + 1
    n_shards = max(n_shards, sc.defaultParallelism)

    codebook = sc.broadcast(
        _build_codebook(map_side_counts.filter("n_words = 1"), config)
    )
    routed = _partition_suffixes(
        texts, hot_hashes, codebook, n_shards, max_words, config
    )
    shard_counts = _counted_in_shards(routed, codebook, n_shards, min_count)
    # Shards see only some occurrences of a hot phrase, so max selects the complete map-side count.
    phrases = (
        map_side_counts.filter("n_words > 0")
        .unionByName(shard_counts)
        .groupBy("lang", F.col("phrase").cast("string").alias("phrase"), "n_words")
        .agg(F.max("occurrences").alias("occurrences"))
    )
    return PhraseCounts(checkpoint_and_cleanup(phrases), totals)


@dataclass(frozen=True)
class _Block:
    """Tokenized texts in one language. ``left`` counts from each word to the end of its clause."""

    lang: str
    words: TokenizedTexts
    left: np.ndarray

    @classmethod
    def of(cls, lang: str, texts: pa.Array) -> _Block:
        words = TokenizedTexts.split(texts, PIECE_BREAKS + b"\t")
        raw, _ = flatten_bytes(texts)
        is_break = raw.tobytes().translate(
            bytes(code in PIECE_BREAKS for code in range(256))
        )
        raw_starts = words.starts - run_indices(words.per_text) - 1
        clause_starts = np.searchsorted(
            raw_starts, np.flatnonzero(np.frombuffer(is_break, bool))
        )
        is_clause_start = np.zeros(len(raw_starts) + 1, bool)
        is_clause_start[clause_starts] = is_clause_start[
            run_offsets(words.per_text)
        ] = True
        return cls(lang, words, _distance_to_next_flag(is_clause_start[1:]) + 1)

    def numbered(self) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the words, returning their IDs and the vocabulary."""
        encoded = self.words.spelled().dictionary_encode()
        return encoded.indices.to_numpy(), encoded.dictionary


class _SuffixRouter:
    """Computes partition keys for suffixes by matching their prefixes against hot phrase hashes."""

    def __init__(self, hot_hashes: np.ndarray):
        self._busy = hot_hashes
        self._sieve = np.zeros(1 << _SIEVE_BITS, bool)
        self._sieve[hot_hashes >> 64 - _SIEVE_BITS] = True

    def leads(
        self, hashes: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each suffix's hot prefix length (at least 1) and its hash through the next word."""
        hot_lengths = np.ones(len(hashes), np.int64)
        prefix_hashes = hashes.copy()
        active = np.flatnonzero(lengths > 1)
        for offset in range(1, lengths.max(initial=0)):
            prefix_hashes[active] = extended = _extend_hashes(
                prefix_hashes[active], hashes[active + offset]
            )
            candidates = np.flatnonzero(
                self._sieve[(extended >> 64 - _SIEVE_BITS).view(np.int64)]
            )
            active = active[
                candidates[lookup_sorted(self._busy, extended[candidates])[1]]
            ]
            hot_lengths[active] += 1
            active = active[lengths[active] > offset + 1]
        return hot_lengths, prefix_hashes


def _blocks(
    batches: Iterable[pa.RecordBatch], config: SizingConfig
) -> Iterator[_Block]:
    for batch in batches:
        by_lang, start = batch.sort_by("lang"), 0
        runs = pc.run_end_encode(by_lang["lang"])
        for lang, end in zip(runs.values.to_pylist(), runs.run_ends.to_pylist()):
            texts, start = by_lang["text"][start:end], end
            for row_slice in text_slices(texts, config.block_bytes):
                yield _Block.of(lang, texts[row_slice])


def _find_hot_phrases(
    texts: DataFrame, max_words: int, config: SizingConfig
) -> np.ndarray:
    """Return the sorted hashes of phrases estimated to fill at least a quarter of a shard.

    Any beyond ``MOST_BUSY_PHRASES`` are routed like other phrases, which only increases shard size.
    """
    hot_threshold = max(config.shard_suffixes // 4, 1)
    sample_rate = min(_SAMPLES_OF_BUSY / hot_threshold, 1)

    def sample_phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for block in _blocks(batches, config):
            n_words = len(block.left)
            rng = np.random.default_rng([n_words, len(block.words.content)])
            starts = rng.choice(
                n_words, rng.binomial(n_words, sample_rate), replace=False
            )
            prefix_hashes = _hashes_at(block.words, starts)
            for offset in range(1, max_words):
                has_next = block.left[starts] > offset
                starts = starts[has_next]
                prefix_hashes = _extend_hashes(
                    prefix_hashes[has_next], _hashes_at(block.words, starts + offset)
                )
                yield {"phrase": prefix_hashes.view(np.int64)}

    sample_counts = (
        map_batches(texts, sample_phrases, "phrase long").groupBy("phrase").count()
    )
    hot_phrases = sample_counts.filter(
        F.col("count") >= sample_rate * hot_threshold
    ).orderBy(F.desc("count"))
    return np.sort(
        hot_phrases.limit(MOST_BUSY_PHRASES)
        .toArrow()["phrase"]
        .to_numpy()
        .view(np.uint64)
    )


def _count_words_and_hot_phrases(
    texts: DataFrame,
    hot_hashes: Broadcast,
    min_count: int,
    max_words: int,
    config: SizingConfig,
) -> DataFrame:
    """Count frequent words and hot phrases. The empty phrase holds the total word count."""
    schema = arrow_schema(_COUNTS)

    def count_block(block: _Block, router: _SuffixRouter) -> Iterator[pa.Table]:
        word_ids, vocab = block.numbered()
        yield _build_counts_table(block.lang, pa.array([b""]), [0], [len(word_ids)])
        yield _build_counts_table(
            block.lang, vocab, np.ones(len(vocab)), np.bincount(word_ids)
        )
        hot_lengths, _ = router.leads(
            block.words.hashes(), np.minimum(block.left, max_words)
        )
        starts = np.flatnonzero(hot_lengths > 1)
        suffixes = build_terminated_suffixes(
            word_ids + _FIRST_CODE, starts, hot_lengths[starts]
        )
        yield _count_shard_phrases(block.lang, suffixes, vocab, 1)

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        router = _SuffixRouter(hot_hashes.value)
        buffer = schema.empty_table()
        for block in _blocks(batches, config):
            buffer = pa.concat_tables([buffer, *count_block(block, router)])
            if buffer.nbytes > 8 * config.block_bytes:
                yield from _summed(buffer).to_batches()
                buffer = schema.empty_table()
        yield from _summed(buffer).to_batches()

    return (
        texts.mapInArrow(aggregate_partition, _COUNTS)
        .groupBy("lang", "phrase", "n_words")
        .agg(F.sum("occurrences").alias("occurrences"))
        .filter(f"occurrences >= IF(n_words = 0, 1, {int(min_count)})")
    )


def _build_codebook(frequent_words: DataFrame, config: SizingConfig) -> pa.Array:
    """Return short words by descending frequency, so the most frequent get the shortest codes."""
    short_words = frequent_words.filter(F.length("phrase") <= MOST_CODED_BYTES)
    ranked = (
        short_words.groupBy("phrase")
        .sum("occurrences")
        .orderBy(F.desc("sum(occurrences)"))
    )
    return ranked.limit(config.coded_words).toArrow()["phrase"].combine_chunks()


def _partition_suffixes(
    texts: DataFrame,
    hot_hashes: Broadcast,
    codebook: Broadcast,
    n_shards: int,
    max_words: int,
    config: SizingConfig,
) -> DataFrame:
    """Return a row per block and shard: terminated ``suffixes``, with literals in ``spelled``."""

    def route_block(block: _Block, router: _SuffixRouter) -> Columns:
        word_ids, vocab = block.numbered()
        codes = (
            pc.index_in(vocab, codebook.value).fill_null(-1).to_numpy() + _FIRST_CODE
        )
        # If the codebook is not full, any short word missing from it must be rare.
        is_rare = (codes == _SPELLED) & (len(codebook.value) < config.coded_words)
        is_rare &= pc.binary_length(vocab).to_numpy() <= MOST_CODED_BYTES
        lengths = np.minimum(
            np.minimum(block.left, max_words), _distance_to_next_flag(is_rare[word_ids])
        )

        hot_lengths, prefix_hashes = router.leads(block.words.hashes(), lengths)
        starts = np.flatnonzero(hot_lengths < lengths)
        packed_keys = np.sort(
            (prefix_hashes[starts] % n_shards).view(np.int64) << 32 | starts
        )
        starts, (shards, shard_sizes) = packed_keys & (1 << 32) - 1, unique_counts(
            packed_keys >> 32
        )

        suffixes = build_terminated_suffixes(word_ids + 1, starts, lengths[starts])
        encoded = np.append(END, codes)[suffixes]
        codes_per_shard = run_sums(lengths[starts] + 1, shard_sizes)
        is_literal = encoded == _SPELLED
        return {
            "lang": pa.repeat(block.lang, len(shards)),
            "shard": shards,
            "suffixes": encode_varints(encoded, codes_per_shard),
            "spelled": to_list_array(
                vocab.take(suffixes[is_literal] - 1),
                run_sums(is_literal, codes_per_shard),
            ),
        }

    def route_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        router = _SuffixRouter(hot_hashes.value)
        return (route_block(block, router) for block in _blocks(batches, config))

    schema = "lang string, shard long, suffixes binary, spelled array<binary>"
    return map_batches(texts, route_partition, schema)


def _counted_in_shards(
    routed: DataFrame, codebook: Broadcast, n_shards: int, min_count: int
) -> DataFrame:
    def count_shard(shard: pa.Table) -> pa.Table:
        suffixes = decode_varints(shard["suffixes"]).astype(np.int32)
        literals = shard["spelled"].combine_chunks().flatten().dictionary_encode()
        suffixes[suffixes == _SPELLED] = (
            literals.indices.to_numpy() + len(codebook.value) + _FIRST_CODE
        )
        vocab = pa.concat_arrays([codebook.value, literals.dictionary])
        return _count_shard_phrases(
            shard["lang"][0].as_py(), suffixes, vocab, min_count
        )

    shards = routed.repartition(min(n_shards, _MOST_TASKS), "lang", "shard")
    return shards.groupBy("lang", "shard").applyInArrow(count_shard, _COUNTS)


def _count_shard_phrases(
    lang: str, text: np.ndarray, words: pa.Array, min_count: int
) -> pa.Table:
    """Count the frequent multi-word prefixes of the terminated suffixes and decode them to text."""
    prefixes = find_frequent_prefixes(text, min_count, least_length=2)
    phrase_words = words.take(
        text[ranges(prefixes.starts, prefixes.lengths)] - _FIRST_CODE
    )
    phrases = pc.binary_join(to_list_array(phrase_words, prefixes.lengths), b" ")
    return _build_counts_table(lang, phrases, prefixes.lengths, prefixes.counts)


def _build_counts_table(
    lang: str, phrases: pa.Array, lengths: Iterable, counts: Iterable
) -> pa.Table:
    return pa.table(
        {
            "lang": pa.repeat(lang, len(phrases)),
            "phrase": phrases,
            "n_words": np.asarray(lengths, np.int32),
            "occurrences": np.asarray(counts, np.int64),
        }
    )


def _summed(counts: pa.Table) -> pa.Table:
    groups = counts.group_by(["lang", "phrase", "n_words"], use_threads=False)
    return groups.aggregate([("occurrences", "sum")]).rename_columns(
        counts.column_names
    )


def _extend_hashes(phrase_hashes: np.ndarray, word_hashes: np.ndarray) -> np.ndarray:
    return mix64(phrase_hashes * GOLDEN_RATIO_64 + word_hashes)


def _hashes_at(words: TokenizedTexts, places: np.ndarray) -> np.ndarray:
    return TokenizedTexts(
        words.content, words.starts[places], words.sizes[places], words.per_text
    ).hashes()


def _distance_to_next_flag(flags: np.ndarray) -> np.ndarray:
    """Return each index's distance to the first set flag at or after it, or to the end if none."""
    indices = np.arange(len(flags))
    return (
        np.minimum.accumulate(np.where(flags, indices, len(flags))[::-1])[::-1]
        - indices
    )
