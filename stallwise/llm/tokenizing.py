"""Tokenize text with a ``tokenizers`` file, caching ids so repeated words are encoded only once."""

from __future__ import annotations

import json
import re
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from stallwise.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    run_offsets,
    ranges,
    run_sums,
)
from stallwise.llm.frames import text_slices
from stallwise.llm.piece_table import PieceTable, write_with_resize

MOST_REMEMBERED_BYTES = 16 << 20
_BYTES_PER_CALL = 4 << 10
# Small enough for each step's arrays to fit in the CPU cache.
_PIECES_PER_STEP = 1 << 16

# Latin, Cyrillic and Han characters that are letters in every version of Unicode in use.
_ONE_WORD = "^ ?[A-Za-z\xc0-\xd6\xd8-\xf6\xf8-\u024f\u0400-\u0481\u4e00-\u9fa5]+$"
# A byte-level vocabulary maps printable bytes to themselves and the rest to U+0100 onwards.
_UNPRINTABLE = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_SYMBOLS = np.array(
    [0x100 + _UNPRINTABLE.index(n) if n in _UNPRINTABLE else n for n in range(256)],
    "<u2",
)


class Encoder:
    """Caching equivalent of ``Tokenizer.encode(text, add_special_tokens=False)``; never truncates.

    A plain byte-level tokenizer never merges across a word boundary or a byte pair that appears in
    none of its tokens. Texts are split at those positions, and only uncached pieces are passed to
    the library. All other tokenizers receive whole texts.
    """

    def __init__(self, definition: str, special_as_text: bool = False):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.encode_special_tokens = special_as_text
        config = json.loads(definition)
        self._cuts_words = _is_plain_byte_level(config)
        self._unmerged = _splittable_byte_pairs(config) if self._cuts_words else None
        added_tokens = _added_token_texts(config)
        self._added_firsts = {text.encode()[0] for text in added_tokens if text}
        self._has_added_words = any(re.match(_ONE_WORD, text) for text in added_tokens)
        self._pieces, self._filled = PieceTable(), 0
        self._older_half = self._pieces.mark(), 0
        self._ids = np.zeros(0, np.uint32)
        self._id_offsets = np.zeros(1, np.int64)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the count per text. Texts must not be null."""
        raw, lengths = flatten_bytes(texts)
        text_offsets = run_offsets(lengths)
        piece_offsets = self._cuts(raw, text_offsets)
        ids = [np.zeros(0, np.uint32)]
        counts = np.empty(len(piece_offsets) - 1, np.int64)
        for step_start in range(0, len(counts), _PIECES_PER_STEP):
            offsets = piece_offsets[step_start : step_start + _PIECES_PER_STEP + 1]
            indices = self._remember(
                raw[offsets[0] : offsets[-1]], offsets - offsets[0]
            )
            starts = self._id_offsets.take(indices)
            step = slice(step_start, step_start + len(indices))
            counts[step] = self._id_offsets[1:].take(indices) - starts
            ids.append(self._ids.take(ranges(starts, counts[step])))
            self._forget_latest()
        return np.concatenate(ids), run_sums(
            counts, np.diff(np.searchsorted(piece_offsets, text_offsets))
        )

    def _cuts(self, raw: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        """Return the start offset of each piece, followed by the end offset of the last."""
        is_boundary = np.zeros(len(raw) + 1, bool)
        if self._cuts_words:
            is_boundary[1:-1] = _word_boundaries(raw) | _token_boundaries(
                raw, self._unmerged
            )
            # Do not split a whitespace run at the end of a text or before an added token.
            is_boundary[text_offsets - 1] = False
            for byte in self._added_firsts:
                is_boundary[:-2] &= raw[1:] != byte
        is_boundary[text_offsets] = True
        return np.flatnonzero(is_boundary)

    def _remember(self, raw: np.ndarray, piece_offsets: np.ndarray) -> np.ndarray:
        """Encode and cache any new pieces, then return the cache index of every piece."""
        n_cached_pieces = len(self._pieces)
        sizes = np.diff(piece_offsets)
        cache_indices, new_positions = self._pieces.number(raw, piece_offsets)
        if len(new_positions):
            ids, counts = self._encoded(
                to_binary_array(raw, sizes).take(new_positions).cast(pa.string())
            )
            n_cached_ids = int(self._id_offsets[n_cached_pieces])
            self._ids = write_with_resize(self._ids, n_cached_ids, ids)
            self._id_offsets = write_with_resize(
                self._id_offsets, n_cached_pieces, n_cached_ids + run_offsets(counts)
            )
            self._filled += int(sizes[new_positions].sum())
        return cache_indices

    def _encoded(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode pieces with the library, returning their token ids and the count per piece."""
        is_word = np.zeros(len(pieces), bool)
        if self._cuts_words and not self._has_added_words:
            is_word = pc.match_substring_regex(pieces, _ONE_WORD).to_numpy(
                zero_copy_only=False
            )
        parts = [self._by_model(pieces.filter(is_word))]
        non_words = pieces.filter(~is_word)
        parts += [
            self._by_tokenizer(non_words[row_slice])
            for row_slice in text_slices(non_words, _BYTES_PER_CALL)
        ]
        ids, counts = map(np.concatenate, zip(*parts))
        order = (
            np.where(is_word, is_word.cumsum(), is_word.sum() + (~is_word).cumsum()) - 1
        )
        return ids[ranges(run_offsets(counts)[order], counts[order])], counts[order]

    def _by_model(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode single words directly, skipping pre-tokenization, which costs more than merges."""
        raw, sizes = flatten_bytes(words)
        symbols = np.insert(_SYMBOLS[raw], run_offsets(sizes)[1:], ord(" "))
        tokenize = self._tokenizer.model.tokenize
        ids = []
        offsets = [0]
        for word in symbols.tobytes().decode("utf-16-le").split():
            ids += [token.id for token in tokenize(word)]
            offsets.append(len(ids))
        return np.array(ids, np.uint32), np.diff(offsets)

    def _by_tokenizer(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        texts = pieces.to_numpy(zero_copy_only=False).tolist()
        encoding = self._tokenizer.encode(
            texts, is_pretokenized=True, add_special_tokens=False
        )
        counts = np.bincount(
            np.array(encoding.word_ids, np.int64), minlength=len(texts)
        )
        return np.array(encoding.ids, np.uint32), counts

    def _forget_latest(self) -> None:
        """Evict the newer half of a full cache, since frequent words tend to be seen early."""
        if self._filled <= MOST_REMEMBERED_BYTES // 2:
            self._older_half = self._pieces.mark(), self._filled
        elif self._filled > MOST_REMEMBERED_BYTES:
            savepoint, self._filled = self._older_half
            self._pieces.roll_back(savepoint)


def _is_plain_byte_level(definition: dict) -> bool:
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    added_tokens = definition.get("added_tokens") or []
    return (
        not definition.get("normalizer")
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not any(
            token[flag]
            for token in added_tokens
            for flag in ("lstrip", "rstrip", "single_word")
        )
        and not set(" \n,.")
        & set(chain.from_iterable(token["content"] for token in added_tokens))
    )


def _added_token_texts(definition: dict) -> list[str]:
    return [token["content"] for token in definition.get("added_tokens") or []]


def _word_boundaries(raw: np.ndarray) -> np.ndarray:
    """Return a mask of adjacent byte pairs that the byte-level regex is guaranteed to split."""
    left, right = raw[:-1], raw[1:]
    is_visible = (raw > ord(" ")) & (raw < 0x7F)
    # Non-ASCII whitespace has a UTF-8 lead byte of C2, E1, E2 or E3.
    starts_visible = is_visible | (raw > 0xC2) & (raw < 0xE1) | (raw > 0xE3)
    is_letter = (left | 0x20) - np.uint8(ord("a")) < 26
    is_boundary = is_letter & ((right == ord(",")) | (right == ord(".")))
    is_line_end = is_visible[:-1] & (right == ord("\n"))
    is_boundary |= is_line_end
    is_boundary[1:] |= is_line_end[:-1] & starts_visible[2:]
    is_boundary[:-1] |= (right[:-1] == ord(" ")) & starts_visible[2:]
    return is_boundary


def _splittable_byte_pairs(definition: dict) -> np.ndarray:
    """Build a lookup table of byte pairs that can be split without changing the token ids.

    The pair must not appear in any token. The pre-tokenizer regex must also match both sides as
    before, which excludes whitespace, apostrophes, contractions and splits inside a character.
    """
    model = definition["model"]
    splittable = np.zeros((256, 256), bool)
    symbol_to_byte = {chr(symbol): byte for byte, symbol in enumerate(_SYMBOLS)}
    unsupported_options = (
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
        "dropout",
    )
    if model.get("type") != "BPE" or any(map(model.get, unsupported_options)):
        return splittable
    if not symbol_to_byte.keys() <= model["vocab"].keys():
        return splittable
    visible = [byte for byte in range(0x21, 0x7F) if byte != ord("'")]
    continuation_bytes = [*range(0x80, 0xC0)]
    lead_bytes = [*range(0xC3, 0xE1), *range(0xE4, 0x100)]
    splittable[np.ix_(visible + continuation_bytes, visible + lead_bytes)] = True
    for left, right in set(chain.from_iterable(map(pairwise, model["vocab"]))):
        if left in symbol_to_byte and right in symbol_to_byte:
            splittable[symbol_to_byte[left], symbol_to_byte[right]] = False
    for token in ("'re", "'ve", "'ll", *_added_token_texts(definition)):
        for pair in pairwise(token.encode()):
            splittable[pair] = False
    return splittable


def _token_boundaries(raw: np.ndarray, splittable: np.ndarray) -> np.ndarray:
    """Return a mask of guaranteed token boundaries between bytes, including within words."""
    is_boundary = splittable.ravel()[raw[:-1].astype(np.uint16) << 8 | raw[1:]]
    # Check the lead byte, since a character's last byte does not show whether it is whitespace.
    is_boundary[1:] &= raw[:-2] != 0xC2
    is_boundary[2:] &= raw[:-3] - np.uint8(0xE1) > 2
    return is_boundary
