"""PII detection and masking for plain or obfuscated emails, IP addresses, card and phone numbers.

Detection runs twice: on the original text, and after the transducers have normalised escapes,
homoglyphs, spelled-out digits and at/dot obfuscation. Spans from the second pass are mapped back to
offsets in the original text. They add to the spans from the first pass and never replace them.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from stallwise.llm.frames import Columns, map_batches, pieces, select_texts
from stallwise.llm.transducers import DEOBFUSCATORS, Rewrite, Transducer

KINDS = ("email", "ip", "card", "phone")

_LOCAL_PART_CHARS = string.ascii_letters + string.digits + "._%+-"
_EMAIL_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)++")
# Prefilter: every IP address, card number and phone number lies within a run of these characters.
_NUMERIC_SPAN_PATTERN = re.compile(r"[0-9+][ ().0-9+-]{6,}")
_IP_PATTERN = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

_TEXT_BATCH_BYTES = 4 << 20
_SPANS_SCHEMA = """
    doc_id long, text_hash long,
    spans array<struct<kind: string, start: long, end: long, value: string, disguised: boolean>>"""


class Span(NamedTuple):
    """An identifier at code points ``start`` to ``end`` (exclusive), with its normalised value."""

    kind: str
    start: int
    end: int
    value: str
    disguised: bool = False


def find_personal_data(
    docs: DataFrame,
    masked: bool = True,
    transducers: Sequence[Transducer] = DEOBFUSCATORS,
) -> DataFrame:
    """Return each row's ``doc_id``, ``text_hash``, PII ``spans`` and optional ``masked_text``.

    Spans are ordered by kind as in ``KINDS``, then by start and end. Spans of different kinds may
    overlap; they are then masked together using the kind of the first.

    A null or empty text has no spans and an empty masked text. Long texts are scanned in full, in
    linear time. Duplicate rows each produce an output row. No shuffle is required.
    """

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in pieces(batches, _TEXT_BATCH_BYTES):
            texts = batch["text"].to_pylist()
            spans = [find_spans(text, transducers) for text in texts]
            yield {
                "doc_id": batch["doc_id"],
                "text_hash": batch["text_hash"],
                "spans": spans,
                **({"masked_text": list(map(mask, texts, spans))} if masked else {}),
            }

    return map_batches(
        select_texts(docs),
        scan_batches,
        _SPANS_SCHEMA + ", masked_text string" * masked,
    )


def find_spans(
    text: str, transducers: Sequence[Transducer] = DEOBFUSCATORS
) -> list[Span]:
    """Find the identifiers in the original text, plus any revealed by normalisation."""
    spans_by_key = {span[:3]: span for span in _find_identifiers(text)}
    rewrites, normalised = [], text
    for transducer in transducers:
        rewrites.append(Rewrite(normalised, transducer))
        normalised = rewrites[-1].text
    for kind, start, end, value, _ in (
        () if normalised == text else _find_identifiers(normalised)
    ):
        for rewrite in reversed(rewrites):
            start, end = rewrite.source_span(start, end)
        spans_by_key.setdefault(
            (kind, start, end), Span(kind, start, end, value, disguised=True)
        )
    return sorted(
        spans_by_key.values(),
        key=lambda span: (KINDS.index(span.kind), span.start, span.end),
    )


def mask(text: str, spans: Sequence[Span]) -> str:
    """Replace each span with a placeholder for its kind, such as ``<EMAIL>``."""
    parts, cursor = [], 0
    for span in sorted(spans, key=lambda span: span.start):
        if span.start >= cursor:
            parts += text[cursor : span.start], f"<{span.kind.upper()}>"
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])


def _find_identifiers(text: str) -> Iterator[Span]:
    """Yield the leftmost non-overlapping matches of each kind, skipping any that fail validation."""
    yield from _find_emails(text)
    detectors = (
        ("ip", _IP_PATTERN, _is_ip),
        ("card", _CARD_PATTERN, _is_card),
        ("phone", _PHONE_PATTERN, _is_phone),
    )
    for candidate in _NUMERIC_SPAN_PATTERN.finditer(text):
        for kind, pattern, is_valid in detectors:
            for match in pattern.finditer(text, *candidate.span()):
                if is_valid(match[0]):
                    yield Span(kind, *match.span(), match[0])


def _find_emails(text: str) -> Iterator[Span]:
    """Find emails by expanding from each ``@``; trying every start is quadratic in a long word."""
    min_start = 0
    for domain in _EMAIL_DOMAIN_PATTERN.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_LOCAL_PART_CHARS)
        )
        if start < domain.start():
            yield Span("email", start, domain.end(), text[start : domain.end()])
        min_start = domain.end() if start < domain.start() else domain.start()


def _is_ip(match: str) -> bool:
    octets = [octet.lstrip("0") for octet in match.split(".")]
    return all(len(octet) < 3 or len(octet) == 3 and octet <= "255" for octet in octets)


def _is_card(match: str) -> bool:
    digits = [int(digit) for digit in reversed(match) if digit.isdigit()]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 16 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_phone(match: str) -> bool:
    return 8 <= sum(map(str.isdigit, match)) <= 15
