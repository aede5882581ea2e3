"""Text deobfuscation with offset mapping back to the source text.

A transducer is a function that maps a text to ordered, non-overlapping replacements.
"""

from __future__ import annotations

import html
import re
import unicodedata
from bisect import bisect_right
from collections.abc import Callable, Iterable, Iterator

Replacement = tuple[int, int, str]
Transducer = Callable[[str], Iterable[Replacement]]

# HTML character references, and URL or string-literal escapes of printable ASCII characters.
_ESCAPE_PATTERN = re.compile(
    r"&(?:#[0-9]{1,7}|#[xX][0-9A-Fa-f]{1,6}|[A-Za-z]{2,8});|(?:%|\\x|\\u00)([2-7][0-9A-Fa-f])"
)

# Maps Cyrillic and Greek letters and typographic punctuation to their ASCII look-alikes.
_HOMOGLYPH_MAP = str.maketrans(
    "аеорсухіјѕԁһԛԝАВЕКМНОРСТХУІЈЅοναιρυΑΒΕΖΗΙΚΜΝΟΡΤΥΧ‐‑‒–—−。·•",
    "aeopcyxijsdhqwABEKMHOPCTXYIJSovaipuABEZHIKMNOPTYX------...",
)
# Matches non-ASCII characters except accented Latin letters, which are ordinary text.
_NON_LATIN_PATTERN = re.compile(r"[^\x00-\x7f\xc0-ž]")

# The digits 0 to 9 in English, German, French and Spanish.
_DIGIT_NAMES = (
    "zero one two three four five six seven eight nine",
    "null eins zwei drei vier fünf sechs sieben acht neun",
    "zéro un deux trois quatre cinq six sept huit neuf",
    "cero uno dos tres cuatro cinco seis siete ocho nueve",
)
_WORD_TO_DIGIT = {"oh": "0", "zwo": "2"} | {
    name: str(digit)
    for names in _DIGIT_NAMES
    for digit, name in enumerate(names.split())
}
_REPEAT_WORDS = {"double": 2, "triple": 3}
# Spelled-out symbols in the same languages.
_DOT_WORDS = dict.fromkeys(("dot", "point", "period", "punkt", "punto"), ".")
_AT_WORDS = dict.fromkeys(("at", "arobase", "arroba"), "@")
_SIGN_WORDS = {
    "dash": "-",
    "strich": "-",
    "tiret": "-",
    "guion": "-",
    "plus": "+",
    "más": "+",
}
_WORD_TO_SYMBOL = _DOT_WORDS | _AT_WORDS | _SIGN_WORDS
_NUMBER_WORD_PATTERN = re.compile(
    r"(?<![a-z\xc0-ž])"
    rf"(?:(?:({'|'.join(_REPEAT_WORDS)}) )?({'|'.join(_WORD_TO_DIGIT)})|({'|'.join(_DOT_WORDS | _SIGN_WORDS)}))"
    r"(?![a-z\xc0-ž])",
    re.ASCII | re.IGNORECASE,
)
_NUMBER_GAP_PATTERN = re.compile(r"[0-9 ,.()\[\]-]{0,24}")
_SENTENCE_END_PATTERN = re.compile(r"\. +[A-Z]")
# Match the digits on either side of an isolated number word.
_DIGITS_BEFORE_PATTERN = re.compile(r"\+?[0-9][0-9 .()-]*\Z")
_DIGITS_AFTER_PATTERN = re.compile(r"[0-9 .()-]{0,24}")
_MIN_ADJACENT_DIGITS = 5

# Letters that resemble digits. Each group must also contain at least one real digit.
_DIGIT_HOMOGLYPH_MAP = str.maketrans("OoIl", "0011")
_DIGIT_GROUP_REGEX = r"[OoIl]*+[0-9][0-9OoIl]*+(?![A-Za-z])"
_DIGIT_GROUPS_PATTERN = re.compile(
    rf"(?<![A-Za-z0-9]){_DIGIT_GROUP_REGEX}(?:[ ().-]{{1,2}}{_DIGIT_GROUP_REGEX})*+"
)
_MIN_NUMBER_LENGTH = len("0.0.0.0")

_BRACKETED_SYMBOL_PATTERN = re.compile(
    rf"[\[({{<_] ?({'|'.join(_AT_WORDS | _DOT_WORDS)}|@|\.) ?[\])}}>_] {{0,3}}",
    re.ASCII | re.IGNORECASE,
)
_SPACED_DOT_REGEX = r" {1,3}(?:\.|dot) {1,3}"
_BARE_AT_PATTERN = re.compile(r" [Aa][Tt] {1,3}|@ {0,3}")
_DOMAIN_PATTERN = re.compile(
    rf"(?ai)(?:[a-z0-9-]{{1,63}}(?:\.|{_SPACED_DOT_REGEX})){{1,8}}([a-z]{{2,24}})(?u:\b)"
)
_DOTTED_LOCAL_PART_PATTERN = re.compile(r"(?ai)(?: {1,3}dot {1,3}[a-z0-9_%+-]+)+\Z")
_MAX_LOCAL_PART_LENGTH = 100
_SPELLED_DOT_PATTERN = re.compile(_SPACED_DOT_REGEX, re.IGNORECASE)
_DOT_BETWEEN_DIGITS_PATTERN = re.compile(r" (?:\.|dot|Dot|DOT) (?=[0-9])")
# Common top-level domains that are unlikely to be the first word of a sentence.
_TOP_LEVEL_DOMAINS = (
    "com",
    "org",
    "net",
    "edu",
    "gov",
    "info",
    "io",
    "uk",
    "fr",
    "ru",
    "cn",
)


class Rewrite:
    """The result of applying a transducer, with offsets mapped back to the source text."""

    def __init__(self, source: str, transducer: Transducer):
        self._starts: list[int] = []
        self._edits: list[tuple[int, int, int]] = []
        parts, source_offset, output_offset = [], 0, 0
        for start, end, replacement in transducer(source):
            parts += source[source_offset:start], replacement
            self._starts.append(output_offset + start - source_offset)
            source_offset = end
            output_offset = self._starts[-1] + len(replacement)
            self._edits.append((output_offset, start, end))
        self.text = "".join([*parts, source[source_offset:]])

    def source_span(self, start: int, end: int) -> tuple[int, int]:
        """Map a non-empty span of the rewritten text to its span in the source."""
        return self._source_of(start)[0], self._source_of(end - 1)[1]

    def _source_of(self, offset: int) -> tuple[int, int]:
        edit_index = bisect_right(self._starts, offset) - 1
        if edit_index < 0:
            return offset, offset + 1
        output_end, start, end = self._edits[edit_index]
        source_offset = end + offset - output_end
        return (
            (start, end) if offset < output_end else (source_offset, source_offset + 1)
        )


def escapes(text: str) -> Iterator[Replacement]:
    r"""Decode escape sequences such as ``&#64;``, ``&commat;``, ``%40`` and ``\u0040``."""
    for match in (
        _ESCAPE_PATTERN.finditer(text)
        if any(prefix in text for prefix in "&%\\")
        else ()
    ):
        decoded = chr(int(match[1], 16)) if match[1] else html.unescape(match[0])
        if len(decoded) == 1:
            yield *match.span(), decoded


def homoglyphs(text: str) -> Iterator[Replacement]:
    """Normalize look-alike, full-width and styled characters to ASCII and remove invisible ones."""
    for match in () if text.isascii() else _NON_LATIN_PATTERN.finditer(text):
        category = unicodedata.category(match[0])
        if category in ("Cf", "Mn", "Me"):
            normalized = ""
        elif category == "Nd":
            normalized = str(int(match[0]))
        else:
            normalized = unicodedata.normalize("NFKC", match[0]).translate(
                _HOMOGLYPH_MAP
            )
        if normalized.isascii():
            yield *match.span(), normalized


def bracketed_marks(text: str) -> Iterator[Replacement]:
    """Replace ``[at]``, ``(dot)`` and similar with the symbol, removing surrounding spaces."""
    previous_end = 0
    for match in _BRACKETED_SYMBOL_PATTERN.finditer(text):
        start = previous_end + len(text[previous_end : match.start()].rstrip(" "))
        previous_end = match.end()
        yield start, previous_end, _WORD_TO_SYMBOL.get(match[1].lower(), match[1])


def spelled_digits(text: str) -> Iterator[Replacement]:
    """Convert ``plus four double five`` to ``+455``. Isolated number words need adjacent digits."""
    run: list[re.Match[str]] = []
    for match in _NUMBER_WORD_PATTERN.finditer(text):
        if run and not _NUMBER_GAP_PATTERN.fullmatch(
            text, run[-1].end(), match.start()
        ):
            yield from _get_number_word_replacements(text, run)
            run = []
        run.append(match)
    yield from _get_number_word_replacements(text, run)


def bare_at(text: str) -> Iterator[Replacement]:
    """Restore email addresses written like ``ann at host dot org``.

    Prose such as ``look at host.org`` or ``met at noon . Then`` is left unchanged.
    """
    previous_end = 0
    for match in _BARE_AT_PATTERN.finditer(text):
        domain = _DOMAIN_PATTERN.match(text, match.end())
        if match.start() < previous_end or not domain:
            continue
        lookbehind_start = max(match.start() - 3, previous_end)
        start = lookbehind_start + len(
            text[lookbehind_start : match.start()].rstrip(" ")
        )
        if match[0].startswith("@"):
            is_address = " " in domain[0] or start < match.start() < match.end() - 1
        else:
            is_address = (
                " dot " in domain[0].lower()
                or " " in domain[0]
                and domain[1] in _TOP_LEVEL_DOMAINS
            )
        if is_address:
            if local_part := _DOTTED_LOCAL_PART_PATTERN.search(
                text, max(start - _MAX_LOCAL_PART_LENGTH, previous_end), start
            ):
                yield from _get_dot_replacements(local_part)
            yield start, match.end(), "@"
            yield from _get_dot_replacements(domain)
            previous_end = domain.end()


def dots_between_digits(text: str) -> Iterator[Replacement]:
    """Normalize dots between digits: ``10 dot 0`` and ``10 . 0`` become ``10.0``."""
    for match in _DOT_BETWEEN_DIGITS_PATTERN.finditer(text):
        if text[match.start() - 1 : match.start()].isdigit():
            yield *match.span(), "."


def letters_as_digits(text: str) -> Iterator[Replacement]:
    """Convert ``2O2 555 Ol42`` to ``202 555 0142``, skipping short matches such as ``10l``."""
    for match in _DIGIT_GROUPS_PATTERN.finditer(text):
        normalized = match[0].translate(_DIGIT_HOMOGLYPH_MAP)
        if len(normalized) >= _MIN_NUMBER_LENGTH and normalized != match[0]:
            for offset, digit in enumerate(normalized, match.start()):
                if digit != text[offset]:
                    yield offset, offset + 1, digit


DEOBFUSCATORS = (
    escapes,
    homoglyphs,
    bracketed_marks,
    spelled_digits,
    bare_at,
    dots_between_digits,
    letters_as_digits,
)


def _get_dot_replacements(match: re.Match[str]) -> Iterator[Replacement]:
    return (
        (*dot.span(), ".")
        for dot in _SPELLED_DOT_PATTERN.finditer(match.string, *match.span())
    )


def _is_within_number(text: str, word: re.Match[str]) -> bool:
    """Check whether a number word is part of a longer digit sequence.

    Phone numbers are valid at many lengths, so a word that merely follows one is excluded.
    """
    prefix_match = _DIGITS_BEFORE_PATTERN.search(
        text, max(word.start() - 24, 0), word.start()
    )
    prefix = prefix_match[0] if prefix_match else ""
    suffix = _DIGITS_AFTER_PATTERN.match(text, word.end())[0]
    follows_phone = prefix.startswith("+") and suffix.isspace()
    return (
        sum(map(str.isdigit, prefix + suffix)) >= _MIN_ADJACENT_DIGITS
        and not follows_phone
    )


def _get_number_word_replacements(
    text: str, run: list[re.Match[str]]
) -> Iterator[Replacement]:
    digit_matches = [match for match in run if match[2] is not None]
    if len(digit_matches) < 2 and not any(
        _is_within_number(text, word) for word in digit_matches
    ):
        return
    for match, next_match in zip(run, [*run[1:], None]):
        repeat, digit, symbol = (group.lower() for group in match.groups(""))
        yield *match.span(), (
            _WORD_TO_SYMBOL[symbol]
            if symbol
            else _WORD_TO_DIGIT[digit] * _REPEAT_WORDS.get(repeat, 1)
        )
        if _SENTENCE_END_PATTERN.match(text, match.end()):
            # Phone numbers can contain dots, so end the sentence with an unambiguous delimiter.
            yield match.end(), match.end() + 1, ";"
        elif next_match and not text[match.end() : next_match.start()].strip(" ,-"):
            yield match.end(), next_match.start(), ""
        elif symbol and text.startswith(" ", match.end()):
            yield match.end(), match.end() + 1, ""
