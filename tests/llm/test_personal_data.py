"""Tests for PII detection and masking. All addresses, numbers and obfuscations are synthetic."""

from __future__ import annotations

import random
import re
import time
from hashlib import sha256

import pytest

from stallwise.llm import queries
from stallwise.llm.personal_data import find_personal_data, mask, find_spans
from tests.by_hand.cells import read_stored_rows
from tests.comparing import assert_same_rows
from tests.llm.corpora import corpus, edge_case_rows

CARD = "4111 1111 1111 1111"
PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+){3}",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}


def find_regex_matches(text):
    def is_valid(kind, candidate):
        digits = [int(digit) for digit in re.findall("[0-9]", candidate)][::-1]
        luhn_sum = sum(
            sum(map(int, str(digit * (1 + n % 2)))) for n, digit in enumerate(digits)
        )
        if kind == "ip":
            return max(map(int, candidate.split("."))) <= 255
        if kind == "card":
            return 16 <= len(digits) <= 19 and luhn_sum % 10 == 0
        return kind == "email" or 8 <= len(digits) <= 15

    return [
        (kind, *match.span())
        for kind, pattern in PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid(kind, match[0])
    ]


def test_plain_spans_match_regex_and_all_spans_are_in_bounds():
    rng = random.Random(1)
    fragments = [
        *"@@..+- (a😀о",
        "b.c",
        "1",
        "25",
        "256",
        "007",
        "1.2.",
        CARD,
        " at ",
        "[dot]",
        "one ",
    ]
    fragments += ["&#64;", "%2e", "&", "l"]
    detected_kinds = set()
    for _ in range(6000):
        text = "".join(rng.choices(fragments, k=rng.randint(0, 22)))
        spans = find_spans(text)
        assert [span[:3] for span in spans if not span.disguised] == find_regex_matches(
            text
        ), text
        assert all(0 <= span.start < span.end <= len(text) for span in spans)
        detected_kinds |= {span.kind for span in spans}
    assert detected_kinds == set(PATTERNS)


@pytest.mark.parametrize(
    ("disguise", "kind", "value"),
    [
        ("ann [at] mail (dot) example {DOT} org", "email", "ann@mail.example.org"),
        ("ann at example dot org", "email", "ann@example.org"),
        ("ann dot lee at example dot org", "email", "ann.lee@example.org"),
        ("john At example Dot com", "email", "john@example.com"),
        ("ann  at  example  dot   org", "email", "ann@example.org"),
        ("ann at example . org", "email", "ann@example.org"),
        ("4111 1111 1111 111 one", "card", "4111 1111 1111 111 1"),
        ("+1 202 five 55 0142", "phone", "+1 202 5 55 0142"),
        ("ann @ example . org", "email", "ann@example.org"),
        ("ann＠ехаmple．org", "email", "ann@example.org"),
        ("ann​@​example.org", "email", "ann@example.org"),
        ("ﬁona[at]example.org", "email", "fiona@example.org"),
        ("192[.]0[.]2[.]17", "ip", "192.0.2.17"),
        ("192 dot 0 dot 2 dot 17", "ip", "192.0.2.17"),
        ("one nine two dot zero dot two dot one seven", "ip", "192.0.2.17"),
        ("𝟒𝟏𝟏𝟏 １１１１ ١١١١ 1111", "card", CARD),
        ("Four triple one 1111 1111 one-one-one-one", "card", CARD),
        (
            "plus one two oh two five five five zero one four two",
            "phone",
            "+12025550142",
        ),
        (
            "Plus eins zwo null zwei fünf fünf fünf null eins vier zwei",
            "phone",
            "+12025550142",
        ),
        ("un neuf deux point zéro point deux point un sept", "ip", "192.0.2.17"),
        (
            "más uno dos cero dos cinco cinco cinco cero uno cuatro dos",
            "phone",
            "+12025550142",
        ),
        ("ann (arroba) example [punto] org", "email", "ann@example.org"),
        ("&#97;nn&commat;example&#x2E;or&#103;", "email", "ann@example.org"),
        ("ann&nbsp;[at]&nbsp;exam&shy;ple.org", "email", "ann@example.org"),
        ("ann%40example%2eorg", "email", "ann@example.org"),
        (r"ann\u0040example\x2eorg", "email", "ann@example.org"),
        ("%2B1%20202%20555%200142", "phone", "+1 202 555 0142"),
        ("+1 (2O2) 555-Ol42", "phone", "+1 (202) 555-0142"),
        ("4lll 1I11 1111 111l", "card", CARD),
    ],
)
def test_obfuscated_span_maps_to_original_offsets(disguise, kind, value):
    prefix = "😀 ﬁne​ [at] length: "
    (span,) = find_spans(f"{prefix}{disguise}; done")
    assert span == (kind, len(prefix), len(prefix) + len(disguise), value, True)


@pytest.mark.parametrize(
    "text",
    [
        "Look at example.org at one or two. A dot at the end (at last), oh no one.",
        "Un point de plus, un, deux, trois. Punkt acht, eins zwei drei. Uno más dos son tres.",
        "we met at noon . Then left at one . then came back",
        "R&D; &unknown; &#0; &#9999999; 100%40 of 10l, 20l or 5 l.",
    ],
)
def test_prose_produces_no_false_positives(text):
    assert not find_spans(text)


def test_word_adjacent_to_number_is_not_parsed_as_digits():
    assert [span[1:3] for span in find_spans("+1 202 555 0142 I lol")] == [(0, 15)]
    assert [span[1:3] for span in find_spans("+1 202 555 0142 one day")] == [(0, 15)]


def test_homoglyph_adds_wider_span_without_replacing_plain_span():
    text = "jоhn@example.org"
    assert [span[1:3] for span in find_spans(text)] == [(0, 16), (2, 16)]
    assert mask(f"{text}!", find_spans(text)) == "<EMAIL>!"


@pytest.mark.parametrize(
    "unit",
    [
        "a",
        "1",
        "1.",
        "a@",
        "+1 ",
        " at ",
        "one ",
        "@a",
        "[ ",
        " ",
        "a dot ",
        "l",
        "1l ",
        "%40",
    ],
)
def test_long_repetitions_take_linear_time(unit):
    start_time = time.process_time()
    find_spans(unit * 100_000)
    assert time.process_time() - start_time < 10


def test_returns_one_result_per_input_row(spark):
    rows = [*edge_case_rows(), (1, f"pay {CARD} or ann(at)example.org")]
    actual = find_personal_data(corpus(spark, rows)).selectExpr(
        "doc_id", "spans.kind", "masked_text"
    )
    expected = [(doc_id, [], text or "") for doc_id, text in edge_case_rows()]
    assert_same_rows(
        actual, [*expected, (1, ["email", "card"], "pay <CARD> or <EMAIL>")]
    )
    assert find_personal_data(corpus(spark, [])).isEmpty()


def test_query_span_counts_and_digests_match_regex_reference(spark, small_dir):
    expected = []
    for row in read_stored_rows(small_dir, "documents"):
        spans = find_regex_matches(row["text"] or "")
        counts = [sum(span[0] == kind for span in spans) for kind in PATTERNS]
        serialised_spans = ",".join(":".join(map(str, span)) for span in spans)
        expected.append(
            (row["doc_id"], *counts, sha256(serialised_spans.encode()).hexdigest())
        )
    assert any(row[1] for row in expected)
    assert_same_rows(
        [row[:6] for row in queries.personal_data_spans(spark, small_dir).collect()],
        expected,
    )
