"""All addresses and numbers here are synthetic or published examples of their formats."""

import random
import re
import time

import pytest

from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import rows
from tidemill.llm.pii import find_personal_data, find_spans, redact_personal_data


def extract_digits(text):
    return [int(digit) for digit in re.findall("[0-9]", text)]


def is_card(digits):
    luhn_sum = sum(
        sum(divmod(digit << i % 2, 10)) for i, digit in enumerate(reversed(digits))
    )
    return 16 <= len(digits) <= 19 and luhn_sum % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (r"[0-9]([ -]?[0-9])+", lambda text: is_card(extract_digits(text))),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 8 <= len(extract_digits(text)) <= 15,
    ),
}


def find_pii_matches(text):
    return [(span.kind, text[span.start : span.end]) for span in find_spans(text)]


def test_linear_time_patterns_match_reference_regexes():
    rng = random.Random(0)
    fragments = [
        *"@@..  -+(é_",
        "a",
        "b.c",
        "x@y.z",
        "1",
        "+1",
        "256",
        "0007",
        "1.2",
        "4111",
        "order ",
    ]
    fragments += ["4111111111111111", "٣"]
    seen_kinds = set()
    for _ in range(20_000):
        text = "".join(rng.choices(fragments, k=14))
        expected = [
            (kind, *match.span())
            for kind, (pattern, is_valid) in REFERENCE_RULES.items()
            for match in re.finditer(pattern, text)
            if is_valid(match[0])
        ]
        assert [
            span[:3] for span in find_spans(text) if span.kind in REFERENCE_RULES
        ] == expected, text
        seen_kinds.update(kind for kind, _, _ in expected)
    assert seen_kinds == set(REFERENCE_RULES)


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("4111 1111 1111 1111", [("card", "4111 1111 1111 1111")]),
        ("4111 1111 1111 1112", []),
        ("4111111111111111 12 2030", [("bankcard", "4111111111111111")]),
        ("3782 822463 10005", [("bankcard", "3782 822463 10005")]),
        ("GB82 WEST 1234 5698 7654 32", [("iban", "GB82 WEST 1234 5698 7654 32")]),
        ("GB83 WEST 1234 5698 7654 32", []),
        ("BE68 5390 0754 7034 BIC", [("iban", "BE68 5390 0754 7034")]),
        (
            "at 12:30:45 from 2001:db8::8a2e:7334, a::b",
            [("ipv6", "2001:db8::8a2e:7334")],
        ),
        ("SSN 123-45-6789, not 666-45-6789", [("ssn", "123-45-6789")]),
        ("part 123-45-6789", []),
        ("Call (202) 555-0143", [("localphone", "(202) 555-0143")]),
        ("Call +1 (202) 555-0143", [("phone", "+1 (202) 555-0143")]),
        ("(202) 555-0143", []),
    ],
)
def test_matches_are_validated_by_checksum_and_context(text, expected):
    assert find_pii_matches(text) == expected


def test_only_nearby_context_words_affect_score():
    contexts = ["server", "just", "version", "server" + " la" * 30]
    assert [find_spans(f"{context} 192.0.2.1")[0].score for context in contexts] == [
        1,
        0.7,
        0.5,
        0.7,
    ]
    assert not find_spans("version 192.0.2.1", min_score=0.6)


@pytest.mark.parametrize(
    "unit", ["a", "1", "1 ", "1.", "a@", "a.", "+1(", "0", "f:", "AB12 "]
)
def test_repetitive_input_does_not_cause_catastrophic_backtracking(unit):
    start_time = time.process_time()
    assert find_pii_matches(f"{unit * 200_000} ! x@example.org")[0] == (
        "email",
        "x@example.org",
    )
    assert time.process_time() - start_time < 5


def test_every_row_gets_spans_with_code_point_offsets(spark):
    long_text = generate_text(0, 200_000)
    texts = [
        (1, "🦩 a@example.org"),
        (1, "🦩 a@example.org"),
        (2, f"{long_text} 192.0.2.1"),
        (None, None),
    ]
    result_df = find_personal_data(
        with_conflicting_columns(create_documents_df(spark, texts), "pii_spans")
    )
    starts = rows(result_df, "doc_id", "pii_spans.start")
    assert starts == [(1, [2]), (1, [2]), (2, [len(long_text) + 1]), (None, [])]
    assert_conflicting_columns_preserved(result_df)
    assert not rows(find_personal_data(create_documents_df(spark, [])))


def test_redaction_merges_overlapping_spans_and_preserves_text_without_pii(spark):
    texts = [None, "", generate_text(0, 50), "root@192.0.2.1 or 192.0.2.2!"]
    redacted_df = redact_personal_data(create_documents_df(spark, enumerate(texts)))
    assert rows(redacted_df) == list(enumerate([*texts[:3], "[EMAIL] or [IP]!"]))
