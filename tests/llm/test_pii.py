"""Tests for PII detection. All addresses, keys and numbers here are synthetic or published test values."""

from __future__ import annotations

import random
import re

from tests.llm.corpora import collect_by_id, make_documents_df
from tickloom.llm.pii import detect_pii
from tickloom.llm.queries import BASE_KINDS


def _is_luhn_valid(digits: list[str]) -> bool:
    doubled = "".join(
        str(int(digit) * (1 + pos % 2)) for pos, digit in enumerate(digits[::-1])
    )
    return sum(map(int, doubled)) % 10 == 0


def reference_base_spans(text: str) -> list[tuple[str, int, int]]:
    """Return (kind, start, end) spans for the base PII kinds, using simple regexes and validators."""
    rules = [
        (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda match, digits: True,
        ),
        (
            r"[0-9]+(\.[0-9]+){3}",
            lambda match, digits: max(map(int, match.split("."))) <= 255,
        ),
        (
            r"[0-9]([ -]?[0-9])+",
            lambda match, digits: 14 <= len(digits) <= 19 and _is_luhn_valid(digits),
        ),
        (r"\+[0-9][ ().0-9-]+[0-9]", lambda match, digits: 10 <= len(digits) <= 15),
    ]
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in zip(BASE_KINDS, rules)
        for match in re.finditer(pattern, text)
        if is_valid(match[0], re.findall("[0-9]", match[0]))
    ]
    return sorted(spans, key=lambda span: span[1])


def test_base_kinds_match_reference_in_any_context(spark):
    rng = random.Random(3)
    fragments = [
        "4111",
        "1111",
        "0000",
        "1",
        "25",
        "256",
        "007",
        ".",
        ".",
        "-",
        " ",
        "+",
        "(",
        ")",
        "@",
        "a",
        "b.c",
        "😀",
        "٣",
        "\n",
    ]
    fragments += [
        "1.2.3.4",
        "4111 1111 1111 1111",
        "+1 (202) 555-0100",
        "x@example.org",
        " version ",
        " order ",
        " card ",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 25))) for _ in range(3000)]
    actual = collect_by_id(detect_pii(make_documents_df(spark, list(enumerate(texts)))))
    assert {kind for text in texts for kind, _, _ in reference_base_spans(text)} == set(
        BASE_KINDS
    )
    for doc_id, text in enumerate(texts):
        assert [
            tuple(span[:3]) for span in actual[doc_id].spans if span.kind in BASE_KINDS
        ] == reference_base_spans(text), text


def test_redaction_depends_on_checksums_and_context(spark):
    expected = {
        "pay to GB82 WEST 1234 5698 7654 32 today": "pay to [IBAN] today",
        "pay to GB83 WEST 1234 5698 7654 32 today": None,
        "Konto DE89370400440532013000.": "Konto [IBAN].",
        "card 4111-1111-1111-1111": "card [CARD]",
        "card 4111-1111-1111-1112": None,
        "4111 1111 1111 1111 12/29": "[EMBEDDED_CARD] 12/29",
        "4111111111111111 378282246310005": "[EMBEDDED_CARD] [EMBEDDED_CARD]",
        "call (202) 555-0100 now": "call [NATIONAL_PHONE] now",
        "part 202-555-0100": None,
        "SSN 219-09-9999": "SSN [SSN]",
        "SSN 666-09-9999": None,
        "invoice 219-09-9999": None,
        "server 2001:db8::8a2e:370:7334 is up": "server [IPV6] is up",
        "the host spoke at 2024:12:30": None,
        'api_token = "0a1b2c3d4e5f60718293"': 'api_token = "[SECRET]"',
        "password: your-password-goes-here": None,
        "commit=0a1b2c3d4e5f60718293": None,
        "é😀 10.0.0.1@example.org!": "é😀 [EMAIL]!",
    }
    actual = collect_by_id(
        detect_pii(make_documents_df(spark, list(enumerate(expected))))
    )
    assert {
        text: actual[doc_id].redacted for doc_id, text in enumerate(expected)
    } == expected


def test_context_raises_or_lowers_score(spark):
    actual = collect_by_id(
        detect_pii(
            make_documents_df(
                spark,
                [(0, "version 1.2.3.4"), (1, "at 1.2.3.4"), (2, "server 1.2.3.4")],
            )
        )
    )
    assert (
        actual[0].spans[0].score < actual[1].spans[0].score < actual[2].spans[0].score
    )


def test_preserves_all_rows_and_scans_long_runs_in_linear_time(spark):
    long_text = (
        "a" * 300_000 + "@ " + "1" * 300_000 + " " + "0" * 5000 + ".0.0.1 z@example.org"
    )
    rows = [
        (1, None),
        (2, ""),
        (None, "a@b.c"),
        (3, "a@b.c"),
        (3, "a@b.c"),
        (4, long_text),
    ]
    actual = [
        (row.doc_id, [span.kind for span in row.spans])
        for row in detect_pii(make_documents_df(spark, rows)).collect()
    ]
    assert actual == [
        (1, []),
        (2, []),
        (None, ["email"]),
        (3, ["email"]),
        (3, ["email"]),
        (4, ["ip", "email"]),
    ]
