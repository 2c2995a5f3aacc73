"""PII detection: regexes find candidate spans, validators confirm them, and context words adjust the score."""

from __future__ import annotations

import ipaddress
import math
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from tickloom.llm.frames import Arrays, map_chunks

SPANS_TYPE = "array<struct<kind: string, start: long, end: long, score: double>>"

CONTEXT_CHARS = 48
CONTEXT_BONUS = 0.35
NEGATIVE_CONTEXT_PENALTY = 0.2
#: Context words suggesting that a number is a non-personal identifier.
NEGATIVE_CONTEXT_WORDS = frozenset(
    "build dummy invoice isbn order sample serial sku tracking version".split()
)

_CHUNK_BYTES = 4 << 20
_LETTERS = regex.compile(r"\p{L}+")
_NOT_DIGITS = regex.compile(r"[^0-9]+")


def _extract_digits(candidate: str) -> str:
    return _NOT_DIGITS.sub("", candidate)


def passes_luhn(digits: str) -> bool:
    """Validate the Luhn checksum of a payment card number."""
    return (
        sum(
            sum(divmod(int(digit) << i % 2, 10))
            for i, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


def passes_mod97(account: str) -> bool:
    """Validate the mod-97 checksum of an IBAN."""
    return (
        int("".join(str(int(char, 36)) for char in account[4:] + account[:4])) % 97 == 1
    )


def _is_card(candidate: str) -> bool:
    digits = _extract_digits(candidate)
    return 14 <= len(digits) <= 19 and passes_luhn(digits)


def _is_phone(candidate: str) -> bool:
    return 10 <= len(_extract_digits(candidate)) <= 15


def _is_ipv4(candidate: str) -> bool:
    return all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in candidate.split("."))


def _is_ipv6(candidate: str) -> bool:
    try:
        return int(ipaddress.IPv6Address(candidate)) > 1
    except ValueError:
        return False


def _is_iban(candidate: str) -> bool:
    account = candidate.replace(" ", "")
    return 15 <= len(account) <= 34 and passes_mod97(account)


def _is_ssn(candidate: str) -> bool:
    area, group, serial = (int(part) for part in candidate.split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


def _is_high_entropy(candidate: str) -> bool:
    """Check for mixed digits and non-digits with high Shannon entropy, to tell generated keys from names or placeholders."""
    probabilities = [n / len(candidate) for n in Counter(candidate).values()]
    return (
        0 < len(_extract_digits(candidate)) < len(candidate)
        and -sum(p * math.log2(p) for p in probabilities) >= 3
    )


@dataclass(frozen=True)
class Detector:
    """Detection rule for one kind of PII.

    ``pattern`` finds leftmost, non-overlapping candidate spans; those that fail ``validator`` are
    dropped and not rescanned. The rest get the base ``score``, plus a bonus if one of the space-separated
    ``context`` words is nearby. ``trigger`` is a simple regex that must match every text containing a span;
    it serves as a vectorized prefilter for the whole batch.
    """

    kind: str
    trigger: str
    pattern: str
    validator: Callable[[str], bool]
    score: float
    context: str


_COMMON_CARD_PATTERN = r"(?:[0-9]{15,16}|[0-9]{4}(?:[ -][0-9]{4}){3})"
_ASSIGNMENT_PATTERN = r"""[:=] ?["']?"""
_CARD_WORDS = "amex card credit debit mastercard visa"
_PHONE_WORDS = "call cell fax mobile phone tel telefon telephone teléfono téléphone"

# (*SKIP) skips past a run that cannot start a match instead of retrying from each of its characters.
# Base scores of 0.7 or more pass the default threshold in any context; those below 0.5 need a context word.
DETECTORS = (
    Detector(
        "email",
        "@",
        r"[A-Za-z0-9._%+-]++(*SKIP)@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+",
        bool,
        0.8,
        "contact email mail",
    ),
    Detector(
        "ip",
        r"[0-9]\.[0-9]+\.[0-9]",
        r"[0-9]++(*SKIP)(?:\.[0-9]++){3}",
        _is_ipv4,
        0.7,
        "address client host ip server",
    ),
    Detector(
        "card",
        r"([0-9][ -]?){14}",
        r"[0-9](?:[ -]?[0-9])++",
        _is_card,
        0.8,
        _CARD_WORDS,
    ),
    Detector(
        "phone", r"\+[0-9]", r"\+[0-9][ ().0-9-]+[0-9]", _is_phone, 0.7, _PHONE_WORDS
    ),
    # A card number adjacent to other digits, such as its expiry date, fails validation when matched as one run.
    Detector(
        "embedded_card",
        r"([0-9][ -]?){16}",
        rf"(?<=[0-9][ -]){_COMMON_CARD_PATTERN}(?![0-9])|(?<![0-9]){_COMMON_CARD_PATTERN}(?=[ -][0-9])",
        _is_card,
        0.5,
        _CARD_WORDS,
    ),
    Detector(
        "iban",
        r"[A-Z]{2}[0-9]{2}",
        r"\b[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?)\b",
        _is_iban,
        0.8,
        "account bank iban konto transfer",
    ),
    Detector(
        "ssn",
        r"-[0-9]{2}-[0-9]{4}",
        r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        _is_ssn,
        0.5,
        "security social ssn",
    ),
    Detector(
        "national_phone",
        r"[0-9]{3}[ .-][0-9]{4}",
        r"(?<![\w+.-])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![\w-])",
        _is_phone,
        0.3,
        _PHONE_WORDS,
    ),
    Detector(
        "ipv6",
        r":[0-9A-Fa-f]*:",
        r"(?<![\w:])[0-9A-Fa-f]{4}(?::[0-9A-Fa-f]{0,4}){2,7}(?![\w:])",
        _is_ipv6,
        0.4,
        "address client host ip ipv server",
    ),
    # Match the value of an assignment when a context word indicates that it is a credential.
    Detector(
        "secret",
        rf"{_ASSIGNMENT_PATTERN}[\w+/-]{{16}}",
        rf"{_ASSIGNMENT_PATTERN}\K[A-Za-z0-9_+/-]{{16,}}+",
        _is_high_entropy,
        0.4,
        "apikey auth bearer credential key passwd password secret token",
    ),
)


def detect_pii(
    docs: DataFrame, detectors: Sequence[Detector] = DETECTORS, min_score: float = 0.5
) -> DataFrame:
    """Detect and redact PII in each text, without a shuffle.

    Returns ``doc_id``, ``spans`` and ``redacted``. Each span has a kind, a start and an exclusive end in
    code points, and a score of at least ``min_score``. Spans are sorted by start, then by detector
    order; different kinds may overlap. ``redacted`` is the text with each span replaced by ``[KIND]``,
    or null if there is nothing to replace.

    Each input row produces one output row, including duplicates and rows with a null id. Null and empty
    texts have no spans. Texts of any length are scanned in full, in linear time. Other columns are ignored.
    Empty input returns no rows.
    """

    def scan_chunk(chunk: pa.RecordBatch) -> Arrays:
        texts = chunk["text"]
        spans: list[list[dict]] = [[] for _ in range(len(chunk))]
        for detector in detectors:
            pattern = regex.compile(detector.pattern)
            for row in pc.indices_nonzero(
                pc.match_substring_regex(texts, detector.trigger)
            ).to_pylist():
                spans[row] += (
                    span
                    for span in _detect_spans(texts[row].as_py(), pattern, detector)
                    if span["score"] >= min_score
                )
        spans = [
            sorted(row_spans, key=lambda span: span["start"]) for row_spans in spans
        ]
        redacted = [
            _redact(texts[row].as_py(), row_spans) if row_spans else None
            for row, row_spans in enumerate(spans)
        ]
        return {"doc_id": chunk["doc_id"], "spans": spans, "redacted": redacted}

    return map_chunks(
        docs.select("doc_id", "text"),
        scan_chunk,
        f"doc_id long, spans {SPANS_TYPE}, redacted string",
        _CHUNK_BYTES,
    )


def _detect_spans(
    text: str, pattern: regex.Pattern, detector: Detector
) -> Iterator[dict]:
    for match in pattern.finditer(text):
        if detector.validator(match[0]):
            start, end = match.span()
            context = f"{text[max(0, start - CONTEXT_CHARS) : start]} {text[end : end + CONTEXT_CHARS]}"
            context_words = set(_LETTERS.findall(context.lower()))
            score = detector.score
            score += CONTEXT_BONUS * (
                not context_words.isdisjoint(detector.context.split())
            )
            score -= NEGATIVE_CONTEXT_PENALTY * (
                not context_words.isdisjoint(NEGATIVE_CONTEXT_WORDS)
            )
            yield {
                "kind": detector.kind,
                "start": start,
                "end": end,
                "score": round(min(score, 1.0), 2),
            }


def _redact(text: str, spans: Sequence[dict]) -> str:
    """Replace each span with ``[KIND]``. Overlapping spans are merged and labelled with the kind of the first."""
    parts, cursor = [], 0
    for span in spans:
        if span["start"] >= cursor:
            parts += [text[cursor : span["start"]], f"[{span['kind'].upper()}]"]
        cursor = max(cursor, span["end"])
    return "".join([*parts, text[cursor:]])
