"""PII detection using pattern matching, validation and context-based scoring.

The base kinds (email, ip, card, phone) are reported whenever they pass validation. The additional
kinds are more prone to false positives and must also meet a minimum score, which some reach only
when a context keyword is nearby.
"""

import ipaddress
import re
from collections import Counter
from collections.abc import Callable, Iterator
from functools import partial
from math import log2
from string import ascii_letters, digits
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit, when

from quotemill.llm.text import make_scalar_udf, text_or_empty

SPANS_SCHEMA = (
    "array<struct<kind string, start bigint, end bigint, score double, base boolean>>"
)

_CONTEXT_CHARACTERS = 40
_CUE_BONUS, _DOUBT_PENALTY = 0.35, 0.3

# Context keywords suggesting that a nearby number is a non-personal identifier.
_NEGATIVE_CUES = frozenset(
    "checksum commit dummy invoice isbn order placeholder sample serial sku tracking version".split()
)

_LOCAL_PART = frozenset(ascii_letters + digits + "._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_CONTEXT_WORD = re.compile(r"[^\W\d_]+")


def _find_emails(text: str) -> Iterator[tuple[int, int]]:
    """Yield leftmost email address spans. Anchoring on the @ keeps the search linear on long runs of letters."""
    prev_end = 0
    for domain in _DOMAIN.finditer(text):
        start = domain.start()
        while start > prev_end and text[start - 1] in _LOCAL_PART:
            start -= 1
        if start < domain.start():
            prev_end = domain.end()
            yield start, prev_end


def _make_span_finder(
    pattern: str, trigger_chars: str = ""
) -> Callable[[str], Iterator[tuple[int, int]]]:
    """Build a function that yields the span of each ``pattern`` match, or of its last capture group.

    If ``trigger_chars`` is set, texts that contain none of those characters are skipped.
    """
    regex = re.compile(pattern, re.ASCII)

    def find_candidates(text: str) -> Iterator[tuple[int, int]]:
        if not trigger_chars or any(character in text for character in trigger_chars):
            yield from (match.span(regex.groups) for match in regex.finditer(text))

    return find_candidates


def _extract_digits(value: str) -> str:
    return re.sub(r"[^0-9]", "", value)


def passes_luhn(number: str) -> bool:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in number[-2::-2])
    return (sum(map(int, number[::-2])) + sum(doubled)) % 10 == 0


def passes_mod97(account: str) -> bool:
    return (
        int("".join(str(int(character, 36)) for character in account[4:] + account[:4]))
        % 97
        == 1
    )


def _is_ipv4(value: str) -> bool:
    octets = (octet.lstrip("0") for octet in value.split("."))
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(value: str) -> bool:
    return 12 <= len(number := _extract_digits(value)) <= 19 and passes_luhn(number)


def _is_phone(value: str) -> bool:
    return 9 <= len(_extract_digits(value)) <= 15


def _is_iban(value: str) -> bool:
    return 15 <= len(account := value.replace(" ", "")) <= 34 and passes_mod97(account)


_find_iban_candidates = _make_span_finder(
    r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b"
)


def _find_ibans(text: str) -> Iterator[tuple[int, int]]:
    """Yield candidate IBAN spans, trimming trailing groups while validation fails.

    The pattern can mistake a short uppercase word after an account number for its last group.
    """
    for start, end in _find_iban_candidates(text):
        while not _is_iban(text[start:end]) and " " in text[start:end]:
            end = text.rindex(" ", start, end)
        yield start, end


def _is_ipv6(value: str) -> bool:
    try:
        return ipaddress.IPv6Address(value).packed[0] != 0 and bool(
            _extract_digits(value)
        )
    except ValueError:
        return False


def _is_ssn(value: str) -> bool:
    area, group, serial = map(int, value.split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


def _has_high_entropy(value: str) -> bool:
    probabilities = [count / len(value) for count in Counter(value).values()]
    return (
        0 < len(_extract_digits(value)) < len(value)
        and -sum(p * log2(p) for p in probabilities) >= 3
    )


class PiiKind(NamedTuple):
    """Detection rule for one kind of PII; ``score`` is a validated span's score before context adjustment."""

    name: str
    propose: Callable[[str], Iterator[tuple[int, int]]]
    confirm: Callable[[str], bool]
    score: float
    cues: str
    base: bool = False


_CARD_CUES = "card carte credit debit karte tarjeta"
_PHONE_CUES = "call cell fax mobile phone tel telefon telephone teléfono téléphone"
_IP_CUES = "address client host ip ipv login server"

KINDS = (
    PiiKind(
        "email",
        _find_emails,
        bool,
        0.9,
        "contact correo courriel email mail mailto",
        base=True,
    ),
    PiiKind(
        "ip",
        _make_span_finder(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}"),
        _is_ipv4,
        0.6,
        _IP_CUES,
        base=True,
    ),
    PiiKind(
        "card",
        _make_span_finder(r"[0-9](?:[ -]?[0-9])++"),
        _is_card,
        0.65,
        _CARD_CUES,
        base=True,
    ),
    PiiKind(
        "phone",
        _make_span_finder(r"\+[0-9][ ().0-9-]+[0-9]"),
        _is_phone,
        0.65,
        _PHONE_CUES,
        base=True,
    ),
    PiiKind(
        "iban",
        _find_ibans,
        _is_iban,
        0.85,
        "account bank compte cuenta iban konto transfer",
    ),
    PiiKind(
        "ipv6",
        _make_span_finder(
            r"(?<![\w:])(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{1,4}\b", ":"
        ),
        _is_ipv6,
        0.6,
        _IP_CUES,
    ),
    PiiKind(
        "ssn",
        _make_span_finder(r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])", "-"),
        _is_ssn,
        0.4,
        "security social ssn taxpayer",
    ),
    PiiKind(
        "local_phone",
        _make_span_finder(r"(?:\(\d{3}\) ?|\b\d{3}[ -])\d{3}-\d{4}\b", "-"),
        _is_phone,
        0.4,
        _PHONE_CUES,
    ),
    PiiKind(
        "secret",
        _make_span_finder(r"""[:=] ?["']?([\w+/-]{16,}+)""", ":="),
        _has_high_entropy,
        0.3,
        "apikey auth bearer credential key passwd password secret token",
    ),
)


def _score_span(kind: PiiKind, text: str, start: int, end: int) -> float:
    context = f"{text[max(0, start - _CONTEXT_CHARACTERS) : start]} {text[end : end + _CONTEXT_CHARACTERS]}"
    words = set(_CONTEXT_WORD.findall(context.lower()))
    has_positive_cue = not words.isdisjoint(kind.cues.split())
    has_negative_cue = not words.isdisjoint(_NEGATIVE_CUES)
    return round(
        min(
            1.0,
            kind.score
            + _CUE_BONUS * has_positive_cue
            - _DOUBT_PENALTY * has_negative_cue,
        ),
        2,
    )


def _find_spans(min_score: float, text: str) -> list[tuple]:
    """Return spans sorted by start, then ``KINDS`` order. Non-base spans that overlap an accepted span are dropped."""
    spans, span_mask = [], bytearray(len(text))
    for kind in KINDS:
        for start, end in kind.propose(text):
            if kind.confirm(text[start:end]):
                score = _score_span(kind, text, start, end)
                if kind.base or score >= min_score and 1 not in span_mask[start:end]:
                    spans.append((kind.name, start, end, score, kind.base))
                    span_mask[start:end] = b"\1" * (end - start)
    return sorted(spans, key=lambda span: span[1])


def _redact(min_score: float, text: str | None) -> str | None:
    if text is None:
        return None
    parts, prev_end = [], 0
    for kind, start, end, *_ in _find_spans(min_score, text):
        if start >= prev_end:
            parts += [text[prev_end:start], f"<{kind}>"]
        prev_end = max(prev_end, end)
    return "".join(parts) + text[prev_end:]


def _prefilter_text() -> Column:
    """Null out texts with no digit or @ so they are not sent to Python. Every PII kind contains one or the other."""
    return when(text_or_empty().rlike("[0-9@]"), text_or_empty())


def find_personal_data(docs: DataFrame, min_score: float = 0.5) -> DataFrame:
    """Return ``doc_id`` and the PII ``spans`` (kind, start, end, score, base) for each row.

    Offsets are in code points, with exclusive ends. Matches of the same kind are leftmost and
    non-overlapping, and a base match that fails validation is dropped without backtracking. Spans with
    the same start follow the order of ``KINDS``.

    Null or empty text has no spans, and texts of any length are scanned in full in linear time. Results
    depend only on each row's text, so null ids, duplicate rows and extra columns have no effect.
    Empty input returns an empty DataFrame.
    """
    find_spans_udf = make_scalar_udf(partial(_find_spans, min_score), SPANS_SCHEMA)
    return docs.select(
        "doc_id", find_spans_udf(coalesce(_prefilter_text(), lit(""))).alias("spans")
    )


def redact_personal_data(docs: DataFrame, min_score: float = 0.5) -> DataFrame:
    """Replace each PII span in ``text`` with ``<kind>``. Overlapping spans are merged and nulls are preserved."""
    redact_udf = make_scalar_udf(partial(_redact, min_score), "string")
    return docs.withColumn("text", coalesce(redact_udf(_prefilter_text()), "text"))
