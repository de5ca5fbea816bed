"""Every address, number and secret in these tests is synthetic or a published test value."""

import random
import re
from hashlib import sha256

from quotemill.llm import queries
from quotemill.llm.pii import find_personal_data, redact_personal_data
from tests.llm.corpora import (
    create_documents_df,
    run_duckdb_query,
    make_edge_case_rows,
    create_documents_from_texts,
)
from tests.support import collect_rows, values


def _passes_luhn_check(digits: list[int]) -> bool:
    return (
        sum(
            int(c)
            for position, digit in enumerate(reversed(digits))
            for c in str(digit << position % 2)
        )
        % 10
        == 0
    )


_REFERENCE_RULES = {
    "email": (
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        lambda text, digits: True,
    ),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda text, digits: max(map(int, text.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda text, digits: 12 <= len(digits) <= 19 and _passes_luhn_check(digits),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda text, digits: 9 <= len(digits) <= 15),
}


def _find_reference_spans(text: str) -> list[tuple]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in _REFERENCE_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0], [int(digit) for digit in re.findall("[0-9]", match[0])])
    ]
    return sorted(spans, key=lambda span: span[1])


def _spans(spark, *texts: str) -> list[list[dict]]:
    rows = collect_rows(find_personal_data(create_documents_from_texts(spark, *texts)))
    return [row["spans"] for row in sorted(rows, key=lambda row: row["doc_id"])]


def test_base_spans_match_reference_rules(spark):
    rng = random.Random(12)
    fragments = [
        *"0129..  -+@_(é😀٣",
        "a",
        "x.org",
        "4111111111111111",
        "255.",
        "256.",
        "1.2.3",
        "+1 555 010",
        "00",
    ]
    samples = [
        "".join(rng.choices(fragments, k=rng.randint(0, 60))) for _ in range(3000)
    ]
    actual = [
        [(s["kind"], s["start"], s["end"]) for s in spans if s["base"]]
        for spans in _spans(spark, *samples)
    ]
    assert actual == [_find_reference_spans(sample) for sample in samples]
    assert {kind for spans in actual for kind, _, _ in spans} == set(_REFERENCE_RULES)


def test_extended_pii_types_require_valid_checksum_or_context(spark):
    cases = {
        "pay GB82 WEST 1234 5698 7654 32 now": [
            ("iban", "GB82 WEST 1234 5698 7654 32")
        ],
        "pay BE68 5390 0754 7034 EUR": [("iban", "BE68 5390 0754 7034")],
        "pay GB83 WEST 1234 5698 7654 32 now": [],
        "SSN 123-45-6789": [("ssn", "123-45-6789")],
        "part 123-45-6789": [],
        "SSN 666-45-6789": [],
        "call (202) 555-0143": [("local_phone", "(202) 555-0143")],
        "call +1 (202) 555-0143": [("phone", "+1 (202) 555-0143")],
        "from 2001:db8::8a2e:7334 at 10:30:15, std::add": [
            ("ipv6", "2001:db8::8a2e:7334")
        ],
        'api_key = "0123abcd4567ef89aa55"': [("secret", "0123abcd4567ef89aa55")],
        'digest = "0123abcd4567ef89aa55"': [],
        'token = "aaaaaaaaaaaaaaaaaaa1"': [],
    }
    spans_by_text = dict(zip(cases, _spans(spark, *cases)))
    actual = [
        [
            (span["kind"], text[span["start"] : span["end"]])
            for span in spans_by_text[text]
        ]
        for text in cases
    ]
    assert dict(zip(cases, actual)) == cases


def test_context_adjusts_score_without_dropping_base_spans(spark):
    spans_per_doc = _spans(
        spark, *(f"{word} 4111 1111 1111 1111" for word in ("Card", "see", "order"))
    )
    assert [span["score"] for (span,) in spans_per_doc] == [1.0, 0.65, 0.35]


def test_detects_pii_after_long_repetitive_prefix(spark):
    prefixes = [unit * 300_000 for unit in ("a", "1", "1 ", "a@", "f:")] + [
        "+1" + " " * 10**6,
        "0" * 5000 + ".1.1.999",
    ]
    spans_per_doc = _spans(spark, *(f"{prefix}, 😀 x@y.example" for prefix in prefixes))
    assert [[(s["kind"], s["start"]) for s in spans] for spans in spans_per_doc] == [
        [("email", len(prefix) + 4)] for prefix in prefixes
    ]


def test_redaction_merges_overlapping_spans_and_preserves_other_text(spark):
    docs = create_documents_from_texts(
        spark, "ж 10.0.0.1@x.example, 192.0.2.1.", None, "clean"
    )
    redacted = redact_personal_data(docs)
    assert redacted.columns == docs.columns
    assert values(redacted, "doc_id", "text") == [
        (0, "ж <email>, <ip>."),
        (1, None),
        (2, "clean"),
    ]


def test_edge_case_rows_and_empty_input_have_no_spans(spark):
    assert values(
        find_personal_data(create_documents_df(spark, make_edge_case_rows())), "spans"
    ) == [([],)] * len(make_edge_case_rows())
    assert _spans(spark) == []


def test_query_reports_base_spans(spark, given_dir):
    expected = []
    for row in run_duckdb_query(
        given_dir,
        "SELECT doc_id, coalesce(text, '') AS text FROM documents ORDER BY doc_id",
    ):
        spans = _find_reference_spans(row["text"])
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = [sum(span[0] == kind for span in spans) for kind in _REFERENCE_RULES]
        expected.append(
            (row["doc_id"], *counts, sha256(serialized_spans.encode()).hexdigest())
        )
    assert (
        values(queries.personal_data(spark, given_dir).drop("spans", "score"))
        == expected
    )
