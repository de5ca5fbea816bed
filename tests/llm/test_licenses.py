import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quotemill.llm import definitions, queries
from quotemill.llm.license_notices import NOTICES, PHRASES
from quotemill.llm.licenses import LicenseScanner, SuffixAutomaton
from tests.llm.corpora import (
    create_documents_df,
    run_duckdb_query,
    make_edge_case_rows,
    prose,
    create_documents_from_texts,
)
from tests.support import assert_same_rows, collect_rows, values


def _scan(
    spark, *texts: str | None, scanner: LicenseScanner = LicenseScanner()
) -> list[dict]:
    return sorted(
        collect_rows(scanner.scan(create_documents_from_texts(spark, *texts))),
        key=lambda row: row["doc_id"],
    )


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(st.lists(st.text("abc", max_size=12), max_size=4), st.text("abcd", max_size=25))
def test_matching_statistics_return_longest_match_ending_at_each_position(
    templates, text
):
    automaton = SuffixAutomaton(templates)
    expected = []
    for end in range(1, len(text) + 1):
        longest_match = next(
            (
                text[start:end]
                for start in range(end)
                if any(text[start:end] in template for template in templates)
            ),
            "",
        )
        end_positions = [
            (n, i)
            for n, template in enumerate(templates)
            for i in range(1, len(template) + 1)
            if template[:i].endswith(longest_match)
        ]
        expected += [(end, len(longest_match), end_positions)] if longest_match else []
    assert [
        (end, length, automaton.ends[state])
        for end, length, state in automaton.matching_statistics(text)
    ] == expected


def test_mentions_include_every_phrase_occurrence(spark):
    rng = random.Random(13)
    words = "gnu general public license apache mit cc by the under".split() + [
        "gnu general public"
    ]
    samples = [" ".join(rng.choices(words, k=40)).split() for _ in range(300)]
    expected = [
        [
            {"label": label, "start": start}
            for start in range(len(sample))
            for label, phrase in PHRASES
            if sample[start : start + len(phrase.split())] == phrase.split()
        ]
        for sample in samples
    ]
    assert [
        row["mentions"]
        for row in _scan(spark, *("-".join(sample).upper() for sample in samples))
    ] == expected


def test_each_notice_matches_only_its_own_license(spark):
    results = _scan(
        spark,
        *(f"Some opening. {notice_text} Some ending." for _, notice_text in NOTICES),
    )
    assert [
        [(span["label"], span["start"], span["coverage"]) for span in row["spans"]]
        for row in results
    ] == [[(label, 2, 1)] for label, _ in NOTICES]


def test_detects_short_notice_within_prefix_of_longer_notice(spark):
    (result,) = _scan(spark, "Licensed under the Apache License, Version 2.0. The end.")
    assert [
        (span["label"], span["start"], span["end"]) for span in result["spans"]
    ] == [("apache-2.0", 3, 8)]


def test_chains_matches_across_edits_but_not_large_gaps_or_reordering(spark):
    a, b, c = (" ".join(f"{prefix}{n}" for n in range(10)) for prefix in "abc")
    scanner = LicenseScanner(notices=[("own", f"{a} {b} {c}")])
    edited, gapped, reordered, repeated = _scan(
        spark,
        f"x {a} two words {c}",
        f"{a} {'x ' * 13} {b}",
        f"{c} {b} {a}",
        f"{a} {b} {c} {a} {b}",
        scanner=scanner,
    )
    assert [tuple(span.values()) for span in edited["spans"]] == [
        ("own", 1, 23, 0, 30, pytest.approx(2 / 3))
    ]
    assert gapped["spans"] == reordered["spans"] == []
    assert [(span["start"], span["end"]) for span in repeated["spans"]] == [
        (0, 30),
        (30, 50),
    ] and repeated["score"] == 1


def test_detects_mention_at_end_of_long_text(spark):
    (result,) = _scan(
        spark, prose(random.Random(14), 200_000) + " (MIT_License) émit license"
    )
    assert (result["mentions"], result["labels"], result["score"]) == (
        [{"label": "mit", "start": 200_000}],
        ["mit"],
        0.5,
    )


def test_edge_case_rows_and_empty_input_have_no_findings(spark):
    assert values(
        LicenseScanner().scan(create_documents_df(spark, make_edge_case_rows())),
        "labels",
        "score",
    ) == [([], 0)] * len(make_edge_case_rows())
    assert _scan(spark) == []


def test_query_matches_reference_sql_and_adds_labels(spark, given_dir):
    results = collect_rows(queries.license_findings(spark, given_dir))
    assert_same_rows(
        results,
        run_duckdb_query(given_dir, definitions.LICENSE_MENTIONS_SQL),
        ignore=["labels", "score"],
    )
    assert all(
        set(row["base_labels"].split(",")) - {""} <= set(row["labels"].split(","))
        for row in results
    )
    assert any(row["labels"] != row["base_labels"] for row in results)
