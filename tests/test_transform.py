"""Test the transformation of raw JSON into flat records. The malformed files and records are synthetic."""

import json
import re
from datetime import datetime

import pyarrow.parquet as pq
from hypothesis import given, settings
from hypothesis import strategies as st

from quotemill.ingest import audit
from quotemill.ingest.oversized import reparse_json
from quotemill.ingest.transform import transform
from quotemill.plans.ingest import json_snapshot_scan
from quotemill.schemas import REQUIRED_KEYS
from quotemill.sources.scratch import Scratch
from quotemill.sources.tables import table_path
from tests.samples import make_coin_record, create_landed_files_df, make_snapshot
from tests.support import collect_rows, values

BATCH_ID = "20250309_023000"
INVALID = "bad"

# Each case is (JSON literal, expected price, expected market cap).
NUMERIC_CAST_CASES = [
    ("12.9", 12.9, 12),
    ("-12.9", -12.9, -12),
    ("0.5", 0.5, 0),
    ("1.29e1", 12.9, 12),
    ("true", 1.0, 1),
    *(
        (empty, None, None)
        for empty in (
            "null",
            "0",
            "0.0",
            "-0.0",
            "0e5",
            "-0e0",
            "false",
            '""',
            "[ ]",
            "{}",
        )
    ),
    ('"0"', 0.0, 0),
    ('" +7 "', 7.0, 7),
    ('"12.9"', 12.9, INVALID),
    ('".5e1"', 5.0, INVALID),
    ("9223372036854775807", 2.0**63, 2**63 - 1),
    ("9223372036854775808", 2.0**63, INVALID),
    ("9.223372036854775808e18", 2.0**63, INVALID),
    ('"9223372036854775808"', 2.0**63, INVALID),
    *(
        (f'"{text}"', INVALID, INVALID)
        for text in (
            " ",
            "n/a",
            "1,204.50",
            "1d",
            "0x10",
            "NaN",
            "Infinity",
            "true",
            "[]",
        )
    ),
    ("[1]", INVALID, INVALID),
    ('{"usd": 1}', INVALID, INVALID),
]


def _make_listing_json(key: str) -> str:
    return (
        "["
        + ",".join(
            json.dumps(make_coin_record(**{key: "?"})).replace('"?"', text)
            for text, *_ in NUMERIC_CAST_CASES
        )
        + "]"
    )


def test_numeric_values_are_cast_or_record_is_rejected(spark):
    files_df = create_landed_files_df(
        spark,
        make_snapshot(BATCH_ID, 1, _make_listing_json("current_price")),
        make_snapshot(BATCH_ID, 2, _make_listing_json("market_cap")),
    )
    outcomes = {
        (row["page"], row["pos"]): row
        for row in collect_rows(transform(files_df).outcomes)
    }
    for pos, (text, price, cap) in enumerate(NUMERIC_CAST_CASES):
        for page, column, expected in (
            (1, "current_price", price),
            (2, "market_cap", cap),
        ):
            row = outcomes[page, pos]
            assert (
                INVALID if row["reason"] == "bad_number" else row[column]
            ) == expected, (text, column)


def _reference_cast(value: object, as_integer: bool) -> object:
    if not value:
        return None
    pattern = (
        r"[+-]?[0-9]+"
        if as_integer
        else r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
    )
    if isinstance(value, (list, dict)) or (
        isinstance(value, str) and not re.fullmatch(pattern, value.strip())
    ):
        return INVALID
    if not as_integer:
        return float(value)
    return int(value) if -(2**63) <= int(value) < 2**63 else INVALID


_JSON_VALUES = st.one_of(
    st.none()
    | st.booleans()
    | st.integers(-(2**70), 2**70)
    | st.floats(allow_nan=False, allow_infinity=False),
    st.text("0123456789.eE+- \t,_", max_size=8)
    | st.floats().map(repr)
    | st.text(max_size=3),
    st.lists(st.integers(), max_size=1)
    | st.dictionaries(st.text(max_size=2), st.none(), max_size=1),
)


@settings(max_examples=4, deadline=None, derandomize=True, database=None)
@given(st.lists(_JSON_VALUES, min_size=100, max_size=200))
def test_numeric_cast_matches_reference_for_any_json_value(spark, samples):
    column_by_page = {1: "current_price", 2: "market_cap"}
    snapshots = (
        make_snapshot(
            BATCH_ID, page, [make_coin_record(**{key: value}) for value in samples]
        )
        for page, key in column_by_page.items()
    )
    outcomes = collect_rows(
        transform(create_landed_files_df(spark, *snapshots)).outcomes
    )
    assert len(outcomes) == 2 * len(samples)
    for row in outcomes:
        value, key = samples[row["pos"]], column_by_page[row["page"]]
        assert (INVALID if row["reason"] else row[key]) == _reference_cast(
            value, key == "market_cap"
        ), (key, value)


def test_materialization_caps_codegen_method_size_at_jit_limit(spark, monkeypatch):
    conf_key = "spark.sql.codegen.hugeMethodLimit"
    original_keep = Scratch.keep
    limits = []
    monkeypatch.setattr(
        Scratch,
        "keep",
        lambda *args: limits.append(spark.conf.get(conf_key)) or original_keep(*args),
    )
    transformed = transform(
        create_landed_files_df(
            spark,
            make_snapshot(BATCH_ID, 1, _make_listing_json("market_cap")),
            make_snapshot(BATCH_ID, 2, "[1] x"),
        )
    )
    with Scratch(spark, "test") as scratch:
        assert values(transformed.kept_in(scratch).outcomes) == values(
            transformed.outcomes
        )
    assert limits == ["8000"] and spark.conf.get(conf_key, None) is None


def test_numeric_zeros_are_preserved_when_zero_as_null_is_disabled(spark):
    files_df = create_landed_files_df(
        spark,
        make_snapshot(
            BATCH_ID,
            1,
            [make_coin_record(price_change_24h=0, market_cap=0, ath=False, atl="")],
        ),
    )
    records_df = transform(files_df, zero_as_null=False).records
    assert values(records_df, "price_change_24h", "market_cap", "ath", "atl") == [
        (0.0, 0, None, None)
    ]


def test_reports_first_rejection_reason_and_keeps_valid_records(spark):
    elements = [
        None,
        [make_coin_record()],
        make_coin_record(without="ath", ATH=1, symbol=None),
        make_coin_record(symbol=None, ath="n/a"),
        make_coin_record(id=7, ath="n/a"),
        make_coin_record(ath=None, without="price_change_percentage_7d_in_currency"),
        *(make_coin_record(without=key) for key in REQUIRED_KEYS),
    ]
    transformed = transform(
        create_landed_files_df(spark, make_snapshot(BATCH_ID, 1, elements))
    )
    rejected = values(transformed.rejected, "pos", "coin_id", "reason", "element_json")
    assert [row[1:3] for row in rejected[:5]] == [
        ("unknown", "not_object"),
        ("unknown", "not_object"),
        ("alpha", "missing_key"),
        ("alpha", "bad_symbol"),
        ("unknown", "bad_number"),
    ]
    assert [row[2] for row in rejected[5:]] == ["missing_key"] * 16
    assert all(json.loads(text) == elements[pos] for pos, _, _, text in rejected)
    assert values(transformed.records, "pos") == [(5,)]


def test_string_fields_keep_their_text_and_duplicate_keys_use_last_value(spark):
    record = json.dumps(
        make_coin_record(
            id=7, symbol=" straße", name={"a": [1]}, ath_date=True, atl_date=None
        )
    )
    body = f'[{record[:-1]}, "current_price": 2}}]'
    records_df = transform(
        create_landed_files_df(
            spark,
            make_snapshot(BATCH_ID, 1, body),
            make_snapshot("20250230_000000", 1, body),
        )
    ).records
    field_values = values(
        records_df, "coin_id", "symbol", "name", "ath_date", "atl_date", "current_price"
    )
    assert set(field_values) == {("7", " STRASSE", '{"a":[1]}', "true", None, 2.0)}
    assert values(records_df, "extraction_timestamp") == [
        (datetime(2025, 3, 9, 2, 30),),
        (None,),
    ]


def test_file_must_contain_exactly_one_standard_json_value(spark):
    invalid_bodies = [
        "",
        " \n",
        "[1",
        "[1] x",
        "[1],[2]",
        "[1]]",
        "[1],2]",
        "[NaN]",
        "[1,]",
        "['a']",
        "[01]",
        '["\t"]',
    ]
    expected = {
        **dict.fromkeys(invalid_bodies, ("invalid_json", None, None, None)),
        **dict.fromkeys(
            ["null", "7", '"[]"', '{"error": []}'], ("not_array", None, None, None)
        ),
        " [\r\n] ": ("empty", 0, 0, 0),
        r'[{"id":"a"}, {"id":"a"}, {"id":"A]"}, {"id":1}, {}, null, [{"id":"b"}]]': (
            "ok",
            7,
            5,
            2,
        ),
    }
    files_df = create_landed_files_df(
        spark,
        *(make_snapshot(BATCH_ID, page, body) for page, body in enumerate(expected)),
    )
    audit_rows = values(
        audit.file_audit(files_df),
        "page",
        "status",
        "elements",
        "objects",
        "distinct_coins",
    )
    assert dict(zip(expected, (row[1:] for row in audit_rows))) == expected


def test_exceeding_parser_limits_drops_no_records(spark):
    extra_fields = [
        '"deep": ' + "[" * 30_000 + "]" * 30_000,
        '"long": ' + "7" * 1200,
        f'"{"k" * 60_000}": 1',
        '"ath": 1',
    ]
    record = json.dumps(make_coin_record(current_price=1.005, market_cap=2**53 + 1))
    bodies = [f"[{record}, {{{field}, {record[1:]}]" for field in extra_fields]
    session = spark.newSession()
    session.conf.set("spark.sql.variant.allowDuplicateKeys", "false")
    records_df = transform(
        create_landed_files_df(
            session,
            *(make_snapshot(BATCH_ID, page, body) for page, body in enumerate(bodies)),
        )
    ).records
    assert (
        values(records_df, "current_price", "market_cap", "ath")
        == [(1.005, 2**53 + 1, 10)] * 8
    )


@settings(max_examples=3000, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.sampled_from(
            [*"[[]]{},,: 1", '"a"', '"b":', '{"a":', "null", "-0.5e1", "[]"]
        ),
        max_size=9,
    )
)
def test_reparse_json_matches_standard_library(fragments):
    body = "".join(fragments)
    is_valid, elements = reparse_json(body)
    try:
        value = json.loads(body)
    except ValueError:
        assert not is_valid
    else:
        assert is_valid and (elements and list(map(json.loads, elements))) == (
            value if isinstance(value, list) else None
        )


def test_integers_are_reported_without_precision_loss(spark):
    numbers_df = audit.coerced_numbers(
        create_landed_files_df(
            spark, make_snapshot(BATCH_ID, 1, [make_coin_record(market_cap=2**53 + 1)])
        )
    )
    assert values(
        numbers_df.filter("field = 'market_cap'"), "number", "whole_number"
    ) == [(None, 9007199254740993)]


def test_schema_drift_counts_top_level_keys_using_last_value(spark):
    files_df = create_landed_files_df(
        spark,
        make_snapshot("b", 1, '[{"x": 1, "x": "1", "X": {"id": 1.5}}, 3]'),
        make_snapshot("a", 1, [{"x": ""}]),
    )
    assert values(audit.schema_drift(files_df)) == [
        ("X", "object", 1, 1, "b", "b", False),
        ("x", "string", 2, 2, "a", "b", False),
    ]


def test_landing_dir_scan_returns_every_element(spark, tables):
    expected = {}
    for file in pq.read_table(table_path(tables, "raw_snapshots")).to_pylist():
        try:
            content = json.loads(file["body"])
        except ValueError:
            continue
        if isinstance(content, list):
            expected |= {
                (file["batch_id"], file["page"], pos): element
                for pos, element in enumerate(content)
            }
    assert {
        row[:3]: json.loads(row[3]) for row in values(json_snapshot_scan(spark, tables))
    } == expected
