"""Test named queries against their reference SQL definitions and expected schemas."""

from configparser import ConfigParser
from pathlib import Path

import pytest

from quotemill.plans.catalog import get_named_queries
from quotemill.plans.definitions import has_definition
from tests.support import assert_same_rows, collect_rows, run_sql_definition

QUERIES = get_named_queries()

# Queries with columns that depend on the clock, storage or model fitting: (reference SQL, columns to ignore).
PARTIAL_SQL_DEFINITIONS = {
    "load_history": ("records_of_valid_batches", ["id", "created_at"]),
    "stream_ingest": ("records_of_valid_files", ["id", "created_at"]),
    "hourly_ingest": ("ingested_runs", ["load_timestamp"]),
    "quarantine_reload": ("corrected_records", ["id"]),
    "top_performers": ("union_leaderboards", ["created_at"]),
    "history_compaction": ("history_days", ["files"]),
    "coin_segments": ("coin_features", ["segment"]),
}
SQL_DEFINITIONS = {
    name: (name, []) for name in QUERIES if has_definition(name)
} | PARTIAL_SQL_DEFINITIONS

_schema_config = ConfigParser()
_schema_config.read(Path(__file__).with_name("result_columns.ini"))
EXPECTED_COLUMNS = {
    name: " ".join(columns.split())
    for name, columns in _schema_config["columns"].items()
}

# Coin prices in the edge-case tables are uncorrelated.
EMPTY_ON_EDGE_CASE_DATA = ["correlated_pairs"]

SLICED_QUERIES = [
    "bad_price_ticks",
    "coin_identity_history",
    "daily_candles",
    "market_dominance",
    "prices_in_lead_coin",
    "record_breaks",
    "reported_change_check",
]


def _assert_declared_columns(name, result_df):
    actual_schema = ", ".join(f"{column} {dtype}" for column, dtype in result_df.dtypes)
    assert actual_schema == EXPECTED_COLUMNS.get(name, actual_schema)


@pytest.mark.parametrize(
    "name", sorted(EXPECTED_COLUMNS.keys() - SQL_DEFINITIONS.keys())
)
def test_query_without_sql_definition_preserves_schema_on_empty_tables(
    spark, empty_dir, name
):
    _assert_declared_columns(name, QUERIES[name](spark, empty_dir))


@pytest.mark.parametrize("name", SLICED_QUERIES)
def test_slicing_long_series_preserves_results(spark, irregular_dir, thin_slices, name):
    expected = run_sql_definition(irregular_dir, name)
    assert expected
    assert_same_rows(collect_rows(QUERIES[name](spark, irregular_dir)), expected)
