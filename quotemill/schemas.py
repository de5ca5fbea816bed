"""Schemas of all stored tables, as ordered ``name -> Spark SQL type`` mappings."""

from collections.abc import Mapping

# A single observation of a coin, using the history table's data types.
OBSERVATION_SCHEMA = {
    "coin_id": "string",
    "symbol": "string",
    "name": "string",
    "current_price": "decimal(20,8)",
    "market_cap": "bigint",
    "market_cap_rank": "int",
    "total_volume": "decimal(20,2)",
    "price_change_24h": "decimal(20,8)",
    "price_change_percentage_24h": "decimal(10,4)",
    "price_change_percentage_7d": "decimal(10,4)",
    "circulating_supply": "decimal(25,2)",
    "total_supply": "decimal(25,2)",
    "ath": "decimal(20,8)",
    "ath_date": "timestamp_ntz",
    "atl": "decimal(20,8)",
    "atl_date": "timestamp_ntz",
    "last_updated": "timestamp_ntz",
    "extraction_timestamp": "timestamp_ntz",
}

# Maximum label lengths in the history table, in code points. Labels must not be null.
LABEL_MAX_LENGTHS = {"coin_id": 100, "symbol": 10, "name": 100}

TIME_COLUMNS = [
    name for name, dtype in OBSERVATION_SCHEMA.items() if dtype == "timestamp_ntz"
]
NUMBER_COLUMNS = [
    name
    for name in OBSERVATION_SCHEMA
    if name not in (*LABEL_MAX_LENGTHS, *TIME_COLUMNS)
]
INTEGER_COLUMNS = ["market_cap", "market_cap_rank"]

# Maps each column to its source JSON key. Only the seven-day change is optional.
SOURCE_KEYS = {
    name: name for name in OBSERVATION_SCHEMA if name != "extraction_timestamp"
} | {
    "coin_id": "id",
    "price_change_percentage_7d": "price_change_percentage_7d_in_currency",
}
REQUIRED_KEYS = [
    key for name, key in SOURCE_KEYS.items() if name != "price_change_percentage_7d"
]

# A record's position in the source listing: batch, page and index within the page.
RECORD_POSITION_SCHEMA = {"batch_id": "string", "page": "int", "pos": "int"}

STAGED_SCHEMA = {"id": "bigint", **OBSERVATION_SCHEMA, "created_at": "timestamp_ntz"}
HISTORY_SCHEMA = {**STAGED_SCHEMA, "batch_id": "string"}
LOADED_SCHEMA = {**RECORD_POSITION_SCHEMA, **STAGED_SCHEMA}

# Transformed but not yet validated: numbers are unrounded and timestamps are still strings.
PROCESSED_SCHEMA = {
    **RECORD_POSITION_SCHEMA,
    **dict.fromkeys(OBSERVATION_SCHEMA, "string"),
    **dict.fromkeys(NUMBER_COLUMNS, "double"),
    **dict.fromkeys(INTEGER_COLUMNS, "bigint"),
}

REQUEST_LOG_SCHEMA = {
    "response_id": "bigint",
    "batch_id": "string",
    "page": "int",
    "attempt": "int",
    "requested_at": "timestamp_ntz",
    "elapsed_ms": "int",
    "http_status": "int",
    "body": "string",
}

SNAPSHOT_ARCHIVE_SCHEMA = {
    "file_name": "string",
    "batch_id": "string",
    "page": "int",
    "landed_at": "timestamp_ntz",
    "body": "string",
}

CORRECTION_SCHEMA = {"correction_id": "bigint", **PROCESSED_SCHEMA}

# Prices that predate the history table.
PRICE_ARCHIVE_SCHEMA = {
    name: HISTORY_SCHEMA[name]
    for name in ("id", "coin_id", "current_price", "extraction_timestamp")
}

# The tables in a data folder, each stored as ``<name>.parquet``.
TABLE_SCHEMAS = {
    "api_responses": REQUEST_LOG_SCHEMA,
    "raw_snapshots": SNAPSHOT_ARCHIVE_SCHEMA,
    "processed_records": PROCESSED_SCHEMA,
    "price_history": HISTORY_SCHEMA,
    "history_increment": HISTORY_SCHEMA,
    "history_export": HISTORY_SCHEMA,
    "record_corrections": CORRECTION_SCHEMA,
    "price_archive": PRICE_ARCHIVE_SCHEMA,
}


def to_ddl(schema: Mapping[str, str]) -> str:
    """Convert a schema mapping to a DDL string for Spark readers."""
    return ", ".join(f"{name} {dtype}" for name, dtype in schema.items())
