"""Test data builders. All coins, prices and malformed files are synthetic."""

import json
import random
import re
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from quotemill.marts.daily import daily_metrics
from quotemill.marts.staging import staged_prices
from quotemill.schemas import (
    HISTORY_SCHEMA,
    NUMBER_COLUMNS,
    PROCESSED_SCHEMA,
    SOURCE_KEYS,
    TABLE_SCHEMAS,
    TIME_COLUMNS,
    to_ddl,
)
from quotemill.sources.landing import LANDED_FILE_SCHEMA
from quotemill.sources.tables import table_path

START = datetime(2025, 1, 1)

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp_ntz": pa.timestamp("us"),
}


def make_timestamp(days: float = 0, **offset: float) -> datetime:
    """Return the timestamp at the given offset from ``START``."""
    return START + timedelta(days, **offset)


def to_arrow(rows: Sequence[dict], schema: Mapping[str, str]) -> pa.Table:
    arrays = {}
    for name, dtype in schema.items():
        values = [row.get(name) for row in rows]
        if dtype in _ARROW_TYPES:
            arrays[name] = pa.array(values, _ARROW_TYPES[dtype])
        else:
            precision, scale = map(int, re.findall(r"\d+", dtype))
            rounded = [
                None if value is None else round(Decimal(str(value)), scale)
                for value in values
            ]
            arrays[name] = pa.array(rounded, pa.decimal128(precision, scale))
    return pa.table(arrays)


def create_df(
    spark: SparkSession, rows: Sequence[dict], schema: Mapping[str, str]
) -> DataFrame:
    return spark.createDataFrame(to_arrow(rows, schema), to_ddl(schema))


def write_tables(data_dir: Path, **tables: Sequence[dict]) -> str:
    """Write every table as Parquet and return the directory path. Omitted tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            to_arrow(tables.get(name, []), schema), table_path(data_dir, name)
        )
    return str(data_dir)


def make_history_row(
    coin: str, timestamp: datetime | None, price: object, **values: object
) -> dict:
    """Build a price history row without an ID."""
    defaults = {
        "symbol": coin[:3],
        "name": coin.title(),
        "market_cap": 1000,
        "market_cap_rank": 1,
        "total_volume": 50,
    }
    return {
        "coin_id": coin,
        "extraction_timestamp": timestamp,
        "current_price": price,
        **defaults,
        **values,
    }


def assign_ids(rows: Iterable[dict], first_id: int = 1) -> list[dict]:
    return [{"id": row_id, **row} for row_id, row in enumerate(rows, first_id)]


def create_history_df(
    spark: SparkSession, rows: Iterable[dict], first_id: int = 1
) -> DataFrame:
    return create_df(spark, assign_ids(rows, first_id), HISTORY_SCHEMA)


def create_daily_metrics_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return daily_metrics(staged_prices(create_history_df(spark, rows)))


def make_daily_price_rows(coin: str, prices: Iterable[object]) -> list[dict]:
    """Build one history row per day, skipping days whose price is None."""
    return [
        make_history_row(coin, make_timestamp(day), price)
        for day, price in enumerate(prices)
        if price is not None
    ]


def make_coin_record(without: str = "", **values: object) -> dict:
    """Build a raw coin record in the source API format."""
    record = dict.fromkeys(SOURCE_KEYS.values(), 10) | {
        "id": "alpha",
        "symbol": "alp",
        "name": "Alpha",
    }
    record |= (
        dict.fromkeys(
            ["ath_date", "atl_date", "last_updated"], "2025-01-01T09:59:30.000Z"
        )
        | values
    )
    return {key: value for key, value in record.items() if key != without}


def make_snapshot(batch_id: str, page: int, payload: object) -> dict:
    """Build a landed file row. A string ``payload`` is stored as is; anything else becomes indented JSON."""
    body = payload if isinstance(payload, str) else json.dumps(payload, indent=2)
    return {
        "file_name": f"{batch_id}_p{page}.json",
        "batch_id": batch_id,
        "page": page,
        "landed_at": START,
        "body": body,
    }


def create_landed_files_df(spark: SparkSession, *snapshots: dict) -> DataFrame:
    return create_df(spark, snapshots, LANDED_FILE_SCHEMA)


def processed(batch_id: str, pos: int, **values: object) -> dict:
    """Build a transformed record as input for the load step."""
    record = {name: make_coin_record()[key] for name, key in SOURCE_KEYS.items()}
    return {
        **record,
        "batch_id": batch_id,
        "page": 1,
        "pos": pos,
        "extraction_timestamp": "2025-01-01T10:00:00",
        **values,
    }


def create_processed_df(spark: SparkSession, *records: dict) -> DataFrame:
    return create_df(spark, records, PROCESSED_SCHEMA)


def make_request_log_row(
    batch_id: str, page: int, attempt: int, status: int | None, payload: object
) -> dict:
    """Build a request log row for one attempt."""
    body = (
        payload if payload is None or isinstance(payload, str) else json.dumps(payload)
    )
    return {
        "batch_id": batch_id,
        "page": page,
        "attempt": attempt,
        "requested_at": START,
        "http_status": status,
        "body": body,
    }


def _generate_edge_case_history(
    rng: random.Random, first_day: int, days: int
) -> list[dict]:
    """Generate history with ties, gaps, duplicates, nulls and extreme values; the hot key has over a third of rows."""
    coins = ["hot", "Hot", "hot ", "ж", "😀", "ｚ", *(f"coin-{i}" for i in range(10))]
    rows = []
    for coin_index, coin in enumerate(coins):
        price = 100.0
        for day in range(first_day, first_day + days):
            for _ in range(
                0
                if day % 17 == 5
                else 12 if coin == "hot" else rng.choice([0, 1, 1, 1, 1, 1, 1, 2, 2])
            ):
                price = round(
                    price * rng.choice([1, 1, 1.002, 0.997, 1.01, 0.99, 1.1, 0.9]), 2
                )
                timestamp = make_timestamp(
                    day,
                    hours=rng.choice([0, 2, 2.5, rng.randrange(24)]),
                    microseconds=rng.choice([0, 0, 1, -1]),
                )
                row = make_history_row(
                    coin,
                    timestamp,
                    price * rng.choice([1] * 30 + [0, -1, 3, 0.25]),
                    symbol=rng.choice([coin] * 20 + [coin.upper(), "straße", " x"]),
                    name=rng.choice([coin] * 30 + ["", 'a "b"\t']),
                    market_cap=rng.choice(
                        [
                            0,
                            -5,
                            1000,
                            1000,
                            int(price * 10),
                            3**coin_index,
                            4**coin_index,
                            2**63 - 1,
                        ]
                    ),
                    market_cap_rank=rng.choice([1, 1, 10, 11, 50, 51, 200, 201]),
                    total_volume=rng.choice(
                        [
                            0,
                            -1,
                            10,
                            10.01,
                            10.02,
                            30,
                            30.02,
                            31,
                            "999999999999999999.99",
                        ]
                    ),
                    price_change_24h=rng.choice([0, -1.5, 2]),
                    price_change_percentage_24h=rng.choice(
                        [10, 9.9999, 5, 1, 0, -0.001, 0.125, -5, -10, -10.0001, -30]
                    ),
                    price_change_percentage_7d=rng.choice([1, 2, "999999.9999"]),
                    circulating_supply=rng.choice(
                        [10, 10, 10, 10.1, 10.5, 9.9, 0, "1000000000000000.01"]
                    ),
                    total_supply=rng.choice([10, 20, 0, -1]),
                    ath=rng.choice([0, -1, 110, price]),
                    atl=rng.choice([0, -1, 90, price]),
                    ath_date=datetime(1500, 1, 1),
                    atl_date=datetime(2025, 3, 9, 2, 30),
                    last_updated=rng.choice(
                        [
                            make_timestamp(day),
                            make_timestamp(first_day),
                            timestamp - timedelta(hours=1),
                            timestamp + timedelta(seconds=1.5),
                        ]
                    ),
                    created_at=timestamp + timedelta(hours=rng.choice([0, 1, 50])),
                    batch_id=f"{make_timestamp(day):%Y%m%d}_000000",
                )
                row |= {
                    column: None
                    for column in (*NUMBER_COLUMNS, *TIME_COLUMNS, "batch_id")
                    if rng.random() < 0.03
                }
                rows += [
                    row,
                    *[{**row, "current_price": rng.choice([price, None, 7])}]
                    * (rng.random() < 0.08),
                ]
    rng.shuffle(rows)
    return rows


def write_edge_case_tables(data_dir: Path, seed: int = 0) -> str:
    """Write tables of edge-case rows. The date range includes the start of daylight saving time in New York."""
    rng = random.Random(seed)
    history = assign_ids(_generate_edge_case_history(rng, first_day=30, days=50))
    reloaded_rows = [
        {**row, "id": 9000 + row["id"], "current_price": 3} for row in history[:20]
    ]
    increment = assign_ids(
        [
            *_generate_edge_case_history(rng, 78, 3),
            make_history_row("new", make_timestamp(39), 1),
            make_history_row("hot", None, 2),
        ],
        5000,
    )
    corrupted_rows = [
        {**row, column: rng.choice([None, history[0][column]])}
        for row in history[:60]
        for column in [rng.choice(list(HISTORY_SCHEMA))]
    ]

    edge_case_records = [
        make_coin_record(
            current_price=1.005,
            market_cap=12.9,
            total_volume="1.005",
            ath=0,
            atl="0",
            total_supply=True,
        ),
        make_coin_record(
            id="ж",
            symbol="straße",
            last_updated="2025-03-09 02:30:00+02:00",
            ath_date="2025-01-01",
        ),
        make_coin_record(
            current_price=2,
            without="price_change_percentage_7d_in_currency",
            roi={"a": ["]"]},
        ),
        make_coin_record(
            id="beta",
            market_cap="",
            ath=[],
            atl={},
            total_volume=False,
            current_price=None,
        ),
        make_coin_record(without="ath"),
        make_coin_record(id=None, symbol=7),
        make_coin_record(market_cap="12.9"),
        None,
        ["x"],
    ]
    pages = {
        ("20250309_023000", 1): edge_case_records,
        ("20250309_023000", 2): [make_coin_record(current_price=3)],
        ("20250310_000000", 1): [make_coin_record(), make_coin_record(name=None)],
        ("20250310_000000", 2): [make_coin_record()],
        ("20250311_000000", 1): '[{"id": "cut',
        ("20250311_000000", 2): [make_coin_record()],
        ("20250312_000000", 1): [],
        ("20250313_000000", 1): {"error": "busy"},
        ("20250313_000000", 2): "",
        ("20250230_000000", 7): [make_coin_record()],
        ("by hand: a+b/é 100%", 1): [make_coin_record(id="gamma")],
    }
    responses = [
        make_request_log_row(batch_id, page, 2, 200, payload)
        for (batch_id, page), payload in pages.items()
    ]
    responses += [
        make_request_log_row(batch_id, page, 1, rng.choice([None, 429, 503]), [])
        for batch_id, page in pages
    ]
    responses += [
        make_request_log_row("20250313_000000", 1, 4, 200, []),
        make_request_log_row("20250312_000000", 1, 3, 200, edge_case_records),
    ]
    processed_records = [
        *[
            processed(
                "20250301_000000",
                3,
                current_price=4e-9,
                total_volume=1.005,
                ath_date="2025-01-01",
            )
        ]
        * 2,
        processed(
            "20250301_000000",
            0,
            page=2,
            name="",
            last_updated="2025-03-09T02:30:00.5-05:00",
        ),
        processed("20250401_000000", 0),
        processed(
            "20250401_000000",
            1,
            symbol="x" * 11,
            price_change_percentage_7d=999999.99996,
            atl_date="",
        ),
        processed(
            "20250402_000000",
            1,
            coin_id=None,
            market_cap_rank=2**31,
            last_updated="2025-02-30",
        ),
        processed("007", 5),
    ]
    return write_tables(
        data_dir,
        price_history=history,
        history_increment=increment + reloaded_rows,
        history_export=history[30:400]
        + history[390:400]
        + corrupted_rows
        + increment[:5],
        raw_snapshots=[
            make_snapshot(batch_id, page, payload)
            for (batch_id, page), payload in pages.items()
        ],
        api_responses=[
            {**row, "response_id": i, "elapsed_ms": i or None}
            for i, row in enumerate(responses)
        ],
        processed_records=processed_records,
    )
