"""Maintain a table of each coin's current quote. Late-arriving rows never overwrite newer quotes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from quotemill.marts.daily import NEWEST_FIRST
from quotemill.marts.prices import filter_valid_prices
from quotemill.marts.staging import upper_symbol
from quotemill.operators.ranking import first_per_group
from quotemill.schemas import HISTORY_SCHEMA, to_ddl
from quotemill.sources.merged import MergedTable

_QUOTE_COLUMNS = (
    "coin_id",
    "id",
    "symbol",
    "name",
    "current_price",
    "market_cap",
    "market_cap_rank",
    "extraction_timestamp",
)

# An upsert rewrites only the buckets that contain incoming coins.
_BUCKET_EXPR = "int(pmod(xxhash64(coin_id), 16)) as bucket"


def quote_table(spark: SparkSession, path: str) -> MergedTable:
    """Return the current quotes table at ``path``."""
    columns = {name: HISTORY_SCHEMA[name] for name in _QUOTE_COLUMNS} | {
        "action": "string",
        "bucket": "int",
    }
    return MergedTable(spark, path, StructType.fromDDL(to_ddl(columns)), "bucket")


def read_quotes(table: MergedTable) -> DataFrame:
    """Read the current quotes. ``action`` indicates whether the last upsert inserted, updated or kept each row."""
    version = table.published()
    unchanged = version.read_last_write(others=True).selectExpr(
        *_QUOTE_COLUMNS, "'kept' as action"
    )
    return version.read_last_write().drop("bucket").union(unchanged)


def rebuild_quotes(table: MergedTable, history: DataFrame) -> None:
    """Rebuild the table from the full history."""
    table.rebuild(_latest_quotes(history).selectExpr("*", "'kept' as action"))


def upsert_quotes(table: MergedTable, rows: DataFrame) -> None:
    """Upsert history rows into the table. If interrupted, either the old or the new version remains readable."""
    table.merge(_latest_quotes(rows), _newer_quotes)


def _latest_quotes(rows: DataFrame) -> DataFrame:
    return upper_symbol(
        first_per_group(
            filter_valid_prices(rows).selectExpr(*_QUOTE_COLUMNS, _BUCKET_EXPR),
            ["coin_id"],
            NEWEST_FIRST,
        )
    )


def _newer_quotes(stored: DataFrame, arrived: DataFrame) -> DataFrame:
    quote_sql = f"struct({', '.join(_QUOTE_COLUMNS)})"
    old = stored.selectExpr("coin_id", f"{quote_sql} as old")
    new = arrived.selectExpr("coin_id", f"{quote_sql} as new")
    action_sql = """
        case
            when old is null then 'inserted'
            when (new.extraction_timestamp, new.id) > (old.extraction_timestamp, old.id) then 'updated'
            else 'kept'
        end as action"""
    with_action = old.join(new, "coin_id", "full").selectExpr("*", action_sql)
    merged = with_action.selectExpr(
        "if(action = 'kept', old, new) as quote", "action", _BUCKET_EXPR
    )
    return merged.select("quote.*", "action", "bucket")
