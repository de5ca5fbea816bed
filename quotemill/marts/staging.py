"""Staging model: the cleaned price history used by all analytics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.schemas import STAGED_SCHEMA

REQUIRED_COLUMNS = ("current_price", "name", "symbol")
POSITIVE_COLUMNS = ("current_price", "market_cap", "circulating_supply", "total_supply")
NON_NEGATIVE_COLUMNS = ("total_volume",)


def _not_null_predicate(required: Sequence[str]) -> str:
    return " and ".join(f"{name} is not null" for name in required)


def _range_check_exprs(
    positive: Sequence[str], non_negative: Sequence[str]
) -> dict[str, str]:
    conditions = {
        **dict.fromkeys(positive, "> 0"),
        **dict.fromkeys(non_negative, ">= 0"),
    }
    return {
        name: f"if({name} {condition}, {name}, null)"
        for name, condition in conditions.items()
    }


def filter_required(
    df: DataFrame, required: Sequence[str] = REQUIRED_COLUMNS
) -> DataFrame:
    """Drop rows with a null in any required column."""
    return df.filter(_not_null_predicate(required))


def null_out_of_range(
    df: DataFrame,
    positive: Sequence[str] = POSITIVE_COLUMNS,
    non_negative: Sequence[str] = NON_NEGATIVE_COLUMNS,
) -> DataFrame:
    """Replace out-of-range values with null without dropping rows."""
    return df.withColumns(
        {
            name: F.expr(expr)
            for name, expr in _range_check_exprs(positive, non_negative).items()
        }
    )


def upper_symbol(df: DataFrame) -> DataFrame:
    """Uppercase the ticker symbol using full Unicode case mapping, without trimming it."""
    return df.withColumn("symbol", F.expr("upper(symbol)"))


def clean_prices(
    df: DataFrame, required: Sequence[str] = REQUIRED_COLUMNS
) -> DataFrame:
    """Apply all cleaning steps. The null filter runs first, so rows with a non-positive price are kept with a null price."""
    return upper_symbol(null_out_of_range(filter_required(df, required)))


def staged_prices(history: DataFrame) -> DataFrame:
    """Return the cleaned history with the columns of ``STAGED_SCHEMA``."""
    return clean_prices(history.selectExpr(*STAGED_SCHEMA))


def build_staging_sql(history_table: str) -> str:
    """Return the SQL equivalent of ``staged_prices`` on ``history_table``, for use in a persistent view."""
    cleaning_exprs = _range_check_exprs(POSITIVE_COLUMNS, NON_NEGATIVE_COLUMNS) | {
        "symbol": "upper(symbol)"
    }
    columns = ", ".join(
        f"{cleaning_exprs.get(name, name)} as {name}" for name in STAGED_SCHEMA
    )
    return f"select {columns} from {history_table} where {_not_null_predicate(REQUIRED_COLUMNS)}"
