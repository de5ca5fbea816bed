"""Price series shared across analytics: quotes, daily closes and daily returns."""

from math import inf

from pyspark.sql import DataFrame

from quotemill.functions.times import epoch_micros
from quotemill.marts.daily import (
    COIN_DAY_KEY,
    NEWEST_FIRST,
    drop_null_dates,
    with_extract_date,
)
from quotemill.operators.ranking import first_per_group
from quotemill.operators.sections import stacked
from quotemill.operators.series import Slicing, deduplicate_series
from quotemill.schemas import PRICE_ARCHIVE_SCHEMA

# Each coin's daily rows in date order. Partition size is bounded by the number of days, so a plain window is safe.
COIN_DAILY_WINDOW = "partition by coin_id order by extract_date"


def day_range_window(start: int, end: int) -> str:
    """Return a per-coin SQL range window from ``start`` to ``end`` calendar days relative to the current row."""
    bounds = (
        f"{abs(days)} {'preceding' if days < 0 else 'following'}"
        for days in (start, end)
    )
    return f"({COIN_DAILY_WINDOW} range between {' and '.join(bounds)})"


def filter_valid_prices(history: DataFrame) -> DataFrame:
    """Keep rows with a positive price and a non-null extraction timestamp."""
    return history.filter("current_price > 0 and extraction_timestamp is not null")


def with_extraction_micros(df: DataFrame) -> DataFrame:
    """Add ``moment``, the extraction timestamp in epoch microseconds."""
    return df.withColumn("moment", epoch_micros("extraction_timestamp"))


def prepare_quote_series(
    history: DataFrame, max_rows: float = inf
) -> tuple[DataFrame, Slicing]:
    """Return valid quotes deduplicated by coin and ``moment``, keeping the latest load, and their window slicing."""
    quotes = with_extraction_micros(filter_valid_prices(history))
    slicing = Slicing.measure(quotes, "coin_id", "moment", max_rows)
    return deduplicate_series(quotes, slicing, "id"), slicing


def get_daily_closes(daily: DataFrame, *columns: str) -> DataFrame:
    """Return the ``close_price`` per coin and day, omitting days whose last price was not positive."""
    valid_closes = drop_null_dates(daily).filter("current_price is not null")
    return valid_closes.selectExpr(
        "coin_id", "extract_date", "current_price as close_price", *columns
    )


def merge_daily_closes(*tables: DataFrame) -> DataFrame:
    """Merge the daily closes of several price tables into one series. Later tables take precedence on overlap."""
    combined = stacked(
        table.selectExpr(*PRICE_ARCHIVE_SCHEMA, f"{index} as origin")
        for index, table in enumerate(tables)
    )
    non_null_prices = drop_null_dates(with_extract_date(combined)).filter(
        "current_price is not null"
    )
    valid_closes = first_per_group(
        non_null_prices, [*COIN_DAY_KEY, "origin"], NEWEST_FIRST
    ).filter("current_price > 0")
    is_last = f"not lead(extract_date) over ({COIN_DAILY_WINDOW}, origin) <=> extract_date as is_last"
    return get_daily_closes(valid_closes.selectExpr("*", is_last).filter("is_last"))


def with_returns(closes: DataFrame, *columns: str) -> DataFrame:
    """Add ``daily_return``, plus the previous calendar day's close and ``columns`` as ``previous_<column>``.

    Uses decimal division so that equal price ratios produce identical returns.
    """
    is_consecutive = (
        f"datediff(extract_date, lag(extract_date) over ({COIN_DAILY_WINDOW})) = 1"
    )
    lag_exprs = (
        f"if({is_consecutive}, lag({name}) over ({COIN_DAILY_WINDOW}), null) as previous_{name}"
        for name in ("close_price", *columns)
    )
    return_expr = "double((close_price - previous_close_price) / previous_close_price) as daily_return"
    return closes.selectExpr("*", *lag_exprs).selectExpr("*", return_expr)


def compute_daily_returns(daily: DataFrame, *columns: str) -> DataFrame:
    """Compute ``daily_return`` and ``previous_<column>`` per coin and day, omitting days with no prior-day close."""
    returns = with_returns(get_daily_closes(daily, *columns), *columns).filter(
        "previous_close_price is not null"
    )
    return returns.selectExpr(
        "coin_id",
        "extract_date",
        "daily_return",
        *(f"previous_{name}" for name in columns),
    )
