"""Per-coin performance and risk metrics computed from daily closes."""

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, struct, when, zeroifnull

from quotemill.functions.decimals import percent_change, ratio_sort_key
from quotemill.functions.times import week_start
from quotemill.marts.prices import (
    COIN_DAILY_WINDOW,
    get_daily_closes,
    day_range_window,
    with_returns,
)
from quotemill.operators.walks import map_short_series


def period_performance(daily: DataFrame) -> DataFrame:
    """Compute each coin's first, last, highest and lowest close and its return, per week and per month."""
    periods_sql = "stack(2, 'week', week, 'month', trunc(extract_date, 'month')) as (period_type, period_start)"
    return (
        get_daily_closes(daily)
        .withColumn("week", week_start("extract_date"))
        .selectExpr("*", periods_sql)
        .groupBy("coin_id", "period_type", "period_start")
        .agg(
            expr("count(*) as days"),
            expr("min_by(close_price, extract_date) as first_close"),
            expr("max_by(close_price, extract_date) as last_close"),
            expr("max(close_price) as high_close"),
            expr("min(close_price) as low_close"),
        )
        .withColumn("return_pct", percent_change("last_close", "first_close"))
    )


def rolling_stats(daily: DataFrame) -> DataFrame:
    """Compute daily returns, plus moving averages and volatility over trailing calendar-day windows."""
    window_7d = day_range_window(-6, 0)
    window_30d = day_range_window(-29, 0)
    return with_returns(
        get_daily_closes(daily, "double(current_price) as close")
    ).selectExpr(
        "coin_id",
        "extract_date",
        "close_price",
        "daily_return",
        f"avg(close) over {window_7d} as avg_7d",
        f"avg(close) over {window_30d} as avg_30d",
        f"count(daily_return) over {window_30d} as returns_30d",
        f"stddev_samp(daily_return) over {window_30d} as volatility_30d",
    )


def max_drawdown(daily: DataFrame) -> DataFrame:
    """Compute each coin's maximum drawdown with its peak, trough and recovery dates."""
    running_peaks = get_daily_closes(daily).selectExpr(
        "*", f"max(close_price) over ({COIN_DAILY_WINDOW}) as peak_price"
    )
    drawdown = struct(
        ratio_sort_key("close_price", "peak_price").alias("depth"),
        expr("extract_date as trough_date"),
        expr("close_price as trough_price"),
        "peak_price",
    )
    worst_drawdown = F.min(when(expr("close_price < peak_price"), drawdown)).over(
        Window.partitionBy("coin_id")
    )
    closes_with_drawdown = running_peaks.withColumn("worst", worst_drawdown).select(
        "coin_id", "extract_date", "close_price", "worst.*"
    )
    recovery_condition = "close_price >= peak_price and extract_date > trough_date"
    coin_drawdowns = closes_with_drawdown.groupBy(
        "coin_id", "peak_price", "trough_date", "trough_price"
    ).agg(
        expr("min(extract_date) filter (where close_price = peak_price) as peak_date"),
        expr(f"min(extract_date) filter (where {recovery_condition}) as recovery_date"),
    )
    drawdown_pct = zeroifnull(percent_change("trough_price", "peak_price")).alias(
        "max_drawdown_pct"
    )
    return coin_drawdowns.select(
        "coin_id",
        drawdown_pct,
        "peak_date",
        "peak_price",
        "trough_date",
        "trough_price",
        "recovery_date",
    )


def _compute_trend_indicators(frame: pd.DataFrame) -> pd.DataFrame:
    by_coin = frame.groupby("coin_id", sort=False)

    def compute_ema(column: str, alpha: float) -> pd.Series:
        return by_coin[column].ewm(alpha=alpha, adjust=False).mean().droplevel(0)

    avg_gain = compute_ema("gain", 1 / 14)
    avg_loss = compute_ema("loss", 1 / 14)
    return frame[["coin_id", "extract_date", "close_price"]].assign(
        ema_12=compute_ema("close", 2 / 13),
        ema_26=compute_ema("close", 2 / 27),
        rsi_14=100 * (avg_gain / (avg_gain + avg_loss)),
    )


def exponential_trend(daily: DataFrame) -> DataFrame:
    """Compute the 12- and 26-day exponential moving averages and the 14-day RSI for each daily close."""
    price_changes = get_daily_closes(daily).selectExpr(
        "*",
        f"double(close_price - lag(close_price) over ({COIN_DAILY_WINDOW})) as step",
    )
    indicator_inputs = price_changes.selectExpr(
        "* except (step)",
        "double(close_price) as close",
        "(abs(step) + step) / 2 as gain",
        "(abs(step) - step) / 2 as loss",
    )
    schema = "coin_id string, extract_date date, close_price decimal(20,8), ema_12 double, ema_26 double, rsi_14 double"
    return map_short_series(
        indicator_inputs, "coin_id", "extract_date", _compute_trend_indicators, schema
    )
