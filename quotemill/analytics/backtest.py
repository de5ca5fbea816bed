"""Backtests of moving-average trading strategies."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lag, when

from quotemill.marts.prices import COIN_DAILY_WINDOW

_STEP_WINDOW = "partition by coin_id order by step"
_STRATEGY_KEY = ("coin_id", "fast", "slow")


def crossover_backtest(
    closes: DataFrame,
    fasts: Sequence[int] = (5, 10, 20),
    slows: Sequence[int] = (30, 50, 100, 200),
    cost: float = 0.001,
) -> DataFrame:
    """Return the trade count, final and lowest portfolio value, and buy-and-hold value per coin and strategy.

    The portfolio starts with 1 in cash. After each close it holds the coin if the moving average of the last
    ``fast`` closes exceeds that of the last ``slow``, and cash otherwise. Each trade costs the fraction ``cost``
    of its value. Averages are compared exactly, using differences of a cumulative decimal sum. All strategies
    share a single shuffle by coin.
    """
    cumulative_df = closes.selectExpr(
        "coin_id",
        "close_price",
        f"row_number() over ({COIN_DAILY_WINDOW}) as step",
        f"double(close_price) / double(lag(close_price) over ({COIN_DAILY_WINDOW})) as move",
        f"sum(close_price) over ({COIN_DAILY_WINDOW}) as total",
    )
    rolling_sums = (
        f"total - lag(total, {n}, 0) over ({_STEP_WINDOW}) as sum_{n}"
        for n in sorted({*fasts, *slows})
    )
    signals = (
        f"struct({fast} as fast, {slow} as slow, step >= {slow} and sum_{fast} * {slow} > sum_{slow} * {fast} as holds)"
        for fast, slow in product(fasts, slows)
    )
    strategy_window = Window.partitionBy(*_STRATEGY_KEY).orderBy("step")
    was_holding = lag("holds", default=False).over(strategy_window)
    portfolios_df = (
        cumulative_df.selectExpr("*", *rolling_sums)
        .selectExpr(
            "coin_id",
            "step",
            "double(close_price) as price",
            "move",
            f"inline(array({', '.join(signals)}))",
        )
        .withColumns(
            {
                "trades": col("holds") != was_holding,
                "move": when(was_holding, col("move")).otherwise(1.0),
            }
        )
        .withColumn(
            "value",
            F.product(expr(f"move * if(trades, {1 - cost}D, 1)")).over(strategy_window),
        )
    )
    return portfolios_df.groupBy(*_STRATEGY_KEY).agg(
        expr("count_if(trades) as trades"),
        expr("max_by(value, step) as final_value"),
        expr("min(value) as lowest_value"),
        expr("max_by(price, step) / min_by(price, step) as hold_value"),
    )
