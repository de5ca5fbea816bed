"""Prediction intervals for a coin's next close, with 80% coverage by default.

Each interval is centred on the previous close and scaled by the coin's recent volatility. Its width in
units of that scale is recalibrated daily from the errors of all coins on the preceding days.
"""

from math import log

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from quotemill.marts.prices import (
    COIN_DAILY_WINDOW,
    get_daily_closes,
    day_range_window,
    with_returns,
)

# All in log-price units: the prior move for a coin with no history, the cap on one day's contribution
# to the scale, the minimum scale, and the jump above which a close is treated as a feed error.
_PRIOR_MOVE = 0.04
_MAX_MOVE = 0.15
_MIN_SCALE = 1e-4
_OUTLIER_JUMP_THRESHOLD = 1.0

# Scaled errors are capped at 20 and bucketed into bins of width 1/20.
_BINS_PER_SCALE = 20
_MAX_HALF_WIDTH = 20


def build_examples(daily: DataFrame) -> DataFrame:
    """Return each close that has a previous-day close, with ``centre`` and ``scale`` computed from earlier days only."""
    clipped_move = f"if(daily_return is null, null, least(abs(log1p(daily_return)), {_MAX_MOVE})) as move"
    lag_exprs = (
        f"ln(lag(close_price, {offset}) over ({COIN_DAILY_WINDOW})) as back_{offset}"
        for offset in (1, 2, 3)
    )
    returns = with_returns(get_daily_closes(daily)).selectExpr(
        "*", clipped_move, *lag_exprs
    )

    long_window = day_range_window(-30, -1)
    short_window = day_range_window(-5, -1)
    baseline_move = f"({_PRIOR_MOVE} + coalesce(sum(move) over {long_window}, 0)) / (1 + count(move) over {long_window})"
    scale = f"greatest(0.6 * {baseline_move} + 0.4 * coalesce(avg(move) over {short_window}, {baseline_move}), {_MIN_SCALE}) as scale"
    is_outlier = f"abs(back_1 - back_2) > {_OUTLIER_JUMP_THRESHOLD} and abs(back_1 - back_3) > {_OUTLIER_JUMP_THRESHOLD}"
    return returns.selectExpr(
        "coin_id",
        "extract_date",
        "previous_close_price as previous_close",
        "close_price",
        f"if({is_outlier}, back_2, back_1) as centre",
        scale,
    ).filter("previous_close is not null")


def calibrate_half_widths(
    examples_df: DataFrame, coverage: float, lookback_days: int
) -> DataFrame:
    """Compute each day's half-width, ``reach``: the ``coverage`` quantile of scaled errors on the preceding days."""
    scaled_error = f"least(abs(ln(close_price) - centre) / scale, {_MAX_HALF_WIDTH})"
    bin_upper_bound = (
        f"(floor({scaled_error} * {_BINS_PER_SCALE}) + 1) / {_BINS_PER_SCALE} as reach"
    )
    date_window = "partition by extract_date"
    return (
        examples_df.groupBy("extract_date", expr(bin_upper_bound))
        .count()
        .withColumn(
            "extract_date",
            expr(
                f"explode(sequence(extract_date + 1, extract_date + {lookback_days}))"
            ),
        )
        .selectExpr(
            "*",
            f"sum(count) over ({date_window} order by reach) / sum(count) over ({date_window}) as held",
        )
        .filter(f"held >= {coverage}")
        .groupBy("extract_date")
        .agg(expr("min(reach) as reach"))
    )


def forecast(
    examples_df: DataFrame, coverage: float = 0.8, lookback_days: int = 60
) -> DataFrame:
    """Predict ``low_price`` and ``high_price`` for each row produced by ``build_examples``.

    Days with no calibration history assume Laplace-distributed errors.
    """
    half_width = f"coalesce(reach, {-log(1 - coverage)!r}D) * scale"
    return examples_df.join(
        broadcast(calibrate_half_widths(examples_df, coverage, lookback_days)),
        "extract_date",
        "left",
    ).selectExpr(
        "coin_id",
        "extract_date",
        "previous_close",
        "close_price",
        f"exp(centre - {half_width}) as low_price",
        f"exp(centre + {half_width}) as high_price",
    )
