"""Anomaly detection: score each observation by its deviation from the coin's rolling baseline."""

from pyspark.sql import DataFrame

from quotemill.marts.daily import COIN_DAY_KEY, drop_null_dates, with_extract_date
from quotemill.marts.prices import COIN_DAILY_WINDOW, day_range_window
from quotemill.marts.staging import NON_NEGATIVE_COLUMNS, POSITIVE_COLUMNS

# Metric name -> (log-scale SQL expression, minimum spread used for scoring).
METRICS = {
    "price": ("ln(current_price)", 0.02),
    "market_cap": ("ln(market_cap)", 0.02),
    "volume": ("ln(total_volume)", 0.2),
    "supply": ("ln(circulating_supply)", 0.02),
    "valuation": ("ln(market_cap) - ln(current_price) - ln(circulating_supply)", 0.01),
}

REVIEW_THRESHOLD = 8.0
INVALID_VALUE_SCORE = 100.0

_INVALID_VALUE_PREDICATE = " or ".join(
    [
        *(f"{name} <= 0" for name in POSITIVE_COLUMNS),
        *(f"{name} < 0" for name in NON_NEGATIVE_COLUMNS),
    ]
)
_MAD_TO_SIGMA = 1.4826


def _median_expr(sorted_values: str) -> str:
    return f"get({sorted_values}, int(size({sorted_values}) / 2))"


def fit_baselines(daily: DataFrame, half_window_days: int = 3) -> DataFrame:
    """Compute the baseline ``level`` and ``spread`` of each metric per coin and day.

    The level is a centred rolling median, and the spread is derived from the coin's median absolute
    day-over-day change. Using medians makes both robust to the outliers they are meant to detect.
    """
    metrics_df = drop_null_dates(daily).selectExpr(
        *COIN_DAY_KEY, *(f"{expr} as {name}" for name, (expr, _) in METRICS.items())
    )
    window = day_range_window(-half_window_days, half_window_days)
    windowed = metrics_df.selectExpr(
        *COIN_DAY_KEY,
        *(
            f"sort_array(collect_list({name}) over {window}) as {name}_nearby"
            for name in METRICS
        ),
        *(
            f"abs({name} - lag({name}) over ({COIN_DAILY_WINDOW})) as {name}_step"
            for name in METRICS
        ),
    )
    return windowed.selectExpr(
        *COIN_DAY_KEY,
        *(f"{_median_expr(f'{name}_nearby')} as {name}_level" for name in METRICS),
        *(
            f"{_MAD_TO_SIGMA} * median({name}_step) over (partition by coin_id) as {name}_spread"
            for name in METRICS
        ),
    )


def score_quotes(history: DataFrame, baselines: DataFrame) -> DataFrame:
    """Return each history row's largest absolute robust z-score as ``score``, and that metric as ``reason``.

    An invalid value, such as a negative price, scores at least ``INVALID_VALUE_SCORE``. If a row has no
    timestamp or baseline, its market cap is still checked against price times supply. A row with nothing
    to compare scores 0 and has a null reason.
    """
    score_exprs = [
        f"struct(abs({expr} - {name}_level) / greatest({name}_spread, {min_spread}) as score, '{name}' as reason)"
        for name, (expr, min_spread) in METRICS.items()
    ]
    score_exprs.append(
        f"struct(if({_INVALID_VALUE_PREDICATE}, {INVALID_VALUE_SCORE}D, null) as score, 'impossible_value' as reason)"
    )
    joined = (
        with_extract_date(history)
        .join(baselines, list(COIN_DAY_KEY), "left")
        .fillna({"valuation_level": 0.0})
    )
    return joined.selectExpr(
        "*", f"greatest({', '.join(score_exprs)}) as worst"
    ).selectExpr(
        "id",
        "coin_id",
        "extraction_timestamp",
        "coalesce(worst.score, 0) as score",
        "if(worst.score > 0, worst.reason, null) as reason",
        f"(worst.score >= {REVIEW_THRESHOLD}) is true as needs_review",
    )
