"""Daily leaderboard analytics over time. The leaderboards total at most 40 rows per day, regardless of market size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from quotemill.functions.decimals import percent_change
from quotemill.marts.daily import drop_null_dates
from quotemill.marts.leaderboards import rank_leaderboards
from quotemill.marts.prices import day_range_window


def tenure(leaderboards: DataFrame) -> DataFrame:
    """Return the days listed, best rank and longest streak of consecutive days per leaderboard and coin."""
    row_number = (
        "row_number() over (partition by category, coin_id order by extract_date)"
    )
    streaks_df = leaderboards.selectExpr(
        "*", f"unix_date(extract_date) - {row_number} as run"
    )
    streak_lengths_df = streaks_df.selectExpr(
        "*", "count(*) over (partition by category, coin_id, run) as run_days"
    )
    return streak_lengths_df.groupBy("category", "coin_id").agg(
        expr("count(*) as days_on_board"),
        expr("count_if(rank = 1) as days_first"),
        expr("min(rank) as best_rank"),
        expr("min(extract_date) as first_date"),
        expr("max(extract_date) as last_date"),
        expr("max(run_days) as longest_run"),
    )


def forward_returns(daily: DataFrame, horizons: Sequence[int] = (1, 7)) -> DataFrame:
    """Aggregate close-to-close forward returns per leaderboard and horizon, with horizons in calendar days."""
    future_closes = (
        f"max(current_price) over {day_range_window(days, days)} as close_{days}"
        for days in horizons
    )
    stack_args = ", ".join(f"{days}, close_{days}" for days in horizons)
    returns_df = (
        rank_leaderboards(drop_null_dates(daily).selectExpr("*", *future_closes))
        .selectExpr(
            "category",
            "current_price",
            f"stack({len(horizons)}, {stack_args}) as (horizon_days, later_close)",
        )
        .withColumn("outcome", percent_change("later_close", "current_price"))
    )
    return returns_df.groupBy("category", "horizon_days").agg(
        expr("count(*) as entries"),
        expr("count(outcome) as measured"),
        expr("count_if(later_close > current_price) as rose"),
        expr("avg(outcome) as avg_return_pct"),
        expr("median(outcome) as median_return_pct"),
    )
