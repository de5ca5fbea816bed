"""Leaderboards: the top coins per day by gain, loss, volume and market cap."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame

from quotemill.functions.times import timestamp_literal
from quotemill.marts.daily import drop_null_dates, filter_latest_day
from quotemill.operators.ranking import top_k_per_group


@dataclass(frozen=True)
class Leaderboard:
    category: str
    metric: str
    highest_first: bool = True


GAINERS = Leaderboard("Top Gainers 24h", "price_change_percentage_24h")
LOSERS = Leaderboard(
    "Top Losers 24h", "price_change_percentage_24h", highest_first=False
)
VOLUME = Leaderboard("Highest Volume", "total_volume")
MARKET_CAP = Leaderboard("Top Market Cap", "market_cap")
LEADERBOARDS = (GAINERS, LOSERS, VOLUME, MARKET_CAP)

LEADERBOARD_SIZE = 10

LEADERBOARD_SCHEMA = {
    "category": "string",
    "rank": "bigint",
    "coin_id": "string",
    "symbol": "string",
    "name": "string",
    "current_price": "decimal(20,8)",
    "metric_value": "decimal(24,4)",
    "market_cap_rank": "int",
}
TOP_PERFORMERS_SCHEMA = {**LEADERBOARD_SCHEMA, "created_at": "timestamp"}


def rank_leaderboards(
    daily: DataFrame,
    leaderboards: Sequence[Leaderboard] = LEADERBOARDS,
    size: int = LEADERBOARD_SIZE,
) -> DataFrame:
    """Return the top ``size`` rows per day and leaderboard, with ``category``, ``metric_value`` and ``rank``.

    Null metrics are skipped and ties are broken by ascending ``coin_id``. All leaderboards share one scan.
    """
    stack_args = ", ".join(
        f"'{board.category}', cast({board.metric} as decimal(24,4)), {board.highest_first}"
        for board in leaderboards
    )
    candidates = (
        drop_null_dates(daily)
        .selectExpr(
            "*",
            f"stack({len(leaderboards)}, {stack_args}) as (category, metric_value, _highest_first)",
        )
        .filter("metric_value is not null")
    )
    order_by = "if(_highest_first, -metric_value, metric_value), coin_id"
    ranked = top_k_per_group(candidates, ["extract_date", "category"], order_by, size)
    return ranked.selectExpr(
        *daily.columns, "category", "metric_value", "bigint(rank) as rank"
    )


def build_latest_leaderboards(
    daily: DataFrame,
    leaderboards: Sequence[Leaderboard] = LEADERBOARDS,
    size: int = LEADERBOARD_SIZE,
) -> DataFrame:
    """Build the leaderboards for the latest day. A coin may appear on more than one."""
    return rank_leaderboards(filter_latest_day(daily), leaderboards, size).selectExpr(
        *LEADERBOARD_SCHEMA
    )


def top_performers(
    latest_day: DataFrame, built_at: datetime, size: int = LEADERBOARD_SIZE
) -> DataFrame:
    """Build the leaderboard mart from the daily mart's ``latest_day``: four sorted leaderboards with the build time."""
    ranked = (
        rank_leaderboards(latest_day, LEADERBOARDS, size)
        .selectExpr(*LEADERBOARD_SCHEMA)
        .withColumn("created_at", timestamp_literal(built_at))
    )
    return ranked.orderBy("category", "rank").limit(size * len(LEADERBOARDS))


def build_daily_leaderboards(
    daily: DataFrame, size: int = LEADERBOARD_SIZE
) -> DataFrame:
    """Build all four leaderboards for every day."""
    ranked = rank_leaderboards(daily, LEADERBOARDS, size)
    return ranked.selectExpr(
        "extract_date", "category", "rank", "coin_id", "symbol", "metric_value"
    )
