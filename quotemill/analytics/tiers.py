"""Distribution of coins across market-cap tiers, and transitions between tiers."""

from collections.abc import Iterator, Sequence
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from quotemill.functions.decimals import exact_sum
from quotemill.functions.labels import TIERS
from quotemill.marts.daily import drop_null_dates
from quotemill.marts.prices import COIN_DAILY_WINDOW

_LABELS = ("market_cap_category", "price_movement_category")


def movement_totals(daily: DataFrame) -> DataFrame:
    """Aggregate the daily mart into a cube by day, tier and movement class.

    Rows are pre-aggregated before being exploded for subtotals. Coins are unique within a day, so
    only the totals across all days need a distinct count.
    """

    def pre_aggregate(group_column: str) -> DataFrame:
        aggregates = expr("count(*) as coin_days"), exact_sum("total_volume", 2).alias(
            "total_volume"
        )
        return drop_null_dates(daily).groupBy(group_column, *_LABELS).agg(*aggregates)

    def add_subtotals(df: DataFrame, coin_count_sql: str) -> DataFrame:
        for label in _LABELS:
            df = df.withColumn(label, expr(f"explode(array({label}, 'All'))"))
        return df.groupBy("extract_date", *_LABELS).agg(
            expr("sum(coin_days) as coin_days"),
            expr(f"{coin_count_sql} as coins"),
            expr("sum(total_volume) as total_volume"),
        )

    all_days = pre_aggregate("coin_id").withColumn("extract_date", expr("date(null)"))
    return add_subtotals(pre_aggregate("extract_date"), "sum(coin_days)").union(
        add_subtotals(all_days, "count(distinct coin_id)")
    )


def _with_previous_ranked_row(daily: DataFrame) -> DataFrame:
    """Return each ranked daily row with the date, rank and tier of the coin's previous ranked row."""
    return (
        drop_null_dates(daily)
        .where("market_cap_rank is not null")
        .selectExpr(
            "coin_id",
            "extract_date",
            f"lag(extract_date) over ({COIN_DAILY_WINDOW}) as previous_date",
            f"lag(market_cap_rank) over ({COIN_DAILY_WINDOW}) as from_rank",
            "market_cap_rank as to_rank",
            f"lag(market_cap_category) over ({COIN_DAILY_WINDOW}) as from_tier",
            "market_cap_category as to_tier",
        )
    )


def tier_changes(daily: DataFrame) -> DataFrame:
    """Return promotions and demotions between tiers, such as entering or leaving the top ten."""
    return (
        _with_previous_ranked_row(daily)
        .where("from_tier <> to_tier")
        .selectExpr("*", "if(to_rank < from_rank, 'up', 'down') as direction")
    )


def tier_outlook(daily: DataFrame, horizons: Sequence[int] = (1, 7, 30)) -> DataFrame:
    """Forecast tier probabilities at each horizon using a Markov chain fitted to one-day transitions."""
    tier_pairs = list(product(TIERS, TIERS))
    transitions = _with_previous_ranked_row(daily).where(
        "datediff(extract_date, previous_date) = 1"
    )
    counts_sql = ", ".join(
        f"count_if(from_tier = '{from_tier}' and to_tier = '{to_tier}')"
        for from_tier, to_tier in tier_pairs
    )
    transition_counts = transitions.selectExpr(f"array({counts_sql}) as moves")

    def forecast_probabilities(
        batches: Iterator[pd.DataFrame],
    ) -> Iterator[pd.DataFrame]:
        for observed_counts in (counts for batch in batches for counts in batch.moves):
            count_matrix = observed_counts.reshape(len(TIERS), len(TIERS))
            count_matrix = count_matrix + np.diag(count_matrix.sum(axis=1) == 0)
            transition_matrix = count_matrix / count_matrix.sum(axis=1, keepdims=True)
            for days in horizons:
                probabilities = np.linalg.matrix_power(transition_matrix, days).ravel()
                yield pd.DataFrame(tier_pairs, columns=["from_tier", "to_tier"]).assign(
                    horizon_days=days, moves=observed_counts, probability=probabilities
                )

    return transition_counts.mapInPandas(
        forecast_probabilities,
        "from_tier string, to_tier string, horizon_days int, moves bigint, probability double",
    )
