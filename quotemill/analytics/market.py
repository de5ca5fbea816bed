"""Market-wide analytics: size, concentration, a cap-weighted index and each coin's beta to that index."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import broadcast, expr, product

from quotemill.functions.decimals import exact_sum, percent_of
from quotemill.marts.daily import drop_null_dates
from quotemill.marts.prices import get_daily_closes, compute_daily_returns, with_returns
from quotemill.operators.median import exact_median
from quotemill.operators.ranking import top_k_per_group
from quotemill.operators.series import Slicing, with_window_lookups, sum_before
from quotemill.sources.scratch import materialize


def _join_daily_values(df: DataFrame, daily_values: DataFrame) -> DataFrame:
    """Broadcast-join ``daily_values`` to ``df``. It has one row per day, so its size is bounded by the date range."""
    return df.join(broadcast(daily_values), "extract_date")


def _filter_with_market_cap(daily: DataFrame) -> DataFrame:
    return drop_null_dates(daily).filter("market_cap is not null")


def _totals(df: DataFrame) -> DataFrame:
    return df.groupBy("extract_date").agg(
        expr("count(*) as day_coins"), exact_sum("market_cap").alias("day_cap")
    )


def daily_summary(daily: DataFrame) -> DataFrame:
    """Return each day's coin count, total market cap and volume, advancers, decliners and median price change."""
    daily_stats_df = (
        drop_null_dates(daily)
        .groupBy("extract_date")
        .agg(
            expr("count(*) as coins"),
            exact_sum("market_cap").alias("total_market_cap"),
            exact_sum("total_volume", 2).alias("total_volume"),
            expr("count_if(price_change_percentage_24h > 0) as advancers"),
            expr("count_if(price_change_percentage_24h < 0) as decliners"),
        )
    )
    medians_df = exact_median(
        drop_null_dates(daily),
        "extract_date",
        "price_change_percentage_24h",
        "median_change_pct",
    )
    return daily_stats_df.join(medians_df, "extract_date", "left")


def dominance(daily: DataFrame) -> DataFrame:
    """Return each coin's daily share of total market cap, cumulative share and market cap rank.

    Running totals are computed over each day's distinct market caps, so the window ordering has no ties.
    """
    valid_df = _filter_with_market_cap(daily)
    distinct_caps_df = (
        valid_df.groupBy("extract_date", "market_cap")
        .count()
        .selectExpr(
            "*",
            "-market_cap as falling",
            "cast(market_cap as decimal(19,0)) * count as worth",
        )
    )
    slicing = Slicing.measure(
        valid_df.selectExpr("extract_date", "-market_cap as falling"),
        "extract_date",
        "falling",
    )
    ranked_df = with_window_lookups(
        distinct_caps_df,
        slicing,
        coins_above=sum_before("count"),
        worth_above=sum_before("worth"),
    )
    return valid_df.join(
        _join_daily_values(ranked_df, _totals(valid_df)), ["extract_date", "market_cap"]
    ).select(
        "extract_date",
        "coin_id",
        "market_cap",
        "market_cap_rank",
        expr("coins_above + 1 as cap_rank"),
        percent_of("market_cap", "day_cap").alias("dominance_pct"),
        percent_of("(worth_above + worth)", "day_cap").alias("cumulative_pct"),
    )


def capped_weights(daily: DataFrame, min_coins: int = 10) -> DataFrame:
    """Compute daily market cap index weights, capped at ``1 / min_coins``; days with fewer coins get equal weights.

    Capping weights and redistributing the excess has a closed form, so no iteration is needed. If the
    ``k`` largest are capped, the rest get ``(1 - k / min_coins) / their total market cap`` per unit of market
    cap, and the correct rate is the maximum over ``k < min_coins``. Only each day's largest coins need ranking.
    """
    valid_df = _filter_with_market_cap(daily)
    top_caps_df = top_k_per_group(
        valid_df.select("extract_date", "market_cap"),
        ["extract_date"],
        "market_cap desc",
        min_coins,
    )
    cumulative_cap = "sum(cast(market_cap as decimal(19,0))) over (partition by extract_date order by rank)"
    candidate_rates_df = _join_daily_values(top_caps_df, _totals(valid_df)).selectExpr(
        "*",
        f"(1 - (rank - 1) / {min_coins}) / double(day_cap - {cumulative_cap} + market_cap) as rate",
    )
    daily_rates_df = candidate_rates_df.groupBy(
        "extract_date", "day_coins", "day_cap"
    ).agg(expr("max(rate) as rate"))
    return _join_daily_values(valid_df, daily_rates_df).selectExpr(
        "extract_date",
        "coin_id",
        "market_cap / double(day_cap) as raw_weight",
        f"if(day_coins < {min_coins}, 1 / day_coins, least(1 / {min_coins}, rate * market_cap)) as weight",
    )


def _index_returns(returns: DataFrame) -> DataFrame:
    weight = "if(daily_return is null, null, double(previous_market_cap))"
    return returns.groupBy("extract_date").agg(
        expr(f"count({weight}) as constituents"),
        expr(f"sum({weight} * daily_return) / sum({weight}) as index_return"),
    )


def cap_weighted_index(daily: DataFrame, base_level: float = 100) -> DataFrame:
    """Chain-link a daily index from returns weighted by prior-day market cap, so new listings do not move it."""
    index_returns_df = _index_returns(
        with_returns(get_daily_closes(daily, "market_cap"), "market_cap")
    )
    growth = product(expr("1 + coalesce(index_return, 0)")).over(
        Window.orderBy("extract_date")
    )
    return index_returns_df.withColumn("index_level", growth * base_level)


def coin_beta(daily: DataFrame, min_days: int = 20) -> DataFrame:
    """Fit an ordinary least squares regression of each coin's daily return on the index return."""
    returns_df = materialize(compute_daily_returns(daily, "market_cap"), "returns")
    observations_df = _join_daily_values(
        returns_df, _index_returns(returns_df).filter("index_return is not null")
    )

    def has_variance(column: str) -> str:
        """Build a SQL predicate for a non-constant column, ignoring rounding error in weighted means of equal returns."""
        return f"max({column}) - min({column}) > 1e-13 * max(abs({column}))"

    index_has_variance = has_variance("index_return")
    regr_args = "(daily_return, index_return)"
    regressions_df = observations_df.groupBy("coin_id").agg(
        expr("count(*) as days"),
        expr(f"if({index_has_variance}, regr_slope{regr_args}, null) as beta"),
        expr(f"if({index_has_variance}, regr_intercept{regr_args}, null) as alpha"),
        expr(
            f"if({index_has_variance} and {has_variance('daily_return')}, regr_r2{regr_args}, null) as r_squared"
        ),
    )
    return regressions_df.filter(f"days >= {min_days}")
