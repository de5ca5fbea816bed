"""Named queries for feed, coin and market analytics."""

from pyspark.sql import DataFrame, SparkSession

from quotemill.analytics import (
    backtest,
    boards,
    coins,
    correlation,
    events,
    feed,
    market,
    neighbours,
    resampling,
    sketches,
    thinning,
    tiers,
    trends,
)
from quotemill.marts.leaderboards import build_daily_leaderboards
from quotemill.plans.inputs import (
    read_all_closes,
    daily,
    history,
    output,
    materialize_daily,
)
from quotemill.sources.tables import write_and_read_table


def history_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the nulls, zeros, negatives and range of each numeric history column per day."""
    return feed.column_profile(history(spark, data_dir))


def missed_extraction_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in which the hourly ingest loaded no data."""
    return feed.missed_hours(history(spark, data_dir))


def feed_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report quote staleness at extraction and load latency per day."""
    return feed.freshness(history(spark, data_dir))


def reported_change_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the source's 24-hour changes against the prices recorded a day earlier."""
    return feed.reported_change_check(history(spark, data_dir))


def market_cap_discrepancies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find coin-days where market cap does not match price times supply."""
    return feed.market_cap_discrepancies(daily(spark, data_dir))


def bad_price_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect outlier prices that deviate sharply from both the previous and next tick."""
    return feed.bad_price_ticks(history(spark, data_dir))


def coin_identity_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the slowly changing dimension of coin symbols and names, and read it back."""
    return write_and_read_table(
        coins.identity_history(history(spark, data_dir)), output(spark, "identities")
    )


def symbol_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tickers shared by multiple coins, and the coin each should resolve to."""
    return coins.symbol_collisions(history(spark, data_dir))


def supply_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days on which a coin's circulating supply changed by at least 1%."""
    return coins.supply_changes(daily(spark, data_dir))


def leaderboard_tenure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each coin's appearances, rank and tenure on each leaderboard."""
    return boards.tenure(build_daily_leaderboards(daily(spark, data_dir)))


def leaderboard_forward_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 1-day and 7-day forward returns for the coins on each leaderboard."""
    return boards.forward_returns(daily(spark, data_dir))


def daily_market_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize market size, volume and breadth per day."""
    return market.daily_summary(
        materialize_daily(
            spark, data_dir, "market_cap", "total_volume", "price_change_percentage_24h"
        )
    )


def market_dominance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each coin's daily share of the total market cap."""
    return market.dominance(
        materialize_daily(spark, data_dir, "market_cap", "market_cap_rank")
    )


def cap_weighted_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a daily market index weighted by market cap."""
    return market.cap_weighted_index(daily(spark, data_dir))


def capped_index_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily index weights, capped at 10% per coin."""
    return market.capped_weights(materialize_daily(spark, data_dir, "market_cap"))


def coin_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each coin's beta against the market index."""
    return market.coin_beta(daily(spark, data_dir))


def tier_movement_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the daily mart by day, tier and movement category, with all subtotals."""
    columns = ("market_cap_category", "price_movement_category", "total_volume")
    return tiers.movement_totals(materialize_daily(spark, data_dir, *columns))


def tier_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find upward and downward transitions between market-cap tiers."""
    return tiers.tier_changes(daily(spark, data_dir))


def tier_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate tier transition probabilities at 1-, 7- and 30-day horizons."""
    return tiers.tier_outlook(daily(spark, data_dir))


def movement_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each coin's streaks of days in the same movement category."""
    return events.movement_streaks(
        materialize_daily(spark, data_dir, "price_movement_category")
    )


def pump_and_dump_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect strong pumps followed by a strong dump within three days."""
    return events.pump_and_dump_episodes(daily(spark, data_dir))


def volume_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days on which a coin traded more than three times its baseline volume."""
    return events.volume_spikes(daily(spark, data_dir))


def record_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find observations where a coin set a new all-time high or low."""
    return events.record_breaks(history(spark, data_dir))


def period_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly and monthly performance per coin."""
    return trends.period_performance(daily(spark, data_dir))


def rolling_price_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily returns, moving averages and volatility from each coin's closing prices."""
    return trends.rolling_stats(daily(spark, data_dir))


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each coin's maximum drawdown and recovery date."""
    return trends.max_drawdown(daily(spark, data_dir))


def exponential_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exponential moving averages and relative strength from each coin's closing prices."""
    return trends.exponential_trend(daily(spark, data_dir))


def daily_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute OHLC and time-weighted average prices per coin and day."""
    return resampling.daily_candles(history(spark, data_dir))


def hourly_price_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each coin's prices to hourly intervals, forward-filling missed runs."""
    return resampling.hourly_grid(history(spark, data_dir))


def prices_in_lead_coin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert every price to units of the market's leading coin."""
    return resampling.prices_in_lead_coin(history(spark, data_dir))


def thinned_price_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample each coin's quotes, keeping a quote only when the price has moved by 1%."""
    return thinning.thinned_series(history(spark, data_dir))


def approx_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily sketches and use only those to estimate distinct coins and quotes per day, week and overall."""
    return sketches.coverage(
        write_and_read_table(
            sketches.coverage_sketches(history(spark, data_dir)),
            output(spark, "sketches"),
        )
    )


def approx_change_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of 24-hour changes per week and tier."""
    return sketches.change_quantiles(history(spark, data_dir))


def correlated_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of coins with correlated daily returns."""
    return correlation.correlated_pairs(daily(spark, data_dir))


def comovement_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of coins linked by highly correlated returns."""
    return correlation.comovement_groups(daily(spark, data_dir))


def approx_similar_coins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each coin's five approximate nearest neighbours by daily returns."""
    return neighbours.similar_coins(daily(spark, data_dir))


def trend_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest 12 moving-average rules against buy-and-hold on each coin's full series, net of trading costs."""
    return backtest.crossover_backtest(read_all_closes(spark, data_dir))
