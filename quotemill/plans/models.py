"""Named queries that fit, save and apply models."""

from pyspark.sql import DataFrame, SparkSession

from quotemill.analytics.return_vectors import return_vectors
from quotemill.marts.prices import get_daily_closes
from quotemill.models import (
    anomalies,
    big_moves,
    close_ranges,
    factors,
    regimes,
    segments,
    volume,
)
from quotemill.models.training import is_held_out, save_model
from quotemill.plans.inputs import (
    read_all_closes,
    daily,
    history,
    output,
    materialize_daily,
)
from quotemill.sources.scratch import materialize
from quotemill.sources.tables import write_and_read_table


def coin_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster coins into five segments by size, liquidity and typical price movement."""
    features_df = materialize(
        segments.coin_features(daily(spark, data_dir)), "features"
    )
    model = segments.Segments.fit(features_df)
    save_model(spark, model, output(spark, "model"))
    return model.assign(features_df)


def next_day_big_move_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability of a large price move for each of the last 14 days, training on earlier days."""
    daily_df = materialize_daily(
        spark, data_dir, "price_change_percentage_24h", "market_cap"
    )
    examples_df = materialize(big_moves.examples(daily_df), "examples")
    is_holdout = is_held_out(daily_df)
    model = big_moves.BigMoveModel.fit(examples_df.filter(~is_holdout))
    save_model(spark, model, output(spark, "model"))
    return model.score(examples_df.filter(is_holdout))


def expected_volume_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare actual and predicted volumes for the last 14 days, training on earlier days."""
    daily_df = materialize_daily(
        spark, data_dir, "total_volume", "market_cap", "price_change_percentage_24h"
    )
    examples_df = volume.examples(daily_df)
    is_holdout = is_held_out(daily_df)
    model = volume.VolumeModel.fit(examples_df.filter(~is_holdout))
    save_model(spark, model, output(spark, "model"))
    return model.score(examples_df.filter(is_holdout))


def close_range_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast a closing price range for each of the last 14 days, using only earlier days."""
    daily_df = materialize_daily(spark, data_dir, "current_price")
    return close_ranges.forecast(close_ranges.build_examples(daily_df)).filter(
        is_held_out(get_daily_closes(daily_df))
    )


def market_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save three common factors of daily returns, and return each coin's factor exposures."""
    vectors_df = materialize(return_vectors(daily(spark, data_dir)), "vectors")
    return factors.compute_exposures(
        vectors_df,
        write_and_read_table(factors.fit_factors(vectors_df), output(spark, "factors")),
    )


def quote_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save baselines per coin and day, and score every history row against them."""
    baselines_df = write_and_read_table(
        anomalies.fit_baselines(daily(spark, data_dir)), output(spark, "norms")
    )
    return anomalies.score_quotes(history(spark, data_dir), baselines_df)


def volatility_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each coin's low- and high-volatility regimes."""
    return regimes.detect_volatility_regimes(get_daily_closes(daily(spark, data_dir)))


def long_run_volatility_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each coin's low- and high-volatility regimes across the combined price archive and history."""
    return regimes.detect_volatility_regimes(read_all_closes(spark, data_dir))
