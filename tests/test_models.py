"""Tests for the ML models: holdout accuracy, look-ahead leakage and handling of insufficient training data."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import expr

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
from quotemill.models.training import load_model, save_model
from quotemill.plans import inputs, models
from tests.samples import (
    make_timestamp,
    make_daily_price_rows,
    create_daily_metrics_df,
    create_history_df,
    make_history_row,
)
from tests.support import collect_rows, run_sql_definition, values


def _to_pandas(df) -> pd.DataFrame:
    return pd.DataFrame(collect_rows(df))


def test_segments_converge_and_explain_feature_variance(spark, given_dir):
    coins_pdf = _to_pandas(models.coin_segments(spark, given_dir))
    features = coins_pdf[list(segments.FEATURES)]
    standardized = (features - features.mean()) / features.std(ddof=0)
    centroids = standardized.groupby(coins_pdf.segment).mean()
    squared_distances = (
        (standardized.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (squared_distances.argmin(axis=1) == coins_pdf.segment).mean() >= 0.98
    assert (
        squared_distances[np.arange(len(coins_pdf)), coins_pdf.segment].sum()
        <= 0.6 * (standardized**2).sum().sum()
    )


@pytest.mark.parametrize("distinct", [1, 3, 5])
def test_reloaded_model_assigns_one_segment_per_distinct_point_up_to_k(
    spark, tmp_path, distinct
):
    market_caps = [0.0] * 200 + [1e-3, 1.0, 1e3, 1e6][: distinct - 1]
    features_df = spark.createDataFrame(
        [(cap, 0.1, 0.7) for cap in market_caps], list(segments.FEATURES)
    )
    save_model(spark, segments.Segments.fit(features_df), str(tmp_path))
    assigned_df = load_model(spark, segments.Segments, str(tmp_path)).assign(
        features_df
    )
    assert set(values(assigned_df, "segment")) == {
        (segment,) for segment in range(distinct)
    }


def test_big_move_model_auc_beats_chance_on_holdout_days(spark, given_dir):
    scored_pdf = _to_pandas(models.next_day_big_move_model(spark, given_dir))
    rows_by_coin_day = {
        (row["coin_id"], row["extract_date"].toordinal()): row
        for row in run_sql_definition(given_dir, "dated_days")
    }
    last_day = max(day for _, day in rows_by_coin_day)
    assert set(
        zip(scored_pdf.coin_id, scored_pdf.extract_date, scored_pdf.big_move)
    ) == {
        (coin, row["extract_date"], not -5 <= row["price_change_percentage_24h"] < 5)
        for (coin, day), row in rows_by_coin_day.items()
        if last_day - day < 14
        and (coin, day - 1) in rows_by_coin_day
        and row["price_change_percentage_24h"] is not None
    }
    assert scored_pdf.probability.between(0, 1).all()
    positive_count = scored_pdf.big_move.sum()
    negative_count = (~scored_pdf.big_move).sum()
    assert (
        scored_pdf.probability.rank()[scored_pdf.big_move].mean()
        - (positive_count + 1) / 2
    ) / negative_count >= 0.6


def test_prediction_intervals_cover_most_closes_and_beat_fixed_baseline(
    spark, given_dir
):
    forecast_pdf = _to_pandas(models.close_range_forecast(spark, given_dir))
    close = forecast_pdf.close_price.astype(float)
    previous_close = forecast_pdf.previous_close.astype(float)

    def compute_interval_score(low, high):
        return (
            (high - low + 10 * np.maximum(low - close, close - high).clip(lower=0))
            / previous_close
        ).mean()

    assert len(forecast_pdf) >= 500 and forecast_pdf.extract_date.nunique() == 14
    assert (
        (0 < forecast_pdf.low_price)
        & (forecast_pdf.low_price <= forecast_pdf.high_price)
    ).all()
    assert (
        0.65
        <= close.between(forecast_pdf.low_price, forecast_pdf.high_price).mean()
        <= 0.9
    )
    assert compute_interval_score(
        forecast_pdf.low_price, forecast_pdf.high_price
    ) < compute_interval_score(0.95 * previous_close, 1.05 * previous_close)


@pytest.mark.parametrize(
    ("examples", "features"),
    [
        (big_moves.examples, list(big_moves.FEATURES)),
        (
            lambda daily_df: close_ranges.forecast(
                close_ranges.build_examples(daily_df)
            ),
            ["low_price", "high_price"],
        ),
    ],
)
def test_features_do_not_leak_same_day_or_future_data(
    spark, given_dir, examples, features
):
    daily_df = inputs.daily(spark, given_dir)
    cutoff_date = "date'2025-02-05'"
    metric_columns = ("current_price", "market_cap", "price_change_percentage_24h")
    perturbations = {
        column: expr(f"if(extract_date >= {cutoff_date}, {column} * 7, {column})")
        for column in metric_columns
    }
    perturbed_df = daily_df.withColumns(perturbations).to(daily_df.schema)
    original_features, perturbed_features = (
        values(
            examples(df).where(f"extract_date = {cutoff_date}"), "coin_id", *features
        )
        for df in (daily_df, perturbed_df)
    )
    assert original_features and original_features == perturbed_features


def test_models_handle_insufficient_training_data(spark):
    rows = [
        make_history_row(
            "a",
            make_timestamp(day),
            1,
            market_cap=2**day,
            price_change_percentage_24h=2**day - 1,
        )
        for day in range(3)
    ]
    daily_df = create_daily_metrics_df(spark, rows)

    collinear_df = volume.examples(daily_df)
    assert set(
        values(
            volume.VolumeModel.fit(collinear_df).score(collinear_df),
            "expected_log_volume",
            "volume_ratio",
        )
    ) == {(None, None)}
    single_class_df = big_moves.examples(daily_df)
    assert (
        values(
            big_moves.BigMoveModel.fit(single_class_df).score(single_class_df),
            "probability",
        )
        == [(pytest.approx(0.25),)] * 2
    )
    constant_price_df = close_ranges.build_examples(daily_df)
    intervals = values(
        close_ranges.forecast(constant_price_df), "low_price", "high_price"
    )
    assert len(intervals) == 2 and all(0 < low < 1 < high for low, high in intervals)


def test_factors_match_numpy_svd(spark, given_dir):
    returns_pdf = pd.DataFrame(run_sql_definition(given_dir, "daily_returns")).pivot(
        index="coin_id", columns="extract_date", values="daily_return"
    )
    matrix = returns_pdf[returns_pdf.count(axis=1) >= 20].fillna(0).clip(-0.25, 0.25)
    _, singular_values, components = np.linalg.svd(matrix)
    expected = [
        (
            coin,
            factor + 1,
            pytest.approx(singular_values[factor] ** 2 / (singular_values**2).sum()),
            pytest.approx(exposure, abs=1e-9),
        )
        for factor, component in enumerate(components[:3])
        for coin, exposure in (
            matrix @ (component * np.sign(component[np.abs(component).argmax()]))
        ).items()
    ]
    assert values(models.market_factors(spark, given_dir)) == sorted(
        expected, key=lambda row: row[:2]
    )


def test_fit_factors_supports_long_return_histories(spark):
    matrix = np.random.default_rng(10).normal(0, 0.02, (40, 10_050))
    rows = [
        (f"coin-{n}", list(range(len(row))), row.tolist())
        for n, row in enumerate(matrix)
    ]
    vectors_df = spark.createDataFrame(
        rows, "coin_id string, days array<int>, returns array<double>"
    ).coalesce(2)
    squared_singular_values = np.linalg.svd(matrix, compute_uv=False) ** 2
    assert values(
        factors.fit_factors(vectors_df).select("factor", "explained_share").distinct()
    ) == [
        (
            factor,
            pytest.approx(
                squared_singular_values[factor - 1] / squared_singular_values.sum()
            ),
        )
        for factor in (1, 2, 3)
    ]


def test_perfectly_correlated_coins_yield_single_factor(spark):
    rows = [
        row
        for coin in "abc"
        for row in make_daily_price_rows(coin, [10 + day % 3 for day in range(25)])
    ]
    vectors_df = return_vectors(
        create_daily_metrics_df(spark, rows + make_daily_price_rows("pegged", [1] * 25))
    )
    exposures = values(
        factors.compute_exposures(vectors_df, factors.fit_factors(vectors_df))
    )
    assert [row[:3] for row in exposures] == [
        (coin, 1, pytest.approx(1)) for coin in ("a", "b", "c", "pegged")
    ]
    assert exposures[-1][3] == 0


def test_only_injected_anomalies_are_flagged_for_review(spark):
    rng = np.random.default_rng(6)
    prices = 100 * np.exp(rng.normal(0, 0.01, 120).cumsum())
    rows = [
        make_history_row(
            "a",
            make_timestamp(hours=6 * step),
            price,
            market_cap=int(price * 1e6),
            circulating_supply=1e6,
            total_volume=total_volume,
        )
        for step, (price, total_volume) in enumerate(
            zip(prices.tolist(), rng.lognormal(10, 0.2, 120).tolist())
        )
    ]
    # Inject synthetic feed errors.
    rows[23]["market_cap"] *= 2
    rows[50]["total_volume"] *= 500
    rows[70]["current_price"] = -1
    rows += [
        make_history_row("unknown", None, None),
        make_history_row("a", None, 1, market_cap=30, circulating_supply=10),
    ]
    scores_df = anomalies.score_quotes(
        create_history_df(spark, rows, first_id=0),
        anomalies.fit_baselines(create_daily_metrics_df(spark, rows)),
    )
    assert scores_df.count() == len(rows)
    assert values(scores_df.where("needs_review"), "id", "reason") == [
        (23, "valuation"),
        (50, "volume"),
        (70, "impossible_value"),
        (121, "valuation"),
    ]


def test_every_row_is_scored_and_bad_ticks_are_flagged(spark, given_dir):
    scores_pdf = _to_pandas(models.quote_anomaly_scores(spark, given_dir)).set_index(
        "id"
    )
    assert (
        len(scores_pdf) == len(run_sql_definition(given_dir, "table_scan"))
        and np.isfinite(scores_pdf.score).all()
    )
    assert scores_pdf.needs_review[
        [row["id"] for row in run_sql_definition(given_dir, "bad_price_ticks")]
    ].all()
    assert scores_pdf.needs_review.mean() < 0.05


def test_regime_change_points_are_detected_only_when_volatility_shifts(spark):
    rng = np.random.default_rng(7)
    volatilities_by_coin = {
        "switching": [0.01] * 40 + [0.1] * 25 + [0.01] * 30,
        "steady": [0.03] * 70,
        "pegged": [0] * 30,
        "new": [0.1] * 2,
    }
    rows = [
        row
        for coin, volatilities in volatilities_by_coin.items()
        for row in make_daily_price_rows(
            coin, np.exp(rng.normal(0, volatilities).cumsum()).tolist()
        )
    ]
    periods = values(
        regimes.detect_volatility_regimes(
            get_daily_closes(create_daily_metrics_df(spark, rows))
        ),
        "coin_id",
        "start_date",
        "regime",
    )
    assert [(coin, regime) for coin, _, regime in periods[:3]] == [
        ("new", "calm"),
        ("pegged", "calm"),
        ("steady", "calm"),
    ]
    change_points = [
        ((start - make_timestamp().date()).days, regime)
        for _, start, regime in periods[3:]
    ]
    assert change_points == [
        (1, "calm"),
        (pytest.approx(40, abs=2), "turbulent"),
        (pytest.approx(65, abs=2), "calm"),
    ]


def test_price_jump_or_bad_tick_affects_volatility_without_starting_new_regime(spark):
    log_returns = np.random.default_rng(9).normal(0, 0.01, 80)
    log_returns[[20, 50, 51]] += [1.0, 2.3, -2.3]
    daily_df = create_daily_metrics_df(
        spark, make_daily_price_rows("a", np.exp(log_returns.cumsum()).tolist())
    )
    assert values(
        regimes.detect_volatility_regimes(get_daily_closes(daily_df)),
        "regime",
        "days",
        "volatility",
    ) == [("calm", 79, pytest.approx(np.sqrt(np.mean(log_returns[1:] ** 2))))]


def test_regime_periods_cover_every_return_exactly_once(spark, tables):
    periods = values(
        models.volatility_regimes(spark, tables),
        "coin_id",
        "start_date",
        "end_date",
        "regime",
        "days",
    )
    assert sum(row[4] for row in periods) == sum(
        row["daily_return"] is not None
        for row in run_sql_definition(tables, "daily_returns")
    )
    assert all(
        prev[2] < curr[1] and prev[3] != curr[3]
        for prev, curr in zip(periods, periods[1:])
        if prev[0] == curr[0]
    )
