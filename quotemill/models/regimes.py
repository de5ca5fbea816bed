"""Detect calm and turbulent regimes with a two-state hidden Markov model (HMM) of each coin's daily returns.

Both states' emission distributions share the same jump component. An isolated jump or bad price
therefore does not count as evidence of turbulence, and returns do not need to be clipped.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from quotemill.marts.prices import COIN_DAILY_WINDOW, with_returns
from quotemill.operators.walks import map_short_series

ITERATIONS = 30
JUMP_PROBABILITY = 0.02

# Shorter turbulent periods are treated as transient and relabelled as calm.
MIN_TURBULENT_DAYS = 5

# Transition pseudo-counts that favour persistent regimes. Rows are from-states, columns to-states: calm, turbulent.
_PRIOR_TRANSITION_COUNTS = np.array([[39.0, 1.0], [1.0, 19.0]])
_MIN_VARIANCE = 1e-8
_EXTRA_PARAMETERS = 3

# Scale of the Cauchy jump distribution, as a multiple of the coin's baseline standard deviation.
_JUMP_WIDTH = 4
_MEDIAN_SQUARE_OF_NORMAL = 0.455


def _run_forward_backward(
    density: np.ndarray, observed: np.ndarray, transition_probs: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Run the forward-backward algorithm over a day-by-coin matrix.

    Return the state posteriors, expected transition counts and log-likelihood.
    """
    density = np.where(observed[..., None], density, 1)
    forward = np.empty_like(density)
    backward = np.ones_like(density)
    scale = np.empty(observed.shape)
    predicted = np.full_like(density[0], 0.5)
    for day in range(len(density)):
        joint = predicted * density[day]
        scale[day] = joint.sum(axis=1)
        forward[day] = joint / scale[day, :, None]
        predicted = np.einsum("ci,cij->cj", forward[day], transition_probs)
    scaled_density = density / scale[..., None]
    for day in range(len(density) - 1, 0, -1):
        backward[day - 1] = np.einsum(
            "cij,cj->ci", transition_probs, scaled_density[day] * backward[day]
        )
    transition_counts = transition_probs * np.einsum(
        "dci,dcj->cij",
        forward[:-1],
        (scaled_density * backward * observed[..., None])[1:],
    )
    return (
        forward * backward * observed[..., None],
        transition_counts,
        np.log(scale).sum(axis=0),
    )


def _estimate_turbulence(frame: pd.DataFrame) -> pd.DataFrame:
    """Fit all coins in ``frame`` with vectorised Baum-Welch, and add each day's ``turbulent`` probability.

    A third variance, for the single-regime null model, is fitted alongside the two state variances.
    """
    squares_by_coin = (frame.move**2).groupby(frame.coin_id, sort=False)
    indices = squares_by_coin.cumcount().to_numpy(), squares_by_coin.ngroup().to_numpy()
    squared_returns = np.zeros((indices[0].max() + 1, squares_by_coin.ngroups, 1))
    observed = np.zeros(squared_returns.shape[:2], dtype=bool)
    squared_returns[(*indices, 0)], observed[indices] = frame.move**2, True

    baseline_variance = np.maximum(
        squares_by_coin.median().to_numpy()[:, None] / _MEDIAN_SQUARE_OF_NORMAL,
        _MIN_VARIANCE,
    )
    jump_scale = _JUMP_WIDTH * np.sqrt(baseline_variance)
    jump_density = (
        JUMP_PROBABILITY * jump_scale / np.pi / (jump_scale**2 + squared_returns)
    )
    variance = baseline_variance * [0.7, 4.0, 1.0]
    transition_counts = np.zeros((squares_by_coin.ngroups, 2, 2))
    for _ in range(ITERATIONS):
        gaussian_density = (
            (1 - JUMP_PROBABILITY)
            * np.exp(-squared_returns / (2 * variance))
            / np.sqrt(2 * np.pi * variance)
        )
        density = gaussian_density + jump_density
        transition_probs = (transition_counts + _PRIOR_TRANSITION_COUNTS) / (
            transition_counts + _PRIOR_TRANSITION_COUNTS
        ).sum(axis=2, keepdims=True)
        posteriors, transition_counts, log_likelihood = _run_forward_backward(
            density[..., :2], observed, transition_probs
        )
        weights = np.dstack([posteriors, observed]) * gaussian_density / density
        variance = ((weights * squared_returns).sum(axis=0) + baseline_variance) / (
            weights.sum(axis=0) + 1
        )

    null_log_likelihood = (np.log(density[..., 2]) * observed).sum(axis=0)
    has_regimes = (
        log_likelihood - null_log_likelihood
        > _EXTRA_PARAMETERS * np.log(observed.sum(axis=0) + 1) / 2
    )
    turbulent_probs = (
        np.where(
            variance[:, 1] > variance[:, 0], posteriors[..., 1], posteriors[..., 0]
        )
        * has_regimes
    )
    return frame.assign(turbulent=turbulent_probs[indices].clip(0, 1))


def _with_regime_periods(df: DataFrame, is_turbulent: str) -> DataFrame:
    return (
        df.withColumn("regime", expr(f"if({is_turbulent}, 'turbulent', 'calm')"))
        .withColumn(
            "switches", expr(f"regime <> lag(regime) over ({COIN_DAILY_WINDOW})")
        )
        .withColumn("spell", expr(f"count_if(switches) over ({COIN_DAILY_WINDOW})"))
    )


def detect_volatility_regimes(closes: DataFrame) -> DataFrame:
    """Return each coin's calm and turbulent periods. Every ``start_date`` after a coin's first marks a regime change.

    A coin gets two regimes only if they fit its returns better than one, according to the Bayesian
    information criterion (BIC). ``volatility`` is the period's root mean square log return, including jumps,
    and ``confidence`` is the mean posterior probability of its regime.
    """
    log_return_expr = "ln(double(close_price) / double(previous_close_price)) as move"
    log_returns = (
        with_returns(closes)
        .where("previous_close_price is not null")
        .selectExpr("coin_id", "extract_date", log_return_expr)
    )
    schema = "coin_id string, extract_date date, move double, turbulent double"
    raw_regimes = _with_regime_periods(
        map_short_series(
            log_returns, "coin_id", "extract_date", _estimate_turbulence, schema
        ),
        "turbulent > 0.5",
    )
    is_sustained_turbulence = f"regime = 'turbulent' and count(*) over (partition by coin_id, spell) >= {MIN_TURBULENT_DAYS}"
    return (
        _with_regime_periods(raw_regimes, is_sustained_turbulence)
        .groupBy("coin_id", "spell", "regime")
        .agg(
            expr("min(extract_date) as start_date"),
            expr("max(extract_date) as end_date"),
            expr("count(*) as days"),
            expr("sqrt(avg(move * move)) as volatility"),
            expr(
                "avg(if(regime = 'turbulent', turbulent, 1 - turbulent)) as confidence"
            ),
        )
        .drop("spell")
    )
