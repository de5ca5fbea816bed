"""Predict the probability that a coin's next-day price change falls outside the Stable movement class."""

from dataclasses import dataclass
from math import log

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array

from quotemill.functions.labels import STABLE, movement
from quotemill.marts.daily import drop_null_dates
from quotemill.marts.prices import COIN_DAILY_WINDOW, day_range_window
from quotemill.models.training import linear_predictor_expr

_LOG_MOVE_EXPR = "log1p(abs(price_change_percentage_24h))"


def _smoothed_trailing_mean(expr: str, lookback_days: int, prior: float) -> str:
    """Return SQL for the mean over preceding days, with ``prior`` as one pseudo-observation so new coins get a value."""
    window = day_range_window(-lookback_days, -1)
    return f"({prior}D + coalesce(sum({expr}) over {window}, 0)) / (1 + count({expr}) over {window})"


# Features use only days before the prediction date, to avoid target leakage.
FEATURES = {
    "move_1d": _smoothed_trailing_mean(_LOG_MOVE_EXPR, 1, 1.2),
    "move_7d": _smoothed_trailing_mean(_LOG_MOVE_EXPR, 7, 1.2),
    "move_30d": _smoothed_trailing_mean(_LOG_MOVE_EXPR, 30, 1.2),
    "big_share_30d": _smoothed_trailing_mean("int(big_move)", 30, 0.3),
    "log_cap_7d": _smoothed_trailing_mean("ln(market_cap)", 7, 18),
}


def examples(daily: DataFrame) -> DataFrame:
    """Build features and the ``big_move`` label for each coin-day with a non-null change and a previous-day row."""
    labelled = drop_null_dates(daily).withColumn(
        "big_move", movement("price_change_percentage_24h", null_label=None) != STABLE
    )
    features_df = labelled.selectExpr(
        "coin_id",
        "extract_date",
        "big_move",
        f"datediff(extract_date, lag(extract_date) over ({COIN_DAILY_WINDOW})) as days_since",
        *(f"{expr} as {name}" for name, expr in FEATURES.items()),
    )
    return features_df.filter("big_move is not null and days_since = 1").drop(
        "days_since"
    )


@dataclass(frozen=True)
class BigMoveModel:
    """A logistic regression on ``FEATURES``."""

    intercept: float
    weights: dict[str, float]

    @classmethod
    def fit(cls, train_df: DataFrame) -> "BigMoveModel":
        """Fit the regression. If either class is missing, return an intercept-only model of the smoothed log-odds."""
        num_positive, num_negative = train_df.selectExpr(
            "count_if(big_move)", "count_if(not big_move)"
        ).first()
        if not num_positive or not num_negative:
            return cls(log((num_positive + 1) / (num_negative + 1)), {})
        assembled = train_df.select(
            F.expr("double(big_move) as label"),
            array_to_vector(array(*FEATURES)).alias("features"),
        )
        model = LogisticRegression(regParam=0.01, tol=1e-4).fit(assembled)
        return cls(
            model.intercept, dict(zip(FEATURES, model.coefficients.toArray().tolist()))
        )

    def score(self, examples_df: DataFrame) -> DataFrame:
        """Predict the ``probability`` of a big move for each row produced by ``examples``."""
        probability = f"1 / (1 + exp(-({linear_predictor_expr(self.intercept, self.weights)}))) as probability"
        return examples_df.selectExpr(
            "coin_id", "extract_date", "big_move", probability
        )
