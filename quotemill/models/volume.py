"""Estimate expected volume from a coin's market cap and price change, to detect inflated or thin trading."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from quotemill.marts.daily import drop_null_dates
from quotemill.models.training import linear_predictor_expr

FEATURES = {
    "log_cap": "ln(market_cap)",
    "log_move": "log1p(abs(price_change_percentage_24h))",
}

_SINGULARITY_TOLERANCE = 1e-12


def examples(daily: DataFrame) -> DataFrame:
    """Build the features and the ``log_volume`` target for daily rows where all of them are defined."""
    valid_df = drop_null_dates(daily).filter(
        "total_volume > 0 and market_cap > 0 and price_change_percentage_24h is not null"
    )
    feature_exprs = (f"{expr} as {name}" for name, expr in FEATURES.items())
    return valid_df.selectExpr(
        "coin_id", "extract_date", "ln(total_volume) as log_volume", *feature_exprs
    )


@dataclass(frozen=True)
class VolumeModel:
    """An ordinary least squares regression of ``log_volume``. The intercept is None if there is no unique solution."""

    intercept: float | None
    weights: dict[str, float]

    @classmethod
    def fit(cls, train_df: DataFrame) -> "VolumeModel":
        """Solve the normal equations using means and covariances computed in a single pass."""
        column_names = [*FEATURES, "log_volume"]
        means, *covariances = train_df.selectExpr(
            f"array({', '.join(f'avg({name})' for name in column_names)})",
            *(
                f"array({', '.join(f'covar_pop({feature}, {name})' for name in column_names)})"
                for feature in FEATURES
            ),
        ).first()
        if means[0] is None:
            return cls(None, {})
        feature_cov = np.array(covariances)[:, :-1]
        target_cov = np.array(covariances)[:, -1]
        variances = np.diag(feature_cov)
        if (
            variances.min() <= _SINGULARITY_TOLERANCE**2
            or np.linalg.det(feature_cov) <= _SINGULARITY_TOLERANCE * variances.prod()
        ):
            return cls(None, {})
        weights = np.linalg.solve(feature_cov, target_cov)
        return cls(
            float(means[-1] - weights @ means[:-1]),
            dict(zip(FEATURES, weights.tolist())),
        )

    def score(self, examples_df: DataFrame) -> DataFrame:
        """Return the expected log volume and actual-to-expected volume ratio for each row produced by ``examples``."""
        prediction_expr = (
            "double(null)"
            if self.intercept is None
            else linear_predictor_expr(self.intercept, self.weights)
        )
        scored = examples_df.selectExpr(
            "coin_id",
            "extract_date",
            "log_volume",
            f"{prediction_expr} as expected_log_volume",
        )
        return scored.selectExpr(
            "*", "exp(log_volume - expected_log_volume) as volume_ratio"
        )
