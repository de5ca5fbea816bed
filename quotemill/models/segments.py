"""Cluster coins by size, liquidity and volatility, as a data-driven alternative to the rank tiers."""

from dataclasses import dataclass

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.marts.daily import drop_null_dates

FEATURES = {
    "log_cap": "ln(market_cap)",
    "log_turnover": "ln(double(total_volume) / market_cap)",
    "log_move": "log1p(abs(price_change_percentage_24h))",
}

# Means of identical logarithms can differ by floating-point error, so a feature whose standard
# deviation is at or below this threshold is treated as constant.
_MIN_SPREAD = 1e-12
_NUM_INITIALIZATIONS = 10


def coin_features(daily: DataFrame) -> DataFrame:
    """Average each feature per coin, using only days on which all three features are defined."""
    valid_df = drop_null_dates(daily).filter(
        "market_cap > 0 and total_volume > 0 and price_change_percentage_24h is not null"
    )
    return valid_df.groupBy("coin_id").agg(
        *(F.expr(f"avg({expr}) as {name}") for name, expr in FEATURES.items())
    )


def _scaled_feature_exprs(means: list[float], scales: list[float]) -> list[str]:
    return [
        f"({name} - {mean!r}D) * {scale!r}D"
        for name, mean, scale in zip(FEATURES, means, scales)
    ]


@dataclass(frozen=True)
class Segments:
    """Feature standardisation parameters and the cluster centres in the standardised space."""

    means: list[float]
    scales: list[float]
    centres: list[list[float]]

    @classmethod
    def fit(cls, features_df: DataFrame, num_segments: int = 5) -> "Segments":
        """Fit k-means to the output of ``coin_features``, retrying in the rare case of an empty cluster."""
        stat_exprs = (
            ", ".join(f"coalesce({agg_func}({name}), 0)" for name in FEATURES)
            for agg_func in ("avg", "stddev_pop")
        )
        means, stddevs = features_df.selectExpr(
            *(f"array({expr})" for expr in stat_exprs)
        ).first()
        scales = [1 / stddev if stddev > _MIN_SPREAD else 0.0 for stddev in stddevs]
        if not any(scales):
            return cls(means, scales, [[0.0] * len(FEATURES)])

        points = features_df.selectExpr(
            f"array({', '.join(_scaled_feature_exprs(means, scales))}) as point"
        )
        vectors = points.select(array_to_vector("point").alias("features"))
        for seed in range(_NUM_INITIALIZATIONS):
            model = KMeans(
                k=num_segments, seed=seed, initSteps=2 + seed, maxIter=100, tol=1e-3
            ).fit(vectors)
            centres = [
                centre.tolist()
                for centre, size in zip(
                    model.clusterCenters(), model.summary.clusterSizes
                )
                if size
            ]
            if (
                len(centres) == num_segments
                or len(centres) == points.distinct().count()
            ):
                break
        return cls(means, scales, sorted(centres, reverse=True))

    def assign(self, features_df: DataFrame) -> DataFrame:
        """Add the index of the nearest cluster centre as ``segment``. Segment 0 has the largest market caps."""
        scaled_exprs = _scaled_feature_exprs(self.means, self.scales)
        distances = (
            " + ".join(
                f"pow({expr} - {coord!r}D, 2)"
                for expr, coord in zip(scaled_exprs, centre)
            )
            for centre in self.centres
        )
        candidates = ", ".join(
            f"struct({distance} as distance, {index} as segment)"
            for index, distance in enumerate(distances)
        )
        return features_df.selectExpr(
            "*", f"array_min(array({candidates})).segment as segment"
        )
