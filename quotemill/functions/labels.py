"""Market-cap tiers and price-movement classes."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import array_position, coalesce, expr, lit

# Tiers in descending order, and the inclusive upper bound on market-cap rank for all but the last.
TIERS = ("Large Cap", "Mid Cap", "Small Cap", "Micro Cap")
TIER_RANKS = (10, 50, 200)

# Movement classes in descending order, and the minimum 24-hour change (percent) for all but the last.
MOVEMENTS = ("Strong Pump", "Pump", "Stable", "Dump", "Strong Dump")
MOVEMENT_THRESHOLDS = (10, 5, -5, -10)

STRONG_PUMP, PUMP, STABLE, DUMP, STRONG_DUMP = MOVEMENTS


def _classify(
    value: str,
    comparison_op: str,
    bounds: Sequence[float],
    labels: Sequence[str],
    null_label: str | None,
) -> Column:
    buckets = zip(bounds, labels[:-1], strict=True)
    cases = " ".join(
        f"when {value} {comparison_op} {bound} then '{label}'"
        for bound, label in buckets
    )
    label_expr = expr(f"case {cases} when {value} is not null then '{labels[-1]}' end")
    return coalesce(label_expr, lit(null_label))


def tier(
    rank: str, bounds: Sequence[int] = TIER_RANKS, null_label: str | None = TIERS[-1]
) -> Column:
    """Map a market-cap rank to its tier. Unranked coins default to the lowest tier."""
    return _classify(rank, "<=", bounds, TIERS, null_label)


def movement(
    change: str,
    bounds: Sequence[float] = MOVEMENT_THRESHOLDS,
    null_label: str | None = STRONG_DUMP,
) -> Column:
    """Map a 24-hour price change to its movement class. Null changes default to the lowest class."""
    return _classify(change, ">=", bounds, MOVEMENTS, null_label)


def tier_number(label: str) -> Column:
    """Return a tier's display order, from 1 for the highest tier to 4 for the lowest."""
    return array_position(lit(list(TIERS)), expr(label))
