"""Daily return vectors, one row per coin, for analyses that operate on blocks of a coin-by-day matrix."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from quotemill.marts.prices import get_daily_closes, with_returns

MIN_RETURNS = 20


def return_vectors(daily: DataFrame, min_returns: int = MIN_RETURNS) -> DataFrame:
    """Return ``(coin_id, days, returns)`` rows, whose two parallel arrays have at most one element per day."""
    entry_sql = "if(daily_return is null, null, struct(unix_date(extract_date) as day, daily_return))"
    coin_returns = (
        with_returns(get_daily_closes(daily))
        .groupBy("coin_id")
        .agg(expr(f"collect_list({entry_sql}) as entries"))
    )
    return coin_returns.filter(f"size(entries) >= {min_returns}").selectExpr(
        "coin_id", "entries.day as days", "entries.daily_return as returns"
    )


def calendar(vectors: DataFrame) -> np.ndarray:
    """Return the sorted, distinct epoch days on which any coin has a return."""
    return np.array(
        sorted(
            row[0] for row in vectors.selectExpr("explode(days)").distinct().collect()
        ),
        dtype=np.int32,
    )


def to_matrix(
    block: pa.Table | pa.RecordBatch,
    days: np.ndarray | None = None,
    missing: float = 0.0,
) -> np.ndarray:
    """Convert ``return_vectors`` rows to a dense coin-by-day matrix. ``days`` defaults to the days in the block."""
    flat_days = np.asarray(pc.list_flatten(block["days"]))
    days = np.unique(flat_days) if days is None else days
    row_indices = np.repeat(
        np.arange(len(block)), np.asarray(pc.list_value_length(block["days"]))
    )
    matrix = np.full((len(block), len(days)), missing)
    matrix[row_indices, np.searchsorted(days, flat_days)] = np.asarray(
        pc.list_flatten(block["returns"])
    )
    return matrix
