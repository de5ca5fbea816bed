"""Top-k selection over a whole DataFrame or per group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, row_number


def top_k_per_group(
    df: DataFrame, keys: Sequence[str], order_by: str, k: int, rank_col: str = "rank"
) -> DataFrame:
    """Return the top ``k`` rows per group by the SQL ordering ``order_by``, numbered from 1 in ``rank_col``.

    Spark plans this with a partial ``WindowGroupLimit``: each map task emits at most ``k``
    rows per group, so large groups do not skew the shuffle.
    """
    row_number_expr = (
        f"row_number() over (partition by {', '.join(keys)} order by {order_by})"
    )
    return df.selectExpr("*", f"{row_number_expr} as {rank_col}").filter(
        f"{rank_col} <= {k}"
    )


def first_per_group(df: DataFrame, keys: Sequence[str], order_by: str) -> DataFrame:
    """Deduplicate on ``keys``, keeping the first row by ``order_by``. Null keys are grouped like any other value.

    Spark sorts fastest on the 8-byte prefix of the first sort key, so a hash of the keys is placed first.
    """
    hashed = df.selectExpr("*", f"xxhash64({', '.join(keys)}) as _hash")
    return top_k_per_group(hashed, ["_hash", *keys], order_by, 1, "_rank").drop(
        "_hash", "_rank"
    )


def top_k(
    df: DataFrame, order_by: Sequence[Column | str], k: int, rank_col: str = "position"
) -> DataFrame:
    """Return the top ``k`` rows, numbered from 1. The unpartitioned window only processes those ``k`` rows."""
    return (
        df.orderBy(*order_by)
        .limit(k)
        .withColumn(rank_col, row_number().over(Window.orderBy(*order_by)))
    )


def max_subquery(df: DataFrame, column: str) -> Column:
    """Return the maximum of ``column`` as a scalar subquery."""
    return df.selectExpr(f"max({column})").scalar()


def filter_to_max(df: DataFrame, column: str) -> DataFrame:
    """Return the rows where ``column`` equals its maximum. On a partition column, this enables partition pruning."""
    return df.filter(col(column) == max_subquery(df, column))
