"""Exact medians of groups that are too large for Spark's ``median``, which holds a group in memory."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, expr, percentile_approx

from quotemill.operators.series import Slicing, with_window_lookups, sum_before
from quotemill.sources.scratch import broadcast_if_small, materialize

_SKETCH_ACCURACY = 1000
_QUANTILE_MARGIN = 3 / _SKETCH_ACCURACY


def exact_median(
    df: DataFrame, key_col: str, value_col: str, output_col: str
) -> DataFrame:
    """Compute the exact median of ``value_col`` per ``key_col``, ignoring null keys and values.

    For an even count, the two middle values are averaged. A quantile sketch with a guaranteed rank
    error gives lower and upper bounds on each group's median. Clipping values to those bounds preserves
    the median and leaves few distinct values to count and sort.
    """
    values = df.selectExpr(key_col, f"double({value_col}) as value").filter(
        "value is not null"
    )
    bounds = values.groupBy(key_col).agg(
        expr("count(*) as size"),
        percentile_approx(
            "value", [0.5 - _QUANTILE_MARGIN, 0.5 + _QUANTILE_MARGIN], _SKETCH_ACCURACY
        ).alias("bracket"),
    )
    counts = (
        values.join(broadcast_if_small(materialize(bounds, "median")), key_col)
        .groupBy(
            key_col,
            "size",
            expr("least(greatest(value, bracket[0]), bracket[1]) as value"),
        )
        .count()
    )
    counts = materialize(counts, "median")
    cumulative_counts = with_window_lookups(
        counts, Slicing.measure(counts, key_col, "value"), smaller=sum_before("count")
    )
    middle_values = cumulative_counts.filter(
        "2 * smaller <= size and 2 * (smaller + count) >= size"
    )
    return middle_values.groupBy(key_col).agg(avg("value").alias(output_col))
