"""Skew-aware ordered windows for series that are too large for one task.

A plain ``partition by key order by time`` sends a whole series to one task. This module splits the
few skewed keys that exceed the per-task row limit into consecutive slices. Windows run within each
slice, and one summary row per slice propagates values across slice boundaries. Results are exact
regardless of the boundaries, and with no skewed keys the plan is a plain window.
"""

from dataclasses import dataclass
from math import ceil, inf

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, when

from quotemill.operators.ranking import first_per_group
from quotemill.session import get_shuffle_partitions

# Session config for the maximum rows of one series per task. Defaults to the average rows per shuffle partition.
TASK_ROWS_SETTING = "spark.quotemill.series.taskRows"

MIN_TASK_ROWS = 20_000
SLICES_PER_TASK = 4
MAX_SLICES = 16_384
PROBES_PER_SLICE = 50

SLICE_COLUMN = "_slice"


@dataclass(frozen=True)
class Slicing:
    """The skewed keys to split and their slice boundaries on the numeric column ``order``.

    ``heavy_ties`` is true when a single ``order`` value fills at least one slice and so cannot be split.
    """

    key: str
    order: str
    long_keys: tuple = ()
    cuts: tuple[float, ...] = ()
    heavy_ties: bool = False

    @classmethod
    def measure(
        cls, rows: DataFrame, key: str, order: str, max_rows: float = inf
    ) -> "Slicing":
        """Detect keys that exceed the per-task row limit or ``max_rows``, and split them at quantiles of ``order``.

        Boundaries only affect load balancing, so ``rows`` can be any cheaper DataFrame with a similar distribution
        to the window input. At most ``MAX_SLICES`` keys and as many boundaries are collected to the driver.
        """
        spark = rows.sparkSession
        key_counts = (
            rows.groupBy(key)
            .count()
            .rollup(key)
            .agg(F.expr("sum(count) size"), F.expr("grouping_id() total"))
        )
        max_keys = (
            MAX_SLICES
            if max_rows < inf
            else min(get_shuffle_partitions(spark), MAX_SLICES)
        )
        top_counts = key_counts.orderBy(desc("total"), desc("size")).take(max_keys + 1)
        if not top_counts:
            return cls(key, order)
        default_task_rows = max(
            MIN_TASK_ROWS, top_counts[0].size // get_shuffle_partitions(spark)
        )
        task_rows = int(
            spark.conf.get(TASK_ROWS_SETTING, None) or min(default_task_rows, max_rows)
        )
        skewed_key_counts = {
            row[key]: row.size for row in top_counts[1:] if row.size > task_rows
        }
        if not skewed_key_counts:
            return cls(key, order)

        skewed_row_count = sum(skewed_key_counts.values())
        num_slices = min(
            MAX_SLICES, ceil(skewed_row_count * SLICES_PER_TASK / task_rows)
        )
        sample_df = rows.filter(col(key).isin(*skewed_key_counts)).sample(
            min(1.0, num_slices * PROBES_PER_SLICE / skewed_row_count), seed=0
        )
        boundaries = sample_df.approxQuantile(
            order, [i / num_slices for i in range(1, num_slices)], 0.1 / num_slices
        )
        return cls(
            key,
            order,
            tuple(skewed_key_counts),
            tuple(sorted(set(boundaries))),
            len(set(boundaries)) < len(boundaries),
        )

    @property
    def is_long(self) -> Column:
        return col(self.key).isin(*self.long_keys)

    @property
    def groups(self) -> list[str]:
        """The partition columns that identify a slice in the output of ``assign``."""
        return [self.key, SLICE_COLUMN] if self.cuts else [self.key]

    @property
    def series(self) -> str:
        """The SQL window specification for one slice."""
        return f"partition by {', '.join(self.groups)} order by {self.order}"

    def assign(self, rows: DataFrame) -> DataFrame:
        """Add the slice ID, which increases with ``order`` and is always 0 for non-skewed keys."""
        if SLICE_COLUMN in rows.columns:
            return rows
        if not self.cuts:
            return rows.withColumn(SLICE_COLUMN, lit(0))
        bucketizer = Bucketizer(
            splits=[float("-inf"), *self.cuts, float("inf")],
            inputCol=self.order,
            outputCol=SLICE_COLUMN,
        )
        slice_id = when(self.is_long, col(SLICE_COLUMN).cast("int")).otherwise(0)
        return bucketizer.transform(rows).withColumn(SLICE_COLUMN, slice_id)


@dataclass(frozen=True)
class WindowLookup:
    """SQL templates for a window function that can be evaluated across slices.

    ``window`` is applied both to rows and to slice summaries. ``summary`` aggregates a slice
    to one value, and ``combine`` merges the within-slice and cross-slice results.
    """

    value: str
    window: str
    summary: str
    combine: str = "coalesce({inside}, {outside})"


_PRECEDING_ROWS_WINDOW = (
    "over ({series} rows between unbounded preceding and 1 preceding)"
)


def lag_value(value: str) -> WindowLookup:
    """Build a lookup for ``value`` on the previous row. ``value`` must not be null."""
    return WindowLookup(
        value, "lag({value}) over ({series})", "max_by({value}, {order})"
    )


def lead_value(value: str) -> WindowLookup:
    """Build a lookup for ``value`` on the next row. ``value`` must not be null."""
    return WindowLookup(
        value, "lead({value}) over ({series})", "min_by({value}, {order})"
    )


def last_non_null(value: str) -> WindowLookup:
    """Build a lookup for the last non-null ``value`` in the preceding rows."""
    summary = "max_by({value}, {order}) filter (where {value} is not null)"
    return WindowLookup(value, "last({value}, true) " + _PRECEDING_ROWS_WINDOW, summary)


def max_before(value: str) -> WindowLookup:
    """Build a lookup for the maximum ``value`` over all preceding rows."""
    return WindowLookup(
        value,
        "max({value}) " + _PRECEDING_ROWS_WINDOW,
        "max({value})",
        "greatest({inside}, {outside})",
    )


def min_before(value: str) -> WindowLookup:
    """Build a lookup for the minimum ``value`` over all preceding rows."""
    return WindowLookup(
        value,
        "min({value}) " + _PRECEDING_ROWS_WINDOW,
        "min({value})",
        "least({inside}, {outside})",
    )


def sum_before(value: str) -> WindowLookup:
    """Build a lookup for the sum of ``value`` over all preceding rows (0 for the first row)."""
    window = "coalesce(sum({value}) " + _PRECEDING_ROWS_WINDOW + ", 0)"
    return WindowLookup(
        value, window, "sum({value})", "{inside} + coalesce({outside}, 0)"
    )


def deduplicate_series(rows: DataFrame, slicing: Slicing, tiebreaker: str) -> DataFrame:
    """Deduplicate on key and order, keeping the row with the highest ``tiebreaker`` value.

    The shuffle and sort are reused by a subsequent ``with_window_lookups``. Only heavy ties need a
    separate shuffle, before which each task reduces them to one row map-side.
    """
    if slicing.heavy_ties:
        return first_per_group(rows, [slicing.order, slicing.key], f"{tiebreaker} desc")
    is_last = f"not lead({slicing.order}) over ({slicing.series}, {tiebreaker}) <=> {slicing.order}"
    return (
        slicing.assign(rows)
        .selectExpr("*", f"{is_last} as _is_last")
        .filter("_is_last")
        .drop("_is_last")
    )


def with_window_lookups(
    rows: DataFrame, slicing: Slicing, **lookups: WindowLookup
) -> DataFrame:
    """Add one column per lookup. The key and order columns must be non-null and unique as a pair."""
    within_slice_exprs = {
        name: lookup.window.format(value=lookup.value, series=slicing.series)
        for name, lookup in lookups.items()
    }
    if not slicing.cuts:
        return rows.selectExpr(
            "*", *(f"{expr} as {name}" for name, expr in within_slice_exprs.items())
        )

    key = slicing.key
    cross_slice_window = f"partition by {key} order by {SLICE_COLUMN}"
    summary_exprs = []
    cross_slice_exprs = []
    result_exprs = []
    for name, lookup in lookups.items():
        cross_slice_col = f"_outside_{name}"
        summary_exprs.append(
            F.expr(
                lookup.summary.format(value=lookup.value, order=slicing.order)
            ).alias(name)
        )
        cross_slice_exprs.append(
            f"{lookup.window.format(value=name, series=cross_slice_window)} as {cross_slice_col}"
        )
        result_exprs.append(
            f"{lookup.combine.format(inside=within_slice_exprs[name], outside=cross_slice_col)} as {name}"
        )

    summary_df = (
        slicing.assign(rows.filter(slicing.is_long))
        .groupBy(key, SLICE_COLUMN)
        .agg(*summary_exprs)
    )
    joined_df = slicing.assign(rows).join(
        summary_df.selectExpr(key, SLICE_COLUMN, *cross_slice_exprs),
        [key, SLICE_COLUMN],
        "left",
    )
    return joined_df.selectExpr(*rows.columns, *result_exprs)


def with_running_total(
    rows: DataFrame, value: str, order: str, bucket: Column, output_col: str
) -> DataFrame:
    """Add the cumulative sum of ``value``, including the current row, ordered by the unique column ``order``.

    ``bucket`` is a coarser form of ``order`` with the same sort order, such as the date of a timestamp.
    Buckets are summed in parallel, and only their totals are processed in a single task.
    """
    bucketed_df = rows.withColumn("_section", bucket)
    offset_expr = sum_before("_total").window.format(
        value="_total", series="order by _section"
    )
    totals_df = bucketed_df.groupBy("_section").agg(F.expr(f"sum({value}) as _total"))
    offsets_df = totals_df.selectExpr("_section", f"{offset_expr} as _earlier")
    total_expr = f"_earlier + sum({value}) over (partition by _section order by {order}) as {output_col}"
    return bucketed_df.join(offsets_df, "_section").selectExpr(
        *rows.columns, total_expr
    )
