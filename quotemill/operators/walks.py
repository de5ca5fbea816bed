"""Apply Python functions to ordered series, for recurrences that window functions cannot express.

Spark partitions and sorts the data. Python processes one Arrow batch at a time, which may hold many series.
"""

from collections.abc import Callable, Iterator, Sequence
from itertools import groupby, islice
from operator import itemgetter

import pandas as pd
from pyspark.sql import DataFrame

_ROWS_PER_BATCH = 10_000


def _partition_and_sort(df: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """Partition by ``keys`` and sort each series by ``order``.

    A window enforces this distribution. Unlike ``repartition``, it adds no shuffle when the data is
    already partitioned correctly, such as after another window over the same series.
    """
    partitioned_df = df.selectExpr(
        "*",
        f"row_number() over (partition by {', '.join(keys)} order by {order}) as _place",
    )
    return (
        partitioned_df.where("_place > 0")
        .drop("_place")
        .sortWithinPartitions(*keys, order)
    )


def map_series_rows(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    func: Callable[[Iterator[tuple]], Iterator[tuple]],
    schema: str,
) -> DataFrame:
    """Stream each series through ``func`` as tuples, without buffering the whole series in memory."""
    get_series_key = itemgetter(*(df.columns.index(key) for key in keys))

    def map_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = (
            row for pdf in batches for row in zip(*(pdf[name].tolist() for name in pdf))
        )
        results = (
            result
            for _, series in groupby(rows, get_series_key)
            for result in func(series)
        )
        while output_batch := list(islice(results, _ROWS_PER_BATCH)):
            yield pd.DataFrame(output_batch)

    return _partition_and_sort(df, keys, order).mapInPandas(map_partition, schema)


def map_short_series(
    df: DataFrame,
    key: str,
    order: str,
    func: Callable[[pd.DataFrame], pd.DataFrame],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to sorted batches of complete series. Each series must be short, such as one row per day."""

    def map_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pending_pdf = None
        for pdf in batches:
            pdf = pd.concat([pending_pdf, pdf], ignore_index=True)
            is_last_series = pdf[key] == pdf[key].iloc[-1]
            pending_pdf = pdf[is_last_series]
            if not is_last_series.all():
                yield func(pdf[~is_last_series])
        if pending_pdf is not None:
            yield func(pending_pdf.reset_index(drop=True))

    return _partition_and_sort(df, [key], order).mapInPandas(map_partition, schema)
