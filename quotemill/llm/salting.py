"""Key salting to mitigate data skew by distributing hot keys across multiple tasks."""

from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    count,
    explode,
    lit,
    pmod,
    sequence,
)

from quotemill.session import get_shuffle_partitions
from quotemill.sources.scratch import materialize

_SLICES_PER_TASK = 4


def slice_count(spark: SparkSession) -> int:
    """Return the number of equal-sized slices needed for a hash shuffle to balance load across tasks."""
    return _SLICES_PER_TASK * get_shuffle_partitions(spark)


class HotKeys:
    """Detects values of ``key`` that span more than one slice of ``rows`` and allocates one salt per slice.

    There are fewer hot keys than slices regardless of table size, so they are safe to broadcast.
    ``rows`` is scanned twice and should be materialized.
    """

    def __init__(self, rows: DataFrame, key: str):
        self.key = key
        rows_per_slice = max(1, ceil(rows.count() / slice_count(rows.sparkSession)))
        salt_counts_df = rows.groupBy(key).agg(
            F.ceil(count("*") / rows_per_slice).alias("n_salts")
        )
        self._salts = broadcast(
            materialize(salt_counts_df.filter("n_salts > 1"), "hot-keys")
        )

    def salted(self, rows: DataFrame, salt_expr: Column) -> DataFrame:
        """Add a ``salt`` column: ``salt_expr`` modulo the key's salt count for hot keys, and null otherwise."""
        return (
            rows.join(self._salts, self.key, "left")
            .withColumn("salt", pmod(salt_expr, "n_salts"))
            .drop("n_salts")
        )

    def join(self, rows: DataFrame, lookup: DataFrame, salt_expr: Column) -> DataFrame:
        """Left-join ``rows`` to ``lookup`` (one row per key), replicating each hot key's lookup row once per salt."""
        salted_df = self.salted(rows, salt_expr).fillna({"salt": 0})
        all_salts = explode(sequence(lit(0), coalesce("n_salts", lit(1)) - 1))
        replicated_df = (
            lookup.join(self._salts, self.key, "left")
            .withColumn("salt", all_salts)
            .drop("n_salts")
        )
        return salted_df.join(replicated_df, [self.key, "salt"], "left").drop("salt")
