"""Continuous data quality checks on the source stream."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from quotemill.functions.times import hour_start
from quotemill.marts.quality import find_null_failures
from quotemill.session import run_concurrently
from quotemill.sources.files import Folder
from quotemill.sources.merged import MergedTable
from quotemill.sources.tables import write_table
from quotemill.streaming.running import StreamJob

NULL_COUNTS = {
    "null_id": "id",
    "null_coin_id": "coin_id",
    "null_symbol": "symbol",
    "null_name": "name",
    "null_price": "current_price",
    "null_time": "extraction_timestamp",
}

_DUPLICATE_ID_PREDICATE = "id is not null and row_count > 1"
_SUM_EXPRS = [f"sum({name}) as {name}" for name in ("row_count", *NULL_COUNTS)]


def _merge_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("hour_stamp", "load_hour", "id").agg(*map(expr, _SUM_EXPRS))


def _count_by_hour_and_id(rows: DataFrame) -> DataFrame:
    """Count rows and nulls per load hour and ID, the finest grain the checks need."""
    null_flags = (
        f"int({column} is null) as {name}" for name, column in NULL_COUNTS.items()
    )
    with_load_hour = rows.withColumn("load_hour", hour_start("created_at"))
    hour_stamp = "translate(left(string(created_at), 13), ' -', '_') as hour_stamp"
    return _merge_counts(
        with_load_hour.selectExpr(
            hour_stamp, "load_hour", "id", "1 as row_count", *null_flags
        )
    )


def _summarize_by_hour(counts: DataFrame) -> DataFrame:
    duplicate_count = f"count_if({_DUPLICATE_ID_PREDICATE}) as repeated_ids"
    summary = counts.groupBy("hour_stamp", "load_hour").agg(
        *map(expr, [*_SUM_EXPRS, duplicate_count])
    )
    return summary.selectExpr(
        "*",
        f"if({' + '.join(NULL_COUNTS)} + repeated_ids = 0, 'pass', 'warn') as status",
    )


def monitor_quality(rows: DataFrame, folder: str) -> StreamJob:
    """Write failure counts per load hour to ``hours``, and the failures to ``null_rows`` and ``repeated_ids``.

    Duplicate IDs are also detected across micro-batches. Failed checks never stop the stream. The aggregate
    tables are partitioned by load hour, so each micro-batch rewrites only the affected partitions.
    """
    spark = rows.sparkSession
    counts_table = MergedTable(
        spark, f"{folder}/tallies", _count_by_hour_and_id(rows).schema, "hour_stamp"
    )
    summary_table = Folder(spark, f"{folder}/hours")
    summary_table.create()

    def overwrite_hour_partitions(result: DataFrame, path: str) -> None:
        write_table(result, path, ["hour_stamp"], keep_other_partitions=True)

    def process_micro_batch(micro_batch: DataFrame, micro_batch_id: int) -> None:
        if not counts_table.merge(
            _count_by_hour_and_id(micro_batch),
            lambda old, new: _merge_counts(old.unionByName(new)),
            token=str(micro_batch_id),
        ):
            return
        updated_counts = counts_table.published().read_last_write()
        duplicates = updated_counts.filter(_DUPLICATE_ID_PREDICATE).selectExpr(
            "hour_stamp", "load_hour", "id", "row_count as n_records"
        )
        null_failures = find_null_failures(micro_batch, list(NULL_COUNTS.values()))
        run_concurrently(
            spark,
            lambda: overwrite_hour_partitions(
                _summarize_by_hour(updated_counts), summary_table.path
            ),
            lambda: overwrite_hour_partitions(duplicates, f"{folder}/repeated_ids"),
            lambda: write_table(
                null_failures, f"{folder}/null_rows/arrival={micro_batch_id}"
            ),
        )

    def read_result() -> DataFrame:
        return (
            spark.read.schema(_summarize_by_hour(_count_by_hour_and_id(rows)).schema)
            .parquet(summary_table.path)
            .drop("hour_stamp")
        )

    return StreamJob(rows, process_micro_batch, f"{folder}/checkpoint", read_result)
