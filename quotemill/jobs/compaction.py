"""Compact the history's many small per-batch files into a few files per date partition."""

from uuid import uuid4

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr

from quotemill.marts.daily import with_extract_date
from quotemill.schemas import HISTORY_SCHEMA, to_ddl
from quotemill.session import run_concurrently, get_shuffle_partitions
from quotemill.sources.files import Folder, partition_name
from quotemill.sources.scratch import Scratch

ROWS_PER_FILE = 5_000_000

_DAY = "extract_date"
_FILE_PLAN = pa.schema({"_day": pa.date32(), "_files": pa.int64()})


class CompactionError(RuntimeError):
    """Raised when the compacted table would not contain exactly the history's rows."""


def read_compacted(folder: Folder) -> DataFrame:
    """Read a history table partitioned by ``extract_date``."""
    return folder.spark.read.schema(to_ddl({**HISTORY_SCHEMA, _DAY: "date"})).parquet(
        folder.path
    )


def _compute_daily_checksums(rows: DataFrame) -> dict:
    """Return each day's row count and an order-independent checksum over all columns."""
    checksum = expr(f"sum(hash({', '.join(HISTORY_SCHEMA)}))")
    return {
        day: (count, hash_sum)
        for day, count, hash_sum in rows.groupBy(_DAY)
        .agg(F.count("*"), checksum)
        .collect()
    }


def _write_days(rows: DataFrame, file_counts: dict, path: str) -> None:
    """Write each date partition in ``file_counts`` using at most the given number of files."""
    spark = rows.sparkSession
    file_plan = spark.createDataFrame(
        pa.table([list(file_counts), list(file_counts.values())], schema=_FILE_PLAN)
    )
    with_file_counts = rows.join(broadcast(file_plan), expr(f"{_DAY} <=> _day"))
    repartitioned = with_file_counts.repartition(
        get_shuffle_partitions(spark), _DAY, expr("pmod(xxhash64(id), _files)")
    )
    sorted_rows = repartitioned.drop("_day", "_files").sortWithinPartitions(_DAY, "id")
    sorted_rows.write.save(path, "parquet", "append", _DAY)


def compact(
    history: DataFrame, path: str, rows_per_file: int = ROWS_PER_FILE
) -> DataFrame:
    """Compact ``history`` into the date-partitioned table at ``path`` and return that table.

    Each partition is staged and verified by row count and checksum before the same files are moved
    into place; the old partition is archived in ``<path>.superseded``. Matching partitions are skipped
    and ``history`` is never modified, so an interrupted run is safe to retry. The result can be used as the
    ``base`` of a new warehouse.
    """
    spark = history.sparkSession
    rows = with_extract_date(history.selectExpr(*HISTORY_SCHEMA))
    table = Folder(spark, path)
    table.create()
    expected, existing = run_concurrently(
        spark,
        lambda: _compute_daily_checksums(rows),
        lambda: _compute_daily_checksums(read_compacted(table)),
    )
    if existing.keys() - expected.keys():
        raise CompactionError(
            f"{path} holds days that the history lacks; compact into a new folder"
        )
    pending = {
        day: fingerprint
        for day, fingerprint in expected.items()
        if existing.get(day) != fingerprint
    }
    file_counts = {
        day: -(-count // rows_per_file) for day, (count, _) in pending.items()
    }

    with Scratch(spark, "compaction", parent=f"{table.path}.staging") as staging:
        _write_days(rows, file_counts, staging.path)
        written = _compute_daily_checksums(read_compacted(staging))
        if written != pending:
            raise CompactionError(
                f"Rewritten days differ: {[day for day in pending if written.get(day) != pending[day]]}"
            )
        superseded = Folder(spark, f"{table.path}.superseded/{uuid4().hex}")
        for partition in (partition_name(_DAY, day) for day in pending):
            if table.has(partition):
                superseded.create()
                table.move(partition, superseded, partition)
            staging.move(partition, table, partition)
    return read_compacted(table)


def day_report(compacted: DataFrame) -> DataFrame:
    """Return summary statistics and the file count for each date partition of a stored history."""
    rows = compacted.selectExpr("*", "_metadata.file_name as file_name")
    return rows.groupBy(_DAY).agg(
        expr("count(*) as row_count"),
        expr("count(distinct batch_id) as batches"),
        expr("count(distinct coin_id) as coins"),
        expr("min(id) as min_id"),
        expr("max(id) as max_id"),
        expr("sum(cast(current_price as decimal(38,8))) as price_sum"),
        expr("count(distinct file_name) as files"),
    )
