"""Helpers for reading tables with explicit schemas and writing partitioned tables."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from quotemill.functions.times import batch_day
from quotemill.schemas import TABLE_SCHEMAS, to_ddl
from quotemill.session import default_settings
from quotemill.sources.files import Folder

# All output of a run is partitioned by batch day and batch ID.
BATCH_PARTITION_COLUMNS = ("batch_day", "batch_id")

# Each output directory has a fixed overhead. Coalescing by size alone would put all small partitions in one task.
_SMALL_PARTITION_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1b"
}

_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its schema from ``schemas.TABLE_SCHEMAS``, avoiding a schema inference job."""
    return spark.read.schema(to_ddl(TABLE_SCHEMAS[name])).parquet(
        table_path(data_dir, name)
    )


def empty_table(spark: SparkSession, columns: Mapping[str, str]) -> DataFrame:
    null_exprs = ", ".join(
        f"cast(null as {data_type}) as {name}" for name, data_type in columns.items()
    )
    return spark.sql(f"select {null_exprs} where false")


def write_table(
    rows: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    sort_by: Sequence[str] = (),
    *,
    keep_other_partitions: bool = False,
    file_format: str = "parquet",
    mode: str = "overwrite",
) -> None:
    """Overwrite or append to a table. ``keep_other_partitions`` enables dynamic partition overwrite.

    Rows are rebalanced on the partition columns, so a small partition is written as one file and
    a large one is split across tasks according to its size.
    """
    if partition_by:
        rows = rows.hint("rebalance", *partition_by).sortWithinPartitions(
            *partition_by, *sort_by
        )
    options = _JSON_OPTIONS if file_format == "json" else {}
    overwrite_mode = "dynamic" if keep_other_partitions else "static"
    rows.write.save(
        path,
        file_format,
        mode,
        list(partition_by),
        partitionOverwriteMode=overwrite_mode,
        **options,
    )


def write_new_table(
    rows: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    file_format: str = "parquet",
) -> None:
    """Write a table, failing if ``path`` is not empty so that a mistyped path cannot cause data loss."""
    if Folder(rows.sparkSession, path).names():
        raise FileExistsError(f"{path} is not empty; give a new folder")
    write_table(rows, path, partition_by, file_format=file_format, mode="append")


def write_batches(
    rows: DataFrame,
    path: str,
    file_format: str = "parquet",
    subpartition_by: Sequence[str] = (),
) -> None:
    """Write each batch to its own partition, overwriting it if it exists so that replays are idempotent."""
    with default_settings(rows.sparkSession, _SMALL_PARTITION_SETTINGS):
        write_table(
            rows.withColumn("batch_day", batch_day("batch_id")),
            path,
            (*BATCH_PARTITION_COLUMNS, *subpartition_by),
            keep_other_partitions=True,
            file_format=file_format,
        )


def read_batches(
    spark: SparkSession,
    path: str,
    columns: Mapping[str, str],
    file_format: str = "parquet",
) -> DataFrame:
    """Read a table written by ``write_batches``. Malformed JSON raises an error instead of producing null rows."""
    schema = to_ddl({**columns, "batch_day": "string"})
    return spark.read.load(path, file_format, schema, mode="FAILFAST").selectExpr(
        *columns
    )


def write_and_read_table(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``rows`` as a new Parquet table and read it back."""
    write_new_table(rows, path, partition_by)
    return (
        rows.sparkSession.read.schema(rows.schema)
        .parquet(path)
        .selectExpr(*rows.columns)
    )


def write_and_read_batches(
    rows: DataFrame, path: str, file_format: str = "parquet"
) -> DataFrame:
    """Write ``rows`` partitioned by batch and read the whole table back."""
    write_batches(rows, path, file_format)
    return read_batches(rows.sparkSession, path, dict(rows.dtypes), file_format)


def collect_distinct_values(rows: DataFrame, partition_column: str) -> list:
    """Collect the distinct values of a time partition column, such as day or hour, whose cardinality is low."""
    return [row[0] for row in rows.selectExpr(partition_column).distinct().collect()]


def to_local_relation(rows: DataFrame) -> DataFrame:
    """Collect job metadata (one row per batch) into a local relation that is embedded in downstream plans.

    Spark then knows its size and can filter and project it without launching a job.
    """
    return rows.sparkSession.createDataFrame(rows.toArrow(), rows.schema)


def join_by_batch(batches: DataFrame, details: DataFrame) -> DataFrame:
    """Left-join two ``to_local_relation`` results on ``batch_id`` in one task, without a broadcast or shuffle."""
    return batches.coalesce(1).join(
        details.coalesce(1).hint("shuffle_hash"), "batch_id", "left"
    )


def read_days(
    table: Folder,
    schema: StructType,
    date_column: str,
    days: Sequence[date | str | None],
) -> DataFrame:
    """Read the given days from a table partitioned by ``date_column``, without listing other partitions."""
    reader = table.spark.read.schema(schema).option("basePath", table.path)
    return reader.parquet(*table.partition_paths(date_column, days)).selectExpr(
        *schema.names
    )
