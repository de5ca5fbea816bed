"""Helpers for running streaming jobs and replaying stored tables as streams."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from quotemill.session import default_settings
from quotemill.sources.merged import MergedTable
from quotemill.sources.scratch import Scratch
from quotemill.sources.tables import read_table, table_path

NUM_MICRO_BATCHES = 3
ROWS_PER_REPLAYED_FILE = 100_000

_ROCKSDB_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame with its ``foreachBatch`` handler, checkpoint location and output reader."""

    stream: DataFrame
    on_arrival: Callable[[DataFrame, int], object]
    checkpoint: str
    result: Callable[[], DataFrame]

    def start(self, **trigger: object) -> StreamingQuery:
        """Start or resume the query with a ``DataStreamWriter`` trigger, such as ``processingTime="1 hour"``."""
        writer = self.stream.writeStream.outputMode("update").option(
            "checkpointLocation", self.checkpoint
        )
        with default_settings(self.stream.sparkSession, _ROCKSDB_STATE_STORE_SETTINGS):
            return writer.foreachBatch(self.on_arrival).trigger(**trigger).start()

    def catch_up(self) -> DataFrame:
        """Process all available data, stop, and return the result."""
        self.start(availableNow=True).awaitTermination()
        return self.result()


def build_incremental_aggregation(
    partials: DataFrame,
    agg_fn: Callable[[DataFrame], DataFrame],
    folder: str,
    date_column: str,
) -> StreamJob:
    """Build a job that incrementally aggregates ``partials`` into a table under ``folder``, partitioned by ``date_column``.

    ``agg_fn`` must accept its own output, and its groups must not span dates.
    """
    table = MergedTable(
        partials.sparkSession, f"{folder}/table", agg_fn(partials).schema, date_column
    )
    table.create()

    def process_micro_batch(micro_batch: DataFrame, micro_batch_id: int) -> None:
        table.merge(
            agg_fn(micro_batch),
            lambda old, new: agg_fn(old.unionByName(new)),
            token=str(micro_batch_id),
        )

    return StreamJob(partials, process_micro_batch, f"{folder}/checkpoint", table.read)


def get_files_per_trigger(num_files: int, arrivals: int = NUM_MICRO_BATCHES) -> int:
    return max(1, ceil(num_files / arrivals))


def read_table_as_stream(
    spark: SparkSession,
    data_dir: str,
    name: str,
    columns: Sequence[str] = ("*",),
    arrivals: int = NUM_MICRO_BATCHES,
) -> DataFrame:
    """Replay a stored table as a stream of approximately ``arrivals`` micro-batches.

    Files are streamed in place. A table with too few files is first split into a scratch directory.
    """
    rows = read_table(spark, data_dir, name).selectExpr(*columns)
    path = table_path(data_dir, name)
    if len(rows.inputFiles()) < max(arrivals, 2):
        path = f"{Scratch(spark, 'replay').path}/{name}"
        rows_per_file = min(ROWS_PER_REPLAYED_FILE, ceil(rows.count() / arrivals))
        rows.write.option("maxRecordsPerFile", rows_per_file).parquet(path)
        rows = spark.read.schema(rows.schema).parquet(path)
    reader = spark.readStream.schema(rows.schema)
    return reader.option(
        "maxFilesPerTrigger", get_files_per_trigger(len(rows.inputFiles()), arrivals)
    ).parquet(path)
