"""The price history table: one row per coin and extraction, stored as plain Parquet with a batch ledger."""

from collections.abc import Sequence
from datetime import datetime
from functools import cached_property, reduce
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, zeroifnull
from pyspark.sql.types import StructType

from quotemill.functions.times import batch_day, timestamp_ntz_literal
from quotemill.ingest.load import BLOCK_SIZE, with_ids
from quotemill.schemas import (
    HISTORY_SCHEMA,
    LOADED_SCHEMA,
    OBSERVATION_SCHEMA,
    RECORD_POSITION_SCHEMA,
    to_ddl,
)
from quotemill.sources.files import Folder, partition_name
from quotemill.sources.merged import MergedTable
from quotemill.sources.tables import empty_table, to_local_relation, write_table

# One row per stored batch. ``load`` identifies its data folder, ``sequence`` orders it relative to deliveries,
# and ``replaced`` counts the rows it supersedes in the base and in earlier deliveries.
LEDGER_SCHEMA = {
    "batch_id": "string",
    "records": "bigint",
    "checksum": "bigint",
    "replaced": "bigint",
    "stored_at": "timestamp_ntz",
    "load": "string",
    "sequence": "int",
    "batch_day": "string",
}

_PARTITION_COLUMNS = ("batch_day", "load")


def record_checksum() -> Column:
    """Hash a typed record and its position. A batch's ``checksum`` is the XOR of its record hashes."""
    return expr(
        f"xxhash64({', '.join(f'{name}, {name} is null' for name in (*RECORD_POSITION_SCHEMA, *OBSERVATION_SCHEMA))})"
    )


class _Totals(NamedTuple):
    """The current row count, the last allocated ID, and the maximum ``batch_id`` in the base or any delivery."""

    rows: int = 0
    last_id: int = 0
    last_appended: str = ""

    @classmethod
    def of(cls, df: DataFrame) -> "_Totals":
        return cls(
            *df.selectExpr(
                "count(*)", "greatest(max(id), 0)", "coalesce(max(batch_id), '')"
            ).first()
        )


class HistoryTable:
    """The history table at ``path``, combining rows from three sources.

    * ``base`` is an existing or compacted history. It is read in place, is never modified, and
      must be the same every time the table is opened.
    * ``batches/`` holds batches loaded in full, partitioned by day and load. A batch replaces all
      earlier rows with the same ``batch_id``.
    * ``deliveries/`` has one folder per named append, such as a streaming micro-batch.

    ``ledger/`` holds one row per batch, plus the table totals. A load is committed only when the ledger
    references it, which makes loads atomic. Replay detection, ID allocation and totals use only the
    ledger rows for the affected days, so the cost of a load is independent of table size.
    Only one writer is supported at a time.
    """

    def __init__(self, spark: SparkSession, path: str, base: DataFrame | None = None):
        self.spark = spark
        self.base = base
        self.ledger = MergedTable(
            spark,
            f"{path}/ledger",
            StructType.fromDDL(to_ddl(LEDGER_SCHEMA)),
            "batch_day",
        )
        self._root = Folder(spark, path)
        self._batches = Folder(spark, f"{path}/batches")
        self._deliveries = Folder(spark, f"{path}/deliveries")
        if self._root.has("_last_id"):
            raise ValueError(
                f"{path} has no ledger; compact it with quotemill 0.1 and give the result as a new base"
            )

    def create(self) -> None:
        """Create the table if it does not exist."""
        self._root.create()

    def read(self) -> DataFrame:
        """Return all current rows, with the columns of ``schemas.HISTORY_SCHEMA``."""
        if self.base is None and not self._root.exists():
            raise FileNotFoundError(f"There is no history at {self._root.path}")
        appended_df = self._appended()
        ledger = self.ledger.latest()
        if not ledger.parts:
            return appended_df.drop("sequence")
        loads = (
            ledger.read()
            .filter("replaced > 0")
            .selectExpr("batch_id as loaded_batch", "sequence as load_sequence")
        )
        current_df = appended_df.join(
            loads, expr("batch_id = loaded_batch and sequence < load_sequence"), "anti"
        )
        return current_df.drop("sequence").union(
            self.batches().selectExpr(*HISTORY_SCHEMA)
        )

    def batches(self, days: Sequence[str] | None = None) -> DataFrame:
        """Return committed batch rows with their page and position, pruning partitions to ``days`` if given."""
        if not self._batches.exists():
            return empty_table(self.spark, LOADED_SCHEMA)
        paths = (
            [self._batches.path]
            if days is None
            else self._batches.partition_paths("batch_day", days)
        )
        reader = self.spark.read.schema(
            to_ddl(LOADED_SCHEMA | dict.fromkeys(_PARTITION_COLUMNS, "string"))
        )
        df = reader.option("basePath", self._batches.path).parquet(*paths)
        return df.join(
            self.ledger.latest().read(days), ["batch_id", "load"], "semi"
        ).selectExpr(*LOADED_SCHEMA)

    def deliveries(self) -> DataFrame:
        """Return the appended rows, with their page and position where available."""
        return self._delivered().selectExpr(*LOADED_SCHEMA)

    def last_id(self) -> int:
        """Return the ID high-water mark, a non-negative upper bound on every ID ever stored."""
        return self._totals().last_id

    def row_count(self) -> int:
        return self._totals().rows

    def store_batches(
        self, df: DataFrame, batches: DataFrame, now: datetime
    ) -> DataFrame:
        """Store the typed rows in ``df`` for ``batches``, skipping batches already stored with identical rows.

        ``batches`` is a local relation (see ``to_local_relation``) with ``batch_id``, ``records``, ``checksum``
        and the columns of ``batch_extent``. An empty batch deletes its earlier rows. Returns the batches'
        ledger rows.
        """
        totals = self._totals()
        ledger = self.ledger.latest()
        incoming_batches = batches.withColumn("batch_day", batch_day("batch_id"))
        days = {day for (day,) in incoming_batches.select("batch_day").collect()}
        load_metadata = {
            "stored_at": timestamp_ntz_literal(now),
            "load": lit(uuid4().hex),
            "sequence": lit(ledger.number + 1),
        }
        existing_entries = ledger.read(days)
        comparison_df = to_local_relation(
            incoming_batches.join(
                existing_entries.selectExpr("batch_id", "struct(*) as old"),
                "batch_id",
                "left",
            )
            .join(self._appended_counts(batches, totals), "batch_id", "left")
            .withColumns({"replaced": zeroifnull("replaced"), **load_metadata})
            .withColumn(
                "is_stored",
                expr("records <=> old.records and checksum <=> old.checksum"),
            )
        )
        changed_batches = comparison_df.filter("not is_stored")
        row_delta_expr = (
            "records - replaced - coalesce(old.records - old.replaced, 0) as growth"
        )
        if deltas := changed_batches.selectExpr(
            row_delta_expr, f"coalesce({BLOCK_SIZE}, 0) as ids"
        ).collect():
            output_df = with_ids(
                df.withColumn("created_at", timestamp_ntz_literal(now)),
                changed_batches,
                totals.last_id,
                *_PARTITION_COLUMNS,
            )
            write_table(
                output_df.selectExpr(*LOADED_SCHEMA, *_PARTITION_COLUMNS),
                self._batches.path,
                _PARTITION_COLUMNS,
                ["id"],
                mode="append",
            )
            totals = totals._replace(
                rows=totals.rows + sum(delta.growth for delta in deltas),
                last_id=totals.last_id + sum(delta.ids for delta in deltas),
            )
            merged_entries = existing_entries.join(
                changed_batches, "batch_id", "anti"
            ).unionByName(changed_batches.selectExpr(*LEDGER_SCHEMA))
            self.ledger.stage(merged_entries, days, **self._notes(totals)).publish()
        return comparison_df.selectExpr(
            *(f"if(is_stored, old.{name}, {name}) as {name}" for name in LEDGER_SCHEMA)
        )

    def append(self, df: DataFrame, delivery_id: str) -> None:
        """Append rows idempotently: repeating a ``delivery_id`` is a no-op.

        Rows are written to a staging folder, registered in the ledger, and committed by renaming the folder.
        """
        folder_name = partition_name("delivery", delivery_id)
        staging_name = f"_{uuid4().hex}"
        if self._deliveries.has(folder_name):
            return
        totals = self._totals()
        ledger = self.ledger.latest()
        df = df.selectExpr(
            *(name for name in LOADED_SCHEMA if name in df.columns),
            f"{ledger.number + 1} as sequence",
        )
        df.write.parquet(f"{self._deliveries.path}/{staging_name}")
        staged_totals = _Totals.of(
            self.spark.read.schema(df.schema).parquet(
                f"{self._deliveries.path}/{staging_name}"
            )
        )
        totals = totals._replace(
            last_id=max(totals.last_id, staged_totals.last_id),
            last_appended=max(totals.last_appended, staged_totals.last_appended),
        )
        ledger.successor(
            **self._notes(totals), announced={folder_name: staged_totals.rows}
        ).publish()
        self._deliveries.move(staging_name, self._deliveries, folder_name)

    @cached_property
    def _base_totals(self) -> _Totals:
        return _Totals() if self.base is None else _Totals.of(self.base)

    def _notes(self, totals: _Totals) -> dict[str, object]:
        return {"totals": totals, "has_base": self.base is not None}

    def _totals(self) -> _Totals:
        metadata = self.ledger.latest().notes
        if not metadata:
            return self._base_totals
        if metadata["has_base"] != (self.base is not None):
            raise ValueError(
                f"The history at {self._root.path} was begun with another base"
            )
        totals = _Totals(*metadata["totals"])
        committed_count = sum(
            count
            for name, count in metadata.get("announced", {}).items()
            if self._deliveries.has(name)
        )
        return totals._replace(rows=totals.rows + committed_count)

    def _delivered(self) -> DataFrame:
        schema = {**LOADED_SCHEMA, "sequence": "int", "delivery": "string"}
        if not self._deliveries.exists():
            return empty_table(self.spark, schema)
        return self.spark.read.schema(to_ddl(schema)).parquet(self._deliveries.path)

    def _appended(self) -> DataFrame:
        """Return all base and delivery rows with their ``sequence``, including superseded rows."""
        base_dfs = (
            []
            if self.base is None
            else [self.base.selectExpr(*HISTORY_SCHEMA, "0 as sequence")]
        )
        return reduce(
            DataFrame.union,
            [*base_dfs, self._delivered().selectExpr(*HISTORY_SCHEMA, "sequence")],
        )

    def _appended_counts(self, batches: DataFrame, totals: _Totals) -> DataFrame:
        """Count the appended rows that each batch supersedes, as ``replaced``.

        New batch IDs usually exceed all appended ones, in which case no rows are scanned.
        """
        batch_ids = [
            batch_id
            for (batch_id,) in batches.select("batch_id").collect()
            if batch_id <= totals.last_appended
        ]
        overlap_filter = (
            col("batch_id").between(min(batch_ids), max(batch_ids))
            if batch_ids
            else lit(False)
        )
        return (
            self._appended()
            .filter(overlap_filter)
            .groupBy("batch_id")
            .agg(expr("count(*) as replaced"))
        )
