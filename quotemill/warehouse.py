"""The warehouse directory layout for all job output, and the four relations it exposes."""

from collections.abc import Mapping
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from quotemill.ingest.load import REJECTED_SCHEMA
from quotemill.marts.daily import DAILY_METRICS_SCHEMA, STORED_DAILY_SCHEMA
from quotemill.marts.leaderboards import TOP_PERFORMERS_SCHEMA
from quotemill.marts.staging import staged_prices
from quotemill.schemas import to_ddl
from quotemill.sources.history import HistoryTable
from quotemill.sources.merged import MergedTable

RELATIONS = ("price_history", "staged_prices", "daily_metrics", "top_performers")

# An entry is marked closed, but retained, once its batch loads without rejecting the record again.
QUARANTINE_SCHEMA = {**REJECTED_SCHEMA, "is_open": "boolean", "batch_day": "string"}

# Warehouses that share a session may register the same view names concurrently.
_views_lock = Lock()


class Warehouse:
    """A warehouse stored under ``root``, optionally seeded with the existing history ``base``.

    All state is stored in the directory, so any session can open it. Relations are registered as
    temporary views named ``<prefix><relation>``.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        base: DataFrame | None = None,
        prefix: str = "market_",
    ):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self.prefix = prefix

        self.landing = f"{self.root}/landing"
        self.processed = f"{self.root}/processed"
        self.unreadable_files = f"{self.root}/quarantine/files"
        self.rejected_records = f"{self.root}/quarantine/records"
        self.stream_quarantine = f"{self.root}/quarantine/stream"
        self.test_failures = f"{self.root}/test_failures"
        self.run_reports = f"{self.root}/reports/runs"
        self.dashboard = f"{self.root}/reports/dashboard"
        self.checkpoints = f"{self.root}/checkpoints"

        self.history = HistoryTable(spark, f"{self.root}/history", base)
        self.daily = self._table(
            "marts/daily_metrics",
            STORED_DAILY_SCHEMA,
            "extract_date",
            ["market_cap_rank"],
        )
        self.leaderboards = self._table("marts/top_performers", TOP_PERFORMERS_SCHEMA)
        self.refused_records = self._table(
            "quarantine/refused", QUARANTINE_SCHEMA, "batch_day"
        )

    def _table(
        self, name: str, columns: Mapping[str, str], *layout: object
    ) -> MergedTable:
        return MergedTable(
            self.spark,
            f"{self.root}/{name}",
            StructType.fromDDL(to_ddl(columns)),
            *layout,
        )

    def superseded(self) -> list[str]:
        """List the directories of old table versions, for a retention job to delete while no other job is running."""
        tables = (
            self.daily,
            self.leaderboards,
            self.refused_records,
            self.history.ledger,
        )
        return [folder for table in tables for folder in table.superseded()]

    def publish(self, relation: str) -> DataFrame:
        """Create or replace the temporary view for one of ``RELATIONS`` over the current data, and return it."""
        readers = {
            "price_history": self.history.read,
            "staged_prices": lambda: staged_prices(self.history.read()),
            "daily_metrics": lambda: self.daily.read().selectExpr(
                *DAILY_METRICS_SCHEMA
            ),
            "top_performers": self.leaderboards.read,
        }
        rows = readers[relation]()
        with _views_lock:
            rows.createOrReplaceTempView(self.prefix + relation)
            return self.spark.table(self.prefix + relation)
