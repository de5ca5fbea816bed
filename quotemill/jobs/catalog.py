"""Register the four relations in the session catalog so that jobs can query them by name instead of path."""

from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from quotemill.functions.decimals import exact_sum
from quotemill.functions.times import Clock, utc_now
from quotemill.marts.daily import daily_metrics, filter_latest_day
from quotemill.marts.leaderboards import top_performers
from quotemill.marts.staging import build_staging_sql
from quotemill.operators.sections import stacked
from quotemill.schemas import HISTORY_SCHEMA
from quotemill.warehouse import RELATIONS

NAMESPACES = ("public", "staging", "marts")


class CatalogWarehouse:
    """The history and both marts as external tables under ``root``, and staging as a view of the history.

    A table is replaced by writing a new directory and then updating the table's location, so readers
    always see a complete table. The registrations persist as long as the session catalog does.
    """

    def __init__(
        self, spark: SparkSession, root: str, namespaces: Sequence[str] = NAMESPACES
    ):
        self.spark = spark
        self.root = root
        self.namespaces = namespaces
        sources, staging, marts = namespaces
        self.history = f"{sources}.price_history"
        self.staged = f"{staging}.staged_prices"
        self.daily = f"{marts}.daily_metrics"
        self.leaderboards = f"{marts}.top_performers"

    def register(self, history: DataFrame, clock: Clock = utc_now) -> None:
        """Create any missing namespaces and rebuild all four relations from ``history``."""
        for namespace in self.namespaces:
            self.spark.sql("create namespace if not exists identifier(?)", [namespace])
        self._replace(self.history, history.selectExpr(*HISTORY_SCHEMA))
        self.spark.sql(
            f"create or replace view {self.staged} as {build_staging_sql(self.history)}"
        )
        self.rebuild_marts(clock)

    def append(self, rows: DataFrame) -> None:
        """Append rows to the history. They appear in the view immediately and in the marts after the next rebuild."""
        rows.selectExpr(*HISTORY_SCHEMA).write.insertInto(self.history)

    def rebuild_marts(self, clock: Clock = utc_now) -> None:
        """Rebuild both marts, clustering the daily mart by date to enable data skipping for single-day queries."""
        daily = daily_metrics(self.spark.table(self.staged))
        self._replace(
            self.daily,
            daily.hint("rebalance", "extract_date").sortWithinPartitions(
                "extract_date"
            ),
        )
        self._replace(
            self.leaderboards,
            top_performers(filter_latest_day(self.spark.table(self.daily)), clock()),
        )

    def _replace(self, table_name: str, rows: DataFrame) -> None:
        path = f"{self.root}/{table_name}/{uuid4().hex}"
        catalog = self.spark.catalog
        exists = catalog.tableExists(table_name)
        if exists and self.spark.table(table_name).dtypes != rows.dtypes:
            raise ValueError(f"{table_name} is taken by a relation with other columns")
        rows.write.parquet(path)
        if exists:
            self.spark.sql(f"alter table {table_name} set location {{path}}", path=path)
        else:
            catalog.createTable(table_name, path, "parquet", rows.schema)


def catalog_report(
    spark: SparkSession, namespaces: Sequence[str] = NAMESPACES
) -> DataFrame:
    """Report the type, row count, distinct coin count and price sum of each warehouse relation in the catalog."""
    return stacked(
        [
            spark.table(f"{namespace}.{relation.name}").select(
                lit(namespace).alias("table_schema"),
                lit(relation.name).alias("table_name"),
                lit("VIEW" if relation.tableType == "VIEW" else "BASE TABLE").alias(
                    "table_type"
                ),
                expr("count(*) as row_count"),
                expr("count(distinct coin_id) as coins"),
                exact_sum("current_price", 8).alias("price_sum"),
            )
            for namespace in namespaces
            for relation in spark.catalog.listTables(namespace)
            if not relation.isTemporary and relation.name in RELATIONS
        ]
    )
