"""Input readers and output locations shared by the named queries."""

from pyspark.sql import DataFrame, SparkSession

from quotemill.jobs.build import rebuild_daily
from quotemill.marts.daily import daily_metrics, filter_latest_history_day
from quotemill.marts.prices import merge_daily_closes
from quotemill.marts.staging import clean_prices
from quotemill.sources.landing import write_landing, read_landing
from quotemill.sources.scratch import Scratch, materialize
from quotemill.sources.tables import read_table
from quotemill.warehouse import Warehouse


def history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "price_history")


def _read_staged_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read cleaned prices, skipping null checks on the wide, non-nullable name and symbol so they can be pruned."""
    return clean_prices(history(spark, data_dir), required=["current_price"])


def daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily mart on the fly. Spark prunes the columns that a query does not use."""
    return daily_metrics(_read_staged_prices(spark, data_dir))


def materialize_daily(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Materialize selected columns of the daily mart for queries that scan them multiple times."""
    return materialize(
        daily(spark, data_dir).selectExpr("coin_id", "extract_date", *columns), "daily"
    )


def read_all_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the daily closing prices from the price archive and the subsequent history."""
    return merge_daily_closes(
        read_table(spark, data_dir, "price_archive"), history(spark, data_dir)
    )


def read_latest_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily mart for the latest date, using only that date's history rows."""
    return daily_metrics(
        filter_latest_history_day(_read_staged_prices(spark, data_dir))
    )


def output(spark: SparkSession, name: str) -> str:
    """Return a new, unused output path."""
    return f"{Scratch(spark, name).path}/{name}"


def warehouse(spark: SparkSession, base_df: DataFrame | None = None) -> Warehouse:
    """Create a warehouse whose history is seeded from ``base_df``, or is empty if omitted."""
    return Warehouse(spark, output(spark, "warehouse"), base_df)


def create_warehouse_with_daily_mart(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a warehouse from the history table and build its full daily mart."""
    new_warehouse = warehouse(spark, history(spark, data_dir))
    rebuild_daily(new_warehouse)
    return new_warehouse


def create_landing_folder(spark: SparkSession, data_dir: str) -> str:
    """Unpack the archive table ``raw_snapshots`` into a landing folder, one file per row."""
    landing_dir = output(spark, "landing")
    write_landing(read_table(spark, data_dir, "raw_snapshots"), landing_dir)
    return landing_dir


def read_landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_landing(spark, create_landing_folder(spark, data_dir))
