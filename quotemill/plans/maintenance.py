"""Named queries for table refresh and maintenance jobs."""

from pyspark.sql import DataFrame, SparkSession

from quotemill.jobs import build, compaction, current_quotes, repair
from quotemill.jobs.catalog import CatalogWarehouse, catalog_report
from quotemill.marts.daily import with_extract_date
from quotemill.operators.sections import stacked
from quotemill.plans import inputs
from quotemill.sources.tables import read_table, write_and_read_table


def incremental_mart_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the marts, merge the incremental batch into them, and read the daily mart back."""
    warehouse = inputs.warehouse(spark, inputs.history(spark, data_dir))
    build.rebuild_marts(warehouse)
    build.refresh_marts(
        warehouse, read_table(spark, data_dir, "history_increment"), "increment"
    )
    return warehouse.publish("daily_metrics")


def mart_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Republish the marts and dashboard after an incremental load, returning the metrics visible at each stage."""
    warehouse = inputs.warehouse(spark, inputs.history(spark, data_dir))
    build.stage_release(warehouse).publish()
    metrics_by_stage = {"before": build.published_figures(warehouse)}
    warehouse.history.append(
        read_table(spark, data_dir, "history_increment"), "increment"
    )
    release = build.stage_release(warehouse)
    metrics_by_stage["staged"] = build.published_figures(warehouse)
    release.publish()
    metrics_by_stage["after"] = build.published_figures(warehouse)
    return stacked(
        metrics_df.selectExpr(f"'{stage}' as stage", "*")
        for stage, metrics_df in metrics_by_stage.items()
    )


def warehouse_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the four catalog relations, append the incremental batch, and read each by name in a new session."""
    warehouse = CatalogWarehouse(spark, inputs.output(spark, "catalog"))
    warehouse.register(inputs.history(spark, data_dir))
    warehouse.append(read_table(spark, data_dir, "history_increment"))
    return catalog_report(spark.newSession())


def latest_quote_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each coin's current quote, upsert the incremental batch, and read the table back."""
    table = current_quotes.quote_table(spark, inputs.output(spark, "quotes"))
    current_quotes.rebuild_quotes(table, inputs.history(spark, data_dir))
    current_quotes.upsert_quotes(
        table, read_table(spark, data_dir, "history_increment")
    )
    return current_quotes.read_quotes(table)


def history_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a deduplicated copy of the history table and return its rows."""
    output_dir = inputs.output(spark, "repair")
    deduplicated_df = repair.deduplicate_history(
        inputs.history(spark, data_dir),
        f"{output_dir}/history",
        f"{output_dir}/removed",
    )
    return deduplicated_df.select(
        "id",
        "coin_id",
        "extraction_timestamp",
        "current_price",
        "copies",
        "price_revised",
    )


def history_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the history partitioned by date and batch, compact it into daily partitions, and report on the result."""
    output_dir = inputs.output(spark, "compaction")
    uncompacted_df = write_and_read_table(
        with_extract_date(inputs.history(spark, data_dir)),
        f"{output_dir}/by_batch",
        ["extract_date", "batch_id"],
    )
    return compaction.day_report(
        compaction.compact(uncompacted_df, f"{output_dir}/by_day")
    )


def export_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the history table with its file export and return the mismatched IDs."""
    return repair.reconcile_export(
        inputs.history(spark, data_dir), read_table(spark, data_dir, "history_export")
    )
