"""Named queries for summaries, the dashboard, data quality checks and the jobs that produce them."""

from pyspark.sql import DataFrame, SparkSession

from quotemill.jobs import build
from quotemill.marts import check_report, dashboard, leaderboards, quality, summaries
from quotemill.operators.sections import stacked
from quotemill.plans import inputs
from quotemill.session import run_concurrently
from quotemill.sources.tables import read_table
from quotemill.warehouse import Warehouse


def _build_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = inputs.warehouse(spark, inputs.history(spark, data_dir))
    build.rebuild_marts(warehouse)
    return warehouse


def latest_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw history rows with the latest extraction timestamp."""
    return summaries.filter_latest_extraction(inputs.history(spark, data_dir))


def market_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, average price and total market cap for the latest extraction."""
    return summaries.build_market_overview(inputs.history(spark, data_dir))


def batch_market_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a market overview for each full batch."""
    return summaries.build_batch_overviews(inputs.history(spark, data_dir))


def top_by_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest day's top coins by reported rank."""
    return summaries.top_by_rank(
        inputs.read_latest_day(spark, data_dir), dashboard.TOP_COINS
    )


def movers_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top gainers shown on the dashboard."""
    return summaries.get_top_movers(
        inputs.read_latest_day(spark, data_dir), dashboard.MOVERS, rising=True
    )


def movers_down(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top losers shown on the dashboard."""
    return summaries.get_top_movers(
        inputs.read_latest_day(spark, data_dir), dashboard.MOVERS, rising=False
    )


def tier_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest day's coin count, average price and bar height per tier, in tier order."""
    return summaries.compute_tier_distribution(inputs.read_latest_day(spark, data_dir))


def tier_avg_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest day's average price per tier, as a number and as a formatted string."""
    return summaries.compute_tier_prices(inputs.read_latest_day(spark, data_dir))


def leaderboard_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count of each leaderboard for the latest day."""
    return summaries.count_leaderboard_rows(
        leaderboards.rank_leaderboards(inputs.read_latest_day(spark, data_dir))
    )


def daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count, day count and average price of the daily mart."""
    return summaries.build_daily_summary(inputs.daily(spark, data_dir))


def daily_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the coin and date coverage of the daily mart."""
    return summaries.compute_daily_coverage(inputs.daily(spark, data_dir))


def fill_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard card metrics for each daily row, filling missing values with 0."""
    cards = dashboard.with_card_figures(inputs.daily(spark, data_dir))
    return cards.select(
        "coin_id", "extract_date", "price", "market_cap", "rank", "change_24h"
    )


def coin_display_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the price, market cap and price change of each daily row for display."""
    return summaries.build_display_cards(inputs.daily(spark, data_dir))


def rows_to_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the nested dashboard document and return it serialized as JSON."""
    document = build.publish_dashboard(
        inputs.create_warehouse_with_daily_mart(spark, data_dir)
    )
    return document.selectExpr("to_json(struct(*)) as document")


def dashboard_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the dashboard's JSON document, read it back and return its flattened content."""
    return dashboard.from_document(
        build.publish_dashboard(
            inputs.create_warehouse_with_daily_mart(spark, data_dir)
        )
    )


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row counts for the history table, the staging view and both marts."""
    return check_report.count_relation_rows(
        spark, build.open_relations(_build_warehouse(spark, data_dir))
    )


def warehouse_check_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the marts and return the check report for all four relations."""
    return build.check_warehouse(_build_warehouse(spark, data_dir))


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history export rows that have a null in a required column."""
    return quality.find_null_failures(
        read_table(spark, data_dir, "history_export"), quality.SOURCE_CHECKS.not_null
    )


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duplicate IDs in the history export."""
    return quality.find_duplicate_values(
        read_table(spark, data_dir, "history_export"), "id"
    )


def quality_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the data quality checks on the history export and return the stored failures."""
    failures = build.run_data_tests(
        read_table(spark, data_dir, "history_export"), inputs.output(spark, "failures")
    )
    return failures.select(
        *quality.CHECK_KEY, "id", "coin_id", "extraction_timestamp", "n_records"
    )


def source_quality_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the data quality checks on the history and its export, returning one result per table and check."""
    failures_dir = inputs.output(spark, "failures")

    def run_checks(table: str) -> DataFrame:
        failures = build.run_data_tests(
            read_table(spark, data_dir, table), f"{failures_dir}/{table}"
        )
        return quality.summarize_checks(failures).selectExpr(
            f"'{table}' as table_name", "*"
        )

    return stacked(
        run_concurrently(
            spark,
            lambda: run_checks("price_history"),
            lambda: run_checks("history_export"),
        )
    )


def analytics_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish staging, rebuild both marts, run the data quality checks and return a build summary."""
    return build.analytics_build(
        inputs.warehouse(spark, inputs.history(spark, data_dir))
    )


def end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline on the landing folder and return the resulting daily mart."""
    warehouse = inputs.warehouse(spark)
    build.end_to_end(inputs.create_landing_folder(spark, data_dir), warehouse)
    return warehouse.publish("daily_metrics")
