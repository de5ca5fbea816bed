"""Named queries for staging, the two marts and their individual transformation steps."""

from pyspark.sql import DataFrame, SparkSession

from quotemill.jobs import build
from quotemill.jobs.export import export_ranked
from quotemill.marts import daily, leaderboards, staging, versions
from quotemill.plans import inputs
from quotemill.sources.tables import read_table, write_and_read_table


def table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the history table by name with its declared columns."""
    return inputs.warehouse(spark, inputs.history(spark, data_dir)).publish(
        "price_history"
    )


def filter_required(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the history export to rows with a non-null price, name and symbol."""
    return staging.filter_required(read_table(spark, data_dir, "history_export"))


def null_out_of_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace out-of-range numeric values in the history with null."""
    return staging.null_out_of_range(inputs.history(spark, data_dir)).select(
        "id", *staging.POSITIVE_COLUMNS, *staging.NON_NEGATIVE_COLUMNS
    )


def upper_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each history row's ticker to uppercase."""
    return staging.upper_symbol(inputs.history(spark, data_dir)).select("id", "symbol")


def extract_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the extraction date of each history row."""
    return daily.with_extract_date(inputs.history(spark, data_dir)).select(
        "id", "extract_date"
    )


def staged_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the cleaned history as a view and query it."""
    return inputs.warehouse(spark, inputs.history(spark, data_dir)).publish(
        "staged_prices"
    )


def latest_per_coin_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest cleaned observation per coin and day."""
    return inputs.daily(spark, data_dir).selectExpr(*daily.DAILY_OBSERVATION_SCHEMA)


def _select_daily_columns(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    return inputs.daily(spark, data_dir).selectExpr(*daily.COIN_DAY_KEY, *columns)


def calculated_market_cap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return price times circulating supply, per coin and day."""
    return _select_daily_columns(spark, data_dir, "calculated_market_cap")


def volume_to_mcap_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return volume as a percentage of market cap, per coin and day."""
    return _select_daily_columns(spark, data_dir, "volume_to_mcap_ratio")


def distance_from_ath_pct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price's percentage distance from the all-time high, per coin and day."""
    return _select_daily_columns(spark, data_dir, "distance_from_ath_pct")


def distance_from_atl_pct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price's percentage distance from the all-time low, per coin and day."""
    return _select_daily_columns(spark, data_dir, "distance_from_atl_pct")


def market_cap_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the market-cap tier per coin and day."""
    return _select_daily_columns(spark, data_dir, "market_cap_category")


def price_movement_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price movement category per coin and day."""
    return _select_daily_columns(spark, data_dir, "price_movement_category")


def daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the daily mart table and read it back."""
    warehouse = inputs.warehouse(spark, inputs.history(spark, data_dir))
    build.rebuild_daily(warehouse)
    return warehouse.publish("daily_metrics")


def latest_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily mart rows for the latest date."""
    return inputs.read_latest_day(spark, data_dir)


def ranked_mart_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the daily mart in its published sort order and return each row's position in the export."""
    exported_df = export_ranked(
        inputs.daily(spark, data_dir), inputs.output(spark, "export")
    )
    return exported_df.selectExpr(
        "position",
        *daily.COIN_DAY_KEY,
        "market_cap_rank",
        "current_price",
        "market_cap"
    )


def _build_leaderboards(
    spark: SparkSession, data_dir: str, *boards: leaderboards.Leaderboard
) -> DataFrame:
    return leaderboards.rank_leaderboards(
        inputs.read_latest_day(spark, data_dir), boards
    ).selectExpr(*leaderboards.LEADERBOARD_SCHEMA)


def top_gainers_24h(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 coins by 24-hour change on the latest date."""
    return _build_leaderboards(spark, data_dir, leaderboards.GAINERS)


def top_losers_24h(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bottom 10 coins by 24-hour change on the latest date."""
    return _build_leaderboards(spark, data_dir, leaderboards.LOSERS)


def highest_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 coins by trading volume on the latest date."""
    return _build_leaderboards(spark, data_dir, leaderboards.VOLUME)


def top_market_cap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 coins by market cap on the latest date."""
    return _build_leaderboards(spark, data_dir, leaderboards.MARKET_CAP)


def rank_by_metric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a custom-metric leaderboard of the top 10 coins by 7-day change on the latest date."""
    return _build_leaderboards(
        spark,
        data_dir,
        leaderboards.Leaderboard("Top Gainers 7d", "price_change_percentage_7d"),
    )


def union_leaderboards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the union of the four leaderboards for the latest date without writing any output."""
    return _build_leaderboards(spark, data_dir, *leaderboards.LEADERBOARDS)


def top_performers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the leaderboard table from the daily mart and read it back."""
    warehouse = inputs.create_warehouse_with_daily_mart(spark, data_dir)
    build.rebuild_leaderboards(warehouse)
    return warehouse.publish("top_performers")


def daily_leaderboards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each day's four leaderboards to a date-partitioned table and read it back."""
    leaderboards_df = leaderboards.build_daily_leaderboards(
        inputs.daily(spark, data_dir)
    )
    return write_and_read_table(
        leaderboards_df, inputs.output(spark, "boards"), ["extract_date"]
    )


def daily_mart_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each coin-day's version as of every six-hourly build to a date-partitioned table and read it back."""
    versions_df = versions.build_daily_versions(
        inputs.history(spark, data_dir),
        read_table(spark, data_dir, "history_increment"),
    )
    return write_and_read_table(
        versions_df, inputs.output(spark, "versions"), ["extract_date"]
    )
