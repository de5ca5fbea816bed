"""Summary metrics and top-k lists for the reports and the dashboard.

Functions that take ``day_df`` expect a single day of the daily mart, usually ``filter_latest_day(daily)``.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, asc_nulls_last, col, desc, expr, lit, zeroifnull

from quotemill.functions import display
from quotemill.functions.decimals import exact_sum, mean_price
from quotemill.functions.labels import TIERS, tier_number
from quotemill.marts.daily import drop_null_dates
from quotemill.operators.ranking import max_subquery, top_k
from quotemill.sources.scratch import materialize

CHANGE_COLUMN = "price_change_percentage_24h"

# Bar heights scale from BAR_BASE_HEIGHT up to BAR_BASE_HEIGHT + BAR_HEIGHT_RANGE for the tier with the most coins.
BAR_BASE_HEIGHT = 50
BAR_HEIGHT_RANGE = 150


def overview_aggregates() -> list[Column]:
    return [
        expr("count(*) as total_coins"),
        zeroifnull(mean_price("current_price")).alias("avg_price"),
        zeroifnull(exact_sum("market_cap")).alias("total_market_cap"),
        expr("max(extraction_timestamp) as last_update"),
    ]


def filter_latest_extraction(
    history: DataFrame, by: str = "extraction_timestamp"
) -> DataFrame:
    """Return the raw rows of the latest extraction. Use ``by="batch_id"`` for batches with per-record timestamps.

    Parquet data skipping works on ``id`` but not on TIMESTAMP_NTZ columns, so a column-pruned first pass finds
    the extraction's minimum id, which is then pushed down as a lower bound on the main scan.
    """
    latest = (
        history.orderBy(desc(by), "id")
        .selectExpr("id", f"string({by}) as stamp")
        .first()
    )
    if latest is None:
        return history
    return history.filter(
        (col("id") >= latest.id)
        & (col(by) == lit(latest.stamp).cast(history.schema[by].dataType))
    )


def build_market_overview(
    history: DataFrame, by: str = "extraction_timestamp"
) -> DataFrame:
    """Return one row with the latest extraction's row count, mean price, total market cap and timestamp."""
    return filter_latest_extraction(history, by).agg(*overview_aggregates())


def build_batch_overviews(history: DataFrame) -> DataFrame:
    """Return a market overview per batch, whether or not its records share an extraction timestamp."""
    row_count, *other_aggregates = overview_aggregates()
    distinct_coins = expr("count(distinct coin_id) as distinct_coins")
    batches = history.filter("batch_id is not null").groupBy("batch_id")
    overviews = materialize(
        batches.agg(row_count, distinct_coins, *other_aggregates), "overviews"
    )
    return overviews.withColumn(
        "is_latest", col("batch_id") == max_subquery(overviews, "batch_id")
    )


def top_by_rank(day_df: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` coins by reported market cap rank, with unranked coins last."""
    top_coins = top_k(day_df, [asc_nulls_last("market_cap_rank"), "coin_id"], k)
    return top_coins.selectExpr(
        "position",
        "name",
        "symbol",
        "current_price",
        "market_cap",
        "market_cap_rank",
        CHANGE_COLUMN,
    )


def get_top_movers(day_df: DataFrame, k: int, rising: bool) -> DataFrame:
    """Return the ``k`` highest or lowest non-null 24-hour changes, most extreme first, without filtering by sign."""
    order_by = [desc(CHANGE_COLUMN) if rising else asc(CHANGE_COLUMN), "coin_id"]
    return top_k(day_df.filter(f"{CHANGE_COLUMN} is not null"), order_by, k).selectExpr(
        "position", "name", "symbol", CHANGE_COLUMN
    )


def with_tier_position(tiers: DataFrame) -> DataFrame:
    """Add ``position``, numbered from the highest tier down. Expects one row per ``market_cap_category``."""
    return top_k(tiers, [tier_number("market_cap_category")], len(TIERS))


def compute_tier_distribution(day_df: DataFrame) -> DataFrame:
    """Return the coin count, mean price and chart bar height of each non-empty tier."""
    tiers = day_df.groupBy("market_cap_category").agg(
        expr("count(*) as coins"), mean_price("current_price").alias("avg_price")
    )
    bar_height = (
        col("coins") / F.max("coins").over(Window.partitionBy()) * BAR_HEIGHT_RANGE
        + BAR_BASE_HEIGHT
    )
    return with_tier_position(tiers).select(
        "market_cap_category",
        "position",
        "coins",
        "avg_price",
        bar_height.alias("bar_height"),
    )


def compute_tier_prices(day_df: DataFrame) -> DataFrame:
    """Return the coin count and mean price (numeric and report-formatted) of each non-empty tier."""
    avg_price_text = display.reported_dollars("avg_price").alias("avg_price_text")
    return compute_tier_distribution(day_df).select(
        "market_cap_category", expr("coins as count"), "avg_price", avg_price_text
    )


def count_leaderboard_rows(leaderboards: DataFrame) -> DataFrame:
    """Count the rows in each leaderboard."""
    return leaderboards.groupBy("category").count()


def build_daily_summary(daily: DataFrame) -> DataFrame:
    """Summarise the whole daily mart in one row. ``total_coins`` counts coin-days, not distinct coins."""
    daily_totals = daily.groupBy("extract_date").agg(
        expr("count(*) as coins"),
        expr("count(current_price) as prices"),
        exact_sum("current_price", 8).alias("total"),
    )
    return daily_totals.selectExpr(
        "coalesce(sum(coins), 0) as total_coins",
        "count(extract_date) as days_of_data",
        "try_divide(double(sum(total)), sum(prices)) as avg_price",
    )


def compute_daily_coverage(daily: DataFrame) -> DataFrame:
    """Return one row with the mart's distinct coin count, distinct date count and date range."""
    return daily.selectExpr(
        "count(distinct coin_id) as unique_coins",
        "count(distinct extract_date) as unique_dates",
        "min(extract_date) as first_date",
        "max(extract_date) as last_date",
    )


def build_display_cards(daily: DataFrame) -> DataFrame:
    """Format price, market cap and 24-hour change for the dashboard and reports, dropping rows with a null date."""
    return drop_null_dates(daily).select(
        "coin_id",
        "extract_date",
        display.dollars("current_price").alias("price_text"),
        display.dollars("market_cap", 0).alias("market_cap_text"),
        display.signed_percent(CHANGE_COLUMN).alias("change_text"),
        display.change_class(CHANGE_COLUMN).alias("change_class"),
        display.reported_percent(CHANGE_COLUMN).alias("report_change_text"),
    )
