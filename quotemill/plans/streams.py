"""Named queries that replay a table as a stream over several micro-batches and return the final result."""

from pyspark.sql import DataFrame, SparkSession

from quotemill.jobs import build
from quotemill.marts.daily import DAILY_OBSERVATION_SCHEMA
from quotemill.marts.prices import get_daily_closes
from quotemill.plans import inputs
from quotemill.sources.landing import watch_landing
from quotemill.sources.tables import read_table
from quotemill.streaming import ingest, market, marts, quality
from quotemill.streaming.running import get_files_per_trigger, read_table_as_stream

_QUOTE_COLUMNS = ("id", "coin_id", "extraction_timestamp", "current_price")


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Watch the landing folder and append each file to the history exactly once."""
    files_per_trigger = get_files_per_trigger(
        read_table(spark, data_dir, "raw_snapshots").count()
    )
    stream_df = watch_landing(
        spark, inputs.create_landing_folder(spark, data_dir), files_per_trigger
    )
    return ingest.ingest_files(stream_df, inputs.warehouse(spark)).catch_up()


def stream_daily_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest observation per coin and day, with a watermark delay covering the full history."""
    history = inputs.history(spark, data_dir)
    span_days = history.selectExpr(
        "datediff(max(extraction_timestamp), min(extraction_timestamp))"
    ).first()[0]
    columns = [
        "id",
        "extraction_timestamp",
        *(name for name in DAILY_OBSERVATION_SCHEMA if name != "extract_date"),
    ]
    stream_df = read_table_as_stream(spark, data_dir, "price_history", columns)
    return marts.upsert_daily_latest(
        stream_df, inputs.output(spark, "daily"), f"{(span_days or 0) + 2} days"
    ).catch_up()


def stream_refresh_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the marts, then refresh them incrementally from the history increment stream."""
    warehouse = inputs.warehouse(spark, inputs.history(spark, data_dir))
    build.rebuild_marts(warehouse)
    return marts.apply_increments(
        read_table_as_stream(spark, data_dir, "history_increment"), warehouse
    ).catch_up()


def stream_hourly_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain hourly OHLC candles for each coin."""
    stream_df = read_table_as_stream(spark, data_dir, "price_history", _QUOTE_COLUMNS)
    return market.hourly_candles(stream_df, inputs.output(spark, "candles")).catch_up()


def stream_distinct_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the stream of source quotes."""
    stream_df = read_table_as_stream(
        spark, data_dir, "price_history", [*_QUOTE_COLUMNS, "last_updated"]
    )
    return market.deduplicate_quotes(
        stream_df, inputs.output(spark, "quotes")
    ).catch_up()


def stream_movement_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one alert per coin, day and direction for strong pumps and dumps."""
    stream_df = read_table_as_stream(
        spark,
        data_dir,
        "price_history",
        [*_QUOTE_COLUMNS, "price_change_percentage_24h"],
    )
    return market.movement_alerts(stream_df, inputs.output(spark, "alerts")).catch_up()


def stream_listing_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each coin's continuous listing periods."""
    stream_df = read_table_as_stream(
        spark, data_dir, "price_history", ["coin_id", "extraction_timestamp"]
    )
    return market.listing_spells(stream_df, inputs.output(spark, "spells")).catch_up()


def stream_change_since_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each incoming observation with the price change since the coin's last stored close."""
    stored_closes = get_daily_closes(inputs.daily(spark, data_dir))
    stream_df = read_table_as_stream(
        spark, data_dir, "history_increment", _QUOTE_COLUMNS
    )
    return market.track_change_since_close(
        stream_df, stored_closes, inputs.output(spark, "changes")
    ).catch_up()


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the history export and maintain data quality failure counts per load hour."""
    stream_df = read_table_as_stream(spark, data_dir, "history_export")
    return quality.monitor_quality(
        stream_df, inputs.output(spark, "quality")
    ).catch_up()
