"""Incremental updates of the daily marts from a stream of history rows."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, timestamp_micros, window

from quotemill.functions.times import Clock, epoch_micros, utc_now
from quotemill.jobs.build import refresh_marts
from quotemill.marts import leaderboards
from quotemill.marts.daily import (
    COIN_DAY_KEY,
    DAILY_OBSERVATION_SCHEMA,
    with_extract_date,
)
from quotemill.marts.staging import clean_prices
from quotemill.sources.merged import MergedTable
from quotemill.streaming.running import StreamJob
from quotemill.warehouse import Warehouse

_LEADERBOARD_RANKS = {
    "gainer_rank": leaderboards.GAINERS,
    "loser_rank": leaderboards.LOSERS,
    "volume_rank": leaderboards.VOLUME,
    "cap_rank": leaderboards.MARKET_CAP,
}


def upsert_daily_latest(
    history: DataFrame, folder: str, watermark_delay: str
) -> StreamJob:
    """Upsert the latest cleaned observation per coin and day into a table under ``folder``.

    Once event time is ``watermark_delay`` (such as ``"7 days"``) past a day, that day's state is evicted
    and late rows for it are dropped. ``apply_increments`` never drops late rows.
    """
    timestamped = with_extract_date(clean_prices(history)).filter(
        "extraction_timestamp is not null"
    )
    events = timestamped.withColumn(
        "event_time", timestamp_micros(epoch_micros("extraction_timestamp"))
    )
    latest = (
        events.withWatermark("event_time", watermark_delay)
        .groupBy(window("event_time", "1 day"), "coin_id")
        .agg(
            expr(
                f"max_by(struct({', '.join(DAILY_OBSERVATION_SCHEMA)}), struct(extraction_timestamp, id)) as latest"
            )
        )
        .select("latest.*")
    )
    table = MergedTable(
        history.sparkSession, f"{folder}/table", latest.schema, "extract_date"
    )
    table.create()
    return StreamJob(
        latest,
        lambda changes, _: table.upsert(changes, COIN_DAY_KEY),
        f"{folder}/checkpoint",
        table.read,
    )


def apply_increments(
    increments: DataFrame, warehouse: Warehouse, clock: Clock = utc_now
) -> StreamJob:
    """Append each micro-batch to the history, rewrite the affected mart partitions and rebuild the leaderboards."""

    def process_micro_batch(micro_batch: DataFrame, micro_batch_id: int) -> None:
        refresh_marts(warehouse, micro_batch, f"increment-{micro_batch_id}", clock)

    return StreamJob(
        increments,
        process_micro_batch,
        f"{warehouse.checkpoints}/marts",
        lambda: read_daily_with_ranks(warehouse),
    )


def read_daily_with_ranks(warehouse: Warehouse) -> DataFrame:
    """Read the stored daily mart and join the stored leaderboard ranks onto its latest day."""
    daily = warehouse.publish("daily_metrics")
    rank_exprs = (
        expr(f"max(if(category = '{board.category}', rank, null)) as {name}")
        for name, board in _LEADERBOARD_RANKS.items()
    )
    ranks = warehouse.publish("top_performers").groupBy("coin_id").agg(*rank_exprs)
    latest_ranks = ranks.withColumn(
        "extract_date", daily.selectExpr("max(extract_date)").scalar()
    )
    return daily.join(latest_ranks, list(COIN_DAY_KEY), "left").selectExpr(
        *COIN_DAY_KEY,
        "current_price",
        "market_cap",
        "total_volume",
        "price_change_percentage_24h",
        "market_cap_category",
        "price_movement_category",
        *_LEADERBOARD_RANKS,
    )
