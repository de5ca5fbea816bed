"""Streaming market views built from history rows. Late data is never dropped."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from quotemill.functions.decimals import percent_change
from quotemill.functions.labels import STRONG_DUMP, STRONG_PUMP, movement
from quotemill.functions.times import hour_start
from quotemill.marts.daily import COIN_DAY_KEY, with_extract_date
from quotemill.marts.prices import COIN_DAILY_WINDOW, filter_valid_prices
from quotemill.session import cached
from quotemill.sources.files import Folder
from quotemill.sources.merged import MergedTable
from quotemill.sources.tables import (
    collect_distinct_values,
    empty_table,
    read_days,
    write_table,
)
from quotemill.streaming.running import StreamJob, build_incremental_aggregation

_OBSERVATION_STATS_EXPRS = (
    "extraction_timestamp as first_seen",
    "extraction_timestamp as last_seen",
    "1L as observations",
)
_OBSERVATION_STATS_AGGREGATES = (
    "min(first_seen) as first_seen",
    "max(last_seen) as last_seen",
    "sum(observations) as observations",
)


def _merge_candles(candles: DataFrame) -> DataFrame:
    return candles.groupBy(*COIN_DAY_KEY, "hour_start").agg(
        expr("min(opening) as opening"),
        expr("max(high_price) as high_price"),
        expr("min(low_price) as low_price"),
        expr("max(closing) as closing"),
        expr("sum(observations) as observations"),
    )


def hourly_candles(history: DataFrame, folder: str) -> StreamJob:
    """Maintain OHLC candles per coin and clock hour.

    Each candle stores its opening and closing ticks so that late data can update the open and close.
    """
    rows = with_extract_date(filter_valid_prices(history)).withColumn(
        "hour_start", hour_start("extraction_timestamp")
    )
    tick = "struct(extraction_timestamp, id, current_price)"
    partials = rows.selectExpr(
        *COIN_DAY_KEY,
        "hour_start",
        f"{tick} as opening",
        "current_price as high_price",
        "current_price as low_price",
        f"{tick} as closing",
        "1L as observations",
    )
    job = build_incremental_aggregation(
        partials, _merge_candles, folder, "extract_date"
    )
    ohlc = (
        "opening.current_price as open_price",
        "high_price",
        "low_price",
        "closing.current_price as close_price",
    )
    return replace(
        job,
        result=lambda: job.result().selectExpr(
            "coin_id", "hour_start", *ohlc, "observations"
        ),
    )


def _merge_alerts(alerts: DataFrame) -> DataFrame:
    first_seen, last_seen, observations = map(expr, _OBSERVATION_STATS_AGGREGATES)
    peak_change = expr("max_by(peak_change, abs(peak_change)) as peak_change")
    return alerts.groupBy(*COIN_DAY_KEY, "alert").agg(
        first_seen, last_seen, peak_change, observations
    )


def movement_alerts(history: DataFrame, folder: str) -> StreamJob:
    """Maintain one alert per coin, day and direction. The first strong pump or dump creates it; later ones update it."""
    rows = with_extract_date(
        history.filter("current_price is not null and extraction_timestamp is not null")
    )
    classified = rows.withColumn(
        "alert", movement("price_change_percentage_24h", null_label=None)
    )
    strong_moves = classified.filter(col("alert").isin(STRONG_PUMP, STRONG_DUMP))
    partials = strong_moves.selectExpr(
        *COIN_DAY_KEY,
        "alert",
        "price_change_percentage_24h as peak_change",
        *_OBSERVATION_STATS_EXPRS,
    )
    return build_incremental_aggregation(
        partials, _merge_alerts, folder, "extract_date"
    )


def listing_spells(history: DataFrame, folder: str, gap_hours: int = 48) -> StreamJob:
    """Sessionize each coin's observations into listing periods, split by gaps longer than ``gap_hours``.

    Each micro-batch is pre-aggregated to one interval per coin and day, so merging it into the existing
    sessions takes one row per day regardless of polling frequency. Sessions are partitioned by end
    date, and only partitions that gain or lose a session are rewritten.
    """
    if gap_hours < 24:
        raise ValueError("gap_hours must be at least 24")

    def merge_sessions(existing: DataFrame, incoming: DataFrame) -> DataFrame:
        window_spec = "partition by coin_id order by first_seen, last_seen"
        previous_end = f"max(last_seen) over ({window_spec} rows between unbounded preceding and 1 preceding)"
        is_new_session = f"int(coalesce(first_seen - {previous_end} > interval {gap_hours} hours, true)) as starts"
        sessionized = (
            existing.unionByName(incoming)
            .selectExpr("*", is_new_session)
            .selectExpr("*", f"sum(starts) over ({window_spec}) as spell")
        )
        return sessionized.groupBy("coin_id", "spell").agg(
            *map(expr, _OBSERVATION_STATS_AGGREGATES), expr("max(end_day) as end_day")
        )

    def process_micro_batch(micro_batch: DataFrame, micro_batch_id: int) -> None:
        with cached(
            micro_batch.groupBy("coin_id", "end_day").agg(
                *map(expr, _OBSERVATION_STATS_AGGREGATES)
            )
        ) as intervals:
            gap = f"interval {gap_hours} hours"
            bounds = intervals.selectExpr(
                "coin_id coin", f"first_seen - {gap} since", f"last_seen + {gap} until"
            )
            candidates = table.read().filter(
                col("end_day") >= bounds.selectExpr("to_date(min(since))").scalar()
            )
            overlapping = candidates.join(
                bounds,
                expr("coin_id = coin and last_seen >= since and first_seen <= until"),
                "semi",
            )
            table.merge(
                intervals,
                merge_sessions,
                token=str(micro_batch_id),
                also=collect_distinct_values(overlapping, "end_day"),
            )

    timestamped = history.filter("extraction_timestamp is not null")
    observations = timestamped.selectExpr(
        "coin_id", *_OBSERVATION_STATS_EXPRS, "to_date(extraction_timestamp) as end_day"
    )
    table = MergedTable(
        history.sparkSession, f"{folder}/table", observations.schema, "end_day"
    )
    table.create()
    return StreamJob(
        observations,
        process_micro_batch,
        f"{folder}/checkpoint",
        lambda: table.read().drop("end_day"),
    )


def deduplicate_quotes(history: DataFrame, folder: str) -> StreamJob:
    """Append quotes deduplicated on ``coin_id`` and ``last_updated``, however late the duplicates arrive.

    The table is partitioned by quote date, so each micro-batch is checked only against matching partitions.
    """
    keys = ["coin_id", "last_updated"]
    spark = history.sparkSession
    rows = history.filter("current_price > 0 and last_updated is not null").selectExpr(
        *keys,
        "id",
        "current_price",
        "extraction_timestamp",
        "to_date(last_updated) as quote_date",
        "0L as arrival",
    )
    table = Folder(spark, f"{folder}/table")
    table.create()

    def process_micro_batch(micro_batch: DataFrame, micro_batch_id: int) -> None:
        first_by_id = (
            expr(f"min_by({name}, id) as {name}")
            for name in ("id", "current_price", "extraction_timestamp")
        )
        with cached(
            micro_batch.groupBy(*keys, "quote_date").agg(*first_by_id)
        ) as quotes:
            existing = read_days(
                table,
                rows.schema,
                "quote_date",
                collect_distinct_values(quotes, "quote_date"),
            )
            new_quotes = quotes.join(
                existing.filter(f"arrival < {micro_batch_id}"), keys, "anti"
            ).withColumn("arrival", lit(micro_batch_id))
            write_table(
                new_quotes,
                table.path,
                ["quote_date", "arrival"],
                keep_other_partitions=True,
            )

    def read_result() -> DataFrame:
        return (
            spark.read.schema(rows.schema)
            .parquet(table.path)
            .drop("quote_date", "arrival")
        )

    return StreamJob(rows, process_micro_batch, f"{folder}/checkpoint", read_result)


def build_close_intervals(closes: DataFrame) -> DataFrame:
    """Return each close with its validity interval ``(close_date, next_date]``, ending at the coin's next close."""
    next_date = f"lead(extract_date, 1, date'9999-12-31') over ({COIN_DAILY_WINDOW}) as next_date"
    return closes.selectExpr(
        "coin_id", "extract_date as close_date", "close_price", next_date
    )


def with_last_close(rows: DataFrame, intervals: DataFrame) -> DataFrame:
    """Add the coin's latest close from an earlier day, and the percent change, to each row with a valid price.

    Intervals from ``build_close_intervals`` are exploded to the dates in ``rows``, making the as-of join an equi-join.
    """
    prices = with_extract_date(filter_valid_prices(rows))
    dates = collect_distinct_values(prices, "extract_date")
    min_date = min(dates, default=None)
    max_date = max(dates, default=None)
    overlapping = intervals.filter(
        (col("next_date") >= min_date) & (col("close_date") < max_date)
    )
    covered_dates = "explode(filter(days, day -> day > close_date and day <= next_date)) as extract_date"
    close_lookup = overlapping.withColumn("days", lit(dates).cast("array<date>"))
    close_lookup = close_lookup.selectExpr(
        "coin_id", "close_date", "close_price", covered_dates
    )
    return prices.join(close_lookup, list(COIN_DAY_KEY), "left").select(
        *(
            "id",
            "coin_id",
            "extraction_timestamp",
            "current_price",
            "close_date",
            "close_price",
        ),
        percent_change("current_price", "close_price").alias("change_pct"),
    )


def track_change_since_close(
    history: DataFrame, closes: DataFrame, folder: str
) -> StreamJob:
    """Append each incoming observation with its coin's previous stored close and the percent change since.

    Closes are partitioned by the date they are superseded, so each micro-batch prunes those that expired before it.
    """
    spark, intervals = history.sparkSession, build_close_intervals(closes)
    closes_table = MergedTable(spark, f"{folder}/closes", intervals.schema, "next_date")
    closes_table.rebuild(intervals)
    intervals = closes_table.read()
    schema = with_last_close(empty_table(spark, dict(history.dtypes)), intervals).schema
    table = Folder(spark, f"{folder}/table")
    table.create()

    def process_micro_batch(micro_batch: DataFrame, micro_batch_id: int) -> None:
        write_table(
            with_last_close(micro_batch, intervals),
            f"{table.path}/arrival={micro_batch_id}",
        )

    def read_result() -> DataFrame:
        return spark.read.schema(schema).parquet(table.path).drop("arrival")

    return StreamJob(history, process_micro_batch, f"{folder}/checkpoint", read_result)
