"""Coin metadata analytics: name history, ticker collisions and supply changes."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from quotemill.functions.decimals import percent_change
from quotemill.marts.daily import drop_null_dates
from quotemill.marts.prices import COIN_DAILY_WINDOW, with_extraction_micros
from quotemill.marts.staging import upper_symbol
from quotemill.operators.series import (
    Slicing,
    with_window_lookups,
    lead_value,
    min_before,
    lag_value,
    sum_before,
    deduplicate_series,
)
from quotemill.sources.scratch import broadcast_if_small, materialize


def identity_history(history: DataFrame) -> DataFrame:
    """Build an SCD Type 2 dimension of each coin's symbol and name, with validity intervals.

    The first pass keeps the last observation of each version; the second derives each version's
    start time and observation count from the previous version. This avoids grouping rows by version.
    """
    observations_df = with_extraction_micros(
        upper_symbol(history.filter("extraction_timestamp is not null"))
    )
    slicing = Slicing.measure(observations_df, "coin_id", "moment")
    version_ends_df = with_window_lookups(
        deduplicate_series(observations_df, slicing, "id"),
        slicing,
        next=lead_value("struct(symbol, name, extraction_timestamp)"),
        first_seen=min_before("extraction_timestamp"),
        earlier=sum_before("1"),
    ).filter("next is null or next.symbol <> symbol or next.name <> name")
    columns = (
        "coin_id",
        "moment",
        "symbol",
        "name",
        "extraction_timestamp",
        "first_seen",
        "earlier",
    )
    version_ends_df = version_ends_df.selectExpr(
        *columns, "next.extraction_timestamp as valid_to"
    )
    if slicing.cuts:
        version_ends_df = materialize(version_ends_df, "versions")
    versions_df = with_window_lookups(
        version_ends_df,
        slicing,
        before=lag_value("struct(valid_to, earlier)"),
        older_versions=sum_before("1"),
    )
    return versions_df.selectExpr(
        "coin_id",
        "int(older_versions + 1) as version",
        "symbol",
        "name",
        "coalesce(before.valid_to, first_seen, extraction_timestamp) as valid_from",
        "valid_to",
        "valid_to is null as is_current",
        "earlier - coalesce(before.earlier, -1) as observations",
    )


def symbol_collisions(history: DataFrame) -> DataFrame:
    """List the coins for each ticker used by more than one coin, flagging the best ranked as ``is_primary``."""
    usage_df = (
        upper_symbol(history)
        .groupBy("symbol", "coin_id")
        .agg(
            expr("min(extraction_timestamp) as first_seen"),
            expr("max(extraction_timestamp) as last_seen"),
            expr("min(market_cap_rank) as best_rank"),
        )
    )
    usage_df = materialize(usage_df, "symbols")
    symbols_df = usage_df.groupBy("symbol").agg(
        expr("count(*) as coins"),
        expr(
            "min(struct(best_rank is null, best_rank, coin_id)).coin_id as primary_coin"
        ),
    )
    collisions_df = materialize(symbols_df.filter("coins > 1"), "symbols")
    return usage_df.join(broadcast_if_small(collisions_df), "symbol").selectExpr(
        "symbol",
        "coin_id",
        "coins",
        "first_seen",
        "last_seen",
        "best_rank",
        "coin_id = primary_coin as is_primary",
    )


def supply_changes(daily: DataFrame, min_change_pct: int = 1) -> DataFrame:
    """Detect token unlocks and burns: days when a coin's circulating supply changed by at least ``min_change_pct``."""
    lagged_df = (
        drop_null_dates(daily)
        .filter("circulating_supply is not null")
        .selectExpr(
            "*",
            f"lag(extract_date) over ({COIN_DAILY_WINDOW}) as previous_date",
            f"lag(circulating_supply) over ({COIN_DAILY_WINDOW}) as previous_supply",
        )
    )
    return lagged_df.filter(
        f"abs(circulating_supply - previous_supply) * 100 >= previous_supply * {min_change_pct}"
    ).select(
        "coin_id",
        "extract_date",
        "previous_date",
        "previous_supply",
        "circulating_supply",
        percent_change("circulating_supply", "previous_supply").alias("change_pct"),
        expr("circulating_supply > total_supply as exceeds_total"),
    )
