"""Trading event detection: streaks, pump-and-dumps, volume spikes, and record highs and lows."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from quotemill.functions.decimals import percent_change
from quotemill.functions.labels import STRONG_DUMP, STRONG_PUMP
from quotemill.marts.daily import drop_null_dates
from quotemill.marts.prices import day_range_window, prepare_quote_series
from quotemill.operators.ranking import max_subquery
from quotemill.operators.series import with_window_lookups, max_before, min_before


def movement_streaks(daily: DataFrame) -> DataFrame:
    """Return each coin's streaks of consecutive days in the same price movement category."""
    row_number = "row_number() over (partition by coin_id, price_movement_category order by extract_date)"
    streak_days_df = drop_null_dates(daily).selectExpr(
        "*", f"unix_date(extract_date) - {row_number} as streak"
    )
    streaks_df = streak_days_df.groupBy(
        "coin_id", "price_movement_category", "streak"
    ).agg(
        expr("min(extract_date) as start_date"),
        expr("max(extract_date) as end_date"),
        expr("count(*) as days"),
    )
    is_current = (col("end_date") == max_subquery(daily, "extract_date")).alias(
        "is_current"
    )
    return streaks_df.select(
        "coin_id",
        "start_date",
        "end_date",
        "price_movement_category",
        "days",
        is_current,
    )


def pump_and_dump_episodes(daily: DataFrame, within_days: int = 3) -> DataFrame:
    """Match strong pumps to the same coin's first strong dump in the following ``within_days`` days."""
    is_pump, is_dump = (
        f"price_movement_category = '{label}'" for label in (STRONG_PUMP, STRONG_DUMP)
    )
    strong_moves_df = drop_null_dates(daily).filter(
        f"price_change_percentage_24h is not null and ({is_pump} or {is_dump})"
    )
    dump_struct = f"if({is_dump}, struct(extract_date, price_change_percentage_24h, current_price), null)"
    episodes_df = strong_moves_df.selectExpr(
        "*", f"min({dump_struct}) over {day_range_window(1, within_days)} as dump"
    )
    return (
        episodes_df.filter(f"{is_pump} and dump is not null")
        .withColumn("fall_pct", percent_change("dump.current_price", "current_price"))
        .selectExpr(
            "coin_id",
            "extract_date as pump_date",
            "dump.extract_date as dump_date",
            "price_change_percentage_24h as pump_pct",
            "dump.price_change_percentage_24h as dump_pct",
            "total_volume as pump_volume",
            "fall_pct",
        )
    )


def volume_spikes(
    daily: DataFrame, factor: int = 3, baseline_days: int = 14, min_days: int = 7
) -> DataFrame:
    """Return days when a coin's volume exceeded ``factor`` times its median over the preceding ``baseline_days``."""
    sorted_volumes = f"sort_array(collect_list(total_volume) over {day_range_window(-baseline_days, -1)}) as volumes"
    middle_sum = "get(volumes, int((size(volumes) - 1) / 2)) + get(volumes, int(size(volumes) / 2))"
    return (
        drop_null_dates(daily)
        .filter("total_volume is not null")
        .selectExpr("coin_id", "extract_date", "total_volume", sorted_volumes)
        .selectExpr(
            "* except (volumes)",
            "bigint(size(volumes)) as baseline_days",
            f"({middle_sum}) * 0.5 as median",
        )
        .filter(
            f"baseline_days >= {min_days} and median > 0 and total_volume > {factor} * median"
        )
        .selectExpr(
            "* except (median)",
            "double(median) as median_volume",
            "double(total_volume) / double(median) as spike_ratio",
        )
    )


def record_breaks(history: DataFrame) -> DataFrame:
    """Return quotes that set an all-time high or low relative to the coin's earlier prices and reported extremes."""
    running_extremes_df = with_window_lookups(
        *prepare_quote_series(history),
        high=max_before("greatest(current_price, ath)"),
        low=min_before("least(current_price, if(atl > 0, atl, null))"),
    )
    return running_extremes_df.filter(
        "current_price not between low and high"
    ).selectExpr(
        "id",
        "coin_id",
        "extraction_timestamp",
        "if(current_price > high, 'high', 'low') as kind",
        "current_price",
        "if(current_price > high, high, low) as previous_record",
    )
