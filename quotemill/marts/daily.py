"""The daily mart: the latest observation per coin and day, with derived metrics."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, col, desc, expr

from quotemill.functions.decimals import market_value, percent_change, percent_of
from quotemill.functions.labels import movement, tier
from quotemill.operators.ranking import filter_to_max, first_per_group
from quotemill.schemas import LABEL_MAX_LENGTHS, NUMBER_COLUMNS, OBSERVATION_SCHEMA

COIN_DAY_KEY = ("coin_id", "extract_date")
NEWEST_FIRST = "extraction_timestamp desc, id desc"

DAILY_OBSERVATION_SCHEMA = {
    **dict.fromkeys(LABEL_MAX_LENGTHS, "string"),
    "extract_date": "date",
    **{name: OBSERVATION_SCHEMA[name] for name in NUMBER_COLUMNS},
}
DAILY_METRICS_SCHEMA = {
    **DAILY_OBSERVATION_SCHEMA,
    "calculated_market_cap": "decimal(38,10)",
    "volume_to_mcap_ratio": "double",
    "distance_from_ath_pct": "double",
    "distance_from_atl_pct": "double",
    "market_cap_category": "string",
    "price_movement_category": "string",
}

# The stored mart also keeps the source observation's id and timestamp, which is all an upsert needs.
STORED_DAILY_SCHEMA = {
    **DAILY_METRICS_SCHEMA,
    "id": "bigint",
    "extraction_timestamp": "timestamp_ntz",
}


def with_extract_date(df: DataFrame) -> DataFrame:
    """Add the extraction date, which may differ from the date of the source quote."""
    return df.withColumn("extract_date", expr("to_date(extraction_timestamp)"))


def get_latest_per_coin_day(staged: DataFrame) -> DataFrame:
    """Return the latest full row per coin and day. Rows with a null timestamp are grouped under a null date."""
    return first_per_group(with_extract_date(staged), COIN_DAY_KEY, NEWEST_FIRST)


def with_derived_metrics(df: DataFrame) -> DataFrame:
    """Add valuation, liquidity, distance from the all-time high and low, tier and price movement category."""
    return df.withColumns(
        {
            "calculated_market_cap": market_value(
                "current_price", "circulating_supply"
            ),
            "volume_to_mcap_ratio": percent_of("total_volume", "market_cap"),
            "distance_from_ath_pct": percent_change("current_price", "ath"),
            "distance_from_atl_pct": percent_change("current_price", "atl"),
            "market_cap_category": tier("market_cap_rank"),
            "price_movement_category": movement("price_change_percentage_24h"),
        }
    )


def build_stored_daily(staged: DataFrame) -> DataFrame:
    """Build the daily mart with the columns of ``STORED_DAILY_SCHEMA``."""
    return with_derived_metrics(get_latest_per_coin_day(staged)).selectExpr(
        *STORED_DAILY_SCHEMA
    )


def daily_metrics(staged: DataFrame) -> DataFrame:
    """Build the published daily mart, one row per coin and day, with a single shuffle after map-side reduction."""
    return with_derived_metrics(get_latest_per_coin_day(staged)).selectExpr(
        *DAILY_METRICS_SCHEMA
    )


def keep_newer(stored: DataFrame, arrived: DataFrame) -> DataFrame:
    """Upsert ``arrived`` into ``stored``, keeping the latest row per coin and day. Exact ties prefer ``arrived``."""
    combined = stored.selectExpr("*", "false as _arrived").unionByName(
        arrived.selectExpr("*", "true as _arrived")
    )
    return first_per_group(
        combined, COIN_DAY_KEY, f"{NEWEST_FIRST}, _arrived desc"
    ).drop("_arrived")


def filter_latest_day(daily: DataFrame) -> DataFrame:
    """Filter to the latest ``extract_date``. Coins with no row on that date are excluded."""
    return filter_to_max(daily, "extract_date")


def filter_latest_history_day(staged: DataFrame) -> DataFrame:
    """Filter the history to the latest extraction date.

    Spark cannot push ``timestamp_ntz`` filters down to Parquet, but can skip data by ``id``, which increases
    over time. A narrow first pass finds the day's minimum id, which the full-width scan uses as a lower bound.
    """
    df = drop_null_dates(with_extract_date(staged))
    latest = (
        df.groupBy("extract_date")
        .agg(expr("min(id) as first_id"))
        .orderBy(desc("extract_date"))
        .first()
    )
    return (
        df.filter(
            (col("id") >= latest.first_id)
            & (col("extract_date") == latest.extract_date)
        )
        if latest
        else df
    )


def drop_null_dates(daily: DataFrame) -> DataFrame:
    """Drop rows with a null ``extract_date``."""
    return daily.filter("extract_date is not null")


def sort_for_publishing(daily: DataFrame) -> DataFrame:
    """Sort by market-cap rank, date and coin, with null ranks and dates last."""
    return daily.orderBy(
        asc_nulls_last("market_cap_rank"), asc_nulls_last("extract_date"), "coin_id"
    )
