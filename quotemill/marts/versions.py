"""Daily mart versions across scheduled builds, for auditing restated closes and for point-in-time analysis."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, pmod

from quotemill.functions.labels import movement, tier
from quotemill.functions.times import (
    epoch_micros,
    from_epoch_micros,
    timestamp_ntz_literal,
)
from quotemill.marts.daily import COIN_DAY_KEY, NEWEST_FIRST, with_extract_date
from quotemill.marts.staging import clean_prices
from quotemill.operators.ranking import first_per_group
from quotemill.operators.sections import stacked

_VERSION_WINDOW = "partition by coin_id, extract_date order by known_from"


def build_daily_versions(
    *histories: DataFrame, hours_between_builds: int = 6
) -> DataFrame:
    """Return every observation selected by a build for each coin and day, with its validity interval (SCD Type 2).

    A build includes the rows loaded at or before its run time and deduplicates them as the daily mart does;
    exact ties go to the later input in ``histories``. Rows are first deduplicated by coin, day and build,
    so each window partition has at most one row per build, regardless of polling frequency.
    """
    combined = stacked(
        [
            history.withColumn("origin", lit(index))
            for index, history in enumerate(histories)
        ]
    )
    staged = with_extract_date(
        clean_prices(
            combined, required=["current_price", "extraction_timestamp", "created_at"]
        )
    )
    load_micros = epoch_micros("created_at")
    with_build = staged.withColumn(
        "build",
        load_micros + pmod(-load_micros, lit(hours_between_builds * 3600 * 10**6)),
    )
    candidates = first_per_group(
        with_build, [*COIN_DAY_KEY, "build"], f"{NEWEST_FIRST}, origin desc"
    )
    recency_key = "struct(extraction_timestamp, id, origin)"
    selected = (
        candidates.withColumn("known_from", from_epoch_micros("build"))
        .selectExpr(
            "*",
            f"{recency_key} = max({recency_key}) over ({_VERSION_WINDOW}) as is_chosen",
        )
        .filter("is_chosen")
    )
    return selected.select(
        *COIN_DAY_KEY,
        expr(f"row_number() over ({_VERSION_WINDOW}) as version"),
        "known_from",
        expr(f"lead(known_from) over ({_VERSION_WINDOW}) as known_to"),
        *("id", "current_price", "market_cap", "total_volume"),
        tier("market_cap_rank").alias("market_cap_category"),
        movement("price_change_percentage_24h").alias("price_movement_category"),
    )


def get_snapshot_as_of(versions: DataFrame, as_of: datetime) -> DataFrame:
    """Return the daily mart snapshot from the latest build at or before ``as_of``."""
    as_of_ts = timestamp_ntz_literal(as_of)
    return versions.filter(
        (col("known_from") <= as_of_ts)
        & (col("known_to").isNull() | (as_of_ts < col("known_to")))
    )
