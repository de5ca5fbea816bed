"""Data quality checks for the recorded feed: completeness, freshness and plausibility."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from quotemill.functions.decimals import percent_change
from quotemill.functions.times import (
    DAY_MICROS,
    HOUR_MICROS,
    hour_start,
    micros_between,
)
from quotemill.marts.daily import drop_null_dates, with_extract_date
from quotemill.marts.prices import (
    filter_valid_prices,
    prepare_quote_series,
    with_extraction_micros,
)
from quotemill.operators.median import exact_median
from quotemill.operators.series import (
    Slicing,
    with_window_lookups,
    lead_value,
    last_non_null,
    lag_value,
    deduplicate_series,
)
from quotemill.schemas import NUMBER_COLUMNS


def column_profile(history: DataFrame) -> DataFrame:
    """Profile numeric columns per day (nulls, zeros, negatives, range) to show what staging would drop or nullify."""
    metrics = {
        "null_count": "count(*) - count({0})",
        "zero_count": "count_if({0} = 0)",
        "negative_count": "count_if({0} < 0)",
        "min_value": "cast(min({0}) as decimal(31,8))",
        "max_value": "cast(max({0}) as decimal(31,8))",
    }
    template = f"struct({', '.join(f'{metric} as {name}' for name, metric in metrics.items())}) as {{0}}"
    by_date = with_extract_date(history).groupBy("extract_date")
    wide_df = by_date.agg(
        expr("count(*) as row_count"),
        *(expr(template.format(column)) for column in NUMBER_COLUMNS),
    )
    long_df = wide_df.unpivot(
        ["extract_date", "row_count"], NUMBER_COLUMNS, "column_name", "profile"
    )
    return long_df.select("extract_date", "column_name", "row_count", "profile.*")


def missed_hours(history: DataFrame) -> DataFrame:
    """Return gaps of consecutive clock hours with no extracted rows, and the coin count in the preceding hour.

    The number of distinct hours is bounded by the date range, so they are sorted in a single partition
    and broadcast. Coins are counted only for the hour before each gap.
    """
    coverage_df = history.filter(
        "batch_id is not null and extraction_timestamp is not null"
    ).select(hour_start("extraction_timestamp").alias("hour"), "coin_id")
    hours_df = (
        coverage_df.select("hour")
        .distinct()
        .selectExpr("hour", "lead(hour) over (order by hour) as gap_end")
    )
    gaps_df = hours_df.filter("gap_end > hour + interval 1 hour")
    return (
        coverage_df.join(broadcast(gaps_df), "hour")
        .groupBy(expr("hour + interval 1 hour as gap_start"), "gap_end")
        .agg(expr("count(distinct coin_id) as coins_before"))
        .withColumn("micros", micros_between("gap_start", "gap_end"))
        .selectExpr(
            "gap_start",
            "gap_end",
            f"micros div {HOUR_MICROS} as missed_hours",
            "coins_before",
        )
    )


def freshness(history: DataFrame, limit_seconds: float = 3600) -> DataFrame:
    """Compute daily metrics for quote age at extraction and ingestion lag into the history table."""
    latency_df = drop_null_dates(with_extract_date(history)).withColumns(
        {
            "age": micros_between("last_updated", "extraction_timestamp") / 1e6,
            "lag": micros_between("extraction_timestamp", "created_at") / 1e6,
        }
    )
    daily_stats_df = latency_df.groupBy("extract_date").agg(
        expr("count(*) as row_count"),
        expr(f"count_if(age > {limit_seconds}) as stale_rows"),
        expr(
            f"count(distinct if(age > {limit_seconds}, coin_id, null)) as stale_coins"
        ),
        expr(f"count_if(lag > {limit_seconds}) as late_rows"),
        expr("max(age) as max_age_seconds"),
        expr("max(lag) as max_lag_seconds"),
    )
    medians_df = exact_median(latency_df, "extract_date", "age", "median_age_seconds")
    count_cols = ("row_count", "stale_rows", "stale_coins", "late_rows")
    duration_cols = ("median_age_seconds", "max_age_seconds", "max_lag_seconds")
    return daily_stats_df.join(medians_df, "extract_date", "left").select(
        "extract_date", *count_cols, *duration_cols
    )


def reported_change_check(history: DataFrame, tolerance_points: int = 1) -> DataFrame:
    """Compare each reported 24-hour change with the change since the coin's latest quote 24 to 48 hours earlier.

    The as-of join is implemented with a window: each row appears in its coin's series once as a quote and
    once as a probe 24 hours earlier. The ``turn`` sort key orders a probe just after a quote with the same timestamp.
    """
    stack_expr = f"stack(2, 2 * moment, false, 2 * (moment - {DAY_MICROS}) + 1, true) as (turn, asks)"
    events_df = with_extraction_micros(filter_valid_prices(history)).selectExpr(
        "*", stack_expr
    )
    slicing = Slicing.measure(events_df, "coin_id", "turn")
    quote_struct = "if(asks, null, struct(moment, id, current_price as price))"
    as_of_df = with_window_lookups(
        deduplicate_series(events_df, slicing, "id"),
        slicing,
        found=last_non_null(quote_struct),
    )
    comparison_df = as_of_df.filter(
        "asks and price_change_percentage_24h is not null"
    ).selectExpr(
        "id",
        "coin_id",
        "current_price",
        "price_change_percentage_24h as reported_pct",
        f"if(moment - found.moment <= {2 * DAY_MICROS}, found, null) as baseline",
    )
    scaled_error = (
        "abs((current_price - baseline.price) * 100 - reported_pct * baseline.price)"
    )
    return comparison_df.select(
        "id",
        "coin_id",
        "reported_pct",
        expr("baseline.id as baseline_id"),
        percent_change("current_price", "baseline.price").alias("computed_pct"),
        expr(f"{scaled_error} > {tolerance_points} * baseline.price as disagrees"),
    )


def bad_price_ticks(history: DataFrame, factor: int = 3) -> DataFrame:
    """Detect likely feed errors: quotes at least ``factor`` times higher, or lower, than both adjacent quotes."""
    adjacent_prices = {
        "previous_price": lag_value("current_price"),
        "next_price": lead_value("current_price"),
    }
    direction = f"""
        case
            when current_price >= {factor} * previous_price and current_price >= {factor} * next_price then 'spike'
            when {factor} * current_price <= previous_price and {factor} * current_price <= next_price then 'dip'
        end as direction"""
    return (
        with_window_lookups(*prepare_quote_series(history), **adjacent_prices)
        .selectExpr(
            "id",
            "coin_id",
            "extraction_timestamp",
            "current_price",
            *adjacent_prices,
            direction,
        )
        .filter("direction is not null")
    )


def market_cap_discrepancies(daily: DataFrame, tolerance_pct: int = 5) -> DataFrame:
    """Return coin-days where price times circulating supply deviates from the reported cap by over ``tolerance_pct``."""
    low, high = (
        f"cast(market_cap as decimal(19,0)) * {100 + pct} * 0.01"
        for pct in (-tolerance_pct, tolerance_pct)
    )
    discrepancies_df = drop_null_dates(daily).filter(
        f"calculated_market_cap not between {low} and {high}"
    )
    deviation = percent_change("calculated_market_cap", "market_cap").alias(
        "deviation_pct"
    )
    return discrepancies_df.select(
        "coin_id", "extract_date", "market_cap", "calculated_market_cap", deviation
    )
