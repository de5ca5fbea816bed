"""Approximate distinct counts and quantiles from mergeable sketches."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, percentile_approx

from quotemill.functions.labels import tier
from quotemill.functions.times import week_start
from quotemill.marts.daily import drop_null_dates, with_extract_date

QUANTILES = {"p05": 0.05, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}


def coverage_sketches(history: DataFrame, log2_buckets: int = 14) -> DataFrame:
    """Compute daily row counts and HyperLogLog sketches of coins and source quotes.

    By default a sketch takes about 8 KB and has a standard error below 1%.
    """
    quote_hash_sql = "if(last_updated is null, null, xxhash64(coin_id, last_updated))"
    return (
        drop_null_dates(with_extract_date(history))
        .groupBy("extract_date")
        .agg(
            expr("count(*) as row_count"),
            expr(f"hll_sketch_agg(xxhash64(coin_id), {log2_buckets}) as coins"),
            expr(f"hll_sketch_agg({quote_hash_sql}, {log2_buckets}) as quotes"),
        )
    )


def coverage(sketches: DataFrame) -> DataFrame:
    """Estimate distinct coins and source quotes per day, per week and overall by merging ``coverage_sketches``."""
    periods_sql = "stack(3, 'day', extract_date, 'week', week, 'all', null) as (period_type, start)"
    return (
        sketches.withColumn("week", week_start("extract_date"))
        .selectExpr("*", periods_sql)
        .groupBy("period_type", "start")
        .agg(
            expr("coalesce(start, min(extract_date)) as period_start"),
            expr("sum(row_count) as row_count"),
            expr("hll_sketch_estimate(hll_union_agg(coins)) as approx_coins"),
            expr("hll_sketch_estimate(hll_union_agg(quotes)) as approx_quotes"),
        )
        .drop("start")
    )


def change_quantiles(history: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Estimate quantiles of 24-hour price changes per week and tier, with relative rank error ``1 / accuracy``."""
    quotes = drop_null_dates(with_extract_date(history)).filter(
        "current_price is not null and price_change_percentage_24h is not null"
    )
    grouped = quotes.groupBy(
        week_start("extract_date").alias("week_start"),
        tier("market_cap_rank").alias("market_cap_category"),
    )
    quantiles = grouped.agg(
        expr("count(*) as observations"),
        percentile_approx(
            "price_change_percentage_24h", list(QUANTILES.values()), accuracy
        ).alias("spread"),
    )
    return quantiles.selectExpr(
        "* except (spread)",
        *(f"spread[{index}] as {name}" for index, name in enumerate(QUANTILES)),
    )
