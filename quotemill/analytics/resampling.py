"""Resample irregular quotes to daily or hourly intervals, or align them with the lead coin's quotes."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, least

from quotemill.functions.times import DAY_MICROS, HOUR_MICROS, from_epoch_micros
from quotemill.marts.daily import COIN_DAY_KEY, with_extract_date
from quotemill.marts.prices import (
    filter_valid_prices,
    prepare_quote_series,
    with_extraction_micros,
)
from quotemill.operators.ranking import first_per_group, max_subquery
from quotemill.operators.series import (
    Slicing,
    with_window_lookups,
    lead_value,
    last_non_null,
)
from quotemill.sources.scratch import materialize


def daily_candles(history: DataFrame) -> DataFrame:
    """Compute OHLC prices and the time-weighted average price per coin and day."""
    series = with_window_lookups(
        *prepare_quote_series(history), next_moment=lead_value("moment")
    )
    duration_sql = f"cast(least(next_moment - moment, {DAY_MICROS} - pmod(moment, {DAY_MICROS})) as decimal(11,0)) as held"
    candles = (
        with_extract_date(series)
        .selectExpr("*", duration_sql)
        .groupBy(*COIN_DAY_KEY)
        .agg(
            expr("min_by(current_price, moment) as open_price"),
            expr("max(current_price) as high_price"),
            expr("min(current_price) as low_price"),
            expr("max_by(current_price, moment) as close_price"),
            expr("count(*) as quotes"),
            expr("double(sum(current_price * held)) / double(sum(held)) as mean"),
        )
    )
    clamped_mean_sql = "least(greatest(mean, double(low_price)), double(high_price))"
    return candles.selectExpr(
        "* except (mean)", f"{clamped_mean_sql} as time_weighted_price"
    )


def hourly_grid(history: DataFrame, fill_limit_hours: int = 24) -> DataFrame:
    """Resample each coin's price to full hours, forward-filling quotes less than ``fill_limit_hours`` old.

    Only the last quote before each full hour is shuffled, so a coin's series has at most one row per hour.
    """
    quotes = with_extraction_micros(filter_valid_prices(history))
    bucketed = quotes.selectExpr(
        "*", f"moment + pmod(-moment, {HOUR_MICROS}) as first_hour"
    )
    latest = first_per_group(
        bucketed, ["first_hour", "coin_id"], "moment desc, id desc"
    )
    intervals = latest.selectExpr(
        "*",
        "lead(first_hour) over (partition by coin_id order by first_hour) as next_hour",
    )
    fill_end = least(
        expr("next_hour - 1"),
        expr(f"moment + {fill_limit_hours * HOUR_MICROS} - 1"),
        max_subquery(quotes, "moment"),
    )
    return (
        intervals.withColumn("end", fill_end)
        .selectExpr(
            "*",
            f"explode(if(first_hour <= end, sequence(first_hour, end, {HOUR_MICROS}), null)) as hour",
        )
        .withColumn("grid_time", from_epoch_micros("hour"))
        .selectExpr(
            "coin_id",
            "grid_time",
            "current_price as price",
            "extraction_timestamp as quoted_at",
            f"hour - moment >= {HOUR_MICROS} as is_carried",
        )
    )


def prices_in_lead_coin(history: DataFrame, max_age_hours: int = 24) -> DataFrame:
    """Convert each quote to units of the lead coin (the one most often ranked first) with an as-of join.

    The latest lead price is looked up once per distinct timestamp over a sliced timeline, then
    equi-joined to the quotes. This avoids broadcasting the lead coin's series or loading it into one task.
    """
    quotes, _ = prepare_quote_series(history)
    quotes = materialize(
        quotes.select("id", "coin_id", "moment", "current_price", "market_cap_rank"),
        "quotes",
    )
    top_rank_counts = quotes.filter("market_cap_rank = 1").groupBy("coin_id").count()
    is_lead = (
        col("coin_id")
        == top_rank_counts.selectExpr("min(struct(-count, coin_id)).coin_id").scalar()
    )
    timeline = (
        quotes.withColumn("is_lead", is_lead)
        .groupBy("moment")
        .agg(
            expr("0 as time_line"),
            expr("max(id) filter (where is_lead) as lead_id"),
            expr("max(current_price) filter (where is_lead) as lead_price"),
        )
    )
    timeline = materialize(timeline, "moments")
    lead_quote_sql = "if(lead_id is null, null, struct(moment, lead_id, lead_price))"
    lead_prices = (
        with_window_lookups(
            timeline,
            Slicing.measure(timeline, "time_line", "moment"),
            earlier=last_non_null(lead_quote_sql),
        )
        .selectExpr("moment", f"coalesce({lead_quote_sql}, earlier) as lead")
        .filter(f"moment - lead.moment <= {max_age_hours * HOUR_MICROS}")
        .select("moment", "lead.lead_id", "lead.lead_price")
    )
    joined = quotes.join(lead_prices, "moment", "left").select(
        "id", "coin_id", "current_price", "lead_id", "lead_price"
    )
    return joined.selectExpr(
        "*", "double(current_price) / double(lead_price) as price_in_lead"
    )
