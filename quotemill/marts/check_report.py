"""A human-readable health check report for the whole warehouse."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from quotemill.marts import summaries
from quotemill.marts.daily import filter_latest_day
from quotemill.marts.leaderboards import LEADERBOARDS
from quotemill.marts.summaries import CHANGE_COLUMN
from quotemill.operators.ranking import top_k
from quotemill.operators.sections import section, stacked

TOP_COINS = 5
MOVERS = 3

REPORT_SCHEMA = {
    "position": "int",
    "label": "string",
    "symbol": "string",
    "n": "bigint",
    "extract_date": "date",
    "price": "double",
    "market_cap": "bigint",
    "change_24h": "decimal(10,4)",
}

Relations = Mapping[str, DataFrame | Exception]


def count_relation_rows(spark: SparkSession, relations: Relations) -> DataFrame:
    """Return each relation's ``row_count``, or its ``error`` if it could not be opened."""
    counts = []
    for position, (name, relation) in enumerate(relations.items(), start=1):
        if isinstance(relation, Exception):
            result = spark.range(1).select(
                expr("bigint(null) as row_count"), lit(str(relation)).alias("error")
            )
        else:
            result = relation.selectExpr(
                "count(*) as row_count", "string(null) as error"
            )
        counts.append(
            result.select(
                lit(position).alias("position"), lit(name).alias("table_name"), "*"
            )
        )
    return stacked(counts)


def _build_mart_sections(daily: DataFrame) -> list[DataFrame]:
    coverage = summaries.compute_daily_coverage(daily).selectExpr("""
        stack(4,
            1, 'unique_coins', unique_coins, null,
            2, 'unique_dates', unique_dates, null,
            3, 'first_date', null, first_date,
            4, 'last_date', null, last_date
        ) as (position, label, n, extract_date)""")
    latest_day = filter_latest_day(daily)
    coin_columns = {
        "position": "position",
        "label": "name",
        "symbol": "symbol",
        "change_24h": CHANGE_COLUMN,
    }
    top_coin_columns = {
        **coin_columns,
        "price": "current_price",
        "market_cap": "market_cap",
    }
    tier_columns = {
        "position": "position",
        "label": "market_cap_category",
        "n": "coins",
        "price": "avg_price",
    }
    return [
        section(
            coverage,
            REPORT_SCHEMA,
            "coverage",
            **{name: name for name in coverage.columns}
        ),
        section(
            summaries.top_by_rank(latest_day, TOP_COINS),
            REPORT_SCHEMA,
            "top_coins",
            **top_coin_columns
        ),
        section(
            summaries.get_top_movers(latest_day, MOVERS, rising=True),
            REPORT_SCHEMA,
            "gainers",
            **coin_columns
        ),
        section(
            summaries.get_top_movers(latest_day, MOVERS, rising=False),
            REPORT_SCHEMA,
            "losers",
            **coin_columns
        ),
        section(
            summaries.compute_tier_distribution(latest_day),
            REPORT_SCHEMA,
            "tiers",
            **tier_columns
        ),
    ]


def build_check_report(spark: SparkSession, relations: Relations) -> DataFrame:
    """Report row counts, date coverage, leaderboard sizes, top coins, movers and mean price per tier.

    A relation that could not be opened gets a null count and a row in the ``errors`` section.
    Sections that do not depend on it are still included.
    """
    counts = count_relation_rows(spark, relations)
    sections = [
        section(
            counts,
            REPORT_SCHEMA,
            "relations",
            position="position",
            label="table_name",
            n="row_count",
        )
    ]
    failed = {
        name: error for name, error in relations.items() if isinstance(error, Exception)
    }
    if failed:
        errors = count_relation_rows(spark, failed)
        sections.append(
            section(
                errors,
                REPORT_SCHEMA,
                "errors",
                position="position",
                label="table_name || ': ' || error",
            )
        )
    if "top_performers" not in failed:
        leaderboard_counts = top_k(
            summaries.count_leaderboard_rows(relations["top_performers"]),
            ["category"],
            len(LEADERBOARDS),
        )
        sections.append(
            section(
                leaderboard_counts,
                REPORT_SCHEMA,
                "leaderboards",
                position="position",
                label="category",
                n="count",
            )
        )
    if "daily_metrics" not in failed:
        sections += _build_mart_sections(relations["daily_metrics"])
    return stacked(sections)
