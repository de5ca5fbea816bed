"""Tests for staging, marts and reports, using a small price history with hand-calculated expected results."""

import json
from datetime import UTC
from decimal import Decimal
from pathlib import Path

import pytest

from quotemill.functions.labels import movement, tier
from quotemill.jobs import build
from quotemill.marts import quality, summaries
from quotemill.marts.daily import filter_latest_day
from quotemill.marts.leaderboards import GAINERS, build_latest_leaderboards
from quotemill.plans.reports import rows_to_json
from quotemill.sources.landing import write_landing
from quotemill.warehouse import Warehouse
from tests.samples import (
    make_timestamp,
    make_coin_record,
    create_daily_metrics_df,
    create_landed_files_df,
    create_history_df,
    make_history_row,
    make_snapshot,
)
from tests.support import (
    SimulatedJobFailure,
    data_files,
    json_lines,
    select_sorted_tuples,
    run_sql_definition,
    stop,
    values,
)

_METRIC_COLUMNS = (
    "market_cap",
    "market_cap_rank",
    "total_volume",
    "price_change_percentage_24h",
    "circulating_supply",
    "ath",
    "atl",
)
_HISTORY = [
    ("alpha", make_timestamp(0, hours=10), 90, (900, 1, 45, 1, 10, 200, 50)),
    ("alpha", make_timestamp(1, hours=9), 95, (950, 1, 40, 2, 10, 200, 50)),
    (
        "alpha",
        make_timestamp(1, hours=10, microseconds=1),
        100,
        (1000, 10, 50, 10, 10, 200, 50),
    ),
    (
        "бета",
        make_timestamp(1, hours=10, microseconds=2),
        20,
        (400, 11, 100, -5, 20, 80, 10),
    ),
    (
        "gamma",
        make_timestamp(1, hours=10, microseconds=3),
        -1,
        (0, None, -3, None, 0, 4, 0),
    ),
    (
        "delta",
        make_timestamp(1, hours=10, microseconds=4),
        None,
        (70, 60, 7, 3, 7, 20, 5),
    ),
    (
        "eps",
        make_timestamp(1, hours=10, microseconds=5),
        2,
        (100, 200, 0, -10, 50, 8, 1),
    ),
    ("zeta", make_timestamp(0, hours=10), 5, (50, 201, 5, 5, 10, 10, 5)),
]


@pytest.fixture(scope="module")
def history(spark):
    rows = [
        make_history_row(
            coin,
            timestamp,
            price,
            batch_id=f"{timestamp:%Y%m%d_%H%M%S}",
            **dict(zip(_METRIC_COLUMNS, metrics)),
        )
        for coin, timestamp, price, metrics in _HISTORY
    ]
    return create_history_df(spark, rows)


@pytest.fixture(scope="module")
def built(spark, history, tmp_path_factory):
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("built")), history)
    build.rebuild_marts(warehouse, clock=lambda: make_timestamp(2))
    return warehouse


def test_staging_view_filters_rows_before_cleaning_values(spark, built):
    built.publish("staged_prices")
    staged_df = spark.sql(
        "select id, symbol, current_price, total_volume from market_staged_prices where id > 3"
    )
    assert values(staged_df) == [
        (4, "БЕТ", 20, 100),
        (5, "GAM", None, None),
        (7, "EPS", 2, 0),
        (8, "ZET", 5, 5),
    ]


def test_daily_mart_computes_metrics_and_categories(built):
    derived_columns = (
        "calculated_market_cap",
        "volume_to_mcap_ratio",
        "distance_from_ath_pct",
        "distance_from_atl_pct",
    )
    assert values(
        built.publish("daily_metrics"),
        "coin_id",
        *derived_columns,
        "market_cap_category",
        "price_movement_category",
    ) == [
        ("alpha", 900, 5, pytest.approx(-55), 80, "Large Cap", "Stable"),
        ("alpha", 1000, 5, -50, 100, "Large Cap", "Strong Pump"),
        ("eps", 100, None, -75, 100, "Small Cap", "Dump"),
        ("gamma", None, None, None, None, "Micro Cap", "Strong Dump"),
        ("zeta", 50, 10, -50, 0, "Micro Cap", "Pump"),
        ("бета", 400, 25, -75, 100, "Mid Cap", "Stable"),
    ]


def test_leaderboard_mart_is_stored_in_sort_order(built):
    leaderboards_df = built.publish("top_performers")
    assert [row.coin_id for row in leaderboards_df.collect()] == [
        *("бета", "alpha", "eps"),
        *("alpha", "бета", "eps"),
        *("eps", "бета", "alpha"),
        *("alpha", "бета", "eps"),
    ]
    assert set(values(leaderboards_df, "created_at")) == {
        (make_timestamp(2).replace(tzinfo=UTC),)
    }


def test_summaries(history, built):
    daily_df = built.publish("daily_metrics")
    assert values(summaries.build_market_overview(history))[0][:3] == (1, 2, 100)
    assert values(summaries.build_market_overview(history, by="batch_id"))[0][:3] == (
        5,
        30.25,
        1570,
    )
    assert values(summaries.build_daily_summary(daily_df)) == [(6, 2, 43.4)]
    assert values(summaries.compute_daily_coverage(daily_df)) == [
        (5, 2, make_timestamp(0).date(), make_timestamp(1).date())
    ]
    assert [
        row[1] for row in values(summaries.top_by_rank(filter_latest_day(daily_df), 9))
    ] == ["Alpha", "Бета", "Eps", "Gamma"]


def test_dashboard_json_top_coins_match_sql_definition(spark, given_dir):
    dashboard_json = rows_to_json(spark, given_dir).first().document
    expected_rows = run_sql_definition(given_dir, "top_by_rank")
    assert [coin["name"] for coin in json.loads(dashboard_json)["top_coins"]] == [
        name for _, name in select_sorted_tuples(expected_rows, "position", "name")
    ]


def test_dashboard_tolerates_missing_marts_but_requires_history(
    spark, history, tmp_path
):
    empty_warehouse = Warehouse(spark, str(tmp_path), history.filter("false"))
    build.publish_dashboard(empty_warehouse)
    overview = {
        "total_coins": 0,
        "avg_price": 0,
        "total_market_cap": 0,
        "last_update": "N/A",
    }
    empty_sections = dict.fromkeys(
        ["top_coins", "top_gainers", "top_losers", "categories"], []
    )
    assert json_lines(empty_warehouse.dashboard) == [
        {"overview": overview, **empty_sections}
    ]

    with pytest.raises(FileNotFoundError):
        build.publish_dashboard(Warehouse(spark, str(tmp_path)))


def test_check_warehouse_reports_missing_relation_and_keeps_other_sections(
    spark, history, tmp_path
):
    warehouse = Warehouse(spark, str(tmp_path), history)
    build.rebuild_daily(warehouse)
    report = values(
        build.check_warehouse(warehouse), "section", "position", "label", "n"
    )
    assert {row[0] for row in report} == {
        "relations",
        "errors",
        "coverage",
        "top_coins",
        "gainers",
        "losers",
        "tiers",
    }
    assert [row[3] for row in report if row[0] == "relations"] == [8, 7, 6, None]
    assert [row[2].partition(":")[0] for row in report if row[0] == "errors"] == [
        "top_performers"
    ]


def test_rebuild_overwrites_previous_rows_and_quality_check_failures(
    spark, history, tmp_path, caplog
):
    first_run_df = build.analytics_build(Warehouse(spark, str(tmp_path), history))
    assert values(first_run_df) == [(6, 2, 43.4, 3, 3, 3, 3, 1)]
    assert "Data tests failed" in caplog.text
    second_run_df = build.analytics_build(
        Warehouse(spark, str(tmp_path), history.filter("id = 1"))
    )
    assert values(second_run_df) == [(1, 1, 90, 1, 1, 1, 1, 0)]


def test_end_to_end_recovers_from_failure_without_duplicating_rows(
    spark, warehouse, monkeypatch
):
    duplicate_coin_records = [
        make_coin_record(current_price=1),
        make_coin_record(current_price=2),
    ]
    write_landing(
        create_landed_files_df(
            spark,
            make_snapshot("20250101_100000", 1, duplicate_coin_records),
            make_snapshot("20250101_100000", 2, ""),
        ),
        warehouse.landing,
    )
    with monkeypatch.context() as patch, pytest.raises(SimulatedJobFailure):
        patch.setattr(build, "rebuild_daily", stop)
        build.end_to_end(warehouse.landing, warehouse)
    assert not data_files(warehouse.leaderboards.path)

    build.end_to_end(warehouse.landing, warehouse)
    assert warehouse.history.read().count() == 2
    assert values(warehouse.publish("daily_metrics"), "current_price") == [(2,)]
    assert all(
        map(
            data_files,
            (warehouse.dashboard, warehouse.run_reports, warehouse.unreadable_files),
        )
    )


def test_ties_are_broken_by_highest_id_and_lowest_code_point(spark):
    rows = [
        make_history_row(coin, make_timestamp(), price, price_change_percentage_24h=1)
        for coin in "😀ｚaZ"
        for price in (2, 1)
    ]
    leaderboards_df = build_latest_leaderboards(
        create_daily_metrics_df(spark, rows), [GAINERS], size=3
    )
    assert values(leaderboards_df, "rank", "coin_id", "current_price") == [
        (1, "Z", 1),
        (2, "a", 1),
        (3, "ｚ", 1),
    ]


def test_calculated_market_cap_keeps_full_precision_and_is_null_on_overflow(spark):
    price_supply_pairs = [
        ("0.00000001", "0.01"),
        ("999999999999.99999999", "9999999999999999.99"),
        ("100000000000", "100000000000000000"),
    ]
    rows = [
        make_history_row("a", make_timestamp(day), price, circulating_supply=supply)
        for day, (price, supply) in enumerate(price_supply_pairs)
    ]
    market_caps = [
        cap
        for _, cap in values(
            create_daily_metrics_df(spark, rows),
            "extract_date",
            "calculated_market_cap",
        )
    ]
    assert market_caps == [
        Decimal("1e-10"),
        Decimal("9999999999999999989900000000.0000000001"),
        None,
    ]


def test_display_cards_use_half_even_rounding(spark):
    metrics = [
        ("1234.505", 1234567, "0.125"),
        ("0.135", None, "-0.001"),
        (-1, -1, 0),
        (1, 1, "-1234.5"),
    ]
    rows = [
        make_history_row(
            "a",
            make_timestamp(day),
            price,
            market_cap=cap,
            price_change_percentage_24h=change,
        )
        for day, (price, cap, change) in enumerate(metrics)
    ]
    assert [
        row[2:]
        for row in values(
            summaries.build_display_cards(create_daily_metrics_df(spark, rows))
        )
    ] == [
        ("$1,234.50", "$1,234,567", "+0.12%", "positive", "+0.12%"),
        ("$0.14", "$0", "-0.00%", "negative", "-0.00%"),
        ("$0.00", "$0", "+0.00%", "positive", "N/A"),
        ("$1.00", "$1", "-1234.50%", "negative", "-1234.50%"),
    ]


def test_labels_and_quality_checks_are_configurable(spark, history):
    labels_df = spark.sql("select explode(array(2, null)) as x").select(
        tier("x", (1, 2, 3), "Unranked").alias("tier"),
        movement("x", (2, 1, -1, -2), None).alias("movement"),
    )
    assert values(labels_df) == [("Mid Cap", "Strong Pump"), ("Unranked", None)]

    checks = quality.QualityChecks(
        not_null=["market_cap_rank", "ath"], unique=["coin_id"]
    )
    assert values(
        quality.summarize_checks(quality.find_check_failures(history, checks), checks)
    ) == [
        ("not_null", "ath", 0, "pass"),
        ("not_null", "market_cap_rank", 1, "warn"),
        ("unique", "coin_id", 1, "warn"),
    ]


def test_duplicate_ids_are_detected_at_range_boundaries(spark):
    duplicate_ids = [-(2**63), -65, -64, -1, 0, 63, 64, 2**63 - 1]
    ids_df = spark.createDataFrame(
        [
            (row_id,)
            for row_id in [
                *{*range(-200, 200), *duplicate_ids},
                *duplicate_ids,
                None,
                None,
            ]
        ],
        "id long",
    )
    assert values(quality.find_duplicate_values(ids_df, "id")) == [
        (row_id, 2) for row_id in duplicate_ids
    ]
