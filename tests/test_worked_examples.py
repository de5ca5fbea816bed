"""Test edge cases of the named queries on small synthetic datasets with hand-computed expected results."""

from datetime import date
from decimal import Decimal
from math import sqrt

import pytest
from pytest import approx

from quotemill.plans import analytics, maintenance
from tests.samples import (
    make_timestamp,
    make_daily_price_rows,
    assign_ids,
    make_history_row,
    write_tables,
)
from tests.support import values

HIGHEST_VOLUME_FILTER = "category = 'Highest Volume'"


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a named query on the given history rows, assigning IDs starting at 1."""
    return lambda query, rows, **tables: query(
        spark, write_tables(tmp_path, price_history=assign_ids(rows), **tables)
    )


def day(day_offset: int) -> date:
    return make_timestamp(day_offset).date()


def series(coin: str, column: str, values_by_day: dict) -> list[dict]:
    return [
        make_history_row(coin, make_timestamp(day_offset), 1, **{column: value})
        for day_offset, value in values_by_day.items()
    ]


def test_export_reconciliation_respects_finding_precedence_and_export_period(run):
    rows = assign_ids(
        make_history_row(
            "a", make_timestamp(), 1, created_at=make_timestamp(day_offset)
        )
        for day_offset in (0, 1, 1, 2, 3, 3, 4)
    )
    export_rows = [
        rows[1],
        rows[3],
        rows[3],
        rows[4],
        {**rows[4], "name": "A ", "ath": 1},
        {**rows[1], "id": 99},
    ]
    assert values(
        run(
            maintenance.export_reconciliation,
            rows,
            history_export=[*export_rows, {**rows[2], "id": None}],
        )
    ) == [
        (3, "missing", 0, None),
        (4, "repeated", 2, None),
        (5, "changed", 2, "ath,name"),
        (6, "missing", 0, None),
        (99, "unknown", 1, None),
    ]


def test_extraction_gaps_ignore_polls_and_span_midnight(run):
    observations = [
        ("a", 21.5, "r"),
        ("a", 22, "r"),
        ("b", 22.9, "r"),
        ("b", 22.9, "r"),
        ("a", 24, None),
        ("a", 26, "r"),
    ]
    rows = [
        make_history_row(coin, make_timestamp(hours=hour), None, batch_id=batch_id)
        for coin, hour, batch_id in observations
    ]
    assert values(run(analytics.missed_extraction_hours, rows)) == [
        (make_timestamp(hours=23), make_timestamp(hours=26), 3, 2)
    ]


def test_lag_of_exactly_one_hour_is_neither_stale_nor_late(run):
    noon = make_timestamp(hours=12)
    times = [
        (make_timestamp(hours=11), make_timestamp(hours=13)),
        (make_timestamp(hours=11, microseconds=-1), make_timestamp(hours=14)),
    ]
    times += [(make_timestamp(hours=13), None), (noon, noon)]
    rows = [
        make_history_row("a", noon, 1, last_updated=quoted_at, created_at=loaded_at)
        for quoted_at, loaded_at in times
    ]
    assert values(
        run(
            analytics.feed_freshness,
            [*rows, make_history_row("a", make_timestamp(1), 1)],
        )
    ) == [
        (day(0), 4, 1, 1, 1, 1800, 3600.000001, 7200),
        (day(1), 1, 0, 0, 0, None, None, None),
    ]


def test_identity_history_ignores_symbol_case_and_adds_version_on_revert(run):
    identities = [
        (0, "ab", "A"),
        (1, "AB", "A"),
        (2, "ab", "overruled"),
        (2, "ab", "a"),
        (9, "ab", "A"),
    ]
    rows = [
        make_history_row(
            "a", make_timestamp(day_offset), None, symbol=symbol, name=name
        )
        for day_offset, symbol, name in identities
    ]
    assert values(run(analytics.coin_identity_history, rows)) == [
        ("a", 1, "AB", "A", make_timestamp(0), make_timestamp(2), False, 2),
        ("a", 2, "AB", "a", make_timestamp(2), make_timestamp(9), False, 1),
        ("a", 3, "AB", "A", make_timestamp(9), None, True, 1),
    ]


def test_symbol_collision_resolves_to_best_ranked_coin(run):
    observations = [
        ("a", None, "x", None),
        ("b", make_timestamp(0), "X", 9),
        ("b", make_timestamp(3), "x", 5),
    ]
    observations += [("c", make_timestamp(1), "x", 5), ("d", make_timestamp(), "x ", 1)]
    rows = [
        make_history_row(coin, time, 1, symbol=symbol, market_cap_rank=rank)
        for coin, time, symbol, rank in observations
    ]
    assert values(run(analytics.symbol_collisions, rows)) == [
        ("X", "a", 3, None, None, None, False),
        ("X", "b", 3, make_timestamp(0), make_timestamp(3), 5, True),
        ("X", "c", 3, make_timestamp(1), make_timestamp(1), 5, False),
    ]


def test_supply_change_threshold_includes_exactly_one_percent(run):
    rows = series("a", "circulating_supply", {0: 100, 1: 0, 2: 101, 3: 100, 4: 50})
    rows[2]["total_supply"] = 101
    assert values(run(analytics.supply_changes, rows)) == [
        ("a", day(2), day(0), 100, 101, 1, False),
        ("a", day(4), day(3), 100, 50, -50, None),
    ]


def test_missing_day_ends_leaderboard_streak(run):
    rows = series("a", "total_volume", {0: 5, 1: 5, 3: 5}) + series(
        "b", "total_volume", {0: 5, 1: 6, 3: None}
    )
    assert values(
        run(analytics.leaderboard_tenure, rows)
        .filter(HIGHEST_VOLUME_FILTER)
        .drop("category")
    ) == [("a", 3, 2, 1, day(0), day(3), 2), ("b", 2, 1, 1, day(0), day(1), 2)]


def test_forward_returns_require_close_at_exact_horizon(run):
    rows = make_daily_price_rows("a", [100, 110, 110, 55, None, None, None, 200])
    assert values(
        run(analytics.leaderboard_forward_returns, rows)
        .filter(HIGHEST_VOLUME_FILTER)
        .drop("category")
    ) == [(1, 5, 3, 1, approx(-40 / 3), 0), (7, 5, 1, 1, 100, 100)]


def test_tied_market_caps_have_same_rank_and_cumulative_share(run):
    caps = {"a": 2**62, "b": 2**61, "c": 2**61, "d": 0}
    rows = [
        make_history_row(coin, make_timestamp(), 1, market_cap=cap)
        for coin, cap in caps.items()
    ]
    assert values(
        run(analytics.market_dominance, rows),
        "coin_id",
        "cap_rank",
        "dominance_pct",
        "cumulative_pct",
    ) == [("a", 1, 50, 50), ("b", 2, 25, 100), ("c", 2, 25, 100)]


def test_index_weights_by_previous_day_market_cap_and_excludes_new_coins(run):
    rows = (
        make_daily_price_rows("a", [10, 12, None, 99])
        + make_daily_price_rows("b", [10, 5])
        + make_daily_price_rows("new", [None, 7])
    )
    rows[0]["market_cap"] = 3000
    assert values(run(analytics.cap_weighted_index, rows)) == [
        (day(0), 0, None, 100),
        (day(1), 2, approx(0.025), approx(102.5)),
        (day(3), 0, None, approx(102.5)),
    ]


def test_capped_index_redistributes_excess_weight(run):
    caps = [894, 90, *[1] * 16]
    rows = [
        make_history_row(f"{n:02}", make_timestamp(0), 1, market_cap=cap)
        for n, cap in enumerate(caps)
    ]
    rows += [
        make_history_row(f"{n:02}", make_timestamp(1), 1, market_cap=cap)
        for n, cap in enumerate(caps[:2])
    ]
    weights = [
        weight for *_, weight in values(run(analytics.capped_index_weights, rows))
    ]
    assert weights == approx([0.1, 0.1, *[0.05] * 16, 0.5, 0.5])


def test_subtotals_sum_across_days_and_count_distinct_coins(run):
    rows = [
        make_history_row(
            "a", make_timestamp(0), 1, total_volume=2, price_change_percentage_24h=5
        ),
        make_history_row(
            "a", make_timestamp(1), 1, total_volume=-1, market_cap_rank=None
        ),
    ]
    totals = {
        row[:3]: row[3:] for row in values(run(analytics.tier_movement_totals, rows))
    }
    assert len(totals) == 15 and totals[None, "All", "All"] == (2, 1, 2)
    assert totals[day(0), "Large Cap", "Pump"] == (1, 1, 2) and totals[
        None, "Micro Cap", "Strong Dump"
    ] == (1, 1, None)


def test_tier_changes_occur_at_rank_boundaries_and_skip_unranked_days(run):
    rows = series(
        "a", "market_cap_rank", {0: 10, 1: None, 2: 11, 3: 50, 4: 201, 5: 200}
    )
    assert values(run(analytics.tier_changes, rows).drop("coin_id")) == [
        (day(2), day(0), 10, 11, "Large Cap", "Mid Cap", "down"),
        (day(4), day(3), 50, 201, "Mid Cap", "Micro Cap", "down"),
        (day(5), day(4), 201, 200, "Micro Cap", "Small Cap", "up"),
    ]


def test_tier_outlook_compounds_daily_transitions_and_tier_without_exits_is_absorbing(
    run,
):
    outlook_df = run(
        analytics.tier_outlook,
        series("a", "market_cap_rank", {0: 1, 1: 1, 2: 11, 4: 1}),
    )
    transitions = {row[:3]: row[3:] for row in values(outlook_df)}
    assert len(transitions) == 48 and transitions["Large Cap", "Mid Cap", 1] == (1, 0.5)
    assert transitions["Large Cap", "Large Cap", 7] == (1, 1 / 128) and transitions[
        "Mid Cap", "Mid Cap", 30
    ] == (0, 1)


def test_movement_streak_ends_on_class_change_or_missing_day(run):
    rows = series(
        "a",
        "price_change_percentage_24h",
        {0: -5, 1: 4.9999, 3: 0, 4: None, 5: -10.0001},
    )
    assert values(run(analytics.movement_streaks, rows).drop("coin_id")) == [
        (day(0), day(1), "Stable", 2, False),
        (day(3), day(3), "Stable", 1, False),
        (day(4), day(5), "Strong Dump", 2, True),
    ]


def test_dump_must_follow_pump_within_three_days(run):
    rows = series(
        "a",
        "price_change_percentage_24h",
        {0: 50, 1: 10, 2: -10, 3: None, 4: -11, 5: -20},
    )
    rows[1]["current_price"] = 4
    assert values(run(analytics.pump_and_dump_episodes, rows)) == [
        ("a", day(1), day(4), 10, -11, 50, -75)
    ]


def test_volume_spike_requires_seven_prior_days_and_over_three_times_median(run):
    rows = series(
        "a",
        "total_volume",
        {**dict.fromkeys(range(6), 10), 6: 999, 7: 30, 14: 30.01, 17: 999},
    )
    assert values(run(analytics.volume_spikes, rows)) == [
        ("a", day(14), Decimal("30.01"), 8, 10, approx(3.001))
    ]


def test_record_high_or_low_must_beat_prior_prices_and_reported_extremes(run):
    quotes = [
        (10, 12, 0),
        (12, None, None),
        (13, 99, 9),
        (9, None, None),
        (8, None, None),
        (50, None, None),
    ]
    rows = [
        make_history_row("a", make_timestamp(n), price, ath=high, atl=low)
        for n, (price, high, low) in enumerate(quotes)
    ]
    record_breaks_df = run(analytics.record_breaks, rows)
    assert values(record_breaks_df, "id", "kind", "previous_record") == [
        (3, "high", 12),
        (5, "low", 9),
    ]


def test_weekly_period_spans_year_boundary(run):
    rows = [
        make_history_row("a", make_timestamp(day_offset), price)
        for day_offset, price in [(-1, 10), (0, 40), (4, 20), (5, 30)]
    ]
    assert values(run(analytics.period_performance, rows).drop("coin_id")) == [
        ("month", date(2024, 12, 1), 1, 10, 10, 10, 10, 0),
        ("month", date(2025, 1, 1), 3, 40, 30, 40, 20, -25),
        ("week", date(2024, 12, 30), 3, 10, 20, 40, 10, 100),
        ("week", date(2025, 1, 6), 1, 30, 30, 30, 30, 0),
    ]


def test_rolling_windows_span_days_and_not_rows(run):
    rows = [
        make_history_row("a", make_timestamp(day_offset), price)
        for day_offset, price in [(0, 10), (1, 20), (2, 30), (7, 40), (31, 50)]
    ]
    assert values(
        run(analytics.rolling_price_stats, rows).drop("coin_id", "extract_date")
    ) == [
        (10, None, 10, 10, 0, None),
        (20, 1, 15, 15, 1, None),
        (30, 0.5, 20, 20, 2, approx(sqrt(0.125))),
        (40, None, 30, 25, 2, approx(sqrt(0.125))),
        (50, None, 50, 40, 1, None),
    ]


def test_exponential_moving_averages_start_at_first_close_and_skip_missing_days(run):
    rows = make_daily_price_rows("a", [351, 351, None, 702, 351])
    assert [row[3:] for row in values(run(analytics.exponential_trend, rows))] == [
        (351, 351, None),
        (approx(351), approx(351), None),
        approx((405, 377, 100)),
        approx((405 - 108 / 13, 377 - 52 / 27, 1300 / 27)),
    ]


def test_candle_mean_weights_prices_by_time_until_next_quote_or_midnight(run):
    quotes = [(12, 10), (18, 99), (18, 40), (20, 0), (21, 20)]
    rows = [
        make_history_row("a", make_timestamp(hours=hour), price)
        for hour, price in quotes
    ]
    assert values(run(analytics.daily_candles, rows)) == [
        ("a", day(0), 10, 40, 10, 20, 3, 20)
    ]


def test_price_is_forward_filled_for_under_one_day_and_not_past_end_of_data(run):
    rows = [
        make_history_row("a", make_timestamp(0), 1),
        make_history_row("a", make_timestamp(hours=30.5), 2),
        make_history_row("b", make_timestamp(hours=32.5), 3),
    ]
    assert values(run(analytics.hourly_price_grid, rows)) == [
        *(
            ("a", make_timestamp(hours=hour), 1, make_timestamp(0), hour > 0)
            for hour in range(24)
        ),
        ("a", make_timestamp(hours=31), 2, make_timestamp(hours=30.5), False),
        ("a", make_timestamp(hours=32), 2, make_timestamp(hours=30.5), True),
    ]


def test_lead_coin_price_uses_backward_as_of_join_with_one_day_tolerance(run):
    times = [
        make_timestamp(1, microseconds=-1),
        make_timestamp(1),
        make_timestamp(2),
        make_timestamp(2, microseconds=1),
    ]
    rows = [
        make_history_row("lead", make_timestamp(1), 4),
        *(make_history_row("a", time, 1, market_cap_rank=2) for time in times),
    ]
    assert values(
        run(analytics.prices_in_lead_coin, rows), "id", "lead_id", "price_in_lead"
    ) == [(1, 1, 1), (2, None, None), (3, 1, 0.25), (4, 1, 0.25), (5, None, None)]
