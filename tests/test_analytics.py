"""Analytics tests: boundary cases, and brute-force comparisons for queries with no SQL definition."""

import random
from bisect import bisect_left, bisect_right
from decimal import Decimal
from itertools import accumulate, combinations, permutations

import numpy as np
import pandas as pd
import pytest

from quotemill.analytics import (
    backtest,
    correlation,
    feed,
    market,
    neighbours,
    sketches,
    thinning,
    trends,
)
from quotemill.marts.prices import merge_daily_closes, compute_daily_returns
from quotemill.plans import analytics
from tests.samples import (
    make_timestamp,
    make_daily_price_rows,
    create_daily_metrics_df,
    create_history_df,
    make_history_row,
)
from tests.support import select_sorted_tuples, collect_rows, run_sql_definition, values


def _downsample_sequentially(quotes: list[tuple]) -> list[tuple]:
    downsampled = []
    for coin, timestamp, price in sorted(quotes):
        if (
            not downsampled
            or downsampled[-1][0] != coin
            or abs(price - downsampled[-1][2]) * 100 >= downsampled[-1][2]
        ):
            downsampled.append([coin, timestamp, price, 0])
        downsampled[-1][3] += 1
    return list(map(tuple, downsampled))


_DOWNSAMPLED_COLUMNS = ("coin_id", "extraction_timestamp", "current_price", "covers")


def test_downsampling_matches_sequential_reference(spark, tables):
    expected = _downsample_sequentially(
        select_sorted_tuples(
            run_sql_definition(tables, "distinct_prices"), *_DOWNSAMPLED_COLUMNS[:3]
        )
    )
    assert (
        values(analytics.thinned_price_series(spark, tables), *_DOWNSAMPLED_COLUMNS)
        == expected
    )


@pytest.mark.parametrize("task_rows", [10, 300])
def test_sliced_downsampling_matches_sequential_reference(
    spark, thin_slices, task_rows
):
    spark.conf.set("spark.quotemill.series.taskRows", task_rows)
    rng = random.Random(4)
    step_fns = {
        "flat": lambda: 0,
        "creeping up": lambda: 7,
        "creeping down": lambda: -3,
        "calm": lambda: rng.randint(-15, 15),
        "on the edge": lambda: rng.choice([-100, -99, 0, 99, 100]),
        "wild": lambda: rng.randint(-200, 200),
    }
    quotes = [
        (coin, make_timestamp(minutes=minute), Decimal(cents) / 100)
        for coin, step_fn in step_fns.items()
        for minute, cents in enumerate(
            accumulate((step_fn() for _ in range(1500)), initial=10_000)
        )
    ]
    downsampled_df = thinning.thinned_series(
        create_history_df(spark, [make_history_row(*quote) for quote in quotes])
    )
    assert values(downsampled_df, *_DOWNSAMPLED_COLUMNS) == _downsample_sequentially(
        [quote for quote in quotes if quote[2] > 0]
    )


def test_drawdown_ordering_is_exact_beyond_double_precision(spark):
    near_tie_prices = [
        "999999999999.99999998",
        "999999999999.99999997",
        "999999999999.99999999",
        "999999999999.99999998",
    ]
    late_trough_prices = ["3", "1", "900000000000.00000001", "300000000000"]
    rows = (
        make_daily_price_rows("a", near_tie_prices)
        + make_daily_price_rows("b", late_trough_prices)
        + make_daily_price_rows("c", [3, 3, 1, None, 6, 2])
    )
    result_df = trends.max_drawdown(
        create_daily_metrics_df(
            spark, rows + make_daily_price_rows("rising", [1, 1, 2])
        )
    )
    days = [
        tuple(date and date.day for date in row[1:])
        for row in values(
            result_df, "coin_id", "peak_date", "trough_date", "recovery_date"
        )
    ]
    assert days == [(1, 2, 3), (3, 4, None), (1, 3, 5), (None, None, None)]


def test_baseline_lookback_is_24_to_48_hours_inclusive(spark):
    timestamps = [
        make_timestamp(0),
        make_timestamp(1, microseconds=-1),
        make_timestamp(1),
        make_timestamp(3),
        make_timestamp(5, microseconds=1),
    ]
    rows = [
        make_history_row("a", timestamp, price, price_change_percentage_24h=9)
        for timestamp, price in zip(timestamps, [3, 1, "3.3", "3.64", 1])
    ]
    actual = values(
        feed.reported_change_check(create_history_df(spark, rows)),
        "id",
        "baseline_id",
        "disagrees",
    )
    assert actual == [
        (1, None, None),
        (2, None, None),
        (3, 1, False),
        (4, 3, True),
        (5, None, None),
    ]


def test_beta_is_null_when_market_returns_are_constant(spark):
    prices = [Decimal("1.5") ** day * 2**14 for day in range(22)]
    rows = [
        {**row, "market_cap": 7 + 13 * i}
        for i, row in enumerate(
            make_daily_price_rows("a", prices) + make_daily_price_rows("b", prices)
        )
    ]
    assert values(market.coin_beta(create_daily_metrics_df(spark, rows))) == [
        ("a", 21, None, None, None),
        ("b", 21, None, None, None),
    ]


def test_approx_coverage_is_within_tolerance(spark, tables):
    exact_rows = select_sorted_tuples(
        run_sql_definition(tables, "exact_coverage"),
        "period_type",
        "period_start",
        "row_count",
        "coins",
        "quotes",
    )
    assert values(analytics.approx_coverage(spark, tables)) == [
        (*row[:3], *(pytest.approx(count, rel=0.05, abs=2) for count in row[3:]))
        for row in exact_rows
    ]


def test_approx_quantiles_are_observed_values_within_rank_tolerance(spark, tables):
    groups = select_sorted_tuples(
        run_sql_definition(tables, "sorted_changes"),
        "week_start",
        "market_cap_category",
        "changes",
    )
    for row, (*key, changes) in zip(
        values(analytics.approx_change_quantiles(spark, tables)), groups, strict=True
    ):
        assert row[:3] == (*key, len(changes)) and list(row[3:]) == sorted(row[3:])
        for quantile, value in zip(sketches.QUANTILES.values(), row[3:]):
            min_rank = bisect_left(changes, value) + 1
            max_rank = bisect_right(changes, value)
            assert (
                min_rank <= min(max_rank, (quantile + 0.01) * len(changes) + 1)
                and max_rank >= (quantile - 0.01) * len(changes) - 1
            )


@pytest.fixture(scope="module")
def many_coins(spark):
    """Return daily metrics and pivoted returns for clustered, chained, identical, pegged and short-lived coins."""
    rng = np.random.default_rng(5)
    factors = rng.normal(0, 0.04, (12, 40))
    log_returns_by_coin = {
        f"member-{n}": factors[n % 12] + rng.normal(0, 0.012 + n / 3000, 40)
        for n in range(150)
    }
    log_returns_by_coin |= {
        f"chain-{n}": np.cos(n / 3) * factors[0][::-1]
        + np.sin(n / 3) * factors[1][::-1]
        for n in range(9)
    }
    rows = []
    for coin, log_returns in log_returns_by_coin.items():
        prices = np.round(100 * np.exp(log_returns.cumsum()), 6).tolist()
        rows += make_daily_price_rows(
            coin, [None if rng.random() < 0.08 else price for price in prices]
        )
    for i in range(30):
        rows += make_daily_price_rows(f"copy-{i}", [10 + day % 3 for day in range(40)])
    for suffix in ("😀", "ｚ"):
        rows += make_daily_price_rows(
            f"pegged {suffix}", [1] * 40
        ) + make_daily_price_rows(f"brief {suffix}", range(1, 21))
        rows += make_daily_price_rows(
            f"steady {suffix}", [Decimal("1.5") ** day * 2**14 for day in range(22)]
        )
        rows += make_daily_price_rows(
            f"twin {suffix}", [day * day + 1 for day in range(21)]
        )
    daily_df = create_daily_metrics_df(spark, rows)
    return daily_df, pd.DataFrame(collect_rows(compute_daily_returns(daily_df))).pivot(
        index="extract_date", columns="coin_id", values="daily_return"
    )


def _find_correlated_pairs(returns_pdf: pd.DataFrame) -> dict[tuple[str, str], float]:
    corr_matrix = returns_pdf.corr(min_periods=20)
    return {
        pair: corr_matrix.loc[pair]
        for pair in combinations(sorted(returns_pdf), 2)
        if corr_matrix.loc[pair] >= 0.9
    }


@pytest.mark.parametrize("block_coins", [(16, 16), (1000, 1000)])
def test_tiled_correlation_finds_all_correlated_pairs(
    many_coins, monkeypatch, block_coins
):
    monkeypatch.setattr(correlation, "_PATCH_COINS", 13)
    daily_df, returns_pdf = many_coins
    expected = [
        (a, b, (returns_pdf[a] + returns_pdf[b]).count(), pytest.approx(corr))
        for (a, b), corr in _find_correlated_pairs(returns_pdf).items()
    ]
    assert (
        values(correlation.correlated_pairs(daily_df, block_coins=block_coins))
        == expected
    )


def test_pivot_pruning_keeps_all_correlated_pairs_for_coins_with_same_dates(
    spark, monkeypatch
):
    monkeypatch.setattr(correlation, "_PATCH_COINS", 5)
    rng = np.random.default_rng(8)
    factor_a, factor_b = rng.normal(0, 0.03, (2, 30))
    rows = make_daily_price_rows("pegged", [1] * 30)
    for n in range(90):
        prices = np.exp(
            (
                np.cos(n / 30) * factor_a
                + np.sin(n / 30) * factor_b
                + rng.normal(0, 0.003, 30)
            ).cumsum()
        ).tolist()
        if n % 9 == 0:
            prices[n % 7] = None
        rows += make_daily_price_rows(f"coin-{n}", prices)
    daily_df = create_daily_metrics_df(spark, rows)
    returns_pdf = pd.DataFrame(collect_rows(compute_daily_returns(daily_df))).pivot(
        index="extract_date", columns="coin_id", values="daily_return"
    )
    assert values(
        correlation.correlated_pairs(daily_df, block_coins=(50, 50)), "coin_a", "coin_b"
    ) == list(_find_correlated_pairs(returns_pdf))


def test_comovement_groups_are_connected_components_of_correlated_pairs(many_coins):
    daily_df, returns_pdf = many_coins
    pairs, components = _find_correlated_pairs(returns_pdf), {
        coin: {coin} for coin in returns_pdf
    }
    for a, b in pairs:
        components |= dict.fromkeys(merged := components[a] | components[b], merged)
    expected = [
        (coin, min(component), len(component), sum(coin in pair for pair in pairs))
        for coin, component in sorted(components.items())
    ]
    assert any(size - 1 > degree > 0 for _, _, size, degree in expected)
    assert (
        values(correlation.comovement_groups(daily_df, block_coins=(40, 40)))
        == expected
    )


def _validate_and_compute_recall(
    neighbour_rows: list[tuple], returns_pdf: pd.DataFrame
) -> float:
    """Validate the neighbour rows and return recall against the exact top five by cosine similarity."""
    eligible_pdf = returns_pdf.loc[
        :, (returns_pdf.count() >= 20) & (returns_pdf.abs().sum() > 0)
    ].fillna(0)
    unit_vectors = eligible_pdf / np.linalg.norm(eligible_pdf, axis=0)
    similarities = unit_vectors.T @ unit_vectors
    assert [row[:2] for row in neighbour_rows] == [
        (coin, rank) for coin in sorted(unit_vectors) for rank in range(1, 6)
    ]
    assert len(
        {
            (coin, neighbour)
            for coin, _, neighbour, _ in neighbour_rows
            if coin != neighbour
        }
    ) == len(neighbour_rows)
    assert all(
        similarity == pytest.approx(similarities.loc[coin, neighbour])
        for coin, _, neighbour, similarity in neighbour_rows
    )
    assert all(
        a[3] >= b[3] for a, b in zip(neighbour_rows, neighbour_rows[1:]) if a[0] == b[0]
    )
    return np.mean(
        [
            similarity >= similarities[coin].drop(coin).nlargest(5).iloc[-1] - 1e-9
            for coin, _, _, similarity in neighbour_rows
        ]
    )


def test_neighbour_recall_with_small_cells_and_duplicate_series(
    many_coins, monkeypatch
):
    monkeypatch.setattr(neighbours, "CELLS_PER_COIN", 4)
    daily_df, returns_pdf = many_coins
    assert (
        _validate_and_compute_recall(
            values(neighbours.similar_coins(daily_df, cell_coins=4)), returns_pdf
        )
        >= 0.85
    )


def test_neighbour_recall_on_provided_dataset(spark, given_dir):
    returns_pdf = pd.DataFrame(run_sql_definition(given_dir, "daily_returns")).pivot(
        index="extract_date", columns="coin_id", values="daily_return"
    )
    assert (
        _validate_and_compute_recall(
            values(analytics.approx_similar_coins(spark, given_dir)), returns_pdf
        )
        >= 0.99
    )


@pytest.mark.parametrize("coins", ["", "a", "abc"])
def test_similar_coins_returns_all_other_coins_for_small_inputs(spark, coins):
    daily_df = create_daily_metrics_df(
        spark,
        [
            row
            for coin in coins
            for row in make_daily_price_rows(coin, range(ord(coin), ord(coin) + 22))
        ],
    )
    assert values(
        neighbours.similar_coins(daily_df), "coin_id", "neighbour_id"
    ) == sorted(permutations(coins, 2))


def test_backtest_buys_after_crossover_with_trade_costs_and_no_lookahead(spark):
    archive_df = create_history_df(
        spark, make_daily_price_rows("a", [10, 10, 20, None, 40, 7])
    )
    history_df = create_history_df(
        spark, make_daily_price_rows("a", [None, None, -1, None, None, 10, 10])
    )
    result_df = backtest.crossover_backtest(
        merge_daily_closes(archive_df, history_df), fasts=[1], slows=[2, 7], cost=0.5
    )
    assert values(result_df) == [
        ("a", 1, 2, 2, 0.125, 0.125, 1),
        ("a", 1, 7, 0, 1, 1, 1),
    ]
