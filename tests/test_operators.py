"""Test generic operators against brute-force results, and check their query plans and skew handling."""

import random
import statistics
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from quotemill.analytics import feed
from quotemill.operators import series
from quotemill.marts.summaries import filter_latest_extraction
from quotemill.operators.components import find_connected_components
from quotemill.operators.median import exact_median
from quotemill.operators.paths import find_reachable_nodes
from quotemill.operators.walks import map_short_series
from quotemill.plans import inputs
from quotemill.session import default_settings
from quotemill.sources import scratch
from tests.support import values


def _get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_window_lookups_cross_slice_boundaries(spark, thin_slices):
    rng = random.Random(1)
    rows = [
        (key, time, rng.choice([None] * 6 + [rng.randrange(99)]))
        for key, size in [("a", 90), ("b", 3), ("c", 20)]
        for time in range(size)
    ]
    df = spark.createDataFrame(rows, "key string, time int, x int")
    slicing = series.Slicing.measure(df, "key", "time")
    assert slicing.long_keys == ("a", "c") and len(slicing.cuts) > 20

    result_df = series.with_window_lookups(
        df,
        slicing,
        before=series.lag_value("time"),
        after=series.lead_value("time"),
        known=series.last_non_null("x"),
        high=series.max_before("x"),
        low=series.min_before("x"),
        total=series.sum_before("x"),
    )
    expected = []
    for _, group in groupby(rows, key=lambda row: row[0]):
        group, seen = list(group), []
        for key, time, x in group:
            lag_lead = (
                time - 1 if time else None,
                time + 1 if time + 1 < len(group) else None,
            )
            prior_aggs = (
                seen[-1] if seen else None,
                max(seen, default=None),
                min(seen, default=None),
                sum(seen),
            )
            expected.append((key, time, x, *lag_lead, *prior_aggs))
            seen += [x] * (x is not None)
    assert values(result_df) == expected


def test_skewed_key_is_sliced_evenly_despite_clustered_timestamps(spark):
    df = spark.range(300_000).selectExpr(
        "if(id % 3 = 0, -1, id % 1000) as key", "if(id = 0, -1e15, id) as time"
    )
    slicing = series.Slicing.measure(df, "key", "time")
    assert slicing.long_keys == (-1,) and not slicing.heavy_ties
    assert (
        slicing.assign(df)
        .groupBy(*slicing.groups)
        .count()
        .agg(F.max("count"))
        .first()[0]
        < 15_000
    )


def test_heavy_duplicates_are_partially_deduplicated_before_shuffle(spark):
    df = spark.range(90_000).selectExpr(
        "id", "id % 3 as key", "if(id % 3 = 0, 7, id) as time"
    )
    slicing = series.Slicing.measure(df, "key", "time")
    deduplicated_df = series.deduplicate_series(df, slicing, "id")
    assert slicing.heavy_ties and "row_number(), 1, Partial" in _get_physical_plan(
        deduplicated_df
    )
    assert (
        values(deduplicated_df.filter("key = 0"), "id") == [(89_997,)]
        and deduplicated_df.count() == 60_001
    )


def test_daily_mart_prunes_and_partially_deduplicates_before_single_shuffle(
    spark, given_dir
):
    with default_settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        plan = _get_physical_plan(
            inputs.daily(spark, given_dir).select("coin_id", "market_cap")
        )
    assert plan.count("Exchange") == 1
    assert plan.index("Exchange") < plan.index("row_number(), 1, Partial")
    assert "IsNotNull(current_price)" in plan and "total_volume" not in plan


def test_latest_day_scan_pushes_down_min_id_filter(spark, given_dir):
    with default_settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        assert "GreaterThanOrEqual(id," in _get_physical_plan(
            inputs.read_latest_day(spark, given_dir)
        )
        assert "GreaterThanOrEqual(id," in _get_physical_plan(
            filter_latest_extraction(inputs.history(spark, given_dir))
        )


def test_deduplication_and_lag_lead_share_one_shuffle_and_sort(spark, given_dir):
    plan = _get_physical_plan(feed.bad_price_ticks(inputs.history(spark, given_dir)))
    assert (plan.count("Exchange"), plan.count("Sort ")) == (1, 1)


def test_lookup_uses_broadcast_join_when_small_and_skew_join_otherwise(
    spark, monkeypatch
):
    df = spark.range(0, 60_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) as key", "sha2(string(id), 512) as load"
    )
    counts_df = scratch.materialize(df.groupBy("key").count(), "test")
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    with default_settings(spark, skew_join_conf):
        assert "BroadcastHashJoin" in _get_physical_plan(
            df.join(scratch.broadcast_if_small(counts_df), "key")
        )
        monkeypatch.setattr(scratch, "BROADCAST_BYTES", 1000)
        joined_df = df.join(scratch.broadcast_if_small(counts_df), "key")
        assert len(
            joined_df.collect()
        ) == 60_000 and "SortMergeJoin(skew=true)" in _get_physical_plan(joined_df)


def test_medians_are_exact(spark, thin_slices):
    rng = random.Random(2)
    groups = [
        [rng.uniform(-9, 9) for _ in range(size)]
        for size in (1, 2, 3, 4, 333, 334, 20_000, 20_001)
    ]
    groups += [
        [0.0] * 5000 + [1e9] * 5000,
        [1.0] * 7,
        [float(rng.randrange(3)) for _ in range(999)],
    ]
    rows = [
        (key, value) for key, group in enumerate(groups) for value in [*group, None]
    ] + [(-1, None)]
    medians_df = exact_median(
        spark.createDataFrame(rows, "key int, x double").repartition(16),
        "key",
        "x",
        "median",
    )
    assert values(medians_df) == [
        (key, statistics.median(group)) for key, group in enumerate(groups)
    ]


def test_connected_components_handle_long_chains_and_cycles(spark):
    nodes = random.Random(3).sample(range(100), 100)
    chain = nodes[:60]
    cycle = nodes[60:70]
    star = nodes[70:99]
    edges = [
        *zip(chain, chain[1:]),
        *zip(cycle, cycle[1:] + cycle),
        *((star[0], leaf) for leaf in star * 2),
        (nodes[99],) * 2,
    ]
    expected = [
        (node, min(group))
        for group in (chain, cycle, star)
        for node in group
        if node != min(group)
    ]
    assert values(
        find_connected_components(spark.createDataFrame(edges, "a int, b int"))
    ) == sorted(expected)


def test_traversal_returns_only_nodes_reachable_from_start_nodes(spark):
    chain = random.Random(5).sample(range(40), 11)
    side_branches = [("a", 100 + n, node) for n, node in enumerate(chain)]
    edges = [
        *(("a", *edge) for edge in zip(chain, chain[1:])),
        *side_branches,
        ("b", chain[3], 99),
    ]
    start_nodes_df = spark.createDataFrame(
        [("a", chain[2]), ("b", chain[2])], "graph string, node int"
    )
    reachable_df = find_reachable_nodes(
        start_nodes_df, spark.createDataFrame(edges, "graph string, node int, next int")
    )
    assert values(reachable_df) == sorted(
        [*(("a", node) for node in chain[2:]), ("b", chain[2])]
    )


def test_map_short_series_passes_complete_sorted_groups(spark):
    df = spark.range(100).selectExpr("id % 7 as key", "-id as time")
    with default_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "4"}):
        numbered_df = map_short_series(
            df,
            "key",
            "time",
            lambda pdf: pdf.assign(n=pdf.groupby("key").cumcount()),
            "key long, time long, n long",
        )
        assert values(numbered_df) == sorted(
            (row_id % 7, -row_id, (99 - row_id) // 7) for row_id in range(100)
        )


def test_scratch_uses_checkpoint_dir_and_is_removed_on_error(spark):
    with pytest.raises(ZeroDivisionError), scratch.Scratch(
        spark, "test"
    ) as scratch_dir:
        assert scratch_dir.keep(spark.range(3)).count() == 3
        raise ZeroDivisionError
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert (
        scratch_dir.path.startswith(checkpoint_dir.rstrip("/"))
        and not scratch_dir.exists()
    )


def test_default_settings_are_reverted_and_never_override_user_config(spark):
    settings = {"spark.sql.shuffle.partitions": "3", "spark.quotemill.example": "on"}
    with default_settings(spark, settings):
        with default_settings(spark, settings):
            pass
        assert [spark.conf.get(key) for key in settings] == ["8", "on"]
    assert spark.conf.get("spark.quotemill.example", None) is None
