import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, expr, lit

from quotemill.llm import queries
from quotemill.llm.mixing import Mix, fixed_weights, prose_quality
from tests.llm.corpora import (
    create_documents_df,
    run_duckdb_query,
    make_edge_case_rows,
    prose,
    create_documents_from_texts,
)
from tests.support import collect_rows, values


def _compute_expected_targets(source_sizes: dict) -> dict:
    """Compute per-source targets for weights 1, 2, 3, iteratively redistributing any excess over three epochs."""
    sources = sorted(source_sizes, key=lambda source: (source is None, source))
    weights, capped = {
        source: index % 3 + 1 for index, source in enumerate(sources)
    }, {}
    while True:
        size_per_weight = (sum(source_sizes.values()) - sum(capped.values())) / sum(
            weights[source] for source in sources if source not in capped
        )
        newly_capped = {
            source: 3 * source_sizes[source]
            for source in sources
            if source not in capped
            and size_per_weight * weights[source] > 3 * source_sizes[source]
        }
        if not newly_capped:
            return {
                source: capped.get(source, size_per_weight * weights[source])
                for source in sources
            }
        capped |= newly_capped


def _assert_mixture_matches_targets(result: list[dict], input_rows: list[tuple]):
    source_sizes = Counter()
    rows_by_source = defaultdict(list)
    for _, text, _, source in input_rows:
        source_sizes[source] += len((text or "").encode().split())
    for row in result:
        rows_by_source[row["source"]].append(row)
    assert len(result) == len(input_rows)
    for source, target in _compute_expected_targets(source_sizes).items():
        source_rows = rows_by_source[source]
        assert all(
            (row["source_size"], row["target"])
            == (source_sizes[source], pytest.approx(target))
            for row in source_rows
        )
        assert (
            abs(sum(row["taken"] for row in source_rows) - target)
            <= max(row["size"] for row in source_rows) / 2
        )
        epochs = target // source_sizes[source] if source_sizes[source] else 0
        assert all(epochs <= row["copies"] <= min(3, epochs + 1) for row in source_rows)


def test_redistributes_excess_budget_from_capped_source(spark):
    rows = [
        (n, "w " * 10, None, source)
        for n, source in enumerate("a" * 38 + "b" * 20 + "c" * 2)
    ]
    totals = (
        queries.training_mix()
        .decisions(create_documents_df(spark, rows))
        .groupBy("source", "target")
        .sum("taken")
    )
    assert values(totals) == [("a", 180.0, 180), ("b", 360.0, 360), ("c", 60.0, 60)]


def test_mix_is_independent_of_partitioning_with_edge_cases_and_skew(spark):
    rng = random.Random(2)
    sources = ["hot"] * 5 + ["a", "b", "B", "ｚ", "😀", None]
    rows = [
        *make_edge_case_rows(),
        *(
            (n, prose(rng, rng.randint(1, 400)), None, rng.choice(sources))
            for n in range(500)
        ),
    ]
    single_partition_result, multi_partition_result = (
        queries.training_mix().decisions(create_documents_df(spark, rows, n_partitions))
        for n_partitions in (1, 6)
    )
    _assert_mixture_matches_targets(collect_rows(single_partition_result), rows)
    assert values(single_partition_result) == values(multi_partition_result)


def test_partial_epoch_samples_quality_weighted_prefix_in_key_order(spark):
    docs = create_documents_df(
        spark, [(n, "w " * (1 + n % 7), None, "a") for n in range(3000)]
    )
    mix = Mix(
        lit(1),
        share=1.2,
        quality=lambda text: expr("case doc_id % 3 when 0 then 9 when 1 then 1 end"),
    )
    copies = dict(values(mix.decisions(docs), "doc_id", "copies"))
    copies_in_key_order = [
        copies[doc_id]
        for _, doc_id in values(docs.select("doc_id", *mix._draw()), "key", "doc_id")
    ]
    assert copies_in_key_order == sorted(copies_in_key_order, reverse=True) and set(
        copies_in_key_order
    ) == {1, 2}
    upsampled_counts = Counter(
        doc_id % 3 for doc_id, count in copies.items() if count == 2
    )
    assert (upsampled_counts[0], upsampled_counts[1], upsampled_counts[2]) == (
        pytest.approx(521, abs=40),
        pytest.approx(79, abs=25),
        0,
    )


def test_mix_upsamples_whole_rows_and_excludes_unweighted_sources(spark):
    docs = create_documents_df(
        spark,
        [
            (1, "x y", None, None),
            (2, "x y z w", None, "other"),
            (3, None, None, "empty"),
        ],
    )
    mixed = Mix(fixed_weights({None: 1, "empty": 5})).apply(docs)
    assert (
        mixed.columns == docs.columns
        and values(mixed) == values(docs.filter("doc_id = 1")) * 3
    )


def test_empty_input_returns_empty_mix(spark):
    assert (
        values(queries.training_mix().decisions(create_documents_from_texts(spark)))
        == []
    )


def test_symbols_lower_the_quality_weight(spark):
    weights = create_documents_from_texts(
        spark, "Plain words, plainly.", "", "Buy$$$ now!!!"
    ).select("doc_id", prose_quality(col("text")))
    assert values(weights) == [(0, 1), (1, 1), (2, pytest.approx(0.045, abs=0.001))]


def test_query_meets_per_source_targets(spark, given_dir):
    rows = [
        tuple(row.values())
        for row in run_duckdb_query(
            given_dir, "SELECT doc_id, text, lang, source FROM documents"
        )
    ]
    _assert_mixture_matches_targets(
        collect_rows(queries.source_mix(spark, given_dir)), rows
    )
