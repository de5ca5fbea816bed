import random
from collections import defaultdict
from zlib import crc32

import pytest
from pyspark.sql.functions import col, expr, floor, length, lit

from quotemill.llm import queries
from quotemill.llm.sharding import KdSharding, category
from tests.llm.corpora import (
    create_documents_df,
    make_edge_case_rows,
    sort_rows,
    prose,
    create_documents_from_texts,
)
from tests.support import select_sorted_tuples, collect_rows, values


def _assert_balanced(rows: list[dict], n_shards: int):
    rows_by_shard = defaultdict(list)
    for row in rows:
        rows_by_shard[row["shard"]].append(row)
    mean_shard_size = sum(row["size"] for row in rows) / n_shards
    tolerance = max(0.005 * mean_shard_size, *(row["size"] for row in rows)) + 1
    assert set(rows_by_shard) <= set(range(n_shards))
    for shard_rows in map(rows_by_shard.__getitem__, range(n_shards)):
        assert (
            abs(sum(row["size"] for row in shard_rows) - mean_shard_size) <= tolerance
        )
        assert sorted(row["slot"] for row in shard_rows) == list(range(len(shard_rows)))


def test_splits_on_widest_dimension(spark):
    grid = create_documents_df(spark, [(n, f"{n:02}") for n in range(64)])
    sharding = KdSharding(
        [col("doc_id") % 8, floor(col("doc_id") / 8)], target_bytes=160
    )
    quadrants = [(n, 2 * (n % 8 >= 4) + (n // 8 >= 4)) for n in range(64)]
    assert values(sharding.assignments(grid), "doc_id", "shard") == quadrants


def test_median_is_weighted_by_bytes(spark):
    docs = create_documents_from_texts(spark, "é" * 16, "ab", "cd", "ef", "gh")
    assignments = KdSharding([col("doc_id")], n_shards=2).assignments(docs)
    assert values(assignments, "doc_id", "size", "shard") == [
        (0, 40, 0),
        *((n, 10, 1) for n in range(1, 5)),
    ]


def test_balances_shards_with_many_duplicates_and_null_or_non_finite_keys(spark):
    rng = random.Random(3)
    texts = (
        "same " * 40 if n % 2 else prose(rng, rng.randint(1, 60)) for n in range(1500)
    )
    rows = [(n, text, rng.choice(["x", None])) for n, text in enumerate(texts)]
    rows += [row for row in make_edge_case_rows() if len(row[1] or "") < 1000]
    edge_case_key = expr(
        "case doc_id % 50 when 0 then double('nan') when 2 then double('inf') when 4 then 1 end"
    )
    sharding = KdSharding([category("lang"), length("text"), edge_case_key], n_shards=7)
    assignments = collect_rows(sharding.assignments(create_documents_df(spark, rows)))
    _assert_balanced(assignments, 7)
    encoded = [(doc_id, (text or "").encode()) for doc_id, text, *_ in rows]
    expected = [(doc_id, len(text) + 8, crc32(text)) for doc_id, text in encoded]
    assert select_sorted_tuples(
        assignments, "doc_id", "size", "text_crc32"
    ) == sort_rows(expected)


def test_write_preserves_all_rows_with_fewer_rows_than_shards(spark, tmp_path):
    docs = create_documents_df(spark, make_edge_case_rows())
    KdSharding([category("source")], n_shards=13).write(docs, f"{tmp_path}/shards")
    written_df = spark.read.parquet(f"{tmp_path}/shards")
    expected_df = docs.drop("shard", "slot")
    assert values(written_df, *expected_df.columns) == values(expected_df)
    shard_slots = values(written_df, "shard", "slot")
    assert len(set(shard_slots)) == len(shard_slots) and all(
        0 <= shard < 13 for shard, _ in shard_slots
    )


def test_empty_input_returns_no_assignments(spark):
    assert (
        values(
            queries.training_shards().assignments(create_documents_from_texts(spark))
        )
        == []
    )


@pytest.mark.parametrize(
    "options", [{}, {"n_shards": 0}, {"n_shards": 2, "target_bytes": 9}]
)
def test_requires_exactly_one_of_n_shards_or_target_bytes(spark, options):
    with pytest.raises(ValueError):
        KdSharding([lit(1)], **options)


def test_query_balances_bytes_and_colocates_duplicates(spark, given_dir):
    rows = collect_rows(queries.shard_assignment(spark, given_dir))
    _assert_balanced(rows, 24)
    assert (
        len(set(select_sorted_tuples(rows, "text_crc32", "shard")))
        == len(set(select_sorted_tuples(rows, "text_crc32")))
        < len(rows)
    )
