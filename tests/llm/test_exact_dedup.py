from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import length, xxhash64

from quotemill.llm import definitions, queries
from quotemill.llm.exact_dedup import exact_duplicates
from quotemill.llm.salting import HotKeys, slice_count
from tests.llm.corpora import (
    ascii_lower,
    create_documents_df,
    run_duckdb_query,
    make_edge_case_rows,
    sort_rows,
    create_documents_from_texts,
)
from tests.support import assert_same_rows, collect_rows, values


def test_lowercases_only_ascii_and_keeps_max_doc_id(spark):
    result = exact_duplicates(
        create_documents_from_texts(spark, "Éa", "ÉA", "éa", None, "", "Éa ")
    )
    assert values(result, "doc_id", "keep_id", "group_size", "kept") == [
        (0, 1, 2, False),
        (1, 1, 2, True),
        (2, 2, 1, True),
        (3, 4, 2, False),
        (4, 4, 2, True),
        (5, 5, 1, True),
    ]
    assert values(result, "doc_id", "digest")[1] == (
        1,
        sha256("Éa".encode()).hexdigest(),
    )


@pytest.mark.parametrize(
    "options",
    [{}, {"digest": lambda content: length(content) % 2}],
    ids=["strong", "weak"],
)
def test_groups_by_content_regardless_of_hash_collisions(spark, options):
    rows = [
        *make_edge_case_rows(),
        *((n, "Hot" if n % 3 else f"cold {n % 40}") for n in range(300)),
        (400, "hoz"),
    ]
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        groups[ascii_lower(text)].append(doc_id)
    expected = [
        (doc_id, keep_id, len(ids), doc_id == keep_id)
        for ids in groups.values()
        for keep_id in [
            max((doc_id for doc_id in ids if doc_id is not None), default=None)
        ]
        for doc_id in ids
    ]
    assert values(
        exact_duplicates(create_documents_df(spark, rows, 7), **options).drop("digest")
    ) == sort_rows(expected)


def test_empty_input_returns_no_groups(spark):
    assert values(exact_duplicates(create_documents_from_texts(spark))) == []


def test_salting_distributes_hot_key_across_buckets(spark):
    skewed_df = spark.range(30_000).selectExpr("id", "if(id % 3 = 0, -1, id) as key")
    bucket_sizes = (
        HotKeys(skewed_df, "key")
        .salted(skewed_df, xxhash64("id"))
        .groupBy("key", "salt")
        .count()
    )
    assert bucket_sizes.agg(F.max("count")).first()[0] < 1.2 * 30_000 / slice_count(
        spark
    )


def test_query_matches_reference_sql_without_python_udfs(spark, given_dir, whole_plan):
    result = queries.exact_copies(spark, given_dir)
    assert_same_rows(
        collect_rows(result),
        run_duckdb_query(given_dir, definitions.EXACT_DUPLICATES_SQL),
    )
    assert not [
        operator
        for operator in ("Python", "Pandas", "Arrow")
        if operator in whole_plan(result)
    ]
