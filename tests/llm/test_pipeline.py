import random
from collections import Counter

import pytest

import corpus_pipeline
from quotemill.llm import definitions
from quotemill.sources.scratch import materialize
from quotemill.sources.tables import table_path
from tests.llm.corpora import (
    create_documents_df,
    run_duckdb_query,
    make_edge_case_rows,
    prose,
    create_documents_from_texts,
)
from tests.support import select_sorted_tuples, collect_rows, values


@pytest.fixture
def benchmark_dir(spark, tmp_path):
    """Return a directory containing a benchmark table with one synthetic item."""
    items = spark.createDataFrame(
        [(1, prose(random.Random(18), 15))], "item_id bigint, text string"
    )
    items.write.parquet(table_path(tmp_path, "benchmark"))
    return str(tmp_path)


def test_each_stage_transforms_previous_stage_output(spark, benchmark_dir):
    rng = random.Random(19)
    clean_rows = [(n, prose(rng, 2000), "north", "ab"[n % 2]) for n in range(30)]
    dirty_rows = [
        (100, "12 34 !!", "north", "a"),
        (101, "漢字 かな", None, "a"),
        (102, clean_rows[0][1].upper(), "north", "b"),
        (103, clean_rows[1][1] + " extra", "north", "b"),
        (104, f"{prose(rng, 50)} {prose(random.Random(18), 15)}", "north", "a"),
    ]
    docs = create_documents_df(
        spark,
        [
            *clean_rows,
            (30, prose(rng, 200, "south"), "south", "a"),
            *dirty_rows,
            *make_edge_case_rows(),
        ],
    )
    columns = docs.columns
    id_counts_per_stage = [Counter(doc_id for (doc_id,) in values(docs, "doc_id"))]
    for _, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, benchmark_dir), "stage")
        assert docs.columns == columns
        id_counts_per_stage.append(
            Counter(doc_id for (doc_id,) in values(docs, "doc_id"))
        )

    raw, identified, deduplicated, decontaminated, mixed, sharded = id_counts_per_stage
    assert sorted(raw - identified) == [100, 101, 900, 901, 902]
    assert sorted(identified - deduplicated) == [102, 103, 903]
    assert sorted(deduplicated - decontaminated) == [104]
    assert set(mixed) < set(decontaminated) and mixed[1] >= 2
    assert (
        sharded == mixed and len(set(values(docs, "shard", "slot"))) == sharded.total()
    )


def test_every_stage_handles_empty_input(spark, benchmark_dir):
    for _, stage in corpus_pipeline.STAGES:
        assert (
            values(stage(spark, create_documents_from_texts(spark), benchmark_dir))
            == []
        )


def test_end_to_end_run_deduplicates_and_decontaminates(spark, given_dir):
    rows = collect_rows(corpus_pipeline.run(spark, given_dir))
    contaminated_ids = {
        row["doc_id"]
        for row in run_duckdb_query(given_dir, definitions.EXACT_CONTAMINATION_SQL)
        if row["contaminated"]
    }
    assert list(rows[0]) == [
        "doc_id",
        "text",
        "lang",
        "source",
        "n_chars",
        "shard",
        "slot",
    ]
    assert {row["shard"] for row in rows} == set(range(24))
    assert len(set(select_sorted_tuples(rows, "doc_id"))) == len(
        set(select_sorted_tuples(rows, "text"))
    )
    assert contaminated_ids and not contaminated_ids & {row["doc_id"] for row in rows}
