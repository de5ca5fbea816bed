import random
import re

from quotemill.llm import definitions, queries
from quotemill.llm.decontamination import (
    PositionalIndex,
    contamination,
    drop_contaminated,
)
from quotemill.sources import scratch
from tests.llm.corpora import (
    ascii_lower,
    create_documents_df,
    run_duckdb_query,
    make_edge_case_rows,
    sort_rows,
    create_documents_from_texts,
)
from tests.support import assert_same_rows, collect_rows, values


def _tokenize(text: str | None) -> tuple[str, ...]:
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text)))


def _find_overlap_by_sliding_window(
    text: str | None, items: list[tuple], width: int
) -> tuple:
    tokens = _tokenize(text)
    matched_positions = set()
    matched_item_ids = set()
    for item_id, item in ((item_id, _tokenize(item)) for item_id, item in items):
        size = min(width, len(item))
        ngrams = (
            {item[start : start + size] for start in range(len(item) - size + 1)}
            if item
            else ()
        )
        for start in range(len(tokens)):
            if tokens[start : start + size] in ngrams:
                matched_positions.update(range(start, start + size))
                matched_item_ids.update([] if item_id is None else [str(item_id)])
    return len(tokens), len(matched_positions), sorted(matched_item_ids)


def _create_benchmark_df(spark, items):
    return spark.createDataFrame(items, "item_id bigint, text string")


def test_contamination_matches_sliding_window_reference_with_broadcast_disabled(
    spark, monkeypatch
):
    monkeypatch.setattr(scratch, "BROADCAST_BYTES", -1)
    rng = random.Random(4)

    def make_random_text(n_words: int) -> str:
        return "".join(
            rng.choice(["a", "A", "b", "c", "é", "É", "7"]) + rng.choice(" ,_\n")
            for _ in range(n_words)
        )

    rows = [
        *make_edge_case_rows(),
        *((n, make_random_text(rng.randint(0, 120))) for n in range(150)),
        (500, "c " * 3000),
    ]
    items = [(n, make_random_text(n)) for n in (0, 3, 5, 9, 10, 30)] + [
        (40, None),
        (41, "c c c c c c"),
        (None, "b 7 b"),
    ]
    items += [
        (42, rows[3][1]),
        (42, rows[3][1]),
        (43, rows[5][1]),
        (44, rows[7][1]),
        (45, rows[9][1][-90:]),
        (46, "😀"),
    ]
    result = contamination(
        create_documents_df(spark, rows), _create_benchmark_df(spark, items), width=5
    )
    expected = [
        (doc_id, *_find_overlap_by_sliding_window(text, items, 5))
        for doc_id, text, *_ in rows
    ]
    assert values(result.drop("near_item_ids")) == sort_rows(expected)


def test_persisted_index_finds_exact_and_proximity_matches(spark, tmp_path):
    docs = create_documents_from_texts(
        spark,
        "pad " * 30 + "The quick, brown fox",
        "the very quick brown fox",
        "the quick brown and then a fox",
        "fox brown the",
    )
    PositionalIndex.build(docs).postings.write.parquet(f"{tmp_path}/index")
    index = PositionalIndex(spark.read.parquet(f"{tmp_path}/index"))
    phrases = spark.createDataFrame(
        [("the quick brown fox",), ("the absent fox",)], "phrase string"
    )
    assert values(
        index.search(phrases, slop=2), "doc_id", "start", "length", "displacement"
    ) == [(0, 30, 4, 0), (1, 1, 4, 1)]


def test_phrase_ids_are_materialized_before_downstream_use(spark, monkeypatch):
    """A retried task may assign different phrase IDs, so output from separate attempts must never be mixed."""
    captured_dfs = []
    original_keep = scratch.Scratch.keep
    monkeypatch.setattr(
        scratch.Scratch,
        "keep",
        lambda self, df: captured_dfs.append(df) or original_keep(self, df),
    )
    captured_dfs.append(
        PositionalIndex.build(create_documents_from_texts(spark, "a b")).search(
            spark.sql("select 'a b' as phrase")
        )
    )
    nondeterministic_df_columns = [
        df.columns
        for df in captured_dfs
        if not df._jdf.queryExecution().analyzed().deterministic()
    ]
    assert nondeterministic_df_columns == [["phrase", "phrase_id"]]


def test_drops_only_contaminated_rows_when_ids_are_duplicated(spark):
    docs = create_documents_df(
        spark,
        [
            (1, "a secret answer"),
            (1, "a harmless text"),
            (None, "Secret answer!"),
            (None, None),
        ],
    )
    decontaminated = drop_contaminated(
        docs, _create_benchmark_df(spark, [(1, "secret answer")])
    )
    assert decontaminated.columns == docs.columns and values(
        decontaminated, "doc_id", "text"
    ) == [(1, "a harmless text"), (None, None)]


def test_handles_empty_benchmark_and_empty_corpus(spark):
    assert values(
        contamination(
            create_documents_from_texts(spark, "a b"), _create_benchmark_df(spark, [])
        )
    ) == [(0, 2, 0, [], [])]
    assert (
        values(
            contamination(
                create_documents_from_texts(spark),
                _create_benchmark_df(spark, [(1, "a b")]),
            )
        )
        == []
    )


def test_query_matches_reference_sql_without_python_udfs(spark, given_dir, whole_plan):
    result = queries.benchmark_contamination(spark, given_dir)
    expected = run_duckdb_query(given_dir, definitions.EXACT_CONTAMINATION_SQL)
    assert any(row["contaminated"] for row in expected)
    assert_same_rows(collect_rows(result), expected, ignore=["n_near_items"])
    assert not [
        operator
        for operator in ("Python", "Pandas", "Arrow", "Cartesian", "NestedLoop")
        if operator in whole_plan(result)
    ]
