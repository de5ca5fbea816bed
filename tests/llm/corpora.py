"""Helpers for building small test corpora and querying the provided ones. All text here is synthetic."""

import random
from collections.abc import Iterable, Sequence

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from quotemill.sources.tables import table_path

DOCUMENT_SCHEMA = {
    "doc_id": pa.int64(),
    "text": pa.string(),
    "lang": pa.string(),
    "source": pa.string(),
}

# Column names that the operators use for intermediate and output columns.
CONFLICTING_COLUMNS = """row key size salt content digest count score fingerprint root origin copies weight label rate doc
    row_hash term words node point shard slot strip spans found word host""".split()

_SYLLABLES = {
    "north": "ka ri to mu ne sha ko yu".split(),
    "south": "lé ou an ière ble ç eau vi".split(),
    "east": "жа ро ми ту ле ско ды пе".split(),
}


def prose(rng: random.Random, n_words: int, lang: str = "north") -> str:
    return " ".join(
        "".join(rng.choices(_SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


def create_documents_df(
    spark: SparkSession, rows: Iterable[Sequence], num_partitions: int = 3
) -> DataFrame:
    """Create a DataFrame from null-padded (doc_id, text, lang, source) rows, adding all ``CONFLICTING_COLUMNS``."""
    table = pa.Table.from_pylist(
        [dict(zip(DOCUMENT_SCHEMA, row)) for row in rows], pa.schema(DOCUMENT_SCHEMA)
    )
    return (
        spark.createDataFrame(table)
        .repartition(num_partitions)
        .selectExpr("*", *(f"'own' as {n}" for n in CONFLICTING_COLUMNS))
    )


def create_documents_from_texts(spark: SparkSession, *texts: str | None) -> DataFrame:
    """Create one document per text, with sequential IDs starting at 0."""
    return create_documents_df(spark, enumerate(texts))


def make_edge_case_rows() -> list[tuple]:
    """Return rows covering nulls in every column, empty and very long texts, an exact duplicate and an ID collision."""
    rng = random.Random(1)
    duplicate_row = (903, prose(rng, 40), "north", "a")
    return [
        (900, None, None, None),
        (901, "", "north", "a"),
        (902, " \t\n", "north", ""),
        duplicate_row,
        duplicate_row,
        (904, prose(rng, 30), None, None),
        (904, prose(rng, 30), "north", "b"),
        (None, prose(rng, 25), "north", "b"),
        (None, prose(rng, 25), "north", "a"),
        (-(2**63), prose(rng, 70_000), "north", "a"),
        (2**63 - 1, "x" * 100_000 + " 😀", "north", "b"),
    ]


def run_duckdb_query(data_dir: str, query: str) -> list[dict]:
    with duckdb.connect() as connection:
        for table in ("documents", "labels", "benchmark", "pages"):
            connection.read_parquet(table_path(data_dir, table)).create_view(table)
        result = connection.sql(query)
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    """Return the rows as tuples sorted with nulls last, matching the order of ``tests.support.values``."""
    return sorted(
        map(tuple, rows), key=lambda row: [(value is None, value) for value in row]
    )
