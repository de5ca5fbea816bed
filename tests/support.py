"""Test helpers for comparing results and running the reference SQL definitions."""

import json
from collections.abc import Sequence
from math import isclose
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql.functions import raise_error

from quotemill.plans.definitions import load_definition
from quotemill.schemas import TABLE_SCHEMAS
from quotemill.sources.tables import table_path


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def run_sql_definition(data_dir: str, name: str) -> list[dict]:
    """Run a SQL definition in DuckDB against the tables in ``data_dir`` and return its rows."""
    with duckdb.connect() as conn:
        for table in TABLE_SCHEMAS:
            conn.read_parquet(table_path(data_dir, table)).create_view(table)
        result = conn.sql(load_definition(name))
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def select_sorted_tuples(rows: list[dict], *columns: str) -> list[tuple]:
    """Return the selected columns as sorted tuples, with nulls last."""
    selected = [tuple(row[name] for name in columns) for row in rows]
    return sorted(selected, key=lambda row: [(value is None, value) for value in row])


def assert_same_rows(
    actual: list[dict],
    expected: list[dict],
    ignore: Sequence[str] = (),
    may_be_empty=False,
) -> None:
    """Assert that columns and rows match, ignoring row order and allowing for floating-point error."""
    assert expected or may_be_empty, "an empty expectation proves nothing"
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    if not expected:
        return
    columns = [name for name in expected[0] if name not in ignore]
    assert [name for name in actual[0] if name not in ignore] == columns
    sort_columns = sorted(
        columns, key=lambda name: any(isinstance(row[name], float) for row in expected)
    )
    for actual_row, expected_row in zip(
        select_sorted_tuples(actual, *sort_columns),
        select_sorted_tuples(expected, *sort_columns),
    ):
        for name, a, b in zip(sort_columns, actual_row, expected_row):
            is_equal = (
                isclose(a, b, rel_tol=1e-9, abs_tol=1e-13)
                if isinstance(a, float) and isinstance(b, float)
                else a == b
            )
            assert is_equal and type(a) is type(
                b
            ), f"{name} is {a!r}, expected {b!r}, in {dict(zip(sort_columns, expected_row))}"


def values(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the selected columns (all by default) as sorted tuples."""
    return select_sorted_tuples(collect_rows(df), *(columns or df.columns))


def data_files(folder: str) -> dict[str, int]:
    """Map the relative path of each data file under ``folder`` to its modification time."""
    paths = (
        path
        for path in Path(folder).rglob("*")
        if path.is_file() and path.name[0] not in "._"
    )
    return {str(path.relative_to(folder)): path.stat().st_mtime_ns for path in paths}


def json_lines(folder: str) -> list[dict]:
    return [
        json.loads(line)
        for name in sorted(data_files(folder))
        for line in Path(folder, name).open(encoding="utf-8")
    ]


class SimulatedJobFailure(Exception):
    """Raised to simulate a job being killed."""


def stop(*_, **__) -> None:
    raise SimulatedJobFailure("stopped by the test")


def inject_task_failure(df: DataFrame) -> DataFrame:
    """Add a filter that makes the tasks writing ``df`` fail after the job has started."""
    return df.filter(raise_error("stopped by the test").isNull())
