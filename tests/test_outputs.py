"""Test that jobs preserve existing files at a caller-supplied output path."""

import pytest

from quotemill.jobs.build import run_data_tests
from quotemill.jobs.export import export_ranked
from quotemill.jobs.repair import deduplicate_history
from tests.samples import (
    make_daily_price_rows,
    create_daily_metrics_df,
    create_history_df,
)


def test_non_empty_output_dir_is_rejected_and_preserved(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("mine")
    rows = make_daily_price_rows("a", [1, 2])
    with pytest.raises(FileExistsError):
        export_ranked(create_daily_metrics_df(spark, rows), str(tmp_path))
    with pytest.raises(FileExistsError):
        deduplicate_history(
            create_history_df(spark, rows), str(tmp_path), str(tmp_path / "notes.txt")
        )
    assert [file.read_text() for file in tmp_path.iterdir()] == ["mine"]


def test_data_test_failures_are_stored_per_run(spark, tmp_path):
    history_df = create_history_df(spark, make_daily_price_rows("a", [1, 2]))
    first_failures_df = run_data_tests(history_df.union(history_df), str(tmp_path))
    second_failures_df = run_data_tests(history_df, str(tmp_path))
    assert not first_failures_df.isEmpty() and second_failures_df.isEmpty()
    assert sorted(run_dir.name for run_dir in tmp_path.iterdir()) == ["run=1", "run=2"]
