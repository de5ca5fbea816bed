"""End-to-end CLI tests, from ingesting a market listing to the check report."""

import json
from pathlib import Path
from urllib.parse import unquote

import pytest

from quotemill import cli
from quotemill.schemas import CORRECTION_SCHEMA
from quotemill.sources.endpoint import HttpEndpoint
from quotemill.sources.tables import write_batches
from tests.samples import make_coin_record, create_df, processed, create_processed_df
from tests.support import assert_same_rows, json_lines, collect_rows, run_sql_definition


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)


def test_scheduled_commands_populate_shared_warehouse(tmp_path, capsys):
    url = f"file://{tmp_path}/markets"
    warehouse_args = ["--warehouse", str(tmp_path / "market")]
    Path(unquote(HttpEndpoint(url).page_url(1).removeprefix("file://"))).write_text(
        json.dumps([make_coin_record()])
    )
    cli.main(["ingest", "--url", url, *warehouse_args])
    cli.main(["catch-up", "--since", "2025-01-01", *warehouse_args])
    cli.main(["dashboard", *warehouse_args])
    assert (
        json_lines(f"{tmp_path}/market/reports/dashboard")[0]["top_coins"][0]["symbol"]
        == "ALP"
    )

    cli.main(["build", *warehouse_args])
    cli.main(["check", *warehouse_args])
    assert "Top Market Cap" in capsys.readouterr().out


def test_corrected_batch_propagates_to_released_marts_and_catalog(
    spark, tmp_path, capsys
):
    warehouse_args = ["--warehouse", str(tmp_path / "market")]
    write_batches(
        create_processed_df(spark, processed("20250101_100000", 0, name=None)),
        f"{tmp_path}/processed",
        "json",
    )
    correction = {**processed("20250101_100000", 0, name="Mended"), "correction_id": 1}
    create_df(spark, [correction], CORRECTION_SCHEMA).write.parquet(f"{tmp_path}/fixes")
    cli.main(["load", "--processed", f"{tmp_path}/processed", *warehouse_args])
    cli.main(["correct", "--corrections", f"{tmp_path}/fixes", *warehouse_args])
    for command in ("release", "register", "superseded"):
        cli.main([command, *warehouse_args])
    assert (
        json_lines(f"{tmp_path}/market/reports/dashboard")[0]["top_coins"][0]["name"]
        == "Mended"
    )
    assert spark.table("marts.daily_metrics").first().name == "Mended"
    assert "quarantine/refused/_data" in capsys.readouterr().out


def test_failed_ingest_exits_with_error(tmp_path):
    with pytest.raises(SystemExit, match="not loaded"):
        cli.main(
            [
                "ingest",
                "--url",
                f"file://{tmp_path}/none",
                "--retry-delay",
                "0",
                "--warehouse",
                str(tmp_path),
            ]
        )


def test_query_command_writes_result_as_parquet(spark, given_dir, tmp_path):
    cli.main(
        ["query", "tier_changes", "--data", given_dir, "--output", f"{tmp_path}/result"]
    )
    assert_same_rows(
        collect_rows(spark.read.parquet(f"{tmp_path}/result")),
        run_sql_definition(given_dir, "tier_changes"),
    )
