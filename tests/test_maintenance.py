"""Tests for merges, repairs and compaction, including recovery from mid-job failures."""

import pyarrow.parquet as pq
import pytest

from quotemill.jobs import build, compaction, current_quotes, repair
from quotemill.jobs.catalog import CatalogWarehouse, catalog_report
from quotemill.jobs.export import export_ranked
from quotemill.marts import versions
from quotemill.schemas import HISTORY_SCHEMA
from quotemill.session import default_settings
from quotemill.sources import merged
from quotemill.sources.merged import Version
from quotemill.sources.scratch import Scratch
from quotemill.sources.tables import write_table
from quotemill.warehouse import Warehouse
from tests.samples import (
    make_timestamp,
    create_daily_metrics_df,
    create_history_df,
    make_history_row,
)
from tests.support import (
    SimulatedJobFailure,
    data_files,
    inject_task_failure,
    stop,
    values,
)


def _failing_write(rows, *arguments, **options):
    write_table(inject_task_failure(rows), *arguments, **options)


def test_refresh_rewrites_only_affected_partitions_and_recovers_from_failure(
    spark, tmp_path, monkeypatch
):
    base_rows = [
        make_history_row("a", make_timestamp(0), 1),
        make_history_row("a", make_timestamp(1, hours=5), 2),
        make_history_row("b", make_timestamp(1), 3),
        make_history_row("a", None, 4),
    ]
    new_rows = [
        make_history_row("a", make_timestamp(1, hours=4), 20),
        {**make_history_row("b", make_timestamp(1), 30), "id": 3},
        make_history_row("a", None, -1),
        make_history_row("a", make_timestamp(0, hours=1), None),
        make_history_row("c", make_timestamp(2), 50),
    ]
    warehouse = Warehouse(spark, str(tmp_path), create_history_df(spark, base_rows))
    increment_df = create_history_df(spark, new_rows, first_id=10)
    build.rebuild_marts(warehouse)
    version_before = warehouse.daily.published()
    rows_before = values(warehouse.publish("daily_metrics"))

    with monkeypatch.context() as patch, pytest.raises(SimulatedJobFailure):
        warehouse.history.append(increment_df, "late")
        patch.setattr(Version, "publish", stop)
        build.refresh_marts(warehouse, increment_df, "late")
    assert values(warehouse.publish("daily_metrics")) == rows_before

    files_before = data_files(warehouse.daily.data.path)
    build.refresh_marts(warehouse, increment_df, "late")
    expected = [("a", 1), ("a", 2), ("a", None), ("b", 30), ("c", 50)]
    assert (
        values(
            Warehouse(spark, str(tmp_path)).publish("daily_metrics"),
            "coin_id",
            "current_price",
        )
        == expected
    )
    assert list(
        dict(version_before.parts.items() & warehouse.daily.published().parts.items())
    ) == ["extract_date=2025-01-01"]
    assert (
        len(data_files(warehouse.daily.data.path).items() ^ files_before.items()) == 3
    )
    assert (
        values(version_before.read().drop("id", "extraction_timestamp")) == rows_before
    )
    assert len(warehouse.daily.superseded()) == 3
    assert set(values(warehouse.publish("top_performers"), "coin_id")) == {("c",)}
    assert warehouse.history.read().count() == len(base_rows + new_rows)


def test_quote_upsert_is_atomic(spark, tmp_path, monkeypatch):
    table = current_quotes.quote_table(spark, str(tmp_path / "quotes"))
    current_quotes.rebuild_quotes(
        table,
        create_history_df(
            spark, [make_history_row(coin, make_timestamp(1), 1) for coin in "abc"]
        ),
    )
    new_rows = [
        make_history_row("a", make_timestamp(0), 2),
        make_history_row("b", make_timestamp(1), 2),
        make_history_row("c", make_timestamp(2), 0),
        make_history_row("d", make_timestamp(0), 2),
    ]
    increment_df = create_history_df(spark, new_rows, first_id=10)

    with monkeypatch.context() as patch, pytest.raises(SimulatedJobFailure):
        patch.setattr(current_quotes, "_newer_quotes", stop)
        current_quotes.upsert_quotes(table, increment_df)
    assert values(table.read(), "coin_id", "current_price") == [
        ("a", 1),
        ("b", 1),
        ("c", 1),
    ]

    with monkeypatch.context() as patch, pytest.raises(SimulatedJobFailure):
        patch.setattr(Version, "publish", stop)
        current_quotes.upsert_quotes(table, increment_df)
    assert values(table.read(), "coin_id", "current_price") == [
        ("a", 1),
        ("b", 1),
        ("c", 1),
    ]

    current_quotes.upsert_quotes(table, increment_df)
    expected = [
        ("a", 1, "kept"),
        ("b", 2, "updated"),
        ("c", 1, "kept"),
        ("d", 2, "inserted"),
    ]
    assert (
        values(current_quotes.read_quotes(table), "coin_id", "current_price", "action")
        == expected
    )

    buckets_before = table.published().parts
    current_quotes.upsert_quotes(table, increment_df.filter("coin_id = 'b'"))
    assert values(
        current_quotes.read_quotes(table), "coin_id", "current_price", "action"
    ) == [(*row[:2], "kept") for row in expected]
    assert (
        len(buckets_before.items() - table.published().parts.items())
        == 1
        < len(buckets_before)
    )


def test_write_failure_during_rebuild_leaves_published_data_unchanged(
    spark, tmp_path, monkeypatch
):
    warehouse = Warehouse(
        spark,
        str(tmp_path),
        create_history_df(spark, [make_history_row("a", make_timestamp(0), 1)]),
    )
    build.stage_release(warehouse).publish()
    metrics_before = values(build.published_figures(warehouse))
    assert metrics_before == [
        (1, make_timestamp(0).date(), 1, 2, 1050, make_timestamp(0))
    ]
    warehouse.history.append(
        create_history_df(
            spark, [make_history_row("a", make_timestamp(1), 2)], first_id=2
        ),
        "more",
    )

    with monkeypatch.context() as patch:
        for module in (merged, build):
            patch.setattr(module, "write_table", _failing_write)
        for job in (
            build.rebuild_daily,
            build.rebuild_leaderboards,
            build.publish_dashboard,
        ):
            with pytest.raises(Exception, match="stopped by the test"):
                job(warehouse)
    stale_release = build.stage_release(warehouse)
    assert values(build.published_figures(warehouse)) == metrics_before

    build.stage_release(warehouse).publish()
    assert values(build.published_figures(warehouse)) == [
        (2, make_timestamp(1).date(), 3, 2, 1050, make_timestamp(1))
    ]
    with pytest.raises(OSError):
        stale_release.publish()


def test_catalog_registration_replaces_own_relations_and_preserves_others(
    spark, tmp_path
):
    namespaces = ("own_sources", "own_staging", "own_marts")
    warehouse = CatalogWarehouse(spark, str(tmp_path / "with blank"), namespaces)
    warehouse.register(
        create_history_df(spark, [make_history_row("old", make_timestamp(), 9)])
    )
    spark.sql("create or replace view own_marts.other as select 1 as one")
    warehouse.register(
        create_history_df(
            spark,
            [
                make_history_row("a", make_timestamp(0), 1),
                make_history_row("b", make_timestamp(0), None),
            ],
        )
    )
    warehouse.append(
        create_history_df(spark, [make_history_row("c", make_timestamp(1), -4)])
    )

    reader_session = spark.newSession()
    assert values(catalog_report(reader_session, namespaces).drop("table_schema")) == [
        ("daily_metrics", "BASE TABLE", 1, 1, 1),
        ("price_history", "BASE TABLE", 3, 3, -3),
        ("staged_prices", "VIEW", 2, 2, 1),
        ("top_performers", "BASE TABLE", 2, 1, 2),
    ]
    assert values(reader_session.table("own_marts.other")) == [(1,)]


def test_daily_versions_include_only_rows_loaded_as_of_build_time(spark):
    loads = [
        (1, make_timestamp(hours=6)),
        (2, make_timestamp(hours=6, microseconds=1)),
        (3, make_timestamp(hours=12)),
        (0, make_timestamp(hours=13)),
        (9, None),
    ]
    history_df = create_history_df(
        spark,
        [
            make_history_row(
                "a", make_timestamp(hours=hour), hour, created_at=loaded_at
            )
            for hour, loaded_at in loads
        ],
    )
    reloaded_df = create_history_df(
        spark,
        [
            make_history_row(
                "a", make_timestamp(hours=3), 30, created_at=make_timestamp(2)
            )
        ],
        first_id=3,
    )
    versions_df = versions.build_daily_versions(history_df, reloaded_df)
    assert values(
        versions_df, "version", "known_from", "known_to", "current_price"
    ) == [
        (1, make_timestamp(hours=6), make_timestamp(hours=12), 1),
        (2, make_timestamp(hours=12), make_timestamp(2), 3),
        (3, make_timestamp(2), None, 30),
    ]
    assert values(
        versions.get_snapshot_as_of(versions_df, make_timestamp(hours=12)),
        "current_price",
    ) == [(3,)]


def test_deduplicate_history_keeps_latest_row_and_audits_removed_duplicates(
    spark, tmp_path
):
    rows = [
        make_history_row("a", make_timestamp(), 1),
        make_history_row("a", make_timestamp(), None),
        *[make_history_row("b", make_timestamp(), None)] * 2,
    ]
    history_df = create_history_df(
        spark, [*rows, *[make_history_row("a", None, 1)] * 2]
    )
    deduplicated_df = repair.deduplicate_history(
        history_df, f"{tmp_path}/kept", f"{tmp_path}/removed"
    )
    assert values(deduplicated_df, "id", "copies", "price_revised") == [
        (2, 2, True),
        (4, 2, False),
        (5, 1, False),
        (6, 1, False),
    ]
    assert values(deduplicated_df, *HISTORY_SCHEMA) == values(
        history_df.filter("id not in (1, 3)")
    )
    assert values(spark.read.parquet(f"{tmp_path}/removed"), "id", "kept_id") == [
        (1, 2),
        (3, 4),
    ]

    rerun_df = repair.deduplicate_history(
        deduplicated_df, f"{tmp_path}/again", f"{tmp_path}/none"
    )
    assert values(rerun_df, "id", "copies") == [(2, 1), (4, 1), (5, 1), (6, 1)]


def test_compaction_resumes_skips_compacted_partitions_and_includes_late_rows(
    spark, tmp_path, monkeypatch
):
    rows = [
        make_history_row("a", timestamp, price)
        for timestamp in (make_timestamp(0), make_timestamp(1), None)
        for price in range(6)
    ]
    history_df = create_history_df(spark, rows)
    path = str(tmp_path / "table")
    original_move = Scratch.move
    with monkeypatch.context() as patch, pytest.raises(SimulatedJobFailure):
        patch.setattr(
            Scratch, "move", lambda *arguments: stop(original_move(*arguments))
        )
        compaction.compact(history_df, path)
    committed_files = data_files(path)
    assert len(committed_files) == 1

    assert values(compaction.compact(history_df, path), *HISTORY_SCHEMA) == values(
        history_df
    )
    assert (
        len(data_files(path)) == 3
        and committed_files.items() <= data_files(path).items()
    )

    updated_df = create_history_df(
        spark, [*rows, *[make_history_row("late", make_timestamp(0), 1)] * 30]
    )
    write_calls = []
    original_write_days = compaction._write_days
    monkeypatch.setattr(
        compaction,
        "_write_days",
        lambda *arguments: write_calls.append(original_write_days(*arguments)),
    )
    compacted_df = compaction.compact(updated_df, path, rows_per_file=10)
    assert len(write_calls) == 1
    assert values(compacted_df, *HISTORY_SCHEMA) == values(updated_df)
    updated_file_count, *other_file_counts = [
        count
        for _, count in values(
            compaction.day_report(compacted_df), "extract_date", "files"
        )
    ]
    assert 1 < updated_file_count <= 4 and other_file_counts == [1, 1]


def test_compaction_does_not_commit_files_with_missing_rows(
    spark, tmp_path, monkeypatch
):
    original_write_days = compaction._write_days
    monkeypatch.setattr(
        compaction,
        "_write_days",
        lambda rows, *arguments: original_write_days(rows.filter("id > 1"), *arguments),
    )
    with pytest.raises(compaction.CompactionError):
        compaction.compact(
            create_history_df(spark, [make_history_row("a", make_timestamp(), 1)] * 2),
            str(tmp_path / "table"),
        )
    assert not data_files(str(tmp_path))


def test_export_preserves_global_sort_order_across_files(spark, tmp_path):
    rows = [
        make_history_row(f"c{n}", timestamp, 1, market_cap_rank=n % 4 or None)
        for n in range(12)
        for timestamp in (make_timestamp(0), make_timestamp(1), None)
    ]
    small_files_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.files.maxRecordsPerFile": "2",
    }
    with default_settings(spark, small_files_conf):
        exported_rows = values(
            export_ranked(create_daily_metrics_df(spark, rows), str(tmp_path)),
            "position",
            "coin_id",
            "extract_date",
        )
    expected = [
        (coin, day)
        for _, day, coin in values(
            create_daily_metrics_df(spark, rows),
            "market_cap_rank",
            "extract_date",
            "coin_id",
        )
    ]
    stored_rows = [
        row
        for name in sorted(data_files(str(tmp_path)))
        for row in pq.read_table(tmp_path / name).to_pylist()
    ]
    assert [(row["coin_id"], row["extract_date"]) for row in stored_rows] == expected
    assert exported_rows == [
        (position, *row) for position, row in enumerate(expected, start=1)
    ]
