"""Test streams with out-of-order input and failures between a micro-batch's writes and its checkpoint commit."""

from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from quotemill.jobs import build
from quotemill.jobs.ingest import backfill
from quotemill.marts.prices import get_daily_closes
from quotemill.plans import inputs, streams
from quotemill.schemas import HISTORY_SCHEMA, to_ddl
from quotemill.session import default_settings
from quotemill.sources.landing import write_landing, watch_landing
from quotemill.streaming import ingest, market, marts, quality
from quotemill.streaming.running import StreamJob, read_table_as_stream
from quotemill.warehouse import Warehouse
from tests.samples import (
    make_timestamp,
    make_coin_record,
    create_landed_files_df,
    create_history_df,
    make_history_row,
    make_snapshot,
)
from tests.support import (
    assert_same_rows,
    data_files,
    select_sorted_tuples,
    collect_rows,
    run_sql_definition,
    stop,
    values,
)


def _kill_and_resume(job):
    def fail_after_second_batch(batch_df, batch_id):
        job.on_arrival(batch_df, batch_id)
        if batch_id == 1:
            stop()

    with pytest.raises(StreamingQueryException, match="stopped by the test"):
        replace(job, on_arrival=fail_after_second_batch).catch_up()
    return collect_rows(job.catch_up())


def _get_changed_partitions(data_dir, files_before):
    return [
        name.split("/")[-2]
        for name, _ in data_files(data_dir).items() ^ files_before.items()
    ]


def _replay_in_two_batches(spark, data_dir, table="price_history"):
    return read_table_as_stream(spark, data_dir, table, arrivals=2)


def _assert_one_delivery_per_quote(rows, data_dir):
    deliveries = run_sql_definition(data_dir, "source_quote_deliveries")
    assert select_sorted_tuples(rows, "coin_id", "last_updated") == sorted(
        set(select_sorted_tuples(deliveries, "coin_id", "last_updated"))
    )
    assert {tuple(row.values()) for row in rows} <= {
        tuple(row.values()) for row in deliveries
    }


@pytest.fixture
def inbox(spark, tmp_path):
    """Return a stream of history rows and a function that appends rows to its source directory."""
    source_dir = tmp_path / "inbox"
    source_dir.mkdir()
    stream_df = spark.readStream.schema(to_ddl(HISTORY_SCHEMA)).parquet(str(source_dir))
    return stream_df, lambda *rows: create_history_df(spark, rows).write.mode(
        "append"
    ).parquet(str(source_dir))


@pytest.mark.parametrize(
    ("name", "start"),
    [
        ("stream_hourly_candles", market.hourly_candles),
        ("stream_movement_alerts", market.movement_alerts),
        ("stream_listing_spells", market.listing_spells),
        (
            "stream_daily_latest",
            lambda stream_df, output_dir: marts.upsert_daily_latest(
                stream_df, output_dir, "100 days"
            ),
        ),
    ],
)
def test_resumed_stream_matches_batch_definition(
    spark, irregular_dir, tmp_path, name, start
):
    rows = _kill_and_resume(
        start(_replay_in_two_batches(spark, irregular_dir), str(tmp_path))
    )
    assert_same_rows(rows, run_sql_definition(irregular_dir, name))


def test_resumed_mart_refresh_matches_full_rebuild(spark, irregular_dir, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path), inputs.history(spark, irregular_dir))
    build.rebuild_marts(warehouse)
    rows = _kill_and_resume(
        marts.apply_increments(
            _replay_in_two_batches(spark, irregular_dir, "history_increment"), warehouse
        )
    )
    assert_same_rows(rows, run_sql_definition(irregular_dir, "stream_refresh_marts"))
    assert_same_rows(
        collect_rows(warehouse.history.read()),
        run_sql_definition(irregular_dir, "history_append"),
    )


def test_resumed_enrichment_writes_no_duplicates(spark, irregular_dir, tmp_path):
    stream_df = _replay_in_two_batches(spark, irregular_dir, "history_increment")
    closes_df = get_daily_closes(inputs.daily(spark, irregular_dir))
    rows = _kill_and_resume(
        market.track_change_since_close(stream_df, closes_df, str(tmp_path))
    )
    assert_same_rows(
        rows, run_sql_definition(irregular_dir, "stream_change_since_close")
    )


def test_resumed_quality_monitor_counts_and_stores_each_failure_once(
    spark, irregular_dir, tmp_path
):
    rows = _kill_and_resume(
        quality.monitor_quality(
            _replay_in_two_batches(spark, irregular_dir, "history_export"),
            str(tmp_path),
        )
    )
    assert_same_rows(rows, run_sql_definition(irregular_dir, "stream_quality_monitor"))
    null_rows_df = spark.read.parquet(f"{tmp_path}/null_rows").drop("arrival")
    assert_same_rows(
        collect_rows(null_rows_df), run_sql_definition(irregular_dir, "check_not_null")
    )
    assert (
        spark.read.parquet(f"{tmp_path}/repeated_ids").count()
        == sum(row["repeated_ids"] for row in rows)
        > 0
    )


def test_resumed_stream_deduplicates_quotes(spark, irregular_dir, tmp_path):
    rows = _kill_and_resume(
        market.deduplicate_quotes(
            _replay_in_two_batches(spark, irregular_dir), str(tmp_path)
        )
    )
    _assert_one_delivery_per_quote(rows, irregular_dir)


def test_each_source_quote_is_emitted_once(spark, tables):
    _assert_one_delivery_per_quote(
        collect_rows(streams.stream_distinct_quotes(spark, tables)), tables
    )


def test_each_file_is_independently_loaded_or_quarantined_once(spark, warehouse):
    pages = [
        [make_coin_record(), None, make_coin_record()],
        [make_coin_record(), make_coin_record(name=None)],
        "[",
        [make_coin_record()],
    ]
    write_landing(
        create_landed_files_df(
            spark,
            *(
                make_snapshot("20250101_100000", page, content)
                for page, content in enumerate(pages, 1)
            ),
        ),
        warehouse.landing,
    )
    rows = _kill_and_resume(
        ingest.ingest_files(watch_landing(spark, warehouse.landing, 2), warehouse)
    )

    assert select_sorted_tuples(rows, "page", "pos") == [(1, 0), (1, 2), (4, 0)]
    first_id, second_id, third_id = [
        row[-1] for row in select_sorted_tuples(rows, "page", "pos", "id")
    ]
    assert first_id < second_id and third_id not in (first_id, second_id)
    quarantined = {
        kind: spark.read.parquet(f"{warehouse.stream_quarantine}/{kind}")
        for kind in ("records", "refused", "files")
    }
    assert [values(df, "page") for df in quarantined.values()] == [
        [(1,)],
        [(2,), (2,)],
        [(3,)],
    ]


def test_micro_batch_with_many_files_is_listed_and_read_by_few_tasks(spark, warehouse):
    cores = spark.sparkContext.defaultParallelism
    tracker = spark.sparkContext.statusTracker()
    Path(warehouse.landing).mkdir(parents=True)
    for page in range(100 * cores):
        Path(warehouse.landing, f"20250101_100000_p{page}.json").write_text("[]")
    files_df = watch_landing(spark, warehouse.landing, 100 * cores)
    pages = []
    job = StreamJob(
        files_df,
        lambda batch_df, _: pages.extend(values(batch_df, "page")),
        warehouse.checkpoints,
        lambda: files_df,
    )
    query = job.start(availableNow=True)
    query.awaitTermination()

    job_infos = map(tracker.getJobInfo, tracker.getJobIdsForGroup(str(query.runId)))
    task_counts = [
        tracker.getStageInfo(stage_id).numTasks
        for job_info in job_infos
        for stage_id in job_info.stageIds
    ]
    assert pages == [(page,) for page in range(100 * cores)]
    assert max(task_counts) <= cores + 1 and files_df.sparkSession is spark


def test_late_row_merges_adjacent_listing_spells(inbox, tmp_path):
    stream_df, append_rows = inbox
    job = market.listing_spells(stream_df, str(tmp_path))
    append_rows(
        make_history_row("a", make_timestamp(0), 1),
        make_history_row("a", make_timestamp(4), 1),
        make_history_row("a", make_timestamp(6, microseconds=1), 1),
    )
    assert job.catch_up().count() == 3
    files_before = data_files(f"{tmp_path}/table/_data")
    append_rows(make_history_row("a", make_timestamp(2), None))
    assert values(job.catch_up(), "first_seen", "observations") == [
        (make_timestamp(0), 3),
        (make_timestamp(6, microseconds=1), 1),
    ]
    assert _get_changed_partitions(f"{tmp_path}/table/_data", files_before) == [
        "end_day=2025-01-05"
    ]


def test_quality_monitor_rewrites_only_affected_hour_partition(inbox, tmp_path):
    stream_df, append_rows = inbox
    job = quality.monitor_quality(stream_df, str(tmp_path))
    append_rows(
        *(
            make_history_row(
                "a", make_timestamp(), 1, created_at=make_timestamp(hours=hour)
            )
            for hour in (1, 2)
        )
    )
    job.catch_up()
    files_before = data_files(f"{tmp_path}/tallies/_data")
    append_rows(
        make_history_row("a", make_timestamp(), 1, created_at=make_timestamp(hours=1.5))
    )
    assert values(job.catch_up(), "load_hour", "repeated_ids") == [
        (make_timestamp(hours=1), 1),
        (make_timestamp(hours=2), 0),
    ]
    assert _get_changed_partitions(f"{tmp_path}/tallies/_data", files_before) == [
        "hour_stamp=20250101_01"
    ]


def test_streaming_ingest_after_backfill_adds_only_new_pages(spark, warehouse):
    write_landing(
        create_landed_files_df(
            spark, make_snapshot("20250101_100000", 1, [make_coin_record()])
        ),
        warehouse.landing,
    )
    backfill(warehouse.landing, warehouse)
    write_landing(
        create_landed_files_df(
            spark, make_snapshot("20250101_100000", 2, [make_coin_record(id="late")])
        ),
        warehouse.landing,
    )
    ingest.ingest_files(
        watch_landing(spark, warehouse.landing, 9, f"{warehouse.root}/done"), warehouse
    ).catch_up()
    assert values(warehouse.history.read(), "id", "coin_id") == [
        (1, "alpha"),
        (2, "late"),
    ]


def test_processed_file_is_archived(spark, warehouse):
    write_landing(
        create_landed_files_df(
            spark, *(make_snapshot("20250101_100000", page, []) for page in (1, 2))
        ),
        warehouse.landing,
    )
    files_df = watch_landing(
        spark, warehouse.landing, 1, archive=f"{warehouse.root}/done"
    )
    with default_settings(
        spark, {"spark.sql.streaming.fileSource.cleaner.numThreads": "0"}
    ):
        StreamJob(
            files_df,
            lambda batch_df, _: batch_df.count(),
            warehouse.checkpoints,
            lambda: files_df,
        ).catch_up()
    archived = data_files(f"{warehouse.root}/done")
    assert (
        archived
        and len(archived) + len(list(Path(warehouse.landing).rglob("part-*.txt"))) == 2
    )


def test_stream_keeps_default_shuffle_partition_count(spark, tmp_path):
    session, partition_counts = spark.newSession(), []
    session.conf.unset("spark.sql.shuffle.partitions")
    session.range(1).write.parquet(f"{tmp_path}/inbox")
    stream_df = session.readStream.schema("id bigint").parquet(f"{tmp_path}/inbox")

    def record_shuffle_partitions(batch_df, _):
        partition_counts.append(
            batch_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )

    StreamJob(
        stream_df,
        record_shuffle_partitions,
        f"{tmp_path}/checkpoint",
        lambda: stream_df,
    ).catch_up()
    assert partition_counts == ["200"]


def test_rows_beyond_allowed_lateness_do_not_update_finalized_day(inbox, tmp_path):
    stream_df, append_rows = inbox
    job = marts.upsert_daily_latest(stream_df, str(tmp_path), "2 days")
    append_rows(
        make_history_row("a", make_timestamp(0), 1),
        make_history_row("a", make_timestamp(9), 1),
        make_history_row("a", make_timestamp(10), 1),
    )
    job.catch_up()
    append_rows(
        make_history_row("a", make_timestamp(0, hours=1), 2),
        make_history_row("a", make_timestamp(9, hours=1), 2),
    )
    assert [
        price for _, price in values(job.catch_up(), "extract_date", "current_price")
    ] == [1, 2, 1]
