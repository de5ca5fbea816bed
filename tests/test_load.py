"""Tests for record validation, type casting, ID assignment and loading. All invalid records are synthetic."""

from datetime import datetime
from decimal import ROUND_HALF_UP, Context, Decimal
from pathlib import Path

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from quotemill.functions.decimals import to_decimal
from quotemill.ingest.load import assign_ids, conform, list_violations
from quotemill.jobs import corrections, ingest
from quotemill.plans.ingest import assign_row_ids
from quotemill.schemas import CORRECTION_SCHEMA, REQUEST_LOG_SCHEMA
from quotemill.sources.endpoint import RecordedEndpoint
from quotemill.sources.files import Folder
from quotemill.sources.history import HistoryTable
from quotemill.sources.merged import Version
from quotemill.sources.scratch import Scratch
from quotemill.sources.tables import read_batches, read_table, write_batches
from quotemill.warehouse import Warehouse
from tests.samples import (
    make_timestamp,
    make_coin_record,
    create_landed_files_df,
    create_df,
    create_history_df,
    make_history_row,
    processed,
    create_processed_df,
    make_request_log_row,
    make_snapshot,
)
from tests.support import SimulatedJobFailure, data_files, json_lines, stop, values


def test_constraints_are_validated_at_boundary_values(spark):
    cases = [
        ("name", None, "null"),
        ("name", "", None),
        ("name", "😀" * 100, None),
        ("coin_id", "x" * 100 + " ", "too_long"),
        ("symbol", "x" * 11, "too_long"),
        ("market_cap_rank", -(2**31), None),
        ("market_cap_rank", 2**31, "overflow"),
        ("price_change_percentage_24h", 999999.99994, None),
        ("price_change_percentage_24h", -999999.99995, "overflow"),
        ("current_price", float("nan"), "overflow"),
        ("total_supply", float("inf"), "overflow"),
        ("total_supply", 1e23, "overflow"),
        ("ath", None, None),
    ]
    records_df = create_processed_df(
        spark,
        *(
            processed("a", pos, **{column: value})
            for pos, (column, value, _) in enumerate(cases)
        ),
    )
    expected = [
        (pos, column, violation)
        for pos, (column, _, violation) in enumerate(cases)
        if violation
    ]
    assert (
        values(
            list_violations(conform(records_df.union(records_df))),
            "pos",
            "column_name",
            "violation",
        )
        == expected
    )


def test_timestamp_parsing_preserves_wall_clock_time_and_flags_invalid_values(spark):
    invalid = [
        "",
        "2025-02-30",
        "2025-1-1",
        "0000-01-01",
        " 2025-01-01",
        "2025-01-01\n",
        "2025-01-01Z",
        "2025-01-01T10:00",
    ]
    invalid += [
        f"2025-01-01T{time}"
        for time in (
            "24:00:00",
            "23:59:60",
            "10:00:00.",
            "10:00:00.1234567",
            "10:00:00+0200",
        )
    ]
    expected = {
        "2024-02-29": datetime(2024, 2, 29),
        "2025-03-09 02:30:00+23:00": datetime(2025, 3, 9, 2, 30),
        "2025-01-01T10:00:00.5Z": datetime(2025, 1, 1, 10, 0, 0, 500000),
        **dict.fromkeys(invalid),
    }
    records_df = create_processed_df(
        spark,
        *(processed("a", pos, ath_date=text) for pos, text in enumerate(expected)),
    )
    conformed = values(conform(records_df), "pos", "ath_date", "violations")
    assert [timestamp for _, timestamp, _ in conformed] == list(expected.values())
    assert all(
        (timestamp is None) == (violations == [("ath_date", "bad_timestamp")])
        for _, timestamp, violations in conformed
    )


@settings(max_examples=5, deadline=None, derandomize=True, database=None)
@given(st.lists(st.floats(-1e22, 1e22), min_size=50, max_size=200))
@example(
    [
        1.005,
        -1.005,
        0.004999,
        2.675,
        8.41e21,
        2.82879384806159e17,
        5.805902002539284e17,
        -9.107506187308947e18,
    ]
)
def test_to_decimal_rounds_from_shortest_double_representation(spark, numbers):
    df = spark.createDataFrame([(number,) for number in numbers], "x double")
    for number, rounded in values(df.withColumn("y", to_decimal("x", "decimal(25,2)"))):
        assert rounded == Decimal(repr(number)).quantize(
            Decimal("0.01"), ROUND_HALF_UP, Context(prec=40)
        )


def test_ids_increase_with_source_position_despite_gaps(spark):
    positions = [
        (batch_id, page, pos)
        for batch_id in ("20250101_0", "20250101_1", "20250102_0", "x")
        for page in (-1, 9)
        for pos in (3, 70)
    ]
    df = spark.createDataFrame(
        positions, "batch_id string, page int, pos int"
    ).repartition(5)
    ids = [row[-1] for row in values(assign_ids(df, 2**31 - 1, Scratch(spark, "ids")))]
    assert ids == sorted(set(ids)) and ids[0] == 2**31 and len(ids) == len(positions)


def test_new_ids_exceed_max_history_id(spark, given_dir):
    ids = [row[-1] for row in values(assign_row_ids(spark, given_dir))]
    assert ids == sorted(set(ids))
    assert ids[0] > values(read_table(spark, given_dir, "price_history"), "id")[-1][0]


def test_batches_load_atomically_and_overwrite_their_existing_rows(spark, tmp_path):
    base_df = create_history_df(
        spark,
        [
            make_history_row("old", make_timestamp(), 1, batch_id=batch_id)
            for batch_id in ("a", "a", "b", None)
        ],
    )
    warehouse = Warehouse(spark, str(tmp_path), base_df)
    records = [
        processed("a", 0),
        processed("a", 0),
        processed("b", 0),
        processed("b", 1, name=None),
        processed("c", 0),
    ]

    report = ingest.load(
        create_processed_df(spark, *records), warehouse, clock=lambda: make_timestamp(9)
    )
    assert (report.loaded_records, report.total_records_in_db) == (2, 4)
    assert values(warehouse.history.read(), "id", "batch_id", "created_at") == [
        (3, "b", None),
        (4, None, None),
        (5, "a", make_timestamp(9)),
        (6, "c", make_timestamp(9)),
    ]
    rejected_df = warehouse.refused_records.read()
    assert values(rejected_df, "batch_id", "pos", "violations") == [
        ("b", 0, None),
        ("b", 1, [("name", "null")]),
    ]

    batch_c_files = {
        name: mtime
        for name, mtime in data_files(warehouse.root).items()
        if "batch_day=c" in name
    }
    report = ingest.load(
        create_processed_df(
            spark, processed("a", 7, extraction_timestamp="2025-06-01")
        ),
        warehouse,
    )
    assert (report.loaded_records, report.total_records_in_db) == (1, 4)
    assert values(warehouse.history.read(), "id", "batch_id") == [
        (3, "b"),
        (4, None),
        (6, "c"),
        (7, "a"),
    ]
    assert batch_c_files and batch_c_files.items() <= data_files(warehouse.root).items()


def test_lenient_load_is_idempotent_for_history_and_quarantine(spark, warehouse):
    records_df = create_processed_df(
        spark,
        processed("a", 0, current_price=-1.5),
        processed("a", 1, name=None, symbol="x" * 11),
    )
    for _ in range(2):
        ingest.load(records_df, warehouse, lenient=True)
    assert values(ingest.load_outcomes(warehouse)) == [
        ("a", 2, 1, 1, Decimal("-1.5"), datetime(2025, 1, 1, 9, 59, 30))
    ]


def test_load_deduplicates_page_landed_under_two_file_names(spark, warehouse):
    page = make_snapshot("20250101_100000", 1, [make_coin_record()])
    batches_df = ingest.load_files(
        create_landed_files_df(spark, page, {**page, "file_name": "copy.json"}),
        warehouse,
    )
    assert values(
        batches_df, "files", "records_transformed", "refused", "records_loaded"
    ) == [(2, 2, False, 1)]


def test_batch_load_supersedes_earlier_appends_but_not_later_ones(spark, warehouse):
    history = warehouse.history
    history.append(
        create_history_df(
            spark, [make_history_row("early", make_timestamp(), 1, batch_id="a")]
        ),
        "first",
    )
    ingest.load(create_processed_df(spark, processed("a", 0)), warehouse)
    for _ in range(2):
        history.append(
            create_history_df(
                spark,
                [make_history_row("late", make_timestamp(), 1, batch_id="a")],
                first_id=50,
            ),
            "second",
        )
    assert values(history.read(), "id", "coin_id") == [(2, "alpha"), (50, "late")]
    assert (history.row_count(), history.last_id()) == (2, 50)
    assert Warehouse(spark, warehouse.root).history.last_id() == 50


def test_corrected_lenient_load_resolves_quarantine_entries(spark, warehouse):
    for name in (None, "Mended"):
        ingest.load(
            create_processed_df(spark, processed("a", 0), processed("a", 1, name=name)),
            warehouse,
            lenient=True,
        )
    assert values(
        ingest.load_outcomes(warehouse), "records", "loaded", "quarantined"
    ) == [(2, 2, 0)]


def test_load_does_not_scan_base_table_or_other_date_partitions(spark, tmp_path):
    create_history_df(
        spark,
        [make_history_row("old", make_timestamp(), 1, batch_id="20241231_000000")],
    ).write.parquet(f"{tmp_path}/base")
    base_df = spark.read.parquet(f"{tmp_path}/base")
    first_day_df = create_processed_df(
        spark,
        processed("20250101_000000", 0),
        processed("20250101_010000", 0, name=None),
    )
    ingest.load(first_day_df, Warehouse(spark, f"{tmp_path}/house", base_df))
    # Corrupt every Parquet file written so far, so that any attempt to read one fails.
    for file in Path(tmp_path).rglob("*.parquet"):
        file.write_bytes(b"damaged")
    for _ in range(2):
        reopened_warehouse = Warehouse(spark, f"{tmp_path}/house", base_df)
        report = ingest.load(
            create_processed_df(spark, processed("20250102_000000", 0)),
            reopened_warehouse,
        )
        assert (report.loaded_records, report.total_records_in_db) == (1, 3)
    with pytest.raises(ValueError, match="another base"):
        Warehouse(spark, f"{tmp_path}/house").history.last_id()


def test_uncommitted_rows_from_failed_load_or_append_are_ignored(
    spark, warehouse, monkeypatch
):
    history = warehouse.history
    original_move = Folder.move
    with monkeypatch.context() as patch, pytest.raises(SimulatedJobFailure):
        patch.setattr(Version, "publish", stop)
        ingest.load(
            create_processed_df(spark, processed("a", 0), processed("b", 0)), warehouse
        )
    with monkeypatch.context() as patch, pytest.raises(SimulatedJobFailure):
        patch.setattr(
            Folder,
            "move",
            lambda *paths: stop() if "delivery" in paths[-1] else original_move(*paths),
        )
        history.append(
            create_history_df(
                spark, [make_history_row("lost", make_timestamp(), 1)], first_id=0
            ),
            "stopped",
        )
    ingest.load(create_processed_df(spark, processed("b", 0)), warehouse)
    assert (
        values(history.read(), "id", "batch_id") == [(1, "b")]
        and history.row_count() == 1
    )


def test_reload_corrected_loads_fixed_batches_and_is_idempotent(spark, warehouse):
    precise_timestamp = "2025-01-01T10:00:00.000001"
    records = [
        processed("a", 0, last_updated=precise_timestamp),
        processed("a", 1, name=None),
        processed("sound", 0),
    ]
    ingest.load(
        create_processed_df(
            spark, *records, processed("b", 0), processed("b", 1, name=None)
        ),
        warehouse,
    )
    correction_rows = [
        processed("a", 1, symbol="x" * 11),
        processed("a", 1, name="Mended"),
        processed("b", 1),
        processed("b", 1, symbol="x" * 11, ath_date=""),
        processed("sound", 0, name="Ignored"),
        processed("a", 9),
    ]
    corrections_df = create_df(
        spark,
        [{**row, "correction_id": n} for n, row in enumerate(correction_rows, 1)],
        CORRECTION_SCHEMA,
    )
    corrections.reload_corrected(corrections_df, warehouse)
    report_df = corrections.quarantine_report(warehouse)
    assert values(
        report_df,
        "batch_id",
        "pos",
        "correction_id",
        "status",
        "open_violations",
        "id",
        "name",
    ) == [
        ("a", 0, None, "loaded", None, 2, "Alpha"),
        ("a", 1, 2, "loaded", None, 3, "Mended"),
        ("b", 0, None, "held", None, None, None),
        ("b", 1, 4, "faulty", "ath_date:bad_timestamp,symbol:too_long", None, None),
    ]
    assert values(report_df, "id", "last_updated")[0] == (
        2,
        datetime.fromisoformat(precise_timestamp),
    )

    files_before = data_files(warehouse.root)
    corrections.reload_corrected(corrections_df, warehouse)
    assert data_files(warehouse.root) == files_before


def test_hourly_ingest_restarts_without_reloading_and_reports_each_loaded_run(
    spark, tmp_path, monkeypatch
):
    responses = {
        "20250101_010000": (
            200,
            [make_coin_record(), make_coin_record(ath=None), None],
        ),
        "20250101_020000": (503, []),
        "20250101_030000": (200, [make_coin_record(), make_coin_record(name=None)]),
        "20250102_010000": (200, []),
        "20250102_020000": (200, [make_coin_record()]),
    }
    request_log = [
        make_request_log_row(batch_id, 1, 1, *response)
        for batch_id, response in responses.items()
    ]
    endpoint = RecordedEndpoint(create_df(spark, request_log, REQUEST_LOG_SCHEMA))
    replayed_batch_ids = ["20250102_010000", "20250102_020000", "20250102_020000"]
    base_df = create_history_df(
        spark,
        [
            make_history_row("old", make_timestamp(), 1, batch_id=batch_id)
            for batch_id in replayed_batch_ids
        ],
    )
    warehouse = Warehouse(spark, str(tmp_path), base_df)

    with monkeypatch.context() as patch, pytest.raises(SimulatedJobFailure):
        patch.setattr(HistoryTable, "row_count", stop)
        ingest.hourly_ingest(
            endpoint.pages(), endpoint, warehouse, clock=lambda: make_timestamp(4)
        )
    files_before_restart = data_files(f"{tmp_path}/history")
    result_df = ingest.hourly_ingest(
        endpoint.pages(), endpoint, warehouse, clock=lambda: make_timestamp(5)
    )
    assert (
        files_before_restart
        and data_files(f"{tmp_path}/history") == files_before_restart
    )

    assert [row[1:] for row in values(result_df)] == [
        ("loaded", 3, 2, 2, 5, make_timestamp(4)),
        ("extract_failed", 0, 0, 0, 5, None),
        ("load_refused", 2, 2, 0, 5, None),
        ("loaded", 0, 0, 0, 4, make_timestamp(4)),
        ("loaded", 1, 1, 1, 3, make_timestamp(4)),
    ]
    assert warehouse.history.read().count() == 3
    assert any(record["ath"] is None for record in json_lines(warehouse.processed))
    first_report, *other_reports = json_lines(warehouse.run_reports)
    assert len(other_reports) == 2
    assert first_report == {
        "pipeline_execution_time": "2025-01-06T00:00:00.000000",
        "extraction": {"records_extracted": 3, "extraction_time": "20250101_010000"},
        "transformation": {
            "records_transformed": 2,
            "processing_time": "20250101_010000",
        },
        "loading": {
            "records_loaded": 2,
            "total_records_in_db": 5,
            "load_timestamp": "2025-01-05T00:00:00.000000",
        },
    }


def test_small_batch_writes_are_distributed_across_tasks(spark, tmp_path):
    session = spark.newSession()
    session.conf.unset("spark.sql.adaptive.coalescePartitions.minPartitionSize")
    reports_df = session.range(40).selectExpr("string(id) as batch_id", "id as records")
    write_batches(reports_df, str(tmp_path), "json")
    task_ids = [path.name.split("-")[1] for path in tmp_path.rglob("part-*.json")]
    assert len(task_ids) == 40 and len(set(task_ids)) >= min(
        2, spark.sparkContext.defaultParallelism
    )
    assert values(
        read_batches(session, str(tmp_path), dict(reports_df.dtypes), "json")
    ) == values(reports_df)
