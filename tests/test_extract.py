"""Tests for fetching API pages and writing them to the landing zone. All responses are synthetic."""

import json
import random
from pathlib import Path
from urllib.parse import unquote

import pytest
from py4j.protocol import Py4JJavaError

from quotemill.jobs.ingest import extract
from quotemill.schemas import REQUEST_LOG_SCHEMA
from quotemill.sources.endpoint import (
    HttpEndpoint,
    RecordedEndpoint,
    build_page_requests,
)
from quotemill.sources.files import Folder, partition_name
from quotemill.sources.landing import (
    write_landing,
    read_landed_days,
    read_landing,
    with_original_file_names,
)
from tests.samples import (
    create_landed_files_df,
    create_df,
    make_request_log_row,
    make_snapshot,
)
from tests.support import data_files, values


def test_extract_lands_only_complete_runs_and_is_idempotent(spark, tmp_path):
    request_log = [
        make_request_log_row("a", 1, 1, 429, []),
        make_request_log_row("a", 1, 2, 200, ["ж", None]),
        make_request_log_row("a", 1, 3, 200, [1, 2, 3]),
        make_request_log_row("a", 2, 1, 200, []),
        make_request_log_row("b", 1, 1, 200, [1]),
        make_request_log_row("b", 2, 1, None, None),
        make_request_log_row("b", 2, 2, 200, "[1,"),
        make_request_log_row("b", 2, 3, 200, {"error": 1}),
        make_request_log_row("b", 2, 4, 200, [1]),
    ]
    endpoint = RecordedEndpoint(create_df(spark, request_log, REQUEST_LOG_SCHEMA))
    landing_dir = str(tmp_path)
    assert values(extract(endpoint.pages(), endpoint, landing_dir)) == [
        ("a", "landed", 2, 0, 2),
        ("b", "failed", 2, 1, None),
    ]
    landed_pages = values(read_landing(spark, landing_dir), "batch_id", "page", "body")
    assert [
        (batch_id, page, json.loads(body)) for batch_id, page, body in landed_pages
    ] == [("a", 1, ["ж", None]), ("a", 2, [])]

    files_before = data_files(landing_dir)
    empty_endpoint = RecordedEndpoint(endpoint.log.limit(0))
    assert values(extract(endpoint.pages(), empty_endpoint, landing_dir))[0] == (
        "a",
        "landed",
        2,
        0,
        2,
    )
    assert data_files(landing_dir) == files_before


def test_retry_requests_only_failed_pages_from_http_endpoint(spark, tmp_path):
    http_endpoint = HttpEndpoint(f"file://{tmp_path}/markets")
    requested_pages = []

    def flaky_endpoint(pages_df, attempt):
        Path(
            unquote(http_endpoint.page_url(attempt).removeprefix("file://"))
        ).write_text(json.dumps([0] * attempt))
        requested_pages.append(values(pages_df, "page"))
        return http_endpoint(pages_df, attempt)

    runs_df = extract(
        build_page_requests(spark, "run", 2), flaky_endpoint, str(tmp_path / "landing")
    )
    assert values(runs_df) == [("run", "landed", 2, 0, 3)]
    assert requested_pages == [[(1,), (2,)], [(2,)]]
    assert "order=market_cap_desc&per_page=50" in http_endpoint.page_url(1)


def test_landing_preserves_file_names_and_contents(spark, tmp_path):
    snapshots = [
        make_snapshot("a+b c/é=100%", 1, ""),
        make_snapshot("20250101_000000", 2, '[\n  "ж"\n]'),
        {**make_snapshot("20250101_000000", 2, "again"), "file_name": "n" * 250},
        make_snapshot("20250101_000000", 3, "next"),
        make_snapshot("007", -3, "x"),
        make_snapshot("", 1, "no stamp"),
    ]
    landing_dir = str(tmp_path / "with blank")
    write_landing(create_landed_files_df(spark, *snapshots), landing_dir)
    expected = [
        (file["file_name"], file["batch_id"], file["page"], file["body"] + "\n")
        for file in snapshots
    ]
    assert values(
        with_original_file_names(read_landing(spark, landing_dir), landing_dir)
    ) == sorted(expected)
    assert values(read_landed_days(spark, landing_dir, ["a+b c/é="])) == expected[:1]


def test_consecutive_pages_share_partition_and_preserve_page_numbers(spark, tmp_path):
    page_numbers = [*range(1, 25), *range(997, 1003)]
    pages_df = spark.createDataFrame(
        [(n,) for n in random.Random(0).sample(page_numbers, 30)], "page int"
    )
    write_landing(
        pages_df.selectExpr("'run' as batch_id", "page", "string(page) as body"),
        str(tmp_path),
    )
    assert values(read_landing(spark, str(tmp_path)), "page", "body") == [
        (n, f"{n}\n") for n in page_numbers
    ]
    assert {Path(name).parent.name for name in data_files(str(tmp_path))} == {
        "page=1",
        "page=997",
        "page=1000",
    }


def test_local_landing_matches_viewfs_and_writes_no_sidecar_files(spark, tmp_path):
    (tmp_path / "store").mkdir()
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.pages.link./store", f"file://{tmp_path}/store"
    )
    pages_df = spark.createDataFrame(
        [("a=b", 1, "ж"), ("a=b", 2, None), ("a=b", 4, "[]"), ("", 1, "x")],
        "batch_id string, page int, body string",
    )
    local_dir = f"{tmp_path}/mounted"
    viewfs_dir = "viewfs://pages/store/landing"
    for landing_dir in (local_dir, viewfs_dir):
        write_landing(pages_df, landing_dir)
        write_landing(pages_df.filter("page = 4"), landing_dir)
    assert values(read_landing(spark, local_dir)) == values(
        read_landing(spark, viewfs_dir)
    )
    assert len([path for path in Path(local_dir).rglob("*") if path.is_file()]) == 5


def test_failed_landing_write_commits_no_pages(spark, tmp_path):
    oversized_batch_id = "z" * 300
    pages_df = spark.createDataFrame(
        [(batch_id,) for batch_id in (*"abcdefgh", oversized_batch_id)],
        "batch_id string",
    )
    with pytest.raises(Py4JJavaError):
        write_landing(
            pages_df.selectExpr("batch_id", "1 as page", "'[]' as body"), str(tmp_path)
        )
    assert not values(read_landing(spark, str(tmp_path)))


def test_read_landing_packs_small_files_into_few_partitions(spark, tmp_path):
    parallelism = spark.sparkContext.defaultParallelism
    for page in range(100 * parallelism):
        (tmp_path / f"20250101_100000_p{page}.json").write_text("[]")
    files_df = read_landing(spark, str(tmp_path))
    partition_ids = values(files_df.selectExpr("spark_partition_id()"))
    assert (
        len(partition_ids) == 100 * parallelism
        and len(set(partition_ids)) <= parallelism + 1
    )
    assert (
        files_df.sparkSession is spark
        and spark.conf.get("spark.sql.files.openCostInBytes", None) is None
    )


def test_read_landing_supports_flat_layout_including_empty_files(spark, tmp_path):
    files = {
        "a b_20250101_100000.json": ("20250101_100000", 1, "[]"),
        "c d+%_20250101_110000.json": ("20250101_110000", 1, ""),
        "notes.json": ("notes.json", 1, "[]"),
        "prices_20250101_110000_p0012.json": ("20250101_110000", 12, "[]"),
    }
    for name, (_, _, body) in files.items():
        (tmp_path / name).write_text(body)
    assert values(read_landing(spark, str(tmp_path))) == [
        (name, *fields) for name, fields in files.items()
    ]


def test_partition_name_matches_spark_directory_naming(spark, tmp_path):
    ascii_chars = "".join(map(chr, range(1, 128)))
    df = spark.createDataFrame(
        [(value, 1) for value in (ascii_chars[:60], ascii_chars[60:], None)],
        "key string, n int",
    )
    df.write.partitionBy("key").parquet(f"{tmp_path}/table")
    assert Folder(spark, f"{tmp_path}/table").names("key=") == sorted(
        partition_name("key", row.key) for row in df.collect()
    )
