"""Command-line interface with one subcommand per job, for use with any scheduler."""

import argparse
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from quotemill.functions.times import format_batch_id, utc_now, timestamp_ntz_literal
from quotemill.jobs import build, compaction, corrections, ingest
from quotemill.jobs.catalog import CatalogWarehouse
from quotemill.plans.catalog import get_named_queries
from quotemill.schemas import (
    CORRECTION_SCHEMA,
    HISTORY_SCHEMA,
    PROCESSED_SCHEMA,
    to_ddl,
)
from quotemill.session import build_session
from quotemill.sources.endpoint import HttpEndpoint, build_page_requests
from quotemill.sources.landing import watch_landing
from quotemill.sources.scratch import Scratch
from quotemill.sources.tables import read_batches
from quotemill.streaming.ingest import ingest_files
from quotemill.warehouse import Warehouse

Options = argparse.Namespace
Command = Callable[[SparkSession, Options], DataFrame | None]


def _read_history(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(to_ddl(HISTORY_SCHEMA)).parquet(path)


def _open_warehouse(spark: SparkSession, options: Options) -> Warehouse:
    return Warehouse(
        spark,
        options.warehouse,
        _read_history(spark, options.base) if options.base else None,
    )


def _ingest(spark: SparkSession, options: Options) -> DataFrame:
    """Fetch the market listing and load it into the history table."""
    page_requests = build_page_requests(
        spark, options.batch_id or format_batch_id(utc_now()), options.pages
    )
    endpoint = HttpEndpoint(options.url)
    return ingest.hourly_ingest(
        page_requests,
        endpoint,
        _open_warehouse(spark, options),
        retry_delay_seconds=options.retry_delay,
    )


def _backfill(spark: SparkSession, options: Options) -> DataFrame:
    """Load a directory of raw snapshot files into the history table."""
    return ingest.backfill(options.landing, _open_warehouse(spark, options))


def _load(spark: SparkSession, options: Options) -> None:
    """Load a directory of processed JSON records into the history table."""
    records = read_batches(spark, options.processed, PROCESSED_SCHEMA, "json")
    print(
        ingest.load(records, _open_warehouse(spark, options), lenient=options.lenient)
    )


def _correct(spark: SparkSession, options: Options) -> DataFrame:
    """Apply corrections to quarantined records, reload the corrected batches and list what is still invalid."""
    warehouse = _open_warehouse(spark, options)
    corrections.reload_corrected(
        spark.read.schema(to_ddl(CORRECTION_SCHEMA)).parquet(options.corrections),
        warehouse,
    )
    return corrections.quarantine_report(warehouse).filter("status = 'faulty'")


def _watch(spark: SparkSession, options: Options) -> None:
    """Append each new file in a landing directory to the history table exactly once."""
    file_stream = watch_landing(spark, options.landing, options.files, options.archive)
    job = ingest_files(file_stream, _open_warehouse(spark, options))
    trigger = (
        {"processingTime": options.every} if options.every else {"availableNow": True}
    )
    job.start(**trigger).awaitTermination()


def _build(spark: SparkSession, options: Options) -> DataFrame:
    """Rebuild both marts and run the data tests."""
    return build.analytics_build(_open_warehouse(spark, options))


def _release(spark: SparkSession, options: Options) -> None:
    """Rebuild both marts and the dashboard, and publish them once all three are complete."""
    build.stage_release(_open_warehouse(spark, options)).publish()


def _register(spark: SparkSession, options: Options) -> None:
    """Copy the history into catalog tables, with staging and both marts, so they can be queried by name."""
    warehouse = _open_warehouse(spark, options)
    CatalogWarehouse(spark, f"{warehouse.root}/catalog").register(
        warehouse.history.read()
    )


def _superseded(spark: SparkSession, options: Options) -> None:
    """List the directories of old table versions, which are safe to delete while no job is running."""
    print(*_open_warehouse(spark, options).superseded(), sep="\n")


def _refresh(spark: SparkSession, options: Options) -> None:
    """Append history rows and merge them into both marts."""
    build.refresh_marts(
        _open_warehouse(spark, options),
        _read_history(spark, options.increment),
        options.delivery,
    )


def _catch_up(spark: SparkSession, options: Options) -> None:
    """Merge recently loaded history rows into both marts."""
    warehouse = _open_warehouse(spark, options)
    build.merge_into_marts(
        warehouse,
        warehouse.history.read().filter(
            col("created_at") >= timestamp_ntz_literal(options.since)
        ),
    )


def _dashboard(spark: SparkSession, options: Options) -> None:
    """Write the dashboard's JSON document."""
    build.publish_dashboard(_open_warehouse(spark, options))


def _check(spark: SparkSession, options: Options) -> DataFrame:
    """Report on the history table, the staging view and both marts."""
    return build.check_warehouse(_open_warehouse(spark, options))


def _end_to_end(spark: SparkSession, options: Options) -> None:
    """Run backfill, build and dashboard in sequence."""
    build.end_to_end(options.landing, _open_warehouse(spark, options))


def _compact(spark: SparkSession, options: Options) -> DataFrame:
    """Write and verify a compacted copy of the history table, with a few files per day."""
    if options.base and options.base.rstrip("/") == options.target.rstrip("/"):
        raise SystemExit("The base is only read; compact into another folder.")
    return compaction.day_report(
        compaction.compact(
            _open_warehouse(spark, options).history.read(), options.target
        )
    )


def _query(spark: SparkSession, options: Options) -> DataFrame | None:
    """Run a named query over a directory of tables."""
    result = get_named_queries()[options.name](spark, options.data)
    return result.write.parquet(options.output) if options.output else result


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="quotemill", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Command, /, **required_options: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option, help_text in required_options.items():
            subparser.add_argument(f"--{option}", required=True, help=help_text)
        if handler is not _query:
            subparser.add_argument(
                "--warehouse",
                required=True,
                help="folder of everything that the jobs write",
            )
            subparser.add_argument(
                "--base",
                help="Parquet history that the warehouse starts from; it is only read",
            )
        subparser.add_argument(
            "--show", type=int, default=50, help="rows of the result to print"
        )
        return subparser

    landing_help = "folder of raw JSON snapshots"
    ingest_parser = add_command("ingest", _ingest, url="address of the market listing")
    ingest_parser.add_argument(
        "--pages", type=int, default=1, help="pages of 50 coins to fetch"
    )
    ingest_parser.add_argument(
        "--batch-id", help="the run's stamp, yyyyMMdd_HHmmss; give it to repeat a run"
    )
    ingest_parser.add_argument(
        "--retry-delay", type=float, default=300, help="seconds between attempts"
    )
    add_command("backfill", _backfill, landing=landing_help)
    load_parser = add_command("load", _load, processed="folder of processed JSON")
    load_parser.add_argument(
        "--lenient",
        action="store_true",
        help="set aside bad records instead of their whole batch",
    )
    watch_parser = add_command("watch", _watch, landing=landing_help)
    watch_parser.add_argument(
        "--every", help="keep running at this interval, such as '1 hour'"
    )
    watch_parser.add_argument(
        "--files", type=int, default=100_000, help="most files to take at once"
    )
    watch_parser.add_argument(
        "--archive",
        help="folder to move finished files to, so that they are not listed again",
    )
    add_command("correct", _correct, corrections="Parquet table of corrected records")
    add_command("build", _build)
    add_command("release", _release)
    add_command("register", _register)
    add_command("superseded", _superseded)
    add_command(
        "refresh",
        _refresh,
        increment="Parquet history rows",
        delivery="a name that stands for these rows",
    )
    catch_up_parser = add_command("catch-up", _catch_up)
    catch_up_parser.add_argument(
        "--since",
        required=True,
        type=datetime.fromisoformat,
        help="earliest load time, in UTC",
    )
    add_command("dashboard", _dashboard)
    add_command("check", _check)
    add_command("end-to-end", _end_to_end, landing=landing_help)
    add_command("compact", _compact, target="folder of the compacted history")

    query_parser = add_command("query", _query, data="folder of the input tables")
    query_parser.add_argument(
        "name",
        choices=get_named_queries(),
        metavar="name",
        help="one of the queries below",
    )
    query_parser.add_argument(
        "--output", help="new folder to write the result to, as Parquet"
    )
    query_parser.formatter_class = argparse.RawDescriptionHelpFormatter
    query_parser.epilog = "\n".join(
        f"{name:<30}{query.__doc__}" for name, query in get_named_queries().items()
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. An ingest that loads nothing exits with an error so the scheduler detects the failure."""
    options = _build_parser().parse_args(argv)
    with Scratch.released_afterwards():
        result = options.run(build_session(), options)
        if result is not None:
            result.show(options.show, truncate=False)
        if options.run is _ingest and result.filter("status = 'loaded'").isEmpty():
            raise SystemExit("The run was not loaded.")
