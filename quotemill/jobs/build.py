"""Jobs downstream of the history table: marts, data tests, the dashboard and the check report."""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql.functions import count_distinct, expr, struct

from quotemill.functions.decimals import exact_sum
from quotemill.functions.times import Clock, utc_now
from quotemill.jobs.ingest import backfill
from quotemill.marts import dashboard, leaderboards, quality
from quotemill.marts.check_report import Relations, build_check_report
from quotemill.marts.daily import keep_newer, build_stored_daily
from quotemill.marts.staging import staged_prices
from quotemill.marts.summaries import build_daily_summary
from quotemill.session import run_concurrently
from quotemill.sources.files import Folder
from quotemill.sources.merged import Version
from quotemill.sources.scratch import Scratch
from quotemill.sources.tables import (
    to_local_relation,
    write_and_read_table,
    write_table,
)
from quotemill.warehouse import RELATIONS, Warehouse

log = logging.getLogger(__name__)

DASHBOARD_FILE = "dashboard.json"

_BOARD_SIZES = {
    "gainers_rows": leaderboards.GAINERS,
    "losers_rows": leaderboards.LOSERS,
    "volume_rows": leaderboards.VOLUME,
    "market_cap_rows": leaderboards.MARKET_CAP,
}


def rebuild_daily(warehouse: Warehouse) -> None:
    """Publish staging and fully rebuild the daily mart from it."""
    warehouse.daily.rebuild(build_stored_daily(warehouse.publish("staged_prices")))


def rebuild_leaderboards(warehouse: Warehouse, clock: Clock = utc_now) -> None:
    """Rebuild the leaderboard mart from the latest day of the daily mart."""
    warehouse.leaderboards.rebuild(
        leaderboards.top_performers(
            warehouse.daily.published().read_last_part(), clock()
        )
    )


def rebuild_marts(warehouse: Warehouse, clock: Clock = utc_now) -> None:
    """Rebuild both marts. If the daily rebuild fails, the leaderboards are left unchanged."""
    rebuild_daily(warehouse)
    rebuild_leaderboards(warehouse, clock)


def merge_into_marts(
    warehouse: Warehouse, rows: DataFrame, clock: Clock = utc_now
) -> None:
    """Incrementally update both marts with new history rows, including late-arriving ones.

    The rows are merged into the affected days of the daily mart without reading the history. The merge
    is idempotent and gives the same result however the rows are batched. Removing an observation
    that was deleted from the history requires a full rebuild.
    """
    warehouse.daily.merge(build_stored_daily(staged_prices(rows)), keep_newer)
    rebuild_leaderboards(warehouse, clock)


def refresh_marts(
    warehouse: Warehouse, increment: DataFrame, delivery: str, clock: Clock = utc_now
) -> None:
    """Append history rows under the name ``delivery`` and merge them into both marts."""
    warehouse.history.append(increment, delivery)
    merge_into_marts(warehouse, increment, clock)


def run_data_tests(
    rows: DataFrame, folder: str, checks: quality.QualityChecks = quality.SOURCE_CHECKS
) -> DataFrame:
    """Write failing rows by check under the next ``run`` number and return them. Failures only log a warning."""
    run_numbers = [
        int(name.removeprefix("run="))
        for name in Folder(rows.sparkSession, folder).names("run=")
    ]
    path = f"{folder}/run={max(run_numbers, default=0) + 1}"
    failures = write_and_read_table(
        quality.find_check_failures(rows, checks), path, quality.CHECK_KEY
    )
    if failures.inputFiles():
        log.warning("Data tests failed; the failing rows are in %s", path)
    return failures


def analytics_build(warehouse: Warehouse, clock: Clock = utc_now) -> DataFrame:
    """Publish staging, rebuild both marts and run the data tests. Return a one-row summary of the output."""
    _, failures = run_concurrently(
        warehouse.spark,
        lambda: rebuild_marts(warehouse, clock),
        lambda: run_data_tests(
            warehouse.publish("price_history"), warehouse.test_failures
        ),
    )
    row_counts_sql = ", ".join(
        f"count_if(category = '{board.category}') as {name}"
        for name, board in _BOARD_SIZES.items()
    )
    summary = build_daily_summary(warehouse.publish("daily_metrics"))
    return summary.withColumns(
        {
            "boards": warehouse.publish("top_performers")
            .selectExpr(f"struct({row_counts_sql})")
            .scalar(),
            "failed_checks": failures.select(
                count_distinct(*quality.CHECK_KEY)
            ).scalar(),
        }
    ).select(*summary.columns, "boards.*", "failed_checks")


def _read_or_error(read: Callable[[], DataFrame]) -> DataFrame | Exception:
    try:
        return read()
    except (AnalysisException, FileNotFoundError) as error:
        log.warning("A relation is missing: %s", error)
        return error


def open_relations(warehouse: Warehouse) -> Relations:
    """Map each of the four relation names to its DataFrame, or to the read error if it is missing."""
    return {
        name: _read_or_error(partial(warehouse.publish, name)) for name in RELATIONS
    }


class _StagedDashboard:
    """A dashboard document written to a staging directory next to the published one."""

    def __init__(self, warehouse: Warehouse, latest_metrics: DataFrame | None):
        document = dashboard.to_document(
            dashboard.sections(warehouse.publish("price_history"), latest_metrics)
        )
        self.schema = document.schema
        self._target = Folder(warehouse.spark, warehouse.dashboard)
        self._draft = Scratch(
            warehouse.spark, "dashboard", parent=f"{warehouse.dashboard}.staging"
        )
        write_table(document, self._draft.path, file_format="json")

    def publish(self) -> None:
        with self._draft:
            (part_file,) = self._draft.names("part-")
            self._draft.move_over(part_file, self._target, DASHBOARD_FILE)


def publish_dashboard(warehouse: Warehouse) -> DataFrame:
    """Atomically replace ``dashboard.json`` once the new file is complete, then read it back.

    If the daily mart is missing, the lists are empty. If the history is missing, the job fails.
    """
    latest_metrics = _read_or_error(
        lambda: warehouse.daily.published().read_last_part()
    )
    staged = _StagedDashboard(
        warehouse, None if isinstance(latest_metrics, Exception) else latest_metrics
    )
    staged.publish()
    return warehouse.spark.read.json(warehouse.dashboard, staged.schema)


@dataclass(frozen=True)
class Release:
    """Staged versions of both marts and the dashboard, fully written but not yet visible to readers."""

    daily: Version
    leaderboards: Version
    dashboard: _StagedDashboard

    def publish(self) -> None:
        """Publish each output atomically. If interrupted between outputs, the next release restores consistency."""
        for staged in (self.daily, self.leaderboards, self.dashboard):
            staged.publish()


def stage_release(warehouse: Warehouse, clock: Clock = utc_now) -> Release:
    """Stage a full rebuild of both marts and the dashboard without changing the published versions."""
    staged_daily = warehouse.daily.stage(
        build_stored_daily(warehouse.publish("staged_prices"))
    )
    staged_leaderboards, staged_dashboard = run_concurrently(
        warehouse.spark,
        lambda: warehouse.leaderboards.stage(
            leaderboards.top_performers(staged_daily.read_last_part(), clock())
        ),
        lambda: _StagedDashboard(warehouse, staged_daily.read_last_part()),
    )
    return Release(staged_daily, staged_leaderboards, staged_dashboard)


def published_figures(warehouse: Warehouse) -> DataFrame:
    """Eagerly compute a one-row summary of the published marts and dashboard."""
    daily_stats = warehouse.publish("daily_metrics").select(
        expr("count(*) as daily_rows"),
        expr("max(extract_date) as latest_date"),
        exact_sum("current_price", 8).alias("price_sum"),
    )
    leaderboard_stats = struct(
        expr("count(*) as board_rows"), exact_sum("metric_value", 4).alias("metric_sum")
    )
    document = warehouse.spark.read.json(
        warehouse.dashboard, "overview struct<last_update: string>"
    )
    summary = daily_stats.withColumns(
        {
            "boards": warehouse.publish("top_performers")
            .select(leaderboard_stats)
            .scalar(),
            "last_update": document.selectExpr(
                "try_cast(overview.last_update as timestamp_ntz)"
            ).scalar(),
        }
    )
    return to_local_relation(
        summary.select(*daily_stats.columns, "boards.*", "last_update")
    )


def check_warehouse(warehouse: Warehouse) -> DataFrame:
    """Build the check report for all four relations, tolerating missing ones."""
    return build_check_report(warehouse.spark, open_relations(warehouse))


def end_to_end(landing: str, warehouse: Warehouse, clock: Clock = utc_now) -> None:
    """Run the full pipeline on a folder of raw files: history, run reports, marts, data tests and dashboard."""
    backfill(landing, warehouse, clock)
    analytics_build(warehouse, clock)
    publish_dashboard(warehouse)
