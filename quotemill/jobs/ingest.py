"""Ingestion jobs for the history table: extract, transform, load, the hourly pipeline and the backfill.

Each job processes any number of runs at once, and a failure in one run does not affect the others.
"""

from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_xor, coalesce, col, expr, lit, when

from quotemill.functions.times import Clock, batch_day, utc_now, timestamp_ntz_literal
from quotemill.ingest.extract import fetch_pages, run_outcomes, with_record_counts
from quotemill.ingest.load import as_rejected, batch_extent, conform
from quotemill.ingest.transform import Transformed, transform
from quotemill.schemas import OBSERVATION_SCHEMA, RECORD_POSITION_SCHEMA
from quotemill.session import run_concurrently
from quotemill.sources.endpoint import Endpoint
from quotemill.sources.history import record_checksum
from quotemill.sources.landing import (
    PAGE_KEY,
    write_landing,
    find_landed_files,
    read_landed_days,
    read_landing,
)
from quotemill.sources.merged import MergedTable, Version
from quotemill.sources.scratch import Scratch
from quotemill.sources.tables import to_local_relation, join_by_batch, write_batches
from quotemill.warehouse import Warehouse

# Schema of a run's JSON report.
RUN_REPORT = {
    "batch_id": "string",
    "pipeline_execution_time": "timestamp_ntz",
    "extraction": "struct<records_extracted: bigint, extraction_time: string>",
    "transformation": "struct<records_transformed: bigint, processing_time: string>",
    "loading": "struct<records_loaded: bigint, total_records_in_db: bigint, load_timestamp: timestamp_ntz>",
}


@dataclass(frozen=True)
class LoadReport:
    """Load metrics. ``batches`` has ``records_loaded``, ``replaced`` and ``load_timestamp`` per accepted batch."""

    loaded_records: int
    total_records_in_db: int
    batches: DataFrame = field(repr=False)


def extract(
    pages: DataFrame,
    endpoint: Endpoint,
    landing_path: str,
    retry_delay_seconds: float = 0,
) -> DataFrame:
    """Fetch ``pages``, write complete runs to the landing zone and return one row per run.

    Landed files serve as an audit trail, so existing pages are never refetched or overwritten.
    """
    with Scratch(pages.sparkSession, "extract") as scratch:
        landed_files = find_landed_files(pages, landing_path)
        missing_pages = pages.join(landed_files, PAGE_KEY, "anti")
        fetched = fetch_pages(
            missing_pages, endpoint, scratch, retry_delay_seconds=retry_delay_seconds
        )
        runs = to_local_relation(
            run_outcomes(
                fetched.drop("attempt").union(with_record_counts(landed_files))
            )
        )
        write_landing(
            fetched.filter("body is not null").filter(_has_landed(runs)), landing_path
        )
    return runs


def _has_landed(runs: DataFrame) -> Column:
    return col("batch_id").isin(
        [run.batch_id for run in runs.filter("status = 'landed'").collect()]
    )


def write_transformed(transformed: Transformed, warehouse: Warehouse) -> None:
    """Write each batch's processed records as JSON, and quarantine unreadable files and rejected records."""
    run_concurrently(
        warehouse.spark,
        lambda: write_batches(transformed.records, warehouse.processed, "json"),
        lambda: write_batches(transformed.rejected, warehouse.rejected_records),
        lambda: write_batches(transformed.unreadable_files, warehouse.unreadable_files),
    )


def _collect_batch_days(batches: DataFrame) -> set[str]:
    """Collect the distinct batch days from a local relation (see ``to_local_relation``)."""
    return {day for (day,) in batches.select(batch_day("batch_id")).collect()}


def load(
    records: DataFrame,
    warehouse: Warehouse,
    clock: Clock = utc_now,
    lenient: bool = False,
    empty_batches: DataFrame | None = None,
) -> LoadReport:
    """Deduplicate processed records by source position, validate them and store the accepted ones.

    A single violation rejects the whole batch, or only the invalid record if ``lenient`` is set. Rejected
    records are quarantined with their violations, and the batch's previous quarantine entries are closed.
    Loading is idempotent: an unchanged batch is skipped, and a changed batch replaces its previous load.
    The same applies to ``empty_batches``, which lists the runs that had no records.
    """
    spark = warehouse.spark
    history = warehouse.history
    history.create()
    with Scratch(spark, "load") as scratch:
        validated = conform(records.dropDuplicates(list(RECORD_POSITION_SCHEMA)))
        conformed, _ = run_concurrently(
            spark, lambda: scratch.keep(validated), history.last_id
        )
        batches = conformed.groupBy("batch_id").agg(
            expr("count_if(is_valid) as records"),
            expr("count_if(not is_valid) as faulty"),
            bit_xor(when(col("is_valid"), record_checksum())).alias("checksum"),
            *batch_extent(),
        )
        if empty_batches is not None:
            empty_counts = empty_batches.selectExpr(
                "batch_id", "0L as records", "0L as faulty"
            )
            batches = batches.unionByName(empty_counts, allowMissingColumns=True)
        batches = to_local_relation(batches)

        valid_records = conformed.filter("is_valid").select(
            *RECORD_POSITION_SCHEMA, *OBSERVATION_SCHEMA
        )
        accepted_batches = batches if lenient else batches.filter("faulty = 0")
        stored, quarantine = run_concurrently(
            spark,
            lambda: history.store_batches(valid_records, accepted_batches, clock()),
            lambda: _stage_quarantine(
                warehouse.refused_records, conformed, batches, lenient
            ),
        )
        quarantine.publish()
    loaded = stored.selectExpr(
        "batch_id",
        "records as records_loaded",
        "replaced",
        "stored_at as load_timestamp",
    )
    return LoadReport(
        sum(batch.records for batch in accepted_batches.collect()),
        history.row_count(),
        loaded,
    )


def _stage_quarantine(
    table: MergedTable, conformed: DataFrame, batches: DataFrame, lenient: bool
) -> Version:
    """Stage a quarantine version that upserts rejected records and closes the batches' other entries."""
    current = table.latest()
    days = _collect_batch_days(batches)
    invalid_batches = batches.filter("faulty > 0")
    if not _collect_batch_days(invalid_batches) and current.parts.keys().isdisjoint(
        table.part_names(days)
    ):
        return current.successor()
    rejected = (
        conformed.filter("not is_valid")
        if lenient
        else conformed.join(invalid_batches, "batch_id", "semi")
    )
    corrections = conformed.selectExpr(
        *RECORD_POSITION_SCHEMA, "given.correction_id as mended_by"
    ).filter("mended_by is not null")
    existing_entries = (
        current.read(days)
        .join(rejected, list(RECORD_POSITION_SCHEMA), "anti")
        .join(batches.selectExpr("batch_id", "true as reloaded"), "batch_id", "left")
        .join(corrections, list(RECORD_POSITION_SCHEMA), "left")
        .withColumn("is_open", expr("is_open and reloaded is null"))
        .withColumn("correction_id", coalesce("mended_by", "correction_id"))
    )
    new_entries = as_rejected(rejected).withColumns(
        {"is_open": lit(True), "batch_day": batch_day("batch_id")}
    )
    return table.stage(
        new_entries.union(existing_entries.select(*new_entries.columns)), days
    )


def load_outcomes(warehouse: Warehouse) -> DataFrame:
    """Summarize loaded records and open quarantine entries per batch, based on the stored tables."""
    loaded = warehouse.history.batches().selectExpr(
        "batch_id", "true as loaded", "current_price", "last_updated"
    )
    quarantined = warehouse.refused_records.read().filter("is_open")
    return (
        loaded.unionByName(
            quarantined.selectExpr("batch_id", "false as loaded"),
            allowMissingColumns=True,
        )
        .groupBy("batch_id")
        .agg(
            expr("count(*) as records"),
            expr("count_if(loaded) as loaded"),
            expr("count_if(not loaded) as quarantined"),
            expr("sum(cast(current_price as decimal(38,8))) as price_sum"),
            expr("max(last_updated) as newest_quote"),
        )
    )


def _transform_and_load(
    files: DataFrame, warehouse: Warehouse, clock: Clock
) -> tuple[DataFrame, LoadReport]:
    """Parse the files once, run all downstream steps and return the per-batch counts and the load report."""

    def count_and_load() -> tuple[DataFrame, LoadReport]:
        counts = to_local_relation(transformed.batch_counts)
        empty_batches = counts.filter("bad_files = 0 and records_transformed = 0")
        return counts, load(
            transformed.records, warehouse, clock, empty_batches=empty_batches
        )

    with Scratch(warehouse.spark, "ingest") as scratch:
        transformed = transform(files).kept_in(scratch)
        return run_concurrently(
            warehouse.spark,
            count_and_load,
            lambda: write_transformed(transformed, warehouse),
        )[0]


def _reconcile(counts: DataFrame, report: LoadReport) -> DataFrame:
    """Add each batch's load metrics and the running history row count, as if batches were loaded sequentially.

    Running counts are computed backwards from the final total, so a replay reports the same values as the first run.
    """
    batches = join_by_batch(counts, report.batches).fillna(0)
    rows_added_later = "sum(records_loaded - replaced) over (order by batch_id desc) - (records_loaded - replaced)"
    return to_local_relation(
        batches.selectExpr(
            *counts.columns,
            "records_loaded = 0 and records_transformed > 0 as refused",
            "records_loaded",
            f"{report.total_records_in_db} - ({rows_added_later}) as total_records_in_db",
            "load_timestamp",
        )
    )


def run_reports(batches: DataFrame, execution_time: datetime) -> DataFrame:
    """Build a nested report for each batch, with one struct per ingestion step."""
    return batches.select(
        "batch_id",
        timestamp_ntz_literal(execution_time).alias("pipeline_execution_time"),
        expr("struct(records_extracted, batch_id as extraction_time) as extraction"),
        expr(
            "struct(records_transformed, batch_id as processing_time) as transformation"
        ),
        expr("struct(records_loaded, total_records_in_db, load_timestamp) as loading"),
    )


def hourly_ingest(
    pages: DataFrame,
    endpoint: Endpoint,
    warehouse: Warehouse,
    clock: Clock = utc_now,
    retry_delay_seconds: float = 0,
) -> DataFrame:
    """Extract, transform and load the runs in ``pages``, and write a report for each loaded run.

    Returns one row per run, with its counts and the status ``loaded``, ``load_refused`` or ``extract_failed``.
    """
    runs = extract(pages, endpoint, warehouse.landing, retry_delay_seconds)
    files = read_landed_days(
        warehouse.spark, warehouse.landing, _collect_batch_days(runs)
    ).filter(_has_landed(runs))
    counts, report = _transform_and_load(files, warehouse, clock)

    counts = join_by_batch(runs.select("batch_id", "status"), counts)
    status_sql = "case when status = 'failed' then 'extract_failed' when refused then 'load_refused' else 'loaded' end"
    loaded_at = when(
        expr("status = 'loaded'"),
        coalesce("load_timestamp", timestamp_ntz_literal(clock())),
    )
    batches = (
        _reconcile(counts, report)
        .withColumn("status", expr(status_sql))
        .withColumn("load_timestamp", loaded_at)
    )
    write_batches(
        run_reports(batches.filter("status = 'loaded'"), clock()),
        warehouse.run_reports,
        "json",
    )
    return batches.drop("files", "bad_files", "records_rejected", "refused")


def load_files(
    files: DataFrame, warehouse: Warehouse, clock: Clock = utc_now
) -> DataFrame:
    """Transform and load raw files, write a report per batch and return the per-batch reconciliation counts."""
    counts, report = _transform_and_load(files, warehouse, clock)
    batches = _reconcile(counts, report)
    write_batches(run_reports(batches, clock()), warehouse.run_reports, "json")
    return batches.drop("load_timestamp")


def backfill(
    landing_path: str, warehouse: Warehouse, clock: Clock = utc_now
) -> DataFrame:
    """Run ``load_files`` on all files in ``landing_path``."""
    return load_files(read_landing(warehouse.spark, landing_path), warehouse, clock)
