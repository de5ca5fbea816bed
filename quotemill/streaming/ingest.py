"""Exactly-once ingestion of new snapshot files into the history table."""

from pyspark.sql import DataFrame

from quotemill.functions.times import Clock, utc_now, timestamp_ntz_literal
from quotemill.ingest.load import FILE_KEY, assign_ids, conform, split_rejected
from quotemill.ingest.transform import transform
from quotemill.schemas import RECORD_POSITION_SCHEMA
from quotemill.session import run_concurrently
from quotemill.sources.landing import PAGE_KEY, get_batch_days
from quotemill.sources.scratch import Scratch
from quotemill.sources.tables import write_table
from quotemill.streaming.running import StreamJob
from quotemill.warehouse import Warehouse


def ingest_files(
    files: DataFrame, warehouse: Warehouse, clock: Clock = utc_now
) -> StreamJob:
    """Ingest a stream of landing files, such as the one returned by ``watch_landing``.

    Pages of the same batch can arrive days apart, so each file is accepted or rejected independently.
    Pages already loaded by a backfill are skipped. Accepted and quarantined rows are written to
    directories keyed by micro-batch ID, so replays are idempotent.
    """
    history = warehouse.history
    history.create()

    def process_micro_batch(micro_batch: DataFrame, micro_batch_id: int) -> None:
        def append_new_pages(accepted: DataFrame, scratch: Scratch) -> None:
            existing = history.batches(
                get_batch_days(accepted) if history.ledger.latest().parts else []
            )
            new_rows = accepted.join(
                existing.select(*PAGE_KEY).distinct(), PAGE_KEY, "anti"
            )
            with_ids = assign_ids(new_rows, history.last_id(), scratch)
            history.append(
                with_ids.withColumn("created_at", timestamp_ntz_literal(clock())),
                f"files-{micro_batch_id}",
            )

        def quarantine(rows: DataFrame, category: str) -> None:
            write_table(
                rows.hint("rebalance"),
                f"{warehouse.stream_quarantine}/{category}/arrival={micro_batch_id}",
            )

        with Scratch(warehouse.spark, "arrival") as scratch:
            transformed = transform(micro_batch).kept_in(scratch)
            conformed = scratch.keep(
                conform(
                    transformed.records.dropDuplicates(list(RECORD_POSITION_SCHEMA))
                )
            )
            accepted, rejected = split_rejected(conformed, FILE_KEY, scratch)
            run_concurrently(
                warehouse.spark,
                lambda: append_new_pages(accepted, scratch),
                lambda: quarantine(transformed.unreadable_files, "files"),
                lambda: quarantine(transformed.rejected, "records"),
                lambda: quarantine(rejected, "refused"),
            )

    return StreamJob(
        files,
        process_micro_batch,
        f"{warehouse.checkpoints}/ingest",
        history.deliveries,
    )
