"""Reload quarantined batches after their invalid records have been corrected."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from quotemill.functions.times import Clock, utc_now
from quotemill.jobs.ingest import load
from quotemill.operators.ranking import first_per_group
from quotemill.schemas import CORRECTION_SCHEMA, RECORD_POSITION_SCHEMA
from quotemill.sources.scratch import Scratch
from quotemill.sources.tables import collect_distinct_values
from quotemill.warehouse import Warehouse

_STORED_COLUMNS = ("id", "coin_id", "symbol", "name", "current_price", "last_updated")


def reload_corrected(
    corrections: DataFrame, warehouse: Warehouse, clock: Clock = utc_now
) -> None:
    """Apply the latest correction to each open quarantine record and reload the affected batches.

    A batch that now passes validation is loaded into the history and its entries are closed; otherwise the whole
    batch stays quarantined with its current violations. Unmatched or already applied corrections are ignored.
    """
    open_records = (
        warehouse.refused_records.read()
        .filter("is_open")
        .selectExpr(*CORRECTION_SCHEMA)
    )
    applied_ids = open_records.selectExpr(
        *RECORD_POSITION_SCHEMA, "correction_id as applied_id"
    )
    new_corrections = corrections.join(
        applied_ids, list(RECORD_POSITION_SCHEMA)
    ).filter("applied_id is null or correction_id > applied_id")
    with Scratch(warehouse.spark, "corrections") as scratch:
        latest = scratch.keep(
            first_per_group(
                new_corrections.selectExpr(*CORRECTION_SCHEMA),
                list(RECORD_POSITION_SCHEMA),
                "correction_id desc",
            )
        )
        if not latest.isEmpty():
            unchanged = open_records.join(latest, "batch_id", "semi").join(
                latest, list(RECORD_POSITION_SCHEMA), "anti"
            )
            load(latest.unionByName(unchanged), warehouse, clock)


def quarantine_report(warehouse: Warehouse) -> DataFrame:
    """Report every record ever rejected as ``loaded`` (with stored values), ``faulty`` or ``held`` with its batch."""
    entries = warehouse.refused_records.read()
    history_rows = warehouse.history.batches(
        collect_distinct_values(entries.filter("not is_open"), "batch_day")
    )
    violations_sql = (
        "transform(map_entries(violations), fault -> fault.key || ':' || fault.value)"
    )
    with_status = entries.selectExpr(
        *RECORD_POSITION_SCHEMA,
        "correction_id",
        "case when not is_open then 'loaded' when violations is null then 'held' else 'faulty' end as status",
        f"if(is_open, array_join(sort_array({violations_sql}), ','), null) as open_violations",
    )
    loaded = history_rows.select(
        *RECORD_POSITION_SCHEMA, *_STORED_COLUMNS, lit("loaded").alias("status")
    )
    return with_status.join(loaded, [*RECORD_POSITION_SCHEMA, "status"], "left").select(
        *with_status.columns, *_STORED_COLUMNS
    )
