"""Jobs that deduplicate the history table and reconcile exports against it."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, lit

from quotemill.marts.quality import find_duplicate_values
from quotemill.schemas import HISTORY_SCHEMA
from quotemill.session import run_concurrently
from quotemill.sources.scratch import Scratch, broadcast_if_small, materialize
from quotemill.sources.tables import write_and_read_table, write_new_table

_OBSERVATION_KEY = ["coin_id", "extraction_timestamp"]
_COMPARED_COLUMNS = sorted(name for name in HISTORY_SCHEMA if name != "id")


def _has_conflicting_values(column: str) -> str:
    """Return a SQL aggregate that checks whether ``column`` varies within a group, counting null as a value."""
    return (
        f"(count({column}) not in (0, count(*)) or not min({column}) <=> max({column}))"
    )


def find_duplicate_observations(history: DataFrame) -> DataFrame:
    """Return each duplicated (coin, timestamp) key with its row count, price revision flag and highest id."""
    observations = history.filter("extraction_timestamp is not null").groupBy(
        *_OBSERVATION_KEY
    )
    key_stats = observations.agg(
        expr("count(*) as copies"),
        expr(f"{_has_conflicting_values('current_price')} as price_revised"),
        expr("max(id) as kept_id"),
    )
    return key_stats.filter("copies > 1")


def deduplicate_history(
    history: DataFrame, repaired_path: str, audit_path: str
) -> DataFrame:
    """Write and return the history deduplicated by coin and timestamp, saving removed rows for audit.

    Only keys, ids and prices are shuffled to find duplicates. A small set of duplicates is
    broadcast to avoid shuffling the full rows. Both paths must be new or empty.
    """
    history = history.drop("copies", "price_revised")
    with Scratch(history.sparkSession, "copies") as scratch:
        duplicates = broadcast_if_small(
            scratch.keep(find_duplicate_observations(history))
        )
        deduplicated = history.join(duplicates, _OBSERVATION_KEY, "left").filter(
            "id = coalesce(kept_id, id)"
        )
        deduplicated = deduplicated.selectExpr(
            *history.columns,
            "coalesce(copies, 1) as copies",
            "price_revised is true as price_revised",
        )
        removed = (
            history.join(duplicates, _OBSERVATION_KEY)
            .filter("id <> kept_id")
            .selectExpr(*history.columns, "kept_id")
        )
        repaired, _ = run_concurrently(
            history.sparkSession,
            lambda: write_and_read_table(deduplicated, repaired_path),
            lambda: write_new_table(removed, audit_path),
        )
    return repaired


def _summarize_by_id(export: DataFrame) -> DataFrame:
    """Return one row per id, with each column's value and a ``mixed`` flag for conflicting values.

    Only duplicated ids are aggregated, and map-side aggregation keeps the shuffle small even for frequent ids.
    """
    rows = export.filter("id is not null")
    duplicate_ids = broadcast_if_small(
        materialize(find_duplicate_values(rows, "id"), "repeats")
    )
    unique_rows = rows.join(duplicate_ids, "id", "anti").selectExpr(
        "id",
        "1L as export_rows",
        *(
            f"struct({name} as value, false as mixed) as _{name}"
            for name in _COMPARED_COLUMNS
        ),
    )
    agg_exprs = (
        expr(f"struct(min({name}) as value, {_has_conflicting_values(name)} as mixed)")
        for name in _COMPARED_COLUMNS
    )
    return unique_rows.union(
        rows.join(duplicate_ids, "id", "semi").groupBy("id").agg(count("*"), *agg_exprs)
    )


def reconcile_export(history: DataFrame, export: DataFrame) -> DataFrame:
    """Return the ids that are ``missing``, ``unknown``, ``changed`` or ``repeated`` in an export of the history.

    Full history rows are read only within the export's id range; finding missing ids scans just two columns.
    """
    min_id, max_id, *time_range = export.selectExpr(
        "min(id)", "max(id)", "string(min(created_at))", "string(max(created_at))"
    ).first()
    in_time_range = col("created_at").between(
        *(lit(bound).cast("timestamp_ntz") for bound in time_range)
    )
    missing = history.filter(in_time_range).join(
        export.select("id").distinct(), "id", "anti"
    )

    source_rows = history.filter(col("id").between(min_id, max_id)).selectExpr(
        "*", "true as known"
    )
    diff_sql = ", ".join(
        f"if(_{name}.mixed or not _{name}.value <=> {name}, '{name}', null)"
        for name in _COMPARED_COLUMNS
    )
    finding_sql = """
        case
            when known is null then 'unknown'
            when changed_columns is not null then 'changed'
            when export_rows > 1 then 'repeated'
        end as finding"""
    return (
        _summarize_by_id(export)
        .join(source_rows, "id", "left")
        .selectExpr(
            "*",
            f"if(known, nullif(concat_ws(',', {diff_sql}), ''), null) as changed_columns",
        )
        .selectExpr("id", finding_sql, "export_rows", "changed_columns")
        .filter("finding is not null")
        .union(missing.selectExpr("id", "'missing'", "0", "null"))
    )
