"""Validate processed records, cast them to the history schema and assign ids."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from quotemill.functions.decimals import to_decimal
from quotemill.functions.times import parse_time
from quotemill.schemas import (
    INTEGER_COLUMNS,
    LABEL_MAX_LENGTHS,
    OBSERVATION_SCHEMA,
    RECORD_POSITION_SCHEMA,
    PROCESSED_SCHEMA,
    TIME_COLUMNS,
)
from quotemill.sources.scratch import Scratch, broadcast_if_small

# Rejection scope: one violation rejects every record with the same key.
BATCH_KEY = ("batch_id",)
FILE_KEY = ("batch_id", "page")

# A rejected record's original values, its own violations (if any) and the correction it came from.
REJECTED_SCHEMA = {
    **PROCESSED_SCHEMA,
    "violations": "map<string,string>",
    "correction_id": "bigint",
}

# Number of ids reserved per batch, computed from the ``batch_extent`` columns.
BLOCK_SIZE = "_pages * _places"


def _cast_to_stored_type(name: str, source_type: str) -> Column:
    """Cast a column to its stored type, returning null where the cast fails."""
    if source_type == OBSERVATION_SCHEMA[name]:
        return expr(name)
    if name in TIME_COLUMNS:
        return parse_time(name)
    if name in INTEGER_COLUMNS:
        return expr(f"try_cast({name} as {OBSERVATION_SCHEMA[name]})")
    return to_decimal(name, OBSERVATION_SCHEMA[name])


def _violation_sql(name: str) -> str:
    if name in LABEL_MAX_LENGTHS:
        return f"case when {name} is null then 'null' when length({name}) > {LABEL_MAX_LENGTHS[name]} then 'too_long' end"
    violation_type = "bad_timestamp" if name in TIME_COLUMNS else "overflow"
    return f"if({name} is not null and stored_{name} is null, '{violation_type}', null)"


def conform(records: DataFrame) -> DataFrame:
    """Cast processed records to the history schema and flag constraint violations.

    A record with a null or overlong label, a numeric overflow or an invalid timestamp gets
    ``violations``, a map from column to violation type; for all others ``is_valid`` is true. ``given``
    holds the original values and the record's ``correction_id``, if any.
    """
    source_types = dict(records.dtypes)
    typed = records.withColumns(
        {
            f"stored_{name}": _cast_to_stored_type(name, source_types[name])
            for name in OBSERVATION_SCHEMA
        }
    )
    validated = typed.selectExpr(
        "*", *(f"{_violation_sql(name)} as fault_{name}" for name in OBSERVATION_SCHEMA)
    )
    is_valid = " and ".join(f"fault_{name} is null" for name in OBSERVATION_SCHEMA)
    violations_sql = ", ".join(
        f"'{name}:' || fault_{name}" for name in OBSERVATION_SCHEMA
    )
    original_values_sql = ", ".join(
        f"cast({name} as {PROCESSED_SCHEMA[name]}) as {name}"
        for name in OBSERVATION_SCHEMA
    )
    correction_id_sql = (
        "correction_id"
        if "correction_id" in source_types
        else "bigint(null) as correction_id"
    )
    return validated.selectExpr(
        *RECORD_POSITION_SCHEMA,
        *(f"stored_{name} as {name}" for name in OBSERVATION_SCHEMA),
        f"{is_valid} as is_valid",
        f"if({is_valid}, null, str_to_map(concat_ws(',', {violations_sql}))) as violations",
        f"struct({original_values_sql}, {correction_id_sql}) as given",
    )


def as_rejected(conformed: DataFrame) -> DataFrame:
    """Project conformed records to ``REJECTED_SCHEMA``."""
    return conformed.selectExpr(
        *RECORD_POSITION_SCHEMA, "given.*", "violations"
    ).selectExpr(*REJECTED_SCHEMA)


def list_violations(conformed: DataFrame) -> DataFrame:
    """Return one row per record and invalid column, with duplicates removed."""
    violations = conformed.selectExpr(
        *RECORD_POSITION_SCHEMA, "explode_outer(violations) as (column_name, violation)"
    )
    return violations.filter("column_name is not null").distinct()


def split_rejected(
    conformed: DataFrame, rejection_key: Sequence[str], scratch: Scratch
) -> tuple[DataFrame, DataFrame]:
    """Split records into accepted and rejected DataFrames, the latter in ``REJECTED_SCHEMA``.

    ``rejection_key`` is ``BATCH_KEY`` or ``FILE_KEY``.
    """
    rejected_keys = broadcast_if_small(
        scratch.keep(conformed.filter("not is_valid").select(*rejection_key).distinct())
    )
    accepted, rejected = (
        conformed.join(rejected_keys, list(rejection_key), how)
        for how in ("anti", "semi")
    )
    return accepted.select(*RECORD_POSITION_SCHEMA, *OBSERVATION_SCHEMA), as_rejected(
        rejected
    )


def batch_extent() -> list[Column]:
    """Return aggregate expressions for a batch's page and position ranges."""
    return [
        expr("bigint(min(page)) as _first_page"),
        expr("bigint(min(pos)) as _first_pos"),
        expr("bigint(max(page)) - min(page) + 1 as _pages"),
        expr("bigint(max(pos)) - min(pos) + 1 as _places"),
    ]


def with_ids(
    records: DataFrame, extents: DataFrame, last_id: int, *batch_columns: str
) -> DataFrame:
    """Return the records of the batches in ``extents``, adding an ``id`` and their batch's ``batch_columns``.

    Each batch reserves an id block above ``last_id`` that covers all its pages and positions, and a record's
    id is computed from its position. Records need no sort or row numbering, so even a very large
    batch is distributed across the cluster, and ids are deterministic across task retries.
    """
    block_end_sql = f"sum({BLOCK_SIZE}) over (order by batch_id) as _end"
    blocks = extents.coalesce(1).selectExpr(
        "batch_id",
        "_first_page",
        "_first_pos",
        "_pages",
        "_places",
        block_end_sql,
        *batch_columns,
    )
    offset_sql = "_end + (page - _first_page - _pages) * _places + pos - _first_pos"
    return records.join(blocks, "batch_id").selectExpr(
        *records.columns, *batch_columns, f"{last_id} + 1L + ({offset_sql}) as id"
    )


def assign_ids(records: DataFrame, last_id: int, scratch: Scratch) -> DataFrame:
    """Add an ``id`` above ``last_id`` that increases with ``(batch_id, page, pos)``, which must be unique."""
    return with_ids(
        records, scratch.keep(records.groupBy("batch_id").agg(*batch_extent())), last_id
    )
