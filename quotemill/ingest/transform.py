"""Transform raw snapshot files into flat, typed coin records, skipping invalid records individually."""

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, upper, when

from quotemill.functions.json_values import is_missing, string_value, to_number
from quotemill.functions.times import batch_time
from quotemill.ingest.snapshots import IS_UNREADABLE, extract_fields, snapshot_elements
from quotemill.schemas import (
    INTEGER_COLUMNS,
    NUMBER_COLUMNS,
    RECORD_POSITION_SCHEMA,
    PROCESSED_SCHEMA,
    REQUIRED_KEYS,
    SOURCE_KEYS,
)
from quotemill.session import default_settings
from quotemill.sources.scratch import Scratch

# Whole-stage codegen fuses the conversions into a method over the JVM's 8,000-byte JIT limit, which runs interpreted.
_CODEGEN_CONF = {"spark.sql.codegen.hugeMethodLimit": "8000"}


@dataclass(frozen=True)
class Transformed:
    """Transformation results for every element of every file. The properties are views of ``outcomes``."""

    outcomes: DataFrame

    def kept_in(self, scratch: Scratch) -> "Transformed":
        """Materialize the results so that callers using several views parse the files only once."""
        with default_settings(self.outcomes.sparkSession, _CODEGEN_CONF):
            return Transformed(scratch.keep(self.outcomes))

    @property
    def records(self) -> DataFrame:
        """The valid records, with an extraction timestamp parsed from ``batch_id``."""
        return self.outcomes.filter("pos is not null and reason is null").selectExpr(
            *PROCESSED_SCHEMA
        )

    @property
    def rejected(self) -> DataFrame:
        """The skipped elements, each with its rejection reason and JSON text."""
        return self.outcomes.filter("reason is not null").selectExpr(
            *RECORD_POSITION_SCHEMA,
            "coalesce(named_coin, 'unknown') as coin_id",
            "reason",
            "element_json",
        )

    @property
    def unreadable_files(self) -> DataFrame:
        """The files that do not contain a JSON array, with their raw body."""
        return self.outcomes.filter(IS_UNREADABLE).selectExpr(
            "file_name", "batch_id", "page", "status", "body"
        )

    @property
    def batch_counts(self) -> DataFrame:
        """File and record counts per batch. Every extracted record is either transformed or rejected."""
        return self.outcomes.groupBy("batch_id").agg(
            expr("count_if(coalesce(pos, 0) = 0) as files"),
            expr(f"count_if({IS_UNREADABLE}) as bad_files"),
            expr("count(pos) as records_extracted"),
            expr("count(pos) - count(reason) as records_transformed"),
            expr("count(reason) as records_rejected"),
        )


def _parse_field(name: str, zero_as_null: bool) -> Column:
    value = f"raw.{SOURCE_KEYS[name]}"
    if name in NUMBER_COLUMNS:
        return to_number(value, name in INTEGER_COLUMNS, zero_as_null)
    return upper(string_value(value)) if name == "symbol" else expr(f"string({value})")


def _skip_reason() -> Column:
    """Return an element's rejection reason, or null if it is valid."""
    cast_failures = (
        expr(f"{name} is null") & ~is_missing(f"raw.{SOURCE_KEYS[name]}")
        for name in NUMBER_COLUMNS
    )
    return (
        when(expr("pos is null"), None)
        .when(expr("raw is null"), "not_object")
        .when(
            expr(" or ".join(f"raw.{key} is null" for key in REQUIRED_KEYS)),
            "missing_key",
        )
        .when(expr("symbol is null"), "bad_symbol")
        .when(reduce(or_, cast_failures), "bad_number")
    )


def transform(files: DataFrame, zero_as_null: bool = True) -> Transformed:
    """Transform ``(file_name, batch_id, page, body)`` rows, without a shuffle."""
    timestamped = files.select(
        "file_name",
        "batch_id",
        "page",
        "body",
        batch_time("batch_id").alias("extraction_timestamp"),
    )
    elements = snapshot_elements(timestamped).withColumn(
        "raw", extract_fields("element", SOURCE_KEYS.values())
    )
    parsed = elements.withColumns(
        {name: _parse_field(name, zero_as_null) for name in SOURCE_KEYS}
    )
    validated = parsed.withColumns(
        {"reason": _skip_reason(), "named_coin": string_value("raw.id")}
    )
    outcome_columns = [
        *PROCESSED_SCHEMA,
        "file_name",
        "status",
        "body",
        "reason",
        "if(reason is null, null, named_coin) as named_coin",
        "if(reason is null, null, to_json(element)) as element_json",
    ]
    # The generator blocks predicate pushdown, which would re-evaluate every conversion that a filter references.
    return Transformed(
        validated.selectExpr(f"inline(array(struct({', '.join(outcome_columns)})))")
    )
