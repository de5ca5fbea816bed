"""Data quality audits of the source's HTTP responses, files, schema and numeric values."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, when

from quotemill.functions.json_values import is_empty, json_type, to_number
from quotemill.ingest.snapshots import extract_fields, parse_bodies, snapshot_elements
from quotemill.schemas import INTEGER_COLUMNS, NUMBER_COLUMNS, SOURCE_KEYS


def fetch_reliability(request_log: DataFrame) -> DataFrame:
    """Aggregate request counts, retry counts and latency by day and outcome."""
    responses = parse_bodies(
        request_log.withColumn("body", expr("if(http_status < 400, body, null)"))
    )
    outcome_sql = """
        case
            when http_status is null then 'timeout'
            when http_status = 429 then 'rate_limited'
            when http_status >= 400 then 'http_error'
            when elements is null then 'bad_body'
            else 'ok'
        end as outcome"""
    return responses.groupBy(
        expr("to_date(requested_at) as request_date"), expr(outcome_sql)
    ).agg(
        expr("count(*) as requests"),
        expr("count_if(attempt > 1) as retries"),
        expr("count(distinct batch_id) as runs"),
        expr("avg(elapsed_ms) as avg_elapsed_ms"),
        expr("max(elapsed_ms) as max_elapsed_ms"),
    )


def file_audit(files: DataFrame) -> DataFrame:
    """Return each file's parse status and its counts of elements, objects and distinct coins."""
    objects_sql = "array_compact(transform(elements, element -> try_cast(element as struct<id: variant>)))"
    coin_ids_sql = "transform(filter(objects.id, id -> schema_of_variant(id) = 'STRING'), id -> string(id))"
    return (
        parse_bodies(files)
        .selectExpr("*", f"{objects_sql} as objects")
        .selectExpr(
            "file_name",
            "batch_id",
            "page",
            "status",
            "bigint(array_size(elements)) as elements",
            "bigint(array_size(objects)) as objects",
            f"bigint(array_size(array_distinct({coin_ids_sql}))) as distinct_coins",
        )
    )


def coerced_numbers(files: DataFrame) -> DataFrame:
    """Return the raw ``value``, coerced value and ``outcome`` for each object and numeric field.

    Integer fields populate ``whole_number`` and the others ``number``, because a double cannot hold every bigint.
    """
    keys = [SOURCE_KEYS[name] for name in NUMBER_COLUMNS]
    objects = snapshot_elements(files).withColumn(
        "raw", extract_fields("element", keys)
    )
    field_structs = ", ".join(
        f"named_struct('field', '{key}', 'value', raw.{key})" for key in keys
    )
    values = objects.selectExpr(
        "batch_id",
        "page",
        "pos",
        f"inline(if(raw is null, null, array({field_structs})))",
    )

    is_integer = col("field").isin(INTEGER_COLUMNS)
    typed = values.withColumns(
        {
            "kind": json_type("value"),
            "number": when(~is_integer, to_number("value")),
            "whole_number": when(is_integer, to_number("value", integer=True)),
        }
    )
    is_null_result = expr("number is null and whole_number is null")
    has_fraction = expr(
        "try_cast(value as double) % 1 <> 0 or try_cast(value as decimal(38,19)) % 1 <> 0"
    )
    outcome = (
        when(expr("kind is null"), "absent")
        .when(expr("kind = 'null'"), "null")
        .when(expr("kind = 'number' and try_cast(value as double) = 0"), "zero_nulled")
        .when(
            is_null_result,
            when(is_empty("value"), "empty_nulled").otherwise("unconvertible"),
        )
        .when(expr("kind <> 'number'"), "converted")
        .when(is_integer & has_fraction, "truncated")
        .otherwise("number")
    )
    return typed.withColumn("outcome", outcome).drop("kind")


def coercion_audit(files: DataFrame) -> DataFrame:
    """Count objects by numeric field and coercion outcome, such as a numeric zero coerced to null."""
    return (
        coerced_numbers(files)
        .groupBy("field", "outcome")
        .agg(expr("count(*) as records"))
    )


def schema_drift(files: DataFrame) -> DataFrame:
    """Report the frequency and batch range of each top-level key and JSON type, and whether the key is loaded."""
    entries = snapshot_elements(files).selectExpr(
        "batch_id",
        "explode(try_cast(element as map<string, variant>)) as (field, value)",
    )
    batch_counts = entries.groupBy(
        "field", json_type("value").alias("json_type"), "batch_id"
    ).count()
    return batch_counts.groupBy("field", "json_type").agg(
        expr("sum(count) as records"),
        expr("count(*) as batches"),
        expr("min(batch_id) as first_batch"),
        expr("max(batch_id) as last_batch"),
        col("field").isin(*SOURCE_KEYS.values()).alias("is_loaded"),
    )
