"""Parse snapshot bodies into their JSON elements."""

from collections.abc import Iterable
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, expr

from quotemill.ingest.oversized import reparse_json

IS_UNREADABLE = "status in ('invalid_json', 'not_array')"


def _reparse_bodies(bodies: pa.Array) -> pa.Array:
    results = [
        None if body is None else reparse_json(body.decode(errors="replace"))
        for body in bodies.to_pylist()
    ]
    return pa.array(
        results, pa.struct({"valid": pa.bool_(), "elements": pa.list_(pa.string())})
    )


def parse_bodies(files: DataFrame) -> DataFrame:
    """Parse ``body``, adding ``elements`` (null unless it is a JSON array) and a parse ``status``.

    The status is ``ok``, ``empty``, ``not_array`` or ``invalid_json``. If an object has duplicate
    keys, the last value is used.

    Spark's parser ignores trailing content after the first JSON value. To detect it, the body is
    wrapped in an array with a random sentinel as the second item. The sentinel is found there only
    if the body is exactly one value. Only bodies that fail this check use the Python fallback parser.
    """
    sentinel = uuid4().hex
    parsed = files.selectExpr(
        "*", f"""try_parse_json('[' || body || ',"{sentinel}"]') as _pair"""
    )
    validated = parsed.selectExpr(
        "*", f"try_variant_get(_pair, '$[1]', 'string') <=> '{sentinel}' as _valid"
    )
    fallback = arrow_udf(_reparse_bodies, "valid boolean, elements array<string>")(
        expr("if(_valid, null, binary(body))")
    )
    elements_sql = """
        if(
            _second is null,
            try_variant_get(_pair, '$[0]', 'array<variant>'),
            transform(_second.elements, element -> try_parse_json(element))
        ) as elements"""
    with_elements = validated.withColumn("_second", fallback).selectExpr(
        "*", elements_sql
    )
    status_sql = """
        case
            when not _second.valid then 'invalid_json'
            when elements is null then 'not_array'
            when array_size(elements) = 0 then 'empty'
            else 'ok'
        end as status"""
    return with_elements.selectExpr(*files.columns, "elements", status_sql)


def snapshot_elements(files: DataFrame) -> DataFrame:
    """Explode each file into one row per ``element``, with a zero-based ``pos``.

    A file without elements yields one row with a null ``pos``. Only unreadable files retain their body.
    """
    parsed = parse_bodies(files).withColumn(
        "body", expr(f"if({IS_UNREADABLE}, body, null)")
    )
    return parsed.selectExpr(
        *files.columns, "status", "posexplode_outer(elements) as (pos, element)"
    )


def extract_fields(element: str, keys: Iterable[str]) -> Column:
    """Extract ``keys`` into a struct, with nulls for missing keys. Return null if the element is not an object."""
    return expr(
        f"try_cast({element} as struct<{', '.join(f'{key}: variant' for key in keys)}>)"
    )
