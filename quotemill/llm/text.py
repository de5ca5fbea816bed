"""Column expressions for document text, and an Arrow UDF wrapper for steps that need Python."""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    length,
    lit,
    lower,
    octet_length,
    regexp_count,
    shiftrightunsigned,
    translate,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

ROW_KEY = ["doc", "row_hash"]

_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def text_or_empty(name: str = "text") -> Column:
    return coalesce(col(name).cast("string"), lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z only. The slower ``translate`` runs only on text containing both A-Z and non-ASCII characters."""
    is_ascii = length(text) == octet_length(text)
    translated = translate(text, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())
    return (
        when(is_ascii, lower(text))
        .when(text.rlike("[A-Z]"), translated)
        .otherwise(text)
    )


def word_count(text: Column) -> Column:
    """Count the words delimited by ASCII whitespace."""
    return regexp_count(text, lit(r"[^\x20\x09-\x0D]+")).cast("long")


def row_hash() -> Column:
    """Hash ``doc_id`` and text to distinguish rows with the same or a null id but different text."""
    return xxhash64("doc_id", text_or_empty())


def id_or_zero() -> Column:
    return coalesce("doc_id", lit(0))


def row_key() -> list[Column]:
    """Return the non-null ``ROW_KEY`` columns. Only rows with the same id and text share a key."""
    return [id_or_zero().alias("doc"), row_hash().alias("row_hash")]


def uniform(*columns: Column | str) -> Column:
    """Hash the columns to a uniform value in the open interval (0, 1) that is deterministic across task retries."""
    return (shiftrightunsigned(xxhash64(*columns), 12) + 0.5) / float(1 << 52)


def make_scalar_udf(func: Callable, return_type: str) -> Callable[..., Column]:
    """Wrap ``func`` as an Arrow UDF. Rows are transferred in batches and converted to Python values one at a time."""
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(*columns: pa.Array) -> pa.Array:
        return pa.array(
            [func(*(value.as_py() for value in row)) for row in zip(*columns)],
            arrow_type,
        )

    return arrow_udf(apply, spark_type)
