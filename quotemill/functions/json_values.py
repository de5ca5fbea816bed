"""Parse loosely typed JSON values stored as ``variant``.

A variant distinguishes a missing key (SQL null) from a JSON null, and ``0`` from ``"0"``. Spark's typed
JSON reader does neither, and fails to parse an entire file if one element has the wrong type.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr

# Sentinel values the source uses for a missing number, in addition to null and zero.
EMPTY_VALUES = ("false", '""', "[]", "{}")

_DECIMAL_PATTERN = r"^\s*+([+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?)\s*\z"
_INTEGER_PATTERN = r"^\s*+([+-]?\d++)\s*\z"


def json_type(value: str) -> Column:
    """Return ``null``, ``boolean``, ``number``, ``string``, ``array`` or ``object``; SQL null if absent."""
    return expr(f"""
        case left(schema_of_variant({value}), 4)
            when 'VOID' then 'null'
            when 'BOOL' then 'boolean'
            when 'STRI' then 'string'
            when 'ARRA' then 'array'
            when 'OBJE' then 'object'
            else if({value} is null, null, 'number')
        end""")


def string_value(value: str) -> Column:
    """Return the value of a JSON string, or null for any other type."""
    return expr(f"if(schema_of_variant({value}) = 'STRING', string({value}), null)")


def to_number(value: str, integer: bool = False, zero_as_null: bool = True) -> Column:
    """Cast a number, ``true`` or numeric string to a double, or to a bigint truncated toward zero.

    The source sends 0 for missing values, so a JSON zero becomes null unless
    ``zero_as_null`` is false; the string ``"0"`` stays 0. Empty and unparseable values both return
    null; use ``is_missing`` to distinguish them.
    """
    target_type, pattern = (
        ("bigint", _INTEGER_PATTERN) if integer else ("double", _DECIMAL_PATTERN)
    )
    cast_condition = (
        f"try_cast({value} as double) <> 0"
        if zero_as_null
        else f"to_json({value}) <> 'false'"
    )
    if integer:
        # The double 2^63 would be cast to the maximum bigint instead of overflowing.
        cast_condition += f" and (try_cast({value} as double) < pow(2, 63) or schema_of_variant({value}) <> 'DOUBLE')"
    fallback_sql = f"""
        case
            when schema_of_variant({value}) = 'STRING'
                then try_cast(regexp_extract(string({value}), r'{pattern}', 1) as {target_type})
            when {cast_condition} then try_cast({value} as {target_type})
        end"""
    # Fast path: parsing an ordinary non-zero number from its JSON text is much cheaper than casting the variant.
    return expr(
        f"coalesce(nullif(try_cast(to_json({value}) as {target_type}), 0), {fallback_sql})"
    )


def is_empty(value: str) -> Column:
    """Check whether the value is ``false``, ``""``, ``[]`` or ``{}``."""
    return expr(f"to_json({value}) in {EMPTY_VALUES}")


def is_missing(value: str) -> Column:
    """Check whether the value represents a missing number: absent, null, zero or empty."""
    return expr(
        f"coalesce(to_json({value}), 'null') in {('null', '0', '0.0', '-0.0', *EMPTY_VALUES)}"
    )
