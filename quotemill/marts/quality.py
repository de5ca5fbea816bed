"""Declarative data quality checks that find and count failing rows. The caller decides how to handle failures."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import IntegralType

from quotemill.sources.scratch import broadcast_if_small, materialize

CHECK_KEY = ("check_name", "column_name")


@dataclass(frozen=True)
class QualityChecks:
    """Columns with not-null and uniqueness constraints."""

    not_null: Sequence[str]
    unique: Sequence[str]


SOURCE_CHECKS = QualityChecks(
    not_null=(
        "id",
        "coin_id",
        "symbol",
        "name",
        "current_price",
        "extraction_timestamp",
    ),
    unique=("id",),
)


def find_null_failures(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each full row once per null value in ``columns``, with the failing column in ``column_name``."""
    failures = df.filter(" or ".join(f"{name} is null" for name in columns) or "false")
    null_columns_sql = ", ".join(
        f"if({name} is null, '{name}', null)" for name in columns
    )
    return failures.selectExpr(
        f"explode(array_compact(cast(array({null_columns_sql}) as array<string>))) as column_name",
        "*",
    )


def find_duplicate_values(df: DataFrame, column: str) -> DataFrame:
    """Return the duplicated non-null values of ``column``, with their counts in ``n_records``."""
    candidates = df.filter(f"{column} is not null")
    if isinstance(df.schema[column].dataType, IntegralType):
        candidates = _filter_duplicate_candidates(candidates, column)
    return (
        candidates.groupBy(column)
        .agg(expr("count(*) as n_records"))
        .filter("n_records > 1")
    )


def _filter_duplicate_candidates(df: DataFrame, column: str) -> DataFrame:
    """Bucket ``column`` into ranges of 64 integers and keep the rows of buckets that contain duplicates.

    Ids are mostly consecutive, so one bitmask per bucket shuffles far less data than one row per id.
    """
    bucketed = df.selectExpr("*", f"shiftright({column}, 6) as _range")
    mask = f"bit_or(shiftleft(1L, int({column} & 63)))"
    duplicate_buckets = (
        bucketed.groupBy("_range")
        .agg(expr(f"count(*) > bit_count({mask}) as crowded"))
        .filter("crowded")
    )
    return bucketed.join(
        broadcast_if_small(materialize(duplicate_buckets, "repeats")), "_range", "semi"
    )


def find_check_failures(
    df: DataFrame, checks: QualityChecks = SOURCE_CHECKS
) -> DataFrame:
    """Return all check failures: full rows for ``not_null``, one row per duplicated value for ``unique``."""
    failures = find_null_failures(df, checks.not_null).selectExpr(
        "'not_null' as check_name", "*", "1L as n_records"
    )
    for column in checks.unique:
        duplicates = find_duplicate_values(df, column).selectExpr(
            "'unique' as check_name", f"'{column}' as column_name", "*"
        )
        failures = failures.unionByName(duplicates, allowMissingColumns=True)
    return failures


def summarize_checks(
    failures: DataFrame, checks: QualityChecks = SOURCE_CHECKS
) -> DataFrame:
    """Return one row per check, with its ``failures`` count and a status of ``pass`` or ``warn``."""
    check_keys = [("not_null", column) for column in checks.not_null] + [
        ("unique", column) for column in checks.unique
    ]
    all_checks = failures.sparkSession.sql(
        f"select *, 0 as failed from values {', '.join(map(str, check_keys))} as checks({', '.join(CHECK_KEY)})"
    )
    combined = all_checks.union(failures.selectExpr(*CHECK_KEY, "1 as failed"))
    return combined.groupBy(*CHECK_KEY).agg(
        expr("sum(failed) as failures"),
        expr("if(sum(failed) = 0, 'pass', 'warn') as status"),
    )
