"""Arithmetic on wall-clock timestamps.

``date_trunc`` and ``timestampdiff`` convert ``timestamp_ntz`` through the session time zone, which
shifts times that fall in a daylight-saving gap. The expressions here avoid that conversion.
"""

from collections.abc import Callable
from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql.functions import expr

Clock = Callable[[], datetime]

HOUR_MICROS = 3_600_000_000
DAY_MICROS = 24 * HOUR_MICROS

_EPOCH = "timestamp_ntz'1970-01-01 00:00:00'"
_BATCH_ID_PATTERN = r"^(?!0000)(\d{4})(\d\d)(\d\d)_(\d\d)(\d\d)(\d\d)\z"
_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"[T ]\d\d:\d\d:\d\d(?:\.\d{1,6})?"
_ZONE_PATTERN = r"(?:Z|[+-](?:[01]\d|2[0-3]):[0-5]\d)?"
_ISO_TIMESTAMP_PATTERN = rf"^{_DATE_PATTERN}(?:\z|{_TIME_PATTERN}(?={_ZONE_PATTERN}\z))"


def utc_now() -> datetime:
    """Return the current UTC time. This is the default clock for all jobs."""
    return datetime.now(UTC)


def _as_utc(timestamp: datetime) -> datetime:
    return (
        timestamp.astimezone(UTC) if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
    )


def format_batch_id(start_time: datetime) -> str:
    """Return the ``batch_id`` for a run that starts at ``start_time``."""
    return f"{_as_utc(start_time):%Y%m%d_%H%M%S}"


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Convert a datetime to a ``timestamp_ntz`` literal in UTC. Naive values are treated as UTC."""
    return expr(f"timestamp_ntz'{_as_utc(timestamp):%Y-%m-%d %H:%M:%S.%f}'")


def timestamp_literal(timestamp: datetime) -> Column:
    """Convert a datetime to a ``timestamp`` literal. Naive values are treated as UTC."""
    return expr(f"timestamp_ltz'{_as_utc(timestamp).isoformat()}'")


def batch_time(batch_id: str) -> Column:
    """Parse a ``yyyyMMdd_HHmmss`` batch ID as a timestamp; null if invalid."""
    timestamp_text = (
        f"regexp_replace({batch_id}, r'{_BATCH_ID_PATTERN}', '$1-$2-$3 $4:$5:$6')"
    )
    return expr(
        f"if({batch_id} rlike r'{_BATCH_ID_PATTERN}', try_cast({timestamp_text} as timestamp_ntz), null)"
    )


def batch_day(batch_id: str) -> Column:
    """Return the ``yyyyMMdd`` prefix of a batch ID, which groups batches while preserving their sort order."""
    return expr(f"left({batch_id}, 8)")


def parse_time(text: str) -> Column:
    """Parse an ISO-8601 string as ``timestamp_ntz``, ignoring any zone offset; null if invalid."""
    return expr(
        f"try_cast(regexp_extract({text}, r'{_ISO_TIMESTAMP_PATTERN}', 0) as timestamp_ntz)"
    )


def micros_between(start: str, end: str) -> Column:
    """Return the number of microseconds from ``start`` to ``end``."""
    return expr(f"(({end}) - ({start})) div interval '0.000001' second")


def epoch_micros(timestamp: str) -> Column:
    """Return microseconds since 1970-01-01 00:00, without time zone conversion."""
    return micros_between(_EPOCH, timestamp)


def from_epoch_micros(micros: str) -> Column:
    """Convert epoch microseconds to ``timestamp_ntz``; the inverse of ``epoch_micros``."""
    return expr(f"{_EPOCH} + interval '0.000001' second * ({micros})")


def hour_start(timestamp: str) -> Column:
    """Truncate ``timestamp`` to the hour."""
    return expr(
        f"cast(to_date({timestamp}) as timestamp_ntz) + make_dt_interval(0, hour({timestamp}))"
    )


def week_start(date: str) -> Column:
    """Return the Monday on or before ``date``."""
    return expr(f"date_sub({date}, weekday({date}))")
