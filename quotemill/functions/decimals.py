"""Monetary arithmetic that preserves precision regardless of the session's decimal settings."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import expr

# Any decimal with this many significant digits round-trips through a double.
_SAFE_DIGITS = 15


def percent_change(new: str, old: str) -> Column:
    """Return ``(new - old) / old * 100`` using exact subtraction; null unless ``old`` is positive."""
    return expr(f"if({old} > 0, double({new} - {old}) / double({old}) * 100, null)")


def percent_of(part: str, total: str) -> Column:
    """Return ``part / total * 100``; null unless both are positive."""
    return expr(
        f"if({part} > 0 and {total} > 0, double({part}) / double({total}) * 100, null)"
    )


def exact_sum(value: str, scale: int = 0) -> Column:
    """Sum a group's values as ``decimal(38, scale)`` to avoid 64-bit overflow."""
    return expr(f"sum(cast({value} as decimal(38,{scale})))")


def mean_price(price: str) -> Column:
    """Average a group's prices using an exact sum, so the result is independent of row order."""
    return expr(
        f"try_divide(double(sum(cast({price} as decimal(38,8)))), count({price}))"
    )


def market_value(price: str, supply: str) -> Column:
    """Return ``price * supply`` as an exact ``decimal(38,10)``, or null on overflow.

    Spark would round the product to six decimal places, so this multiplies the unscaled integers
    and restores the scale with an exponent.
    """
    unscaled_price = f"cast({price} * 100000000 as decimal(20,0))"
    unscaled_supply = f"cast({supply} * 100 as decimal(25,0))"
    unscaled_product = f"string(try_multiply({unscaled_price}, {unscaled_supply}))"
    return expr(f"try_cast({unscaled_product} || 'E-10' as decimal(38,10))")


def ratio_sort_key(numerator: str, denominator: str) -> Column:
    """Build an exact sort key for a ratio of at most 1 between two ``decimal(20,8)`` prices.

    Distinct ratios can agree to 40 decimal places, so the key holds 42, computed by three steps of long division.
    """
    digit_groups, remainder = [], numerator
    for _ in range(3):
        shifted = f"({remainder}) * 100000000000000BD"
        digit_groups.append(f"({shifted}) div {denominator}")
        remainder = f"({shifted}) % {denominator}"
    return expr(f"array({', '.join(digit_groups)})")


def to_decimal(number: str, decimal_type: str) -> Column:
    """Convert a double to its shortest decimal representation, rounded half away from zero; null on overflow.

    The cast uses Java's string representation of a double, which before Java 19 has extra digits
    for values beyond 2^53. Those values are integers, so they are converted exactly from their high
    and low parts, then rounded to the fewest digits that round-trip.
    """
    direct_cast = f"try_cast({number} as {decimal_type})"
    precision, scale = map(int, re.findall(r"\d+", decimal_type))
    integer_digits = precision - scale
    if integer_digits <= _SAFE_DIGITS:
        return expr(direct_cast)
    exact_value = f"(cast(bigint({number} / {2**32}) as decimal(20,0)) * {2**32} + bigint({number} % {2**32}))"
    candidates = [
        f"bround({exact_value}, -{zeros})"
        for zeros in range(integer_digits - _SAFE_DIGITS, 0, -1)
    ]
    round_trip_cases = " ".join(
        f"when double({candidate}) = {number} then {candidate}"
        for candidate in candidates
    )
    large_value_cast = (
        f"try_cast(case {round_trip_cases} else {exact_value} end as {decimal_type})"
    )
    return expr(
        f"if(abs({number}) between {2**53} and 1e{integer_digits}, {large_value_cast}, {direct_cast})"
    )
