"""Date and time expressions for timestamps without a time zone.

Arithmetic uses epoch microseconds, so results do not depend on the session time zone.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    coalesce,
    concat,
    current_timestamp,
    expr,
    left,
    lit,
    lpad,
    octet_length,
    pmod,
    regexp_extract,
    replace,
    shiftleft,
    shiftright,
    substring_index,
    timestamp_add,
    unix_micros,
    when,
)

SECOND_US = 1_000_000
MINUTE_US = 60 * SECOND_US
HOUR_US = 60 * MINUTE_US

_DATE_PATTERN = r"[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](?:\.[0-9]{1,6})?"
_HOUR_PATTERN = r"\A[^T]*+T([+-]?[0-9]++)(?![^:T])"
_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_SESSION_IS_UTC = "current_timezone() IN ('UTC', 'Etc/UTC', 'GMT')"
_WHOLE_SECONDS_LENGTH = len("2025-06-01T00:00:00")
_FRACTION_LENGTH_BITS = 3


def day_of(timestamp: Column) -> Column:
    """Return the substring before the first ``T``, or the whole string if there is none."""
    return substring_index(timestamp, "T", 1)


def extract_hour(timestamp: Column) -> Column:
    """Extract the integer between the first ``T`` and the next ``:`` or ``T``.

    The value is not range-checked and defaults to 0 if it cannot be parsed.
    """
    return coalesce(regexp_extract(timestamp, _HOUR_PATTERN, 1).try_cast("int"), lit(0))


def is_valid_date(day: Column) -> Column:
    """Check that the string is a valid date in ``yyyy-MM-dd`` format."""
    return day.rlike(rf"\A{_DATE_PATTERN}\z") & day.try_cast("date").isNotNull()


def is_valid_timestamp(timestamp: Column) -> Column:
    """Check that the string is a valid timestamp with no zone and up to six fractional digits."""
    matches_format = timestamp.rlike(rf"\A{_DATE_PATTERN}T{_TIME_PATTERN}\z")
    return matches_format & timestamp.try_cast("date").isNotNull()


def parse_us(timestamp: Column) -> Column:
    """Parse a string that passes :func:`is_valid_timestamp` into epoch microseconds."""
    # An explicit zone makes the cast much slower, so omit it when the session is already in UTC.
    utc_str = when(expr(_SESSION_IS_UTC), timestamp).otherwise(
        concat(timestamp, lit("Z"))
    )
    return unix_micros(utc_str.try_cast("timestamp"))


def to_us(timestamp_ntz: Column) -> Column:
    """Convert a ``timestamp_ntz`` to epoch microseconds."""
    return ((timestamp_ntz - expr(_EPOCH)).cast("decimal(19, 6)") * SECOND_US).cast(
        "bigint"
    )


def from_us(time_us: Column) -> Column:
    """Convert epoch microseconds to a ``timestamp_ntz``."""
    return timestamp_add("MICROSECOND", time_us, expr(_EPOCH))


def format_date(timestamp_ntz: Column) -> Column:
    """Format a ``timestamp_ntz`` as ``yyyy-MM-dd``."""
    return timestamp_ntz.cast("date").cast("string")


def utc_now() -> Column:
    """Return the current UTC time as a ``timestamp_ntz``."""
    return from_us(unix_micros(current_timestamp()))


def floor_div(dividend: Column, divisor: int) -> Column:
    """Perform exact integer division, rounding toward negative infinity."""
    quotient = call_function("div", dividend, lit(divisor))
    return quotient - (dividend % divisor < 0).cast("int")


def floor_to_interval(timestamp_ntz: Column, seconds: int) -> Column:
    """Round a ``timestamp_ntz`` down to a multiple of ``seconds``."""
    interval_us = seconds * SECOND_US
    return from_us(floor_div(to_us(timestamp_ntz), interval_us) * interval_us)


def hour_start(epoch_hour: Column) -> Column:
    """Convert hours since the epoch to the ``timestamp_ntz`` at the start of that hour."""
    return from_us(epoch_hour * HOUR_US)


def encode_timestamp(timestamp: Column, time_us: Column) -> Column:
    """Losslessly encode a valid timestamp string as an integer with the same sort order.

    The high bits hold epoch microseconds and the low bits hold the length of the fractional part.
    Aggregating integers instead of strings lets ``min``, ``max`` and ``max_by`` use hash
    aggregation and avoid a sort.
    """
    return shiftleft(time_us, _FRACTION_LENGTH_BITS) + (
        octet_length(timestamp) - _WHOLE_SECONDS_LENGTH
    )


def encoded_to_us(encoded: Column) -> Column:
    """Extract epoch microseconds from an encoded timestamp."""
    return shiftright(encoded, _FRACTION_LENGTH_BITS)


def decode_timestamp(encoded: Column) -> Column:
    """Restore the original string from an encoded timestamp."""
    fraction_us = pmod(encoded_to_us(encoded), lit(SECOND_US))
    seconds_str = replace(
        from_us(encoded_to_us(encoded) - fraction_us).cast("string"), lit(" "), lit("T")
    )
    micros_str = concat(seconds_str, lit("."), lpad(fraction_us.cast("string"), 6, "0"))
    fraction_length = encoded.bitwiseAND(2**_FRACTION_LENGTH_BITS - 1).cast("int")
    return left(micros_str, fraction_length + _WHOLE_SECONDS_LENGTH)
