"""Column expressions for parsing raw text into fields and numbers."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    explode,
    expr,
    left,
    length,
    lit,
    make_valid_utf8,
    octet_length,
    regexp_replace,
    replace,
    split,
    when,
)

# Spark casts validate numeric syntax, but also accept padding, "NaN", "1.5f" and hexadecimal.
_NUMERIC_CHARS_PATTERN = r"\A[-+.0-9eE]++\z"
_ASCII_WHITESPACE = " \t\r\v\f"
# Possessive quantifiers prevent backtracking, so matching is linear in the field length.
_FIELD_PADDING_PATTERN = r"(?U)(?<![^;])\s++|(?<!\s)\s++(?![^;])"


def pushdown_barrier(expression: Column) -> Column:
    """Block predicate pushdown so an expensive column is not recomputed in every filter on it.

    Spark pushes filters below a projection by inlining its expressions, but stops at a generator.
    """
    return explode(array(expression))


def strip_line_ending(line: Column) -> Column:
    """Remove the trailing carriage return left by a CRLF line ending."""
    return when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(line)


def field_count(line: Column) -> Column:
    """Count the fields in a line. Every semicolon is a delimiter, even inside quotes."""
    return octet_length(line) - octet_length(replace(line, lit(";"))) + 1


def trimmed_fields(line: Column) -> Column:
    """Split a line into fields and trim Unicode whitespace from each."""
    # Fast path: most lines are plain ASCII with no whitespace and can skip the regex.
    may_be_padded = length(line) != octet_length(line)
    for char in _ASCII_WHITESPACE:
        may_be_padded |= line.contains(char)
    trimmed = when(
        may_be_padded, regexp_replace(line, _FIELD_PADDING_PATTERN, "")
    ).otherwise(line)
    return split(trimmed, ";")


def to_integer(text: Column) -> Column:
    """Parse optionally signed ASCII digits as a 64-bit integer, or return null if invalid."""
    return when(text.rlike(_NUMERIC_CHARS_PATTERN), text.try_cast("bigint"))


def to_sensor_id(text: Column) -> Column:
    """Parse a sensor ID. Unparseable IDs default to 0 so that their readings are still stored."""
    return coalesce(to_integer(text), lit(0))


def to_float(text: Column) -> Column:
    """Parse an ASCII decimal number as the nearest 32-bit float, or return null if invalid.

    The sign, decimal point and exponent are optional. Out-of-range values overflow to infinity.
    """
    return when(text.rlike(_NUMERIC_CHARS_PATTERN), text.try_cast("float"))


def finite_or_null(col_name: str) -> Column:
    """Replace NaN and infinite values in the float column ``col_name`` with null."""
    return expr(f"if(abs(`{col_name}`) < float('infinity'), `{col_name}`, null)")


def decode_utf8(raw_bytes: Column) -> Column:
    """Decode bytes as UTF-8, replacing invalid sequences with U+FFFD."""
    return make_valid_utf8(raw_bytes.cast("string"))
