"""Rules for routing readings to datasets and rejecting unroutable readings."""

import datetime
import re

from pyspark.sql import Column
from pyspark.sql.functions import col, concat_ws, lit, replace, when

from barovane.functions.clock import is_valid_date

# A dataset is named <prefix>_<type>_<day>, with the day formatted as yyyy_MM_dd.
DATASET_PREFIX = "sensor_measurements"

_TYPE_PATTERN = "[A-Za-z0-9_]+"


def is_valid_sensor_type(sensor_type: Column) -> Column:
    """Check that the string is a valid sensor type name."""
    return sensor_type.rlike(rf"\A{_TYPE_PATTERN}\z")


def reject_reason(sensor_type: Column, day: Column, sensor_id: Column) -> Column:
    """Return the reason code of the first failed routing rule, or null for a routable reading."""
    return (
        when(~is_valid_sensor_type(sensor_type), "bad_type")
        .when(~is_valid_date(day), "bad_day")
        .when(~sensor_id.between(-(2**31), 2**31 - 1), "bad_id")
    )


def dataset_name(type_key: Column, day: Column) -> Column:
    """Build the user-facing name of a dataset."""
    day_suffix = replace(day, lit("-"), lit("_"))
    return concat_ws("_", lit(DATASET_PREFIX), type_key, day_suffix)


def find_dataset_names(text: str) -> set[tuple[str, str, str]]:
    """Return ``(name, sensor_type, day)`` for each dataset name found in ``text``."""
    pattern = (
        rf"\b({DATASET_PREFIX}_({_TYPE_PATTERN})_([0-9]{{4}}_[0-9]{{2}}_[0-9]{{2}}))\b"
    )
    return set(re.findall(pattern, text.lower()))


def parse_sensor_type_arg(sensor_type: str) -> str:
    """Validate a user-supplied sensor type and normalize it to a lowercase type key."""
    if not re.fullmatch(_TYPE_PATTERN, sensor_type):
        raise ValueError(f"not a sensor type: {sensor_type!r}")
    return sensor_type.lower()


def parse_day_arg(day: str) -> str:
    """Validate a user-supplied day with hyphens or underscores and return it as ``yyyy-MM-dd``."""
    if not re.fullmatch("[0-9]{4}[-_][0-9]{2}[-_][0-9]{2}", day):
        raise ValueError(f"not a day written yyyy-MM-dd or yyyy_MM_dd: {day!r}")
    return datetime.date.fromisoformat(day.replace("_", "-")).isoformat()


def dataset_filter(sensor_type: str, day: str) -> Column:
    """Build a predicate that selects one dataset and enables partition pruning on the store."""
    matches_type = col("type_key") == parse_sensor_type_arg(sensor_type)
    return matches_type & (col("day") == parse_day_arg(day))
