"""Sensor activity sessionization, outage detection and silence alerts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    lag,
    lead,
    least,
    lit,
    struct,
    when,
)

from barovane.functions.clock import (
    SECOND_US,
    floor_div,
    from_us,
    decode_timestamp,
    encoded_to_us,
)
from barovane.operators.series import series_window, with_event_time
from barovane.operators.statistics import get_subset_members
from barovane.schemas import SERIES_KEY, SUBSET_KEY

DEFAULT_GAP_S = 3600


def detect_outages(readings: DataFrame, gap_s: int = DEFAULT_GAP_S) -> DataFrame:
    """Return every pair of consecutive readings in a series that are more than ``gap_s`` apart.

    Such a gap cannot fit within a time slot of ``gap_s`` seconds, so only the first and last
    reading of each slot need to be compared.
    """
    slots = (
        with_event_time(readings)
        .groupBy(*SERIES_KEY, floor_div(col("time_us"), gap_s * SECOND_US))
        .agg(F.min("tick").alias("first"), F.max("tick").alias("last"))
        .withColumn("previous", lag("last").over(series_window("first")))
    )
    gap_us = encoded_to_us(col("first")) - encoded_to_us(col("previous"))
    return slots.filter(gap_us > gap_s * SECOND_US).select(
        *SERIES_KEY,
        decode_timestamp(col("previous")).alias("last_seen"),
        decode_timestamp(col("first")).alias("next_seen"),
        (gap_us / SECOND_US).alias("gap_s"),
    )


def interval_aggregates() -> list[Column]:
    """Return ``start_us``, ``end_us`` and ``event_count`` aggregates for events with a ``time_us``."""
    return [
        F.min("time_us").alias("start_us"),
        F.max("time_us").alias("end_us"),
        count("*").alias("event_count"),
    ]


def aggregate_time_slots(
    events: DataFrame, keys: Sequence[str], gap_s: int = DEFAULT_GAP_S
) -> DataFrame:
    """Aggregate events into one interval per key and time slot. A slot is too short to contain a gap."""
    slot = floor_div(col("time_us"), gap_s * SECOND_US).alias("slot")
    return events.groupBy(*keys, slot).agg(*interval_aggregates()).drop("slot")


def sessionize_intervals(
    intervals: DataFrame, keys: Sequence[str], gap_s: int = DEFAULT_GAP_S
) -> DataFrame:
    """Extend each interval back to its session start, with a running event count for the session.

    A gap longer than ``gap_s`` starts a new session.
    """
    window = Window.partitionBy(*keys).orderBy("start_us")
    prev_end_us = F.max("end_us").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    continues_session = (col("start_us") - prev_end_us <= gap_s * SECOND_US).eqNullSafe(
        True
    )
    running_count = F.sum("event_count").over(window)
    start_marker = struct(
        "start_us", (running_count - col("event_count")).alias("earlier_events")
    )
    session_start = F.max("opening").over(window)
    session_cols = {
        "start_us": session_start["start_us"],
        "event_count": running_count - session_start["earlier_events"],
    }
    return (
        intervals.withColumn("opening", when(~continues_session, start_marker))
        .withColumns(session_cols)
        .drop("opening")
    )


def merge_activity_intervals(
    existing: DataFrame, incoming: DataFrame, gap_s: int = DEFAULT_GAP_S
) -> DataFrame:
    """Merge ``incoming`` intervals into each sensor's ``existing`` ones, which they may overlap.

    ``next_us`` is the start of the sensor's next interval, or null if there is none. ``first_us``
    is when the sensor was first seen.
    """
    intervals = existing.unionByName(
        incoming.withColumn("first_us", col("start_us")), allowMissingColumns=True
    )
    merged = (
        sessionize_intervals(intervals, ["sensor_id"], gap_s)
        .groupBy("sensor_id", "start_us")
        .agg(F.max("end_us").alias("end_us"), F.min("first_us").alias("first_us"))
    )
    sensor_window = Window.partitionBy("sensor_id")
    return merged.withColumns(
        {
            "next_us": lead("start_us").over(sensor_window.orderBy("start_us")),
            "first_us": F.min("first_us").over(sensor_window),
        }
    )


def get_quorum_time_range(intervals: DataFrame, quorum: int) -> tuple[int, int] | None:
    """Return the earliest and latest event times reached by at least ``quorum`` sensors.

    Return None if there are fewer than ``quorum`` sensors.
    """
    latest_intervals = intervals.filter(col("next_us").isNull())
    earliest_starts = (
        latest_intervals.select("first_us").orderBy("first_us").take(quorum)
    )
    latest_ends = latest_intervals.select("end_us").orderBy(desc("end_us")).take(quorum)
    return (
        (earliest_starts[-1].first_us, latest_ends[-1].end_us)
        if len(latest_ends) == quorum
        else None
    )


def build_silence_alerts(
    intervals: DataFrame,
    subsets: DataFrame,
    since_us: int,
    now_us: int,
    gap_s: int = DEFAULT_GAP_S,
) -> DataFrame:
    """Build one alert per subset for each sensor silence longer than ``gap_s`` as of ``now_us``.

    A sensor's initial silence runs from ``since_us`` until it is first seen, if ever. Activity
    timestamped more than ``gap_s`` after ``now_us`` is not trusted and does not clear an alert.
    """
    gap_us = gap_s * SECOND_US
    members = get_subset_members(subsets)
    first_seen = intervals.filter("next_us IS NULL").selectExpr(
        "sensor_id", "first_us AS next_us"
    )
    silences = members.join(intervals, "sensor_id").unionByName(
        members.join(first_seen, "sensor_id", "left"), allowMissingColumns=True
    )
    raised_us = coalesce("end_us", lit(since_us)) + gap_us
    cleared_us = when(col("next_us") <= now_us + gap_us, col("next_us"))
    return silences.filter(raised_us < least("next_us", lit(now_us))).select(
        *SUBSET_KEY,
        "sensor_id",
        from_us(col("end_us")).alias("last_heard_at"),
        from_us(raised_us).alias("raised_at"),
        from_us(cleared_us).alias("cleared_at"),
        when(cleared_us.isNull(), "open").otherwise("cleared").alias("status"),
    )
